"""Exact deduplication by an exchange of Golomb-coded fingerprints (Sanders, Schlag and Müller, 2013).

Each partition sorts short fingerprints of its texts and sends them, compressed, to the owner of their hash range. The
owner replies to each message with a bitmap marking the fingerprints it received more than once. Only the flagged
documents are shuffled for byte-for-byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.copies import golomb
from litscope.llm.support.arrays import offsets, is_run_start
from litscope.llm.support.documents import bytes_or_empty, wrap_documents
from litscope.llm.support.staging import stage
from litscope.llm.support.workers import apply_to_rows, map_batches, map_groups
from litscope.scale.joins import lookup_join
from litscope.scale.sieve import Sieve
from litscope.scale.sizing import get_shuffle_partitions

# Number of fingerprints a sender sorts per batch, and the target maximum received per owner.
_SENDER_BATCH_ROWS = 2**20
_ROWS_PER_OWNER = 2**21


def _fingerprint(text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text.lower()) >> 1


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _SENDER_BATCH_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _build_fingerprint_messages(
    n_owners: int, owned: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one message per owner for each coalesced batch, recording each id's slot to decode the reply.

    A fingerprint appears at most twice per message, so a large duplicate group doesn't overload its owner.
    """
    message_type = pa.struct(
        {
            "owner": pa.int64(),
            "code": pa.binary(),
            "ids": pa.list_(pa.int64()),
            "slots": pa.list_(pa.int64()),
        }
    )
    for table in _coalesce_batches(batches):
        ids = table["id"].to_numpy()
        owners, values = np.divmod(table["hash"].to_numpy() % (n_owners * owned), owned)
        order = np.argsort(owners)
        messages = []
        for rows in np.split(order, np.flatnonzero(is_run_start(owners[order]))[1:]):
            distinct, inverse, counts = np.unique(
                values[rows], return_inverse=True, return_counts=True
            )
            repeats = np.minimum(counts, 2)
            encoded = golomb.encode(np.repeat(distinct, repeats))
            messages.append(
                (owners[rows[0]], encoded, ids[rows], offsets(repeats)[inverse])
            )
        yield pa.RecordBatch.from_struct_array(pa.array(messages, message_type))


def _build_duplicate_bitmaps(inbox: pa.Table) -> pa.Table:
    decoded = [golomb.decode(encoded) for encoded in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    flags = np.split(
        (counts > 1)[inverse],
        np.cumsum([len(values) for values in decoded[:-1]], dtype=int),
    )
    return pa.table(
        {
            "message": inbox["message"],
            "bitmap": [np.packbits(bits).tobytes() for bits in flags],
        }
    )


def _decode_flagged_ids(ids: list[int], slots: list[int], bitmap: bytes) -> np.ndarray:
    return np.unique(
        np.compress(np.unpackbits(np.frombuffer(bitmap, np.uint8))[slots], ids)
    )


def _find_candidate_ids(docs: DataFrame, false_positive_rate: float) -> DataFrame:
    hashes = stage(
        docs.select(
            "id", apply_to_rows(_fingerprint, "long", bytes_or_empty()).alias("hash")
        )
    )
    n_rows = hashes.count()
    n_owners = max(get_shuffle_partitions(docs), n_rows // _ROWS_PER_OWNER + 1)
    range_size = int(n_rows / false_positive_rate) // n_owners + 1
    encoded = map_batches(
        hashes,
        partial(_build_fingerprint_messages, n_owners, range_size),
        "owner long, code binary, ids array<long>, slots array<long>",
    )
    messages = stage(encoded.withColumn("message", F.monotonically_increasing_id()))
    bitmaps = map_groups(
        messages.select("owner", "message", "code"),
        "owner",
        _build_duplicate_bitmaps,
        "message long, bitmap binary",
    )
    flagged_ids = apply_to_rows(
        _decode_flagged_ids, "array<long>", "ids", "slots", "bitmap"
    )
    return stage(
        messages.join(stage(bitmaps), "message").select(
            F.explode(flagged_ids).alias("id")
        )
    )


def _normalize_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "document",
        "doc_id",
        apply_to_rows(bytes.lower, "binary", bytes_or_empty()).alias("normalised"),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    with_row_ids = stage(candidates.withColumn("row", F.monotonically_increasing_id()))
    groups = stage(
        with_row_ids.groupBy("normalised").agg(
            F.max(F.struct("doc_id", "row")).alias("keeper"),
            F.count("*").alias("group_size"),
        )
    )
    return lookup_join(with_row_ids, groups, ["normalised"]).select(
        *candidates.columns,
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
    )


def find_exact_duplicates(
    documents: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and mark the largest id in each group as kept.

    Fingerprints are sized so that a fraction ``false_positive_rate`` of unique texts is verified unnecessarily.

    Returns one row per input row: ``document``, ``doc_id``, the ``normalised`` bytes, ``keep_id``, ``group_size``
    and ``kept``. Null and empty texts form one group. Exactly one row per group is kept, even among identical rows.
    A row with a null id is kept only if its group has no non-null id.
    """
    docs = wrap_documents(documents)
    candidates, unique_docs = Sieve.of(
        _find_candidate_ids(docs, false_positive_rate), ["id"]
    ).split(docs)
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    return _verify_candidates(_normalize_texts(candidates)).unionByName(
        _normalize_texts(unique_docs).withColumns(singleton_cols)
    )
