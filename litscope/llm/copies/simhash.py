"""Near-duplicate detection using SimHash (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.llm.copies.popcount_grid import find_hamming_edges
from litscope.llm.support.documents import KEY, bytes_or_empty, wrap_documents
from litscope.llm.support.staging import stage
from litscope.llm.support.workers import apply_to_rows
from litscope.scale.components import connected_components, with_component
from litscope.scale.joins import lookup_join
from litscope.scale.sieve import Sieve

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        shingles = zip(
            *(
                words[start : start + _SHINGLE_BATCH_SIZE]
                for start in range(offset, offset + width)
            )
        )
        hashes = b"".join(
            map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle. A
    null or blank text has fingerprint zero, which is matched like any other. Only distinct fingerprints are
    compared, so a large group of exact duplicates is a single vertex.

    Returns one row per input row: ``doc_id``, its key, ``fingerprint``, and the component's smallest id as
    ``component_id``, which is null only if all its ids are null. ``is_first`` marks the component's first document
    and any duplicates of that row.
    """
    fingerprint_col = apply_to_rows(
        partial(fingerprint, shingle_words=shingle_words), "long", bytes_or_empty()
    )
    fingerprints = stage(
        wrap_documents(documents).select(
            "doc_id", *KEY, fingerprint_col.alias("fingerprint")
        )
    )
    edges = find_hamming_edges(
        stage(fingerprints.select("fingerprint").distinct()), max_distance
    )
    clustered = stage(
        with_component(fingerprints, "fingerprint", connected_components(edges))
    )

    row_key = F.struct(*KEY, "doc_id")
    representatives = (
        clustered.groupBy("component")
        .agg(F.min(row_key).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    first_key = F.coalesce("first", row_key)
    return lookup_join(
        clustered, stage(representatives.drop("n")), ["component"], "left"
    ).select(
        *fingerprints.columns,
        first_key["doc_id"].alias("component_id"),
        (first_key == row_key).alias("is_first")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return exactly one unchanged row for the first document of each ``find_near_duplicates`` component.

    Only candidates for removal are shuffled, so most documents stay in their input partitions.
    """
    by_key = find_near_duplicates(documents, shingle_words, max_distance).groupBy(
        *KEY, "is_first"
    )
    is_duplicate = ~F.col("is_first")
    duplicate_keys = stage(by_key.count().where(is_duplicate | (F.col("count") > 1)))
    candidates, passthrough = Sieve.of(duplicate_keys, ["id"]).split(
        wrap_documents(documents)
    )
    deduplicated = candidates.dropDuplicates(KEY).join(
        duplicate_keys.where(is_duplicate), KEY, "anti"
    )
    return passthrough.unionByName(deduplicated).select("document.*")
