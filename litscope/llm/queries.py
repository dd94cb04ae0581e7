"""Queries that run each operator with production settings on a data directory's full ``documents`` table.

Texts and token ids are reported as digests, so that runs can be compared without storing another copy of the corpus.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.llm.copies.exact import find_exact_duplicates
from litscope.llm.copies.simhash import find_near_duplicates
from litscope.llm.filters.quality_classifier import fit_quality, score_quality
from litscope.llm.filters.quality_rules import apply_rules, fit_references
from litscope.llm.filters.text_statistics import split_words
from litscope.llm.filters.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from litscope.llm.repeats.lines import dedup_lines
from litscope.llm.repeats.substrings import dedup_substrings
from litscope.llm.repeats.suffixes import dedup_suffixes
from litscope.llm.support.documents import expand_struct, read_documents, read_labels
from litscope.llm.tokens.byte_bpe import ByteBpe
from litscope.llm.tokens.packing import ID_BYTES, pack_sequences
from litscope.llm.tokens.vocabularies import tokenizer_file
from litscope.scale.sizing import spread

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Minimum size for one or two repeated lines to count as a duplicate. Shorter runs (a word or two) recur by chance.
MIN_RUN_BYTES = 12


def _is_held_out() -> Column:
    """Flag a deterministic 20% of ids as the holdout set. Null ids have no label and are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        read_documents(spark, data_dir),
        read_labels(spark, data_dir, "toxic").where(~_is_held_out()),
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per piece, with a checksum of its token ids."""
    sequences = pack_sequences(
        documents, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    ids = F.substring(
        "ids",
        (F.col("offset") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines that have at least three lines or ``MIN_RUN_BYTES`` bytes."""
    result = dedup_lines(read_documents(spark, data_dir), min_bytes=MIN_RUN_BYTES)
    return result.select(
        "doc_id", "n_lines", "n_removed", "spans", F.col("kept").alias("text")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    documents = read_documents(spark, data_dir)
    model = fit_quality(
        documents, read_labels(spark, data_dir, "quality").where(~_is_held_out())
    )
    scored = score_quality(documents, model, host=F.col("source"), path=F.col("lang"))
    return scored.withColumns(
        {"predicted": F.col("kept").cast("int"), "held_out": _is_held_out()}
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, its distances from the reference for its language, and whether it is kept."""
    documents = read_documents(spark, data_dir)
    return apply_rules(documents, fit_references(documents)).drop("document")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte strings and return removal statistics for each document."""
    return dedup_suffixes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(read_documents(spark, data_dir))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("normalised", 256).alias("text_sha256"),
    )


EXACT_DEDUP_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
           sha256(plain) AS text_sha256
    FROM (SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS plain
          FROM documents)
    WINDOW same AS (PARTITION BY plain)"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of the token ids and decoded bytes."""
    codec = ByteBpe.from_ranks(spark, tokenizer_file(BYTE_BPE_RANKS))
    encoded = spread(read_documents(spark, data_dir)).select(
        "doc_id", expand_struct(codec.round_trip("text"))
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of its near-duplicate cluster."""
    hex_hash = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", hex_hash.alias("fingerprint"), "component_id"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word passages and return removal statistics for each document."""
    digest = F.sha2(F.array_join(split_words(F.col("kept")), " "), 256)
    result = dedup_substrings(read_documents(spark, data_dir))
    return result.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


SUBSTRING_DEDUP_SQL = r"""
    WITH words AS (
        SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents)
    ), windows AS (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM words
    ), starts AS (
        SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS seen FROM windows
    ), marked AS (
        SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM starts
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and the supporting passages."""
    return score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        "passages",
    )
