"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels`` tables. All
stages except the last preserve the input columns, regardless of their names. Null text is treated as empty, null
ids sort last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from litscope.llm.copies.simhash import drop_near_duplicates
from litscope.llm.filters.toxicity import score_toxicity
from litscope.llm.queries import MIN_RUN_BYTES, packed_pieces, train_toxicity_model
from litscope.llm.repeats.fragments import to_cleaned_documents
from litscope.llm.repeats.lines import dedup_lines
from litscope.llm.repeats.suffixes import dedup_suffixes
from litscope.llm.support.documents import read_documents
from litscope.scale.scratch import new_scratch_path, temporary_scratch
from litscope.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on ``labels``. Keep all rows if there are no labels."""
    return (
        score_toxicity(docs, train_toxicity_model(spark, sf_dir))
        .where("NOT toxic")
        .select("document.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate spans of three lines or ``MIN_RUN_BYTES``, keeping the first occurrence.

    Documents left empty are dropped. Duplicate rows all get the same result.
    """
    return to_cleaned_documents(dedup_lines(docs, min_bytes=MIN_RUN_BYTES))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated 200-byte substrings, including across duplicate rows, and drop documents left empty."""
    return to_cleaned_documents(dedup_suffixes(docs, whole_characters=True))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the position of each chunk."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_copy),
    ("suffix_array_dedup", remove_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``. Each stage writes Parquet to ``<output>/<stage>`` for the next to read.

    ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    docs = read_documents(spark, sf_dir)
    output = output or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with temporary_scratch(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's result"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output)
