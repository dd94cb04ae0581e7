"""Read documents and prepare them for the operators: wrapped in a struct, with null-safe text and join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.scale.hot_keys import HotKeys
from litscope.scale.sizing import spread

# Sort key for documents and join key for their results. Only rows with the same id and text share a key.
KEY = ["id", "variant"]

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, including any columns besides ``doc_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", F.col(column).alias("label")
    )


def text_or_empty(column: str = "document.text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def bytes_or_empty(column: str = "document.text") -> Column:
    """Return the text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(column).cast("binary")


def wrap_documents(documents: DataFrame) -> DataFrame:
    """Wrap each row in a ``document`` struct, alongside its ``doc_id`` and the ``KEY`` columns."""
    doc_id = F.col("doc_id").cast("long")
    return spread(documents).select(
        F.struct("*").alias("document"),
        doc_id.alias("doc_id"),
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(text_or_empty("text")).alias("variant"),
    )


def find_hot_document_keys(wrapped: DataFrame) -> HotKeys:
    """Find keys frequent enough to cause task skew. Texts are read only if some id is already a hot key."""
    return (
        HotKeys.measure(wrapped, KEY)
        if HotKeys.of(wrapped, ["id"]).tiers
        else HotKeys(KEY, {})
    )


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns. Unlike ``.*``, this avoids re-evaluating it in downstream filters."""
    return F.inline(F.array(struct))
