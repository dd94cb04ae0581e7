"""Bag-of-words and TF-IDF representations of articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import article_text, term_frequencies, tokens
from litscope.operators.copies import latest_copies
from litscope.scale.joins import lookup_join
from litscope.scale.ranking import order_by_count, with_position
from litscope.scale.scratch import materialize
from litscope.scale.sizing import estimate_partitions, shuffles_sized_for


def documents(articles: DataFrame, *columns: Column) -> DataFrame:
    """Tokenize each article's latest record, returning ``article_id``, the given columns and ``tokens``."""
    latest = latest_copies(
        articles.select(
            "article_id", "received_at", *columns, article_text().alias("text")
        )
    )
    return latest.withColumn("tokens", tokens("text")).drop("text")


def build_vocabulary(docs: DataFrame, n_documents: int) -> DataFrame:
    """Return each hashed ``token`` with its document frequency ``df`` and frequency ``rank``.

    Tokens that occur in every article are excluded.
    """
    doc_tokens = docs.select(F.explode(F.array_distinct("tokens")).alias("token"))
    doc_freqs = doc_tokens.groupBy(F.xxhash64("token").alias("token")).agg(
        F.count("*").alias("df")
    )
    with shuffles_sized_for(docs, docs.agg(F.sum(F.size("tokens"))).first()[0]):
        ranked = with_position(
            doc_freqs.where(F.col("df") < n_documents), order_by_count("token", "df")
        )
        return materialize(
            ranked.select("token", "df", F.col("position").cast("int").alias("rank"))
        )


def count_nonzero_weights(vocabulary: DataFrame) -> int:
    """Count the non-zero weights across all article vectors."""
    return vocabulary.agg(F.sum("df")).first()[0] or 0


def build_tfidf_vectors(
    docs: DataFrame, vocabulary: DataFrame, n_documents: int
) -> DataFrame:
    """Return one row per article with a non-zero TF-IDF vector.

    Each row has parallel arrays: sorted hashed ``tokens``, their ``ranks``, term frequencies ``tfs`` and
    L2-normalized ``weights``.
    """

    def tfidf(entry: Column) -> Column:
        return entry["tf"] * F.log(n_documents / entry["df"])

    n_partitions = estimate_partitions(docs, count_nonzero_weights(vocabulary))
    term_freqs = docs.select(
        "article_id",
        F.inline(
            term_frequencies(F.transform("tokens", lambda token: F.xxhash64(token)))
        ),
    )
    entry = F.struct("token", "df", "rank", "tf")
    return (
        lookup_join(term_freqs, vocabulary, ["token"], n_partitions=n_partitions)
        .repartition(n_partitions, "article_id")
        .groupBy("article_id")
        .agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.sqrt(F.sum(tfidf(entry) ** 2)).alias("norm"),
        )
        .select(
            "article_id",
            F.col("entries.token").alias("tokens"),
            F.col("entries.rank").alias("ranks"),
            F.col("entries.tf").alias("tfs"),
            F.transform("entries", lambda entry: tfidf(entry) / F.col("norm")).alias(
                "weights"
            ),
        )
    )
