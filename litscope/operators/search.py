"""Search the catalogue for a single term.

An article is a hit if the title and abstract of its latest copy contain every token of the term. Hits are
ranked by BM25 against all articles in the searched date range.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.functions.text import (
    article_text,
    bm25,
    contains_all_tokens,
    count_occurrences,
    tokens,
)
from litscope.operators.copies import CONTENT, filter_latest_copies
from litscope.scale.ranking import top_k
from litscope.scale.scratch import materialize

# Maximum number of ids returned per search.
MAX_HITS = 100_000


def tokenize_term(spark: SparkSession, term: str) -> list[str]:
    """Return the term's distinct tokens, using the same tokenizer as for articles. Raise if there are none."""
    term_tokens = spark.range(1, numPartitions=1).select(tokens(F.lit(term))).first()[0]
    if not term_tokens:
        raise ValueError(f"The search term {term!r} has no letters or digits.")
    return sorted(set(term_tokens))


def published_between(first: date, last: date) -> Column:
    """Return a predicate that checks whether ``search_date`` is in the inclusive range."""
    # Pass bounds as strings: PySpark cannot convert a date before the year 1000, such as an open bound.
    return F.col("search_date").between(
        *(F.lit(bound.isoformat()).cast("date") for bound in (first, last))
    )


def matching_records(articles: DataFrame, term: str, published: Column) -> DataFrame:
    """Return the full records of all hits that satisfy the date predicate ``published``."""
    is_hit = contains_all_tokens(
        article_text(), tokenize_term(articles.sparkSession, term)
    )
    return filter_latest_copies(articles, published & is_hit, "search_date", *CONTENT)


def rank_top_hits(
    scored: DataFrame, limit: int, within: Sequence[str] = ()
) -> DataFrame:
    """Rank the top hits by score, rounded to six decimals so that floating-point error does not break ties."""
    ranked = top_k(scored, [F.round("score", 6).desc(), "article_id"], limit, within)
    return ranked.select(*within, "article_id", "position", "score")


def search(
    articles: DataFrame, term: str, first: date, last: date, limit: int = MAX_HITS
) -> DataFrame:
    """Return the ids of the top hits published in the inclusive range, with position and score.

    Each text is reduced to its length and term frequencies at scan time, so the text is never shuffled.
    """
    tf_columns = {
        f"tf_{i}": token
        for i, token in enumerate(tokenize_term(articles.sparkSession, term))
    }
    corpus = materialize(
        filter_latest_copies(
            articles.withColumn("tokens", tokens(article_text())),
            published_between(first, last),
            F.size("tokens").alias("length"),
            *(
                count_occurrences(F.col("tokens"), token).alias(tf)
                for tf, token in tf_columns.items()
            ),
        )
    )
    statistics = corpus.agg(
        F.count("*").alias("n_articles"),
        F.avg("length").alias("mean_length"),
        *(F.count_if(F.col(tf) > 0).alias(tf) for tf in tf_columns),
    ).first()
    n_articles = F.lit(statistics.n_articles)
    mean_length = F.lit(statistics.mean_length)
    score = sum(
        bm25(F.col(tf), F.col("length"), F.lit(statistics[tf]), n_articles, mean_length)
        for tf in tf_columns
    )
    hits = corpus.where(F.array_min(F.array(*tf_columns)) > 0)
    return rank_top_hits(hits.select("article_id", score.alias("score")), limit)
