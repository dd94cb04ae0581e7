"""Run many searches, each with its own term and date range, in one pass over the text.

Searches are matched to articles with an equi-join on the token, never a cross join.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import publication_period
from litscope.functions.records import author_name, is_complete
from litscope.functions.text import article_text, bm25, tokens
from litscope.operators.copies import filter_latest_copies
from litscope.operators.reports import PANEL_SIZES, top_labels, panel_counts
from litscope.operators.search import MAX_HITS, rank_top_hits, published_between
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize

log = logging.getLogger(__name__)

# Maximum number of distinct search tokens to inline in the query plan for pre-filtering text at scan time.
# Above this limit, only the join filters tokens.
MAX_INLINE_TOKENS = 10_000


@dataclass(frozen=True)
class SearchSet:
    """Saved searches, prepared for matching."""

    terms: DataFrame
    """One row per search and distinct token of its term."""
    dates: Column
    """Predicate for articles published between the earliest and latest date bounds of all searches."""
    vocabulary: list[str] | None
    """The distinct tokens of all terms, or None if there are too many to inline."""

    @classmethod
    def of(
        cls, searches: DataFrame, max_inline_tokens: int = MAX_INLINE_TOKENS
    ) -> "SearchSet":
        """Build a search set by tokenizing the terms. Terms without tokens (:func:`blank_terms`) match nothing."""
        if n_blank := blank_terms(searches).count():
            log.warning("Skipping %d saved searches without tokens", n_blank)
        searches = searches.withColumn("tokens", F.array_distinct(tokens("term")))
        terms = searches.select(
            "search_id",
            "min_date",
            "max_date",
            F.size("tokens").alias("n_tokens"),
            F.explode("tokens").alias("token"),
        )
        vocabulary = [
            row.token
            for row in terms.select("token").distinct().take(max_inline_tokens + 1)
        ]
        bounds = terms.agg(F.min("min_date"), F.max("max_date")).first()
        date_filter = published_between(*bounds) if vocabulary else F.lit(False)
        return cls(
            terms,
            date_filter,
            vocabulary if len(vocabulary) <= max_inline_tokens else None,
        )

    def wanted(self, token_list: Column) -> Column:
        """The list without tokens that no term has."""
        if self.vocabulary is None:
            return token_list
        return F.filter(token_list, lambda token: token.isin(self.vocabulary))

    def postings(self, documents: DataFrame) -> DataFrame:
        """Return one row per search, document in its date range and matching token, with term frequency ``tf``."""
        columns = documents.drop("tokens").columns
        exploded = documents.select(*columns, F.explode("tokens").alias("token"))
        term_frequencies = exploded.groupBy(*columns, "token").agg(
            F.count("*").alias("tf")
        )
        return lookup_join(term_frequencies, self.terms, ["token"]).where(
            _in_date_range()
        )

    def hits(self, documents: DataFrame) -> DataFrame:
        """Return one row per search and document that contains every token of the search term."""
        return (
            self.postings(documents)
            .groupBy("search_id", "n_tokens", *documents.drop("tokens").columns)
            .count()
            .where(F.col("count") == F.col("n_tokens"))
            .drop("count", "n_tokens")
        )


def blank_terms(searches: DataFrame) -> DataFrame:
    """``search_id`` and ``term`` of every search whose term has no letters or digits."""
    return searches.where(F.size(tokens("term")) == 0).select("search_id", "term")


def _in_date_range() -> Column:
    return F.col("search_date").between(F.col("min_date"), F.col("max_date"))


def match_saved_searches(articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Return all hits for each search, as ``search_id``, ``article_id`` and ``search_date``."""
    search_set = SearchSet.of(searches)
    filtered_tokens = search_set.wanted(tokens(article_text())).alias("tokens")
    return search_set.hits(
        materialize(
            filter_latest_copies(
                articles, search_set.dates, "search_date", filtered_tokens
            )
        )
    )


def _corpus_stats(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Compute the article count and mean length in each search's date range from daily aggregates."""
    daily_stats = documents.groupBy("search_date").agg(
        F.count("*").alias("n"), F.sum("length").alias("length")
    )
    return (
        searches.withColumn(
            "year", F.explode(F.sequence(F.year("min_date"), F.year("max_date")))
        )
        .join(daily_stats.withColumn("year", F.year("search_date")), "year")
        .where(_in_date_range())
        .groupBy("search_id")
        .agg(
            F.sum("n").alias("n_articles"),
            (F.sum("length") / F.sum("n")).alias("mean_length"),
        )
    )


def rank_saved_searches(
    articles: DataFrame, searches: DataFrame, limit: int = MAX_HITS
) -> DataFrame:
    """Return the top hits for each search, scored by BM25 against the articles in its own date range."""
    search_set = SearchSet.of(searches)
    documents = materialize(
        filter_latest_copies(
            articles.withColumn("all_tokens", tokens(article_text())),
            search_set.dates,
            "search_date",
            F.size("all_tokens").alias("length"),
            search_set.wanted(F.col("all_tokens")).alias("tokens"),
        )
    )
    postings = search_set.postings(documents)
    statistics = materialize(
        postings.groupBy("search_id", "token")
        .agg(F.count("*").alias("df"))
        .join(_corpus_stats(documents, searches), "search_id")
    )
    weight = bm25(
        F.col("tf"),
        F.col("length"),
        F.col("df"),
        F.col("n_articles"),
        F.col("mean_length"),
    )
    scored = (
        lookup_join(postings, statistics, ["search_id", "token"])
        .groupBy("search_id", "article_id", "n_tokens")
        .agg(F.count("*").alias("n_held"), F.sum(weight).alias("score"))
        .where(F.col("n_held") == F.col("n_tokens"))
    )
    return rank_top_hits(
        scored.select("search_id", "article_id", "score"), limit, within=["search_id"]
    )


def saved_search_dashboards(
    articles: DataFrame, searches: DataFrame, sizes: Mapping[str, int] = PANEL_SIZES
) -> DataFrame:
    """Build the month, country and author panels for each search from the complete records that match it."""
    search_set = SearchSet.of(searches)
    author_names = F.transform(
        "authors", lambda entry: author_name(entry["fore_name"], entry["last_name"])
    )
    records = materialize(
        filter_latest_copies(
            articles,
            search_set.dates & is_complete(),
            "search_date",
            search_set.wanted(tokens(article_text())).alias("tokens"),
            "country",
            publication_period(F.col("issue_date")).alias("pub_period"),
            author_names.alias("names"),
        ).where(F.size("tokens") > 0)
    )
    hits = search_set.hits(
        records.select("article_id", "search_date", "tokens")
    ).select("search_id", "article_id")
    matched = materialize(hits).join(records, "article_id")
    counts = panel_counts(
        matched,
        matched.select("search_id", F.explode("names").alias("author")),
        "search_id",
    )
    return top_labels(counts, "panel", sizes, "search_id").select(
        "search_id", "panel", "position", "label", "n"
    )
