"""A persistent inverted index, so that repeated searches don't have to scan the article text.

``postings`` has one row per token and article. It is hash-partitioned by token into a number of shards that
scales with the data, and each shard's files are range-partitioned by token. A token lookup therefore opens one shard
of bounded size and skips most of it. ``vocabulary`` stores document frequencies, and ``days`` stores article and
token counts per publication date. A manifest records the current build and its shard count.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litscope.files import exists
from litscope.functions.text import article_text, bm25, term_frequencies, tokens
from litscope.operators.copies import latest_copies
from litscope.operators.search import (
    MAX_HITS,
    rank_top_hits,
    published_between,
    tokenize_term,
)
from litscope.scale.hot_keys import HotKeys
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import drop_materialized, materialize
from litscope.scale.sizing import estimate_partitions, shuffles_sized_for
from litscope.schemas import empty_dataframe
from litscope.sources.manifests import Manifests
from litscope.sources.publish import write_table

# About a gigabyte of Parquet.
POSTINGS_PER_SHARD = 100_000_000

# Approximate size of a word plus a space. Only used for partition sizing.
_BYTES_PER_TOKEN = 8

_SCHEMAS = {
    "postings": "token string, article_id string, search_date date, tf bigint, article_length bigint, shard int",
    "vocabulary": "token string, df bigint",
    "days": "search_date date, n_articles bigint, n_tokens bigint",
}


def _shard(token: Column, n_shards: int) -> Column:
    return F.pmod(F.hash(token), n_shards)


def _build_postings(articles: DataFrame) -> DataFrame:
    """Materialize the term frequencies of each article's latest record as an intermediate table.

    Deduplication sorts all the text in a partition, so the input is first repartitioned based on its
    estimated token count, regardless of file layout.
    """
    texts = articles.select(
        "article_id", "received_at", "search_date", article_text().alias("text")
    )
    n_tokens = texts.agg(
        F.sum(1 + F.floor(F.octet_length("text") / _BYTES_PER_TOKEN))
    ).first()[0]
    repartitioned = HotKeys.of(
        texts, ["article_id"], estimate_partitions(texts, n_tokens)
    ).cluster(texts)
    with shuffles_sized_for(texts, n_tokens):
        return materialize(
            latest_copies(repartitioned)
            .withColumn("tokens", tokens("text"))
            .withColumn("article_length", F.size("tokens").cast("long"))
            .select(
                "article_id",
                "search_date",
                "article_length",
                F.inline(term_frequencies("tokens")),
            )
            .select(
                "token",
                "article_id",
                "search_date",
                "article_length",
                F.col("tf").cast("long"),
            )
        )


def _build_daily_stats(articles: DataFrame, postings: DataFrame) -> DataFrame:
    """Articles are counted in the catalogue, as those without tokens have no postings."""
    return (
        latest_copies(articles)
        .select("search_date", "article_id")
        .unionByName(postings.select("search_date", "tf"), allowMissingColumns=True)
        .groupBy("search_date")
        .agg(F.count("article_id").alias("n_articles"), F.sum("tf").alias("n_tokens"))
    )


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index stored as three tables under one path."""

    spark: SparkSession
    path: str

    @property
    def manifests(self) -> Manifests:
        """The manifest log of all index builds."""
        return Manifests(self.spark, self.path)

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.manifests.read()['folders'][0]}/{name}"

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self._folder(name))

    def build(
        self, articles: DataFrame, postings_per_shard: int = POSTINGS_PER_SHARD
    ) -> None:
        """Index each article's latest record. Readers use the previous build until this one is committed."""
        version = self.manifests.latest_version() + 1
        build_name = self.manifests.new_folder("build")
        folder = f"{self.path}/{build_name}"
        term_counts = _build_postings(articles)
        n_postings = term_counts.count()
        n_shards = n_postings // postings_per_shard + 1
        # Including article_id in the range partitioning keys spreads even a single token's postings across tasks.
        sharded = term_counts.withColumn("shard", _shard(F.col("token"), n_shards))
        sort_keys = "shard", "token", "search_date", "article_id"
        ordered = sharded.repartitionByRange(
            estimate_partitions(sharded, n_postings), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        postings = write_table(ordered, folder, "postings", partition_by=["shard"])
        drop_materialized(term_counts)
        with shuffles_sized_for(postings, max(n_postings, articles.count())):
            write_table(
                postings.groupBy("token").agg(F.count("*").alias("df")),
                folder,
                "vocabulary",
            )
            write_table(_build_daily_stats(articles, postings), folder, "days")
        self.manifests.commit(version, {"folders": [build_name], "n_shards": n_shards})

    def entries(self) -> DataFrame:
        """Return all postings, each with its token's document frequency ``df``."""
        postings = self._read("postings").select(
            "token", "article_id", "tf", "article_length"
        )
        n_partitions = estimate_partitions(postings, postings.count())
        return lookup_join(
            postings, self._read("vocabulary"), ["token"], n_partitions=n_partitions
        )

    def lookup(self, query_tokens: list[str]) -> DataFrame:
        """Return the postings for the given tokens. Other shards are pruned before file listing."""
        n_shards = self.manifests.read()["n_shards"]
        folder = self._folder("postings")
        shards = (
            self.spark.range(1)
            .select(*(_shard(F.lit(token), n_shards) for token in query_tokens))
            .first()
        )
        paths = [
            path
            for shard in set(shards)
            if exists(self.spark, path := f"{folder}/shard={shard}")
        ]
        reader = self.spark.read.schema(_SCHEMAS["postings"]).option("basePath", folder)
        postings = (
            reader.parquet(*paths)
            if paths
            else empty_dataframe(self.spark, _SCHEMAS["postings"])
        )
        return postings.where(F.col("token").isin(query_tokens))

    def search(
        self, term: str, first: date, last: date, limit: int = MAX_HITS
    ) -> DataFrame:
        """Search the index, returning the same hits and BM25 scores as a direct search of the indexed catalogue."""
        query_tokens = tokenize_term(self.spark, term)
        in_range = published_between(first, last)
        totals = (
            self._read("days")
            .where(in_range)
            .agg(F.sum("n_articles"), F.sum("n_tokens") / F.sum("n_articles"))
        )
        n_articles, mean_length = (
            F.lit(value).cast("double") for value in totals.first()
        )
        postings = self.lookup(query_tokens).where(in_range)
        doc_frequencies = postings.groupBy("token").agg(F.count("*").alias("df"))
        weight = bm25(
            F.col("tf"), F.col("article_length"), F.col("df"), n_articles, mean_length
        )
        # A token's postings are stored contiguously, so aggregating without repartitioning would overload a few tasks.
        n_postings = postings.count()
        article_window = Window.partitionBy("article_id")
        hits = (
            postings.join(
                F.broadcast(doc_frequencies), "token"
            )  # Safe to broadcast: one row per query token.
            .repartition(estimate_partitions(postings, n_postings), "article_id")
            .withColumns(
                {
                    "n_held": F.count("*").over(article_window),
                    "score": F.sum(weight).over(article_window),
                }
            )
            .where(
                (F.col("n_held") == len(query_tokens))
                & (F.col("token") == query_tokens[0])
            )
        )
        with shuffles_sized_for(hits, n_postings):
            return rank_top_hits(hits.select("article_id", "score"), limit)
