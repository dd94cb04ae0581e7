"""Keyword suggestions for unlabelled articles, based on token-to-keyword association rules.

The model is a table of rules, sharded by keyword. Each shard is scored against each block of articles in one task,
so neither the token nor the keyword vocabulary has to fit in memory. A task emits only its top keywords per article.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.text import lower_case, term_frequencies
from litscope.learning.documents import documents
from litscope.operators.reports import count_by
from litscope.scale.hot_keys import HotKeys
from litscope.scale.joins import lookup_join
from litscope.scale.ranking import order_by_count, top_k
from litscope.scale.scratch import materialize
from litscope.scale.shipping import distribute_library
from litscope.scale.sizing import estimate_partitions

# Pseudocount added to each token's document frequency to down-weight rare tokens.
SMOOTHING = 3
# Number of standard errors subtracted from each joint count to discard chance co-occurrences.
CAUTION = 1.5
# Weight of the text evidence relative to the keyword prior.
EVIDENCE_WEIGHT = 0.6

# A shard and a block each take tens of megabytes in the scoring task.
RULES_PER_SHARD = 2_000_000
ARTICLES_PER_BLOCK = 50_000

# Fixed-point scale for evidence. It makes sums independent of order, so suggestions are deterministic.
_UNITS = 1e12
_SCORES = pa.schema(
    {"article_id": pa.string(), "keyword": pa.string(), "score": pa.float64()}
)


class Suggestions(NamedTuple):
    keywords: DataFrame
    """``article_id``, ``position`` and ``keyword``, ranked best first."""
    evaluation: DataFrame
    """One row with the held-out article count and the hits of the model and of the most-frequent-keywords baseline."""


def _labels() -> Column:
    keywords = F.flatten(F.array_compact("keyword_lists"))
    labels = F.array_distinct(
        F.transform(F.filter(keywords, lambda keyword: keyword != ""), lower_case)
    )
    return F.coalesce(labels, F.array()).alias("labels")


def _keyword_priors(training: DataFrame) -> DataFrame:
    """Compute the fraction of training articles labelled with each keyword."""
    prior = F.try_divide(F.count("*"), F.lit(training.count()))
    return (
        training.select(F.explode("labels").alias("keyword"))
        .groupBy("keyword")
        .agg(prior.alias("rate"))
    )


def _hashed_tokens() -> Column:
    return F.transform("tokens", lambda token: F.xxhash64(token))


def _joint_counts(docs: DataFrame) -> DataFrame:
    """Return a lower confidence bound ``n`` on the article count per ``token`` and ``keyword``, where positive.

    Token arrays are partitioned by keyword before being exploded, so pairs are counted in the task that creates them.
    """
    n_pairs = docs.agg(F.sum(F.size("labels").cast("long") * F.size("tokens"))).first()[
        0
    ]
    labelled = docs.select(F.explode("labels").alias("keyword"), "tokens")
    hot_keys = HotKeys.measure(
        labelled, ["keyword"], estimate_partitions(docs, n_pairs)
    )
    pairs = (
        hot_keys.partition(labelled)
        .withColumn("token", F.explode_outer("tokens"))
        .dropna(subset="token")
    )
    lower_bound = F.col("n") - CAUTION * F.sqrt("n")
    is_salted = hot_keys.n_salts > 1
    counts = materialize(
        count_by(pairs, *hot_keys.salted_columns, "token").where(
            is_salted | (lower_bound > 0)
        )
    )
    summed = (
        counts.where(is_salted).groupBy("token", "keyword").agg(F.sum("n").alias("n"))
    )
    return (
        counts.where(~is_salted)
        .select(*summed.columns)
        .union(summed)
        .where(lower_bound > 0)
        .withColumn("n", lower_bound)
    )


def _learn_rules(training: DataFrame, priors: DataFrame) -> DataFrame:
    """For each hashed token, find the keywords whose probability it raises, with the gain over their prior."""
    docs = materialize(
        training.select("labels", F.array_distinct(_hashed_tokens()).alias("tokens"))
    )
    doc_freqs = materialize(
        count_by(docs.select(F.explode("tokens").alias("token")), "token").toDF(
            "token", "df"
        )
    )
    joint_counts = materialize(_joint_counts(docs))
    join = partial(
        lookup_join,
        n_partitions=estimate_partitions(joint_counts, joint_counts.count()),
    )
    return (
        join(materialize(join(joint_counts, doc_freqs, ["token"])), priors, ["keyword"])
        .withColumn("gain", F.col("n") / (F.col("df") + SMOOTHING) - F.col("rate"))
        .where(F.col("gain") > 0)
        .select("token", "keyword", "rate", "gain")
    )


def _flatten_column(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return the shard's top ``k`` keywords for each article in the block, breaking ties by code point order."""
    if not len(block) or not len(shard):
        return _SCORES.empty_table()
    shard, k = shard.sort_by("keyword"), min(k, len(shard))
    rule_tokens = _flatten_column(shard, "tokens")
    priors = shard["rate"].to_numpy()
    order = np.argsort(rule_tokens, kind="stable")
    rule_tokens = rule_tokens[order]
    squared_gains = _flatten_column(shard, "gains")[order] ** 2
    keywords = shard["tokens"].combine_chunks().value_parent_indices().to_numpy()[order]

    article_tokens = _flatten_column(block, "tokens")
    tfs = _flatten_column(block, "tfs").astype(float)
    rule_ends = rule_tokens.searchsorted(article_tokens, side="right")
    n_rules = rule_ends - rule_tokens.searchsorted(article_tokens)
    offsets = np.append(
        0, block["tokens"].combine_chunks().value_lengths().to_numpy().cumsum()
    )
    top_indices = np.empty((len(block), k), dtype=int)
    top_scores = np.empty((len(block), k))
    for row, token_slice in enumerate(map(slice, offsets, offsets[1:])):
        rule_counts = n_rules[token_slice]
        matched = np.repeat(
            rule_ends[token_slice] - rule_counts.cumsum(), rule_counts
        ) + np.arange(rule_counts.sum())
        evidence = np.floor(
            np.repeat(tfs[token_slice], rule_counts) * squared_gains[matched] * _UNITS
            + 0.5
        )
        scores = priors + EVIDENCE_WEIGHT * np.sqrt(
            np.bincount(keywords[matched], evidence, len(shard)) / _UNITS
        )
        candidates = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        top_indices[row] = candidates[
            np.argsort(-scores[candidates], kind="stable")[:k]
        ]
        top_scores[row] = scores[top_indices[row]]
    ids = block["article_id"].take(np.repeat(np.arange(len(block)), k))
    return pa.table(
        [ids, shard["keyword"].take(top_indices.ravel()), top_scores.ravel()],
        schema=_SCORES,
    )


def _apply_rules(
    targets: DataFrame, rules: DataFrame, most_frequent: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` keywords per target, scoring those in ``rules`` along with the ``most_frequent`` ones."""
    spark = targets.sparkSession
    n_rules = rules.count()
    distribute_library(spark)
    n_shards = n_rules // RULES_PER_SHARD + 1
    n_blocks = max(
        targets.count() // ARTICLES_PER_BLOCK + 1,
        spark.sparkContext.defaultParallelism // n_shards,
    )
    blocks = (
        targets.select("article_id", term_frequencies(_hashed_tokens()).alias("bag"))
        .select(
            "article_id",
            F.col("bag.token").alias("tokens"),
            F.col("bag.tf").alias("tfs"),
        )
        .withColumn("block", F.pmod(F.hash("article_id"), n_blocks))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    )
    shards = (
        rules.select("keyword", "rate", F.struct("token", "gain").alias("rule"))
        .unionByName(most_frequent, allowMissingColumns=True)
        .repartition(estimate_partitions(rules, n_rules), "keyword")
        .groupBy("keyword")
        .agg(F.max("rate").alias("rate"), F.collect_list("rule").alias("rules"))
        .select(
            "keyword",
            "rate",
            F.col("rules.token").alias("tokens"),
            F.col("rules.gain").alias("gains"),
        )
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .withColumn("shard", F.pmod(F.hash("keyword"), n_shards))
    )
    # Over-partition so that two (block, shard) pairs rarely hash to the same task.
    keys = ("block", "shard")
    n_partitions = 4 * n_blocks * n_shards
    blocks, shards = (
        df.repartition(n_partitions, *keys).groupBy(*keys) for df in (blocks, shards)
    )
    scored = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _top_k_in_shard(block, shard, k),
        "article_id string, keyword string, score double",
    )
    top_keywords = top_k(
        scored, order_by_count("keyword", "score"), k, within=["article_id"]
    )
    return top_keywords.select("article_id", "position", "keyword")


def _evaluate(suggestions: DataFrame, held_out: DataFrame) -> DataFrame:
    def count_hits(prediction_col: str) -> Column:
        return F.coalesce(
            F.sum(F.size(F.array_intersect("labels", prediction_col))), F.lit(0)
        )

    return (
        suggestions.groupBy("article_id")
        .agg(F.collect_list("keyword").alias("suggested"))
        .join(held_out, "article_id")
        .agg(
            F.count("*").alias("n_held_out"),
            count_hits("suggested").alias("hits"),
            count_hits("commonest.keyword").alias("baseline_hits"),
        )
    )


def suggest_keywords(articles: DataFrame, held_out: Column, k: int = 5) -> Suggestions:
    """Suggest ``k`` keywords for every article that is unlabelled or matches ``held_out``, training on the rest."""
    docs = materialize(documents(articles, _labels()))
    is_labelled = F.size("labels") > 0
    training = docs.where(is_labelled & ~held_out)
    priors = materialize(_keyword_priors(training))
    rules = materialize(_learn_rules(training, priors))

    most_frequent = priors.orderBy(*order_by_count("keyword", "rate")).limit(k)
    targets = docs.where(~is_labelled | held_out)
    suggestions = materialize(_apply_rules(targets, rules, most_frequent, k))
    baseline = most_frequent.agg(F.collect_list(F.struct("keyword", "rate"))).scalar()
    return Suggestions(
        suggestions,
        _evaluate(
            suggestions, targets.where(is_labelled).withColumn("commonest", baseline)
        ),
    )
