"""Topic clustering of titles and abstracts using spherical k-means (Dhillon and Modha, 2001).

Centroids are stored as a table with one row per token and joined to the texts, so the vocabulary can be any size. Rows
for the most frequent tokens are broadcast, so most of each dot product is computed locally. The rest is shuffled.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.learning.documents import (
    count_nonzero_weights,
    documents,
    build_vocabulary,
    build_tfidf_vectors,
)
from litscope.scale.joins import laid_out, lookup_join, repeated_join
from litscope.scale.ranking import top_k
from litscope.scale.scratch import drop_materialized, materialize
from litscope.scale.sizing import estimate_partitions

log = logging.getLogger(__name__)

# Number of centroid weights broadcast per iteration: 16 MB, or 131,072 tokens with 16 topics.
BROADCAST_WEIGHTS = 2**21

# Roughly this many vector entries take the same space as one standalone row.
_ENTRIES_PER_ROW = 4


def _explode_vectors(vectors: DataFrame) -> DataFrame:
    """Explode each vector into one row per ``token``, identified by its rank, with its ``weight``."""
    entries = F.inline(F.arrays_zip("ranks", "weights")).alias("token", "weight")
    return vectors.select(*vectors.drop("ranks", "weights").columns, entries)


def _compute_centroids(members: DataFrame, n_topics: int) -> DataFrame:
    """Sum each token's weight per topic, pivoted into columns named by topic number."""
    weight = F.col("weight") * F.col("copies")
    topics = range(n_topics)
    sums = (
        F.sum(F.when(F.col("topic") == topic, weight).otherwise(0.0)).alias(str(topic))
        for topic in topics
    )
    return members.groupBy("token").agg(*sums)


def _centroid_dot_products(
    joined: DataFrame, topic_cols: list[str], name: str
) -> DataFrame:
    """Compute each text's dot products with the centroids, or null if none of its tokens matched a centroid row."""
    sums = [F.sum(F.col("weight") * F.col(topic)) for topic in topic_cols]
    products = F.when(sums[0].isNotNull(), F.array(*sums))
    return joined.groupBy("text").agg(
        F.max("copies").alias("copies"), products.alias(name)
    )


def _assign_nearest_topic(
    common: DataFrame, rare: DataFrame | None, centroids: DataFrame
) -> DataFrame:
    """Assign each text its nearest ``topic`` (lowest on a tie). ``fit`` is the cosine similarity times ``copies``."""
    topic_cols = centroids.drop("token").columns
    norms = centroids.agg(
        *(F.sqrt(F.sum(F.col(topic) ** 2)) for topic in topic_cols)
    ).first()
    scored = _centroid_dot_products(common, topic_cols, "common")
    products = F.col("common")
    if rare is not None:
        scored = scored.join(
            _centroid_dot_products(rare, topic_cols, "rare")
            .drop("copies")
            .hint("merge"),
            "text",
            "left",
        )
        products = F.coalesce(
            F.zip_with("common", "rare", lambda x, y: x + y), "common", "rare"
        )
    cosines = F.zip_with(
        products, F.lit([norm or 1.0 for norm in norms]), lambda dot, norm: dot / norm
    )
    max_cosine = F.array_max("cosines")
    topic = (F.array_position("cosines", max_cosine) - 1).cast("int").alias("topic")
    scored = scored.where(products.isNotNull()).withColumn("cosines", cosines)
    return scored.select("text", topic, (max_cosine * F.col("copies")).alias("fit"))


def assign_topics(
    articles: DataFrame, n_topics: int = 16, tolerance: float = 0.005, seed: int = 1
) -> DataFrame:
    """Return the ``tokens`` and ``topic`` of every article with at least one token.

    Articles with identical tokens and counts are deduplicated into one text, weighted by the number of copies.
    Iteration stops when the relative improvement in mean cosine similarity to the centroids is at most ``tolerance``.
    Articles with no discriminative tokens are assigned to topic 0.
    """
    docs = materialize(
        documents(articles).withColumn("text", F.xxhash64(F.sort_array("tokens")))
    )
    docs = docs.where(F.size("tokens") > 0)
    unique_texts = docs.groupBy("text").agg(
        F.min("article_id").alias("article_id"), F.count("*").alias("copies")
    )
    n_documents = docs.count()
    n_common = BROADCAST_WEIGHTS // n_topics
    vocabulary = build_vocabulary(docs, n_documents)
    n_entries = count_nonzero_weights(vocabulary)
    has_rare = vocabulary.count() > n_common
    vectors = build_tfidf_vectors(docs, vocabulary, n_documents).join(
        unique_texts, "article_id"
    )
    vectors = materialize(vectors.select("text", "copies", "ranks", "weights"))
    rare = materialize(_explode_vectors(vectors).where(F.col("token") > n_common))

    seed_texts = top_k(
        vectors.select("text"), [F.xxhash64(F.lit(seed), "text")], n_topics
    )
    assignments = materialize(
        seed_texts.select("text", (F.col("position") - 1).alias("topic"))
    )
    objective = 0.0
    n_partitions = estimate_partitions(vectors, n_entries // _ENTRIES_PER_ROW)
    with laid_out(vectors, "text", n_partitions) as by_text, repeated_join(
        rare, ["token"]
    ) as join_rare:
        while True:
            members = _explode_vectors(by_text.join(assignments.hint("merge"), "text"))
            centroids = materialize(_compute_centroids(members, n_topics))
            common = _explode_vectors(by_text).join(
                F.broadcast(centroids.where(F.col("token") <= n_common)),
                "token",
                "left",
            )
            prev_assignments = assignments
            assignments = materialize(
                _assign_nearest_topic(
                    common, join_rare(centroids) if has_rare else None, centroids
                )
            )
            drop_materialized(prev_assignments, centroids)
            prev_objective, objective = (
                objective,
                assignments.agg(F.sum("fit")).first()[0] or 0.0,
            )
            log.info("Topics: cosines to the centres sum to %.1f", objective)
            if objective - prev_objective <= tolerance * objective:
                break
    drop_materialized(vectors, rare)
    doc_topics = lookup_join(
        docs, assignments, ["text"], "left", estimate_partitions(docs, n_entries)
    )
    return doc_topics.select("article_id", "tokens", "topic").fillna(0, ["topic"])


def describe_topics(assignments: DataFrame, n_tokens: int = 10) -> DataFrame:
    """Return each topic's size and the tokens most overrepresented in its articles relative to the corpus."""
    sizes = assignments.groupBy("topic").agg(F.count("*").alias("n_articles"))
    topic_rate = F.col("count") / F.col("n_articles")
    # A token has at most one row per topic in this window.
    corpus_rate = (
        F.sum("count").over(Window.partitionBy("token"))
        / assignments.agg(F.count("*")).scalar()
    )
    token_scores = (
        assignments.select(
            "topic", F.explode(F.array_distinct("tokens")).alias("token")
        )
        .groupBy("topic", "token")
        .count()
        .join(F.broadcast(sizes), "topic")  # Safe to broadcast: one row per topic.
        .withColumn("score", topic_rate * F.log(topic_rate / corpus_rate))
    )
    return (
        top_k(token_scores, [F.desc("score"), "token"], n_tokens, within=["topic"])
        .groupBy("topic", "n_articles")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "token")))["token"].alias(
                "leading_tokens"
            )
        )
    )
