"""Approximate nearest neighbours by TF-IDF cosine similarity, with cost linear in the number of articles.

Each iteration computes a weighted MinHash signature per article. A token is sampled with probability equal to its
share of the vector's squared norm, so similar articles tend to get the same signature. Articles are sorted by signature
and split into blocks, so large buckets are split and no article is dropped. Similarities within a block are exact.
The search repeats with new seeds until the neighbours stop improving.
"""

import logging
from collections.abc import Iterator
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.learning.documents import (
    count_nonzero_weights,
    documents,
    build_vocabulary,
    build_tfidf_vectors,
)
from litscope.scale.hot_keys import HotKeys
from litscope.scale.ranking import top_k
from litscope.scale.scratch import drop_materialized, materialize
from litscope.scale.shipping import distribute_library
from litscope.scale.sizing import estimate_partitions, get_shuffle_partitions

log = logging.getLogger(__name__)

_N_MINHASHES = 3
# For tokens in at most this many articles of a block, sparse accumulation is faster than matrix multiplication.
_SPARSE_DOC_FREQ_THRESHOLD = 32
_TOKEN_BATCH_SIZE = 2048
_NEIGHBOURS_SCHEMA = "article_id string, related_id string, similarity double"


class _IdfLookup(NamedTuple):
    """IDF lookup by token rank, so vectors can be shuffled as ranks and term frequencies, without their weights.

    It has one entry per distinct document frequency, so its size is at most sqrt(2 * number of nonzero weights).
    """

    last_ranks: np.ndarray
    values: np.ndarray


def _build_idf_lookup(vocabulary: DataFrame, n_documents: int) -> _IdfLookup:
    rank_bounds = (
        vocabulary.groupBy("df")
        .agg(F.max("rank").alias("rank"))
        .select("rank", "df")
        .collect()
    )
    last_ranks, doc_freqs = np.array(sorted(rank_bounds), dtype=int).reshape(-1, 2).T
    return _IdfLookup(last_ranks, np.log(n_documents / doc_freqs))


def _weighted_minhash(seed: int) -> Column:
    """Sample the token that minimises a hash-derived exponential variate divided by the token's squared weight."""

    def hash_token(token: Column, weight: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), token), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.log(uniform) / (weight * weight)).alias("time"), token.alias("token")
        )

    return F.array_min(F.zip_with("tokens", "weights", hash_token))["token"]


def _sparse_products(
    n_rows: int, rows: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute dot products between distinct rows by pairing entries that share a token. Requires token-sorted input."""
    products = np.zeros(n_rows * n_rows)
    run_ends = tokens.searchsorted(tokens, side="right")
    left = right = np.arange(len(tokens))
    while len(left):
        has_next = right + 1 < run_ends[left]
        left, right = left[has_next], right[has_next] + 1
        np.add.at(
            products, rows[left] * n_rows + rows[right], weights[left] * weights[right]
        )
    partial_products = products.reshape(n_rows, n_rows)
    return partial_products + partial_products.T


def _dense_products(
    n_rows: int, rows: np.ndarray, tokens: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute dot products between all rows using batched dense matrices with one column per token."""
    unique_tokens, columns = np.unique(tokens, return_inverse=True)
    products = np.zeros((n_rows, n_rows))
    for start in range(0, len(unique_tokens), _TOKEN_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _TOKEN_BATCH_SIZE)
        dense = np.zeros((n_rows, min(_TOKEN_BATCH_SIZE, len(unique_tokens) - start)))
        dense[rows[in_batch], columns[in_batch] - start] = weights[in_batch]
        products += dense @ dense.T
    return products


def _cosine_similarities(block: pa.RecordBatch, rarities: _IdfLookup) -> np.ndarray:
    """Return the cosine similarity matrix for the articles in a block, with the diagonal set to zero."""
    columns = (
        block["ranks"].value_parent_indices(),
        block["ranks"].flatten(),
        block["tfs"].flatten(),
    )
    order = np.argsort(columns[1].to_numpy())
    rows, tokens, tfs = (column.to_numpy()[order] for column in columns)
    weights = tfs * rarities.values[rarities.last_ranks.searchsorted(tokens)]
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    is_rare = (
        tokens.searchsorted(tokens, side="right") - tokens.searchsorted(tokens)
        <= _SPARSE_DOC_FREQ_THRESHOLD
    )
    cosines = _sparse_products(
        len(block), rows[is_rare], tokens[is_rare], weights[is_rare]
    )
    cosines += _dense_products(
        len(block), rows[~is_rare], tokens[~is_rare], weights[~is_rare]
    )
    np.fill_diagonal(cosines, 0)
    return np.minimum(cosines, 1)


def _top_k_in_block(
    block: pa.RecordBatch, rarities: _IdfLookup, k: int
) -> pa.RecordBatch:
    cosines = _cosine_similarities(block, rarities)
    ids = block["article_id"]
    top_indices = np.argpartition(-cosines, min(k, len(block) - 1), axis=1)[:, :k]
    rows = np.repeat(np.arange(len(block)), top_indices.shape[1])
    columns = top_indices.ravel()
    pairs = {
        "article_id": ids.take(rows),
        "related_id": ids.take(columns),
        "similarity": cosines[rows, columns],
    }
    return pa.record_batch(pairs).filter(cosines[rows, columns] > 0)


def _search_blocks(
    rarities: _IdfLookup, k: int, block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in np.array_split(np.arange(len(batch)), -(-len(batch) // block_rows)):
            yield _top_k_in_block(batch.take(rows), rarities, k)


def _partition_by_minhash(
    vectors: DataFrame, iteration: int, n_buckets: int, n_partitions: int
) -> DataFrame:
    signature = F.array(
        *(_weighted_minhash(iteration * _N_MINHASHES + i) for i in range(_N_MINHASHES))
    )
    bucket = F.pmod(F.col("draws")[0], F.lit(n_buckets))
    bucketed = vectors.withColumn("draws", signature).withColumn("lot", bucket)
    hot_keys = HotKeys.of(bucketed, ["lot"], n_partitions)
    sort_keys = ("lot", "draws", "article_id")
    # Salting separates similar articles, increasingly so with more tasks. Range-partition if extra tasks are needed.
    use_ranges = hot_keys.tiers and n_partitions > get_shuffle_partitions(bucketed)
    partitioned = (
        bucketed.repartitionByRange(n_partitions, *sort_keys)
        if use_ranges
        else hot_keys.cluster(bucketed)
    )
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "article_id", "ranks", "tfs"
    )


def related_articles(
    articles: DataFrame, k: int = 5, tolerance: float = 0.01, block_rows: int = 1024
) -> DataFrame:
    """Return up to ``k`` similar articles per article, with their exact cosine similarity.

    The search stops when an iteration's relative improvement in total similarity is at most ``tolerance``.
    ``block_rows`` bounds memory use per task; smaller blocks need more iterations.
    """
    distribute_library(articles.sparkSession)
    docs = materialize(documents(articles))
    n_documents = docs.count()
    vocabulary = build_vocabulary(docs, n_documents)
    vectors = materialize(build_tfidf_vectors(docs, vocabulary, n_documents))
    search = partial(
        _search_blocks, _build_idf_lookup(vocabulary, n_documents), k, block_rows
    )
    n_vectors = vectors.count()
    n_partitions = estimate_partitions(vectors, count_nonzero_weights(vocabulary))
    drop_materialized(docs, vocabulary)
    best, total = None, 0.0
    for iteration in count():
        pairs = _partition_by_minhash(
            vectors, iteration, n_vectors // block_rows + 1, n_partitions
        ).mapInArrow(search, _NEIGHBOURS_SCHEMA)
        if best is not None:
            pairs = pairs.unionByName(best.drop("position"))
        pairs = pairs.repartition(
            estimate_partitions(pairs, 2 * k * n_vectors), "article_id"
        )
        # Deduplicate by id pair, since a recomputed similarity may differ by floating-point error.
        deduped = pairs.groupBy("article_id", "related_id").agg(
            F.max("similarity").alias("similarity")
        )
        previous = best
        best = materialize(
            top_k(
                deduped, [F.desc("similarity"), "related_id"], k, within=["article_id"]
            )
        )
        drop_materialized(previous)
        prev_total = total
        total = best.agg(F.sum("similarity")).first()[0] or 0.0
        log.info(
            "Related articles: similarities sum to %.1f after pass %d",
            total,
            iteration + 1,
        )
        if total - prev_total <= tolerance * total:
            return best.select("article_id", "related_id", "position", "similarity")
