"""Skew-resistant joins that distribute each hot key across multiple tasks.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle and no
downstream operator relies on its partitioning. Joining rows to their own aggregate, the usual case here, meets
neither condition, so hot keys are salted explicitly.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.scale.hot_keys import PIECES_PER_PARTITION, HotKeys
from litscope.scale.scratch import materialize
from litscope.scale.sizing import is_broadcastable, get_shuffle_partitions

# Target rows per salt bucket in a many-to-many join, until a group reaches the maximum bucket count.
ROWS_PER_SALT = 64

_SALT = "_strip"


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    n_partitions: int | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has one or a few rows per key.

    A lookup within the broadcast threshold is broadcast. A larger one is shuffled with the hot keys salted,
    which costs an extra scan of the join keys in ``rows``. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    ``n_partitions`` fixes the partition count of that shuffle.
    """
    if is_broadcastable(lookup):
        # Without the hint, AQE could still turn a borderline case into an unsalted shuffle join.
        return rows.join(F.broadcast(lookup), list(on), how)
    hot_keys = HotKeys.of(rows, on, n_partitions)
    return hot_keys.join(
        hot_keys.partition(rows) if n_partitions else hot_keys.scatter(rows),
        lookup,
        how,
    )


@contextmanager
def repeated_join(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Salt, repartition, sort and cache the rows once, and yield a function that joins them to a lookup table.

    An iterative job then shuffles only the lookup in each iteration. Lost cache blocks are recomputed from ``rows``.
    """
    if is_broadcastable(rows):
        yield lambda lookup: rows.join(lookup, list(on))
        return
    hot_keys = HotKeys.of(rows, on)
    cached = (
        hot_keys.partition(rows)
        .sortWithinPartitions(*hot_keys.salted_columns)
        .persist()
    )
    try:
        yield lambda lookup: hot_keys.join(cached, lookup)
    finally:
        cached.unpersist()


@contextmanager
def laid_out(rows: DataFrame, key: str, n_partitions: int) -> Iterator[DataFrame]:
    """Cache the rows partitioned and sorted by a non-skewed key, so joining or grouping on it won't reshuffle them."""
    cached = rows.repartition(n_partitions, key).sortWithinPartitions(key).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


def with_group_size(rows: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add the number of rows that share each row's non-null key.

    Equivalent to a window count, but avoids sorting an entire group in one task.
    """
    group_sizes = materialize(rows.groupBy(key).agg(F.count("*").alias(output_col)))
    return lookup_join(rows, group_sizes, [key]).select(*rows.columns, output_col)


def salted_group_join(
    left: DataFrame, right: DataFrame, key: str, size_col: str
) -> DataFrame:
    """Run a many-to-many join, salting large groups to distribute their work across all tasks.

    Both sides must have ``size_col``, the number of distinct right rows with that key. Right rows are hashed
    into salt buckets, and each left row is replicated to every bucket of its key.
    """
    n_partitions = get_shuffle_partitions(left)
    n_salts = F.least(
        F.ceil(F.col(size_col) / ROWS_PER_SALT),
        F.lit(PIECES_PER_PARTITION * n_partitions),
    ).cast("int")
    salted_left = left.where(F.col(size_col) > 0).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_right = right.withColumn(
        _SALT, F.pmod(F.hash(*right.columns), n_salts)
    ).drop(size_col)
    # Fix the partition count because AQE sizes tasks by their input, not their output.
    return (
        salted_left.repartition(n_partitions, key, _SALT)
        .hint("merge")
        .join(salted_right, [key, _SALT])
        .drop(_SALT)
    )
