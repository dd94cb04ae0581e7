"""Hot key detection and salting to mitigate data skew."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.scale.sizing import is_broadcastable, get_shuffle_partitions

# Salt buckets are hash-partitioned, so the load is only balanced with several buckets per partition.
PIECES_PER_PARTITION = 4

_SALT = "_salt"
# Spark's limit on the number of entries in a frequent-items sketch.
_MAX_TRACKED_KEYS = 1_000_000


def _estimate_top_key_counts(keys: DataFrame, k: int) -> dict[int | None, int]:
    """Estimate row counts for the top ``k`` values of ``key``, with the total row count under ``None``.

    Estimates are within 1/k of the total. A sketch of m entries has an error of at most 3.5/m of its
    row count, and reports every key whose count is at least twice that bound.
    """
    sketch_size = min(7 * k, _MAX_TRACKED_KEYS)
    sketches = (
        keys.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("key"), F.lit(sketch_size)
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(min(k, sketch_size))
    )
    frequent_items = F.filter(
        top_items, lambda entry: entry["count"] * k >= F.col("total")
    )
    total_entry = F.struct(
        F.lit(None).cast("long").alias("item"), F.col("total").alias("count")
    )
    counts = (
        sketches.select(F.inline(F.concat(frequent_items, F.array(total_entry))))
        .groupBy("item")
        .sum("count")
    )
    return dict(
        counts.orderBy(F.desc("sum(count)"), F.asc_nulls_first("item")).take(k + 1)
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys that each have more rows than an average shuffle partition.

    There are fewer hot keys than partitions and only their hashes are stored, so the list stays
    small regardless of data size. A hash collision only causes an extra key to be salted.
    """

    columns: Sequence[str]
    tiers: Mapping[int, Sequence[int]]
    """Key hashes grouped by salt count, a power of two proportional to the key's row count."""
    n_partitions: int | None = None
    """Target partition count. Defaults to the session's shuffle partition count."""

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], n_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys, skipping detection if the DataFrame is small enough to broadcast."""
        return (
            cls(columns, {}, n_partitions)
            if is_broadcastable(df)
            else cls.measure(df, columns, n_partitions)
        )

    @classmethod
    def measure(
        cls, df: DataFrame, columns: Sequence[str], n_partitions: int | None = None
    ) -> "HotKeys":
        """Detect hot keys in one pass over the key columns, shuffling one sketch per task instead of the keys."""
        n_partitions = n_partitions or get_shuffle_partitions(df)
        counts = _estimate_top_key_counts(
            df.select(F.xxhash64(*columns).alias("key")), 2 * n_partitions
        )
        avg_partition_rows = counts.pop(None, 0) / n_partitions
        tiers = defaultdict(list)
        for key_hash, count in counts.items():
            if count > avg_partition_rows:
                tiers[
                    2
                    ** math.ceil(
                        math.log2(count / avg_partition_rows * PIECES_PER_PARTITION)
                    )
                ].append(key_hash)
        return cls(columns, dict(tiers), n_partitions)

    @property
    def n_salts(self) -> Column:
        """The number of salt buckets for a row's key; 1 unless the key is hot."""
        key_hash = F.xxhash64(*self.columns)
        return F.coalesce(
            *(
                F.when(key_hash.isin(hashes), n_salts)
                for n_salts, hashes in self.tiers.items()
            ),
            F.lit(1),
        )

    @property
    def salted_columns(self) -> list[str]:
        """The partitioning and join keys for salted rows."""
        return [*self.columns, _SALT] if self.tiers else list(self.columns)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's salt buckets.

        Hashing the partition ID spreads out duplicate rows. Unlike a random salt, this doesn't depend on
        row order, so a retried task assigns the same salts as the first attempt.
        """
        if not self.tiers:
            return df
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        return df.withColumn(
            _SALT, F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), self.n_salts)
        )

    def partition(self, df: DataFrame) -> DataFrame:
        """Salt the rows and repartition by key and salt."""
        return self.scatter(df).repartition(
            self.n_partitions or get_shuffle_partitions(df), *self.salted_columns
        )

    def cluster(self, df: DataFrame) -> DataFrame:
        """Cluster rows by key for a partitioned write: one file for most keys, several for a hot key."""
        return self.partition(df).drop(_SALT)

    def join(
        self, salted_df: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join salted rows to a lookup table, replicating each lookup row for every salt of its key."""
        if self.tiers:
            lookup = lookup.withColumn(
                _SALT, F.explode(F.sequence(F.lit(0), self.n_salts - 1))
            )
        return salted_df.join(lookup, self.salted_columns, how).drop(_SALT)
