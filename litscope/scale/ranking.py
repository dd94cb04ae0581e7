"""Row numbering, top-k and lead/lag without sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litscope.scale.joins import HotKeys
from litscope.scale.scratch import materialize

Order = Sequence[Column | str]


def order_by_count(label_col: str, count_col: str = "n") -> list[Column]:
    """Return the sort order for all reports: count descending, ties broken by label in code point order."""
    return [F.desc(count_col), F.asc_nulls_last(label_col)]


def with_position(
    df: DataFrame, order_by: Order, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``, restarting for each non-null key of ``within``.

    To scale to any input size, the rows are range-partitioned and sorted. Each partition numbers its own
    rows, then offsets them by the row counts of the preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    keys = [*within, "_slice"]
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy("_slice")
    )
    offsets = (
        sorted_df.groupBy(*keys)
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*keys, (cumulative_count - F.col("_last")).alias("_shift"))
    )
    if not within:
        offsets = F.broadcast(offsets)  # One row per shuffle partition.
    position = F.col("_place") + F.col("_shift")
    return sorted_df.join(offsets, keys).select(*df.columns, position.alias("position"))


def top_k(
    df: DataFrame, order_by: Order, k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or for each key of ``within``, numbered in ``position``.

    Up to the window group limit threshold, Spark keeps only ``k`` rows per group in each task before the
    shuffle. A larger ``k`` falls back to :func:`with_position`.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        top_df = with_position(df, order_by, within).where(F.col("position") <= k)
        return top_df.withColumn("position", F.col("position").cast("int"))
    if not within:
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= k)


def with_neighbour(
    df: DataFrame, key: str, order_by: str, value_col: str, offset: int
) -> DataFrame:
    """Add each row's ``position`` within its key, and the value ``offset`` rows ahead as ``neighbour``.

    Non-skewed keys use a window function. Hot keys use :func:`with_position` and a self-join.
    """
    hot_keys = HotKeys.of(df, [key])
    window = Window.partitionBy(key).orderBy(order_by)
    non_skewed_df = df.where(hot_keys.n_salts == 1).withColumns(
        {
            "position": F.row_number().over(window).cast("long"),
            "neighbour": F.lead(value_col, offset).over(window),
        }
    )
    if not hot_keys.tiers:
        return non_skewed_df
    skewed_df = with_position(df.where(hot_keys.n_salts > 1), [order_by], within=[key])
    lead_df = skewed_df.select(
        key,
        (F.col("position") - offset).alias("position"),
        F.col(value_col).alias("neighbour"),
    )
    return non_skewed_df.unionByName(skewed_df.join(lead_df, [key, "position"], "left"))
