"""Approximate counts using fixed-size sketches, where exact counts would shuffle every distinct value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators.reports import named_authors
from litscope.scale.sizing import get_shuffle_partitions


def distinct_authors(
    pub_info: DataFrame, pub_authors: DataFrame, precision_bits: int = 13
) -> DataFrame:
    """Estimate distinct author names per country and period, with subtotals (null key) and a grand total.

    Each byline is aggregated into a HyperLogLog sketch first, so it joins as one row regardless of size.
    All totals merge those sketches. The default precision gives a standard error of about 1.2%.
    """
    join_keys = ["article_id", "run_date"]
    # Hash the names because the sketch ignores empty strings.
    author_sketch = F.hll_sketch_agg(F.xxhash64("author"), precision_bits).alias(
        "names"
    )
    sketches = (
        named_authors(pub_authors)
        .groupBy(*join_keys)
        .agg(author_sketch)
        .join(
            pub_info.select(*join_keys, "country", "pub_period").distinct(), join_keys
        )
        .groupBy("country", "pub_period")
        .agg(F.hll_union_agg("names").alias("names"))
    )
    return sketches.cube("country", "pub_period").agg(
        F.hll_sketch_estimate(F.hll_union_agg("names")).alias("n_authors")
    )


def frequent_keywords(
    pub_keywords: DataFrame, min_share: float = 0.002, max_error: float = 0.001
) -> DataFrame:
    """Return keywords that account for at least ``min_share`` of all occurrences, with estimated counts.

    Counts are accurate to within ``max_error`` of all occurrences, and no keyword with a share below
    ``min_share - max_error`` is returned. A frequent-items sketch with m entries has an error of at most
    3.5/m in any row order. It is sized for ``max_error / 2``, and the threshold is lowered by the same amount.
    """
    max_items_tracked = math.ceil(7 / max_error)
    # Merge sketches in two stages so that no task receives one from every input split.
    shard = F.spark_partition_id() % get_shuffle_partitions(pub_keywords)
    sketches = (
        pub_keywords.where(F.col("keyword").isNotNull())
        .select("keyword", shard.alias("shard"))
        .groupBy("shard")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("keyword"), F.lit(max_items_tracked)
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so empty input returns no rows; a global aggregate would fail.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged.select(
            "total",
            F.inline(
                F.call_function(
                    "approx_top_k_estimate", F.col("sketch"), F.lit(max_items_tracked)
                )
            ),
        )
        .where(F.col("count") >= F.col("total") * (min_share - max_error / 2))
        .select(F.col("item").alias("keyword"), F.col("count").alias("n"))
    )
