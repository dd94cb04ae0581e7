"""Monthly trends in publications, keywords and authors.

All metrics count distinct articles or authors, so duplicate rows do not affect them. Window functions run
only over monthly aggregates, whose size is bounded by the number of calendar months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.functions.dates import month_index, month_start
from litscope.scale.joins import lookup_join
from litscope.scale.ranking import top_k


def with_publication(
    df: DataFrame, label: str, pub_info: DataFrame, *columns: str
) -> DataFrame:
    """Join each non-null author or keyword to its article's non-null ``columns`` from the same load."""
    join_keys = ["article_id", "run_date"]
    publications = pub_info.select(*join_keys, *columns).dropna().distinct()
    return lookup_join(
        df.select(*join_keys, label).where(F.col(label).isNotNull()),
        publications,
        join_keys,
    )


def country_month_trend(pub_info: DataFrame, moving_months: int = 3) -> DataFrame:
    """Count articles per country and month, zero-filling gaps, with running total, moving average and share."""
    by_country = Window.partitionBy("country").orderBy("month")
    monthly_counts = (
        pub_info.where(F.col("pub_month").isNotNull())
        .groupBy("country", month_index("pub_month").alias("month"))
        .agg(F.count_distinct("article_id").alias("n"))
        .withColumn(
            "last_empty",
            F.coalesce(F.lead("month").over(by_country) - 1, F.col("month")),
        )
    )
    gap_filled = monthly_counts.select(
        "country",
        "n",
        F.posexplode(F.sequence("month", "last_empty")).alias("months_on", "month"),
    ).withColumn("n", F.when(F.col("months_on") == 0, F.col("n")).otherwise(0))
    return gap_filled.select(
        "country",
        month_start(F.col("month")).alias("pub_month"),
        "n",
        F.sum("n").over(by_country).alias("running_n"),
        F.avg("n")
        .over(by_country.rowsBetween(1 - moving_months, 0))
        .alias("moving_mean"),
        F.try_divide("n", F.sum("n").over(Window.partitionBy("month"))).alias("share"),
    )


def forecast_country_volume(pub_info: DataFrame, months_ahead: int = 3) -> DataFrame:
    """Forecast each country's monthly article count with a least-squares linear trend, clipped at 0.

    The fit runs from the earliest publication month to the month of the last load. Empty months
    count as 0 and add nothing to the sums, so they need no rows.
    """
    month_range = pub_info.agg(
        month_index(F.min("pub_month")), month_index(F.max("run_date"))
    ).first()
    first, last = (F.lit(month).cast("int") for month in month_range)
    n_months = (last - first + 1).cast("double")
    midpoint = (first + last) / 2
    month = month_index("pub_month")
    monthly_counts = pub_info.groupBy("country", month.alias("month")).agg(
        F.count_distinct(F.when(month <= last, F.col("article_id"))).alias("n")
    )
    squared_deviations = n_months * (n_months * n_months - 1) / 12
    coefficients = monthly_counts.groupBy("country").agg(
        F.try_divide(F.sum("n"), n_months).alias("level"),
        F.try_divide(
            F.sum((F.col("month") - midpoint) * F.col("n")), squared_deviations
        ).alias("slope"),
    )
    prediction = F.col("level") + F.coalesce("slope", F.lit(0.0)) * (
        F.col("month") - midpoint
    )
    return (
        coefficients.where(n_months >= 2)
        .withColumn("month", F.explode(F.sequence(last + 1, last + months_ahead)))
        .select(
            "country",
            month_start(F.col("month")).alias("pub_month"),
            F.greatest(F.round(prediction, 6), F.lit(0.0)).alias("forecast"),
        )
    )


def rising_keywords(
    pub_info: DataFrame, pub_keywords: DataFrame, k: int = 20
) -> DataFrame:
    """Return each month's top ``k`` keywords by month-over-month growth in article count."""
    previous_month = Window.partitionBy("keyword").orderBy("month").rangeBetween(-1, -1)
    growing = (
        with_publication(pub_keywords, "keyword", pub_info, "pub_month")
        .groupBy("keyword", month_index("pub_month").alias("month"))
        .agg(F.count_distinct("article_id").alias("n"))
        .withColumn("n_before", F.coalesce(F.sum("n").over(previous_month), F.lit(0)))
        .where(F.col("n") > F.col("n_before"))
        .withColumn("growth", (F.col("n") + 1) / (F.col("n_before") + 1))
    )
    return top_k(
        growing, [F.desc("growth"), F.desc("n"), "keyword"], k, within=["month"]
    ).select(
        month_start(F.col("month")).alias("pub_month"),
        "position",
        "keyword",
        "n",
        "n_before",
        "growth",
    )


def author_cohorts(pub_info: DataFrame, pub_authors: DataFrame) -> DataFrame:
    """Group authors into cohorts by first publication month, and compute monthly active counts and retention."""
    active_months = (
        with_publication(pub_authors, "author", pub_info, "pub_month")
        .select("author", month_index("pub_month").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("author")))
    )
    cohort_size = F.max("n_active").over(Window.partitionBy("cohort"))
    return (
        active_months.groupBy("cohort", "month")
        .agg(F.count("*").alias("n_active"))
        .select(
            month_start(F.col("cohort")).alias("cohort_month"),
            (F.col("month") - F.col("cohort")).alias("months_since"),
            "n_active",
            (F.col("n_active") / cohort_size).alias("retention"),
        )
    )
