"""The four standard reports and the dashboard built from them.

All reports count stored rows, including duplicates, and match labels exactly.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litscope.scale.joins import with_group_size
from litscope.scale.ranking import order_by_count, top_k, with_position

# Row limits for the dashboard panels and top-k reports.
PANEL_SIZES = {"month": 13, "country": 11, "author": 3}
TOP_AUTHORS = 10
TOP_KEYWORDS = 20


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``n``. Partial aggregation before the shuffle prevents skew from hot keys."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def unpivot_labels(
    df: DataFrame, category_col: str, columns: Mapping[str, str], *carry: str
) -> DataFrame:
    """Unpivot the non-null values of several columns into ``label``, so that one scan can count them all.

    ``columns`` maps each output value of ``category_col`` to the source column of its labels.
    """
    entries = (
        F.struct(F.lit(name).alias(category_col), F.col(col).alias("label"))
        for name, col in columns.items()
    )
    return df.select(F.inline(F.array(*entries)), *carry).where(
        F.col("label").isNotNull()
    )


def _rank_counts(counts: DataFrame, label: str, *within: str) -> DataFrame:
    """Rank country or period counts, whose cardinality stays low regardless of input size."""
    return counts.withColumn(
        "position",
        F.row_number().over(
            Window.partitionBy(*within).orderBy(*order_by_count(label))
        ),
    )


def pubs_by_country(pub_info: DataFrame) -> DataFrame:
    """Rank journal countries by publication count, with each country's fraction of the total."""
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return _rank_counts(
        count_by(pub_info, "country").withColumn("share", share), "country"
    )


def pubs_by_month(pub_info: DataFrame) -> DataFrame:
    """Rank publication periods by publication count, not chronologically."""
    return _rank_counts(count_by(pub_info, "pub_period"), "pub_period")


def load_period_counts(pub_info: DataFrame) -> DataFrame:
    """Rank publication periods by publication count within each load."""
    return _rank_counts(
        count_by(pub_info, "run_date", "pub_period"), "pub_period", "run_date"
    )


def with_country_count(pub_info: DataFrame) -> DataFrame:
    """Add ``n``, the number of publications from each row's country."""
    return with_group_size(pub_info, "country", "n")


def named_authors(pub_authors: DataFrame) -> DataFrame:
    """Return the author rows that have a full name."""
    return pub_authors.where(F.col("author").isNotNull())


def author_counts(pub_authors: DataFrame) -> DataFrame:
    """Rank all authors by authorship count, each with their first affiliation in code point order."""
    totals = (
        named_authors(pub_authors)
        .groupBy("author")
        .agg(F.count("*").alias("n"), F.min("affiliation").alias("affiliation"))
    )
    return with_position(totals, order_by_count("author")).select(
        "author", "n", "position", "affiliation"
    )


def top_authors(pub_authors: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Return the first ``k`` rows of :func:`author_counts`.

    Affiliations are looked up only for the top ``k`` authors. Keeping one per author while counting would turn
    the hash aggregation into a sort of the whole table.
    """
    top_counts = top_k(
        count_by(named_authors(pub_authors), "author"), order_by_count("author"), k
    )
    return (
        pub_authors.join(
            F.broadcast(top_counts), "author"
        )  # The broadcast side has at most k rows.
        .groupBy("author", "position", "n")
        .agg(F.min("affiliation").alias("affiliation"))
    )


def keyword_counts(pub_keywords: DataFrame) -> DataFrame:
    """Count occurrences per keyword. Rows without a keyword appear as one null keyword with count 0."""
    return pub_keywords.groupBy("keyword").agg(F.count("keyword").alias("n"))


def top_keywords(pub_keywords: DataFrame, k: int = TOP_KEYWORDS) -> DataFrame:
    """Return the ``k`` most frequent keywords."""
    return top_k(keyword_counts(pub_keywords), order_by_count("keyword"), k).select(
        "position", "keyword", "n"
    )


def dashboard_panels(
    months: DataFrame,
    countries: DataFrame,
    authors: DataFrame,
    sizes: Mapping[str, int] = PANEL_SIZES,
) -> DataFrame:
    """Union the top rows of the month, country and author reports. ``detail`` is an author's affiliation."""

    def build_panel(
        name: str, report: DataFrame, label: str, detail: Column
    ) -> DataFrame:
        return report.where(F.col("position") <= sizes[name]).select(
            F.lit(name).alias("panel"),
            "position",
            F.col(label).alias("label"),
            "n",
            detail.alias("detail"),
        )

    no_detail = F.lit(None).cast("string")
    panels = [
        build_panel("month", months, "pub_period", no_detail),
        build_panel("country", countries, "country", no_detail),
        build_panel("author", authors, "author", F.col("affiliation")),
    ]
    return reduce(DataFrame.unionByName, panels)


def dashboard(
    pub_info: DataFrame, pub_authors: DataFrame, sizes: Mapping[str, int] = PANEL_SIZES
) -> DataFrame:
    """Build the three dashboard panels over the full history."""
    authors = top_authors(pub_authors, sizes["author"])
    return dashboard_panels(
        pubs_by_month(pub_info), pubs_by_country(pub_info), authors, sizes
    )


def panel_counts(
    pub_info: DataFrame, pub_authors: DataFrame, group_col: str
) -> DataFrame:
    """Count rows per ``group_col``, ``panel`` and ``label`` as ``n``."""
    labels = unpivot_labels(
        pub_info, "panel", {"month": "pub_period", "country": "country"}, group_col
    ).unionByName(unpivot_labels(pub_authors, "panel", {"author": "author"}, group_col))
    return count_by(labels, group_col, "panel", "label")


def top_labels(
    counts: DataFrame, category_col: str, sizes: Mapping[str, int], *within: str
) -> DataFrame:
    """Rank the most frequent labels per category. ``sizes`` maps each ``category_col`` value to its row limit."""
    limit = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col(category_col)
    ]
    ranked = top_k(
        counts, order_by_count("label"), max(sizes.values()), [*within, category_col]
    )
    return ranked.where(F.col("position") <= limit)


def dashboard_history(
    pub_info: DataFrame, pub_authors: DataFrame, sizes: Mapping[str, int] = PANEL_SIZES
) -> DataFrame:
    """Return a dashboard snapshot as of each load, with each label's position at the previous load.

    Running totals never decrease, so any label in a snapshot must have been in the top k of the labels
    updated in the load that last changed its total. Only those candidates are forward-filled to later
    dates, which avoids a cross join of all labels with all dates.
    """
    by_label = Window.partitionBy("panel", "label").orderBy("run_date")
    running_totals = panel_counts(pub_info, pub_authors, "run_date").select(
        "panel",
        "label",
        F.sum("n").over(by_label).alias("n"),
        F.col("run_date").alias("since"),
        F.lead("run_date").over(by_label).alias("until"),
    )
    load_dates = pub_info.agg(F.sort_array(F.collect_set("run_date"))).scalar()
    forward_filled = (
        top_labels(running_totals, "panel", sizes, "since")
        .withColumn("load_dates", load_dates)
        .select(
            "panel",
            "label",
            "n",
            "since",
            "until",
            F.posexplode("load_dates").alias("load_no", "run_date"),
        )
        .where(F.col("run_date") >= F.col("since"))
        .where(F.col("until").isNull() | (F.col("run_date") < F.col("until")))
    )
    in_previous_snapshot = F.lag("load_no").over(by_label) == F.col("load_no") - 1
    return top_labels(forward_filled, "panel", sizes, "run_date").select(
        "run_date",
        "panel",
        "position",
        "label",
        "n",
        F.when(in_previous_snapshot, F.lag("position").over(by_label)).alias(
            "previous_position"
        ),
    )
