"""Author publication counts, rankings and affiliations. Names match exactly, so authors sharing a name are merged."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litscope.functions.text import tokens
from litscope.operators.trends import with_publication
from litscope.scale.ranking import order_by_count, top_k
from litscope.scale.scratch import materialize


def top_authors_by_country(
    pub_info: DataFrame, pub_authors: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` authors by distinct article count for each journal country."""
    counts = (
        with_publication(pub_authors, "author", pub_info, "country")
        .groupBy("country", "author")
        .agg(F.count_distinct("article_id").alias("n_articles"))
    )
    top_authors = top_k(
        counts, order_by_count("author", "n_articles"), k, within=["country"]
    )
    return top_authors.select("country", "position", "author", "n_articles")


def affiliation_history(pub_authors: DataFrame) -> DataFrame:
    """Return each author's affiliation periods, using the affiliation with the most articles in each load.

    The window functions process one row per author and load, regardless of the author's article count.
    """
    top_affiliation = F.min(F.struct(-F.col("n"), "affiliation"))["affiliation"]
    author_window = Window.partitionBy("author").orderBy("run_date")
    author_loads = (
        pub_authors.where(
            F.col("author").isNotNull() & F.col("affiliation").isNotNull()
        )
        .groupBy("author", "run_date", "affiliation")
        .agg(F.count_distinct("article_id").alias("n"))
        .groupBy("author", "run_date")
        .agg(top_affiliation.alias("affiliation"))
        .withColumns(
            {
                "moved": ~F.lag("affiliation")
                .over(author_window)
                .eqNullSafe(F.col("affiliation")),
                "load_no": F.row_number().over(author_window),
                "end_no": F.count("*").over(Window.partitionBy("author")) + 1,
            }
        )
    )
    return author_loads.where("moved").select(
        "author",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(author_window).alias("valid_to"),
        "affiliation",
        (
            F.coalesce(F.lead("load_no").over(author_window), F.col("end_no"))
            - F.col("load_no")
        ).alias("n_loads"),
    )


def affiliation_ranking(pub_authors: DataFrame) -> DataFrame:
    """Rank affiliations by distinct article count, ignoring case, whitespace and punctuation. Ties share a rank."""
    totals = materialize(
        pub_authors.where(F.col("affiliation").isNotNull())
        .groupBy(F.array_join(tokens("affiliation"), " ").alias("affiliation_key"))
        .agg(
            F.count_distinct("article_id").alias("n_articles"),
            F.count_distinct("author").alias("n_authors"),
        )
    ).where(F.col("affiliation_key") != "")
    # Counts summing to T have fewer than sqrt(2T) distinct values, which bounds the window and broadcast sizes.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("n_articles")))
    ranks = (
        totals.groupBy("n_articles")
        .count()
        .select("n_articles", (cumulative_count - F.col("count") + 1).alias("standing"))
    )
    return totals.join(F.broadcast(ranks), "n_articles").select(
        *totals.columns, "standing"
    )
