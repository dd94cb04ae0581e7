"""Convert rows from the legacy, title-keyed database to the store's table schemas."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.dates import parse_month
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize
from litscope.scale.sieve import prefilter_by_keys
from litscope.schemas import Tables


def normalize_period(pub_date: Column) -> Column:
    """``yyyy-MM`` for a month written as ``2021-3`` or ``2021-03-01 00:00:00``; other labels stay."""
    padded = F.regexp_replace(pub_date, r"\A([0-9]{4})-([1-9])\z", "$1-0$2")
    return F.regexp_replace(
        padded, r"\A([0-9]{4}-(?:0[1-9]|1[0-2]))-01 00:00:00\z", "$1"
    )


def strip_quotes(text: Column) -> Column:
    """Strip one enclosing pair of matching quotes, returning null if the result is empty."""
    return F.nullif(
        F.regexp_replace(text, r"""(?s)\A(['"])(.*)\1\z""", "$2"), F.lit("")
    )


def unambiguous_titles(articles: DataFrame) -> DataFrame:
    """Return titles that map to exactly one article across all copies, with that article's id."""
    return (
        articles.where(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            F.min("article_id").alias("article_id"),
            F.max("article_id").alias("last_id"),
        )
        .where(F.col("article_id") == F.col("last_id"))
        .drop("last_id")
    )


def migrated_rows(old: Tables, articles: DataFrame) -> Tables:
    """Return one migrated row per legacy row. ``article_id`` is null if the title is unmatched or ambiguous."""
    old_titles = reduce(DataFrame.union, old.map(lambda df: df.select("title")))
    title_lookup = materialize(
        unambiguous_titles(prefilter_by_keys(articles, old_titles, ["title"]))
    )
    period = normalize_period(F.col("pub_date"))
    cleaned_tables = Tables(
        old.pub_info.select(
            "title",
            "abstract",
            "country",
            period.alias("pub_period"),
            parse_month(period).alias("pub_month"),
        ),
        old.pub_authors.select(
            "title",
            "author",
            strip_quotes(F.col("affiliation_info")).alias("affiliation"),
        ),
        old.pub_keywords,
    )
    return cleaned_tables.map(
        lambda df: lookup_join(df, title_lookup, ["title"], "left")
    )
