"""Resolve free-text affiliations to institutions.

An institution is keyed by normalised name and city. Grouping on that key merges spelling variants
without pairwise comparison, and affiliations are deduplicated so each is parsed only once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.functions.affiliations import (
    split_affiliation,
    institution_part_index,
    name_key,
)
from litscope.operators.reports import count_by
from litscope.scale.joins import lookup_join
from litscope.scale.scratch import materialize

_INSTITUTION_KEY = ["name_key", "city_key"]


def with_institution(df: DataFrame) -> DataFrame:
    """Add the ``institution`` and ``city`` parsed from ``affiliation``, both as written and as normalised keys."""
    city_without_postcode = F.trim(
        F.regexp_replace(
            F.get("parts", F.col("place") + 1), r"(?<!\S)(?=\S*[0-9])\S+", ""
        )
    )
    return (
        df.withColumn("parts", split_affiliation("affiliation"))
        .withColumn("place", institution_part_index(F.col("parts")))
        .withColumns(
            {
                "institution": F.get("parts", "place"),
                "city": F.nullif(city_without_postcode, F.lit("")),
            }
        )
        .withColumns(
            {"name_key": name_key("institution"), "city_key": name_key("city")}
        )
        .drop("parts", "place")
    )


def affiliation_institutions(pub_authors: DataFrame) -> DataFrame:
    """Map each distinct affiliation to its ``institution`` and ``city``, using their most frequent spelling.

    An affiliation without a city is assigned to the institution of that name if there is only one.
    """
    affiliation_counts = count_by(
        pub_authors.where(F.col("affiliation").isNotNull()), "affiliation"
    )
    parsed = materialize(with_institution(affiliation_counts)).where(
        F.col("name_key") != ""
    )
    unique_city = F.when(F.min("city_key") == F.max("city_key"), F.min("city_key"))
    city_lookup = parsed.groupBy("name_key").agg(unique_city.alias("sole_city"))
    resolved = materialize(
        lookup_join(parsed, city_lookup, ["name_key"]).withColumn(
            "city_key", F.coalesce("city_key", "sole_city", F.lit(""))
        )
    )
    top_spelling = F.min(
        F.struct(F.col("city").isNull(), -F.col("n"), "institution", "city")
    )
    canonical_names = (
        resolved.groupBy(*_INSTITUTION_KEY, "institution", "city")
        .agg(F.sum("n").alias("n"))
        .groupBy(*_INSTITUTION_KEY)
        .agg(
            top_spelling["institution"].alias("institution"),
            top_spelling["city"].alias("city"),
        )
    )
    return lookup_join(
        resolved.select("affiliation", *_INSTITUTION_KEY),
        canonical_names,
        _INSTITUTION_KEY,
    ).drop(*_INSTITUTION_KEY)


def institution_counts(pub_authors: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count distinct articles, author names and affiliations for each institution in ``mapping``."""
    joined = lookup_join(
        pub_authors.select("affiliation", "article_id", "author"),
        mapping,
        ["affiliation"],
    )
    return joined.groupBy("institution", "city").agg(
        F.count_distinct("article_id").alias("n_publications"),
        F.count_distinct("author").alias("n_authors"),
        F.count_distinct("affiliation").alias("n_affiliations"),
    )
