"""Rule-based entity resolution that clusters byline entries by person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.functions.records import last_affiliation
from litscope.functions.text import digest, lower_case
from litscope.operators.copies import latest_copies
from litscope.operators.normalize import author_entries
from litscope.operators.reports import TOP_AUTHORS
from litscope.scale.components import connected_components, with_component
from litscope.scale.joins import lookup_join
from litscope.scale.ranking import top_k
from litscope.scale.scratch import materialize


def personal_entries(articles: DataFrame) -> DataFrame:
    """Return byline entries with a non-null last name from each article's latest copy."""
    return author_entries(latest_copies(articles)).where(F.col("last_name").isNotNull())


def _match_key_digests() -> Column:
    """Build the array of hashed match keys that can link an entry to others."""
    last_name = lower_case("last_name").alias("last_name")
    initial = lower_case(F.substring("fore_name", 1, 1)).alias("initial")
    affiliations = F.filter(
        "affiliations",
        lambda affiliation: (affiliation != "") & (F.col("fore_name") != ""),
    )
    affiliation_keys = F.transform(
        affiliations,
        lambda affiliation: digest(last_name, initial, affiliation.alias("place")),
    )
    identifier_key = F.when(F.col("identifier") != "", digest("identifier"))
    return F.array_compact(
        F.array_prepend(F.coalesce(affiliation_keys, F.array()), identifier_key)
    )


def identity_clusters(articles: DataFrame) -> DataFrame:
    """Return each byline entry with the first entry and size of its identity cluster.

    Entries match if they share an identifier, or a last name, initial and affiliation. Matches are
    transitive, and each connected component is one person. The graph's nodes are match keys, connected
    when they occur in the same entry, which avoids pairing up entries that share a key.
    """
    representative_key = F.coalesce(
        F.get("marks", 0), digest("article_id", "author_no")
    )
    entries = materialize(
        personal_entries(articles).select(
            "article_id", "author_no", _match_key_digests().alias("marks")
        )
    )
    entries = entries.withColumn("mark", representative_key)
    components = connected_components(entries.select("mark", F.explode("marks")))
    clustered_entries = materialize(
        with_component(entries.drop("marks"), "mark", components).drop("mark")
    )
    clusters = clustered_entries.groupBy("component").agg(
        F.min(F.struct("article_id", "author_no")).alias("first"),
        F.count("*").alias("n_entries"),
    )
    return lookup_join(clustered_entries, clusters, ["component"]).select(
        "article_id",
        "author_no",
        F.col("first.article_id").alias("first_article_id"),
        F.col("first.author_no").alias("first_author_no"),
        "n_entries",
    )


def top_persons(articles: DataFrame, k: int = TOP_AUTHORS) -> DataFrame:
    """Return the top ``k`` resolved authors by article count, with the name and affiliation from their first entry."""
    counts = (
        identity_clusters(articles)
        .groupBy("first_article_id", "first_author_no")
        .agg(F.count_distinct("article_id"))
        .toDF("article_id", "author_no", "n_articles")
    )
    top_authors = materialize(
        top_k(counts, [F.desc("n_articles"), "article_id", "author_no"], k)
    )
    matched_articles = articles.join(
        F.broadcast(top_authors), "article_id", "semi"
    )  # Broadcasts at most k rows.
    return (
        personal_entries(matched_articles)
        .join(F.broadcast(top_authors), ["article_id", "author_no"])
        .withColumn("affiliation", last_affiliation("affiliations"))
        .select("position", "fore_name", "last_name", "affiliation", "n_articles")
    )
