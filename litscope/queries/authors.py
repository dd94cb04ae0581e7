"""Queries on authors, affiliations and co-authorship."""

from pyspark.sql import DataFrame, SparkSession

from litscope.operators import (
    authors,
    cooccurrence,
    estimates,
    identity,
    network,
    profiles,
)
from litscope.plans import enrichment
from litscope.queries.sql_fragments import tokenize_sql
from litscope.scale.scratch import new_scratch_path
from litscope.sources.tables import read_history, read_table

_BYLINES = """(
    SELECT article_id, author, count(*) OVER (PARTITION BY article_id) AS k
    FROM pub_authors WHERE author IS NOT NULL GROUP BY article_id, author)"""


def _read_publications_and_authors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "pub_info"), read_table(
        spark, data_dir, "pub_authors"
    )


def top_authors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten author names by article count for each journal country."""
    return authors.top_authors_by_country(
        *_read_publications_and_authors(spark, data_dir)
    )


TOP_AUTHORS_BY_COUNTRY_SQL = """
    SELECT country, row_number() OVER (PARTITION BY country ORDER BY n_articles DESC, author)::INT AS position,
           author, n_articles
    FROM (SELECT country, author, count(DISTINCT article_id) AS n_articles
          FROM pub_authors JOIN pub_info USING (article_id, run_date) WHERE author IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10"""


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct author names per country and period, with subtotals and a grand total."""
    return estimates.distinct_authors(*_read_publications_and_authors(spark, data_dir))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article and co-author counts, fractional credit, first and last month and top keyword per author name."""
    return profiles.author_profiles(read_history(spark, data_dir))


AUTHOR_PROFILES_SQL = f"""
    WITH bylines AS {_BYLINES}, output AS (
        SELECT author, count(*) AS n_articles, sum(1 / k) AS credit FROM bylines GROUP BY author
    ), partners AS (
        SELECT a.author, count(DISTINCT b.author) - 1 AS n_coauthors
        FROM bylines a JOIN bylines b USING (article_id) GROUP BY a.author
    ), months AS (
        SELECT author, min(pub_month) AS first_month, max(pub_month) AS last_month
        FROM bylines JOIN pub_info USING (article_id) GROUP BY author
    ), subjects AS (
        SELECT author, keyword AS top_keyword FROM bylines JOIN pub_keywords USING (article_id)
        WHERE keyword IS NOT NULL GROUP BY author, keyword
        QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(DISTINCT article_id) DESC, keyword) = 1
    )
    SELECT * FROM output JOIN partners USING (author)
    LEFT JOIN months USING (author) LEFT JOIN subjects USING (author)"""


def author_affiliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author name's affiliation history as validity intervals (SCD Type 2)."""
    return authors.affiliation_history(read_table(spark, data_dir, "pub_authors"))


AUTHOR_AFFILIATION_HISTORY_SQL = """
    WITH loads AS (
        SELECT author, run_date, affiliation FROM pub_authors
        WHERE author IS NOT NULL AND affiliation IS NOT NULL GROUP BY author, run_date, affiliation
        QUALIFY row_number() OVER (
            PARTITION BY author, run_date ORDER BY count(DISTINCT article_id) DESC, affiliation) = 1
    ), marked AS (
        SELECT *, row_number() OVER (PARTITION BY author ORDER BY run_date)
                  - row_number() OVER (PARTITION BY author, affiliation ORDER BY run_date) AS spell
        FROM loads
    )
    SELECT author, min(run_date) AS valid_from,
           lead(valid_from) OVER (PARTITION BY author ORDER BY valid_from) AS valid_to,
           affiliation, count(*) AS n_loads
    FROM marked GROUP BY author, affiliation, spell"""


def affiliation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank affiliations by article count after normalizing case, whitespace and punctuation."""
    return authors.affiliation_ranking(read_table(spark, data_dir, "pub_authors"))


AFFILIATION_RANKING_SQL = f"""
    SELECT array_to_string({tokenize_sql("affiliation")}, ' ') AS affiliation_key,
           count(DISTINCT article_id) AS n_articles, count(DISTINCT author) AS n_authors,
           rank() OVER (ORDER BY n_articles DESC) AS standing
    FROM pub_authors WHERE affiliation_key <> '' GROUP BY affiliation_key"""


def resolve_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the affiliation-to-institution mapping, and return publication counts per institution."""
    pub_authors = read_table(spark, data_dir, "pub_authors")
    return enrichment.resolve_institutions(
        pub_authors, new_scratch_path(spark, "institutions")
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-author graph as a weighted edge list."""
    return cooccurrence.coauthor_pairs(read_table(spark, data_dir, "pub_authors"))


COAUTHOR_PAIRS_SQL = f"""
    SELECT a.author AS author_a, b.author AS author_b, count(*) AS n_articles, sum(1 / (a.k - 1)) AS strength
    FROM {_BYLINES} a JOIN {_BYLINES} b USING (article_id) WHERE a.author < b.author GROUP BY ALL"""


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author name's connected component in the co-author graph."""
    return network.coauthor_components(read_table(spark, data_dir, "pub_authors"))


def author_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author name's PageRank in the co-author graph."""
    return network.author_pagerank(read_table(spark, data_dir, "pub_authors"))


def collaboration_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author name's shortest-path distance to the most published name in the co-author graph."""
    return network.collaboration_distance(read_table(spark, data_dir, "pub_authors"))


def author_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster author entries into persons by identifier, or by name and affiliation."""
    return identity.identity_clusters(read_table(spark, data_dir, "articles"))


def top_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most published persons, counting different people with the same name separately."""
    return identity.top_persons(read_table(spark, data_dir, "articles"))


def disambiguate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster author entries into persons using a model trained on registry identifiers."""
    return enrichment.disambiguate_authors(
        read_table(spark, data_dir, "articles"), new_scratch_path(spark, "persons")
    )
