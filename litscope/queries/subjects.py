"""Subject analysis based on article keywords and text."""

from pyspark.sql import DataFrame, SparkSession

from litscope.learning import related, themes
from litscope.operators import cooccurrence, estimates
from litscope.plans import enrichment
from litscope.scale.scratch import new_scratch_path
from litscope.sources.tables import read_table


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the article count and lift for each pair of co-occurring keywords."""
    return cooccurrence.keyword_cooccurrence(
        read_table(spark, data_dir, "pub_keywords")
    )


KEYWORD_COOCCURRENCE_SQL = """
    WITH used AS (
        SELECT article_id, keyword, count(*) OVER (PARTITION BY keyword) AS n
        FROM pub_keywords WHERE keyword IS NOT NULL GROUP BY article_id, keyword
    )
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_articles,
           count(*) * (SELECT count(DISTINCT article_id) FROM used) / (a.n * b.n) AS lift
    FROM used a JOIN used b USING (article_id) WHERE a.keyword < b.keyword
    GROUP BY a.keyword, b.keyword, a.n, b.n"""


def keyword_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster keywords into research themes."""
    return themes.keyword_communities(read_table(spark, data_dir, "pub_keywords"))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.2% of all occurrences, without counting every keyword."""
    return estimates.frequent_keywords(read_table(spark, data_dir, "pub_keywords"))


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five related articles for each article by title and abstract similarity."""
    return related.related_articles(read_table(spark, data_dir, "articles"))


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest five keywords for each article that has none or is in the evaluation holdout set."""
    return enrichment.suggest_keywords(
        read_table(spark, data_dir, "articles"), new_scratch_path(spark, "suggestions")
    )


def abstract_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to one of 16 topics learned from the text."""
    return enrichment.abstract_topics(
        read_table(spark, data_dir, "articles"), new_scratch_path(spark, "topics")
    )
