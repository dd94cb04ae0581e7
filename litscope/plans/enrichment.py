"""ML enrichment jobs that also write supporting tables and evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litscope.learning import disambiguation, suggestions, topics
from litscope.operators.institutions import affiliation_institutions, institution_counts
from litscope.scale.scratch import materialize
from litscope.sources.publish import write_table

log = logging.getLogger(__name__)


def _id_ends_with(characters: str) -> Column:
    return F.right("article_id", F.lit(1)).isin(list(characters))


def abstract_topics(articles: DataFrame, output: str, n_topics: int = 16) -> DataFrame:
    """Return each article's topic, and write topic sizes and top tokens to ``<output>/topics``."""
    assignments = materialize(topics.assign_topics(articles, n_topics))
    write_table(topics.describe_topics(assignments), output, "topics")
    return assignments.select("article_id", "topic")


def suggest_keywords(
    articles: DataFrame, output: str, holdout_suffixes: str = "0"
) -> DataFrame:
    """Return keywords for unlabelled and held-out articles; write ``<output>/suggestion_quality``.

    Articles whose id ends in one of ``held_out_endings`` are kept out of training to measure it.
    """
    result = suggestions.suggest_keywords(articles, _id_ends_with(holdout_suffixes))
    metrics = write_table(result.evaluation, output, "suggestion_quality").first()
    log.info(
        "%d held-out articles: %d hits, against %d for the commonest keywords", *metrics
    )
    return result.keywords


def disambiguate_authors(
    articles: DataFrame, output: str, holdout_suffixes: str = "012"
) -> DataFrame:
    """Return each byline entry's person; write ``<output>/disambiguation_quality``.

    Identifiers on articles whose id ends in one of ``hidden_endings`` are kept out of training to measure it.
    """
    result = disambiguation.disambiguate_authors(
        articles, _id_ends_with(holdout_suffixes)
    )
    scores = dict(
        write_table(result.evaluation, output, "disambiguation_quality").collect()
    )
    log.info(
        "Held-out F1: %s, against %s for exact names",
        scores.get("model"),
        scores.get("baseline"),
    )
    return result.entries


def resolve_institutions(pub_authors: DataFrame, output: str) -> DataFrame:
    """Return counts per institution, and write the affiliation mapping to ``<output>/affiliation_institutions``."""
    mapping = write_table(
        affiliation_institutions(pub_authors), output, "affiliation_institutions"
    )
    return institution_counts(pub_authors, mapping)
