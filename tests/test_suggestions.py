"""Tests for keyword suggestions when every token maps to many keywords."""

import pytest
from pyspark.sql import functions as F

from litscope.learning import suggestions
from tests.support.rows import make_article, make_df, collect_tuples

EXPECTED = sorted(
    (str(i), rank + 1, f"k{i % 2}-{rank:02}")
    for i in range(100, 300)
    for rank in range(5)
)


@pytest.fixture
def articles():
    """Return articles on two subjects, each with 40 tokens and 100 keywords. Only the first 100 articles are labelled."""
    rows = [
        make_article(
            str(i),
            title=" ".join(f"s{i % 2}w{word}" for word in range(40)),
            abstract_sections=None,
            keyword_lists=(
                [[f"k{i % 2}-{word:02}" for word in range(100)]] if i < 100 else None
            ),
        )
        for i in range(300)
    ]
    return make_df("articles", rows)


@pytest.mark.usefixtures("as_if_large")
def test_candidate_keywords_are_not_shuffled(articles, costs, monkeypatch, spark):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert (
        collect_tuples(suggestions.suggest_keywords(articles, F.lit(False)).keywords)
        == EXPECTED
    )
    assert max(shuffle.n_rows for shuffle in costs.shuffles) < 200 * 100


def test_suggestions_are_unchanged_with_multiple_shards_and_blocks(
    articles, monkeypatch
):
    monkeypatch.setattr(suggestions, "RULES_PER_SHARD", 3_000)
    monkeypatch.setattr(suggestions, "ARTICLES_PER_BLOCK", 80)
    assert (
        collect_tuples(suggestions.suggest_keywords(articles, F.lit(False)).keywords)
        == EXPECTED
    )
