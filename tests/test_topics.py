"""Tests for topic assignment: shuffle volume and vocabularies too large to broadcast."""

from random import Random

import pytest

from litscope.learning import topics
from tests.support.rows import make_article, make_df, collect_tuples

N_ARTICLES, N_TOKENS = 1_000, 60


@pytest.fixture
def articles():
    rng = Random(3)
    word_id_lists = (
        [i % 3 * 50 + word for word in rng.sample(range(100), N_TOKENS)]
        for i in range(N_ARTICLES)
    )
    titles = [
        *(" ".join(f"w{word}" for word in word_ids) for word_ids in word_id_lists),
        "apart from all",
    ]
    return make_df(
        "articles",
        [
            make_article(str(i), title=text, abstract_sections=None)
            for i, text in enumerate(titles)
        ],
    )


def get_topic_assignments(articles) -> list[tuple]:
    return collect_tuples(
        topics.assign_topics(articles, n_topics=3, tolerance=0.1), "article_id", "topic"
    )


def test_article_tokens_are_shuffled_once(articles, costs, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert len(get_topic_assignments(articles)) == N_ARTICLES + 1
    assert costs.shuffled_rows < 1.5 * N_ARTICLES * N_TOKENS


@pytest.mark.usefixtures("as_if_large")
def test_topic_assignments_are_independent_of_broadcast_limit(articles, monkeypatch):
    expected = get_topic_assignments(articles)
    monkeypatch.setattr(topics, "BROADCAST_WEIGHTS", 3 * 2)
    assert get_topic_assignments(articles) == expected
