"""Tests for co-author graph edge cases: an author list too large for pairwise expansion, and a long path graph."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litscope.operators import network, pagerank, profiles
from litscope.operators.profiles import author_profiles
from litscope.queries import authors
from litscope.schemas import Tables
from tests.support.rows import (
    assert_same_rows,
    collect_dicts,
    make_df,
    run_sql,
    stored,
    collect_tuples,
)

SIZE = 50_000


@pytest.fixture
def consortium(spark) -> DataFrame:
    """Build an article with 50,000 authors and as many keywords, plus one linking its first author to an external co-author."""
    id_col = F.col("id").cast("string")
    large_article_df = (
        spark.range(SIZE)
        .select(F.lit("large"), id_col, id_col)
        .toDF("article_id", "author", "keyword")
    )
    small_article_rows = [
        {"article_id": "small", "author": name, "keyword": "7"}
        for name in ("0", "outsider")
    ]
    return large_article_df.unionByName(
        make_df("article_id string, author string, keyword string", small_article_rows)
    )


def test_connected_components(consortium):
    assert collect_tuples(
        network.coauthor_components(consortium).drop("author").distinct()
    ) == [("0", SIZE + 1)]


def test_collaboration_distance_from_explicit_origin(consortium):
    hop_counts_df = (
        network.collaboration_distance(consortium, origin="outsider")
        .groupBy("hops")
        .count()
    )
    assert collect_tuples(hop_counts_df) == [(0, 1), (1, 1), (2, SIZE - 1)]


def test_pagerank(consortium):
    scores = dict(collect_tuples(network.author_pagerank(consortium)))
    assert sum(scores.values()) == pytest.approx(1)
    assert scores["outsider"] == pytest.approx(
        0.15 / (SIZE + 1) + 0.85 * scores["0"] / SIZE, rel=1e-3
    )
    assert max(scores, key=scores.get) == "0"


def generate_random_bylines(
    n_authors: int, n_articles: int
) -> tuple[list[list[int]], DataFrame]:
    rng = Random(2)
    bylines = [rng.sample(range(n_authors), 2 + i % 5) for i in range(n_articles)]
    rows = [
        stored(str(i), author=str(author_id))
        for i, author_ids in enumerate(bylines)
        for author_id in author_ids
    ]
    return bylines, make_df("pub_authors", rows)


@pytest.mark.usefixtures("as_if_large")
def test_pagerank_iterations_do_not_shuffle_per_author_or_per_article_rows(costs):
    bylines, authors_df = generate_random_bylines(1_000, 500)
    network.author_pagerank(authors_df, damping=0.5)
    assert costs.shuffled_rows < 7 * sum(map(len, bylines))


def test_multi_block_pagerank_matches_exact_solution(monkeypatch):
    monkeypatch.setattr(pagerank, "SEATS_PER_BLOCK", 100)
    bylines, authors_df = generate_random_bylines(40, 100)
    adjacency = np.zeros((40, 40))
    for author_ids in bylines:
        adjacency[np.ix_(author_ids, author_ids)] += 1 - np.eye(len(author_ids))
    solution = np.linalg.solve(
        np.eye(40) - 0.85 * adjacency / adjacency.sum(axis=0), np.full(40, 0.15 / 40)
    )
    expected = {str(author_id): score for author_id, score in enumerate(solution)}
    assert dict(collect_tuples(network.author_pagerank(authors_df))) == pytest.approx(
        expected, rel=1e-3
    )


def test_author_profiles(consortium):
    profiles_df = author_profiles(
        Tables(make_df("pub_info", [stored("small")]), consortium, consortium)
    )
    assert collect_tuples(
        profiles_df.groupBy("n_articles", "n_coauthors", "top_keyword").count()
    ) == [
        (1, 1, "7", 1),
        (1, SIZE - 1, "0", SIZE - 1),
        (2, SIZE, "7", 1),
    ]


def test_author_profiles_avoid_pairwise_expansion_for_recurring_consortium(
    spark, monkeypatch
):
    """Twenty articles share 20,000 authors and have three unique authors each; every shared author also has a solo article."""
    row_counts = []
    original_materialize = profiles.materialize
    monkeypatch.setattr(
        profiles,
        "materialize",
        lambda df: row_counts.append(
            (materialized_df := original_materialize(df)).count()
        )
        or materialized_df,
    )
    input_df = spark.sql(
        """SELECT concat('joint', id % 20) AS article_id, concat('member', id DIV 20) AS author,
                  if(id % 20 < 5, 'rare', 'usual') AS keyword FROM range(400000)
           UNION ALL SELECT concat('joint', id % 20), concat('guest', id), NULL FROM range(60)
           UNION ALL SELECT concat('alone', id), concat('member', id), 'rare' FROM range(20000)"""
    )
    profiles_df = author_profiles(Tables(make_df("pub_info", []), input_df, input_df))
    assert collect_tuples(
        profiles_df.groupBy("n_articles", "n_coauthors", "top_keyword").count()
    ) == [
        (1, 20_002, "rare", 15),
        (1, 20_002, "usual", 45),
        (21, 20_059, "usual", 20_000),
    ]
    assert max(row_counts) <= input_df.count()


@pytest.mark.parametrize("short_list", [0, 2])
def test_author_profiles_are_independent_of_large_article_threshold(
    spark, small_dir, monkeypatch, short_list
):
    monkeypatch.setattr(profiles, "SHORT_LIST", short_list)
    assert_same_rows(
        collect_dicts(authors.author_profiles(spark, small_dir)),
        run_sql(authors.AUTHOR_PROFILES_SQL, small_dir),
    )


def test_collaboration_distance_traverses_long_path_and_ignores_null_authors():
    rows = [
        stored(str(i), author=f"n{i + offset:02}")
        for i in range(25)
        for offset in (0, 1)
    ]
    rows += [
        stored("0", author=None),
        stored("apart", author=None),
        stored("apart", author="loner"),
    ]
    hops = dict(
        collect_tuples(network.collaboration_distance(make_df("pub_authors", rows)))
    )
    assert hops == {f"n{i:02}": abs(i - 1) for i in range(26)} | {"loner": None}
