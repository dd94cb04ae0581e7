import math
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from litscope.functions.text import article_text, tokens
from litscope.operators.saved_searches import SearchSet, match_saved_searches
from litscope.operators.search import search
from litscope.plans.intake import validate_searches
from litscope.plans.search_index import SearchIndex
from litscope.scale import sizing
from tests.support.rows import (
    make_article,
    assert_same_rows,
    collect_dicts,
    make_df,
    collect_tuples,
)

MARCH = (date(2021, 3, 1), date(2021, 3, 31))


@pytest.fixture
def articles():
    texts = {
        "10": "Dose trial",
        "9": "trial, dose",
        "3": "dose dose trial more",
        "4": "doses trial",
        "5": None,
    }
    rows = [
        make_article(article_id, title=text, abstract_sections=None)
        for article_id, text in texts.items()
    ]
    return make_df(
        "articles",
        [*rows, make_article("6", title="dose trial", search_date=date(2021, 4, 1))],
    )


def searches(*terms: str):
    bounds = {"min_date": MARCH[0], "max_date": MARCH[1]}
    return make_df(
        "saved_searches",
        [{"search_id": i, "term": term} | bounds for i, term in enumerate(terms)],
    )


def test_scores_use_bm25_within_date_range_and_ties_break_by_string_id(articles):
    def bm25_score(tf, length):
        return (
            math.log(1 + (5 - 3 + 0.5) / 3.5)
            * 2.2
            * tf
            / (tf + 1.2 * (0.25 + 0.75 * length / 2))
        )

    expected = [
        ("3", 1, bm25_score(2, 4)),
        ("10", 2, bm25_score(1, 2)),
        ("9", 3, bm25_score(1, 2)),
    ]
    columns = ["article_id", "position", "score"]
    assert_same_rows(
        collect_dicts(search(articles, "dose", *MARCH)),
        [dict(zip(columns, row)) for row in expected],
    )


def test_search_ignores_token_case_order_and_duplicates(articles):
    assert collect_tuples(
        search(articles, "TRIAL dose-trial", *MARCH)
    ) == collect_tuples(search(articles, "dose trial", *MARCH))


def test_limit_keeps_top_scoring_hits(articles):
    assert collect_tuples(search(articles, "dose", *MARCH, limit=1), "article_id") == [
        ("3",)
    ]


def test_term_without_tokens_raises(articles):
    with pytest.raises(ValueError, match="no letters or digits"):
        search(articles, " -- ", *MARCH)


def test_saved_search_without_tokens_is_logged_and_skipped(articles, caplog):
    assert collect_tuples(
        match_saved_searches(articles, searches("--", "doses")),
        "search_id",
        "article_id",
    ) == [(1, "4")]
    assert "without tokens" in caplog.text


def test_validation_reports_all_terms_without_tokens(spark, output):
    blank_terms = ["-" * length for length in range(50)]
    validate_searches(searches("dose", *blank_terms), output)
    assert {
        term
        for (term,) in collect_tuples(
            spark.read.parquet(f"{output}/blank_terms"), "term"
        )
    } == set(blank_terms)


def test_saved_search_hits_are_unchanged_when_vocabulary_is_too_large_to_inline(
    articles,
):
    def collect_hits(search_set: SearchSet):
        relevant_tokens = search_set.wanted(tokens(article_text())).alias("tokens")
        return collect_tuples(
            search_set.hits(
                articles.where(search_set.dates).select(
                    "article_id", "search_date", relevant_tokens
                )
            )
        )

    inlined, joined = (
        SearchSet.of(searches("dose trial", "more"), limit) for limit in (3, 2)
    )
    assert inlined.vocabulary and joined.vocabulary is None
    assert len(collect_hits(inlined)) == 4 and collect_hits(inlined) == collect_hits(
        joined
    )


def test_rebuild_replaces_index_and_ranking_matches_full_scan(spark, articles, output):
    index = SearchIndex(spark, output)
    index.build(make_df("articles", [make_article("gone", title="dose trial")]))
    index.build(articles, postings_per_shard=2)
    assert_same_rows(
        collect_dicts(index.search("dose trial", *MARCH)),
        collect_dicts(search(articles, "dose trial", *MARCH)),
    )
    scan = (
        index.lookup(["dose"])
        ._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
    )
    assert scan.selectedPartitions().partitionCount() == 1


def test_index_is_sharded_with_files_sorted_by_token(spark, output, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        make_article(str(i), title=f"common w{i}", abstract_sections=None)
        for i in range(1000)
    ]
    index = SearchIndex(spark, output)
    index.build(make_df("articles", rows), postings_per_shard=900)
    assert index.manifests.read()["n_shards"] == 3
    n_files_with_common_token = 0
    for shard in Path(output).glob("*/postings/shard=*"):
        tokens_per_file = [
            pq.read_table(file)["token"].to_pylist()
            for file in sorted(shard.glob("*.parquet"))
        ]
        assert sum(tokens_per_file, []) == sorted(sum(tokens_per_file, []))
        n_files_with_common_token += sum(
            "common" in file_tokens for file_tokens in tokens_per_file
        )
    assert n_files_with_common_token >= 4
    assert index.lookup(["common", "w7", "absent"]).count() == 1001


@pytest.fixture
def wordy_articles(configure, monkeypatch):
    """Return articles with 5,000 postings, and configure two shuffle partitions and a target of 1,000 rows per task."""
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1_000, raising=False)
    titles = [
        " ".join([*(f"w{i + word}" for word in range(49)), *["dose"] * (1 + i % 3)])
        for i in range(100)
    ]
    return make_df(
        "articles",
        [
            make_article(str(i), title=text, abstract_sections=None)
            for i, text in enumerate(titles)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_rows_per_task_stay_bounded_as_posting_count_grows(
    spark, wordy_articles, output, costs
):
    index = SearchIndex(spark, output)
    index.build(wordy_articles)
    costs.add(index.entries())
    assert costs.most_rows_per_task <= 1_000
    expected = sorted(("dose", str(i), 1 + i % 3, 50 + i % 3, 100) for i in range(100))
    assert collect_tuples(index.entries().where("token = 'dose'")) == expected


def test_index_built_by_many_small_tasks_matches_full_scan(
    spark, wordy_articles, output, costs
):
    index = SearchIndex(spark, output)
    index.build(wordy_articles, postings_per_shard=2_000)
    hits_df = index.search("dose w60", *MARCH)
    costs.add(hits_df)
    assert costs.most_rows_per_task <= 1_000
    assert hits_df.count() == 49
    assert_same_rows(
        collect_dicts(hits_df),
        collect_dicts(search(wordy_articles, "dose w60", *MARCH)),
    )


@pytest.fixture
def small_tasks(configure, monkeypatch):
    """Configure two shuffle partitions and a target of 100 rows per task."""
    configure("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("limit", [10, 10_000])
def test_rows_per_task_stay_bounded_as_articles_tokens_and_hits_grow(
    spark, output, costs, limit
):
    titles = [*(f"dose w{i}" for i in range(400)), *[None] * 800]
    rows = [
        make_article(f"{i:04}", title=text, abstract_sections=None)
        for i, text in enumerate(titles)
    ]
    index = SearchIndex(spark, output)
    index.build(make_df("articles", rows))
    hits_df = index.search("dose", *MARCH, limit=limit)
    costs.add(hits_df)
    assert costs.most_rows_per_task <= 100
    assert collect_tuples(hits_df, "article_id", "position") == [
        (f"{i:04}", i + 1) for i in range(min(limit, 400))
    ]


@pytest.mark.usefixtures("small_tasks")
def test_partition_count_scales_with_text_length(spark, output, costs):
    rows = [
        make_article(str(i), title="vaccine " * 50, abstract_sections=None)
        for i in range(20)
    ]
    SearchIndex(spark, output).build(make_df("articles", rows))
    text_shuffle = costs.shuffles[0]
    assert text_shuffle.n_rows == 20 and text_shuffle.n_partitions >= 10


@pytest.mark.usefixtures("small_tasks", "as_if_large")
def test_heavily_duplicated_article_is_indexed_once_from_latest_record(spark, output):
    first = make_article("often", title="draft", abstract_sections=None)
    duplicates = [
        first | {"received_at": first["received_at"] + timedelta(seconds=i)}
        for i in range(300)
    ]
    latest = first | {
        "title": "dose dose",
        "received_at": first["received_at"] + timedelta(days=1),
    }
    index = SearchIndex(spark, output)
    index.build(
        make_df(
            "articles",
            [
                latest,
                *duplicates,
                latest,
                make_article("once", title="dose", abstract_sections=None),
            ],
        )
    )
    assert collect_tuples(index.entries()) == [
        ("dose", "often", 2, 2, 2),
        ("dose", "once", 1, 1, 2),
    ]
