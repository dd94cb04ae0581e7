"""Tests for physical plan properties that determine whether a query scales to large inputs."""

import re
from datetime import date

import pytest

from litscope.cli import discover_queries
from litscope.operators import copies
from litscope.operators.search import published_between
from litscope.sources.fetch_xml import good_records, parse_records, split_responses
from litscope.sources.tables import read_table
from tests.support.rows import get_executed_plan

QUERIES = discover_queries()


@pytest.fixture(autouse=True)
def whole_plan_text(configure):
    configure("spark.sql.maxMetadataStringLength", "2000")


@pytest.mark.parametrize("name", ["pub_info_table", "authors_table", "keywords_table"])
def test_flattening_does_not_shuffle(spark, small_dir, name):
    assert "Exchange" not in get_executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("pubs_by_country", "country"),
        ("pubs_by_month", "pub_period"),
        ("top_keywords", "keyword"),
    ],
)
def test_reports_prune_columns_and_partially_aggregate_before_shuffle(
    spark, small_dir, name, column
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert re.findall("ReadSchema: (.*)", plan) == [f"struct<{column}:string>"]
    assert plan.rindex("partial_count") > plan.rindex("Exchange")


@pytest.mark.parametrize(
    "name", ["top_authors_by_country", "rising_keywords", "dashboard_history"]
)
def test_top_n_per_group_applies_partial_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        "WindowGroupLimit.*Partial", get_executed_plan(QUERIES[name](spark, small_dir))
    )


def test_country_window_count_avoids_window_and_hash_shuffle(spark, small_dir):
    plan = get_executed_plan(QUERIES["country_window_count"](spark, small_dir))
    assert "Window" not in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "weekly_windows",
        "missed_by_weekly_runs",
        "approx_arrival_delay",
        "recover_issue_months",
    ],
)
def test_deduplication_prunes_unused_text_columns(spark, small_dir, name):
    assert "abstract_sections" not in get_executed_plan(QUERIES[name](spark, small_dir))


@pytest.mark.usefixtures("as_if_large")
def test_search_pushes_down_date_filter_and_prefilters_ids_before_shuffle(
    spark, small_dir, monkeypatch
):
    materialized_plans = []
    original_materialize = copies.materialize
    monkeypatch.setattr(
        copies,
        "materialize",
        lambda df: materialized_plans.append(get_executed_plan(df))
        or original_materialize(df),
    )
    week_filter = published_between(date(2021, 12, 26), date(2022, 1, 2))
    plan = get_executed_plan(
        copies.filter_latest_copies(
            read_table(spark, small_dir, "articles"), week_filter, "title"
        )
    )
    assert "GreaterThanOrEqual(search_date,2021-12-26)" in materialized_plans[0]
    (pruned_scan,) = re.finditer(r"FileScan.*articles\.parquet.*", plan)
    assert pruned_scan[0].endswith("struct<article_id:string,received_at:timestamp>")
    assert plan.count("Exchange hashpartitioning") == 2
    assert (
        plan.rindex("Exchange hashpartitioning")
        < plan.index("getbit")
        < pruned_scan.start()
    )


def test_each_record_is_parsed_once(spark, small_dir):
    valid_df = good_records(
        parse_records(split_responses(read_table(spark, small_dir, "fetch_responses")))
    )
    assert get_executed_plan(valid_df.where("title IS NOT NULL")).count("from_xml") == 1
