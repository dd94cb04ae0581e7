"""Tests for loads, retries and restarts. Records are synthetic, and some XML is intentionally truncated."""

import logging
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litscope.operators.normalize import flatten
from litscope.plans import loading, weekly
from litscope.schemas import SCHEMAS, TABLE_NAMES
from litscope.sources.landing import land_responses
from litscope.sources.publish import (
    FORMATS,
    Publication,
    publish_report,
    read_published,
)
from litscope.sources.store import Store
from tests.support.awkward import LABELS
from tests.support.rows import (
    SUNDAY,
    make_article,
    content,
    fetch_body,
    make_df,
    history,
    count_ids_per_table,
    record_xml,
    response,
    search_body,
    stored,
    collect_tuples,
)

EARLIER = date(2021, 3, 7)
LATER = date(2021, 3, 21)
SEARCH_TERM = "vaccine covid-19"


def catalogue(*article_ids: str, **fields):
    return make_df(
        "articles", [make_article(article_id, **fields) for article_id in article_ids]
    )


def list_parquet_files(store: Store) -> set[Path]:
    return set(Path(store.path).rglob("*.parquet"))


def test_create_is_idempotent_and_uses_declared_schemas(store):
    store.create()
    assert [df.schema for df in store.read()] == [
        StructType.fromDDL(SCHEMAS[name]) for name in TABLE_NAMES
    ]
    loading.ingest_articles(store, catalogue("1"), SUNDAY)
    store.create()
    assert [df.schema for df in store.read()] == [
        StructType.fromDDL(SCHEMAS[name]) for name in TABLE_NAMES
    ]
    assert content(store.read()) == [
        [
            (
                "1",
                "COVID-19 vaccine uptake",
                "First part.",
                "Northland",
                "2021-03",
                date(2021, 3, 1),
                SUNDAY,
            )
        ],
        [("1", "COVID-19 vaccine uptake", "Ana Reyes", "North Lab", SUNDAY)],
        [("1", "COVID-19 vaccine uptake", "vaccine", SUNDAY)],
    ]


def test_new_run_appends_and_retry_overwrites(store):
    loading.ingest_articles(store, catalogue("1", "1"), EARLIER)
    loading.ingest_articles(store, catalogue("1", "2"), SUNDAY)
    loading.ingest_articles(store, catalogue("1", "3"), SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("1113")] * 3


def test_retry_without_complete_records_clears_its_run(store, caplog):
    loading.ingest_articles(store, catalogue("1"), EARLIER)
    loading.ingest_articles(store, catalogue("2"), SUNDAY)
    with caplog.at_level(logging.INFO, "litscope"):
        loading.ingest_articles(store, catalogue("2", "3", title=None), SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("1")] * 3
    assert "0 records kept, 2 dropped as incomplete" in caplog.text


def test_batch_load_overwrites_parts_written_by_stream(store):
    store.write_part(history(stored("1"), stored("2", LATER)), part="xml-0")
    loading.ingest_articles(store, catalogue("3"), SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("23")] * 3


def test_reload_from_landing_overwrites_only_selected_run(store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    responses = [
        response(1, fetch_body(record_xml("1"))[:-60]),
        response(2, fetch_body(record_xml("2"))),
    ]
    land_responses(
        make_df(
            "fetch_responses",
            [*responses, response(3, fetch_body(record_xml("3")), LATER)],
        ),
        landing_dir,
    )
    loading.load_fetched_xml(store, landing_dir)
    late_responses = [
        response(4, fetch_body(record_xml("4"))),
        response(5, fetch_body(record_xml("5")), LATER),
    ]
    land_responses(make_df("fetch_responses", late_responses), landing_dir)
    loading.load_fetched_xml(store, landing_dir, [SUNDAY])
    assert count_ids_per_table(store.read()) == [Counter("234")] * 3
    assert collect_tuples(
        store.table("bad_records"), "source", "problem", "run_date"
    ) == [("response 1", "cut_off", SUNDAY)]


def test_resume_writes_only_missing_tables(store):
    batch_df = catalogue("1", "2")
    assert loading.resume_load(store, batch_df, SUNDAY, tables=["pub_info"]) == [
        "pub_info"
    ]
    assert count_ids_per_table(store.read()) == [Counter("12"), Counter(), Counter()]
    assert loading.resume_load(store, batch_df, SUNDAY) == [
        "pub_authors",
        "pub_keywords",
    ]
    files_after_load = list_parquet_files(store)
    assert loading.resume_load(store, batch_df.repartition(3), SUNDAY) == []
    assert list_parquet_files(store) == files_after_load
    assert content(store.read()) == content(
        flatten(batch_df.withColumn("run_date", F.lit(SUNDAY)))
    )


def test_resume_rewrites_tables_with_stale_rows(store):
    store.write_part(history(stored("1")))
    assert loading.resume_load(store, catalogue("1"), SUNDAY) == list(TABLE_NAMES)


def test_append_new_only_is_idempotent(store):
    store.write_part(history(stored("1", EARLIER)))
    versions = [
        make_article("1"),
        make_article("2", title="Old"),
        make_article("2", "2021-03-11", title="New"),
    ]
    versions.append(make_article("2", "2021-03-12", title=None))
    for _ in range(2):
        loading.append_new_only(store, make_df("articles", versions), SUNDAY)
        assert [collect_tuples(df, "article_id", "title") for df in store.read()] == [
            [("1", "Stored"), ("2", "New")]
        ] * 3


def test_weekly_refresh_publishes_all_reports_and_is_idempotent(
    spark, store, output, caplog
):
    store.write_part(history(stored("1", EARLIER), stored("stale")))
    search_df = make_df("search_responses", [response(1, search_body("1", "2", "3"))])
    fetch_df = make_df(
        "fetch_responses",
        [response(1, fetch_body(record_xml("1"), record_xml("2"), "<IndexedArticle>"))],
    )
    for _ in range(2):
        with caplog.at_level(logging.INFO, "litscope"):
            dashboard_df = weekly.weekly_refresh(store, search_df, fetch_df, output)
        assert collect_tuples(dashboard_df) == [
            ("author", 1, "Ana Reyes", 2, None),
            ("author", 2, "Bo Lind", 1, "South Institute"),
            ("country", 1, "Northland", 2, None),
            ("country", 2, "Southland", 1, None),
            ("month", 1, "2021-03", 2, None),
            ("month", 2, "2021-02", 1, None),
        ]
    assert "3 ids found, 2 records fetched" in caplog.text
    assert store.table("bad_records").count() == 1
    assert collect_tuples(read_published(spark, output, "top_keywords")) == [
        (1, "stored", 1),
        (2, None, 0),
    ]
    report_names = {path.name for path in Path(output).iterdir()}
    assert report_names == {
        "dashboard",
        "pubs_by_country",
        "pubs_by_month",
        "top_authors",
        "top_keywords",
    }


def test_file_and_table_inputs_produce_same_dashboard_counts_and_quarantine(
    spark, tmp_path, output, caplog
):
    search_responses = [
        response(1, search_body("1", "2", "3")),
        response(2, search_body("4")[:-9]),
        response(3, None, LATER),
    ]
    fetch_responses = [
        response(1, fetch_body(record_xml("1"), record_xml("2"))[:-60]),
        response(2, fetch_body(record_xml("3"))),
    ]
    search_df = make_df("search_responses", search_responses)
    fetch_df = make_df("fetch_responses", [*fetch_responses, response(3, "", EARLIER)])
    landing_dirs = [str(tmp_path / "searched"), str(tmp_path / "fetched")]
    for responses_df, landing_dir in zip((search_df, fetch_df), landing_dirs):
        land_responses(responses_df.coalesce(1), landing_dir)

    results = []
    for job, inputs in (
        (weekly.weekly_refresh, (search_df, fetch_df)),
        (weekly.weekly_refresh_from_files, landing_dirs),
    ):
        store = Store(spark, str(tmp_path / job.__name__))
        store.write_part(history(stored("emptied", EARLIER), stored("kept", LATER)))
        caplog.clear()
        with caplog.at_level(logging.INFO, "litscope"):
            dashboard_rows = collect_tuples(job(store, *inputs, output))
        audit_tables = [
            collect_tuples(store.table(name))
            for name in ("run_counts", "bad_pages", "bad_records")
        ]
        results.append(
            (dashboard_rows, content(store.read()), audit_tables, caplog.messages)
        )
        assert count_ids_per_table(store.read()) == [Counter(["1", "3", "kept"])] * 3
        assert audit_tables[0] == [(0, 0, LATER), (0, 0, EARLIER), (3, 2, SUNDAY)]
        assert [len(rows) for rows in audit_tables[1:]] == [2, 1]
    assert results[0] == results[1]


def test_load_is_atomic_across_tables(store, stopping_after):
    loading.ingest_articles(store, catalogue("1"), SUNDAY)
    initial_snapshot = store.read()
    with stopping_after("pub_keywords"):
        loading.ingest_articles(store, catalogue("2"), SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("1")] * 3
    assert len(store.manifests.unused_folders()) == 3
    loading.ingest_articles(store, catalogue("3"), SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("3")] * 3
    assert count_ids_per_table(initial_snapshot) == [Counter("1")] * 3


def test_commit_from_stale_snapshot_is_rejected(store):
    loading.ingest_articles(store, catalogue("1"), SUNDAY)
    stale_snapshot = store.snapshot()
    loading.ingest_articles(store, catalogue("2"), LATER)
    with pytest.raises(RuntimeError, match="Another job"):
        store.rewrite_files(stale_snapshot, [], lambda existing: existing)
    assert count_ids_per_table(store.read()) == [Counter("12")] * 3


def test_reading_nonexistent_store_raises(store):
    with pytest.raises(FileNotFoundError):
        store.read()


def test_weekly_refresh_without_matches_still_overwrites_dashboard(store, output):
    assert (
        weekly.weekly_refresh_from_catalogue(
            store, catalogue("1"), SEARCH_TERM, SUNDAY, output
        ).count()
        == 3
    )
    assert (
        weekly.weekly_refresh_from_catalogue(
            store, catalogue("1"), "measles", SUNDAY, output
        ).count()
        == 0
    )


def test_backfill_matches_only_against_latest_article_version(store):
    versions = [make_article(article_id) for article_id in "1234"] + [
        make_article("1", "2021-03-11", title="Measles"),
        make_article("2", "2021-03-11", search_date=LATER),
        make_article("3", "2021-03-11", country=None),
    ]
    weekly.backfill(store, make_df("articles", versions), SEARCH_TERM, EARLIER, SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("4")] * 3


def test_catch_up_fills_gaps_removes_orphan_rows_and_preserves_existing_loads(store):
    store.write_part(history(stored("1", EARLIER)))
    existing_files = list_parquet_files(store)
    store.write_part(
        {
            "pub_authors": make_df(
                "pub_authors", [stored("8"), stored("9", date(2021, 3, 28))]
            )
        },
        "stopped",
    )
    sunday_articles_df = catalogue("2", search_date=SUNDAY)
    for missed_run_dates in ([SUNDAY, LATER, date(2021, 3, 28)], [date(2021, 3, 28)]):
        assert (
            weekly.catch_up_missed_runs(
                store, sunday_articles_df, SEARCH_TERM, EARLIER, date(2021, 3, 30)
            )
            == missed_run_dates
        )
        assert count_ids_per_table(store.read()) == [Counter("122")] * 3
    assert existing_files <= list_parquet_files(store)


def test_catch_up_retry_recovers_from_partial_failure(store, stopping_after):
    with stopping_after("pub_keywords"):
        weekly.catch_up_missed_runs(store, catalogue("1"), SEARCH_TERM, SUNDAY, SUNDAY)
    weekly.catch_up_missed_runs(store, catalogue("1"), SEARCH_TERM, SUNDAY, SUNDAY)
    assert count_ids_per_table(store.read()) == [Counter("1")] * 3


@pytest.mark.parametrize("file_format", FORMATS)
def test_published_report_round_trips_and_replaces_previous_version(
    output, file_format
):
    schema = "label string, n bigint"
    labels = [
        *LABELS,
        None,
        "back\\slash",
        "#hash",
        "a\r\nb",
        r"\N",
        r"\\N",
        r"a\N",
        "\\N\n",
    ]
    report_df = make_df(
        schema, [{"label": label, "n": i} for i, label in enumerate(labels)]
    )
    publish_report(
        make_df(schema, [{"label": "old", "n": 1}]), output, "report", file_format
    )
    assert collect_tuples(
        publish_report(report_df, output, "report", file_format)
    ) == collect_tuples(report_df)


def test_query_failure_preserves_previously_published_report(spark, output):
    publish_report(spark.range(3), output, "report")
    with pytest.raises(Exception, match="broken"):
        publish_report(
            spark.range(3).where(F.raise_error("broken").isNull()), output, "report"
        )
    assert read_published(spark, output, "report").count() == 3


def test_final_write_failure_preserves_previously_published_report(
    spark, output, monkeypatch
):
    original_write = Publication._write

    def write_then_fail(publication, *args):
        original_write(publication, *args)
        assert publication.read().count() == 3
        raise OSError("stopped")

    publish_report(spark.range(3), output, "report")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Publication, "_write", write_then_fail)
        publish_report(spark.range(5), output, "report")
    assert read_published(spark, output, "report").count() == 3
    publish_report(spark.range(7), output, "report", "json")
    assert read_published(spark, output, "report").count() == 7
