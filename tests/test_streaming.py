"""Each incremental job must match the batch result regardless of micro-batch boundaries, restarts and replays."""

import os
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from litscope.operators.audits import publications_with_counts, count_rows_per_key
from litscope.operators.reports import top_authors
from litscope.plans import loading, maintenance, weekly
from litscope.queries import streams
from litscope.queries.sql_fragments import saved_search_hits_sql
from litscope.sources.landing import land_responses, stream_landing
from litscope.sources.tables import read_table, stream_table
from litscope.streaming import increments, ingest, monitors, reports
from litscope.streaming.increments import UpsertTable
from tests.support import brute_force
from tests.support.rows import (
    SUNDAY,
    add_file,
    make_article,
    assert_same_rows,
    collect_dicts,
    fetch_body,
    make_df,
    count_ids_per_table,
    person,
    read_rows,
    record_xml,
    response,
    run_sql,
    stored,
    collect_tuples,
)

ONE_FILE = 1


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Feed tables to a job in two rounds, injecting one failure after a batch is written but before it is committed."""
    input_dir = tmp_path / "inbox"
    failing_batch_ids = [1]

    def process_with_failure(stream, handler, *args):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id in failing_batch_ids:
                failing_batch_ids.remove(batch_id)
                raise OSError("stopped on purpose")

        increments.process_available(stream, handle_then_fail, *args)

    for module in (ingest, monitors, reports):
        monkeypatch.setattr(module, "process_available", process_with_failure)

    def run(
        job,
        *table_names,
        write_rows=add_file,
        open_stream=lambda folder, name: stream_table(spark, folder, name, ONE_FILE),
    ):
        def start_job():
            return job(*(open_stream(str(input_dir), name) for name in table_names))

        rows = {name: read_rows(awkward_dir, name) for name in table_names}
        for name in table_names:
            Random(3).shuffle(rows[name])
            write_rows(input_dir, name, rows[name][0::3])
        start_job()
        for name in table_names:
            write_rows(input_dir, name, rows[name][1::3])
            write_rows(input_dir, name, rows[name][2::3])
        with pytest.raises(Exception, match="stopped on purpose"):
            start_job()
        start_job()
        return start_job()

    return run


def test_xml_files_are_loaded_exactly_once(spark, deliver, store, awkward_dir):
    def write_xml_files(input_dir: Path, name: str, responses: list[dict]) -> None:
        for response in responses:
            folder = input_dir / f"run_date={response['run_date']}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"{response['response_id']}.xml").write_bytes(
                (response["body"] or "").encode()
            )

    deliver(
        lambda records: ingest.ingest_xml(store, records),
        "fetch_responses",
        write_rows=write_xml_files,
        open_stream=lambda folder, name: stream_landing(spark, folder),
    )
    assert_same_rows(
        collect_dicts(count_rows_per_key(store.read())),
        brute_force.load_fetched_xml(awkward_dir),
    )
    n_bad = sum(
        row["bad_records"] for row in brute_force.validate_fetch_responses(awkward_dir)
    )
    assert store.table("bad_records").count() == n_bad


def test_running_report(deliver, output, awkward_dir):
    result = deliver(
        lambda articles: reports.running_report(articles, output), "articles"
    )
    assert_same_rows(
        collect_dicts(result), run_sql(streams.STREAM_RUNNING_REPORT_SQL, awkward_dir)
    )


def test_leaderboards(deliver, output, awkward_dir):
    result = deliver(
        lambda *tables: reports.leaderboards(*tables, output),
        "pub_authors",
        "pub_keywords",
    )
    assert_same_rows(
        collect_dicts(result), run_sql(streams.STREAM_LEADERBOARDS_SQL, awkward_dir)
    )


def test_latest_revision(deliver, output, awkward_dir):
    result = deliver(
        lambda articles: ingest.keep_latest_revision(articles, output), "articles"
    )
    assert_same_rows(
        collect_dicts(result), brute_force.read_latest_articles(awkward_dir)
    )


def test_weekly_arrivals(deliver, output, awkward_dir):
    result = deliver(
        lambda articles: monitors.weekly_arrivals(articles, output), "articles"
    )
    assert_same_rows(
        collect_dicts(result), run_sql(streams.STREAM_WEEKLY_ARRIVALS_SQL, awkward_dir)
    )


def test_fetch_reconciliation(deliver, output, awkward_dir):
    result = deliver(
        lambda *tables: monitors.reconcile_fetches(*tables, output),
        "search_responses",
        "fetch_responses",
    )
    assert_same_rows(
        collect_dicts(result), list(brute_force.stream_fetch_reconcile(awkward_dir))
    )


def assert_one_allowed_row_per_key(
    actual: list[dict], allowed: list[dict], *keys: str
) -> None:
    """Assert that `actual` has exactly one row per key in `allowed`, and that each is an allowed row."""
    allowed_by_key = defaultdict(list)
    for row in allowed:
        allowed_by_key[tuple(row[key] for key in keys)].append(row)
    assert allowed_by_key
    assert sorted(tuple(row[key] for key in keys) for row in actual) == sorted(
        allowed_by_key
    )
    assert [
        row
        for row in actual
        if row not in allowed_by_key[tuple(row[key] for key in keys)]
    ] == []


def get_candidate_alerts(data_dir: str) -> list[dict]:
    return run_sql(
        f"SELECT search_id, article_id, received_at FROM {saved_search_hits_sql('articles')}",
        data_dir,
    )


def get_new_article_records(data_dir: str) -> list[dict]:
    existing_ids = {row["article_id"] for row in read_rows(data_dir, "pub_info")}
    return [
        {name: record[name] for name in ("article_id", "title", "country")}
        | brute_force.row_counts(record)
        for record in read_rows(data_dir, "articles")
        if brute_force.is_complete(record) and record["article_id"] not in existing_ids
    ]


def test_each_alert_is_raised_once(spark, deliver, output, awkward_dir):
    searches_df = read_table(spark, awkward_dir, "saved_searches")
    result = deliver(
        lambda articles: monitors.search_alerts(articles, searches_df, output),
        "articles",
    )
    assert_one_allowed_row_per_key(
        collect_dicts(result),
        get_candidate_alerts(awkward_dir),
        "search_id",
        "article_id",
    )


def test_each_new_article_is_stored_once_from_a_single_record(
    spark, deliver, store, awkward_dir
):
    existing_df = read_table(spark, awkward_dir, "pub_info")
    deliver(
        lambda articles: ingest.append_new_only(store, articles, existing_df),
        "articles",
    )
    result = publications_with_counts(store.read(), "title", "country")
    assert_one_allowed_row_per_key(
        collect_dicts(result), get_new_article_records(awkward_dir), "article_id"
    )


def test_stream_queries_with_nondeterministic_deduplication_return_one_row_per_key(
    spark, small_dir
):
    alerts = collect_dicts(streams.stream_search_alerts(spark, small_dir))
    assert_one_allowed_row_per_key(
        alerts, get_candidate_alerts(small_dir), "search_id", "article_id"
    )
    assert_one_allowed_row_per_key(
        collect_dicts(streams.stream_append_new_only(spark, small_dir)),
        get_new_article_records(small_dir),
        "article_id",
    )


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path, output):
    add_file(tmp_path, "articles", [make_article("1")])
    ingest.keep_latest_revision(stream_table(spark, str(tmp_path), "articles"), output)
    os.utime(add_file(tmp_path, "articles", [make_article("2")]), (10**9, 10**9))
    assert (
        ingest.keep_latest_revision(
            stream_table(spark, str(tmp_path), "articles"), output
        ).count()
        == 2
    )


def test_compaction_preserves_data_and_limits_directories_read(spark, output):
    schema = "key int, value int"
    table = UpsertTable(
        spark,
        output,
        schema,
        lambda df: df.groupBy("key").agg(F.max("value").alias("value")),
        3,
    )
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 7]:
        table.upsert(
            make_df(
                schema, [{"key": batch_id, "value": 0}, {"key": -1, "value": batch_id}]
            ),
            batch_id,
        )
        assert collect_tuples(table.read()) == [
            (-1, batch_id),
            *((key, 0) for key in range(batch_id + 1)),
        ]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }


def test_leaderboards_reflect_store_loads(store, output):
    for day in (7, 14, 14):
        loading.ingest_articles(
            store, make_df("articles", [make_article("1")]), date(2021, 3, day)
        )
        leaderboards_df = reports.update_leaderboards(store, output)
        assert collect_tuples(leaderboards_df) == [
            ("author", 1, "Ana Reyes", day // 7),
            ("keyword", 1, "vaccine", day // 7),
        ]


def test_leaderboards_match_batch_report_after_upserts_and_withdrawals(store, output):
    def assert_matches_report():
        leaderboard_df = reports.update_leaderboards(store, output).where(
            "board = 'author'"
        )
        report_df = top_authors(store.table("pub_authors"))
        assert collect_tuples(
            leaderboard_df, "position", "label", "n"
        ) == collect_tuples(report_df, "position", "author", "n")

    loading.ingest_articles(
        store,
        make_df(
            "articles", [make_article(article_id) for article_id in "123"]
        ).coalesce(2),
        SUNDAY,
    )
    assert_matches_report()
    revised = make_article("1", "2021-04-01", authors=[person("Cy", "Oak")])
    maintenance.upsert_revised_articles(store, make_df("articles", [revised]))
    assert_matches_report()
    maintenance.withdraw_articles(
        store,
        make_df("id_requests", [{"article_id": article_id} for article_id in "23"]),
        output,
    )
    assert_matches_report()


def test_stream_table_rejects_store_path(spark, store):
    store.create()
    with pytest.raises(ValueError, match="is a store"):
        stream_table(spark, store.path, "pub_authors")


def test_weekly_job_neither_overwrites_same_day_streamed_rows_nor_treats_them_as_its_run(
    spark, store, tmp_path
):
    def stream_articles(*ids: str) -> None:
        add_file(
            tmp_path,
            "articles",
            [make_article(article_id, str(SUNDAY)) for article_id in ids],
        )
        ingest.append_new_only(store, stream_table(spark, str(tmp_path), "articles"))

    stream_articles("1", "2")
    hits_df = make_df("articles", [make_article("3")])
    assert weekly.catch_up_missed_runs(store, hits_df, "vaccine", SUNDAY, SUNDAY) == [
        SUNDAY
    ]
    stream_articles("1", "3", "4")
    loading.append_new_only(
        store, make_df("articles", [make_article("2"), make_article("3")]), SUNDAY
    )
    assert count_ids_per_table(store.read()) == [Counter("1234")] * 3


def test_batch_and_stream_share_landing_dir_without_duplicates(spark, store, tmp_path):
    landing_dir = str(tmp_path / "landing")
    for i, job in enumerate(["batch", "stream", "batch", "stream"]):
        land_responses(
            make_df("fetch_responses", [response(i, fetch_body(record_xml(str(i))))]),
            landing_dir,
        )
        if job == "batch":
            loading.load_fetched_xml(store, landing_dir)
        else:
            ingest.ingest_xml(store, stream_landing(spark, landing_dir))
        assert count_ids_per_table(store.read()) == [Counter("0123"[: i + 1])] * 3


def test_previously_unranked_label_enters_leaderboard_with_cumulative_count(
    spark, tmp_path, output
):
    def stream_authors(*names: str):
        add_file(tmp_path, "pub_authors", [stored("1", author=name) for name in names])
        add_file(tmp_path, "pub_keywords", [])
        tables = (
            stream_table(spark, str(tmp_path), name)
            for name in ("pub_authors", "pub_keywords")
        )
        return dict(collect_tuples(reports.leaderboards(*tables, output), "label", "n"))

    assert "z" not in stream_authors(*"abcdefghij" * 3, "z", "z")
    assert stream_authors("z", "z") == dict.fromkeys("abcdefghi", 3) | {"z": 4}
