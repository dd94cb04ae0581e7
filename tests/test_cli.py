import shlex

import pytest

from litscope import cli
from litscope.schemas import SCHEMAS
from litscope.sources.publish import read_published
from tests.support import brute_force
from tests.support.rows import (
    add_file,
    make_article,
    assert_same_rows,
    collect_dicts,
    fetch_body,
    record_xml,
    stored,
)

SEARCH_ARGS = "--term vaccine --first 2021-03-01 --last 2021-03-14"


def run_cli(line: str) -> None:
    cli.main(shlex.split(line))


def test_import_then_weekly_refresh(spark, small_dir, tmp_path):
    run_cli(f"import-history --data {small_dir} --store {tmp_path}/store")
    run_cli(
        f"weekly-refresh --data {small_dir} --store {tmp_path}/store --output {tmp_path}/site"
    )
    dashboard = read_published(spark, f"{tmp_path}/site", "dashboard")
    assert_same_rows(
        collect_dicts(dashboard), list(brute_force.weekly_refresh(small_dir))
    )


def test_all_commands_run_against_shared_store(spark, tmp_path):
    data = f"--data {tmp_path}/in"
    store = f"--store {tmp_path}/store"
    output = f"--output {tmp_path}/out"
    for name in SCHEMAS:
        add_file(
            tmp_path / "in", name, [stored("1")] if name.startswith("pub_") else []
        )
    add_file(tmp_path / "in", "articles", [make_article("2")])
    (tmp_path / "landing/run_date=2021-05-02").mkdir(parents=True)
    (tmp_path / "landing/run_date=2021-05-02/a.xml").write_text(
        fetch_body(record_xml("3"))
    )
    command_lines = [
        f"backfill {data} {store} {SEARCH_ARGS}",
        f"import-history {data} {store}",
        f"migrate {data} {store} --run-date 2021-02-28",
        f"catch-up {data} {store} {SEARCH_ARGS}",
        f"weekly-refresh {data} {store} {output} --run-date 2021-03-21",
        f"refresh-from-catalogue {data} {store} {output} --term vaccine",
        f"stream-xml --landing {tmp_path}/landing {store}",
        f"load-xml --landing {tmp_path}/landing {store}",
        *(
            f"{name} {data} {store} --run-date 2021-04-04"
            for name in ("append-new", "ingest", "resume")
        ),
        *(f"{name} {data} {store}" for name in ("upsert", "stream-new")),
        f"refresh-from-files --search-landing {tmp_path}/pages --landing {tmp_path}/landing {store} {output}",
        f"withdraw --ids {tmp_path}/in/id_requests.parquet {store} {output}",
        f"compact {store}",
        f"list-unused --path {tmp_path}/store",
        f"stream-leaderboards --data {tmp_path}/store --output {tmp_path}/boards",
        f"publish {store} {output} --file-format json",
        *(
            f"{name} {data} {output}"
            for name in ("xml-to-articles", "check-responses", "check-articles")
        ),
        *(
            f"{name} {data} {output}"
            for name in ("publish-searches", "learn-topics", "suggest-keywords")
        ),
        *(f"{name} {data} {output}" for name in ("find-persons", "find-institutions")),
        f"search {data} {SEARCH_ARGS}",
        f"build-index {data} --index {tmp_path}/index",
        f"search-index --index {tmp_path}/index {SEARCH_ARGS} {output}",
        *(
            f"stream-{name} {data} {output}"
            for name in ("revisions", "counts", "leaderboards")
        ),
        *(
            f"stream-{name} {data} {output}"
            for name in ("alerts", "arrivals", "reconcile")
        ),
        f"query --data {tmp_path}/store --name double_count_report",
        f"sql {store} {output} --statement 'SELECT article_id FROM pub_info NATURAL JOIN pub_authors'",
    ]
    assert {line.split()[0] for line in command_lines} == cli.COMMANDS.keys()
    for line in command_lines:
        run_cli(line)
    assert sorted(
        row.article_id for row in spark.read.parquet(f"{tmp_path}/out/result").collect()
    ) == ["1", "2", "3"]
    assert [
        row.article_id for row in spark.read.parquet(f"{tmp_path}/out/hits").collect()
    ] == ["2"]


@pytest.mark.parametrize(
    "line",
    [
        "backfill --data x",
        "query --data x --name unknown",
        "ingest --data x --store y --run-date May",
    ],
)
def test_rejects_invalid_options(line):
    with pytest.raises(SystemExit):
        run_cli(line)
