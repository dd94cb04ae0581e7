"""Tests for jobs that rewrite stored rows: upsert, withdrawal, compaction and migration."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from litscope.plans import loading, maintenance
from litscope.schemas import TABLE_NAMES, Tables
from litscope.sources.publish import read_published
from litscope.sources.store import Store
from tests.support.rows import (
    SUNDAY,
    make_article,
    content,
    make_df,
    history,
    count_ids_per_table,
    stored,
    collect_tuples,
)

EARLIER = date(2021, 3, 7)
ARRIVAL = date(2021, 3, 16)
ARTICLE_RECORDS = [
    make_article("1", "2021-03-16"),
    make_article("2", "2021-03-14T23:59"),
    make_article("3", "2021-03-16", title=None),
    make_article("4", "2021-03-16"),
]


@pytest.fixture
def filled(store) -> Store:
    obsolete_row = stored("1", author="Dropped", keyword="dropped")
    store.write_part(
        history(stored("1"), obsolete_row, stored("2"), stored("3", EARLIER))
    )
    return store


def assert_merged(store: Store) -> None:
    revised_title = "COVID-19 vaccine uptake"
    expected = [
        ("1", revised_title, ARRIVAL),
        ("2", "Stored", SUNDAY),
        ("3", "Stored", EARLIER),
        ("4", revised_title, ARRIVAL),
    ]
    assert [
        collect_tuples(df, "article_id", "title", "run_date") for df in store.read()
    ] == [expected] * 3


def get_files_containing_article(store: Store, article_id: str) -> list[list[tuple]]:
    return [
        collect_tuples(
            store.snapshot().rows(name).where(f"article_id = '{article_id}'"), "file"
        )
        for name in TABLE_NAMES
    ]


def test_upsert_replaces_all_rows_for_an_id_and_rewrites_only_affected_files(filled):
    unaffected_files = get_files_containing_article(filled, "3")
    actions_df = maintenance.upsert_revised_articles(
        filled, make_df("articles", ARTICLE_RECORDS)
    )
    assert collect_tuples(actions_df) == [("1", "updated"), ("4", "inserted")]
    assert_merged(filled)
    files_after_upsert = set(Path(filled.path).rglob("*.parquet"))
    assert (
        all(unaffected_files)
        and get_files_containing_article(filled, "3") == unaffected_files
    )
    assert maintenance.upsert_revised_articles(
        filled, make_df("articles", ARTICLE_RECORDS)
    ).isEmpty()
    assert set(Path(filled.path).rglob("*.parquet")) == files_after_upsert


@pytest.mark.parametrize("table", ["pub_info", "pub_keywords"])
def test_failed_upsert_leaves_store_unchanged_and_can_be_retried(
    filled, stopping_after, table
):
    rows_before = content(filled.read())
    with stopping_after(table):
        maintenance.upsert_revised_articles(
            filled, make_df("articles", ARTICLE_RECORDS)
        )
    assert content(filled.read()) == rows_before
    maintenance.upsert_revised_articles(filled, make_df("articles", ARTICLE_RECORDS))
    assert_merged(filled)


def test_upsert_writes_each_row_once_without_partitioning_by_run_date(spark, store):
    records = [make_article(str(day), f"2021-05-{day:02}") for day in range(1, 31)]
    maintenance.upsert_revised_articles(store, make_df("articles", records))
    assert len(list(Path(store.path).glob("pub_*"))) == 3
    assert spark.read.parquet(f"{store.path}/pub_info-*").count() == 30


def test_load_overwrites_its_own_rows_but_preserves_upserts_with_same_run_date(store):
    store.write_part(
        history(stored("1"), stored("5", ARRIVAL)).map(lambda df: df.coalesce(1))
    )
    maintenance.upsert_revised_articles(store, make_df("articles", ARTICLE_RECORDS[:1]))
    loading.ingest_articles(store, make_df("articles", [make_article("6")]), ARRIVAL)
    assert count_ids_per_table(store.read()) == [Counter("16")] * 3
    maintenance.compact_history(store.read(with_parts=True), store)
    loading.ingest_articles(store, make_df("articles", [make_article("7")]), ARRIVAL)
    assert count_ids_per_table(store.read()) == [Counter("17")] * 3


def test_withdrawal_matches_exact_ids_republishes_and_is_idempotent(
    spark, filled, output
):
    filled.write_part(
        {"pub_authors": make_df("pub_authors", [stored("stray")])}, "stopped"
    )
    ids_df = make_df(
        "id_requests",
        [
            {"article_id": article_id}
            for article_id in ("1", "1", "3", "stray", " 2", "02", "9", None)
        ],
    )
    versions = set()
    for _ in range(2):
        maintenance.withdraw_articles(filled, ids_df, output)
        versions.add(filled.snapshot().version)
        assert count_ids_per_table(filled.read()) == [Counter("2")] * 3
        assert (
            collect_tuples(read_published(spark, output, "dashboard"), "n")
            == [(1,)] * 3
        )
    assert len(versions) == 1 and filled.publications_per_run() == {SUNDAY: 1}


def test_in_place_compaction_quarantines_orphan_rows_and_is_idempotent(store):
    store.write_part(
        history(stored("1", EARLIER), stored("1"), stored("1"), stored("2", EARLIER))
    )
    store.write_part(
        {"pub_info": make_df("pub_info", [stored("2"), stored("3")])}, "stopped"
    )
    removed_counts_df = maintenance.compact_history(store.read(), store)
    assert collect_tuples(
        removed_counts_df, "article_id", "run_date", "removed_rows"
    ) == [("1", SUNDAY, 6), ("2", EARLIER, 1)]
    assert collect_tuples(
        maintenance.compact_history(store.read(), store), "removed_rows"
    ) == [(0,), (0,)]
    assert count_ids_per_table(store.read()) == [Counter("12")] * 3
    assert collect_tuples(store.table("stray_pub_info"), "article_id", "abstract") == [
        ("3", "Stored text.")
    ]


def make_legacy_tables() -> Tables:
    row = {
        "title": "Unique",
        "abstract": "Text.",
        "country": "X",
        "pub_date": "2021-3",
        "affiliation_info": "'Lab'",
    }
    rows = [row, row | {"title": "Shared"}]
    return Tables(
        *(
            make_df(name, rows)
            for name in ("old_pub_info", "old_authors", "old_keywords")
        )
    )


def test_migration_preserves_abstracts_and_assigns_ids_only_to_unambiguous_titles(
    store,
):
    id_title_pairs = [
        ("1", "Unique"),
        ("1", "Unique"),
        ("2", "Shared"),
        ("3", "Shared"),
    ]
    articles_df = make_df(
        "articles",
        [make_article(article_id, title=title) for article_id, title in id_title_pairs],
    )
    assert collect_tuples(
        maintenance.migrate_old_store(
            make_legacy_tables(), articles_df, store, SUNDAY
        ).pub_info
    ) == [
        ("1", "Unique", "Text.", "X", "2021-03", date(2021, 3, 1), SUNDAY),
        (None, "Shared", "Text.", "X", "2021-03", date(2021, 3, 1), SUNDAY),
    ]


def test_migration_fails_if_a_table_loses_rows(store, monkeypatch):
    original_migrated_rows = maintenance.migrated_rows
    monkeypatch.setattr(
        maintenance,
        "migrated_rows",
        lambda *args: original_migrated_rows(*args).where("title = 'Unique'"),
    )
    with pytest.raises(RuntimeError, match="had 2 before"):
        maintenance.migrate_old_store(
            make_legacy_tables(), make_df("articles", []), store, SUNDAY
        )


def test_upsert_and_compaction_preserve_migrated_rows_with_null_ids(store):
    maintenance.migrate_old_store(
        make_legacy_tables(),
        make_df("articles", [make_article("1", title="Unique")]),
        store,
        SUNDAY,
    )
    maintenance.upsert_revised_articles(store, make_df("articles", ARTICLE_RECORDS[:1]))
    maintenance.compact_history(store.read(), store)
    assert count_ids_per_table(store.read()) == [Counter(["1", None])] * 3
