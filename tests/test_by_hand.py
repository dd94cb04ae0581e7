"""Small test cases with expected results computed by hand, independently of the library and its SQL."""

import math
from datetime import date
from pathlib import Path

import pytest

from litscope.cli import discover_queries
from litscope.operators import reports
from litscope.plans import loading
from tests.support.rows import (
    SUNDAY,
    add_file,
    make_article,
    utc_timestamp,
    person,
    stored,
    collect_tuples,
)

JAN, FEB, MAR, APR, MAY, JUN = (date(2021, month, 1) for month in range(1, 7))
WEEKS = [date(2021, 3, day) for day in (7, 14, 21, 28)]


@pytest.fixture
def result_of(spark, tmp_path):
    """Run a query on the given tables and round floats in the result. ``history`` populates all three history tables."""

    def run_query(
        name: str, history: list[dict] = (), **tables: list[dict]
    ) -> set[tuple]:
        for table, rows in (
            dict.fromkeys(["pub_info", "pub_authors", "pub_keywords"], list(history))
            | tables
        ).items():
            add_file(tmp_path, table, rows)
        rows = collect_tuples(discover_queries()[name](spark, str(tmp_path)))
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query


def search(search_id: int, term: str, first: date = MAR, last: date = APR) -> dict:
    return {"search_id": search_id, "term": term, "min_date": first, "max_date": last}


def test_xml_batch_produces_expected_reports(store, tmp_path):
    partition_dir = tmp_path / "landing" / f"run_date={SUNDAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "batch.xml").write_bytes(
        (Path(__file__).parent / "support" / "batch.xml").read_bytes()
    )
    loading.load_fetched_xml(store, str(partition_dir.parent))
    pub_info, pub_authors, pub_keywords = history = store.read()

    assert [table.count() for table in history] == [4, 7, 7]
    assert collect_tuples(
        reports.pubs_by_country(pub_info), "position", "country", "n", "share"
    ) == [
        (1, "England", 2, 0.5),
        (2, "Switzerland", 1, 0.25),
        (3, "United States", 1, 0.25),
    ]
    assert collect_tuples(
        reports.pubs_by_month(pub_info), "position", "pub_period", "n"
    ) == [
        (1, "2021-03", 2),
        (2, "2021-None", 1),
        (3, "None-None", 1),
    ]
    assert collect_tuples(
        reports.top_authors(pub_authors), "position", "author", "n", "affiliation"
    ) == [
        (1, "Ana Reyes", 3, "Affiliation Office"),
        (2, "Bo Lind", 2, "South Institute"),
    ]
    keywords = collect_tuples(reports.top_keywords(pub_keywords))
    assert keywords == [
        (1, "covid-19", 3),
        (2, "vaccine", 2),
        (3, "mrna", 1),
        (4, None, 0),
    ]
    assert reports.dashboard(pub_info, pub_authors).count() == 8


def test_dashboard_history_tracks_author_leaving_and_reentering_panel(result_of):
    rows = [
        stored("1", week, author=name)
        for week, names in zip(WEEKS, ["AABC", "DD", "CC"])
        for name in names
    ]
    assert {
        row[:1] + row[2:]
        for row in result_of("dashboard_history", rows)
        if row[1] == "author"
    } == {
        *(
            (WEEKS[0], *entry)
            for entry in [(1, "A", 2, None), (2, "B", 1, None), (3, "C", 1, None)]
        ),
        *(
            (WEEKS[1], *entry)
            for entry in [(1, "A", 2, 1), (2, "D", 2, None), (3, "B", 1, 2)]
        ),
        *(
            (WEEKS[2], *entry)
            for entry in [(1, "C", 3, None), (2, "A", 2, 1), (3, "D", 2, 2)]
        ),
    }


def test_forecast_extrapolates_trend_including_empty_months_and_clamps_at_zero(
    result_of,
):
    months = {
        "Rising": [FEB, MAR, MAR, MAR, APR, None],
        "Falling": [JAN, JAN, JAN, FEB, FEB, FEB, MAR],
    }
    rows = [
        stored(str(i), country=country, pub_month=month)
        for country in months
        for i, month in enumerate(months[country])
    ]
    assert result_of("forecast_country_volume", rows * 2) == {
        *zip(["Rising"] * 3, [APR, MAY, JUN], [4.3333, 5.8333, 7.3333]),
        *zip(["Falling"] * 3, [APR, MAY, JUN], [0.3333, 0, 0]),
    }


def test_rising_keywords_compare_with_previous_calendar_month(result_of):
    keywords = {JAN: "aab", FEB: "aabbbc", APR: "a"}
    rows = [
        stored(f"{month}/{i}", pub_month=month, keyword=k)
        for month in keywords
        for i, k in enumerate(keywords[month])
    ]
    assert result_of(
        "rising_keywords", [*rows, rows[0], stored("undated", pub_month=None)]
    ) == {
        (JAN, 1, "a", 2, 0, 3),
        (JAN, 2, "b", 1, 0, 2),
        (FEB, 1, "b", 3, 1, 2),
        (FEB, 2, "c", 1, 0, 2),
        (APR, 1, "a", 1, 0, 2),
    }


def test_cohorts_count_distinct_authors_per_month(result_of):
    author_months = [
        ("A", JAN),
        ("A", MAR),
        ("A", MAR),
        ("B", JAN),
        ("C", MAR),
        ("D", None),
        (None, JAN),
    ]
    rows = [
        stored(str(i), author=name, pub_month=month)
        for i, (name, month) in enumerate(author_months)
    ]
    assert result_of("author_cohorts", rows) == {
        (JAN, 0, 2, 1),
        (JAN, 2, 1, 0.5),
        (MAR, 0, 1, 1),
    }


def test_country_trend_fills_missing_months(result_of):
    entries = [
        ("1", "X", JAN),
        ("1", "X", JAN),
        ("2", "X", JAN),
        ("3", "X", APR),
        ("4", "Y", MAR),
        ("3", "Y", APR),
    ]
    rows = [
        stored(article_id, country=country, pub_month=month)
        for article_id, country, month in entries
    ]
    assert result_of("country_month_trend", rows) == {
        ("X", JAN, 2, 2, 2, 1),
        ("X", FEB, 0, 2, 1, None),
        ("X", MAR, 0, 2, 0.6667, 0),
        ("X", APR, 1, 3, 0.3333, 0.5),
        ("Y", MAR, 1, 1, 1, 1),
        ("Y", APR, 1, 2, 1, 0.5),
    }


def test_revision_history_adds_version_only_when_tracked_fields_change(result_of):
    changes = {"country": None, "keyword_lists": []}
    records = [
        make_article("1", str(JAN)),
        make_article("1", str(FEB), journal="Other"),
        make_article("1", str(MAR), **changes),
    ]
    assert result_of(
        "article_revision_history",
        articles=[*records, *records, make_article("1", str(APR))],
    ) == {
        ("1", 1, utc_timestamp(str(JAN)), utc_timestamp(str(MAR)), ""),
        (
            "1",
            2,
            utc_timestamp(str(MAR)),
            utc_timestamp(str(APR)),
            "country,keyword_lists",
        ),
        ("1", 3, utc_timestamp(str(APR)), None, "country,keyword_lists"),
    }


def test_affiliation_periods_use_article_majority_and_span_missed_loads(result_of):
    first_load = [("1", "Y"), ("2", "Y"), ("3", "X"), ("3", "X"), ("3", "X")]
    loads = {
        WEEKS[0]: first_load,
        WEEKS[1]: [("4", None)],
        WEEKS[2]: [("5", "Y")],
        WEEKS[3]: first_load[1:],
        APR: [("6", "Y")],
    }
    rows = [
        stored(article_id, run_date, author="A", affiliation=affiliation)
        for run_date in loads
        for article_id, affiliation in loads[run_date]
    ]
    assert result_of("author_affiliation_history", rows) == {
        ("A", WEEKS[0], WEEKS[3], "Y", 2),
        ("A", WEEKS[3], APR, "X", 1),
        ("A", APR, None, "Y", 1),
    }


def test_each_saved_search_is_ranked_within_its_date_range(result_of):
    documents = [
        ("1", "dose dose", MAR),
        ("2", "dose trial", MAR),
        ("3", "other text", MAR),
        ("4", "dose trial", MAY),
    ]
    articles = [
        make_article(article_id, title=title, abstract_sections=None, search_date=day)
        for article_id, title, day in documents
    ]
    searches = [search(1, "dose"), search(2, "TRIAL, dose", last=JUN), search(3, "?")]
    two_term_score = round(math.log(1 + 1.5 / 3.5) + math.log(2), 4)
    assert result_of(
        "rank_saved_searches", articles=articles, saved_searches=searches
    ) == {
        (1, "1", 1, round(math.log(1.6) * 4.4 / 3.2, 4)),
        (1, "2", 2, round(math.log(1.6), 4)),
        (2, "2", 1, two_term_score),
        (2, "4", 2, two_term_score),
    }


def test_saved_search_dashboard_counts_hits_whose_latest_version_is_complete(result_of):
    articles = [
        make_article("1", authors=[person("Cy", "Oak")] * 2 + [person(None, "Half")]),
        make_article(
            "2", title="Vaccine trial", country="Eastland", issue_date={"year": "2020"}
        ),
        make_article("3"),
        make_article("3", "2021-03-11", country=None),
    ]
    searches = [search(1, "vaccine"), search(2, "trial"), search(3, "measles")]
    assert result_of(
        "saved_search_dashboards", articles=articles, saved_searches=searches
    ) == {
        (1, "month", 1, "2020-None", 1),
        (1, "month", 2, "2021-03", 1),
        (1, "country", 1, "Eastland", 1),
        (1, "country", 2, "Northland", 1),
        (1, "author", 1, "Cy Oak", 2),
        (1, "author", 2, "Ana Reyes", 1),
        (2, "month", 1, "2020-None", 1),
        (2, "country", 1, "Eastland", 1),
        (2, "author", 1, "Ana Reyes", 1),
    }


def test_required_lookback_spans_publication_to_first_run_after_arrival(result_of):
    arrivals = ["2021-02-01", "2021-03-14T06:59", "2021-03-14T07:01"]
    articles = [make_article(str(i), received) for i, received in enumerate(arrivals)]
    articles += [
        make_article("0", "2021-06-01"),
        make_article("3", search_date=SUNDAY),
        make_article("4", search_date=None),
    ]
    assert result_of("lookback_coverage", articles=articles) == {
        (0, 1, 0.25),
        (4, 2, 0.75),
        (11, 1, 1),
    }
