from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from litscope.functions import dates, text
from litscope.operators.normalize import (
    author_rows,
    filter_complete_records,
    keyword_rows,
    with_completeness,
)
from tests.support.rows import (
    make_article,
    utc_timestamp,
    collect_dicts,
    make_df,
    person,
    collect_tuples,
)


def evaluate_expression(expression: Column):
    return collect_dicts(
        SparkSession.active().range(1).select(expression.alias("value"))
    )[0]["value"]


def issue(year, month, day=None) -> Column:
    parts = {"year": year, "month": month, "day": day}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in parts.items())
    )


@pytest.mark.parametrize(
    ("year", "month", "period", "first_day"),
    [
        ("2021", "Mar", "2021-03", date(2021, 3, 1)),
        ("2021", "3", "2021-03", date(2021, 3, 1)),
        ("2021", None, "2021-None", None),
        (None, "Mar", "None-03", None),
        (None, None, "None-None", None),
        ("2021", "mar", "2021-mar", None),
        ("2021", "13", "2021-13", None),
        ("2021", "3\n", "2021-3\n", None),
        ("0000", "1", "0000-1", None),
    ],
)
def test_publication_period_is_parsed_or_falls_back_to_raw_value(
    year, month, period, first_day
):
    assert evaluate_expression(dates.publication_period(issue(year, month))) == period
    assert evaluate_expression(dates.publication_month(issue(year, month))) == first_day


@pytest.mark.parametrize(
    ("parts", "expected"),
    [
        (("2020", "Feb", "29"), date(2020, 2, 29)),
        (("2021", "Feb", "29"), None),
        (("2021", None, None), date(2021, 1, 1)),
        (("2021", "", None), None),
        ((None, "Feb", "1"), None),
    ],
)
def test_parse_issue_date_accepts_only_valid_dates(parts, expected):
    assert evaluate_expression(dates.parse_issue_date(issue(*parts))) == expected


@pytest.mark.parametrize(
    ("instant", "week_start", "next_run"),
    [
        ("2022-01-02T06:59:59.999999", "2021-12-26T07:00", date(2022, 1, 2)),
        ("2022-01-02T07:00", "2022-01-02T07:00", date(2022, 1, 2)),
        ("2022-01-02T07:00:00.000001", "2022-01-02T07:00", date(2022, 1, 9)),
        ("1969-12-31T23:00", "1969-12-28T07:00", date(1970, 1, 4)),
    ],
)
def test_runs_start_on_sundays_at_7am_utc_in_any_session_time_zone(
    configure, instant, week_start, next_run
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    assert evaluate_expression(
        dates.run_week_start(F.lit(utc_timestamp(instant)))
    ) == utc_timestamp(week_start)
    assert (
        evaluate_expression(dates.next_run_date(F.lit(utc_timestamp(instant))))
        == next_run
    )


@pytest.mark.parametrize(
    ("day", "lookback", "runs"),
    [(13, 7, [14]), (14, 7, [14, 21]), (8, 5, []), (13, 15, [14, 21, 28])],
)
def test_covering_run_dates(day, lookback, runs):
    assert evaluate_expression(
        dates.covering_run_dates(F.lit(date(2021, 3, day)), lookback)
    ) == [date(2021, 3, run_day) for run_day in runs]


@given(st.dates(date(2000, 1, 1), date(2030, 1, 1)), st.integers(-10, 60))
def test_sundays_between_returns_all_sundays_in_range(start_date, n_days):
    days = [start_date + timedelta(days=offset) for offset in range(n_days + 1)]
    assert dates.sundays_between(start_date, start_date + timedelta(days=n_days)) == [
        day for day in days if day.weekday() == 6
    ]


def test_tokens_are_unicode_alphanumeric_sequences():
    assert evaluate_expression(text.tokens(F.lit("COVID-19 <i>Доза</i>_疫苗 x²"))) == [
        "covid",
        "19",
        "i",
        "доза",
        "i",
        "疫苗",
        "x²",
    ]


@pytest.mark.parametrize("word", ["İSTANBUL É I", "ΟΔΟΣ ΣΑΣ.", "STRAẞE"])
def test_lower_case_follows_unicode_case_mapping(word):
    assert evaluate_expression(text.lower_case(F.lit(word))) == word.lower()


def test_normalize_text_strips_composed_and_decomposed_accents():
    assert {
        evaluate_expression(text.normalize_text(F.lit(name)))
        for name in ["Émile-Öst", "Émile Öst.", "emile  ost"]
    } == {"emile ost"}


def test_digest_distinguishes_null_from_empty():
    array_exprs = [
        "CAST(NULL AS array<string>)",
        "array()",
        "array(NULL)",
        "array('')",
        "array('', '')",
    ]
    assert len(
        {
            evaluate_expression(
                text.digest(F.expr(expr).cast("array<string>").alias("x"))
            )
            for expr in array_exprs
        }
    ) == len(array_exprs)


def test_completeness_treats_empty_values_as_present_and_nulls_as_missing():
    records = [
        make_article(
            "1",
            title="",
            country="",
            authors=[],
            issue_date={},
            abstract_sections=[""],
            keyword_lists=[None],
        ),
        make_article("2", abstract_sections=[None, "Second part."], title=None),
        make_article("3", abstract_sections=[]),
        make_article("4", keyword_lists=None),
    ]
    completeness_df = with_completeness(make_df("articles", records))
    assert dict(collect_tuples(completeness_df, "article_id", "missing")) == {
        "1": "",
        "2": "title,abstract",
        "3": "abstract",
        "4": "",
    }
    assert collect_tuples(
        filter_complete_records(completeness_df, require_keywords=True), "article_id"
    ) == [("1",)]


def test_records_with_duplicate_ids_keep_their_own_authors():
    records = [
        make_article(
            "1",
            authors=[
                person("Ana", "Reyes", "North Lab", "Affiliation Office"),
                person(None, "Okoro"),
            ],
        ),
        make_article("1", authors=[]),
    ]
    assert collect_tuples(
        author_rows(make_df("articles", records)), "author", "affiliation"
    ) == [
        ("Ana Reyes", "Affiliation Office"),
        (None, None),
        (None, None),
    ]


def test_each_empty_keyword_list_produces_a_null_row():
    articles_df = make_df(
        "articles",
        [make_article("1", keyword_lists=[["mRNA ", "MRNA ", ""], [], None])],
    )
    assert collect_tuples(keyword_rows(articles_df), "keyword") == [
        ("",),
        ("mrna ",),
        ("mrna ",),
        (None,),
        (None,),
    ]
