"""Publication date parsing and weekly run schedule helpers.

Timestamp calculations use epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month abbreviations used in journal issue dates.
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
# Placeholder for a missing year or month in a period label.
MISSING_PART = "None"
# Lookback window of a weekly run, and the date format the literature service expects for its bounds.
LOOKBACK_DAYS = 7
BOUND_FORMAT = "yyyy/MM/dd"

_YEAR_MONTH = "(?!0000)[0-9]{4}-(0?[1-9]|1[0-2])"
_HOUR_MICROS = 3600 * 10**6
_DAY_MICROS = 24 * _HOUR_MICROS
_WEEK_MICROS = 7 * _DAY_MICROS
# Runs start on Sundays at 07:00 UTC; this is the first such timestamp after the epoch.
_RUN_START_MICROS = 3 * _DAY_MICROS + 7 * _HOUR_MICROS


def month_number(month: Column, names: list[str] = MONTH_NAMES) -> Column:
    """Map exact matches of ``Jan``-``Dec`` to ``01``-``12``, leaving other values unchanged."""
    position = F.array_position(F.lit(names), month)
    return F.when(position > 0, F.lpad(position.cast("string"), 2, "0")).otherwise(
        month
    )


def parse_month(year_month: Column) -> Column:
    """Parse ``yyyy-M`` or ``yyyy-MM`` as the first day of the month. Return null for any other input."""
    return F.when(year_month.rlike(rf"\A{_YEAR_MONTH}\z"), year_month.try_cast("date"))


def _raw_period(issue_date: Column) -> Column:
    year, month = (
        F.coalesce(issue_date[part], F.lit(MISSING_PART)) for part in ("year", "month")
    )
    return F.concat(year, F.lit("-"), month_number(month))


def publication_month(issue_date: Column) -> Column:
    """Return the first day of the issue month, or null if the year or month cannot be parsed."""
    return parse_month(_raw_period(issue_date))


def publication_period(issue_date: Column) -> Column:
    """Format the issue date as ``yyyy-MM``, falling back to its raw parts (e.g. ``2021-None``) if unparseable."""
    return F.coalesce(
        F.date_format(publication_month(issue_date), "yyyy-MM"), _raw_period(issue_date)
    )


def parse_issue_date(issue_date: Column) -> Column:
    """Parse the issue date, defaulting a missing month or day to 1. Return null for invalid dates."""
    month, day = (F.coalesce(issue_date[part], F.lit("1")) for part in ("month", "day"))
    date_str = F.concat(
        issue_date["year"], F.lit("-"), month_number(month), F.lit("-"), day
    )
    return F.when(
        date_str.rlike(rf"\A{_YEAR_MONTH}-[0-9]{{1,2}}\z"), date_str.try_cast("date")
    )


def parse_month_lenient(year: Column, month: Column) -> Column:
    """Return the first day of the month. ``month`` may be numeric or start with a case-insensitive abbreviation."""
    abbreviation = F.regexp_extract(month, rf"(?i)\A({'|'.join(MONTH_NAMES)})", 1)
    month_num = month_number(
        F.lower(abbreviation), [name.lower() for name in MONTH_NAMES]
    )
    return parse_month(
        F.concat(
            year, F.lit("-"), F.when(abbreviation != "", month_num).otherwise(month)
        )
    )


def parse_free_text_month(text: Column) -> Column:
    """The month with which a date such as ``2020 Dec-2021 Jan`` begins."""
    pattern = r"\A([0-9]{4}) ([A-Za-z]{3})"
    return parse_month_lenient(
        F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    )


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential calendar month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's calendar date in UTC."""
    micros = F.unix_micros(timestamp)
    return F.date_from_unix_date(
        ((micros - F.pmod(micros, _DAY_MICROS)) / _DAY_MICROS).cast("int")
    )


def run_week_start(timestamp: Column | str) -> Column:
    """Return the start time of the latest weekly run at or before the timestamp."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros - _RUN_START_MICROS, _WEEK_MICROS))


def next_run_date(timestamp: Column | str) -> Column:
    """Return the date of the first weekly run that starts at or after the timestamp."""
    micros = F.unix_micros(timestamp)
    return utc_date(
        F.timestamp_micros(micros + F.pmod(_RUN_START_MICROS - micros, _WEEK_MICROS))
    )


def sunday_on_or_after(date_col: Column | str) -> Column:
    """Return the first Sunday on or after the date."""
    return F.next_day(F.date_sub(date_col, 1), "Sun")


def covering_run_dates(
    date_col: Column | str, lookback_days: int = LOOKBACK_DAYS
) -> Column:
    """Return the Sunday run dates whose lookback window contains the date.

    Bounds are inclusive, so by default a Sunday falls in two windows.
    """
    run_dates = F.array(
        *(
            F.date_add(sunday_on_or_after(date_col), days)
            for days in range(0, lookback_days + 1, 7)
        )
    )
    return F.filter(
        run_dates, lambda run_date: F.datediff(run_date, date_col) <= lookback_days
    )


def lookback_bounds(
    run_date: date, lookback_days: int = LOOKBACK_DAYS
) -> tuple[date, date]:
    """Return the first and last publication dates in a run's lookback window."""
    return run_date - timedelta(days=lookback_days), run_date


def sundays_between(start: date, end: date) -> list[date]:
    """Return the Sundays from ``start`` to ``end``, inclusive."""
    days_to_sunday = 7 - start.isoweekday()
    return [
        start + timedelta(days=days)
        for days in range(days_to_sunday, (end - start).days + 1, 7)
    ]
