"""Search term and dates for the predefined queries. The underlying jobs take these as parameters."""

from datetime import date

SEARCH_TERM = "COVID-19 vaccine"
# Publication date range of the initial backfill.
BACKFILL_RANGE = (date(2020, 3, 1), date(2021, 3, 1))
# First and last Sunday of the weekly schedule.
SCHEDULE_RANGE = (date(2021, 3, 7), date(2022, 2, 27))
# First Sunday after the last run in the stored history.
NEXT_RUN_DATE = date(2022, 1, 2)
# Run date assigned to a bulk load of the full catalogue.
BULK_LOAD_DATE = date(2022, 4, 3)
# Run date assigned to rows migrated from the legacy database: the day before the backfill.
MIGRATION_LOAD_DATE = date(2021, 2, 28)
