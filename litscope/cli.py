"""Command-line interface. Each subcommand is a function whose parameters define its options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope import queries
from litscope.functions.dates import LOOKBACK_DAYS
from litscope.operators import search as searching
from litscope.operators.saved_searches import saved_search_dashboards
from litscope.plans import enrichment, intake, loading, maintenance, weekly
from litscope.plans.search_index import SearchIndex
from litscope.scale.scratch import temporary_scratch
from litscope.session import build_session
from litscope.sources.fetch_xml import BOOK_TAG, RECORD_TAG
from litscope.sources.landing import stream_landing
from litscope.sources.manifests import Manifests
from litscope.sources.publish import FORMATS, publish_report, write_table
from litscope.sources.store import Store, collect_run_dates
from litscope.sources.tables import (
    read_history,
    read_old_store,
    read_table,
    stream_table,
)
from litscope.streaming import ingest as stream_ingest
from litscope.streaming import monitors
from litscope.streaming import reports as stream_reports

OPTIONS = {
    "data": {"help": "folder of input tables; a store will do for the history"},
    "landing": {"help": "folder of fetched XML files, in subfolders run_date=<date>"},
    "search_landing": {
        "help": "folder of XML search pages, in subfolders run_date=<date>"
    },
    "ids": {"help": "Parquet table with a column article_id"},
    "path": {"help": "a store, an index or one published report"},
    "store": {"help": "folder of the three stored tables"},
    "target": {"help": "folder of a store whose content the result replaces"},
    "output": {"help": "folder under which results are written"},
    "index": {"help": "folder of the search index"},
    "term": {"help": "search term; a hit holds all of its words"},
    "run_date": {"type": date.fromisoformat, "help": "date of the load, as yyyy-mm-dd"},
    "first": {"type": date.fromisoformat, "help": "first date of the range"},
    "last": {"type": date.fromisoformat, "help": "last date of the range"},
    "lookback_days": {
        "type": int,
        "help": "days before the run date that a run searches",
    },
    "limit": {"type": int, "help": "most hits to return"},
    "record_tag": {"help": "XML element of one article"},
    "book_tag": {"help": "XML element of one book"},
    "n_topics": {"type": int, "help": "number of topics"},
    "held_out": {
        "help": "last digits of the ids kept out of training to measure it; empty to learn from all"
    },
    "file_format": {"choices": list(FORMATS), "help": "format of the written results"},
    "name": {"help": "name of the query"},
    "statement": {"help": "Spark SQL over pub_info, pub_authors and pub_keywords"},
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register the function as a subcommand, using its docstring as the help text."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public functions in ``litscope.queries`` that return a DataFrame, keyed by name."""
    modules = (
        import_module(info.name)
        for info in pkgutil.iter_modules(queries.__path__, "litscope.queries.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _write_or_show(
    df: DataFrame, output: str | None, name: str, file_format: str
) -> None:
    if output:
        write_table(df, output, name, file_format)
    else:
        (df.orderBy("position") if "position" in df.columns else df).show(
            30, truncate=60
        )


@command
def weekly_refresh(
    spark,
    data,
    store,
    output,
    run_date=None,
    file_format="parquet",
    record_tag=RECORD_TAG,
):
    """Load the service responses for one or all runs, then republish the reports and dashboard."""
    run_filter = F.col("run_date") == run_date if run_date else F.lit(True)
    search_df = read_table(spark, data, "search_responses").where(run_filter)
    fetch_df = read_table(spark, data, "fetch_responses").where(run_filter)
    weekly.weekly_refresh(
        Store(spark, store), search_df, fetch_df, output, file_format, record_tag
    )


@command
def refresh_from_files(
    spark,
    search_landing,
    landing,
    store,
    output,
    run_date=None,
    file_format="parquet",
    record_tag=RECORD_TAG,
):
    """Load the landed search and fetch XML for one or all runs, then republish the reports and dashboard."""
    target = Store(spark, store)
    run_dates = [run_date] if run_date else None
    weekly.weekly_refresh_from_files(
        target, search_landing, landing, output, run_dates, file_format, record_tag
    )


@command
def refresh_from_catalogue(
    spark,
    data,
    store,
    output,
    term,
    run_date=None,
    lookback_days=LOOKBACK_DAYS,
    file_format="parquet",
):
    """Load catalogue search hits for the week ending on the run date (default: today), then republish."""
    run_date = run_date or datetime.now(timezone.utc).date()
    articles = read_table(spark, data, "articles")
    weekly.weekly_refresh_from_catalogue(
        Store(spark, store),
        articles,
        term,
        run_date,
        output,
        file_format,
        lookback_days,
    )


@command
def backfill(spark, data, store, term, first, last):
    """Load all catalogue search hits in a publication date range."""
    weekly.backfill(
        Store(spark, store), read_table(spark, data, "articles"), term, first, last
    )


@command
def catch_up(spark, data, store, term, first, last, lookback_days=LOOKBACK_DAYS):
    """Backfill the Sunday runs in a date range that have no stored data."""
    articles = read_table(spark, data, "articles")
    weekly.catch_up_missed_runs(
        Store(spark, store), articles, term, first, last, lookback_days
    )


@command
def publish(spark, store, output, file_format="parquet"):
    """Republish the four reports and the dashboard."""
    weekly.publish_reports(Store(spark, store).read(), output, file_format)


@command
def load_xml(spark, landing, store, run_date=None, record_tag=RECORD_TAG):
    """Load XML files from the landing directory for one or all runs."""
    loading.load_fetched_xml(
        Store(spark, store), landing, [run_date] if run_date else None, record_tag
    )


@command
def xml_to_articles(spark, data, output, record_tag=RECORD_TAG):
    """Parse fetch responses into a catalogue whose directory can be passed as --data."""
    intake.xml_to_articles(
        read_table(spark, data, "fetch_responses"), output, record_tag
    )


@command
def check_responses(spark, data, output, record_tag=RECORD_TAG, book_tag=BOOK_TAG):
    """Write each fetch response's status and each run's ids, and quarantine unparseable responses."""
    fetch_df, search_df = (
        read_table(spark, data, name)
        for name in ("fetch_responses", "search_responses")
    )
    write_table(
        intake.validate_fetch_responses(fetch_df, output, record_tag, book_tag),
        output,
        "response_status",
    )
    write_table(intake.parse_search_responses(search_df, output), output, "listed_ids")


@command
def check_articles(spark, data, output):
    """Validate articles and write complete and rejected records separately."""
    intake.validate_articles(read_table(spark, data, "articles"), output)


@command
def ingest(spark, data, store, run_date):
    """Load all complete records from the articles table, including duplicates."""
    loading.ingest_articles(
        Store(spark, store), read_table(spark, data, "articles"), run_date
    )


@command
def resume(spark, data, store, run_date):
    """Resume an interrupted ingest, writing only the remaining tables."""
    loading.resume_load(
        Store(spark, store), read_table(spark, data, "articles"), run_date
    )


@command
def append_new(spark, data, store, run_date):
    """Load only the articles that are not already in the store."""
    loading.append_new_only(
        Store(spark, store), read_table(spark, data, "articles"), run_date
    )


@command
def upsert(spark, data, store):
    """Merge new and revised articles into the store."""
    maintenance.upsert_revised_articles(
        Store(spark, store), read_table(spark, data, "articles")
    )


@command
def withdraw(spark, ids, store, output, file_format="parquet"):
    """Remove articles from every load, then republish the reports and dashboard."""
    maintenance.withdraw_articles(
        Store(spark, store), spark.read.parquet(ids), output, file_format
    )


@command
def list_unused(spark, path):
    """List directories containing only superseded data or failed writes, for your retention policy to expire."""
    print(*Manifests(spark, path).unused_folders(), sep="\n")


@command
def compact(spark, store, target=None):
    """Deduplicate stored articles, in place or into another store."""
    maintenance.compact_history(
        Store(spark, store).read(with_parts=True), Store(spark, target or store)
    )


@command
def import_history(spark, data, store):
    """Import exported pub_info, pub_authors and pub_keywords tables into the store, one load per run date."""
    history = read_history(spark, data)
    Store(spark, store).replace_loads(history, collect_run_dates(*history))


@command
def migrate(spark, data, store, run_date):
    """Migrate the legacy title-keyed database into the store as a single load."""
    articles = read_table(spark, data, "articles")
    maintenance.migrate_old_store(
        read_old_store(spark, data), articles, Store(spark, store), run_date
    )


@command
def search(
    spark,
    data,
    term,
    first,
    last,
    limit=searching.MAX_HITS,
    output=None,
    file_format="parquet",
):
    """Search the catalogue for a term and rank the hits."""
    hits = searching.search(
        read_table(spark, data, "articles"), term, first, last, limit
    )
    _write_or_show(hits, output, "hits", file_format)


@command
def build_index(spark, data, index):
    """Index the catalogue by token."""
    SearchIndex(spark, index).build(read_table(spark, data, "articles"))


@command
def search_index(
    spark,
    index,
    term,
    first,
    last,
    limit=searching.MAX_HITS,
    output=None,
    file_format="parquet",
):
    """Search the index for a term and rank the hits."""
    hits = SearchIndex(spark, index).search(term, first, last, limit)
    _write_or_show(hits, output, "hits", file_format)


@command
def publish_searches(spark, data, output, file_format="parquet"):
    """Republish the dashboards of all saved searches."""
    searches = intake.validate_searches(
        read_table(spark, data, "saved_searches"), output
    )
    panels = saved_search_dashboards(read_table(spark, data, "articles"), searches)
    publish_report(panels, output, "search_dashboards", file_format)


@command
def learn_topics(spark, data, output, n_topics=16):
    """Fit a topic model and write each article's topic and the topic descriptions."""
    topics = enrichment.abstract_topics(
        read_table(spark, data, "articles"), output, n_topics
    )
    write_table(topics, output, "article_topics")


@command
def suggest_keywords(spark, data, output, held_out="0"):
    """Suggest keywords for articles that have none, and evaluate on held-out articles."""
    suggestions = enrichment.suggest_keywords(
        read_table(spark, data, "articles"), output, held_out
    )
    write_table(suggestions, output, "suggestions")


@command
def find_persons(spark, data, output, held_out="012"):
    """Resolve each author entry to a person, and evaluate on held-out identifiers."""
    persons = enrichment.disambiguate_authors(
        read_table(spark, data, "articles"), output, held_out
    )
    write_table(persons, output, "persons")


@command
def find_institutions(spark, data, output):
    """Resolve each affiliation to an institution, and write publication counts per institution."""
    counts = enrichment.resolve_institutions(
        read_table(spark, data, "pub_authors"), output
    )
    write_table(counts, output, "institutions")


@command
def stream_xml(spark, landing, store, record_tag=RECORD_TAG):
    """Load the XML files that have landed since the last run."""
    stream_ingest.ingest_xml(
        Store(spark, store), stream_landing(spark, landing, record_tag)
    )


@command
def stream_new(spark, data, store):
    """Load the articles received since the last run, skipping those already stored."""
    stream_ingest.append_new_only(
        Store(spark, store), stream_table(spark, data, "articles")
    )


@command
def stream_revisions(spark, data, output):
    """Update the table containing the latest revision of each article."""
    stream_ingest.keep_latest_revision(stream_table(spark, data, "articles"), output)


@command
def stream_counts(spark, data, output):
    """Update the published counts by country and month."""
    stream_reports.running_report(stream_table(spark, data, "articles"), output)


@command
def stream_leaderboards(spark, data, output):
    """Update the published top authors and top keywords from a store or append-only tables."""
    if (store := Store(spark, data)).exists():
        stream_reports.update_leaderboards(store, output)
    else:
        authors, keywords = (
            stream_table(spark, data, name) for name in ("pub_authors", "pub_keywords")
        )
        stream_reports.leaderboards(authors, keywords, output)


@command
def stream_alerts(spark, data, output):
    """Emit alerts when newly received articles match saved searches."""
    monitors.search_alerts(
        stream_table(spark, data, "articles"),
        read_table(spark, data, "saved_searches"),
        output,
    )


@command
def stream_arrivals(spark, data, output):
    """Update the counts of received records by week and country."""
    monitors.weekly_arrivals(stream_table(spark, data, "articles"), output)


@command
def stream_reconcile(spark, data, output):
    """Update the table that reconciles search result ids with fetched records."""
    search_df, fetch_df = (
        stream_table(spark, data, name)
        for name in ("search_responses", "fetch_responses")
    )
    monitors.reconcile_fetches(search_df, fetch_df, output)


@command
def query(spark, data, name, output=None, file_format="parquet"):
    """Run a predefined query and show its first rows or write the full result."""
    _write_or_show(discover_queries()[name](spark, data), output, name, file_format)


@command
def sql(spark, store, statement, output=None, file_format="parquet"):
    """Run ad hoc SQL against the stored history."""
    for name, df in Store(spark, store).read()._asdict().items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(statement), output, "result", file_format)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per registered function. Parameters without defaults are required."""
    parser = argparse.ArgumentParser(
        prog="litscope", description="Search, load and report on bibliographic records."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    options = OPTIONS | {
        "name": OPTIONS["name"]
        | {"choices": sorted(discover_queries()), "metavar": "NAME"}
    }
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            flag = "--" + parameter.name.replace("_", "-")
            required = parameter.default is parameter.empty
            subparser.add_argument(
                flag,
                required=required,
                default=parameter.default,
                **options[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then clean up its intermediate tables."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("litscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with temporary_scratch(spark):
        COMMANDS[options.pop("command")](spark, **options)
