"""Helpers for building and comparing small test tables. All names, text and IDs are synthetic."""

from collections import Counter
from datetime import date, datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from litscope.schemas import SCHEMAS, Tables

SUNDAY = date(2021, 3, 14)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def person(fore_name, last_name, *affiliations, identifier=None) -> dict:
    return {
        "fore_name": fore_name,
        "last_name": last_name,
        "identifier": identifier,
        "affiliations": affiliations,
    }


def make_article(article_id: str, received: str = "2021-03-10", **overrides) -> dict:
    """Build a complete article record with the given field overrides."""
    return {
        "article_id": article_id,
        "received_at": utc_timestamp(received),
        "search_date": date(2021, 3, 10),
        "title": "COVID-19 vaccine uptake",
        "abstract_sections": ["First part.", "Second part."],
        "journal": "Annals",
        "country": "Northland",
        "issue_date": {"year": "2021", "month": "Mar"},
        "authors": [person("Ana", "Reyes", "North Lab")],
        "keyword_lists": [["Vaccine"]],
    } | overrides


def stored(article_id: str, run_date: date = SUNDAY, **overrides) -> dict:
    """Build a row compatible with all three history table schemas."""
    return {
        "article_id": article_id,
        "run_date": run_date,
        "title": "Stored",
        "abstract": "Stored text.",
        "country": "Southland",
        "pub_period": "2021-02",
        "pub_month": date(2021, 2, 1),
        "author": "Bo Lind",
        "affiliation": "South Institute",
        "keyword": "stored",
    } | overrides


def response(
    response_id: int,
    body: str | None,
    run_date: date = SUNDAY,
    received: str = "2021-03-14T07:05",
) -> dict:
    return {
        "response_id": response_id,
        "run_date": run_date,
        "received_at": utc_timestamp(received),
        "body": body,
    }


def record_xml(
    article_id: str,
    title: str = "<ArticleTitle>Title</ArticleTitle>",
    pub_date: str = "<PubDate><Year>2021</Year><Month>Mar</Month></PubDate>",
    abstract: str = "<Abstract><AbstractText>Text.</AbstractText></Abstract>",
    authors: str = "<AuthorList><Author><LastName>Reyes</LastName><ForeName>Ana</ForeName></Author></AuthorList>",
    country: str = "<Country>Northland</Country>",
    rest: str = "",
) -> str:
    return (
        f'<IndexedArticle><MedlineCitation><PMID Version="1">{article_id}</PMID><Article>'
        f"<Journal><JournalIssue>{pub_date}</JournalIssue></Journal>{title}{abstract}{authors}</Article>"
        f"<MedlineJournalInfo>{country}</MedlineJournalInfo>{rest}</MedlineCitation></IndexedArticle>"
    )


def fetch_body(*records: str) -> str:
    return (
        '<?xml version="1.0"?>\n<IndexedArticleSet>\n'
        + "\n".join(records)
        + "\n</IndexedArticleSet>"
    )


def search_body(*ids: str) -> str:
    id_elements = "".join(f"<Id>{article_id}</Id>" for article_id in ids)
    return f'<?xml version="1.0"?>\n<eSearchResult><IdList>{id_elements}</IdList></eSearchResult>\n'


def arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame using a named table's schema or a DDL string. Missing fields are null."""
    return SparkSession.active().createDataFrame(arrow_table(schema, rows))


def history(*rows: dict) -> Tables:
    """Build all three history tables from the same rows."""
    return Tables(*(make_df(name, list(rows)) for name in Tables._fields))


def add_file(folder: Path, name: str, rows: list[dict]) -> Path:
    """Append the rows to an input table as a new Parquet file."""
    path = folder / f"{name}.parquet" / f"{uuid4().hex}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), path)
    return path


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
        connection.execute("SET TimeZone = 'UTC'")
        return connection.sql(statement).to_arrow_table().to_pylist()


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted(
        (tuple(row.values()) for row in collect_dicts(df.select(*columns or "*"))),
        key=repr,
    )


def content(tables: Tables) -> list[list[tuple]]:
    return [collect_tuples(df) for df in tables]


def count_ids_per_table(tables: Tables) -> list[Counter]:
    return [Counter(row["article_id"] for row in collect_dicts(df)) for df in tables]


def _non_float_sort_key(row: dict) -> str:
    normalized = (
        value.replace(tzinfo=None) if isinstance(value, datetime) else value
        for value in row.values()
    )
    return repr([value for value in normalized if not isinstance(value, float)])


def assert_same_rows(
    actual: list[dict], expected: list[dict], rel_tol: float = 1e-9
) -> None:
    """Assert that the columns match and the rows are equal as multisets, comparing floats with a relative tolerance."""
    actual, expected = sorted(actual, key=_non_float_sort_key), sorted(
        expected, key=_non_float_sort_key
    )
    assert [_non_float_sort_key(row) for row in actual] == [
        _non_float_sort_key(row) for row in expected
    ]
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    actual_floats, expected_floats = (
        [value for row in rows for value in row.values() if isinstance(value, float)]
        for rows in (actual, expected)
    )
    assert actual_floats == pytest.approx(expected_floats, rel=rel_tol)
