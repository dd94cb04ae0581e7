"""Check every built-in query with an exact result against its SQL or brute-force reference implementation."""

import json
import sys
from pathlib import Path

import pytest

from litscope.cli import discover_queries
from tests.support import brute_force
from tests.support.rows import assert_same_rows, collect_dicts, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
BRUTE_FORCE_QUERY_NAMES = [name for name in QUERIES if hasattr(brute_force, name)]
TOLERANCES = {"author_pagerank": 1e-3}
RESULT_COLUMNS = json.loads(Path(__file__).with_name("result_columns.json").read_text())


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    expected = run_sql(SQL_STATEMENTS[name], data_dir)
    assert expected
    assert_same_rows(collect_dicts(QUERIES[name](spark, data_dir)), expected)


@pytest.mark.parametrize("data_dir", ["small", "awkward"], indirect=True)
@pytest.mark.parametrize("name", BRUTE_FORCE_QUERY_NAMES)
def test_query_matches_brute_force(spark, name, data_dir):
    expected = list(getattr(brute_force, name)(data_dir))
    assert expected
    assert_same_rows(
        collect_dicts(QUERIES[name](spark, data_dir)),
        expected,
        TOLERANCES.get(name, 1e-9),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_empty_result_with_expected_schema(spark, name, empty_dir):
    result_df = QUERIES[name](spark, empty_dir)
    assert result_df.collect() == []
    assert (
        ", ".join(f"{column} {dtype}" for column, dtype in result_df.dtypes)
        == RESULT_COLUMNS[name]
    )
