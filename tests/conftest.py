import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from litscope.scale.scratch import temporary_scratch
from litscope.schemas import SCHEMAS
from litscope.session import build_session
from litscope.sources.store import Store
from tests.support.awkward import write_edge_case_tables
from tests.support.costs import CostMetrics
from tests.support.rows import add_file


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with temporary_scratch(session):
        yield session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable broadcasting so that every size check fails and small inputs exercise the large-data code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def costs(monkeypatch) -> CostMetrics:
    """Collect compute cost metrics for every table written during the test."""
    metrics = CostMetrics()

    def instrument(write: Callable) -> Callable:
        def measure_and_write(writer, *args, **options):
            metrics.add(writer._df)
            return write(writer, *args, **options)

        return measure_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, instrument(getattr(DataFrameWriter, method))
        )
    return metrics


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stopping_after(monkeypatch) -> Callable:
    """Return a context manager that injects and expects a failure after a given store table's files are written."""
    original_write = Store._write

    @contextmanager
    def fail_after(target_table: str) -> Iterator[None]:
        def write_and_fail(store, table, df):
            result = original_write(store, table, df)
            if table == target_table:
                raise OSError("stopped on purpose")
            return result

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped on purpose"
        ):
            patch.setattr(Store, "_write", write_and_fail)
            yield

    return fail_after


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(base_dir)
    return str(base_dir)


@pytest.fixture
def awkward_dir(awkward_tables, as_if_large, configure) -> str:
    """Provide edge-case rows and skewed keys, with broadcasting disabled and a session time zone far from UTC."""
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    return awkward_tables


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_file(base_dir, name, [])
    return str(base_dir)


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by the test's indirect parameter."""
    return request.getfixturevalue(f"{request.param}_dir")
