"""Run Python functions over Arrow batches on the executors, limiting the number of Python objects in memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from litscope.scale.shipping import distribute_library

_ROW_BATCH_SIZE = 512


def _rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROW_BATCH_SIZE):
        yield from zip(
            *(column.slice(start, _ROW_BATCH_SIZE).to_pylist() for column in columns)
        )


def _to_arrow_chunks(values: Iterator, arrow_type: pa.DataType) -> Iterator[pa.Array]:
    while chunk := list(islice(values, _ROW_BATCH_SIZE)):
        yield pa.array(chunk, arrow_type)


def apply_to_batches(
    function: Callable[..., Iterable[pa.Array]], result_type: str, *args: Column | str
) -> Column:
    """Apply ``function`` to each batch as an Arrow UDF. It may return its result in any number of ordered chunks."""
    distribute_library(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return pa.chunked_array(function(*columns), arrow_type).combine_chunks()

    return F.arrow_udf(apply_to_batch, result_type)(*args)


def apply_to_rows(function: Callable, result_type: str, *args: Column | str) -> Column:
    """Return a column that evaluates ``function(*args)`` for each row. Structs must be returned as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return apply_to_batches(
        lambda *columns: _to_arrow_chunks(
            starmap(function, _rows(columns)), arrow_type
        ),
        result_type,
        *args,
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Map each partition's iterator of record batches to an iterator of output batches."""
    distribute_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_to_rows(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Map each partition's iterator of record batches to an iterator of row tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_struct_array,
            _to_arrow_chunks(function(batches), arrow_type),
        )

    return map_batches(rows, map_partition, schema)


def flat_map(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``function(*row)`` on each row and flatten the resulting tuples into a DataFrame."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            result
            for batch in batches
            for row in _rows(batch.columns)
            for result in function(*row)
        )

    return map_to_rows(rows, map_partition, schema)


def map_groups(
    rows: DataFrame, key: str, function: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``function`` to each group as an Arrow table. The caller must ensure that group sizes are bounded."""
    distribute_library(rows.sparkSession)

    def map_group(group: pa.Table) -> pa.Table:
        return function(group)

    return rows.groupBy(key).applyInArrow(map_group, schema)
