"""Landing zone for the service's raw responses, stored as UTF-8 files under ``<landing>/run_date=<date>/``.

Each file holds one response, identified by its path. Files under ``layout=bundled`` hold multiple responses, each
stored verbatim on the lines after a processing instruction with its ID. Responses are read individually, so a
truncated one cannot corrupt the next. Only very large fetch responses are split at closing record tags, so that
they can be read in parallel.
"""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litscope.files import list_partition_values
from litscope.scale.sizing import split_bytes
from litscope.schemas import empty_dataframe
from litscope.sources.fetch_xml import RECORD_TAG, response_name, split_bodies
from litscope.sources.tables import MAX_BYTES_PER_BATCH, file_stream_reader

# Maximum size of a file read as a single row. Spark's file split size applies instead if it is smaller.
MAX_WHOLE_BYTES = 4 * 2**20

_MARKER = "<?litscope-response "

# Reads files matching a condition, split on a separator, into ``run_date``, ``path``, ``bundled`` and ``value``.
_Reader = Callable[[Column, str], DataFrame]


def land_responses(responses: DataFrame, landing_dir: str) -> None:
    """Append search or fetch responses to a landing directory, bundled to avoid small files."""
    framed = F.concat(
        F.lit(_MARKER),
        F.col("response_id").cast("string"),
        F.lit("?>\n"),
        F.coalesce("body", F.lit("")),
    )
    bundles = responses.select(
        "run_date", F.lit("bundled").alias("layout"), framed.alias("value")
    )
    bundles.write.mode("append").partitionBy("run_date", "layout").text(landing_dir)


def landed_runs(
    spark: SparkSession, landing_dir: str, run_dates: Collection[date] | None = None
) -> set[date]:
    """Return the run dates that have a landing partition, optionally restricted to ``run_dates``."""
    landed_dates = {
        date.fromisoformat(value)
        for value in list_partition_values(spark, landing_dir, "run_date")
    }
    return landed_dates if run_dates is None else landed_dates.intersection(run_dates)


def _is_bundled() -> Column:
    return F.col("_metadata.file_path").rlike(r"/run_date=[^/]+/layout=bundled/[^/]+\z")


def _with_file_metadata(chunks: DataFrame, condition: Column) -> DataFrame:
    path = F.col("_metadata.file_path")
    run_date = F.regexp_extract(path, r"\A.*/run_date=([^/]+)/", 1).cast("date")
    return chunks.where(condition).withColumns(
        {"run_date": run_date, "path": path, "bundled": _is_bundled()}
    )


def _batch_reader(
    spark: SparkSession, landing_dir: str, run_dates: Collection[date] | None
) -> _Reader:
    paths = [
        f"{landing_dir}/run_date={run_date}"
        for run_date in landed_runs(spark, landing_dir, run_dates)
    ]

    def read(condition: Column, separator: str) -> DataFrame:
        if not paths:
            return empty_dataframe(
                spark, "run_date date, path string, bundled boolean, value string"
            )
        return _with_file_metadata(
            spark.read.text(paths, lineSep=separator, recursiveFileLookup=True),
            condition,
        )

    return read


def _read_responses(read: _Reader, condition: Column) -> DataFrame:
    value = F.col("value")
    response_id = F.substring_index("value", "?>", 1)
    header_length = F.length(response_id) + len("?>\n")
    body = F.substring(
        value, header_length + 1, F.length(value) - header_length - len("\n")
    )
    before_first_marker = F.col("bundled") & (value == "")
    return (
        read(condition, _MARKER)
        .where(~before_first_marker)
        .select(
            "run_date",
            F.when(F.col("bundled"), response_name(response_id))
            .otherwise(F.col("path"))
            .alias("source"),
            F.when(F.col("bundled"), body).otherwise(value).alias("body"),
        )
    )


def _read_records(spark: SparkSession, read: _Reader, record_tag: str) -> DataFrame:
    is_read_whole = _is_bundled() | (
        F.col("_metadata.file_size") <= min(MAX_WHOLE_BYTES, split_bytes(spark))
    )
    # The separator omits the tag's "<", so a trailing "<" distinguishes a terminated chunk from the file's remainder.
    separator = f"/{record_tag}>"
    value = F.col("value")
    restored = F.when(value.endswith("<"), F.concat(value, F.lit(separator))).otherwise(
        value
    )
    chunks = read(~is_read_whole, separator).select(
        "run_date", F.col("path").alias("source"), restored.alias("body")
    )
    return split_bodies(
        _read_responses(read, is_read_whole).unionByName(chunks), record_tag
    )


def read_landed_responses(
    spark: SparkSession, landing_dir: str, run_dates: Collection[date] | None = None
) -> DataFrame:
    """Read one row per response, with its ``run_date``, ``source`` and ``body``, for the given runs (default: all)."""
    return _read_responses(_batch_reader(spark, landing_dir, run_dates), F.lit(True))


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    run_dates: Collection[date] | None = None,
    record_tag: str = RECORD_TAG,
) -> DataFrame:
    """Read one row per fetched record, with its ``text`` and ``source``, for the given runs (default: all)."""
    return _read_records(
        spark, _batch_reader(spark, landing_dir, run_dates), record_tag
    )


def stream_landing(
    spark: SparkSession,
    landing_dir: str,
    record_tag: str = RECORD_TAG,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream records from newly landed files. This is the streaming equivalent of :func:`read_landing`."""

    def read(condition: Column, separator: str) -> DataFrame:
        reader = file_stream_reader(spark, max_bytes_per_batch)
        return _with_file_metadata(
            reader.text(
                f"{landing_dir}/run_date=*", lineSep=separator, recursiveFileLookup=True
            ),
            condition,
        )

    return _read_records(spark, read, record_tag)
