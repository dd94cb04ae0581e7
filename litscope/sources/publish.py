"""Publishing of results under stable names for downstream consumers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litscope.schemas import empty_dataframe
from litscope.sources.manifests import Manifests

# Reader and writer options that give each format a lossless round trip.
FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# In CSV, a string of only backslashes followed by N gets an extra backslash to distinguish it from the null marker.
_ESCAPE = (r"\A(\\+N)\z", r"\\$1")
_UNESCAPE = (r"\A\\(\\+N)\z", "$1")


def _replace_csv_text(
    df: DataFrame, file_format: str, replacement: tuple[str, str]
) -> DataFrame:
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and file_format == "csv"
    ]
    return df.withColumns(
        {name: F.regexp_replace(f"`{name}`", *replacement) for name in string_cols}
    )


def _read(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    df = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**FORMATS[file_format])
        .load(path)
    )
    return _replace_csv_text(df, file_format, _UNESCAPE)


def write_table(
    df: DataFrame,
    base_dir: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the unversioned table ``<base_dir>/<name>`` and read it back. The rest of ``base_dir`` is untouched."""
    writer = (
        _replace_csv_text(df, file_format, _ESCAPE)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "STATIC")
    )
    writer.format(file_format).options(**FORMATS[file_format]).partitionBy(
        *partition_by
    ).save(f"{base_dir}/{name}")
    return _read(df.sparkSession, f"{base_dir}/{name}", file_format, df.schema)


@dataclass(frozen=True)
class Publication:
    """A report that may have concurrent readers. Its manifest records the data directory, format and schema."""

    spark: SparkSession
    path: str

    @property
    def manifests(self) -> Manifests:
        """The commit log of published versions."""
        return Manifests(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the latest committed version of the report."""
        manifest = self.manifests.read()
        (data_dir,) = manifest["folders"]
        return _read(
            self.spark,
            f"{self.path}/{data_dir}",
            manifest["format"],
            StructType.fromJson(manifest["schema"]),
        )

    def replace(
        self, report: DataFrame, file_format: str = "parquet", **metadata: object
    ) -> DataFrame:
        """Publish the report and read it back. The previous version stays readable during the write and on failure.

        A small report is written as one file, and rankings are sorted by ``position`` within each file.
        ``metadata`` is added to the manifest.
        """
        version = self.manifests.latest_version() + 1
        data_dir = self.manifests.new_folder("data")
        report = report.hint("rebalance")
        if "position" in report.columns:
            report = report.sortWithinPartitions("position")
        written_df = self._write(report, data_dir, file_format)
        manifest = {
            "folders": [data_dir],
            "format": file_format,
            "schema": report.schema.jsonValue(),
        }
        self.manifests.commit(version, manifest | metadata)
        return written_df

    def _write(self, report: DataFrame, data_dir: str, file_format: str) -> DataFrame:
        return write_table(report, self.path, data_dir, file_format)


def publish_report(
    report: DataFrame, base_dir: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Atomically replace the published report at ``<base_dir>/<name>`` and read it back."""
    return Publication(report.sparkSession, f"{base_dir}/{name}").replace(
        report, file_format
    )


def read_published(
    spark: SparkSession, base_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a published report. If none exists, return an empty DataFrame when ``schema`` is given, otherwise raise."""
    publication = Publication(spark, f"{base_dir}/{name}")
    return (
        empty_dataframe(spark, schema)
        if schema and not publication.manifests.latest_version()
        else publication.read()
    )
