"""Directory and small-file helpers that use the Hadoop FileSystem API to work on any file system Spark supports."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names directly under the path, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the name of the last glob match in sort order, without fetching the other matches from the JVM."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Return partition values from the ``column=value`` directories directly under the path, without a data scan."""
    return [
        name.removeprefix(f"{column}=")
        for name in list_names(spark, path)
        if name.startswith(f"{column}=")
    ]


def find_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the path of the first file in the directory that Spark would read, or None."""
    return next(
        (
            f"{path}/{name}"
            for name in list_names(spark, path)
            if not name.startswith(("_", "."))
        ),
        None,
    )


def rename_if_absent(spark: SparkSession, path: str, new_path: str) -> bool:
    """Rename a file unless the destination exists, and return whether it was renamed."""
    fs, target = resolve_hadoop_path(spark, new_path)
    return not fs.exists(target) and fs.rename(
        resolve_hadoop_path(spark, path)[1], target
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
