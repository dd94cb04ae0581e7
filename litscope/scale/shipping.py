"""Distribution of the library to the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import litscope
from litscope.files import write_bytes
from litscope.scale.scratch import get_application_dir

_ARCHIVE = "litscope-sources.zip"


def distribute_library(spark: SparkSession) -> None:
    """Ship the zipped library to the executors once, via shared storage, so they don't need it installed."""
    if any(name.endswith(_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    package_dir = Path(litscope.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{get_application_dir(spark)}/{_ARCHIVE}"
    write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
