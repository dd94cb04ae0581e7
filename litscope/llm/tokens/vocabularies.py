"""Locate tokenizer files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# The largest published vocabularies take a few tens of megabytes.
MAX_MODEL_BYTES = 128 * 2**20


def tokenizer_file(name: str) -> Path:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def broadcast_model(spark: SparkSession, model: bytes) -> Broadcast:
    """Broadcast a serialised tokenizer so executors don't need access to its file."""
    if len(model) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A tokenizer of {len(model)} bytes is too large to broadcast."
        )
    return spark.sparkContext.broadcast(model)
