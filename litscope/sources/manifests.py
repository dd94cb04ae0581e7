"""Atomic commits to a directory of tables.

Data is staged in a new subdirectory that is not yet visible to readers. A small versioned JSON manifest then lists
the active subdirectories. Readers use the latest manifest, so they never see a partial change.
"""

import json
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from litscope import files


@dataclass(frozen=True)
class Manifests:
    """A commit log stored as ``<path>/_manifests/<version>.json`` files."""

    spark: SparkSession
    path: str

    def _file(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:010}.json"

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        filename = files.last_glob_match(self.spark, f"{self.path}/_manifests/*.json")
        return int(filename.removesuffix(".json")) if filename else 0

    def read(self, version: int | None = None) -> dict:
        """Read the manifest for ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if not version:
            raise FileNotFoundError(f"Nothing has been committed at {self.path}.")
        return json.loads(files.read_bytes(self.spark, self._file(version)))

    def commit(self, version: int, manifest: dict) -> None:
        """Commit the manifest as ``version``, failing if a concurrent job has already committed that version."""
        temp_path = f"{self.path}/_manifests/.draft-{uuid4().hex}"
        files.write_bytes(self.spark, temp_path, json.dumps(manifest).encode())
        if not files.rename_if_absent(self.spark, temp_path, self._file(version)):
            raise RuntimeError(
                f"Another job changed {self.path} meanwhile. Nothing was committed; run this one again."
            )

    def new_folder(self, prefix: str) -> str:
        """Generate a unique subdirectory name."""
        return f"{prefix}-{uuid4().hex}"

    def unused_folders(self) -> list[str]:
        """List the subdirectories not in the latest manifest's ``folders``: superseded data and failed writes."""
        referenced = {"_manifests", *self.read()["folders"]}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in referenced
        ]
