"""Versioned datasets: each save is a new version; loads see only complete ones.

Layout under a root folder (any Hadoop-compatible path):

    <root>/<name>/version=<id>/attempt=<unique>/...   the data of one save
    <root>/<name>/_commits/...                        one tiny Parquet row per finished save

Every save, also one that repeats a version id, writes to a path of its own.
The commit names that path, so an interrupted save changes nothing that a load
returns, and readers of the earlier save keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COMMITS = "version string, committed_at timestamp_ntz, path string"


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def path_is_missing(error: AnalysisException) -> bool:
    """Nothing has been written yet, as opposed to a read that failed."""
    return error.getCondition() == "PATH_NOT_FOUND"


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_path(self, name: str, version: str) -> str:
        """An unused path for one attempt to save a version."""
        return f"{self.root}/{name}/version={version}/attempt={uuid.uuid4().hex[:12]}"

    def _commits(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def save(self, name: str, df: DataFrame, version: str | None = None, *,
             partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new (or replaced) version and commit it; returns the version id."""
        version = version or new_version()
        path = self.new_path(name, version)
        writer = df.write.option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.commit(name, version, path)
        return version

    def commit(self, name: str, version: str, path: str) -> None:
        """Make what was written to ``path`` the content of ``version``, and the latest version."""
        row = self.spark.createDataFrame(
            [(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), path)], COMMITS)
        row.coalesce(1).write.mode("append").parquet(self._commits(name))

    def _saved(self, name: str) -> dict[str, str]:
        """Path of each committed version, in order of their last commits (one row per save)."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(self._commits(name)).collect()
        except AnalysisException as error:
            if path_is_missing(error):
                return {}
            raise
        out: dict[str, str] = {}
        for r in sorted(rows, key=lambda r: r.committed_at):
            out.pop(r.version, None)
            out[r.version] = r.path
        return out

    def versions(self, name: str) -> list[str]:
        """Committed versions, the latest commit last."""
        return list(self._saved(name))

    def latest(self, name: str) -> str:
        found = self.versions(name)
        if not found:
            raise FileNotFoundError(f"dataset {name!r} has no complete version under {self.root}")
        return found[-1]

    def path(self, name: str, version: str) -> str:
        """Where a committed version lies."""
        found = self._saved(name)
        if version not in found:
            raise FileNotFoundError(f"version {version} of {name!r} is not complete")
        return found[version]

    def load(self, name: str, version: str | None = None) -> DataFrame:
        """The newest complete version, or the named one (which must be committed)."""
        return self.spark.read.parquet(self.path(name, self.latest(name) if version is None else version))
