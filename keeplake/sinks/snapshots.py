"""Versioned snapshot tables that stay readable during a full overwrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.sinks.versions import VersionedPartitions

_VERSION = "version"


class SnapshotTable:
    """A table that serves reads from its latest committed version.

    Each version is written to its own directory, so a write can read the version it replaces, and
    an interrupted write leaves the previous version current. The last ``kept_versions`` versions
    are retained for in-flight readers.
    """

    kept_versions = 10

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self._versions = VersionedPartitions(spark, path, columns, _VERSION)

    def version(self, before: int | None = None) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self._versions.numbers(before), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write the next version, or an explicit ``version`` such as a streaming batch ID."""
        version = self.version() + 1 if version is None else version
        self._versions.write(df, version)
        self._versions.expire(before=version + 1 - self.kept_versions)

    def read(self, before: int | None = None) -> DataFrame:
        return self._versions.read(self._versions.numbers(before)[-1:]).drop(_VERSION)
