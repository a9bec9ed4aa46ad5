"""Table storage with one partition per version, where later versions supersede earlier ones."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.schemas import LONG, schema
from keeplake.sinks.files import Folder, OwnedFolder
from keeplake.sinks.plain import empty_dataframe, write_parquet


class VersionedPartitions:
    """A Parquet table partitioned by ``version_column``. Readers see only committed partitions.

    Writing an existing version overwrites its partition. Only partitions created by this instance
    are ever deleted; those from earlier runs are left to the storage retention policy.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: StructType, version_column: str
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.number_column = version_column
        self.schema = schema(columns, **{version_column: LONG})
        self._own: dict[int, OwnedFolder] = {}
        # Cached from the first write onward to avoid directory listings. Assumes a single writer.
        self._committed: set[int] | None = None

    def numbers(self, before: int | None = None) -> list[int]:
        cached = self._committed
        versions = (
            self.folder.completed(self.number_column)
            if cached is None
            else sorted(cached)
        )
        return [version for version in versions if before is None or version < before]

    def write(self, rows: DataFrame, number: int, **options: str) -> None:
        self._committed = set(self.numbers()) - {number}
        with suppress(FileExistsError):
            self._own[number] = OwnedFolder(self.spark, self._path(number))
        write_parquet(rows, self._path(number), **options)
        self._committed.add(number)

    def read(self, versions: Sequence[int]) -> DataFrame:
        if not versions:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.folder.path)
        return reader.schema(self.schema).parquet(*map(self._path, versions))

    def expire(self, before: int) -> None:
        for version in [v for v in self._own if v < before]:
            self._committed.discard(version)
            self._own.pop(version).remove()

    def _path(self, number: int) -> str:
        return f"{self.folder.path}/{self.number_column}={number}"
