"""Append-only Parquet tables with idempotent batch writes."""

from __future__ import annotations

import io
import uuid
from collections import defaultdict
from collections.abc import Sequence
from posixpath import dirname, join

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keeplake.schemas import LONG, schema
from keeplake.sinks.files import Folder, OwnedFolder
from keeplake.sinks.plain import empty_dataframe, write_parquet

BATCH_ID = "batch_id"

# Empty Parquet file that lets readers infer the schema before the first batch is written.
SCHEMA_FILE = "schema.parquet"

# Hidden directory for a table's batch counter and staged files.
_WORK_DIR = "_work"


class BatchCounter:
    """Tracks a table's last committed batch id in the name of a hidden marker file."""

    def __init__(self, table: Folder):
        self._folder = table / _WORK_DIR

    def last(self) -> int:
        """Return the last committed batch id, or -1 if there is none."""
        return max(
            (int(name.split(".")[1]) for name in self._folder.find("last.*")),
            default=-1,
        )

    def advance(self, last_batch_id: int, batch_id: int) -> None:
        marker = self._folder / f"last.{batch_id}"
        if last_batch_id < 0:
            marker.write_bytes(b"")
        else:
            (self._folder / f"last.{last_batch_id}").move_to(marker)


class BatchTable:
    """An append-only table that stores each row's batch id in ``batch_column``.

    Batch ids must increase; appending an id at or below the last committed one is a no-op. Each
    batch is written to a hidden staging directory and then moved into the table. An interrupted
    move is completed on restart. A batch may have more columns than ``columns`` declares; use
    ``read_evolved`` to read them.

    Once this instance has written ``merge_after`` small files to a partition, it compacts them into
    one, so streaming writes yield reasonably sized files. Files from earlier runs are left as is.
    """

    merge_after = 60
    small_file_bytes = 16 << 20

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        batch_column: str = BATCH_ID,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.batch_column = batch_column
        self.schema = self._file_schema = schema(columns, **{batch_column: LONG})
        self._counter = BatchCounter(self.folder)
        self._work = self.folder / _WORK_DIR
        self._is_created = False
        self._own_small_files: dict[str, list[str]] = defaultdict(list)
        self._just_landed: dict[int, list[str]] = {}

    def create(self) -> None:
        """Create the table if needed, so it can be read before any rows are written."""
        self._create_in("")

    def last_batch(self) -> int:
        """Return the last committed batch id, or -1 if there is none."""
        return self._counter.last()

    def append(self, df: DataFrame, batch_id: int) -> None:
        self._append(df, batch_id, partition_by=())

    def read(self) -> DataFrame:
        """Read all committed batches using the declared schema."""
        return self._read([self.folder.path])

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, skipping the table's file listing if the batch was just appended."""
        paths = self._just_landed.get(batch_id, [self.folder.path])
        df = self._read(paths, pathGlobFilter=f"{{batch-{batch_id}-*,merged-*}}")
        return df.where(col(self.batch_column) == batch_id)

    def read_newest(self) -> DataFrame:
        """Read only the last committed batch, which may be empty."""
        return self.read_batch(self.last_batch())

    def read_evolved(self) -> DataFrame:
        """Read all rows using the merged schema of all batches, with nulls for missing columns."""
        if self.last_batch() < 0:
            return self.read()
        merged_schema = self.spark.read.parquet(
            self.folder.path, mergeSchema=True
        ).schema
        added_fields = [
            field for field in merged_schema if field.name not in self.schema.names
        ]
        return self._read([self.folder.path], StructType([*self.schema, *added_fields]))

    def _read(
        self, paths: Sequence[str], columns: StructType | None = None, **options: str
    ) -> DataFrame:
        last_batch_id = self.last_batch()
        if last_batch_id < 0 or not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.options(basePath=self.folder.path, **options)
        df = reader.schema(columns or self.schema).parquet(*paths)
        return df.where(col(self.batch_column) <= last_batch_id)

    def _create_in(self, partition: str) -> None:
        schema_file = self.folder / join(partition, SCHEMA_FILE)
        if not schema_file.exists():
            buffer = io.BytesIO()
            staged_file = self._work / SCHEMA_FILE
            pq.write_table(to_arrow_schema(self._file_schema).empty_table(), buffer)
            staged_file.write_bytes(buffer.getvalue())
            staged_file.move_to(schema_file)
        self._undo_interrupted_merges()
        self._is_created = True

    def _append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str]
    ) -> None:
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        if not self._is_created:
            self.create()
        for partition, names in self._own_small_files.items():
            while len(names) >= self.merge_after:
                names[: self.merge_after] = self._merge(
                    partition, names[: self.merge_after]
                )
        staging_dir = self._work / f"arriving.{batch_id}"
        if not staging_dir.exists():
            staging_dir = OwnedFolder(self.spark, staging_dir.path)
        if not staging_dir.is_complete():
            batch_df = df.withColumn(self.batch_column, lit(batch_id).cast("long"))
            write_parquet(batch_df, staging_dir.path, list(partition_by) or None)
        paths = []
        for name, size in staging_dir.find("*/" * len(partition_by) + "part-*").items():
            target_name = name.replace("part-", f"batch-{batch_id}-")
            (staging_dir / name).move_to(self.folder / target_name)
            paths.append((self.folder / target_name).path)
            if size < self.small_file_bytes and isinstance(staging_dir, OwnedFolder):
                self._own_small_files[dirname(target_name)].append(target_name)
        self._counter.advance(last_batch_id, batch_id)
        if isinstance(staging_dir, OwnedFolder):
            self._just_landed = {batch_id: paths}
            staging_dir.remove()

    def _merge(self, partition: str, names: list[str]) -> list[str]:
        """Compact the given files of a partition into one; return ``[name]`` if still small."""
        merge_id = uuid.uuid4().hex
        work_dir = OwnedFolder(self.spark, f"{self._work.path}/merging.{merge_id}")
        df = self.spark.read.parquet(
            *((self.folder / n).path for n in names), mergeSchema=True
        )
        write_parquet(df.coalesce(1), f"{work_dir.path}/new")
        ((staged_name, size),) = work_dir.find("new/part-*").items()
        for name in names:
            (self.folder / name).move_to(work_dir / f"old/{name}")
        merged_name = join(partition, f"merged-{merge_id}.parquet")
        (work_dir / staged_name).move_to(self.folder / merged_name)
        work_dir.remove()
        return [merged_name] if size < self.small_file_bytes else []

    def _undo_interrupted_merges(self) -> None:
        """Roll back interrupted compactions by restoring their original files."""
        for staged_name in self._work.find("merging.*/new/part-*"):
            backup_dir = self._work / f"{staged_name.split('/')[0]}/old"
            for name in [
                *backup_dir.find("[!.]*.parquet"),
                *backup_dir.find("*/[!.]*.parquet"),
            ]:
                (backup_dir / name).move_to(self.folder / name)
