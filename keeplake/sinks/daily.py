"""Tables partitioned by UTC date, so time-range reads and overwrites skip unrelated partitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.types import StructType

from keeplake.functions.times import EPOCH, as_utc, at, utc_date
from keeplake.schemas import DATE, schema
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.files import Folder
from keeplake.sinks.plain import empty_dataframe, write_parquet

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PARTITION_DATE = "filed_date"


def filed_date(time_column: str, oldest_day: date) -> Column:
    """Return the UTC date of ``time_column``, clamped between ``oldest_day`` and ``date.max``."""
    return least(greatest(utc_date(time_column), lit(oldest_day)), lit(date.max))


class _DatePartitioned:
    """Mixin for time-range reads. Assumes no row is dated later than its partition."""

    folder: Folder
    time_column: str
    day_column: str

    def days(self) -> list[str]:
        return self.folder.partition_values(self.day_column)

    def read_since(self, start: datetime) -> DataFrame:
        """Read rows at or after ``start`` without listing files in earlier partitions."""
        start_date = as_utc(start).date()
        # Years beyond 9999 are written with a plus sign, which sorts before the digits.
        days = [
            day for day in self.days() if day >= start_date.isoformat() or day[0] == "+"
        ]
        return self._read(
            [self._day_path(day) for day in days if day != _NULL_PARTITION]
        ).filter(
            (col(self.day_column) >= start_date) & (col(self.time_column) >= at(start))
        )

    def _day_path(self, day: str) -> str:
        return f"{self.folder.path}/{self.day_column}={day}"


class DailyTable(_DatePartitioned):
    """A Parquet table partitioned by ``day_column``, the UTC date of ``time_column``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        time_column: str = "created_at",
        day_column: str = "created_date",
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema(columns, **{day_column: DATE})
        self.time_column = time_column
        self.day_column = day_column

    def read(self) -> DataFrame:
        return self._read([self.folder.path] if self.folder.exists() else [])

    def write(self, rows: DataFrame) -> None:
        """Overwrite only the date partitions present in ``rows``."""
        dated_df = rows.withColumn(self.day_column, utc_date(self.time_column))
        # Rebalance so small partitions produce one file and skewed ones are split across tasks.
        dated_df = dated_df.hint("rebalance", self.day_column)
        write_parquet(
            dated_df,
            self.folder.path,
            [self.day_column],
            partitionOverwriteMode="dynamic",
        )

    def replace_days(self, rows: DataFrame, start_date: date, end_date: date) -> None:
        """Overwrite the partitions in ``[start_date, end_date)`` with the rows in that range.

        Unlike ``write``, this also truncates partitions in the range that have no input rows.
        """
        start, end = (
            at(datetime.combine(day, time.min)) for day in (start_date, end_date)
        )
        in_range = (col(self.time_column) >= start) & (col(self.time_column) < end)
        self.write_and_clear(rows.filter(in_range), start_date, end_date)

    def write_and_clear(
        self, rows: DataFrame, start_date: date, end_date: date
    ) -> None:
        """Write ``rows`` and truncate partitions in ``[start_date, end_date)`` with no input rows."""
        existing_days = [
            day
            for day in self.days()
            if start_date.isoformat() <= day < end_date.isoformat()
        ]
        # Each write generates new file names, so unchanged names mean the partition was not written.
        previous_hashes = {day: self._files_of(day) for day in existing_days}
        self.write(rows)
        for day in existing_days:
            if self._files_of(day) == previous_hashes[day]:
                write_parquet(
                    empty_dataframe(self.spark, rows.schema), self._day_path(day)
                )

    def _files_of(self, day: str) -> int:
        return hash(frozenset(Folder(self.spark, self._day_path(day)).find("part-*")))

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.option("basePath", self.folder.path)
        return reader.schema(self.schema).parquet(*paths)


class DailyBatchTable(BatchTable, _DatePartitioned):
    """A ``BatchTable`` partitioned by the UTC date of ``time_column``."""

    day_column = PARTITION_DATE

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        time_column: str = "created_at",
    ):
        super().__init__(spark, path, columns)
        self.schema = schema(self.schema, **{self.day_column: DATE})
        self.time_column = time_column

    def create(self) -> None:
        self._create_in(f"{self.day_column}={EPOCH.date()}")

    def append(
        self, rows: DataFrame, batch_id: int, oldest_day: date = EPOCH.date()
    ) -> None:
        """Append a batch, using the ``oldest_day`` partition for earlier or null timestamps.

        Streaming callers pass the last date before their window. Backdated rows then produce one
        small file instead of one per historical partition, and the batch needs no shuffle.
        """
        dated_df = rows.withColumn(
            PARTITION_DATE, filed_date(self.time_column, oldest_day)
        )
        self._append(dated_df, batch_id, [PARTITION_DATE])
