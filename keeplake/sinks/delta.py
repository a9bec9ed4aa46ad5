"""Delta Lake implementations of the append-only tables. Requires the Delta Spark package.

Replays are safe because Delta's idempotent writes skip batch IDs that are already committed.
A stream restarted with a new checkpoint therefore also needs new tables.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keeplake.functions.times import EPOCH, as_utc, at
from keeplake.schemas import DATE, LONG, schema
from keeplake.sinks.batches import BATCH_ID, BatchCounter
from keeplake.sinks.daily import PARTITION_DATE, filed_date
from keeplake.sinks.files import Folder
from keeplake.sinks.plain import empty_dataframe


class DeltaBatchTable:
    """Delta Lake implementation of ``BatchTable``."""

    source = "delta"
    partition_columns: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        batch_column: str = BATCH_ID,
    ):
        self.spark = spark
        self.path = path
        self.batch_column = batch_column
        self.schema = schema(columns, **{batch_column: LONG})
        # Track the batch ID separately, since an empty batch adds no rows to derive it from.
        self._counter = BatchCounter(Folder(spark, path))

    def create(self) -> None:
        self._save(empty_dataframe(self.spark, self.schema), mode="ignore")

    def last_batch(self) -> int:
        return self._counter.last()

    def append(self, rows: DataFrame, batch_id: int) -> None:
        last_batch_id = self.last_batch()
        if batch_id <= last_batch_id:
            return
        batch_df = rows.withColumn(self.batch_column, lit(batch_id).cast("long"))
        txn_options = {"txnAppId": "keeplake", "txnVersion": batch_id}
        self._save(batch_df, mode="append", mergeSchema=True, **txn_options)
        self._counter.advance(last_batch_id, batch_id)

    def read_evolved(self) -> DataFrame:
        return self.spark.read.load(self.path, format=self.source)

    def read(self) -> DataFrame:
        empty_df = empty_dataframe(self.spark, self.schema)
        return empty_df.unionByName(self.read_evolved(), allowMissingColumns=True).to(
            self.schema
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        return self.read().filter(col(self.batch_column) == batch_id)

    def read_newest(self) -> DataFrame:
        return self.read_batch(self.last_batch())

    def _save(self, rows: DataFrame, **options: object) -> None:
        rows.write.partitionBy(*self.partition_columns).save(
            self.path, self.source, **options
        )


class DeltaDailyBatchTable(DeltaBatchTable):
    """Delta Lake implementation of ``DailyBatchTable``."""

    partition_columns = (PARTITION_DATE,)

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        super().__init__(spark, path, schema(columns, **{PARTITION_DATE: DATE}))

    def append(
        self, rows: DataFrame, batch_id: int, oldest_day: date = EPOCH.date()
    ) -> None:
        super().append(
            rows.withColumn(PARTITION_DATE, filed_date("created_at", oldest_day)),
            batch_id,
        )

    def read_since(self, start: datetime) -> DataFrame:
        return self.read().filter(
            (col(PARTITION_DATE) >= as_utc(start).date())
            & (col("created_at") >= at(start))
        )
