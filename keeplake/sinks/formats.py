"""Supported storage formats for the ingestion jobs' append-only tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from keeplake.session import LAKE_FORMAT
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.daily import DailyBatchTable
from keeplake.sinks.delta import DeltaBatchTable, DeltaDailyBatchTable


class LakeFormat(NamedTuple):
    """A format's append-only table classes: one for full scans, one for time-range reads."""

    by_batch: type[BatchTable | DeltaBatchTable]
    by_day: type[DailyBatchTable | DeltaDailyBatchTable]


PARQUET = LakeFormat(BatchTable, DailyBatchTable)
DELTA = LakeFormat(DeltaBatchTable, DeltaDailyBatchTable)

LAKE_FORMATS = {"parquet": PARQUET, "delta": DELTA}


def lake_format(spark: SparkSession) -> LakeFormat:
    """Return the session's configured format, used by all jobs that read or write the lake."""
    return LAKE_FORMATS[spark.conf.get(LAKE_FORMAT, "parquet")]
