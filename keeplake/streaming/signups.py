"""Join the sign-up stream with the order stream, regardless of which side arrives first.

Either side can be arbitrarily late, so no watermark could evict the state of a stream-stream join,
and that state could not be split for a skewed customer key either. Both sides are stored in tables
instead, and each micro-batch is joined only to the stored rows that it can match.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, inline, sequence, struct

from keeplake.functions.times import (
    at,
    elapsed,
    period_number,
    shift_timestamp,
    is_in_interval,
)
from keeplake.jobs import job
from keeplake.operators.changes import DELETED, is_about
from keeplake.operators.first_day import FIRST_DAY
from keeplake.operators.key_set import KeySet
from keeplake.operators.skew import lookup_join
from keeplake.schemas import CUSTOMERS, DOUBLE, LONG, TIMESTAMP, schema
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.workspace import cached
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob
from keeplake.timeline import LOG_END, LOG_START

MATCHES_SCHEMA = schema(
    order_id=LONG,
    customer_id=LONG,
    registration_time=TIMESTAMP,
    order_time=TIMESTAMP,
    seconds_since_signup=DOUBLE,
)

SIGNUPS_SCHEMA = schema(customer_id=LONG, registration_time=TIMESTAMP)

DEFAULT_IDLE_TIMEOUT = timedelta(hours=2)

_JOIN_KEYS = ("customer_id", "slot")


class SignupJoin(StreamJob):
    """Joins each distinct sign-up to the distinct orders that follow it within ``horizon``.

    Event time is bucketed into slots of length ``horizon``, so a sign-up can only match orders in
    its own slot or the next one.
    """

    def __init__(self, spark: SparkSession, folder: str | None, horizon: timedelta):
        super().__init__(spark, folder)
        self.horizon = horizon
        signups_schema = schema(
            slot=LONG, customer_id=LONG, registration_time=TIMESTAMP
        )
        orders_schema = schema(
            slot=LONG, customer_id=LONG, order_id=LONG, order_time=TIMESTAMP
        )
        self.signups = KeyedTable(
            spark, f"{self.folder}/signups", signups_schema, signups_schema.fieldNames()
        )
        self.orders = KeyedTable(
            spark, f"{self.folder}/orders", orders_schema, orders_schema.fieldNames()
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        """Return the row versions from both topics. Rows with a null order ID are sign-ups."""
        slot = period_number("created_at", self.horizon).alias("slot")
        return (
            source.decoded(self.spark)
            .filter(is_about(CUSTOMERS) | col("order_id").isNotNull())
            .dropna(subset=["customer_id", "created_at"])
            .select("order_id", "customer_id", "created_at", slot)
        )

    def orders_that_matter(self, orders: DataFrame) -> DataFrame:
        return orders

    def new_pairs(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store the batch's sign-ups and orders, and return the newly matched pairs."""
        with cached(batch_df):
            signups = batch_df.filter(col("order_id").isNull())
            self.signups.add(
                signups.withColumnRenamed("created_at", "registration_time"), batch_id
            )
            orders = batch_df.dropna(subset="order_id").withColumnRenamed(
                "created_at", "order_time"
            )
            self.orders.add(self.orders_that_matter(orders), batch_id)
        signups = self.signups.merged_by(batch_id)
        orders = self.orders.merged_by(batch_id)
        if self.orders.is_blank(before=batch_id):
            return self._pairs(signups, orders)
        candidate_signups = self.signups.read(
            KeySet(_explode_time_slots(orders, -1, 0).select(*_JOIN_KEYS))
        )
        previous_orders = self.orders.read(
            KeySet(_explode_time_slots(signups, 0, 1).select(*_JOIN_KEYS)), batch_id
        )
        return self._pairs(candidate_signups, orders).union(
            self._pairs(signups, previous_orders)
        )

    def _pairs(self, signups: DataFrame, orders: DataFrame) -> DataFrame:
        candidates = lookup_join(orders, _explode_time_slots(signups, 0, 1), _JOIN_KEYS)
        return candidates.filter(
            is_in_interval("order_time", "registration_time", self.horizon)
        )


def _explode_time_slots(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Replicate each row once per slot in the inclusive offset range, relative to its own slot."""
    slot = col("slot")
    return df.withColumn(
        "slot", explode(sequence(slot + start_offset, slot + end_offset))
    )


class SignupOrders(SignupJoin):
    """Appends each order placed on its customer's first day, once both messages have arrived."""

    name = "signup_orders"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder, FIRST_DAY)
        self.matches = BatchTable(spark, f"{self.folder}/matches", MATCHES_SCHEMA)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        matches = self.new_pairs(batch_df, batch_id).withColumn(
            "seconds_since_signup", elapsed("registration_time", "order_time")
        )
        self.matches.append(matches.select(MATCHES_SCHEMA.fieldNames()), batch_id)

    def result(self) -> DataFrame:
        return self.matches.read().select(MATCHES_SCHEMA.fieldNames())


class IdleSignups(SignupJoin):
    """Tracks sign-ups with no order within the idle timeout, ``patience``.

    A sign-up is inserted when it first appears, and deleted whenever a matching order arrives.
    """

    name = "idle_signups"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        patience: timedelta = DEFAULT_IDLE_TIMEOUT,
    ):
        super().__init__(spark, folder, patience)
        self.idle = KeyedTable(
            spark, f"{self.folder}/idle", SIGNUPS_SCHEMA, SIGNUPS_SCHEMA.fieldNames()
        )

    def orders_that_matter(self, orders: DataFrame) -> DataFrame:
        """Keep each customer's first and last order per slot, which suffice to detect any match."""
        order_struct = struct("order_time", "order_id")
        boundary_orders = orders.groupBy(*_JOIN_KEYS).agg(
            array(F.min(order_struct), F.max(order_struct)).alias("ends")
        )
        return boundary_orders.select(*_JOIN_KEYS, inline("ends"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        idle_changes = (
            self.new_pairs(batch_df, batch_id)
            .unionByName(self.signups.merged_by(batch_id), allowMissingColumns=True)
            .groupBy(self.idle.keys)
            .agg(bool_or(col("order_time").isNotNull()).alias(DELETED))
        )
        self.idle.merge(idle_changes, batch_id)

    def result(self) -> DataFrame:
        """Return the unmatched sign-ups. Those with a future ``idle_at`` have not timed out yet."""
        return self.idle.read().withColumn(
            "idle_at", shift_timestamp("registration_time", self.horizon)
        )


@job
def stream_signup_order_join(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Join the order stream with the sign-up stream to find every first-day order."""
    return SignupOrders(spark, output).catch_up(StoredLog.in_folder(data_dir))


@job
def stream_idle_signups(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = LOG_START,
    now: datetime = LOG_END,
    patience: timedelta = DEFAULT_IDLE_TIMEOUT,
    output: str | None = None,
) -> DataFrame:
    """Detect sign-ups with no order in the timeout window, if the log covers that window fully."""
    idle_signups = IdleSignups(spark, output, patience=patience).catch_up(
        StoredLog.in_folder(data_dir)
    )
    return idle_signups.filter(
        (col("registration_time") >= at(since)) & (col("idle_at") <= at(now))
    )
