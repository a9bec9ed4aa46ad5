"""Ingest CDC topics into append-only lake tables, one row per message."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.functions.times import at, utc_now
from keeplake.jobs import job
from keeplake.operators.changes import landed_rows
from keeplake.reporting import log_preview, report
from keeplake.schemas import CUSTOMERS, ORDERS, Entity, get_distinct_columns, schema
from keeplake.sinks.formats import lake_format
from keeplake.sinks.workspace import cached
from keeplake.sources.tables import table_path
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob


@dataclass(frozen=True)
class Route:
    """Column selection and renames that map an entity's messages to its lake table."""

    entity: Entity
    columns: Sequence[str]
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        lake_schema = self.entity.lake_schema
        return schema(
            **{self.renamed.get(c, c): lake_schema[c].dataType for c in self.columns}
        )

    def path(self, folder: str) -> str:
        """Return the table path, using the data folder layout so lake jobs can read the output."""
        return table_path(folder, f"lake_{self.entity.name}")

    def rows(self, decoded_df: DataFrame, processed_at: datetime) -> DataFrame:
        lake_df = landed_rows(decoded_df, self.entity).withColumn(
            "processed_at", at(processed_at)
        )
        return lake_df.select(*self.columns).withColumnsRenamed(dict(self.renamed))


FULL_CUSTOMERS = Route(CUSTOMERS, CUSTOMERS.lake_schema.fieldNames())
FULL_ORDERS = Route(ORDERS, ORDERS.lake_schema.fieldNames())
SLIM_CUSTOMERS = Route(
    CUSTOMERS,
    ("customer_id", "name", "created_at", "membership_level", "shipping_address"),
    {"created_at": "customer_created_at"},
)
SLIM_ORDERS = Route(ORDERS, ORDERS.columns)

FULL_ROUTES = (FULL_CUSTOMERS, FULL_ORDERS)
SLIM_ROUTES = (SLIM_CUSTOMERS, SLIM_ORDERS)


class Landing(StreamJob):
    """Fans out a stream to one table per route. ``result`` returns the last route's table."""

    name = "landing"

    # Number of sample rows to log per table for each batch.
    preview_rows = 5

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        routes: Sequence[Route] = SLIM_ROUTES,
        by_day: bool = False,
    ):
        super().__init__(spark, folder)
        self.routes = routes
        factory = lake_format(spark).by_day if by_day else lake_format(spark).by_batch
        self.tables = {
            route.entity: factory(spark, route.path(self.folder), route.schema)
            for route in routes
        }
        for table in self.tables.values():
            table.create()

    def transform(self, source: ChangeSource) -> DataFrame:
        entities = list(self.tables)
        decoded_df = source.decoded(self.spark, entities)
        return decoded_df.select("topic", *get_distinct_columns(entities))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.land(batch_df, batch_id)

    def land(
        self, df: DataFrame, batch_id: int, topics: Collection[str] | None = None
    ) -> bool:
        """Append a cached batch to the matching tables and return whether it was non-empty.

        Pass the batch's ``topics`` if its message counts have already been computed and logged.
        """
        if topics is None:
            topics = counts = dict(df.groupBy("topic").count().collect())
            report(
                f"batch {batch_id}",
                **{e.name: counts.get(e.topic, 0) for e in self.tables},
            )
        processed_at = utc_now()
        for route in self.routes:
            if route.entity.topic in topics:
                lake_df = route.rows(df, processed_at)
                self.append(route.entity, lake_df, batch_id)
                if self.preview_rows:
                    log_preview(
                        f"batch {batch_id} {route.entity.name}",
                        lake_df,
                        self.preview_rows,
                    )
        return bool(topics)

    def append(self, entity: Entity, df: DataFrame, batch_id: int) -> None:
        self.tables[entity].append(df, batch_id)

    def result(self) -> DataFrame:
        route = self.routes[-1]
        return self.tables[route.entity].read().select(route.schema.fieldNames())


@job
def stream_land_customers(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the customers topic with all source columns and an ingestion timestamp."""
    return Landing(spark, output, routes=[FULL_CUSTOMERS]).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_land_customers_slim(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest five columns of the customers topic, excluding the date of birth."""
    return Landing(spark, output, routes=[SLIM_CUSTOMERS]).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_land_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest customers and orders from one stream into separate tables and return the orders."""
    return Landing(spark, output).catch_up(StoredLog.in_folder(data_dir))
