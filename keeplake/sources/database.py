"""Read source tables directly from the shop database. Requires the database's JDBC driver."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from keeplake.schemas import ENTITIES, Entity
from keeplake.sinks.plain import overwrite_table
from keeplake.sources.tables import table_path


def read_table(
    spark: SparkSession,
    url: str,
    entity: Entity,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the entity's declared columns over parallel JDBC connections, partitioned by key range.

    Sensitive columns are not selected, so card numbers never leave the database.
    """
    properties = dict(properties or {})
    key = entity.key
    bounds_query = (
        f"(SELECT min({key}) AS low, max({key}) AS high FROM {entity.name}) bounds"
    )
    lower_bound, upper_bound = spark.read.jdbc(
        url, bounds_query, properties=properties
    ).first()
    table_query = f"(SELECT {', '.join(entity.columns)} FROM {entity.name}) declared"
    partition_args = (key, lower_bound or 0, upper_bound or 0, connections)
    df = spark.read.jdbc(url, table_query, *partition_args, properties=properties)
    return df.to(entity.schema)


def extract_tables(
    spark: SparkSession,
    url: str,
    data_dir: str,
    connections: int = 8,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Extract both source tables to ``data_dir`` for downstream jobs."""
    for entity in ENTITIES:
        df = read_table(spark, url, entity, connections, properties)
        overwrite_table(df, table_path(data_dir, f"shop_{entity.name}"))
