"""Customer CDC jobs: current state, SCD Type 2 history and point-in-time membership levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    nullifzero,
    struct,
    when,
)

from keeplake.functions.times import utc_date
from keeplake.functions.values import null_as_false
from keeplake.jobs import job
from keeplake.operators.changes import (
    DELETED,
    POSITION,
    decode_changes,
    decode_versions,
)
from keeplake.operators.latest import last_by, get_latest_rows
from keeplake.operators.ordered import (
    as_of_join,
    following,
    previous,
    with_window_columns,
    sum_before,
)
from keeplake.operators.skew import find_hot_keys
from keeplake.schemas import (
    CUSTOMERS,
    LOG_ORDER,
    MEMBERSHIP_LEVELS,
    TEXT,
    Entity,
    schema,
)
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables


def merge_changes(target: DataFrame, changes: DataFrame, entity: Entity) -> DataFrame:
    """Apply each key's latest upsert or delete; ``merge_action`` is kept, updated or inserted."""
    attributes = struct(*entity.attributes)
    latest = last_by(
        changes.select(*LOG_ORDER, *entity.columns, DELETED), [entity.key], LOG_ORDER
    )
    action = (
        when(col("incoming").isNull(), "kept")
        .when(col("stored").isNull(), "inserted")
        .otherwise("updated")
    )
    return (
        target.select(entity.key, attributes.alias("stored"))
        .join(
            latest.select(entity.key, attributes.alias("incoming"), DELETED),
            entity.key,
            "full",
        )
        .filter(~null_as_false(DELETED))
        .withColumn("merged", coalesce("incoming", "stored"))
        .select(entity.key, "merged.*", action.alias("merge_action"))
    )


def build_scd2_history(customer_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer version, ignoring no-op changes."""
    changes = materialize(customer_changes)
    hot_keys = find_hot_keys(changes, "customer_id")
    state = struct(DELETED, *CUSTOMERS.attributes)
    is_upsert = ~col(DELETED)
    state_changes = hot_keys.rereadable(
        with_window_columns(
            changes, ["customer_id"], LOG_ORDER, {"before": previous(state)}, hot_keys
        )
        .filter(~state.eqNullSafe(col("before")))
        .drop("before")
    )
    window_columns = {
        "earlier_versions": sum_before(is_upsert.cast("long")),
        "valid_to": following("msg_timestamp"),
    }
    return (
        with_window_columns(
            state_changes, ["customer_id"], LOG_ORDER, window_columns, hot_keys
        )
        .filter(is_upsert)
        .select(
            "customer_id",
            (col("earlier_versions") + 1).alias("version_no"),
            *CUSTOMERS.attributes,
            col("msg_timestamp").alias("valid_from"),
            "valid_to",
            col("valid_to").isNull().alias("is_current"),
        )
    )


def count_level_transitions(customer_versions: DataFrame) -> DataFrame:
    """Count membership level changes between consecutive versions, per day and level pair."""
    levels = materialize(
        customer_versions.select(*POSITION, "customer_id", "membership_level")
    )
    # The struct distinguishes a null previous level from a missing previous version.
    window_columns = {"before": previous(struct("membership_level"))}
    transitions = (
        with_window_columns(levels, ["customer_id"], LOG_ORDER, window_columns)
        .filter(col("before") != struct("membership_level"))
        .select(
            "customer_id",
            utc_date("msg_timestamp").alias("move_date"),
            col("before.membership_level").alias("from_level"),
            col("membership_level").alias("to_level"),
        )
    )
    from_rank, to_rank = (
        nullifzero(array_position(lit(list(MEMBERSHIP_LEVELS)), transitions[name]))
        for name in ("from_level", "to_level")
    )
    direction = (
        when(to_rank > from_rank, "upgrade")
        .when(to_rank < from_rank, "downgrade")
        .otherwise("other")
    )
    return transitions.groupBy(
        "move_date", "from_level", "to_level", direction.alias("direction")
    ).agg(count("*").alias("moves"), count_distinct("customer_id").alias("customers"))


def with_level_at_order_time(
    orders: DataFrame, lake_customers: DataFrame, customer_versions: DataFrame
) -> DataFrame:
    """Join each order to its customer's last known membership level as of the order time."""
    # Ties on known_at are broken by column order: later messages take precedence over earlier
    # ones, any message over a lake row, and finally the greater level over the lesser.
    log_states = customer_versions.select(
        "customer_id",
        *LOG_ORDER,
        "membership_level",
        col("msg_timestamp").alias("known_at"),
    )
    lake_states = lake_customers.select(
        "customer_id", "membership_level", col("processed_at").alias("known_at")
    ).distinct()
    states = materialize(
        log_states.unionByName(
            lake_states.dropna(subset="customer_id"), allowMissingColumns=True
        )
    )
    return as_of_join(
        orders.select("order_id", "customer_id", col("created_at").alias("order_time")),
        states.withColumn("order_time", col("known_at")),
        ["customer_id"],
        on="order_time",
    ).drop(*LOG_ORDER)


@job
def customers_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the change log into the current customers table, bootstrapped from the lake if new."""
    path = f"{resolve_output_folder(spark, output)}/current_customers"
    table = SnapshotTable(spark, path, schema(CUSTOMERS.schema, merge_action=TEXT))
    if not table.exists():
        table.publish(
            get_latest_rows(tables.lake_customers(spark, data_dir), CUSTOMERS)
        )
    customer_changes = decode_changes(tables.change_log(spark, data_dir), CUSTOMERS)
    table.publish(merge_changes(table.read(), customer_changes, CUSTOMERS))
    return table.read()


@job
def customer_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history table."""
    history = build_scd2_history(
        decode_changes(tables.change_log(spark, data_dir), CUSTOMERS)
    )
    return overwrite_table(
        history, f"{resolve_output_folder(spark, output)}/customer_history"
    )


@job
def membership_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count upgrades and downgrades between membership levels per day."""
    return count_level_transitions(
        decode_versions(tables.change_log(spark, data_dir), CUSTOMERS)
    )


@job
def orders_membership_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's membership level as known at order time."""
    return with_level_at_order_time(
        tables.shop_orders(spark, data_dir),
        tables.lake_customers(spark, data_dir),
        decode_versions(tables.change_log(spark, data_dir), CUSTOMERS),
    )
