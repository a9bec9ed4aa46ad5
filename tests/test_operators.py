"""Test the skew-resistant operators against their standard Spark equivalents."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    last,
    lead,
    lit,
    row_number,
    spark_partition_id,
    xxhash64,
)

from keeplake.functions.times import MICROSECOND
from keeplake.operators.components import connected_components
from keeplake.operators.key_set import KeySet
from keeplake.operators.latest import first_by, last_by
from keeplake.operators.ordered import (
    BlockWindowFunction,
    as_of_join,
    following,
    max_before,
    min_before,
    with_row_number,
    previous,
    with_window_columns,
    sum_before,
)
from keeplake.operators.quantiles import compute_distribution, quantile_aggregates
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.schemas import LONG, TEXT, TIMESTAMP, schema
from keeplake.sinks.workspace import materialize
from keeplake.timeline import LOG_END
from tests.support import assert_same_rows, frame, records, session_settings

pytestmark = pytest.mark.usefixtures("as_if_huge")

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data (1/3 key 7, 1/3 null key) with tied timestamps and nullable values."""
    rng = random.Random(0)
    rows = [
        {
            "id": row_id,
            "key": rng.choice((7, None, rng.randrange(500))),
            "time": LOG_END + rng.randrange(5) * MICROSECOND if row_id % 50 else None,
            "value": rng.randrange(-99, 99) if rng.random() < 0.1 else None,
        }
        for row_id in range(NUM_ROWS)
    ]
    return materialize(
        frame(spark, rows, schema(id=LONG, key=LONG, time=TIMESTAMP, value=LONG))
    )


def test_find_hot_keys_detects_frequent_keys(skewed):
    hot_keys = find_hot_keys(skewed, "key")
    assert {row["key"] for row in records(skewed.filter(hot_keys.is_hot))} == {7, None}


def test_window_columns_match_native_window_functions(skewed):
    window_functions = {
        "previous": previous("value"),
        "following": following("id"),
        "sum": sum_before("value"),
        "min": min_before("value"),
        "max": max_before("value"),
    }
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    native_columns = {
        "previous": last("value", ignorenulls=True).over(preceding_window),
        "following": lead("id").over(window),
        "sum": coalesce(F.sum("value").over(preceding_window), lit(0)),
        "min": F.min("value").over(preceding_window),
        "max": F.max("value").over(preceding_window),
    }
    assert_same_rows(
        with_window_columns(skewed, ["key"], ["time", "id"], window_functions),
        skewed.withColumns(native_columns),
    )


def test_window_columns_sort_hot_keys_in_small_blocks(skewed):
    block_row_number = BlockWindowFunction(
        col("id"),
        over=lambda _, window: row_number().over(window),
        summarize=lambda value, _: count(value),
        combine=lambda within_block, _: within_block,
    )
    result_df = with_window_columns(
        skewed, ["key"], ["time", "id"], {"rows": block_row_number}
    )
    assert result_df.agg(F.max("rows")).first()[0] < NUM_ROWS / 20


def test_row_numbers_follow_sort_order(skewed):
    rows = records(
        with_row_number(skewed.withColumn("down", -col("id")), ["down"], "number")
    )
    assert len(rows) == NUM_ROWS
    assert all(row["number"] == NUM_ROWS - 1 - row["id"] for row in rows)


def test_as_of_join_matches_latest_state_at_or_before_timestamp(skewed):
    probes_df = skewed.select("id", "key", "time")
    states_df = skewed.dropna(subset=["time", "value"]).select("key", "time", "value")
    state_rows = [tuple(row.values()) for row in records(states_df)]

    joined_rows = records(as_of_join(probes_df, states_df, ["key"], "time"))
    assert len(joined_rows) == NUM_ROWS
    for row in joined_rows:
        key_states = [
            (time, value) for key, time, value in state_rows if key == row["key"]
        ]
        candidates = [
            state for state in key_states if row["time"] and state[0] <= row["time"]
        ]
        assert row["value"] == max(candidates, default=(None, None))[1]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_native_join(spark, skewed, how):
    lookup_df = spark.range(400).select(
        (col("id") % 300).alias("key"), col("id").alias("detail")
    )
    assert_same_rows(
        lookup_join(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_hot_key_across_partitions(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = lookup_join(skewed, spark.range(500).toDF("key"), "key")
        partition_sizes = [
            row["count"]
            for row in records(joined_df.groupBy(spark_partition_id()).count())
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_lookup_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        lookup_join(skewed, skewed, "key", "full")


def test_quantiles_are_exact(skewed):
    df = skewed.select(isnull("key").alias("group"), (col("id") % 700).alias("value"))
    levels = {"median": Fraction(1, 2), "high": Fraction(99, 100), "top": Fraction(1)}
    quantiles_df = (
        compute_distribution(df, "group", "value")
        .groupBy("group")
        .agg(*quantile_aggregates("value", levels))
    )
    for actual in records(quantiles_df):
        values = sorted(
            row["value"] for row in records(df) if row["group"] == actual["group"]
        )
        for name, level in levels.items():
            assert actual[name] == values[math.ceil(level * len(values)) - 1]


def test_first_by_and_last_by_select_one_complete_row_per_key(spark):
    row_schema = schema(key=LONG, version=LONG, text=TEXT)
    df = spark.createDataFrame(
        [(1, 1, "z"), (1, 2, None), (1, 2, "a"), (1, None, "m")], row_schema
    )
    assert last_by(df, ["key"], ["version"]).collect() == [(1, 2, "a")]
    assert first_by(df, ["key"], ["version"]).collect() == [(1, None, "m")]


def test_key_set_matching_is_null_safe(spark, skewed):
    keys_df = frame(spark, [{"key": 7}, {"key": 7}, {"key": None}], schema(key=LONG))
    assert_same_rows(
        KeySet(keys_df).select_from(skewed), skewed.filter("key = 7 OR key IS NULL")
    )
    assert KeySet(keys_df.limit(0)).select_from(skewed).isEmpty()


def test_large_sparse_key_set_selects_only_matching_rows(spark):
    df = spark.range(60_000).select(xxhash64("id").alias("key"), "id")
    df = df.union(spark.createDataFrame([(2**63 - 1, 0), (-(2**63), 0)], df.schema))
    for expected_df in (df.filter("id % 2 = 0"), df.filter("id % 1000 = 0")):
        assert_same_rows(KeySet(expected_df.select("key")).select_from(df), expected_df)


@pytest.mark.parametrize("chunk_edges", [0, 30, 10_000])
def test_connected_components_handles_chain_star_and_self_loop(
    spark, monkeypatch, chunk_edges
):
    monkeypatch.setattr("keeplake.operators.components.CHUNK_EDGES", chunk_edges)
    chain = random.Random(0).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(2000, 2500)),
        (3000, 3000),
    ]
    edges_df = spark.createDataFrame(edges, "left long, right long")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        components_df = (
            connected_components(edges_df)
            .groupBy("component")
            .agg(collect_list("node"))
        )
        actual = sorted(sorted(nodes) for _, nodes in components_df.collect())
    assert actual == [[-1, *range(2000, 2500)], list(range(1000))]
