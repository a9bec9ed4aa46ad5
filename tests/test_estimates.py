"""Validate the approximate jobs against exact results."""

import math

import pytest

from keeplake.expected import expected_sql
from keeplake.streaming.monitoring import HeavyHitters, stream_heavy_hitters
from tests.support import split_log, records, run_sql

pytestmark = pytest.mark.parametrize(
    "data_dir", ["awkward_shop", "large_shop"], indirect=True
)


@pytest.fixture
def data_dir(request):
    return request.getfixturevalue(request.param)


def exactly(job, query_name, data_dir):
    return run_sql(expected_sql(job, query_name), data_dir).to_pylist()


def test_heavy_hitters_stay_within_error_bounds_across_restarts(
    spark, data_dir, log, output
):
    counts = exactly(stream_heavy_hitters, "versions_per_item", data_dir)
    total = sum(row["versions"] for row in counts) // 2
    exact_counts = {
        (r["dimension"], r["item"]): r["versions"]
        for r in counts
        if r["item"] is not None
    }
    for batch in split_log(data_dir, parts=2, shuffled=True):
        log.send(batch)
        heavy_hitters = records(HeavyHitters(spark, output).catch_up(log.source))

    estimates = {(row["dimension"], row["item"]): row for row in heavy_hitters}
    assert {
        item for item, versions in exact_counts.items() if versions >= 0.005 * total
    } <= set(estimates)
    for item, row in estimates.items():
        assert exact_counts[item] >= 0.004 * total
        assert abs(row["estimated_messages"] - exact_counts[item]) <= 0.001 * total
        assert row["total_messages"] == total
