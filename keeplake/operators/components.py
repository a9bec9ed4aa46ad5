"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest random priority, which in
expectation removes at least a quarter of the nodes regardless of graph topology (Boegeholz, Brand
and Todor, "In-database connected component analysis", ICDE 2020). The iteration count therefore
scales with the logarithm of the graph's size rather than with its diameter, and each iteration
processes a smaller graph. Contraction stops once the graph fits into one chunk of bounded size.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from keeplake.operators.skew import lookup_join
from keeplake.sinks.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of edges a task processes at a time.
CHUNK_EDGES = 1_000_000

_Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``left``, ``right``) with its ``component``.

    The label is the id of an arbitrary node in the component. Nodes with only self-loops are
    omitted.
    """
    edges = _materialize_simple_graph(edges)
    contractions: list[DataFrame] = []
    while edges.count() > CHUNK_EDGES:
        candidates = _label_local_components(edges, seed=len(contractions)).groupBy(
            "node"
        )
        node_mapping = materialize(
            candidates.agg(min_by("component", "priority").alias("component"))
        )
        contractions.append(node_mapping)
        for endpoint in ("left", "right"):
            edges = _relabel(edges, endpoint, node_mapping)
        edges = _materialize_simple_graph(edges)
    labels = materialize(
        _label_local_components(edges.coalesce(1), seed=0).drop("priority")
    )
    for node_mapping in reversed(contractions):
        labels = materialize(_relabel(node_mapping, "component", labels))
    return labels


def min_component_labels(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's component, given a 2 x N ``edges`` array."""
    parent = np.arange(num_nodes)
    while edges.size:
        # Union-find: attach each edge's larger endpoint to the smaller, then compress paths.
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent[parent], parent):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parent


def _materialize_simple_graph(edges: DataFrame) -> DataFrame:
    endpoints = [
        least("left", "right").alias("left"),
        greatest("left", "right").alias("right"),
    ]
    return materialize(
        edges.filter(col("left") != col("right")).select(endpoints).distinct()
    )


def _relabel(df: DataFrame, col_name: str, labels: DataFrame) -> DataFrame:
    lookup_df = labels.select(
        col("node").alias(col_name), col("component").alias("_label")
    )
    joined_df = lookup_join(df, lookup_df, col_name, "left")
    return joined_df.withColumn(col_name, coalesce("_label", col_name)).select(
        df.columns
    )


def _label_local_components(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-priority node reachable within each chunk of edges."""
    priorities = (xxhash64(lit(seed), endpoint) for endpoint in ("left", "right"))
    label_partition = partial(_label_by_min_priority, CHUNK_EDGES)
    output_schema = "node long, component long, priority long"
    return edges.select("left", "right", *priorities).mapInArrow(
        label_partition, output_schema
    )


def _label_by_min_priority(chunk_edges: int, batches: _Batches) -> _Batches:
    for chunk in _buffer_batches(batches, chunk_edges):
        left, right, *priorities = (column.to_numpy() for column in chunk.columns)
        # The hash is collision-free for 64-bit ids, so priority indices also serve as node indices.
        priority, first_idx, endpoints = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        node_ids = np.concatenate([left, right])[first_idx]
        roots = min_component_labels(endpoints.reshape(2, -1), len(node_ids))
        yield pa.record_batch(
            {
                "node": node_ids,
                "component": node_ids[roots],
                "priority": priority[roots],
            }
        )


def _buffer_batches(batches: _Batches, row_threshold: int) -> Iterator[pa.Table]:
    """Buffer batches into tables, flushing above ``row_threshold`` rows and at end of input."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > row_threshold:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
