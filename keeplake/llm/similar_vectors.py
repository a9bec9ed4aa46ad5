"""Near-duplicate embedding detection using an epsilon grid order join.

Unit vectors with high cosine similarity lie within some distance epsilon, and so do their
projections onto the leading principal axes. The vectors are sorted by cell in a grid of that width
on those axes. The sequence is then self-joined recursively: interval pairs whose bounding boxes are
over epsilon apart are pruned, and the rest are split (Böhm, Braunmüller, Krebs and Kriegel,
"Epsilon grid order", SIGMOD 2001). The join is exact; the axes only affect how much is pruned.

Spark runs the recursion down to blocks of bounded size, and tasks continue it within block pairs.
Tasks return link counts and a spanning forest, never the matching pairs. Identical vectors are
deduplicated before the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    exists,
    floor,
    forall,
    greatest,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from keeplake.functions.values import null_as_zero
from keeplake.llm.arrays import to_list_column, to_matrix, run_offsets
from keeplake.llm.groups import find_min_reachable_ids
from keeplake.operators.components import min_component_labels
from keeplake.operators.ordered import with_row_number
from keeplake.operators.skew import lookup_join
from keeplake.sinks.workspace import materialize

_Batches = Iterator[pa.RecordBatch]

# PCA uses at most this many leading vector components, which bounds the covariance matrix size.
_MAX_COMPONENTS = 512

_FAN_OUT = 16
_LEAF_ROWS = 128

# Added to epsilon so that floating-point error never prunes a matching pair.
_TOLERANCE = 1e-6

_BLOCK_SCHEMA = (
    "kind long, first_node long, cells array<int>, low array<double>, high array<double>, "
    "nodes binary, copies binary, vectors binary"
)


def similar_vector_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    axes: int = 8,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``, ``label``) by cosine similarity within each label.

    Two rows are linked if their similarity, computed in double precision, is at least
    ``min_cosine``. Returns each row's ``vec_id``, ``n_links`` (number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is
    its own). The grid uses ``axes`` principal axes, and a task compares two blocks of at most
    ``block_rows`` vectors at a time.

    A row has no links if its label is null, or if its vector is null, empty, zero or contains a
    null or non-finite value. Vectors of different dimensions are never linked. Rows with a null id
    are dropped. Duplicate rows link to each other, and different vectors with the same id share
    their links. Other columns are ignored.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    rows = _prepare_vectors(embeddings)
    distinct = materialize(
        rows.filter(col("kind").isNotNull())
        .groupBy("kind", "digest", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    matches = _self_join(
        distinct, _Grid(_principal_axes(distinct, axes), min_cosine, block_rows)
    )
    groups = find_min_reachable_ids(matches.selectExpr("node AS left", "root AS right"))
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked = (
        distinct.drop("vector")
        .join(degrees, "node", "left")
        .join(groups, "node", "left")
    )
    component = coalesce("least", "node", "vec_id")
    return lookup_join(
        materialize(rows.drop("vector")), linked, ["kind", "digest"], "left"
    ).select(
        "vec_id",
        (null_as_zero(col("copies") - 1) + null_as_zero("links")).alias("n_links"),
        component.alias("component_id"),
        (component == col("vec_id")).alias("kept"),
    )


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each ``vec_id`` with its ``vector``, the vector's 128-bit ``digest`` and its ``kind``.

    ``kind`` is the blocking key, a hash of the label and dimension: only vectors that share it are
    compared. It is null if the label is null or the vector is invalid.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    return embeddings.filter(col("vec_id").isNotNull()).select(
        col("vec_id").cast("long"),
        when(is_valid, xxhash64("label", size(vector))).alias("kind"),
        struct(xxhash64(vector), xxhash64(lit(1), vector)).alias("digest"),
        vector.alias("vector"),
    )


def _self_join(distinct: DataFrame, grid: _Grid) -> DataFrame:
    """Return each linked ``node`` with its ``links`` count and component ``root`` per block pair."""
    sort_cols = ["kind", "cells", "node"]
    binned = materialize(
        distinct.drop("digest").withColumn("cells", grid.cells(col("vector")))
    )
    sorted_vectors = binned.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    blocks = materialize(sorted_vectors.mapInArrow(grid.blocks, _BLOCK_SCHEMA))
    pairs = _close_blocks(blocks, grid)
    for side in ("left", "right"):
        payload = struct("nodes", "copies", "vectors").alias(f"{side}_block")
        pairs = pairs.join(blocks.select(_block_hash().alias(side), payload), side)
    pairs = pairs.selectExpr("left = right AS same", "left_block", "right_block")
    return materialize(pairs.mapInArrow(grid.links, "node long, links long, root long"))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, rescaling them first so that squaring cannot overflow."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _leading_components(vectors: pa.Array, count: int) -> np.ndarray:
    """Return the first ``count`` components of each normalised vector, zero-padded if needed."""
    lengths = vectors.value_lengths().to_numpy()
    leading = np.zeros((len(vectors), count))
    for length in np.unique(lengths):
        mask = lengths == length
        leading[mask, :length] = _l2_normalise(to_matrix(vectors.filter(mask), length))[
            :, :count
        ]
    return leading


def _principal_axes(vectors: DataFrame, count: int) -> np.ndarray:
    """Return the top ``count`` principal axes of the normalised vectors as orthonormal columns."""
    width = min(_MAX_COMPONENTS, vectors.agg(F.max(size("vector"))).first()[0] or 1)

    def compute_moments(batches: _Batches) -> _Batches:
        # With a column of ones appended, the Gram matrix also holds the sums and the row count.
        gram = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.c_[
                _leading_components(batch["vector"], width), np.ones(len(batch))
            ]
            gram += augmented.T @ augmented
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partials = vectors.select("vector").mapInArrow(
        compute_moments, "cell long, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros((width + 1, width + 1))
    gram.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    sums, n_rows = gram[-1, :-1], max(1, gram[-1, -1])
    return np.linalg.eigh(gram[:-1, :-1] - np.outer(sums, sums) / n_rows)[1][:, ::-1][
        :, :count
    ]


def _block_hash() -> Column:
    return xxhash64("kind", "nodes", "low")


def _close_blocks(blocks: DataFrame, grid: _Grid) -> DataFrame:
    """Return the ``left`` and ``right`` hashes of the block pairs that may contain a link.

    A level-n interval is a run of up to ``_FAN_OUT ** n`` blocks with the same ``kind``. Traversal
    starts with each ``kind`` paired with itself, and replaces each pair with the pairs of child
    intervals whose bounding boxes are within epsilon.
    """
    boxes = blocks.select(
        _block_hash().alias("name"), "kind", "cells", "first_node", "low", "high"
    )
    sort_cols = ["kind", "cells", "first_node", "name"]
    boxes = materialize(with_row_number(materialize(boxes), sort_cols, "rank"))
    axes = range(grid.axes.shape[1])

    def build_intervals(level: int, side: str) -> DataFrame:
        interval_id = floor(col("rank") / _FAN_OUT**level).alias("number")
        box = struct(
            array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
            F.min("name").alias("name"),
        )
        merged = boxes.groupBy("kind", interval_id).agg(box.alias(f"{side}_box"))
        parent_id = floor(col("number") / _FAN_OUT)
        return merged.withColumn(side, parent_id).withColumnRenamed(
            "number", f"{side}_part"
        )

    def axis_gap(axis: int) -> Column:
        left = col("left_box")
        right = col("right_box")
        gaps = (left.low[axis] - right.high[axis], right.low[axis] - left.high[axis])
        return greatest(*gaps, lit(0))

    is_close = sum(axis_gap(axis) ** 2 for axis in axes) <= grid.epsilon**2
    n_levels, n_blocks = 1, boxes.count()
    while _FAN_OUT**n_levels < n_blocks:
        n_levels += 1
    pairs = boxes.selectExpr("kind", "0 AS left_part", "0 AS right_part").distinct()
    for level in reversed(range(n_levels)):
        pairs = pairs.selectExpr("kind", "left_part AS left", "right_part AS right")
        for side in ("left", "right"):
            pairs = pairs.join(build_intervals(level, side), ["kind", side])
        pairs = materialize(
            pairs.filter((col("left_part") <= col("right_part")) & is_close)
        )
    return pairs.selectExpr("left_box.name AS left", "right_box.name AS right")


@dataclass(frozen=True)
class _Block:
    nodes: np.ndarray
    copies: np.ndarray
    units: np.ndarray
    points: np.ndarray


@dataclass(frozen=True)
class _Grid:
    """Grid parameters and the executor-side steps of the join."""

    axes: np.ndarray
    min_cosine: float
    block_rows: int

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _TOLERANCE

    def cells(self, vector: Column) -> Column:
        @arrow_udf("array<int>")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = _leading_components(vectors, len(self.axes)) @ self.axes
            return to_list_column(np.floor(points / self.epsilon).astype(np.int32))

        return assign_cells(vector)

    def blocks(self, batches: _Batches) -> _Batches:
        """Split sorted rows into blocks by ``kind``, each with its projections' bounding box."""
        for batch in batches:
            for start, stop in pairwise(run_offsets(batch["kind"].to_numpy()).tolist()):
                for block_start in range(start, stop, self.block_rows):
                    rows = batch[block_start : min(block_start + self.block_rows, stop)]
                    points = (
                        _leading_components(rows["vector"], len(self.axes)) @ self.axes
                    )
                    yield pa.record_batch(
                        {
                            "kind": rows["kind"][:1],
                            "first_node": rows["node"][:1],
                            "cells": rows["cells"][:1],
                            "low": [points.min(axis=0)],
                            "high": [points.max(axis=0)],
                            "nodes": [rows["node"].to_numpy().tobytes()],
                            "copies": [rows["copies"].to_numpy().tobytes()],
                            "vectors": [rows["vector"].flatten().to_numpy().tobytes()],
                        }
                    )

    def links(self, batches: _Batches) -> _Batches:
        """Yield the link count and component root of every linked node in each block pair."""
        for batch in batches:
            for same_block, left, right in zip(*batch.columns):
                yield self._join(
                    self._unpack(left), self._unpack(right), same_block.as_py()
                )

    def _unpack(self, block: pa.StructScalar) -> _Block:
        nodes, copies = (
            np.frombuffer(block[c].as_buffer(), np.int64) for c in ("nodes", "copies")
        )
        normed = _l2_normalise(
            np.frombuffer(block["vectors"].as_buffer()).reshape(len(nodes), -1)
        )
        n_dims = min(normed.shape[1], len(self.axes))
        return _Block(nodes, copies, normed, normed[:, :n_dims] @ self.axes[:n_dims])

    def _join(self, left: _Block, right: _Block, same_block: bool) -> pa.RecordBatch:
        adjacency = np.zeros((len(left.nodes), len(right.nodes)), bool)

        def join_ranges(left_rows: range, right_rows: range) -> None:
            if same_block and left_rows.start >= right_rows.stop:
                return
            a = slice(left_rows.start, left_rows.stop)
            b = slice(right_rows.start, right_rows.stop)
            if _box_distance(left.points[a], right.points[b]) > self.epsilon:
                return
            if max(len(left_rows), len(right_rows)) <= _LEAF_ROWS:
                adjacency[a, b] = left.units[a] @ right.units[b].T >= self.min_cosine
            elif len(left_rows) >= len(right_rows):
                join_ranges(left_rows[: len(left_rows) // 2], right_rows)
                join_ranges(left_rows[len(left_rows) // 2 :], right_rows)
            else:
                join_ranges(left_rows, right_rows[: len(right_rows) // 2])
                join_ranges(left_rows, right_rows[len(right_rows) // 2 :])

        join_ranges(range(len(left.nodes)), range(len(right.nodes)))
        adjacency = np.triu(adjacency, 1) if same_block else adjacency
        nodes = np.append(left.nodes, right.nodes)
        weights = adjacency.astype(float)
        degrees = np.append(weights @ right.copies, left.copies @ weights).astype(
            np.int64
        )
        roots = nodes[_bipartite_components(adjacency)]
        return pa.record_batch({"node": nodes, "links": degrees, "root": roots}).filter(
            degrees > 0
        )


def _bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Return ``min_component_labels`` for the rows, then the columns, of a biadjacency matrix."""
    n_rows, n_cols = adjacency.shape
    # Start with one edge per row and column to avoid enumerating every edge of a dense matrix.
    row_idx = np.flatnonzero(adjacency.any(axis=1))
    col_idx = np.flatnonzero(adjacency.any(axis=0))
    row_edges = [row_idx, n_rows + adjacency[row_idx].argmax(axis=1)]
    col_edges = [adjacency[:, col_idx].argmax(axis=0), n_rows + col_idx]
    root = min_component_labels(np.hstack([row_edges, col_edges]), n_rows + n_cols)
    row_idx, col_idx = np.nonzero(adjacency & (root[:n_rows, None] != root[n_rows:]))
    return min_component_labels(
        root[np.array([row_idx, n_rows + col_idx])], n_rows + n_cols
    )[root]


def _box_distance(left: np.ndarray, right: np.ndarray) -> float:
    gaps = np.maximum(
        left.min(axis=0) - right.max(axis=0), right.min(axis=0) - left.max(axis=0)
    )
    return np.linalg.norm(np.maximum(gaps, 0))
