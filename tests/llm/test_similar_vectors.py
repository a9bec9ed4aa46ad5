import math
from collections import Counter

import numpy as np
import pytest

from keeplake.llm import jobs, similar_vectors
from keeplake.llm.similar_vectors import similar_vector_groups
from tests.llm.support import (
    collect_by_id,
    reference_connected_components,
    stored,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_similar_vectors(rows: list[tuple], min_cosine: float) -> dict:
    unit_vectors = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and np.isfinite(vector).all()
    ]
    edges = [
        (id_a, id_b)
        for id_a, vector_a, group_key_a in unit_vectors
        for id_b, vector_b, group_key_b in unit_vectors
        if id_a != id_b
        and group_key_a == group_key_b
        and vector_a @ vector_b >= min_cosine
    ]
    degrees = Counter(id_a for id_a, _ in edges)
    return {
        n: {
            "vec_id": n,
            "n_links": degrees[n],
            "component_id": component_id,
            "kept": component_id == n,
        }
        for n, component_id in reference_connected_components(
            (row[0] for row in rows), edges
        ).items()
    }


def test_job_matches_brute_force(spark, shop):
    rows = [tuple(row.values()) for row in stored(shop, "embeddings")]
    groups_df = jobs.near_duplicate_embeddings(spark, shop)
    assert collect_by_id(groups_df, "vec_id") == brute_force_similar_vectors(rows, 0.93)


@pytest.mark.parametrize("block_rows", [12, 1024])
def test_groups_match_brute_force_with_clusters_duplicates_and_edge_cases(
    spark, as_if_huge, block_rows
):
    rng = np.random.default_rng(4)
    random_vectors = rng.normal(size=(700, 6)) * [3, 2, 1, 1, 0.5, 0.5]
    dense_cluster = random_vectors[0] + rng.normal(size=(200, 6)) * 0.3
    vectors = np.vstack(
        [random_vectors, dense_cluster, [random_vectors[1]] * 100]
    ).tolist()
    labelled_vectors = [(vector, int(rng.random() < 0.2)) for vector in vectors]
    invalid_vectors = [
        None,
        [],
        [0.0] * 6,
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    labelled_vectors += [(vector, 0) for vector in invalid_vectors * 2] + [
        (vectors[0], None)
    ] * 2
    labelled_vectors += [
        ([scale, -0.0, scale], 0) for scale in (1e300, 1.0, 1e-300, -1.0)
    ]
    rows = [
        (n, *row)
        for n, row in zip(
            rng.permutation(len(labelled_vectors)).tolist(), labelled_vectors
        )
    ]
    vectors_df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "kind vector node n_links"
    )
    groups_df = similar_vector_groups(vectors_df, 0.97, axes=3, block_rows=block_rows)
    assert collect_by_id(groups_df, "vec_id") == brute_force_similar_vectors(rows, 0.97)


def test_prunes_distant_block_pairs(spark, monkeypatch):
    original_close_blocks = similar_vectors._close_blocks
    counts = []

    def spy_on_close_blocks(blocks_df, grid):
        pairs_df = original_close_blocks(blocks_df, grid)
        counts.extend([blocks_df.count(), pairs_df.count()])
        return pairs_df

    monkeypatch.setattr(similar_vectors, "_close_blocks", spy_on_close_blocks)
    angles = np.linspace(0, 2 * math.pi, 3000, endpoint=False)
    unit_circle_rows = [
        (n, [math.cos(angle), math.sin(angle), 0.0], 0)
        for n, angle in enumerate(angles)
    ]
    groups_df = similar_vector_groups(
        table(spark, unit_circle_rows, VECTORS_SCHEMA), math.cos(0.1), block_rows=10
    )
    assert groups_df.select("n_links", "component_id").distinct().collect() == [(94, 0)]
    n_blocks, n_pairs = counts
    assert n_blocks >= 300 and n_pairs < 12 * n_blocks


def test_links_duplicate_rows_and_drops_null_ids(spark):
    vectors_df = table(
        spark, [(5, [1.0], 0), (5, [1.0], 0), (None, [1.0], 0)], VECTORS_SCHEMA
    )
    assert similar_vector_groups(vectors_df).collect() == [(5, 1, 5, True)] * 2


def test_empty_input_returns_no_rows(spark):
    assert similar_vector_groups(table(spark, [], VECTORS_SCHEMA)).isEmpty()
