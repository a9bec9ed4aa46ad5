import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from keeplake.llm import jobs, near_duplicates
from keeplake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from keeplake.llm.odd_sketches import (
    SimilarityConfig,
    minhash_samples,
    hamming_distances,
    odd_sketches,
    shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    reference_connected_components,
    generate_words,
    replace_words,
    stored,
    table,
    with_conflicting_columns,
    reference_split_words,
)
from tests.support import records


def brute_force_near_duplicates(texts: dict, shingle_size: int) -> dict:
    shingles_by_id = {}
    for doc_id, text in texts.items():
        words = reference_split_words(text, lower=True)
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingles_by_id[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (id_a, id_b)
        for (id_a, shingles_a), (id_b, shingles_b) in combinations(
            shingles_by_id.items(), 2
        )
        if 0
        < 4 * max(len(shingles_a), len(shingles_b))
        <= 5 * min(len(shingles_a), len(shingles_b))
        and 9 * len(shingles_a & shingles_b) >= 4 * (len(shingles_a) + len(shingles_b))
    ]
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(shingles_by_id[n]),
            "component_id": component_id,
            "kept": component_id == n,
        }
        for n, component_id in reference_connected_components(
            shingles_by_id, edges
        ).items()
    }


def generate_near_duplicate_texts() -> list:
    """Generate chained overlaps, variants around the threshold, exact duplicates and edge cases."""
    rng = random.Random(1)
    chain_words = generate_words("chain", 400)
    cluster_words = generate_words("crowd", 120)
    word_lists = [chain_words[start : start + 100] for start in range(0, 300, 9)]
    word_lists += [
        replace_words(cluster_words, rng.sample(range(120), rng.randint(2, 7)), n)
        for n in range(120)
    ]
    word_lists += [generate_words("copy", 30)] * 40 + [
        generate_words(n, 50) for n in range(30)
    ]
    rng.shuffle(word_lists)
    return (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["X", "a b", "A\nB", "b a"]
    )


def test_job_matches_brute_force(spark, shop):
    texts = {row["doc_id"]: row["text"] for row in stored(shop, "documents")}
    expected = brute_force_near_duplicates(texts, 2)
    assert sum(not row["kept"] for row in expected.values()) > 50
    assert collect_by_id(jobs.near_duplicate_documents(spark, shop)) == expected


def test_groups_match_brute_force_with_hot_keys_and_small_blocks(spark, as_if_huge):
    texts = generate_near_duplicate_texts()
    docs_df = with_conflicting_columns(
        documents(spark, texts), "node bucket kept component_id least"
    )
    groups_df = near_duplicate_groups(
        docs_df, SimilarityConfig(shingle_words=2), block_rows=8
    )
    assert collect_by_id(groups_df) == brute_force_near_duplicates(
        dict(enumerate(texts)), 2
    )


@pytest.mark.parametrize(
    "own_words, groups, rows_per_text", [(3, 1, 6), (45, 1500, 100)]
)
def test_large_cluster_near_threshold_avoids_all_pairs_comparison(
    spark, monkeypatch, own_words, groups, rows_per_text
):
    base_words = generate_words("base", 300)
    original_confirmed = near_duplicates._confirmed
    candidate_counts = []

    def spy_on_confirmed(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_confirmed(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_on_confirmed)
    texts = [
        " ".join(replace_words(base_words, range(own_words), n)) for n in range(1500)
    ]
    assert (
        near_duplicate_groups(documents(spark, texts)).filter("kept").count() == groups
    )
    assert sum(candidate_counts) < rows_per_text * len(texts)


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    words = [f"w{n}" for n in range(104)]
    docs = [
        (7, words),
        (7, words),
        (8, words[:84]),
        (9, words[21:]),
        (None, words),
        (3, None),
    ]
    docs = table(
        spark, [(n, w and " ".join(w)) for n, w in docs], "doc_id long, text string"
    )
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(docs, "row kept"))
    assert deduplicated_df.columns == ["doc_id", "text", "row", "kept", "a.b"]
    assert sorted(row["doc_id"] for row in records(deduplicated_df)) == [3, 7, 9]


def test_duplicate_ids_keep_first_text_in_sort_order(spark, as_if_huge):
    rows = [
        (1, "b"),
        (1, "a"),
        (2, "b"),
        (2, "b"),
        (3, "alone"),
        (4, None),
        (4, "d"),
        (None, "e"),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows + [(5, "f")] * 100, "doc_id int, text string")
    )
    assert deduplicated_df.dtypes == [("doc_id", "int"), ("text", "string")]
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (1, "a"),
        (3, "alone"),
        (4, None),
        (5, "f"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_jaccard_similarities(shared):
    config = SimilarityConfig(shingle_words=1)
    n_unshared = (1000 - shared) // 2
    texts = [
        " ".join(f"{pair}-{n}" for n in range(start, start + shared + n_unshared))
        for pair in range(200)
        for start in (0, n_unshared)
    ]
    samples = minhash_samples(*shingle_sets(pa.array(texts), 1), config.samples)
    sketches = odd_sketches(samples, config.sketch_bits)
    distances = hamming_distances(sketches[::2], sketches[1::2])
    errors = config.estimate(distances) - shared / 1000
    assert abs(errors.mean()) < 0.005 and np.std(errors) < 0.026
    assert distances.max() <= config.max_odd_bits


def test_config_rejects_too_few_samples_for_threshold():
    with pytest.raises(ValueError, match="too few samples"):
        SimilarityConfig(percent=50)
