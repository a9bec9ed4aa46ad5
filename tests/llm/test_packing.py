from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from keeplake.llm.__main__ import main
from keeplake.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from keeplake.llm.token_counts import count_tokens, token_lengths
from tests.llm.support import (
    ENCODING,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_count,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import records

LENGTHS_SCHEMA = "doc_id long, n_tokens long"

# The middle sequence length has the lowest cost per token.
COSTS = {4: 6, 10: 11, 16: 20}


def assert_valid_packing(
    placements: list[dict], lengths: list[tuple], costs: dict
) -> float:
    """Assert that all tokens are packed exactly once within capacity, and return the utilisation."""
    max_capacity = max(costs)
    sequences = defaultdict(list)
    assert Counter(
        (p["doc_id"], p["first_token"], p["n_tokens"]) for p in placements
    ) == Counter(
        (doc_id, first_token, min(max_capacity, length - first_token))
        for doc_id, length in lengths
        for first_token in range(0, max(length, 1), max_capacity)
    )
    for chunk in placements:
        assert (chunk["sequence_id"] is None) == (chunk["n_tokens"] == 0)
        if chunk["n_tokens"]:
            sequences[chunk["sequence_id"]].append(chunk)
    for chunks in sequences.values():
        used_tokens = 0
        for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
            assert chunk["offset"] == used_tokens
            used_tokens += chunk["n_tokens"]
        assert {chunk["capacity"] for chunk in chunks} == {
            min(n for n in costs if n >= used_tokens)
        }
    return sum(n for _, n in lengths) / sum(
        chunks[0]["capacity"] for chunks in sequences.values()
    )


@given(st.lists(st.integers(1, 16), max_size=40))
def test_each_chunk_uses_best_fit_or_opens_cheapest_sequence_per_token(sizes):
    free_capacities = []
    for size, sequence_id in zip(sizes, pack_best_fit(sizes, COSTS)[0]):
        if not any(capacity >= size for capacity in free_capacities):
            free_capacities.append(10 if size <= 10 else 16)
        assert free_capacities[sequence_id] == min(
            capacity for capacity in free_capacities if capacity >= size
        )
        free_capacities[sequence_id] -= size


def test_sequences_shrink_to_smallest_sufficient_capacity():
    assert pack_best_fit([12, 9, 4, 3], COSTS) == (
        [0, 1, 0, 2],
        [16, 10, 16, 4],
        [0, 0, 12, 0],
    )


def test_cli_packs_all_tokens_with_little_padding(spark, shop, output):
    main(["packed_sequences", "--data", shop, "--save", output])
    lengths = [
        (row["doc_id"], reference_token_count(row["text"]))
        for row in stored(shop, "documents")
    ]
    assert (
        assert_valid_packing(
            records(spark.read.parquet(output)), lengths, SEQUENCE_COSTS
        )
        > 0.99
    )


def test_sharded_packing_is_order_independent_with_edge_cases_and_duplicates(spark):
    lengths = [(n, n * 7 % 23) for n in range(300)] + [
        (1000, 5000),
        (None, 5),
        *[(7, 3)] * 200,
    ]
    rows = [*lengths, (2000, None), (2001, -4)]

    def pack_rows(input_rows: list) -> list[dict]:
        lengths_df = with_conflicting_columns(
            table(spark, input_rows, LENGTHS_SCHEMA), "piece shard count offset"
        )
        return sorted(
            records(pack_sequences(lengths_df, COSTS, shard_pieces=50)), key=str
        )

    assert (
        assert_valid_packing(pack_rows(rows), [*lengths, (2000, 0), (2001, 0)], COSTS)
        > 0.9
    )
    assert pack_rows(rows) == pack_rows(rows[::-1])


@given(
    st.lists(
        st.none() | st.text("ats' \n1é.\x1c\x85\xa0\u2003\u3000", max_size=30),
        max_size=5,
    )
)
def test_token_counts_match_full_text_encoding(texts):
    counts = count_tokens(pa.array(["cut off", *texts])[1:], ENCODING)
    assert counts.tolist() == [
        len(ENCODING.encode_ordinary(text or "")) for text in texts
    ]


def test_count_tokens_handles_very_long_whitespace_run():
    assert count_tokens(pa.array([" " * 2_000_000]), ENCODING).tolist() == [2_000_000]


def test_token_lengths_match_reference_for_edge_case_texts(spark):
    expected = [
        (n, reference_token_count(text)) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        sorted(token_lengths(documents(spark, EDGE_CASE_TEXTS)).collect()) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_sequences(token_lengths(documents(spark, []))).isEmpty()
