import random
from itertools import combinations

import pytest

from keeplake.llm import jobs
from keeplake.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    replace_words,
    stored,
    table,
    with_conflicting_columns,
)
from tests.support import records

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contaminated_positions(
    doc_words: list[str], item_words: list[str]
) -> set[int]:
    window_size, max_mismatches = (
        (13, 2)
        if len(item_words) >= 13
        else (len(item_words), int(len(item_words) >= 7))
    )
    return {
        doc_start + n
        for doc_start in range(len(doc_words) - window_size + 1)
        for item_start in range(len(item_words) - window_size + 1)
        if sum(
            doc_words[doc_start + n] != item_words[item_start + n]
            for n in range(window_size)
        )
        <= max_mismatches
        for n in range(window_size)
    }


def test_job_flags_all_documents_containing_benchmark_items(spark, shop):
    actual = collect_by_id(jobs.benchmark_contamination(spark, shop))
    items = stored(shop, "benchmark")
    for row in stored(shop, "documents"):
        contained_item_ids = {
            item["item_id"] for item in items if item["text"] in row["text"]
        }
        assert contained_item_ids <= set(actual[row["doc_id"]]["item_ids"])
    assert 0 < sum(row["contaminated"] for row in actual.values()) < len(actual) / 10


def test_overlaps_match_brute_force_regardless_of_block_size(spark):
    rng = random.Random(7)
    items = [
        generate_words(("item", size), size) for size in (3, 7, 12, 13, 14, 30, 45)
    ] + [["la"] * 15]
    word_lists = [
        replace_words(items[3], positions)
        for k in (2, 3)
        for positions in combinations(range(13), k)
    ]
    for n in range(120):
        fragments = [
            item[rng.randint(0, 1) * rng.randint(0, 9) :]
            for item in rng.sample(items, 3)
        ]
        words = [
            word
            for fragment in fragments
            for word in fragment + generate_words(n, rng.randint(0, 2))
        ]
        word_lists.append(
            replace_words(words, rng.sample(range(len(words)), len(words) // 8))
        )
    expected = {
        (doc_id, item_id, position)
        for doc_id, words in enumerate(word_lists)
        for item_id, item in enumerate(items)
        for position in brute_force_contaminated_positions(words, item)
    }
    docs_df = documents(spark, ["!! ".join(words).upper() for words in word_lists])
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    for block_bytes in (400, 1 << 20):
        overlaps = find_benchmark_overlaps(
            docs_df, benchmark_df, block_bytes=block_bytes
        ).collect()
        actual = [
            (doc_id, item_id, n)
            for doc_id, item_id, start, end in overlaps
            for n in range(start, end)
        ]
        assert sorted(actual) == sorted(expected)


def test_short_items_match_in_full_allowing_one_mismatch_from_seven_words(spark):
    items = {size: [f"w{size}x{n}" for n in range(size)] for size in range(1, 13)}
    cases = [
        (size, positions)
        for size in items
        for k in range(3)
        for positions in combinations(range(size), k)
    ]
    docs_df = documents(
        spark,
        [
            f"so {' '.join(replace_words(items[size], positions))} ok"
            for size, positions in cases
        ],
    )
    benchmark_df = table(
        spark, [(size, " ".join(item)) for size, item in items.items()], ITEMS_SCHEMA
    )
    assert sorted(find_benchmark_overlaps(docs_df, benchmark_df).collect()) == [
        (n, size, 1, size + 1)
        for n, (size, positions) in enumerate(cases)
        if len(positions) <= (size >= 7)
    ]


def test_handles_edge_case_rows(spark):
    item_text = " ".join(generate_words("item", 20))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, " ".join(generate_words("long", 300_000)) + " " + item_text),
    ]
    rows += [(51, item_text), (51, item_text), (None, "no id")]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "overlaps item_id"
    )
    benchmark_df = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (9, item_text),
            (9, item_text),
            (None, item_text),
        ],
        ITEMS_SCHEMA,
    )
    report = records(
        contamination_report(docs_df, with_conflicting_columns(benchmark_df, "doc_id"))
    )
    flagged = sorted(
        (row["doc_id"], row["item_ids"]) for row in report if row["contaminated"]
    )
    # Edge-case texts from index 3 onward contain words, so each matches itself as a short item.
    self_matches = [(n, [n]) for n in range(3, len(EDGE_CASE_TEXTS))]
    assert flagged == [*self_matches, (50, [None, 9]), (51, [None, 9]), (51, [None, 9])]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(collect_by_id(clean_df)) == [
        0,
        1,
        2,
    ]


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(
            documents(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert contamination_report(
        documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("111111",))
