import hashlib
import random
from collections import Counter

import pytest

from keeplake.llm import jobs
from keeplake.llm.repeated_passages import difference_cover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
    reference_split_words,
)


def brute_force_repeated_passages(rows: list[tuple], window: int) -> Counter:
    def get_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[n : n + window]) for n in range(len(words) - window + 1)]

    ngram_counts = Counter(
        ngram for _, text in rows for ngram in get_ngrams(reference_split_words(text))
    )
    results = Counter()
    for doc_id, text in rows:
        words = reference_split_words(text)
        repeat_starts = [
            n for n, ngram in enumerate(get_ngrams(words)) if ngram_counts[ngram] > 1
        ]
        removed_positions = {
            start + n for start in repeat_starts for n in range(window)
        }
        cleaned_text = " ".join(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        results[doc_id, len(words), len(removed_positions), cleaned_text] += 1
    return results


@pytest.mark.parametrize("period", [1, 2, 7, 13, 21, 30, 33, 64, 200])
def test_difference_cover_is_complete_and_sparse(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.5 * period**0.5 + 2


def test_job_matches_brute_force(spark, shop):
    rows = [(row["doc_id"], row["text"]) for row in stored(shop, "documents")]
    expected = [
        (*id_and_counts, hashlib.sha256(cleaned_text.encode()).hexdigest())
        for *id_and_counts, cleaned_text in brute_force_repeated_passages(rows, 35)
    ]
    assert sorted(jobs.repeated_passage_removal(spark, shop).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("window", [1, 8, 35])
def test_removes_minimum_length_passages_at_every_alignment(spark, window):
    rng, word_lists = random.Random(window), []
    for n in range(450):
        passage = generate_words(f"passage {n}", window - (n % 7 == 0))
        for copy_index, prefix_length in enumerate((n % 21, n // 21)):
            word_lists.append(
                generate_words((n, copy_index), prefix_length)
                + passage
                + generate_words((copy_index, n, 2), rng.randint(0, 3))
            )
    word_lists += [
        generate_words(n, 9) + generate_words("everywhere", 60) for n in range(300)
    ]
    word_lists += [["echo"] * count for count in (window, window + 1)] + [
        ["ha"] * window
    ]
    word_lists += [generate_words("long", 60_000) + generate_words("long", 40)]
    rows = list(enumerate([" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS))
    rows += [
        (None, " ".join(generate_words("no id", 50))),
        *[(-1, "\t".join(generate_words("twice", 50)))] * 2,
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string"), "block shard n_words"
    )
    result_df = remove_repeated_passages(docs_df, window, block_bytes=40_000)
    assert Counter(map(tuple, result_df.collect())) == brute_force_repeated_passages(
        rows, window
    )


def test_texts_are_scanned_and_shuffled_once(spark, tiny_shop):
    result_df = jobs.repeated_passage_removal(spark, tiny_shop)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 2)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
