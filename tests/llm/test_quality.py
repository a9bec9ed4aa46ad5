import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from keeplake.llm import jobs
from keeplake.llm.kneser_ney import FALLBACK_DISCOUNTS, KneserNeyModel, discounts
from keeplake.llm.quality import assess_quality, sample_trusted_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    stored,
    table,
    with_conflicting_columns,
    reference_split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"


class ReferenceKneserNey:
    """Recursive, word-by-word reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts: list, order: int):
        self.order = order
        counts_by_order = [
            Counter(ngram for text in texts for ngram in self.ngrams(text))
        ]
        while len(counts_by_order) < order:
            counts_by_order.insert(
                0, Counter(ngram[1:] for ngram in counts_by_order[0])
            )
        self.vocabulary = [ngram[0] for ngram in counts_by_order[0]]
        self.discounts = [
            (0, *discounts(Counter(counts.values()))) for counts in counts_by_order
        ]
        self.following = defaultdict(Counter)
        for ngram, count in (
            entry for counts in counts_by_order for entry in counts.items()
        ):
            self.following[ngram[:-1]][ngram[-1]] = count

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = (
            [" start"] * (self.order - 1)
            + reference_split_words(text, lower=True)
            + [" end"]
        )
        return [
            tuple(tokens[n : n + self.order])
            for n in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        counts = self.following[ngram[:-1]]
        lower_order_prob = self.probability(ngram[1:])
        if not counts:
            return lower_order_prob
        order_discounts = self.discounts[len(ngram) - 1]
        ngram_count = counts[ngram[-1]]
        discounted_mass = sum(
            order_discounts[min(count, 3)] for count in counts.values()
        )
        return (
            ngram_count
            - order_discounts[min(ngram_count, 3)]
            + discounted_mass * lower_order_prob
        ) / counts.total()

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text))


def generate_text(seed: object, n_words: int = 80) -> str:
    return " ".join(generate_words(seed, n_words, ("ba", "ko")))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts({1: 100, 2: 50}) == FALLBACK_DISCOUNTS


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceKneserNey([generate_text(n) for n in range(20)], 3)
    for context in (("ba", "ko"), (" start", " start"), ("new", "ba")):
        words = [*reference_model.vocabulary, "unknown"]
        assert sum(
            reference_model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, replicated", [(1, 1000), (3, 0), (4, 100)])
def test_kneser_ney_scores_match_reference(spark, order, replicated):
    training_texts = [generate_text(n) for n in range(30)] + [None, "ba"]
    texts = [
        *training_texts[:3],
        *(generate_text(-n, 7 * n) for n in range(12)),
        "BA new ko",
        *EDGE_CASE_TEXTS,
    ]
    model = KneserNeyModel.fit(
        with_conflicting_columns(documents(spark, training_texts), "count key"), order
    )
    actual = collect_by_id(model.score(documents(spark, texts), replicated))
    reference_model = ReferenceKneserNey(training_texts, order)
    for doc_id, text in enumerate(texts):
        n_tokens = len(reference_split_words(text)) + 1
        score = reference_model.score(text)
        expected = [doc_id, n_tokens, score, 10 ** (-score / n_tokens)]
        assert list(actual[doc_id].values()) == pytest.approx(expected, rel=1e-9)


def test_job_keeps_high_quality_documents_and_fixed_fraction_per_language(
    spark, large_shop
):
    actual = collect_by_id(jobs.document_quality(spark, large_shop))
    labels = stored(large_shop, "labels")
    high_quality_kept, low_quality_kept = (
        [actual[r["doc_id"]]["kept"] for r in labels if r["quality"] == q]
        for q in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.5
    for lang in {row["lang"] for row in actual.values()}:
        lang_rows = [row for row in actual.values() if row["lang"] == lang]
        exact_quantile = np.quantile(
            [row["perplexity"] for row in lang_rows], 0.9, method="inverted_cdf"
        )
        assert all(
            exact_quantile <= row["threshold"] < exact_quantile * 1.003
            for row in lang_rows
        )
        assert all(
            row["kept"] == (row["perplexity"] <= row["threshold"]) for row in lang_rows
        )


def test_applies_per_language_thresholds_and_handles_edge_case_rows(spark, as_if_huge):
    model = KneserNeyModel.fit(
        documents(spark, [generate_text(n) for n in range(30)]), order=2
    )
    # The last text of each language is deliberately corrupted with synthetic noise.
    rows = [(n, generate_text("tie"), "ba") for n in range(3)] + [
        (3, generate_text("new") + " zz" * 80, "ba")
    ]
    rows += [(4, generate_text(4) + " zz" * 40, None), (5, "zz " * 50_000, None)]
    rows += [
        (6, None, "ba"),
        (7, " ", "only"),
        (0, generate_text("tie"), "zu"),
        (None, "ba", "ba"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "kept step language perplexity"
    )
    actual = collect_by_id(assess_quality(docs_df, model, kept_share=0.5))
    assert [n for n in sorted(actual) if actual[n]["kept"]] == [0, 1, 2, 4]
    assert [actual[n]["tier"] for n in (0, 3, 6, 7)] == ["head", "tail", None, None]
    assert (actual[0]["lang"], actual[0]["n_tokens"], len(actual)) == ("ba", 162, 8)


def test_trusted_sample_returns_complete_distinct_texts_within_byte_limit(spark):
    texts = [f"text {n % 50:05d}" for n in range(100)] + [
        "disputed",
        "unlabelled",
        None,
    ]
    labels = [
        *((n, 1) for n in range(100)),
        (100, 1),
        (100, 0),
        (101, None),
        (102, 1),
        (None, 1),
    ]
    docs_df, labels = documents(spark, texts), table(spark, labels, LABELS_SCHEMA)
    assert (
        sorted(row.text for row in sample_trusted_documents(docs_df, labels).collect())
        == texts[:50]
    )
    assert sample_trusted_documents(docs_df, labels, max_bytes=205).count() == 20


def test_handles_empty_inputs(spark):
    empty_df = table(spark, [], DOCUMENTS_SCHEMA)
    model = KneserNeyModel.fit(
        sample_trusted_documents(empty_df, table(spark, [], LABELS_SCHEMA))
    )
    assert assess_quality(empty_df, model).isEmpty()
    assert assess_quality(
        table(spark, [(1, "ba", "ba")], DOCUMENTS_SCHEMA), model
    ).first()["kept"]
