import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from keeplake.llm import jobs
from keeplake.llm.partial_matching import (
    ALPHABET_SIZE,
    END,
    START,
    partial_match_scores,
    unigram_scores,
)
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


class ReferenceCoder:
    """Byte-by-byte reference implementation of prediction by partial matching (PPM)."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        ngram_counts = Counter(ngram for text in texts for ngram in self.steps(text))
        for (context, byte), count in ngram_counts.items():
            for backoff in range(order + 1):
                self.following[context[backoff:]][byte] += count

    def steps(self, text: str | None) -> list[tuple[bytes, int]]:
        normalised_bytes = "".join(
            f"{word} " for word in reference_split_words(text, lower=True)
        ).encode()
        padded_bytes = bytes([START] * self.order) + normalised_bytes + bytes([END])
        return [
            (padded_bytes[n - self.order : n], padded_bytes[n])
            for n in range(self.order, len(padded_bytes))
        ]

    def probability(self, context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            successor_counts = self.following[context[backoff:]]
            counts = {
                symbol: successor_counts[symbol]
                for symbol in successor_counts.keys() - excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded |= set(counts)
        return probability / (ALPHABET_SIZE - len(excluded))

    def score(self, text: str | None) -> float:
        ngram_counts = Counter(self.steps(text))
        return sum(
            count * math.log10(self.probability(*ngram))
            for ngram, count in ngram_counts.items()
        )


def test_reference_coder_probabilities_sum_to_one():
    coder = ReferenceCoder([" ".join(generate_words("sum", 200))], 3)
    for context in (b"bak", b"zba", b"zzz"):
        assert sum(
            coder.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


def test_job_matches_reference_unigram_and_ppm_scores(spark, tiny_shop):
    texts = {row["doc_id"]: row["text"] for row in stored(tiny_shop, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    unigram_counts = Counter(
        token
        for text in training_texts
        for token in [*reference_split_words(text, True), None]
    )
    coder = ReferenceCoder(training_texts, 4)
    total_tokens = unigram_counts.total()
    actual = collect_by_id(jobs.language_model_scores(spark, tiny_shop))
    assert set(actual) == set(texts)
    for doc_id, text in texts.items():
        frequencies = [
            unigram_counts[token]
            for token in [*reference_split_words(text, True), None]
        ]
        assert actual[doc_id] == pytest.approx(
            {
                "doc_id": doc_id,
                "held_out": doc_id in held_out_ids,
                "n_tokens": len(frequencies),
                "n_known": sum(map(bool, frequencies)),
                "train_tokens": total_tokens,
                "base_score": sum(
                    math.log10((c + 1) / (total_tokens + len(unigram_counts) + 1))
                    for c in frequencies
                ),
                "score": coder.score(text),
                "n_symbols": len(coder.steps(text)),
            },
            rel=1e-9,
        )


@pytest.mark.parametrize("order, replicated", [(0, 1000), (3, 0), (6, 50)])
def test_scores_match_reference_regardless_of_broadcast_limit(spark, order, replicated):
    texts = (
        [" ".join(generate_words(n, 60)) for n in range(20)]
        + EDGE_CASE_TEXTS
        + ["BAKO bako", "bakoz"]
    )
    is_training = when(col("doc_id") % 3 > 0, col("doc_id") % 3 == 1)
    docs_df = with_conflicting_columns(
        documents(spark, texts), "learn key score weight"
    )
    actual = collect_by_id(
        partial_match_scores(docs_df, is_training, order, replicated)
    )
    coder = ReferenceCoder(texts[1::3], order)
    scores = [actual[n]["score"] for n in range(len(texts))]
    assert scores == pytest.approx(list(map(coder.score, texts)), rel=1e-9)


def test_duplicate_ids_are_aggregated_and_untrained_model_is_uniform(spark):
    docs_df = table(
        spark, [(1, "ab"), (1, "ab"), (None, "c")], "doc_id long, text string"
    )
    (actual,) = partial_match_scores(docs_df, lit(False), order=1).collect()
    assert actual == pytest.approx((1, 8, -8 * math.log10(256)))
    assert unigram_scores(docs_df, lit(False)).collect() == [(1, 4, 0, 0, 0.0)]


def test_empty_input_returns_no_rows(spark):
    assert partial_match_scores(documents(spark, []), lit(True), order=1).isEmpty()
    assert unigram_scores(documents(spark, []), lit(True)).isEmpty()
