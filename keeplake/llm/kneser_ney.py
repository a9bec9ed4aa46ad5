"""An interpolated modified Kneser-Ney word model, stored as one distributed table of weights.

The smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling", 1998. A word's log probability is a telescoping sum, with one term for each known n-gram
ending in the word and one for each known context preceding it. An n-gram's two terms are stored as
one weight, so scoring takes a single join and a sum instead of a chain of back-off lookups.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    shiftleft,
    shiftrightunsigned,
    when,
)

from keeplake.llm.arrays import enumerate_groups
from keeplake.llm.corpus import select_documents_with_id, limit_arrow_batch_size
from keeplake.llm.feature_sums import MAX_BROADCAST_KEYS, sum_weights
from keeplake.llm.words import LOWER_CASE, Words, text_chunks
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.sinks.workspace import materialize, materialize_result

# Sentinel word hashes for the start-of-text and end-of-text tokens.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344

# An n-gram's key is its context's key, rotated left by this many bits, XOR its last word's hash.
_ROTATION = 23

# Discounts for counts of 1, 2 and 3+, used when there is too little data to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """N-gram ``weights`` up to ``order`` and the log10 probability of an out-of-vocabulary word."""

    order: int
    weights: DataFrame
    unknown: float

    @classmethod
    def fit(cls, texts: DataFrame, order: int = 3) -> KneserNeyModel:
        """Train on the words of each ``text``, with A-Z lower-cased and an end token appended.

        Null texts are treated as empty. A model trained on no rows gives every text probability 1.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        weights = materialize_result(lambda: _compute_ngram_weights(texts, order))
        empty_context = weights.filter(col("key") == _key([])).first()
        return cls(order, weights, empty_context["weight"] if empty_context else 0.0)

    def score(
        self, documents: DataFrame, max_broadcast_keys: int = MAX_BROADCAST_KEYS
    ) -> DataFrame:
        """Compute ``n_tokens``, ``log10_probability`` and ``perplexity`` for each ``doc_id``.

        A null or blank text is scored as the end token alone, and long texts are not truncated.
        Rows with a null id are dropped, and rows with the same id are scored together. Other
        columns are ignored.
        """
        extractor = partial(_ngram_keys, self.order)
        texts = limit_arrow_batch_size(select_documents_with_id(documents))
        sums = sum_weights(texts, extractor, self.weights, max_broadcast_keys)
        # Each text has one key per token and n-gram order, plus one per start-token-only context.
        n_tokens = (col("n_features") - col("n_texts") * (self.order - 1)) / self.order
        log_prob = col("weight") + n_tokens * self.unknown
        return sums.select(
            "doc_id",
            n_tokens.cast("long").alias("n_tokens"),
            log_prob.alias("log10_probability"),
            F.pow(lit(10.0), -log_prob / n_tokens).alias("perplexity"),
        )


def discounts(count_of_counts: dict[int, int]) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    n = [count_of_counts.get(count, 0) for count in range(5)]
    if not all(n[1:]):
        return FALLBACK_DISCOUNTS
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3))
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _compute_ngram_weights(texts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's ``key``, ``weight`` and expected ``frequency``.

    The empty context precedes every word. Its weight includes the uniform distribution over the
    vocabulary plus an unknown token, so it equals the log probability of an out-of-vocabulary word.
    """
    counts_by_order = _adjusted_counts(texts, order)
    vocab_size = counts_by_order[0].count()
    terms, smoothed = [], None
    for counts in counts_by_order:
        divisor = vocab_size + 1 if smoothed is None else 1
        smoothed, contexts = _interpolate_ngrams(counts, smoothed, vocab_size)
        prob_ratio = col("probability") / col("passed_on")
        terms.append(
            smoothed.select("key", "frequency", log10(prob_ratio).alias("weight"))
        )
        terms.append(
            contexts.select("context", lit(None), log10(col("spared") / divisor))
        )
    # Only start-of-text contexts are not n-grams themselves. They occur in every text, so they get
    # the maximum frequency.
    frequency = coalesce(F.max("frequency"), lit(sys.float_info.max)).alias("frequency")
    terms_by_key = reduce(DataFrame.union, terms).groupBy("key")
    return terms_by_key.agg(frequency, F.sum("weight").alias("weight"))


def _adjusted_counts(texts: DataFrame, order: int) -> list[DataFrame]:
    """Return n-gram words, raw ``frequency`` and adjusted ``count`` per order, unigrams first.

    Below the highest order, ``count`` is the continuation count: the number of distinct words that
    precede the n-gram.
    """
    word_cols = [f"word{pos}" for pos in range(order)]

    def extract_ngrams(batches):
        for chunk in text_chunks(batches):
            columns = _token_histories(chunk["text"], order)[0]
            yield pa.record_batch(
                [column.view(np.int64) for column in columns], word_cols
            )

    df = texts.select(col("text").cast("string"))
    df = df.mapInArrow(extract_ngrams, ", ".join(f"{name} long" for name in word_cols))
    levels = [df.withColumn("frequency", lit(1))]
    for start in range(order):
        aggregations = (
            F.count("*").alias("count"),
            F.sum("frequency").alias("frequency"),
        )
        levels.append(
            materialize(levels[-1].groupBy(*word_cols[start:]).agg(*aggregations))
        )
    return levels[:0:-1]


def _interpolate_ngrams(
    counts: DataFrame, lower_order: DataFrame | None, vocab_size: int
) -> tuple[DataFrame, DataFrame]:
    """Smooth the n-grams of one order by interpolating with ``lower_order``.

    Returns the n-grams, with their ``probability`` and its lower-order contribution
    (``passed_on``), and the contexts, with their back-off weight (``spared``).
    """
    words = [col(name) for name in counts.columns if name.startswith("word")]
    count_of_counts = counts.filter("count <= 4").groupBy("count").count().collect()
    d1, d2, d3_plus = discounts(dict(count_of_counts))
    count = col("count")
    discount = when(count == 1, d1).when(count == 2, d2).otherwise(d3_plus)
    keys = {"key": _key(words), "context": _key(words[:-1]), "suffix": _key(words[1:])}
    ngrams = counts.withColumns(keys).select(*keys, "count", "frequency")
    contexts = materialize(
        ngrams.groupBy("context").agg(
            F.sum(count).alias("total"),
            (F.sum(discount) / F.sum(count)).alias("spared"),
            F.sum("frequency").alias("uses"),
        )
    )
    if lower_order is None:
        ngrams = ngrams.withColumn("below", lit(1 / (vocab_size + 1)))
    else:
        suffixes = lower_order.select(
            col("key").alias("suffix"), col("probability").alias("below")
        )
        ngrams = lookup_join(ngrams, suffixes, "suffix")
    hot_keys = find_hot_keys(counts.withColumns(keys), "context")
    backoff_prob = col("spared") * col("below")
    smoothed = lookup_join(ngrams, contexts, "context", hot=hot_keys).select(
        "key",
        # A leave-one-out estimate ranks the many singleton n-grams by how likely they are.
        (col("frequency") - 1 + col("uses") * backoff_prob).alias("frequency"),
        backoff_prob.alias("passed_on"),
        ((count - discount) / col("total") + backoff_prob).alias("probability"),
    )
    return materialize(smoothed), contexts


def _key(words: list[Column]) -> Column:
    key = lit(0).cast("long")
    for word in words:
        rotated = shiftleft(key, _ROTATION).bitwiseOR(
            shiftrightunsigned(key, 64 - _ROTATION)
        )
        key = rotated.bitwiseXOR(word)
    return key


def _token_histories(
    texts: pa.Array, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word hashes of the n-gram ending at each token, left to right, and text offsets."""
    words = Words(texts, LOWER_CASE)
    columns = [np.insert(words.hashes, words.offsets[1:], _END)]
    offsets = words.offsets + np.arange(len(words.offsets))
    for _ in range(order - 1):
        previous = np.roll(columns[0], 1)
        previous[offsets[:-1]] = _START
        columns.insert(0, previous)
    return columns, offsets


def _ngram_keys(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's keys (start contexts, then n-grams of every order) and text offsets."""

    def hash_suffixes(history: list[np.ndarray]) -> np.ndarray:
        rotated = []
        for lag, word in enumerate(reversed(history)):
            bits = lag * _ROTATION % 64
            rotated.append(word << np.uint64(bits) | word >> np.uint64(-bits % 64))
        return np.stack(list(accumulate(rotated, np.bitwise_xor)), axis=1).ravel()

    columns, offsets = _token_histories(texts, order)
    start_keys = hash_suffixes([np.array([_START], np.uint64)] * order)[:-1]
    text_idx, pos = enumerate_groups(np.full(len(texts), order - 1))
    keys = np.insert(hash_suffixes(columns), order * offsets[text_idx], start_keys[pos])
    return keys.view(np.int64), order * offsets + (order - 1) * np.arange(len(offsets))
