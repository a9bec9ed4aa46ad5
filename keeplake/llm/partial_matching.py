"""Language model scoring using prediction by partial matching (PPM).

Each byte is predicted from the longest context seen in training. If it never followed that context,
the model encodes an escape and backs off to the next shorter context, excluding the bytes seen in
the longer one (method C with exclusion: Moffat, "Implementing the PPM data compression scheme",
1990). The model is frozen after training, so a byte's cost depends only on its context.

The context trie is stored as one table per depth, with counts over all training texts. A node has
at most 256 children, which bounds the rows per group or join key. An *n-gram* is a context and its
next byte, packed into one integer with that byte in the least significant position.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log10,
    shiftright,
    struct,
    when,
)

from keeplake.llm.corpus import select_documents_with_id
from keeplake.llm.feature_sums import MAX_BROADCAST_KEYS, count_features, sum_weights
from keeplake.llm.words import LOWER_CASE, Words
from keeplake.sinks.workspace import materialize

ALPHABET_SIZE = 256

# Whitespace is normalised to single spaces, which frees two bytes for start and end markers.
START, END = ord("\t"), ord("\n")

_MAX_ORDER = 6
_END_TOKEN = 0


def partial_match_scores(
    documents: DataFrame,
    is_training: Column,
    order: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score all documents (``doc_id``, ``text``) with a PPM model of the ``is_training`` rows.

    Returns ``n_symbols`` and ``score``, the log10 probability of those symbols, for each id. The
    symbols are the UTF-8 bytes of the words with A-Z lowercased, a space after each word, and an
    end marker. Contexts have up to ``order`` bytes. See ``sum_weights`` for ``max_broadcast_keys``.

    A null or blank text has only the end marker, and long texts are not truncated. A null
    ``is_training`` is treated as false. With no training data, all bytes are equally likely. Rows
    with a null id are dropped. Rows that share an id are each scored and their results summed.
    Other columns are ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be between 0 and {_MAX_ORDER}")
    texts = _with_training_flag(documents, is_training)
    extract_features = partial(_extract_ngrams, order)
    counts = materialize(count_features(texts, extract_features))
    weights = materialize(
        _with_probabilities(counts, order).select(
            "key", "frequency", log10("first").alias("weight")
        )
    )
    return sum_weights(texts, extract_features, weights, max_broadcast_keys).select(
        "doc_id", col("n_features").alias("n_symbols"), col("weight").alias("score")
    )


def unigram_scores(
    documents: DataFrame,
    is_training: Column,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score documents with a unigram model using add-one (Laplace) smoothing.

    This is a baseline for ``partial_match_scores`` and handles input the same way. Tokens are a
    text's words plus one end marker. For each id, returns ``n_tokens``, how many of them were seen
    in training (``n_known``), the total ``train_tokens`` and the log10 probability ``base_score``.
    """
    texts = _with_training_flag(documents, is_training)
    counts = count_features(texts.filter("learn"), _tokenise)
    weights = materialize(counts.withColumn("weight", log10(col("count") + 1)))
    total_tokens, vocab_size = weights.agg(
        coalesce(F.sum("frequency"), lit(0)), F.count("*")
    ).first()
    oov_log_prob = -log10(lit(total_tokens + vocab_size + 1))
    return sum_weights(texts, _tokenise, weights, max_broadcast_keys).select(
        "doc_id",
        col("n_features").alias("n_tokens"),
        col("n_found").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (col("weight") + col("n_features") * oov_log_prob).alias("base_score"),
    )


def _with_training_flag(documents: DataFrame, is_training: Column) -> DataFrame:
    return select_documents_with_id(
        documents.withColumn("learn", coalesce(is_training, lit(False))), "learn"
    )


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, LOWER_CASE)
    tokens = np.insert(words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN)
    return tokens, words.offsets + np.arange(len(words.offsets))


def _extract_ngrams(order: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract one n-gram per symbol, padding each text's initial contexts with start markers."""
    stream, offsets = Words(texts, LOWER_CASE).spaced()
    symbols = np.insert(stream, offsets[1:], END)
    offsets = offsets + np.arange(len(offsets))
    padded = np.concatenate([np.zeros(7, np.uint8), symbols])
    ngrams = np.ndarray(len(symbols), ">i8", padded, strides=(1,)) & _low_bytes_mask(
        order + 1
    )
    start_markers = int.from_bytes(bytes([START]) * (order + 1))
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        text_mask = _low_bytes_mask(position + 1)
        ngrams[indices] = ngrams[indices] & text_mask | start_markers & ~text_mask
    return ngrams, offsets


def _low_bytes_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _with_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add context statistics and probabilities to the n-grams (``key``, ``count``) of one order.

    N-grams not seen in training have count 0. Adds the context's ``total`` count, its number of
    distinct next bytes (``kinds``), and two probabilities for the n-gram's last byte: ``first``, if
    encoding starts in this context, and ``escaped``, if an escape from it has already been encoded.
    """
    context_window = Window.partitionBy(shiftright("key", 8))
    count = col("count")
    total, n_distinct = col("total"), col("kinds")
    aggregates = {"total": F.sum(count), "kinds": count_if(count > 0)}
    if order == 0:
        backoff_prob = 1 / greatest(ALPHABET_SIZE - n_distinct, lit(1))
    else:
        suffix = col("key").bitwiseAND(_low_bytes_mask(order))
        suffix_counts = materialize(
            counts.groupBy(suffix.alias("key")).agg(F.sum(count).alias("count"))
        )
        parents = _with_probabilities(suffix_counts, order - 1).select(
            struct("*").alias("parent")
        )
        counts = counts.join(parents, suffix == col("parent.key"))
        # Bytes seen after this context were also seen after its suffix, so exclude them on backoff.
        aggregates["excluded"] = F.sum(
            when(count > 0, col("parent.count")).otherwise(0)
        )
        backoff_prob = _symbol_probability(
            col("parent.count"),
            col("parent.total") - col("excluded"),
            col("parent.kinds") - n_distinct,
            col("parent.escaped"),
        )
    return (
        counts.withColumns(
            {name: agg.over(context_window) for name, agg in aggregates.items()}
        )
        .withColumn("escaped", when(count == 0, backoff_prob))
        .withColumn(
            "first", _symbol_probability(count, total, n_distinct, col("escaped"))
        )
        .drop("parent", "excluded")
    )


def _symbol_probability(
    count: Column, total: Column, n_distinct: Column, backoff_prob: Column
) -> Column:
    """Return a byte's probability in a context, using ``n_distinct`` as the escape count."""
    return (
        when(count > 0, count / (total + n_distinct))
        .when(n_distinct > 0, n_distinct / (total + n_distinct) * backoff_prob)
        .otherwise(backoff_prob)
    )
