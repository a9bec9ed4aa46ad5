"""Count text features and sum feature weights per document.

A feature is a 64-bit key, such as a hashed n-gram. A text's log probability under an n-gram model
is a sum of feature weights, so language models of any size use this module for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    floor,
    lit,
    log2,
    posexplode_outer,
    struct,
    when,
    xxhash64,
)

from keeplake.functions.values import null_as_zero
from keeplake.llm.arrays import group_sums, to_list_column
from keeplake.llm.key_filter import broadcast_filter, may_contain
from keeplake.llm.words import text_chunks
from keeplake.schemas import LONG, schema
from keeplake.sinks.workspace import materialize

# Maps an array of texts to a flat array of feature keys and each text's offset into it.
FeatureExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

MAX_BROADCAST_KEYS = 1 << 20

_Batches = Iterator[pa.RecordBatch]

_COUNT_SCHEMA = schema(key=LONG, frequency=LONG, count=LONG)

# Above this limit a task merges its buffered counts, and flushes them if over half the limit remain.
_MAX_BUFFERED_KEYS = 1 << 21

_BINS_PER_DOUBLING = 8


def count_features(texts: DataFrame, extractor: FeatureExtractor) -> DataFrame:
    """Count each feature ``key`` in all rows (``frequency``) and in ``learn`` rows (``count``)."""

    def count_partition(batches: _Batches) -> _Batches:
        buffer: list[pa.Table] = []
        for chunk in text_chunks(batches):
            keys, offsets = extractor(chunk["text"])
            is_train = np.repeat(
                chunk["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            for split_keys, train_flag in ((keys[is_train], 1), (keys[~is_train], 0)):
                unique, counts = np.unique(split_keys, return_counts=True)
                buffer.append(
                    pa.table([unique, counts, counts * train_flag], _COUNT_SCHEMA.names)
                )
            if sum(map(len, buffer)) > _MAX_BUFFERED_KEYS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_KEYS // 2:
                    yield from buffer.pop().to_batches(1 << 16)
        if buffer:
            yield from _merge_counts(buffer).to_batches(1 << 16)

    partial = texts.select("text", "learn").mapInArrow(count_partition, _COUNT_SCHEMA)
    return partial.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("frequency", "count"))
    )


def sum_weights(
    texts: DataFrame,
    extractor: FeatureExtractor,
    weights: DataFrame,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return ``n_texts``, ``n_features``, ``n_found`` and the summed ``weight`` per ``doc_id``.

    ``weights`` is a materialized table of ``key``, positive ``frequency`` and ``weight``;
    ``n_found`` counts the features present in it. Up to ``max_broadcast_keys`` of its most frequent
    keys are broadcast and summed map-side, which covers most occurrences and all hot keys. The
    remaining occurrences are pruned with a Bloom filter and shuffle-joined to the rest of the
    table. The sums do not depend on how many keys are broadcast.
    """
    is_frequent, n_rare = _frequent_key_filter(weights, max_broadcast_keys)
    frequent = weights.where(is_frequent).select("key", "weight").toArrow()
    rare = weights.where(~is_frequent).select("key", "weight")
    # Missing keys get index -1, which selects the appended zero weight.
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(
        (
            pd.Index(frequent["key"].to_numpy()),
            np.append(frequent["weight"].to_numpy(), 0),
        )
    )
    bloom_filter = broadcast_filter(rare.select("key"), n_rare)

    def look_up_weights(batches: _Batches) -> _Batches:
        index, values = broadcast_weights.value
        for chunk in text_chunks(batches):
            keys, offsets = extractor(chunk["text"])
            positions = index.get_indexer(keys)
            missing = np.flatnonzero(positions < 0)
            candidates = missing[may_contain(bloom_filter.value, keys[missing])]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_features": np.diff(offsets),
                    "n_found": np.diff(offsets - np.searchsorted(missing, offsets)),
                    "weight": group_sums(values[positions], offsets),
                    "rare": to_list_column(
                        keys[candidates], np.searchsorted(candidates, offsets)
                    ),
                }
            )

    output_schema = (
        "doc_id long, n_features long, n_found long, weight double, rare array<long>"
    )
    scanned = texts.select("doc_id", "text").mapInArrow(look_up_weights, output_schema)
    # Attach a text's partial sums to its first rare key only, so they are counted once.
    # A text with no rare keys gets a placeholder join key that matches no row.
    partial = when(
        coalesce("pos", lit(0)) == 0, struct("n_features", "n_found", "weight")
    )
    sums = materialize(
        scanned.select("*", posexplode_outer("rare"))
        .select(
            "doc_id",
            coalesce("col", xxhash64("doc_id")).alias("key"),
            partial.alias("own"),
        )
        .join(rare, "key", "left")
        .groupBy("doc_id")
        .agg(
            count("own").alias("n_texts"),
            F.sum("own.n_features").alias("n_features"),
            (F.sum("own.n_found") + count("weight")).alias("n_found"),
            (F.sum("own.weight") + null_as_zero(F.sum("weight"))).alias("weight"),
        )
    )
    broadcast_weights.destroy()
    bloom_filter.destroy()
    return sums


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    aggregations = [("frequency", "sum"), ("count", "sum")]
    merged = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate(aggregations)
    )
    return merged.select(["key", "frequency_sum", "count_sum"]).rename_columns(
        _COUNT_SCHEMA.names
    )


def _frequent_key_filter(weights: DataFrame, limit: int) -> tuple[Column, int]:
    """Return a predicate for up to ``limit`` most frequent keys, and the excluded key count."""
    frequency_bin = floor(log2("frequency") * _BINS_PER_DOUBLING)
    histogram = sorted(weights.groupBy(frequency_bin).count().collect())
    total = sum(n_keys for _, n_keys in histogram)
    n_excluded = 0
    for min_bin, n_keys in histogram:
        if total - n_excluded <= limit:
            return frequency_bin >= min_bin, n_excluded
        n_excluded += n_keys
    return lit(False), n_excluded
