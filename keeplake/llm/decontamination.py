"""Benchmark decontamination using spaced seeds.

A spaced seed hashes only the words at a mask's 1-positions (Ma, Tromp and Li, "PatternHunter",
2002), so it tolerates substitutions at the 0-positions. Benchmark seeds are broadcast in blocks of
bounded size and hash-joined map-side to each document's seeds, so no document text is shuffled.
Each seed hit is then verified by comparing the surrounding words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from keeplake.llm.arrays import (
    enumerate_groups,
    odd_multipliers,
    run_starts,
    slice_by_weight,
)
from keeplake.llm.corpus import (
    select_documents_with_id,
    limit_arrow_batch_size,
    sanitize_utf8,
)
from keeplake.llm.words import NO_PUNCTUATION, Words, text_chunks
from keeplake.sinks.workspace import materialize

_Batches = Iterator[pa.RecordBatch]

_OVERLAP_SCHEMA = "doc_id long, item_id long, first_word long, end_word long"
_HIT_BATCH_SIZE = 1 << 15
_SLOTS_PER_SEED = 16


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` mismatches.

    For every combination of mismatch positions, one of the ``masks`` must fit in the window with
    all its 1-positions on matching words. Masks that could miss an overlap raise ``ValueError``.

    For an item shorter than the window, the window shrinks to the item's length and the allowed
    substitutions are scaled down proportionally.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1110111", "110100111")

    def __post_init__(self) -> None:
        alignments = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in alignments):
                raise ValueError(
                    f"{self.masks} miss a window whose words {replaced} are replaced"
                )

    def substitutions_in(self, width: np.ndarray) -> np.ndarray:
        """Return the number of substitutions allowed for each window width."""
        return width * self.substitutions // self.window


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Find passages in documents (``doc_id``, ``text``) that match items (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id`` and the zero-based word range [``first_word``, ``end_word``).
    Matching ignores case and ASCII punctuation. The corpus is scanned once per ``block_bytes`` of
    benchmark text, and a block's seed index needs about twenty times that much memory.

    An item shorter than the window must match over its full length: by default with at most one
    substitution if it has 7 or more words, and exactly otherwise. Null and empty texts never match,
    and long texts are not truncated. Documents with a null id are dropped; items with a null id are
    kept. Items are deduplicated, but duplicate documents produce duplicate rows. Other columns are
    ignored.
    """
    items = benchmark.select(col("item_id").cast("long"), sanitize_utf8(col("text")))
    items = items.filter(col("text").isNotNull()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    texts = select_documents_with_id(documents).select(
        "doc_id", sanitize_utf8(col("text"))
    )
    results = []
    for block in range(n_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block
        )
        index = documents.sparkSession.sparkContext.broadcast(
            _build_seed_index(block_items.toArrow(), rule)
        )
        search = partial(_search_overlaps, index, rule)
        results.append(
            materialize(
                limit_arrow_batch_size(texts).mapInArrow(search, _OVERLAP_SCHEMA)
            )
        )
        index.destroy()
    return reduce(DataFrame.union, results)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``overlaps`` per row with an id."""
    overlap = struct("first_word", "end_word", "item_id")
    overlaps_by_doc = (
        find_benchmark_overlaps(documents, benchmark, rule)
        .groupBy("doc_id")
        .agg(sort_array(collect_set(overlap)).alias("overlaps"))
    )
    overlaps = coalesce("overlaps", array())
    return (
        select_documents_with_id(documents)
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("overlaps").isNotNull().alias("contaminated"),
            sort_array(array_distinct(overlaps["item_id"])).alias("item_ids"),
            overlaps.alias("overlaps"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or has a benchmark overlap, preserving all columns."""
    contaminated = (
        find_benchmark_overlaps(documents, benchmark, rule).select("doc_id").distinct()
    )
    contaminated = materialize(contaminated)
    valid_docs = documents.filter(col("doc_id").isNotNull())
    return valid_docs.join(
        contaminated, valid_docs["doc_id"] == contaminated["doc_id"], "anti"
    )


def _normalised_words(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), NO_PUNCTUATION)


def _hash_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the seed at each word position. Seeds that cross a text boundary fail verification."""
    n_seeds = max(0, len(word_hashes) - len(mask) + 1)
    seeds = np.zeros(n_seeds, np.uint64)
    multipliers = odd_multipliers(len(mask))
    for pos in _mask_positions(mask):
        seeds += word_hashes[pos : pos + n_seeds] * multipliers[pos]
    return seeds


def _seed_positions(
    offsets: np.ndarray, rule: OverlapRule
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each mask with the start positions of its seeds in the benchmark items.

    A short item that allows k substitutions is split into k + 1 segments, so at least one segment
    must match exactly.
    """
    starts, sizes = offsets[:-1], np.diff(offsets)
    is_short = sizes < rule.window
    for mask in rule.masks:
        item, pos = enumerate_groups(
            np.where(is_short, 0, np.maximum(sizes - len(mask) + 1, 0))
        )
        yield mask, starts[item] + pos
    n_segments = rule.substitutions_in(sizes) + 1
    lengths = np.where(is_short, sizes // n_segments, 0)
    for length in np.unique(lengths[lengths > 0]).tolist():
        item, segment = enumerate_groups(np.where(lengths == length, n_segments, 0))
        yield "1" * length, starts[item] + segment * length


def _build_seed_index(items: pa.Table, rule: OverlapRule) -> SimpleNamespace:
    """Index the items' word hashes and sorted seeds, with a prefilter that rejects most misses."""
    words = _normalised_words(items["text"].combine_chunks())
    by_mask = list(_seed_positions(words.offsets, rule))
    seeds = np.concatenate(
        [_hash_seeds(words.hashes, mask)[starts] for mask, starts in by_mask]
    )
    positions = np.concatenate([starts for _, starts in by_mask], dtype=np.int32)
    order = np.argsort(seeds)
    slot_bits = max(20, (_SLOTS_PER_SEED * len(seeds)).bit_length() - 1)
    shift = np.uint64(64 - slot_bits)
    occupied = np.zeros(1 << slot_bits, bool)
    occupied[seeds >> shift] = True
    return SimpleNamespace(
        ids=items["item_id"].combine_chunks(),
        words=words.hashes,
        offsets=words.offsets,
        masks=sorted({mask for mask, starts in by_mask if len(starts)}),
        seeds=seeds[order],
        places=positions[order],
        taken=occupied,
        shift=shift,
    )


def _search_overlaps(
    shared: Broadcast, rule: OverlapRule, batches: _Batches
) -> _Batches:
    index = shared.value
    for chunk in text_chunks(batches):
        words = _normalised_words(chunk["text"])
        passages = [
            _merge_passages(_matching_windows(words, doc_pos, index, item_pos, rule))
            for doc_pos, item_pos in _iter_seed_hits(words, index)
        ]
        if passages:
            doc, item, start, end = _merge_passages(np.hstack(passages))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc),
                    "item_id": index.ids.take(item),
                    "first_word": start - words.offsets[doc],
                    "end_word": end - words.offsets[doc],
                }
            )


def _iter_seed_hits(
    words: Words, index: SimpleNamespace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the document and item positions of matching seeds, in batches of bounded size."""
    for mask in index.masks:
        seeds = _hash_seeds(words.hashes, mask)
        doc_pos = np.flatnonzero(index.taken[(seeds >> index.shift).view(np.int64)])
        first_match = np.searchsorted(index.seeds, seeds[doc_pos])
        n_matches = (
            np.searchsorted(index.seeds, seeds[doc_pos], side="right") - first_match
        )
        for batch in slice_by_weight(n_matches, _HIT_BATCH_SIZE):
            hit, match_offset = enumerate_groups(n_matches[batch])
            if len(hit):
                yield doc_pos[batch][hit], index.places[
                    first_match[batch][hit] + match_offset
                ]


def _matching_windows(
    words: Words,
    doc_pos: np.ndarray,
    index: SimpleNamespace,
    item_pos: np.ndarray,
    rule: OverlapRule,
) -> np.ndarray:
    """Verify the windows around each hit and return four rows: document, item, start and end."""
    doc = np.searchsorted(words.offsets, doc_pos, side="right") - 1
    item = np.searchsorted(index.offsets, item_pos, side="right") - 1
    before = np.minimum(doc_pos - words.offsets[doc], item_pos - index.offsets[item])[
        :, None
    ]
    after = np.minimum(
        words.offsets[doc + 1] - doc_pos, index.offsets[item + 1] - item_pos
    )[:, None]
    width = np.minimum(np.diff(index.offsets)[item], rule.window)[:, None]
    min_matches = width - rule.substitutions_in(width)

    relative_pos = np.arange(1 - rule.window, rule.window)
    doc_hashes = words.hashes.take(doc_pos[:, None] + relative_pos, mode="clip")
    is_match = doc_hashes == index.words.take(
        item_pos[:, None] + relative_pos, mode="clip"
    )
    prefix_sums = np.pad(np.cumsum(is_match, axis=1), ((0, 0), (1, 0)))
    starts = np.arange(rule.window)
    n_matches = (
        np.take_along_axis(prefix_sums, starts + width, axis=1) - prefix_sums[:, starts]
    )
    shift = relative_pos[starts]
    accepted = (
        (n_matches >= min_matches) & (shift >= -before) & (shift + width <= after)
    )
    # Every accepted window contains the hit, so their union is one contiguous span.
    span_start = doc_pos + shift[accepted.argmax(axis=1)]
    span_end = doc_pos + shift[::-1][accepted[:, ::-1].argmax(axis=1)] + width[:, 0]
    return np.array([doc, item, span_start, span_end])[:, accepted.any(axis=1)]


def _merge_passages(passages: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent passages for each (document, item) pair."""
    doc, item, start, end = passages[:, np.lexsort(passages[2::-1])]
    # Offset each (document, item) group into its own range so one running maximum covers them all.
    group_offset = np.cumsum(run_starts(doc, item)) << 32
    max_end = np.maximum.accumulate(end + group_offset)
    bounds = np.flatnonzero(start + group_offset > np.append(0, max_end)[:-1])
    return np.array(
        [doc[bounds], item[bounds], start[bounds], np.maximum.reduceat(end, bounds)]
    )
