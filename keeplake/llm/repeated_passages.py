"""Remove repeated passages using difference-cover anchors.

A difference cover modulo a period is a set of residues whose differences yield every residue.
For any two equal windows, some shift smaller than the period aligns both with cover positions
(Burkhardt and Kärkkäinen, "Fast lightweight suffix array construction and checking", CPM 2003).
It is therefore enough to hash short anchors at those positions, fewer than a quarter of all
positions for 35-word windows. Only repeated anchors are expanded to the full windows around them,
which are then compared in the same way. Pairs of occurrences are never generated.

Texts are shuffled once into blocks of bounded size, which all three passes read. Blocks and hash
shards exchange packed arrays of 12 bytes per position.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from keeplake.llm.arrays import enumerate_groups, group_sums, run_offsets
from keeplake.llm.words import Words

# Search exhaustively for the smallest cover up to this period; above it, construct one directly.
_MAX_SEARCHED_PERIOD = 32

# Sentinel hash for a position already known to be repeated within its own block.
_RESOLVED = 0

_LOOKUP_SCHEMA = "shard long, block long, hashes binary, places binary"
_MATCH_SCHEMA = "block long, places binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string"


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within one text. Words are split on ASCII
    whitespace and compared verbatim using 64-bit hashes of whole windows. Returns ``doc_id``,
    ``n_words``, ``n_removed`` and ``text`` (the remaining words, joined by single spaces) for each
    row. A task holds about ``block_bytes`` of text at a time, or one text if that is longer.

    A null or blank text has no words and is returned empty. A text shorter than the window keeps
    all its words. Ids are passed through and may be null. Each row is a separate document, so
    duplicate rows count as repeats of each other. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(col("doc_id").cast("long"), col("text").cast("string"))
    total_bytes = texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[
        0
    ]
    num_blocks = max(1, math.ceil((total_bytes or 0) / block_bytes))
    finder = _RepeatFinder.of(window, num_blocks)

    block_id = pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    by_block = texts.withColumn("block", block_id).groupBy("block")

    def with_matches(questions: DataFrame):
        matches = questions.groupBy("shard").applyInArrow(
            _find_repeated_positions, _MATCH_SCHEMA
        )
        return by_block.cogroup(matches.groupBy("block"))

    anchors = by_block.applyInArrow(lambda block: finder.anchors(block), _LOOKUP_SCHEMA)
    windows = with_matches(anchors).applyInArrow(
        lambda b, m: finder.windows(b, m), _LOOKUP_SCHEMA
    )
    return with_matches(windows).applyInArrow(
        lambda b, m: finder.remainder(b, m), _RESULT_SCHEMA
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a small set of residues whose differences yield every residue modulo ``period``."""
    if period > _MAX_SEARCHED_PERIOD:
        step = math.isqrt(period // 2) + 1
        return (*range(step), *range(step, period // 2 + step, step))
    candidates = (
        (0, *rest) for n in range(period) for rest in combinations(range(1, period), n)
    )
    return next(
        c for c in candidates if len({(a - b) % period for a in c for b in c}) == period
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """The three passes over a block. The ``places`` column holds word positions in the block."""

    window: int
    period: int
    cover: tuple[int, ...]
    shards: int

    @classmethod
    def of(cls, window: int, num_shards: int) -> _RepeatFinder:
        # A longer period means fewer anchors, but shorter ones, which repeat more often by chance.
        period = max(1, 3 * window // 5)
        return cls(window, period, difference_cover(period), num_shards)

    @property
    def anchor_words(self) -> int:
        return self.window - self.period + 1

    def anchors(self, block: pa.Table) -> pa.Table:
        """Build hash lookups for the anchors at all cover positions."""
        words = _sort_and_tokenise(block)[1]
        positions, words_remaining = _positions(words)
        on_cover = np.isin(np.arange(self.period), self.cover)[positions % self.period]
        starts = np.flatnonzero(on_cover & (words_remaining >= self.anchor_words))
        return self._ask(
            block, words.sequence_hashes(starts, starts + self.anchor_words), starts
        )

    def windows(self, block: pa.Table, repeated_anchors: pa.Table) -> pa.Table:
        """Build hash lookups for the windows that contain a repeated anchor."""
        words = _sort_and_tokenise(block)[1]
        anchors = _unpack_column(repeated_anchors["places"], np.int32)
        contains_anchor = _coverage_mask(
            anchors - self.period + 1, anchors + 1, len(words)
        )
        starts = np.flatnonzero(contains_anchor & (_positions(words)[1] >= self.window))
        return self._ask(
            block, words.sequence_hashes(starts, starts + self.window), starts
        )

    def remainder(self, block: pa.Table, repeated_windows: pa.Table) -> pa.Table:
        """Return the block's texts with the repeated windows removed."""
        ids, words = _sort_and_tokenise(block)
        starts = _unpack_column(repeated_windows["places"], np.int32)
        is_removed = _coverage_mask(starts, starts + self.window, len(words))
        data, offsets = words.spaced(~is_removed)
        cleaned = pa.LargeStringArray.from_buffers(
            len(ids), *map(pa.py_buffer, (offsets, data))
        )
        return pa.table(
            {
                "doc_id": ids,
                "n_words": words.counts,
                "n_removed": group_sums(is_removed.astype(np.int64), words.offsets),
                "text": pc.ascii_rtrim(cleaned, " ").cast(pa.string()),
            }
        )

    def _ask(
        self, block: pa.Table, hashes: np.ndarray, positions: np.ndarray
    ) -> pa.Table:
        """Pack hashes and their positions into lookup rows, sharded by hash.

        Two occurrences prove that a hash is repeated, so any others bypass its shard. This limits
        skew: even a very common passage sends that shard at most two positions per block.
        """
        block_id = block["block"][0].as_py()
        order = np.argsort(hashes)
        hashes = hashes[order]
        positions = positions[order].astype(np.int32)
        is_resolved = np.zeros(len(hashes), bool)
        is_resolved[2:] = hashes[2:] == hashes[:-2]
        lookup_hashes = hashes[~is_resolved]
        shard_ids = (lookup_hashes >> np.uint64(32)) * np.uint64(
            self.shards
        ) >> np.uint64(32)
        shard_ids = np.append(
            shard_ids.view(np.int64), np.full(is_resolved.sum(), block_id)
        )
        hashes = np.append(
            lookup_hashes, np.full(is_resolved.sum(), _RESOLVED, np.uint64)
        )
        positions = np.append(positions[~is_resolved], positions[is_resolved])
        packed = _pack_columns("shard", shard_ids, hashes=hashes, places=positions)
        return packed.add_column(1, "block", pa.array(np.full(len(packed), block_id)))


def _find_repeated_positions(questions: pa.Table) -> pa.Table:
    """Return the positions in this shard whose hash occurs more than once, grouped by block."""
    questions = questions.sort_by("block")
    hashes = _unpack_column(questions["hashes"], np.uint64)
    positions = _unpack_column(questions["places"], np.int32)
    sizes = pc.binary_length(questions["places"]).to_numpy() // positions.itemsize
    block_ids = np.repeat(questions["block"].to_numpy(), sizes)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_repeated = (counts[inverse] > 1) | (hashes == _RESOLVED)
    return _pack_columns("block", block_ids[is_repeated], places=positions[is_repeated])


def _sort_and_tokenise(block: pa.Table) -> tuple[pa.ChunkedArray, Words]:
    """Return a block's ids and words, sorting its rows so word positions are deterministic."""
    rows = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"], Words(rows["text"].combine_chunks())


def _positions(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's position in its text and the number of words left, including itself."""
    text_indices, positions = enumerate_groups(words.counts)
    return positions, words.counts[text_indices] - positions


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    start_counts = np.bincount(np.maximum(starts, 0), minlength=size + 1)
    return np.cumsum(start_counts - np.bincount(stops, minlength=size + 1))[:size] > 0


def _pack_columns(key_column: str, keys: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """Return one row per run of equal keys, with each column's values packed as bytes."""
    offsets = run_offsets(keys)
    packed = {
        column: pa.array(
            [values[a:b].tobytes() for a, b in pairwise(offsets)], pa.binary()
        )
        for column, values in columns.items()
    }
    return pa.table({key_column: keys[offsets[:-1]], **packed})


def _unpack_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
