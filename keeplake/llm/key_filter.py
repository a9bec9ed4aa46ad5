"""A size-limited Bloom filter for pruning non-matching rows before a shuffle join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from keeplake.llm.arrays import mix64

# 16 MB cap. Beyond its capacity the filter has more false positives, which the join discards.
_MAX_CELLS = 1 << 21
_KEYS_PER_CELL = 3


def broadcast_filter(keys: DataFrame, approx_count: int) -> Broadcast:
    """Broadcast a Bloom filter of about ``approx_count`` integers from single-column ``keys``."""
    n_cells = min(_MAX_CELLS, 1 << (approx_count // _KEYS_PER_CELL).bit_length())

    def compute_bitmasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, mask = _cell_index_and_mask(batch.column(0).to_numpy(), n_cells)
            yield pa.record_batch(
                {"cell": cell.astype(np.int32), "bits": mask.view(np.int64)}
            )

    cells = np.zeros(n_cells, np.int64)
    if approx_count:
        masks_by_cell = keys.mapInArrow(
            compute_bitmasks, "cell int, bits long"
        ).groupBy("cell")
        merged = masks_by_cell.agg(bit_or("bits").alias("bits")).toArrow()
        cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def may_contain(cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    cell, mask = _cell_index_and_mask(keys, len(cells))
    return cells[cell] & mask == mask


def _cell_index_and_mask(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each key to four bits of a single 64-bit cell, so a lookup costs one memory access."""
    hashes = mix64(keys)
    mask = np.zeros(len(keys), np.uint64)
    for _ in range(4):
        mask |= np.uint64(1) << (hashes & np.uint64(63))
        hashes >>= np.uint64(6)
    return hashes.view(np.int64) & (n_cells - 1), mask
