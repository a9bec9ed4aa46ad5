"""Best-fit decreasing packing of documents into training sequences of several allowed lengths.

Pieces are placed, longest first, in the open sequence with the tightest fit. If none has room, a
new sequence is opened with the lowest per-token cost among the lengths that fit. Finally, each
sequence shrinks to the cheapest length that holds its contents (following Friesen and Langston,
"Variable sized bin packing", 1986). Only documents that exceed the maximum length are split.

Pieces are hash-partitioned into shards of bounded size, each with a representative distribution of
lengths, and the shards are packed independently. Only ids and lengths are shuffled.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from keeplake.sinks.workspace import materialize

# Training cost per sequence, in tokens: fixed overhead, token count and a quadratic attention term.
SEQUENCE_COSTS = {n: 256 + n + n * n / 65536 for n in (512, 1024, 2048, 4096, 8192)}

_PLACEMENT_SCHEMA = (
    "doc_id long, piece long, first_token long, n_tokens long, "
    "sequence_id long, capacity long, offset long"
)


def pack_sequences(
    lengths: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    shard_pieces: int = 10_000,
) -> DataFrame:
    """Pack documents (``doc_id``, ``n_tokens``) into sequences of the lengths listed in ``costs``.

    Returns one row per piece: ``doc_id``, the ``piece`` index, its ``first_token`` and ``n_tokens``
    in the document, and its assigned ``sequence_id``, ``capacity`` and ``offset``. A task packs
    about ``shard_pieces`` pieces at a time. Ties are broken by id, so the result does not depend
    on row order.

    A document with a null or non-positive length gets one row with zero tokens and no sequence. Ids
    are passed through and may be null. Duplicate rows are each packed. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "at least one sequence length is needed, and all must be positive"
        )
    costs, max_length = dict(costs), max(costs)
    token_count = greatest(col("n_tokens").cast("long"), lit(0)).alias("tokens")
    lengths = lengths.select(col("doc_id").cast("long"), token_count)
    row_counts = materialize(lengths.groupBy("doc_id", "tokens").count())
    n_pieces = greatest(ceil(col("tokens") / max_length), lit(1))
    total_pieces = row_counts.agg(F.sum(n_pieces * col("count"))).first()[0] or 0
    n_shards = max(1, math.ceil(total_pieces / shard_pieces))
    first_token = col("piece") * max_length
    pieces = (
        row_counts.withColumn("copy", explode(sequence(lit(1), "count")))
        .withColumn("piece", explode(sequence(lit(0), n_pieces - 1)))
        .select(
            "doc_id",
            "piece",
            first_token.alias("first_token"),
            least(col("tokens") - first_token, lit(max_length)).alias("n_tokens"),
            pmod(xxhash64("doc_id", "tokens", "piece", "copy"), lit(n_shards)).alias(
                "shard"
            ),
        )
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("piece", "ascending"),
        ]
        shard = shard.sort_by(sort_keys)
        sizes = shard["n_tokens"].to_numpy()
        placements = np.zeros((3, len(sizes)), np.int64)
        placements[:, sizes > 0] = pack_best_fit(sizes[sizes > 0].tolist(), costs)
        placements[0] = placements[0] * n_shards + shard["shard"][0].as_py()
        for name, values in zip(("sequence_id", "capacity", "offset"), placements):
            shard = shard.append_column(name, pa.array(values, mask=sizes == 0))
        return shard.drop_columns("shard")

    return pieces.groupBy("shard").applyInArrow(pack_shard, _PLACEMENT_SCHEMA)


def pack_best_fit(
    sizes: list[int], costs: Mapping[int, float]
) -> tuple[list, list, list]:
    """Pack positive ``sizes`` in order and return each item's sequence id, capacity and offset."""
    lengths_by_token_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    used_tokens: list[int] = []
    gaps: list[int] = []
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    sequence_ids, offsets = [], []
    for size in sizes:
        best_fit_index = bisect_left(gaps, size)
        if best_fit_index < len(gaps):
            gap = gaps[best_fit_index]
            sequence_id = sequences_by_gap[gap].pop()
            if not sequences_by_gap[gap]:
                del gaps[best_fit_index]
        else:
            gap, sequence_id = next(n for n in lengths_by_token_cost if n >= size), len(
                used_tokens
            )
            used_tokens.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(used_tokens[sequence_id])
        used_tokens[sequence_id] += size
        if gap > size:
            if not sequences_by_gap[gap - size]:
                insort(gaps, gap - size)
            sequences_by_gap[gap - size].append(sequence_id)
    capacities = [next(n for n in lengths_by_cost if n >= used) for used in used_tokens]
    return (
        sequence_ids,
        [capacities[sequence_id] for sequence_id in sequence_ids],
        offsets,
    )
