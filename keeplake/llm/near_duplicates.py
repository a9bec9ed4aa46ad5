"""Near-duplicate detection using MinHash LSH banding, with odd sketches as a prefilter.

1. Documents are deduplicated by shingle set, so any number of exact copies costs a single row.
2. Sets that share a band go into the same bucket, and each is compared with the bucket's leader.
   This takes linear time and connects nearly all of a near-duplicate group, regardless of its size.
3. Bucket members that are still unconnected are compared pairwise, in tiles of bounded size. No
   bucket is capped, and no pairs are generated within an already connected group.

Each comparison checks the two odd sketches first. Full shingle sets are loaded only for documents
that pass, and only those sets determine an edge. Each tile returns a spanning forest of its edges,
so even many texts near the similarity threshold never produce a row for every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from keeplake.llm.arrays import (
    group_sums,
    to_list_column,
    to_matrix,
    mix64,
    sizes_to_offsets,
    offsets_to_group_ids,
    run_offsets,
)
from keeplake.llm.corpus import select_documents_with_id, limit_arrow_batch_size
from keeplake.llm.groups import find_min_reachable_ids
from keeplake.llm.key_filter import broadcast_filter, may_contain
from keeplake.llm.odd_sketches import (
    SimilarityConfig,
    band_keys,
    minhash_samples,
    hamming_distances,
    odd_sketches,
    shingle_sets,
)
from keeplake.llm.words import text_chunks
from keeplake.operators.components import min_component_labels
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.sinks.workspace import materialize

_Batches = Iterator[pa.RecordBatch]

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_high long, set_low long, "
    "bands array<long>, sketch array<long>"
)
_SET_HASH_COLUMNS = ["set_high", "set_low"]

# When sizing blocks, a set counts as one extra row per this many shingles.
_SHINGLES_PER_ROW = 2000
_SHINGLE_BATCH_SIZE = 4096

# Number of tile rows a task copies at a time.
_CHUNK_ROWS = 1024


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 256,
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept``
    (whether the two ids match) for each row. Words are split on ASCII whitespace, with A-Z
    lowercased. A task compares at most two blocks of about ``block_rows`` texts, fewer if long.

    A text shorter than the shingle size forms a single shingle. A null or blank text has no
    shingles and matches nothing. Texts are never truncated. Rows with a null id are dropped.
    Duplicate rows each get the same result, and different texts with the same id share their edges.
    Other columns are ignored.
    """
    texts = limit_arrow_batch_size(select_documents_with_id(documents))
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    unique_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_HASH_COLUMNS, "n_shingles")
        .agg(
            F.min("doc_id").alias("node"),
            *(first(c).alias(c) for c in ("bands", "sketch")),
        )
    )
    followers = _bucket_followers(unique_sets)
    candidates = _leader_candidate_tiles(followers, unique_sets, similarity, block_rows)
    groups = find_min_reachable_ids(_confirmed(candidates, texts, similarity))

    tiles = _cross_group_tiles(followers, groups, unique_sets, block_rows)
    candidates = _map_tiles(
        tiles, partial(_filter_candidates, similarity), "tile long, node long"
    )
    groups = find_min_reachable_ids(
        _confirmed(candidates, texts, similarity).union(groups)
    )

    grouped = unique_sets.select(*_SET_HASH_COLUMNS, "node").join(
        groups, "node", "left"
    )
    component_id = coalesce("least", "node", "doc_id")
    return lookup_join(
        sketches.drop("bands", "sketch"), grouped, _SET_HASH_COLUMNS, "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with ties broken by the text that sorts first. Documents
    are anti-joined with the ids to drop, so they are not shuffled if those ids can be broadcast.
    """
    duplicate_ids = materialize(
        near_duplicate_groups(documents, similarity)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
    )
    rows = documents.select(col("doc_id").cast("long"), struct("*").alias("row"))
    rows = rows.filter(col("doc_id").isNotNull())
    deduped = rows.join(duplicate_ids, "doc_id", "anti")
    tied_ids = duplicate_ids.filter("kept")
    if not tied_ids.isEmpty():
        min_row = min_by("row", struct("row.text")).alias("row")
        deduped = deduped.union(
            rows.join(tied_ids, "doc_id", "semi").groupBy("doc_id").agg(min_row)
        )
    return deduped.select("row.*")


def _compute_sketches(similarity: SimilarityConfig, batches: _Batches) -> _Batches:
    for chunk in text_chunks(batches):
        shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
        samples = minhash_samples(shingles, offsets, similarity.samples)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": np.diff(offsets),
                "set_high": group_sums(shingles, offsets).view(np.int64),
                "set_low": group_sums(mix64(shingles), offsets).view(np.int64),
                "bands": to_list_column(band_keys(samples, similarity)),
                "sketch": to_list_column(odd_sketches(samples, similarity.sketch_bits)),
            }
        )


def _bucket_followers(unique_sets: DataFrame) -> DataFrame:
    """Return every ``node`` in each ``bucket`` except the smallest, which is its ``leader``.

    Members of non-skewed buckets are shuffled once. Members of hot buckets avoid the shuffle and
    get their leaders from a broadcast join, whose size is bounded by the hot key limit.
    """
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_ROW)).alias("room")
    members = unique_sets.select("node", weight, explode("bands").alias("bucket"))
    hot_keys = find_hot_keys(members, "bucket")
    non_skewed = members.filter(~hot_keys.is_hot) if hot_keys else members
    with_leader = non_skewed.withColumn(
        "leader", F.min("node").over(Window.partitionBy("bucket"))
    )
    if hot_keys:
        skewed = members.filter(hot_keys.is_hot)
        leaders = skewed.groupBy("bucket").agg(F.min("node").alias("leader"))
        with_leader = with_leader.unionByName(skewed.join(broadcast(leaders), "bucket"))
    return materialize(with_leader.filter("node != leader"))


def _leader_candidate_tiles(
    followers: DataFrame,
    unique_sets: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
) -> DataFrame:
    """Build tiles (``tile``, ``node``) of a leader and a block of followers similar by sketch."""
    pairs = followers.select("leader", "node", "room").distinct()
    summary = struct("n_shingles", "sketch")
    leaders = (
        pairs.groupBy("leader")
        .agg(ceil(F.sum("room") / block_rows).alias("blocks"))
        .join(
            unique_sets.select(col("node").alias("leader"), summary.alias("theirs")),
            "leader",
        )
    )
    pairs = pairs.join(unique_sets.select("node", summary.alias("ours")), "node")
    bit_diffs = zip_with(
        "ours.sketch", "theirs.sketch", lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    size_cols = ("ours.n_shingles", "theirs.n_shingles")
    tile = xxhash64("leader", pmod(xxhash64("node"), col("blocks")))
    return (
        lookup_join(pairs, leaders, "leader", hot=find_hot_keys(followers, "leader"))
        .filter(100 * least(*size_cols) >= similarity.percent * greatest(*size_cols))
        .filter(
            aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
            <= similarity.max_odd_bits
        )
        .select(tile.alias("tile"), explode(array("leader", "node")).alias("node"))
        .distinct()
    )


def _cross_group_tiles(
    followers: DataFrame, groups: DataFrame, unique_sets: DataFrame, block_rows: int
) -> DataFrame:
    """Distribute the sketches of buckets that span multiple groups into tiles of two blocks.

    A bucket's largest group gets its own blocks, numbered after the others, and these are never
    paired together. A huge group with a few other nodes thus needs only a linear number of tiles.
    """
    members = followers.join(groups, "node", "left").select(
        "bucket", "node", "room", coalesce("least", "node").alias("group")
    )
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("room").alias("room"))
        .groupBy("bucket")
        .agg(
            F.max(struct("room", "group"))["group"].alias("largest"),
            ceil(F.max("room") / block_rows).alias("inner"),
            ceil((F.sum("room") - F.max("room")) / block_rows).alias("outer"),
        )
        .filter("outer > 0")
    )
    inner = col("inner")
    outer = col("outer")
    node_hash = xxhash64("node")
    in_largest = col("group") == col("largest")
    block = when(in_largest, outer + pmod(node_hash, inner)).otherwise(
        pmod(node_hash, outer)
    )
    num_partners = when(in_largest, outer).otherwise(outer + inner)
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        lookup_join(
            members,
            multi_group_buckets,
            "bucket",
            hot=find_hot_keys(followers, "bucket"),
        )
        .join(unique_sets.drop(*_SET_HASH_COLUMNS), "node")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), num_partners - 1)))
        .withColumn("tile", tile)
        .drop("room", "largest", "inner", "outer")
    )


def _confirmed(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (``left``, ``right``) connecting the verified near duplicates in each tile."""
    candidates = materialize(candidates)
    num_candidates = candidates.count()
    if not num_candidates:
        return candidates.toDF("left", "right")
    id_filter = broadcast_filter(candidates.select("node"), num_candidates)

    def build_sets(batches: _Batches) -> _Batches:
        filtered = (
            b.filter(may_contain(id_filter.value, b["doc_id"].to_numpy()))
            for b in batches
        )
        for chunk in text_chunks(filtered):
            shingles, offsets = shingle_sets(chunk["text"], similarity.shingle_words)
            packed = [
                shingles[start:stop].tobytes()
                for start, stop in pairwise(offsets.tolist())
            ]
            yield pa.record_batch({"node": chunk["doc_id"], "set": packed})

    sets = (
        texts.mapInArrow(build_sets, "node long, set binary")
        .repartition("node")
        .distinct()
    )
    tiles = candidates.join(sets, "node")
    return _map_tiles(
        tiles, partial(_build_spanning_forests, similarity), "left long, right long"
    )


def _map_tiles(
    rows: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], columns: str
) -> DataFrame:
    """Apply ``func`` to batches of whole tiles, as most are too small to justify their own call."""

    def map_partition(batches: _Batches) -> _Batches:
        pending: list[pa.RecordBatch] = []
        chunks = (
            b[n : n + _CHUNK_ROWS]
            for b in batches
            for n in range(0, len(b), _CHUNK_ROWS)
        )
        for chunk in chunks:
            combined = pa.concat_batches([*pending, chunk])
            last_tile_start = int(run_offsets(combined["tile"].to_numpy())[-2])
            if last_tile_start:
                yield func(combined[:last_tile_start])
            pending = [combined[last_tile_start:]]
        yield from map(func, pending)
        pa.default_memory_pool().release_unused()

    return (
        rows.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(map_partition, columns)
    )


def _filter_candidates(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Keep the members of each tile whose sketch is similar to one from a different group."""
    names = ("tile", "bucket", "block", "partner", "group", "n_shingles")
    tile, bucket, block, partner, group, size = (
        rows[name].to_numpy() for name in names
    )
    bands = to_matrix(rows["bands"], similarity.bands)
    sketch = to_matrix(rows["sketch"], similarity.sketch_bits // 64)
    offsets = run_offsets(tile)
    tile_end = offsets[1:][offsets_to_group_ids(offsets)]
    active = np.arange(len(rows))
    has_match = np.zeros(len(rows), bool)
    for shift in count(1):
        active = active[active + shift < tile_end[active]]
        if not len(active):
            return rows.select(["tile", "node"]).filter(has_match)
        a, b = active, active + shift
        min_size = np.minimum(size[a], size[b])
        max_size = np.maximum(size[a], size[b])
        should_compare = (group[a] != group[b]) & (partner[a] == block[b])
        a = a[should_compare & (100 * min_size >= similarity.percent * max_size)]
        a = a[
            hamming_distances(sketch[a], sketch[a + shift]) <= similarity.max_odd_bits
        ]
        # A pair may share many buckets, so process it only in the first one.
        a = a[bands[a, (bands[a] == bands[a + shift]).argmax(axis=1)] == bucket[a]]
        has_match[a] = has_match[a + shift] = True


def _build_spanning_forests(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Build a spanning forest per tile from the pairs that meet the exact Jaccard threshold."""
    nodes, sets = rows["node"].to_numpy(), rows["set"]
    roots = nodes.copy()
    for start, stop in pairwise(run_offsets(rows["tile"].to_numpy()).tolist()):
        tile_sets = sets[start:stop].to_pylist()
        sizes = np.array([len(packed) // 8 for packed in tile_sets])
        overlap = _intersection_sizes(
            np.frombuffer(b"".join(tile_sets), np.uint64), sizes
        )
        is_similar = 100 * overlap >= similarity.percent * (
            sizes[:, None] + sizes - overlap
        )
        edges = np.array(np.nonzero(np.triu(is_similar & (overlap > 0), 1)))
        roots[start:stop] = nodes[start + min_component_labels(edges, len(tile_sets))]
    return pa.record_batch({"left": roots, "right": nodes}).filter(roots != nodes)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise set intersection sizes as the incidence matrix times its transpose."""
    order = np.argsort(shingles)
    doc_freq = np.diff(run_offsets(shingles[order]))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(doc_freq > 1, doc_freq)
    ]
    offsets = sizes_to_offsets(doc_freq[doc_freq > 1])
    overlap = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        bounds = offsets[start : start + _SHINGLE_BATCH_SIZE + 1]
        incidence = np.zeros((len(sizes), len(bounds) - 1), np.float32)
        incidence[set_ids[bounds[0] : bounds[-1]], offsets_to_group_ids(bounds)] = 1
        overlap += incidence @ incidence.T
    return overlap
