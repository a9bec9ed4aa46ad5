"""Streaming upsert tables with one current row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit
from pyspark.sql.types import StructType

from keeplake.functions.values import null_as_false
from keeplake.operators.changes import DELETED
from keeplake.operators.key_set import KeySet
from keeplake.operators.latest import first_by, last_by
from keeplake.operators.skew import estimate_size_bytes
from keeplake.schemas import BOOLEAN, schema
from keeplake.sinks.batches import BATCH_ID
from keeplake.sinks.versions import VersionedPartitions
from keeplake.sinks.workspace import materialize

Reducer = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]

# Row limit per Parquet page, the smallest unit a lookup reads.
_PAGE_ROWS = 250


class KeyedTable:
    """A merge-on-read table that applies batches of upserts and deletes without a full rewrite.

    A merge appends the batch's rows. Reads deduplicate each key using ``winner``, ordered by
    ``precedence``; by default the latest batch wins. With a log position as precedence, arrival
    order does not matter, and tombstones stop late-arriving versions from restoring deleted keys.

    Files are sorted by ``keys`` and use small Parquet pages, so lookups on the leading key read
    only matching pages. A batch's cost scales with the affected keys rather than the table size.

    Change batches are compacted into a snapshot once there are ``fold_after`` of them and they
    reach 10% of its size, keeping compaction cost proportional to the changes. Compaction is forced
    at ``fold_at_latest`` batches regardless of size, which bounds file listing on read.
    """

    fold_after = 20
    fold_at_latest = 1000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (BATCH_ID,),
        winner: Reducer = last_by,
    ):
        self.columns = columns.fieldNames()
        self.keys = list(keys)
        self._precedence = list(precedence)
        self._winner = winner
        storage_schema = schema(columns, **{DELETED: BOOLEAN})
        self._snapshots = VersionedPartitions(
            spark, f"{path}/snapshots", storage_schema, BATCH_ID
        )
        self._changes = VersionedPartitions(
            spark, f"{path}/changes", storage_schema, BATCH_ID
        )

    def start_with(self, df: DataFrame) -> None:
        """Bootstrap an unwritten table with one row per key. Later changes supersede these rows."""
        if self.is_blank():
            self._store(self._snapshots, df, batch_id=-1)

    def merge(self, changes_df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch. Rows flagged ``deleted`` delete their key.

        With the default precedence, a batch must contain at most one row per key.
        """
        self._fold_if_due(before=batch_id)
        changes_df = changes_df.select(
            [c for c in (*self.columns, DELETED) if c in changes_df.columns]
        )
        if self._precedence != [BATCH_ID]:
            changes_df = self._winner(changes_df, self.keys, self._precedence)
        self._store(self._changes, changes_df, batch_id)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Insert distinct rows not already present. The table must be keyed by all its columns."""
        df = df.select(self.columns).distinct()
        if not self.is_blank(before=batch_id):
            incoming_keys = KeySet(df)
            df = incoming_keys.keys.subtract(self.read(incoming_keys, before=batch_id))
        self.merge(df, batch_id)

    def replace(self, stale_df: DataFrame, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df`` and delete the keys in ``stale_df`` that are missing from it."""
        if not self.is_blank(before=batch_id):
            deletes_df = stale_df.select(*self.keys, lit(True).alias(DELETED))
            changes_df = df.select(self.columns).unionByName(
                deletes_df, allowMissingColumns=True
            )
            df = first_by(changes_df, self.keys, [DELETED])
        self.merge(df, batch_id)

    def is_blank(self, before: int | None = None) -> bool:
        """Return whether the table has no commits, or none before the given batch."""
        return not any(self._parts(before))

    def merged_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, including deletes."""
        return self._changes.read([batch_id]).select(self.columns)

    def kept_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, excluding deletes."""
        return (
            self._changes.read([batch_id])
            .filter(~null_as_false(DELETED))
            .select(self.columns)
        )

    def versions(self, before: int | None = None) -> DataFrame:
        """Return all stored row versions, including superseded rows and tombstones."""
        snapshot_ids, pending_ids = self._parts(before)
        return self._snapshots.read(snapshot_ids).union(self._changes.read(pending_ids))

    def read(
        self, key_filter: KeySet | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current state, or that before a batch. ``key_filter`` may use any key columns."""
        df = self.versions(before)
        return self._current(
            df if key_filter is None else key_filter.select_from(df), before
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read current rows matching ``condition``, shuffling only keys with a matching version."""
        if self._is_resolved(before=None):
            return self.read().filter(condition)
        candidate_keys = KeySet(self.versions().filter(condition).select(self.keys))
        return self.read(candidate_keys).filter(condition)

    def touched_groups(
        self, group_by: Sequence[str], batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows of groups where a batch added, removed or updated a row.

        ``group_by`` must include the leading key, so that a single lookup of its affected values
        returns every version of every row in those groups.
        """
        if self.is_blank(before=batch_id):
            return self.read(before=batch_id), self.read()
        leading_keys = KeySet(self.merged_by(batch_id).select(self.keys[0]))
        key_window = Window.partitionBy(*self.keys)
        group_window = Window.partitionBy(*group_by)
        # A row may have since moved out of an affected group, so deduplicate over all its versions.
        candidates_df = materialize(
            leading_keys.select_from(self.versions())
            .repartition(self.keys[0])
            .withColumn("_touched", F.max(BATCH_ID).over(key_window) == batch_id)
            .withColumn("_touched", bool_or("_touched").over(group_window))
            .withColumn("_competes", bool_or("_touched").over(key_window))
            .filter("_competes")
        )

        def resolve_rows(versions_df: DataFrame) -> DataFrame:
            deduped_df = self._winner(versions_df, self.keys, self._precedence)
            return deduped_df.filter(col("_touched") & ~null_as_false(DELETED)).select(
                self.columns
            )

        return resolve_rows(
            candidates_df.filter(col(BATCH_ID) < batch_id)
        ), resolve_rows(candidates_df)

    def _store(self, target: VersionedPartitions, df: DataFrame, batch_id: int) -> None:
        write_options = {"parquet.page.row.count.limit": _PAGE_ROWS}
        target.write(df.sortWithinPartitions(*self.keys), batch_id, **write_options)

    def _current(self, df: DataFrame, before: int | None) -> DataFrame:
        if not self._is_resolved(before):
            df = self._winner(df, self.keys, self._precedence)
        return df.filter(~null_as_false(DELETED)).select(self.columns)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of the change batches after it."""
        snapshot_ids = self._snapshots.numbers(before)[-1:]
        last_compacted_id = max(snapshot_ids, default=float("-inf"))
        return snapshot_ids, [
            n for n in self._changes.numbers(before) if n > last_compacted_id
        ]

    def _is_resolved(self, before: int | None) -> bool:
        return sum(map(len, self._parts(before))) <= 1

    def _fold_if_due(self, before: int) -> None:
        """Compact if due, using only earlier batches, which are committed and will not replay."""
        snapshot_ids, pending_ids = self._parts(before)
        if len(pending_ids) < self.fold_after:
            return
        pending_bytes = estimate_size_bytes(self._changes.read(pending_ids))
        meets_size_threshold = pending_bytes * 10 >= estimate_size_bytes(
            self._snapshots.read(snapshot_ids)
        )
        if meets_size_threshold or len(pending_ids) >= self.fold_at_latest:
            deduped_df = self._winner(
                self.versions(before), self.keys, self._precedence
            )
            snapshot_df = deduped_df.drop(BATCH_ID).repartitionByRange(*self.keys)
            self._store(self._snapshots, snapshot_df, pending_ids[-1])
            # Retain the previous snapshot for in-flight readers; older ones are no longer in use.
            for previous_id in snapshot_ids:
                self._snapshots.expire(before=previous_id)
                self._changes.expire(before=previous_id + 1)
