"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from keeplake.session import default_settings
from keeplake.sinks.files import OwnedFolder
from keeplake.sinks.plain import write_parquet

_CACHE_COMPRESSED = "spark.sql.inMemoryColumnarStorage.compressed"

# Clean up shuffle files as soon as the write finishes instead of waiting for garbage collection.
_SCRATCH_DEFAULTS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

_active_scratch_scope: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keeplake-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a new path on shared storage."""
    if output:
        return str(output).rstrip("/")
    return f"{get_shared_root(spark)}/keeplake/run-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives the optimizer accurate size
    statistics. The table is deleted when the enclosing ``scratch_scope`` exits, or at application
    exit if there is no active scope.
    """
    return _write_scratch_table(rows, _active_scratch_scope.get())


def materialize_result(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    outer_scope = _active_scratch_scope.get()
    with scratch_scope():
        return _write_scratch_table(build_df(), outer_scope)


def _write_scratch_table(rows: DataFrame, scope: list[OwnedFolder] | None) -> DataFrame:
    spark = rows.sparkSession
    folder = OwnedFolder(
        spark, f"{get_shared_root(spark)}/keeplake/scratch-{uuid.uuid4().hex}"
    )
    if scope is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    with default_settings(spark, _SCRATCH_DEFAULTS):
        write_parquet(rows, folder.path, mode="append")
    return spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch tables created in the block on exit. Streams need this per micro-batch."""
    folders: list[OwnedFolder] = []
    token = _active_scratch_scope.set(folders)
    try:
        yield
    finally:
        _active_scratch_scope.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame, compressed: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost cache blocks are recomputed from the lineage.

    For a cache that is read two or three times, compression is only worth the cost if a column
    contains long, repeated strings.
    """
    with default_settings(
        rows.sparkSession, {_CACHE_COMPRESSED: str(compressed).lower()}
    ):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()
