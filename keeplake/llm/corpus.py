"""Helpers to read the corpus tables in a data directory and prepare them for operators.

    documents    doc_id, text, lang, n_chars and any additional columns
    embeddings   vec_id, embedding (a numeric array), label
    benchmark    item_id, text
    labels       doc_id, quality (1 for a trusted document)

Each table is a file or directory named ``<name>.parquet``. IDs are integers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from keeplake.session import apply_config_defaults
from keeplake.sources.tables import table_path

# Sending an Arrow batch to Python holds several copies off-heap. Spark's default is 64 MB.
_BATCH_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless a limit is already set, and return ``df``.

    The setting is not restored, because Spark only reads it when an action runs.
    """
    apply_config_defaults(df.sparkSession, _BATCH_DEFAULTS)
    return df


def select_documents_with_id(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols`` from rows with a non-null ID."""
    return documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def sanitize_utf8(text: Column) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD, since case conversion requires valid UTF-8."""
    return make_valid_utf8(text.cast("string")).alias("text")
