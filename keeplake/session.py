"""Spark sessions configured for this library."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session config key for the lake's table format: parquet or delta.
LAKE_FORMAT = "spark.keeplake.lakeFormat"

# Session settings required by each format, in addition to its Spark package.
_FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Micro-batches reuse the same few hundred generated classes; cache them to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE use a shuffled hash join, avoiding the sort, when one side's partitions fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "keeplake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the library defaults, overridden by ``settings``.

    Cluster configuration also takes precedence over the SQL defaults. If ``settings`` includes
    ``LAKE_FORMAT``, the session is configured for that format.
    """
    settings = dict(settings or {})
    format_settings = _FORMAT_SETTINGS.get(settings.get(LAKE_FORMAT), {})
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map=_STARTUP_SETTINGS | format_settings | settings
    ).getOrCreate()
    apply_config_defaults(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` without overriding existing session settings."""
    applied_keys = apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply ``defaults`` to unset config keys and return the keys that were applied."""
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
