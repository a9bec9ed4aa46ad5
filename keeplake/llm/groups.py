"""Label connected components by their minimum node id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keeplake.operators.components import connected_components
from keeplake.operators.skew import lookup_join


def find_min_reachable_ids(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``left``, ``right``) to its component's ``least`` id."""
    components = connected_components(edges)
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(components, min_ids, "component").select("node", "least")
