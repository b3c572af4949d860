"""Join helpers: broadcast a dimension only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (rows) shipped whole to every task.  Tenant directories
# are a few thousand rows; beyond this bound Spark's shuffle join is used.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim
