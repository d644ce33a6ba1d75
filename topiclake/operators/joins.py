"""Broadcasting a join side only behind a checked row bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension sides up to this many rows are shipped to every task; larger ones
# go through a normal shuffle join (and AQE may still pick a broadcast from
# runtime sizes).
DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to hold at most ``max_rows`` rows.

    The proof is a bounded count (``limit(max_rows + 1).count()``), which stops
    reading as soon as the bound is exceeded. Otherwise ``df`` is returned
    unchanged and the optimiser chooses the join strategy.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
