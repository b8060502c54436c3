"""Join helpers.

Only tables with a proven size bound are broadcast: the bound is checked by
counting at most ``max_rows + 1`` rows, a job that stops early.  Anything
larger is left to the planner, which with adaptive execution picks a
broadcast at run time when the side turns out small, or a sort-merge join
whose skewed partitions (the hot client) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table we are willing to ship to every executor.
DEFAULT_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
