"""Computing a shared intermediate result once.

When several outputs are finished from one aggregate (report lines and their
TOTAL, per-desk and admin totals), Spark would otherwise plan the aggregate
once per output, because column pruning gives each consumer a different
copy.  A reliable checkpoint writes the aggregate once to the shared
checkpoint folder and every consumer reads it back; it also cuts the
lineage, so a lost executor never forces a recompute from the raw scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recebiveis.session import work_root


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and return a frame reading its checkpointed rows."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
