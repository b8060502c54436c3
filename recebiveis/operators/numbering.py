"""Distributed 1-based numbering of rows in a total order.

A window ``row_number()`` with no partition moves every row into one task.
Instead the rows are range-partitioned and sorted within each partition
(one shuffle); a row's position inside its partition is its
``monotonically_increasing_id`` (partition index in the upper bits, row
index in the lower), and each partition's offset is the count of rows in
the partitions before it - a table with one row per partition.  The sorted
rows are checkpointed once so the range bounds, and with them the numbers,
cannot change if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.session import work_root


def number_in_order(df: DataFrame, order_cols: list, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row in ``order_cols`` order, from 1.

    ``order_cols`` must be Column expressions with a direction and make the
    order total (ties get arbitrary but distinct numbers).
    """
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    part = F.spark_partition_id()
    local = (
        ranged.withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33) + 1)
        .checkpoint(eager=True)
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition, so this window is over a bounded table.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = local.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("bigint")
    )
    return out.drop("_part", "_pos", "_off")
