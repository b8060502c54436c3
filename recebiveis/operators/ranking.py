"""Rankings and fixed-order heads.

Top-k per partition key uses ``row_number`` over a window whose rank filter
Spark turns into a partial ``WindowGroupLimit`` before the shuffle, so each
dimension's task receives at most ``n`` candidates per input partition
instead of every member.  A single global top-k is ``orderBy().limit()``,
planned as a distributed ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.operators.aggregate import money_sum, sum_by_dimension
from recebiveis.operators.prepare import REPORT_COLUMNS


def top_n_by_dimension(rows: DataFrame, dimension: str, measure: str = "valor_bruto", n: int = 10) -> DataFrame:
    """The ``n`` members with the largest totals; ties go to the first by code point."""
    totals = sum_by_dimension(rows, dimension, measure)
    top = totals.orderBy(F.col("total").desc(), F.col("member").asc()).limit(n)
    # The window runs over at most n rows left by the limit.
    rank = Window.orderBy(F.col("total").desc(), F.col("member").asc())
    return top.withColumn("posicao", F.row_number().over(rank).cast("int"))


def top_n_per_group(
    totals: DataFrame, group_cols, member: str, value: str, n: int, rank_name: str = "posicao"
) -> DataFrame:
    """Keep the ``n`` largest ``value`` per group; ties by ``member`` ascending."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(value).desc(), F.col(member).asc())
    return (
        totals.withColumn(rank_name, F.row_number().over(w).cast("int"))
        .filter(F.col(rank_name) <= n)
    )


def top_n_panels(rows: DataFrame, n: int = 10, dimensions=("cedente", "gerente", "etapa")) -> DataFrame:
    """Top ``n`` members by gross value for each dimension, from one scan.

    Each row is unpivoted into one (dimension, member) pair per dimension and
    summed once; absent columns are skipped.
    """
    present = [d for d in dimensions if d in rows.columns]
    pairs = rows.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("member"))
                    for d in present
                ]
            )
        ).alias("p"),
        "valor_bruto",
    ).select("p.dimension", "p.member", "valor_bruto")
    totals = (
        pairs.filter(F.col("member").isNotNull())
        .groupBy("dimension", "member")
        .agg(money_sum("valor_bruto").alias("valor_operado"))
    )
    return top_n_per_group(totals, ["dimension"], "member", "valor_operado", n).select(
        "dimension", "member", "valor_operado", "posicao"
    )


def head_rows(rows: DataFrame, n: int = 20, columns=tuple(REPORT_COLUMNS)) -> DataFrame:
    """The first ``n`` rows by every column ascending, nulls last, numbered from 1."""
    order = [F.col(c).asc_nulls_last() for c in columns]
    top = rows.orderBy(*order).limit(n)
    # The window runs over at most n rows left by the limit.
    return top.withColumn("linha", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "linha", *columns
    )
