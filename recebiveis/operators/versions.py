"""Repeated deliveries, corrections and load lag of operations.

A row id can arrive again as an exact repeat or as a later version (later
``carregado_em``) with a new stage or value.  Rows equal in
``(id_operacao, carregado_em)`` are equal in every column, so the latest
version of an id is always unambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.functions.dates import month_label, operation_day, parse_operation_date
from recebiveis.operators.aggregate import money_sum

LATE_AFTER_DAYS = 30


def dedup_exact_rows(operations: DataFrame) -> DataFrame:
    """One copy of each distinct row over all columns (nulls compare equal)."""
    return operations.distinct()


def current_version(operations: DataFrame) -> DataFrame:
    """The latest loaded version of each operation id.

    ``max`` of a struct led by ``carregado_em`` picks that row; it is a
    partial aggregate, so repeats collapse on the map side.
    """
    cols = [c for c in operations.columns if c not in ("id_operacao", "carregado_em")]
    latest = operations.groupBy("id_operacao").agg(
        F.max(F.struct("carregado_em", *cols)).alias("_v")
    )
    return latest.select("id_operacao", *[F.col(f"_v.{c}").alias(c) for c in operations.columns if c != "id_operacao"]).select(
        *operations.columns
    )


def stage_transitions(operations: DataFrame) -> DataFrame:
    """Counts of stage changes between consecutive distinct versions of each id.

    Both windows share the ``id_operacao`` partitioning and load-time order,
    so exact repeats are dropped and transitions paired in one shuffle.
    """
    w = Window.partitionBy("id_operacao").orderBy("carregado_em")
    versions = (
        operations.select("id_operacao", "carregado_em", "etapa", "valor_bruto")
        .withColumn("_prev_load", F.lag("carregado_em").over(w))
        .filter(F.col("_prev_load").isNull() | (F.col("_prev_load") != F.col("carregado_em")))
    )
    pairs = versions.withColumn("etapa_de", F.lag("etapa").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(True)).over(w)
    )
    return (
        pairs.filter(F.col("_has_prev"))
        .groupBy("etapa_de", F.col("etapa").alias("etapa_para"))
        .agg(F.count(F.lit(1)).alias("n"), money_sum("valor_bruto").alias("valor_bruto"))
    )


def load_lag_days(operations: DataFrame) -> DataFrame:
    """Rows with a readable date and their lag in days from operation to load."""
    dated = operations.withColumn("_data", parse_operation_date(F.col("data"))).filter(F.col("_data").isNotNull())
    return dated.withColumn(
        "lag", F.datediff(operation_day(F.col("carregado_em")), operation_day(F.col("_data")))
    )


def late_arrivals_report(operations: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per load month: rows, rows later than ``late_after`` days, their value, the largest lag."""
    lagged = load_lag_days(operations)
    late = F.col("lag") > late_after
    return lagged.groupBy(month_label(F.col("carregado_em")).alias("mes_carga")).agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.count(F.when(late, F.lit(1))).alias("n_atrasadas"),
        money_sum(F.when(late, F.col("valor_bruto"))).alias("valor_bruto_atrasado"),
        F.max("lag").cast("int").alias("lag_max"),
    )
