"""Summaries, totals and counts over working rows.

Measures follow the report's arithmetic:

* sums skip nulls and are 0 when nothing is summed (Spark's all-null sum is
  null, so every sum is coalesced);
* a line's term is the plain mean of its non-null terms, as a double from
  the exact decimal sum;
* the overall term is weighted by gross value: ``sum(prazo * bruto)`` over
  rows with both, over ``sum(bruto)`` over rows with a value, and 0 unless
  that denominator is positive;
* grouped lines drop rows with any null key, totals keep them, so a TOTAL
  can exceed the sum of its lines.

All of these are decomposable, so Spark aggregates partially on the map side
and a hot group (one client holds a tenth of the rows) is combined before
the shuffle instead of landing on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUMMARY_KEYS = ("cedente", "gerente", "etapa")
MONEY = "decimal(28,2)"


def money_sum(col: str | Column) -> Column:
    """Sum of a two-place amount, 0 when nothing is summed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def weighted_term(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double when the denominator is positive, else 0."""
    return (
        F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
        .otherwise(F.lit(0.0))
        .cast("double")
    )


def plain_mean(total: Column, count: Column) -> Column:
    """Mean from an exact sum and a count; null when the count is 0."""
    return F.when(count > 0, total.cast("double") / count.cast("double")).cast("double")


def partial_measures(rows: DataFrame, keys) -> DataFrame:
    """Decomposable measures per key, null keys kept as their own groups.

    Every report figure (lines, TOTAL, counts) can be finished from this
    result, which is much smaller than the rows.
    """
    has_term = "prazo_medio" in rows.columns
    has_date = "data" in rows.columns
    complete = None
    for k in keys:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    aggs = [
        # Computed as an aggregate so the line filter on it stays above the
        # shuffle: lines and totals then share one scan and one exchange.
        F.max(complete if complete is not None else F.lit(True)).alias("_complete"),
        F.count(F.lit(1)).alias("n_linhas"),
        F.sum("valor_desagio").alias("s_desagio"),
        F.sum("valor_bruto").alias("s_bruto"),
    ]
    if has_date:
        aggs.append(F.max("data").alias("data"))
    if has_term:
        aggs += [
            F.sum(F.col("prazo_medio") * F.col("valor_bruto")).alias("s_ponderado"),
            F.sum("prazo_medio").alias("s_prazo"),
            F.count("prazo_medio").alias("n_prazo"),
        ]
    return rows.groupBy(*keys).agg(*aggs)


def lines_from_partials(partials: DataFrame, keys) -> DataFrame:
    """Typed summary lines: keys without nulls, latest date, sums, plain mean."""
    cond = F.col("_complete")
    cols = [F.col(k) for k in keys]
    if "data" in partials.columns:
        cols.append(F.col("data"))
    cols += [
        F.coalesce(F.col("s_desagio"), F.lit(0)).cast(MONEY).alias("valor_desagio"),
        F.coalesce(F.col("s_bruto"), F.lit(0)).cast(MONEY).alias("valor_bruto"),
    ]
    if "s_prazo" in partials.columns:
        cols.append(plain_mean(F.col("s_prazo"), F.col("n_prazo")).alias("prazo_medio"))
    return partials.filter(cond).select(*cols)


def totals_from_partials(partials: DataFrame, group_by=()) -> DataFrame:
    """TOTAL figures from partial measures; one row per ``group_by`` value.

    With no ``group_by`` the result has exactly one row, even for empty input.
    """
    has_term = "s_ponderado" in partials.columns
    aggs = [
        F.coalesce(F.sum("n_linhas"), F.lit(0)).cast("bigint").alias("n_linhas"),
        money_sum("s_desagio").alias("total_desagio"),
        money_sum("s_bruto").alias("total_valor_operado"),
    ]
    if has_term:
        aggs.append(weighted_term(F.sum("s_ponderado"), F.sum("s_bruto")).alias("prazo_medio_geral"))
    else:
        aggs.append(F.lit(None).cast("double").alias("prazo_medio_geral"))
    grouped = partials.groupBy(*group_by) if group_by else partials
    return grouped.agg(*aggs)


def group_summary(rows: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """One typed line per key without nulls."""
    return lines_from_partials(partial_measures(rows, keys), keys)


def grand_totals(rows: DataFrame) -> DataFrame:
    """Total discount and gross value over every row, null keys included."""
    return rows.agg(
        money_sum("valor_desagio").alias("total_desagio"),
        money_sum("valor_bruto").alias("total_valor_operado"),
    )


def weighted_avg_term(rows: DataFrame) -> DataFrame:
    """Gross-value-weighted average term over every row."""
    return rows.agg(
        weighted_term(
            F.sum(F.col("prazo_medio") * F.col("valor_bruto")), F.sum("valor_bruto")
        ).alias("prazo_medio_geral")
    )


def summary_stats(rows: DataFrame) -> DataFrame:
    """The three headline figures in one record; the term is null without a term column."""
    term = (
        weighted_term(F.sum(F.col("prazo_medio") * F.col("valor_bruto")), F.sum("valor_bruto"))
        if "prazo_medio" in rows.columns
        else F.lit(None).cast("double")
    )
    return rows.agg(
        money_sum("valor_desagio").alias("total_desagio"),
        money_sum("valor_bruto").alias("total_valor_operado"),
        term.alias("prazo_medio_geral"),
    )


def report_counts(rows: DataFrame) -> DataFrame:
    """Number of summary lines and exact number of distinct clients."""
    return rows.agg(
        F.count_distinct(*[F.col(k) for k in SUMMARY_KEYS]).cast("bigint").alias("n_groups"),
        F.count_distinct("cedente").cast("bigint").alias("n_clients"),
    )


def sum_by_dimension(rows: DataFrame, dimension: str, measure: str = "valor_bruto") -> DataFrame:
    """Sum one measure per non-null member of one column."""
    return (
        rows.filter(F.col(dimension).isNotNull())
        .groupBy(F.col(dimension).alias("member"))
        .agg(money_sum(measure).alias("total"))
    )
