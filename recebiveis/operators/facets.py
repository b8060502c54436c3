"""Filter options (facets) and the default period.

Facets come back as DataFrames because a client column can hold millions of
values.  The cascading facets are computed in one scan: each row emits one
(facet, value) pair per facet whose earlier filters it passes, and a single
``distinct`` finishes all three lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.operators.filters import ReportFilters, filter_date_range
from recebiveis.operators.numbering import number_in_order


def date_bounds(rows: DataFrame) -> DataFrame:
    """First and last calendar day of the non-null dates."""
    return rows.agg(
        F.to_date(F.min("data")).alias("data_min"),
        F.to_date(F.max("data")).alias("data_max"),
    )


def facet_values(rows: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column``, numbered in code-point order."""
    values = rows.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    return number_in_order(values, [F.col("value").asc()], "ordem").select("value", "ordem")


def _selected(column: str, values) -> F.Column:
    chosen = list(dict.fromkeys(values or ()))
    return F.lit(True) if not chosen else F.coalesce(F.col(column).isin(chosen), F.lit(False))


def cascading_facets(rows: DataFrame, filters: ReportFilters = ReportFilters()) -> DataFrame:
    """Options for clients, managers and stages, each after the filters before it."""
    period = filter_date_range(rows, filters.dates)
    pass_c = _selected("cedente", filters.cedentes)
    pass_g = pass_c & _selected("gerente", filters.gerentes)
    pairs = F.array(
        F.struct(F.lit("cedente").alias("facet"), F.col("cedente").alias("value")),
        F.when(pass_c, F.struct(F.lit("gerente").alias("facet"), F.col("gerente").alias("value"))),
        F.when(pass_g, F.struct(F.lit("etapa").alias("facet"), F.col("etapa").alias("value"))),
    )
    return (
        period.select(F.explode(F.array_compact(pairs)).alias("p"))
        .select("p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
