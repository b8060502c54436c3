"""Jobs over W: filters, scope, facets, summaries, totals and rankings.

The parameters each job runs with are module constants, so the registered
result is repeatable; the plan functions take any value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.jobs.reports import load_partials, load_working_rows
from recebiveis.jobs.sql_fragments import WORKING_ROWS_FULL_SQL, WORKING_ROWS_SQL, report_sql
from recebiveis.jobs.sql_fragments import brl_sql, decimal_comma_sql, short_date_sql
from recebiveis.operators import aggregate, facets, filters, formatting, ranking
from recebiveis.operators.filters import DateFilter, ReportFilters
from recebiveis.operators.lineage import materialize
from recebiveis.operators.prepare import coerce_dates, working_rows
from recebiveis.operators.pushdown import eager_partials
from recebiveis.plans.report import report_from_rows_partials
from recebiveis.sources.monthly import monthly_operations
from recebiveis.sources.tables import Sources, missing_columns

W = f"({WORKING_ROWS_SQL})"

# Parameters of the registered runs.
RANGE_FILTER = DateFilter("range", _dt.date(2023, 1, 1), _dt.date(2023, 6, 30))
IN_LIST_COLUMN = "etapa"
IN_LIST_VALUES = ("PAGO", "LIQUIDADO", "PAGO")
CHAIN_FILTERS = ReportFilters(DateFilter("default"), (), ("CAMPINAS", "SÃO JOSÉ"), ("PAGO", "LIQUIDADO"))
SCOPE_GROUP = "CAMPINAS"
FACET_COLUMN = "gerente"
CASCADE_FILTERS = ReportFilters(DateFilter("range", _dt.date(2022, 1, 1), _dt.date(2023, 12, 31)), (), ("CAMPINAS",), ())
DIMENSION = "gerente"
RANKED_DIMENSION = "cedente"


def _partials(spark: SparkSession, folder: str, keys, filters: ReportFilters | None = None) -> DataFrame:
    """Partial measures of W per ``keys``, aggregated below the dimension join."""
    return load_partials(spark, folder, keys=keys, filters=filters, scoped=False)


def rename_measures(spark: SparkSession, folder: str) -> DataFrame:
    return formatting.rename_measures(load_working_rows(spark, folder))


RENAME_MEASURES_SQL = f"""
SELECT cedente, gerente, etapa, data, prazo_medio, valor_desagio AS desagio, valor_bruto AS valor_operado FROM {W} w
"""


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """The period is applied before the join, where it selects the months to read."""
    src = Sources(spark, folder)
    period = filters.filter_date_range(monthly_operations(spark, folder), RANGE_FILTER)
    return working_rows(period, src.client_managers, src.aliases)


FILTER_DATE_RANGE_SQL = f"""
SELECT * FROM {W} w WHERE CAST(data AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
"""


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_in_list(load_working_rows(spark, folder), IN_LIST_COLUMN, IN_LIST_VALUES)


FILTER_IN_LIST_SQL = f"SELECT * FROM {W} w WHERE etapa IN ('PAGO', 'LIQUIDADO')"


def filter_chain(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_chain(load_working_rows(spark, folder), CHAIN_FILTERS)


FILTER_CHAIN_SQL = f"""
SELECT * FROM {W} w WHERE data IS NOT NULL AND gerente IN ('CAMPINAS', 'SÃO JOSÉ') AND etapa IN ('PAGO', 'LIQUIDADO')
"""


def row_scope(spark: SparkSession, folder: str) -> DataFrame:
    return filters.row_scope(load_working_rows(spark, folder), SCOPE_GROUP)


ROW_SCOPE_SQL = f"SELECT * FROM {W} w WHERE gerente = 'CAMPINAS'"


def date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    # Every operation appears in W at least once, so W's dates are the operations' own.
    return facets.date_bounds(coerce_dates(Sources(spark, folder).operations))


DATE_BOUNDS_SQL = f"SELECT CAST(min(data) AS DATE) AS data_min, CAST(max(data) AS DATE) AS data_max FROM {W} w"


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    return facets.facet_values(_partials(spark, folder, [FACET_COLUMN]), FACET_COLUMN)


FACET_VALUES_SQL = f"""
SELECT value, row_number() OVER (ORDER BY value)::BIGINT AS ordem
FROM (SELECT DISTINCT gerente AS value FROM {W} w WHERE gerente IS NOT NULL) v
"""


def cascading_facets(spark: SparkSession, folder: str) -> DataFrame:
    # The period is applied to the operations; the selections to the partials' keys.
    period_only = ReportFilters(CASCADE_FILTERS.dates)
    partials = _partials(spark, folder, list(aggregate.SUMMARY_KEYS), period_only)
    selections = ReportFilters(
        DateFilter("off"), CASCADE_FILTERS.cedentes, CASCADE_FILTERS.gerentes, CASCADE_FILTERS.etapas
    )
    return facets.cascading_facets(partials, selections)


CASCADING_FACETS_SQL = f"""
WITH r0 AS (SELECT * FROM {W} w WHERE CAST(data AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'),
r2 AS (SELECT * FROM r0 WHERE gerente IN ('CAMPINAS'))
SELECT DISTINCT 'cedente' AS facet, cedente AS value FROM r0 WHERE cedente IS NOT NULL
UNION ALL SELECT DISTINCT 'gerente', gerente FROM r0 WHERE gerente IS NOT NULL
UNION ALL SELECT DISTINCT 'etapa', etapa FROM r2 WHERE etapa IS NOT NULL
"""


def group_summary(spark: SparkSession, folder: str) -> DataFrame:
    keys = list(aggregate.SUMMARY_KEYS)
    return aggregate.lines_from_partials(_partials(spark, folder, keys), keys)


GROUP_SUMMARY_SQL = f"""
SELECT cedente, gerente, etapa, max(data) AS data,
       CAST(coalesce(sum(valor_desagio), 0) AS DECIMAL(28,2)) AS valor_desagio,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto,
       sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0) AS prazo_medio
FROM {W} w WHERE cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
GROUP BY cedente, gerente, etapa
"""


def group_summary_adaptive(spark: SparkSession, folder: str) -> DataFrame:
    """Lines led by originator if the source names originators; without a term if it has none."""
    src = Sources(spark, folder)
    operations = src.operations.drop(*missing_columns(spark, folder))
    keys = [*(["captador"] if "captador" in operations.columns else []), *aggregate.SUMMARY_KEYS]
    return aggregate.lines_from_partials(eager_partials(operations, src.client_managers, src.aliases, keys), keys)


GROUP_SUMMARY_ADAPTIVE_SQL = f"""
SELECT captador, cedente, gerente, etapa, max(data) AS data,
       CAST(coalesce(sum(valor_desagio), 0) AS DECIMAL(28,2)) AS valor_desagio,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto,
       sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0) AS prazo_medio
FROM ({WORKING_ROWS_FULL_SQL}) w
WHERE captador IS NOT NULL AND cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
GROUP BY captador, cedente, gerente, etapa
"""


def grand_totals(spark: SparkSession, folder: str) -> DataFrame:
    totals = aggregate.totals_from_partials(_partials(spark, folder, []))
    return totals.select("total_desagio", "total_valor_operado")


GRAND_TOTALS_SQL = f"""
SELECT CAST(coalesce(sum(valor_desagio), 0) AS DECIMAL(28,2)) AS total_desagio,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS total_valor_operado
FROM {W} w
"""

_WEIGHTED = (
    "CASE WHEN sum(valor_bruto) > 0 THEN sum(prazo_medio * valor_bruto)::DOUBLE / sum(valor_bruto)::DOUBLE "
    "ELSE 0.0 END"
)


def weighted_avg_term(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate.totals_from_partials(_partials(spark, folder, [])).select("prazo_medio_geral")


WEIGHTED_AVG_TERM_SQL = f"SELECT {_WEIGHTED} AS prazo_medio_geral FROM {W} w"


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    totals = aggregate.totals_from_partials(_partials(spark, folder, [], ReportFilters()))
    return totals.select("total_desagio", "total_valor_operado", "prazo_medio_geral")


SUMMARY_STATS_SQL = f"""
SELECT CAST(coalesce(sum(valor_desagio), 0) AS DECIMAL(28,2)) AS total_desagio,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS total_valor_operado,
       {_WEIGHTED} AS prazo_medio_geral
FROM {W} w WHERE data IS NOT NULL
"""


def sum_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    partials = _partials(spark, folder, [DIMENSION]).select(DIMENSION, F.col("s_bruto").alias("valor_bruto"))
    return aggregate.sum_by_dimension(partials, DIMENSION, "valor_bruto")


SUM_BY_DIMENSION_SQL = f"""
SELECT gerente AS member, CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS total
FROM {W} w WHERE gerente IS NOT NULL GROUP BY gerente
"""


def top_n_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    partials = _partials(spark, folder, [RANKED_DIMENSION]).select(
        RANKED_DIMENSION, F.col("s_bruto").alias("valor_bruto")
    )
    return ranking.top_n_by_dimension(partials, RANKED_DIMENSION, "valor_bruto", 10)


TOP_N_BY_DIMENSION_SQL = f"""
SELECT member, total, CAST(row_number() OVER (ORDER BY total DESC, member) AS INTEGER) AS posicao
FROM (SELECT cedente AS member, CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS total
      FROM {W} w WHERE cedente IS NOT NULL GROUP BY cedente) t
ORDER BY total DESC, member LIMIT 10
"""


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.head_rows(load_working_rows(spark, folder), 20)


HEAD_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cedente NULLS LAST, gerente NULLS LAST, etapa NULLS LAST, data NULLS LAST,
       prazo_medio NULLS LAST, valor_desagio NULLS LAST, valor_bruto NULLS LAST) AS INTEGER) AS linha, *
FROM {W} w
ORDER BY linha LIMIT 20
"""


def format_summary(spark: SparkSession, folder: str) -> DataFrame:
    return formatting.format_summary(group_summary(spark, folder))


FORMAT_SUMMARY_SQL = f"""
SELECT cedente, gerente, etapa, {short_date_sql('max(data)')} AS data,
       {brl_sql('coalesce(sum(valor_desagio), 0)')} AS desagio,
       {brl_sql('coalesce(sum(valor_bruto), 0)')} AS valor_operado,
       {decimal_comma_sql('sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0)')} AS prazo_medio
FROM {W} w WHERE cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
GROUP BY cedente, gerente, etapa
"""


def append_totals_row(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and TOTAL over all of W (no period filter)."""
    keys = list(aggregate.SUMMARY_KEYS)
    return report_from_rows_partials(materialize(_partials(spark, folder, keys)), keys).drop("is_total")


APPEND_TOTALS_ROW_SQL = report_sql(f"SELECT * FROM {W} w")
