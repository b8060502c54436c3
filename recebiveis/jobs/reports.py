"""Report jobs over W: the commissioning report, its export and rankings.

Each job takes ``(spark, folder)`` and runs with the report's defaults: the
admin group, the default period (every row with a date) and empty
selections.  The plan functions they call take the group and filters as
parameters; the command line (``python -m recebiveis``) exposes them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.jobs.sql_fragments import (
    WORKING_ROWS_FULL_SQL,
    WORKING_ROWS_SQL,
    brl_sql,
    decimal_comma_sql,
    folded_upper_sql,
    report_sql,
    short_date_sql,
)
from recebiveis.operators.aggregate import SUMMARY_KEYS
from recebiveis.operators.filters import ADMIN_GROUP, ReportFilters
from recebiveis.operators.lineage import materialize
from recebiveis.operators.formatting import MEASURE_LABELS, REPORT_OUTPUT, order_report, order_written_report
from recebiveis.operators.numbering import number_in_order
from recebiveis.operators.prepare import canonical_stages, working_rows
from recebiveis.operators.pushdown import combine_partials, eager_partials
from recebiveis.plans import report as plans
from recebiveis.session import new_run_path
from recebiveis.sources.monthly import monthly_operations
from recebiveis.sources.sinks import read_report_table, write_report_table
from recebiveis.sources.tables import Sources, missing_columns

# Generation time used by the export manifest job, so reruns are repeatable.
MANIFEST_TIME = _dt.datetime(2025, 1, 2, 3, 4, 5)


def load_working_rows(spark: SparkSession, folder: str, extra_columns=()) -> DataFrame:
    src = Sources(spark, folder)
    return working_rows(src.operations, src.client_managers, src.aliases, extra_columns)


def load_partials(
    spark: SparkSession,
    folder: str,
    keys=SUMMARY_KEYS,
    group: str | None = ADMIN_GROUP,
    filters: ReportFilters | None = ReportFilters(),
    scoped: bool = True,
    without: tuple[str, ...] | list[str] = (),
) -> DataFrame:
    """Partial measures of the scoped, filtered W per ``keys``, aggregated before the join.

    With a period, only its months are read.  Columns named in ``without`` are left out.
    """
    src = Sources(spark, folder)
    by_month = filters is not None and filters.dates.mode == "range"
    operations = monthly_operations(spark, folder) if by_month else src.operations
    return eager_partials(
        operations.drop(*without), src.client_managers, src.aliases, list(keys), filters=filters, group=group, scoped=scoped
    )


def load_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Build W and write it as a table; the result is read back from it."""
    path = new_run_path(spark, "working_rows")
    load_working_rows(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


LOAD_OPERATIONS_SQL = WORKING_ROWS_SQL


def commission_report_for(
    spark: SparkSession,
    folder: str,
    group: str = ADMIN_GROUP,
    filters: ReportFilters = ReportFilters(),
    write: bool = True,
) -> DataFrame:
    """The report for one group, written as a table and read back in display order.

    A source without a term column gives a report without one.
    """
    missing = missing_columns(spark, folder)
    partials = materialize(load_partials(spark, folder, group=group, filters=filters, without=missing))
    report = plans.report_from_rows_partials(partials, list(SUMMARY_KEYS))
    if not write:
        return order_report(report).select(*REPORT_OUTPUT)
    return written_report(spark, report, "commission_report")


def written_report(spark: SparkSession, report: DataFrame, name: str, keys=SUMMARY_KEYS) -> DataFrame:
    """Write a report (lines and TOTAL) as a table and read it back in display order."""
    path = new_run_path(spark, name)
    columns = [*keys, *[c for c in REPORT_OUTPUT if c not in keys and c in report.columns]]
    write_report_table(report.select(*columns), path)
    return order_written_report(read_report_table(spark, path, MEASURE_LABELS), keys)


def commission_report(spark: SparkSession, folder: str) -> DataFrame:
    """The admin report with default filters."""
    return commission_report_for(spark, folder)


COMMISSION_REPORT_SQL = report_sql(f"SELECT * FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL")


def originator_report(spark: SparkSession, folder: str, group: str = ADMIN_GROUP) -> DataFrame:
    """The report with its lines led by originator, if the source names originators.

    Operations without an originator are in TOTAL only.  A source without a
    term column gives a report without one.
    """
    src = Sources(spark, folder)
    operations = src.operations.drop(*missing_columns(spark, folder))
    keys = ("captador", *SUMMARY_KEYS) if "captador" in operations.columns else SUMMARY_KEYS
    partials = eager_partials(
        operations, src.client_managers, src.aliases, keys, filters=ReportFilters(), group=group, scoped=True
    )
    report = plans.report_from_rows_partials(materialize(partials), keys)
    return written_report(spark, report, "originator_report", keys)


ORIGINATOR_REPORT_SQL = f"""
WITH r AS (SELECT * FROM ({WORKING_ROWS_FULL_SQL}) w WHERE data IS NOT NULL)
SELECT captador, cedente, gerente, etapa,
       {short_date_sql('max(data)')} AS data,
       {brl_sql('coalesce(sum(valor_desagio), 0)')} AS desagio,
       {brl_sql('coalesce(sum(valor_bruto), 0)')} AS valor_operado,
       {decimal_comma_sql('sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0)')} AS prazo_medio
FROM r
WHERE captador IS NOT NULL AND cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
GROUP BY captador, cedente, gerente, etapa
UNION ALL
SELECT 'TOTAL', t.* FROM ({COMMISSION_REPORT_SQL}) t WHERE cedente = 'TOTAL' AND gerente = '' AND data = ''
"""


def canonical_stage_report(spark: SparkSession, folder: str, group: str = ADMIN_GROUP) -> DataFrame:
    """The report with one line per real stage, however the stage was typed.

    Stages are folded after operations are reduced per spelling, so the text
    work is done once per client and spelling, not once per operation.
    """
    spelled = load_partials(spark, folder, group=group)
    partials = combine_partials(canonical_stages(spelled, Sources(spark, folder).stage_aliases), SUMMARY_KEYS)
    report = plans.report_from_rows_partials(materialize(partials), SUMMARY_KEYS)
    return written_report(spark, report, "canonical_stage_report")


CANONICAL_STAGE_REPORT_SQL = report_sql(f"""
SELECT w.* REPLACE (coalesce(a.short_name, w.etapa) AS etapa)
FROM (SELECT * REPLACE ({folded_upper_sql('etapa')} AS etapa)
      FROM ({WORKING_ROWS_SQL}) w0 WHERE data IS NOT NULL) w
LEFT JOIN stage_aliases a ON a.raw_name = w.etapa
""")


def report_counts(spark: SparkSession, folder: str) -> DataFrame:
    return plans.counts_from_partials(load_partials(spark, folder))


REPORT_COUNTS_SQL = f"""
SELECT count(DISTINCT CASE WHEN cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
                      THEN (cedente, gerente, etapa) END)::BIGINT AS n_groups,
       count(DISTINCT cedente)::BIGINT AS n_clients
FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL
"""


def detail_export(spark: SparkSession, folder: str) -> DataFrame:
    """The export body, written as a table and read back."""
    body = plans.detail_export(load_working_rows(spark, folder))
    path = new_run_path(spark, "detail_export")
    body.write.parquet(path)
    return spark.read.parquet(path)


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    count = load_partials(spark, folder, keys=()).agg(
        F.coalesce(F.sum("n_linhas"), F.lit(0)).cast("bigint").alias("n_linhas")
    )
    return plans.manifest_from_count(count, generated_at=MANIFEST_TIME)


EXPORT_MANIFEST_SQL = f"""
SELECT 'Relatório de Comissionamento por Cedente' AS titulo,
       '02/01/2025 03:04:05' AS gerado_em,
       count(*)::BIGINT AS n_linhas,
       'Nota: Este relatório contém informações confidenciais.' ||
       CASE WHEN count(*) > 20 THEN ' Apenas as primeiras 20 de ' || count(*)::VARCHAR || ' linhas são mostradas no PDF.'
            ELSE '' END AS nota
FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL
"""


def top_n_panels(spark: SparkSession, folder: str) -> DataFrame:
    return plans.panels_from_partials(load_partials(spark, folder))


TOP_N_PANELS_SQL = f"""
WITH r AS (SELECT * FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL),
p AS (
  SELECT 'cedente' AS dimension, cedente AS member, valor_bruto FROM r
  UNION ALL SELECT 'gerente', gerente, valor_bruto FROM r
  UNION ALL SELECT 'etapa', etapa, valor_bruto FROM r
),
t AS (
  SELECT dimension, member, CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_operado
  FROM p WHERE member IS NOT NULL GROUP BY dimension, member
),
k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY valor_operado DESC, member ASC) AS INTEGER) AS posicao
  FROM t
)
SELECT * FROM k WHERE posicao <= 10
"""


def order_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """The admin report's display order: ``ordem`` from 1, TOTAL last."""
    report = plans.report_from_rows_partials(materialize(load_partials(spark, folder)), list(SUMMARY_KEYS))
    numbered = number_in_order(
        report,
        [F.col("is_total").asc(), F.col("cedente").asc(), F.col("gerente").asc(), F.col("etapa").asc()],
        "ordem",
    )
    return numbered.select("ordem", "cedente", "gerente", "etapa")


ORDER_REPORT_SQL = f"""
WITH rep AS ({report_sql(f"SELECT * FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL")}),
flagged AS (SELECT *, (cedente = 'TOTAL' AND gerente = '' AND etapa = '' AND data = '') AS is_total FROM rep)
SELECT row_number() OVER (ORDER BY is_total, cedente, gerente, etapa)::BIGINT AS ordem, cedente, gerente, etapa
FROM flagged
"""


def report_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Every desk's report and the admin report, written as one table and read back."""
    partials = load_partials(spark, folder, keys=(*SUMMARY_KEYS, "_dated"), filters=None, scoped=False)
    reports = plans.reports_for_groups_from_partials(partials)
    path = new_run_path(spark, "report_per_group")
    reports.drop("is_total").write.parquet(path)
    return spark.read.parquet(path)


def _per_group_sql() -> str:
    w = f"({WORKING_ROWS_SQL})"
    groups = f"(SELECT DISTINCT gerente AS grupo FROM {w} w0 WHERE gerente IS NOT NULL AND gerente <> 'ADM')"
    desk = report_sql(
        f"SELECT w.* FROM {w} w WHERE w.data IS NOT NULL AND w.gerente = g.grupo"
    )
    return f"""
SELECT 'ADM' AS grupo, a.* FROM ({report_sql(f"SELECT * FROM {w} w WHERE data IS NOT NULL")}) a
UNION ALL
SELECT g.grupo, d.* FROM {groups} g, LATERAL ({desk}) d
"""


REPORT_PER_GROUP_SQL = _per_group_sql()


def _detail_export_sql() -> str:
    from recebiveis.jobs.sql_fragments import brl_export_sql, short_date_sql

    order = ", ".join(
        f"{c} NULLS LAST" for c in ("cedente", "gerente", "etapa", "data", "prazo_medio", "valor_desagio", "valor_bruto")
    )
    return f"""
WITH h AS (
  SELECT *, row_number() OVER (ORDER BY {order}) AS linha
  FROM ({WORKING_ROWS_SQL}) w WHERE data IS NOT NULL
  ORDER BY linha LIMIT 20
)
SELECT CAST(linha AS INTEGER) AS linha, coalesce(cedente, '') AS cedente, coalesce(gerente, '') AS gerente,
       coalesce(etapa, '') AS etapa, {short_date_sql('data')} AS data, {brl_export_sql('prazo_medio')} AS prazo_medio,
       {brl_export_sql('valor_desagio')} AS valor_desagio, {brl_export_sql('valor_bruto')} AS valor_bruto
FROM h
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), 'TOTAL', '', '', '', '', '', '' FROM h HAVING count(*) > 0
"""


DETAIL_EXPORT_SQL = _detail_export_sql()


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the admin report and its export body as ``;``-separated text.

    Both are written with their display headers into a fresh folder; the
    report is returned as read back from the written text, so the result is
    the written dataset itself.
    """
    from recebiveis.operators.formatting import MEASURE_LABELS
    from recebiveis.sources.sinks import read_published, write_published

    rows = load_working_rows(spark, folder)
    base = new_run_path(spark, "report_sink")
    partials = materialize(load_partials(spark, folder))
    report = plans.report_from_rows_partials(partials, list(SUMMARY_KEYS)).withColumn("grupo", F.lit(ADMIN_GROUP))
    write_published(
        report, f"{base}/report", "grupo", order_columns=("is_total", "cedente", "gerente", "etapa"), sort_only=("is_total",)
    )
    export = plans.detail_export(rows).withColumn("grupo", F.lit(ADMIN_GROUP))
    write_published(export, f"{base}/export", "grupo", order_columns=("linha",))
    return read_published(
        spark, f"{base}/report", list(REPORT_OUTPUT), MEASURE_LABELS, written=[*REPORT_OUTPUT, "grupo"]
    )


REPORT_SINK_SQL = COMMISSION_REPORT_SQL
