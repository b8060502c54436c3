"""The commissioning report and its companions, as lazy plans over W.

For one user group and one set of filters:

* :func:`commission_report` - formatted summary lines plus TOTAL;
* :func:`report_counts` - the caption figures;
* :func:`detail_export` - the export body (first 20 detail rows + TOTAL);
* :func:`export_manifest` - the export header and footer record;
* :func:`top_n_panels` - the three ranking panels.

And for many groups in one job, without re-reading W per group:

* :func:`reports_for_groups` - every group's report from one aggregate.
  A desk's lines are exactly the admin lines whose manager is that desk,
  because the manager is part of the line key; each desk's TOTAL comes from
  the same aggregate grouped by manager.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.formatting import brl_export, short_date, timestamp_text
from recebiveis.operators import ranking
from recebiveis.operators.aggregate import (
    SUMMARY_KEYS,
    lines_from_partials,
    partial_measures,
    report_counts as _counts,
    totals_from_partials,
)
from recebiveis.operators.filters import (
    ADMIN_GROUP,
    ReportFilters,
    filter_chain,
    resolve_group,
    row_scope,
)
from recebiveis.operators.formatting import (
    REPORT_OUTPUT,
    append_totals_row,
    format_summary,
    format_totals_line,
    order_report,
)
from recebiveis.operators.joins import broadcast_if_small
from recebiveis.operators.lineage import materialize
from recebiveis.operators.prepare import REPORT_COLUMNS

REPORT_TITLE = "Relatório de Comissionamento por Cedente"
FILTERED_SUFFIX = " (Filtrado)"
CONFIDENTIAL_NOTE = "Nota: Este relatório contém informações confidenciais."
EXPORT_ROWS = 20


def scoped_rows(rows: DataFrame, group: str | None = ADMIN_GROUP, filters: ReportFilters = ReportFilters()) -> DataFrame:
    """The rows a user of ``group`` sees under ``filters``."""
    return row_scope(filter_chain(rows, filters), group)


def report_from_rows(rows: DataFrame, keys=SUMMARY_KEYS) -> DataFrame:
    """Formatted lines plus TOTAL (with an ``is_total`` flag), from one aggregate.

    The per-key partials keep null-key groups; the lines drop them and the
    TOTAL re-aggregates all of them.  The partials (one row per key) are
    computed once and checkpointed, so the rows are scanned and shuffled once.
    """
    return report_from_rows_partials(materialize(partial_measures(rows, keys)), keys)


def commission_report(
    rows: DataFrame, group: str | None = ADMIN_GROUP, filters: ReportFilters = ReportFilters()
) -> DataFrame:
    """The report for one group: lines by key, TOTAL last."""
    return order_report(report_from_rows(scoped_rows(rows, group, filters))).select(*REPORT_OUTPUT)


def report_counts(
    rows: DataFrame, group: str | None = ADMIN_GROUP, filters: ReportFilters = ReportFilters()
) -> DataFrame:
    return _counts(scoped_rows(rows, group, filters))


def top_n_panels(
    rows: DataFrame, group: str | None = ADMIN_GROUP, filters: ReportFilters = ReportFilters(), n: int = 10
) -> DataFrame:
    return ranking.top_n_panels(scoped_rows(rows, group, filters), n)


def detail_export(
    rows: DataFrame, group: str | None = ADMIN_GROUP, filters: ReportFilters = ReportFilters(), n: int = EXPORT_ROWS
) -> DataFrame:
    """First ``n`` scoped detail rows in export formatting, then a TOTAL line.

    The TOTAL line is blank apart from its label, and only present when at
    least one row is shown.
    """
    head = materialize(ranking.head_rows(scoped_rows(rows, group, filters), n))  # for the lines and the TOTAL
    text = ["cedente", "gerente", "etapa"]
    body = head.select(
        "linha",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text],
        short_date(F.col("data")).alias("data"),
        *[brl_export(F.col(c)).alias(c) for c in ("prazo_medio", "valor_desagio", "valor_bruto")],
    )
    total = (
        head.agg(F.count(F.lit(1)).alias("shown"))
        .filter(F.col("shown") > 0)
        .select(
            (F.col("shown") + 1).cast("int").alias("linha"),
            F.lit("TOTAL").alias("cedente"),
            *[F.lit("").alias(c) for c in ("gerente", "etapa", "data", "prazo_medio", "valor_desagio", "valor_bruto")],
        )
    )
    return body.unionByName(total)


def export_manifest(
    rows: DataFrame,
    group: str | None = ADMIN_GROUP,
    filters: ReportFilters = ReportFilters(),
    heading: str = REPORT_TITLE,
    filtered: bool = False,
    generated_at: _dt.datetime | None = None,
    shown_rows: int = EXPORT_ROWS,
) -> DataFrame:
    """Title, generation time, detail row count and the truncation note."""
    count = scoped_rows(rows, group, filters).agg(F.count(F.lit(1)).cast("bigint").alias("n_linhas"))
    return manifest_from_count(count, heading, filtered, generated_at, shown_rows)


def manifest_from_count(
    count: DataFrame,
    heading: str = REPORT_TITLE,
    filtered: bool = False,
    generated_at: _dt.datetime | None = None,
    shown_rows: int = EXPORT_ROWS,
) -> DataFrame:
    """:func:`export_manifest` from a one-row ``n_linhas`` count of the detail rows."""
    generated_at = generated_at or _dt.datetime.now().replace(microsecond=0)
    title = heading + (FILTERED_SUFFIX if filtered else "")
    n = F.col("n_linhas")
    note = F.when(
        n > shown_rows,
        F.concat(
            F.lit(CONFIDENTIAL_NOTE + f" Apenas as primeiras {shown_rows} de "),
            n.cast("string"),
            F.lit(" linhas são mostradas no PDF."),
        ),
    ).otherwise(F.lit(CONFIDENTIAL_NOTE))
    return count.select(
        F.lit(title).alias("titulo"),
        timestamp_text(F.lit(generated_at).cast("timestamp_ntz")).alias("gerado_em"),
        "n_linhas",
        note.alias("nota"),
    )


def reports_for_groups(rows: DataFrame, groups: DataFrame | None = None, include_admin: bool = True) -> DataFrame:
    """Every group's report (lines and TOTAL) tagged with ``grupo``, in one job.

    ``groups`` holds the non-admin group names in column ``grupo``; when it
    is None, every distinct non-null manager of ``rows`` is a group (a
    manager whose rows all lack a date still gets its zero TOTAL).  Rows
    without a date are left out, as in the report's default period.
    """
    flagged = rows.withColumn("_dated", F.col("data").isNotNull())
    return reports_for_groups_from_partials(
        partial_measures(flagged, [*SUMMARY_KEYS, "_dated"]), groups, include_admin
    )


def reports_for_groups_from_partials(
    partials: DataFrame, groups: DataFrame | None = None, include_admin: bool = True
) -> DataFrame:
    """:func:`reports_for_groups` from partial measures per (client, manager, stage, has-a-date)."""
    keys = list(SUMMARY_KEYS)
    partials = materialize(partials)
    dated = partials.filter(F.col("_dated")).drop("_dated")
    lines = format_summary(lines_from_partials(dated, keys), keys)

    if groups is None:
        desk_names = partials.filter(F.col("gerente").isNotNull()).select(F.col("gerente").alias("grupo")).distinct()
    else:
        desk_names = broadcast_if_small(groups.select("grupo").filter(F.col("grupo").isNotNull()).distinct())
    desk_names = desk_names.filter(F.col("grupo") != F.lit(ADMIN_GROUP))

    desk_lines = lines.join(desk_names, lines["gerente"] == desk_names["grupo"], "inner").select(
        "grupo", *lines.columns
    )
    per_desk = totals_from_partials(dated.filter(F.col("gerente").isNotNull()), ["gerente"])
    desk_totals = desk_names.join(per_desk, desk_names["grupo"] == per_desk["gerente"], "left").select(
        "grupo",
        F.coalesce("total_desagio", F.lit(0).cast("decimal(28,2)")).alias("total_desagio"),
        F.coalesce("total_valor_operado", F.lit(0).cast("decimal(28,2)")).alias("total_valor_operado"),
        F.coalesce("prazo_medio_geral", F.lit(0.0)).alias("prazo_medio_geral"),
    )
    out = desk_lines.withColumn("is_total", F.lit(False)).unionByName(
        format_totals_line(desk_totals, keys, keep=["grupo"]).withColumn("is_total", F.lit(True))
    )
    if include_admin:
        admin = report_from_rows_partials(dated, keys).withColumn("grupo", F.lit(ADMIN_GROUP))
        out = out.unionByName(admin)
    return out.select("grupo", *REPORT_OUTPUT, "is_total")


def counts_from_partials(partials: DataFrame) -> DataFrame:
    """Caption counts from partial measures per (client, manager, stage)."""
    return partials.agg(
        F.count(F.when(F.col("_complete"), F.lit(1))).cast("bigint").alias("n_groups"),
        F.count_distinct("cedente").cast("bigint").alias("n_clients"),
    )


def panels_from_partials(partials: DataFrame, n: int = 10) -> DataFrame:
    """Ranking panels from partial measures per (client, manager, stage)."""
    as_rows = partials.select("cedente", "gerente", "etapa", F.col("s_bruto").alias("valor_bruto"))
    return ranking.top_n_panels(as_rows, n)


def report_from_rows_partials(partials: DataFrame, keys) -> DataFrame:
    """Formatted lines plus TOTAL; neither has a term if the partials have none."""
    lines = format_summary(lines_from_partials(partials, keys), keys)
    totals = totals_from_partials(partials)
    if "s_ponderado" not in partials.columns:
        totals = totals.drop("prazo_medio_geral")
    return append_totals_row(lines, format_totals_line(totals, keys))


def resolve_user_group(entitlements: DataFrame, username: str) -> DataFrame:
    """One row with the group of ``username``; unknown or null means ``SEM_GRUPO``."""
    return (
        entitlements.filter(F.col("username") == F.lit(username))
        .agg(F.max("user_group").alias("user_group"))
        .select(F.coalesce("user_group", F.lit(resolve_group(None))).alias("user_group"))
    )


__all__ = [
    "REPORT_COLUMNS",
    "commission_report",
    "detail_export",
    "export_manifest",
    "report_counts",
    "reports_for_groups",
    "scoped_rows",
    "top_n_panels",
]
