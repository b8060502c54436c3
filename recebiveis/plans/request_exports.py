"""The exports of all logged requests at once: their first detail rows, and their headers and footers.

An export shows the first rows of what its request keeps.  The first rows of a
request are among the first rows of the cells that it is made of
(:mod:`recebiveis.plans.request_cells`), so each request chooses from a bounded
number of rows, however many it keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.functions.formatting import brl_export, short_date, timestamp_text
from recebiveis.operators.aggregate import SUMMARY_KEYS
from recebiveis.operators.lineage import materialize
from recebiveis.plans.report import CONFIDENTIAL_NOTE, EXPORT_ROWS, FILTERED_SUFFIX, REPORT_TITLE
from recebiveis.plans.request_cells import CELL, asked_cells, cells
from recebiveis.plans.requests import first_equals, request_totals, resolved_requests, visible_managers, with_equals

TEXT = list(SUMMARY_KEYS)
AMOUNTS = ["prazo_medio", "valor_desagio", "valor_bruto"]
EXPORT_COLUMNS = ["pedido_id", "linha", *TEXT, "data", *AMOUNTS]


def _nulls_last(*names: str) -> list[Column]:
    return [F.col(name).asc_nulls_last() for name in names]


def _first(rows: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group; Spark limits groups before the shuffle, too."""
    place = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("linha", place).filter(F.col("linha") <= n)


def request_details(requests: DataFrame, entitlements: DataFrame, rows: DataFrame, shown: int = EXPORT_ROWS) -> DataFrame:
    """Each request's first ``shown`` rows of W in export formatting and a TOTAL line; none if it keeps no row."""
    order = _nulls_last(*TEXT, "data", *AMOUNTS)
    asked = with_equals(resolved_requests(requests, entitlements))
    first_rows = cells(
        rows.select(*TEXT, "data", *AMOUNTS, F.to_date("data").alias("dia")),
        requests,
        lambda parts: _first(parts, CELL, order, shown).drop("linha"),
    )
    choices = asked_cells(first_equals(asked), visible_managers()).join(first_rows, CELL)
    head = _first(choices, ["pedido_id"], order, shown).drop(*CELL).withColumnRenamed("pedido_id", "igual_a")
    head = materialize(head.join(asked.select("pedido_id", "igual_a"), "igual_a"))

    lines = head.select(
        "pedido_id",
        "linha",
        *[F.coalesce(F.col(name), F.lit("")).alias(name) for name in TEXT],
        short_date(F.col("data")).alias("data"),
        *[brl_export(F.col(name)).alias(name) for name in AMOUNTS],
    )
    totals = head.groupBy("pedido_id").agg((F.max("linha") + 1).alias("linha"), F.lit("TOTAL").alias("cedente"))
    blank = [F.lit("").alias(name) for name in EXPORT_COLUMNS if name not in totals.columns]
    return lines.unionByName(totals.select("*", *blank)).select(*EXPORT_COLUMNS)


def request_manifests(
    requests: DataFrame, entitlements: DataFrame, rows: DataFrame, heading: str = REPORT_TITLE, shown: int = EXPORT_ROWS
) -> DataFrame:
    """Each request's title with its filter mark, generation time, row count and note."""
    counts = request_totals(requests, entitlements, rows).select("pedido_id", "n_linhas")
    period = F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull()
    chosen = [F.size(name) > 0 for name in ("cedentes", "gerentes", "etapas")]
    filtered = period | chosen[0] | chosen[1] | chosen[2]
    cut = F.format_string(f" Apenas as primeiras {shown} de %d linhas são mostradas no PDF.", "n_linhas")
    return requests.join(counts, "pedido_id").select(
        "pedido_id",
        F.concat(F.lit(heading), F.when(filtered, FILTERED_SUFFIX).otherwise("")).alias("titulo"),
        filtered.alias("filtrado"),
        timestamp_text(F.col("pedido_em")).alias("gerado_em"),
        "n_linhas",
        F.concat(F.lit(CONFIDENTIAL_NOTE), F.when(F.col("n_linhas") > shown, cut).otherwise("")).alias("nota"),
    )
