"""Portfolio views per account-manager desk.

Inputs are W rows with a date and a manager.  Each view is finished from
partial measures per desk and one more key (client, stage or month), so it
can start either from W's rows or from partials aggregated below the
dimension join (:mod:`recebiveis.operators.pushdown`); both give the same
table.  Desk totals used as denominators come from a second, much smaller
aggregation joined back, rather than from a window over every client of a
desk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.dates import month_label
from recebiveis.operators.aggregate import MONEY, partial_measures, plain_mean, weighted_term
from recebiveis.operators.lineage import materialize
from recebiveis.operators.ranking import top_n_per_group


def desk_rows(rows: DataFrame, *also_not_null: str) -> DataFrame:
    cond = F.col("data").isNotNull() & F.col("gerente").isNotNull()
    for c in also_not_null:
        cond = cond & F.col(c).isNotNull()
    return rows.filter(cond)


def _present(partials: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        k = F.col(c).isNotNull()
        cond = k if cond is None else cond & k
    return partials.filter(cond)


def _money(col: str) -> F.Column:
    return F.coalesce(F.col(col), F.lit(0)).cast(MONEY)


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("mes", month_label(F.col("data"))).withColumn("mes_ini", F.trunc(F.col("data"), "month"))


# --- from partial measures -------------------------------------------------


def top_clients_from_partials(partials: DataFrame, n: int = 5) -> DataFrame:
    totals = _present(partials, "gerente", "cedente").select("gerente", "cedente", _money("s_bruto").alias("valor_operado"))
    return top_n_per_group(totals, ["gerente"], "cedente", "valor_operado", n).select(
        "gerente", "cedente", "valor_operado", "posicao"
    )


def monthly_totals_from_partials(partials: DataFrame) -> DataFrame:
    """``partials`` per (gerente, mes)."""
    return _present(partials, "gerente", "mes").select(
        "gerente",
        "mes",
        F.col("n_linhas").cast("bigint").alias("n_linhas"),
        _money("s_desagio").alias("total_desagio"),
        _money("s_bruto").alias("total_valor_operado"),
        weighted_term(F.col("s_ponderado"), F.col("s_bruto")).alias("prazo_medio_geral"),
    )


def monthly_change_from_partials(partials: DataFrame) -> DataFrame:
    """``partials`` per (gerente, mes_ini): gross value against the month just before."""
    monthly = materialize(
        _present(partials, "gerente", "mes_ini").select(
            "gerente", F.col("mes_ini").alias("_m"), _money("s_bruto").alias("valor_operado")
        )
    )
    previous = monthly.select(
        "gerente", F.add_months(F.col("_m"), 1).alias("_m"), F.col("valor_operado").alias("valor_anterior")
    )
    joined = monthly.join(previous, ["gerente", "_m"], "left")
    change = F.when(
        F.col("valor_anterior") > 0,
        (F.col("valor_operado").cast("double") - F.col("valor_anterior").cast("double"))
        / F.col("valor_anterior").cast("double"),
    )
    return joined.select(
        "gerente",
        F.date_format("_m", "yyyy-MM").alias("mes"),
        "valor_operado",
        "valor_anterior",
        change.cast("double").alias("variacao"),
    )


def _desk_share(detail: DataFrame) -> DataFrame:
    detail = materialize(detail)
    per_desk = detail.groupBy("gerente").agg(
        F.sum("n_linhas").alias("_desk_n"), F.sum("valor_operado").alias("_desk_v")
    )
    return detail.join(per_desk, "gerente")


def client_share_from_partials(partials: DataFrame) -> DataFrame:
    """``partials`` per (gerente, cedente)."""
    detail = _present(partials, "gerente", "cedente").select(
        "gerente", "cedente", "n_linhas", _money("s_bruto").alias("valor_operado")
    )
    joined = _desk_share(detail)
    return joined.select(
        "gerente",
        "cedente",
        "valor_operado",
        F.col("_desk_v").cast(MONEY).alias("total_gerente"),
        F.when(F.col("_desk_v") > 0, F.col("valor_operado").cast("double") / F.col("_desk_v").cast("double"))
        .cast("double")
        .alias("participacao"),
    )


def stage_mix_from_partials(partials: DataFrame) -> DataFrame:
    """``partials`` per (gerente, etapa)."""
    detail = _present(partials, "gerente", "etapa").select(
        "gerente", "etapa", F.col("n_linhas").cast("bigint").alias("n_linhas"), _money("s_bruto").alias("valor_operado")
    )
    joined = _desk_share(detail)
    return joined.select(
        "gerente",
        "etapa",
        "n_linhas",
        "valor_operado",
        (F.col("n_linhas").cast("double") / F.col("_desk_n").cast("double")).alias("share_linhas"),
        F.when(F.col("_desk_v") > 0, F.col("valor_operado").cast("double") / F.col("_desk_v").cast("double"))
        .cast("double")
        .alias("share_valor"),
    )


def weighted_term_from_partials(partials: DataFrame) -> DataFrame:
    """``partials`` per gerente."""
    return _present(partials, "gerente").select(
        "gerente",
        weighted_term(F.col("s_ponderado"), F.col("s_bruto")).alias("prazo_ponderado"),
        plain_mean(F.col("s_prazo"), F.col("n_prazo")).alias("prazo_simples"),
        (F.col("n_linhas") - F.col("n_prazo")).cast("bigint").alias("n_sem_prazo"),
    )


def client_churn_from_partials(partials: DataFrame) -> DataFrame:
    """Per desk and month: active clients, new ones, and ones lost since the month before.

    ``partials`` per (gerente, cedente, mes_ini).  A client is active in a
    month when it has rows then; new when it was not active the calendar
    month before; lost in a month when it was active the month before and is
    not now.  A month appears when the desk has rows in it or in the month
    before.
    """
    active = materialize(
        _present(partials, "gerente", "cedente", "mes_ini").select("gerente", "cedente", F.col("mes_ini").alias("_m")).distinct()
    )
    before = active.select("gerente", "cedente", F.add_months("_m", 1).alias("_m")).withColumn("_was", F.lit(True))
    now = active.withColumn("_is", F.lit(True))
    # Nothing is known about the month after the data's last one.
    end = active.agg(F.max("_m")).first()[0]
    both = now.join(before, ["gerente", "cedente", "_m"], "full_outer").filter(F.col("_m") <= F.lit(end))
    return both.groupBy("gerente", "_m").agg(
        F.count(F.when(F.col("_is"), F.lit(1))).cast("bigint").alias("n_clientes"),
        F.count(F.when(F.col("_is") & F.col("_was").isNull(), F.lit(1))).cast("bigint").alias("novos"),
        F.count(F.when(F.col("_was") & F.col("_is").isNull(), F.lit(1))).cast("bigint").alias("perdidos"),
    ).select("gerente", F.date_format("_m", "yyyy-MM").alias("mes"), "n_clientes", "novos", "perdidos")


# --- from W's rows ------------------------------------------------------------


def top_clients_per_manager(rows: DataFrame, n: int = 5) -> DataFrame:
    return top_clients_from_partials(partial_measures(desk_rows(rows, "cedente"), ["gerente", "cedente"]), n)


def manager_monthly_totals(rows: DataFrame) -> DataFrame:
    return monthly_totals_from_partials(partial_measures(_with_month(desk_rows(rows)), ["gerente", "mes"]))


def monthly_change_by_manager(rows: DataFrame) -> DataFrame:
    return monthly_change_from_partials(partial_measures(_with_month(desk_rows(rows)), ["gerente", "mes_ini"]))


def client_share_of_manager(rows: DataFrame) -> DataFrame:
    return client_share_from_partials(partial_measures(desk_rows(rows, "cedente"), ["gerente", "cedente"]))


def stage_mix_by_manager(rows: DataFrame) -> DataFrame:
    return stage_mix_from_partials(partial_measures(desk_rows(rows, "etapa"), ["gerente", "etapa"]))


def weighted_term_by_manager(rows: DataFrame) -> DataFrame:
    return weighted_term_from_partials(partial_measures(desk_rows(rows), ["gerente"]))


def client_churn_by_manager(rows: DataFrame) -> DataFrame:
    return client_churn_from_partials(
        partial_measures(_with_month(desk_rows(rows, "cedente")), ["gerente", "cedente", "mes_ini"])
    )
