"""Small statistical models fitted with distributed aggregates.

* Discount rate against term per stage: ordinary least squares from the
  ``regr_*`` aggregates (one pass, partial aggregation per stage).
* Monthly gross value forecast per desk, from its whole dense monthly history
  (months without operations count as 0): a mean whose weights halve with
  every year of age, or a least-squares line with ``method="tendencia_linear"``.
* Operation anomaly flags: robust z-scores on a log scale against the median
  and quartiles of the client and stage, drawn towards those of the stage the
  fewer operations the client has there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.dates import month_label
from recebiveis.operators.lineage import materialize

FORECAST_HORIZON = 3
HALF_LIFE_MONTHS = 12
ANOMALY_Z = 5.0
STAGE_ROWS = 20.0  # what a stage's own figures count for, in operations
QUARTILE_SIGMAS = 1.349  # distance of the quartiles of a normal distribution
QUANTILE_ACCURACY = 10_000


def discount_rate_model(operations: DataFrame) -> DataFrame:
    rows = operations.filter(
        F.col("etapa").isNotNull()
        & F.col("prazo_medio").isNotNull()
        & F.col("valor_desagio").isNotNull()
        & F.col("valor_bruto").isNotNull()
        & (F.col("valor_bruto") > 0)
    ).select(
        "etapa",
        F.col("prazo_medio").cast("double").alias("x"),
        (F.col("valor_desagio").cast("double") / F.col("valor_bruto").cast("double")).alias("y"),
    )
    fitted = rows.groupBy("etapa").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("x").alias("_nx"),
        F.regr_intercept("y", "x").alias("intercepto"),
        F.regr_slope("y", "x").alias("inclinacao"),
        F.regr_r2("y", "x").alias("_r2"),
        F.min("y").alias("_ymin"),
        F.max("y").alias("_ymax"),
    )
    return fitted.filter((F.col("n") >= 2) & (F.col("_nx") > 1)).select(
        "etapa",
        F.col("n").cast("bigint").alias("n"),
        "intercepto",
        "inclinacao",
        F.when(F.col("_ymin") == F.col("_ymax"), F.lit(None).cast("double")).otherwise(F.col("_r2")).alias("r2"),
    )


def _month_index(month_start) -> F.Column:
    return (F.year(month_start) * 12 + F.month(month_start) - 1).cast("int")


def gross_value_forecast(rows: DataFrame, horizon: int = FORECAST_HORIZON, method: str = "media_movel") -> DataFrame:
    """Forecast of monthly gross value per desk for the ``horizon`` months after its last."""
    monthly = (
        rows.filter(F.col("data").isNotNull() & F.col("gerente").isNotNull())
        .groupBy("gerente", F.trunc(F.col("data"), "month").alias("mes_ini"))
        .agg(F.sum("valor_bruto").alias("valor"))
    )
    return forecast_from_monthly(monthly, horizon, method)


def forecast_from_monthly(
    monthly: DataFrame, horizon: int = FORECAST_HORIZON, method: str = "media_movel"
) -> DataFrame:
    """:func:`gross_value_forecast` from gross value per (gerente, mes_ini).

    Every desk is forecast for the months after the last one of all desks.
    ``media_movel`` is the desk's weighted mean; ``tendencia_linear`` extends a
    least-squares line (one month alone gives a level line).
    """
    if method not in ("media_movel", "tendencia_linear"):
        raise ValueError(f"unknown forecast method {method!r}")
    monthly = materialize(monthly.filter(F.col("gerente").isNotNull() & F.col("mes_ini").isNotNull()))
    end = monthly.agg(F.max("mes_ini")).first()[0]
    spans = monthly.groupBy("gerente").agg(F.min("mes_ini").alias("_first"))
    last = F.lit(end).cast(monthly.schema["mes_ini"].dataType)
    grid = spans.select("gerente", F.explode(F.sequence("_first", last, F.expr("INTERVAL 1 MONTH"))).alias("mes_ini"))
    dense = grid.join(monthly, ["gerente", "mes_ini"], "left").select(
        "gerente",
        _month_index(F.col("mes_ini")).alias("t"),
        F.coalesce(F.col("valor"), F.lit(0)).cast("double").alias("v"),
    )
    weight = F.pow(F.lit(0.5), (_month_index(last) - F.col("t")) / HALF_LIFE_MONTHS)
    fit = dense.groupBy("gerente").agg(
        F.count(F.lit(1)).alias("n_meses"),
        F.max("t").alias("t_last"),
        (F.sum(F.col("v") * weight) / F.sum(weight)).alias("nivel"),
        F.regr_slope("v", "t").alias("slope"),
        F.regr_intercept("v", "t").alias("intercept"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("passo"))
    t_future = F.col("t_last") + F.col("passo")
    trend = F.coalesce(F.col("intercept") + F.col("slope") * t_future, F.col("nivel"))
    forecast, label = (F.col("nivel") if method == "media_movel" else trend), F.lit(method)
    month = F.make_date((t_future / 12).cast("int"), (t_future % 12 + 1).cast("int"), F.lit(1))
    return ahead.select(
        "gerente",
        month_label(month).alias("mes"),
        F.col("passo").cast("int").alias("passo"),
        forecast.cast("double").alias("valor_previsto"),
        label.alias("metodo"),
        F.col("n_meses").cast("bigint").alias("n_meses"),
    )


def operation_anomaly_flags(rows: DataFrame) -> DataFrame:
    """Every operation with robust z-scores against its client and stage.

    ``rows`` is W carrying ``id_operacao`` and ``carregado_em``.  Discount rate,
    term and gross value are scored on a log scale; a measure is unusual when
    its score exceeds ``ANOMALY_Z`` either way.  A missing measure, or one that
    never varies, has no score.  Rows without a client, stage or date are scored
    as well; those without a client form one client.
    """
    value, term = F.col("valor_bruto").cast("double"), F.col("prazo_medio").cast("double")
    measures = {
        "taxa": F.when(value > 0, F.col("valor_desagio").cast("double") / value * 1000),
        "prazo": term,
        "valor": value,
    }
    logs = {name: F.signum(one) * F.log1p(F.abs(one)) for name, one in measures.items()}
    # Stored, as the norms of stages and clients and the scores all read it.
    base = materialize(rows.select(
        "id_operacao", "carregado_em", "cedente", "gerente", "etapa",
        F.coalesce("cedente", F.lit("")).alias("_c"), F.coalesce("etapa", F.lit("")).alias("_e"),
        *[one.alias(name) for name, one in logs.items()],
    ))

    def quartiles(prefix: str) -> list:
        return [
            F.percentile_approx(name, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), QUANTILE_ACCURACY).alias(prefix + name)
            for name in measures
        ]

    stages = base.groupBy("_e").agg(*quartiles("_stage_"))
    clients = base.groupBy("_c", "_e").agg(F.count(F.lit(1)).alias("_n"), *quartiles("_own_")).join(stages, "_e")

    def blended(own, stage):
        return (F.coalesce(own, stage) * F.col("_n") + stage * STAGE_ROWS) / (F.col("_n") + STAGE_ROWS)

    norms = clients.select(
        "_c", "_e",
        *[blended(F.col(f"_own_{m}")[1], F.col(f"_stage_{m}")[1]).alias(f"_mid_{m}") for m in measures],
        *[
            blended(*(F.col(p + m)[2] - F.col(p + m)[0] for p in ("_own_", "_stage_"))).alias(f"_wide_{m}")
            for m in measures
        ],
    )
    scored = base.join(norms, ["_c", "_e"])
    zs = {
        m: F.when(F.col(f"_wide_{m}") > 0, QUARTILE_SIGMAS * (F.col(m) - F.col(f"_mid_{m}")) / F.col(f"_wide_{m}"))
        for m in measures
    }
    labels = {"taxa": "desagio", "prazo": "prazo", "valor": "valor_bruto"}
    reasons = F.array_compact(F.array(*[F.when(F.abs(zs[m]) > ANOMALY_Z, F.lit(labels[m])) for m in measures]))
    return scored.select(
        "id_operacao",
        "carregado_em",
        "cedente",
        "gerente",
        "etapa",
        zs["taxa"].alias("z_desagio"),
        zs["prazo"].alias("z_prazo"),
        zs["valor"].alias("z_valor_bruto"),
        reasons.alias("motivos"),
        (F.size(reasons) > 0).alias("anomala"),
    )
