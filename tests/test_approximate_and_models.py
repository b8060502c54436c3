"""Jobs without a SQL statement of their result, checked against brute force.

The brute-force versions run in pandas on the same test tables (small enough
to hold in memory here); the Spark jobs must stay within their stated bounds.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from recebiveis.jobs.reports import load_working_rows
from recebiveis.operators import entities, models
from tests.conftest import folder


def operations_pdf(tables: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder(tables)}/fato_operacoes.parquet")


def _union_find_components(pairs: list[tuple[str, str]], ids: set[str]) -> dict[str, str]:
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name: dict[str, str] = {}
    for i, name in pairs:
        if name in by_name:
            a, b = find(i), find(by_name[name])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_name[name] = i
    roots: dict[str, list[str]] = {}
    for i in ids:
        roots.setdefault(find(i), []).append(i)
    return {i: min(members) for members in roots.values() for i in members}


def test_entity_resolution_follows_long_chains(spark):
    # A made-up chain id0 - name0 - id1 - name1 - ... needs many rounds.
    rows = []
    for i in range(12):
        rows.append((f"{i:02d}", f"n{i}"))
        rows.append((f"{i + 1:02d}", f"n{i}"))
    rows.append(("99", "alone"))
    ops = spark.createDataFrame(rows, "cpf_cnpj_cedente string, cedente string")
    got = {r.id: (r.entidade, r.n_ids) for r in entities.client_entity_resolution(ops).collect()}
    assert all(got[f"{i:02d}"] == ("00", 13) for i in range(13))
    assert got["99"] == ("99", 1)


def test_forecast_recovers_an_exact_trend(spark):
    # Made-up monthly operations: a straight line, and a desk idle in the last month.
    rows = [("D1", dt.datetime(2023, month, 10), D(str(950 + 50 * month))) for month in range(1, 13)]
    rows.append(("D2", dt.datetime(2023, 11, 3), D("30")))
    df = spark.createDataFrame(rows, "gerente string, data timestamp_ntz, valor_bruto decimal(18,2)")
    trend = models.gross_value_forecast(df, horizon=2, method="tendencia_linear").collect()
    got = {(r.gerente, r.mes): r.valor_previsto for r in trend}
    assert set(got) == {(desk, month) for desk in ("D1", "D2") for month in ("2024-01", "2024-02")}
    assert got["D1", "2024-01"] == pytest.approx(1600.0) and got["D1", "2024-02"] == pytest.approx(1650.0)
    assert got["D2", "2024-01"] == pytest.approx(-30.0)
    level = {(r.gerente, r.mes): r for r in models.gross_value_forecast(df, horizon=2).collect()}
    weights = [0.5 ** (age / 12) for age in range(11, -1, -1)]
    mean = sum(w * (950 + 50 * m) for m, w in enumerate(weights, 1)) / sum(weights)
    assert level["D1", "2024-01"].valor_previsto == pytest.approx(mean)
    assert level["D2", "2024-02"].valor_previsto == pytest.approx(30 * weights[-2] / sum(weights[-2:]))


def test_forecast_beats_last_value_on_held_out_quarters(spark):
    rows = load_working_rows(spark, folder("sf0.01")).filter("data IS NOT NULL AND gerente IS NOT NULL")
    months = rows.groupBy("gerente", F.trunc("data", "month").alias("mes_ini")).agg(F.sum("valor_bruto").alias("valor"))
    table = months.toPandas().astype({"valor": float})
    table["mes"] = table["mes_ini"].astype(str).str[:7]
    model_error = naive_error = 0.0
    for cutoff in ("2023-04", "2023-10", "2024-04"):
        history = months.filter(F.date_format("mes_ini", "yyyy-MM") < cutoff)
        known = table[table["mes"] < cutoff].sort_values("mes").groupby("gerente").tail(1).set_index("gerente")["valor"]
        actual = table.set_index(["gerente", "mes"])["valor"].to_dict()
        for row in models.forecast_from_monthly(history).collect():
            if (row.gerente, row.mes) in actual:
                model_error += abs(row.valor_previsto - actual[row.gerente, row.mes])
                naive_error += abs(known[row.gerente] - actual[row.gerente, row.mes])
    assert 0 < model_error < naive_error


def test_anomaly_flags_score_every_operation(spark):
    # Made-up operations: ordinary ones, one with an outlying value, and one without client, stage and date.
    base = dt.datetime(2024, 1, 1)
    rows = [
        (i, base, "C", "X", "PAGO", base, D("30"), D(str(10 + i % 3)), D(str(1000 + 10 * i)))
        for i in range(40)
    ]
    rows.append((99, base, "NEW", "X", "PAGO", base, D("30"), D("10"), D("90000")))
    rows.append((100, base, None, None, None, None, None, None, None))
    df = spark.createDataFrame(
        rows,
        "id_operacao long, carregado_em timestamp_ntz, cedente string, gerente string, etapa string, "
        "data timestamp_ntz, prazo_medio decimal(9,2), valor_desagio decimal(18,2), valor_bruto decimal(18,2)",
    )
    got = {r.id_operacao: r for r in models.operation_anomaly_flags(df).collect()}
    assert len(got) == len(rows)
    assert got[99].anomala and "valor_bruto" in got[99].motivos
    assert [i for i in got if got[i].anomala] == [99]
    assert got[0].z_prazo is None and got[100].z_valor_bruto is None
