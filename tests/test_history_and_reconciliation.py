"""Stored months, earlier states and reconciliation, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recebiveis.jobs import reports, working
from recebiveis.operators.filters import DateFilter, ReportFilters, filter_date_range
from recebiveis.operators.history import month_close_restatement, state_as_of
from recebiveis.operators.reconcile import orphan_manager_candidates, report_value_bridge
from recebiveis.session import new_run_path
from recebiveis.sources.monthly import OPEN_FILES, monthly_operations, read_monthly, write_monthly
from recebiveis.sources.schemas import CLIENT_MANAGERS, MANAGER_ALIASES, OPERATIONS
from tests.conftest import assert_same_rows, folder


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def operation(number, tax_id, client, date, value, loaded, stage="PAGO"):
    return (number, tax_id, client, stage, date, Decimal(10), Decimal(1), value and Decimal(value), None, at(loaded))


@pytest.fixture(scope="module")
def tables(spark):
    def make(operations, clients):
        return (
            spark.createDataFrame(operations, OPERATIONS),
            spark.createDataFrame(clients, CLIENT_MANAGERS),
            spark.createDataFrame([("*MESA - CAMPINAS ***", "CAMPINAS")], MANAGER_ALIASES),
        )

    return make


def partition_filters(df) -> str:
    plan = df._jdf.queryExecution().toString()
    return plan[plan.index("PartitionFilters: [") :].split("]")[0]


def test_a_period_reads_only_its_months(spark):
    rows = monthly_operations(spark, folder("odd"))
    months = DateFilter("range", dt.date(2022, 3, 5), dt.date(2022, 4, 2))
    kept = filter_date_range(rows, months)
    assert "2022-03" in partition_filters(kept) and "2022-04" in partition_filters(kept)
    assert "2023-01" in partition_filters(working.filter_date_range(spark, folder("odd")))
    partials = reports.load_partials(spark, folder("odd"), filters=ReportFilters(months))
    assert "2022-03" in partition_filters(partials)


def test_stored_months_are_found_again_until_the_landing_changes(spark, tables, tmp_path):
    first, _, _ = tables([operation(1, "1", "Alfa", "2024-01-10", 5, "2024-01-11")], [])
    first.write.parquet(f"{tmp_path}/fato_operacoes.parquet")
    written = monthly_operations(spark, str(tmp_path)).inputFiles()
    assert monthly_operations(spark, str(tmp_path)).inputFiles() == written
    first.write.mode("append").parquet(f"{tmp_path}/fato_operacoes.parquet")
    assert monthly_operations(spark, str(tmp_path)).count() == 2


def test_operations_without_a_date_are_stored_too(spark, tables):
    rows, _, _ = tables([operation(1, "1", "Alfa", "N/D", 5, "2024-01-11"), operation(2, "1", "Alfa", None, 5, "2024-01-11")], [])
    path = new_run_path(spark, "months")
    write_monthly(rows, path)
    assert [(row["data"], row["mes_operacao"]) for row in read_monthly(spark, path).collect()] == [(None, None)] * 2


def test_months_are_written_without_moving_or_sorting_rows(spark, tables, monkeypatch):
    rows, _, _ = tables([operation(at, "1", "Alfa", f"2024-{at:02d}-10", 5, "2024-12-11") for at in range(1, 13)], [])
    moved = []
    monkeypatch.setattr(type(rows), "repartitionByRange", lambda self, *columns: moved.append(columns) or self)
    before = spark.conf.get(OPEN_FILES)
    path = new_run_path(spark, "months")
    write_monthly(rows, path)
    assert not moved and spark.conf.get(OPEN_FILES) == before
    assert read_monthly(spark, path).select("mes_operacao").distinct().count() == 12


MONTHS = [
    operation(1, "1", "Alfa", "2024-01-10", 100, "2024-01-11"),
    operation(1, "1", "Alfa", "2024-01-10", 70, "2024-02-03"),  # corrected after the close
    operation(2, "1", "Alfa", "2024-01-31", 30, "2024-02-01"),  # loaded at the very instant of the close
    operation(3, "1", "Alfa", "2024-01-05", 9, "2024-01-06"),
    operation(3, "1", "Alfa", "2024-02-05", 9, "2024-02-06"),  # moved to another month
    operation(4, "9", "Beta", "2024-01-05", 5, "2024-01-06"),  # no desk
]


def test_months_are_compared_with_their_close(tables):
    found = month_close_restatement(*tables([*MONTHS, MONTHS[0]], [("1", "*mesa - campinas *** "), ("2", "X")])).collect()
    assert_same_rows(
        [tuple(row) for row in found],
        [
            ("CAMPINAS", "2024-01", 2, Decimal("109.00"), 2, Decimal("100.00"), Decimal("-9.00")),
            ("CAMPINAS", "2024-02", 1, Decimal("9.00"), 1, Decimal("9.00"), Decimal("0.00")),
        ],
    )


def test_later_rows_leave_closed_figures_alone(tables):
    clients = [("1", "X")]
    later = [operation(n, "1", "Alfa", "2024-01-20", 1000, "2024-06-01") for n in (1, 2, 50)]
    before, after = (month_close_restatement(*tables(rows, clients)).filter("mes = '2024-01'").first() for rows in (MONTHS, MONTHS + later))
    assert before["valor_fechamento"] == after["valor_fechamento"] and before["n_fechamento"] == after["n_fechamento"]
    assert after["n_atual"] == 3


def test_a_state_holds_one_version_of_each_operation(tables):
    rows, _, _ = tables(MONTHS, [])
    state = state_as_of(rows, F.lit(at("2024-02-02")))
    assert sorted((row["id_operacao"], row["valor_bruto"]) for row in state.collect()) == [(1, 100), (2, 30), (3, 9), (4, 5)]


def test_the_bridge_leads_from_operations_to_lines(tables):
    rows = [
        operation(1, "1", "Alfa", "2024-01-10", 100, "2024-01-11"),
        operation(1, "1", "Alfa", "2024-01-10", 70, "2024-01-12"),
        operation(1, "1", "Alfa", "2024-01-10", 70, "2024-01-12"),
        operation(2, "1", "Alfa", "N/D", 8, "2024-01-12"),
        operation(3, "9", "Beta", "2024-01-10", 3, "2024-01-12"),
    ]
    operations, clients, _ = tables(rows, [("1", "CAMPINAS"), ("1", None), (None, "X")])
    found = {row["componente"]: (row["n_linhas"], int(row["valor_bruto"])) for row in report_value_bridge(operations, clients).collect()}
    assert found == {
        "operacoes_atuais": (3, 81),
        "versoes_antigas": (1, 100),
        "repeticoes": (1, 70),
        "duplicacao_dimensao": (4, 248),
        "sem_data": (-2, -16),
        "total_relatorio": (7, 483),
        "chave_nula": (-4, -243),
        "soma_linhas": (3, 240),
    }
    assert [row["n_linhas"] for row in report_value_bridge(operations.limit(0), clients).collect()] == [0] * 8


def test_orphans_get_desks_by_document_then_by_name(tables):
    rows = [
        operation(1, "12.3", "Alfa", "N/D", 1, "2024-01-11"),
        operation(2, "777", " beta  SA", "N/D", 2, "2024-01-11"),
        operation(3, "5", "Beta SA", "N/D", 4, "2024-01-11"),
        operation(4, None, None, "N/D", None, "2024-01-11"),
        operation(5, "--", " ", "N/D", 3, "2024-01-11"),
    ]
    clients = [("123", "B"), ("123 ", "A"), ("5", "*MESA - CAMPINAS ***"), ("--x", "C"), (None, "D")]
    found = orphan_manager_candidates(*tables(rows, clients)).collect()
    assert {(r["cpf_cnpj_cedente"], r["cedente"], tuple(r["gerentes"]), r["base"]) for r in found} == {
        ("12.3", "Alfa", ("A", "B"), "documento"),
        ("777", " beta  SA", ("CAMPINAS",), "nome"),
        (None, None, (), None),
        ("--", " ", (), None),
    }
