"""Hand-derived results on an eight-row set of operations.

All names, tax ids and amounts below are made up for the test.  The rows
exercise an alias hit, both ends of a range, all-null measures, a repeated
dimension key, an unmatched key, a bad date, null keys with a negative value
and a null manager.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from recebiveis.operators import aggregate, facets, filters, ranking
from recebiveis.operators.filters import DateFilter, ReportFilters
from recebiveis.operators.prepare import join_client_manager, working_rows
from recebiveis.plans import report
from recebiveis.plans.users import totals_per_user
from recebiveis.sources import schemas

OPS = [
    (1, "001", "Alfa", "PAGO", "2024-01-10 00:00:00", D("10"), D("10.00"), D("1000.00")),
    (2, "001", "Alfa", "PAGO", "2024-01-31 23:59:59", D("40"), D("90.00"), D("3000.00")),
    (3, "002", "Beta", "ABERTO", "2024-02-01 00:00:00", None, None, D("2000.00")),
    (4, "003", "Gama", "PAGO", "2024-01-15 00:00:00", D("20"), D("5.00"), D("500.00")),
    (5, "999", "Delta", "PAGO", "2024-01-20 00:00:00", D("30"), D("25.00"), D("1000.00")),
    (6, "001", "Alfa", "PAGO", "not a date", D("60"), D("1.00"), D("100.00")),
    (7, None, "Epsilon", None, "2024-01-05 00:00:00", D("5"), D("0.00"), D("-250.00")),
    (8, "004", "Zeta", "ABERTO", "2024-01-25 00:00:00", D("15"), D("2.50"), D("250.00")),
]
DIM = [("001", " *desk - north *** "), ("002", "South "), ("003", "NORTH"), ("003", "EAST"), ("004", None), (None, "GHOST")]
ALIASES = [("*DESK - NORTH ***", "NORTH")]
ENTITLEMENTS = [("u1", "ADM"), ("u2", "NORTH"), ("u3", None)]


@pytest.fixture(scope="module")
def tables(spark):
    loaded = dt.datetime(2024, 3, 1)
    ops = spark.createDataFrame(
        [(i, k, c, e, d, p, vd, vb, None, loaded) for (i, k, c, e, d, p, vd, vb) in OPS], schemas.OPERATIONS
    )
    dim = spark.createDataFrame(DIM, schemas.CLIENT_MANAGERS)
    aliases = spark.createDataFrame(ALIASES, schemas.MANAGER_ALIASES)
    ents = spark.createDataFrame(ENTITLEMENTS, schemas.ENTITLEMENTS)
    return ops, dim, aliases, ents


@pytest.fixture(scope="module")
def rows(tables):
    ops, dim, aliases, _ = tables
    return working_rows(ops, dim, aliases).cache()


def test_join_repeats_dimension_keys_and_keeps_unmatched(tables):
    ops, dim, _, _ = tables
    assert join_client_manager(ops, dim).count() == 9


def test_commission_report_for_admin(rows):
    got = [tuple(r) for r in report.commission_report(rows).collect()]
    assert got == [
        ("Alfa", "NORTH", "PAGO", "31/01/2024", "R$ 100,00", "R$ 4.000,00", "25,00"),
        ("Beta", "South ", "ABERTO", "01/02/2024", "R$ 0,00", "R$ 2.000,00", "nan"),
        ("Gama", "EAST", "PAGO", "15/01/2024", "R$ 5,00", "R$ 500,00", "20,00"),
        ("Gama", "NORTH", "PAGO", "15/01/2024", "R$ 5,00", "R$ 500,00", "20,00"),
        ("TOTAL", "", "", "", "R$ 137,50", "R$ 8.000,00", "22,81"),
    ]


def test_date_bounds(rows):
    r = facets.date_bounds(rows).first()
    assert (r.data_min, r.data_max) == (dt.date(2024, 1, 5), dt.date(2024, 2, 1))


def test_date_modes(rows):
    assert filters.filter_date_range(rows, DateFilter("default")).count() == 8
    assert filters.filter_date_range(rows, DateFilter("off")).count() == 9
    assert filters.filter_date_range(rows, DateFilter("range", dt.date(2024, 1, 10), dt.date(2024, 1, 31))).count() == 6
    assert filters.filter_date_range(rows, DateFilter("range", dt.date(2024, 2, 1), dt.date(2024, 1, 1))).count() == 0


def test_empty_selection_keeps_nulls(rows):
    assert filters.filter_in_list(rows, "etapa", []).count() == 9
    assert filters.filter_in_list(rows, "etapa", ["PAGO", "PAGO"]).count() == 6


def test_report_counts(rows):
    r = report.report_counts(rows).first()
    assert (r.n_groups, r.n_clients) == (4, 6)


def test_scoped_summary_for_a_desk(rows):
    scoped = report.scoped_rows(rows, "NORTH")
    r = aggregate.summary_stats(scoped).first()
    assert r.total_desagio == D("105.00") and r.total_valor_operado == D("4500.00")
    assert round(r.prazo_medio_geral, 2) == 31.11


@pytest.mark.parametrize("group", [None, "SEM_GRUPO", "nobody"])
def test_group_without_rows_sees_only_a_zero_total(rows, group):
    got = [tuple(r) for r in report.commission_report(rows, group).collect()]
    assert got == [("TOTAL", "", "", "", "R$ 0,00", "R$ 0,00", "0,00")]


def test_weighted_term_is_zero_for_a_negative_denominator(rows):
    only_op7 = rows.filter("cedente = 'Epsilon'")
    assert aggregate.weighted_avg_term(only_op7).first().prazo_medio_geral == 0.0


def test_cascading_facets(rows):
    got = facets.cascading_facets(rows, ReportFilters(cedentes=("Gama",))).collect()
    by_facet: dict[str, set] = {}
    for r in got:
        by_facet.setdefault(r.facet, set()).add(r.value)
    assert len(by_facet["cedente"]) == 6
    assert by_facet["gerente"] == {"EAST", "NORTH"}
    assert by_facet["etapa"] == {"PAGO"}


def test_top_n_breaks_ties_by_name(rows):
    dated = filters.filter_date_range(rows, DateFilter("default"))
    got = [(r.member, r.total, r.posicao) for r in ranking.top_n_by_dimension(dated, "cedente", n=3).collect()]
    assert got == [("Alfa", D("4000.00"), 1), ("Beta", D("2000.00"), 2), ("Delta", D("1000.00"), 3)]


def test_totals_per_user(rows, tables):
    ents = tables[3]
    got = {r.username: r for r in totals_per_user(rows, ents).collect()}
    assert got["u1"].total_valor_operado == D("8000.00")
    assert got["u2"].total_desagio == D("105.00")
    assert (got["u3"].user_group, got["u3"].total_valor_operado, got["u3"].prazo_medio_geral) == ("SEM_GRUPO", D("0.00"), 0.0)


def test_total_exceeds_lines_by_the_null_key_rows(rows):
    dated = filters.filter_date_range(rows, DateFilter("default"))
    lines = aggregate.group_summary(dated).agg({"valor_bruto": "sum"}).first()[0]
    total = aggregate.grand_totals(dated).first().total_valor_operado
    null_keys = dated.filter("cedente IS NULL OR gerente IS NULL OR etapa IS NULL").agg({"valor_bruto": "sum"}).first()[0]
    assert total == lines + null_keys


def test_detail_export_lines_and_blank_total(rows):
    got = [tuple(r) for r in report.detail_export(rows).collect()]
    assert len(got) == 9 and got[-1] == (9, "TOTAL", "", "", "", "", "", "")
    assert got[0] == (1, "Alfa", "NORTH", "PAGO", "10/01/2024", "R$ 10,00", "R$ 10,00", "R$ 1.000,00")
    epsilon = [g for g in got if g[1] == "Epsilon"][0]
    assert epsilon[3] == "" and epsilon[7] == "-R$ 250,00"
    beta = [g for g in got if g[1] == "Beta"][0]
    assert beta[5] == "R$ 0,00"


def test_export_manifest(rows):
    r = report.export_manifest(rows, filtered=True, generated_at=dt.datetime(2024, 5, 6, 7, 8, 9)).first()
    assert r.titulo == "Relatório de Comissionamento por Cedente (Filtrado)"
    assert r.gerado_em == "06/05/2024 07:08:09"
    assert r.n_linhas == 8
    assert r.nota == "Nota: Este relatório contém informações confidenciais."
