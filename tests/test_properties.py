"""Laws that hold for any input: scope is a subset of the admin view, TOTAL is
the lines plus the rows they drop, and results do not depend on partitioning.

Generated operations are made up for the test; they mix nulls, repeats,
negative values and unreadable dates.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from recebiveis.jobs.reports import load_working_rows
from recebiveis.operators import aggregate, filters
from recebiveis.operators.filters import DateFilter
from recebiveis.operators.prepare import working_rows
from recebiveis.plans import report
from recebiveis.operators.versions import current_version, dedup_exact_rows
from recebiveis.sources import schemas
from recebiveis.sources.tables import Sources
from tests.conftest import assert_same_rows, folder

KEYS = st.sampled_from(["001", "002", "003", None])
NAMES = st.sampled_from(["Alfa", "Beta", "beta ", None])
STAGES = st.sampled_from(["PAGO", "pago", "ABERTO", None])
DATES = st.sampled_from(["2024-01-05", "2024-02-30", "05/01/2024", "25/01/2024", "N/D", None])
MONEY = st.one_of(st.none(), st.integers(-50_000, 500_000).map(lambda c: Decimal(c).scaleb(-2)))
TERMS = st.one_of(st.none(), st.integers(0, 20_000).map(lambda c: Decimal(c).scaleb(-2)))
OPERATIONS = st.lists(st.tuples(KEYS, NAMES, STAGES, DATES, TERMS, MONEY, MONEY), min_size=0, max_size=25)
DIM = [("001", "NORTE"), ("002", " *mesa - sul *** "), ("003", "NORTE"), ("003", "LESTE"), (None, "NINGUEM")]
ALIASES = [("*MESA - SUL ***", "SUL")]


def _rows(spark, ops):
    loaded = dt.datetime(2024, 3, 1)
    fact = spark.createDataFrame(
        [(i, k, c, e, d, p, vd, vb, None, loaded) for i, (k, c, e, d, p, vd, vb) in enumerate(ops)],
        schemas.OPERATIONS,
    )
    return working_rows(
        fact,
        spark.createDataFrame(DIM, schemas.CLIENT_MANAGERS),
        spark.createDataFrame(ALIASES, schemas.MANAGER_ALIASES),
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=OPERATIONS, group=st.sampled_from(["NORTE", "SUL", "LESTE", "SEM_GRUPO", None]))
def test_scope_is_a_subset_of_the_admin_view(spark, ops, group):
    rows = _rows(spark, ops).cache()
    admin = Counter(tuple(r) for r in filters.row_scope(rows, "ADM").collect())
    scoped = Counter(tuple(r) for r in filters.row_scope(rows, group).collect())
    assert not (scoped - admin)
    if group is None:
        assert sum(scoped.values()) == 0
    rows.unpersist()


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ops=OPERATIONS)
def test_total_is_lines_plus_dropped_rows(spark, ops):
    rows = filters.filter_date_range(_rows(spark, ops), DateFilter("default")).cache()
    lines = aggregate.group_summary(rows).collect()
    dropped = rows.filter("cedente IS NULL OR gerente IS NULL OR etapa IS NULL").collect()
    total = aggregate.grand_totals(rows).first()
    line_sum = sum((r.valor_bruto for r in lines), Decimal(0))
    dropped_sum = sum((r.valor_bruto for r in dropped if r.valor_bruto is not None), Decimal(0))
    assert total.total_valor_operado == line_sum + dropped_sum
    got = report.commission_report(rows).collect()
    assert got[-1].cedente == "TOTAL" and len(got) == len(lines) + 1
    rows.unpersist()


def test_results_do_not_depend_on_partitioning(spark):
    path = folder("odd")
    base = load_working_rows(spark, path)
    spread = base.repartition(7)
    for plan in (report.commission_report, report.report_counts, report.top_n_panels):
        assert_same_rows([tuple(r) for r in plan(spread).collect()], [tuple(r) for r in plan(base).collect()])


def test_dedup_and_current_version_are_idempotent_and_order_free(spark):
    ops = Sources(spark, folder("odd")).operations
    shuffled = ops.repartition(5, "cedente").sortWithinPartitions("valor_bruto")
    once = [tuple(r) for r in dedup_exact_rows(ops).collect()]
    assert_same_rows([tuple(r) for r in dedup_exact_rows(dedup_exact_rows(ops)).collect()], once)
    assert_same_rows([tuple(r) for r in dedup_exact_rows(shuffled).collect()], once)
    latest = [tuple(r) for r in current_version(ops).collect()]
    assert_same_rows([tuple(r) for r in current_version(current_version(ops)).collect()], latest)
    assert_same_rows([tuple(r) for r in current_version(shuffled).collect()], latest)
    assert len({r[0] for r in latest}) == len(latest)


def test_filter_chain_does_not_depend_on_filter_order(spark):
    rows = load_working_rows(spark, folder("odd"))
    chosen = filters.ReportFilters(DateFilter("default"), ("Transportes Befema Mava Ltda",), ("CAMPINAS",), ("PAGO", "ABERTO"))
    chained = filters.filter_chain(rows, chosen)
    reordered = filters.filter_in_list(
        filters.filter_in_list(
            filters.filter_in_list(filters.filter_date_range(rows, chosen.dates), "etapa", chosen.etapas),
            "gerente",
            chosen.gerentes,
        ),
        "cedente",
        chosen.cedentes,
    )
    assert_same_rows([tuple(r) for r in reordered.collect()], [tuple(r) for r in chained.collect()])
