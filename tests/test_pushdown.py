"""Aggregating operations before the dimension join gives W's own aggregates.

For every key set, filter and scope the pushed-down partials must equal the
partial measures computed from W's rows after the join, including null-key
groups and clients listed more than once in the dimension.
"""

from __future__ import annotations

import datetime as dt

import pytest

from recebiveis.operators.aggregate import partial_measures
from recebiveis.operators.filters import DateFilter, ReportFilters, filter_chain, row_scope
from recebiveis.operators.prepare import working_rows
from recebiveis.operators.pushdown import DERIVED_KEYS, SUM_COLUMNS, eager_partials
from recebiveis.sources.tables import Sources
from tests.conftest import assert_same_rows, folder

CASES = [
    (("cedente", "gerente", "etapa"), None, None),
    (("cedente", "gerente", "etapa"), ReportFilters(), "CAMPINAS"),
    (("gerente",), ReportFilters(DateFilter("range", dt.date(2022, 1, 1), dt.date(2022, 6, 30))), None),
    (("gerente", "mes"), ReportFilters(DateFilter("off"), (), ("CAMPINAS", "SÃO JOSÉ"), ("PAGO",)), None),
    (("cedente", "gerente", "etapa", "dia"), None, None),
    (("captador", "cedente", "gerente", "etapa"), None, "SEM_GRUPO"),
    ((), ReportFilters(), None),
]


@pytest.mark.parametrize("keys,filters,group", CASES)
def test_pushed_down_partials_equal_partials_of_w(spark, keys, filters, group):
    src = Sources(spark, folder("odd"))
    pushed = eager_partials(
        src.operations, src.client_managers, src.aliases, list(keys), filters=filters, group=group, scoped=group is not None
    )
    rows = working_rows(src.operations, src.client_managers, src.aliases, extra_columns=("captador",))
    for key, expr in DERIVED_KEYS.items():
        if key in keys:
            rows = rows.withColumn(key, expr())
    if filters is not None:
        rows = filter_chain(rows, filters)
    if group is not None:
        rows = row_scope(rows, group)
    direct = partial_measures(rows, list(keys))
    columns = [*keys, "_complete", *SUM_COLUMNS, "data"]
    assert_same_rows(
        [tuple(r) for r in pushed.select(*columns).collect()],
        [tuple(r) for r in direct.select(*columns).collect()],
    )
