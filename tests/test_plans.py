"""Physical plan shapes the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from recebiveis.jobs import reports
from recebiveis.jobs.reports import load_working_rows
from recebiveis.operators import filters
from recebiveis.plans import report as report_plans
from tests.conftest import folder

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def path():
    return folder("sf0.01")


def test_report_plan_is_built_in_and_pushes_filters(spark, path):
    rows = load_working_rows(spark, path)
    text = plan_text(report_plans.scoped_rows(rows, "CAMPINAS"))
    for node in FORBIDDEN:
        assert node not in text
    fact_scan = [block for block in text.split("\n\n") if "fato_operacoes" in block and "Scan parquet" in block][0]
    read_schema = re.search(r"ReadSchema: struct<(.*)>", fact_scan).group(1)
    assert "captador" not in read_schema and "carregado_em" not in read_schema and "id_operacao" not in read_schema


def test_stage_filter_reaches_the_scan(spark, path):
    rows = load_working_rows(spark, path)
    text = plan_text(filters.filter_in_list(rows, "etapa", ["PAGO"]))
    assert re.search(r"PushedFilters: \[.*In\(etapa|PushedFilters: \[.*EqualTo\(etapa", text)


def test_ranking_panels_limit_before_the_shuffle(spark, path):
    text = plan_text(reports.top_n_panels(spark, path))
    assert "WindowGroupLimit" in text
