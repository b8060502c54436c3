"""Reports led by originator and by real stage, on a few rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recebiveis.jobs import reports, working
from recebiveis.sources.schemas import SOURCE_SCHEMAS

# id, tax id, client, stage, date, term, discount, gross value, originator
OPERATIONS = [
    (1, "1", "Alfa", "PAGO", "2024-01-10", 10, 1, 100, "Rita"),
    (2, "1", "Alfa", "pago ", "2024-02-10", 30, 1, 100, "Rita"),
    (3, "1", "Alfa", "Em  Análise", "2024-01-10", 10, 1, 100, None),
    (4, "1", "Alfa", "\u00a0EM ANÁLISE", "2024-01-11", 20, 1, 100, "Rita"),
    (5, "1", "Alfa", None, "2024-01-11", 20, 1, 100, "Rita"),
]
NAMES = "id_operacao cpf_cnpj_cedente cedente etapa data prazo_medio valor_desagio valor_bruto captador".split()


@pytest.fixture
def landing(spark, tmp_path):
    """``landing(*missing) -> folder`` with the rows above, without the ``missing`` columns."""

    def write(*missing: str) -> str:
        schema = SOURCE_SCHEMAS["fato_operacoes"]
        rows = spark.createDataFrame(OPERATIONS, ", ".join(f"{n} string" if isinstance(v, str) else f"{n} long" for n, v in zip(NAMES, OPERATIONS[0])))
        typed = rows.select(*[F.col(n).cast(schema[n].dataType).alias(n) for n in NAMES if n not in missing])
        tables = {
            "fato_operacoes": typed,
            "dimcedentesconsolidado": spark.createDataFrame([("1", "CAMPINAS")], SOURCE_SCHEMAS["dimcedentesconsolidado"]),
            "manager_aliases": spark.createDataFrame([], SOURCE_SCHEMAS["manager_aliases"]),
            "stage_aliases": spark.createDataFrame([("EM ANALISE", "EM ANÁLISE")], SOURCE_SCHEMAS["stage_aliases"]),
        }
        for name, table in tables.items():
            table.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def test_stage_spellings_form_one_line(spark, landing):
    lines = [tuple(row) for row in reports.canonical_stage_report(spark, landing()).collect()]
    assert lines == [
        ("Alfa", "CAMPINAS", "EM ANÁLISE", "11/01/2024", "R$ 2,00", "R$ 200,00", "15,00"),
        ("Alfa", "CAMPINAS", "PAGO", "10/02/2024", "R$ 2,00", "R$ 200,00", "20,00"),
        ("TOTAL", "", "", "", "R$ 5,00", "R$ 500,00", "18,00"),
    ]


def test_originator_leads_the_lines_and_total_covers_all_rows(spark, landing):
    report = reports.originator_report(spark, landing())
    lines = [tuple(row) for row in report.collect()]
    assert report.columns[:2] == ["captador", "cedente"]
    assert [line[3] for line in lines] == ["PAGO", "pago ", "\u00a0EM ANÁLISE", ""]
    assert lines[-1] == ("TOTAL", "TOTAL", "", "", "", "R$ 5,00", "R$ 500,00", "18,00")


def test_a_source_without_term_or_originator_has_neither_column(spark, landing):
    report = reports.originator_report(spark, landing("prazo_medio", "captador"))
    assert report.columns == ["cedente", "gerente", "etapa", "data", "desagio", "valor_operado"]
    assert report.collect()[-1]["valor_operado"] == "R$ 500,00"


def test_the_written_table_has_display_headers(spark, landing, monkeypatch, tmp_path):
    path = f"{tmp_path}/written"
    monkeypatch.setattr(reports, "new_run_path", lambda *_: path)
    reports.commission_report(spark, landing()).collect()
    assert spark.read.parquet(path).columns == "cedente,gerente,etapa,data,DESAGIO,VALOR OPERADO,PRAZO MEDIO".split(",")


def test_summary_and_report_leave_out_what_the_source_lacks(spark, landing):
    path = landing("prazo_medio", "captador")
    summary = working.group_summary_adaptive(spark, path)
    assert summary.columns == ["cedente", "gerente", "etapa", "data", "valor_desagio", "valor_bruto"]
    assert summary.count() == 4
    assert "prazo_medio" not in reports.commission_report(spark, path).columns
