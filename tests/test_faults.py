"""Inputs that once broke a job: one-sided verdicts, line breaks in text, new checkpoints, empty results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from recebiveis.functions.dates import parse_operation_date
from recebiveis.jobs.quality import validate_operations
from recebiveis.sources.schemas import OPERATIONS
from recebiveis.sources.sinks import read_published, write_published
from recebiveis.streaming.derived import read_latest, write_version
from recebiveis.streaming.state import CurrentStateTable
from recebiveis.streaming.upsert import run_upsert

LOADED = dt.datetime(2024, 1, 2)


def operation(number: int, tax_id: str = "12345678000190", value: str = "100"):
    """A made-up operation row."""
    return (number, tax_id, "C", "PAGO", "2024-01-01", Decimal(30), Decimal(1), Decimal(value), None, LOADED)


def land(spark, folder, rows) -> str:
    spark.createDataFrame(rows, OPERATIONS).write.parquet(f"{folder}/fato_operacoes.parquet")
    return str(folder)


def test_validation_with_one_kind_of_rows(spark, tmp_path):
    good = land(spark, tmp_path / "good", [operation(1), operation(2)])
    assert [row.valido for row in validate_operations(spark, good).collect()] == [True, True]
    bad = land(spark, tmp_path / "bad", [operation(1, "12345678000190\n")])
    assert [(row.valido, row.motivos) for row in validate_operations(spark, bad).collect()] == [(False, ["chave_invalida"])]


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2024-01-10\n",), ("1/2/2024\n",), ("2024-01-10",)], "data string")
    assert [row[0] is None for row in rows.select(parse_operation_date(F.col("data"))).collect()] == [True, True, False]


def test_published_text_keeps_line_breaks(spark, tmp_path):
    names = ["Al\nfa", "a\\nb", "\\N", "x;\"y\"\r\n", "", None]
    df = spark.createDataFrame([("G", name) for name in names], "grupo string, cedente string")
    write_published(df, str(tmp_path / "out"), "grupo")
    back = read_published(spark, str(tmp_path / "out"), ["grupo", "cedente"], {}).collect()
    assert sorted(map(str, (row.cedente for row in back))) == sorted(map(str, names))
    assert all(row.grupo == "G" for row in back)


def test_a_new_checkpoint_keeps_stored_rows(spark, tmp_path):
    target = str(tmp_path / "target")
    for run, ids in enumerate([(1, 2), (3,), (3,)]):
        source = land(spark, tmp_path / f"landed{run}", [operation(number) for number in ids])
        run_upsert(spark, source, target, str(tmp_path / f"checkpoint{run}"), buckets=1)
    current = CurrentStateTable(spark, target, buckets=1).current()
    assert sorted(row.id_operacao for row in current.collect()) == [1, 2, 3]


def test_a_version_without_rows_replaces_the_last_one(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "name string")
    path = str(tmp_path / "table")
    assert read_latest(spark, path, df.schema).count() == 0
    write_version(df, path, 1)
    assert read_latest(spark, path, df.schema).count() == 1
    write_version(df.limit(0), path, 2)
    assert read_latest(spark, path, df.schema).count() == 0
