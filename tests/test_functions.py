"""Column expressions: date parsing, display formats, names and tax ids."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from recebiveis.functions.dates import parse_operation_date
from recebiveis.functions.formatting import brl, brl_export, decimal_comma, short_date
from recebiveis.functions.taxid import CNPJ_WEIGHTS_1, CNPJ_WEIGHTS_2, CPF_WEIGHTS_1, CPF_WEIGHTS_2, tax_id_kind, tax_id_valid
from recebiveis.functions.text import canonical_upper, collapsed_upper


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


# Date texts made up for the test, including deliberately impossible ones.
@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05 10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
        ("2024-01-05T10:11:12", dt.datetime(2024, 1, 5, 10, 11, 12)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("01/02/2024", dt.datetime(2024, 1, 2)),
        ("1/2/2024", dt.datetime(2024, 1, 2)),
        ("25/01/2024", dt.datetime(2024, 1, 25)),
        ("12/31/2023", dt.datetime(2023, 12, 31)),
        ("31/02/2023", None),
        ("45/45/2022", None),
        ("00/00/0000", None),
        ("2022-02-30", None),
        ("2024-01-05 24:00:00", None),
        ("2024-01-05 10:60:00", None),
        ("2024-01-05 10:00:60", None),
        ("2024-1-5", None),
        (" 2024-01-05", None),
        ("N/D", None),
        ("", None),
        ("  ", None),
        (None, None),
    ],
)
def test_parse_operation_date(spark, text, expected):
    assert one(spark, parse_operation_date, text, "string") == expected


def test_parse_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert one(spark, parse_operation_date, "2024-01-05 00:30:00", "string") == dt.datetime(2024, 1, 5, 0, 30)
        assert one(spark, lambda c: short_date(parse_operation_date(c)), "2024-01-05 00:30:00", "string") == "05/01/2024"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    "value,expected",
    [
        (D("1234.50"), "R$ 1.234,50"),
        (D("0"), "R$ 0,00"),
        (D("1234567.89"), "R$ 1.234.567,89"),
        (D("-1234.50"), "R$ -1.234,50"),
        (D("-0.50"), "R$ -0,50"),
        (None, "R$ nan"),
    ],
)
def test_report_money(spark, value, expected):
    assert one(spark, brl, value, "decimal(18,2)") == expected


@pytest.mark.parametrize(
    "value,expected",
    [(D("1234.50"), "R$ 1.234,50"), (D("-0.50"), "-R$ 0,50"), (D("-1234567.89"), "-R$ 1.234.567,89"), (None, "R$ 0,00")],
)
def test_export_money(spark, value, expected):
    assert one(spark, brl_export, value, "decimal(18,2)") == expected


@pytest.mark.parametrize(
    "value,digits,expected",
    [
        (2.675, 2, "2,67"),
        (0.125, 2, "0,12"),
        (1234.5, 2, "1234,50"),
        (-3.14159, 3, "-3,142"),
        (2.5, 0, "2"),
        (1234567.891, 0, "1234568"),
        (None, 2, "nan"),
    ],
)
def test_decimal_comma_rounds_half_even_on_the_double(spark, value, digits, expected):
    assert one(spark, lambda c: decimal_comma(c, digits), value, "double") == expected


def test_short_date(spark):
    assert one(spark, short_date, dt.datetime(2024, 1, 5, 23, 59), "timestamp_ntz") == "05/01/2024"
    assert one(spark, short_date, None, "timestamp_ntz") == ""


@pytest.mark.parametrize(
    "raw,expected",
    [
        (" *mesa - campinas *** ", "*MESA - CAMPINAS ***"),
        (" São José\t", "SÃO JOSÉ"),
        ("Campinas ", "CAMPINAS"),
        (None, None),
    ],
)
def test_canonical_upper(spark, raw, expected):
    assert one(spark, canonical_upper, raw, "string") == expected


def test_collapsed_upper(spark):
    assert one(spark, collapsed_upper, "  metalúrgica   sabe  s.a. ", "string") == "METALÚRGICA SABE S.A."


def _check(digits: str, weights: list[int]) -> int:
    rest = sum(int(d) * w for d, w in zip(digits, weights)) % 11
    return 0 if rest < 2 else 11 - rest


def _valid_cnpj(base12: str) -> str:
    d13 = _check(base12, CNPJ_WEIGHTS_1)
    return base12 + str(d13) + str(_check(base12 + str(d13), CNPJ_WEIGHTS_2))


def _valid_cpf(base9: str) -> str:
    d10 = _check(base9, CPF_WEIGHTS_1)
    return base9 + str(d10) + str(_check(base9 + str(d10), CPF_WEIGHTS_2))


def test_tax_id_check_digits_against_a_direct_computation(spark):
    # Tax ids made up for the test: check digits computed from arbitrary bases,
    # then deliberately corrupted by changing the last digit.
    ids = [_valid_cnpj(f"{n:012d}") for n in (123456780001, 987654320001, 100000000001)]
    ids += [_valid_cpf(f"{n:09d}") for n in (123456789, 987654321, 100000002)]
    broken = [i[:-1] + str((int(i[-1]) + 1) % 10) for i in ids]
    repeated = ["11111111111", "00000000000000"]
    short = ["1234", ""]
    values = ids + broken + repeated + short
    df = spark.createDataFrame([(v,) for v in values], "d string").select(
        "d", tax_id_valid(F.col("d")).alias("ok"), tax_id_kind(F.col("d")).alias("kind")
    )
    got = {r.d: (r.ok, r.kind) for r in df.collect()}
    for v in ids:
        assert got[v][0] is True, v
    for v in broken + repeated + short:
        assert got[v][0] is False, v
    assert got[ids[0]][1] == "CNPJ" and got[ids[-1]][1] == "CPF" and got["1234"][1] is None
