"""Brazilian tax-id (CNPJ / CPF) checks as column expressions.

A check digit is 0 when the weighted digit sum mod 11 is below 2, else 11
minus it.  The weights are the published ones for each document kind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# CNPJ check-digit weights: 13th digit from the first 12, 14th from the first 13.
CNPJ_WEIGHTS_1 = [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
CNPJ_WEIGHTS_2 = [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]
# CPF check-digit weights: 10th digit from the first 9, 11th from the first 10.
CPF_WEIGHTS_1 = [10, 9, 8, 7, 6, 5, 4, 3, 2]
CPF_WEIGHTS_2 = [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]


def _check_digit(digits: Column, weights: list[int]) -> Column:
    """Check digit over the first ``len(weights)`` digits of a digit string."""
    weighted = F.aggregate(
        F.arrays_zip(
            F.slice(F.split(digits, ""), 1, len(weights)).alias("d"),
            F.array(*[F.lit(w) for w in weights]).alias("w"),
        ),
        F.lit(0),
        lambda acc, x: acc + x["d"].cast("int") * x["w"],
    )
    rest = weighted % 11
    return F.when(rest < 2, F.lit(0)).otherwise(F.lit(11) - rest)


def _digit_at(digits: Column, pos: int) -> Column:
    return F.substring(digits, pos, 1).cast("int")


def tax_id_kind(digits: Column) -> Column:
    """``CNPJ`` for 14 digits, ``CPF`` for 11, else null."""
    n = F.length(digits)
    return F.when(n == 14, F.lit("CNPJ")).when(n == 11, F.lit("CPF"))


def tax_id_valid(digits: Column) -> Column:
    """True when the digit string is a CNPJ or CPF with both check digits right."""
    n = F.length(digits)
    repeated = digits.rlike(r"^([0-9])\1*$")
    cnpj_ok = (_check_digit(digits, CNPJ_WEIGHTS_1) == _digit_at(digits, 13)) & (
        _check_digit(digits, CNPJ_WEIGHTS_2) == _digit_at(digits, 14)
    )
    cpf_ok = (_check_digit(digits, CPF_WEIGHTS_1) == _digit_at(digits, 10)) & (
        _check_digit(digits, CPF_WEIGHTS_2) == _digit_at(digits, 11)
    )
    return (
        F.when(digits.isNull(), F.lit(False))
        .when(repeated, F.lit(False))
        .when(n == 14, cnpj_ok)
        .when(n == 11, cpf_ok)
        .otherwise(F.lit(False))
    )
