"""Brazilian display formats as column expressions.

``format_number`` rounds half-even on the value it is given; on doubles that
is the exact binary value, which is how the report rounds its means
(2.675 prints as 2,67).  Amounts are decimals with two places, so they print
exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator swap: US grouping "1,234.50" becomes Brazilian "1.234,50".
_US_SEPARATORS = ",."
_BR_SEPARATORS = ".,"


def brl(value: Column, null_text: str | None = "R$ nan") -> Column:
    """Report money: ``R$ 1.234,50``; negatives ``R$ -1.234,50``."""
    text = F.concat(F.lit("R$ "), F.translate(F.format_number(value, 2), _US_SEPARATORS, _BR_SEPARATORS))
    if null_text is None:
        return text
    return F.coalesce(text, F.lit(null_text))


def brl_export(value: Column) -> Column:
    """Export money: ``R$ 1.234,50``, ``-R$ 1.234,50`` for negatives, null as ``R$ 0,00``."""
    magnitude = F.concat(
        F.lit("R$ "), F.translate(F.format_number(F.abs(value), 2), _US_SEPARATORS, _BR_SEPARATORS)
    )
    return (
        F.when(value.isNull(), F.lit("R$ 0,00"))
        .when(value < 0, F.concat(F.lit("-"), magnitude))
        .otherwise(magnitude)
    )


def decimal_comma(value: Column, digits: int = 2, null_text: str = "nan") -> Column:
    """Fixed digits, decimal comma, no grouping: ``1234,50``; null as ``nan``."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    text = F.call_function("format_number", value, F.lit(pattern))
    return F.coalesce(F.translate(text, ".", ","), F.lit(null_text))


def short_date(value: Column) -> Column:
    """``dd/MM/yyyy``; null as the empty string."""
    return F.coalesce(F.date_format(value, "dd/MM/yyyy"), F.lit(""))


def timestamp_text(value: Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss``."""
    return F.date_format(value, "dd/MM/yyyy HH:mm:ss")
