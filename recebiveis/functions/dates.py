"""Parsing the operation date text.

Accepted spellings, anything else (blanks, words, impossible dates) is null:

* ``yyyy-MM-dd``, optionally followed by a space or ``T`` and ``HH:mm:ss``;
  no time means midnight;
* ``a/b/yyyy`` with one- or two-digit ``a`` and ``b``, read month-first
  (``01/02/2024`` is 2 January) and, when that date does not exist,
  day-first (``25/01/2024`` is 25 January).

The result is ``TIMESTAMP_NTZ``: no session time zone is ever applied.  The
parse is a regular-expression match plus ``try_cast``, which returns null for
impossible calendar values, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-5][0-9]):([0-5][0-9]))?\z"
SLASH_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def parse_operation_date(text: Column) -> Column:
    """Parse raw operation date text into ``TIMESTAMP_NTZ`` (null if unreadable).

    Each spelling is recognised by one anchored pattern; once it matches, Spark's
    own cast reads it, with the fields between slashes put in year-first order.
    An order whose month can't be one is not tried, as failing costs far more time
    than reading.
    """
    parts = F.split(text, "/")

    def ordered(month: Column, day: Column) -> Column:
        return F.when(month.try_cast("int") <= 12, F.concat_ws("-", parts[2], month, day).try_cast("timestamp_ntz"))

    month_first, day_first = ordered(parts[0], parts[1]), ordered(parts[1], parts[0])
    return (
        F.when(text.rlike(ISO_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(SLASH_PATTERN), F.coalesce(month_first, day_first))
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def operation_day(ts: Column) -> Column:
    """Calendar day of a ``TIMESTAMP_NTZ`` (no zone shift)."""
    return F.to_date(ts)


def month_label(ts: Column) -> Column:
    """``yyyy-MM`` label of a timestamp or date."""
    return F.date_format(ts, "yyyy-MM")
