"""The report's filters and row-level scope.

Three date modes mirror the report screen:

* ``range``: keep rows whose calendar day of ``data`` lies in ``[lo, hi]``,
  both ends inclusive (the whole last day counts); none when ``lo > hi``;
* ``default``: the data's own first-to-last day, which keeps every row with
  a date and needs no pass over the data to find the bounds;
* ``off``: only one end picked, so nothing is filtered, null dates included.

A facet filter with an empty selection keeps everything (nulls too); a
non-empty one keeps exact matches.  No-op filters are left out of the plan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN_GROUP = "ADM"
NO_GROUP = "SEM_GRUPO"
MONTH_COLUMN = "mes_operacao"  # yyyy-MM of the date, where a table is stored by month


@dataclass(frozen=True)
class DateFilter:
    mode: str = "default"
    lo: _dt.date | None = None
    hi: _dt.date | None = None

    @staticmethod
    def from_bounds(lo: _dt.date | None, hi: _dt.date | None) -> "DateFilter":
        """The mode a date picker implies: both ends, neither, or one."""
        if lo is None and hi is None:
            return DateFilter("default")
        if lo is not None and hi is not None:
            return DateFilter("range", lo, hi)
        return DateFilter("off")


@dataclass(frozen=True)
class ReportFilters:
    """The sidebar state: a period and three selections (empty = all)."""

    dates: DateFilter = DateFilter()
    cedentes: tuple[str, ...] = field(default_factory=tuple)
    gerentes: tuple[str, ...] = field(default_factory=tuple)
    etapas: tuple[str, ...] = field(default_factory=tuple)


def date_condition(data: Column, dates: DateFilter) -> Column | None:
    """The row condition of a date filter, or None when it keeps everything."""
    if dates.mode == "off":
        return None
    if dates.mode == "default":
        return data.isNotNull()
    if dates.mode != "range":
        raise ValueError(f"unknown date mode {dates.mode!r}")
    if dates.lo is None or dates.hi is None:
        raise ValueError("range mode needs both lo and hi")
    # On the timestamp itself, so a source that stores one can use the range.
    lo = F.lit(_dt.datetime.combine(dates.lo, _dt.time())).cast("timestamp_ntz")
    hi = F.lit(_dt.datetime.combine(dates.hi + _dt.timedelta(days=1), _dt.time())).cast("timestamp_ntz")
    return (data >= lo) & (data < hi)


def filter_date_range(rows: DataFrame, dates: DateFilter, column: str = "data") -> DataFrame:
    """Keep the rows of a period; a table stored by month then only reads the period's months."""
    cond = date_condition(F.col(column), dates)
    if cond is None:
        return rows
    if dates.mode == "range" and MONTH_COLUMN in rows.columns:
        rows = rows.filter(F.col(MONTH_COLUMN).between(f"{dates.lo:%Y-%m}", f"{dates.hi:%Y-%m}"))
    return rows.filter(cond)


def filter_in_list(rows: DataFrame, column: str, values) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``; an empty list keeps all."""
    selected = list(dict.fromkeys(values or ()))
    if not selected:
        return rows
    return rows.filter(F.col(column).isin(selected))


def filter_chain(rows: DataFrame, filters: ReportFilters) -> DataFrame:
    """Period, then clients, managers and stages, all ANDed."""
    out = filter_date_range(rows, filters.dates)
    out = filter_in_list(out, "cedente", filters.cedentes)
    out = filter_in_list(out, "gerente", filters.gerentes)
    return filter_in_list(out, "etapa", filters.etapas)


def resolve_group(group: str | None) -> str:
    """A missing group means no group, never admin."""
    return NO_GROUP if group is None else group


def row_scope(rows: DataFrame, group: str | None, column: str = "gerente") -> DataFrame:
    """Admins see every row; anyone else only rows of exactly their manager."""
    group = resolve_group(group)
    if group == ADMIN_GROUP:
        return rows
    return rows.filter(F.col(column) == F.lit(group))
