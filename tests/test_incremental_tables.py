"""The operation log and the tables that follow it, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from recebiveis.sources.schemas import CLIENT_MANAGERS, ENTITLEMENTS, MANAGER_ALIASES, OPERATIONS
from recebiveis.streaming.derived import LINES, read_latest, read_summary, summary_refresher, totals_refresher
from recebiveis.streaming.state import CurrentStateTable
from recebiveis.jobs.streams import TOTALS_SCHEMA


def operation(number: int, client: str, day: int, value: int, loaded: int, stage: str = "PAGO"):
    date = f"2024-01-{day:02d}"
    return (number, client, client, stage, date, Decimal(10), Decimal(1), Decimal(value), None, dt.datetime(2024, 2, loaded))


@pytest.fixture
def follow(spark, tmp_path):
    """``follow(rows, refresh=True)``: merge a batch and bring both derived tables up to date."""
    clients = spark.createDataFrame([("A", "X"), ("A", "X"), ("B", "Y"), ("C", None)], CLIENT_MANAGERS)
    aliases = spark.createDataFrame([], MANAGER_ALIASES)
    users = spark.createDataFrame([("ana", "X"), ("rui", "ADM"), ("eva", None)], ENTITLEMENTS)
    table = CurrentStateTable(spark, f"{tmp_path}/state", buckets=4, compact_every=3)
    refreshers = [summary_refresher(clients, aliases, f"{tmp_path}/summary"), totals_refresher(clients, aliases, users, f"{tmp_path}/totals")]

    def merge(rows, refresh: bool = True) -> int:
        version = table.merge(spark.createDataFrame(rows, OPERATIONS))
        for update in refreshers if refresh else ():
            update(table, version)
        return version

    merge.table, merge.path = table, str(tmp_path)
    return merge


def summary(spark, follow) -> set:
    rows = read_summary(spark, f"{follow.path}/summary").collect()
    return {(row["cedente"], row["gerente"], row["etapa"], row["data"].day, int(row["valor_bruto"])) for row in rows}


def totals(spark, follow) -> dict:
    return {row["username"]: int(row["total_valor_operado"]) for row in read_latest(spark, f"{follow.path}/totals", TOTALS_SCHEMA).collect()}


def test_the_latest_date_falls_when_an_operation_moves(spark, follow):
    follow([operation(1, "A", 5, 10, 1), operation(2, "A", 20, 7, 1), operation(3, "B", 9, 4, 1), operation(4, "C", 9, 2, 1)])
    assert summary(spark, follow) == {("A", "X", "PAGO", 20, 34), ("B", "Y", "PAGO", 9, 4)}
    assert totals(spark, follow) == {"ana": 34, "rui": 40, "eva": 0}
    follow([operation(2, "A", 20, 8, 2, stage="ABERTO")])
    assert summary(spark, follow) == {("A", "X", "PAGO", 5, 20), ("A", "X", "ABERTO", 20, 16), ("B", "Y", "PAGO", 9, 4)}
    assert totals(spark, follow) == {"ana": 36, "rui": 42, "eva": 0}


def test_a_small_batch_touches_only_its_own_rows_and_groups(spark, follow):
    follow([operation(number, "A" if number % 2 else "B", 5, 1, 1, stage=f"S{number % 10}") for number in range(200)])
    version = follow([operation(7, "A", 6, 3, 2, stage="S7")])
    written = spark.read.schema(follow.table.schema).parquet(follow.table.path).filter(f"version = {version}")
    assert [row["id_operacao"] for row in written.collect()] == [7]
    lines = spark.read.schema(LINES).parquet(f"{follow.path}/summary").filter(f"version = {version} AND gerente IS NOT NULL")
    assert [(row["cedente"], row["etapa"]) for row in lines.collect()] == [("A", "S7")]


def test_groups_without_operations_disappear(spark, follow):
    follow([operation(1, "A", 5, 10, 1)])
    follow([operation(1, "B", 5, 10, 2)])
    assert summary(spark, follow) == {("B", "Y", "PAGO", 5, 10)}


def test_an_interrupted_update_is_made_up_for(spark, follow):
    first = [operation(1, "A", 5, 10, 1), operation(2, "B", 6, 1, 1)]
    follow(first, refresh=False)  # stopped after the merge
    follow(first)  # delivered again
    follow([operation(1, "A", 4, 9, 1)])  # not later than what is stored: changes nothing
    assert summary(spark, follow) == {("A", "X", "PAGO", 5, 20), ("B", "Y", "PAGO", 6, 1)}
    assert totals(spark, follow)["rui"] == 21


def test_compaction_keeps_the_state_and_leaves_older_rows_unread(spark, follow):
    for load in range(1, 8):
        follow([operation(number, "A", load, load, load) for number in (1, 2, load + 10)], refresh=load != 6)
    current = {row["id_operacao"]: int(row["valor_bruto"]) for row in follow.table.current().collect()}
    assert current == {1: 7, 2: 7, **{load + 10: load for load in range(1, 8)}}
    assert follow.table._rows().count() == 8 + 3  # the base of version 6 and the batch after it
    assert summary(spark, follow) == {("A", "X", "PAGO", 7, 2 * sum(current.values()))}


def test_changes_leave_out_rows_that_stay_as_they_are(spark, follow):
    first = [operation(1, "A", 5, 10, 1), operation(2, "B", 6, 1, 1)]
    follow(first)
    follow([*first, operation(1, "A", 5, 12, 2)])
    changes = follow.table.changes(1, 2).select("id_operacao", "valor_bruto", "sinal").collect()
    assert sorted(map(tuple, changes)) == [(1, Decimal(10), -1), (1, Decimal(12), 1)]
