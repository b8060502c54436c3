"""Client dimension, due months and quiet clients, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from recebiveis.operators.clients import clean_client_dimension, maturity_calendar, quiet_clients
from recebiveis.sources.schemas import CLIENT_MANAGERS, MANAGER_ALIASES, OPERATIONS, STAGE_ALIASES
from tests.conftest import assert_same_rows

ALIASES = [("*MESA - CAMPINAS ***", "Campinas"), ("MESA SUL", "Sul")]
LOADED = dt.datetime(2024, 6, 1)


def operation(number, tax_id, client, date, value, term=10, stage="ABERTO", loaded=LOADED):
    return (number, tax_id, client, stage, date, term and Decimal(term), Decimal(1), Decimal(value), None, loaded)


def test_each_client_has_one_row(spark):
    rows = [
        ("1.2-3", " *mesa - campinas *** "), ("123 ", "campinas"), ("123", "CAMPINAS "),
        ("7", "Sul"), ("7", "Norte"), ("8", None), ("8", " "), ("n/d", "Sul"), (None, "Sul"),
    ]
    frame = spark.createDataFrame(rows, CLIENT_MANAGERS)
    found = clean_client_dimension(frame, spark.createDataFrame(ALIASES, MANAGER_ALIASES)).collect()
    assert_same_rows(found, [
        ("123", "Campinas", ["Campinas"], "ok", 3),
        ("7", None, ["NORTE", "Sul"], "conflito", 2),
        ("8", None, [], "sem_gerente", 2),
    ])


def test_operations_fall_due_after_their_term(spark):
    operations = [
        operation(1, "1", "Alfa", "2024-01-31 12:00:00", 5, "0.5"),  # midnight: February
        operation(2, "1", "Alfa", "2024-01-31 12:00:00", 7, "0.49", "aberto "),
        operation(3, "2", "Beta", "2024-01-01", 9, None),
        operation(4, "2", "Beta", "2024-01-01", 9, "9999999.99"),
        operation(5, "1", "Alfa", "2024-01-01", 9, "1"),
        operation(5, "1", "Alfa", "2024-01-01", 9, "1", "PAGO", LOADED + dt.timedelta(1)),
    ]
    desks = [("1", "Sul"), ("1", "Sul"), ("1", "mesa sul"), ("1", "Norte"), ("2", None)]
    found = maturity_calendar(
        spark.createDataFrame(operations, OPERATIONS),
        spark.createDataFrame(desks, CLIENT_MANAGERS),
        spark.createDataFrame(ALIASES, MANAGER_ALIASES),
        spark.createDataFrame([], STAGE_ALIASES),
    ).collect()
    assert_same_rows(found, [
        (desk, month, 1, Decimal(f"{value}.00")) for desk in ("Sul", "Norte") for month, value in (("2024-02", 5), ("2024-01", 7))
    ] + [(None, None, 2, Decimal("18.00"))])


def test_clients_are_quiet_after_their_longest_silence(spark):
    days = {"Alfa": (1, 5), "Beta": (1, 15), "Gama": (2,), "Delta": (1, 30)}
    operations = [
        operation(100 * at + day, str(at), client, f"2024-01-{day:02}", 5)
        for at, (client, active) in enumerate(days.items()) for day in active
    ]
    operations += [operation(900, "0", " ALFA ", "2024-01-03", 2), operations[0], operation(901, "9", "Outro", "2024-01-20", 1)]
    frames = (
        spark.createDataFrame(operations, OPERATIONS),
        spark.createDataFrame([(str(at), "Sul") for at in range(4)], CLIENT_MANAGERS),
        spark.createDataFrame(ALIASES, MANAGER_ALIASES),
    )
    alfa = ("Sul", "ALFA", dt.date(2024, 1, 5), 25, 2, Decimal("12.00"))
    beta = ("Sul", "BETA", dt.date(2024, 1, 15), 15, 14, Decimal("10.00"))
    assert_same_rows(quiet_clients(*frames).collect(), [alfa, beta])
    assert_same_rows(quiet_clients(*frames, until=dt.date(2024, 1, 7)).collect(), [])
    assert_same_rows(quiet_clients(*frames, until=dt.date(2024, 1, 8)).collect(), [(*alfa[:3], 3, *alfa[4:])])
