"""How requests are matched to partial measures, on a few rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from recebiveis.operators.prepare import working_rows
from recebiveis.plans.request_exports import request_details
from recebiveis.sources.schemas import CLIENT_MANAGERS, ENTITLEMENTS, MANAGER_ALIASES, OPERATIONS, REPORT_REQUESTS

DAY = dt.datetime(2024, 5, 1)
KEYS = ["cedente", "gerente", "etapa", "dia"]


def operation(number, client, value, days=0):
    return (number, str(number % 50), client, "PAGO", "2024-01-10", Decimal(1), Decimal(1), Decimal(value), None, DAY + dt.timedelta(days))


def request(number, username, clients=(), managers=(), days=1):
    return (number, username, DAY + dt.timedelta(days), None, None, list(clients), list(managers), [])


def frames(spark, operations, asked):
    return (
        spark.createDataFrame(operations, OPERATIONS),
        spark.createDataFrame([(str(at), "SUL" if at % 2 else "NORTE") for at in range(50)], CLIENT_MANAGERS),
        spark.createDataFrame([], MANAGER_ALIASES),
        spark.createDataFrame(asked, REPORT_REQUESTS),
        spark.createDataFrame([("ana", "ADM"), ("rui", "SUL")], ENTITLEMENTS),
    )


def spread(spark):
    """Operations of many clients, one on each day of two years, and a request from mid-January 2023 to early March 2024."""
    days = [dt.date(2023, 1, 1) + dt.timedelta(at) for at in range(730)]
    rows = [(at, "1", f"C{at:03d}", "PAGO", str(day), Decimal(1), Decimal(1), Decimal(at), None, DAY) for at, day in enumerate(days)]
    asked = [(1, "ana", DAY, dt.date(2023, 1, 20), dt.date(2024, 3, 2), [], [], []), (2, "ana", DAY, dt.date(2023, 5, 2), dt.date(2023, 5, 1), [], [], [])]
    ops, dims, aliases, requests, users = frames(spark, rows, asked)
    return working_rows(ops, dims, aliases), requests, users, range(19, 427)


def test_an_export_takes_its_first_rows_from_all_parts_of_its_period(spark):
    rows, requests, users, kept = spread(spark)
    lines = request_details(requests, users, rows, shown=15).orderBy("linha").collect()
    assert [line["cedente"] for line in lines] == [f"C{at:03d}" for at in kept[:15]] + ["TOTAL"]
