"""The command line: a user's report written as ;-separated text with display headers."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest

from recebiveis.cli import main
from tests.conftest import folder


def _read(path: str) -> list[list[str]]:
    (part,) = glob.glob(os.path.join(path, "part-*.csv"))
    with open(part, encoding="utf-8", newline="") as f:
        return list(csv.reader(f, delimiter=";", quotechar='"'))


def test_report_for_a_user_is_scoped_ordered_and_totalled(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "report")
    assert main(["report", "--source", folder("sf0.01"), "--user", "campinas.01", "--etapa", "PAGO", "--output", out]) == 0
    lines = _read(out)
    assert lines[0] == ["cedente", "gerente", "etapa", "data", "DESAGIO", "VALOR OPERADO", "PRAZO MEDIO"]
    body, total = lines[1:-1], lines[-1]
    assert body and all(row[1] == "CAMPINAS" and row[2] == "PAGO" for row in body)
    assert [row[:3] for row in body] == sorted(row[:3] for row in body)
    assert total[:4] == ["TOTAL", "", "", ""]


def test_output_folder_is_never_replaced(spark):
    out = tempfile.mkdtemp(prefix="cli-existing-")
    with pytest.raises(Exception):
        main(["counts", "--source", folder("sf0.01"), "--group", "ADM", "--output", out])
