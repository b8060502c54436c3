"""Streams split into several files, stopped, restarted and re-delivered.

The landed operations are copied into a fresh folder as several part files;
each run of a stream processes what has landed so far and stops.  After all
runs the maintained tables must equal the batch results.
"""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest

from recebiveis.operators.aggregate import group_summary
from recebiveis.operators.prepare import working_rows
from recebiveis.operators.versions import current_version
from recebiveis.plans.users import totals_per_user
from recebiveis.sources.tables import Sources
from recebiveis.streaming import derived, late, upsert
from recebiveis.jobs.streams import DAILY_SCHEMA, TOTALS_SCHEMA
from tests.conftest import assert_same_rows, folder

PARTS = 4


@pytest.fixture(scope="module")
def landing():
    """A landing folder whose operations arrive as several files, in shuffled order."""
    src = folder("odd")
    root = tempfile.mkdtemp(prefix="landing-")
    ops = pd.read_parquet(f"{src}/fato_operacoes.parquet").sample(frac=1.0, random_state=3)
    chunks = [ops.iloc[i::PARTS] for i in range(PARTS)]
    os.makedirs(f"{root}/fato_operacoes.parquet")
    for name in ("dimcedentesconsolidado", "manager_aliases", "entitlements", "pedidos_relatorio"):
        pd.read_parquet(f"{src}/{name}.parquet").to_parquet(f"{root}/{name}.parquet", index=False)

    def land(i: int) -> None:
        chunks[i].to_parquet(f"{root}/fato_operacoes.parquet/part-{i:03d}.parquet", index=False)

    return root, land


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit record (and its checksum) this test's stream wrote."""
    commits = sorted(int(f) for f in os.listdir(f"{checkpoint}/commits") if f.isdigit())
    last = commits[-1]
    os.remove(f"{checkpoint}/commits/{last}")
    crc = f"{checkpoint}/commits/.{last}.crc"
    if os.path.exists(crc):
        os.remove(crc)


def test_upsert_survives_stop_restart_and_redelivery(spark, landing):
    root, land = landing
    work = tempfile.mkdtemp(prefix="upsert-")
    target, checkpoint = f"{work}/target", f"{work}/checkpoint"
    land(0)
    land(1)
    upsert.run_upsert(spark, root, target, checkpoint, max_files_per_trigger=1, buckets=4)
    land(2)
    land(3)
    upsert.run_upsert(spark, root, target, checkpoint, max_files_per_trigger=1, buckets=4)
    # Forget the last commit: the next start re-delivers that batch with the same id.
    _forget_last_commit(checkpoint)
    table = upsert.run_upsert(spark, root, target, checkpoint, max_files_per_trigger=1, buckets=4)
    expected = current_version(Sources(spark, root).operations).collect()
    assert_same_rows([tuple(r) for r in table.current().collect()], [tuple(r) for r in expected])


def test_streamed_summary_and_totals_follow_corrections(spark, landing):
    root, land = landing
    for i in range(PARTS):
        land(i)
    src = Sources(spark, root)
    work = tempfile.mkdtemp(prefix="derived-")
    refresh = [
        derived.summary_refresher(src.client_managers, src.aliases, f"{work}/summary"),
        derived.totals_refresher(src.client_managers, src.aliases, src.entitlements, f"{work}/totals"),
    ]
    upsert.run_upsert(spark, root, f"{work}/t", f"{work}/c", max_files_per_trigger=2, buckets=4, after_merge=refresh)
    current_rows = working_rows(current_version(src.operations), src.client_managers, src.aliases)
    expected_summary = group_summary(current_rows.filter("data IS NOT NULL")).collect()
    got_summary = derived.read_summary(spark, f"{work}/summary").collect()
    assert_same_rows([tuple(r) for r in got_summary], [tuple(r) for r in expected_summary])
    expected_totals = totals_per_user(current_rows, src.entitlements).collect()
    got_totals = derived.read_latest(spark, f"{work}/totals", TOTALS_SCHEMA).collect()
    assert_same_rows([tuple(r) for r in got_totals], [tuple(r) for r in expected_totals])


def test_daily_totals_restart_counts_every_row_once(spark, landing):
    root, land = landing
    for i in range(PARTS):
        land(i)
    work = tempfile.mkdtemp(prefix="late-")
    args = (spark, root, f"{work}/totals", f"{work}/late", f"{work}/checkpoint")
    for q in late.start_daily_totals(*args, max_files_per_trigger=3):
        q.awaitTermination()
    for q in late.start_daily_totals(*args, max_files_per_trigger=3):
        q.awaitTermination()
    batch_rows = late.with_lateness(Sources(spark, root).operations)
    expected = late.daily_totals(batch_rows).collect()
    got = derived.read_latest(spark, f"{work}/totals", DAILY_SCHEMA).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in expected])
    late_rows = spark.read.parquet(f"{work}/late")
    assert late_rows.count() == batch_rows.filter("atrasada").count()
