"""Streaming merge of landed operations into the current-state table.

The landing folder is read as a file stream with the declared schema.  Each
micro-batch is merged by ``foreachBatch`` (see
:class:`recebiveis.streaming.state.CurrentStateTable`); progress is recorded
in the query's checkpoint, so a stopped query restarts from the first batch
it had not committed, and a re-delivered batch is rewritten, never added
twice.  Optional ``after_merge`` callbacks refresh derived tables from the
merged state in the same batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from recebiveis.sources.tables import read_stream
from recebiveis.streaming.state import DEFAULT_BUCKETS, CurrentStateTable

AfterMerge = Callable[[CurrentStateTable, int], None]


def start_upsert(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    buckets: int = DEFAULT_BUCKETS,
    after_merge: list[AfterMerge] | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> tuple[StreamingQuery, CurrentStateTable]:
    """Start the merge stream; returns the running query and its target table."""
    table = CurrentStateTable(spark, target, buckets)
    callbacks = list(after_merge or [])

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = table.merge(batch)
        for callback in callbacks if version else ():
            callback(table, version)

    stream = read_stream(spark, folder, "fato_operacoes", max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), table


def run_upsert(spark: SparkSession, folder: str, target: str, checkpoint: str, **kwargs) -> CurrentStateTable:
    """Merge everything currently landed, then stop."""
    query, table = start_upsert(spark, folder, target, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return table
