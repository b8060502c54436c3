"""Daily totals with a 30-day late cutoff, as a stream.

Every landed row with a readable date counts (repeats too).  A row is on
time when it was loaded at most 30 days after its operation day; later rows
are set aside in their own table and only counted per day.  Two streaming
queries share the source:

* the daily totals: a streaming aggregation by operation day in complete
  mode (its state is one row per calendar day, bounded by the time span),
  written per batch as a new version of the totals table;
* the late rows: an append-only file sink, exactly-once through its own
  checkpoint and commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recebiveis.functions.dates import operation_day, parse_operation_date
from recebiveis.operators.aggregate import money_sum
from recebiveis.operators.versions import LATE_AFTER_DAYS
from recebiveis.sources.tables import read_stream
from recebiveis.streaming.derived import write_version


def with_lateness(rows: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    parsed = rows.withColumn("_data", parse_operation_date(F.col("data"))).filter(F.col("_data").isNotNull())
    return parsed.withColumn("dia", operation_day(F.col("_data"))).withColumn(
        "atrasada", F.datediff(operation_day(F.col("carregado_em")), F.col("dia")) > late_after
    )


def daily_totals(rows: DataFrame) -> DataFrame:
    """Per operation day: on-time count and value, late count (batch or stream)."""
    on_time = ~F.col("atrasada")
    return rows.groupBy("dia").agg(
        F.count(F.when(on_time, F.lit(1))).alias("n_no_prazo"),
        money_sum(F.when(on_time, F.col("valor_bruto"))).alias("valor_no_prazo"),
        F.count(F.when(F.col("atrasada"), F.lit(1))).alias("n_atrasadas"),
    )


def start_daily_totals(
    spark: SparkSession,
    folder: str,
    totals_path: str,
    late_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    rows = with_lateness(read_stream(spark, folder, "fato_operacoes", max_files_per_trigger))
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}

    totals = (
        daily_totals(rows)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_version(batch, totals_path, batch_id))
        .option("checkpointLocation", f"{checkpoint}/totals")
        .trigger(**trigger)
        .start()
    )
    late = (
        rows.filter(F.col("atrasada"))
        .drop("_data", "atrasada")
        .writeStream.format("parquet")
        .option("path", late_path)
        .option("checkpointLocation", f"{checkpoint}/late")
        .trigger(**trigger)
        .start()
    )
    return [totals, late]
