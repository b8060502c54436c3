"""Streaming jobs, each run over everything landed (``availableNow``) and then
read back from the tables they maintain.  Every run gets fresh target and
checkpoint folders; the streaming functions take explicit paths for
long-running use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from recebiveis.jobs.sql_fragments import WORKING_ROWS_FULL_SQL, parse_date_sql
from recebiveis.jobs.users import TOTALS_PER_USER_SQL
from recebiveis.jobs.versions import OPERATIONS_CURRENT_VERSION_SQL
from recebiveis.session import new_run_path
from recebiveis.sources.tables import Sources
from recebiveis.streaming import derived, late, upsert

TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("user_group", T.StringType()),
        T.StructField("total_desagio", T.DecimalType(28, 2)),
        T.StructField("total_valor_operado", T.DecimalType(28, 2)),
        T.StructField("prazo_medio_geral", T.DoubleType()),
    ]
)
DAILY_SCHEMA = T.StructType(
    [
        T.StructField("dia", T.DateType()),
        T.StructField("n_no_prazo", T.LongType()),
        T.StructField("valor_no_prazo", T.DecimalType(28, 2)),
        T.StructField("n_atrasadas", T.LongType()),
    ]
)


def incremental_upsert_operations(spark: SparkSession, folder: str) -> DataFrame:
    base = new_run_path(spark, "incremental_upsert")
    table = upsert.run_upsert(spark, folder, f"{base}/target", f"{base}/checkpoint")
    return table.current()


INCREMENTAL_UPSERT_OPERATIONS_SQL = OPERATIONS_CURRENT_VERSION_SQL

_CURRENT_W = WORKING_ROWS_FULL_SQL.replace(
    "FROM fato_operacoes f", f"FROM ({OPERATIONS_CURRENT_VERSION_SQL}) f"
)


def streaming_group_summary(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    base = new_run_path(spark, "streaming_group_summary")
    refresh = derived.summary_refresher(src.client_managers, src.aliases, f"{base}/summary")
    upsert.run_upsert(spark, folder, f"{base}/target", f"{base}/checkpoint", after_merge=[refresh])
    return derived.read_summary(spark, f"{base}/summary")


STREAMING_GROUP_SUMMARY_SQL = f"""
SELECT cedente, gerente, etapa, max(data) AS data,
       CAST(coalesce(sum(valor_desagio), 0) AS DECIMAL(28,2)) AS valor_desagio,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto,
       sum(prazo_medio)::DOUBLE / nullif(count(prazo_medio), 0) AS prazo_medio
FROM ({_CURRENT_W}) w
WHERE data IS NOT NULL AND cedente IS NOT NULL AND gerente IS NOT NULL AND etapa IS NOT NULL
GROUP BY cedente, gerente, etapa
"""


def streaming_totals_per_user(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    base = new_run_path(spark, "streaming_totals_per_user")
    refresh = derived.totals_refresher(src.client_managers, src.aliases, src.entitlements, f"{base}/totals")
    upsert.run_upsert(spark, folder, f"{base}/target", f"{base}/checkpoint", after_merge=[refresh])
    return derived.read_latest(spark, f"{base}/totals", TOTALS_SCHEMA)


STREAMING_TOTALS_PER_USER_SQL = TOTALS_PER_USER_SQL.replace(
    "FROM fato_operacoes f", f"FROM ({OPERATIONS_CURRENT_VERSION_SQL}) f"
)


def daily_totals_late_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    base = new_run_path(spark, "daily_totals_late_cutoff")
    queries = late.start_daily_totals(spark, folder, f"{base}/totals", f"{base}/late", f"{base}/checkpoint")
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return derived.read_latest(spark, f"{base}/totals", DAILY_SCHEMA)


DAILY_TOTALS_LATE_CUTOFF_SQL = f"""
WITH r AS (
  SELECT CAST({parse_date_sql('data')} AS DATE) AS dia, carregado_em, valor_bruto FROM fato_operacoes
),
d AS (SELECT *, date_diff('day', dia, CAST(carregado_em AS DATE)) > 30 AS atrasada FROM r WHERE dia IS NOT NULL)
SELECT dia, count(*) FILTER (WHERE NOT atrasada) AS n_no_prazo,
       CAST(coalesce(sum(valor_bruto) FILTER (WHERE NOT atrasada), 0) AS DECIMAL(28,2)) AS valor_no_prazo,
       count(*) FILTER (WHERE atrasada) AS n_atrasadas
FROM d GROUP BY dia
"""
