"""Jobs on repeated deliveries, corrections and load lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recebiveis.jobs.sql_fragments import parse_date_sql
from recebiveis.operators import versions
from recebiveis.session import new_run_path
from recebiveis.sources.tables import Sources


def dedup_exact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the deduplicated operations; the result is read back from it."""
    path = new_run_path(spark, "operations_dedup")
    versions.dedup_exact_rows(Sources(spark, folder).operations).write.parquet(path)
    return spark.read.parquet(path)


DEDUP_EXACT_ROWS_SQL = "SELECT DISTINCT * FROM fato_operacoes"


def operations_current_version(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current-state table, clustered by id; the result is read back."""
    path = new_run_path(spark, "operations_current")
    current = versions.current_version(Sources(spark, folder).operations)
    current.sortWithinPartitions("id_operacao").write.parquet(path)
    return spark.read.parquet(path)


OPERATIONS_CURRENT_VERSION_SQL = """
SELECT DISTINCT ON (id_operacao) * FROM fato_operacoes ORDER BY id_operacao, carregado_em DESC
"""


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return versions.stage_transitions(Sources(spark, folder).operations)


STAGE_TRANSITIONS_SQL = """
WITH v AS (SELECT DISTINCT id_operacao, carregado_em, etapa, valor_bruto FROM fato_operacoes),
p AS (
  SELECT lag(etapa) OVER (PARTITION BY id_operacao ORDER BY carregado_em) AS etapa_de, etapa AS etapa_para,
         valor_bruto, row_number() OVER (PARTITION BY id_operacao ORDER BY carregado_em) AS k
  FROM v
)
SELECT etapa_de, etapa_para, count(*) AS n, CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto
FROM p WHERE k > 1 GROUP BY etapa_de, etapa_para
"""


def late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    return versions.late_arrivals_report(Sources(spark, folder).operations)


LATE_ARRIVALS_REPORT_SQL = f"""
WITH r AS (
  SELECT carregado_em, valor_bruto,
         date_diff('day', CAST({parse_date_sql('data')} AS DATE), CAST(carregado_em AS DATE)) AS lag
  FROM fato_operacoes WHERE {parse_date_sql('data')} IS NOT NULL
)
SELECT strftime(carregado_em, '%Y-%m') AS mes_carga, count(*) AS n_linhas,
       count(*) FILTER (WHERE lag > 30) AS n_atrasadas,
       CAST(coalesce(sum(valor_bruto) FILTER (WHERE lag > 30), 0) AS DECIMAL(28,2)) AS valor_bruto_atrasado,
       CAST(max(lag) AS INTEGER) AS lag_max
FROM r GROUP BY 1
"""
