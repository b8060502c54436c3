"""Jobs for the desks that look after clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recebiveis.jobs.sql_fragments import (
    CANONICAL_DIM_SQL,
    WHITE_SPACE_CLASS,
    WORKING_ROWS_FULL_SQL,
    folded_upper_sql,
    parse_date_sql,
    strip_upper_sql,
)
from recebiveis.jobs.versions import OPERATIONS_CURRENT_VERSION_SQL
from recebiveis.operators import clients
from recebiveis.session import new_run_path
from recebiveis.sources.tables import Sources


def clean_client_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dimension with one row per client, and apart from it the rows that name no client.

    The result is the written dimension.
    """
    src = Sources(spark, folder)
    rows = src.client_managers
    rows.filter(~clients.has_document(rows)).write.parquet(new_run_path(spark, "clients_quarantine"))
    path = new_run_path(spark, "clients")
    clients.clean_client_dimension(rows, src.aliases).write.parquet(path)
    return spark.read.parquet(path)


CLEAN_CLIENT_DIMENSION_SQL = f"""
WITH d AS (
  SELECT regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS documento, nullif({strip_upper_sql('gerente')}, '') AS nome
  FROM dimcedentesconsolidado
),
s AS (SELECT {strip_upper_sql('short_name')} AS nome, min(short_name) AS short_name FROM manager_aliases GROUP BY ALL),
c AS (
  SELECT documento, count(*) AS n_linhas,
         coalesce(list_sort(list(DISTINCT coalesce(a.short_name, s.short_name, d.nome))
                            FILTER (WHERE d.nome IS NOT NULL)), CAST([] AS VARCHAR[])) AS gerentes
  FROM d LEFT JOIN manager_aliases a ON a.raw_name = d.nome LEFT JOIN s ON s.nome = d.nome
  WHERE documento <> '' GROUP BY documento
)
SELECT documento, CASE WHEN len(gerentes) = 1 THEN gerentes[1] END AS gerente, gerentes,
       CASE len(gerentes) WHEN 1 THEN 'ok' WHEN 0 THEN 'sem_gerente' ELSE 'conflito' END AS situacao, n_linhas
FROM c
"""


def maturity_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When each desk's open operations fall due, by month."""
    src = Sources(spark, folder)
    return clients.maturity_calendar(src.operations, src.client_managers, src.aliases, src.stage_aliases)


MATURITY_CALENDAR_SQL = f"""
WITH o AS (
  SELECT cpf_cnpj_cedente, valor_bruto,
         {parse_date_sql('data')} + to_seconds(CAST(prazo_medio * 86400 AS BIGINT)) AS vence
  FROM (SELECT * REPLACE ({folded_upper_sql('etapa')} AS etapa) FROM ({OPERATIONS_CURRENT_VERSION_SQL}) v) c
  LEFT JOIN stage_aliases a ON a.raw_name = c.etapa
  WHERE coalesce(a.short_name, c.etapa) = 'ABERTO'
),
g AS (SELECT DISTINCT cpf_cnpj, gerente FROM ({CANONICAL_DIM_SQL}) dm WHERE gerente IS NOT NULL)
SELECT g.gerente, CASE WHEN year(vence) BETWEEN 1 AND 9999 THEN strftime(vence, '%Y-%m') END AS mes,
       count(*) AS n_operacoes, CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto
FROM o LEFT JOIN g ON o.cpf_cnpj_cedente = g.cpf_cnpj
GROUP BY ALL
"""


def quiet_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Each desk's clients who have never been silent for so long."""
    src = Sources(spark, folder)
    return clients.quiet_clients(src.operations, src.client_managers, src.aliases)


_CURRENT_ROWS_SQL = WORKING_ROWS_FULL_SQL.replace("fato_operacoes f", f"({OPERATIONS_CURRENT_VERSION_SQL}) f")

QUIET_CLIENTS_SQL = f"""
WITH w AS (
  SELECT gerente, regexp_replace({strip_upper_sql('cedente')}, '{WHITE_SPACE_CLASS}+', ' ', 'g') AS cliente,
         CAST(data AS DATE) AS dia, valor_bruto, max(CAST(data AS DATE)) OVER () AS fim
  FROM ({_CURRENT_ROWS_SQL}) r
),
d AS (
  SELECT gerente, cliente, dia, fim, sum(valor_bruto) AS valor,
         dia - lag(dia) OVER (PARTITION BY gerente, cliente ORDER BY dia) AS intervalo
  FROM w WHERE gerente IS NOT NULL AND cliente <> '' AND dia IS NOT NULL GROUP BY gerente, cliente, dia, fim
)
SELECT gerente, cliente, max(dia) AS ultimo_dia, CAST(max(fim) - max(dia) AS INTEGER) AS dias_silencio,
       CAST(max(intervalo) AS INTEGER) AS maior_intervalo, CAST(coalesce(sum(valor), 0) AS DECIMAL(28,2)) AS valor_operado
FROM d GROUP BY gerente, cliente HAVING max(fim) - max(dia) > max(intervalo)
"""
