"""Jobs that explain figures: months since their close, the report's TOTAL step
by step, and operations that no desk's report shows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recebiveis.jobs.sql_fragments import CANONICAL_DIM_SQL, WHITE_SPACE_CLASS, WORKING_ROWS_FULL_SQL, parse_date_sql, strip_upper_sql
from recebiveis.jobs.versions import OPERATIONS_CURRENT_VERSION_SQL
from recebiveis.operators import history, reconcile
from recebiveis.sources.tables import Sources


def month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each desk's monthly gross value when the month closed and now."""
    src = Sources(spark, folder)
    return history.month_close_restatement(src.operations, src.client_managers, src.aliases)


MONTH_CLOSE_RESTATEMENT_SQL = f"""
WITH versions AS (
  SELECT *, {parse_date_sql('data')} AS dia,
         lead(carregado_em) OVER (PARTITION BY id_operacao ORDER BY carregado_em) AS seguinte
  FROM (SELECT DISTINCT * FROM fato_operacoes) d
),
flagged AS (
  SELECT *, strftime(dia, '%Y-%m') AS mes, seguinte IS NULL AS atual,
         carregado_em < date_trunc('month', dia) + INTERVAL 1 MONTH
         AND (seguinte IS NULL OR seguinte >= date_trunc('month', dia) + INTERVAL 1 MONTH) AS no_fechamento
  FROM versions WHERE dia IS NOT NULL
),
months AS (
  SELECT dm.gerente, mes,
         count(*) FILTER (WHERE no_fechamento) AS n_fechamento,
         CAST(coalesce(sum(valor_bruto) FILTER (WHERE no_fechamento), 0) AS DECIMAL(28,2)) AS valor_fechamento,
         count(*) FILTER (WHERE atual) AS n_atual,
         CAST(coalesce(sum(valor_bruto) FILTER (WHERE atual), 0) AS DECIMAL(28,2)) AS valor_atual
  FROM flagged f JOIN ({CANONICAL_DIM_SQL}) dm ON f.cpf_cnpj_cedente = dm.cpf_cnpj
  WHERE dm.gerente IS NOT NULL AND (no_fechamento OR atual) GROUP BY dm.gerente, mes
)
SELECT *, CAST(valor_atual - valor_fechamento AS DECIMAL(28,2)) AS diferenca FROM months
"""


def report_value_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """From the operations' current value to the admin report's TOTAL and the sum of its lines."""
    src = Sources(spark, folder)
    return reconcile.report_value_bridge(src.operations, src.client_managers)


def _bridge_sql() -> str:
    rows = f"SELECT valor_desagio, valor_bruto FROM ({OPERATIONS_CURRENT_VERSION_SQL}) c"
    once = "SELECT DISTINCT * FROM fato_operacoes"
    w = f"({WORKING_ROWS_FULL_SQL})"
    null_key = "(cedente IS NULL OR gerente IS NULL OR etapa IS NULL)"
    # Each step as what it adds and what it takes away.
    steps = [
        ("operacoes_atuais", [(1, rows)]),
        ("versoes_antigas", [(1, f"SELECT valor_desagio, valor_bruto FROM ({once}) o"), (-1, rows)]),
        ("repeticoes", [(1, "SELECT valor_desagio, valor_bruto FROM fato_operacoes"), (-1, f"SELECT valor_desagio, valor_bruto FROM ({once}) o")]),
        ("duplicacao_dimensao", [(1, f"SELECT valor_desagio, valor_bruto FROM {w} w"), (-1, "SELECT valor_desagio, valor_bruto FROM fato_operacoes")]),
        ("sem_data", [(-1, f"SELECT valor_desagio, valor_bruto FROM {w} w WHERE data IS NULL")]),
        ("total_relatorio", [(1, f"SELECT valor_desagio, valor_bruto FROM {w} w WHERE data IS NOT NULL")]),
        ("chave_nula", [(-1, f"SELECT valor_desagio, valor_bruto FROM {w} w WHERE data IS NOT NULL AND {null_key}")]),
        ("soma_linhas", [(1, f"SELECT valor_desagio, valor_bruto FROM {w} w WHERE data IS NOT NULL AND NOT {null_key}")]),
    ]
    parts = []
    for number, (name, terms) in enumerate(steps, 1):
        signed = " UNION ALL ".join(f"SELECT {sign} AS s, * FROM ({term}) t" for sign, term in terms)
        parts.append(
            f"SELECT {number} AS ordem, '{name}' AS componente, CAST(coalesce(sum(s), 0) AS BIGINT) AS n_linhas, "
            f"CAST(coalesce(sum(s * valor_desagio), 0) AS DECIMAL(38,2)) AS valor_desagio, "
            f"CAST(coalesce(sum(s * valor_bruto), 0) AS DECIMAL(38,2)) AS valor_bruto FROM ({signed}) u"
        )
    return " UNION ALL ".join(parts)


REPORT_VALUE_BRIDGE_SQL = _bridge_sql()


def orphan_manager_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The desks that operations without a manager probably belong to."""
    src = Sources(spark, folder)
    return reconcile.orphan_manager_candidates(src.operations, src.client_managers, src.aliases)


_NAME = f"regexp_replace({strip_upper_sql('cedente')}, '{WHITE_SPACE_CLASS}+', ' ', 'g')"

ORPHAN_MANAGER_CANDIDATES_SQL = f"""
WITH dm AS ({CANONICAL_DIM_SQL}),
o AS (
  SELECT cpf_cnpj_cedente, cedente, count(*)::BIGINT AS n_linhas,
         CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto,
         regexp_replace(cpf_cnpj_cedente, '[^0-9]', '', 'g') AS digitos, {_NAME} AS nome
  FROM fato_operacoes f WHERE NOT EXISTS (SELECT 1 FROM dm WHERE dm.cpf_cnpj = f.cpf_cnpj_cedente)
  GROUP BY cpf_cnpj_cedente, cedente
),
por_documento AS (
  SELECT regexp_replace(cpf_cnpj, '[^0-9]', '', 'g') AS digitos, list_sort(list(DISTINCT gerente)) AS gerentes
  FROM dm WHERE gerente IS NOT NULL GROUP BY ALL
),
por_nome AS (
  SELECT {_NAME} AS nome, list_sort(list(DISTINCT gerente)) AS gerentes
  FROM fato_operacoes f JOIN dm ON dm.cpf_cnpj = f.cpf_cnpj_cedente WHERE gerente IS NOT NULL GROUP BY ALL
)
SELECT o.cpf_cnpj_cedente, o.cedente, o.n_linhas, o.valor_bruto,
       coalesce(d.gerentes, n.gerentes, CAST([] AS VARCHAR[])) AS gerentes,
       CASE WHEN d.gerentes IS NOT NULL THEN 'documento' WHEN n.gerentes IS NOT NULL THEN 'nome' END AS base
FROM o LEFT JOIN por_documento d ON o.digitos <> '' AND o.digitos = d.digitos
LEFT JOIN por_nome n ON o.nome <> '' AND o.nome = n.nome
"""
