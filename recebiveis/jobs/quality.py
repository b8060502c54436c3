"""Data-quality jobs: validation with quarantine, tax ids, orphans, fan-out,
spelling variants, unmapped managers, entitlement coverage and requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.jobs.reports import load_partials
from recebiveis.jobs.sql_fragments import WORKING_ROWS_SQL, WHITE_SPACE_CLASS, folded_upper_sql, parse_date_sql, strip_upper_sql
from recebiveis.operators import quality
from recebiveis.session import new_run_path
from recebiveis.sources.tables import Sources

W = f"({WORKING_ROWS_SQL})"


def validate_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Split landed rows into a clean table and a quarantine table with reasons.

    One pass writes one dataset partitioned by the verdict: its
    ``valido=true`` folder is the clean table and ``valido=false`` the
    quarantine, each row with its reasons.  The result lists every row's
    verdict, read back from the written tables.
    """
    checked = quality.with_reasons(Sources(spark, folder).operations)
    path = new_run_path(spark, "operations_validated")
    checked.write.partitionBy("valido").parquet(path)
    # With a declared schema a verdict that no row has needs no folder.
    return spark.read.schema(checked.schema).parquet(path).select("id_operacao", "carregado_em", "valido", "motivos")


VALIDATE_OPERATIONS_SQL = f"""
WITH r AS (
  SELECT id_operacao, carregado_em, list_filter([
    CASE WHEN cpf_cnpj_cedente IS NULL OR NOT regexp_matches(trim(cpf_cnpj_cedente, ' '), '^([0-9]{{11}}|[0-9]{{14}})$')
         THEN 'chave_invalida' END,
    CASE WHEN {parse_date_sql('data')} IS NULL THEN 'data_invalida' END,
    CASE WHEN valor_bruto IS NULL THEN 'valor_ausente' END], lambda x: x IS NOT NULL) AS motivos
  FROM fato_operacoes
)
SELECT id_operacao, carregado_em, len(motivos) = 0 AS valido, motivos FROM r
"""


def validate_tax_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_tax_ids(Sources(spark, folder).operations)


def _check_digit_sql(d: str, weights: list[int]) -> str:
    terms = " + ".join(f"CAST(substr({d}, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights))
    return f"(CASE WHEN ({terms}) % 11 < 2 THEN 0 ELSE 11 - ({terms}) % 11 END)"


def _tax_ids_sql() -> str:
    d = "digitos"
    cnpj = (
        f"{_check_digit_sql(d, [5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} = CAST(substr({d}, 13, 1) AS INTEGER) AND "
        f"{_check_digit_sql(d, [6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2])} = CAST(substr({d}, 14, 1) AS INTEGER)"
    )
    cpf = (
        f"{_check_digit_sql(d, [10, 9, 8, 7, 6, 5, 4, 3, 2])} = CAST(substr({d}, 10, 1) AS INTEGER) AND "
        f"{_check_digit_sql(d, [11, 10, 9, 8, 7, 6, 5, 4, 3, 2])} = CAST(substr({d}, 11, 1) AS INTEGER)"
    )
    return f"""
WITH ids AS (
  SELECT cpf_cnpj_cedente, regexp_replace(cpf_cnpj_cedente, '[^0-9]', '', 'g') AS digitos, count(*) AS n_linhas
  FROM fato_operacoes WHERE cpf_cnpj_cedente IS NOT NULL GROUP BY cpf_cnpj_cedente
)
SELECT cpf_cnpj_cedente, digitos,
       CASE length(digitos) WHEN 14 THEN 'CNPJ' WHEN 11 THEN 'CPF' END AS tipo,
       cpf_cnpj_cedente = digitos AS limpo,
       CASE WHEN length(digitos) NOT IN (11, 14) THEN false
            WHEN length(replace(digitos, substr(digitos, 1, 1), '')) = 0 THEN false
            WHEN length(digitos) = 14 THEN {cnpj}
            ELSE {cpf} END AS valido,
       n_linhas
FROM ids
"""


VALIDATE_TAX_IDS_SQL = _tax_ids_sql()


def orphan_operations(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return quality.orphan_operations(src.operations, src.client_managers)


ORPHAN_OPERATIONS_SQL = """
SELECT cpf_cnpj_cedente, count(*) AS n_linhas,
       CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto, min(cedente) AS cedente_exemplo
FROM fato_operacoes f
WHERE cpf_cnpj_cedente IS NULL OR NOT EXISTS (SELECT 1 FROM dimcedentesconsolidado d WHERE d.cpf_cnpj = f.cpf_cnpj_cedente)
GROUP BY cpf_cnpj_cedente
"""


def dimension_fanout_impact(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return quality.dimension_fanout_impact(src.operations, src.client_managers)


DIMENSION_FANOUT_IMPACT_SQL = """
WITH k AS (
  SELECT cpf_cnpj, count(*) AS n_linhas_dim, count(DISTINCT gerente) AS n_gerentes
  FROM dimcedentesconsolidado WHERE cpf_cnpj IS NOT NULL GROUP BY cpf_cnpj HAVING count(*) >= 2
),
o AS (SELECT cpf_cnpj_cedente, count(*) AS n, sum(valor_bruto) AS s FROM fato_operacoes GROUP BY cpf_cnpj_cedente)
SELECT k.cpf_cnpj, k.n_linhas_dim, k.n_gerentes, coalesce(o.n, 0) AS n_operacoes,
       CAST(coalesce(o.s, 0) * (k.n_linhas_dim - 1) AS DECIMAL(38,2)) AS valor_bruto_extra
FROM k LEFT JOIN o ON o.cpf_cnpj_cedente = k.cpf_cnpj
"""


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.client_name_variants(Sources(spark, folder).operations)


CLIENT_NAME_VARIANTS_SQL = f"""
WITH p AS (SELECT DISTINCT cpf_cnpj_cedente, cedente FROM fato_operacoes
           WHERE cpf_cnpj_cedente IS NOT NULL AND cedente IS NOT NULL)
SELECT cpf_cnpj_cedente, count(*) AS n_variantes,
       count(DISTINCT upper(regexp_replace(regexp_replace(cedente, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g'),
                                           '{WHITE_SPACE_CLASS}+', ' ', 'g'))) AS n_formas,
       list_sort(list(cedente)) AS variantes
FROM p GROUP BY cpf_cnpj_cedente HAVING count(*) >= 2
"""


def unmapped_manager_spellings(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return quality.unmapped_manager_spellings(src.client_managers, src.aliases)


UNMAPPED_MANAGER_SPELLINGS_SQL = f"""
WITH g AS (
  SELECT gerente, {strip_upper_sql('gerente')} AS forma, count(DISTINCT cpf_cnpj) AS n_clientes
  FROM dimcedentesconsolidado WHERE gerente IS NOT NULL GROUP BY gerente
)
SELECT gerente, forma,
       forma IN (SELECT short_name FROM manager_aliases) AS igual_a_curto,
       gerente IN (SELECT short_name FROM manager_aliases) AS e_curto_exato,
       n_clientes
FROM g WHERE forma NOT IN (SELECT raw_name FROM manager_aliases)
"""


def entitlement_coverage(spark: SparkSession, folder: str) -> DataFrame:
    partials = load_partials(spark, folder, keys=("gerente", "_dated"), filters=None, scoped=False)
    managers = (
        partials.filter(F.col("gerente").isNotNull())
        .groupBy("gerente")
        .agg(F.sum(F.when(F.col("_dated"), F.col("n_linhas")).otherwise(F.lit(0))).alias("n_dated"))
    )
    return quality.coverage_from_manager_counts(managers, Sources(spark, folder).entitlements)


ENTITLEMENT_COVERAGE_SQL = f"""
WITH m AS (SELECT gerente AS valor, count(data) AS n_linhas FROM {W} w WHERE gerente IS NOT NULL GROUP BY gerente),
u AS (SELECT coalesce(user_group, 'SEM_GRUPO') AS valor, count(*) AS n_usuarios FROM entitlements
      WHERE coalesce(user_group, 'SEM_GRUPO') <> 'ADM' GROUP BY 1)
SELECT coalesce(m.valor, u.valor) AS valor, coalesce(u.n_usuarios, 0) AS n_usuarios, coalesce(m.n_linhas, 0) AS n_linhas
FROM m FULL OUTER JOIN u ON m.valor = u.valor
"""


def validate_report_requests(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    combinations = load_partials(spark, folder, filters=None, scoped=False)
    return quality.validate_report_requests(src.requests, src.entitlements, combinations)


VALIDATE_REPORT_REQUESTS_SQL = f"""
WITH w AS (SELECT * FROM {W} w0),
vals AS (
  SELECT DISTINCT 'cedente' AS facet, cedente AS value FROM w WHERE cedente IS NOT NULL
  UNION SELECT DISTINCT 'gerente', gerente FROM w WHERE gerente IS NOT NULL
  UNION SELECT DISTINCT 'etapa', etapa FROM w WHERE etapa IS NOT NULL
),
chosen AS (
  SELECT pedido_id, 'cedente' AS facet, unnest(cedentes) AS value FROM pedidos_relatorio
  UNION ALL SELECT pedido_id, 'gerente', unnest(gerentes) FROM pedidos_relatorio
  UNION ALL SELECT pedido_id, 'etapa', unnest(etapas) FROM pedidos_relatorio
),
missing AS (
  SELECT DISTINCT c.pedido_id FROM chosen c LEFT JOIN vals v ON c.facet = v.facet AND c.value = v.value
  WHERE v.value IS NULL
)
SELECT p.pedido_id,
       p.username NOT IN (SELECT username FROM entitlements) AS usuario_desconhecido,
       coalesce(p.data_inicio IS NOT NULL AND p.data_fim IS NOT NULL AND p.data_inicio > p.data_fim, false) AS periodo_invertido,
       (p.data_inicio IS NULL) <> (p.data_fim IS NULL) AS periodo_parcial,
       p.pedido_id IN (SELECT pedido_id FROM missing) AS selecao_inexistente
FROM pedidos_relatorio p
"""


def stage_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stage_spelling_variants(Sources(spark, folder).operations)


STAGE_SPELLING_VARIANTS_SQL = f"""
WITH s AS (
  SELECT etapa, {folded_upper_sql('etapa')} AS forma, count(*) AS n_linhas,
         CAST(coalesce(sum(valor_bruto), 0) AS DECIMAL(28,2)) AS valor_bruto
  FROM fato_operacoes WHERE etapa IS NOT NULL GROUP BY etapa
)
SELECT etapa, forma, count(*) OVER (PARTITION BY forma) AS n_grafias, n_linhas, valor_bruto FROM s
"""
