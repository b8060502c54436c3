"""Preparation jobs: the steps that turn landed rows into W, one at a time,
and the per-row display formats applied to the landed operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.functions.formatting import brl, brl_export, decimal_comma, short_date
from recebiveis.functions.dates import parse_operation_date
from recebiveis.jobs.sql_fragments import (
    CANONICAL_DIM_SQL,
    brl_export_sql,
    brl_sql,
    decimal_comma_sql,
    parse_date_sql,
    short_date_sql,
)
from recebiveis.operators import prepare
from recebiveis.operators.formatting import format_by_type as _format_by_type
from recebiveis.sources.tables import Sources

FACT_COLUMNS = (
    "id_operacao, cpf_cnpj_cedente, cedente, etapa, data, prazo_medio, valor_desagio, "
    "valor_bruto, captador, carregado_em"
)


def join_client_manager(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return prepare.join_client_manager(src.operations, src.client_managers)


JOIN_CLIENT_MANAGER_SQL = f"""
SELECT {', '.join('f.' + c.strip() for c in FACT_COLUMNS.split(','))}, d.gerente
FROM fato_operacoes f LEFT JOIN dimcedentesconsolidado d ON f.cpf_cnpj_cedente = d.cpf_cnpj
"""


def project_operations(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return prepare.project_operations(prepare.join_client_manager(src.operations, src.client_managers))


PROJECT_OPERATIONS_SQL = """
SELECT f.cedente, d.gerente, f.etapa, f.data, f.prazo_medio, f.valor_desagio, f.valor_bruto
FROM fato_operacoes f LEFT JOIN dimcedentesconsolidado d ON f.cpf_cnpj_cedente = d.cpf_cnpj
"""


def coerce_dates(spark: SparkSession, folder: str) -> DataFrame:
    ops = Sources(spark, folder).operations
    return ops.select(
        "id_operacao", "carregado_em", F.col("data").alias("data_texto"), parse_operation_date(F.col("data")).alias("data")
    )


COERCE_DATES_SQL = f"""
SELECT id_operacao, carregado_em, data AS data_texto, {parse_date_sql('data')} AS data FROM fato_operacoes
"""


def normalize_managers(spark: SparkSession, folder: str) -> DataFrame:
    src = Sources(spark, folder)
    return prepare.normalize_managers(src.client_managers, src.aliases, keep_original_as="gerente_original").select(
        "cpf_cnpj", "gerente_original", "gerente"
    )


NORMALIZE_MANAGERS_SQL = CANONICAL_DIM_SQL


def format_currency(spark: SparkSession, folder: str) -> DataFrame:
    ops = Sources(spark, folder).operations
    return ops.select(
        "id_operacao",
        "carregado_em",
        brl(F.col("valor_desagio")).alias("desagio_brl"),
        brl(F.col("valor_bruto")).alias("bruto_brl"),
    )


FORMAT_CURRENCY_SQL = f"""
SELECT id_operacao, carregado_em, {brl_sql('valor_desagio')} AS desagio_brl, {brl_sql('valor_bruto')} AS bruto_brl
FROM fato_operacoes
"""


def format_currency_export(spark: SparkSession, folder: str) -> DataFrame:
    ops = Sources(spark, folder).operations
    return ops.select(
        "id_operacao",
        "carregado_em",
        brl_export(F.col("valor_desagio")).alias("desagio_brl"),
        brl_export(F.col("valor_bruto")).alias("bruto_brl"),
    )


FORMAT_CURRENCY_EXPORT_SQL = f"""
SELECT id_operacao, carregado_em, {brl_export_sql('valor_desagio')} AS desagio_brl,
       {brl_export_sql('valor_bruto')} AS bruto_brl
FROM fato_operacoes
"""


def format_decimal(spark: SparkSession, folder: str, digits: int = 2) -> DataFrame:
    ops = Sources(spark, folder).operations
    return ops.select("id_operacao", "carregado_em", decimal_comma(F.col("prazo_medio"), digits).alias("prazo_txt"))


FORMAT_DECIMAL_SQL = f"""
SELECT id_operacao, carregado_em, {decimal_comma_sql('prazo_medio', 2)} AS prazo_txt FROM fato_operacoes
"""


def format_short_date(spark: SparkSession, folder: str) -> DataFrame:
    ops = Sources(spark, folder).operations
    return ops.select("id_operacao", "carregado_em", short_date(parse_operation_date(F.col("data"))).alias("data_txt"))


FORMAT_SHORT_DATE_SQL = f"""
SELECT id_operacao, carregado_em, {short_date_sql(parse_date_sql('data'))} AS data_txt FROM fato_operacoes
"""


def format_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return _format_by_type(Sources(spark, folder).operations)


FORMAT_BY_TYPE_SQL = f"""
SELECT {brl_export_sql('id_operacao')} AS id_operacao, cpf_cnpj_cedente, cedente, etapa, data,
       {brl_export_sql('prazo_medio')} AS prazo_medio, {brl_export_sql('valor_desagio')} AS valor_desagio,
       {brl_export_sql('valor_bruto')} AS valor_bruto, captador, {short_date_sql('carregado_em')} AS carregado_em
FROM fato_operacoes
"""
