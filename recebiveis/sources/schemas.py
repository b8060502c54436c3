"""Declared schemas of the source tables.

Sources are always read with these schemas, never inferred, so a change in
the landing system shows up as an error instead of a silently different
type.  Tax ids stay text to keep leading zeros; amounts are decimals so sums
are exact.
"""

from pyspark.sql import types as T

OPERATIONS = T.StructType(
    [
        T.StructField("id_operacao", T.LongType()),
        T.StructField("cpf_cnpj_cedente", T.StringType()),
        T.StructField("cedente", T.StringType()),
        T.StructField("etapa", T.StringType()),
        T.StructField("data", T.StringType()),
        T.StructField("prazo_medio", T.DecimalType(9, 2)),
        T.StructField("valor_desagio", T.DecimalType(18, 2)),
        T.StructField("valor_bruto", T.DecimalType(18, 2)),
        T.StructField("captador", T.StringType()),
        T.StructField("carregado_em", T.TimestampNTZType()),
    ]
)

CLIENT_MANAGERS = T.StructType(
    [
        T.StructField("cpf_cnpj", T.StringType()),
        T.StructField("gerente", T.StringType()),
    ]
)

MANAGER_ALIASES = T.StructType(
    [
        T.StructField("raw_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
    ]
)

ENTITLEMENTS = T.StructType(
    [
        T.StructField("username", T.StringType()),
        T.StructField("user_group", T.StringType()),
    ]
)

REPORT_REQUESTS = T.StructType(
    [
        T.StructField("pedido_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("pedido_em", T.TimestampNTZType()),
        T.StructField("data_inicio", T.DateType()),
        T.StructField("data_fim", T.DateType()),
        T.StructField("cedentes", T.ArrayType(T.StringType())),
        T.StructField("gerentes", T.ArrayType(T.StringType())),
        T.StructField("etapas", T.ArrayType(T.StringType())),
    ]
)

STAGE_ALIASES = MANAGER_ALIASES  # the same two columns, for stages

# Table name in the landing folder -> declared schema.
SOURCE_SCHEMAS = {
    "fato_operacoes": OPERATIONS,
    "dimcedentesconsolidado": CLIENT_MANAGERS,
    "manager_aliases": MANAGER_ALIASES,
    "stage_aliases": STAGE_ALIASES,
    "entitlements": ENTITLEMENTS,
    "pedidos_relatorio": REPORT_REQUESTS,
}
