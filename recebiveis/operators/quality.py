"""Data-quality checks on landed operations and the lookup tables.

Each check is a grouped or joined pass over the tables; none collects
values to the driver.  Joins against the dimension are plain equi-joins (or
anti-joins) on exact text, matching how the report joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.dates import parse_operation_date
from recebiveis.functions.taxid import tax_id_kind, tax_id_valid
from recebiveis.functions.text import canonical_upper, collapsed_upper, digits_only, folded_upper
from recebiveis.operators.aggregate import money_sum
from recebiveis.operators.filters import ADMIN_GROUP, NO_GROUP
from recebiveis.operators.joins import broadcast_if_small

REASON_KEY = "chave_invalida"
REASON_DATE = "data_invalida"
REASON_VALUE = "valor_ausente"
TAX_ID_SHAPE = r"^([0-9]{11}|[0-9]{14})\z"


def with_reasons(operations: DataFrame) -> DataFrame:
    """Add ``motivos`` (reasons in fixed order) and ``valido``."""
    key = F.col("cpf_cnpj_cedente")
    bad_key = key.isNull() | ~F.trim(key).rlike(TAX_ID_SHAPE)
    bad_date = parse_operation_date(F.col("data")).isNull()
    no_value = F.col("valor_bruto").isNull()
    reasons = F.array_compact(
        F.array(
            F.when(bad_key, F.lit(REASON_KEY)),
            F.when(bad_date, F.lit(REASON_DATE)),
            F.when(no_value, F.lit(REASON_VALUE)),
        )
    )
    return operations.withColumn("motivos", reasons).withColumn("valido", F.size("motivos") == 0)


def validate_tax_ids(operations: DataFrame) -> DataFrame:
    """Kind, clean form and check digits of every distinct tax id, with its row count."""
    ids = (
        operations.filter(F.col("cpf_cnpj_cedente").isNotNull())
        .groupBy("cpf_cnpj_cedente")
        .agg(F.count(F.lit(1)).alias("n_linhas"))
    )
    digits = digits_only(F.col("cpf_cnpj_cedente"))
    return ids.select(
        "cpf_cnpj_cedente",
        digits.alias("digitos"),
        tax_id_kind(digits).alias("tipo"),
        (F.col("cpf_cnpj_cedente") == digits).alias("limpo"),
        tax_id_valid(digits).alias("valido"),
        "n_linhas",
    )


def orphan_operations(operations: DataFrame, client_managers: DataFrame) -> DataFrame:
    """Operations whose tax id is null or matches no dimension row, per tax id.

    Operations are reduced per tax id first (the result is per tax id
    anyway), so the anti-join sees one row per id instead of every operation.
    """
    per_id = operations.groupBy("cpf_cnpj_cedente").agg(
        F.count(F.lit(1)).alias("n_linhas"),
        money_sum("valor_bruto").alias("valor_bruto"),
        F.min("cedente").alias("cedente_exemplo"),
    )
    keys = client_managers.select(F.col("cpf_cnpj").alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return per_id.join(keys, per_id["cpf_cnpj_cedente"] == keys["_k"], "left_anti")


def dimension_fanout_impact(operations: DataFrame, client_managers: DataFrame) -> DataFrame:
    """Clients listed k >= 2 times and the gross value the join counts k - 1 extra times."""
    repeated = (
        client_managers.filter(F.col("cpf_cnpj").isNotNull())
        .groupBy("cpf_cnpj")
        .agg(F.count(F.lit(1)).alias("n_linhas_dim"), F.count_distinct("gerente").alias("n_gerentes"))
        .filter(F.col("n_linhas_dim") >= 2)
    )
    # Operations are reduced per tax id before the join, so the hot client is one row.
    per_id = operations.groupBy(F.col("cpf_cnpj_cedente").alias("cpf_cnpj")).agg(
        F.count(F.lit(1)).alias("n_operacoes"), F.sum("valor_bruto").alias("_bruto")
    )
    joined = repeated.join(per_id, "cpf_cnpj", "left")
    return joined.select(
        "cpf_cnpj",
        F.col("n_linhas_dim").cast("bigint").alias("n_linhas_dim"),
        F.col("n_gerentes").cast("bigint").alias("n_gerentes"),
        F.coalesce("n_operacoes", F.lit(0)).cast("bigint").alias("n_operacoes"),
        (F.coalesce(F.col("_bruto"), F.lit(0)) * (F.col("n_linhas_dim") - 1)).cast("decimal(38,2)").alias(
            "valor_bruto_extra"
        ),
    )


def client_name_variants(operations: DataFrame) -> DataFrame:
    """Tax ids with two or more distinct client spellings."""
    pairs = (
        operations.filter(F.col("cpf_cnpj_cedente").isNotNull() & F.col("cedente").isNotNull())
        .select("cpf_cnpj_cedente", "cedente")
        .distinct()
    )
    return (
        pairs.groupBy("cpf_cnpj_cedente")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_variantes"),
            F.count_distinct(collapsed_upper(F.col("cedente"))).cast("bigint").alias("n_formas"),
            F.array_sort(F.collect_list("cedente")).alias("variantes"),
        )
        .filter(F.col("n_variantes") >= 2)
    )


def unmapped_manager_spellings(client_managers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Raw manager spellings the alias map does not resolve."""
    raw = broadcast_if_small(aliases.select(F.col("raw_name").alias("forma")).distinct())
    short = broadcast_if_small(aliases.select(F.col("short_name").alias("_short")).distinct())
    spellings = (
        client_managers.filter(F.col("gerente").isNotNull())
        .groupBy("gerente")
        .agg(F.count_distinct("cpf_cnpj").cast("bigint").alias("n_clientes"))
        .withColumn("forma", canonical_upper(F.col("gerente")))
    )
    unmapped = spellings.join(raw, "forma", "left_anti")
    with_form = unmapped.join(short, unmapped["forma"] == short["_short"], "left").select(
        "gerente", "forma", F.col("_short").isNotNull().alias("igual_a_curto"), "n_clientes"
    )
    exact = with_form.join(short, with_form["gerente"] == short["_short"], "left")
    return exact.select(
        "gerente", "forma", "igual_a_curto", F.col("_short").isNotNull().alias("e_curto_exato"), "n_clientes"
    )


def resolved_users(entitlements: DataFrame) -> DataFrame:
    """Users with their group; a null group means ``SEM_GRUPO``."""
    return entitlements.select(
        "username", F.coalesce(F.col("user_group"), F.lit(NO_GROUP)).alias("user_group")
    ).withColumn("is_admin", F.col("user_group") == F.lit(ADMIN_GROUP))


def entitlement_coverage(rows: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Managers and user groups side by side: who is seen by nobody, who sees nothing."""
    managers = (
        rows.filter(F.col("gerente").isNotNull())
        .groupBy("gerente")
        .agg(F.count(F.when(F.col("data").isNotNull(), F.lit(1))).alias("n_dated"))
    )
    return coverage_from_manager_counts(managers, entitlements)


def coverage_from_manager_counts(managers: DataFrame, entitlements: DataFrame) -> DataFrame:
    """:func:`entitlement_coverage` from (gerente, n_dated) over W's distinct managers."""
    managers = managers.select(F.col("gerente").alias("valor"), F.col("n_dated").alias("_n_rows"))
    groups = (
        resolved_users(entitlements)
        .filter(~F.col("is_admin"))
        .groupBy(F.col("user_group").alias("valor"))
        .agg(F.count(F.lit(1)).alias("_n_users"))
    )
    both = managers.join(groups, "valor", "full_outer")
    return both.select(
        "valor",
        F.coalesce("_n_users", F.lit(0)).cast("bigint").alias("n_usuarios"),
        F.coalesce("_n_rows", F.lit(0)).cast("bigint").alias("n_linhas"),
    )


def validate_report_requests(requests: DataFrame, entitlements: DataFrame, rows: DataFrame) -> DataFrame:
    """Flags for requests that cannot give what the user probably meant.

    ``rows`` may be W or any table with W's distinct (client, manager, stage)
    combinations, such as its partial measures.
    """
    users = broadcast_if_small(entitlements.select(F.col("username").alias("_u")).distinct())
    known = requests.join(users, requests["username"] == users["_u"], "left")
    base = known.select(
        "pedido_id",
        F.col("_u").isNull().alias("usuario_desconhecido"),
        (F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull() & (F.col("data_inicio") > F.col("data_fim"))).alias(
            "periodo_invertido"
        ),
        (F.col("data_inicio").isNull() != F.col("data_fim").isNull()).alias("periodo_parcial"),
    )
    chosen = requests.select(
        "pedido_id",
        F.explode(
            F.array_union(
                F.array_union(
                    F.transform("cedentes", lambda v: F.struct(F.lit("cedente").alias("facet"), v.alias("value"))),
                    F.transform("gerentes", lambda v: F.struct(F.lit("gerente").alias("facet"), v.alias("value"))),
                ),
                F.transform("etapas", lambda v: F.struct(F.lit("etapa").alias("facet"), v.alias("value"))),
            )
        ).alias("c"),
    ).select("pedido_id", "c.facet", "c.value")
    present = (
        rows.select(
            F.explode(
                F.array(
                    F.struct(F.lit("cedente").alias("facet"), F.col("cedente").alias("value")),
                    F.struct(F.lit("gerente").alias("facet"), F.col("gerente").alias("value")),
                    F.struct(F.lit("etapa").alias("facet"), F.col("etapa").alias("value")),
                )
            ).alias("p")
        )
        .select("p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    missing = (
        chosen.join(present, ["facet", "value"], "left_anti").select("pedido_id").distinct().withColumn("_missing", F.lit(True))
    )
    return base.join(missing, "pedido_id", "left").select(
        "pedido_id",
        "usuario_desconhecido",
        "periodo_invertido",
        "periodo_parcial",
        F.coalesce("_missing", F.lit(False)).alias("selecao_inexistente"),
    )


def stage_spelling_variants(operations: DataFrame) -> DataFrame:
    """Raw stage spellings that fold to the same stage.

    Case, spacing and accents are folded (``'EM ANÁLISE'``, ``'Em Análise'``
    and ``'EM ANALISE'`` are one stage).  Each raw spelling gets its folded
    form, how many raw spellings share that form, and its rows and value, so
    the split a report shows for one stage can be measured.
    """
    spellings = (
        operations.filter(F.col("etapa").isNotNull())
        .groupBy("etapa")
        .agg(F.count(F.lit(1)).alias("n_linhas"), money_sum("valor_bruto").alias("valor_bruto"))
        .withColumn("forma", folded_upper(F.col("etapa")))
    )
    shared = spellings.groupBy("forma").agg(F.count(F.lit(1)).alias("n_grafias"))
    return spellings.join(shared, "forma").select(
        "etapa", "forma", F.col("n_grafias").cast("bigint").alias("n_grafias"), "n_linhas", "valor_bruto"
    )
