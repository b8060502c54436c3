"""Where the report's figures come from, and where rows without a desk may belong."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.functions.dates import parse_operation_date
from recebiveis.functions.text import collapsed_upper, digits_only
from recebiveis.operators.aggregate import money_sum
from recebiveis.operators.prepare import normalize_managers

# The steps of the bridge, in order: what each one is called and which measure of it counts.
BRIDGE_STEPS = (
    "operacoes_atuais",
    "versoes_antigas",
    "repeticoes",
    "duplicacao_dimensao",
    "sem_data",
    "total_relatorio",
    "chave_nula",
    "soma_linhas",
)


def report_value_bridge(operations: DataFrame, client_managers: DataFrame) -> DataFrame:
    """The steps from the operations' current value to the admin report's TOTAL and to the sum of its lines.

    Each operation row is classified once: current version, older version or
    further copy.  How often the client join repeats it follows from the number
    of its client's dimension rows, so nothing is joined row by row.  Always
    eight rows; steps that take something away are negative.
    """
    loads = Window.partitionBy("id_operacao").orderBy(F.desc("carregado_em"))
    copies = F.row_number().over(Window.partitionBy("id_operacao", "carregado_em").orderBy("carregado_em"))
    kind = F.when(F.col("_copy") > 1, 3).when(F.col("_load") > 1, 2).otherwise(1)
    rows = operations.withColumn("_load", F.rank().over(loads)).withColumn("_copy", copies)
    sums = (
        rows.groupBy(
            "cpf_cnpj_cedente",
            kind.alias("kind"),
            parse_operation_date(F.col("data")).isNotNull().alias("dated"),
            (F.col("cedente").isNotNull() & F.col("etapa").isNotNull()).alias("named"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum("valor_desagio").alias("desagio"), F.sum("valor_bruto").alias("bruto"))
    )
    matches = client_managers.filter(F.col("cpf_cnpj").isNotNull()).groupBy(F.col("cpf_cnpj").alias("cpf_cnpj_cedente")).agg(
        F.count(F.lit(1)).alias("matches"), F.count("gerente").alias("with_desk")
    )
    joined = sums.join(matches, "cpf_cnpj_cedente", "left")
    repeated = F.coalesce("matches", F.lit(1))  # a client without a dimension row keeps its operations, without a desk
    in_lines = F.when(F.col("named"), F.coalesce("with_desk", F.lit(0))).otherwise(0)
    in_report = F.when(F.col("dated"), repeated).otherwise(0)
    times = (
        *[F.when(F.col("kind") == number, 1).otherwise(0) for number in (1, 2, 3)],
        repeated - 1,
        in_report - repeated,
        in_report,
        F.when(F.col("dated"), in_lines - repeated).otherwise(0),
        F.when(F.col("dated"), in_lines).otherwise(0),
    )
    measures = {"n_linhas": ("n", "bigint"), "valor_desagio": ("desagio", "decimal(38,2)"), "valor_bruto": ("bruto", "decimal(38,2)")}
    totals = joined.agg(
        *[
            F.coalesce(F.sum(F.col(measure) * count.cast("int")), F.lit(0)).cast(kind).alias(f"{name}_{step}")
            for step, count in enumerate(times)
            for name, (measure, kind) in measures.items()
        ]
    )
    steps = [
        F.struct(
            F.lit(step + 1).alias("ordem"), F.lit(label).alias("componente"), *[F.col(f"{name}_{step}").alias(name) for name in measures]
        )
        for step, label in enumerate(BRIDGE_STEPS)
    ]
    return totals.select(F.inline(F.array(*steps)))


def orphan_manager_candidates(operations: DataFrame, client_managers: DataFrame, aliases: DataFrame) -> DataFrame:
    """The desks that operations without a dimension row may belong to.

    First by the digits of the client's tax id (punctuation and spaces don't
    matter), then by the desks of operations of the same client name that do have
    a dimension row.  Names are compared without case and extra spaces.  All
    candidates of the first way that has any are listed.
    """
    desks = normalize_managers(client_managers, aliases).select("cpf_cnpj", "gerente")
    clients = operations.groupBy("cpf_cnpj_cedente", "cedente").agg(
        F.count(F.lit(1)).alias("n_linhas"), money_sum("valor_bruto").alias("valor_bruto")
    )
    known = desks.select(F.col("cpf_cnpj").alias("cpf_cnpj_cedente"))
    name = collapsed_upper(F.col("cedente"))
    orphans = clients.join(known, "cpf_cnpj_cedente", "left_anti").select(
        "*", digits_only(F.col("cpf_cnpj_cedente")).alias("_digits"), name.alias("_name")
    )

    def listed(rows: DataFrame, key: str, as_name: str) -> DataFrame:
        # As many values as there are desks, whatever the number of rows.
        found = rows.filter((F.col(key) != "") & F.col("gerente").isNotNull()).groupBy(key)
        return found.agg(F.array_sort(F.collect_set("gerente")).alias(as_name))

    by_document = listed(desks.select(digits_only(F.col("cpf_cnpj")).alias("_digits"), "gerente"), "_digits", "_by_document")
    named = clients.select(F.col("cpf_cnpj_cedente").alias("cpf_cnpj"), name.alias("_name")).distinct()
    by_name = listed(named.join(desks, "cpf_cnpj"), "_name", "_by_name")
    found = orphans.join(by_document, "_digits", "left").join(by_name, "_name", "left")
    return found.select(
        "cpf_cnpj_cedente",
        "cedente",
        "n_linhas",
        "valor_bruto",
        F.coalesce("_by_document", "_by_name", F.array().cast("array<string>")).alias("gerentes"),
        F.when(F.col("_by_document").isNotNull(), "documento").when(F.col("_by_name").isNotNull(), "nome").alias("base"),
    )
