"""Clients as the desks work with them: one dimension row each, when their open
operations fall due, and which of them have gone quiet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.functions.dates import month_label, operation_day
from recebiveis.functions.text import canonical_upper, collapsed_upper, digits_only
from recebiveis.operators.aggregate import money_sum
from recebiveis.operators.lineage import materialize
from recebiveis.operators.prepare import canonical_stages, coerce_dates, normalize_managers, replace_aliases
from recebiveis.operators.versions import current_version

OPEN_STAGE = "ABERTO"


def has_document(client_managers: DataFrame) -> Column:
    """Whether a dimension row's tax id has any digit; a null one has none."""
    return F.coalesce(digits_only(client_managers["cpf_cnpj"]) != "", F.lit(False))


def desk_names(aliases: DataFrame) -> DataFrame:
    """Every known spelling of a desk (``raw_name``) with its short name: the aliases, then the short names themselves."""
    short = aliases.select(canonical_upper(F.col("short_name")).alias("raw_name"), F.lit(1).alias("rank"), "short_name")
    known = aliases.select("raw_name", F.lit(0).alias("rank"), "short_name").unionByName(short)
    return known.groupBy("raw_name").agg(F.min(F.struct("rank", "short_name"))["short_name"].alias("short_name"))


def clean_client_dimension(client_managers: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per client document, with its desk, or all of them where several claim it.

    Rows whose tax id has no digit belong to no client and are left out.
    """
    spelled = canonical_upper(F.col("gerente"))
    rows = client_managers.filter(has_document(client_managers)).select(
        digits_only(F.col("cpf_cnpj")).alias("documento"), F.when(spelled != "", spelled).alias("gerente")
    )
    named = replace_aliases(rows, "gerente", F.col("gerente"), F.col("gerente"), desk_names(aliases))
    clients = named.groupBy("documento").agg(
        F.array_sort(F.collect_set("gerente")).alias("gerentes"), F.count(F.lit(1)).alias("n_linhas")
    )
    desks = F.size("gerentes")
    return clients.select(
        "documento",
        F.when(desks == 1, F.col("gerentes")[0]).alias("gerente"),
        "gerentes",
        F.when(desks == 1, "ok").when(desks == 0, "sem_gerente").otherwise("conflito").alias("situacao"),
        "n_linhas",
    )


def due_month(date: Column, term: Column) -> Column:
    """The month (``yyyy-MM``) in which ``term`` days after ``date`` end; null outside the years 1 to 9999."""
    due = date + F.make_dt_interval(secs=(term * 86400).cast("decimal(18,6)"))
    return F.when(F.year(due).between(1, 9999), month_label(due))


def maturity_calendar(
    operations: DataFrame, client_managers: DataFrame, aliases: DataFrame, stage_aliases: DataFrame, stage: str = OPEN_STAGE
) -> DataFrame:
    """Number and value of each desk's operations in a stage, by the month they fall due.

    An operation counts once for each desk of its client, or for the null desk
    if there is none.  Operations are summed per client before the desks are
    joined, so a large client adds one row per month to the join.
    """
    current = canonical_stages(current_version(operations), stage_aliases).filter(F.col("etapa") == stage)
    due = coerce_dates(current).withColumn("mes", due_month(F.col("data"), F.col("prazo_medio")))
    months = due.groupBy("cpf_cnpj_cedente", "mes").agg(F.count(F.lit(1)).alias("n"), F.sum("valor_bruto").alias("valor"))
    desks = normalize_managers(client_managers, aliases).filter(F.col("gerente").isNotNull())
    desks = desks.select(F.col("cpf_cnpj").alias("cpf_cnpj_cedente"), "gerente").distinct()
    return (
        months.join(desks, "cpf_cnpj_cedente", "left")
        .groupBy("gerente", "mes")
        .agg(F.sum("n").alias("n_operacoes"), money_sum("valor").alias("valor_bruto"))
    )


def quiet_clients(
    operations: DataFrame, client_managers: DataFrame, aliases: DataFrame, until: dt.date | None = None
) -> DataFrame:
    """Clients of each desk that have been silent for longer than ever before.

    ``until`` is the day to look from, by default the last day of any
    operation.  Later operations don't count, and a client needs two active
    days.  Operations are first summed per client and day, so the order of days
    is worked out on at most one row per client and calendar day.
    """
    name = collapsed_upper(F.col("cedente"))
    dated = coerce_dates(current_version(operations)).filter(F.col("data").isNotNull())
    daily = materialize(
        dated.groupBy("cpf_cnpj_cedente", name.alias("cliente"), operation_day(F.col("data")).alias("dia")).agg(
            F.sum("valor_bruto").alias("valor")
        )
    )
    until = until or daily.agg(F.max("dia")).first()[0]
    desks = normalize_managers(client_managers, aliases).filter(F.col("gerente").isNotNull())
    days = (
        daily.filter((F.col("cliente") != "") & (F.col("dia") <= F.lit(until)))
        .join(desks.select(F.col("cpf_cnpj").alias("cpf_cnpj_cedente"), "gerente"), "cpf_cnpj_cedente")
        .groupBy("gerente", "cliente", "dia")
        .agg(F.sum("valor").alias("valor"))
    )
    before = F.lag("dia").over(Window.partitionBy("gerente", "cliente").orderBy("dia"))
    clients = (
        days.withColumn("intervalo", F.datediff("dia", before))
        .groupBy("gerente", "cliente")
        .agg(
            F.max("dia").alias("ultimo_dia"),
            F.max("intervalo").alias("maior_intervalo"),
            money_sum("valor").alias("valor_operado"),
        )
        .withColumn("dias_silencio", F.datediff(F.lit(until), "ultimo_dia"))
    )
    return clients.filter(F.col("dias_silencio") > F.col("maior_intervalo")).select(
        "gerente", "cliente", "ultimo_dia", "dias_silencio", "maior_intervalo", "valor_operado"
    )
