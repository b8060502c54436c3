"""What the operations table said at an earlier time, and what has changed since.

Each version of an operation holds from its loading until the next version is
loaded.  The state at an instant is made of the versions that held just before
it, so rows loaded later never change an earlier state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.functions.dates import month_label
from recebiveis.operators.aggregate import MONEY, money_sum
from recebiveis.operators.prepare import coerce_dates, join_client_manager, normalize_managers


def with_validity(operations: DataFrame) -> DataFrame:
    """Each version once, with ``substituido_em``: when the next one was loaded (null for the current version)."""
    loads = Window.partitionBy("id_operacao").orderBy("carregado_em")
    versions = operations.withColumn("_previous", F.lag("carregado_em").over(loads)).filter(
        F.col("_previous").isNull() | (F.col("_previous") != F.col("carregado_em"))
    )
    return versions.withColumn("substituido_em", F.lead("carregado_em").over(loads)).drop("_previous")


def held_before(instant: F.Column) -> F.Column:
    """Whether a version of :func:`with_validity` belongs to the state at ``instant``."""
    return (F.col("carregado_em") < instant) & (F.col("substituido_em").isNull() | (F.col("substituido_em") >= instant))


def state_as_of(operations: DataFrame, instant: F.Column) -> DataFrame:
    """One row per operation known before ``instant``: its version at that time."""
    return with_validity(operations).filter(held_before(instant)).drop("substituido_em")


def month_close_restatement(operations: DataFrame, client_managers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each desk's months as they closed and as they are now.

    A month closes when the next one begins.  Every version is looked at once:
    it counts for its own month's close if it held then, and for today if nothing
    has replaced it.  Versions are summed per client and month before the join.
    """
    dated = coerce_dates(with_validity(operations)).filter(F.col("data").isNotNull())
    close = F.add_months(F.trunc("data", "month"), 1).cast("timestamp_ntz")
    flagged = dated.select(
        "cpf_cnpj_cedente",
        month_label(F.col("data")).alias("mes"),
        "valor_bruto",
        held_before(close).alias("no_fechamento"),
        F.col("substituido_em").isNull().alias("atual"),
    ).filter("no_fechamento OR atual")
    per_client = flagged.groupBy("cpf_cnpj_cedente", "mes").agg(
        *[F.count(F.when(F.col(state), 1)).alias(f"n_{state}") for state in ("no_fechamento", "atual")],
        *[F.sum(F.when(F.col(state), F.col("valor_bruto"))).alias(f"valor_{state}") for state in ("no_fechamento", "atual")],
    )
    joined = join_client_manager(per_client, normalize_managers(client_managers, aliases)).filter(F.col("gerente").isNotNull())
    months = joined.groupBy("gerente", "mes").agg(
        F.sum("n_no_fechamento").alias("n_fechamento"),
        money_sum("valor_no_fechamento").alias("valor_fechamento"),
        F.sum("n_atual").alias("n_atual"),
        money_sum("valor_atual").alias("valor_atual"),
    )
    return months.withColumn("diferenca", (F.col("valor_atual") - F.col("valor_fechamento")).cast(MONEY))
