"""Report aggregates with the aggregation pushed below the dimension join.

Every report figure is a sum, a count or a maximum over W's rows, and W
only adds the manager to an operation.  So operations can first be reduced
per (tax id, fact-side keys) - partially on the map side, which also
collapses the hot client - and only those partials joined to the
dimension.  The join then shuffles one row per client, stage and key value
instead of every operation, and a client listed k times still counts k
times, because each of its partials is repeated by the join exactly as its
rows would be.

Filters on fact-side columns (period, clients, stages) are applied before
the reduction; filters on the manager (selection, user scope) after the
join, which is the same thing for these figures because the manager is then
a key of every partial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.operators.aggregate import partial_measures
from recebiveis.operators.filters import ReportFilters, filter_date_range, filter_in_list, row_scope
from recebiveis.operators.prepare import coerce_dates, normalize_managers

SUM_COLUMNS = ("n_linhas", "s_desagio", "s_bruto", "s_ponderado", "s_prazo", "n_prazo")

# Keys computed from the operation date: calendar day, month label, first day
# of the month, and whether the row has a date at all.
DERIVED_KEYS = {
    "dia": lambda: F.to_date("data"),
    "mes": lambda: F.date_format("data", "yyyy-MM"),
    "mes_ini": lambda: F.trunc("data", "month"),
    "_dated": lambda: F.col("data").isNotNull(),
}


def combine_partials(partials: DataFrame, keys) -> DataFrame:
    """Re-aggregate partial measures to ``keys`` (sums of sums, max of max).

    Partials of rows without a term have no term measures; neither has the result.
    """
    complete = None
    for k in keys:
        c = F.col(k).isNotNull()
        complete = c if complete is None else complete & c
    return partials.groupBy(*keys).agg(
        F.max(complete if complete is not None else F.lit(True)).alias("_complete"),
        *[F.sum(c).alias(c) for c in SUM_COLUMNS if c in partials.columns],
        F.max("data").alias("data"),
    )


def eager_partials(
    operations: DataFrame,
    client_managers: DataFrame,
    aliases: DataFrame,
    keys,
    filters: ReportFilters | None = None,
    group: str | None = None,
    scoped: bool = False,
) -> DataFrame:
    """Partial measures of W per ``keys``, null keys kept, aggregated before the join.

    ``keys`` may use ``cedente``, ``gerente``, ``etapa``, ``captador`` and the
    derived keys of :data:`DERIVED_KEYS` (calendar day, month, has a date).
    With ``scoped`` the rows are restricted to what ``group`` may see.
    """
    ops = coerce_dates(operations)
    for key, expr in DERIVED_KEYS.items():
        if key in keys:
            ops = ops.withColumn(key, expr())
    if filters is not None:
        ops = filter_date_range(ops, filters.dates)
        ops = filter_in_list(ops, "cedente", filters.cedentes)
        ops = filter_in_list(ops, "etapa", filters.etapas)
    fact_keys = [k for k in keys if k != "gerente"]
    pre = partial_measures(ops, ["cpf_cnpj_cedente", *fact_keys])
    dim = normalize_managers(client_managers, aliases).select(F.col("cpf_cnpj").alias("_dim_key"), "gerente")
    joined = pre.join(dim, pre["cpf_cnpj_cedente"] == dim["_dim_key"], "left")
    if filters is not None:
        joined = filter_in_list(joined, "gerente", filters.gerentes)
    if scoped:
        joined = row_scope(joined, group)
    return combine_partials(joined, list(keys))
