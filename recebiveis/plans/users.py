"""Per-user views in one job: groups, scoped totals and scoped facets.

Each user's scope is either everything (admins) or one manager.  Figures are
computed once per manager and once overall, then attached to users by an
equi-join on ``(is_admin, manager)`` with a null manager for the overall
figures - never by copying detail rows per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.operators.aggregate import partial_measures, totals_from_partials
from recebiveis.operators.filters import ADMIN_GROUP, NO_GROUP
from recebiveis.operators.joins import broadcast_if_small
from recebiveis.operators.lineage import materialize

def _zero_money():
    return F.lit(0).cast("decimal(28,2)")


def resolve_user_groups(requests: DataFrame, entitlements: DataFrame) -> DataFrame:
    """Every requesting user with the group that scopes their rows."""
    users = requests.select("username").distinct()
    ent = broadcast_if_small(entitlements.select("username", "user_group"))
    resolved = users.join(ent, "username", "left").select(
        "username", F.coalesce("user_group", F.lit(NO_GROUP)).alias("user_group")
    )
    return resolved.withColumn("is_admin", F.col("user_group") == F.lit(ADMIN_GROUP))


def user_scopes(entitlements: DataFrame) -> DataFrame:
    """Users with their group and the join key of their scope."""
    users = entitlements.select(
        "username", F.coalesce("user_group", F.lit(NO_GROUP)).alias("user_group")
    ).withColumn("is_admin", F.col("user_group") == F.lit(ADMIN_GROUP))
    return users.withColumn("_scope", F.when(~F.col("is_admin"), F.col("user_group")))


def _scope_join(users: DataFrame, scoped: DataFrame, how: str) -> DataFrame:
    cond = (users["is_admin"] == scoped["_adm"]) & users["_scope"].eqNullSafe(scoped["_g"])
    return users.join(scoped, cond, how)


def totals_per_user(rows: DataFrame, entitlements: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Every user's scoped totals over W's rows with a date.

    ``partials`` may give those rows' partial measures per manager instead.
    """
    if partials is None:
        partials = partial_measures(rows.filter(F.col("data").isNotNull()), ["gerente"])
    partials = materialize(partials)
    per_desk = totals_from_partials(partials.filter(F.col("gerente").isNotNull()), ["gerente"]).select(
        F.lit(False).alias("_adm"), F.col("gerente").alias("_g"), "total_desagio", "total_valor_operado", "prazo_medio_geral"
    )
    overall = totals_from_partials(partials).select(
        F.lit(True).alias("_adm"), F.lit(None).cast("string").alias("_g"), "total_desagio", "total_valor_operado", "prazo_medio_geral"
    )
    users = broadcast_if_small(user_scopes(entitlements))
    joined = _scope_join(users, per_desk.unionByName(overall), "left")
    return joined.select(
        "username",
        "user_group",
        F.coalesce("total_desagio", _zero_money()).alias("total_desagio"),
        F.coalesce("total_valor_operado", _zero_money()).alias("total_valor_operado"),
        F.coalesce("prazo_medio_geral", F.lit(0.0)).alias("prazo_medio_geral"),
    )


def facets_per_user(rows: DataFrame, entitlements: DataFrame) -> DataFrame:
    """The filter options each user gets from their own scoped rows.

    ``rows`` may be W or its partials per (client, manager, stage): only the
    distinct key combinations of rows with a date matter.
    """
    dated = rows.filter(F.col("data").isNotNull())
    pairs = (
        dated.select(
            "gerente",
            F.explode(
                F.array(
                    F.struct(F.lit("cedente").alias("facet"), F.col("cedente").alias("value")),
                    F.struct(F.lit("gerente").alias("facet"), F.col("gerente").alias("value")),
                    F.struct(F.lit("etapa").alias("facet"), F.col("etapa").alias("value")),
                )
            ).alias("p"),
        )
        .select("gerente", "p.facet", "p.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    pairs = materialize(pairs)
    per_desk = pairs.filter(F.col("gerente").isNotNull()).select(
        F.lit(False).alias("_adm"), F.col("gerente").alias("_g"), "facet", "value"
    )
    overall = pairs.select("facet", "value").distinct().select(
        F.lit(True).alias("_adm"), F.lit(None).cast("string").alias("_g"), "facet", "value"
    )
    users = broadcast_if_small(user_scopes(entitlements))
    return _scope_join(users, per_desk.unionByName(overall), "inner").select("username", "facet", "value")
