"""Tables kept current from the merged operation state, by its changes only.

After each merge, the rows that changed are added to the figures and the rows
they replace are taken away.  The summary's latest date can fall when an
operation moves, so figures are stored per date and only the groups that a batch
touches are put together again.

A table remembers the state version it has followed up to.  Everything written
for a version counts once that version is listed, so a batch that is interrupted
or delivered again leaves the same result.  Managers and aliases are taken as
they are when a group is touched; after a change to them, start a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recebiveis.operators.aggregate import SUMMARY_KEYS, lines_from_partials
from recebiveis.operators.lineage import materialize
from recebiveis.operators.prepare import coerce_dates, join_client_manager, normalize_managers
from recebiveis.operators.pushdown import SUM_COLUMNS, combine_partials
from recebiveis.plans.users import totals_per_user
from recebiveis.streaming.state import CurrentStateTable, list_version, read_if_written

GROUP_BUCKETS = 64
SUMS = "n_linhas long, s_desagio decimal(38,2), s_bruto decimal(38,2), s_ponderado decimal(38,4), s_prazo decimal(38,2), n_prazo long"
PARTS = f"cpf_cnpj_cedente string, cedente string, etapa string, data timestamp_ntz, {SUMS}, version long, bucket int"
LINES = "cedente string, gerente string, etapa string, data timestamp_ntz, valor_desagio decimal(28,2), valor_bruto decimal(28,2), prazo_medio double, version long"
DESKS = f"gerente string, {SUMS}, version long"


def write_version(df: DataFrame, path: str, version: int, *folders: str) -> None:
    """Write a version of a table and list it."""
    write_part(df, path, version, *folders)
    list_version(df.sparkSession, f"{path}_versions", version)


def write_part(df: DataFrame, path: str, version: int, *folders: str) -> None:
    (
        df.withColumn("version", F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", *folders)
        .parquet(path)
    )


def listed_versions(spark: SparkSession, path: str) -> DataFrame:
    return read_if_written(spark, f"{path}_versions", "version long").distinct()


def read_latest(spark: SparkSession, path: str, schema) -> DataFrame:
    """The last recorded version of a versioned table (empty when none, or when it has no rows)."""
    full = T.StructType(list(schema.fields)).add("version", "long")
    last = listed_versions(spark, path).agg(F.max("version")).first()[0]
    return read_if_written(spark, path, full).filter(F.col("version") == F.lit(last)).drop("version")


def signed_amounts(table: CurrentStateTable, since: int, until: int) -> DataFrame:
    """What each changed row with a date adds to its groups' sums, or takes away."""
    rows = coerce_dates(table.changes(since, until)).filter(F.col("data").isNotNull())
    amounts = {
        "n_linhas": F.lit(1),
        "s_desagio": F.col("valor_desagio"),
        "s_bruto": F.col("valor_bruto"),
        "s_ponderado": F.col("prazo_medio") * F.col("valor_bruto"),
        "s_prazo": F.col("prazo_medio"),
        "n_prazo": F.col("prazo_medio").isNotNull().cast("int"),
    }
    kinds = dict(field.split(" ") for field in SUMS.split(", "))
    signed = [F.coalesce(amounts[name] * F.col("sinal"), F.lit(0)).cast(kinds[name]).alias(name) for name in SUM_COLUMNS]
    return rows.select("cpf_cnpj_cedente", "cedente", "etapa", "data", *signed)


def _followed(spark: SparkSession, path: str) -> int:
    return listed_versions(spark, path).agg(F.max("version")).first()[0] or 0


def summary_refresher(client_managers: DataFrame, aliases: DataFrame, path: str):
    """After each merge: put together the summary lines of the clients and stages that changed."""

    def refresh(table: CurrentStateTable, version: int) -> None:
        spark, parts = table.spark, f"{path}_parts"
        bucket = F.pmod(F.xxhash64("cedente", "etapa"), F.lit(GROUP_BUCKETS)).cast("int")
        keys = ["cpf_cnpj_cedente", "cedente", "etapa", "data"]
        amounts = signed_amounts(table, _followed(spark, path), version).filter("cedente IS NOT NULL AND etapa IS NOT NULL")
        # Stored row by row, and read back from there: most groups have one change in a batch, so adding them up first saves nothing.
        write_part(amounts.withColumn("bucket", bucket), parts, version, "bucket")
        new = read_if_written(spark, parts, PARTS).filter(F.col("version") == version).drop("version")
        groups = new.select("cedente", "etapa", "bucket").distinct()
        touched = [row["bucket"] for row in groups.select("bucket").distinct().collect()]  # at most GROUP_BUCKETS values

        stored = read_if_written(spark, parts, PARTS).filter(F.col("bucket").isin(touched))
        stored = stored.join(F.broadcast(listed_versions(spark, path)), "version", "left_semi").select(new.columns)
        dates = stored.unionByName(new).join(groups, ["cedente", "etapa", "bucket"], "left_semi")
        # Both groupings below keep the rows of a client and stage where this puts them.
        dates = dates.repartition(*keys[:3]).groupBy(*keys)
        standing = dates.agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS]).filter("n_linhas > 0")
        per_client = combine_partials(standing, keys[:3])
        joined = join_client_manager(per_client.drop("_complete"), normalize_managers(client_managers, aliases))
        lines = lines_from_partials(combine_partials(joined, SUMMARY_KEYS), SUMMARY_KEYS)
        # A row without a manager marks a group as rewritten, even if none of its lines are left.
        marks = groups.select("cedente", F.lit(None).cast("string").alias("gerente"), "etapa")
        write_version(lines.unionByName(marks, allowMissingColumns=True), path, version)

    return refresh


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The summary as it stands: for each client and stage, the lines of the last version that touched them."""
    stored = read_if_written(spark, path, LINES).join(F.broadcast(listed_versions(spark, path)), "version", "left_semi")
    last = F.max("version").over(Window.partitionBy("cedente", "etapa"))
    lines = stored.withColumn("_last", last).filter("version = _last AND gerente IS NOT NULL")
    return lines.select(*SUMMARY_KEYS, "data", "valor_desagio", "valor_bruto", "prazo_medio")


def totals_refresher(client_managers: DataFrame, aliases: DataFrame, entitlements: DataFrame, path: str):
    """After each merge: add the changes to each desk's sums and write every user's totals from those."""

    def refresh(table: CurrentStateTable, version: int) -> None:
        spark, desks = table.spark, f"{path}_desks"
        amounts = signed_amounts(table, _followed(spark, path), version).groupBy("cpf_cnpj_cedente")
        changed = amounts.agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        joined = join_client_manager(changed, normalize_managers(client_managers, aliases))
        new = materialize(joined.groupBy("gerente").agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS]))
        write_part(new, desks, version)
        stored = read_if_written(spark, desks, DESKS)
        stored = stored.join(F.broadcast(listed_versions(spark, path)), "version", "left_semi").drop("version")
        sums = stored.unionByName(new).groupBy("gerente").agg(*[F.sum(name).alias(name) for name in SUM_COLUMNS])
        write_version(totals_per_user(None, entitlements, partials=sums), path, version)

    return refresh
