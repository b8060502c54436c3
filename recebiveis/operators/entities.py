"""Client entity resolution: tax ids linked by a shared normalised name.

Ids and names form a bipartite graph; entities are its connected
components.  Each id starts labelled with itself; every round, each name
takes the smallest label among its ids and each id the smallest label among
its names, and then jumps to its label's label (a label is always an id of
the same component, so this only shortcuts paths, halving their length and
bringing the number of rounds down to about the logarithm of the longest
chain).  Labels only decrease, so the loop stops when a round changes
nothing - exactly when every component carries its smallest id.  Each
round's labels are checkpointed to the shared checkpoint folder, which cuts
the lineage and lets a lost executor be replaced without replaying earlier
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.text import collapsed_upper, digits_only
from recebiveis.session import work_root


def id_name_edges(operations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(ids, edges): every usable id, and distinct (id, normalised name) pairs."""
    keyed = operations.select(
        digits_only(F.col("cpf_cnpj_cedente")).alias("id"),
        collapsed_upper(F.col("cedente")).alias("nome"),
    ).filter(F.col("id").isNotNull() & (F.col("id") != ""))
    ids = keyed.select("id").distinct()
    edges = keyed.filter(F.col("nome").isNotNull() & (F.col("nome") != "")).distinct()
    return ids, edges


def connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, entidade)``: the smallest id of each id's component."""
    spark = ids.sparkSession
    work_root(spark)
    edges = edges.checkpoint(eager=True)
    labels = ids.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        by_name = edges.join(labels, "id").groupBy("nome").agg(F.min("label").alias("m"))
        by_id = edges.join(by_name, "nome").groupBy("id").agg(F.min("m").alias("m"))
        stepped = labels.join(by_id, "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("label")
        )
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("_hop"))
        updated = (
            stepped.join(hop, "label", "left")
            .select("id", F.least(F.col("label"), F.coalesce(F.col("_hop"), F.col("label"))).alias("label"))
            .checkpoint(eager=True)
        )
        changed = updated.join(labels.withColumnRenamed("label", "_old"), "id").filter(
            F.col("label") != F.col("_old")
        ).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.select("id", F.col("label").alias("entidade"))


def client_entity_resolution(operations: DataFrame) -> DataFrame:
    ids, edges = id_name_edges(operations)
    components = connected_components(ids, edges)
    sizes = components.groupBy("entidade").agg(F.count(F.lit(1)).alias("n_ids"))
    return components.join(sizes, "entidade").select("id", "entidade", F.col("n_ids").cast("bigint").alias("n_ids"))
