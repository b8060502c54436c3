"""Building the working rows W.

W is what every report reads: each operation row left-joined to its client's
manager rows (exact text on the tax id, so a client listed twice counts
twice and an unknown or null id keeps a null manager), with the date parsed
and the manager spelling canonicalised through the alias map.

Canonicalisation runs on the dimension, before the big join: the dimension is
far smaller than the operations and the alias only depends on the manager
spelling, so the fact side carries no extra work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recebiveis.functions.dates import parse_operation_date
from recebiveis.functions.text import canonical_upper, folded_upper
from recebiveis.operators.joins import broadcast_if_small

REPORT_COLUMNS = ["cedente", "gerente", "etapa", "data", "prazo_medio", "valor_desagio", "valor_bruto"]


def join_client_manager(operations: DataFrame, client_managers: DataFrame) -> DataFrame:
    """Left outer equi-join of operations to the raw client dimension.

    All operation columns are kept, plus the dimension's raw ``gerente``.
    """
    dim = client_managers.select(F.col("cpf_cnpj").alias("_dim_key"), "gerente")
    joined = operations.join(dim, operations["cpf_cnpj_cedente"] == dim["_dim_key"], "left")
    return joined.select(*[operations[c] for c in operations.columns], dim["gerente"])


def project_operations(joined: DataFrame) -> DataFrame:
    """Keep the seven report columns, dropping ids and join keys."""
    return joined.select(*REPORT_COLUMNS)


def coerce_dates(operations: DataFrame, column: str = "data", keep_text_as: str | None = None) -> DataFrame:
    """Parse the raw date text into ``TIMESTAMP_NTZ``; unreadable text becomes null.

    A column that is already a timestamp is left as it is.
    """
    field = operations.schema[column]
    if field.dataType.typeName() in ("timestamp_ntz", "timestamp"):
        parsed = F.col(column).cast("timestamp_ntz")
    else:
        parsed = parse_operation_date(F.col(column))
    if keep_text_as:
        operations = operations.withColumn(keep_text_as, F.col(column))
    return operations.withColumn(column, parsed)


# Largest alias map applied as a literal; a larger one is joined instead.
MAX_ALIAS_LITERAL = 10_000


def alias_map(aliases: DataFrame):
    """The alias table as a map literal, or None when it exceeds the bound.

    A literal keeps the dimension's size estimate intact (a join would
    multiply it), so the planner can still choose to broadcast the dimension
    or shuffle it, and the lookup costs one hash probe per row.
    """
    pairs = aliases.select("raw_name", "short_name").limit(MAX_ALIAS_LITERAL + 1).collect()
    if len(pairs) > MAX_ALIAS_LITERAL:
        return None
    entries = [F.lit(v) for r in pairs for v in (r["raw_name"], r["short_name"])]
    return F.create_map(*entries).cast("map<string,string>") if entries else F.lit(None).cast("map<string,string>")


def normalize_managers(
    client_managers: DataFrame, aliases: DataFrame, keep_original_as: str | None = None
) -> DataFrame:
    """Replace each manager spelling by its alias map short name.

    The lookup key is the spelling stripped of Unicode white space and
    upper-cased; a miss keeps the original, untouched value and null stays
    null.  The map is applied once.
    """
    keyed = client_managers
    if keep_original_as:
        keyed = keyed.withColumn(keep_original_as, F.col("gerente"))
    return replace_aliases(keyed, "gerente", canonical_upper(F.col("gerente")), F.col("gerente"), aliases)


def canonical_stages(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace each stage spelling by its real stage.

    Case, accents and spacing are folded away; the folded form is replaced by
    its short name if the alias map has it.  The map is applied once.
    """
    folded = folded_upper(F.col("etapa"))
    return replace_aliases(rows, "etapa", folded, folded, aliases)


def replace_aliases(rows: DataFrame, column: str, key: Column, otherwise: Column, aliases: DataFrame) -> DataFrame:
    """``column`` as the short name that the alias table has for ``key``, else as ``otherwise``."""
    literal = alias_map(aliases)
    if literal is not None:
        return rows.withColumn(column, F.coalesce(F.try_element_at(literal, key), otherwise))
    lookup = broadcast_if_small(
        aliases.select(F.col("raw_name").alias("_raw_name"), F.col("short_name").alias("_short_name"))
    )
    keyed = rows.withColumn("_alias_key", key)
    mapped = keyed.join(lookup, keyed["_alias_key"] == lookup["_raw_name"], "left")
    return mapped.withColumn(column, F.coalesce(F.col("_short_name"), otherwise)).drop(
        "_alias_key", "_raw_name", "_short_name"
    )


def working_rows(
    operations: DataFrame,
    client_managers: DataFrame,
    aliases: DataFrame,
    extra_columns: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """W: operations joined to canonical managers, with parsed dates.

    ``extra_columns`` carries more operation columns (for example
    ``captador`` or ``id_operacao``) through to the result.
    """
    dim = normalize_managers(client_managers, aliases)
    joined = join_client_manager(operations, dim)
    rows = coerce_dates(joined)
    return rows.select(*REPORT_COLUMNS, *extra_columns)
