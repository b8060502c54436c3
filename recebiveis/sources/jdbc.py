"""Reading the source tables straight from a relational database over JDBC.

The operations table is read in parallel: ``numPartitions`` range queries on
a numeric column (by default ``id_operacao``), each fetching ``fetchsize``
rows per round trip.  When no bounds are given they are read first with one
small ``min``/``max`` query.  Column types are declared with
``customSchema`` and then cast to the same declared schemas as the Parquet
sources, so every job runs unchanged on either.  Filters and column pruning
reach the database as ``WHERE`` clauses and select lists.

Connection details are arguments; nothing is read from the environment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recebiveis.sources.schemas import SOURCE_SCHEMAS

DEFAULT_PORT = 5432
FETCH_SIZE = 10_000


def postgres_url(host: str, database: str, port: int = DEFAULT_PORT) -> str:
    return f"jdbc:postgresql://{host}:{port}/{database}"


def _custom_schema(name: str) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in SOURCE_SCHEMAS[name].fields)


def _conform(df: DataFrame, name: str) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SOURCE_SCHEMAS[name].fields])


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    name: str,
    user: str,
    password: str,
    driver: str | None = None,
    partition_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    num_partitions: int | None = None,
    fetch_size: int = FETCH_SIZE,
) -> DataFrame:
    """Read source table ``name`` over JDBC with its declared schema."""
    options = {
        "url": url,
        "dbtable": name,
        "user": user,
        "password": password,
        "fetchsize": str(fetch_size),
        "customSchema": _custom_schema(name),
    }
    if driver:
        options["driver"] = driver
    if partition_column and num_partitions and num_partitions > 1:
        if bounds is None:
            probe = (
                spark.read.format("jdbc")
                .options(**{k: v for k, v in options.items() if k not in ("dbtable", "customSchema")})
                .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {name}")
                .load()
                .first()
            )
            bounds = (int(probe["lo"] or 0), int(probe["hi"] or 0))
        options.update(
            {
                "partitionColumn": partition_column,
                "lowerBound": str(bounds[0]),
                "upperBound": str(bounds[1] + 1),
                "numPartitions": str(num_partitions),
            }
        )
    return _conform(spark.read.format("jdbc").options(**options).load(), name)


def read_operations_jdbc(
    spark: SparkSession, url: str, user: str, password: str, num_partitions: int = 64, **kwargs
) -> DataFrame:
    """The operations table, range-partitioned on ``id_operacao``."""
    return read_jdbc_table(
        spark, url, "fato_operacoes", user, password, partition_column="id_operacao", num_partitions=num_partitions, **kwargs
    )
