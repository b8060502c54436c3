"""Reading the landed source tables.

A landing folder holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a folder of files).  Every read applies the declared schema, so
column pruning and filter pushdown reach the Parquet scan unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recebiveis.sources.schemas import SOURCE_SCHEMAS


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    schema = SOURCE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_location(folder, name))


def landed_columns(spark: SparkSession, folder: str, name: str) -> list[str]:
    """The columns that a table really has; the declared schema would fill in missing ones as null."""
    return spark.read.parquet(table_location(folder, name)).columns


def missing_columns(spark: SparkSession, folder: str) -> list[str]:
    """The operations' optional columns, originator and term, that the source doesn't carry."""
    landed = landed_columns(spark, folder, "fato_operacoes")
    return [c for c in ("captador", "prazo_medio") if c not in landed]


def stream_location(folder: str, name: str) -> str:
    """The table as a glob: the file stream source then accepts either a
    single file or a folder of part files under the same name."""
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one source table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.load(stream_location(folder, name))


@dataclass(frozen=True)
class Sources:
    """The source tables of one landing folder, read lazily."""

    spark: SparkSession
    folder: str

    @property
    def operations(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fato_operacoes")

    @property
    def client_managers(self) -> DataFrame:
        return read_table(self.spark, self.folder, "dimcedentesconsolidado")

    @property
    def aliases(self) -> DataFrame:
        return read_table(self.spark, self.folder, "manager_aliases")

    @property
    def stage_aliases(self) -> DataFrame:
        return read_table(self.spark, self.folder, "stage_aliases")

    @property
    def entitlements(self) -> DataFrame:
        return read_table(self.spark, self.folder, "entitlements")

    @property
    def requests(self) -> DataFrame:
        return read_table(self.spark, self.folder, "pedidos_relatorio")
