"""A current-state table of operations keyed by ``id_operacao``, stored as a log.

A merge only appends the batch's rows, as ``base=false/version=<v>``; what is
stored is not rewritten.  Reading takes the latest loaded row of every id.  Every
``compact_every`` versions the state is written out whole as ``base=true``, and
readers then leave out everything before it.  A base counts once it is listed,
so an interrupted compaction is never read.

Merge rule: an id not yet stored is inserted; a stored row is replaced only by a
row with a later ``carregado_em``; an equal or earlier one changes nothing.  So
a batch that is delivered again does no harm.  Versions are counted by the
table itself, and earlier ones stay on disk as history.

Rows lie in hash buckets of the id, so that looking up a batch's ids reads only
the buckets they are in.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recebiveis.operators.versions import current_version
from recebiveis.sources.schemas import OPERATIONS

DEFAULT_BUCKETS = 16
COMPACT_EVERY = 20


def is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``; without rows if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def list_version(spark: SparkSession, path: str, version: int) -> None:
    spark.range(1).select(F.lit(version).cast("long").alias("version")).write.mode("append").parquet(path)


class CurrentStateTable:
    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = buckets
        self.compact_every = compact_every
        self.schema = T.StructType(
            [*OPERATIONS.fields, T.StructField("base", T.BooleanType()), T.StructField("version", T.LongType())]
        ).add("bucket", T.IntegerType())

    def _log(self) -> DataFrame:
        return read_if_written(self.spark, self.path, self.schema)

    def last_version(self) -> int:
        return self._log().filter("NOT base").agg(F.max("version")).first()[0] or 0

    def _rows(self, until: int | None = None) -> DataFrame:
        """All stored rows that may belong to the state after a version: its last base and what came later."""
        log = self._log()
        bases = read_if_written(self.spark, f"{self.path}_bases", "version long")
        if until is not None:
            log, bases = log.filter(F.col("version") <= until), bases.filter(F.col("version") <= until)
        base = bases.agg(F.max("version")).first()[0] or 0
        return log.filter((F.col("base") & (F.col("version") == base)) | (~F.col("base") & (F.col("version") > base)))

    def current(self) -> DataFrame:
        return current_version(self._rows().select(*OPERATIONS.fieldNames()))

    def bucket_of(self, id_col) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame, base: bool, version: int) -> None:
        placed = rows.withColumn("base", F.lit(base)).withColumn("version", F.lit(version).cast("long"))
        placed = placed.withColumn("bucket", self.bucket_of(F.col("id_operacao")))
        # The rows stay in the tasks that found the latest of each id, so a large bucket is written by several.
        ordered = placed.sortWithinPartitions("bucket", "id_operacao")
        ordered.write.mode("append").partitionBy("base", "version", "bucket").parquet(self.path)

    def merge(self, batch: DataFrame) -> int | None:
        """Append one batch of landed rows; returns the version it wrote, if it had any rows."""
        if batch.isEmpty():
            return None
        version = self.last_version() + 1
        self._write(current_version(batch.select(*OPERATIONS.fieldNames())), False, version)
        if version % self.compact_every == 0:
            self.compact(version)
        return version

    def compact(self, version: int) -> None:
        """Write the state after a version as the new base."""
        self._write(current_version(self._rows(version).select(*OPERATIONS.fieldNames())), True, version)
        list_version(self.spark, f"{self.path}_bases", version)

    def changes(self, since: int, until: int) -> DataFrame:
        """What changed between two versions: new rows with ``sinal`` 1 and the rows they replace with -1.

        Each id's row before and after is found in one grouping, so rows are moved once.
        """
        new = self._log().filter(~F.col("base") & (F.col("version") > since) & (F.col("version") <= until))
        names = OPERATIONS.fieldNames()
        if (since, until) == (0, 1):  # the first batch replaces nothing, and holds each id once
            return new.select(*names, F.lit(1).alias("sinal"))
        touched = [row["bucket"] for row in new.select("bucket").distinct().collect()]  # at most `buckets` values
        old = self._rows(since).filter(F.col("bucket").isin(touched))
        row = F.struct("carregado_em", *[name for name in names if name != "carregado_em"])
        both = new.select(row.alias("row"), F.lit(True).alias("new")).unionByName(old.select(row.alias("row"), F.lit(False).alias("new")))
        states = both.groupBy("row.id_operacao").agg(
            F.max("row").alias("after"), F.max(F.when(~F.col("new"), F.col("row"))).alias("before"), F.bool_or("new").alias("new")
        )
        changed = states.filter(F.col("new") & ~F.col("after").eqNullSafe(F.col("before")))
        signed = F.array(*[F.struct(F.col(name).alias("row"), F.lit(sign).alias("sinal")) for name, sign in (("after", 1), ("before", -1))])
        return changed.select(F.inline(signed)).filter("row IS NOT NULL").select(*[f"row.{name}" for name in names], "sinal")
