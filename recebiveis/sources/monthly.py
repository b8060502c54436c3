"""Operations as a typed table with one folder for each month.

Landed dates are text, so a report for a period would have to read and parse
every row.  This table holds them parsed; a period then reads its own months
only.  It is written once for each state of the landing folder and found again
by the landed files' names, sizes and times.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recebiveis.functions.dates import month_label
from recebiveis.operators.filters import MONTH_COLUMN
from recebiveis.operators.prepare import coerce_dates
from recebiveis.session import new_run_path, table_path
from recebiveis.sources.schemas import OPERATIONS
from recebiveis.sources.tables import Sources

TYPED = T.StructType([T.StructField(f.name, T.TimestampNTZType()) if f.name == "data" else f for f in OPERATIONS.fields])
INDEX = "state string, path string"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MONTHS_AT_ONCE = 100  # in one task; if it meets more, Spark sorts the rest of its rows


def write_monthly(operations: DataFrame, path: str) -> None:
    """Write the operations by month of their date; those without a date have a folder of their own.

    Each task keeps a file open for every month it meets, so rows are neither moved nor sorted.
    """
    typed = coerce_dates(operations).withColumn(MONTH_COLUMN, month_label(F.col("data")))
    conf = typed.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, MONTHS_AT_ONCE)
    try:
        typed.write.partitionBy(MONTH_COLUMN).parquet(path)
    finally:
        conf.set(OPEN_FILES, before)


def read_monthly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(T.StructType([*TYPED.fields, T.StructField(MONTH_COLUMN, T.StringType())])).parquet(path)


def landed_state(operations: DataFrame) -> str:
    """A digest that changes whenever the landed files do."""
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = operations.select(F.xxhash64(file).alias("file")).distinct()
    return str(files.agg(F.count("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first())


def monthly_operations(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's operations by month, written first if they have changed since."""
    operations = Sources(spark, folder).operations
    state = landed_state(operations)
    index = table_path(spark, "operations_by_month/index")
    try:
        known = spark.read.schema(INDEX).parquet(index).filter(F.col("state") == state).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known:
        return read_monthly(spark, known["path"])
    path = new_run_path(spark, "operations_by_month")
    write_monthly(operations, path)
    # Listed only when complete, so that a broken run is never read.
    spark.createDataFrame([(state, path)], INDEX).coalesce(1).write.mode("append").parquet(index)
    return read_monthly(spark, path)
