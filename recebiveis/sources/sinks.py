"""Writing reports and tables.

Report tables are Parquet.  Published reports are semicolon-separated UTF-8
text with a header, one folder per group, written with dynamic partition
overwrite so a rerun replaces exactly the groups it writes and never
appends duplicates.  Headers use each column's display label when it has
one (``DESAGIO``, ``VALOR OPERADO``, ``PRAZO MEDIO``).

Text is written with white space and empty strings preserved: a TOTAL line's
blank cells stay ``''`` and a manager spelled ``'LONDRINA '`` keeps its space.
Nulls are written as ``\\N``, so they stay distinct from empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
}


def escape_breaks(text: Column) -> Column:
    """The text on one line: line breaks as ``\\n`` and ``\\r``, a backslash doubled."""
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def restore_breaks(text: Column) -> Column:
    """Undo :func:`escape_breaks`."""
    parts = F.transform(
        F.split(text, r"\\\\", -1),
        lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(text.isNotNull(), F.array_join(parts, "\\"))


def header_names(df: DataFrame) -> dict[str, str]:
    """Column name -> written header (its label, or the name itself)."""
    return {f.name: f.metadata.get("label", f.name) for f in df.schema.fields}


def write_report_table(report: DataFrame, path: str) -> None:
    """Write a report as a table whose columns carry their display headers."""
    headers = header_names(report)
    report.select(*[F.col(name).alias(header) for name, header in headers.items()]).write.parquet(path)


def read_report_table(spark: SparkSession, path: str, labels: dict[str, str]) -> DataFrame:
    """Read a report table back under its column names; ``labels`` maps them to the headers."""
    names = {header: name for name, header in labels.items()}
    table = spark.read.parquet(path)
    return table.select(*[F.col(f"`{header}`").alias(names.get(header, header)) for header in table.columns])


def write_published(
    df: DataFrame,
    path: str,
    partition_column: str,
    order_columns=(),
    sort_only=(),
    folder_column: str = "pasta",
) -> None:
    """Write ``df`` as ``;``-separated text, one folder per value of ``partition_column``.

    Rows are range-partitioned on the folder and ``order_columns``, so a large
    group is spread over several tasks and files while small groups share
    one, and each folder's files hold their rows in that order.  Columns in
    ``sort_only`` order the rows but are not written.  The folder name is a
    copy of the value; the value itself stays in the file, so names with
    spaces or symbols come back exactly.  Only the folders being written are
    replaced.
    """
    written = [c for c in df.columns if c not in sort_only]
    headers = header_names(df)
    staged = df.withColumn(folder_column, F.col(partition_column))
    order = [folder_column, *order_columns]
    ordered = staged.repartitionByRange(*order).sortWithinPartitions(*order)
    kinds = dict(ordered.dtypes)
    # One row per line keeps large files splittable for readers.
    lines = {c: escape_breaks(F.col(c)) if kinds[c] == "string" else F.col(c) for c in written}
    renamed = ordered.select(*[lines[c].alias(headers[c]) for c in written], folder_column)
    (
        renamed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_OPTIONS)
        .partitionBy(folder_column)
        .csv(path)
    )


def read_published(
    spark: SparkSession, path: str, columns: list[str], labels: dict[str, str], written: list[str] | None = None
) -> DataFrame:
    """Read a published dataset back with every column as text.

    ``written`` lists the columns in the files, in order, when they are more
    than the ``columns`` wanted back.
    """
    in_files = written or columns
    schema = T.StructType([T.StructField(labels.get(c, c), T.StringType()) for c in in_files])
    schema = schema.add(T.StructField("pasta", T.StringType()))
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", "").csv(path)
    return df.select(
        *[
            restore_breaks(F.col(labels[c])).alias(c, metadata={"label": labels[c]})
            if c in labels
            else restore_breaks(F.col(c)).alias(c)
            for c in columns
        ]
    )
