"""Removing lines that another document already has.

Lines are reduced to 128-bit hashes of their keys.  The hashes are
range-partitioned and sorted by document and position within each hash, so one
pass over a partition sees every line's first document before its later ones.
What comes back is a bitmap of dropped lines per document; texts are not part
of that shuffle.

A few keys can hold a large share of all lines.  A bounded sketch names them
(it only steers the plan), and their first documents come from an aggregate
that combines before the shuffle instead of from one partition's sort.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.operators.lineage import materialize

MIN_KEY_CHARS = 10
FREQUENT_KEYS = 500  # size of the sketch's answer
SKETCH_ITEMS = 8192
_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lines_of(text: Column) -> Column:
    """The text's lines; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer blanks and with A-Z in lower case (other letters keep their case)."""
    inner = F.btrim(line, F.lit(_BLANKS))
    plain = F.octet_length(inner) == F.char_length(inner)
    return F.when(plain, F.lower(inner)).otherwise(F.translate(inner, _UPPER, _UPPER.lower()))


def _frequent(lines: DataFrame) -> list[int]:
    """Hashes that may hold many lines: at most ``FREQUENT_KEYS``, whatever the input's size."""
    found = lines.select(F.expr(f"approx_top_k(high, {FREQUENT_KEYS}, {SKETCH_ITEMS})").alias("top")).first()
    return [item["item"] for item in (found["top"] or []) if item["item"] is not None and item["count"] > 1]


def dropped_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``(doc_id, dropped)``: a bitmap of the lines to drop, for documents that lose any.

    ``dropped`` maps a word number to 64 bits; line ``i`` is bit ``i % 64`` of
    word ``i / 64``, and words without a set bit are left out.  A line goes when
    its key has ``min_chars`` code points or more and occurs in a document with
    a smaller ``doc_id``; repeats inside the first document stay.  Rows with a
    null id take no part; rows that share an id count as one document.
    """
    line = F.posexplode(F.transform(lines_of(F.col("text")), line_key)).alias("at", "key")
    lines = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
        .filter(F.col("doc_id").isNotNull())
        .select("doc_id", line)
        .filter(F.char_length("key") >= min_chars)
        .select("doc_id", "at", F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))
    )
    frequent = _frequent(lines)
    is_frequent = F.col("high").isin(frequent) if frequent else F.lit(False)
    parts = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    in_order = Window.partitionBy("high", "low").orderBy("doc_id", "at")
    streamed = (
        lines.filter(~is_frequent)
        .repartitionByRange(parts, "high", "low")
        .sortWithinPartitions("high", "low", "doc_id", "at")
        .withColumn("first_doc", F.first("doc_id").over(in_order))
    )
    common = lines.filter(is_frequent)
    # At most FREQUENT_KEYS rows, but for collisions of half a hash.
    firsts = F.broadcast(common.groupBy("high", "low").agg(F.min("doc_id").alias("first_doc")))
    later = streamed.unionByName(common.join(firsts, ["high", "low"])).filter("doc_id > first_doc")

    bit = F.expr("shiftleft(1L, cast(at % 64 as int))")
    words = later.groupBy("doc_id", F.expr("cast(at div 64 as int)").alias("word")).agg(F.bit_or(bit).alias("bits"))
    return words.groupBy("doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped")
    )


def keep_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines set in the bitmap; a null bitmap drops nothing."""

    def stays(_: Column, at: Column) -> Column:
        bits = F.coalesce(F.element_at(dropped, F.floor(at / 64).cast("int")), F.lit(0).cast("long"))
        return F.call_function("getbit", bits, (at % 64).cast("int")) == 0

    kept = F.array_join(F.filter(lines_of(text), stays), "\n")
    return F.when(dropped.isNull(), F.coalesce(text, F.lit(""))).otherwise(kept)


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    All other columns stay as they are.  A null text becomes empty.
    """
    names = [name for name in docs.columns if name not in ("n_lines", "n_dropped", "_dropped", "_of")]
    bitmaps = dropped_lines(docs, min_chars).select(F.col("doc_id").alias("_of"), F.col("dropped").alias("_dropped"))
    joined = docs.select(*names).join(bitmaps, F.col("doc_id").cast("long") == F.col("_of"), "left")
    bits = F.aggregate(F.map_values("_dropped"), F.lit(0), lambda n, word: n + F.bit_count(word))
    return joined.select(
        *[F.col(name) for name in names if name != "text"],
        keep_lines(F.col("text"), F.col("_dropped")).alias("text"),
        F.size(lines_of(F.col("text"))).cast("long").alias("n_lines"),
        F.coalesce(bits, F.lit(0)).cast("long").alias("n_dropped"),
    )
