"""Dealing documents to shards of nearly equal size.

Documents are ordered by a hash of their text, so that copies of a text lie
side by side and each shard is an even mix of the corpus.  A sample, in which a
document counts by its size, gives the quantiles that cut this order into many
ranges.  Each range is then measured exactly; one that is overfull, because very
many documents share a text, is subdivided by document.  Neighbouring ranges are
joined to shards by their exact sizes.

The plan's tables hold one row for each range, at most ``MAX_RANGES`` and their
subdivisions, whatever the input's size.  Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.operators.lineage import materialize

ROW_BYTES = 16  # what a document weighs beside its text
FILE_BYTES = 256 << 20  # most bytes that one task sorts and writes
RANGES_PER_SHARD = 256
SAMPLES_PER_RANGE = 16
MAX_RANGES = 1 << 16
CELL_BITS = 12  # leading bits of a key by which its range is looked up
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1
ADDED = ("size", "shard", "slot")


def text_size(text: Column) -> Column:
    """A document's weight: its text's UTF-8 bytes and ``ROW_BYTES``."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def _cell(key: Column) -> Column:
    return F.shiftright(key, 64 - CELL_BITS)


def sampled_ranges(sizes: DataFrame, total: int, wanted: int) -> DataFrame:
    """``(range, low, high)``: about ``wanted`` ranges of ``key`` with nearly equal sums of ``size``.

    The sample holds about ``SAMPLES_PER_RANGE`` keys for each range; together
    the ranges cover every possible key.
    """
    step = max(1, total // (wanted * SAMPLES_PER_RANGE))
    # A document is drawn once for each step of its size; chance, fixed by its id, decides on the rest.
    draws = F.expr(f"(size + pmod(xxhash64(id, 'draw'), {step})) div {step}")
    sample = sizes.select("key", draws.alias("draws")).filter("draws > 0").groupBy("key").agg(F.sum("draws").alias("draws"))
    up_to = F.sum("draws").over(Window.orderBy("key"))
    splitters = (
        sample.select("key", F.floor(up_to / SAMPLES_PER_RANGE).alias("quantile"))
        .groupBy("quantile")
        .agg(F.min("key").alias("low"))
    )
    in_order = Window.orderBy("low")
    number = F.row_number().over(in_order)
    return splitters.select(
        number.alias("range"),
        F.when(number == 1, F.lit(_LOWEST)).otherwise(F.col("low")).alias("low"),
        F.coalesce(F.lead("low").over(in_order) - 1, F.lit(_HIGHEST)).alias("high"),
    )


def _in_ranges(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """``rows`` with the columns of the range that holds their ``key``, and their part of it."""
    cells = ranges.withColumn("cell", F.explode(F.sequence(_cell(F.col("low")), _cell(F.col("high")))))
    found = rows.join(F.broadcast(cells), (_cell(rows["key"]) == cells["cell"]) & rows["key"].between(cells["low"], cells["high"]))
    return found.drop("cell", "low", "high").withColumn("part", F.expr("pmod(xxhash64(id), parts)"))


def shard_plan(sizes: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
    """Ranges with their number of parts, and where each part goes.

    ``sizes`` has ``id``, ``key`` and ``size``.  A part belongs to one ``shard``
    and to one ``file`` of it, whose first row has the slot ``file_slot``.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 1
    wanted = min(MAX_RANGES, max(shards * RANGES_PER_SHARD, total // FILE_BYTES))
    ranges = materialize(sampled_ranges(sizes, total, wanted)).withColumn("parts", F.lit(1).cast("long"))
    filled = _in_ranges(sizes, ranges).groupBy("range").agg(F.sum("size").alias("filled"))
    fair = max(1, total // wanted)
    divided = ranges.drop("parts").join(F.broadcast(filled), "range", "left")
    ranges = materialize(divided.select("range", "low", "high", F.expr(f"greatest(1, filled div {fair})").alias("parts")))

    parts = _in_ranges(sizes, ranges).groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    # A part belongs to the shard that its middle falls into.
    middle = 2 * F.sum("bytes").over(Window.orderBy("range", "part")) - F.col("bytes")
    shard = F.least(F.lit(shards - 1), F.expr(f"middle * {shards} div {2 * total}"))
    within = Window.partitionBy("shard").orderBy("range", "part")
    placed = (
        parts.withColumn("middle", middle)
        .withColumn("shard", shard.cast("int"))
        .withColumn("file", F.floor((F.sum("bytes").over(within) - F.col("bytes")) / FILE_BYTES))
        .withColumn("before", F.sum("rows").over(within) - F.col("rows"))
    )
    first = F.min("before").over(Window.partitionBy("shard", "file"))
    return ranges, materialize(placed.select("range", "part", "shard", "file", first.alias("file_slot")))


def with_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``size``, ``shard`` (from 0) and ``slot``, the place in the shard (gapless, from 0).

    Shards differ by little more than the largest document.  Copies of a text
    share a shard unless they are too many for it.  Null and empty texts count
    as no bytes; repeated rows and rows without an id are dealt like others.
    Columns of ``docs`` named like the added ones are replaced, all others stay.
    """
    record = F.struct(*[name for name in docs.columns if name not in ADDED])
    keyed = docs.select(
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), text_size(F.col("text")).alias("size"), record.alias("record")
    )
    ranges, places = shard_plan(materialize(keyed.drop("record")), shards)
    placed = _in_ranges(keyed, ranges).join(F.broadcast(places), ["range", "part"])
    in_file = Window.partitionBy("shard", "file").orderBy("range", "part", "key", "id")
    slot = F.col("file_slot") + F.row_number().over(in_file) - 1
    return placed.select("record.*", "size", "shard", slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write ``docs`` as one folder for each shard and return the written table, as :func:`with_shards` has it."""
    dealt = with_shards(docs, shards)
    dealt.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(dealt.schema).parquet(path).select(*dealt.columns)
