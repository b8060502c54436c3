"""Leaving most unneeded texts out of a shuffle, by a filter of fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23


def likely_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, and by chance some others.

    The ids' hashes set bits in a filter of ``FILTER_BITS``, about a megabyte
    whatever the input's size, which is broadcast.  With very many ids all bits
    are set and all rows stay, so an exact join has to follow.
    """
    slot = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    part, word, bit = (F.expr(f"cast({rule} as int)") for rule in ("_slot div 32768", "_slot div 64 % 512", "_slot % 64"))
    words = (
        ids.select(slot.alias("_slot"))
        .groupBy(part.alias("_part"), word.alias("_word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits"))
    )
    parts = words.groupBy("_part").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_words"))
    slotted = docs.withColumn("_slot", slot).withColumn("_part", part)
    is_set = F.call_function("getbit", F.coalesce(F.element_at("_words", word), F.lit(0).cast("long")), bit) == 1
    return slotted.join(F.broadcast(parts), "_part").filter(is_set).select(*docs.columns)
