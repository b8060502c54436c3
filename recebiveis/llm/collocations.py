"""Phrases whose words stand together more often than chance allows.

Phrases are counted by dynamic itemset counting.  The documents are cut into
``SCANS`` parts, which are read in turn, again and again.  Single words are
counted from the first part on.  A longer phrase joins in as soon as both
phrases that it has after losing its last or its first word were found
``min_count`` times, and is counted for one full cycle from then on, so that it
sees every part once and its count is exact.  Phrases of all lengths are counted
in the same scans, and those with a rare part are never counted at all.

While they are counted, phrases are 64-bit hashes.  When each one reached the
threshold is kept in a table of ``2 ** SLOT_BITS`` bytes, addressed by the hash,
whatever the input's size.  Two phrases in one slot only make some phrase start
early: it still sees every part once.  Only the frequent ones get their text
back in the end.

Most phrases are rare, but have to be added up before that is known.  So counts are
kept in blocks of sorted hashes, and the hashes in two halves.  The first half alone
tells which phrases can be frequent, and only those are added up by their whole hash.
A phrase's counts are looked at until its cycle ends, so those that can be frequent are
known by then; only the longest phrases, which start no others, wait for the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.llm.words import Words, mix, range_hashes, slices
from recebiveis.operators.lineage import materialize
from recebiveis.session import new_run_path

SCANS = 2  # parts that make one cycle; more start phrases earlier, but sum up counts more often
SLOT_BITS = 23
MARK_BITS = 26  # of a table with one bit for each slot, that tells frequent phrases from most others
NEVER = 255
AT_THE_END = -1
NAMING_PARTS = (0, 1, 5, 16)  # bounds of the sixteenths of the documents that are read in turn for phrases' texts
SLICE_BYTES = 1 << 20
MERGED_ROWS = 1 << 21  # counts that a task holds before it passes them on
BUCKETS = 1 << 10  # by a hash's first 10 bits; its place in the block tells 6 more, ``middle`` 16 and ``rest`` 32
NO_LANGUAGE = "und"

BREAKS = np.zeros(256, dtype=bool)  # bytes that no phrase crosses
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
BETWEEN_WORDS = BREAKS.copy()
BETWEEN_WORDS[list(b" \t")] = True

# A block of counts, or (with ``lang``) how many words of a language were read.  Without ``n``, all were found once.
# ``until`` is the last scan that counts these phrases, or ``AT_THE_END`` for the longest.
COUNTS = "until int, bucket int, sizes binary, middle binary, rest binary, n binary, lang string, words long"
NAMES = "lang string, length int, key long, phrase string"


class Phrases:
    """The phrases of some texts: where each one starts and its hash, which tells languages and lengths apart."""

    def __init__(self, rows: pa.RecordBatch):
        self.words = Words(rows.column("text").cast(pa.string()), lower=True, between=BETWEEN_WORDS)
        encoded = rows.column("lang").cast(pa.string()).dictionary_encode()
        self.langs = encoded.dictionary
        names = Words(pa.array([name.encode().hex() or "-" for name in self.langs.to_pylist()], pa.string()))
        self.lang = encoded.indices.to_numpy()[self.words.text]
        self._lang_hash = names.hash[self.lang]
        start = self.words.start
        self._piece = np.cumsum(BREAKS[self.words.data])[start] + self.words.text if len(start) else start

    def of(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        at = np.arange(max(0, len(self.words.start) - length + 1))
        at = at[self._piece[at] == self._piece[at + length - 1]]
        return at, mix(range_hashes(self.words.hash, at, at + length) + self._lang_hash[at], length)

    def due(self, reached: np.ndarray, scan: int, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the phrases to count in this scan, and the last scan that counts them."""
        since = np.zeros(0)
        for length in range(1, max_words + 1):
            at, key = self.of(length)
            start = np.maximum(since[at], since[at + 1]) + 1 if length > 1 else np.zeros(len(at), dtype=np.int64)
            since = np.full(len(self.words.start) + 1, NEVER)
            since[at] = np.maximum(reached[slot_of(key, reached)], start)
            is_due = (start <= scan) & (scan < start + SCANS)
            yield length, at[is_due], key[is_due], start[is_due] + SCANS - 1


def slot_of(key: np.ndarray, table: np.ndarray) -> np.ndarray:
    return key >> np.uint64(65 - len(table).bit_length())


def marked(key: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether the slot of each key has its bit set."""
    slot = key >> np.uint64(62 - len(marks).bit_length())
    return (marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _each_slice(texts: DataFrame, compute: Callable[[Iterator[Phrases]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return compute(Phrases(rows) for batch in batches for rows in slices(batch, "text", SLICE_BYTES))

    return texts.select("lang", "text").mapInArrow(run, schema)


def summed(key: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and the sum of each."""
    if not len(key):
        return key, n
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    return key[first], np.add.reduceat(n[order], first)


def _binary(values: np.ndarray, width: int, bounds: np.ndarray) -> pa.Array:
    """The low ``width`` bytes of the values, as one binary for each range between ``bounds``."""
    data = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width])
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * width).astype(np.int32)), pa.py_buffer(data)])


def _numbers(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, width)
    values = np.zeros((len(data), 4), dtype=np.uint8)
    values[:, :width] = data
    return values.view("<u4").ravel()


def packed(key: np.ndarray, n: np.ndarray | None, until: int = AT_THE_END) -> pa.RecordBatch:
    """Counts of distinct, ascending keys: one row for each bucket."""
    bounds = np.searchsorted(key, np.arange(BUCKETS, dtype=np.uint64) << np.uint64(54))
    bounds = np.append(bounds, len(key))
    sizes = np.bincount((key >> np.uint64(48)).astype(np.int64), minlength=BUCKETS * 64)
    columns = {
        "until": pa.array(np.full(BUCKETS, until, dtype=np.int32)),
        "bucket": pa.array(np.arange(BUCKETS, dtype=np.int32)),
        "sizes": _binary(sizes, 4, np.arange(BUCKETS + 1) * 64),
        "middle": _binary(key >> np.uint64(32), 2, bounds),
        "rest": _binary(key, 4, bounds),
        "n": pa.nulls(BUCKETS, pa.binary()) if n is None else _binary(n, 4, bounds),
        "lang": pa.nulls(BUCKETS, pa.string()),
        "words": pa.nulls(BUCKETS, pa.int64()),
    }
    return pa.RecordBatch.from_pydict(columns).filter(pa.array(np.diff(bounds) > 0))


def unpacked(blocks: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of some blocks; without ``rest``, the keys end in zeros."""
    sizes = _numbers(blocks.column("sizes"), 4)
    first = (blocks.column("bucket").to_numpy().astype(np.uint64)[:, None] << np.uint64(6)) + np.arange(64, dtype=np.uint64)
    key = np.repeat(first.ravel() << np.uint64(48), sizes)
    key |= _numbers(blocks.column("middle"), 2).astype(np.uint64) << np.uint64(32)
    if "rest" in blocks.schema.names:
        key |= _numbers(blocks.column("rest"), 4)
    n = np.ones(len(key), dtype=np.int64)
    several = blocks.column("n").is_valid().to_numpy(zero_copy_only=False)
    n[np.repeat(several, sizes.reshape(-1, 64).sum(axis=1, dtype=np.int64))] = _numbers(blocks.column("n").drop_null(), 4)
    return key, n


def merged(parts: list[tuple[np.ndarray, np.ndarray]], until: int = AT_THE_END) -> Iterator[pa.RecordBatch]:
    """The sums of some counts in blocks, those found once apart."""
    if parts:
        key, n = summed(*map(np.concatenate, zip(*parts)))
        yield packed(key[n == 1], None, until)
        yield packed(key[n > 1], n[n > 1], until)


def count_scan(part: DataFrame, reached: np.ndarray, scan: int, max_words: int) -> DataFrame:
    """What one scan of one part adds to the counts, as ``COUNTS``; a phrase may be in several blocks."""
    known = part.sparkSession.sparkContext.broadcast(reached)

    def count(found: Iterator[Phrases]) -> Iterator[pa.RecordBatch]:
        held, rows, words = defaultdict(list), 0, Counter()
        for phrases in found:
            for length, at, key, last in phrases.due(known.value, scan, max_words):
                if length == 1:
                    words.update(dict(zip(phrases.langs.to_pylist(), np.bincount(phrases.lang[at], minlength=len(phrases.langs)).tolist())))
                key, first, n = np.unique(key, return_index=True, return_counts=True)
                until = last[first] if length < max_words else np.full(len(key), AT_THE_END)
                for scans in np.unique(until).tolist():
                    held[scans].append((key[until == scans], n[until == scans]))
                rows += len(key)
            if rows > MERGED_ROWS:
                for scans in list(held):
                    yield from merged(held.pop(scans), scans)
                rows = 0
        for scans in list(held):
            yield from merged(held.pop(scans), scans)
        rows = [{"lang": lang, "words": n} for lang, n in words.items() if n]
        yield pa.RecordBatch.from_pylist(rows, packed(np.zeros(0, np.uint64), None).schema)

    return _each_slice(part, count, COUNTS)


def named_phrases(texts: DataFrame, wanted: np.ndarray, max_words: int) -> DataFrame:
    """The text of every phrase whose slot is ``wanted``; a phrase may have several rows."""
    marks = texts.sparkSession.sparkContext.broadcast(wanted)

    def name(found: Iterator[Phrases]) -> Iterator[pa.RecordBatch]:
        named = np.zeros(0, dtype=np.uint64)
        for phrases in found:
            named = named if len(named) < MERGED_ROWS else named[:0]
            for length in range(1, max_words + 1):
                at, key = phrases.of(length)
                kept = np.flatnonzero(marked(key, marks.value))
                key, first = np.unique(key[kept], return_index=True)
                new = ~np.isin(key, named, assume_unique=True)
                key, first = key[new], at[kept[first[new]]]
                named = np.concatenate([named, key])
                parts = [phrases.words.strings(first + i) for i in range(length)]
                text = pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0]
                lang = phrases.langs.take(pa.array(phrases.lang[first]))
                columns = [lang, pa.array(np.full(len(key), length, np.int32)), pa.array(key.view(np.int64)), text]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "length", "key", "phrase"])

    return _each_slice(texts, name, NAMES)


def slots_of(keys: DataFrame) -> np.ndarray:
    """A bit for each of ``2 ** MARK_BITS`` slots whether a key falls into it."""
    slot = F.shiftrightunsigned("key", 64 - MARK_BITS).alias("slot")
    bits = F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))"))
    # No more than a row for 64 slots.
    found = keys.select(slot).groupBy(F.expr("slot div 64").alias("word")).agg(bits.alias("bits")).toArrow()
    words = np.zeros((1 << MARK_BITS) // 64, dtype=np.int64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return words.view(np.uint8)


def perhaps_often(counts: DataFrame, min_count: int) -> DataFrame:
    """Keys that all phrases with the same first half together reach ``min_count`` with; their second half is 0."""

    def often(blocks: pa.Table) -> pa.Table:
        key, n = summed(*unpacked(blocks))
        return pa.table({"key": key[n >= min_count].view(np.int64)})

    return counts.select("bucket", "sizes", "middle", "n").groupBy("bucket").applyInArrow(often, "key long")


def found_often(counts: DataFrame, wanted: np.ndarray, min_count: int) -> DataFrame:
    """``(key, n)`` of the phrases found ``min_count`` times, among those whose slot is ``wanted``."""
    marks = counts.sparkSession.sparkContext.broadcast(wanted)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for blocks in batches:
            key, n = unpacked(blocks)
            kept = marked(key, marks.value)
            parts.append((key[kept], n[kept]))
            rows += len(parts[-1][0])
            if rows > MERGED_ROWS:
                yield from merged(parts)
                parts, rows = [], 0
        yield from merged(parts)

    def often(blocks: pa.Table) -> pa.Table:
        key, n = summed(*unpacked(blocks))
        return pa.table({"key": key[n >= min_count].view(np.int64), "n": n[n >= min_count]})

    kept = counts.select("bucket", "sizes", "middle", "rest", "n").mapInArrow(keep, COUNTS)
    return kept.select("bucket", "sizes", "middle", "rest", "n").groupBy("bucket").applyInArrow(often, "key long, n long")


def frequent_phrases(docs: DataFrame, min_count: int, max_words: int, slot_bits: int = SLOT_BITS) -> tuple[DataFrame, DataFrame]:
    """All phrases found ``min_count`` times, as ``(lang, length, phrase, n)``, and ``(lang, words)``: all words counted.

    ``docs`` is read once for each scan.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(SCANS))
    base = new_run_path(spark, "phrase_counts")
    written = spark.read.schema(f"{COUNTS}, scan int")
    reached = np.full(1 << slot_bits, NEVER, dtype=np.uint8)
    marks = np.zeros((1 << MARK_BITS) // 8, dtype=np.uint8)
    scan, last = 0, SCANS
    while scan < last:
        count_scan(texts.filter(part == scan % SCANS), reached, scan, max_words).write.parquet(f"{base}/scan={scan}")
        # What was counted to the end before this scan was looked at then.
        recent = slots_of(perhaps_often(written.parquet(base).filter(F.col("until") >= scan), min_count))
        marks |= recent
        new = recent.reshape(len(reached), -1).any(axis=1) & (reached == NEVER)
        if new.any():
            reached = np.where(new, np.uint8(scan), reached)
            last = scan + 1 + SCANS  # what starts now needs a full cycle
        scan += 1
    counts = written.parquet(base)
    marks |= slots_of(perhaps_often(counts.filter((F.col("until") == AT_THE_END) & F.col("lang").isNull()), min_count))
    sums = materialize(found_often(counts.filter("lang is null"), marks, min_count))
    # Frequent phrases stand in many documents: most get their text from a few, and only the others are looked for in the next.
    sixteenth = F.pmod(F.xxhash64("text", "doc_id"), F.lit(NAMING_PARTS[-1]))
    named, unnamed = [], sums
    for low, high in zip(NAMING_PARTS, NAMING_PARTS[1:]):
        if named:
            unnamed = materialize(unnamed.join(named[-1], "key", "left_anti"))
        some = texts.filter((sixteenth >= low) & (sixteenth < high))
        named.append(materialize(named_phrases(some, slots_of(unnamed), max_words).distinct().join(unnamed, "key")))
    sizes = counts.filter("lang is not null").groupBy("lang").agg(F.sum("words").alias("words"))
    return reduce(DataFrame.unionByName, named).drop("key"), sizes


def collocations(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, covered_percent: int = 50, top: int = 2000
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``max_words`` words by how firmly they hold together.

    A phrase found ``a`` times, cut in two parts found ``l`` and ``r`` times,
    scores ``a * a / (l * r)`` in millionths; its weakest cut counts.  Phrases
    inside a longer one that has ``covered_percent`` of their occurrences are
    left out.  Words are compared with A-Z in lower case and don't cross
    ``.,;:!?`` or line ends.  A null language is ``und``; null and empty texts
    have no words; repeated rows count again.

    Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language), ``score``.
    """
    frequent, sizes = frequent_phrases(docs, min_count, max_words)
    frequent = materialize(frequent)
    candidates = frequent.filter("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, length - 1)"))).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(w, k + 1, length), ' ')").alias("rest"),
    )
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    square, product = (F.expr(f"cast({x} as decimal(15,0)) * cast({y} as decimal(15,0))") for x, y in ("aa", "lr"))
    scored = cuts.withColumn("square", square).withColumn("product", product)
    score = F.expr("cast(1000000 as decimal(7,0)) * square div product")
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr(
        "flatten(transform(sequence(2, length - 1), size -> transform(sequence(1, length - size + 1), at -> array_join(slice(w, at, size), ' '))))"
    )
    longer = candidates.filter("length > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("within"))
    covers = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    free = weakest.join(covers, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < covered_percent * F.col("a"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank).filter(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score")
