"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes contains an anchor: the position in it with
the smallest hash.  Equal strings have equal anchors, so strings only need to be
compared with others at the same anchor text, and neighbouring strings share
one.  An anchor's surroundings hold all strings that belong to it.

Surroundings that are equal as a whole are settled by their hash.  Where they
differ, one of each kind is cut from the text, and an enhanced suffix array over
those that share an anchor is scanned with a stack: its common-prefix intervals
that can't be extended to the left are the maximal repeats, each with all its
occurrences.  An anchor with very many different surroundings, such as a footer
on many pages, has its strings compared by their hashes instead, which Spark
spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.llm.prefilter import likely_among
from recebiveis.llm.suffixes import SuffixArray, closed, covered
from recebiveis.llm.words import BYTE_VALUES, mix, range_hashes, slices, text_bytes
from recebiveis.operators.lineage import materialize

REPEAT_BYTES = 400
GROUP_BYTES = 1 << 20  # surroundings sorted at once; those of one anchor have no more than this
_PLACE = np.uint64((1 << 28) - 1)


def _order_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 32 bytes from each position on (fewer at the end)."""
    values, width, factor = BYTE_VALUES[data], 1, 0x9E3779B97F4A7C15
    while width < 32:
        ahead = np.zeros_like(values)
        ahead[:-width] = values[width:]
        values = values * np.uint64(factor) + ahead
        factor, width = factor * factor % 2**64, width * 2
    return mix(values)


def anchors(texts: pa.Array, length: int) -> dict[str, np.ndarray]:
    """The anchors of all ``length``-byte strings of each text.

    ``row`` is the text; the strings from ``first`` to ``last`` (byte positions
    in it) belong to the anchor; ``key`` hashes the anchor's own text and
    ``around`` all bytes of its strings, with the anchor's place in them.
    """
    data, bounds = text_bytes(texts)
    size, key_bytes = len(data), length // 2
    window = length - key_bytes + 1
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    strings = np.flatnonzero(np.arange(size) + length <= text_end)
    if not len(strings):
        empty = np.zeros(0, dtype=np.int64)
        return dict.fromkeys(("row", "first", "last", "key", "around"), empty)
    blocks = -(-(size + window) // window)
    ranked = np.full(blocks * window, ~np.uint64(0))
    ranked[:size] = (_order_hashes(data) & ~_PLACE) | np.arange(size, dtype=np.uint64)
    grid = ranked.reshape(blocks, window)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (np.minimum(behind[strings], ahead[strings + window - 1]) & _PLACE).astype(np.int64)
    heads = np.flatnonzero(np.diff(place, prepend=-1))
    place, first = place[heads], strings[heads]
    last = strings[np.append(heads[1:], len(strings)) - 1]
    values = BYTE_VALUES[data]
    around = range_hashes(values, first, last + length) ^ mix((place - first).astype(np.uint64))
    row = np.searchsorted(bounds, first, "right") - 1
    return {
        "row": row,
        "first": first - bounds[row],
        "last": last - bounds[row],
        "key": range_hashes(values, place, place + key_bytes).view(np.int64),
        "around": around.view(np.int64),
    }


def maximal_repeats(symbols: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(length, positions)`` of every maximal repeat of at least ``least`` symbols.

    A stack holds the open common-prefix intervals of the suffix array.  An
    interval is reported when it closes, if its suffixes are preceded by
    different symbols; else a longer repeat further left has the same places.
    """
    array = SuffixArray(symbols)
    order, common = array.order, array.common
    before = np.where(order > 0, symbols[order - 1], -1)
    changes = np.cumsum(np.diff(before, prepend=before[:1]) != 0)
    long = np.flatnonzero(common >= least)
    if not len(long):
        return
    for run in np.split(long, np.flatnonzero(np.diff(long) > 1) + 1):
        stack: list[tuple[int, int]] = []  # common length, first suffix
        for at, length in zip(range(run[0], run[-1] + 2), [*common[run].tolist(), 0]):
            left = at - 1
            while stack and stack[-1][0] > length:
                shared, left = stack.pop()
                if changes[at - 1] > changes[left]:
                    yield shared, order[left:at]
            if length and (not stack or stack[-1][0] < length):
                stack.append((length, left))


def _spans(pieces: list[tuple[int, int, bool, bytes]], least: int) -> Iterator[tuple[int, int, int]]:
    """``(doc_id, begin, end)`` of what the wanted pieces share with any other piece."""
    data = np.frombuffer(b"".join(piece[3] for piece in pieces), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(piece[3]) for piece in pieces])])
    starts = np.flatnonzero(np.arange(len(data)) + least <= np.repeat(bounds[1:], np.diff(bounds)))
    hashes = range_hashes(BYTE_VALUES[data], starts, starts + least)
    by_hash = np.argsort(hashes)
    same = np.diff(hashes[by_hash]) == 0
    again = starts[by_hash[np.flatnonzero(np.append(same, False) | np.append(False, same))]]
    useful = np.unique(np.searchsorted(bounds, again, "right") - 1)
    if not len(useful):  # nothing of that length is shared, so nothing needs sorting
        return
    pieces = [pieces[at] for at in useful]
    data = np.frombuffer(b"".join(piece[3] for piece in pieces), dtype=np.uint8)
    bounds = np.concatenate([[0], np.cumsum([len(piece[3]) for piece in pieces])])
    symbols, source = closed(data, bounds)
    reach = np.zeros(len(symbols), dtype=np.int64)
    for length, places in maximal_repeats(symbols, least):
        reach[places] = np.maximum(reach[places], length)
    places = np.flatnonzero(reach)
    shared = covered(source[places], reach[places], len(data))
    for at, (doc_id, first, wanted, _) in enumerate(pieces):
        if wanted:
            own = np.concatenate([[False], shared[bounds[at] : bounds[at + 1]], [False]])
            edges = np.flatnonzero(np.diff(own)).tolist()
            for begin, end in zip(edges[::2], edges[1::2]):
                yield doc_id, first + begin, first + end


def _same_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """``(string, doc_id, begin, wanted)`` for every string of the pieces, by its hash."""
    for batch in batches:
        for rows in slices(batch, "piece", 1 << 16):
            pieces = rows.column("piece").to_pylist()
            data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
            bounds = np.concatenate([[0], np.cumsum([len(piece) for piece in pieces])])
            starts = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(bounds[1:], np.diff(bounds)))
            row = np.searchsorted(bounds, starts, "right") - 1
            begin = rows.column("first").to_numpy()[row] + starts - bounds[row]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(range_hashes(BYTE_VALUES[data], starts, starts + length).view(np.int64)),
                    rows.column("doc_id").take(pa.array(row)),
                    pa.array(begin.astype(np.int32)),
                    rows.column("wanted").take(pa.array(row)),
                ],
                ["string", "doc_id", "begin", "wanted"],
            )


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(doc_id, begin, end)``: byte spans that together cover every repeated string.

    A byte is covered if it lies in a string of ``length`` bytes that also
    starts at another place, in the same or another document.  Spans may
    overlap.  ``docs`` needs ``doc_id`` and ``text``; rows with a null id take no
    part, and shorter, empty or null texts have no spans.  Surroundings of one
    anchor are compared in one place up to ``group_bytes``, else string by string.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id is not null")

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                found = anchors(rows.column("text"), length)
                ids = rows.column("doc_id").to_numpy()[found.pop("row")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), *(pa.array(column, pa.int64()) for column in found.values())],
                    ["doc_id", *found],
                )

    found = texts.mapInArrow(anchored, "doc_id long, first long, last long, key long, around long")
    found = found.select("doc_id", F.col("first").cast("int"), F.col("last").cast("int"), "key", "around")
    alike = Window.partitionBy("key", "around")
    counted = (
        found.withColumn("copies", F.count(F.lit(1)).over(alike))
        .withColumn("nth", F.row_number().over(alike.orderBy("doc_id", "first")))
        .withColumn("fewest", F.min("copies").over(Window.partitionBy("key")))
        .withColumn("kinds", F.sum(F.when(F.col("nth") == 1, 1).otherwise(0)).over(Window.partitionBy("key")))
        .withColumn("size", F.sum(F.when(F.col("nth") == 1, F.expr(f"last - first + {length}"))).over(Window.partitionBy("key")))
    )
    compared = (F.col("kinds") > 1) & (F.col("fewest") == 1) & (F.col("nth") == 1)
    marked = materialize(
        counted.withColumn("compared", compared)
        .filter("copies > 1 or compared")
        .select("doc_id", "first", "last", "key", "copies", "compared", (F.col("size") > group_bytes).alias("large"))
    )
    whole = marked.filter("copies > 1").select("doc_id", F.col("first").alias("begin"), F.expr(f"last + {length}").alias("end"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                out: list[tuple] = []
                for row in rows.to_pylist():
                    raw = row["text"].encode()
                    out += [
                        (piece["key"], row["doc_id"], piece["first"], piece["wanted"], raw[piece["first"] : piece["last"] + length])
                        for piece in row["pieces"]
                    ]
                if out:
                    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                        ["key", "doc_id", "first", "wanted", "piece"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups() -> Iterator[list[tuple]]:
            held, size, key = [], 0, None
            for batch in batches:
                for row in batch.to_pylist():
                    if size >= group_bytes and row["key"] != key:
                        yield held
                        held, size = [], 0
                    key = row["key"]
                    held.append((row["doc_id"], row["first"], row["wanted"], row["piece"]))
                    size += len(row["piece"])
            if held:
                yield held

        for held in groups():
            spans = list(_spans(held, length))
            if spans:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*spans), (pa.int64(), pa.int32(), pa.int32()))],
                    ["doc_id", "begin", "end"],
                )

    def surroundings(marked: DataFrame) -> DataFrame:
        pieces = marked.groupBy("doc_id").agg(
            F.collect_list(F.struct("key", "first", "last", (F.col("copies") == 1).alias("wanted"))).alias("pieces")
        )
        return likely_among(texts, pieces).join(pieces, "doc_id").mapInArrow(
            cut, "key long, doc_id long, first int, wanted boolean, piece binary"
        )

    partly = (
        surroundings(marked.filter("compared and not large"))
        .repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(compare, "doc_id long, begin int, end int")
    )
    large = marked.filter("compared and large")
    if not large.isEmpty():
        strings = materialize(
            surroundings(large).mapInArrow(
                lambda batches: _same_strings(batches, length), "string long, doc_id long, begin int, wanted boolean"
            )
        )
        again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("string")
        shared = strings.filter("wanted").join(again, "string")
        partly = partly.unionByName(shared.select("doc_id", "begin", F.expr(f"begin + {length}").alias("end")))
    return whole.unionByName(partly)


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs``.

    ``kept`` has the bytes of the text that lie in no repeated string; where a
    cut falls inside a character it is not valid UTF-8.  A null text is empty.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                out = []
                for row in rows.to_pylist():
                    raw = (row["text"] or "").encode()
                    kept, at, removed, runs = [], 0, 0, 0
                    for begin, end in _merged(row["spans"] or ()):
                        kept.append(raw[at:begin])
                        removed, runs, at = removed + end - begin, runs + 1, end
                    out.append((row["doc_id"], len(raw), removed, runs, b"".join([*kept, raw[at:]])))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*out), kinds)],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap made one."""
    merged: list[list[int]] = []
    for begin, end in sorted((span["begin"], span["end"]) for span in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return [(begin, end) for begin, end in merged]
