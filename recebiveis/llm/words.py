"""Words of many texts at once, as numpy arrays over Arrow batches.

A word is a maximal run of bytes other than ``[\\x20\\x09-\\x0D]``.  Texts are
taken whole; a batch is only cut between texts, so memory is bounded by the
slice size or the longest single text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19

BLANK = np.zeros(256, dtype=bool)
BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_RANDOM = np.random.RandomState(20240229)
BYTE_VALUES = _RANDOM.randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def powers(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2^64 for i below ``size``, kept per worker process."""
    known = _powers.get(base)
    if known is None or len(known) < size:
        grown = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:size]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A 64-bit finaliser: every output bit depends on every input bit."""
    x = values + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = (np.cumsum(sizes, dtype=np.int64) - sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for begin, end in zip(edges, edges[1:]):
        yield batch.slice(begin, end - begin)


def with_text_column(docs: DataFrame, name: str, kind: str, prepare: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``docs`` with a column computed from ``text``, without a shuffle.

    ``prepare`` runs once per task and returns a function from an array of texts
    to an array of values.  A column that already has the name is replaced; the
    others pass through as they are.
    """
    docs = docs.drop(name)
    schema = docs.withColumn(name, F.lit(None).cast(kind)).schema

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for rows in slices(batch, "text"):
                values = compute(rows.column("text").cast(pa.string()))
                yield pa.RecordBatch.from_arrays([*rows.columns, values], [*rows.schema.names, name])

    return docs.mapInArrow(add, schema)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and each text's bounds in it; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    joined = pa.concat_arrays([texts])
    _, bounds, data = joined.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each range (equal content, equal hash)."""
    weights = powers(_BASE, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * weights[: len(values)], out=total[1:])
    inverse = powers(_BASE_INVERSE, len(values) + 1)
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


class Words:
    """Word positions and hashes of a column of texts.

    ``start`` and ``end`` are byte bounds in ``data``, ``text`` the index of
    the text each word belongs to, ``first`` the index of each text's first
    word (with one more entry at the end), ``hash`` a 64-bit word hash.
    ``between`` marks the bytes that are not part of words.
    """

    def __init__(self, texts: pa.Array, lower: bool = False, between: np.ndarray = BLANK):
        self.data, self.bounds = text_bytes(texts)
        if lower:
            self.data = LOWER[self.data]
        size = len(self.data)
        solid = np.zeros(size + 2, dtype=bool)
        solid[1:-1] = ~between[self.data]
        opens = solid[1:-1] & ~solid[:-2]
        closes = solid[1:-1] & ~solid[2:]
        filled = np.flatnonzero(np.diff(self.bounds))
        begins = self.bounds[filled]
        opens[begins] |= solid[begins + 1]
        lasts = self.bounds[filled + 1] - 1
        closes[lasts] |= solid[lasts + 1]
        self.start = np.flatnonzero(opens)
        self.end = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.bounds)
        self.text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))
        self._hash = None

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            self._hash = range_hashes(BYTE_VALUES[self.data], self.start, self.end)
        return self._hash

    def strings(self, at: np.ndarray) -> pa.Array:
        """The words with the given indexes."""
        sizes = self.end[at] - self.start[at]
        ends = np.cumsum(sizes)
        spots = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[at] - ends + sizes, sizes)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data[spots])]
        return pa.Array.from_buffers(pa.string(), len(at), buffers)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every run of ``size`` words within one text."""
        at = np.arange(max(0, len(self.start) - size + 1))
        at = at[self.text[at] == self.text[at + size - 1]]
        return at, range_hashes(self.hash, at, at + size)
