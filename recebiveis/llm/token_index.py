"""Token ids in succinct shard files.

Documents are encoded in ``doc_id`` order and their ids stored as wavelet
matrices: one bit-plane per bit of the largest id, with a count of set bits at
every ``SAMPLE_BITS`` bits.  A shard is one compressed Parquet file, from which
a reader can fetch any token, count a token in any range, or find its n-th
occurrence without unpacking the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recebiveis.llm.bpe_automaton import encoder, shared_rules
from recebiveis.llm.words import slices

SHARD_TOKENS = 4_000_000
SAMPLE_BITS = 512
SHARD_COLUMNS = (
    "part int, before long, doc_ids array<long>, lengths array<long>, n_tokens long, "
    "zeros array<long>, planes binary, samples binary"
)


class WaveletMatrix:
    """A sequence of small integers with access, rank and select.

    ``planes`` holds the bit-planes from the highest bit down, each padded to
    whole samples; ``samples`` the set bits before each sample; ``zeros`` the
    number of clear bits per plane.  On each plane, symbols with a clear bit go
    to the front of the next one and the others behind them, in order.
    """

    def __init__(self, size: int, zeros: list[int], planes: bytes, samples: bytes):
        self.size, self.zeros = size, [int(count) for count in zeros]
        self.planes = np.frombuffer(planes, dtype=np.uint8).reshape(len(self.zeros), -1)
        self.samples = np.frombuffer(samples, dtype="<u4").reshape(len(self.zeros), -1)

    @classmethod
    def build(cls, tokens: np.ndarray) -> WaveletMatrix:
        size, depth = len(tokens), max(1, int(tokens.max(initial=0)).bit_length())
        if depth <= 16:
            tokens = tokens.astype(np.uint16)
        width = max(1, -(-size // SAMPLE_BITS)) * SAMPLE_BITS // 8
        planes = np.zeros((depth, width), dtype=np.uint8)
        zeros = []
        for level in range(depth):
            bits = (tokens & tokens.dtype.type(1 << (depth - 1 - level))) != 0
            packed = np.packbits(bits)
            planes[level, : len(packed)] = packed
            clear = np.flatnonzero(~bits)  # taking by index is twice as fast as by mask
            zeros.append(len(clear))
            tokens = np.concatenate([tokens.take(clear), tokens.take(np.flatnonzero(bits))])
        ones = np.bitwise_count(planes).reshape(depth, -1, SAMPLE_BITS // 8).sum(axis=2, dtype=np.uint64)
        samples = (np.cumsum(ones, axis=1) - ones).astype("<u4")
        return cls(size, zeros, planes.tobytes(), samples.tobytes())

    def _ones(self, level: int, at: int) -> int:
        """Set bits before ``at`` on a plane."""
        sample, plane = at // SAMPLE_BITS, self.planes[level]
        if sample == self.samples.shape[1]:
            return self.size - self.zeros[level]
        start = sample * SAMPLE_BITS // 8
        whole = int(np.bitwise_count(plane[start : at // 8]).sum())
        rest = int(plane[at // 8]) >> (8 - at % 8) if at % 8 else 0
        return int(self.samples[level, sample]) + whole + rest.bit_count()

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level, at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones(level, at)
            token = token << 1 | bit
            at = zeros + ones if bit else at - ones
        return token

    def _range(self, token: int, begin: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences in a range lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            before, until = self._ones(level, begin), self._ones(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                begin, end = zeros + before, zeros + until
            else:
                begin, end = begin - before, end - until
        return begin, end

    def count(self, token: int, begin: int = 0, end: int | None = None) -> int:
        """How often the token occurs in a range of positions."""
        first, last = self._range(token, begin, self.size if end is None else end)
        return last - first

    def find(self, token: int, nth: int) -> int:
        """The position of the token's ``nth`` occurrence, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(f"token {token} occurs {last - first} times")
        at = first + nth
        for level in range(len(self.zeros) - 1, -1, -1):
            zeros, low, high = self.zeros[level], 0, self.size
            wanted, set_bit = (at - zeros, True) if at >= zeros else (at, False)
            while high - low > 1:  # the position whose preceding equal bits number ``wanted``
                middle = (low + high) // 2
                ones = self._ones(level, middle)
                if (ones if set_bit else middle - ones) <= wanted:
                    low = middle
                else:
                    high = middle
            at = low
        return at

    def tokens(self) -> np.ndarray:
        """The whole sequence, by undoing the planes from the last to the first."""
        found = np.zeros(self.size, dtype=np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in range(len(self.zeros) - 1, -1, -1):
            bits = np.unpackbits(self.planes[level], count=self.size).view(bool)
            placed = np.empty_like(found)
            placed[np.flatnonzero(~bits)] = found[: self.zeros[level]]
            placed[np.flatnonzero(bits)] = found[self.zeros[level] :] | found.dtype.type(1 << (len(self.zeros) - 1 - level))
            found = placed
        return found


def _shard(part: int, before: int, ids: list, encoded: list[bytes]) -> pa.RecordBatch:
    matrix = WaveletMatrix.build(np.frombuffer(b"".join(encoded), dtype="<u4").astype(np.uint32))
    fields = [
        pa.array([part], pa.int32()),
        pa.array([before], pa.int64()),
        pa.array([ids], pa.list_(pa.int64())),
        pa.array([[len(one) // 4 for one in encoded]], pa.list_(pa.int64())),
        pa.array([matrix.size], pa.int64()),
        pa.array([matrix.zeros], pa.list_(pa.int64())),
        pa.array([matrix.planes.tobytes()], pa.binary()),
        pa.array([matrix.samples.tobytes()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(fields, [column.split()[0] for column in SHARD_COLUMNS.split(", ")])


def write_token_shards(
    docs: DataFrame, tokenizer_path: str, path: str, end_token: int, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``docs`` in ``doc_id`` order and write their ids to shard files under ``path``.

    Each document's ids are followed by ``end_token``; a null or empty text has
    only that.  A document is never split over two shards.  Rows with a null id
    come first, rows with equal ids in any order.  An empty table writes no shard.
    """
    rules = shared_rules(docs, tokenizer_path)
    end = end_token.to_bytes(4, "little")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(rules.value, by_library=True)
        part, before, size = TaskContext.get().partitionId(), 0, 0
        ids: list = []
        encoded: list[bytes] = []
        for batch in batches:
            for rows in slices(batch, "text"):
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").cast(pa.binary()).to_pylist()):
                    found = tool.encode(text or b"") + end
                    if ids and size + len(found) // 4 > shard_tokens:
                        yield _shard(part, before, ids, encoded)
                        before, size, ids, encoded = before + size, 0, [], []
                    ids.append(doc_id)
                    encoded.append(found)
                    size += len(found) // 4
        if ids:
            yield _shard(part, before, ids, encoded)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(parts, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    ordered.mapInArrow(build, SHARD_COLUMNS).write.option("maxRecordsPerFile", 1).option(
        "compression", "zstd"
    ).parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` read back from shard files.

    ``start`` counts the ids of all documents before; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                matrix = WaveletMatrix(shard["n_tokens"], shard["zeros"], shard["planes"], shard["samples"])
                ids = matrix.tokens().astype("<u4")
                limits = np.concatenate([[0], np.cumsum(shard["lengths"])]).astype(np.int64)
                sums = [zlib.crc32(ids[begin:end].data) for begin, end in zip(limits, limits[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([shard["part"]] * len(sums), pa.int32()),
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(limits[:-1] + shard["before"]),
                        pa.array(shard["lengths"], pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    shards = spark.read.schema(SHARD_COLUMNS).parquet(path)
    # One row for each range partition that wrote shards.
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    rows = shards.mapInArrow(unpack, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
