"""Linking documents whose sets of word n-grams are nearly the same.

All n-grams are put in one order, rare ones first.  Two sets that are similar
enough must share an n-gram among the first few of each, so documents are joined
on these prefixes only.  Within a prefix n-gram's group, pairs are dropped by
set size, by the n-gram's position, and by a 256-bit sketch that bounds how much
the rest of two sets must differ; what remains is checked by a sketch as long as
the set needs, then verified on the full sets, each pair once.

Groups of near copies would give pairs by the square of their size.  So a first
round only pairs each document with the most connected one of its group; after
these links are verified, a second round takes the pairs that are still in
different components.  No other pair can change the result.  Documents with
equal sets are one from the start.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.llm.prefilter import likely_among
from recebiveis.llm.words import Words, mix, range_hashes, slices
from recebiveis.operators.entities import connected_components
from recebiveis.operators.lineage import materialize

COUNTERS = 1 << 20  # of the frequency sketch, whatever the input's size
CHUNKS = 16
_BITS = ["b0", "b1", "b2", "b3"]
_PREFIX = "gram long, doc_id long, n int, at int, sum long, b0 long, b1 long, b2 long, b3 long"


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)`` of each text's distinct n-grams of ``size`` words, A-Z taken as a-z.

    A text of fewer words has all of them as its one n-gram; one without words has none.
    """
    words = Words(texts, lower=True)
    at, hashes = words.grams(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    rows = np.concatenate([words.text[at], short])
    hashes = np.concatenate([hashes, range_hashes(words.hash, words.first[short], words.first[short + 1])])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    fresh = np.ones(len(rows), dtype=bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[fresh], hashes[fresh]


def _sums(rows: np.ndarray, hashes: np.ndarray, count: int, salt: int) -> np.ndarray:
    """An order-free 64-bit digest of each row's set."""
    totals = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes, salt), out=totals[1:])
    bounds = np.searchsorted(rows, np.arange(count + 1))
    return (totals[bounds[1:]] - totals[bounds[:-1]]).view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """``(doc_id, n, sum, other)`` per document, and each task's n-gram counts in rows with a ``chunk``."""
    names = ["doc_id", "n", "sum", "other", "chunk", "counts"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for part in slices(batch, "text"):
                rows, hashes = gram_sets(part.column("text"), size)
                counters += np.bincount(hashes >> np.uint64(44), minlength=COUNTERS).astype(np.uint32)
                columns = [
                    part.column("doc_id"),
                    np.bincount(rows, minlength=part.num_rows),
                    _sums(rows, hashes, part.num_rows, 1),
                    _sums(rows, hashes, part.num_rows, 2),
                    [None] * part.num_rows,
                    [None] * part.num_rows,
                ]
                arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, names)
        if counters.any():
            packed = [zlib.compress(chunk.tobytes(), 1) for chunk in counters.reshape(CHUNKS, -1)]
            columns = [[None] * CHUNKS] * 4 + [list(range(CHUNKS)), packed]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names)

    return _texts(docs).mapInArrow(profile, "doc_id long, n int, sum long, other long, chunk int, counts binary")


def _frequency_classes(profiles: DataFrame) -> np.ndarray:
    """How common the n-grams of each counter are, in steps of a quarter power of two."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.frombuffer(zlib.decompress(row["counts"]), dtype=np.uint32)
                totals[row["chunk"]] = totals.get(row["chunk"], 0) + counts.astype(np.float64)
        if totals:
            classes = [np.minimum(4 * np.log2(total + 1), 255).astype(np.uint8).tobytes() for total in totals.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array(classes)], ["chunk", "classes"])

    chunks = profiles.filter("chunk is not null").select("chunk", "counts").repartition(CHUNKS, "chunk")
    classes = np.zeros((CHUNKS, COUNTERS // CHUNKS), dtype=np.uint8)
    for row in chunks.mapInArrow(add, "chunk int, classes binary").collect():  # a megabyte in all
        classes[row["chunk"]] = np.frombuffer(row["classes"], dtype=np.uint8)
    return classes.ravel()


class _Ranked:
    """Texts' n-gram sets with rare n-grams first."""

    def __init__(self, texts: pa.Array, size: int, classes: np.ndarray):
        rows, hashes = gram_sets(texts, size)
        grams = classes[hashes >> np.uint64(44)].astype(np.uint64) << np.uint64(55) | hashes >> np.uint64(9)
        order = np.lexsort((grams, rows))
        self.rows, self.grams = rows, grams[order]
        self.bounds = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.sums = _sums(rows, hashes, len(texts), 1)

    def sketches(self) -> np.ndarray:
        """For each text, the parity of its n-grams in each of 256 classes."""
        count = len(self.bounds) - 1
        cells = self.rows * 256 + (mix(self.grams, 3) >> np.uint64(56)).astype(np.int64)
        odd = np.bincount(cells, minlength=count * 256) & 1
        return np.packbits(odd.astype(np.uint8).reshape(count, 256), axis=1).view(np.int64)


def _prefixes(docs: DataFrame, size: int, percent: int, shared) -> DataFrame:
    """One row for each prefix n-gram of each document; equal sets once per task."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        for batch in batches:
            for part in slices(batch, "text"):
                ranked = _Ranked(part.column("text"), size, shared.value)
                counts = np.diff(ranked.bounds)
                own = np.zeros(part.num_rows, dtype=bool)
                for row, key in enumerate(zip(ranked.sums.tolist(), counts.tolist())):
                    if key[1] and key not in seen:
                        seen.add(key)
                        own[row] = True
                length = np.where(own, counts - (counts * percent + 99) // 100 + 1, 0)
                rows = np.repeat(np.arange(part.num_rows), length)
                at = np.arange(len(rows)) - np.repeat(np.cumsum(length) - length, length)
                sketches = ranked.sketches()
                columns = [
                    ranked.grams[ranked.bounds[rows] + at].view(np.int64),
                    part.column("doc_id").to_numpy()[rows],
                    counts[rows].astype(np.int32),
                    at.astype(np.int32),
                    ranked.sums[rows],
                    *sketches[rows].T,
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in columns], [name.split()[0] for name in _PREFIX.split(", ")]
                )

    return _texts(docs).filter("doc_id is not null").mapInArrow(emit, _PREFIX)


class _Groups:
    """Rows of a stretch of whole n-gram groups, sorted by n-gram and set size."""

    def __init__(self, table: pa.Table, percent: int):
        self.percent = percent
        self.columns = {name: table.column(name).to_numpy() for name in table.column_names}
        self.bits = np.stack([self.columns[name].view(np.uint64) for name in _BITS])
        self.size = table.num_rows

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs that pass all filters with their sketch distance, as row numbers, in blocks.

        Each block pairs rows a fixed distance apart, for all groups at once.
        """
        gram, n, at = (self.columns[name].astype(np.int64) for name in ("gram", "n", "at"))
        low = np.arange(self.size)
        for apart in range(1, self.size):
            low = low[low + apart < self.size]
            high = low + apart
            near = (gram[low] == gram[high]) & (n[high] * self.percent <= n[low] * 100)
            low, high = low[near], high[near]
            if not len(low):
                return
            both = n[low] + n[high]
            overlap = _overlap(both, self.percent)
            fits = 1 + np.minimum(n[low] - at[low], n[high] - at[high]) - 1 >= overlap
            one, two = low[fits], high[fits]
            differ = np.bitwise_count(self.bits[:, one] ^ self.bits[:, two]).sum(axis=0, dtype=np.int64)
            close = differ <= (both - 2 * overlap)[fits]
            if close.any():
                yield one[close], two[close], differ[close]


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 50_000) -> Iterator[pa.Table]:
    """The sorted batches as tables that end where a value of ``key`` ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(values, values[-1]))
        if sum(part.num_rows for part in held) + last >= rows and (last or held[-1].column(key)[-1].as_py() != values[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _hubs(prefixes: DataFrame, percent: int) -> DataFrame:
    """Rows that pass the filters with any other, each with the most connected partner as ``hub``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            gram, n, total = (table.column(name).to_numpy() for name in ("gram", "n", "sum"))
            first = np.ones(table.num_rows, dtype=bool)  # of rows with equal sets
            first[1:] = (gram[1:] != gram[:-1]) | (n[1:] != n[:-1]) | (total[1:] != total[:-1])
            gram = gram[first]
            alone = np.ones(len(gram), dtype=bool)
            alone[1:] &= gram[1:] != gram[:-1]
            alone[:-1] &= gram[:-1] != gram[1:]
            table = table.take(np.flatnonzero(first)[~alone])
            groups = _Groups(table, percent)
            degree = np.zeros(groups.size, dtype=np.int64)
            for one, two, _ in groups.pairs():
                degree[one] += 1  # each row is in a block once on either side
                degree[two] += 1
            if not degree.any():
                continue
            best, hub = np.full(groups.size, -1), np.arange(groups.size)
            for one, two, _ in groups.pairs():
                for row, other in ((one, two), (two, one)):
                    better = degree[other] > best[row]
                    best[row[better]], hub[row[better]] = degree[other[better]], other[better]
            live = np.flatnonzero(degree)
            found = table.take(live).append_column("hub", pa.array(groups.columns["doc_id"][hub[live]]))
            yield from found.combine_chunks().to_batches()

    ordered = prefixes.repartition("gram").sortWithinPartitions("gram", "n", "sum", "doc_id")
    return ordered.mapInArrow(choose, f"{_PREFIX}, hub long")


def _unjoined(live: DataFrame, percent: int) -> DataFrame:
    """Pairs that pass the filters but have different ``label``s."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "gram"):
            groups = _Groups(table, percent)
            doc_id, label = groups.columns["doc_id"], groups.columns["label"]
            for one, two, _ in groups.pairs():
                apart = label[one] != label[two]
                one, two = doc_id[one[apart]], doc_id[two[apart]]
                if len(one):
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], ["a", "b"])

    ordered = live.repartition("gram").sortWithinPartitions("gram", "n", "doc_id")
    return ordered.mapInArrow(compare, "a long, b long").distinct()


def _overlap(both: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest n-grams that similar sets of ``both`` n-grams in all can share."""
    return -(-both * percent // (100 + percent))


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """The set's size, then the parity of its n-grams in each of at least four times as many classes."""
    classes = max(64, 1 << (4 * len(grams) - 1).bit_length())
    cells = (mix(grams, 4) & np.uint64(classes - 1)).astype(np.int64)
    odd = (np.bincount(cells, minlength=classes) & 1).astype(np.uint8)
    return np.concatenate([[len(grams)], np.packbits(odd).view(np.int64)])


def may_be_similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    """Whether two sets can be similar enough by their sketches; never false for those that are.

    Each class of unequal parity holds an n-gram that only one of them has.  The
    longer sketch is folded to the classes of the shorter.
    """
    both = int(one[0] + two[0])
    one, two = sorted((one[1:], two[1:]), key=len)
    two = np.bitwise_xor.reduce(two.reshape(-1, len(one)), axis=0)
    return int(np.bitwise_count((one ^ two).view(np.uint64)).sum()) <= both - 2 * _overlap(both, percent)


def is_similar(one: np.ndarray, two: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, two, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(two) - shared)


def _passing(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray, int], bool], percent: int) -> DataFrame:
    """The pairs for whose values in ``column`` of ``sets`` the test is true."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(batch.column("one"), batch.column("two"))
            keep = [test(*(np.frombuffer(side.as_buffer(), dtype=np.int64) for side in both), percent) for both in sides]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    one, two = (
        likely_among(sets.select("doc_id", column), pairs.select(F.col(side).alias("doc_id")))
        .dropDuplicates(["doc_id"])  # shares the join's shuffle
        .select(F.col("doc_id").alias(side), F.col(column).alias(name))
        for side, name in (("a", "one"), ("b", "two"))
    )
    return pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two").mapInArrow(compare, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough; sketches spare most others the shuffle of theirs."""
    likely = materialize(_passing(pairs, sets, "sketch", may_be_similar, percent))
    return materialize(_passing(likely, sets, "grams", is_similar, percent))


def _components(links: DataFrame) -> DataFrame:
    """``(doc_id, label)`` for all linked documents."""
    members = links.select(F.col("a").alias("id"), F.col("a").alias("nome")).unionByName(
        links.select(F.col("b").alias("id"), F.col("a").alias("nome"))
    )
    members = members.distinct()
    found = connected_components(members.select("id").distinct(), members)
    return found.select(F.col("id").alias("doc_id"), F.col("entidade").alias("label"))


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Documents are linked if their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest id that a
    chain of links reaches.  Texts without words are linked with nothing.  Rows
    that share an id are taken as one document; a null id has a null component.
    """
    profiles = materialize(_profiles(docs, size))
    shared = docs.sparkSession.sparkContext.broadcast(_frequency_classes(profiles))
    live = materialize(_hubs(_prefixes(docs, size, percent, shared), percent))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ranked = _Ranked(part.column("text"), size, shared.value)
                grams = [ranked.grams[begin:end] for begin, end in zip(ranked.bounds, ranked.bounds[1:])]
                sketches = pa.array([parity_sketch(own).tobytes() for own in grams], pa.binary())
                columns = [part.column("doc_id"), pa.array([own.tobytes() for own in grams], pa.binary()), sketches]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "grams", "sketch"])

    wanted = likely_among(_texts(docs), live.select("doc_id"))
    sets = materialize(wanted.mapInArrow(collect, "doc_id long, grams binary, sketch binary"))
    starred = materialize(live.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct())
    links = _verified(starred, sets, percent)
    labels = _components(links)
    labelled = live.drop("hub").join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    more = _verified(materialize(_unjoined(labelled, percent)), sets, percent)
    if more.limit(1).count():
        labels = _components(links.unionByName(more))

    kind = ["n", "sum", "other"]
    documents = profiles.filter("chunk is null").select("doc_id", *kind)
    kinds = documents.join(labels, "doc_id", "left").groupBy(*kind).agg(
        F.min("doc_id").alias("least"), F.min("label").alias("label")
    )
    roots = kinds.filter("label is not null").groupBy("label").agg(F.min("least").alias("root"))
    rooted = kinds.join(roots, "label", "left").select(*kind, F.coalesce("root", "least").alias("root"))
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") > 0, F.col("root")).otherwise(F.col("doc_id")))
    return documents.join(rooted, kind, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id")
    )
