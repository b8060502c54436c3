"""How differently the sources of a language use its words.

Every source's counts of the language's terms give it a share for each term,
also for those it lacks.  Two sources are compared over the whole vocabulary,
but only terms that one of them has are looked at: all absent terms cost the
same.  Terms are dealt into blocks and sources into tiles.  A task compares two
tiles in one block, so it holds few and short arrays, however large the
vocabulary is and however many sources there are.

Shares are parts of ``SCALE`` and prices whole numbers, so all results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recebiveis.llm.words import Words, mix, slices
from recebiveis.operators.lineage import materialize
from recebiveis.operators.numbering import number_in_order

SCALE = 1_000_000_000
MIN_DOCUMENTS = 3  # a term is kept if so many documents of its language have it
BLOCK_TERMS = 4096
TILE_SOURCES = 32
COUNTED_BYTES = 1 << 21  # text counted at once before Spark adds up

# Terms are runs of ASCII letters and of all other characters beyond ASCII.
BETWEEN_TERMS = np.ones(256, dtype=bool)
BETWEEN_TERMS[0x41:0x5B] = BETWEEN_TERMS[0x61:0x7B] = BETWEEN_TERMS[0x80:] = False


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: occurrences, and documents that have the term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", COUNTED_BYTES):
                words = Words(rows.column("text").cast(pa.string()), lower=True, between=BETWEEN_TERMS)
                pairs = list(zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist()))
                groups = {pair: number for number, pair in enumerate(dict.fromkeys(pairs))}
                group = np.array([groups[pair] for pair in pairs], dtype=np.uint64)
                in_text = mix(words.hash + mix(words.text.astype(np.uint64), 1))
                _, at, n = np.unique(in_text, return_index=True, return_counts=True)
                in_group = mix(words.hash[at] + mix(group[words.text[at]], 2))
                _, first, same, docs_with = np.unique(in_group, return_index=True, return_inverse=True, return_counts=True)
                total = np.bincount(same, weights=n, minlength=len(first)).astype(np.int64)
                names = group[words.text[at[first]]].astype(np.int64)
                columns = [pa.array([pair[i] for pair in groups], pa.string()).take(pa.array(names)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, words.strings(at[first]), pa.array(total), pa.array(docs_with.astype(np.int64))],
                    ["lang", "source", "term", "n", "docs"],
                )

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def shares(counts: np.ndarray, total: int) -> np.ndarray:
    """``1 + floor(SCALE * (count + 1) / total)``, by long division so that no step leaves 64 bits."""
    result, rest = np.zeros(len(counts), dtype=np.int64), counts + 1
    for _ in range(3):  # three digits at a time, as SCALE is 1000 ** 3
        rest = rest * 1000
        result = result * 1000 + rest // total
        rest = rest % total
    return result + 1


def price(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def compare(ids: tuple, counts: tuple, totals: tuple[int, int], terms: int) -> tuple[int, int]:
    """The summed prices of two groups over a block of ``terms`` terms, each seen from the other.

    ``ids`` holds both groups' sorted term ids, ``counts`` their counts.
    """
    if not terms:
        return 0, 0
    p, q = (shares(n, total) for n, total in zip(counts, totals))
    p_none, q_none = (shares(np.zeros(1, dtype=np.int64), total) for total in totals)
    short, long = (0, 1) if len(ids[0]) <= len(ids[1]) else (1, 0)
    # A galloping search: each id is looked up from where the last one was found.
    spots = np.searchsorted(ids[long], ids[short])
    shared = np.zeros(len(ids[short]), dtype=bool)
    inside = spots < len(ids[long])
    shared[inside] = ids[long][spots[inside]] == ids[short][inside]
    both = [None, None]
    both[short], both[long] = np.flatnonzero(shared), spots[shared]
    alone = [np.delete(values, spot) for values, spot in zip((p, q), both)]
    p, q = p[both[0]], q[both[1]]
    absent = terms - len(p) - len(alone[0]) - len(alone[1])

    def one_way(p, q, p_alone, q_alone, p_none, q_none):
        apart = price(p_alone, q_none).sum() + price(p_none, q_alone).sum()
        return int(price(p, q).sum() + apart + absent * price(p_none, q_none)[0])

    return one_way(p, q, *alone, p_none, q_none), one_way(q, p, *alone[::-1], q_none, p_none)


PRICED = "lang string, source string, other string, value long, other_value long"


def _compare_tiles(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """All pairs of a source in one tile and a source in the other, or of two in the same tile."""
    lang, _, low, high = (value.as_py() for value in key)
    rows = rows.sort_by("source")  # each pair has the same order in all blocks
    names, tiles, totals, terms = (rows.column(name).to_pylist() for name in ("source", "tile", "total", "terms"))
    ids, counts = ([row.values.to_numpy() for row in rows.column(name)] for name in ("ids", "counts"))
    found = []
    for i, name in enumerate(names):
        for j in range(i):
            if low == high or tiles[i] != tiles[j]:
                values = compare((ids[i], ids[j]), (counts[i], counts[j]), (totals[i], totals[j]), terms[i])
                found.append((lang, name, names[j], *values))
    kinds = [pa.string()] * 3 + [pa.int64()] * 2
    columns = [pa.array([row[at] for row in found], kind) for at, kind in enumerate(kinds)]
    return pa.table(columns, names=["lang", "source", "other", "value", "other_value"])


class Vocabulary:
    """The kept terms of every language, and how often each group of a language and source has them.

    ``uses``: ``(lang, source, term, n, in_lang, at, first)``, only for terms that the source has.  ``at`` is the
    term's id, in no order, and ``first`` is true for one of its rows.
    ``groups``: ``(lang, source, total)`` and ``languages``: ``(lang, terms, lang_total)``, where a total is
    the sum of all counts, each one more than it is.
    """

    def __init__(self, docs: DataFrame, min_documents: int = MIN_DOCUMENTS):
        named = docs.select(*[F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("lang", "source", "text")])
        # A term's rows meet once: its totals, the choice and its id all come from there.
        same_term = Window.partitionBy("lang", "term")
        counts = term_counts(named).withColumn("in_lang", F.sum("n").over(same_term)).withColumn("docs", F.sum("docs").over(same_term))
        kept = counts.filter(F.col("docs") >= min_documents).drop("docs").withColumn("row", F.monotonically_increasing_id())
        numbered = kept.withColumn("at", F.min("row").over(same_term)).withColumn("first", F.col("row") == F.col("at"))
        self.uses = materialize(numbered.drop("row"))
        found = self.uses.filter("first").groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
        sums = self.uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        groups = materialize(named.groupBy("lang", "source").agg(F.count("*").alias("documents")).drop("documents"))
        zero = F.lit(0).cast("long")
        self.languages = materialize(
            groups.select("lang").distinct().join(found, "lang", "left").select(
                "lang", F.coalesce("terms", zero).alias("terms"), F.coalesce(F.col("lang_total") + F.col("terms"), zero).alias("lang_total")
            )
        )
        self.groups = materialize(
            groups.join(sums, ["lang", "source"], "left").join(self.languages, "lang").select(
                "lang", "source", (F.coalesce("total", zero) + F.col("terms")).alias("total")
            )
        )


def source_distances(
    vocabulary: Vocabulary, block_terms: int = BLOCK_TERMS, tile_sources: int = TILE_SOURCES
) -> DataFrame:
    """``(lang, source, item, value)``: each source against each other source of its language, over all terms."""
    block = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / block_terms)).alias("block")
    uses = vocabulary.uses.join(F.broadcast(vocabulary.languages), "lang").select("lang", "source", block, "at", "n", "first")
    sizes = uses.filter("first").groupBy("lang", "block").agg(F.count("*").alias("terms"))
    # A language without terms has one empty block, so that its sources are compared too.
    blocks = vocabulary.languages.select("lang").join(sizes, "lang", "left").select(
        "lang", F.coalesce("block", F.lit(0).cast("long")).alias("block"), F.coalesce("terms", F.lit(0).cast("long")).alias("terms")
    )
    entries = F.array_sort(F.collect_list(F.struct("at", "n")))
    arrays = uses.groupBy("lang", "source", "block").agg(entries.alias("entries"))
    nothing = F.array().cast("array<long>")
    numbered = number_in_order(vocabulary.groups, [F.col("lang").asc(), F.col("source").asc()], "number")
    tiled = numbered.withColumn("tile", F.floor(F.col("number") / tile_sources))
    bounds = tiled.groupBy("lang").agg(F.min("tile").alias("first"), F.max("tile").alias("last"))
    # A tile meets itself and every other tile of its language once.
    partner = F.explode(F.sequence("first", "last"))
    met = tiled.join(bounds, "lang").withColumn("partner", partner)
    met = met.withColumn("low", F.least("tile", "partner")).withColumn("high", F.greatest("tile", "partner"))
    rows = (
        blocks.join(met, "lang")
        .join(arrays, ["lang", "source", "block"], "left")
        .select(
            "lang",
            "block",
            "low",
            "high",
            "tile",
            "source",
            "total",
            "terms",
            F.coalesce("entries.at", nothing).alias("ids"),
            F.coalesce("entries.n", nothing).alias("counts"),
        )
    )
    priced = rows.groupBy("lang", "block", "low", "high").applyInArrow(_compare_tiles, PRICED)
    sums = priced.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"), F.sum("other_value").alias("other_value"))
    both = F.inline(
        F.array(
            F.struct(F.col("source").alias("source"), F.col("other").alias("item"), F.col("value").alias("value")),
            F.struct(F.col("other").alias("source"), F.col("source").alias("item"), F.col("other_value").alias("value")),
        )
    )
    return sums.select("lang", both)


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + cast({SCALE} as decimal(10,0)) * ({count} + 1) div {total}")


def marked_terms(vocabulary: Vocabulary) -> DataFrame:
    """``(lang, source, item, value)``: terms that a source uses more than its language does, with their prices."""
    uses = vocabulary.uses.join(vocabulary.groups, ["lang", "source"]).join(vocabulary.languages, "lang")
    priced = uses.withColumn("p", _share("n", "total")).withColumn("q", _share("in_lang", "lang_total")).filter("p > q")
    return priced.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))


def divergence_report(docs: DataFrame, top_terms: int = 200) -> DataFrame:
    """For each source: all others of its language by distance, and the terms that mark it most.

    Columns ``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``,
    ``value`` and ``rank`` (from 1, largest value first, then by item).  Null
    languages, sources and texts count as empty.  Rows are documents, so repeated
    rows count again.  A language without kept terms has distances of 0.
    """
    vocabulary = Vocabulary(docs)
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(in_order).alias("rank"))

    terms = ranked(marked_terms(vocabulary), "term").filter(F.col("rank") <= top_terms)
    return ranked(source_distances(vocabulary), "pair").unionByName(terms)
