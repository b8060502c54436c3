"""Shards, source comparison and collocations against brute force, on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from recebiveis.llm.collocations import AT_THE_END, BUCKETS, NEVER, SCANS, collocations, count_scan, frequent_phrases, packed, unpacked
from recebiveis.llm.sharding import ROW_BYTES, with_shards, write_shards
from recebiveis.llm.source_divergence import Vocabulary, divergence_report, source_distances
from recebiveis.session import new_run_path

SCHEMA = "doc_id long, text string, lang string, source string, shard string, _part int, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_rows() -> list[tuple]:
    """Few words in many orders, so that phrases repeat; with copies, a very long text and odd values."""
    random = np.random.RandomState(5)
    words = ["Ação", "bom", "caso", "dia", "eu", "fim", "GATO", "hoje", "漢字", "a1b", "x-y", "é"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".\n", "; "]
    rows = []
    for number in range(120):
        size = 20_000 if number == 7 else random.randint(1, 60)
        text = "".join(f"{words[int(w)]}{marks[m]}" for w, m in zip(random.beta(1, 3, size) * 12, random.randint(0, 8, size)))
        rows.append((number, text, ["pt", "en", None][number % 3], ["s1", "s2", "ção", None, ""][number % 5]))
    copy = "um texto que muitos copiam " * 9
    rows += [(1000 + number, copy, "pt", "s1") for number in range(150)]
    rows += [(500, None, "pt", "s1"), (501, "", "xx", "only"), (502, " \n", "xx", "other"), (None, "sem número", "en", "s2")]
    rows += [rows[3], rows[3]]
    return [(*row, "kept?", 4, 5) for row in rows]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_hold_every_document_in_gapless_slots(spark, docs, rows):
    written = write_shards(docs, new_run_path(spark, "shards"), 4)
    found = written.select("doc_id", "text", "lang", "source", "_part", "n", "size", "shard", "slot").collect()
    assert Counter(tuple(row)[:6] for row in found) == Counter((*row[:4], *row[5:]) for row in rows)
    assert all(row["size"] == ROW_BYTES + len((row["text"] or "").encode()) for row in found)
    for shard in range(4):
        slots = sorted(row["slot"] for row in found if row["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_shards_are_nearly_equal_although_a_third_are_copies(spark):
    random = np.random.RandomState(2)
    texts = ["one text that is everywhere " * 20 if n % 3 == 0 else "".join(map(chr, random.randint(97, 120, 500))) for n in range(3000)]
    dealt = with_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8)
    bytes_in = [row["b"] for row in dealt.groupBy("shard").agg(F.sum("size").alias("b")).collect()]
    assert len(bytes_in) == 8 and max(bytes_in) < 1.03 * sum(bytes_in) / 8


def test_small_groups_of_copies_share_a_shard(spark):
    texts = [f"{number // 4} " * 100 for number in range(4000)]
    dealt = with_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 5)
    apart = dealt.groupBy(F.floor(F.col("doc_id") / 4)).agg(F.count_distinct("shard").alias("n")).filter("n > 1").count()
    assert apart <= 4  # only a group on a border may be cut


def brute_force_divergence(rows) -> set:
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    used, having = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = term.findall((text or "").translate(LOWER))
        used[lang or "", source or ""].update(found)
        having[lang or ""].update(set(found))
    result = set()
    for lang in having.keys() | {lang for lang, _ in used}:
        kept = [t for t, n in having[lang].items() if n >= 3]
        sources = [s for in_lang, s in used if in_lang == lang]

        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        whole = share(sum((used[lang, s] for s in sources), Counter()))
        shares = {s: share(used[lang, s]) for s in sources}
        for s in sources:
            p = shares[s]
            pairs = [(o, sum((p[t] - shares[o][t]) ** 2 // shares[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[t] - whole[t]) ** 2 // whole[t]) for t in kept if used[lang, s][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items.sort(key=lambda item: (-item[1], item[0].encode()))
                result |= {(lang, s, part, item, value, rank + 1) for rank, (item, value) in enumerate(items)}
    return result


def test_divergence_equals_brute_force(docs, rows):
    found = [tuple(row) for row in divergence_report(docs).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force_divergence(rows)


def test_blocks_and_tiles_do_not_change_distances(docs):
    vocabulary = Vocabulary(docs)
    whole = Counter(map(tuple, source_distances(vocabulary).collect()))
    assert Counter(map(tuple, source_distances(vocabulary, block_terms=3, tile_sources=2).collect())) == whole


def test_every_kept_term_has_one_id_and_one_first_row(docs):
    uses = Vocabulary(docs).uses.collect()
    ids = {(row["lang"], row["term"], row["at"]) for row in uses}
    assert ids
    assert len(ids) == len({(lang, term) for lang, term, _ in ids}) == len({at for *_, at in ids})
    assert Counter((row["lang"], row["term"]) for row in uses if row["first"]) == Counter((lang, term) for lang, term, _ in ids)


def phrases_of(rows) -> dict[str, Counter]:
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def brute_force_collocations(rows, top: int) -> list:
    result = []
    for lang, f in phrases_of(rows).items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        scored = []
        for p, a in candidates.items():
            longer = [n for q, n in candidates.items() if len(q) > len(p) and p in (q[: len(p)], q[1 : 1 + len(p)])]
            if not any(100 * n >= 50 * a for n in longer):
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(count for p, count in f.items() if len(p) == 1)
        result += [
            (lang, rank + 1, phrase.decode(), -a, left, right, n, -score)
            for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top])
        ]
    return result


def test_collocations_equal_brute_force(docs, rows):
    found = [tuple(row) for row in collocations(docs, top=30).collect()]
    assert sorted(found) == sorted(brute_force_collocations(rows, 30))


def test_phrase_counts_are_exact_when_phrases_share_slots(docs, rows):
    """With 64 slots nearly every phrase shares one, so that many start early."""
    counts = frequent_phrases(docs, 10, 3, slot_bits=6)[0].select("lang", "phrase", "n")
    want = {(lang, " ".join(p), n) for lang, f in phrases_of(rows).items() for p, n in f.items() if n >= 10}
    assert {tuple(row) for row in counts.collect()} == want


def test_empty_tables_give_empty_results(spark, nothing):
    assert write_shards(nothing, new_run_path(spark, "shards"), 4).count() == 0
    assert divergence_report(nothing).count() == 0
    assert collocations(nothing).count() == 0


def test_rare_phrases_are_counted_in_blocks(spark):
    text = " ".join(f"w{at}" for at in range(20_000))
    docs = spark.createDataFrame([("en", text)], "lang string, text string").coalesce(1)
    blocks = count_scan(docs, np.full(64, NEVER, dtype=np.uint8), 0, 3).toArrow()
    assert blocks.num_rows <= BUCKETS + 1  # not a row for each word
    key, n = unpacked(blocks.filter(pc.is_null(blocks.column("lang"))))
    assert len(np.unique(key)) == 20_000 and n.tolist() == [1] * 20_000


def test_counts_tell_until_when_they_are_looked_at(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    reached = np.full(64, NEVER, dtype=np.uint8)
    for start, max_words, until in ((0, 3, SCANS - 1), (0, 1, AT_THE_END)):
        blocks = count_scan(docs, reached, start, max_words).filter("lang is null")
        assert {row["until"] for row in blocks.collect()} == {until}


def test_blocks_give_back_their_counts():
    pick = np.random.RandomState(3)
    key = np.unique(np.concatenate([pick.randint(0, 2**63, 5000).astype(np.uint64) * np.uint64(2), np.array([0, 2**64 - 1], np.uint64)]))
    n = pick.randint(2, 2**31, len(key))
    for counts in (n, None):
        found = unpacked(packed(key, counts, False))
        assert (found[0] == key).all() and (found[1] == (1 if counts is None else n)).all()
    shortened, _ = unpacked(packed(key, n, False).drop_columns(["rest"]))
    assert (shortened == key >> np.uint64(32) << np.uint64(32)).all()
