"""Language identification from text, markup and address together.

Four kinds of evidence are added up as log probabilities, per language:

* the text, by a naive Bayes model of hashed byte trigrams;
* the language that the markup declares, by how often such a declaration goes
  with each language in this corpus;
* the address suffix (``.fr``) and the host, as priors: a host's languages are
  smoothed with those of its suffix, and a suffix's with those of the corpus.

The counts behind the last three come from grouped aggregation over all rows.
Only the trigram model is fitted on a sample: a bounded number of different texts
of each language that a label names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recebiveis.llm.words import LOWER, slices, text_bytes
from recebiveis.operators.lineage import materialize

LANGUAGE_TEXTS = 1000  # labelled texts of each language that the trigram model is fitted on, at most
SAMPLE_BYTES = 2000  # of each of these
BUCKETS = 1 << 15
TEXT_WEIGHT = 0.1  # neighbouring trigrams repeat each other's evidence
SMOOTHING = 5.0  # rows that a parent level counts for


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram bucket at every byte, and each text's bounds; blanks and digits are alike."""
    data, bounds = text_bytes(texts)
    plain = _LETTERS[data].astype(np.uint32)
    padded = np.concatenate([plain, np.zeros(2, np.uint32)])
    code = padded[:-2] | padded[1:-1] << np.uint32(8) | padded[2:] << np.uint32(16)
    return (code * np.uint32(2654435761)) >> np.uint32(17), bounds


_LETTERS = LOWER.copy()
_LETTERS[[byte for byte in range(128) if not chr(byte).isalpha()]] = 0x20


class TrigramModel:
    """Log probability of each trigram bucket under each language."""

    def __init__(self, found: dict[str, np.ndarray]):
        self.languages = sorted(found)
        counts = np.full((len(self.languages), BUCKETS), 0.5)
        for row, language in enumerate(self.languages):
            counts[row] += found[language]
        self.weights = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log likelihood per text and language, less that of the best language."""
        grams, bounds = _trigrams(texts)
        found = np.zeros((len(texts), len(self.languages)))
        for column, weights in enumerate(self.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[grams], dtype=np.float64)])
            found[:, column] = np.diff(sums[bounds])
        return (found - found.max(axis=1, keepdims=True)) * TEXT_WEIGHT


def fit_trigrams(labelled: DataFrame) -> TrigramModel:
    """Fit the text model on rows of ``(lang, text)``, with every language that has a text.

    The texts' hashes are dealt to ``LANGUAGE_TEXTS`` slots for each language, and
    the least hash of each slot is picked, so copies count once.  Only the picked
    texts are shuffled, and only their trigram counts reach the driver.
    """
    texts = labelled.filter("lang is not null and text is not null").select(
        "lang", F.substring("text", 1, SAMPLE_BYTES).alias("text"), F.xxhash64("text").alias("_at")
    )
    slots = texts.groupBy("lang", F.pmod("_at", F.lit(LANGUAGE_TEXTS)).alias("_slot")).agg(F.min("_at").alias("_at"))
    sample = texts.join(F.broadcast(slots.select("lang", "_at")), ["lang", "_at"]).dropDuplicates(["lang", "_at"])

    def count(rows: pa.Table) -> pa.Table:
        grams, _ = _trigrams(rows.column("text").combine_chunks())
        counts = np.bincount(grams, minlength=BUCKETS).astype(np.int32)
        return pa.table({"lang": rows.column("lang")[:1], "counts": pa.array([counts.tobytes()], pa.binary())})

    counted = sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect()
    return TrigramModel({row["lang"]: np.frombuffer(row["counts"], dtype=np.int32) for row in counted})


def plain_text(html: Column) -> Column:
    """A page's text without markup, scripts and styles."""
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")


def declared_language(html: Column) -> Column:
    """The primary language subtag that the page's root element declares, or null."""
    found = F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return F.when(found != "", found)


def host_of(url: Column) -> Column:
    found = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def identify(rows: DataFrame, model: TrigramModel, keys: list[str]) -> DataFrame:
    """``keys`` with ``lang``, its ``confidence`` and ``text_lang``, for every row of ``rows``.

    ``rows`` needs ``text``, ``declared``, ``suffix`` and ``host``; each may be
    null and then says nothing.  A row without any evidence gets the language
    that the corpus has most of.  ``text_lang`` is the text's own best guess,
    null if there is no text.  Without labelled texts ``lang`` is null.
    """
    languages = model.languages
    if not languages:
        nothing = F.lit(None).cast("string")
        return rows.select(*keys, nothing.alias("lang"), F.lit(0.0).alias("confidence"), nothing.alias("text_lang"))
    shared = rows.sparkSession.sparkContext.broadcast(model)
    known = F.col("declared").isin(languages)
    plain = rows.select(
        *keys,
        F.col("text").cast("string").alias("text"),
        F.when(F.col("declared").isNotNull(), F.when(known, F.col("declared")).otherwise("other")).alias("declared"),
        "suffix",
        "host",
    )
    kept = [field for field in plain.schema.names if field != "text"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in plain.dtypes if name != "text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = shared.value.scores(part.column("text"))
                guess = [shared.value.languages[at] for at in found.argmax(axis=1)]
                blank = pc.equal(pc.fill_null(pc.binary_length(part.column("text")), 0), 0).to_numpy(zero_copy_only=False)
                columns = [part.column(name) for name in kept]
                columns += [pa.array(list(found), pa.list_(pa.float64())), pa.array(guess, pa.string(), mask=blank)]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "scores", "text_lang"])

    scored = materialize(plain.mapInArrow(score, f"{schema}, scores array<double>, text_lang string"))

    counted = scored.filter("text_lang is not null")
    per_language = [F.sum(F.when(F.col("text_lang") == name, 1.0).otherwise(0.0)) for name in languages]
    total = counted.agg(F.array(*per_language).alias("n")).first()["n"]
    total = np.array([count or 0.0 for count in total]) + 1.0
    overall = F.array(*[F.lit(float(share)) for share in total / total.sum()])

    def smoothed(counts: Column, parent: Column) -> Column:
        size = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counts, parent, lambda n, share: (n + share * SMOOTHING) / (size + SMOOTHING))

    def counts_by(*columns: str) -> DataFrame:
        usable = counted.filter(F.col(columns[0]).isNotNull())
        return usable.groupBy(*columns).agg(F.array(*per_language).alias("n"))

    # At most one row per language, and one for all unknown ones.
    declared = counts_by("declared").select(
        F.col("declared").alias("_declared"),
        F.zip_with("n", F.array(*[F.lit(float(count)) for count in total]), lambda n, of: (n + 0.5) / (of + 1)).alias(
            "by_markup"
        ),
    )
    suffixes = counts_by("suffix").select(F.col("suffix").alias("_suffix"), smoothed(F.col("n"), overall).alias("by_suffix"))
    hosts = (
        counts_by("host", "suffix")
        .join(suffixes, F.col("suffix") == F.col("_suffix"), "left")
        .select(
            F.col("host").alias("_host"),
            F.col("suffix").alias("_host_suffix"),
            smoothed(F.col("n"), F.coalesce("by_suffix", overall)).alias("by_host"),
        )
    )
    joined = (
        scored.join(F.broadcast(declared), F.col("declared") == F.col("_declared"), "left")
        .join(suffixes, F.col("suffix") == F.col("_suffix"), "left")
        .join(hosts, (F.col("host") == F.col("_host")) & F.col("suffix").eqNullSafe(F.col("_host_suffix")), "left")
    )
    prior = F.coalesce("by_host", "by_suffix", overall)
    markup = F.coalesce("by_markup", F.array(*[F.lit(1.0)] * len(languages)))
    evidence = F.zip_with(
        F.zip_with("scores", prior, lambda text, share: text + F.log(share)), markup, lambda sum_, rate: sum_ + F.log(rate)
    )
    best = F.array_max("evidence")
    return joined.select(*keys, "text_lang", evidence.alias("evidence")).select(
        *keys,
        F.element_at(F.array(*map(F.lit, languages)), F.array_position("evidence", best).cast("int")).alias("lang"),
        (F.lit(1.0) / F.aggregate("evidence", F.lit(0.0), lambda sum_, one: sum_ + F.exp(one - best))).alias("confidence"),
        "text_lang",
    )
