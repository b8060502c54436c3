"""Quality rules: how much of a document repeats itself.

A suffix array over the words of each document gives, at every word, the
longest run from there that occurs again in the same document.  The spans of
all repeated runs of ``MIN_REPEAT`` words or more are united; a document is
rejected when they cover too much of it or when a single repeat is too long for
a document of its length.

Documents are scored where they lie, many per suffix array, so nothing is
shuffled and no document depends on another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.llm.suffixes import SuffixArray, closed, covered
from recebiveis.llm.words import BLANK, Words, mix, with_text_column

MIN_REPEAT = 8  # words; shorter repeats are ordinary language
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30  # of all words; a short text may well have one sentence twice
MAX_LONGEST = 50  # words in a single repeat, of a short document
MAX_LONGEST_PERCENT = 10  # of all words, where that is more: a long text may repeat a paragraph

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True

FIGURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


def repeated_lines(text: str | None) -> int:
    """Lines with a word that are equal to an earlier line of the text."""
    seen: set[str] = set()
    again = 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            again += line in seen
            seen.add(line)
    return again


def _figures(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    letters = ~BLANK[words.data] & ((words.data & 0xC0) != 0x80)
    letters, symbols = (np.concatenate([[0], np.cumsum(kind)]) for kind in (letters, SYMBOLS[words.data]))
    own = words.hash ^ mix(words.text.astype(np.uint64))  # so that no two documents share a word
    codes, source = closed(own, words.first)
    lengths = np.zeros(len(words.start), dtype=np.int64)
    inside = source >= 0
    lengths[source[inside]] = SuffixArray(codes).longest_repeats()[inside]
    starts = np.flatnonzero(lengths >= MIN_REPEAT)
    repeated = np.concatenate([[0], np.cumsum(covered(starts, lengths[starts], len(lengths)))])
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, words.text, lengths)
    columns = [
        words.counts,
        np.diff(letters[words.bounds]),
        np.diff(symbols[words.bounds]),
        [repeated_lines(text) for text in texts.to_pylist()],
        np.diff(repeated[words.first]),
        longest,
    ]
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], FIGURES)


def with_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``repetition`` of figures, ``base_failed`` and ``kept``.

    ``base_failed`` means too short, or repeats cover too much; ``kept`` that no
    repeat is too long for the document either.  A null or empty text has no words, all figures 0,
    and is not kept; repeated rows are scored each by itself.  A column that is
    called ``repetition`` is replaced.  An empty table gives no rows.
    """
    scored = with_text_column(docs, "repetition", f"struct<{', '.join(f'{name}: long' for name in FIGURES)}>", lambda: _figures)
    n_words, repeated = F.col("repetition.n_words"), F.col("repetition.n_repeat_words")
    failed = (n_words < MIN_WORDS) | (repeated * 100 > n_words * MAX_REPEATED_PERCENT)
    longest = F.col("repetition.longest_repeat")
    kept = ~failed & ((longest <= MAX_LONGEST) | (longest * 100 <= n_words * MAX_LONGEST_PERCENT))
    return scored.withColumn(
        "repetition", F.col("repetition").withField("base_failed", failed).withField("kept", kept)
    )
