"""Finding benchmark items inside documents, a few word edits apart.

An item of ``n`` words may differ by ``n // PIECE_WORDS - 1`` words.  Cut into
one piece more than that, at least one piece must stand unchanged in any copy
within the budget.  So documents are searched for exact pieces only, and each
hit is confirmed with Myers' bit-parallel edit distance around it.  An item of
fewer than ``PIECE_WORDS`` words is one piece and has to match exactly.

In scripts that are written without blanks, each character is a word.

Items are a stated query set.  They are sent to the executors in blocks of
``BLOCK_ITEMS``, and documents are searched where they lie, without a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.llm.words import LOWER, Words, text_bytes, with_text_column

PIECE_WORDS = 5
BLOCK_ITEMS = 20_000
_FILTER_BITS = 22

# Case and ASCII punctuation don't count.
_PLAIN = LOWER.copy()
_PLAIN[[byte for byte in range(128) if not chr(byte).isalnum()]] = 0x20

# Blocks of scripts without blanks between words: Thai to Myanmar, Khmer, Tai, Balinese, Chinese and
# Japanese, Yi, Javanese, more Myanmar and Tai, and compatibility forms.
_UNSPACED_BLOCKS = [
    (0x0E00, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0), (0x1B00, 0x1B80), (0x2E80, 0x3130),
    (0x3190, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA4D0), (0xA980, 0xAA00), (0xAA60, 0xAAE0), (0xF900, 0xFB00),
    (0xFF00, 0xFF21), (0xFF3B, 0xFF41), (0xFF5B, 0xFFA0),
]
_LETTER, _MARK = 1, 2
_UNSPACED = np.zeros(1 << 16, dtype=np.uint8)
for _first, _end in _UNSPACED_BLOCKS:
    _UNSPACED[_first:_end] = [_MARK if unicodedata.category(chr(code))[0] in "PZS" else _LETTER for code in range(_first, _end)]
_UNSPACED[0xFF10:0xFF1A] = 0  # wide digits


def _unspaced(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of scripts without blanks (first byte and end), and the first bytes of their punctuation."""
    at = np.flatnonzero(data >= 0xE0)
    wide = data[at] >= 0xF0
    at, rare = at[~wide], at[wide]
    one, two, three = (data[at + k].astype(np.int32) for k in range(3))
    kind = _UNSPACED[(one & 15) << 12 | (two & 63) << 6 | three & 63]
    rare = rare[(data[rare] == 0xF0) & (data[rare + 1] >= 0xA0)]  # the planes of rare Chinese characters
    letters = np.concatenate([at[kind == _LETTER], rare])
    ends = np.concatenate([at[kind == _LETTER] + 3, rare + 4])
    return letters, ends, at[kind == _MARK]


class _PlainWords(Words):
    """Words in lower case with ASCII punctuation taken as blank.

    Each letter of a script without blanks is a word, and its punctuation blank.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = text_bytes(texts)
        plain = _PLAIN[data]
        letters, ends, marks = _unspaced(plain)
        for byte in range(3):
            plain[marks + byte] = 0x20
        buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds)), pa.py_buffer(plain)]
        super().__init__(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))
        if len(letters):
            # Every letter's bounds cut the run that it stands in.
            start, end = self.start, self.end
            self.start = np.union1d(start, np.concatenate([letters, np.setdiff1d(ends, end)]))
            self.end = np.union1d(end, np.concatenate([ends, np.setdiff1d(letters, start)]))
            self.first = np.searchsorted(self.start, self.bounds)
            self.text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.first))


def nearest_match(item: list[int], text: list[int], whole: bool = False) -> tuple[int, int]:
    """The least edit distance of ``item`` to any run of ``text``, and where the first such run ends.

    With ``whole``, ``item`` is compared with all of ``text`` instead.  One step
    per word of ``text``: the column of the distance table is kept as two bit
    vectors of its vertical differences (Myers 1999).
    """
    places: dict[int, int] = defaultdict(int)
    for at, word in enumerate(item):
        places[word] |= 1 << at
    size = len(item)
    if not size:
        return (len(text), len(text)) if whole else (0, 0)
    every, top, edge = (1 << size) - 1, 1 << (size - 1), int(whole)
    plus, minus, distance = every, 0, size
    best, best_end = size, 0
    for at, word in enumerate(text):
        same = places.get(word, 0)
        vertical = same | minus
        across = (((same & plus) + plus) ^ plus) | same
        up, down = (minus | ~(across | plus)) & every, plus & across
        distance += bool(up & top) - bool(down & top)
        up, down = (up << 1 | edge) & every, (down << 1) & every
        plus, minus = (down | ~(vertical | up)) & every, up & vertical
        if distance < best:
            best, best_end = distance, at + 1
    return (distance, len(text)) if whole else (best, best_end)


class ItemSearch:
    """Pieces of a block of items, ready to be looked up in documents."""

    def __init__(self, items: list[tuple[int, str | None]]):
        words = _PlainWords(pa.array([text for _, text in items], pa.string()))
        self.items: list[tuple[int, list[int], int]] = []
        found: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by words in a piece
        gram_at = {size: dict(zip(*map(np.ndarray.tolist, words.grams(size)))) for size in range(1, PIECE_WORDS + 1)}
        for row, (item_id, _) in enumerate(items):
            first, size = int(words.first[row]), int(words.counts[row])
            if not size:
                continue
            pieces, width = max(1, size // PIECE_WORDS), min(size, PIECE_WORDS)
            for piece in range(pieces):
                offset = piece * size // pieces
                found[width].append((gram_at[width][first + offset], len(self.items), offset))
            self.items.append((item_id, words.hash[first : first + size].tolist(), pieces - 1))
        self.pieces = {width: self._table(pieces) for width, pieces in found.items()}

    @staticmethod
    def _table(pieces: list[tuple[int, int, int]]) -> tuple[np.ndarray, list[tuple[int, int]], np.ndarray]:
        """Sorted hashes, the item and offset of each, and a filter of their leading bits."""
        pieces = sorted(pieces)
        hashes = np.array([piece[0] for piece in pieces], dtype=np.uint64)
        likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
        likely[hashes >> np.uint64(64 - _FILTER_BITS)] = True
        return hashes, [piece[1:] for piece in pieces], likely

    def find(self, texts: pa.Array) -> list[list[dict]]:
        """For each text, the items found in it with distance and word span, each item once at its best."""
        words = _PlainWords(texts)
        found: list[dict[int, dict]] = [{} for _ in range(len(texts))]
        tried: set[tuple[int, int]] = set()
        for width, (hashes, owners, likely) in self.pieces.items():
            at, grams = words.grams(width)
            maybe = likely[grams >> np.uint64(64 - _FILTER_BITS)]
            at, grams = at[maybe], grams[maybe]
            low = np.searchsorted(hashes, grams, "left")
            high = np.searchsorted(hashes, grams, "right")
            for hit in np.flatnonzero(high > low).tolist():
                place = int(at[hit])
                row = int(words.text[place])
                first, last = int(words.first[row]), int(words.first[row + 1])
                for item, offset in owners[low[hit] : high[hit]]:
                    start = place - offset
                    if (item, start) in tried:  # another piece of the same copy
                        continue
                    tried.add((item, start))
                    item_id, own, budget = self.items[item]
                    known = found[row].get(item_id)
                    if known and not known["distance"]:
                        continue
                    begin = max(first, start - budget)
                    distance, end = nearest_match(own, words.hash[begin : min(last, start + len(own) + budget)].tolist())
                    if distance <= budget and (known is None or distance < known["distance"]):
                        end += begin - first
                        found[row][item_id] = {
                            "item_id": item_id,
                            "distance": distance,
                            "first_word": max(0, end - len(own)),
                            "end_word": end,
                        }
        return [sorted(rows.values(), key=lambda x: (x["item_id"] is None, x["item_id"] or 0)) for rows in found]


_LEAKS = "array<struct<item_id: long, distance: int, first_word: long, end_word: long>>"
_LEAKS_ARROW = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("first_word", pa.int64()), ("end_word", pa.int64())])
)


def with_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with a column ``leaks``: the benchmark items that each text contains.

    Each leak has the ``item_id``, its ``distance`` in words and the span of
    plain words where it ends.  ``items`` needs ``item_id`` and ``text``; an
    item of fewer than ``PIECE_WORDS`` words is found wherever its words stand in
    a row, and one without words nowhere.  A null or empty text has no leaks.  A column called ``leaks`` is replaced.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    names = [f"_leaks_{block}" for block in range(blocks)]
    for block, name in enumerate(names):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        docs = _search(docs, [(row["item_id"], row["text"]) for row in own], name)
    return docs.withColumn("leaks", F.concat(*names)).drop(*names)


def _search(docs: DataFrame, items: list[tuple[int, str | None]], name: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def prepare():
        search = ItemSearch(shared.value)
        return lambda texts: pa.array(search.find(texts), _LEAKS_ARROW)

    return with_text_column(docs, name, _LEAKS, prepare)
