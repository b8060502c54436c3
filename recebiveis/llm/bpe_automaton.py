"""Byte-pair encoding and decoding with an automaton over tokens.

A token sequence is what a byte-pair encoder would produce exactly when each
token may follow the one before it.  ``TokenAutomaton`` compiles the merge list
into that automaton, one merge gadget at a time: merging ``u v`` closes the arc
``v`` after ``u`` and opens an arc for the new token wherever ``u`` could stand.
Encoding a word is then a walk over table look-ups with a single accepted path,
and decoding writes out the labels of the arcs taken.

Texts are first split at ASCII blanks.  No token spans a blank, so every
distinct piece is encoded once per worker and reused from a bounded memo.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

from recebiveis.llm.words import with_text_column

MEMO_PIECES = 500_000
MEMO_PIECE_BYTES = 64  # longer pieces rarely come back
_START = -1


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(value) if value in shown else chr(next(spare)) for value in range(256)]


class TokenAutomaton:
    """Which token may follow which, compiled from an ordered merge list."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], word_end: str = ""):
        self.word_end = word_end
        self.size = len(vocabulary)
        made = {left + right for left, right in merges}
        # Arcs by label; a token that no merge makes is there from the start.
        self.arcs = {label: token for label, token in vocabulary.items() if label not in made}
        # The state reached by a token: the tokens whose closed arcs it shares, and up to which merge.
        self._state = {token: ((token, len(merges)),) for token in self.arcs.values()}
        self._made: dict[int, tuple[int, int]] = {}  # token: its first part, and the merge that made it
        self._closed: dict[tuple[int, int], int] = {}
        self._open: dict[int, bool] = {}
        for step, (left, right) in enumerate(merges):
            self._merge(step, left, right, vocabulary[left + right], len(merges))
        self._open.clear()
        self.longest = max((len(label) for label in self.arcs), default=1)

    def _merge(self, step: int, left: str, right: str, token: int, last: int) -> None:
        """Add the gadget for one merge; a merge that can never apply adds nothing."""
        first, second = self.arcs.get(left), self.arcs.get(right)
        if first is None or second is None or not self._passes(first, second):
            return
        self._closed[first, second] = step
        if left + right not in self.arcs:
            self.arcs[left + right] = token
            self._state[token] = ((token, last), (second, step), *self._state[second][1:])
            self._made[token] = (first, step)

    def _passes(self, before: int, token: int) -> bool:
        until = self.size * 2
        while True:
            for shared, limit in self._state[before]:
                step = self._closed.get((shared, token))
                if step is not None and step < limit and step <= until:
                    return False
            if token not in self._made:
                return True
            token, until = self._made[token]

    def follows(self, before: int, token: int) -> bool:
        """Whether the arc ``token`` leaves the state that ``before`` leads to."""
        key = before * self.size + token
        known = self._open.get(key)
        if known is None:
            if len(self._open) >= 2 * MEMO_PIECES:
                self._open.clear()
            known = self._open[key] = self._passes(before, token)
        return known

    def encode(self, word: str) -> list[int]:
        """The tokens of one pre-split word: the only path whose labels spell it."""
        end, arcs = len(word), self.arcs
        at, before, take = 0, _START, min(self.longest, end)
        path: list[tuple[int, int, int]] = []
        while at < end:
            token = None
            while take:
                stop = at + take
                token = arcs.get(word[at:stop] if stop < end else word[at:] + self.word_end)
                if token is not None and (before == _START or self.follows(before, token)):
                    break
                token = None
                take -= 1
            if token is None:
                at, before, take = path.pop()
                take -= 1
                continue
            path.append((at, before, take))
            at, before, take = stop, token, min(self.longest, end - stop)
        ids = [before] if path else []
        ids.extend(token for _, token, _ in reversed(path[1:]))
        return ids[::-1]


class _Memo(dict):
    """A bounded memo: ``memo[key]`` computes what it doesn't hold.

    A full one sets its entries aside and starts afresh; those asked for again
    before it is next full come back, the others go.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self._compute, self._limit = compute, limit
        self._aside: dict = {}

    def __missing__(self, key):
        found = self._aside.pop(key, None)
        if found is None:
            found = self._compute(key)
        if len(key) <= MEMO_PIECE_BYTES:
            if len(self) >= self._limit:
                self._aside = dict(self)
                self.clear()
            self[key] = found
        return found


class PieceEncoder:
    """Token ids of blank-free pieces of text, by a tokenizer file's own rules.

    The file must hold a byte-level vocabulary with merges.  Plain Latin pieces
    are split here; for all others the file's normaliser and splitter are run.
    Words are encoded by the automaton, or by the installed library's own model
    if ``by_library`` is set; both give the same ids.
    """

    # The split rule that ``_words_of`` states for lower-case Latin text.
    _split_rule = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
    _latin = re.compile("[!-~¡-įı-ž]+")
    _words_of = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ž]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ž0-9²³¹¼-¾]+")

    def __init__(self, tokenizer_json: str, by_library: bool = False):
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer_json)
        model = rules["model"]
        self._library = Tokenizer.from_str(tokenizer_json)
        if by_library:
            tokenize = self._library.model.tokenize
            self._encode_word = lambda word: [token.id for token in tokenize(word)]
        else:
            merges = [tuple(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
            self.automaton = TokenAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
            self._encode_word = self.automaton.encode
        self.special = {entry["content"]: entry["id"] for entry in rules.get("added_tokens", [])}
        self._between = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self._knows_rule = json.dumps(self._split_rule)[1:-1] in json.dumps(rules["pre_tokenizer"])
        self._symbols = dict(enumerate(byte_symbols()))
        labels = {token: label for label, token in model["vocab"].items()} | {v: k for k, v in self.special.items()}
        self.labels = [labels.get(token, "").encode() for token in range(max(labels) + 1)]
        self._words = _Memo(lambda word: array("I", self._encode_word(word)).tobytes(), MEMO_PIECES)
        self._pieces = _Memo(self._piece, MEMO_PIECES)

    def _split(self, piece: str) -> list[str]:
        if self._knows_rule and self._latin.fullmatch(piece):
            words = self._words_of.findall(piece.lower())
            if piece.isascii():
                return words
            return [word.encode().decode("latin-1").translate(self._symbols) for word in words]
        normal = self._library.normalizer.normalize_str(piece)
        return [word for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]

    def _piece(self, raw: bytes) -> bytes:
        """A piece's ids as unsigned 32-bit integers."""
        if self._knows_rule and raw.isalpha():  # ASCII letters only: a single word
            return self._words[raw.lower().decode()]
        text = raw.decode()
        ids, at = [], 0
        for mark in self._between.finditer(text):
            ids.append(self._plain(text[at : mark.start()]))
            ids.append(array("I", [self.special[mark.group()]]).tobytes())
            at = mark.end()
        ids.append(self._plain(text[at:]))
        return b"".join(ids)

    def _plain(self, text: str) -> bytes:
        """The ids of text that holds no special token."""
        return b"".join(map(self._words.__getitem__, self._split(text))) if text else b""

    def encode(self, text: bytes) -> bytes:
        """All ids of a text as unsigned 32-bit integers."""
        return b"".join(map(self._pieces.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        """The labels of the arcs that the ids name, with a space between them."""
        return b" ".join(map(self.labels.__getitem__, array("I", ids)))


_encoders: dict[tuple[str, bool], PieceEncoder] = {}


def encoder(tokenizer_json: str, by_library: bool = False) -> PieceEncoder:
    """The compiled tokenizer, built once per worker process."""
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest(), by_library
    if key not in _encoders:
        _encoders[key] = PieceEncoder(tokenizer_json, by_library)
    return _encoders[key]


def with_token_ids(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """``docs`` with a struct column ``tokens``: ``ids``, their number ``n``, and ``decoded``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``decoded`` is the
    text that they decode to, or null unless ``decode`` is set.  A null or empty
    text has no ids and decodes to an empty text.  Texts are encoded whole, and
    rows do not affect each other.  A column called ``tokens`` is replaced.
    """
    rules = shared_rules(docs, tokenizer_path)

    def prepare():
        tool = encoder(rules.value)

        def encode(texts: pa.Array) -> pa.Array:
            ids = [tool.encode(text or b"") for text in texts.cast(pa.binary()).to_pylist()]
            decoded = [tool.decode(found).decode() if decode else None for found in ids]
            columns = [
                pa.array(ids, pa.binary()),
                pa.array([len(found) // 4 for found in ids], pa.int64()),
                pa.array(decoded, pa.string()),
            ]
            return pa.StructArray.from_arrays(columns, ["ids", "n", "decoded"])

        return encode

    return with_text_column(docs, "tokens", "struct<ids: binary, n: long, decoded: string>", prepare)


def shared_rules(docs: DataFrame, tokenizer_path: str):
    """The tokenizer file's text, sent once to each executor (a few megabytes, whatever the input)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())
