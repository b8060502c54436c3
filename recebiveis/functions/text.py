"""Text normalisation expressions.

``trim`` only removes ASCII spaces; names typed into the landing system can
also carry tabs or no-break spaces, so stripping uses the Unicode white-space
class of Java regular expressions.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"


def unicode_strip(text: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(text, _EDGE_SPACE, "")


def canonical_upper(text: Column) -> Column:
    """Strip Unicode white space at both ends and upper-case (Unicode rules)."""
    return F.upper(unicode_strip(text))


def collapsed_upper(text: Column) -> Column:
    """Strip, collapse inner white-space runs to one space, upper-case."""
    return F.upper(F.regexp_replace(unicode_strip(text), _INNER_SPACE, " "))


def digits_only(text: Column) -> Column:
    """Keep only the ASCII digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")


def accented_letters() -> dict[str, str]:
    """Letters that carry marks (accents, tilde, cedilla), each with its base letter."""
    parts = {chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0xC0, 0x2000)}
    return {c: p[0] for c, p in parts.items() if len(p) > 1 and all(map(unicodedata.combining, p[1:]))}


_BASE_LETTERS = accented_letters()


def folded_upper(text: Column) -> Column:
    """Like :func:`collapsed_upper`, with accents removed, stored within the letter or after it."""
    based = F.translate(F.upper(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values()))
    return collapsed_upper(F.regexp_replace(based, r"\p{Mn}+", ""))
