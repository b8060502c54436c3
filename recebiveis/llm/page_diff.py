"""Main text of web pages, by comparing each page with its neighbour on the site.

Pages are sorted by URL path within their host, so the next page in order is
the one with the nearest address and usually the same template.  Copies of a page,
such as its address with another query, are passed over.  The text lines
of both are aligned by their longest common subsequence; lines that both have
are template, not content, and are deleted.  Where the markup itself says what
a line is, it decides: lines inside an article stay even if another page repeats
them, and menus, headers, footers, adverts and comments always go.  Forms and
elements named as a sidebar, notice or the like go too, but may enclose the whole
page: an article inside them stays, and so does a page that is mostly one form,
as far as its neighbour differs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recebiveis.llm.words import slices

ARTICLE, TEMPLATE, OTHER = 1, 2, 0
WRAPPER, FORM = 3, 4  # no content themselves, but an article may begin inside

LONG_LINE = 10  # words; menus and labels are shorter
COPY_PERCENT = 80  # of the text in long lines that copies of a page share
COPY_WORDS = 50  # in those lines; pages at different paths that share less only have a notice in common

_HIDDEN = set("head script style noscript template svg iframe object canvas select textarea button dialog".split())
_FURNITURE = set("nav aside footer menu".split())
_CONTENT = {"article", "main"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rb rp rt rtc s samp "
    "small span strike strong sub sup time tt u var wbr img input".split()
)
# Whole names in class, id or role.  The articles inside the first are adverts or comments themselves.
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo comment comments related menu nav navbar "
    "navigation breadcrumb breadcrumbs footer contentinfo".split()
)
_WRAPPER_NAMES = set(
    "banner cookie cookies consent notice notices sidebar share social newsletter subscribe complementary search".split()
)
_UNNAMED = set("html body main h1 h2 h3 h4 h5 h6".split())  # a heading's id repeats its words


class _Lines(HTMLParser):
    """Collects a page's text lines, each with what the markup says about it."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self._open: list[tuple[str, int, bool]] = []  # element, kind of its text, hidden
        self._text: list[str] = []

    def _kind(self) -> tuple[int, bool]:
        return self._open[-1][1:] if self._open else (OTHER, False)

    def _flush(self) -> None:
        line = " ".join("".join(self._text).split())
        self._text.clear()
        if line:
            self.lines.append((line, self._kind()[0]))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
            return
        if tag not in _INLINE:
            self._flush()
            for depth in range(len(self._open) - 1, -1, -1):  # a new block ends an open paragraph
                if self._open[depth][0] == "p":
                    del self._open[depth:]
                    break
                if self._open[depth][0] not in _INLINE:
                    break
        if tag in _VOID:
            return
        kind, hidden = self._kind()
        if kind != TEMPLATE:
            named = {part for name, value in attrs if name in ("class", "id", "role") and value
                     for part in value.lower().split()} if attrs and tag not in _UNNAMED else set()
            if tag in _FURNITURE or tag == "header" and kind != ARTICLE or not _FURNITURE_NAMES.isdisjoint(named):
                self._flush()
                kind = TEMPLATE
            elif tag in _CONTENT:
                kind = ARTICLE
            elif not _WRAPPER_NAMES.isdisjoint(named):
                self._flush()
                kind = WRAPPER
            elif tag == "form" and kind != WRAPPER:
                kind = WRAPPER if kind == ARTICLE else FORM
        self._open.append((tag, kind, hidden or tag in _HIDDEN))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self._open) - 1, -1, -1):
            if self._open[depth][0] == tag:
                if tag not in _INLINE or self._open[depth][1] in (TEMPLATE, WRAPPER):
                    self._flush()
                del self._open[depth:]
                return
            if tag in _INLINE and self._open[depth][0] not in _INLINE:
                return
        if tag not in _INLINE:
            self._flush()

    def handle_data(self, data: str) -> None:
        if not self._kind()[1]:
            self._text.append(data)

    def close(self) -> None:
        super().close()
        self._flush()


def page_lines(html: str | None) -> list[tuple[str, int]]:
    """``(line, kind)`` for each text block of a page, in page order."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    sizes = [sum(len(line) for line, own in parser.lines if own == kind) for kind in (ARTICLE, OTHER, FORM)]
    forms = OTHER if not sizes[0] and sizes[2] > sizes[1] else WRAPPER  # a form around the whole page says nothing
    return [(line, forms if kind == FORM else kind) for line, kind in parser.lines]


def shared_lines(lines: list[str], others: list[str]) -> set[int]:
    """Indexes of ``lines`` in a longest common subsequence with ``others``.

    Runs in time proportional to the number of equal pairs: each line extends
    the best subsequence that ends before it (Hunt and Szymanski's method).
    """
    places: dict[str, list[int]] = {}
    for at, line in enumerate(others):
        places.setdefault(line, []).append(at)
    ends: list[int] = []  # last place in ``others`` of the best subsequence of each length
    tails: list[tuple] = []
    for at, line in enumerate(lines):
        for place in reversed(places.get(line, ())):
            length = bisect_left(ends, place)
            link = (at, tails[length - 1] if length else None)
            if length == len(ends):
                ends.append(place)
                tails.append(link)
            else:
                ends[length], tails[length] = place, link
    shared, link = set(), tails[-1] if tails else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def _nearness(path: str, other: str) -> int:
    """How many leading characters two paths share."""
    for at, (one, two) in enumerate(zip(path, other)):
        if one != two:
            return at
    return min(len(path), len(other))


def _body(lines: list[tuple[str, int]]) -> tuple[bool, dict[str, int]]:
    """What tells whether pages are copies: their long lines with sizes, or all lines if most text is in short ones."""
    own = {line: len(line) for line, kind in lines if kind in (ARTICLE, OTHER)}
    long = {line: size for line, size in own.items() if line.count(" ") >= LONG_LINE - 1 or size >= 10 * LONG_LINE}
    mostly = sum(long.values()) * 2 > sum(own.values())
    return mostly, long if mostly else own


def _copies(one: tuple[bool, dict[str, int]], two: tuple[bool, dict[str, int]], same_path: bool) -> bool:
    """Whether the long lines of two pages are mostly the same; where short lines count, all have to be.

    At different paths they also have to share as much text as an article has.
    """
    if not (one[0] and two[0]):
        return one == two
    shared = [line for line in one[1] if line in two[1]]
    if sum(map(len, shared)) * 100 < COPY_PERCENT * max(sum(one[1].values()), sum(two[1].values())):
        return False
    # Scripts without blanks have one "word" to a line, so their length counts.
    return same_path or sum(max(line.count(" ") + 1, len(line) // 10) for line in shared) >= COPY_WORDS


def with_neighbours(pages: Iterator[tuple]) -> Iterator[tuple[tuple, list[tuple | None]]]:
    """Each page with the nearest pages before and after it that are no copies of it.

    Copies in a row are held until another page comes, equal ones with one list
    of lines.  Pages whose markup settles every line need no neighbour and are
    not held.
    """
    before, last, first, run, body = None, None, None, [], (False, {})
    versions: dict[tuple, list] = {}
    for page in pages:
        own = _body(page[4])
        if first is None or page[2] != first[2] or not (
            page[4] == first[4] or _copies(own, body, page[3] == first[3])
        ):
            yield from ((one, [before, page]) for one in run)
            before, first, body, run, versions = last, page, own, [], {}
        last = page
        if any(kind == OTHER for _, kind in page[4]):
            run.append((*page[:4], versions.setdefault(tuple(page[4]), page[4])))
        else:
            yield page, []
    yield from ((one, [before, None]) for one in run)


def _main_text(page: tuple, neighbours: list[tuple]) -> str:
    _, _, host, path, lines = page
    template: set[int] = set()
    if any(kind == OTHER for _, kind in lines):
        near = [other for other in neighbours if other and other[2] == host]
        if near:
            closest = max(near, key=lambda other: _nearness(path, other[3]))
            template = shared_lines([line for line, _ in lines], [line for line, _ in closest[4]])
    return "\n".join(
        line for at, (line, kind) in enumerate(lines) if kind == ARTICLE or kind == OTHER and at not in template
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    A null or empty page has an empty text.  A page is compared with the page
    before or after it in URL order that is no copy of it, whichever path is
    nearer; one without such a neighbour on its host keeps all lines that the markup doesn't rule out.
    Rows with a null URL count as one host.  Other columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for part in slices(batch, "html"):
                    for row in part.to_pylist():
                        yield row["page_id"], row["url"], row["_host"], row["_path"], page_lines(row["html"])

        def found(ready: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*ready), (pa.int64(), pa.string(), pa.string()))],
                ["page_id", "url", "text"],
            )

        ready: list[tuple] = []
        for page, neighbours in with_neighbours(rows()):
            ready.append((*page[:2], _main_text(page, neighbours)))
            if len(ready) == 500:
                yield found(ready)
                ready = []
        if ready:
            yield found(ready)

    host, path = (
        F.regexp_extract(F.coalesce(F.col("url"), F.lit("")), r"^(?:[A-Za-z][\w+.-]*://)?([^/?#]*)([^?#]*)", part)
        for part in (1, 2)
    )
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        pages.select(
            F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"),
            F.lower(host).alias("_host"), path.alias("_path"),
        )
        .repartitionByRange(parts, "_host", "_path", "page_id")
        .sortWithinPartitions("_host", "_path", "page_id")
    )
    return ordered.mapInArrow(extract, "page_id long, url string, text string")
