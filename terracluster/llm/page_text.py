"""The main text of web pages: the article, without what surrounds it.

1. A page becomes lines, one per block element, each with its place in the markup.
2. Pages are put in order of host and URL path, so that a page's nearest URLs lie beside it.
   Its lines are aligned with those of the nearer neighbour by a longest common subsequence.
   Shared lines belong to the site's frame and are deleted.  Only paragraphs, headings, lists
   and the like inside an ``article`` or ``main`` element stay even if shared: they may quote
   each other.
3. Menus, adverts and comments often differ from page to page, so alignment can't find them.
   Lines go too when their markup says what they are: by element, by role, or by words in
   their class or id.

Only hashes of lines travel between pages.
"""

from __future__ import annotations

import hashlib
import re
from html.parser import HTMLParser
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read_table
from .tables import numbered, slices, stored

# Elements that hold no article text, wherever they stand.
FRAME = frozenset("nav footer aside form dialog menu button select textarea input label iframe object svg "
                  "canvas audio video noscript template script style head title".split())
# Words in a class or id that say the same of any element.
FRAME_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                        "cookies copyright disqus footer login masthead menu modal nav navbar navigation newsletter "
                        "notice notices popup promo related replies reply share sharing sidebar social sponsor "
                        "sponsored subscribe subscription toolbar widget".split())
FRAME_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert form menu menubar".split())
# Classes such as "has-sidebar" describe the layout around an element, not the element.
LAYOUT_WORDS = frozenset(("has", "with", "no", "without"))
ARTICLE = frozenset(("article", "main"))
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption".split())
BLOCKS = PROSE | ARTICLE | FRAME | frozenset(
    "html body div section header address center details summary dl fieldset figure hgroup hr legend ol ul "
    "table tbody thead tfoot tr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# An open element of the first kind ends where one of the second starts.
IMPLIED_END = {"p": BLOCKS, "li": frozenset(("li",)), "dt": frozenset(("dt", "dd")), "dd": frozenset(("dt", "dd")),
               "tr": frozenset(("tr",)), "td": frozenset(("td", "th", "tr")), "th": frozenset(("td", "th", "tr")),
               "option": frozenset(("option",)), "head": frozenset(("body", "article", "main", "div", "p"))}

# Where a line stands: in the frame; prose of an article; elsewhere in an article; anywhere else.
FRAMED, PROSE_TEXT, INSIDE, OUTSIDE = range(4)


def _names_frame(tag: str, attrs: list) -> bool:
    given = {k: v or "" for k, v in attrs}
    if given.get("role", "").lower() in FRAME_ROLES or "hidden" in given:
        return True
    if tag in ("html", "body"):
        return False
    for name in f"{given.get('class', '')} {given.get('id', '')}".split():
        words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower())
        if FRAME_WORDS.intersection(words) and not LAYOUT_WORDS.intersection(words):
            return True
    return False


class PageLines(HTMLParser):
    """The lines of one page as (text, place) in ``lines``, and its ``title``."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int]] = []
        self.title = ""
        self._open: list[tuple[str, bool]] = []  # element, whether it belongs to the frame
        self._parts: list[str] = []
        self.feed(html or "")
        self.close()
        self._end_line()

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self._parts = []
        if not text:
            return
        names = {tag for tag, _ in self._open}
        if "title" in names and not self.title:
            self.title = text
        in_article = not ARTICLE.isdisjoint(names)
        if any(framed for _, framed in self._open) or ("header" in names and not in_article):
            place = FRAMED
        elif in_article:
            place = INSIDE if PROSE.isdisjoint(names) else PROSE_TEXT
        else:
            place = OUTSIDE
        self.lines.append((text, place))

    def _close_from(self, place: int) -> None:
        if any(tag in BLOCKS for tag, _ in self._open[place:]):
            self._end_line()
        del self._open[place:]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._parts.append(" ")
        if tag in BLOCKS:
            self._end_line()
        if tag in VOID:
            return
        framed = tag in FRAME or _names_frame(tag, attrs)
        if tag in ARTICLE and not framed and not any(t in ARTICLE for t, _ in self._open):
            # Frame elements that were never closed don't reach into the article.
            self._close_from(next((i for i, (_, f) in enumerate(self._open) if f), len(self._open)))
        for i in range(len(self._open) - 1, -1, -1):
            above = self._open[i][0]
            if tag in IMPLIED_END.get(above, ()):
                self._close_from(i)
            elif above in BLOCKS:
                break
        self._open.append((tag, framed))

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, -1, -1):
            if self._open[i][0] == tag:
                return self._close_from(i)

    def handle_data(self, data):
        self._parts.append(data)


def aligned(a: list[int], b: list[int]) -> list[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    Halves ``a`` again and again and cuts ``b`` where both halves share most (Hirschberg), so
    that long pages need little memory.  A row of lengths is one integer with a bit per line.
    """
    found, todo = [], [([*enumerate(a)], b)]
    while todo:
        left, right = todo.pop()
        shared = {x for _, x in left}.intersection(right)
        left, right = [p for p in left if p[1] in shared], [x for x in right if x in shared]
        size = min(len(left), len(right))
        begin = next((i for i in range(size) if left[i][1] != right[i]), size)
        end = next((i for i in range(size - begin) if left[-1 - i][1] != right[-1 - i]), size - begin)
        found += [i for i, _ in left[:begin] + left[len(left) - end:]]
        left, right = left[begin:len(left) - end], right[begin:len(right) - end]
        if not left or not right:
            continue
        if len(left) == 1:
            found += [i for i, x in left if x in right]
            continue
        half = len(left) // 2
        ahead = _lengths([x for _, x in left[:half]], right)
        behind = _lengths([x for _, x in left[:half - 1:-1]], right[::-1])[::-1]
        cut = int(np.argmax(ahead + behind))
        todo += [(left[:half], right[:cut]), (left[half:], right[cut:])]
    return sorted(found)


def _lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    masks: dict[int, int] = {}
    for i, x in enumerate(b):
        masks[x] = masks.get(x, 0) | 1 << i
    everything = (1 << len(b)) - 1
    row = everything
    for x in a:
        hit = row & masks.get(x, 0)
        row = ((row + hit) | (row - hit)) & everything
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[:len(b)]
    return np.r_[0, np.cumsum(1 - bits.astype(np.int64))]


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _outline(batches):
    for batch in slices(batches, 4 << 20):
        pages = [PageLines(html) for html in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("page_id", "version", "host", "path")),
             pa.array([_hash(p.title) if p.title else None for p in pages], pa.int64()),
             pa.array([[_hash(text) for text, _ in p.lines] for p in pages], pa.list_(pa.int64())),
             pa.array([_open_lines(p) for p in pages], pa.list_(pa.int32()))],
            names=["page_id", "version", "host", "path", "title", "lines", "open"])


def _open_lines(page: PageLines) -> list[int]:
    """Lines of which the markup doesn't say whether they are text or frame."""
    has_article = any(place in (PROSE_TEXT, INSIDE) for _, place in page.lines)
    return [i for i, (_, place) in enumerate(page.lines) if place == (INSIDE if has_article else OUTSIDE)]


def _shared_lines(batches):
    """Open lines that the nearer neighbour has as well."""
    for batch in batches:
        deleted = []
        for page in batch.to_pylist():
            # A neighbour with the same title or lines is a copy of the page, not another one in the same frame.
            beside = [n for n in (page["before"], page["after"]) if n and n["host"] == page["host"]
                      and n["lines"] != page["lines"] and (n["title"] is None or n["title"] != page["title"])]
            nearest = max(beside, key=lambda n: len(commonprefix([n["path"], page["path"]])), default=None)
            shared = set(aligned(page["lines"], nearest["lines"])) if nearest else ()
            deleted.append([i for i in page["open"] if i in shared])
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["version"], pa.array(deleted, pa.list_(pa.int32()))],
                                         names=["page_id", "version", "deleted"])


def _main_text(batches):
    for batch in slices(batches, 4 << 20):
        texts = []
        for html, deleted in zip(batch["html"].to_pylist(), batch["deleted"].to_pylist()):
            page = PageLines(html)
            kept = set(_open_lines(page)).difference(deleted or ())
            texts.append("\n".join(text for i, (text, place) in enumerate(page.lines) if place == PROSE_TEXT or i in kept))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of every row of ``pages`` (``page_id`` long, ``url``, ``html``).

    White space inside a block becomes one space, blocks are joined by a line break, and
    character references are decoded.  Null and empty pages have the empty text; pages without
    a host in their URL are not compared with others.  Repeated rows each get their text.
    """
    origin = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)"
    version = F.xxhash64("url", "html")
    pages = pages.select("page_id", "url", "html", version.alias("version"))
    order = ["host", "path", "page_id", "version"]
    outlines = (pages.select("page_id", "version", "html", F.lower(F.regexp_extract("url", origin, 1)).alias("host"),
                             F.regexp_extract(F.regexp_replace("url", origin, ""), r"^[^?#]*", 0).alias("path"))
                .filter("host <> ''").mapInArrow(_outline, "page_id long, version long, host string, path string, title long, "
                                                           "lines array<long>, open array<int>"))
    outlines = stored(outlines, "page-outlines")  # a range partitioning reads its input twice
    by_url = numbered(outlines.repartitionByRange(*order).sortWithinPartitions(*order), "pages-by-url")
    beside = lambda name, step: by_url.select((F.col("number") + step).alias("number"),
                                              F.struct("host", "path", "title", "lines").alias(name))
    deleted = (by_url.filter(F.size("open") > 0).join(beside("before", 1), "number", "left").join(beside("after", -1), "number", "left")
               .select("page_id", "version", "host", "path", "title", "lines", "open", "before", "after")
               .mapInArrow(_shared_lines, "page_id long, version long, deleted array<int>")
               .filter(F.size("deleted") > 0).dropDuplicates(["page_id", "version"]))
    # Written first, so that Spark knows whether it is small enough to broadcast.
    return (pages.join(stored(deleted, "shared-lines"), ["page_id", "version"], "left").select("page_id", "url", "html", "deleted")
            .mapInArrow(_main_text, "page_id long, url string, text string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do the stored web pages say, without menus, adverts, forms, comments and the like?"""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return main_texts(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
