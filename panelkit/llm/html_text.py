"""Main text of web pages by tag-path ratios.

Every text block of a page has a path of tags from the root. Text length, punctuation and link text
are summed for each path. A path's ratio of text to blocks is fused with its share of punctuation
and of text outside links. Paths over a threshold show which parts of the page hold the article, and
every block inside these is content, however short or deep it is. Headings and other short parts
outside them take over a part of the ratio of the paths beside and above them.

Parts beside the article are left out by their tag, or by a class, id or role whose words all describe such
a part. A form, a header or a part known by its name alone stays if it holds most of the page's text, and the page's
title or article if these are marked: then it is a wrapper. A page is read forwards once, so broken markup takes no longer than sound markup.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelkit.session import ship_package

THRESHOLD = 0.2  # of the best path's ratio
INHERITED = 0.5  # of the best ratio below the tag around a short part, halved again for each further tag
WRAPPER = 0.5  # of the page's text; what holds more is no part beside the article

# Tags that are never part of the article, and those whose content isn't even markup.
_OUTSIDE = frozenset("nav footer aside template svg canvas object button select dialog menu head audio video".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
# Tags that are beside the article unless they wrap it.
_MAYBE = frozenset("form header".split())
# Tags that begin or end a block of text.
_BLOCKS = frozenset("html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th "
                    "caption blockquote pre figure figcaption address hr details summary center hgroup".split()) | _OUTSIDE | _MAYBE
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Parts of an article that may be short.
_PARTS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th caption blockquote pre figcaption".split())
# Tags that are never the whole article: text parts, and what groups them.
_INNER = _PARTS | frozenset("ul ol dl table thead tbody tfoot tr figure details summary hgroup center address section".split())
_SAME_CLOSES = frozenset("li dt dd tr td th".split())

# Words for readers' comments, for other parts beside the article, and those that may stand with them in a name.
_READERS = frozenset("comment comments reply replies respond disqus".split())
_BESIDE = _READERS | frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal cookie cookies consent gdpr notice alert nav navbar "
    "navigation menu submenu breadcrumb breadcrumbs sidebar aside widget widgets related recommended share sharing social footer header masthead "
    "newsletter subscribe subscription signup login search pagination pager toolbar complementary contentinfo dialog skip".split())
_WITH = frozenset(
    "box bar list wrapper wrap container section area block inner link links button buttons icon icons item items posts articles stories form field group panel "
    "slot unit zone text message info policy overlay site main top bottom left right global primary secondary mobile desktop sticky fixed google user reader "
    "readers follow us email to the".split())

_NAME = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_STOP = re.compile(r"""=\s*(["'])|>""")
_ATTRIBUTE = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
_RAW_END = {t: re.compile(rf"</{t}\b[^>]*>?", re.I) for t in _RAW}
_PUNCTUATION = re.compile(r"[.,;:!?、。，…]")
_FREE, _NAMED, _HIDDEN = range(3)  # parts of the article or around it; beside it unless they wrap it; beside it


def _tag_end(page: str, at: int) -> int:
    """The place of the `>` that ends a tag; quoted values may hold others. The page's length if none does."""
    while m := _STOP.search(page, at):
        if not m[1]:
            return m.start()
        close = page.find(m[1], m.end())
        at = close + 1 if close >= 0 else m.end()
    return len(page)


def _kind(tag: str, marks: str) -> int:
    """Whether a tag with these class names, id and role is beside the article."""
    if tag in _OUTSIDE:
        return _HIDDEN
    if tag not in ("html", "body", "main", "article"):
        for name in marks.split():
            parts = {p.lower() for p in _NAME_PARTS.findall(name)}
            if parts & _BESIDE and parts <= _BESIDE | _WITH:
                return _HIDDEN if parts & _READERS else _NAMED
    return _NAMED if tag in _MAYBE else _FREE


@dataclass
class _Paths:
    """The tag paths of a page as a tree. A path comes after those that it continues, so one pass in order passes
    values down, and one in reverse passes them up."""

    tags: list[str] = field(default_factory=lambda: [""])
    parents: list[int] = field(default_factory=lambda: [0])
    kinds: list[int] = field(default_factory=lambda: [_FREE])
    articles: list[int] = field(default_factory=lambda: [0])  # the outermost article or main tag of each path, if any
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # path, text, characters inside links
    _known: dict = field(default_factory=dict)

    def step(self, parent: int, tag: str, marks: str) -> int:
        path = self._known.get((parent, tag, marks))
        if path is None:
            path = self._known[parent, tag, marks] = len(self.tags)
            kind = _kind(tag, marks)
            self.tags.append(tag)
            self.parents.append(parent)
            self.kinds.append(_FREE if tag == "header" and kind == _NAMED and self.articles[parent] else kind)
            self.articles.append(self.articles[parent] or (path if tag in ("article", "main") else 0))
        return path


def _read(page: str) -> _Paths:
    """All blocks of text in page order with their paths."""
    out, path, pieces, links, in_link = _Paths(), [0], [], 0, False
    open_tags: Counter = Counter()

    def flush() -> None:
        nonlocal links
        text = " ".join(html.unescape("".join(pieces)).split()) if pieces else ""
        if text:
            out.blocks.append((path[-1], text, min(links, len(text))))
        pieces.clear()
        links = 0

    def close() -> None:
        open_tags[out.tags[path.pop()]] -= 1

    at, n = 0, len(page)
    while at < n:
        begin = page.find("<", at)
        begin = n if begin < 0 else begin
        if begin > at:
            pieces.append(page[at:begin])
            links += (begin - at) * in_link
        if begin == n:
            break
        if page.startswith(("<!", "<?"), begin):
            mark = "-->" if page.startswith("<!--", begin) else ">"
            end = page.find(mark, begin + 2)
            at = end + len(mark) if end >= 0 else n
            continue
        m = _NAME.match(page, begin)
        if not m:
            pieces.append("<")
            at = begin + 1
            continue
        tag, closing, end = m[1].lower(), page[begin + 1] == "/", _tag_end(page, m.end())
        at = end + 1
        if tag in _RAW:
            if not closing:
                m = _RAW_END[tag].search(page, at)
                at = m.end() if m else n
            continue
        if tag == "a":
            in_link = not closing
        if tag == "br":
            pieces.append(" ")
        if tag not in _BLOCKS:
            continue
        flush()
        if tag in _VOID:
            continue
        if closing:
            while open_tags[tag]:
                last = out.tags[path[-1]] == tag
                close()
                if last:
                    break
            continue
        while out.tags[path[-1]] == "p" or tag in _SAME_CLOSES and out.tags[path[-1]] == tag:
            close()
        marks = " ".join(a or b or c for a, b, c in _ATTRIBUTE.findall(page, m.end(), end)) if end - m.end() > 5 else ""
        path.append(out.step(path[-1], tag, marks))
        open_tags[tag] += 1
    flush()
    return out


def _visible(p: _Paths) -> list[tuple[int, str, int]]:
    """The blocks outside of parts that are beside the article."""
    size, marks = [0] * len(p.tags), [t in ("article", "main", "h1") for t in p.tags]
    for path, text, links in p.blocks:
        size[path] += len(text) - links
    for i in range(len(size) - 1, 0, -1):
        if p.kinds[i] != _HIDDEN:
            size[p.parents[i]] += size[i]
            marks[p.parents[i]] |= marks[i]

    def wraps(i: int) -> bool:
        return size[i] > WRAPPER * size[0] and (marks[i] or not marks[0])

    hidden = [False] * len(size)
    for i in range(1, len(size)):
        hidden[i] = hidden[p.parents[i]] or p.kinds[i] == _HIDDEN or p.kinds[i] == _NAMED and not wraps(i)
    return [b for b in p.blocks if not hidden[b[0]]]


def main_text(page: str | None, threshold: float = THRESHOLD) -> str:
    """The article's blocks joined by line ends; the empty text for a page without one."""
    p = _read(page or "")
    blocks = _visible(p)
    if not blocks:
        return ""
    sums: dict[int, list[int]] = {}
    for path, text, links in blocks:
        s = sums.setdefault(path, [0, 0, 0, 0])
        for k, v in enumerate((1, len(text), len(_PUNCTUATION.findall(text)), links)):
            s[k] += v
    ratio = {i: (chars / n) * (1 - links / chars) * math.log1p(points / n + 0.1) for i, (n, chars, points, links) in sums.items()}
    best = max(ratio, key=ratio.__getitem__)
    least = threshold * ratio[best]

    size = len(p.tags)
    near = [ratio.get(i, 0.0) for i in range(size)]  # the best ratio at and below each path
    for i in range(size - 1, 0, -1):
        near[p.parents[i]] = max(near[p.parents[i]], near[i])
    page_tags = ("", "html", "body")
    around = near[:]  # what short parts take over from; the page itself counts only for parts right below it
    holder = list(range(size))  # the part that holds the article with this path: an article or main tag, or else the nearest container
    for i in range(1, size):
        parent = p.parents[i]
        if p.tags[parent] not in page_tags:
            around[i] = max(near[i], INHERITED * around[parent])
        holder[i] = p.articles[i] or (holder[parent] if p.tags[i] in _INNER else i)

    # The body holds everything, so it counts only if the best path has no nearer holder.
    holders = {holder[i] for i, r in ratio.items() if r >= least}
    holders = {h for h in holders if p.tags[h] not in page_tags} | {holder[best]}
    inside = [i in holders for i in range(size)]
    for i in range(1, size):
        inside[i] = inside[i] or inside[p.parents[i]]
    keep = {i for i, r in ratio.items() if inside[i] or r >= least or p.tags[i] in _PARTS and INHERITED * around[p.parents[i]] >= least}
    return "\n".join(text for path, text, _ in blocks if path in keep)


def extract(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, the article's text and its length in code points.

    A NULL or empty page, or one without text, gives the empty text. Rows stored twice give two rows.
    Each page is read whole; only `page_id`, `url` and `html` are used.
    """
    ship_package(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            text = [main_text(x) for x in b.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                                             names=["page_id", "url", "text", "n_chars"])

    p = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return p.mapInArrow(run, "page_id long, url string, text string, n_chars long")
