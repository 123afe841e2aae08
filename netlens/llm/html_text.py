"""Main text of web pages from parser events and text-to-tag ratios.

The page streams through the standard library's HTML parser. Every block of
text becomes a line with the number of characters for each tag in it. Smoothed
over neighbouring lines, this ratio is high in articles and low in menus and
link lists; a threshold between the two clusters marks the content. The region
around the marked text is then taken whole, so its headings and short
paragraphs stay, without forms, sidebars and other parts beside the content. As
pages are also wrapped whole in such elements, these are left out only once it
is known that the text isn't in them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that begin a new block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
#: Elements that an end tag of a paragraph or an inline element doesn't close.
SCOPES = BLOCKS - {"p", "li", "dd", "dt", "tr"} | {"td", "th"}
#: What one start tag closes by itself.
CLOSES = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements whose text is never content.
NEVER = set("audio button canvas iframe input label object script select style svg template textarea title video".split())
#: Elements that stand beside the content, and others that hold it only if they wrap the page.
BESIDE = set("aside dialog footer menu nav".split())
SKIPPED = BESIDE | {"form", "head", "noscript"}
ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "form", "menu", "menubar", "navigation", "search"}
#: Words in class names and ids of parts that aren't content.
MARKS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal nav navbar "
    "navigation newsletter notice popup promo promoted reactions related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe subscription widget".split()
)
#: Those of them for parts that can be longer than the content.
THREADS = set("comment comments disqus reactions related replies reply respond".split())
#: Whole class names of parts inside an article that don't belong to it. A single word in a name says nothing there.
PARTS = set(
    "ad ads advert advertisement adverts breadcrumb breadcrumbs comment comments comment-list comments-area comments-section disqus newsletter "
    "newsletter-signup promo promoted reactions related-articles related-links related-posts related-stories replies respond share share-buttons "
    "sharing sidebar social social-share sponsored subscribe".split()
)
#: Ids that do so; most ids inside an article are made from its headings.
PART_IDS = set("comments disqus_thread related-posts respond sidebar".split())
REGIONS = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold a single block of text.
TEXTS = set("address blockquote figcaption h1 h2 h3 h4 h5 h6 pre".split())
#: A tag that the end of a cut-off page leaves open.
_OPEN_TAG = re.compile(r"<[/!?A-Za-z][^<>]*\Z")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Lines over which the ratio is smoothed: standard deviation of the Gaussian.
SIGMA = 1.5
#: Characters for each tag that only running text has.
PROSE = 20
#: How many times the other text a part beside the content must hold to be the content.
NEARLY_ALL = 10


class _Lines(HTMLParser):
    """Collects blocks of text with their enclosing elements and tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[list[tuple[str, int]], int, tuple[int, ...]]] = []  # pieces with their skipped element, tags, enclosing elements
        self.linked: list[bool] = []  # whether a block is nothing but links
        self.plain = False  # whether the block that is being read has text outside links
        self.kinds: list[str] = []  # of numbered elements
        self.parents: list[int] = []
        self.skipped: dict[int, tuple[int, int]] = {}  # the next one around it, and how many times the other text it must hold to stay
        self.open: list[tuple[str, int, int, bool]] = []  # tag, number, innermost skipped element, whether never content
        self.text: list[tuple[str, int]] = []
        self.tags = 0

    def flush(self) -> None:
        if self.text:
            self.blocks.append((self.text, self.tags, tuple(n for _, n, _, _ in self.open if n >= 0)))
            self.linked.append(not self.plain)
            self.text, self.tags, self.plain = [], 0, False

    def lines(self, dropped: set[int]) -> list[tuple[str, float, tuple[int, ...], bool]]:
        """(text, ratio, enclosing elements, whether only links) of all blocks, without the text of ``dropped`` elements."""
        out, tags = [], 0
        for (pieces, more, inside), linked in zip(self.blocks, self.linked):
            tags += more
            text = " ".join("".join([t for t, skipped in pieces if skipped not in dropped]).split())
            if text:
                out.append((text, len(text) / max(1, tags), inside, linked))
                tags = 0
        return out

    def _skips(self, tag: str, attrs: dict[str, str | None]) -> int:
        """0 for what may be content, else how many times the other text it must hold to be."""
        if tag in ("html", "body"):
            return 0
        if tag in SKIPPED or "hidden" in attrs or attrs.get("role") in ROLES or attrs.get("aria-hidden") == "true":
            return NEARLY_ALL if tag in BESIDE else 1
        if tag == "header" and not any(t in REGIONS for t, *_ in self.open):
            return 1
        if tag in REGIONS and not any(t == "article" for t, *_ in self.open):
            return 0
        if tag not in BLOCKS or tag in HEADINGS:
            return 0
        classes, own_id = attrs.get("class") or "", attrs.get("id") or ""
        names = f"{classes} {own_id}"
        if any(t in REGIONS for t, *_ in self.open):
            names = " ".join(PARTS.intersection(classes.lower().split()) | PART_IDS.intersection([own_id.lower()]))
        marks = MARKS.intersection(w.lower() for w in _NAME_WORDS.findall(names))
        return NEARLY_ALL if marks & THREADS else int(bool(marks))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if self.open and self.open[-1][0] == "p":
                self.open.pop()
        self.tags += 1
        if tag in ("br", "td", "th"):
            self.text.append((" ", -1))
        if tag in VOID:
            return
        if tag in CLOSES:
            self._close(CLOSES[tag])
        _, _, around, never = self.open[-1] if self.open else ("", -1, -1, False)
        never = never or tag in NEVER
        least = 0 if never else self._skips(tag, dict(attrs))
        number = -1
        if tag in SCOPES or least:
            number = len(self.kinds)
            self.kinds.append(tag)
            self.parents.append(next((n for _, n, _, _ in reversed(self.open) if n >= 0), -1))
        if least:
            self.skipped[number] = around, least
            around = number
        self.open.append((tag, number, around, never))

    def _close(self, tags: set[str]) -> None:
        """Close the innermost of ``tags`` and all within, unless a scope lies between."""
        for i in reversed(range(len(self.open))):
            if self.open[i][0] in tags:
                del self.open[i:]
                return
            if self.open[i][0] in SCOPES and not tags & SCOPES - {"td", "th"}:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][3]):
            self.text.append((data, self.open[-1][2] if self.open else -1))
            if not self.plain and any(c.isalnum() for c in data):
                self.plain = not any(tag == "a" for tag, *_ in self.open)


def _content(ratios: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are content by themselves, and which are or stand next to some.

    The latter are running text or belong to the cluster of high smoothed
    ratios; the former have a high ratio of their own, too.
    """
    reach = int(3 * SIGMA)
    bell = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    weight = np.convolve(np.ones(len(ratios)), bell)[reach:-reach]
    smooth = np.log1p(np.convolve(ratios, bell)[reach:-reach] / weight)
    edge = smooth.mean()
    for _ in range(50):  # the middle between the means of both sides
        high = smooth >= edge
        if high.all():
            break
        last, edge = edge, (smooth[high].mean() + smooth[~high].mean()) / 2
        if edge == last:
            break
    high = smooth >= edge
    own = high & (np.log1p(ratios) >= edge) | (ratios >= PROSE)
    return own if own.any() else high, high | own


def _beside(parser: _Lines) -> set[int]:
    """The skipped elements that stand beside the content, with all skipped ones in them.

    The others wrap it: they hold <main>, or more of the marked text than lies
    outside all skipped elements. Those around an article are tried first. Menus,
    comments and the like must hold nearly all of it, as running text, and no
    article or <main> may be elsewhere.
    """
    dropped = set(parser.skipped)
    if not dropped:
        return dropped
    lines = parser.lines(set())
    marked = _content(np.array([line[1] for line in lines]))[0] if lines else []
    filled = [block for block in parser.blocks if any(text.strip() for text, _ in block[0])]
    size, holds = dict.fromkeys(dropped, 0), dict.fromkeys(dropped, 0)
    found = []  # marked text: its length, the skipped elements around it, whether it is in a region
    prose = set()
    for (pieces, _, inside), (_, ratio, *_), content in zip(filled, lines, marked):
        regions = [n for n in inside if parser.kinds[n] in REGIONS]
        for text, skipped in pieces if content else ():
            around = set()
            while skipped >= 0:
                around.add(skipped)
                size[skipped] += len(text)
                holds[skipped] = max([holds[skipped], *(2 if parser.kinds[n] == "main" else 1 for n in regions if n > skipped)])
                skipped = parser.skipped[skipped][0]
            found.append((len(text), around, bool(regions)))
            if ratio >= PROSE:
                prose |= around
    while True:
        outside = [(n, region) for n, around, region in found if not around & dropped]
        left, free = sum(n for n, _ in outside), any(region for _, region in outside)
        fits = {}
        for n in dropped:
            around, least = parser.skipped[n]
            if size[n] and around not in dropped and (holds[n] == 2 or size[n] > least * left and (least == 1 or n in prose and not free)):
                fits[n] = (holds[n] if least == 1 or holds[n] == 2 else -1, size[n])
        if not fits:
            return dropped
        dropped.remove(max(fits, key=fits.get))


def main_text(html: str | None) -> str:
    """The blocks of a page's main region, joined by empty lines; empty if it has none."""
    parser = _Lines()
    parser.feed(_OPEN_TAG.sub("", html or ""))
    parser.close()
    parser.flush()
    lines = parser.lines(_beside(parser))
    if not lines:
        return ""
    marked, near = _content(np.array([line[1] for line in lines]))
    held: dict[int, int] = {}
    for (text, _, inside, _), content in zip(lines, marked):
        for number in inside if content else ():
            held[number] = held.get(number, 0) + len(text)
    regions = [n for n in held if parser.kinds[n] in REGIONS]
    if regions:  # the outermost of those with most of the marked text, and articles beside it
        best = max(regions, key=lambda n: (held[n], -n))
        beside = {n for n in regions if parser.kinds[n] == parser.kinds[best] == "article" and parser.parents[n] == parser.parents[best]}
        return "\n\n".join(text for text, _, inside, _ in lines if best in inside or not beside.isdisjoint(inside))
    return "\n\n".join(lines[i][0] for i in _without_region(parser, lines, marked, near, held))


def _without_region(parser: _Lines, lines: list[tuple], marked: np.ndarray, near: np.ndarray, held: dict[int, int]) -> list[int]:
    """The lines of the smallest element around all marked text, and from the title to there."""
    total = sum(len(line[0]) for line, content in zip(lines, marked) if content)
    best = max((n for n, size in held.items() if size == total), default=None)  # elements are numbered from outside
    if best is None or parser.kinds[best] in ("html", "body"):  # from the first to the last, and what shares an element with marked text
        at = np.flatnonzero(near)
        home = [next((n for n in reversed(inside) if parser.kinds[n] not in TEXTS), -1) for _, _, inside, _ in lines]
        homes = {h for h, content in zip(home, marked) if content}
        inner = {i for i in range(len(lines)) if at[0] <= i <= at[-1] or home[i] in homes and not lines[i][3]}
    else:
        inner = {i for i, line in enumerate(lines) if best in line[2]}
    first = min(inner)
    kinds = [{parser.kinds[n] for n in line[2]} for line in lines]
    if not any("h1" in kinds[i] for i in inner):
        titles = [i for i in range(first) if "h1" in kinds[i]] or [i for i in range(first) if "h2" in kinds[i]]
        inner.update(i for i in range(titles[-1] if titles else first, first) if not lines[i][3] or i == titles[-1])
    return sorted(inner)


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars.

    A null or empty page has an empty text. Pages of any length are read whole,
    and each of several rows that repeat gets its text.
    """

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    texts = pages.select("page_id", "url", F.pandas_udf(run, "string")("html").alias("text"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
