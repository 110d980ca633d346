"""The main text of a web page, found by the distribution of text over its lines.

Markup is stripped so that every block element becomes a line. Lines of menus,
headers, footers, sidebars, notices, adverts, forms and comments are emptied
and leave a gap. The text lengths are then summed over a sliding window of
lines: where the sum rises from zero is a surge point, where it falls back to
zero a dive point. The lines between the two are kept, short ones included. On
a page with an ``article`` or ``main`` element only text inside it counts, with a
headline right before it.
On other pages link text has none, and a stretch counts if it lies in the same
element as the longest one or holds a good part of that one's text.

A null or empty page, or one without text, gives an empty text.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW = 3
LEAST_SHARE = 0.2

# Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer"
    " form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table td th tr ul".split()
)
# Elements whose text is not writing.
CODE = frozenset("button head iframe noscript object option script select style svg template textarea title".split())
# Elements that hold no main text as a rule.
BOILERPLATE = frozenset("aside footer form header menu nav".split())
# Elements that a head may hold; anything else ends it.
HEAD = frozenset("base link meta noscript script style template title".split())
# Elements that hold one paragraph, and so lie in what contains the text.
PARAGRAPHS = frozenset("blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Words in a class, id or role that mark boilerplate, unless they tell of a layout as in ``no-sidebar``.
MARKS = re.compile(
    r"(?<![^\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|disqus|footer|header|menu"
    r"|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar"
    r"|widget)(?![^\s_-])",
    re.IGNORECASE,
)
# Sections written by readers, which can be longer than the article.
READERS = re.compile(r"(?<!\S)(?:comments?(?:[_-](?:area|list|section))?|disqus_thread|replies)(?!\S)", re.IGNORECASE)


class _Element(NamedTuple):
    tag: str
    parent: int
    inside: bool  # in an article or main element
    code: bool  # in an element of CODE
    drops: bool  # looks like boilerplate
    readers: bool  # in a section of READERS


class _Page(HTMLParser):
    """The elements of a page, and its lines: element, text, length outside links. A text of None is a gap."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", 0, False, False, False, False)]
        self.lines: list[tuple[int, str | None, int]] = []
        self.open = [0]
        # Places in ``open`` by tag, and of all blocks, so that no end tag searches through open elements.
        self.places: dict[str, list[int]] = {}
        self.blocks = [0]
        self.text: list[str] = []
        self.linked = 0
        self.links = 0
        self.open_comment = 0  # length of the rest of the page known to end no comment

    def parse_comment(self, i: int, report: bool = True) -> int:
        """The end of the comment at ``i``, or -1; the rest of a page is searched in vain only once."""
        rest = len(self.rawdata) - i
        end = -1 if rest <= self.open_comment else super().parse_comment(i, report)
        if end < 0:
            self.open_comment = max(self.open_comment, rest)
        return end

    def end_line(self) -> None:
        line = " ".join("".join(self.text).split())
        if line:
            self.lines.append((self.open[-1], line, max(0, len(line) - self.linked)))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD:
            self.end_head(tag == "body")
        if tag == "br":
            self.text.append("\n")
        if tag in BLOCKS:
            self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option"):
            self.close_open(tag)
        above = self.elements[self.open[-1]]
        names = [value for name, value in attrs if name in ("class", "id", "role") and value]
        main = tag in ("article", "main")
        # The header of an article holds its headline.
        marks = (m[0].lower() for value in names for m in MARKS.finditer(value))
        marked = not main and tag not in ("html", "body") and any(not (above.inside and m == "header") for m in marks)
        drops = marked or tag in CODE or (tag in BOILERPLATE and not (tag == "header" and above.inside))
        if drops:
            self.end_line()
        readers = above.readers or (marked and any(map(READERS.search, names)))
        self.elements.append(_Element(tag, self.open[-1], above.inside or main, above.code or tag in CODE, drops, readers))
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.blocks.append(len(self.open))
        self.open.append(len(self.elements) - 1)
        if drops:
            self.lines.append((self.open[-1], None, 0))
        self.links += tag == "a"

    def end_head(self, always: bool) -> None:
        """A head without an end tag ends where the body begins."""
        tags = [self.elements[i].tag for i in self.open[1:4]] if always else [self.elements[self.open[-1]].tag]
        if "head" in tags:
            self.close_from(self.places["head"][0])

    def close_from(self, k: int) -> None:
        if any(self.elements[i].drops for i in self.open[k:]):
            self.end_line()
        for i in self.open[k:]:
            self.places[self.elements[i].tag].pop()
            self.links -= self.elements[i].tag == "a"
        del self.open[k:]
        while self.blocks[-1] >= k:
            self.blocks.pop()

    def close_open(self, tag: str) -> None:
        """An element of this kind ends where the next one begins."""
        places = self.places.get(tag)
        if places and places[-1] >= self.blocks[-1]:
            self.close_from(places[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if places := self.places.get(tag):
            self.close_from(places[-1])

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head(False)
        if not self.elements[self.open[-1]].code:
            self.text.append(data)
            self.linked += len(data.strip()) if self.links > 0 else 0

    def dropped(self) -> list[bool]:
        """Which elements lie in boilerplate. What holds the article, or most of the page's text, is none."""
        sizes = [0] * len(self.elements)
        for i, _, length in self.lines:
            sizes[i] += length
        for i in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[i].parent] += sizes[i]
        mains = [i for i, e in enumerate(self.elements) if e.tag in ("article", "main") and sizes[i] and not e.readers]
        holder = max(mains, key=sizes.__getitem__, default=0)
        holders = {holder}
        while holder:
            holder = self.elements[holder].parent
            holders.add(holder)
        out = [False]
        for i, e in enumerate(self.elements[1:], 1):
            most = 2 * sizes[i] > sizes[0] and not e.readers
            out.append(out[e.parent] or e.code or (e.drops and i not in holders and not most))
        return out

    def container(self, held: list[int]) -> list[bool]:
        """Which elements lie in the innermost one, other than a single paragraph, that holds all of ``held``."""
        counts = [0] * len(self.elements)
        for i in held:
            counts[i] += 1
        for i in range(len(counts) - 1, 0, -1):
            counts[self.elements[i].parent] += counts[i]
        blocks = BLOCKS - PARAGRAPHS
        holder = max((i for i, e in enumerate(self.elements) if counts[i] == len(held) and e.tag in blocks), default=0)
        within = [holder == 0]
        for i, e in enumerate(self.elements[1:], 1):
            within.append(i == holder or within[e.parent])
        return within


def _stretches(lengths: list[int]) -> list[tuple[int, int]]:
    """(surge, dive) of each stretch whose sums over WINDOW lines stay above zero."""
    found: list[list[int]] = []
    for i, length in enumerate(lengths):
        if length:
            if found and i - found[-1][1] < WINDOW:
                found[-1][1] = i + 1
            else:
                found.append([i, i + 1])
    return [(a, b) for a, b in found]


def _main_text(html: str | None) -> str:
    page = _Page()
    # After the last ">" no tag ends, so that part is text; the parser would look for the end of each tag in it.
    html = html or ""
    end = html.rfind(">") + 1
    page.feed(html[:end])
    page.close()
    page.handle_data(unescape(html[end:]))
    page.end_line()
    dropped = page.dropped()
    lines: list[tuple[int, str, int]] = []
    for i, text, length in page.lines:
        if text is None:
            lines += [(i, "", 0)] * (WINDOW if dropped[i] and not dropped[page.elements[i].parent] else 0)
        elif not dropped[i]:
            lines.append((i, text, length))
    inside = [bool(text) and page.elements[i].inside for i, text, _ in lines]
    if any(inside):
        first = inside.index(True)
        if first and lines[first - 1][1] and page.elements[lines[first - 1][0]].tag == "h1":
            inside[first - 1] = True  # the headline right before the article
        lines = [(i, text if x else "", length) for (i, text, length), x in zip(lines, inside, strict=True)]
        kept = _stretches([len(text) if x else 0 for (_, text, _), x in zip(lines, inside, strict=True)])
    else:
        lengths = [length for _, _, length in lines]
        kept = _stretches(lengths)
        sums = [sum(lengths[a:b]) for a, b in kept]
        if kept:
            a, b = kept[sums.index(max(sums))]
            within = page.container([i for i, text, _ in lines[a:b] if text])
            beside = [any(text and within[i] for i, text, _ in lines[a:b]) for a, b in kept]
            kept = [k for k, size, x in zip(kept, sums, beside, strict=True) if x or size >= LEAST_SHARE * max(sums)]
    return "\n".join(text for a, b in kept for _, text, _ in lines[a:b] if text)


def main_text(html: Column) -> Column:
    """The main text of a page: its blocks in page order, one a line, with single spaces."""
    return F.udf(_main_text, "string")(html)
