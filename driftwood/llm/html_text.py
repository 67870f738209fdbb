"""Main text of web pages by a minimum cut.

A page is read as a row of text blocks.  A linear classifier says for each
block how likely it is content; its log odds become the capacity between the
block and one of two terminals.  Blocks that follow each other, and the nearest
ones under one parent, are tied by edges that are stronger the closer they are
in the document tree.  The minimum cut, found by maximum flow, is the labelling
that pays least for doubted blocks and severed ties together.
"""

from __future__ import annotations

import math
import re
from collections import deque
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text a reader never sees as text.
UNSEEN = set("script style noscript template head title svg canvas iframe object select option textarea button".split())
#: Elements that can stand in a head; others end it, as its end tag may be left out.
IN_HEAD = set("base basefont bgsound link meta noframes noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup html hr li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that end an open paragraph or item of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Log odds of content that an element around a block adds.
AROUND = {
    "nav": -6.0, "footer": -6.0, "aside": -6.0, "menu": -6.0, "dialog": -6.0, "search": -6.0, "header": -3.0,
    "article": 3.0, "main": 2.0, "p": 0.5, "pre": 0.5, "blockquote": 0.5,
}
#: Log odds that a form adds, unless it holds parts of a page or many words per field: some sites wrap whole pages in one.
IN_FORM = -6.0
PAGE_PARTS = set("article main nav header footer aside".split())
WORDS_PER_FIELD = 50
FIELDS = set("input select textarea button".split())
#: Elements nested deeper than this are read as neighbours, as browsers do.
DEEPEST = 512
#: Words in class, id or role that speak against content, and for it.
AGAINST = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|"
    r"subscribe|signup|login|nav\w*|menu\w*|breadcrumbs?|sidebar|side|aside|widget|related|recommended|share|social|tags?|"
    r"footer|header|masthead|copyright|legal|comments?|commentlist|replies|reply|respond|disqus|pagination|pager|toolbar|"
    r"complementary|contentinfo|navigation|dialog|search|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
FOR = re.compile(r"(?:^|[\s_-])(?:article|blog|content|post|entry|story|main|body|text)(?:$|[\s_-])", re.IGNORECASE)
#: Names that tell what stands in or beside an element, not what it is.
LAYOUT = re.compile(r"(?<![^\s_-])(?:(?:has|no|with|without)[_-]|content-sidebar)\S*", re.IGNORECASE)
#: Strength of the tie between blocks with the same parent; each step up the tree weakens it.
TIE = 1.5
UNIT = 1000  # flow is counted in thousandths


class _Blocks(HTMLParser):
    """Collects ``(text, log odds, path)`` for every block with visible text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, float]] = []  # element, number, log odds from it
        self.lasting: dict[int, float] = {}  # by number, odds that hold for elements of the same kind inside too
        self.blocks: list[tuple[str, float, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.unseen = self.links = self.linked = self.number = 0
        self.form = -1  # number of the open form
        self.forms: list[dict] = []
        self.in_form: list[int] = []  # by block

    def end_head(self, within: bool = False) -> None:
        """Leave an open head, if nothing is open in it or else if ``within``."""
        at = next((i for i, (tag, *_) in enumerate(self.open) if tag == "head"), None)
        if at is not None and (within or at == len(self.open) - 1):
            self.leave(at)

    def handle_starttag(self, tag, attrs):
        if self.unseen and tag not in IN_HEAD:
            self.end_head(within=tag == "body")
        if tag in BLOCKS:
            self.end_block()
            inner = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in BLOCKS), None)
            if inner is not None and self.open[inner][0] in CLOSES.get(tag, {"p"}) | {"p"}:
                self.leave(inner)
        elif tag == "br":
            self.text.append(" ")
        if tag == "form" and self.form < 0:
            self.form = len(self.forms)
            self.forms.append({"fields": 0, "words": 0, "page": False})
        elif self.form >= 0:
            self.forms[self.form]["fields"] += tag in FIELDS and ("type", "hidden") not in attrs
            self.forms[self.form]["page"] |= tag in PAGE_PARTS
        if tag in VOID:
            return
        if len(self.open) >= DEEPEST:
            self.leave(DEEPEST - 1)
        if tag in ("html", "body"):
            attrs = []  # what marks the whole page tells no block from another
        hints = LAYOUT.sub("", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")))
        odds = AROUND.get(tag, 0.0) - 5.0 * bool(AGAINST.search(hints)) + 1.0 * bool(FOR.search(hints))
        if any(k == "hidden" or k == "style" and "display:none" in (v or "").replace(" ", "") for k, v in attrs):
            odds -= 10.0
        self.number += 1
        # A list of names such as "post tag-birds" may be that of an article, so it marks nothing further in.
        mixed = any(FOR.search(name) and not AGAINST.search(name) for name in hints.split())
        around = self.lasting.get(next((n for t, n, _ in reversed(self.open) if t == tag), 0), math.inf)
        if around < math.inf or odds < AROUND.get(tag, 0.0) - 5.0 * mixed:
            odds = self.lasting[self.number] = min(odds, around)
        self.open.append((tag, self.number, odds))
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.leave(i)
                break
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                break  # a stray end tag doesn't close the block around it

    def leave(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.unseen -= tag in UNSEEN
            self.links -= tag == "a"
            if tag == "form":
                self.form = -1
        del self.open[at:]

    def handle_data(self, data):
        if self.unseen and data.strip():
            self.end_head()
        if not self.unseen:
            self.text.append(data)
            self.linked += len(data) * bool(self.links)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            share = min(1.0, self.linked / len(text))
            odds = -1.0 - 4.0 * share + 0.6 * math.log1p(text.count(" ")) + 0.5 * bool(re.search(r"[.!?…。]", text))
            kinds = {tag: value for tag, _, value in self.open}  # an element counts once, however deep it is nested
            odds += sum(kinds.values()) + 2.0 * bool(kinds.keys() & {"h1", "h2", "h3"})
            self.blocks.append((text, odds, tuple(n for tag, n, _ in self.open if tag in BLOCKS)))
            self.in_form.append(self.form)
            if self.form >= 0:
                self.forms[self.form]["words"] += text.count(" ") + 1
        self.text, self.linked = [], 0


    def odds(self) -> list[float]:
        """Log odds of every block, with those of the form around it."""
        against = [not f["page"] and f["words"] < WORDS_PER_FIELD * max(f["fields"], 1) for f in self.forms]
        return [odds + IN_FORM * (form >= 0 and against[form]) for (_, odds, _), form in zip(self.blocks, self.in_form)]


def steps_apart(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Steps up from two blocks to the nearest element around both."""
    shared = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return max(len(a), len(b)) - shared


def content_side(odds: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Minimum cut between a content terminal and a boilerplate terminal, by blocking flows."""
    source, sink = len(odds), len(odds) + 1
    room: list[dict[int, int]] = [{} for _ in range(sink + 1)]
    for i, value in enumerate(odds):
        a, b = (source, i) if value > 0 else (i, sink)
        room[a][b] = room[a].get(b, 0) + int(abs(value) * UNIT)
        room[b].setdefault(a, 0)
    for a, b, value in ties:
        room[a][b] = room[a].get(b, 0) + int(value * UNIT)
        room[b][a] = room[b].get(a, 0) + int(value * UNIT)
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            a = queue.popleft()
            for b, left in room[a].items():
                if left and b not in level:
                    level[b] = level[a] + 1
                    queue.append(b)
        if sink not in level:
            return [i in level for i in range(len(odds))]
        ways = [iter(list(r)) for r in room]
        path = [source]
        while path:
            if path[-1] == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] += flow
                path = [source]
                ways[source] = iter([b for b in room[source] if room[source][b]])
                continue
            a = path[-1]
            for b in ways[a]:
                if room[a][b] and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                level[a] = -1
                path.pop()


def main_text(html: str | None) -> str:
    """Content blocks of a page in page order, one per line; "" for a null or empty page.

    Character references are decoded and white space within a block becomes
    one space.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    blocks = parser.blocks
    ties, last = [], {}
    for i, (_, _, path) in enumerate(blocks):
        near = {i - 1} if i else set()
        if path[:-1] in last:
            near.add(last[path[:-1]])
        last[path[:-1]] = i
        ties += [(j, i, TIE / steps_apart(blocks[j][2], path) ** 2 if blocks[j][2] != path else TIE) for j in near]
    kept = content_side(parser.odds(), ties)
    return "\n".join(text for (text, _, _), content in zip(blocks, kept) if content)


def extract(html: Column) -> Column:
    """Main text of every whole page."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    return run(html)
