"""Extract the main text of web pages by composite text density.

Every block of a page has a density: its characters for each tag, adjusted by how
much of them is link text. The subtree whose children have the largest sum of
densities holds the article. The lowest density on the way from it to the page's body
is the threshold by which further parts beside that way count as content. Headings are
short and go with what they head.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_RAW = frozenset("script style noscript template iframe svg math title textarea object canvas".split())
_BOILERPLATE = _RAW | frozenset("head nav footer aside button select menu dialog fieldset".split())
_INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp
    small span strike strong sub sup time tt u var wbr img br input link meta area source track embed param
    picture video audio nobr""".split())
_VOID = frozenset("hr col base".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Words in a class, id or role that mark parts around an article.
_MARKS = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar
    menu nav navbar navigation breadcrumb breadcrumbs footer comment comments reply replies disqus respond cookie cookies
    consent notice notices notification alert popup modal overlay share sharing social related recommended newsletter
    subscribe subscription widget toolbar pagination pager contentinfo complementary search login signup""".split())
#: Words that only say what shape or place a marked part has. A name with any other word, such as ``social-history``, marks nothing.
_SHAPES = frozenset("""area bar block body bottom box btn button buttons column container content div field footer form global group header
    icon icons inline inner item items label large left link links list main mobile outer page panel post posts right row section
    site slot small text thread title top unit wrap wrapper zone""".split())
#: Those of the marks whose parts may hold more text than the article.
_REPLIES = frozenset("comment comments reply replies disqus respond".split())
_CLOSES = {"li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dd": {"dd", "dt"},
           "dt": {"dd", "dt"}, "option": {"option"}}
_OPEN = re.compile(r"<(?:(!--)|[!?]|(/?)([a-zA-Z][^\s/>]*))")
_TAG_END = re.compile(r"""[^"'>]*(?:(?:"[^"]*"|'[^']*')[^"'>]*)*+>""")
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")


def _marks(tag: str, attributes: str) -> set[str]:
    """The marks among the names in an element's class, id and role. A heading's id is a link target made from its text."""
    found = set()
    for attribute, *values in _NAMES.findall(attributes):
        if tag in _HEADINGS and attribute.lower() == "id":
            continue
        for name in "".join(values).lower().split():
            words = set(_WORD.findall(name))
            if words <= _MARKS | _SHAPES:
                found |= words & _MARKS
    return found


class _Page:
    """The block elements of a page outside boilerplate, in page order, with their texts."""

    def __init__(self, html: str):
        self.tags, self.parent, self.end = ["body"], [-1], [0]
        self.chars, self.linked, self.links = [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.buffer: list[str] = []
        self.stack: list[tuple[str, int]] = [("body", 0)]  # the element's name and its node, -1 inside boilerplate
        self.link = 0  # depth of the stack at which a link opened
        self.marked: dict[int, bool] = {}  # forms and elements with a mark, and whether it is one of replies
        self.replies: set[int] = set()  # articles that are replies
        self._read(html)
        self._flush()
        while self.stack:
            self._pop()
        self.dropped = self._around_article() if self.marked else [False] * len(self.tags)
        self.blocks = [(k, text) for k, text in self.blocks if not self.dropped[k]]

    def _flush(self) -> None:
        text = " ".join(unescape("".join(self.buffer)).split())
        self.buffer.clear()
        if text:
            self.blocks.append((self.stack[-1][1], text))

    def _text(self, text: str) -> None:
        node = self.stack[-1][1]
        if node >= 0 and text:
            self.buffer.append(text)
            n = len(text) - text.count(" ")
            self.chars[node] += n
            if self.link:
                self.linked[node] += n

    def _pop(self) -> None:
        _, node = self.stack.pop()
        if node >= 0:
            self.end[node] = len(self.tags)
        if len(self.stack) < self.link:
            self.link = 0

    def _push(self, tag: str, attributes: str) -> None:
        self._flush()
        while len(self.stack) > 1 and (self.stack[-1][0] == "p" or self.stack[-1][0] in _CLOSES.get(tag, ())):
            self._pop()
        around = self.stack[-1][1]
        drop = around < 0 or tag in _BOILERPLATE or tag == "header" and not any(t == "article" for t, _ in self.stack)
        if not drop:
            marks = _marks(tag, attributes)
            replies = not _REPLIES.isdisjoint(marks)
            if tag in ("main", "article"):
                if replies:
                    self.replies.add(len(self.tags))
            elif tag == "form" or marks:
                self.marked[len(self.tags)] = replies
        self.stack.append((tag, -1 if drop else len(self.tags)))
        if not drop:
            for column, value in ((self.tags, tag), (self.parent, around), (self.end, 0), (self.chars, 0),
                                  (self.linked, 0), (self.links, 0)):
                column.append(value)

    def _around_article(self) -> list[bool]:
        """Whether each node is in a marked element that holds neither the article nor most of its text outside links.

        On a page without an article or main element, the text is the whole page's. The innermost
        elements are judged first, and what they drop no longer counts.
        """
        n = len(self.tags)
        mark, depth, size = [0] * n, [0] * n, [0] * n  # the nearest marked element, the number around, text below
        kept = {k: 0 for k in (0, *self.marked)}  # text that is left in each marked element
        titled = set()
        for k in range(n):
            above = max(self.parent[k], 0)
            mark[k], depth[k] = (k, depth[above] + 1) if k in self.marked else (mark[above], depth[above])
            size[k] = self.chars[k] - self.linked[k]
            kept[mark[k]] += size[k]
            if self.tags[k] == "h1":
                titled.add(mark[k])
        for k in range(n - 1, 0, -1):
            size[self.parent[k]] += size[k]
        article = min((k for k in range(1, n) if self.tags[k] in ("article", "main") and k not in self.replies),
                      key=lambda k: (depth[k], -size[k]), default=0)
        holders, k = set(), mark[article]
        while k:
            holders.add(k)
            k = mark[self.parent[k]]
        total, drop = size[article], set()
        levels: dict[int, list[int]] = {}
        for k in self.marked:
            if article < k < self.end[article]:
                levels.setdefault(depth[k], []).append(k)
            elif k not in holders:
                drop.add(k)
        for level in sorted(levels, reverse=True):
            titled |= {mark[self.parent[k]] for k in levels[level] if k in titled}
            replies = {k for k in levels[level] if self.marked[k] and k not in titled}
            total -= sum(kept[k] for k in replies)
            small = {k for k in levels[level] if k not in replies and 2 * kept[k] <= total}
            total -= sum(kept[k] for k in small)
            drop |= replies | small
            for k in levels[level]:
                if k not in drop:
                    kept[mark[self.parent[k]]] += kept[k]
        dropped = [False] * n
        for k in range(1, n):
            dropped[k] = k in drop or dropped[self.parent[k]]
        return dropped

    def _read(self, html: str) -> None:
        at, size = 0, len(html)
        while at < size:
            found = _OPEN.search(html, at)
            if not found:
                break
            self._text(html[at:found.start()])
            comment, closing, tag = found.groups()
            if comment:
                end = html.find("-->", found.end())
                at = size if end < 0 else end + 3
                continue
            end = _TAG_END.match(html, found.end()) if tag else None
            at = end.end() if end else html.find(">", found.end()) + 1 or size
            if not tag:
                continue
            tag = tag.lower()
            if tag in _INLINE:
                if tag == "br":
                    self._text(" ")
                elif tag == "a":
                    self.link = 0 if closing else len(self.stack)
                    if not closing and self.stack[-1][1] >= 0:
                        self.links[self.stack[-1][1]] += 1
            elif closing:
                depth = next((k for k in range(len(self.stack) - 1, 0, -1) if self.stack[k][0] == tag), 0)
                if depth:
                    self._flush()
                    while len(self.stack) > depth:
                        self._pop()
            elif tag in _RAW:
                close = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
                at = html.find(">", close.start()) + 1 or size if close else size
                self._text(" ")
            elif tag in _VOID:
                self._flush()
            elif tag not in ("html", "body"):
                self._push(tag, html[found.end():at])
        else:
            return
        self._text(html[at:])


def _densities(page: _Page) -> list[float]:
    """Composite text density of each node; zero counts in a ratio are taken as one."""
    n = len(page.tags)
    chars, linked, links = ([0 if out else x for x, out in zip(column, page.dropped)]
                            for column in (page.chars, page.linked, page.links))
    tags = [0 if out else 1 + x for x, out in zip(page.links, page.dropped)]
    for k in range(n - 1, 0, -1):
        for column in (chars, linked, links, tags):
            column[page.parent[k]] += column[k]
    total, share = chars[0] or 1, linked[0]
    out = []
    for c, lc, lt, t in zip(chars, linked, links, tags):
        if not c:
            out.append(0.0)
            continue
        base = math.log(c / max(c - lc, 1) * lc + share / total * c + math.e)
        out.append(c / t * math.log(c / max(lc, 1) * t / max(lt, 1) + 1) / max(math.log(base + 1), 0.1))
    return out


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one for each line; empty if the page has none."""
    page = _Page(html or "")
    density = _densities(page)
    sums = [0.0] * len(density)
    for k in range(1, len(density)):
        sums[page.parent[k]] += density[k]

    def widened(node: int) -> int:
        """The outermost article or main element around a node, if there is one."""
        found, k = node, node
        while k > 0:
            found, k = (k if page.tags[k] in ("article", "main") else found), page.parent[k]
        return found

    best = max(range(len(sums)), key=lambda k: (sums[k], -k))
    path, k = [], best
    while k >= 0:
        path.append(k)
        k = page.parent[k]
    threshold = min(density[k] for k in path)
    chosen = widened(best)
    parts = [(chosen, page.end[chosen])]
    if page.tags[chosen] not in ("article", "main"):
        way, headed = set(path), {}  # for each element on the way: whether the part after the current one is content
        for k in range(len(density) - 1, 0, -1):
            around = page.parent[k]
            if around not in way or around == chosen:
                continue
            heading = page.tags[k] in _HEADINGS
            content = k in way or density[k] >= threshold or heading and (page.tags[k] == "h1" or headed.get(around, False))
            if content and k not in way:
                parts.append((k, page.end[k]))
            headed[around] = content
    inside = {k for a, b in parts for k in range(a, b)}
    return "\n".join(text for node, text in page.blocks if node in inside)


def extracted_text(html_col: str = "html") -> Column:
    """Main text of each whole page; null and pages without text give an empty string."""
    return F.pandas_udf(lambda pages: pd.Series([main_text(p) for p in pages], dtype=object), "string")(F.col(html_col))
