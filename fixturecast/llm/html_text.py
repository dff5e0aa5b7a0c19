"""The main text of web pages by composite text density.

Text is dense where many characters stand under few tags and few of them are links. Every
node of a page gets such a density; the node whose children add up to the most is the main
text. The lowest density between the page's body and that node is the page's threshold: parts
elsewhere that reach it belong to the text as well. Menus, adverts and other parts that
their tag or class names as such are left out before anything is counted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
# Tags that hold no main text, those that hold none outside an article, and names of such parts in class, id or role.
UNWANTED = {
    "head", "script", "style", "noscript", "template", "nav", "footer", "aside", "form", "button", "select", "textarea", "iframe",
    "object", "svg", "canvas", "audio", "video", "dialog", "menu",
}
UNWANTED_OUTSIDE = {"header"}
NAMED = set(
    "ad ads advert adverts advertisement banner sponsored promo cookie cookies consent notice notices menu nav navbar navigation "
    "breadcrumb breadcrumbs sidebar footer comment comments disqus respond share sharing social related newsletter subscribe "
    "popup modal login search complementary contentinfo".split()
)
# An opening tag ends the open elements on the right, up to the nearest one of their kind.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "main", "#page"}
ARTICLE = {"article", "main"}


class Page(HTMLParser):
    """The nodes of a page in page order, without the unwanted ones, and the text that stands directly in each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.wanted, self.inside = ["#page"], [-1], [True], [False]
        self.open, self.texts = [0], []
        self.feed(html)
        self.close()

    def gap(self) -> None:
        self.texts.append((self.open[-1], " "))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.gap()
        if tag in VOID:
            return
        ends = ENDS.get(tag, set() if tag in INLINE else {"p"})
        for depth in range(len(self.open) - 1, 0, -1):
            own = self.tags[self.open[depth]]
            if own in ends:
                del self.open[depth:]
                break
            if own in HOLDS:
                break
        above = self.open[-1]
        inside = self.inside[above] or tag in ARTICLE
        names = {n for k, v in attrs if k in ("class", "id", "role") for n in re.split(r"[^a-z]+", (v or "").lower())}
        unwanted = tag in UNWANTED or (tag in UNWANTED_OUTSIDE and not inside) or (tag not in ("html", "body", *ARTICLE) and names & NAMED)
        self.open.append(len(self.tags))
        self.tags.append(tag)
        self.parents.append(above)
        self.wanted.append(self.wanted[above] and not unwanted)
        self.inside.append(inside)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[depth]] == tag:
                del self.open[depth:]
                break
        if tag not in INLINE:
            self.gap()

    def handle_data(self, data: str) -> None:
        if self.wanted[self.open[-1]]:
            self.texts.append((self.open[-1], data))


def densities(page: Page) -> list[float]:
    """The composite text density of every node."""
    n = len(page.tags)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.texts:
        chars[node] += len(text.strip())
    for node in range(n - 1, -1, -1):  # children come after their parent
        if page.tags[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        above = page.parents[node]
        if above >= 0 and page.wanted[node]:
            chars[above] += chars[node]
            link_chars[above] += link_chars[node]
            tags[above] += tags[node] + 1
            link_tags[above] += link_tags[node]
    links = link_chars[0] / max(1, chars[0])
    out = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags):
        if not c:
            out.append(0.0)
            continue
        base = math.log(c / max(1, c - lc) * lc + links * c + math.e)
        ratio = c / max(1, lc) * max(1, t) / max(1, lt)
        out.append(c / max(1, t) * math.log(max(1.0, ratio)) / math.log(max(base, 1.0) + 1))
    return out


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, white space as single spaces; empty if there is none."""
    if not html:
        return ""
    page = Page(html)
    density = densities(page)
    n = len(density)
    sums, last = [0.0] * n, list(range(n))
    for node in range(n - 1, 0, -1):
        above = page.parents[node]
        last[above] = max(last[above], last[node])
        if page.wanted[node]:
            sums[above] += density[node]
    best = max(range(n), key=lambda i: (sums[i], -i))
    path, node = [], best
    while node > 0:
        path.append(node)
        node = page.parents[node]
    # An article is whole: its heading and its last lines belong to it, however thin they are.
    best = next((i for i in path if page.tags[i] in ARTICLE), best)
    threshold = min((density[i] for i in path), default=0.0)
    chosen = [False] * n
    for node in range(n):
        above = page.parents[node]
        block = page.tags[node] not in ("#page", "html", "body") and page.tags[node] not in INLINE
        beside = not page.inside[best] and block and threshold > 0 and density[node] >= threshold and not node <= best <= last[node]
        chosen[node] = node == best or beside or (above >= 0 and chosen[above])
    # Gaps are kept wherever they stand: they only part blocks.
    return " ".join("".join(text for node, text in page.texts if text == " " or chosen[node]).split())


def extract(html: Column | str) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text."""

    @arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(h.as_py()) for h in batch], pa.string())

    return extracted(html)
