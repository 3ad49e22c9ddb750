"""The main text of web pages: their article without menus, adverts, comments and other surroundings.

A page is flattened into text blocks, the texts between block-level tags.
Each has its number of words and the share of them in links, those of the
blocks before and after it, and what its markup says about its place.  A
decision tree, trained on the small table of labelled blocks below, tells
article from surroundings; article blocks are joined in page order.

Odd input: a null or empty page has the text ''.  Unclosed tags, stray end tags
and markup inside scripts are read as browsers do.  Repeated rows are kept and
other columns ignored.
"""

from __future__ import annotations

import re
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that don't start a new block of text.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN = frozenset("""audio button canvas datalist head iframe math noscript object optgroup option script select style
svg template textarea title video""".split())
# Surroundings by element, and by words in class names and ids.
ASIDE = frozenset("nav aside footer dialog menu".split())
COMMENTS = frozenset("comment comments respond replies disqus".split())
SURROUNDINGS = frozenset("""ad ads adsense advert advertisement advertising banner breadcrumb breadcrumbs byline-share
consent cookie cookies footer gdpr login menu modal nav navbar navigation newsletter notice notification outbrain pager
pagination popup promo promoted recommended related share sharing sidebar signup social sponsor sponsored subscribe
taboola teaser toolbar widget widgets""".split())
ARTICLE = frozenset("article entry main post story".split())

# Where a block lies: in surroundings, in no telling element, or in an article.
OUTSIDE, UNTOLD, INSIDE = 0, 1, 2

# Blocks of made-up pages in page order, one page per line:
# place (o outside, u untold, i inside), words, linked words, and '+' for article text.
LABELLED_PAGES = """
o1/1 o1/1 o2/2 o1/1 o7/0 i8/0+ i60/0+ i4/0+ i35/2+ i1/0+ i90/0+ o9/1
o2/2 o3/3 o12/0 i5/0+ i1/0+ i3/0+ i25/0+ o4/4 o6/6 i40/1+ i2/2+ i18/0+ o30/0 o25/0 o8/4
i9/0+ i3/1+ i70/4+ i12/12+ i55/0+ i6/0+ o5/5 o40/0 o3/0 o60/0 o12/2
o1/1 o1/1 o1/1 i1/0+ o6/0
o1/1 o1/1 i10/0+ i3/3+ i5/0+ i2/2+ i4/0+ i1/1+ i2/0+ i30/0+ i8/8+ i3/0+ i3/0+ i6/6+ i20/0+ i2/0+ i5/5+ i4/0+ o3/3
i4/4+ i9/0+ i1/0+ i2/2+ i11/0+ i3/0+ i7/7+ i6/3+ i2/0+ i14/1+ i1/1+ i18/0+ i4/0+ o2/2 o8/0
u1/1 u2/2 u1/1 u2/2 u7/0+ u45/0+ u80/3+ u33/0+ u6/0+ u51/12+ u4/4 u3/3 u8/2
u3/3 u2/2 u2/2 u9/0+ u28/6+ u64/0+ u12/0+ u75/16+ u40/0+ u2/2 u5/5 u4/4 u6/6 u1/1
u1/1 u1/1 u4/4 u3/0 u2/2 u1/1 u6/0+ u110/2+ u95/0+ u22/5+ u3/0 u5/5 u7/7 u6/6 u9/3
u2/0 u1/1 u1/1 u8/0+ u36/0+ u41/9+ u17/4+ u29/0+ u3/3 u3/3 u10/1
u5/5 u6/6 u4/4 u7/7 u5/5 u3/3 u8/8 u6/6 u9/9 u4/4 u6/0
u1/1 u2/2 u5/0 u1/1 u2/2 u4/0+ u62/5+ u3/0+ u58/0+ u2/0+ u71/8+ u14/3+ u39/0+ u6/6 u2/0 u7/7 u7/0 u1/1 u5/0
u2/2 u2/2 u9/0 u3/3 u10/0+ u15/0+ u48/0+ u1/0+ u26/0+ u19/0+ u8/8 u8/8 u11/0 u2/2 u2/2
u1/1 u3/3 u3/0+ u34/1+ u4/0+ u4/0+ u5/1+ u3/0+ u43/0+ u66/20+ u5/5 u3/3 u12/4 u3/3
u4/4 u4/4 u2/0 u4/4 u4/4 u13/2 u3/3 u6/0+ u21/0+ u88/11+ u30/2+ u9/2+ u57/0+ u2/2 u6/0 u2/2
u50/0+ u38/1+ u5/0+ u44/0+ u61/0+
o1/1 u6/0+ u30/0+ u9/0+ u52/1+ u25/25 u2/2 o20/0 o9/9
o2/2 o2/2 u11/0+ u85/0+ o50/0 o15/0 u47/0+ u7/0+ u66/0+ o33/1 o70/0 o12/12
"""


class Block(NamedTuple):
    """A text between block-level tags."""
    text: str
    words: int
    linked: int
    place: int


class _Blocks(HTMLParser):
    """Collects the text blocks of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int, bool]] = []
        self.place, self.sealed, self.hidden, self.links = UNTOLD, False, 0, 0
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            words = "".join(self.parts).split()
            if words:
                self.blocks.append(Block(" ".join(words), len(words), self.linked, self.place))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in HIDDEN:
            self.hidden += 1
        elif tag == "a":
            self.links += 1
        self.open.append((tag, self.place, self.sealed))
        if tag not in INLINE and tag not in ("html", "body") and not self.sealed:
            self._enter(tag, attrs)

    def _enter(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Where the content of an element lies.  Nothing inside comments or menus belongs to the article."""
        names = {w for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split() if not name.startswith(("has-", "no-", "with-"))
                 for w in re.split("[-_]+", name)}
        if tag in ASIDE or names & COMMENTS:
            self.place, self.sealed = OUTSIDE, True
        elif names & SURROUNDINGS:
            self.place = OUTSIDE
        elif tag in ("article", "main"):
            self.place = INSIDE
        elif self.place == UNTOLD:
            if tag in ("form", "header") or "header" in names:
                self.place = OUTSIDE
            elif names & ARTICLE:
                self.place = INSIDE

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        # An end tag closes what was left open inside its element; a stray one closes nothing.
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None or (tag in INLINE and any(t not in INLINE for t, _, _ in self.open[at:])):
            return
        for name, place, sealed in reversed(self.open[at:]):
            self.hidden -= name in HIDDEN
            self.links -= name == "a"
            self.place, self.sealed = place, sealed
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data.split())


def text_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in page order, white space inside them as single spaces."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(words: np.ndarray, linked: np.ndarray, place: np.ndarray) -> np.ndarray:
    """One row per block: its place, and words and link density of it and of the blocks beside it."""
    density = np.minimum(linked / np.maximum(words, 1), 1)
    columns = [place]
    for values, beyond in ((words, 0), (density, 0)):
        padded = np.r_[beyond, values, beyond]
        columns += [padded[1:-1], padded[:-2], padded[2:]]
    return np.column_stack(columns).astype(float)


class Node(NamedTuple):
    """A node of the tree: a leaf with its answer, or a split at ``feature <= threshold``."""
    answer: bool
    feature: int = -1
    threshold: float = 0.0
    low: Node | None = None
    high: Node | None = None


def _impurity(positive: np.ndarray, total: np.ndarray) -> np.ndarray:
    share = positive / np.maximum(total, 1)
    return 2 * total * share * (1 - share)


def grow_tree(x: np.ndarray, y: np.ndarray, min_rows: int = 2, depth: int = 8) -> Node:
    """A decision tree by greedy splits of least Gini impurity."""
    answer = bool(y.mean() >= 0.5)
    if depth == 0 or len(y) < 2 * min_rows or y.all() or not y.any():
        return Node(answer)
    best = (float(_impurity(y.sum(), np.array(len(y)))) - 1e-9, -1, 0.0)
    for feature in range(x.shape[1]):
        order = np.argsort(x[:, feature], kind="stable")
        value, hits = x[order, feature], np.cumsum(y[order])
        left = np.arange(1, len(y))
        cost = _impurity(hits[:-1], left) + _impurity(hits[-1] - hits[:-1], len(y) - left)
        cost[(value[1:] == value[:-1]) | (left < min_rows) | (len(y) - left < min_rows)] = np.inf
        at = int(cost.argmin())
        if cost[at] < best[0]:
            best = (float(cost[at]), feature, float(value[at] + value[at + 1]) / 2)
    _, feature, threshold = best
    if feature < 0:
        return Node(answer)
    is_low = x[:, feature] <= threshold
    low = grow_tree(x[is_low], y[is_low], min_rows, depth - 1)
    high = grow_tree(x[~is_low], y[~is_low], min_rows, depth - 1)
    if low.feature < 0 and high.feature < 0 and low.answer == high.answer:
        return Node(answer)
    return Node(answer, feature, threshold, low, high)


def classify(tree: Node, x: np.ndarray) -> np.ndarray:
    """The tree's answer for every row."""
    if tree.feature < 0:
        return np.full(len(x), tree.answer)
    return np.where(x[:, tree.feature] <= tree.threshold, classify(tree.low, x), classify(tree.high, x))


def labelled_blocks(pages: str = LABELLED_PAGES) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a table of labelled blocks."""
    features, labels = [], []
    for line in pages.split("\n"):
        if line:
            rows = re.findall(r"([oui])(\d+)/(\d+)(\+?)", line)
            features.append(block_features(np.array([int(r[1]) for r in rows]), np.array([int(r[2]) for r in rows]),
                                           np.array(["oui".index(r[0]) for r in rows])))
            labels += [r[3] == "+" for r in rows]
    return np.concatenate(features), np.array(labels)


@cache
def article_tree() -> Node:
    """The tree trained on the labelled blocks."""
    return grow_tree(*labelled_blocks())


def main_text(html: str | None) -> str:
    """The article of one page, blocks separated by an empty line."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    words, linked, place = (np.array(c) for c in zip(*[b[1:] for b in blocks]))
    kept = classify(article_tree(), block_features(words, linked, place))
    return "\n\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every row of ``pages`` (``page_id, url, html``)."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return (pages.select("page_id", "url", extract(F.col("html").cast("string")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
