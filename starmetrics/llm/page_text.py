"""Main text of web pages, found by a graphical model over the document tree.

Every block element is a variable: part of the main text or not. Its name, its attributes and the
text under it speak for one or the other, and potentials between parent and child let neighbours
agree. The tree has no loops, so one pass of sum-product messages from the leaves up and one back
down give exact marginals. All weights are trained on labelled pages by gradient ascent on the
likelihood, for which the same messages give the expected counts.

A page that is null, empty or without main text gives an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import map_column
from starmetrics.llm.page_layouts import labelled_pages

#: Elements that continue the block they stand in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr br".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head script style noscript template title textarea select option svg iframe object audio video".split())
#: Elements that may stand in a head; any other one ends it, as its end tag may be left out.
IN_HEAD = frozenset("html head base link meta noframes noscript script style template title".split())
#: Elements that the start of another of their kind ends.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ENCLOSING = frozenset("ul ol dl table".split())
#: Elements that the model tells apart; all others share one feature.
GROUPS = {
    name: i
    for i, names in enumerate(
        ("html body", "div section span", "article main", "nav menu", "header", "footer", "aside", "form button fieldset input",
         "p blockquote pre figure figcaption", "h1 h2 h3 h4 h5 h6", "ul ol dl", "li dt dd", "table tbody thead tfoot tr td th caption")
    )
    for name in names.split()
}
#: Words in class, id and role that say what an element is for.
NAMED = tuple(
    re.compile(rf"(?:^|[^a-z])(?:{names})", re.I)
    for names in (
        "article|content|post|story|entry|main|text(?!area)",
        r"ads?(?:$|[^a-z])|advert|banner|promo|sponsor",
        "nav|menu|breadcrumb|pager|pagination|toc|tabs",
        "comment|reply|replies|discuss|respond|disqus",
        "cookie|notice|consent|alert|popup|modal|overlay|legal|disclaimer|copyright",
        "side|related|recommend|share|social|widget|subscri|newsletter|search|login|footer|header|tags|meta",
    )
)
FEATURES = max(GROUPS.values()) + 2 + len(NAMED) + 7


class Page(HTMLParser):
    """Block elements of a page and the runs of text directly in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.names, self.roles, self.marks = [-1], ["html"], [""], [None]
        self.runs: list[tuple[int, list[str]]] = []
        self.linked = [0]
        self.stack: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.links = 0
        self.open = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.stack[-1][0] == "head" and tag not in IN_HEAD:
            self.handle_endtag("head")
        if tag == "br" and self.open:
            self.runs[-1][1].append(" ")
        if tag in VOID or tag == "html":
            return
        if tag in UNSEEN:
            self.hidden += 1
        if tag not in INLINE:
            self.end_implied(tag)
            self.open = False
            known = dict(attributes)
            self.parents.append(self.stack[-1][1])
            self.names.append(tag)
            self.roles.append(" ".join(filter(None, (known.get("class"), known.get("id"), known.get("role")))))
            self.marks.append(known.get("data-main"))
            self.linked.append(0)
            self.stack.append((tag, len(self.names) - 1))
        else:
            self.links += tag == "a"
            self.stack.append((tag, self.stack[-1][1]))

    def end_implied(self, tag: str) -> None:
        """Ends what a new block ends without an end tag: an open paragraph, or a former item."""
        ended = SIBLINGS.get(tag, ()) 
        for name, _ in reversed(self.stack):
            if name == "p" or name in ended:
                self.handle_endtag(name)
                return
            if name in ENCLOSING or name not in INLINE and not ended:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in VOID or all(name != tag for name, _ in self.stack[1:]):
            return
        while True:
            name, _ = self.stack.pop()
            self.links -= name == "a"
            self.hidden -= name in UNSEEN
            self.open = self.open and name in INLINE
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        if self.stack[-1][0] == "head" and not data.isspace():
            self.handle_endtag("head")
        if self.hidden:
            return
        at = self.stack[-1][1]
        if not self.open:
            if data.isspace():
                return
            self.runs.append((at, []))
            self.open = True
        self.runs[-1][1].append(data)
        if self.links:
            self.linked[at] += len(data)

    def blocks(self) -> list[tuple[int, str]]:
        """Runs of text with white space made single, and the element each stands in."""
        texts = ((at, " ".join("".join(parts).split())) for at, parts in self.runs)
        return [(at, text) for at, text in texts if text]

    def features(self, blocks: list[tuple[int, str]]) -> np.ndarray:
        size, linked, marks = np.zeros(len(self.names)), np.array(self.linked, float), np.zeros(len(self.names))
        for at, text in blocks:
            size[at] += len(text)
            marks[at] += text.count(",") + text.count(".")
        own = size.copy()
        for child in range(len(size) - 1, 0, -1):
            for sums in (size, linked, marks):
                sums[self.parents[child]] += sums[child]
        rows, first = np.zeros((len(size), FEATURES)), max(GROUPS.values()) + 2
        rows[np.arange(len(size)), [GROUPS.get(name, first - 1) for name in self.names]] = 1
        for at, role in enumerate(self.roles):
            if role:
                rows[at, first : first + len(NAMED)] = [bool(pattern.search(role)) for pattern in NAMED]
        share = linked / np.maximum(size, 1)
        rows[:, -7:] = np.stack(
            [np.ones(len(size)), np.minimum(share, 1), share > 0.5, np.log1p(size) / 5, np.log1p(own) / 5, np.minimum(marks, 20) / 20, size == 0], 1
        )
        return rows


def marginals(scores: list[float], parents: list[int], pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each node to be main text, and of each pair of states with its parent.

    ``scores`` are log-odds of single nodes, ``pairs`` log-potentials by parent's and child's state.
    Children come after their parents.
    """
    (a, b), (c, d) = np.exp(pairs).tolist()
    count = len(scores)
    own = [(1.0, float(np.exp(min(30, max(-30, s))))) for s in scores]
    up = [(1.0, 1.0)] * count
    for i in range(count - 1, 0, -1):
        no, yes = own[i]
        up[i] = m = (a * no + b * yes, c * no + d * yes)
        p, total = parents[i], m[0] + m[1]
        x, y = own[p][0] * m[0] / total, own[p][1] * m[1] / total
        own[p] = (x / (x + y), y / (x + y))
    belief = [own[0][1] / sum(own[0])] * count
    joint = np.zeros((count, 2, 2))
    for i in range(1, count):
        q, (no, yes), (m, n) = belief[parents[i]], own[i], up[i]
        table = ((1 - q) * a * no / m, (1 - q) * b * yes / m), (q * c * no / n, q * d * yes / n)
        belief[i] = table[0][1] + table[1][1]
        joint[i] = table
    return np.array(belief), joint


Weights = tuple[np.ndarray, np.ndarray]


def train(pages: Iterable[str], rounds: int = 150, rate: float = 0.3) -> Weights:
    """Weights of features and of parent-child pairs from pages with ``data-main`` marks."""
    known = []
    for html in pages:
        page = Page(html)
        truth = np.zeros(len(page.names))
        for i, mark in enumerate(page.marks[1:], 1):
            truth[i] = truth[page.parents[i]] if mark is None else mark == "1"
        known.append((page.features(page.blocks()), page.parents, truth))
    weights, pairs = np.zeros(FEATURES), np.zeros((2, 2))
    squares = [np.full(FEATURES, 1e-3), np.full((2, 2), 1e-3)]
    for _ in range(rounds):
        slopes = [-0.02 * weights, -0.02 * pairs]
        for rows, parents, truth in known:
            belief, joint = marginals((rows @ weights).tolist(), parents, pairs)
            slopes[0] += rows.T @ (truth - belief)
            above = truth[parents[1:]]
            seen = np.stack([1 - above, above]) @ np.stack([1 - truth[1:], truth[1:]], 1)
            slopes[1] += seen - joint.sum(0)
        for value, slope, square in zip((weights, pairs), slopes, squares, strict=True):
            square += slope**2
            value += rate * slope / np.sqrt(square)
    return weights, pairs


def main_text(html: str | None, model: Weights) -> str:
    """Blocks of the main text in page order, a blank line between them."""
    page = Page(html or "")
    if not (blocks := page.blocks()):
        return ""
    belief, _ = marginals((page.features(blocks) @ model[0]).tolist(), page.parents, model[1])
    return "\n\n".join(text for at, text in blocks if belief[at] >= 0.5)


def extract(pages: DataFrame, model: Weights, html: str = "html", new: str = "text") -> DataFrame:
    """``pages`` with the main text of each in a new column."""
    return map_column(pages, html, f"`{new}` string", lambda: lambda rows: [[main_text(x, model) for x in rows.to_pylist()]])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every stored page and its length in characters."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    texts = extract(pages, train(labelled_pages())).drop("html")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
