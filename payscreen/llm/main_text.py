"""The main text of web pages, by minimum cuts.

A page is a row of text blocks within a tree of elements. A classifier gives
each block a cost for being called content and one for being called
boilerplate. Blocks that follow each other, and those that share an element,
pay for being called differently, the more the closer they are. The cheapest
labelling of a whole page is a minimum cut, found by maximum flow.

The classifier learns from the pages themselves: many name their parts in the
markup (``article``, ``nav``, ``footer``), which shows what the text of either
kind looks like. On a page that names its parts, the names count as well.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payscreen.llm.sampling import smallest_hashes

#: Elements whose text is never shown as part of a page's text.
HIDDEN = frozenset("script style template noscript head title svg math object iframe canvas audio video select datalist".split())
#: Elements that users fill in or press.
CONTROLS = frozenset("form button textarea input label fieldset".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset("nav footer aside menu dialog".split()) | CONTROLS
#: Elements that run on within a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words in the class, id or role of an element that tell its purpose.
ASIDE_WORDS = re.compile(
    r"(?i)(?<![a-z])(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|contentinfo|cookies?|copyright|disqus|footer|masthead|menu|modal|"
    r"nav|navbar|navigation|newsletter|notice|pagination|popup|promo|promoted|related|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?![a-z])"
)
SPACE = re.compile(r"[ \t\n\r\f\v\xa0  -     　\x1c-\x1f\x85]+")
#: What the markup says of a block, in log odds, against about as much from its text.
NAMED, TEXT_LIMIT = 8.0, 3.0
FOLLOWS, SHARES = 1.0, 0.5


class Block(NamedTuple):
    """A run of text without a block element in between.

    ``place`` is the element around it, ``linked`` how many characters are in
    links, ``named`` whether markup calls it content (1), boilerplate (-1) or neither.
    """

    text: str
    place: int
    tag: str
    linked: int
    named: int


class _Blocks(HTMLParser):
    """Collects a page's blocks, and each element's parent."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parents = [-1]
        #: Open elements: tag, number, how it is named, and whether it is hidden.
        self.open = [("", 0, 0, False)]
        self.parts: list[str] = []
        self.links = self.linked = 0

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            tag, place, named, _ = next(e for e in reversed(self.open) if e[0] not in INLINE)
            self.blocks.append(Block(text, place, tag, min(self.linked, len(text)), named))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
        else:
            self.end_block()
            if tag == "p" or tag == "li":
                self._close(tag, ("ul", "ol", "div", "article", "section", "td", "blockquote", "body"))
        if tag in EMPTY:
            return
        _, parent, named, hidden = self.open[-1]
        purpose = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag in ASIDE or (purpose and tag not in ("html", "body", *MAIN) and ASIDE_WORDS.search(purpose)) or (tag == "header" and named != 1):
            named = -1
        elif tag in MAIN and named != -1:
            named = 1
        hidden = hidden or tag in HIDDEN or any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)
        if tag in INLINE:
            self.open.append((tag, parent, named, hidden))
        else:
            self.parents.append(parent)
            self.open.append((tag, len(self.parents) - 1, named, hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        elif tag == "a":
            self.links = max(0, self.links - 1)
        self._close(tag, () if tag not in INLINE else ("p", "div", "li", "td", "article", "section"))

    def _close(self, tag: str, within: tuple[str, ...]) -> None:
        """Close the innermost open ``tag`` and all in it, looking no further than an element of ``within``."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return
            if self.open[i][0] in within:
                return

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str) -> tuple[list[Block], list[int]]:
    """The text blocks of a page in order, and the parent of each element."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks, parser.parents


def look(block: Block) -> list[float]:
    """What a block's text looks like, whatever its markup says."""
    text = block.text
    size, words = len(text), text.count(" ") + 1
    return [
        1.0,
        min(np.log1p(size), 8.0) / 4,
        min(np.log1p(words), 6.0) / 3,
        block.linked / size,
        float(text[-1] in ".!?…\"”»"),
        min(sum(map(text.count, ",.;")) / words, 1.0),
        float(block.tag == "p"),
        float(block.tag == "li"),
        float(block.tag[:1] == "h" and block.tag[1:].isdigit()),
    ]


FEATURES = 9


def fit(looks: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Logistic regression by Newton's method; zeros without blocks of both kinds."""
    weights = np.zeros(FEATURES)
    if not 0 < labels.sum() < len(labels):
        return weights
    # Both kinds count the same, however many blocks each has.
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(looks @ weights, -30, 30)))
        slope = looks.T @ (share * (chance - labels)) + weights
        curve = (looks * (share * chance * (1 - chance))[:, None]).T @ looks + np.eye(FEATURES)
        weights = weights - np.linalg.solve(curve, slope)
    return weights


def train(pages: DataFrame, sampled: int = 500, html: str = "html") -> np.ndarray:
    """What tells content from boilerplate by the text, learned from up to ``sampled`` pages that name their parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [b for page in batch.column(0) for b in page_blocks(page.as_py())[0] if b.named]
            yield pa.RecordBatch.from_arrays([pa.array([look(b) for b in found], pa.list_(pa.float64())), pa.array([float(b.named > 0) for b in found], pa.float64())], ["look", "label"])

    named = pages.select(F.col(html).alias("html")).where(F.lower("html").rlike("<(article|main)[ >]"))
    rows = smallest_hashes(named, "html", sampled).mapInArrow(run, "look array<double>, label double").orderBy("look", "label").collect()
    return fit(np.array([r.look for r in rows]).reshape(-1, FEATURES), np.array([r.label for r in rows]))


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """The cheapest labelling of nodes: True costs ``-costs[i]`` less than False, and an edge its weight if its ends differ.

    Flow runs from the nodes with a positive cost to those with a negative one,
    along shortest paths, until none is left. What the first can still reach
    is labelled True.
    """
    room: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        room[a][b] = room[a].get(b, 0.0) + weight
        room[b][a] = room[b].get(a, 0.0) + weight
    left = list(costs)
    while True:
        level = [0 if x > 1e-9 else -1 for x in left]
        queue = deque(i for i, depth in enumerate(level) if not depth)
        ends = False
        while queue:
            a = queue.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and level[b] < 0:
                    level[b] = level[a] + 1
                    ends = ends or left[b] < -1e-9
                    queue.append(b)
        if not ends:
            return [depth >= 0 for depth in level]
        waiting = [iter(r) for r in room]
        for start in [i for i, depth in enumerate(level) if not depth]:
            path = [start]
            while path and left[start] > 1e-9:
                a = path[-1]
                if left[a] < -1e-9:
                    flow = min(left[start], -left[a], *(room[x][y] for x, y in zip(path, path[1:])))
                    left[start] -= flow
                    left[a] += flow
                    for x, y in zip(path, path[1:]):
                        room[x][y] -= flow
                        room[y][x] += flow
                    path = [start]
                    waiting[start] = iter(room[start])
                    continue
                step = next((b for b in waiting[a] if level[b] == level[a] + 1 and room[a][b] > 1e-9), None)
                if step is None:
                    path.pop()
                else:
                    path.append(step)


def is_content(blocks: list[Block], parents: list[int], weights: np.ndarray) -> list[bool]:
    """Which of a page's blocks are content. Elements take part as nodes without a cost of their own."""
    if not blocks:
        return []
    text = np.clip(np.array([look(b) for b in blocks]) @ weights, -TEXT_LIMIT, TEXT_LIMIT)
    costs, nodes, edges = (text + NAMED * np.array([b.named for b in blocks])).tolist(), {}, {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = FOLLOWS
        below, element = i, block.place
        while element >= 0:
            known = element in nodes
            above = nodes.setdefault(element, len(costs))
            if not known:
                costs.append(0.0)
            edges[below, above] = SHARES
            if known:
                break
            below, element = above, parents[element]
    return minimum_cut(costs, edges)[: len(blocks)]


def main_text(pages: DataFrame, weights: np.ndarray, html: str = "html") -> DataFrame:
    """All columns of ``pages`` as ``page``, with ``main_text``, the page's content.

    Blocks of content are joined by line ends, white space within them is one
    space. Null and empty pages, and those without content, give an empty text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(1).to_pylist():
                blocks, parents = page_blocks(page or "")
                texts.append("\n".join(b.text for b, keep in zip(blocks, is_content(blocks, parents, weights), strict=True) if keep))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["page", "main_text"])

    kept = F.struct(*[F.col(c) for c in pages.columns if c != html] or [F.lit(None).alias("nothing")])
    rows = pages.select(kept.alias("page"), F.col(html).alias("html"))
    return rows.mapInArrow(run, f"page {rows.schema['page'].dataType.simpleString()}, main_text string")
