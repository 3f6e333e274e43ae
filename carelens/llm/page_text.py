"""Main text of web pages, by boosted trees over the features of their elements."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from carelens.llm.boosted_trees import BoostedTrees
from carelens.llm.page_layouts import MAIN_NAMES, SIDE_NAMES, made_pages
from carelens.llm.words import small_batches

#: Elements that start a new block, by what they are mostly used for.
BLOCKS = {
    **dict.fromkeys(["p", "blockquote", "pre", "figcaption", "dd", "dt", "address"], 0),
    **dict.fromkeys(["h1", "h2", "h3", "h4", "h5", "h6", "hgroup"], 1),
    **dict.fromkeys(["article", "main"], 2),
    **dict.fromkeys(["nav", "menu"], 3),
    **dict.fromkeys(["header", "footer", "aside", "dialog"], 4),
    **dict.fromkeys(["ul", "ol", "dl", "li"], 5),
    **dict.fromkeys(["table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption"], 6),
    **dict.fromkeys(["form", "fieldset", "legend"], 7),
    **dict.fromkeys(["html", "body", "div", "section", "center", "figure", "details", "summary", "hr"], 8),
}
KINDS = 9
#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "select", "button", "svg", "iframe", "object"}
#: Of these, the ones that may stand inside each other, and those that a paragraph, heading or article ends if they were never closed.
NESTED, CONTROLS = {"svg", "object", "template"}, {"textarea", "select", "button"}
#: An opening tag ends these open elements, whose closing tags may be left out.
ENDED_BY = {"li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dd", "dt"}, "dd": {"dd", "dt"}}
_MAIN = set(MAIN_NAMES)
_SIDE = {name for names in SIDE_NAMES.values() for name in names}


class PageTree(HTMLParser):
    """The block elements of a page in order, each with its own text; inline elements belong to the block around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.names, self.marks = [-1], ["html"], [(0, 0)], [None]
        self.texts: list[tuple[int, list[str]]] = []
        self.links = [0]
        self.open, self.hidden, self.in_link, self.breaks = [0], "", False, True
        self.depth, self.inside = 0, Counter()  # hidden elements of the same kind, and blocks opened within them
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.hidden in CONTROLS and BLOCKS.get(tag) in (0, 1, 2):
            self.hidden = ""
        if self.hidden:
            self.depth += tag == self.hidden and tag in NESTED
            self.inside[tag] += tag in BLOCKS
        elif tag in HIDDEN:
            self.hidden, self.depth = tag, 1
            self.inside.clear()
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.handle_data(" ")
        elif tag in BLOCKS and tag not in ("html", "body"):
            self.breaks, self.in_link = True, False
            ended = ENDED_BY.get(tag, set()) | {"p"}
            while self.tags[self.open[-1]] in ended:
                self.open.pop()
            if tag == "hr":
                return
            named = dict(attributes)
            tokens = set(re.split(r"[^a-z]+", f"{named.get('class') or ''} {named.get('id') or ''} {named.get('role') or ''}".lower()))
            self.parents.append(self.open[-1])
            self.open.append(len(self.tags))
            self.tags.append(tag)
            self.names.append((len(tokens & _MAIN), len(tokens & _SIDE)))
            self.marks.append(named.get("data-main"))
            self.links.append(0)

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            self.depth -= tag == self.hidden
            if not self.depth:
                self.hidden = ""
                return
            if tag not in BLOCKS or self.inside[tag] or not any(self.tags[node] == tag for node in self.open[1:]):
                self.inside[tag] -= self.inside[tag] > 0
                return
            self.hidden = ""  # never closed: it ends with the block around it
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.breaks = True
            if any(self.tags[node] == tag for node in self.open[1:]):
                while self.tags[self.open.pop()] != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if self.hidden:
            return
        node = self.open[-1]
        if self.breaks or not self.texts:
            self.texts.append((node, []))
            self.breaks = False
        self.texts[-1][1].append(data)
        if self.in_link:
            self.links[node] += len(data)

    def features(self) -> np.ndarray:
        """One row per element: its own kind, names and depth, its subtree's text, tags and links, and its siblings."""
        count = len(self.tags)
        own = np.zeros(count)
        stops = np.zeros(count)
        for node, parts in self.texts:
            own[node] += sum(len(part.strip()) for part in parts)
            stops[node] += sum(part.count(".") + part.count(",") for part in parts)
        chars, tags, links, marks = own.copy(), np.ones(count), np.array(self.links, float), stops
        depth, place, children = np.zeros(count), np.zeros(count), np.zeros(count)
        above = np.zeros((count, 2))
        names = np.array(self.names, float)
        for node in range(1, count):
            parent = self.parents[node]
            depth[node], place[node] = depth[parent] + 1, children[parent]
            above[node] = above[parent] + names[parent]
            children[parent] += 1
        for node in range(count - 1, 0, -1):
            for total in (chars, tags, links, marks):
                total[self.parents[node]] += total[node]
        parents = np.maximum(self.parents, 0)
        kinds = np.array([BLOCKS[tag] for tag in self.tags])
        columns = [
            depth, place, children, children[parents], np.log1p(chars), np.log1p(own), np.log1p(chars / tags),
            links / np.maximum(chars, 1), marks / np.maximum(chars, 1), chars / np.maximum(chars[parents], 1),
            chars / max(chars[0], 1), *names.T, *above.T, *(kinds == kind for kind in range(KINDS)),
            *(kinds[parents] == kind for kind in range(KINDS)),
        ]
        return np.stack(columns, axis=1).astype(float)

    def labels(self) -> np.ndarray:
        """For marked pages: does the element hold main text?"""
        inside = [False] * len(self.tags)
        for node in range(1, len(self.tags)):
            mark = self.marks[node]
            inside[node] = inside[self.parents[node]] if mark is None else mark == "1"
        holds = list(inside)
        for node in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[node]] |= holds[node]
        return np.array(holds, float)

    def main_text(self, log_odds: np.ndarray) -> str:
        """The text of the best consistent choice of elements.

        An element can only be kept with all its ancestors. Among all such
        choices the one with the largest sum of log-odds is taken: from the
        leaves up, an element is worth its own odds and those of its children
        that are worth keeping.
        """
        worth = log_odds.copy()
        for node in range(len(worth) - 1, 0, -1):
            worth[self.parents[node]] += max(worth[node], 0)
        kept = np.ones(len(worth), bool)
        for node in range(1, len(worth)):
            kept[node] = kept[self.parents[node]] and worth[node] > 0
        blocks = (" ".join("".join(parts).split()) for node, parts in self.texts if kept[node])
        return "\n".join(block for block in blocks if block)


def train_extractor(pages: int = 400) -> BoostedTrees:
    """The model, learned from made-up layouts whose main text is known."""
    trees = [PageTree(html) for html in made_pages(pages)]
    return BoostedTrees().fit(np.concatenate([t.features() for t in trees]), np.concatenate([t.labels() for t in trees]))


def extract_main_text(pages: DataFrame, html: str = "html", key: str = "page_id") -> DataFrame:
    """(``key``, text): the article of each whole page, one line per block.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out, character references are decoded, and white space inside a block
    is one space. A null or empty page, or one without main text, gives an
    empty text, and repeated rows give repeated results. A script, picture or
    control that is never closed ends with the block around it, so the text
    after it stays.
    """
    model = pages.sparkSession.sparkContext.broadcast(train_extractor())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "html"):
            trees = [PageTree(source or "") for source in batch.column("html").to_pylist()]
            features = [tree.features() for tree in trees]
            edges = np.cumsum([len(rows) for rows in features])[:-1]
            odds = np.split(model.value.log_odds(np.concatenate(features)), edges)
            texts = [tree.main_text(part) for tree, part in zip(trees, odds)]
            yield pa.record_batch([batch.column("key"), pa.array(texts, pa.string())], ["key", "text"])

    kind = pages.schema[key].dataType.simpleString()
    rows = pages.select(F.col(key).alias("key"), F.col(html).alias("html")).mapInArrow(extract, f"key {kind}, text string")
    return rows.withColumnRenamed("key", key)
