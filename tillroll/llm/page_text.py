"""Main text of web pages, by gradient-boosted trees over the nodes of the DOM.

The trees rate every block of a page from its tag, attribute words, place and
text density. A page is then decoded from the top: a block below a rejected
block is never kept, and of all choices without such a contradiction the most
likely one is taken.
"""

from __future__ import annotations

import functools
import random
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

TRAINING_PAGES = 400
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SILENT = frozenset("head script style template noscript iframe object svg title select datalist textarea button annotation annotation-xml".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br input".split())
# Formulas stand in the line of text around them.
INLINE |= frozenset("math merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
#: Elements whose end tag may be missing: the one that a new one ends, and the ones that shelter it.
ENDS = {"li": ("li", "ul", "ol"), "dd": ("dd", "dl"), "dt": ("dd", "dl"), "tr": ("tr", "table"), "td": ("td", "tr"), "th": ("td", "tr")}
TAGS = [["article", "main"], ["nav", "menu"], ["header"], ["footer"], ["aside"], ["form", "fieldset"], ["p", "blockquote", "pre"], ["h1", "h2", "h3", "h4", "h5", "h6"], ["ul", "ol", "li", "dl", "dd", "dt"], ["table", "tbody", "tr", "td", "th"], ["dialog"]]
#: Words in class, id and role that tell what a block is for.
ATTRIBUTES = [
    "article content main post entry story body text".split(),
    "nav menu navbar breadcrumb breadcrumbs pagination tabs navigation".split(),
    "header masthead topbar".split(),
    "footer copyright colophon contentinfo".split(),
    "sidebar aside related widget recommended complementary popular".split(),
    "ad ads advert advertisement sponsor sponsored promo banner".split(),
    "notice cookie cookies consent gdpr alert modal popup newsletter".split(),
    "form search login subscribe signup".split(),
    "comment comments reply replies respond disqus discussion".split(),
    "share social".split(),
    "author byline dateline meta tags".split(),
]

# The groups that usually stand beside the main text.
ASIDE = np.array([0, 1, 1, 1, 1, 1, 0, 0, 0, 0, 1, 0, 1, 1, 1, 1, 1, 1, 1, 1, 1, 0], float)


@dataclass
class Node:
    tag: str
    words: frozenset[str] = frozenset()
    parts: list = field(default_factory=list)

    def blocks(self) -> list[Node]:
        return [p for p in self.parts if isinstance(p, Node)]


class PageParser(HTMLParser):
    """Builds the tree of blocks; inline elements dissolve into the text around them."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]
        # Where the open elements of each tag stand in ``open``.
        self.places = defaultdict(list)
        self.links = self.silent = 0

    def updatepos(self, i, j):
        """Line numbers aren't needed."""
        return j

    def handle_starttag(self, tag, attrs):
        if self.open[-1].tag == "head" and tag not in IN_HEAD:
            self.close_to("head")
        if tag in SILENT or self.silent and tag not in INLINE and tag not in VOID:
            # What stands in a silent element is no part of the page, and ends nothing outside.
            self.silent += tag in SILENT
            self.push(Node(tag))
        elif self.silent:
            return
        elif tag == "a":
            self.links = 1
        elif tag == "br":
            self.handle_data(" ")
        elif tag not in INLINE and tag not in VOID:
            self.links = 0
            if self.places["p"]:
                self.close_to("p")
            elif tag in ENDS:
                last = max(ENDS[tag], key=lambda t: self.places[t][-1] if self.places[t] else 0)
                if last == ENDS[tag][0]:
                    self.close_to(last)
            names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            node = Node(tag, frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", names).lower())))
            self.open[-1].parts.append(node)
            self.push(node)
        elif tag == "hr":
            self.open[-1].parts.append(Node(tag))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = 0
        elif tag not in INLINE and tag not in VOID:
            self.close_to(tag)

    def push(self, node):
        self.places[node.tag].append(len(self.open))
        self.open.append(node)

    def close_to(self, tag):
        """Close the innermost open element with this tag and all inside it; nothing, if there is none."""
        if self.places[tag]:
            for node in reversed(self.open[self.places[tag][-1] :]):
                self.silent -= node.tag in SILENT
                self.places[node.tag].pop()
                self.open.pop()

    def handle_data(self, data):
        if not self.silent:
            self.open[-1].parts.append((data, self.links))


def parse(html: str) -> Node:
    """The page's tree. Text that stands between blocks gets a block of its own."""
    parser = PageParser()
    parser.feed(html)
    parser.close()
    pending = [parser.root]
    while pending:
        node = pending.pop()
        inner = node.blocks()
        if inner:
            parts: list = []
            for p in node.parts:
                if isinstance(p, Node):
                    parts.append(p)
                elif parts and parts[-1].tag == "#text":
                    parts[-1].parts.append(p)
                elif p[0].strip():
                    parts.append(Node("#text", parts=[p]))
            node.parts = parts
            pending += inner
    return parser.root


def flatten(root: Node) -> tuple[list[Node], list[int]]:
    """All nodes in page order, and the place of each one's parent."""
    nodes, parents, pending = [], [], [(root, -1)]
    while pending:
        node, parent = pending.pop()
        nodes.append(node)
        parents.append(parent)
        pending += [(n, len(nodes) - 1) for n in reversed(node.blocks())]
    return nodes, parents


@functools.lru_cache(100_000)
def kinds(tag: str, words: frozenset[str]) -> np.ndarray:
    """Which groups of tags and attribute words a block belongs to."""
    return np.array([*(tag in t for t in TAGS), *(not words.isdisjoint(a) for a in ATTRIBUTES)], float)


def features(nodes: list[Node], parents: list[int]) -> np.ndarray:
    """One row for each node: tag, attribute words, the same of its ancestors, densities, depth and siblings."""
    n = len(nodes)
    size, linked, count = np.zeros(n), np.zeros(n), np.ones(n)
    depth, place, siblings = np.zeros(n), np.zeros(n), np.zeros(n)
    own = np.array([kinds(node.tag, node.words) for node in nodes])
    for i, (node, parent) in enumerate(zip(nodes, parents, strict=True)):
        for text in node.parts:
            if not isinstance(text, Node):
                size[i] += len(text[0])
                linked[i] += len(text[0]) * text[1]
        if parent >= 0:
            depth[i], place[i] = depth[parent] + 1, siblings[parent]
            siblings[parent] += 1
    above = np.zeros_like(own)
    for i, parent in enumerate(parents[1:], 1):
        np.maximum(above[parent], own[parent], out=above[i])
    for i in range(n - 1, 0, -1):
        for total in (size, linked, count):
            total[parents[i]] += total[i]
    brothers = np.array([siblings[p] if p >= 0 else 1 for p in parents])
    return np.column_stack([own, above, own @ ASIDE, above @ ASIDE, np.log1p(size), linked / np.maximum(size, 1), np.log1p(size / count), size / max(size[0], 1), depth, place / brothers, np.log1p(brothers)])


def training_page(rng: random.Random) -> tuple[str, set[int]]:
    """An invented page with blocks of all kinds, and the numbers of the blocks that belong to its main text.

    Block ``k`` has the attribute ``data-k``, which no feature reads.
    """
    main, count = set(), 0

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("aeionrstldm", k=rng.randint(2, 9))) for _ in range(rng.randint(low, high)))

    def block(tag: str, inside: str, keep: bool, names: str = "") -> str:
        nonlocal count
        count += 1
        if keep:
            main.add(count)
        return f'<{tag} data-k="{count}"{f" class={names!r}" if names else ""}>{inside}</{tag}>'

    def named(kind: int, chance: float = 0.7) -> str:
        return rng.choice(ATTRIBUTES[kind]) if rng.random() < chance else ""

    def paragraphs(keep: bool, low: int, high: int) -> str:
        tags = rng.choices(["p", "p", "p", "h2", "blockquote", "li", "pre", "td"], k=rng.randint(1, 9))
        return "".join(block(t, words(low, high), keep) for t in tags)

    def links() -> str:
        return block("ul", "".join(block("li", f"<a href=x>{words(1, 3)}</a>", False) for _ in range(rng.randint(2, 8))), False)

    def aside(inside_article: bool) -> str:
        kind = rng.choice([1, 3, 4, 5, 6, 7, 8, 9] if inside_article else [1, 2, 3, 4, 5, 6, 7, 8])
        tag = {1: "nav", 2: "header", 3: "footer", 4: "aside", 7: "form"}.get(kind, "div")
        tag = tag if rng.random() < 0.7 else "div"
        body = links() if kind == 1 else rng.choice([words(1, 40), paragraphs(False, 1, 60), links()])
        return block(tag, body, False, named(kind, 1.0 if tag == "div" else 0.5))

    def byline() -> str:
        return block(rng.choice(["div", "p", "address"]), words(1, 12), True, named(10)) if rng.random() < 0.4 else ""

    text = block(rng.choice(["h1", "h2"]), words(1, 12), True) + byline() + paragraphs(True, 1, rng.choice([8, 80, 200])) + byline()
    if rng.random() < 0.3:
        text = block("div", text, True, named(0))
    text += "".join(aside(True) for _ in range(rng.choice([0, 0, 1, 2, 3])))
    tag = rng.choice(["article", "article", "main", "div", "section"])
    text = block(tag, text, True, named(0, 1.0 if tag in ("div", "section") else 0.3))
    parts = [*(aside(False) for _ in range(rng.randint(0, 3))), text, *(aside(False) for _ in range(rng.randint(0, 3)))]
    page = "".join(parts)
    if rng.random() < 0.4:
        page = block("div", page, True, rng.choice(["", "wrapper", "container", "page"]))
    return f"<html><body>{page}</body></html>", main


def labelled_nodes(pages: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the nodes of invented pages."""
    rng, rows, labels = random.Random(seed), [], []
    for _ in range(pages):
        html, main = training_page(rng)
        order = [int(k) for k in re.findall(r'data-k="(\d+)"', html)]
        nodes, parents = flatten(parse(html))
        # Blocks open in page order; the two above them, html and body, hold everything.
        rows.append(features(nodes, parents))
        labels += [1, *([1] if nodes[1].tag in ("html", "body") else []), *([1] if len(nodes) > 2 and nodes[2].tag == "body" else [])]
        labels += [int(k in main) for k in order]
    return np.concatenate(rows), np.array(labels)


@dataclass(frozen=True)
class Trees:
    """Boosted trees as arrays: for each tree feature, threshold, left and right child and value of every node."""

    trees: tuple[np.ndarray, ...]
    weights: tuple[float, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for tree, weight in zip(self.trees, self.weights, strict=True):
            at = np.zeros(len(rows), np.int64)
            while (inner := tree[at, 0] >= 0).any():
                go_left = rows[np.arange(len(rows)), np.maximum(tree[at, 0], 0).astype(np.int64)] <= tree[at, 1]
                at = np.where(inner, np.where(go_left, tree[at, 2], tree[at, 3]).astype(np.int64), at)
            total += weight * tree[at, 4]
        return 2 * total


@functools.cache
def fit(spark: SparkSession, pages: int = TRAINING_PAGES, seed: int = 5) -> Trees:
    """Train the trees on the nodes of ``pages`` invented pages; the same for the same arguments."""
    rows, labels = labelled_nodes(pages, seed)
    table = spark.createDataFrame([(y, Vectors.dense(row)) for y, row in zip(labels.astype(float).tolist(), rows, strict=True)], ["label", "features"])
    model = GBTClassifier(maxIter=15, maxDepth=5, stepSize=0.3, seed=seed).fit(table.coalesce(4))

    def listed(root) -> np.ndarray:
        out, pending = [], [root]
        while len(out) < len(pending):
            node = pending[len(out)]
            if node.subtreeDepth():
                split = node.split()
                out.append([split.featureIndex(), split.threshold(), len(pending), len(pending) + 1, node.prediction()])
                pending += [node.leftChild(), node.rightChild()]
            else:
                out.append([-1, 0, 0, 0, node.prediction()])
        return np.array(out, float)

    return Trees(tuple(listed(t._java_obj.rootNode()) for t in model.trees), tuple(model.treeWeights))


def main_texts(pages: list[str | None], trees: Trees) -> list[str]:
    """The main text of each page; empty for null."""
    parsed = [flatten(parse(html or "")) for html in pages]
    odds = trees.log_odds(np.concatenate([features(*p) for p in parsed])) if parsed else np.zeros(0)
    ends = np.cumsum([len(nodes) for nodes, _ in parsed])
    return [decode(*p, odds[end - len(p[0]) : end]) for p, end in zip(parsed, ends, strict=True)]


def decode(nodes: list[Node], parents: list[int], odds: np.ndarray) -> str:
    """The likeliest choice of blocks, in page order; white space inside and between them is one space."""
    odds[0] = max(odds[0], 0)
    # Likelihood of each subtree if its top is kept, and if all of it is dropped.
    kept, dropped = (-np.logaddexp(0, -odds)).tolist(), (-np.logaddexp(0, odds)).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        kept[parents[i]] += max(kept[i], dropped[i])
        dropped[parents[i]] += dropped[i]
    chosen, out = [False] * len(nodes), []
    for i, node in enumerate(nodes):
        chosen[i] = (i == 0 or chosen[parents[i]]) and kept[i] > dropped[i]
        if chosen[i] and not node.blocks():
            out += "".join(p[0] for p in node.parts).split()
    return " ".join(out)


def extract_text(pages: DataFrame, trees: Trees) -> DataFrame:
    """Add ``text``, the main text of the whole ``html``, and ``n_chars``, its length, to every row.

    A null or empty page has an empty text. Columns of ``pages`` named like
    the new ones are replaced.
    """

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([text for k in range(0, len(html), 500) for text in main_texts(html.iloc[k : k + 500].tolist(), trees)], dtype=object)

    return pages.drop("text", "n_chars").withColumn("text", extract("html")).withColumn("n_chars", F.char_length("text").cast("long"))


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Address and main text of every page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    return extract_text(pages, fit(spark)).select("page_id", "url", "text", "n_chars")
