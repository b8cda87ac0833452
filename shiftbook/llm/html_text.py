"""Main text of web pages by boosted trees over DOM nodes.

Every block element gets a chance of belonging to the main text, from how
much text and how many links its subtree holds, what its tag and attribute
names usually stand for, its depth and its siblings. The choices are then
made together from the root down: leaving an element out leaves out all in it,
and an element is kept only with its ancestors, so the best consistent set
wins and no part of an article hangs below a menu.

No page comes with labels. The trees learn from pages laid out for training:
text blocks of a sample of the real pages are set into varied layouts, whose
main part is known, and sample pages that mark their article join in.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.boosting import Trees, boost
from shiftbook.llm.frequent import sample_texts
from shiftbook.llm.html_dom import Node, read

# Names that pages give to their parts; each training page draws from them.
MAIN_NAMES = "content article post entry story main body text page single blog news container wrapper detail".split()
OTHER_NAMES = {
    "menu": "menu nav navbar navigation breadcrumb breadcrumbs tabs pagination pager links toc topbar".split(),
    "header": "header masthead banner top logo branding".split(),
    "footer": "footer bottom copyright legal colophon imprint".split(),
    "side": "sidebar aside widget related recommended popular trending tags share social author".split(),
    "notice": "cookie cookies consent notice alert gdpr popup modal overlay message warning".split(),
    "advert": "ad ads advert advertisement sponsored sponsor promo promotion adsense partner".split(),
    "form": "form search newsletter subscribe signup login contact".split(),
    "comments": "comments comment respond reply replies discussion disqus thread responses".split(),
}
OTHER_TAGS = {
    "menu": ["nav", "ul", "div"], "header": ["header", "div"], "footer": ["footer", "div"], "side": ["aside", "div", "section"],
    "notice": ["div", "section"], "advert": ["div", "aside", "section"], "form": ["form", "div"], "comments": ["section", "div", "ol"],
}
KEY = re.compile(r' data-k="(\w+)"')
MARKED_MAIN = {"article", "main"}
MARKED_OTHER = {"nav", "footer", "aside", "form", "header"}


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def layout(texts: list[str], rng: random.Random) -> tuple[str, set[str]]:
    """A page made of the given texts in a random layout, and the ids of the elements that hold its main text."""
    number, main = iter(range(10**6)), set()
    some = lambda n: [rng.choice(texts) for _ in range(n)]
    short = lambda: " ".join(rng.choice(texts).split()[: rng.randint(1, 6)])

    def element(tag: str, inner: str, names: list[str] = (), kept: bool = False) -> str:
        key = f"n{next(number)}"
        if kept:
            main.add(key)
        label = f' class="{" ".join(names)}"' if names else ""
        return f'<{tag} data-k="{key}"{label}>{inner}</{tag}>'

    def named(names: list[str]) -> list[str]:
        return rng.sample(names, rng.randint(1, 2)) if rng.random() < 0.7 else []

    def other(kind: str) -> str:
        tag = rng.choice(OTHER_TAGS[kind])
        names = named(OTHER_NAMES[kind]) if tag in MARKED_OTHER else rng.sample(OTHER_NAMES[kind], rng.randint(1, 2))
        if kind == "menu" or kind in ("side", "footer") and rng.random() < 0.4:
            items = "".join(element("li", f'<a href="/x">{escape(short())}</a>') for _ in range(rng.randint(2, 12)))
            inner = items if tag == "ul" else element("ul", items)
        elif kind == "form":
            inner = escape(short()) + "<input name=x>" + element("p", escape(short()))
        elif kind == "comments":
            comment = lambda: element("li" if tag == "ol" else "div", element("p", escape(rng.choice(texts))), ["comment"])
            inner = "".join(comment() for _ in range(rng.randint(1, 6)))
        else:
            words = [escape(t) for t in some(rng.randint(1, 2))]
            inner = words[0] if rng.random() < 0.5 else "".join(element("p", w) for w in words)
        return element(tag, inner, names)

    def part() -> str:
        draw = rng.random()
        if draw < 0.75:
            return element("p", escape(rng.choice(texts) if rng.random() < 0.8 else short()), kept=True)
        if draw < 0.85:
            return element(rng.choice(["h2", "h3"]), escape(short()), kept=True)
        if draw < 0.93:
            items = "".join(element("li", escape(rng.choice(texts)), kept=True) for _ in range(rng.randint(2, 5)))
            return element(rng.choice(["ul", "ol"]), items, kept=True)
        return element("blockquote", element("p", escape(rng.choice(texts)), kept=True), kept=True)

    parts = [part() for _ in range(rng.choice([1, 2, 3, 5, 8, 13]))]
    if rng.random() < 0.4:
        parts.insert(rng.randint(0, len(parts)), other(rng.choice(["advert", "side", "notice", "form"])))
    if rng.random() < 0.9:
        parts.insert(0, element("h1", escape(short()), kept=True))
    tag = rng.choice(["article", "main", "div", "div", "section"])
    inside = element(tag, "".join(parts), named(MAIN_NAMES) if tag in MARKED_MAIN else rng.sample(MAIN_NAMES, 1), True)
    kinds = ["menu", "header", "notice", "advert"]
    before = [other(k) for k in kinds if rng.random() < 0.5]
    after = [other(k) for k in ("comments", "side", "advert", "form", "footer") if rng.random() < 0.5]
    body = "".join(before) + inside + "".join(after)
    if rng.random() < 0.4:
        body = element("div", body, rng.sample(["wrapper", "container", "page", "site"], 1), True)
    return f'<html><body data-k="body">{body}</body></html>', main | {"body"}


@dataclass
class Names:
    """How far tags and attribute names speak for main text: smoothed log-odds, 0 when unknown."""

    odds: dict[str, float]

    def of(self, node: Node) -> tuple[float, float, float]:
        """Log-odds of the tag, and the least and greatest of its attribute names."""
        found = [self.odds[n] for n in node.names if n in self.odds] or [0.0]
        return self.odds.get(f"<{node.tag}>", 0.0), min(found), max(found)


def features(nodes: list[Node], names: Names) -> np.ndarray:
    """One row of features per node."""
    n = len(nodes)
    words, blocks, linked, stops, elements, fields = ([0] * n for _ in range(6))
    own_words = [0] * n
    for i in range(n - 1, -1, -1):
        node = nodes[i]
        for _, text in node.texts:
            own_words[i] += text.count(" ") + 1
            stops[i] += text.count(".") + text.count(",")
        words[i] += own_words[i]
        blocks[i] += len(node.texts)
        linked[i] += node.linked
        elements[i] += 1
        fields[i] += node.fields + (node.tag == "form")
        if i:
            for column in (words, blocks, linked, stops, elements, fields):
                column[node.parent] += column[i]
    children, alike = defaultdict(int), defaultdict(int)
    for node in nodes[1:]:
        children[node.parent] += 1
        alike[node.parent, node.tag] += 1
    total, rows, above, before = max(1, words[0]), [], [(0.0, 0.0)] * n, 0
    for i, node in enumerate(nodes):
        tag, least, greatest = names.of(node)
        up = above[node.parent] if i else (0.0, 0.0)
        above[i] = (min(up[0], least, tag), max(up[1], greatest, tag))
        size = max(1, words[i])
        parent = max(1, words[node.parent]) if i else size
        rows.append(
            (
                tag, least, greatest, up[0], up[1], node.depth, words[i], own_words[i], words[i] / max(1, blocks[i]),
                words[i] / elements[i], linked[i] / size, stops[i] / size, words[i] / total, words[i] / parent,
                before / total, fields[i], children[node.parent], alike[node.parent, node.tag] / max(1, children[node.parent]),
                linked[node.parent] / parent if i else 0.0,
            )
        )
        before += own_words[i]
    return np.array(rows, dtype=np.float64)


def choose(nodes: list[Node], odds: np.ndarray) -> list[bool]:
    """The likeliest set of kept nodes in which every kept node's parent is kept."""
    keep, drop = odds.tolist(), (-odds).tolist()
    for i in range(len(nodes) - 1, 0, -1):
        keep[nodes[i].parent] += max(keep[i], drop[i])
        drop[nodes[i].parent] += drop[i]
    kept = [keep[0] > drop[0]]
    for i, node in enumerate(nodes[1:], 1):
        kept.append(kept[node.parent] and keep[i] > drop[i])
    return kept


@dataclass
class Extractor:
    names: Names
    trees: Trees

    def texts(self, pages: list[str | None]) -> list[str]:
        """Main text of each page: its kept blocks in page order, one a line."""
        read_pages = [read(html) for html in pages]
        if not read_pages:
            return []
        odds = self.trees.log_odds(np.concatenate([features(nodes, self.names) for nodes in read_pages]))
        out, at = [], 0
        for nodes in read_pages:
            kept = choose(nodes, odds[at : at + len(nodes)])
            at += len(nodes)
            blocks = sorted(block for node, k in zip(nodes, kept) if k for block in node.texts)
            out.append("\n".join(text for _, text in blocks))
        return out


def marked_labels(nodes: list[Node]) -> list[bool] | None:
    """Labels of a page that marks exactly one article, by tag; None for other pages."""
    marked = [i for i, node in enumerate(nodes) if node.tag in MARKED_MAIN]
    if len(marked) != 1:
        return None
    inside = [False] * len(nodes)
    for i, node in enumerate(nodes):
        inside[i] = i == marked[0] or i > 0 and inside[node.parent] and node.tag not in MARKED_OTHER
    up = marked[0]
    while up >= 0:
        inside[up], up = True, nodes[up].parent
    return inside


def labelled_layout(texts: list[str], rng: random.Random) -> tuple[list[Node], list[bool]]:
    """The nodes of a training page and whether each belongs to its main text."""
    html, main = layout(texts, rng)
    nodes = read(KEY.sub("", html))
    return nodes, [True, True, *(key in main for key in KEY.findall(html))]  # the root and <html> have no key


def train(pages: list[str], layouts: int = 700, seed: int = 5) -> Extractor:
    """Fit name log-odds and trees on training layouts filled with the pages' texts, and on marked pages."""
    rng = random.Random(seed)
    read_pages = [read(p) for p in pages]
    texts = [t for nodes in read_pages for node in nodes for _, t in node.texts if len(t) < 3_000] or ["a b c"]
    examples = [(nodes, labels) for nodes in read_pages if (labels := marked_labels(nodes))][: layouts // 4]
    for _ in range(layouts):
        examples.append(labelled_layout(texts, rng))
    seen = defaultdict(lambda: [1.0, 1.0])
    for nodes, labels in examples:
        for node, label in zip(nodes, labels):
            for name in {f"<{node.tag}>", *node.names}:
                seen[name][label] += 1
    names = Names({name: float(np.log(kept / left)) for name, (left, kept) in seen.items()})
    table = np.concatenate([features(nodes, names) for nodes, _ in examples])
    return Extractor(names, boost(table, np.array([l for _, labels in examples for l in labels], dtype=np.float64)))


def fit(pages: DataFrame, html: str = "html", sample: int = 300, max_chars: int = 50_000) -> Extractor:
    """Train with at most ``sample`` pages of up to ``max_chars`` characters, fixed by a hash of the page."""
    sized = pages.filter(F.length(html).between(1, max_chars))
    return train(sample_texts(sized, html, sample))


def main_text(pages: DataFrame, extractor: Extractor, html: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; null or empty pages have none."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for at in range(0, len(batch), 200):
                found += extractor.texts(batch.iloc[at : at + 200].tolist())
            yield pd.Series(found, dtype=object)

    return pages.withColumn(text, run(F.col(html)))
