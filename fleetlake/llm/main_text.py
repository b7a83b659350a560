"""The main text of web pages, by a graphical model over the page's tree.

Each element and each block of text is content or not. What a node looks like speaks for one or the
other, and so does what its parent is: parent-child potentials connect them. Messages passed from the
leaves up and from the root down (sum-product, exact on a tree) give every node's probability of
being content. The weights are trained on labelled pages, in which menus, notices, adverts, forms,
comments and an article are put together from known parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from fleetlake.llm.dom import Node, read
from fleetlake.llm.workers import ship_package

TAGS = ["article", "main", "p", "h1 h2 h3 h4 h5 h6", "li", "ul ol dl", "nav", "header", "footer", "aside", "form button label fieldset",
        "table tr td th tbody thead", "div", "section", "figure figcaption", "blockquote pre", "body html #page head", "dialog"]
# What the names that authors give to elements tell, one group a line.
NAMES = ["article content post entry story body text main prose", "nav menu breadcrumb breadcrumbs toc pagination tabs navbar navigation",
         "header masthead topbar", "footer copyright legal colophon", "sidebar aside related widget recommended rail more trending complementary",
         "cookie cookies consent banner notice gdpr popup modal alert dialog overlay", "ad ads advert adverts advertisement sponsor sponsored promo promoted adsense",
         "form newsletter subscribe search login signup", "comment comments reply replies discussion disqus respond",
         "share social tags meta byline", "hidden"]
GROUP = {word: len(TAGS) + k for k, words in enumerate(NAMES) for word in words.split()}
GROUP_OF_TAG = {tag: k for k, tags in enumerate(TAGS) for tag in tags.split()}
LEAF = len(TAGS) + len(NAMES)  # from here on: what a block of text looks like
FEATURES = LEAF + 5
STEPS, RATE, RIDGE = 150, 0.2, 1e-3
TRAINING_PAGES, SAMPLE_PAGES = 600, 200  # labelled pages made, and pages whose texts fill them, at most


class Forest(NamedTuple):
    """The nodes of many pages as one forest: features, parents, and depths below a page."""

    features: np.ndarray
    parent: np.ndarray
    depth: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # of the features, for content
    pair: np.ndarray  # [parent is content, child is content]


@lru_cache(maxsize=1 << 14)
def _element(tag: str, names: str) -> tuple[int, ...]:
    words = re.findall(r"[a-z]+", names)
    return tuple({GROUP_OF_TAG.get(tag, GROUP_OF_TAG["div"])} | {GROUP[w] for w in words if w in GROUP})


def forest(pages: list[list[Node]]) -> Forest:
    """The nodes of all pages with their features."""
    size = sum(map(len, pages))
    x, parent, depth, first = np.zeros((size, FEATURES)), np.full(size, -1), np.zeros(size, np.int64), 0
    for nodes in pages:
        for k, node in enumerate(nodes, first):
            if node.parent >= 0:
                parent[k] = first + node.parent
                depth[k] = depth[parent[k]] + 1
            if node.tag:
                x[k, _element(node.tag, node.names),] = 1
            else:
                text = node.text
                x[k, LEAF:] = (1, min(len(text), 1000) ** 0.5 / 10, node.linked / len(text), text[-1] in ".!?…\"»”",
                               "©" in text or "copyright" in text.lower())
        first += len(nodes)
    return Forest(x, parent, depth)


def _spread(messages: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """log sum over the sender's state of exp(message + pair[sender, receiver])."""
    a, b = messages[:, :1] + pair[:1], messages[:, 1:] + pair[1:]
    return np.logaddexp(a, b)


def marginals(model: Model, trees: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Each node's probability of being content, and summed over all edges the probabilities of both ends' states."""
    own = np.column_stack([np.zeros(len(trees.parent)), trees.features @ model.weights])
    levels = [np.flatnonzero(trees.depth == d) for d in range(1, int(trees.depth.max(initial=0)) + 1)]
    below, up = own.copy(), np.zeros_like(own)  # a node with all that is below it; its message to the parent
    for level in reversed(levels):
        up[level] = _spread(below[level], model.pair.T)
        np.add.at(below, trees.parent[level], up[level])
    whole, edges = below.copy(), np.zeros((2, 2))
    for level in levels:
        rest = whole[trees.parent[level]] - up[level]  # the parent without what this child told it
        whole[level] = below[level] + _spread(rest, model.pair)
        joint = rest[:, :, None] + model.pair + below[level][:, None, :]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        edges += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -50, 50))), edges


def fit(pages: list[list[Node]], labels: list[list[int]]) -> Model:
    """Weights and potentials of the greatest likelihood of the labels: expected counts meet the observed ones."""
    trees, y = forest(pages), np.concatenate(labels).astype(float)
    child = np.flatnonzero(trees.parent >= 0)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[trees.parent[child]].astype(int), y[child].astype(int)), 1)
    values, mean, square = np.zeros(FEATURES + 4), 0.0, 0.0
    for step in range(1, STEPS + 1):
        p, edges = marginals(Model(values[:FEATURES], values[FEATURES:].reshape(2, 2)), trees)
        slope = np.concatenate([trees.features.T @ (y - p), (seen - edges).ravel()]) / len(pages) - RIDGE * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(values[:FEATURES], values[FEATURES:].reshape(2, 2))


# How pages name their parts: (tag, attributes) of the article and of everything around and inside it.
ARTICLES = [("article", ""), ("article", ""), ("main", ""), ("div", 'class="post-content"'), ("div", 'id="content"'),
            ("section", 'class="entry"'), ("div", 'class="article-body"'), ("div", 'role="main"'), ("", ""), ("", "")]
WRAPPERS = ["layout", "container", "wrapper", "row", "page"]
AROUND = [("nav", ""), ("ul", 'class="menu"'), ("div", 'id="nav"'), ("header", ""), ("div", 'class="header"'), ("aside", ""),
          ("div", 'class="sidebar"'), ("div", 'class="related"'), ("div", 'class="cookie-notice"'), ("div", 'id="consent"'),
          ("div", 'class="ad"'), ("div", 'class="ad"'), ("div", 'class="sponsored"'), ("form", ""), ("div", 'class="newsletter"'), ("footer", ""),
          ("footer", ""), ("div", 'class="footer"'), ("section", 'class="comments"'), ("div", 'id="comments"'), ("div", 'class="share"')]
INSIDE = [("div", 'class="ad"'), ("aside", ""), ("div", 'class="promo"'), ("form", ""), ("div", 'class="related"'), ("ul", 'class="share"')]


def labelled_page(texts: list[str], random: np.random.Generator) -> tuple[list[Node], list[int]]:
    """A page put together from parts in random layout, and which of its nodes are content."""
    pick = lambda some: some[random.integers(len(some))]
    escape = lambda text: text.replace("&", "&amp;").replace("<", "&lt;")

    def part(kind: tuple[str, str]) -> str:
        lines = []
        for _ in range(random.integers(1, 5)):
            text = escape(pick(texts))[:random.integers(10, 300)]
            form = random.integers(4)
            lines.append(f'<li><a href="#">{text[:20]}</a></li>' if form == 0 else f"<p>{text}</p>" if form == 1 else
                         f"<div>{text}</div>" if form == 2 else text)
        return f"<{kind[0]} {kind[1]}>{''.join(lines)}</{kind[0]}>"

    blocks = [f"<h1>{escape(pick(texts))[:60]}</h1>"]
    for _ in range(random.integers(1, 9)):
        text, form = escape(pick(texts)), random.integers(12)
        blocks.append(f"<ul><li>{text[:80]}</li><li>{text[:120]}</li></ul>" if form == 0 else f"<h2>{text[:40]}</h2>" if form == 1 else
                      f"<blockquote>{text}</blockquote>" if form == 2 else f"<div>{text}</div>" if form == 3 else
                      f"<hr>{text}<hr>" if form == 4 else f"<p>{text[:random.integers(2, 30) if form < 8 else 2000]}</p>")
    if random.random() < 0.3:
        blocks.insert(random.integers(1, len(blocks) + 1), "\1" + part(pick(INSIDE)) + "\2")
    tag, names = pick(ARTICLES)
    before, after = ("".join(part(pick(AROUND)) for _ in range(random.integers(0, 4 if tag else 2))) for _ in range(2))
    # Signs that no text holds mark where content begins and ends; they are taken out of the blocks again.
    marked = re.sub(r">([^<\1\2]+)<", ">\3\\1<", re.sub("\1.*?\2", lambda m: "\1" + m[0][1:-1].replace(">", ">\4") + "\2", "".join(blocks), flags=re.S))
    page = f"{before}<{tag} {names}>{marked}</{tag}>{after}" if tag else before + marked + after
    for _ in range(random.integers(3)):
        outer = "".join(part(pick(AROUND)) for _ in range(random.integers(2)))
        page = f'{outer}<div class="{pick(WRAPPERS)}">{page}</div>'
    nodes = read(f"<html><body>{page}</body></html>")
    good, size, labels = np.zeros(len(nodes)), np.zeros(len(nodes)), [0] * len(nodes)
    for k in reversed(range(len(nodes))):
        node = nodes[k]
        if not node.tag:
            size[k] = len(node.text)
            good[k] = size[k] * ("\3" in node.text and "\4" not in node.text)
            nodes[k] = node._replace(text=re.sub("[\1-\4]", "", node.text) or " ")
        labels[k] = int(good[k] > 0.5 * size[k] and node.tag not in ("#page", "html", "body")
                        and node.names not in WRAPPERS)
        if node.parent >= 0:
            good[node.parent] += good[k]
            size[node.parent] += size[k]
    return nodes, labels


def train(pages: DataFrame, sample: int = SAMPLE_PAGES, made: int = TRAINING_PAGES) -> Model:
    """Fits the model on labelled pages that are filled with texts of a bounded sample of ``pages``."""
    some, order = pages.select("page_id", "html").where("html IS NOT NULL"), [F.xxhash64("page_id"), F.col("page_id")]
    # Ids are chosen first, so that whole pages leave the tasks only for them. Of pages that share an id the least one counts.
    ids = some.select("page_id").distinct().orderBy(*order).limit(sample).withColumnRenamed("page_id", "chosen")
    chosen = some.join(F.broadcast(ids), F.col("page_id").eqNullSafe(F.col("chosen")), "left_semi").groupBy("page_id").agg(
        F.min("html").alias("html")).orderBy(*order)
    texts = [n.text for r in chosen.select("html", "page_id").collect() for n in read(r["html"]) if len(n.text) > 60]
    texts, random = texts or ["A page without any text, to learn from its elements only."], np.random.default_rng(5)
    rows = [labelled_page(texts, random) for _ in range(made)]
    return fit([nodes for nodes, _ in rows], [labels for _, labels in rows])


def main_texts(model: Model, pages: list[str | None]) -> list[str]:
    """The blocks of each page that are content, joined by a blank line; empty for a null page."""
    trees = [read(page or "") for page in pages]
    content, first, out = marginals(model, forest(trees))[0], 0, []
    for nodes in trees:
        out.append("\n\n".join(n.text for n, p in zip(nodes, content[first:first + len(nodes)], strict=True)
                               if not n.tag and p >= 0.5))
        first += len(nodes)
    return out


def extractor(model: Model, together: int = 256) -> Column:
    """A column function from a page's HTML to its main text. ``together``: pages whose trees are worked on at once."""
    ship_package()

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            rows = batch.tolist()
            yield pd.Series([t for k in range(0, len(rows), together) for t in main_texts(model, rows[k:k + together])],
                            dtype=object)

    return extract
