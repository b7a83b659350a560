"""A small reader of HTML pages: blocks of text with the elements that hold them.

Pages are read as browsers read them where it matters here: end tags may be missing, comments,
scripts and styles hold no text, and character references are decoded.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# A comment, a declaration, an element whose content is no text of the page, or a tag. What never ends runs to the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role|itemprop|hidden|aria-label)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
SPACE = re.compile(r"\s+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
# A new one of these ends an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("html body table ul ol dl article section div main aside nav header footer form blockquote td th".split())


class Node(NamedTuple):
    """An element, or a block of text (``tag`` is empty) as a leaf. The parent comes before its children."""

    parent: int
    tag: str
    names: str  # the values of class, id and role, in lower case
    text: str
    linked: int  # characters of the text inside links


def read(page: str) -> list[Node]:
    """The elements and text blocks of a page, in page order; node 0 is the page itself."""
    nodes, stack = [Node(-1, "#page", "", "", 0)], [0]
    parts: list[str] = []
    linked, links, at = 0, 0, 0

    def flush() -> None:
        nonlocal linked
        text = SPACE.sub(" ", "".join(parts)).strip()
        if text:
            nodes.append(Node(stack[-1], "", "", text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            text = html.unescape(raw) if "&" in raw else raw
            parts.append(text)
            linked += len(text) if links else 0

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                links = max(0, links + (-1 if m[2] else 1))
            continue
        flush()
        links = 0
        if m[2]:
            for k in range(len(stack) - 1, 0, -1):
                if nodes[stack[k]].tag == tag:
                    del stack[k:]
                    break
                if tag == "p" and nodes[stack[k]].tag in SCOPES:
                    break
            continue
        # A block ends an open paragraph; a list item, cell or row ends the one before it.
        ends = CLOSES.get(tag, {"p"})
        for k in range(len(stack) - 1, 0, -1):
            open_tag = nodes[stack[k]].tag
            if open_tag in ends:
                del stack[k:]
                break
            if open_tag in SCOPES and open_tag not in ("td", "th"):
                break
        names = " ".join("".join(x) or "hidden" for x in NAMES.findall(m[4])).lower() if m[4] else ""
        nodes.append(Node(stack[-1], tag, names, "", 0))
        if tag not in VOID and not m[4].endswith("/"):
            stack.append(len(nodes) - 1)
    add(page[at:])
    flush()
    return nodes
