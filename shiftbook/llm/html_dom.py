"""A small, forgiving reader of HTML: block elements in page order, with the text each holds itself."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

#: Elements that hold plain characters up to their end tag, none of them text of the page.
RAW = "script|style|title|textarea"
#: Other elements whose content is never text of the page.
HIDDEN = frozenset("noscript template select button iframe svg object".split())
#: A quote opens a string only right after an equals sign; elsewhere it is a character like others.
#: A slash ends a self-closed tag after its name, white space or a quote; elsewhere it belongs to an unquoted value.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})(?=[\s/>])(?:(?:[^>]*[\s\"'])?/>|[^>]*>(?:.*?</\1\s*>|.*\Z))"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
SELF_CLOSED = re.compile(r"(?:^|[\s\"'])/\Z|^[^=]*/\Z")
NAMES = re.compile(r"\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME = re.compile(r"[a-z]+")
#: Elements that flow inside a line of text; all others end the text before them.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output "
    "picture q ruby rb rp rt s samp small source span strike strong sub sup time tt u var wbr input".split()
)
#: Block elements that hold nothing.
VOID = frozenset("area base basefont col embed frame hr link meta param track".split())
#: Elements that close an open one of the listed kinds, up to the nearest container.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "body": {"head"},
}
HOLDS = frozenset("ul ol dl table article section div main aside nav header footer form body html blockquote".split())


@dataclass
class Node:
    """A block element. ``texts`` holds (place in the page, text) of its own text between blocks."""

    tag: str
    parent: int
    depth: int
    names: tuple[str, ...] = ()
    texts: list[tuple[int, str]] = field(default_factory=list)
    linked: int = 0
    fields: int = 0


def markup(html: str) -> list[re.Match]:
    """Tags, comments and raw elements in page order, in time that grows with the page's length only.

    After the last ``>`` no tag can end, so only a comment is looked for there.
    """
    last = html.rfind(">") + 1
    found = list(TOKEN.finditer(html, 0, last))
    if found and found[-1].end() == last:  # it may go on to the end of the page
        found[-1] = TOKEN.match(html, found[-1].start())
    comment = html.find("<!--", max(last, found[-1].end() if found else 0))
    return found + ([TOKEN.match(html, comment)] if comment >= 0 else [])


def hidden_parts(tags: list[re.Match], end: int) -> dict[int, int]:
    """Where the page goes on after each hidden element, by the number of the tag that opens it.

    An element without an end tag of its own in the container around it hides
    only what comes before the next block.
    """
    names = [m[3].lower() if m[3] else "" for m in tags]
    goes_on: dict[int, int] = {}
    open_at: list[int] = []
    unclosed: list[int] = []
    for i, (m, tag) in enumerate(zip(tags, names)):
        if tag not in HIDDEN and tag not in HOLDS:
            continue
        if not m[2]:
            if tag in HIDDEN and SELF_CLOSED.search(m[4]):
                goes_on[i] = m.end()
            else:
                open_at.append(i)
            continue
        for k in range(len(open_at) - 1, -1, -1):
            if names[open_at[k]] == tag:
                unclosed += open_at[k + 1 :]
                if tag in HIDDEN:
                    goes_on[open_at[k]] = m.end()
                del open_at[k:]
                break
    block = end
    waiting = {i for i in unclosed + open_at if names[i] in HIDDEN}
    for i in range(len(tags) - 1, -1, -1) if waiting else ():
        if i in waiting:
            goes_on[i] = block
        elif names[i] and names[i] not in INLINE and names[i] not in HIDDEN and names[i] not in ("option", "optgroup"):
            block = tags[i].start()
    return goes_on


def read(html: str | None) -> list[Node]:
    """Block elements in page order, after a root that holds all; a parent always comes before its children."""
    nodes = [Node("root", -1, 0)]
    open_at, run, place, links = [0], [], 0, 0

    def close_run() -> None:
        nonlocal place
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            nodes[open_at[-1]].texts.append((place, text))
            place += 1

    def close(tags: set[str], within: frozenset[str] = frozenset()) -> None:
        for i in range(len(open_at) - 1, 0, -1):
            tag = nodes[open_at[i]].tag
            if tag in tags:
                del open_at[i:]
                return
            if tag in within:
                return

    def add(text: str) -> None:
        run.append(text)
        if links > 0:
            nodes[open_at[-1]].linked += len(text.split())

    at, html = 0, html or ""
    tags = markup(html)
    goes_on = hidden_parts(tags, len(html))
    for i, m in enumerate(tags):
        if m.start() < at:  # inside a hidden element
            continue
        if m.start() > at:
            add(html[at : m.start()])
        at = goes_on.get(i, m.end())
        tag = m[3].lower() if m[3] else None
        if tag is None or tag in HIDDEN:
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if m[2] else 1
            elif tag == "br":
                run.append(" ")
            elif tag == "input":
                nodes[open_at[-1]].fields += 1
            continue
        close_run()
        links = 0
        if m[2]:
            close({tag})
            continue
        if tag in VOID:
            continue
        close({"p"}, HOLDS)
        if tag in ENDS:
            close(ENDS[tag], HOLDS - {"body"} if tag == "body" else HOLDS)
        names = tuple(n for value in NAMES.findall(m[4]) for n in NAME.findall("".join(value).lower())) if "=" in m[4] else ()
        nodes.append(Node(tag, open_at[-1], len(open_at), names))
        open_at.append(len(nodes) - 1)
    if at < len(html):
        add(html[at:])
    close_run()
    return nodes
