"""Reading markup into a flat list of nodes.

Nodes stand in document order.  Each element says where its last descendant
is, so all it holds is one slice of the list, and where it begins and ends in
the markup.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from typing import NamedTuple

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style".split())
# Elements whose content is text too when a page is read as browsers do.
PLAIN = RAW | frozenset("textarea title iframe noembed noframes xmp".split())

TAG = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"'=]|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)>|[!?/][^>]*>?)""", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
REFERENCE = re.compile(r"&(?:#([0-9]+);?|#[xX]([0-9a-fA-F]+);?|[a-zA-Z][a-zA-Z0-9]*;?)")

# What a start tag ends inside the innermost open table, if it is open there.
ENDS = {
    "td": ("td", "th", "caption"), "th": ("td", "th", "caption"), "tr": ("tr", "caption"),
    "tbody": ("tbody", "thead", "tfoot", "caption"), "thead": ("tbody", "thead", "tfoot", "caption"),
    "tfoot": ("tbody", "thead", "tfoot", "caption"),
}


class Node(NamedTuple):
    """An element, or with an empty ``tag`` a run of text.  ``last`` is the
    number of its last descendant (or its own), ``table`` that of the innermost
    table around it (-1: none), ``start`` and ``stop`` its place in the markup."""

    no: int
    tag: str
    last: int
    table: int
    text: str
    start: int
    stop: int


def decode(text: str) -> str:
    """Text with all character references decoded, as the HTML standard says."""
    def one(match: re.Match) -> str:
        digits, hexadecimal = match.groups()
        if not digits and not hexadecimal:
            return html.unescape(match[0])
        number = int(digits or hexadecimal, 10 if digits else 16)
        if not number or number > 0x10FFFF or 0xD800 <= number < 0xE000:
            return "�"
        if 0x80 <= number < 0xA0:  # read as Windows-1252, where that has a character
            return bytes([number]).decode("cp1252", "ignore") or chr(number)
        return chr(number)

    return REFERENCE.sub(one, text) if "&" in text else text


def attributes(markup: str, node: Node) -> dict[str, str]:
    """Attributes of an element; names in lower case, the first of equal ones counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(TAG.match(markup, node.start)[3]):
        found.setdefault(name.lower(), decode("".join(values)))
    return found


def parse(markup: str, as_browsers: bool = False) -> list[Node]:
    """Nodes of a page (line ends as ``\\n``, see ``lines_joined``).

    Elements nest as their tags stand: an end tag closes the nearest open
    element of its name with all inside it, and is ignored without one.
    ``as_browsers`` adds the rules that give tables their shape: cells, rows
    and sections end where the next one begins, and no end tag inside a table
    closes anything around it.
    """
    raw = PLAIN if as_browsers else RAW
    tags, lasts, tables, texts, starts, stops = [], [], [], [], [], []
    open_: list[int] = []
    in_tables = [-1]
    at, text_from = 0, 0

    def add(tag: str, text: str, start: int, stop: int) -> None:
        tags.append(tag)
        lasts.append(len(lasts))
        tables.append(in_tables[-1])
        texts.append(text)
        starts.append(start)
        stops.append(stop)

    def close(names: tuple[str, ...], before: int, stop: int, within_table: bool) -> None:
        for depth in range(len(open_) - 1, -1, -1):
            tag = tags[open_[depth]]
            if tag in names:
                for i, node in enumerate(open_[depth:]):
                    lasts[node] = len(tags) - 1
                    stops[node] = before if i else stop
                    if tags[node] == "table":
                        in_tables.remove(node)
                del open_[depth:]
                return
            if within_table and (tag == "table" or tag in ("td", "th", "caption") and names[0] not in ENDS and names[0] != "table"):
                return

    while True:
        at = markup.find("<", at)
        match = TAG.match(markup, at) if at >= 0 else None
        if at >= 0 and not match:  # a sign in the text
            at += 1
            continue
        end = at if match else len(markup)
        if end > text_from:
            add("", decode(markup[text_from:end]), text_from, end)
        if not match:
            break
        at = text_from = match.end()
        ending, tag = match[1], (match[2] or "").lower()
        if not tag:
            continue
        if ending:
            close((tag,), match.start(), at, as_browsers)
            continue
        if as_browsers:
            if tag in ENDS:
                close(ENDS[tag], match.start(), match.start(), True)
            elif tag == "a":
                close(("a",), match.start(), match.start(), True)
            elif tag == "table" and next((tags[n] for n in reversed(open_) if tags[n] in ("table", "td", "th", "caption")), "") == "table":
                close(("table",), match.start(), match.start(), True)
        add(tag, "", match.start(), at)
        if tag in VOID:
            continue
        if tag in raw:
            over = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(markup, at)
            inner, at = (over.start(), over.end()) if over else (len(markup), len(markup))
            if inner > text_from:
                text = markup[text_from:inner]
                add("", decode(text) if tag in ("textarea", "title") else text, text_from, inner)
            element = len(tags) - 1 - (inner > text_from)
            lasts[element], stops[element] = len(tags) - 1, at
            text_from = at
            continue
        open_.append(len(tags) - 1)
        if tag == "table":
            in_tables.append(len(tags) - 1)
    for node in open_:
        lasts[node], stops[node] = len(tags) - 1, len(markup)
    return [Node(*fields) for fields in zip(range(len(tags)), tags, lasts, tables, texts, starts, stops)]


def lines_joined(markup: str) -> str:
    """Markup with every line end as ``\\n``."""
    return markup.replace("\r\n", "\n").replace("\r", "\n")


def outermost(elements: list[Node]) -> list[Node]:
    """Those of ``elements`` that none of the others holds."""
    found: list[Node] = []
    for node in sorted(elements):
        if not found or node.no > found[-1].last:
            found.append(node)
    return found


def middle_rows(nodes: list[Node], head: int, tail: int) -> list[Node]:
    """Rows of tables with more than ``head`` rows, except the first ``head``
    and the last ``tail``."""
    rows = [n for n in nodes if n.tag == "tr"]
    numbers = [n.no for n in rows]
    found = []
    for table in nodes:
        if table.tag == "table":
            own = rows[bisect_right(numbers, table.no) : bisect_right(numbers, table.last)]
            found += own[head : max(head, len(own) - tail)]
    return found


def without(nodes: list[Node], removed: list[Node]) -> list[Node]:
    """``nodes`` without the elements ``removed`` and all they hold."""
    gone = [False] * len(nodes)
    for node in outermost(removed):
        gone[node.no : node.last + 1] = [True] * (node.last + 1 - node.no)
    number, numbers = -1, []
    for is_gone in gone:
        number += not is_gone
        numbers.append(number)
    return [n._replace(no=numbers[n.no], last=numbers[n.last], table=numbers[n.table] if n.table >= 0 else -1)
            for n in nodes if not gone[n.no]]


def cut(markup: str, removed: list[Node]) -> str:
    """``markup`` without the elements ``removed``."""
    out, at = [], 0
    for node in outermost(removed):
        out.append(markup[at : node.start])
        at = max(at, node.stop)
    return "".join(out) + markup[at:]


def paths(nodes: list[Node], wanted: frozenset[str]) -> dict[int, str]:
    """Path in a browser's page to each element with a ``wanted`` tag; steps
    are counted among siblings of one name where there are several.  Parts that
    browsers add (``html``, ``body``, ``tbody``) are named too."""
    parents, siblings, above = [], {}, []
    for n in nodes:
        while above and nodes[above[-1]].last < n.no:
            above.pop()
        parents.append(above[-1] if above else -1)
        if n.tag:
            siblings.setdefault((parents[-1], n.tag), []).append(n.no)
            above.append(n.no)
    found: dict[int, str] = {}
    for n in nodes:
        if n.tag in wanted:
            steps, no = [], n.no
            while no >= 0:
                same = siblings[parents[no], nodes[no].tag]
                steps.append(nodes[no].tag + (f"[{bisect_right(same, no)}]" if len(same) > 1 else ""))
                if nodes[no].tag == "tr" and parents[no] >= 0 and nodes[parents[no]].tag == "table":
                    steps.append("tbody")
                no = parents[no]
            if steps[-1] != "html":
                steps += ["html"] if steps[-1] in ("head", "body") else ["body", "html"]
            found[n.no] = "/" + "/".join(reversed(steps))
    return found
