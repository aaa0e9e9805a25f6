"""Main text of web pages by tree scoring.

Blocks of text earn points for their length and commas, discounted by the share of
their text that is links, and pass them up to their ancestors: in full to the parent
and to elements that mark a page's content, half as much with each further step.
The container with the most points is kept, with those of its siblings that look like
part of the same text.

Elements that never hold main text (scripts, forms, navigation, headers, footers,
asides) take no part.  Those whose class or id speaks of something else (adverts,
notices, comments, sidebars) give nothing to the text around them.  A single paragraph or heading is
judged by its whole name, as one word of it may well describe the text.  Hidden elements take no part.  As layout wrappers
have such names too, they may still hold the main text: if they have an article or main
element, or far more text than the rest of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from lakestrata.llm.common import append_columns

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is not markup.
RAW = "script|style|template|noscript|textarea|iframe|title|svg|math|object|canvas|video|audio|select"
#: Elements that hold no main text.
ASIDE = frozenset("nav header footer aside form button dialog menu head".split())
#: Elements that mark the page's content.
CONTENT = frozenset(("article", "main"))
#: Elements that stand in a line of text; all others begin a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var br img wbr".split()
)
#: Blocks of text rather than containers.
TEXTUAL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption td th tr".split())
#: Elements that end, without an end tag, where the named one begins.
ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr", "td", "th"),
    **dict.fromkeys(("tbody", "thead", "tfoot"), ("tbody", "thead", "tfoot", "tr", "td", "th", "caption")),
}
#: Elements around a new list item that do not keep the item before it open; for parts of tables only a table does.
LOOSE = frozenset(("div", "address", "p"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Words in a class or id that mark an element as something else than main text.
UNLIKELY = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "discussion disqus footer header menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Those that say so even beside other words in the name of a paragraph, a heading or a part of a line.
CERTAIN = frozenset(
    "ad ads advert advertisement adverts advertising cookie cookies disqus newsletter popup promo sponsor sponsored subscribe".split()
)
#: Those that mark what readers wrote; not even an article element inside is the page's own.
REPLIES = frozenset("comment comments discussion disqus replies reply".split())
#: Words that make a name tell what an element has or lacks, not what it is: ``has-sidebar``.
STATES = frozenset(("has", "no", "with", "without"))
#: What the points of text count for if the names around it speak against it.
DOUBTED = 0.1

_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>",
    re.S | re.I,
)
_ATTRIBUTES = re.compile(r"([^\s=/\"'>]++)(?:\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s>]++))?+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_SPLIT = re.compile(r"[^a-z]+")


class Node:
    """An element, with the points of the text below it.

    ``apart``: the text inside is no part of the text around.  ``doubted``: the element is apart or stands
    in one that is, with no article or main element in between; in what readers wrote (``replies``) those don't help.
    """

    __slots__ = ("name", "parent", "depth", "apart", "doubted", "replies", "points", "full", "length", "linked", "kept")

    def __init__(self, name: str, parent: Node | None, unlikely: bool = False, replies: bool = False) -> None:
        self.name, self.parent, self.depth = name, parent, parent.depth + 1 if parent else 0
        self.replies = replies or parent is not None and parent.replies
        self.apart = unlikely and name not in CONTENT or replies
        self.doubted = self.apart or self.replies or parent is not None and parent.doubted and (unlikely or name not in CONTENT)
        self.points, self.full, self.length, self.linked, self.kept = 0.0, 0.0, 0, 0, False


def _judged(attributes: str, whole: bool) -> tuple[bool, bool, bool]:
    """Whether an element's attributes say that it is unlikely to be main text, that readers wrote it, that nobody sees it.

    ``whole``: one unlikely word is not enough, unless it is a certain one.
    """
    names: list[str] = []
    unseen = False
    for key, value in _ATTRIBUTES.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            names += value.strip("\"'").lower().split()
        elif key == "hidden" or key == "style" and _UNSEEN.search(value):
            unseen = True
    telling = [w for name in names if STATES.isdisjoint(words := _SPLIT.split(name)) for w in words if w]
    if whole and not CERTAIN.intersection(telling) and not UNLIKELY.issuperset(telling):
        telling = []
    return not UNLIKELY.isdisjoint(telling), not REPLIES.isdisjoint(telling), unseen


def _ended(node: Node, name: str, opened: Counter[str]) -> Node | None:
    """The outermost of the open elements that end, without an end tag, where an element ``name`` begins."""
    out = None
    if node.name == "p" or node.name == name and name in TEXTUAL and name != "blockquote" or {node.name, name} <= HEADINGS:
        out = node
    box: Node | None = node if any(opened[n] for n in ENDS.get(name, ())) else None
    while box is not None:
        if box.name in ENDS[name]:
            out = box
        elif box.name == "table" or name in ("li", "dt", "dd") and box.name not in LOOSE:
            break
        box = box.parent
    return out


def blocks(html: str, names: bool = True) -> list[tuple[Node, str, int]]:
    """The page's blocks of text in order: container, text and number of characters in links.

    Without ``names``, no element is unlikely.
    """
    root = node = Node("", None)
    skipped: Node | None = None  # the outermost element that takes no part
    muted: Node | None = None  # where a part of a line began that takes none
    mute, depth = "", 0
    opened: Counter[str] = Counter()
    out: list[tuple[Node, str, int]] = []
    line: list[str] = []
    links = linked = last = 0

    def close_block() -> None:
        nonlocal linked
        if line and (text := " ".join("".join(line).split())):
            out.append((node, text, linked))
        line.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and skipped is None and muted is None:
            text = unescape(raw)
            line.append(text)
            linked += len(text) if links else 0

    def leave(last: Node) -> None:
        """Close all elements up to ``last``."""
        nonlocal node, skipped, muted
        while node.depth >= last.depth:
            opened[node.name] -= 1
            node = node.parent
        if skipped is not None and skipped.depth > node.depth:
            skipped = None
        if muted is not None and muted.depth > node.depth:
            muted = None

    for tag in _TAG.finditer(html):
        add(html[last : tag.start()])
        last = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in INLINE:
            if name == "a":
                links = 0 if tag[2] else 1
            elif name == "br" and skipped is None:
                line.append(" ")
            if muted is None and names and tag[4] and not tag[2] and name not in VOID:
                unlikely, _, unseen = _judged(tag[4], whole=True)
                if unlikely or unseen:
                    muted, mute, depth = node, name, 1
            elif muted is not None and name == mute:
                depth += -1 if tag[2] else 1
                muted = muted if depth else None
            continue
        close_block()
        if name in VOID and name != "hr":
            continue
        if tag[2]:
            if opened[name] > 0:
                end = node
                while end.name != name:
                    end = end.parent
                leave(end)
                links = 0
            continue
        if (ended := _ended(node, name, opened)) is not None:
            leave(ended)
        if name == "hr":
            continue
        unlikely, replies, unseen = _judged(tag[4], name in TEXTUAL) if tag[4] and skipped is None else (False, False, False)
        named = names and name not in ("body", "html")
        node = Node(name, node, named and unlikely, named and replies)
        opened[name] += 1
        if skipped is None and (name in ASIDE or unseen):
            skipped = node
    add(html[last:])
    close_block()
    return out


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; empty if there is none."""
    found = blocks(html or "")
    kept, doubted = _main_blocks(found)
    if doubted and 2 * _unlinked(kept) < _unlinked(found):
        # nearly all text has unlikely names around it, in pieces: they tell nothing on this page
        kept, _ = _main_blocks(blocks(html or "", names=False))
    return "\n".join(text for _, text, _ in kept)


def _unlinked(found: list[tuple[Node, str, int]]) -> int:
    return sum(max(0, len(text) - linked) for _, text, linked in found)


def _main_blocks(found: list[tuple[Node, str, int]]) -> tuple[list[tuple[Node, str, int]], bool]:
    """The blocks of the main text, and whether the names around them speak against it."""
    met: dict[Node, None] = {}  # all elements with text, each once
    for node, text, linked in found:
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - min(1, linked / len(text)))
        box: Node | None = node
        while box is not None and box not in met:
            met[box] = None
            box = box.parent
        while node.name in TEXTUAL and not node.apart and node.parent is not None:
            node = node.parent
        node.points += points
        node.full += points
        node.length += len(text)
        node.linked += linked
    inwards = sorted(met, key=lambda n: n.depth)
    for box in reversed(inwards):
        if box.parent is not None and not box.apart:
            box.parent.points += box.points / 2
            box.parent.full += box.full
            box.parent.length += box.length
            box.parent.linked += box.linked
    worth = lambda n: n.full if n.name in CONTENT else n.points
    density = lambda n: n.linked / max(1, n.length)
    scored = [n for n in met if n.length]
    if not scored:
        return [], False
    best = max(scored, key=lambda n: worth(n) * (1 - density(n)) * (DOUBTED if n.doubted else 1))
    if worth(best) <= 0:
        return [], False
    for n in scored:
        n.kept = n is best or (
            n.parent is best.parent and best.name not in CONTENT and not n.apart
            and worth(n) >= max(2, worth(best) / 5) and density(n) < 0.3
        )
    for n in inwards:
        n.kept = n.kept or not n.apart and n.parent is not None and n.parent.kept
    beside = best.parent if best.name not in CONTENT and not best.apart else None
    return [
        (node, text, linked) for node, text, linked in found
        if node.kept
        or beside is not None and node.name in TEXTUAL and not node.apart and node.parent is beside and linked < len(text) / 4
    ], best.doubted


def extract(pages: DataFrame, html: str = "html", text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """The pages with their main ``text`` and its number of characters in place of the markup.

    A null or empty page, or one without main text, has an empty text.  Markup may be broken: elements
    left open end where their surroundings do.  Existing columns named like the results are replaced.
    """

    def read(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = [main_text(h) for h in batch.column(html).to_pylist()]
        return [pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]

    return append_columns(pages, read, [StructField(text, StringType()), StructField(n_chars, LongType())], drop=(html,))
