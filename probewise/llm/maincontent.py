"""The main text of web pages, by minimum cuts.

A page becomes a row of text blocks. A classifier gives each block a cost for
calling it content and one for calling it boilerplate; neighbours and blocks
of one parent element cost extra if they are called differently. The cheapest
labelling of the whole page is a minimum cut, found by maximum flow.

Headers go, but the headings in an article's own header are its headline and stay.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that stand in a line of text; any other element begins a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr "
    "q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown or belongs to a control.
SILENT = frozenset("script style template noscript iframe object svg canvas title select option button textarea".split())
# An end tag is implied before these, if the same element is open.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

BOILERPLATE_ELEMENTS = frozenset("nav header footer aside form menu dialog fieldset".split())
CONTENT_ELEMENTS = frozenset("article main".split())
# Words in class names, ids and roles.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disclaimer disqus footer form header login masthead menu modal nav navbar navigation "
    "newsletter notice notices pagination popup promo promoted promotion related replies reply search share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())
# What others have written stays boilerplate, whatever elements it is made of.
READER_NAMES = frozenset("comment comments disqus replies reply".split())
# A name after one of these says what a page has or lacks, not what an element is.
_QUALIFIERS = frozenset("has hide no not show with without".split())

# Log-odds of being content: what the nearest telling element says, and what the text itself does.
ELEMENT_ODDS = 6.0
# Where no element says content, one that holds more of the text than this is a wrapper, and its name says nothing.
WRAPPER_SHARE = 0.8
BASE_ODDS = -0.6
WORD_ODDS = 0.08
MOST_WORDS = 40
LINK_ODDS = -4.0
SENTENCE_ODDS = 0.8
HEADING_ODDS = 0.6

# What unlike labels cost between neighbours, and more between those of one parent.
NEIGHBOUR_COST = 0.5
SIBLING_COST = 0.7

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+[^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NAME_WORDS = re.compile(r"[a-z]+")
_SENTENCE = re.compile(r"[.!?…](?:\s|$)")


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    parent: int  # number of the element that holds it
    said: int  # 1 inside an element for content, -1 inside one for boilerplate, else 0
    heading: bool


@dataclass
class _Teller:
    """What an element says about the text inside, and what one around it says."""

    said: int
    final: bool  # no element inside says otherwise
    around: _Teller | None
    order: int  # how many say something around it
    size: int = 0  # characters of text inside
    headline: bool = False  # the header of an article, whose headings belong to it


@dataclass
class _Element:
    name: str
    number: int
    teller: _Teller | None
    silent: bool
    block: int  # depth of the nearest element that is not inline, itself included
    parent: int  # number of the element around that one


@dataclass
class _Page:
    """Collects blocks while tags go by."""

    blocks: list[Block] = field(default_factory=list)
    tellers: list[_Teller | None] = field(default_factory=list)
    open: list[_Element] = field(default_factory=lambda: [_Element("", 0, None, False, 0, 0)])
    depths: dict[str, list[int]] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    links: int = 0
    count: int = 0

    def text(self, raw: str) -> None:
        if not raw or self.open[-1].silent:
            return
        self.parts.append(raw)
        if self.links:
            self.linked += len(raw)

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.parts)).split()) if self.parts else ""
        if text:
            own = self.open[-1]
            name, teller = self.open[own.block].name, own.teller
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            self.blocks.append(Block(text, min(self.linked, len(text)), own.parent, 0, heading))
            self.tellers.append(teller)
            if teller:
                teller.size += len(text)
        self.parts, self.linked = [], 0

    def start(self, name: str, attributes: str) -> None:
        if name not in INLINE:
            self.end_block()
        if name == "br":
            self.parts.append(" ")
        if name in VOID:
            return
        if name in SELF_CLOSING and any(e.name == name for e in self.open[-4:]):
            self.end(name)
        above, depth = self.open[-1], len(self.open)
        self.count += 1
        self.links += name == "a"
        self.depths.setdefault(name, []).append(depth)
        block, parent = (above.block, above.parent) if name in INLINE else (depth, self.open[above.block].number)
        self.open.append(_Element(name, self.count, _teller(name, attributes, above.teller), above.silent or name in SILENT, block, parent))

    def end(self, name: str) -> None:
        if name not in INLINE:
            self.end_block()
        depths = self.depths.get(name)
        # An inline end tag never closes a block element around it.
        if not depths or name in INLINE and self.open[-1].block > depths[-1]:
            return
        for e in reversed(self.open[depths[-1] :]):
            self.links -= e.name == "a"
            self.depths[e.name].pop()
            self.open.pop()

    def finish(self) -> list[Block]:
        """The blocks, with what the nearest element that is no wrapper says about each."""
        self.end_block()
        told = any(t and t.said > 0 for t in self.tellers)
        most = WRAPPER_SHARE * sum(len(b.text) for b in self.blocks)
        chains: dict[int, _Teller] = {id(t): t for t in self.tellers if t}
        for t in list(chains.values()):
            while (t := t.around) and id(t) not in chains:
                chains[id(t)] = t
        # Elements inside come later, so sizes add up from the inside out.
        for t in sorted(chains.values(), key=lambda t: -t.order):
            if t.around:
                t.around.size += t.size
        for t in sorted(chains.values(), key=lambda t: t.order):
            if t.said < 0 and not told and not t.final and t.size > most:
                t.said, t.final = (t.around.said, t.around.final) if t.around else (0, False)
            elif t.around and t.around.final:
                t.said, t.final = t.around.said, True
        for b, t in zip(self.blocks, self.tellers, strict=True):
            b.said = t.said if t else 0
        return self.blocks


def _teller(name: str, attributes: str, around: _Teller | None) -> _Teller | None:
    """What an element says about its text; where it says nothing, what is said around it."""
    said, final = -1 if name in BOILERPLATE_ELEMENTS else int(name in CONTENT_ELEMENTS), False
    if attributes and name not in ("html", "body"):
        bad = good = False
        for m in _ATTRIBUTE.finditer(attributes):
            if m[1].lower() not in ("class", "id", "role"):
                continue
            for own in (m[2] or m[3] or m[4] or "").lower().split():
                words = _NAME_WORDS.findall(own)
                if words and words[0] not in _QUALIFIERS:
                    bad |= not BOILERPLATE_NAMES.isdisjoint(words)
                    good |= not CONTENT_NAMES.isdisjoint(words)
                    final |= not READER_NAMES.isdisjoint(words)
        if final or bad and not good:
            said = -1
        elif good and not bad:
            said = said or 1
    if name in ("h1", "h2") and around and around.headline:
        said = 1
    if not said:
        return around
    return _Teller(said, final, around, (around.order if around else 0) + 1, headline=name == "header" and around is not None and around.said > 0)


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space as single spaces."""
    found, at, size = _Page(), 0, len(page)
    while at < size:
        tag = _TAG.search(page, at)
        if tag is None:
            break
        found.text(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if tag[1]:
            found.end(name)
            continue
        found.start(name, tag[3])
        if name in ("script", "style", "textarea", "title"):
            # Their content has no tags; it ends at the end tag alone.
            close = re.compile(f"</{name}", re.I).search(page, at)
            at = close.start() if close else size
    found.text(page[at:])
    return found.finish()


def content_odds(block: Block) -> float:
    """Log-odds that a block is content."""
    words = min(block.text.count(" ") + 1, MOST_WORDS)
    odds = BASE_ODDS + WORD_ODDS * words + LINK_ODDS * block.linked / len(block.text)
    odds += SENTENCE_ODDS * bool(_SENTENCE.search(block.text)) + HEADING_ODDS * block.heading
    return odds + ELEMENT_ODDS * block.said


def cheapest_labels(gains: list[float], ties: list[tuple[int, int, float]]) -> list[bool]:
    """Labels of least cost: true costs ``-gains[i]``, and a tie costs its weight if its ends differ.

    Maximum flow from blocks that gain to blocks that lose, along the ties
    (Dinic's algorithm). True is what the source still reaches.
    """
    source, sink = len(gains), len(gains) + 1
    edges: list[list[int]] = [[] for _ in range(len(gains) + 2)]
    to: list[int] = []
    room: list[int] = []

    def link(a: int, b: int, there: float, back: float) -> None:
        edges[a].append(len(to))
        edges[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((round(there * 1000), round(back * 1000)))

    for i, gain in enumerate(gains):
        link(*((source, i) if gain > 0 else (i, sink)), abs(gain), 0)
    for a, b, weight in ties:
        link(a, b, weight, weight)
    while True:
        level = {source: 0}
        queue = [source]
        for a in queue:
            for e in edges[a]:
                if room[e] and to[e] not in level:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if sink not in level:
            return [i in level for i in range(len(gains))]
        turn = [0] * len(edges)  # the edge that each node tries next
        path: list[int] = []
        at = source
        while at != source or turn[source] < len(edges[source]):
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(i for i, e in enumerate(path) if not room[e])
                at = to[path[full] ^ 1]
                del path[full:]
            elif turn[at] == len(edges[at]):  # a dead end
                at = to[path.pop() ^ 1]
                turn[at] += 1
            else:
                e = edges[at][turn[at]]
                if room[e] and level.get(to[e]) == level[at] + 1:
                    path.append(e)
                    at = to[e]
                else:
                    turn[at] += 1


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty for an empty page or one without content."""
    found = blocks(page or "")
    gains = [content_odds(b) for b in found]
    if not gains or max(gains) <= 0:
        return ""
    ties = [(i, i + 1, NEIGHBOUR_COST + SIBLING_COST * (a.parent == b.parent)) for i, (a, b) in enumerate(zip(found, found[1:], strict=False))]
    last: dict[int, int] = {}
    for i, b in enumerate(found):
        if last.get(b.parent, i) < i - 1:
            ties.append((last[b.parent], i, SIBLING_COST))
        last[b.parent] = i
    return "\n".join(b.text for b, content in zip(found, cheapest_labels(gains, ties), strict=True) if content)


def extract(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``row`` (the input columns as a struct) and ``text``, one row per page."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text, na_action=None)

    return pages.select(F.struct("*").alias("row"), of(F.coalesce(F.col(html_column), F.lit(""))).alias("text"))
