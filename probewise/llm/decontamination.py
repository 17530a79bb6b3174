"""Benchmark decontamination by edit matching.

A document is contaminated where it holds a test item with few changed
characters. An item that may have k errors is cut into k + 1 pieces: a copy with
k errors leaves at least one piece intact (pigeonhole). All pieces are found
in one pass over a text. Short pieces also occur by chance, so a hit is checked
in steps: its piece with the neighbouring one, then four pieces, and so on up to
the whole item. Of m joined pieces, m - 1 errors are allowed: if both halves of
a stretch had more than their share, so would the stretch. No copy is lost. Edit
distances are computed with Myers' bit-parallel algorithm.

Items of a few words also stand in innocent texts. On request they are searched
for as well, unchanged and as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from unicodedata import east_asian_width

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.operators.dimension import broadcast_if_small, measure
from probewise.session import run_folder

ERRORS_PER_CHARACTER = 0.1
# Shorter items are only searched for on request.
LEAST_WORDS = 5
# As much as these words hold, for texts without spaces.
LEAST_LETTERS = 24
# Characters of test items that are searched for in one pass over the documents.
BLOCK_CHARACTERS = 4_000_000

MATCHES = "array<struct<item_id: long, distance: int>>"


def normal(text: str | None) -> str:
    """Lower case, with single spaces for white space."""
    return " ".join((text or "").lower().split())


def tells(text: str) -> bool:
    """Whether an item is long enough, in words or in letters and digits.

    A wide character, as in Chinese or Japanese, says as much as three letters.
    """
    letters = sum(3 if _wide(c) else 1 for c in text if c.isalnum())
    return len(text.split()) >= LEAST_WORDS or letters >= LEAST_LETTERS


def _wide(character: str) -> bool:
    return east_asian_width(character) == "W"


def _joined(a: str, b: str) -> bool:
    """Whether two neighbouring characters belong to one word. Wide ones stand for themselves."""
    return a.isalnum() and b.isalnum() and not _wide(a) and not _wide(b)


def distance_within(pattern: str, text: str, most: int) -> int | None:
    """The smallest edit distance between ``pattern`` and any part of ``text``; None above ``most``."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score, best = full, 0, len(pattern), len(pattern)
    for c in text:
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & top:
            score += 1
        elif right_down & top:
            score -= 1
            best = min(best, score)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
    return best if best <= most else None


@dataclass
class Items:
    """Test items with the automaton of their pieces."""

    items: list[tuple[int, str]]
    errors: float

    def __post_init__(self) -> None:
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        self._cuts = []
        self._short = {n for n, (_, text) in enumerate(self.items) if not tells(text)}
        for n, (_, text) in enumerate(self.items):
            count = 1 if n in self._short else self.budget(text) + 1
            cuts = [len(text) * i // count for i in range(count + 1)]
            self._cuts.append(cuts)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                pieces.setdefault(text[a:b], []).append((n, i, b - 1))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        self._pieces.make_automaton()

    def budget(self, text: str) -> int:
        return int(self.errors * len(text))

    def matches(self, text: str) -> list[dict]:
        """``item_id, distance`` of the items that ``text`` (in normal form) holds."""
        hits: dict[int, dict[int, set[int]]] = {}
        for end, places in self._pieces.iter(text) if self.items else ():
            for n, piece, offset in places:
                hits.setdefault(n, {}).setdefault(piece, set()).add(end - offset)
        found = []
        for n, starts in hits.items():
            if n in self._short:
                size = len(self.items[n][1])
                best = 0 if any(_alone(text, at, at + size) for at in starts[0]) else None
            else:
                best = self._distance(n, starts, text)
            if best is not None:
                found.append({"item_id": self.items[n][0], "distance": best})
        return found

    def _distance(self, n: int, starts: dict[int, set[int]], text: str) -> int | None:
        """The distance of item ``n``, given where it would start by the hits of each piece; None above its budget."""
        item, cuts = self.items[n][1], self._cuts[n]
        count, width = len(cuts) - 1, 1
        while 2 * width < count and starts:
            width *= 2
            joined: dict[int, set[int]] = {}
            for part, at in starts.items():
                joined.setdefault(part // 2, set()).update(at)
            starts = {}
            for part, at in joined.items():
                first, last = part * width, min((part + 1) * width, count)
                a, b = cuts[first], cuts[last]
                near = [s for _, group in _near(item[a:b], text, [s + a for s in at], last - first - 1) for s in group]
                if near:
                    starts[part] = {s - a for s in near}
        whole = set().union(*starts.values())
        return min((d for d, _ in _near(item, text, whole, count - 1)), default=None)


def _alone(text: str, start: int, end: int) -> bool:
    """Whether ``text[start:end]`` neither begins nor ends inside a word."""
    return not (start and _joined(text[start - 1], text[start])) and not (end < len(text) and _joined(text[end - 1], text[end]))


def _near(pattern: str, text: str, starts: Iterable[int], most: int) -> Iterator[tuple[int, list[int]]]:
    """The distance of ``pattern`` in each stretch of text where it is at most ``most``, with the possible starts there."""
    for group in _groups(sorted(starts), len(pattern) + 2 * most):
        distance = distance_within(pattern, text[max(0, group[0] - most) : group[-1] + len(pattern) + most], most)
        if distance is not None:
            yield distance, group


def _groups(starts: list[int], reach: int) -> Iterator[list[int]]:
    """Possible starts, together where the text around them overlaps."""
    group: list[int] = []
    for s in starts:
        if group and s - group[-1] > reach:
            yield group
            group = []
        group.append(s)
    if group:
        yield group


class _Blocks:
    """The test items in normal form, a bounded number of characters at a time."""

    def __init__(self, benchmark: DataFrame, short_items: bool) -> None:
        self._short_items = short_items
        self._items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL").distinct()
        size = self._items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
        self.count = max(1, -(-size // BLOCK_CHARACTERS))

    def read(self, i: int) -> list[tuple[int, str]]:
        rows = self._items.filter(F.pmod(F.xxhash64("text"), F.lit(self.count)) == i).collect()
        return sorted((r.item_id, normal(r.text)) for r in rows if r.item_id is not None and self._wanted(r.text))

    def _wanted(self, text: str) -> bool:
        return tells(text) or self._short_items and any(map(str.isalnum, text))

    def each_written(self, spark: SparkSession, find: Callable[[list[tuple[int, str]]], DataFrame]) -> DataFrame:
        """What ``find`` gives for all blocks. Each result is written before the next block is read, so one block is held at a time."""
        folder = run_folder(spark, "benchmark")
        for i in range(self.count):
            find(self.read(i)).write.mode("append").parquet(folder)
        return spark.read.parquet(folder)


def _matches(items: list[tuple[int, str]], errors: float):
    @F.pandas_udf(MATCHES)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Items(items, errors)
        for texts in batches:
            yield pd.Series([known.matches(normal(t)) for t in texts])

    return of


def contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", errors: float = ERRORS_PER_CHARACTER, short_items: bool = False
) -> DataFrame:
    """``doc_id, item_id, distance``: a row for each test item that a document holds.

    Case and white space do not count. Items without id, or without a letter or
    digit, are left out, and so are those under ``LEAST_WORDS`` and ``LEAST_LETTERS``
    unless ``short_items`` is set. Without items there are no rows.
    """

    def find(items: list[tuple[int, str]]) -> DataFrame:
        return docs.select(F.col(doc_id).alias("doc_id"), F.explode(_matches(items, errors)(F.col(text))).alias("m")).select("doc_id", "m.*")

    blocks = _Blocks(benchmark, short_items)
    return find(blocks.read(0)) if blocks.count == 1 else blocks.each_written(docs.sparkSession, find)


def keep_clean(docs: DataFrame, benchmark: DataFrame, text: str = "text", errors: float = ERRORS_PER_CHARACTER, short_items: bool = False) -> DataFrame:
    """The documents that hold no test item, with their own columns.

    With ``short_items``, an item of one common word takes every document that uses it.
    """
    blocks = _Blocks(benchmark, short_items)
    if blocks.count == 1:
        return docs.filter(F.size(_matches(blocks.read(0), errors)(F.col(text))) == 0)
    # Ids may be missing or repeat; whether a document is clean depends on its text alone.
    digest = F.sha2(docs[text].cast("binary"), 256)

    def find(items: list[tuple[int, str]]) -> DataFrame:
        return docs.filter(F.size(_matches(items, errors)(F.col(text))) > 0).select(digest.alias("digest")).distinct()

    found = blocks.each_written(docs.sparkSession, find)
    rows, size = measure(found)
    return docs.join(broadcast_if_small(found, rows, size), digest == found["digest"], "left_anti")
