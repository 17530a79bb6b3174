"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers encode each whole text. Where a token that begins with a space
follows an end that both share, the text is cut into windows, mostly of one word.
A window is aligned once: tokens between two shared ends form a group, and each
token of one side links to each of the other side in its group. Texts then repeat
the alignments that their windows already have.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from probewise.llm.lookup import attach
from probewise.llm.packing import PATTERN
from probewise.operators.dimension import freeze

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"

# Byte-level vocabularies write these bytes as the characters of the same code,
# and the others, in order, as the characters from 256 on.
_AS_THEMSELVES = (*range(33, 127), *range(161, 173), *range(174, 256))

# The faster encoder fails on far longer runs of white space.
_LONG_BLANK = re.compile(r"\s{50000}")
# Windows that a worker remembers, and the greatest length of their ids.
_REMEMBERED = 400_000
_REMEMBERED_BYTES = 256
_LINKS_AT_ONCE = 500_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "links struct<a: array<int>, b: array<int>, times: array<long>>"
)
_TYPES = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("links", pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))])),
])


@dataclass(frozen=True)
class Tokenizers:
    """The contents of a byte-level tokenizer's JSON file (A) and of a piece model (B)."""

    byte_level: bytes
    pieces: bytes

    @classmethod
    def read(cls, byte_level: str | None = None, pieces: str | None = None) -> Tokenizers:
        """From two files, by default those in the folder named by ``TOKENIZER_DIR``."""
        contents = []
        for path, name in ((byte_level, BYTE_LEVEL_FILE), (pieces, PIECE_FILE)):
            with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
                contents.append(f.read())
        return cls(*contents)


class Side(NamedTuple):
    """For each token id its bytes, their number, whether they begin with a space, and the id as text."""

    tokens: list[bytes]
    lengths: np.ndarray
    spaced: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, tokens: list[bytes]) -> Side:
        return cls(tokens, np.array([len(t) for t in tokens]), np.array([t[:1] == b" " for t in tokens]), list(map(str, range(len(tokens)))))


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, tokenizers: Tokenizers):
        model = json.loads(tokenizers.byte_level)
        special = {t["content"] for t in model["added_tokens"]}
        others = (b for b in range(256) if b not in _AS_THEMSELVES)
        as_byte = {chr(b): b for b in _AS_THEMSELVES} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(as_byte.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self._fast = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._patient = Tokenizer.from_str(tokenizers.byte_level.decode())
        self._patient.encode_special_tokens = True
        by_id = dict(map(reversed, ranks.items()))
        self.a = Side.of([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
        self.b = Side.of([self._piece(i) for i in range(self._pieces.get_piece_size())])
        self._known: dict[bytes, tuple[str, bytes]] = {}

    def _piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both sides for a space and ``text``; none if the text is empty or a side does not give it back."""
        if not text:
            return [], []
        whole = " " + text
        if len(text) >= 50_000 and _LONG_BLANK.search(whole):
            a = self._patient.encode(whole, add_special_tokens=False).ids
        else:
            a = self._fast.encode_ordinary(whole)
        b, raw = self._pieces.encode(text), whole.encode()
        whole_again = all(b"".join([side.tokens[i] for i in ids]) == raw for ids, side in ((a, self.a), (b, self.b)))
        return (a, b) if whole_again else ([], [])

    def windows(self, a: list[int], b: list[int]) -> list[tuple[str, bytes]]:
        """The alignment of each window of a text, in order: groups, and links as numbers in threes (A id, B id, how often).

        Windows are remembered by their ids, written as 32-bit numbers and those of B inverted.
        """
        ends, marks, raw = [], [], []
        for ids, side, inverted in ((a, self.a, 0), (b, self.b, -1)):
            own = np.array(ids, np.int32)
            ends.append(np.cumsum(side.lengths[own]))
            marks.append(ends[-1][:-1][side.spaced[own[1:]]])
            raw.append((own ^ inverted).tobytes())
        shared = np.intersect1d(*marks, assume_unique=True)
        cuts = ([*(np.searchsorted(e, shared) + 1).tolist(), len(e)] for e in ends)
        (raw_a, raw_b), i, j = raw, 0, 0
        known, found = self._known.get, []
        for to_a, to_b in zip(*cuts, strict=True):
            window = raw_a[4 * i : 4 * to_a] + raw_b[4 * j : 4 * to_b]
            alignment = known(window)
            if alignment is None:
                alignment = self._align(a[i:to_a], b[j:to_b])
                if len(self._known) < _REMEMBERED and len(window) <= _REMEMBERED_BYTES:
                    self._known[window] = alignment
            found.append(alignment)
            i, j = to_a, to_b
        return found

    def _align(self, a: list[int], b: list[int]) -> tuple[str, bytes]:
        (tokens_a, *_, names_a), (tokens_b, *_, names_b) = self.a, self.b
        groups, links = [], []
        i = j = from_a = from_b = ahead = 0
        while i < len(a) or j < len(b):
            if ahead <= 0:
                ahead += len(tokens_a[a[i]])
                i += 1
            else:
                ahead -= len(tokens_b[b[j]])
                j += 1
            if ahead:
                continue
            if i == from_a + 1 and j == from_b + 1:
                x, y = a[from_a], b[from_b]
                groups.append(f"{names_a[x]}|{names_b[y]}")
                links += (x, y, 1)
            else:
                of_a, of_b = a[from_a:i], b[from_b:j]
                groups.append(f"{','.join([names_a[x] for x in of_a])}|{','.join([names_b[y] for y in of_b])}")
                times_b = _times(of_b)
                for x, n in _times(of_a):
                    for y, m in times_b:
                        links += (x, y, n * m)
            from_a, from_b = i, j
        return ";".join(groups), array("q", links).tobytes()


def _times(ids: list[int]) -> Iterable[tuple[int, int]]:
    """Ids with how often they occur; a long group repeats few."""
    return [(i, 1) for i in ids] if len(ids) < 8 else Counter(ids).items()


@lru_cache(maxsize=1)
def aligner(tokenizers: Tokenizers) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(tokenizers)


def align(docs: DataFrame, tokenizers: Tokenizers, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups, links``, one row per document.

    ``groups`` lists the ids of both sides between shared ends, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` has each pair of linked ids once, with how
    often it is linked; ``n_links`` counts all. Special tokens' strings are plain
    text. A text that is null or empty, or that a tokenizer does not give back
    unchanged, has no tokens: zeros, an empty string and no links.
    """

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, rows, size = aligner(tokenizers), [], 0
        for batch in batches:
            for doc, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows.append((doc, *_aligned_text(find, own.as_py())))
                size += len(rows[-1][-1][0])
                if size >= _LINKS_AT_ONCE:
                    yield _batch(rows)
                    rows, size = [], 0
        yield _batch(rows)

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return own.mapInArrow(aligned, ALIGNED)


def _aligned_text(find: Aligner, text: str) -> tuple:
    a, b = find.encode(text)
    if not a:
        return 0, 0, 0, 0, "", (np.empty(0, np.int64),) * 3
    groups, links = zip(*find.windows(a, b), strict=True)
    links = np.frombuffer(b"".join(links), np.int64).reshape(-1, 3)
    pairs = links[:, 0] << 32 | links[:, 1]
    order = np.argsort(pairs)
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    times, pairs = np.add.reduceat(links[order, 2], first), pairs[first]
    groups = ";".join(groups)
    return len(a), len(b), groups.count(";") + 1, int(times.sum()), groups, (pairs >> 32, pairs & 0xFFFFFFFF, times)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    *plain, links = zip(*rows, strict=True) if rows else [()] * len(_TYPES)
    ends = pa.array(np.cumsum([0, *(len(pairs) for pairs, _, _ in links)]), pa.int32())
    lists = []
    for i, kind in enumerate(_TYPES.field("links").type):
        values = np.concatenate([np.empty(0, np.int64), *(own[i] for own in links)])
        lists.append(pa.ListArray.from_arrays(ends, pa.array(values).cast(kind.type.value_type)))
    columns = [pa.array(c, t) for c, t in zip(plain, _TYPES.types, strict=False)]
    return pa.RecordBatch.from_arrays([*columns, pa.StructArray.from_arrays(lists, ["a", "b", "times"])], schema=_TYPES)


def weigh_links(spark: SparkSession, aligned: DataFrame, folder: str) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts in how many documents it is linked. ``count_sum`` adds this
    up over a document's links; ``n_best`` counts the links whose pair has the
    highest count of its A id, ties included. Both are 0 without links.
    """
    rows = freeze(spark, aligned.withColumn("row", F.monotonically_increasing_id()), f"{folder}/aligned")
    each = rows.select("row", F.explode(F.arrays_zip("links.a", "links.b", "links.times")).alias("link")).select("row", "link.*")
    counts = each.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    best = F.col("n") == F.max("n").over(Window.partitionBy("a"))
    pairs = freeze(spark, counts.withColumn("best", best), f"{folder}/pairs")
    sums = attach(each, pairs, ["a", "b"], "n").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")
    )
    own = [c for c in aligned.columns if c != "links"]
    none = F.lit(0).cast("long")
    return rows.drop("links").join(sums, "row", "left").select(*own, *(F.coalesce(c, none).alias(c) for c in ("n_best", "count_sum")))
