"""Token ids of documents, packed into rows of equal length for training.

Texts become token ids, documents longer than a row are cut into several
segments without losing a token, and segments are packed best-fit-decreasing:
the longest first, each into the fullest row that still has room. Rows are
packed within blocks of documents that one task has read, so token ids never
cross the network; only the last rows of a block are left partly empty.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_TOKENS = 2048
BLOCK_TOKENS = 4_000_000
RANK_FILE = "byte_bpe_50k.tiktoken"

# Split pattern of the vocabulary, as published with it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The regular expression engine behind the tokenizer overflows on far longer runs
# of white space. Texts are cut inside such runs, and nowhere else.
_LONG_BLANK = re.compile(r"\s{50000}")
_REMEMBERED_WORDS = 600_000


@dataclass(frozen=True)
class Vocabulary:
    """Ranks of byte strings as ``base64 rank`` lines, and the id that ends a document."""

    ranks: bytes
    end: int

    @classmethod
    def read(cls, path: str | None = None) -> Vocabulary:
        """From a rank file, by default the one in the folder named by ``TOKENIZER_DIR``; the id after the last rank ends a document."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as f:
            ranks = f.read()
        return cls(ranks, 1 + max(int(line.split()[1]) for line in ranks.splitlines()))

    @property
    def id_type(self) -> str:
        """Little-endian type that holds every id."""
        return "<u2" if self.end < 1 << 16 else "<u4"


class Encoder(dict):
    """Token ids of texts as bytes; remembers those of frequent words.

    The split pattern leaves the last white-space character before a word to
    that word. So a text can be encoded word by word, each with the space or
    newline before it, with the same ids as in one go.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.ranks.splitlines())}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._type = vocabulary.id_type

    def __missing__(self, word: str) -> bytes:
        ids = self._plain(word if word[:1] == "\n" else f" {word}")
        if len(self) < _REMEMBERED_WORDS and len(word) < 40:
            self[word] = ids
        return ids

    def _plain(self, text: str) -> bytes:
        cuts = [m.end() for m in _LONG_BLANK.finditer(text)] if len(text) >= 50_000 else []
        parts = (text[i:j] for i, j in pairwise([0, *cuts, len(text)]))
        return b"".join(np.array(self._encoding.encode_ordinary(p), self._type).tobytes() for p in parts)

    def encode(self, text: str) -> np.ndarray:
        first, *words = text.replace("\n", " \n").split(" ")
        if "" in words or "\n" in words:  # longer runs of white space
            return np.frombuffer(self._plain(text), self._type)
        return np.frombuffer(self._plain(first) + b"".join(map(self.__getitem__, words)), self._type)

    def decode(self, ids: np.ndarray) -> str:
        return self._encoding.decode(ids.tolist())


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """One encoder for each worker process."""
    return Encoder(vocabulary)


class Room:
    """Open rows by free space, in a segment tree that counts them."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, row: int, free: int) -> None:
        self._rows[free].append(row)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The row with the least free space of at least ``need``, and that space; None if there is none."""
        at = need + self._leaves
        if not self._count[at]:
            while at > 1 and (at & 1 or not self._count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._count[2 * at] else 2 * at + 1
        free = at - self._leaves
        self._add(free, -1)
        return self._rows[free].pop(), free

    def _add(self, free: int, by: int) -> None:
        at = free + self._leaves
        while at:
            self._count[at] += by
            at >>= 1


def best_fit(lengths: list[int], most: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each ``most`` at most), grouped into rows of ``most``."""
    room, rows = Room(most), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[i])
        row, free = found or (len(rows), most)
        if found is None:
            rows.append([])
        rows[row].append(i)
        if free > lengths[i]:
            room.put(row, free - lengths[i])
    return rows


def pack(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text", row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of ``row_tokens`` ids, ready to be read as a matrix.

    ``input_ids`` and ``position_ids`` are little-endian numbers of
    ``vocabulary.id_type`` and of 16 bits (32 for rows over 65,536). Positions start from 0 in each segment.
    ``doc_ids`` and ``starts`` tell each segment's document and its first
    token there, ``cu_seqlens`` where segments begin and the last one ends.
    Space behind the last segment holds the end id. Every document ends with the
    end id, so a null or empty text gives one token. Rows that repeat are packed
    as often as they occur.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in _segments(batches, encoder(vocabulary), vocabulary, row_tokens):
            rows = best_fit([len(ids) for _, _, ids in segments], row_tokens)
            for i in range(0, len(rows), 1024):
                yield _rows([[segments[j] for j in row] for row in rows[i : i + 1024]], vocabulary, row_tokens)

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return own.mapInArrow(packed, "doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary")


def _segments(batches: Iterator[pa.RecordBatch], encode: Encoder, vocabulary: Vocabulary, most: int) -> Iterator[list[tuple]]:
    """``(doc_id, start, ids)`` of at most ``most`` ids each, some ``BLOCK_TOKENS`` ids at a time."""
    found, size = [], 0
    end = np.array([vocabulary.end], vocabulary.id_type)
    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = np.concatenate([encode.encode(text.as_py()), end])
            found += [(doc, i, ids[i : i + most]) for i in range(0, len(ids), most)]
            size += len(ids)
            if size >= BLOCK_TOKENS:
                yield found
                found, size = [], 0
    if found:
        yield found


def _rows(rows: list[list[tuple]], vocabulary: Vocabulary, most: int) -> pa.RecordBatch:
    ids = np.full((len(rows), most), vocabulary.end, vocabulary.id_type)
    positions = np.zeros((len(rows), most), "<u2" if most <= 1 << 16 else "<u4")
    ends = []
    for i, row in enumerate(rows):
        at = [0]
        for _, _, part in row:
            ids[i, at[-1] : at[-1] + len(part)] = part
            positions[i, at[-1] : at[-1] + len(part)] = np.arange(len(part))
            at.append(at[-1] + len(part))
        ends.append(at)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([[doc for doc, _, _ in row] for row in rows], pa.list_(pa.int64())),
            pa.array([[start for _, start, _ in row] for row in rows], pa.list_(pa.int64())),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([r.tobytes() for r in ids], pa.binary()),
            pa.array([r.tobytes() for r in positions], pa.binary()),
        ],
        names=["doc_ids", "starts", "cu_seqlens", "input_ids", "position_ids"],
    )
