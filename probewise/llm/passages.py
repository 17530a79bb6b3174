"""Passages that repeat across documents, found by an index of word windows.

Every document is split into factors, passages of at least ``WINDOW`` words that
earlier documents (those with smaller ids) hold, and the words in between, as a
relative Lempel-Ziv parse would. Unlike such a parse, none looks for the longest
match: a factor is a run of windows whose earliest document is the same. The
whole corpus is indexed by a hash of each window of ``WINDOW`` words:

1. Documents are read in blocks. A block finds what repeats inside it by
   itself and sends each of its windows once, so a passage that a third of the
   corpus shares reaches the index once per block.
2. The index is dealt out by hash. It answers with the windows that an earlier
   document of another block holds.
3. Answers meet the texts, which are parsed. A factor ends where the next
   window comes from another document, and the parse goes on at that very
   window, so nothing is missed where factors meet.

Windows are compared by 64-bit hashes: among n windows, about n * n / 2**65
pairs are taken for equal by mistake.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

WINDOW = 13
BLOCK_WORDS = 1_500_000
# Text behind one part of the index and one part of the final parse.
PART_BYTES = 12_000_000
LEAST_PARTS = 48

# Rows between the steps carry whole arrays of 64-bit numbers. HASHES rows hold
# window hashes; RUNS rows hold runs of windows with one source, as the first
# and the last window's place in the text in the upper and the lower half.
BLOCK_ROW = "kind int, part int, ids binary, windows binary, sources binary"
_ROW_SCHEMA = pa.schema([("kind", pa.int32()), ("part", pa.int32()), ("ids", pa.binary()), ("windows", pa.binary()), ("sources", pa.binary())])
HASHES, RUNS = 0, 1
_BASE = 0x9E3779B97F4A7C15
_NO_DOC = np.iinfo(np.int64).max


def window_hashes(words: np.ndarray, width: int = WINDOW) -> np.ndarray:
    """A hash for each ``width`` consecutive entries of ``words`` (hashes of single words)."""
    found, size, block, step, power = None, 0, words, 1, _BASE
    while step <= width:
        if width & step:
            n = len(block) - size
            found = block if found is None else found[: max(n, 0)] * np.uint64(power) + block[size:]
            size += step
        block = block[:-step] * np.uint64(power) + block[step:] if len(block) > step else block[:0]
        step, power = 2 * step, power * power % 2**64
    return found[: max(len(words) - width + 1, 0)]


def factors(sources: np.ndarray, width: int = WINDOW) -> list[tuple[int, int, int]]:
    """``(first word, words, source)`` of each factor, given each window's earlier document or ``_NO_DOC``.

    A factor is a longest run of windows from one source.
    """
    if not len(sources):
        return []
    first = np.concatenate([[0], np.nonzero(np.diff(sources))[0] + 1])
    last = np.append(first[1:], len(sources))
    return [(int(a), int(b - a + width - 1), int(sources[a])) for a, b in zip(first, last, strict=True) if sources[a] != _NO_DOC]


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, passages, kept``, one row per document.

    ``passages`` lists the factors as ``start, length, source``, in words.
    ``kept`` has the words outside of them, joined by single spaces. A null
    text has no words. Rows of equal ``doc_id`` are no source for each other,
    and rows without one are neither a source nor have any.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = own.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(LEAST_PARTS, -(-size // PART_BYTES))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            yield _send(ids, texts, parts)

    def answer(table: pa.Table) -> pa.Table:
        return _answers(table, parts)

    part = F.pmod(F.coalesce("doc_id", F.xxhash64("text")), F.lit(parts)).cast("int").alias("part")
    sent = own.filter("doc_id IS NOT NULL").mapInArrow(look_up, BLOCK_ROW)
    answers = sent.groupBy("kind", "part").applyInArrow(answer, BLOCK_ROW)
    result = "doc_id long, n_words long, passages array<struct<start: int, length: int, source: long>>, kept binary"
    parsed = own.select(part, "*").groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(_parse, result)
    return parsed.withColumn("kept", F.col("kept").cast("string"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids in ascending order with the word hashes of their texts, some ``BLOCK_WORDS`` at a time."""
    ids, texts, size = [], [], 0

    def block():
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        return np.array(ids, np.int64)[order], [texts[i] for i in order]

    for batch in batches:
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            hashes = _word_hashes(text.as_py().split())
            if len(hashes) >= WINDOW:
                ids.append(doc)
                texts.append(hashes)
                size += len(hashes)
            if size >= BLOCK_WORDS:
                yield block()
                ids, texts, size = [], [], 0
    if ids:
        yield block()


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _send(ids: np.ndarray, texts: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """One block's rows: each window once for the index, and the runs that repeat inside the block."""
    lengths = np.array([len(t) for t in texts])
    hashes = window_hashes(np.concatenate(texts))
    owner = np.repeat(np.arange(len(ids)), lengths)[: len(hashes)]
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)[: len(hashes)]
    whole = place <= lengths[owner] - WINDOW
    hashes, owner, place = hashes[whole], owner[whole], place[whole]
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, np.diff(hashes[order]) != 0)
    earliest = np.empty(len(order), np.int64)
    earliest[order] = order[new][np.cumsum(new) - 1]
    source, doc = ids[owner[earliest]], ids[owner]
    asked = np.sort(order[new])
    rows = _dealt(HASHES, (hashes[asked] % np.uint64(parts)).astype(np.int32), doc[asked], hashes[asked], source[asked][:0])
    hit = source < doc
    source = np.where(hit, source, _NO_DOC)
    edge = np.append(True, (np.diff(source) != 0) | (np.diff(owner) != 0))
    first = np.nonzero(edge)[0]
    last = np.append(first[1:], len(edge)) - 1
    first, last = first[hit[first]], last[hit[first]]
    runs = (place[first].astype(np.uint64) << np.uint64(32)) | place[last].astype(np.uint64)
    rows += _dealt(RUNS, (doc[first] % parts).astype(np.int32), doc[first], runs, source[first])
    return pa.RecordBatch.from_pylist(rows, _ROW_SCHEMA)


def _dealt(kind: int, part: np.ndarray, ids: np.ndarray, windows: np.ndarray, sources: np.ndarray) -> list[dict]:
    """A row for each part, its entries in the order given."""
    order = np.argsort(part, kind="stable")
    numbers, starts = np.unique(part[order], return_index=True)
    return [
        {"kind": kind, "part": int(n), "ids": ids[at].tobytes(), "windows": windows[at].tobytes(), "sources": sources[at].tobytes() if len(sources) else b""}
        for n, at in zip(numbers, np.split(order, starts[1:]) if len(order) else [], strict=True)
    ]


def _joined(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _answers(table: pa.Table, parts: int) -> pa.Table:
    """Windows that an earlier document holds, dealt out by the asking document; runs pass through."""
    if table.column("kind")[0].as_py() == RUNS:
        return table
    ids, hashes = _joined(table, "ids", np.int64), _joined(table, "windows", np.uint64)
    order = np.lexsort((ids, hashes))
    ids, hashes = ids[order], hashes[order]
    new = np.append(True, np.diff(hashes) != 0)
    source = ids[new][np.cumsum(new) - 1]
    later = source < ids
    ids, hashes, source = ids[later], hashes[later], source[later]
    by_doc = np.argsort(ids, kind="stable")
    rows = _dealt(HASHES, (ids[by_doc] % parts).astype(np.int32), ids[by_doc], hashes[by_doc], source[by_doc])
    return pa.Table.from_pylist(rows, _ROW_SCHEMA)


def _parse(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The factors and the rest of every text of one part."""
    told = {}
    for kind in (HASHES, RUNS):
        rows = answers.filter(pc.equal(answers.column("kind"), kind))
        ids, windows, sources = (_joined(rows, n, t) for n, t in (("ids", np.int64), ("windows", np.uint64), ("sources", np.int64)))
        order = np.lexsort((windows, ids))
        told[kind] = ids[order], windows[order], sources[order]
    out = {"doc_id": texts.column("doc_id"), "n_words": [], "passages": [], "kept": []}
    for doc, text in zip(texts.column("doc_id").to_pylist(), texts.column("text"), strict=True):
        words = text.as_py().split()
        found = _found(words, *(_of(doc, *told[kind]) for kind in (HASHES, RUNS)))
        gone = np.zeros(len(words), bool)
        for start, length, _ in found:
            gone[start : start + length] = True
        out["n_words"].append(len(words))
        out["passages"].append([{"start": a, "length": n, "source": s} for a, n, s in found])
        out["kept"].append(b" ".join(compress(words, ~gone) if found else words))
    kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("source", pa.int64())])), pa.binary())
    return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c, k) for c, k in zip(out.values(), kinds, strict=True)], names=list(out))


def _of(doc: int | None, ids: np.ndarray, windows: np.ndarray, sources: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if doc is None:
        return windows[:0], sources[:0]
    start, end = np.searchsorted(ids, doc), np.searchsorted(ids, doc, "right")
    return windows[start:end], sources[start:end]


def _found(words: list[bytes], asked: tuple[np.ndarray, np.ndarray], runs: tuple[np.ndarray, np.ndarray]) -> list[tuple[int, int, int]]:
    if not len(asked[0]) and not len(runs[0]):
        return []
    sources = np.full(max(len(words) - WINDOW + 1, 0), _NO_DOC)
    if len(asked[0]):
        hashes = window_hashes(_word_hashes(words))
        at = np.minimum(np.searchsorted(asked[0], hashes), len(asked[0]) - 1)
        sources = np.where(asked[0][at] == hashes, asked[1][at], _NO_DOC)
    for run, source in zip(runs[0].tolist(), runs[1], strict=True):
        sources[run >> 32 : (run & 0xFFFFFFFF) + 1] = source
    return factors(sources)
