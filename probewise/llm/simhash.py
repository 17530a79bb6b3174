"""Near-duplicate documents by SimHash and covering bit masks.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes. Documents link where fingerprints differ in few bits. To find
every such pair, fingerprints meet in one table per bit mask, under the bits
that the mask keeps. The masks are built so that any few bits are missed
entirely by one of them (covering locality-sensitive hashing), so no linked
pair is lost and none has to be found by chance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from probewise.llm.components import components
from probewise.operators.dimension import freeze

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Fingerprints under one key that are compared directly. Fuller keys are cut by
# a second set of masks, which leaves 14 free bits and so 16,384 members at most.
FULL_KEY = 2048
_VOTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Eight bytes, the most significant first; zero for a text without words.

    A-Z count as a-z. Repeated shingles vote each time. A text of fewer words
    than a shingle is one shingle. A tied vote leaves the bit unset.
    """
    words = (text or b"").lower().split()
    if not words:
        return bytes(BITS // 8)
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, BITS // 8)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTED_AT_ONCE):
        votes += np.unpackbits(hashes[start : start + _VOTED_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * votes > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` with the fingerprint as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.frombuffer(b"".join(fingerprint(t, shingle_words) for t in texts), ">i8").astype(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text).cast("binary")).alias("fingerprint"))


def covering_masks(distance: int, positions: Sequence[int] = range(BITS)) -> list[int]:
    """Masks over ``positions`` of which one misses any ``distance`` bits entirely.

    Each position gets a nonzero vector of ``distance + 1`` bits, and each such
    vector a mask: the positions whose vector has an odd overlap with it. Up to
    ``distance`` positions leave a direction free, whose mask holds none of them.
    """
    vectors = range(1, 2 ** (distance + 1))
    own = {p: vectors[i % len(vectors)] for i, p in enumerate(positions)}
    return [sum(1 << p for p, v in own.items() if (v & u).bit_count() % 2) for u in vectors]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``a, b``: links that connect all fingerprints in reach of each other.

    ``prints`` has one column of distinct fingerprints. Any two that differ in
    at most ``distance`` bits are linked directly or through others that do.
    """
    masks = covering_masks(distance)
    finer = [[m | n for n in covering_masks(distance, [p for p in range(BITS) if not m >> p & 1])] for m in masks]
    value = F.col(prints.columns[0])
    keyed = _under_masks(prints.select(value.alias("print")), F.array(*(F.lit(_signed(m)) for m in masks)))
    sizes = keyed.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = keyed.join(sizes, ["mask", "key"])
    second = F.create_map(*(x for m, ns in zip(masks, finer, strict=True) for x in (F.lit(_signed(m)), F.array(*(F.lit(_signed(n)) for n in ns)))))
    small = shared.filter(F.col("members") <= FULL_KEY).select("mask", "key", "print")
    large = _under_masks(shared.filter(F.col("members") > FULL_KEY), second[F.col("mask")])
    groups = small.unionByName(large).groupBy("mask", "key").agg(F.collect_list("print").alias("prints")).filter(F.size("prints") > 1)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values, ends = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
            found = _link_groups(values, ends, distance)
            yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in found], names=["a", "b"])

    return groups.select("prints").mapInArrow(link, "a long, b long")


def duplicates(
    spark: SparkSession, docs: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
    shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
) -> DataFrame:
    """``doc_id, fingerprint, component_id``, one row per document.

    ``component_id`` is the smallest id reachable over links of at most
    ``distance`` differing bits, the document's own included. Null texts and
    texts without words share the fingerprint zero and link like any other.
    """
    prints = freeze(spark, fingerprints(docs, doc_id, text, shingle_words), f"{folder}/fingerprints")
    # Equal fingerprints are one node, so a group of copies meets no mask table.
    nodes = freeze(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{folder}/nodes")
    stars = components(spark, near_links(nodes.select("fingerprint"), distance), folder)
    placed = nodes.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near-duplicates, and of each group the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are one document, of which one row stays.
    Rows without a ``doc_id`` cannot be told apart by it and stay.
    """
    found = duplicates(spark, docs, folder)
    first = found.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id")).distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.filter(F.col("doc_id").isNull()))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _under_masks(prints: DataFrame, masks) -> DataFrame:
    """``mask, key, print``: each fingerprint once under every mask."""
    each = prints.select("print", F.explode(masks).alias("mask"))
    return each.select("mask", F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")


def _link_groups(values: np.ndarray, ends: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each group of ``values``; groups end at ``ends``."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    pairs = starts[ends - starts == 2]
    near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= distance]
    a, b = [values[near]], [values[near + 1]]
    for start, end in zip(starts, ends, strict=True):
        if end - start > 2:
            for root, reached in _reachable(values[start:end], distance):
                a.append(np.full(len(reached), root, np.uint64))
                b.append(reached)
    return np.concatenate(a), np.concatenate(b)


def _reachable(left: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Each member of a group with those found from it.

    Whatever is reached leaves the group, so a dense group shrinks after few
    comparisons instead of comparing all of its pairs.
    """
    queue: list[np.uint64] = []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        at = queue.pop()
        near = np.bitwise_count(left ^ at) <= distance
        if near.any():
            yield at, left[near]
            queue.extend(left[near])
            left = left[~near]
