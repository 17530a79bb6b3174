"""Draws documents whose wording is like that of a target collection.

Words and pairs of neighbouring words are hashed into buckets. A bucket's gain is
the log-ratio of its shares in the target and in the corpus, a document's weight the
mean gain of its features. Weights plus Gumbel noise, ranked, give a weighted draw
without replacement (importance resampling).

Texts are cut into lines, as no word spans a newline. Features of a line are found
once, however many documents repeat it, and multiplied by how often it occurs. The
word pairs across newlines are pieces of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.llm.lookup import attach
from probewise.operators.dimension import freeze

BUCKETS = 10_000
MIN_WORDS = 20
SHARE_PERCENT = 25
SEED = 7

# Words are runs of digits, letters and all characters beyond ASCII, A-Z in lower case.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)).lower()

_PIECES_AT_ONCE = 200_000


def pieces_of(text: str) -> list[bytes]:
    """The lines of ``text`` that have words, and ``last\\nfirst`` for the words around each border of two."""
    lines = [b" ".join(words) for line in text.encode().translate(_CLEAN).split(b"\n") if (words := line.split())]
    return lines + [a.rpartition(b" ")[2] + b"\n" + b.partition(b" ")[0] for a, b in pairwise(lines)]


def buckets_of(piece: bytes, buckets: int) -> list[int]:
    """The bucket of each feature of a piece: words and pairs of a line, only the pair of a border."""
    if b"\n" in piece:
        return [crc32(piece.replace(b"\n", b" ")) % buckets]
    words = piece.split(b" ")
    own = [crc32(w) for w in words]
    # A checksum goes on from that of the text before.
    pairs = map(crc32, [b" " + w for w in words[1:]], own)
    return [c % buckets for c in (*own, *pairs)]


@dataclass(frozen=True)
class Features:
    """A stored collection: ``documents`` (``row, doc_id, pieces``), and ``pieces`` with the buckets of each distinct one."""

    documents: DataFrame
    pieces: DataFrame
    buckets: int

    def counts(self) -> np.ndarray:
        """How many features of all texts fall in each bucket."""
        size = self.buckets

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size, np.int64)
            for batch in batches:
                own, times = batch.column("own"), batch.column("times").to_numpy()
                np.add.at(total, own.flatten().to_numpy(), np.repeat(times, own.value_lengths().to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["bucket", "n"])

        found = self.pieces.select("own", "times").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
        total = np.zeros(size, np.int64)
        for bucket, n in found.collect():
            total[bucket] = n
        return total


def features(spark: SparkSession, texts: DataFrame, folder: str, doc_id: str | None, text: str = "text", buckets: int = BUCKETS) -> Features:
    """Cut ``texts`` into pieces and find the features of each distinct piece once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, rows, size = batch.column(0), [], 0
            for i, own in enumerate(batch.column(1)):
                rows.append(pieces_of(own.as_py()))
                size += len(rows[-1])
                if size >= _PIECES_AT_ONCE or i + 1 == len(batch):
                    yield pa.RecordBatch.from_arrays([docs.slice(i + 1 - len(rows), len(rows)), pa.array(rows, pa.list_(pa.binary()))], names=["doc_id", "pieces"])
                    rows, size = [], 0

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([buckets_of(piece.as_py(), buckets) for piece in batch.column(0)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], own], names=["key", "times", "own"])

    doc = F.col(doc_id).cast("long") if doc_id else F.lit(None).cast("long")
    own = texts.select(doc.alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    cut_up = own.mapInArrow(cut, "doc_id long, pieces array<binary>").withColumn("row", F.monotonically_increasing_id())
    # The only table that holds all texts.
    cut_up.write.mode("errorifexists").option("compression", "zstd").parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    distinct = documents.select(F.explode("pieces").alias("piece")).groupBy("piece").agg(F.count(F.lit(1)).alias("times"))
    keyed = distinct.select("piece", _key("piece").alias("key"), "times")
    found = keyed.mapInArrow(hashed, "key struct<a: long, b: int>, times long, own array<int>")
    return Features(documents, freeze(spark, found, f"{folder}/pieces"), buckets)


def _key(piece: str):
    """96 bits that stand for a piece where its text would be too long."""
    return F.struct(F.xxhash64(piece).alias("a"), F.hash(piece).alias("b"))


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed shares, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    ratios = (((float(target[i]) + 1) * all_corpus) / ((float(corpus[i]) + 1) * all_target) for i in range(size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def resample(
    spark: SparkSession, docs: DataFrame, target: DataFrame, folder: str, doc_id: str = "doc_id", text: str = "text",
    share_percent: int = SHARE_PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank``, one row per document.

    Of the documents with at least ``min_words`` words, the ``share_percent``
    percent with the highest scores are drawn and ranked from 1, ties by smaller id;
    ``rank`` is null for the others. The noise depends on seed and id only, so a
    draw can be repeated, and rows that repeat an id share it. A null id has noise
    too. Null texts and texts without words have no features and weight 0.
    """
    corpus = features(spark, docs, f"{folder}/corpus", doc_id, text, buckets)
    gain = gains(corpus.counts(), features(spark, target, f"{folder}/target", None, text, buckets).counts())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own")
            ends = np.cumsum(own.value_lengths().to_numpy())
            sums = np.concatenate([[0], np.cumsum(gain[own.flatten().to_numpy()])])
            n = np.diff(ends, prepend=0).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("times"), pa.array(n), pa.array(sums[ends] - sums[ends - n])], names=["key", "times", "n", "gain"]
            )

    known = freeze(spark, corpus.pieces.mapInArrow(summed, "key struct<a: long, b: int>, times long, n long, gain long"), f"{folder}/gains")
    each = corpus.documents.select("row", F.explode("pieces").alias("piece")).select("row", _key("piece").alias("key"))
    sums = attach(each, known, ["key"], "times").groupBy("row").agg(F.sum("n").alias("n_features"), F.sum("gain").alias("gain"))
    none = F.lit(0).cast("long")
    weighed = corpus.documents.select("row", "doc_id").join(sums, "row", "left").withColumns({
        "n_features": F.coalesce("n_features", none),
        "weight": F.coalesce(F.floor(F.col("gain") / F.col("n_features")), none),
    })
    return draw(spark, weighed, folder, share_percent, min_words, seed)


def draw(spark: SparkSession, weighed: DataFrame, folder: str, share_percent: int, min_words: int, seed: int) -> DataFrame:
    """Scores and ranks for ``row, doc_id, n_features, weight``.

    Rows are stored in order in ranges, so a rank is a place in a range after the
    sizes of the ranges before; no task sees all rows.
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    # With pairs of neighbours, w words have 2w - 1 features.
    eligible = F.col("n_features") >= 2 * min_words - 1
    order = (eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row"))
    ordered = scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    stored = freeze(spark, ordered, f"{folder}/ordered")
    part, place = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = dict(stored.groupBy(part.alias("part")).agg(F.count(F.lit(1))).collect())
    drawn = stored.filter(eligible).count() * share_percent // 100
    before = [0, *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0)))]
    starts = F.array(*(F.lit(n).cast("long") for n in before))
    rank = F.get(starts, part.cast("int")) + place + 1
    return stored.select("doc_id", "n_features", "weight", "score", F.when(eligible & (rank <= drawn), rank).alias("rank"))
