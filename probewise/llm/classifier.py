"""A text quality classifier learnt from good examples and unlabelled text.

No bad examples are needed. The share of good documents in the unlabelled text (the
class prior) is estimated first. The unlabelled text's loss as if it were all bad,
less what the good ones among it add, then stands for the loss on bad documents; as
it cannot truly be negative, it is not let fall below zero (Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many good and as many unlabelled documents are learnt from.
MAX_ROWS = 10_000
GOOD_FROM = 0.3

_PAIRS = 256
_STEPS = 400
_RATE = 0.05
_SHRINK = 1e-4

# Each byte as the kind of character it belongs to: space, lower case, upper case, digit, beyond ASCII, or a mark of its own.
_KINDS = np.array([0 if b <= 32 else 1 if 97 <= b <= 122 else 2 if 65 <= b <= 90 else 3 if 48 <= b <= 57 else 4 if b > 126 else b for b in range(256)])


def features(text: str) -> np.ndarray:
    """Shares of neighbouring kinds of characters, hashed, and of repeated words; zeros for a text without characters.

    Square roots let traits of a part of the text count. Letters themselves do not, so all languages share one model.
    """
    found = np.zeros(_PAIRS + 3, np.float32)
    raw = text.encode()
    words = raw.split()
    if len(raw) > 1:
        kinds = _KINDS[np.frombuffer(raw, np.uint8)]
        pairs = kinds[:-1] * 131 + kinds[1:]
        found[:_PAIRS] = np.bincount(pairs % 251, minlength=_PAIRS) / len(pairs)
    if words:
        found[_PAIRS:] = sum(map(eq, words, words[1:])) / len(words), 1 - len(set(words)) / len(words), 1 / len(words)
    return np.sqrt(found)


@dataclass(frozen=True)
class Model:
    """A linear model over scaled features."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        return _sigmoid(rows @ self.weights + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit(good: np.ndarray, other: np.ndarray, prior: float) -> Model:
    """Minimise the non-negative risk with logistic loss, by Adam steps over all rows."""
    everything = np.concatenate([good, other])
    mean, scale = everything.mean(0), everything.std(0) + 1e-3
    good, other = ((np.c_[(x - mean) / scale, np.ones(len(x))]).astype(np.float32) for x in (good, other))
    at, first, second = (np.zeros(good.shape[1], np.float32) for _ in range(3))
    for step in range(1, _STEPS + 1):
        g, u = good @ at, other @ at
        bad_loss = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, g).mean()
        bad_slope = _sigmoid(u) @ other / len(other) - prior * (_sigmoid(g) @ good) / len(good)
        # Below zero the model has begun to learn the good examples by heart: step back.
        slope = bad_slope - prior * (_sigmoid(-g) @ good) / len(good) if bad_loss >= 0 else -bad_slope
        slope = slope + _SHRINK * at
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        at = (at - _RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    weights = at[:-1] / scale
    return Model(weights, float(at[-1] - mean @ weights), prior)


def estimate_prior(good: np.ndarray, other: np.ndarray) -> float:
    """The share of good ones among ``other``, from the scores of both under a model that tells them apart.

    Above a score that bad ones do not reach, ``other`` has as large a part of its
    good ones as ``good``. The cut with the least upper bound on the ratio is taken.
    """
    cuts = np.quantile(good, np.linspace(0, 0.9, 91))
    of_good, of_other = ((x[None, :] >= cuts[:, None]).mean(1) for x in (good, other))
    slack = np.sqrt(np.log(40) / 2) * (len(good) ** -0.5 + len(other) ** -0.5)
    best = np.argmin((of_other + slack) / of_good)
    return float(np.clip(of_other[best] / of_good[best], 0.01, 0.99))


def train(good: np.ndarray, other: np.ndarray, prior: float | None = None) -> Model:
    """A model from feature rows of good and of unlabelled documents; without one of both, all score 0.5."""
    if len(good) < 2 or len(other) < 2:
        return Model(np.zeros(_PAIRS + 3), 0.0, 0.5)
    if prior is None:
        # Every other row tells both apart, the rest is scored.
        apart = _fit(good[::2], other[::2], 0.5)
        prior = estimate_prior(apart.score(good[1::2]), apart.score(other[1::2]))
    return _fit(good, other, prior)


def examples(docs: DataFrame, good_ids: DataFrame, doc_id: str = "doc_id", text: str = "text", max_rows: int = MAX_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of good and of unlabelled documents, ``max_rows`` of each at most, picked by a hash of their ids."""
    pick = F.xxhash64(F.lit(1), "id"), F.col("id")

    def picked(ids: DataFrame, good: bool) -> DataFrame:
        return ids.filter(F.col("id").isNotNull()).distinct().orderBy(*pick).limit(max_rows).select("id", F.lit(good).alias("good"))

    own = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ids = picked(good_ids.toDF("id"), True).unionByName(picked(own.select("id"), False))
    chosen = own.join(F.broadcast(ids), "id").select("good", "id", "text")

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())], names=["good", "id", "features"])

    found = sorted(map(tuple, chosen.mapInArrow(described, "good boolean, id long, features binary").collect()))
    good, other = (np.frombuffer(b"".join(f for g, _, f in found if g == kind), np.float32).reshape(-1, _PAIRS + 3) for kind in (True, False))
    return good, other


def score(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: how likely each whole text is good, from 0 to 1. Null texts score like empty ones."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([features(t.as_py()) for t in batch.column(1)]).reshape(-1, _PAIRS + 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows).astype(np.float64))], names=["doc_id", "score"])

    own = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return own.mapInArrow(scored, "doc_id long, score double")
