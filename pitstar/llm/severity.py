"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight per hashed feature (words and word beginnings of a text, present or
not) is shared by all grades; only the thresholds between neighbouring grades
differ, and they stay in order.  The answer is the expected grade.

A null or empty text has no features and gets severity 0.  Repeated rows get
equal answers.  With no labelled rows, or only one grade among them, every
text gets severity 0.  Extra columns of ``docs`` are kept by ``score``.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstar.llm.stored import stored

FEATURE_BITS = 18
#: Lengths of word beginnings that count as features beside the whole word.
BEGINNINGS = (4, 5, 6)
#: Labelled documents that a model is fitted on at most, chosen by a hash of their id.
TRAINING_DOCS = 20_000
#: A toxic text with this many features whose leaning exceeds ``MARKED`` is severe.
SEVERE_MARKS = 16
MARKED = 1.5
#: Standard deviations by which a feature's share must differ between toxic and clean texts.
CHANCE = 3
KNOWN_WORDS = 400_000

_WORD = re.compile(r"[^\W\d_]+")


class _WordFeatures(dict):
    """Feature numbers of a word, kept per worker."""

    def __missing__(self, word: str) -> tuple[int, ...]:
        parts = ["=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n)]
        got = tuple(zlib.crc32(p.encode("utf-8", "replace")) >> (32 - FEATURE_BITS) for p in parts)
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = got
        return got


_features = _WordFeatures()


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text."""
    words = set(_WORD.findall((text or "").lower()))
    return np.array(sorted({f for w in words for f in _features[w]}), np.int64)


@dataclass
class SeverityModel:
    """Weights by feature and the ascending thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, feats: np.ndarray) -> float:
        """Expected grade: the sum over thresholds of the chance to lie above each."""
        if not len(feats) or not len(self.thresholds):
            return 0.0
        return float((1 / (1 + np.exp(self.thresholds - self.weights[feats].sum()))).sum())


def leaning(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How much more common each feature is in toxic texts, as a log ratio; 0 where that may be chance."""
    n = [max(int((toxic == k).sum()), 1) for k in (0, 1)]
    clean, bad = (np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == k] or [np.empty(0, np.int64)]), minlength=1 << FEATURE_BITS) for k in (0, 1))
    ratio = np.log((bad + n[1] / sum(n)) / (n[1] + 1)) - np.log((clean + n[0] / sum(n)) / (n[0] + 1))
    share = (bad + clean) / sum(n)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n[0] + 1 / n[1]))
    return np.where(np.abs(bad / n[1] - clean / n[0]) >= CHANCE * spread, ratio, 0)


def fit(rows: list[np.ndarray], grades: np.ndarray, epochs: int = 15, rate: float = 0.1, penalty: float = 1e-4) -> SeverityModel:
    """Fits the ordinal model by mini-batch AdaGrad; deterministic.

    A feature counts with its leaning towards toxic texts, which keeps the many
    rare features from being learnt by heart.
    """
    levels = int(grades.max()) if len(grades) else 0
    weights = np.zeros(1 << FEATURE_BITS)
    if not levels or grades.min() == levels:
        return SeverityModel(weights, np.empty(0))
    lean = leaning(rows, grades > 0)
    above = np.array([(grades >= k).mean() for k in range(1, levels + 1)]).clip(1e-6, 1 - 1e-6)
    first, gaps = np.log(1 / above[0] - 1), np.log(np.maximum(np.diff(np.log(1 / above - 1)), 0.1))
    seen, seen_t = np.full_like(weights, 1e-6), np.full(levels, 1e-6)
    draw = np.random.default_rng(7)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(rows) // 64)):
            sizes = np.array([len(rows[i]) for i in batch])
            flat, owner = np.concatenate([rows[i] for i in batch]), np.repeat(np.arange(len(batch)), sizes)
            score = np.bincount(owner, (weights * lean)[flat], len(batch))
            cuts = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
            # Grade y lies between cuts y-1 and y; outer cuts are infinite.
            below = np.column_stack([np.zeros(len(batch)), 1 / (1 + np.exp(-(cuts[None, :] - score[:, None]))), np.ones(len(batch))])
            y, i = grades[batch], np.arange(len(batch))
            lo, hi = below[i, y], below[i, y + 1]
            slope_lo, slope_hi, chance = lo * (1 - lo), hi * (1 - hi), np.maximum(hi - lo, 1e-12)
            by_score = (slope_hi - slope_lo) / chance
            step = np.bincount(flat, by_score[owner] * lean[flat], len(weights)) / len(batch) + penalty * weights
            seen += step**2
            weights -= rate * step / np.sqrt(seen)
            by_cut = np.zeros(levels + 2)
            np.add.at(by_cut, y + 1, -slope_hi / chance)
            np.add.at(by_cut, y, slope_lo / chance)
            by_cut = by_cut[1:-1] / len(batch)
            step_t = np.concatenate([[by_cut.sum()], np.exp(gaps) * np.cumsum(by_cut[::-1])[::-1][1:]])
            seen_t += step_t**2
            moved = 0.1 * step_t / np.sqrt(seen_t)
            first, gaps = first - moved[0], gaps - moved[1:]
    return SeverityModel(weights * lean, first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def grade(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (clean), 1 (mild) and 2 (severe) from yes-or-no labels.

    A toxic text is severe if it holds at least ``SEVERE_MARKS`` features that
    lean clearly towards toxic texts.
    """
    marked = leaning(rows, toxic) > MARKED
    return np.array([0 if not t else 1 + int(marked[r].sum() >= SEVERE_MARKS) for r, t in zip(rows, toxic)], np.int64)


def train(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> SeverityModel:
    """A model from ``docs (doc_id, text)`` and ``labels (doc_id, toxic)`` of at most ``max_docs`` documents."""
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype("<i4").tobytes())

    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "toxic", packed("text").alias("features")), "labelled")
    got = sample.toPandas().sort_values("doc_id")
    rows = [np.frombuffer(x, "<i4").astype(np.int64) for x in got["features"]]
    return fit(rows, grade(rows, got["toxic"].to_numpy(np.int64)))


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to the highest) and ``toxic_pred`` (nearer to a toxic grade than to 0)."""
    weights = docs.sparkSession.sparkContext.broadcast(model.weights.astype(np.float32))

    @F.pandas_udf("double")
    def severity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = SeverityModel(weights.value, model.thresholds)
        for texts in batches:
            yield texts.map(lambda t: own.expected(features(t))).astype(float)

    model = SeverityModel(np.empty(0), model.thresholds)
    return docs.withColumn("severity", severity("text")).withColumn("toxic_pred", F.col("severity") >= 0.5)
