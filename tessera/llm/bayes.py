"""Multinomial naive Bayes over hashed features of whole texts.

A feature function turns a text into bucket numbers. Counting them per class runs on Spark; the
driver sees one row per class and bucket. The matrix of log-probabilities is broadcast, and each
batch of texts is scored as one sparse matrix: all its bucket numbers in a row, cut per text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Features = Callable[[str], np.ndarray]

#: Features that are scored at once: the bound of a task's working memory, whatever its texts.
_AT_ONCE = 1 << 20


def hashed_ngrams(text: str, orders: range, buckets: int) -> np.ndarray:
    """Bucket numbers of all character n-grams of ``text`` with a length in ``orders``."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    found, rolling = [], np.zeros(len(codes) + 1, np.uint32)
    for n in range(1, orders.stop):
        if len(codes) < n:
            break
        rolling = (rolling[:len(codes) - n + 1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
        if n in orders:
            found.append((rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(16))
    return np.concatenate(found) % buckets if found else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class Model:
    classes: list[str]
    log_prior: np.ndarray
    log_prob: np.ndarray  # by class, then bucket
    features: Features


def fit(labelled: DataFrame, features: Features, buckets: int, smoothing: float = 0.1) -> Model:
    """Learn from the columns ``label`` and ``text``; rows where either is null teach nothing."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in frames:
            for label, text in zip(frame["label"], frame["text"]):
                seen = totals.setdefault(label, np.zeros(buckets, np.int64))
                for piece in pieces(text):
                    seen += np.bincount(features(piece), minlength=buckets)
        for label, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pd.DataFrame({"label": label, "bucket": used, "n": seen[used]})

    known = labelled.select(F.col("label").cast("string").alias("label"), "text").dropna()
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    classes = sorted(sizes)
    counts = np.full((len(classes), buckets), smoothing)
    found = (known.mapInPandas(count, "label string, bucket int, n long")
             .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toPandas())
    row = {c: k for k, c in enumerate(classes)}
    counts[found["label"].map(row).to_numpy(int), found["bucket"].to_numpy(int)] += found["n"].to_numpy(float)
    prior = np.array([sizes[c] for c in classes], float)
    return Model(classes, np.log(prior / max(1, prior.sum())),
                 np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32), features)


def pieces(text: str, size: int = _AT_ONCE // 4) -> Iterator[str]:
    """``text`` in parts of ``size`` characters, which keeps the memory for long texts bounded."""
    for start in range(0, len(text), size):
        yield text[start:start + size]


def posteriors(model: Model, texts: Iterator[str | None], evidence: float | None = None) -> np.ndarray:
    """Class probabilities of each text, one row per text; a text without features gets zeros.

    With ``evidence``, a text counts as at most so many independent features. Overlapping n-grams
    repeat one another, so without it nearly every text is all one class.
    """
    if not model.classes:
        return np.zeros((len(list(texts)), 0))
    sizes: list[int] = []
    parts: list[np.ndarray] = []
    owners: list[int] = []
    sums = []

    def flush() -> None:
        if not parts:
            return
        flat, starts = np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])
        sums.append((np.array(owners), np.stack([np.add.reduceat(row[flat], starts, dtype=np.float64)
                                                 for row in model.log_prob], axis=1)))
        parts.clear(), owners.clear()

    waiting = 0
    for at, text in enumerate(texts):
        sizes.append(0)
        for piece in pieces(text or ""):
            found = model.features(piece)
            if len(found):
                parts.append(found), owners.append(at)
                sizes[-1] += len(found)
                waiting += len(found)
            if waiting >= _AT_ONCE:
                flush()
                waiting = 0
    flush()
    likelihoods = np.zeros((len(sizes), len(model.classes)))
    for owner, part in sums:
        np.add.at(likelihoods, owner, part)
    n = np.array(sizes, float)[:, None]
    if evidence is not None:
        likelihoods *= np.minimum(n, evidence) / np.maximum(n, 1)
    joint = likelihoods + model.log_prior
    weights = np.exp(joint - joint.max(axis=1, keepdims=True))
    return np.where(n > 0, weights / weights.sum(axis=1, keepdims=True), 0.0)
