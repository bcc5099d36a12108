"""Toxicity scores from subword embeddings.

A text is the average of the embeddings of its words' character n-grams, and a linear softmax turns
that average into two class probabilities. Embeddings and softmax are trained together. A spelling
that was never seen still shares most n-grams with the word it distorts.

Texts are scored passage by passage and as toxic as their worst passage, so that a few words count
as much in a long text as in a short one. Training learns which passage that is: it follows the
passages' scores in proportion to how toxic the model holds them to be.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, documents, is_held_out, labels

BUCKETS = 1 << 16
DIMENSIONS = 8
#: Labelled documents that the model learns from at most. Their identifiers are broadcast, and the
#: driver trains on their texts.
TRAINING_ROWS = 4_000
PASSAGE_WORDS = 2
#: Buckets that a passage counts as having at least: one with few words is filled up with neutral ones.
FULL_PASSAGE = 30
THRESHOLD = 0.3
#: Log-odds whose probability is 1 but for rounding.
CERTAIN = 40.0

_WORD = re.compile(r"[^\W\d_]+")
#: Characters that are read at once: the bound of the working memory for one text.
_AT_ONCE = 1 << 20


def subwords(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the 3- to 5-grams of a text's words, ends included, and each one's passage."""
    found, owner, first = [np.zeros(0, np.uint16)], [np.zeros(0, np.int64)], 0
    for start in range(0, len(text), _AT_ONCE):
        words = _WORD.findall(text[start:start + _AT_ONCE].lower())
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), np.uint32)
        spaces = np.cumsum(codes == 32)
        rolling = codes * np.uint32(0x9E3779B1)
        for n in range(2, 6):
            rolling = (rolling[:-1] + codes[n - 1:]) * np.uint32(0x9E3779B1)
            if n < 3 or not len(rolling):
                continue
            inside = spaces[n - 2:len(spaces) - 1] == spaces[:len(rolling)]  # no space but at the ends
            found.append((((rolling[inside] ^ (rolling[inside] >> np.uint32(15))) * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype(np.uint16))
            owner.append(first + (spaces[:len(rolling)][inside] - 1) // PASSAGE_WORDS)
        first += len(words) // PASSAGE_WORDS + 1
    return np.concatenate(found), np.concatenate(owner)


@dataclass(frozen=True)
class Model:
    """What the trained network says of each bucket: averaging and the softmax are linear."""

    evidence: np.ndarray  # log-odds that a passage of this bucket alone would have, without the bias
    bias: float


def _logits(evidence: np.ndarray, bias: float, found: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every passage, and what its sum of evidence was divided by."""
    weight = np.maximum(np.bincount(owner), FULL_PASSAGE)
    return np.bincount(owner, evidence[found]) / weight + bias, weight


def _pool(logits: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Soft maximum of each document's passages, and every passage's share in it."""
    sizes = np.diff(np.r_[starts, len(logits)])
    weight = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
    share = weight / np.repeat(np.add.reduceat(weight, starts), sizes)
    return np.add.reduceat(share * logits, starts), share


def train(texts: list[str], toxic: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02, seed: int = 0) -> Model:
    """Fit embeddings, softmax and bias together, by Adam.

    With two classes only the difference of the softmax's columns counts, and a passage's log-odds
    are the average over its buckets of embedding times that difference. Both gradients then follow
    from one number per bucket: how much the batch wants that bucket's evidence to change. Without
    texts of both kinds there is nothing to tell apart, and every text gets the share of toxic ones.
    """
    if len(set(toxic.tolist())) < 2:
        return Model(np.zeros(BUCKETS, np.float32), CERTAIN if toxic.any() else -CERTAIN)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 1, DIMENSIONS).astype(np.float32), np.zeros(1, np.float32)
    weights = [table, softmax, bias]
    state = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    read = [subwords(t) for t in texts]
    used = [k for k, (found, _) in enumerate(read) if len(found)]
    step = 0
    for _ in range(epochs):
        rng.shuffle(used)
        for at in range(0, len(used), batch):
            chosen = used[at:at + batch]
            sizes = [int(read[k][1].max()) + 1 for k in chosen]
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            found = np.concatenate([read[k][0] for k in chosen])
            owner = np.concatenate([read[k][1] + s for k, s in zip(chosen, starts)])
            logits, weight = _logits(table @ softmax, bias[0], found, owner)
            pooled, share = _pool(logits, starts)
            slope = (1 / (1 + np.exp(-pooled)) - toxic[chosen]) / len(chosen)
            wanted = np.repeat(slope, sizes) * share
            by_bucket = np.bincount(found, (wanted / weight)[owner], BUCKETS).astype(np.float32)
            step += 1
            slopes = (by_bucket[:, None] * softmax, by_bucket @ table, wanted.sum())
            for w, g, (m, v) in zip(weights, slopes, state):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Model(table @ softmax, float(bias[0]))


def toxicity(model: Model, text: str) -> float:
    """Probability that a text is toxic; one without words is as likely as the bias alone says."""
    found, owner = subwords(text)
    logits = _logits(model.evidence, model.bias, found, owner)[0] if len(found) else np.array([model.bias])
    return float(1 / (1 + np.exp(-_pool(logits, np.array([0]))[0][0])))


def fit_toxicity(docs: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn from ``labelled`` (``doc_id``, ``toxic``), about ``training_rows`` of its rows at most.

    Held-out documents and rows without a label or text teach nothing. Without any label all scores are 0.
    """
    chosen = bounded_sample(labelled.where(F.col("toxic").isNotNull() & ~is_held_out()), "doc_id", training_rows)
    chosen = F.broadcast(chosen.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("double").alias("label")))
    rows = (docs.where("text is not null").select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", "label").toPandas().sort_values(["doc_id", "text"]))
    return train(rows["text"].tolist(), rows["label"].to_numpy(float))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text is read, all of it; a null text counts as empty. Columns of these names are
    replaced; all others are kept.
    """
    learned = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(learned.value, text or "") for text in texts], dtype=float)

    return (docs.drop("score", "predicted").withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones."""
    docs = documents(spark, base_dir)
    model = fit_toxicity(docs, labels(spark, base_dir))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted")
