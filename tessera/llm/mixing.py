"""Mixing documents to target weights of domains that most documents aren't labelled with.

A classifier learned from the labelled documents gives every document a soft membership in each
domain. Each document then gets a rate, how often it should be used, so that the expected tokens of
every domain (tokens x rate x membership, summed) come as close as possible, in least squares, to
the targets, and no rate is negative.

The fit is projected gradient descent from rates of 1, with lazy projection: steps add up, and their sum is
cut off where it would make a rate negative. All rates step against the gradient, a document's memberships times
the domains' excess, so the sum of all steps is one number per domain. A pass over the table sums the domains'
tokens at the current rates and how they respond (the curvature), which sets the next step's length
and direction. Some ten passes do, however long the table is, and none stores a rate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.bayes import Model, fit, posteriors
from tessera.llm.common import bounded_sample, documents, labels, saved
from tessera.llm.importance import BUCKETS, word_ngrams

#: Labelled documents that the domain classifier learns from at most; their identifiers are broadcast.
TRAINING_ROWS = 10_000
#: A text counts as at most so many independent words, which keeps memberships soft.
EVIDENCE = 50
#: Share of the tokens that each quality grade should have.
QUALITY_TARGETS = {"1": 0.97, "0": 0.03}


def _features(text: str) -> np.ndarray:
    return np.concatenate(list(word_ngrams(text)))


def fit_domains(docs: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Learn domains from ``labelled`` (``doc_id``, ``domain``), about ``training_rows`` rows at most."""
    chosen = bounded_sample(labelled.where("domain is not null"), "doc_id", training_rows)
    chosen = chosen.select(F.col("doc_id").alias("_id"), F.col("domain").alias("label"))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    return fit(known.select("label", "text"), _features, 2 * BUCKETS)


def memberships(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``tokens`` (words) and ``membership`` (one share per domain, zeros without text)."""
    learned = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("tokens long, membership array<double>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        shares = posteriors(learned.value, texts, EVIDENCE)
        return pd.DataFrame({"tokens": [len((t or "").split()) for t in texts], "membership": list(shares)})

    return docs.withColumn("_found", weigh("text")).select("*", "_found.*").drop("_found")


#: How strongly rates are held to 1: little enough that only targets that can't be met leave a choice.
HOLD = 1e-6


@dataclass(frozen=True)
class Mixture:
    """Fitted rates, as the sum of steps that leads to them, with the domains' expected and target tokens."""

    scale: np.ndarray
    moved: np.ndarray
    expected: np.ndarray
    target: np.ndarray

    def rate(self) -> Column:
        return _rate(self.scale, self.moved)


def _along(vector: np.ndarray) -> Column:
    return sum((F.col("membership")[k] * float(v) for k, v in enumerate(vector)), F.lit(0.0))


def _rate(scale: np.ndarray, moved: np.ndarray) -> Column:
    """Documents of small domains move more: ``scale`` is one over a domain's tokens."""
    return F.greatest(F.lit(0.0), 1 + _along(scale) * _along(moved))


def fit_mixture(weighed: DataFrame, domains: list[str], weights: dict[str, float], tolerance: float = 1e-4) -> Mixture:
    """Rates for the rows of ``weighed`` (``tokens``, ``membership``) that give the domains' ``weights``.

    The domain with the largest weight is used once in full, which sets the total. The fit ends when the
    gradient is below ``tolerance`` of the total: the targets are met, or no rates come closer.
    """
    n = len(domains)
    weighed = saved(weighed.select("tokens", "membership"))
    share = [F.col("membership")[k] for k in range(n)]

    def totals(*values: Column) -> np.ndarray:
        sums = weighed.where("tokens > 0").agg(*[F.sum(F.col("tokens") * v) for v in values]).first()
        return np.array([s or 0.0 for s in sums])

    full = totals(*share)
    goal = np.array([weights.get(d, 0.0) for d in domains])
    main = int(goal.argmax())
    target = goal * (full[main] / goal[main])
    scale = np.divide(1.0, full, out=np.zeros(n), where=full > 0)
    own = _along(scale)

    def look(moved: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """Domains' tokens after these steps; the height that the steps go down from, and its curvature."""
        rate = _rate(scale, moved)
        moving = F.when(rate > 0, own).otherwise(0.0)
        found = totals(*[rate * s for s in share], F.when(own > 0, rate * rate / (2 * own)), *[moving * a * b for a in share for b in share])
        height = found[n] - target @ moved + HOLD / 2 * moved @ moved
        return found[:n], height, found[n + 1:].reshape(n, n) + HOLD * np.eye(n)

    moved = np.zeros(n)
    expected, height, curvature = look(moved)
    while np.abs(slope := expected - target + HOLD * moved).max() > tolerance * target.sum():
        step = -np.linalg.solve(curvature, slope)
        tried = look(moved + step)
        while tried[1] >= height and np.abs(step).max() > 1e-9 * target.sum():  # too far: rates that step over 0 bend the way
            step /= 4
            tried = look(moved + step)
        if tried[1] >= height:
            break
        moved = moved + step
        expected, height, curvature = tried
    return Mixture(scale, moved, expected, target)


def mix(docs: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``tokens``, ``membership``, ``rate`` and ``copies``.

    ``copies`` is the rate rounded up or down at random by the document's identifier, so that its
    expected value is the rate. A document without text has no membership and keeps rate 1. Without
    labelled documents, or with none of the weighted domains among them, every rate is 1. Columns
    with these names are replaced; all others are kept.
    """
    docs = docs.drop("tokens", "membership", "rate", "copies")
    model = fit_domains(docs, labelled)
    return with_rates(memberships(docs, model), model.classes, weights)


def with_rates(weighed: DataFrame, domains: list[str], weights: dict[str, float]) -> DataFrame:
    """``weighed`` (``doc_id``, ``tokens``, ``membership``) with its fitted ``rate`` and ``copies``, as in ``mix``."""
    rate = fit_mixture(weighed, domains, weights).rate() if any(weights.get(d) for d in domains) else F.lit(1.0)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return weighed.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def quality_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels(spark, base_dir).select("doc_id", F.col("quality").cast("string").alias("domain"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that poor text makes up three percent of the tokens."""
    docs = documents(spark, base_dir).select("doc_id", "source", "text")
    model = fit_domains(docs, quality_domains(spark, base_dir))
    return with_rates(saved(memberships(docs, model).drop("text")), model.classes, QUALITY_TARGETS)
