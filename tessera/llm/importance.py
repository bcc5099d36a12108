"""Quality selection by importance resampling.

Two generative models, each a distribution over hashed word unigrams and bigrams, describe the text
one wants (documents labelled good) and the text one has (all documents). A document's weight is the
log-ratio of its probability under the two. Adding Gumbel noise to the weights and taking the k
largest draws k documents without replacement, each in proportion to its importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import blocks, bounded_sample, documents, labels, saved

BUCKETS = 10_000
#: Labelled good documents that the target model learns from at most; their identifiers are broadcast.
TARGET_ROWS = 10_000
#: Share of the documents that is drawn.
KEPT_SHARE = 0.85

_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")


def word_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of a text's words and marks, and of its pairs of neighbours (in the upper half).

    All pairs of a word with itself share a bucket: what they say is that the text stutters.
    """
    last = np.zeros(0, np.uint32)
    for piece in blocks(text.encode("utf-8", "replace")):
        words = np.fromiter(map(crc32, _TOKEN.findall(piece)), np.uint32)
        run = np.concatenate([last, words])
        pairs = (run[:-1] * np.uint32(0x9E3779B1) ^ run[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(8)
        pairs[run[:-1] == run[1:]] = 0
        yield np.concatenate([words % BUCKETS, BUCKETS + pairs % BUCKETS])
        last = run[-1:]


def log_ratio(docs: DataFrame, target_ids: DataFrame) -> np.ndarray:
    """Log of target over raw probability for every bucket, from one pass over all of ``docs``.

    ``target_ids`` (column ``doc_id``) must be few enough to broadcast. If none of them is a document with
    text there is no target: the ratio is 0 throughout, and all documents are drawn alike.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, target = np.zeros(2 * BUCKETS, np.int64), np.zeros(2 * BUCKETS, np.int64)
        for frame in frames:
            for text, wanted in zip(frame["text"], frame["wanted"]):
                for found in word_ngrams(text):
                    seen = np.bincount(found, minlength=2 * BUCKETS)
                    raw += seen
                    if wanted:
                        target += seen
        used = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": used, "raw": raw[used], "target": target[used]})

    wanted = F.broadcast(target_ids.select(F.col("doc_id").alias("_id"), F.lit(True).alias("wanted")).distinct())
    marked = docs.select("doc_id", "text").where("text is not null").join(wanted, F.col("doc_id") == F.col("_id"), "left")
    found = (marked.select("text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
             .mapInPandas(count, "bucket int, raw long, target long")
             .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas())
    if not found["target"].any():
        return np.zeros(2 * BUCKETS)
    counts = np.ones((2, 2, BUCKETS))  # add-one smoothing; models, then words and pairs
    at = found["bucket"].to_numpy(int)
    for k, model in enumerate(("target", "raw")):
        counts[k].reshape(-1)[at] += found[model].to_numpy(float)
    logs = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (logs[0] - logs[1]).reshape(-1)


def weigh(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every document; a null or empty text weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            weights = [sum(float(shared.value[found].sum()) for found in word_ngrams(text or "")) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "log_weight": np.array(weights, float)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, log_weight double")


def kth_largest(df: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The exact k-th largest value of a column without nulls, found by counting, not sorting.

    Each pass counts values in equal bins between the bounds and goes on inside the bin that holds
    the k-th, until its values are few enough to look at or all the same.
    """
    low, high, n = df.agg(F.min(column), F.max(column), F.count(column)).first()
    inside = df
    while n > bins and low < high:
        at = F.least(F.floor((F.col(column) - low) / (high - low) * bins), F.lit(bins - 1))
        counted = inside.groupBy(at.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.min(column), F.max(column)).collect()
        for _, n, low, high in sorted(counted, reverse=True):
            if n >= k:
                break
            k -= n
        inside = df.where(F.col(column).between(low, high))
    if low == high:
        return low
    return sorted((r[0] for r in inside.select(column).collect()), reverse=True)[k - 1]


def resample(weights: DataFrame, kept_share: float = KEPT_SHARE, seed: int = 0) -> DataFrame:
    """``weights`` with ``noisy_weight`` and ``kept``, true for the share of rows that is drawn.

    The noise depends on the identifier and the seed only. Rows that tie with the last one drawn
    are kept too, so repeated rows share their fate.
    """
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = saved(weights.withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))))
    k = round(noisy.count() * kept_share)
    if not k:
        return noisy.withColumn("kept", F.lit(False))
    return noisy.withColumn("kept", F.col("noisy_weight") >= kth_largest(noisy, "noisy_weight", k))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's importance and whether it is drawn, with the documents of good quality as target."""
    docs = documents(spark, base_dir)
    good = labels(spark, base_dir).where("quality = 1").select("doc_id")
    ratio = log_ratio(docs, bounded_sample(good, "doc_id", TARGET_ROWS))
    return resample(weigh(docs, ratio))
