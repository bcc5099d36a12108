"""The documents that match a query best, by reading impact-sorted lists only as far as needed.

A document's score sums, over the query's terms, what the term adds in it: its impact, which grows with
the term's rarity and its share of the document. Documents are first reduced to their counts of query
terms. Tasks then search their own documents, a batch at a time. Each term has a list of the batch's documents, highest
impact first. The lists are read from the top, in steps, without looking anything up (NRA). A
document's score is at least what was read of it and at most that plus what each unread list can still give.
Reading goes on until every document that can still be among the best has its final score. The best of
earlier batches set the bar for later ones, so most of these are given up after a few steps.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.llm.common import blocks, documents, saved
from tessera.sources.tables import read_table

BEST = 10
#: Terms of all queries that are searched for at once; they are sent to every task. More take another pass.
TERMS_AT_ONCE = 500_000
#: Postings of each list that the first step reads; every further step reads twice as many.
FIRST_STEP = 64

#: Bytes that divide terms become spaces and A-Z lower-case; letters, digits and all beyond ASCII stay.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_counts(text: str | None) -> Counter:
    """How often each term, as UTF-8 bytes, is in a text."""
    found: Counter = Counter()
    for piece in blocks((text or "").encode().translate(_TERM_BYTES)):
        found.update(piece.split())
    return found


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct terms of each item: ``item`` (``item_id`` and a hash of the text) and ``term``."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            terms = [list(term_counts(text)) for text in frame["text"]]
            yield frame[["item"]].assign(term=terms).explode("term").dropna(subset="term")

    texts = items.select(F.to_json(F.struct("item_id", F.xxhash64("text").alias("text"))).alias("item"), "text").distinct()
    return texts.mapInPandas(read, "item string, term binary")


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (terms in all), and ``terms`` and ``counts`` of those in ``terms``.

    Documents without any term are left out.
    """
    known = docs.sparkSession.sparkContext.broadcast(terms)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            found = [term_counts(text.as_py()) for text in batch.column("text")]
            held = [[t for t in counts if t in number] for counts in found if counts]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").filter(pa.array([bool(counts) for counts in found], pa.bool_())),
                "size": pa.array([counts.total() for counts in found if counts], pa.int64()),
                "terms": pa.array([[number[t] for t in own] for own in held], pa.list_(pa.int32())),
                "counts": pa.array([[counts[t] for t in own] for own, counts in zip(held, filter(None, found))], pa.list_(pa.int64()))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, size long, terms array<int>, counts array<long>")


def _best_of_batch(lists: list[tuple[np.ndarray, np.ndarray]], n: int, best: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch of ``n`` that may be among the ``best`` or reach ``bar``, with their scores.

    Each list has documents and impacts, highest first.
    """
    score = np.zeros(n, np.int64)
    unread = np.ones((n, len(lists)), bool)
    start, step = 0, FIRST_STEP
    while True:
        next_impact = np.zeros(len(lists), np.int64)
        for k, (docs, impacts) in enumerate(lists):
            part = slice(start, start + step)
            score[docs[part]] += impacts[part]
            unread[docs[part], k] = False
            if start + step < len(docs):
                next_impact[k] = impacts[start + step]
        most = score + unread @ next_impact
        if n > best:
            bar = max(bar, int(np.partition(score, n - best)[n - best]))
        open_documents = np.flatnonzero((most >= bar) & (most > 0))
        if (most[open_documents] == score[open_documents]).all():
            return open_documents, score[open_documents]
        start, step = start + step, 2 * step


def _search(queries: dict[str, np.ndarray], weights: np.ndarray, total: int, length: int, best: int, kind: pa.DataType):
    """Each task's best documents for every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top: dict[str, list[tuple]] = {item: [] for item in queries}  # (-score, whether it has no identifier, identifier)
        for batch in batches:
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            docs = np.repeat(np.arange(len(batch)), np.diff(batch.column("terms").offsets.to_numpy()))
            relative = 10 + (90 * batch.column("size").to_numpy() * total) // length
            impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * relative[docs]))
            order = np.lexsort((-impacts, terms))
            docs, terms, impacts = docs[order], terms[order], impacts[order]
            for item, wanted in queries.items():
                ranges = zip(np.searchsorted(terms, wanted), np.searchsorted(terms, wanted, "right"))
                lists = [(docs[a:b], impacts[a:b]) for a, b in ranges if a < b]
                if lists:
                    bar = -top[item][-1][0] if len(top[item]) == best else 1
                    found, scores = _best_of_batch(lists, len(batch), best, bar)
                    ids = batch.column("doc_id").take(pa.array(found)).to_pylist()
                    top[item] = sorted([*top[item], *((-s, d is None, d) for s, d in zip(scores.tolist(), ids))])[:best]
        rows = [(item, d, -s) for item, own in top.items() for s, _, d in own]
        yield pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), kind, pa.int64()))],
                              ["item", "doc_id", "score"])

    return run


def search(docs: DataFrame, items: DataFrame, best: int = BEST, terms_at_once: int = TERMS_AT_ONCE) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z lose
    their case. Null and empty texts have none: they are never found and find nothing. Equal
    scores are ranked by ``doc_id``, nulls last. A repeated document is found as often as it is there; a
    repeated item counts once. Other columns are ignored.
    """
    wanted = saved(query_terms(items))
    parts = max(1, math.ceil(wanted.count() / terms_at_once))
    result = reduce(DataFrame.union, [
        _search_part(docs, wanted.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part), best) for part in range(parts)])
    ranks = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    item = F.from_json("item", f"item_id {items.schema['item_id'].dataType.simpleString()}")["item_id"]
    return (result.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best)
            .select(item.alias("item_id"), "rank", "doc_id", "score"))


def _search_part(docs: DataFrame, wanted: DataFrame, best: int) -> DataFrame:
    queries = {q["item"]: [bytes(t) for t in q["terms"]] for q in wanted.groupBy("item").agg(F.collect_list("term").alias("terms")).collect()}
    terms = {term: k for k, term in enumerate(sorted({t for own in queries.values() for t in own}))}
    counted = saved(count_terms(docs, terms))
    total, length = counted.agg(F.count(F.lit(1)), F.sum("size")).first()
    holders = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("df") + 1))).alias("weight")
    weights = np.zeros(len(terms), np.int64)
    for term, value in holders.select("term", weight).collect():
        weights[term] = value
    numbered = {item: np.array(sorted(terms[t] for t in own)) for item, own in queries.items()}
    kind = docs.schema["doc_id"].dataType
    return counted.mapInArrow(_search(numbered, weights, total, length or 1, best, to_arrow_type(kind)),
                              f"item string, doc_id {kind.simpleString()}, score long")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))
