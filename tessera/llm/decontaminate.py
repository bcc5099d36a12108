"""Finding benchmark items inside training documents.

An item counts as leaked when a document contains at least 80 percent of its five-word shingles. The
search is by MinHash, for containment: an item's signature is its few smallest shingle hashes, and a
document is a candidate when any of its shingles' hashes is in a signature. How many hashes an item
needs depends on its size: of ``n`` shingles a leak may miss a fifth, and one hash more than that
can't all be missing. Long items do with 64 hashes, which all miss a leak less than once in 10^44.

Documents are searched in one pass, row by row, without a shuffle; candidates are then checked on
the shingles themselves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, let, row_key, stored
from tessera.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: Hashes in a signature at most.
SIGNATURE = 64
#: Hashes that one pass over the documents searches for; they are part of the plan.
BLOCK_HASHES = 50_000


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    clean = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "))
    return F.split(clean, " ")


def _shingles(text: Column, form) -> Column:
    """``form`` of every run of five words; no shingles if the text has fewer."""
    return let(_words(text), lambda words: F.when(
        F.size(words) >= SHINGLE_WORDS,
        F.transform(F.sequence(F.lit(1), F.size(words) - (SHINGLE_WORDS - 1)),
                    lambda at: form(F.slice(words, at, SHINGLE_WORDS)))))


def _hashes(text: Column) -> Column:
    return _shingles(text, F.xxhash64)


def _exact(text: Column) -> Column:
    return F.array_distinct(_shingles(text, lambda words: F.array_join(words, " ")))


def find_leaks(docs: DataFrame, items: DataFrame, block_hashes: int = BLOCK_HASHES) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item (``item_id``, ``text``) in a document.

    Case and punctuation don't count. Items and documents with fewer than five words have no
    shingles and are never found. Items without an identifier are found like others. Repeated rows
    give one row of the result. Other columns of either table are ignored.
    """
    hashes = F.array_sort(F.array_distinct(_hashes(F.col("text"))))
    signature = let(hashes, lambda h: F.slice(h, F.lit(1), F.least(
        F.lit(SIGNATURE), F.floor(F.size(h) * (1 - CONTAINMENT) + 1e-9).cast("int") + 1)))
    known = stored(items.where(F.size(_words(F.col("text"))) >= SHINGLE_WORDS)
                   .select(F.struct("item_id", F.xxhash64("text")).alias("item"), signature.alias("signature"),
                           _exact(F.col("text")).alias("shingles")))
    blocks = math.ceil((known.agg(F.sum(F.size("signature"))).first()[0] or 0) / block_hashes)
    found = docs.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                        F.lit(None).cast("double").alias("containment")).where("false")
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block) if blocks > 1 else known
        found = found.union(_search(docs, part))
    return found.distinct()


def _search(docs: DataFrame, items: DataFrame) -> DataFrame:
    entries = items.select("item", "signature", F.explode("signature").alias("hit"))
    wanted = [r["hit"] for r in entries.select("hit").distinct().collect()]
    hits = F.filter(_hashes(F.col("text")), lambda h: h.isin(wanted))
    candidates = docs.select("doc_id", "text", F.array_distinct(hits).alias("hits")).where(F.size("hits") > 0)
    pairs = candidates.select("doc_id", "text", "hits", F.explode("hits").alias("hit")).join(entries, "hit")
    # A document meets an item once, by the smallest hash that they share.
    pairs = pairs.where(F.col("hit") == F.array_min(F.array_intersect("signature", "hits"))).select("doc_id", "text", "item")
    share = F.size(F.array_intersect("shingles", _exact(F.col("text")))) / F.size("shingles")
    return (pairs.join(items.select("item", "shingles"), "item")
            .select("doc_id", "item.item_id", share.alias("containment"))
            .where(F.col("containment") >= CONTAINMENT))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, with the share of it that is there."""
    return find_leaks(documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain an item.

    Each row is judged by its own text, also where identifiers are missing or repeat.
    """
    found = find_leaks(docs.select(row_key().alias("doc_id"), "text"), items)
    leaked = stored(found.select(F.col("doc_id").alias("leaked")).distinct())
    return docs.join(leaked, row_key() == leaked["leaked"], "left_anti")
