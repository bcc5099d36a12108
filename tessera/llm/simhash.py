"""Near-duplicate documents: 64-bit fingerprints that differ in few bits.

A fingerprint is cut into so few segments that one segment of two linked fingerprints differs in
at most one bit (two halves for up to three bits). Each half is indexed once per bit with that bit
deleted, so linked fingerprints share an entry by plain equality; the bit distance is then checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import blocks, documents, row_key, saved, stored
from tessera.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints that one task compares with each other; larger index entries are split in pairs of parts.
ENTRY_ROWS = 2048


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    Words are lower-cased (A-Z only) and separated by ASCII white space. A text with fewer words
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in blocks(text.lower()):
        words += piece.split()
        if len(words) >= shingle_words:
            shingles = zip(*(words[k:] for k in range(shingle_words)))
            ones += _bits([xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles])
            total += len(words) - shingle_words + 1
            words = words[len(words) - shingle_words + 1:]
    if not total and words:
        ones, total = _bits([xxhash.xxh64_intdigest(b" ".join(words), 42)]), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _bits(hashes: list[int]) -> np.ndarray:
    """How often each bit, the highest first, is set."""
    rows = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
    return rows.sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long. A null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1)]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), bits], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(compute, f"doc_id {kind}, bits long")


def _near(found: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint, the place of the first one in its component."""
    label = np.arange(len(found))
    while True:
        new = label.copy()
        for at in range(0, len(found), 256):
            near = np.bitwise_count(found[at:at + 256, None] ^ found[None, :]) <= max_bits
            new[at:at + 256] = np.where(near, label, len(found)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _links(max_bits: int):
    """Links that join each index entry's fingerprints as comparing all of them would.

    Rows come in order of entry. An entry's components are found in place and come out as a star
    each, so the links grow with the rows and not with the pairs.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry, bits = np.zeros((0, 3), np.int64), np.zeros(0, np.uint64)  # numpy counts the bits of unsigned numbers only
        for batch in batches:
            entry = np.concatenate([entry, np.stack([batch.column(k).to_numpy() for k in range(3)], axis=1)])
            bits = np.concatenate([bits, batch.column(3).to_numpy().view(np.uint64)])
            starts = np.flatnonzero(np.r_[True, (entry[1:] != entry[:-1]).any(axis=1)]) if len(bits) else np.zeros(0, int)
            if len(starts):  # the last entry may go on in the next batch
                yield _compare(bits[:starts[-1]], starts, max_bits)
                entry, bits = entry[starts[-1]:], bits[starts[-1]:]
        if len(bits):
            yield _compare(bits, np.array([0, len(bits)]), max_bits)

    return link


def _compare(bits: np.ndarray, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    sizes = np.diff(starts)
    pairs = starts[:-1][sizes == 2]
    pairs = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= max_bits]
    a, b = [bits[pairs]], [bits[pairs + 1]]
    for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2]):
        own = bits[start:start + size]
        label = _near(own, max_bits)
        moved = label != np.arange(size)
        a.append(own[moved]), b.append(own[label[moved]])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (a, b)], ["a", "b"])


def near_links(found: DataFrame, entry_rows: int = ENTRY_ROWS) -> DataFrame:
    """Links (``a``, ``b``) whose components are those of all pairs within ``MAX_BITS`` bits.

    ``found`` has one row per distinct fingerprint, in the column ``bits``.
    """
    half = F.posexplode(F.array(F.shiftrightunsigned("bits", 32), F.col("bits").bitwiseAND(0xFFFFFFFF))).alias("half", "value")
    halves = found.select("bits", half)
    # An entry holds the fingerprints of two half values, with the deleted bit off and on. Only
    # values that fill much of a task by themselves are listed; they say into how many parts to split.
    large = stored(halves.groupBy("half", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > entry_rows // 2))
    entries = halves.select("bits", "half", "value", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("deleted"))
    flag = F.expr("shiftleft(1L, deleted)")
    entries = entries.select("bits", "half", "deleted", F.col("value").bitwiseAND(F.bitwise_not(flag)).alias("off"),
                             F.col("value").bitwiseOR(flag).alias("on"))
    for side in ("off", "on"):
        entries = entries.join(large.select("half", F.col("value").alias(side), F.col("n").alias(f"n_{side}")),
                               ["half", side], "left")
    rows = F.coalesce("n_off", F.lit(0)) + F.coalesce("n_on", F.lit(0))
    parts = F.ceil(rows / entry_rows) + 1
    entries = entries.select(
        "bits", ((F.col("half") * 32 + F.col("deleted")) * F.lit(1 << 32) + F.col("off")).alias("entry"),
        F.when(rows > 0, parts).otherwise(1).alias("parts"))
    own = F.pmod(F.xxhash64("bits"), F.col("parts"))
    # Each part meets every other part and itself: all pairs of an entry meet in some task.
    met = entries.select("bits", "entry", own.alias("own"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
    met = met.select("entry", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "bits")
    return (met.repartition("entry", "i", "j").sortWithinPartitions("entry", "i", "j")
            .mapInArrow(_links(MAX_BITS), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most three bits; ``component_id`` is
    the smallest identifier that can be reached over links, the document's own included. Texts
    without words share fingerprint 0. A null identifier is never a component's smallest unless
    all are null. An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words))
    distinct = saved(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(near_links(distinct.select("bits")))
    rooted = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("bits", "component_id"), "bits")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    found = near_duplicates(documents(spark, base_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document per group of near copies: the one with the smallest identifier.

    A document without an identifier stays only where its whole group has none. Of rows that repeat
    the kept one, identifier and text, one stays.
    """
    found = near_duplicates(docs.select(row_key().alias("doc_id"), "text"))
    copies = stored(found.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct())
    # Repeated rows are looked for by their keys, so that only their texts are gathered.
    repeated = stored(found.groupBy(F.col("doc_id").alias("again")).count().where("count > 1").select("again"))
    once = docs.join(repeated, row_key() == repeated["again"], "left_anti")
    again = docs.join(repeated, row_key() == repeated["again"], "left_semi").withColumn("_row", row_key()).dropDuplicates(["_row"])
    # Copies grow with the documents, so they are never sent to every task.
    return once.union(again.drop("_row")).join(copies.hint("merge"), row_key() == copies["copy"], "left_anti")
