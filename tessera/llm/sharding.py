"""Shards of equal size by longest-processing-time scheduling.

Documents that must stay together form a group. Groups go, largest first, to the shard that holds
least so far, found through a heap. To do this for more groups than one task should see, groups are
first dealt into blocks; each block schedules its own groups into as many bundles as there are
shards, and the bundles, far fewer and nearly equal in size, are then scheduled the same way.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import documents, saved, shuffle_partitions

#: Groups that one task schedules.
BLOCK_GROUPS = 20_000


def _least_loaded(bins: int):
    """Assign each row, in order of block and falling size, to its block's least-loaded bin."""

    def schedule(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, heap = None, []
        for frame in frames:
            chosen = []
            for at, size in zip(frame["block"], frame["size"]):
                if at != block:
                    block, heap = at, [(0, b) for b in range(bins)]
                load, b = heap[0]
                heapq.heapreplace(heap, (load + size, b))
                chosen.append(b)
            yield frame.assign(bin=chosen)[["block", "key", "size", "bin"]]

    return schedule


def schedule_groups(groups: DataFrame, shards: int, block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """``key`` and ``shard`` for every row (``key`` string, ``size`` long) of ``groups``."""
    block_groups = max(block_groups, 4 * shards)  # else bundles would not be fewer than groups
    blocks = max(1, math.ceil(groups.count() / block_groups))
    placed = saved(groups.select("key", "size", F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block"))
                   .repartition(blocks, "block")
                   .sortWithinPartitions("block", F.desc("size"), "key")
                   .mapInPandas(_least_loaded(shards), "block long, key string, size long, bin int"))
    if blocks == 1:
        return placed.select("key", F.col("bin").alias("shard"))
    bundle = F.concat_ws("/", "block", "bin")
    bundles = placed.groupBy(bundle.alias("key")).agg(F.sum("size").alias("size"))
    top = schedule_groups(bundles, shards, block_groups).withColumnRenamed("key", "bundle")
    return placed.select("key", bundle.alias("bundle")).join(top, "bundle").select("key", "shard")


def assign_shards(docs: DataFrame, group: Column, size: Column, shards: int,
                  block_groups: int = BLOCK_GROUPS) -> DataFrame:
    """``docs`` with a ``shard`` from 0 to ``shards - 1``; rows of one ``group`` share a shard.

    The shards' sums of ``size`` differ by far less than the largest group, unless one group is
    larger than a fair share, which then has a shard to itself. Rows with a null group form one
    group. An existing column ``shard`` is replaced. An empty table stays empty.
    """
    keyed = docs.drop("shard").withColumn("_group", F.coalesce(group.cast("string"), F.lit("")))
    groups = saved(keyed.groupBy(F.col("_group").alias("key")).agg(F.sum(size).alias("size")))
    placed = schedule_groups(groups, shards, block_groups).withColumnRenamed("key", "_group")
    return keyed.join(placed, "_group").drop("_group")


def text_size() -> Column:
    """A document's size: its text in UTF-8 bytes and one for the separator. A null text is empty."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def text_group() -> Column:
    """Equal texts form a group; a null text is empty."""
    return F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)


def number_within_shards(rows: DataFrame, key: str, out: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps, though no task sees a whole shard.

    Rows are dealt by the hash of ``key`` into chunks; a row's number is its place in its chunk
    plus the rows of its shard in earlier chunks. ``rows`` is read twice, so it should be saved.
    """
    chunks = shuffle_partitions(rows.sparkSession)
    dealt = rows.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(chunks)))
    earlier = Window.partitionBy("shard").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_chunk").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_chunk").orderBy(key)) - 1
    return (dealt.withColumn("_place", place).join(starts, ["shard", "_chunk"])
            .withColumn(out, (F.col("_start") + F.col("_place")).cast("long"))
            .drop("_chunk", "_place", "_start"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, with their place in the shard."""
    rows = documents(spark, base_dir).select(
        "doc_id", text_size().alias("size"), text_group().alias("text_sha256"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    placed = saved(assign_shards(rows, F.col("text_sha256"), F.col("size"), shards=16))
    return number_within_shards(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
