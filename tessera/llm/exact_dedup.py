"""Exact duplicates by a tree of merges of sorted digest runs.

Every input partition first becomes a run: its texts' digests in order, each once. Partitions then
exchange runs in rounds, as in a binomial exchange: in each round a partition meets ``fan_in``
partners, every one of which keeps the part of the digest space that its next digit names, and
merges what it receives into one run again. After the last round each digest lies in one run only.

Every merge keeps one entry per text with the surviving identifier and the number of rows behind
it, so a text that fills a third of the table costs each partition one entry, not one per copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import documents, shuffle_partitions

_RUN = "digest string, bytes long, keep_id long, copies long, run int"


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per text from entries in order of (digest, bytes, preferred identifier first).

    Two entries are the same text when SHA-256 digest and byte length both agree. The first entry
    of a text holds the identifier that survives; the copies behind all its entries are added up.
    """
    held = None
    for batch in batches:
        # By names only: tables whose columns differ in whether they may hold nulls can't be joined.
        table = pa.Table.from_arrays(batch.columns, names=batch.schema.names)
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        merged = table.group_by(["digest", "bytes"], use_threads=False).aggregate(
            [("keep_id", "first"), ("copies", "sum"), ("run", "first")])
        merged = merged.select(["digest", "bytes", "keep_id_first", "copies_sum", "run_first"]).rename_columns(
            ["digest", "bytes", "keep_id", "copies", "run"])
        # The last text may go on in the next batch.
        held = merged.slice(merged.num_rows - 1)
        yield from merged.slice(0, merged.num_rows - 1).combine_chunks().to_batches()
    if held is not None:
        yield from held.combine_chunks().to_batches()


def surviving_texts(entries: DataFrame, keep: str = "smallest", rounds: int = 2) -> DataFrame:
    """One row per distinct text: ``digest``, ``bytes``, ``keep_id`` and ``copies``.

    ``entries`` has the columns digest, bytes and keep_id, one row per document.
    """
    fan_in = max(2, math.ceil(shuffle_partitions(entries.sparkSession) ** (1 / rounds)))
    runs = fan_in ** rounds
    best: Column = F.col("keep_id").asc_nulls_last() if keep == "smallest" else F.col("keep_id").desc_nulls_last()
    home = F.pmod(F.xxhash64("digest"), F.lit(runs)).cast("int")
    level = entries.select("digest", "bytes", F.col("keep_id").cast("long").alias("keep_id"),
                           F.lit(1).cast("long").alias("copies"),
                           F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"))
    level = level.sortWithinPartitions("digest", "bytes", best).mapInArrow(_merge, _RUN)
    for digit in range(rounds):
        unit = fan_in ** digit
        own, goal = F.floor(F.col("run") / unit) % fan_in, F.floor(home / unit) % fan_in
        level = (level.withColumn("run", (F.col("run") + (goal - own) * unit).cast("int"))
                 .repartitionById(runs, F.col("run"))
                 .sortWithinPartitions("digest", "bytes", best)
                 .mapInArrow(_merge, _RUN))
    return level.drop("run")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", rounds: int = 2) -> DataFrame:
    """Which document stands for each text: one row per row of ``docs``.

    Columns: doc_id, keep_id (the smallest or, with ``keep="largest"``, largest identifier among
    equal texts), group_size, kept and text_sha256. Texts are equal when identical; a null text
    counts as empty. A null identifier survives only where no equal text has one, and rows that
    repeat the surviving identifier are all marked kept. An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    entries = docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    winners = surviving_texts(entries.withColumnRenamed("doc_id", "keep_id"), keep, rounds)
    return (entries.join(winners, ["digest", "bytes"])
            .select("doc_id", "keep_id", F.col("copies").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the newest document (largest identifier) of the same text."""
    return exact_duplicates(documents(spark, base_dir), keep="largest")


DUPLICATE_DOCUMENTS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
