"""Token counts per document of flat token files.

A flat token file is nothing but token identifiers of a fixed width, with an end-of-document
identifier after each document; no index says where documents start. Blocks of the files are read
in parallel and searched for the separator. A document that crosses into a block is measured from
the last separator before that block, which a prefix scan over one row per block finds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved, shuffle_partitions

BLOCK_BYTES = 8 << 20


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` in bytes of a folder's files; their contents aren't read."""
    return spark.read.format("binaryFile").load(folder).select("path", "length")


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path inside it."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", path))


def _separators(separator: int, token_type: str):
    """End of every document in each block, and the end before it; the block's first has none (-1)."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        width = np.dtype(token_type).itemsize
        for frame in frames:
            for path, start, size in zip(frame["path"], frame["start"], frame["size"]):
                store, inside = open_store(path)
                with store.open_input_file(inside) as file:
                    tokens = np.frombuffer(file.read_at(size, start), token_type)
                ends = np.flatnonzero(tokens == separator) + start // width
                yield pd.DataFrame({"path": path, "start": start, "place": np.arange(len(ends)), "end": ends,
                                    "before": np.r_[-1, ends][:len(ends)]})

    return scan


def count_tokens(files: DataFrame, separator: int, token_type: str = "<u2", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``path``, ``document`` (its number in the file, from 0), ``first_token``
    (where it starts, in tokens) and ``tokens`` (without the separator).

    ``files`` has ``path`` and ``length``. Tokens after a file's last separator are a document too.
    An empty file has no documents; two separators in a row enclose an empty one.
    """
    width = np.dtype(token_type).itemsize
    block_bytes -= block_bytes % width
    files = saved(files.select("path", (F.col("length") - F.col("length") % width).alias("length")).where(F.col("length") > 0))
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    blocks = blocks.select("path", "start", F.least(F.lit(block_bytes), F.col("length") - F.col("start")).alias("size"))
    tasks = max(1, min(blocks.count(), 8 * shuffle_partitions(files.sparkSession)))
    found = saved(blocks.repartition(tasks).mapInPandas(
        _separators(separator, token_type), "path string, start long, place long, end long, before long"))

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    summary = found.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"), F.max("end").alias("last"))
    carried = summary.select("path", "start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("documents"),
                             F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("carried"))
    first = F.when(F.col("place") == 0, F.col("carried")).otherwise(F.col("before")) + 1
    closed = found.join(carried, ["path", "start"]).select(
        "path", (F.col("documents") + F.col("place")).alias("document"), first.alias("first_token"),
        (F.col("end") - first).alias("tokens"))
    totals = summary.groupBy("path").agg(F.sum("n").alias("n"), F.max("last").alias("last"))
    start = F.coalesce(F.col("last") + 1, F.lit(0))
    rest = files.join(totals, "path", "left").select(
        "path", F.coalesce("n", F.lit(0)).alias("document"), start.alias("first_token"),
        (F.floor(F.col("length") / width) - start).alias("tokens")).where("tokens > 0")
    return closed.union(rest)
