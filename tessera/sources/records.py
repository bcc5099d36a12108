"""Records of delimited text whose quoted values may hold line breaks, read by many tasks a file.

Where a record ends depends on all quotes before it in its file. Each block of a file is therefore read twice over in
one pass: as if it began between values, and as if it began inside a quoted one. Which of the two holds follows from the
ends of the blocks before it, one row per block, and only records of several lines are put together from their lines.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import work_dir

_LINES = ("value string, file string, block bigint, at bigint, "
          "start_outside bigint, start_inside bigint, open_outside boolean, open_inside boolean")

#: For each block of a file: whether it begins inside a value, and the line on which that value's record began.
_BLOCK_STARTS = """
    aggregate(blocks,
              named_struct('inside', false, 'start', cast(null AS bigint),
                           'found', cast(array() AS array<struct<block: bigint, inside: boolean, start: bigint>>)),
              (before, b) -> named_struct(
                  'inside', if(before.inside, b.last.open_inside, b.last.open_outside),
                  'start', coalesce(if(before.inside, b.last.start_inside, b.last.start_outside), before.start),
                  'found', concat(before.found, array(named_struct('block', b.block, 'inside', before.inside, 'start', before.start)))),
              all -> all.found)"""


def _left_open(line: Column, sep: str) -> Column:
    """Whether a line that begins between values ends inside a quoted one."""
    quoted, other = r'"[^"]*+(?:""[^"]*+)*+', f"[^{re.escape(sep)}]*+"
    return line.rlike(rf'^(?:(?:{quoted}"{other}|(?!"){other}){re.escape(sep)})*+{quoted}\z')


def _record_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each line where its record starts and whether it stays open, for both ways its block may begin."""
    here = None
    for batch in batches:
        starts, opens = ([], []), ([], [])
        for file, block, at, *ends in zip(*(batch.column(c).to_pylist() for c in ("file", "block", "at", "outside", "inside"))):
            if here != (file, block):
                here, inside, start = (file, block), [False, True], [None, None]
            for way in (0, 1):
                if not inside[way]:
                    start[way] = at
                inside[way] = ends[inside[way]]
                starts[way].append(start[way])
                opens[way].append(inside[way])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], *(pa.array(s, pa.int64()) for s in starts), *(pa.array(o, pa.bool_()) for o in opens)],
            names=[*batch.schema.names[:4], "start_outside", "start_inside", "open_outside", "open_inside"])


def whole_records(spark: SparkSession, path: str, sep: str, header: bool = True) -> DataFrame:
    """One row ``record`` per record of the files at ``path``, without each file's header.

    How files are cut into blocks can change from one scan to the next, so the lines are stored once.
    """
    value = F.col("value")
    quotes = value.contains('"')
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), (quotes & _left_open(value, sep)).alias("outside"),
                     (~quotes | _left_open(F.concat(F.lit('"'), value), sep)).alias("inside")))
    stored = work_dir(spark, "records", uuid.uuid4().hex)
    lines.mapInArrow(_record_starts, _LINES).write.parquet(stored)
    lines = spark.read.schema(_LINES).parquet(stored)

    first = F.when((F.col("block") == 0) & ~value.isin("", "\r"), F.struct("at", value.endswith("\r").alias("returns")))
    last = F.max_by(F.struct("open_outside", "open_inside", "start_outside", "start_inside"), "at")
    blocks = (lines.groupBy("file", "block").agg(last.alias("last"), F.min(first).alias("first"))
              .groupBy("file").agg(F.array_sort(F.collect_list(F.struct("block", "last"))).alias("blocks"), F.min("first").alias("first"))
              .select("file", "first", F.inline(F.expr(_BLOCK_STARTS))))
    placed = lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "value", "block", "at", "first",
        F.when(F.col("inside"), F.coalesce("start_inside", "start")).otherwise(F.col("start_outside")).alias("record"),
        F.when(F.col("inside"), F.col("open_inside")).otherwise(F.col("open_outside")).alias("open"))
    if header:
        placed = placed.where(F.col("record") != F.col("first.at"))
    alone = (F.col("record") == F.col("at")) & ~F.col("open")
    pieces = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    several = (placed.where(~alone).groupBy("record").agg(pieces.alias("pieces"), F.first("first").alias("first"))
               .select(F.array_join("pieces.value", "\n").alias("value"), "first"))
    ended = F.when(F.col("first.returns"), F.regexp_replace("value", r"\r\z", "")).otherwise(value)
    return placed.where(alone).select("value", "first").unionAll(several).select(ended.alias("record")).where(F.col("record") != "")
