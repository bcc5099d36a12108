"""What the training-data operators share: their tables, folds, samples and saved intermediate results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, work_dir
from tessera.sources.tables import read_table


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "documents")


def labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that a lost executor
    neither repeats the work behind it nor changes what later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read again.

    Unlike a checkpoint, a table has a known size, by which Spark decides whether to broadcast it.
    """
    path = work_dir(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """What tells documents apart even where identifiers are missing or repeat: identifier and text.

    In order of identifier, those without one last.
    """
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in four is never learned from: CRC-32 of the identifier's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, the same ones in every run.

    All rows are counted, then each is kept or not by the hash of its key, so no task sorts or
    gathers the table. A table that has fewer rows than asked for is returned whole.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(1_000_000 * rows / total))


def blocks(data: bytes, size: int = 1 << 20) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut at white space, so that work on a very
    long text needs memory for one piece only. A run without white space is never cut."""
    start = 0
    while len(data) - start > size:
        head = data[start:start + size]
        cut = max(head.rfind(b" "), head.rfind(b"\n"), head.rfind(b"\t"))
        if cut <= 0:  # white space at the very start doesn't divide the piece
            found = re.compile(rb"[ \n\t]").search(data, start + size)
            cut = (found.start() if found else len(data)) - start
        yield data[start:start + cut]
        start += cut
    yield data[start:]
