"""Physical layout: even spreading, kept copies and key-grouped file writes."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

#: Tasks for what one task scans: stored columns are several times smaller than their rows in memory.
TASKS_PER_SPLIT = 16


def rebalance(df: DataFrame, n: int = 200) -> DataFrame:
    """Round-robin the rows over ``n`` partitions: near-equal sizes whatever the key skew."""
    return df.repartition(n)


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash the rows of a stored table by ``keys``. A larger table gets more tasks, not larger ones."""
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, TASKS_PER_SPLIT * df.rdd.getNumPartitions()), *keys)


@contextmanager
def kept(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Keep ``df`` for reuse by several queries inside the block, then release it.

    MEMORY_AND_DISK spills what does not fit instead of recomputing it, and a lost executor's
    blocks are rebuilt from lineage.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def keyed_write(df: DataFrame, path: str, n: int, keys: list[str], fmt: str = "csv",
                mode: str = "overwrite", writer=None, **options) -> None:
    """Hash rows into ``n`` partitions by ``keys`` and write: at most ``n`` files, each key in
    exactly one file, and no per-key folders (unlike ``partitionBy``).

    ``writer(df, path)`` replaces the plain format writer, e.g. for an exact CSV round trip.
    An explicit partition count is never coalesced by adaptive execution.
    """
    hashed = df.repartition(n, *keys)
    if writer is not None:
        writer(hashed, path)
        return
    out = hashed.write.mode(mode).format(fmt)
    for k, v in options.items():
        out = out.option(k, v)
    out.save(path)
