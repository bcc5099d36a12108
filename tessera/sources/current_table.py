"""A stored "current" table: one row per key, merged from new versions without losing history.

Layout: ``<table>/changes/batch=<id>`` holds, per merge (or stream batch), the latest incoming
row per key; ``<table>/compacted/upto=<id>`` holds the full current state including every change
up to that batch. Reading takes the newest compaction plus the later changes and keeps the latest
row per key (:func:`tessera.operators.current.latest_per_key`, a map-side-combined aggregate).

So a merge costs work in proportion to its input, not to the table. The table is rewritten only when
the log is compacted: every few merges, once the log has grown as large as the compacted state. Each
rewrite then covers at least twice as much as the one before, so that all of them together stay in
proportion to what was merged, however many merges there are. The merge is order-independent and idempotent:
merging the same rows twice, or in slices in any order, reaches the same state, and an older
version never replaces a newer one. Nothing is ever deleted: a folder counts once Spark's commit
has written its ``_SUCCESS`` marker, so a job that dies half-way leaves the previous state intact
and a rerun simply merges again. One writer per table at a time is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.current import latest_per_key

_BATCH = "batch="
_UPTO = "upto="
# Consider folding the change log into a compacted state every this many merges.
COMPACT_EVERY = 10
# Changes are small next to a compacted state this many times their size.
SMALL_CHANGES = 20


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def committed_children(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """Ids of the sub-folders ``<prefix><id>`` whose write has committed."""
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(int(name[len(prefix):]))
    return sorted(found)


def _stored_bytes(spark: SparkSession, folders: list[str]) -> int:
    sizes = [fs.getContentSummary(path).getLength() for fs, path, _ in (_fs(spark, folder) for folder in folders)]
    return sum(sizes)


def append_changes(spark: SparkSession, table_dir: str, rows: DataFrame, keys: list[str], version: str,
                   batch_id: int) -> None:
    """Record one batch's latest row per key; replaying the batch rewrites the same folder."""
    latest = latest_per_key(rows, keys, version)
    latest.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/changes/{_BATCH}{batch_id:012d}")


def _stored_parts(spark: SparkSession, table_dir: str, upto_batch: int | None = None) -> tuple[list[str], list[str]]:
    """Folders of the newest compaction (none or one) and of the changes after it.

    With ``upto_batch``, those from which the compaction up to that batch is made.
    """
    root = table_dir.rstrip("/")
    compacted = [c for c in committed_children(spark, f"{root}/compacted", _UPTO) if upto_batch is None or c < upto_batch]
    low = compacted[-1] if compacted else -1
    changes = [b for b in committed_children(spark, f"{root}/changes", _BATCH)
               if b > low and (upto_batch is None or b <= upto_batch)]
    return ([f"{root}/compacted/{_UPTO}{low:012d}"] if compacted else [], [f"{root}/changes/{_BATCH}{b:012d}" for b in changes])


def read_changed_table(spark: SparkSession, table_dir: str, keys: list[str], version: str) -> DataFrame | None:
    """Current state: the newest compaction plus the later changes, latest row per key."""
    return _merged(spark, *_stored_parts(spark, table_dir), keys, version)


def _merged(spark: SparkSession, compacted: list[str], changes: list[str], keys: list[str], version: str) -> DataFrame | None:
    """A compacted state merged with later change batches.

    Where the changes are small next to the compacted state, only keys touched by them are merged; the
    rest passes through an anti-join on the keys, which adaptive execution broadcasts, so that the
    compacted state is not shuffled. Otherwise all rows are shuffled once.
    """
    parts = [spark.read.parquet(folder) for folder in compacted + changes]
    if len(parts) < 2:
        return parts[0] if parts else None
    if not compacted or not changes or _stored_bytes(spark, changes) * SMALL_CHANGES > _stored_bytes(spark, compacted):
        return latest_per_key(_union(parts), keys, version)
    base, recent = parts[0], latest_per_key(_union(parts[1:]), keys, version)
    touched = recent.select(*[F.col(k).alias(f"_ct_{k}") for k in keys])
    on = [base[k].eqNullSafe(touched[f"_ct_{k}"]) for k in keys]
    untouched = base.join(touched, on, "left_anti")
    earlier = base.join(touched, on, "left_semi")
    merged = latest_per_key(earlier.unionByName(recent.select(*base.columns)), keys, version)
    return untouched.unionByName(merged)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def compact_changes(spark: SparkSession, table_dir: str, keys: list[str], version: str, upto_batch: int) -> None:
    """Write the state including every change up to ``upto_batch`` as a new compaction."""
    state = _merged(spark, *_stored_parts(spark, table_dir, upto_batch), keys, version)
    if state is not None:
        state.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/compacted/{_UPTO}{upto_batch:012d}")


def compact_when_due(spark: SparkSession, table_dir: str, keys: list[str], version: str, batch_id: int, every: int) -> None:
    """Compact after every ``every`` batches (0: never) if the changes take as much space as the compacted state."""
    if every and (batch_id + 1) % every == 0:
        compacted, changes = _stored_parts(spark, table_dir, batch_id)
        if _stored_bytes(spark, changes) >= _stored_bytes(spark, compacted):
            compact_changes(spark, table_dir, keys, version, batch_id)


def merge_into(spark: SparkSession, table_dir: str, incoming: DataFrame, keys: list[str], version: str,
               compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Merge ``incoming`` into the table at ``table_dir``; return the new current state."""
    batches = committed_children(spark, f"{table_dir.rstrip('/')}/changes", _BATCH)
    batch_id = batches[-1] + 1 if batches else 0
    append_changes(spark, table_dir, incoming, keys, version, batch_id)
    compact_when_due(spark, table_dir, keys, version, batch_id, compact_every)
    return read_changed_table(spark, table_dir, keys, version)


def committed_batches(spark: SparkSession, table_dir: str) -> list[int]:
    """Ids of the merges (or stream batches) recorded in the table's change log."""
    return committed_children(spark, f"{table_dir.rstrip('/')}/changes", _BATCH)
