"""Structured Streaming versions of the catalogue, ratings and drop-feed jobs.

Every job reads new files from a folder, keeps its progress (and any aggregation state) in a
checkpoint folder, and writes a table that a rerun can neither double nor lose:

* appends go through Spark's file sink, whose commit log makes each batch visible exactly once;
* ``foreachBatch`` writers are idempotent per batch: they replace a folder named by the batch id
  (typed rows, quarantine, or a keyed table's change log, see
  :mod:`tessera.sources.current_table`), so a replayed batch leaves the same state.

Each ``start_*`` function returns the running :class:`StreamingQuery`. By default the trigger is
``availableNow``: process what has arrived, in as many batches as the source limits allow, then
stop; pass ``trigger={"processingTime": "1 minute"}`` to run continuously. The ``read_*``
functions return the job's current output table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.functions.columns import brand_category
from tessera.sources import drops
from tessera.sources.current_table import (COMPACT_EVERY, append_changes, committed_children, compact_when_due,
                                           read_changed_table)

AVAILABLE_NOW = {"availableNow": True}


def _keyed_writer(table_dir: str, keys: list[str], version: str, compact_every: int, columns=None):
    """A foreachBatch writer appending each batch's latest row per key to the table's change log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*columns) if columns else batch
        append_changes(spark, table_dir, rows, keys, version, batch_id)
        compact_when_due(spark, table_dir, keys, version, batch_id, compact_every)
    return write


def _records(spark: SparkSession, source_dir: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source_dir)


def _start(stream: DataFrame, name: str, checkpoint: str, trigger: dict | None, mode: str,
           batch_writer=None, path: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)))
    if batch_writer is not None:
        return writer.foreachBatch(batch_writer).start()
    return writer.format("parquet").option("path", path).start()


# ---------------------------------------------------------------- catalogue records

def start_brand_category_counts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                                checkpoint: str, trigger: dict | None = None,
                                max_files: int | None = None) -> StreamingQuery:
    """Running record counts per brand category.

    The counts live in the streaming state (three groups); each batch writes the whole small
    result to its own folder ``batch=<id>``, replaced if the batch is replayed, and readers take
    the newest committed one, so the output is never seen half-written.
    """
    counts = (_records(spark, source_dir, schema, max_files)
              .groupBy(brand_category("brands").alias("brand_category"))
              .agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/batch={batch_id}")

    return _start(counts, "brand_category_counts", checkpoint, trigger, "complete", write)


def read_brand_category_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts after the newest committed batch."""
    batches = committed_children(spark, out_dir, "batch=")
    if not batches:
        return spark.createDataFrame([], "brand_category string, n bigint")
    return spark.read.parquet(f"{out_dir.rstrip('/')}/batch={batches[-1]}")


def start_caffeine_alerts(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                          checkpoint: str, trigger: dict | None = None,
                          max_files: int | None = None) -> StreamingQuery:
    """Append every record with caffeine above 50 per 100 g to an alert table, exactly once."""
    alerts = (_records(spark, source_dir, schema, max_files)
              .where(F.col("caffeine_100g") > 50.0)
              .select("code", "brands", "caffeine_100g", "last_modified_t"))
    return _start(alerts, "caffeine_alerts", checkpoint, trigger, "append", path=out_dir)


def read_caffeine_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir)


CATALOGUE_KEY = ["code"]


def start_catalogue_current(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                            checkpoint: str, trigger: dict | None = None, max_files: int | None = None,
                            compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Current catalogue (one row per code) from a stream of exported records.

    Each batch costs work in proportion to the batch, not to the table: its latest row per code
    goes to the change log. Every ``compact_every`` batches the log is compacted if it has outgrown the
    compacted table.
    """
    records = _records(spark, source_dir, schema, max_files)
    writer = _keyed_writer(table_dir, CATALOGUE_KEY, "last_modified_t", compact_every)
    return _start(records, "catalogue_current", checkpoint, trigger, "append", writer)


def read_catalogue_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_changed_table(spark, table_dir, CATALOGUE_KEY, "last_modified_t")


# ---------------------------------------------------------------- ratings rows

RATING_KEY = ["player_id", "edition"]


def start_ratings_latest(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                         checkpoint: str, trigger: dict | None = None, max_files: int | None = None,
                         compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Current rating per (player_id, edition), late corrections included.

    The latest row per key is kept in the streaming state (no watermark: a correction is never
    too late); each batch emits the keys it changed, which go to the table's change log.
    """
    rows = _records(spark, source_dir, schema, max_files)
    rest = [c for c in rows.columns if c not in RATING_KEY and c != "updated_at"]
    latest = rows.groupBy(*RATING_KEY).agg(F.max(F.struct("updated_at", *rest)).alias("_best"))
    changed = latest.select(*RATING_KEY, *[F.col(f"_best.{c}").alias(c) for c in ["updated_at", *rest]])

    writer = _keyed_writer(table_dir, RATING_KEY, "updated_at", compact_every, rows.columns)
    return _start(changed, "ratings_latest", checkpoint, trigger, "update", writer)


def read_ratings_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    return read_changed_table(spark, table_dir, RATING_KEY, "updated_at")


# ---------------------------------------------------------------- received feed lines

def feed_kind(file_name: Column) -> Column:
    return F.coalesce(drops.kind_of(file_name), F.lit("other"))


HOURLY_KEY = ["hour_start", "kind", "file_name"]


def start_feed_lines_hourly(spark: SparkSession, source_dir: str, schema: StructType, table_dir: str,
                            checkpoint: str, trigger: dict | None = None, max_files: int | None = None,
                            compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Line counts per hour of arrival, kind and file, kept in state and merged into a table.

    One-hour event-time windows on ``received_at`` with no watermark, so late lines still
    count. A group's count only grows, so the table keeps the largest count per group and a
    replayed batch changes nothing.
    """
    lines = _records(spark, source_dir, schema, max_files)
    counts = (lines.groupBy(F.window("received_at", "1 hour").getField("start").alias("hour_start"),
                            feed_kind(F.col("file_name")).alias("kind"), "file_name")
                   .agg(F.count(F.lit(1)).alias("n_lines")))

    writer = _keyed_writer(table_dir, HOURLY_KEY, "n_lines", compact_every)
    return _start(counts, "feed_lines_hourly", checkpoint, trigger, "update", writer)


def read_feed_lines_hourly(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per hour and kind: lines received and distinct files."""
    per_file = read_changed_table(spark, table_dir, HOURLY_KEY, "n_lines")
    return per_file.groupBy("hour_start", "kind").agg(
        F.sum("n_lines").cast("long").alias("n_lines"), F.countDistinct("file_name").alias("n_files"))


# ---------------------------------------------------------------- raw drop files

def start_drop_ingest(spark: SparkSession, drop_root: str, kind: str, out_dir: str, checkpoint: str,
                      trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
    """Type each newly arrived drop file of ``kind`` like the batch ingest.

    The file source remembers every file it has read (by path), so a restart resumes where it
    stopped and a file delivered again under a new name is read as a new file. Each batch is
    written to ``typed/batch=<id>`` and ``quarantine/batch=<id>``, replaced if the batch is
    replayed.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    raw = reader.load(f"{drop_root.rstrip('/')}/drops/{kind}").select("value", "_metadata")

    def write(batch: DataFrame, batch_id: int) -> None:
        drops.write_typed_and_quarantine(drops.number_lines(batch, drop_root), kind,
                                         f"{out_dir}/typed/batch={batch_id}",
                                         f"{out_dir}/quarantine/batch={batch_id}")

    return _start(raw, f"{kind}_drop_ingest", checkpoint, trigger, "append", write)


def read_drop_ingest(spark: SparkSession, out_dir: str, kind: str, table: str = "typed") -> DataFrame:
    """The typed (or quarantine) table: every committed batch folder, in batch order."""
    cols = drops.typed_columns(kind) if table == "typed" else list(drops.QUARANTINE_COLUMNS)
    folder = f"{out_dir.rstrip('/')}/{table}"
    paths = [f"{folder}/batch={b}" for b in committed_children(spark, folder, "batch=")]
    if not paths:
        return spark.createDataFrame([], drops.typed_schema(kind) if table == "typed" else drops.QUARANTINE_SCHEMA)
    return spark.read.option("basePath", folder).parquet(*paths).select(*cols)
