"""Drop-feed jobs: typed ingest of drop files, per-file line accounting and re-delivery detection.

``feed_lines`` stores every received drop file line by line: (file_name, line_no, line,
received_at). The ingest jobs read real files from a folder; the accounting and re-delivery
jobs work on the stored lines directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import kept
from tessera.plans.common import new_table
from tessera.session import checkpoint_root, work_dir
from tessera.sources import drops
from tessera.sources.current_table import merge_into
from tessera.sources.tables import feed_lines as read_feed_lines
from tessera.sources.tables import players as read_players
from tessera.sources.tables import products as read_products


def catalogue_drop_ingest(spark: SparkSession, drop_root: str, out_dir: str | None = None) -> DataFrame:
    """Type every tab-separated catalogue drop file under ``drop_root``; quarantine bad lines."""
    target = out_dir or work_dir(spark, "catalogue_drop_ingest")
    return drops.ingest_drops(spark, drop_root, drops.CATALOGUE, target)


def ratings_drop_ingest(spark: SparkSession, drop_root: str, out_dir: str | None = None) -> DataFrame:
    """Type every comma-separated ratings drop file under ``drop_root``; quarantine bad records."""
    target = out_dir or work_dir(spark, "ratings_drop_ingest")
    return drops.ingest_drops(spark, drop_root, drops.RATINGS, target)


def classified_feed(lines: DataFrame) -> DataFrame:
    """Status of every stored data line (header attached), by its file's kind, in one pass.

    Both kinds' parsing sits in one chain of projections, each guarded by the line's kind, so
    every line is parsed once, by the rules of its own kind.
    """
    data = lines.where(F.col("line_no") > 1).withColumn("_kind", drops.kind_of(F.col("source_file")))
    cat = drops.classify(data, drops.CATALOGUE, carry=("header", "_kind"),
                         when=F.col("_kind") == drops.CATALOGUE, prefix="c_")
    both = drops.classify(cat, drops.RATINGS, carry=("_kind", "c_status"),
                          when=F.col("_kind") == drops.RATINGS, prefix="r_")
    other = F.when(drops.chop_cr(F.col("line")) == "", "blank").otherwise("bad")
    status = F.coalesce(F.col("c_status"), F.col("r_status"), other)
    return both.select("source_file", "line_no", status.alias("status"))


def feed_file_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop file: kind, arrival time, and its lines split into header, blank, good and bad.

    One scan of the stored lines, one join attaching each file's header, one pass of parsing and
    one aggregate per file.
    """
    feed = read_feed_lines(spark, base_dir)
    files = feed.groupBy("file_name").agg(F.max("received_at").alias("received_at"),
                                          F.count(F.lit(1)).alias("n_lines"))
    status = classified_feed(drops.lines_of_table(feed)).groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.when(F.col("status") == "blank", 1)).alias("n_blank"),
        F.count(F.when(F.col("status") == "good", 1)).alias("n_good"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("n_bad"))
    out = files.join(status, "file_name", "left").na.fill(0, ["n_blank", "n_good", "n_bad"])
    return out.select("file_name", drops.kind_of(F.col("file_name")).alias("kind"), "received_at",
                      "n_lines", "n_blank", "n_good", "n_bad")


def resent_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files whose whole text equals an earlier-received file's, with that original.

    Files are grouped by a content fingerprint (line count and two order-aware sums of line
    hashes), each file is paired with the earliest file of its group only (never all pairs),
    and every candidate pair is then confirmed line by line, so a hash collision cannot create
    a false copy.
    """
    feed = read_feed_lines(spark, base_dir).select("file_name", "line_no", "line", "received_at")
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.hash("line", "line_no").cast("decimal(38,0)")
    prints = feed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
        F.max("received_at").alias("received_at"))
    first = prints.groupBy("n_lines", "h1", "h2").agg(
        F.min(F.struct("received_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    first = first.where(F.col("_copies") > 1).select("n_lines", "h1", "h2", F.col("_first.file_name").alias("original"))
    pairs = (prints.join(first, ["n_lines", "h1", "h2"]).where(F.col("file_name") != F.col("original"))
                   .select("file_name", "original", "received_at", "n_lines"))
    mine = feed.select("file_name", "line_no", "line")
    theirs = feed.select(F.col("file_name").alias("original"), "line_no", F.col("line").alias("_oline"))
    matched = (pairs.select("file_name", "original").join(mine, "file_name")
                    .join(theirs, ["original", "line_no"]).where(F.col("line") == F.col("_oline"))
                    .groupBy("file_name").agg(F.count(F.lit(1)).alias("_same")))
    confirmed = pairs.join(matched, "file_name").where(F.col("_same") == F.col("n_lines"))
    return confirmed.select("file_name", "original", "received_at")


RESENT_FILES_SQL = """
WITH f AS (SELECT file_name, max(received_at) AS received_at, count(*) AS n,
                  string_agg(line, chr(10) ORDER BY line_no) AS body FROM feed_lines GROUP BY file_name),
o AS (SELECT f.*, first_value(file_name) OVER (PARTITION BY n, body ORDER BY received_at, file_name) AS original
      FROM f)
SELECT file_name, original, received_at FROM o WHERE file_name <> original
"""


def _stored_lines(feed: DataFrame, kind: str) -> DataFrame:
    """Classified data lines of the stored files of one kind, with ``received_at``."""
    lines = drops.lines_of_table(feed.where(drops.kind_of(F.col("file_name")) == kind))
    return drops.classify(lines.where("line_no > 1"), kind, carry=("received_at",))


def catalogue_drop_apply(spark: SparkSession, base_dir: str, table_dir: str | None = None,
                         quarantine_dir: str | None = None) -> DataFrame:
    """The current catalogue after merging the exported catalogue and every drop file into a stored table.

    Files that were delivered before under another name are left out, and rejected lines are written
    to ``quarantine_dir``. Per code the newest record counts: by arrival for drop files, by edit time for
    the export. If these tie, a drop record wins, and among drop records that of the last file and line.
    Applying the same files again changes nothing.
    """
    copies = resent_files(spark, base_dir).select("file_name")
    feed = read_feed_lines(spark, base_dir).join(copies, "file_name", "left_anti")
    columns = [name for _, name, _ in drops.CATALOGUE_FIELDS]

    def versioned(rows: DataFrame, seconds: str, origin: str, file: str, line: str) -> DataFrame:
        # Versions compare field by field; 'drop' sorts after 'catalogue'.
        version = F.struct(F.expr(seconds).alias("version_t"), F.lit(origin).alias("origin"),
                           F.expr(file).alias("file"), F.expr(line).alias("line_no"))
        return rows.select(*columns, version.alias("version"))

    exported = versioned(read_products(spark, base_dir), "last_modified_t", "catalogue",
                         "cast(null as string)", "cast(null as bigint)")
    with kept(_stored_lines(feed, drops.CATALOGUE)) as lines:
        drops.quarantine_rows(lines).write.mode("overwrite").parquet(quarantine_dir or new_table(spark, "drop_apply_quarantine"))
        delivered = versioned(lines.where("status = 'good' and code is not null"), "unix_seconds(received_at)", "drop",
                              "source_file", "line_no")
        current = merge_into(spark, table_dir or new_table(spark, "drop_apply"), exported.union(delivered), ["code"], "version")
    return current.select(*columns, "version.version_t", "version.origin")


def ratings_drop_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered rating beside the rating that was published when its file arrived.

    ``status`` is ``same`` or ``changed``, ``early`` if the player's ratings were all published later, or
    ``unknown`` if there are none. Published rows and times of delivery of a player are put in one order, and
    each delivery takes the last published row before it.
    """
    published = (read_players(spark, base_dir).groupBy("player_id", F.col("updated_at").alias("at"))
                 .agg(F.max(F.struct("edition", "overall")).alias("rating")))
    # Saved before they are filtered: a filter moved into the parsing would parse every line again.
    checkpoint_root(spark)
    parsed = _stored_lines(read_feed_lines(spark, base_dir), drops.RATINGS).select(
        "player_id", F.col("received_at").alias("at"), "source_file", "line_no", F.col("overall").alias("delivered_overall"))
    delivered = parsed.checkpoint().where("player_id is not null")  # only good lines have typed values
    # Each time of delivery is looked up once, however many lines a player has at it.
    times = delivered.select("player_id", "at", F.lit(1).alias("asked")).distinct()
    player = Window.partitionBy("player_id")
    so_far = player.orderBy("at", F.col("asked").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    found = published.unionByName(times, allowMissingColumns=True).select(
        "*", F.last("rating", ignorenulls=True).over(so_far).alias("then"), F.count("rating").over(player).alias("_published"))
    both = delivered.join(found.where("asked = 1").select("player_id", "at", "then", "_published"), ["player_id", "at"])
    status = (F.when(F.col("_published") == 0, "unknown").when(F.col("then").isNull(), "early")
              .when(F.col("delivered_overall").eqNullSafe(F.col("then.overall")), "same").otherwise("changed"))
    return both.select(
        "source_file", "line_no", "player_id", "delivered_overall", "then.edition",
        F.col("then.overall").alias("published_overall"), status.alias("status"))
