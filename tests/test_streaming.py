"""Streaming jobs on small made-up deliveries, stopped and restarted between deliveries."""

import datetime as dt
import os

import pytest
from pyspark.sql import Row

from tessera.streaming import jobs

UTC = dt.timezone.utc


def _deliver(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, name))


def _run(query):
    assert query.awaitTermination(600)
    query.stop()


@pytest.fixture()
def dirs(scratch):
    return {k: os.path.join(scratch, k) for k in ("src", "out", "ckpt")}


PRODUCT_SCHEMA = "code string, brands string, caffeine_100g double, last_modified_t long, product_name string"


def test_alerts_exactly_once_across_restarts(spark, dirs):
    src = dirs["src"]
    _deliver(spark, [("1", "A", 50.0, 1, "x"), ("2", "B", 50.1, 1, "y"), ("3", None, None, 1, "z")],
             PRODUCT_SCHEMA, src, "d1")
    schema = spark.read.parquet(f"{src}/d1").schema
    start = lambda: jobs.start_caffeine_alerts(spark, f"{src}/*/*.parquet", schema, dirs["out"], dirs["ckpt"])
    _run(start())
    _run(start())  # a restart with nothing new adds nothing
    _deliver(spark, [("4", "A", 120.0, 2, "w"), ("2", "B", 50.1, 1, "y"), ("5", "C", 49.9, 2, "v")],
             PRODUCT_SCHEMA, src, "d2")
    _run(start())
    got = sorted((r["code"], r["caffeine_100g"]) for r in jobs.read_caffeine_alerts(spark, dirs["out"]).collect())
    assert got == [("2", 50.1), ("2", 50.1), ("4", 120.0)]


def test_category_counts_across_restarts(spark, dirs):
    src = dirs["src"]
    _deliver(spark, [("1", "Chocolate", None, 1, "a"), ("2", "chocolate", None, 1, "b")], PRODUCT_SCHEMA, src, "d1")
    schema = spark.read.parquet(f"{src}/d1").schema
    start = lambda: jobs.start_brand_category_counts(spark, f"{src}/*/*.parquet", schema, dirs["out"], dirs["ckpt"])
    _run(start())
    _deliver(spark, [("3", "Javvy", None, 1, "c"), ("1", "Chocolate", None, 1, "a"), ("4", None, None, 1, "d")],
             PRODUCT_SCHEMA, src, "d2")
    _run(start())
    got = {r["brand_category"]: r["n"] for r in jobs.read_brand_category_counts(spark, dirs["out"]).collect()}
    assert got == {"Premium": 2, "Second": 1, "Autre": 2}


def test_current_catalogue_keeps_newest_version_with_compaction(spark, dirs):
    src = dirs["src"]
    deliveries = [
        [("1", "A", None, 5, "new"), ("2", "B", None, 1, "b1")],
        [("1", "A", None, 3, "old"), ("2", "B", None, 2, "b2")],   # an older version of code 1 arrives late
        [("3", "C", None, 1, "c1"), ("2", "B", None, 2, "b2")],
    ]
    schema = None
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, PRODUCT_SCHEMA, src, f"d{i}")
        schema = schema or spark.read.parquet(f"{src}/d0").schema
        _run(jobs.start_catalogue_current(spark, f"{src}/*/*.parquet", schema, dirs["out"], dirs["ckpt"],
                                          compact_every=2))
    got = sorted((r["code"], r["last_modified_t"], r["product_name"])
                 for r in jobs.read_catalogue_current(spark, dirs["out"]).collect())
    assert got == [("1", 5, "new"), ("2", 2, "b2"), ("3", 1, "c1")]


def test_latest_ratings_apply_late_corrections(spark, dirs):
    src = dirs["src"]
    schema = "player_id long, edition int, overall int, name string, updated_at timestamp"
    t = lambda h: dt.datetime(2024, 1, 1, h, tzinfo=UTC)
    deliveries = [
        [(1, 2024, 70, "A", t(2)), (2, 2024, 60, "B", t(1))],
        [(1, 2024, 60, "A", t(1)), (1, 2024, 80, "A", t(3))],   # one late, one newer correction
        [(2, 2024, 65, "B", t(5)), (1, 2024, 80, "A", t(3))],   # and an exact repeat
    ]
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, schema, src, f"d{i}")
        _run(jobs.start_ratings_latest(spark, f"{src}/*/*.parquet", spark.read.parquet(f"{src}/d0").schema,
                                       dirs["out"], dirs["ckpt"]))
    got = sorted((r["player_id"], r["overall"]) for r in jobs.read_ratings_latest(spark, dirs["out"]).collect())
    assert got == [(1, 80), (2, 65)]


def test_hourly_lines_count_late_arrivals(spark, dirs):
    src = dirs["src"]
    schema = "file_name string, line_no long, line string, received_at timestamp"
    t = lambda h, m: dt.datetime(2024, 1, 1, h, m, tzinfo=UTC)
    deliveries = [
        [("drops/catalogue/a.csv", 1, "h", t(10, 5)), ("drops/catalogue/a.csv", 2, "x", t(10, 5))],
        [("drops/ratings/b.csv", 1, "h", t(11, 0)), ("drops/catalogue/c.csv", 1, "h", t(10, 59))],  # late hour
        [("misc/d.txt", 1, "?", t(10, 30))],
    ]
    for i, rows in enumerate(deliveries):
        _deliver(spark, rows, schema, src, f"d{i}")
        _run(jobs.start_feed_lines_hourly(spark, f"{src}/*/*.parquet", spark.read.parquet(f"{src}/d0").schema,
                                          dirs["out"], dirs["ckpt"]))
    got = sorted((r["hour_start"].hour, r["kind"], r["n_lines"], r["n_files"])
                 for r in jobs.read_feed_lines_hourly(spark, dirs["out"]).collect())
    assert got == [(10, "catalogue", 3, 2), (10, "other", 1, 1), (11, "ratings", 1, 1)]


def test_drop_stream_reads_each_file_once_and_resent_copies_again(spark, dirs):
    root = dirs["src"]
    # Made-up drop files; the second delivery re-sends the first file under a new name.
    files = [
        {"drops/ratings/d1/a.csv": "ID,Name,Age,Photo,Nationality,Overall,Club,Value\n1,A,20,p,X,70,C,€1K\n2,B,x,p,X,70,C,€1K"},
        {"drops/ratings/d2/a_resent.csv": "ID,Name,Age,Photo,Nationality,Overall,Club,Value\n1,A,20,p,X,70,C,€1K\n2,B,x,p,X,70,C,€1K",
         "drops/ratings/d2/b.csv": "ID,Name,Age,Photo,Nationality,Overall,Club,Value\r\n3,\"C, D\",30,p,Y,80,,€2M\r\n"},
    ]
    for delivery in files:
        for name, text in delivery.items():
            path = os.path.join(root, name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", encoding="utf-8", newline="") as fh:
                fh.write(text)
        _run(jobs.start_drop_ingest(spark, root, "ratings", dirs["out"], dirs["ckpt"]))
    typed = sorted((r["source_file"], r["line_no"], r["player_id"], r["name"])
                   for r in jobs.read_drop_ingest(spark, dirs["out"], "ratings").collect())
    assert typed == [("drops/ratings/d1/a.csv", 2, 1, "A"), ("drops/ratings/d2/a_resent.csv", 2, 1, "A"),
                     ("drops/ratings/d2/b.csv", 2, 3, "C, D")]
    bad = sorted((r["source_file"], r["line_no"])
                 for r in jobs.read_drop_ingest(spark, dirs["out"], "ratings", "quarantine").collect())
    assert bad == [("drops/ratings/d1/a.csv", 3), ("drops/ratings/d2/a_resent.csv", 3)]
