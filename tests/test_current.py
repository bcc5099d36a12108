"""The stored current tables: merge results, idempotent reruns and slice-order independence."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalogue, ratings
from tessera.sources.current_table import committed_batches, merge_into
from tests.conftest import assert_same, dataset, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_current_matches_sql(spark, scratch, folder):
    base = dataset(folder)
    got = catalogue.catalogue_current_upsert(spark, base, table_dir=f"{scratch}/cur")
    assert_same(got, duck(base), catalogue.CATALOGUE_CURRENT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ratings_current_matches_sql(spark, scratch, folder):
    base = dataset(folder)
    got = ratings.ratings_current_upsert(spark, base, table_dir=f"{scratch}/cur")
    assert_same(got, duck(base), ratings.RATINGS_CURRENT_SQL)


def test_rerun_and_slices_in_any_order_give_the_same_state(spark, scratch):
    base = dataset("odd")
    rows = spark.read.parquet(f"{base}/players.parquet")
    once = ratings.ratings_current_upsert(spark, base, table_dir=f"{scratch}/a")
    again = ratings.ratings_current_upsert(spark, base, table_dir=f"{scratch}/a")
    assert committed_batches(spark, f"{scratch}/a") == [0, 1]
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    # Newest slice first, then older ones: older versions must never win.
    sliced = rows.withColumn("_s", F.year("updated_at") % 3)
    for s in (2, 0, 1):
        state = merge_into(spark, f"{scratch}/b", sliced.where(F.col("_s") == s).drop("_s"),
                           ["player_id", "edition"], "updated_at")
    assert state.exceptAll(once).count() == 0 and once.exceptAll(state).count() == 0


def test_newer_version_replaces_and_older_never_does(spark, scratch):
    cols = "code string, last_modified_t long, product_name string"
    merge_into(spark, scratch, spark.createDataFrame([("1", 5, "new"), ("2", 1, "b")], cols), ["code"], "last_modified_t")
    state = merge_into(spark, scratch, spark.createDataFrame([("1", 3, "old"), ("3", 1, "c")], cols),
                       ["code"], "last_modified_t")
    assert sorted(map(tuple, state.collect())) == [("1", 5, "new"), ("2", 1, "b"), ("3", 1, "c")]


def test_change_log_with_replays_and_compaction_equals_one_merge(spark, scratch):
    from tessera.sources.current_table import append_changes, compact_changes, read_changed_table
    base = dataset("odd")
    rows = spark.read.parquet(f"{base}/players.parquet")
    keys = ["player_id", "edition"]
    sliced = rows.withColumn("_s", F.abs(F.hash("name", "updated_at")) % 4)
    parts = [sliced.where(F.col("_s") == s).drop("_s") for s in range(4)]
    table = f"{scratch}/log"
    append_changes(spark, table, parts[0], keys, "updated_at", 0)
    append_changes(spark, table, parts[1], keys, "updated_at", 1)
    append_changes(spark, table, parts[1], keys, "updated_at", 1)  # a replayed batch
    compact_changes(spark, table, keys, "updated_at", 1)
    append_changes(spark, table, parts[2], keys, "updated_at", 2)
    compact_changes(spark, table, keys, "updated_at", 2)
    append_changes(spark, table, parts[3], keys, "updated_at", 3)
    got = read_changed_table(spark, table, keys, "updated_at")
    want = ratings.ratings_current_upsert(spark, base, table_dir=f"{scratch}/once")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_merges_compact_and_still_read_the_same(spark, scratch):
    cols = "code string, last_modified_t long, product_name string"
    rows = [[(str(k % 7), v, f"n{v}")] for v, k in enumerate(range(25))]
    for i, batch in enumerate(rows):
        state = merge_into(spark, scratch, spark.createDataFrame(batch, cols), ["code"], "last_modified_t",
                           compact_every=4)
    got = sorted(map(tuple, state.collect()))
    want = sorted({str(k % 7): (str(k % 7), v, f"n{v}") for v, k in enumerate(range(25))}.values())
    assert got == want
    assert committed_batches(spark, scratch) == list(range(25))


def test_many_merges_rewrite_the_table_few_times(spark, scratch):
    from tessera.sources.current_table import committed_children
    for k in range(12):
        rows = spark.range(k * 50, k * 50 + 50, 1, 1).selectExpr("string(id) AS code", "id AS last_modified_t", "sha2(string(id), 256) AS name")
        state = merge_into(spark, scratch, rows, ["code"], "last_modified_t", compact_every=1)
    assert state.count() == 600
    assert 2 <= len(committed_children(spark, f"{scratch}/compacted", "upto=")) <= 6
