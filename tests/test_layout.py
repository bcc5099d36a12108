"""Physical layout: partition counts and sizes, kept copies, and files per key."""

import glob
import os

from pyspark.sql import functions as F

from tessera.operators import filters
from tessera.operators.layout import kept
from tessera.plans import ratings
from tests.conftest import dataset


def test_rebalance_gives_200_near_equal_partitions(spark):
    for folder in ("sf0.01", "odd"):
        df = ratings.players_rebalance_200(spark, dataset(folder))
        assert df.rdd.getNumPartitions() == 200
        sizes = df.withColumn("_p", F.spark_partition_id()).groupBy("_p").count().collect()
        n = sum(r["count"] for r in sizes)
        assert n == spark.read.parquet(f"{dataset(folder)}/players.parquet").count()
        assert max(r["count"] for r in sizes) <= 2 * n / 200 + 1


def test_kept_copy_serves_both_scans_and_is_released(spark):
    df = spark.read.parquet(f"{dataset('sf0.01')}/players.parquet").select("age", "overall")
    with kept(df) as rows:
        above = filters.rows_above_avg(rows, "overall")
        above.count()
        plan = above._jdf.queryExecution().executedPlan().toString()
        assert plan.count("InMemoryTableScan") >= 2
        assert rows.storageLevel.useMemory
    assert not df.storageLevel.useMemory and not df.storageLevel.useDisk


def test_write_by_age_makes_at_most_seven_files_one_per_age(spark, scratch):
    out = os.path.join(scratch, "by_age")
    result = ratings.players_write_by_age(spark, dataset("sf0.01"), out_dir=out).collect()
    files = [f for f in glob.glob(os.path.join(out, "part-*")) if not f.endswith(".crc")]
    assert 0 < len(files) <= 7
    assert all(r["n_files"] == 1 for r in result)
    assert not [d for d in os.listdir(out) if d.startswith("age=")]


def test_delimited_copies_keep_backslashes_null_and_empty_text_apart(spark, scratch):
    from tessera.sources.delimited import read_back, write_delimited
    texts = ["\\N", "\\", "\\\\N", "", None, "a\\b", "x"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_delimited(df, f"{scratch}/copy")
    assert [r["t"] for r in sorted(read_back(spark, f"{scratch}/copy", df.schema).collect())] == texts
