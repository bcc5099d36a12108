from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalogue, ratings, reports
from tests.conftest import assert_same, dataset, duck


def test_catalogue_report_writes_what_the_jobs_of_the_same_names_return(spark, scratch):
    base = dataset("odd")
    pinned = {"products_stamp_date": {"as_of": "2024-01-31"}}
    index = {r["report"]: r for r in reports.catalogue_report(spark, base, out_dir=scratch, as_of="2024-01-31").collect()}
    assert len(index) == 12
    for name, entry in index.items():
        got = spark.read.parquet(entry["path"])
        want = getattr(catalogue, name)(spark, base, **pinned.get(name, {}))
        assert entry["n_rows"] == got.count()
        rows = [Counter(map(tuple, df.collect())) for df in (got, want)]
        if name == "products_schema_report":
            n = entry["n_rows"]
            total = spark.read.parquet(f"{base}/products.parquet").count()
            rows[1].update([(n - 1, "brand_category", "string", total), (n, "date_date", "date", total)])
        if name == "any_three_products":
            rows = [r.total() for r in rows]
        assert got.dtypes == want.dtypes and rows[0] == rows[1], name


def test_ratings_report_writes_every_report_and_a_store_copy(spark, scratch):
    base = dataset("odd")
    index = {r["report"]: r for r in reports.ratings_report(
        spark, base, out_dir=f"{scratch}/r", store_dir=f"{scratch}/s").collect()}
    con = duck(base)
    n = con.execute("SELECT count(*) FROM players").fetchone()[0]
    assert index["store_copy"]["n_rows"] == n
    checks = {
        "age_avg_overall": ratings.AGE_AVG_OVERALL_SQL,
        "age_overall_rank": ratings.AGE_OVERALL_DENSE_RANK_SQL,
        "at_min_overall": ratings.PLAYERS_AT_MIN_OVERALL_SQL,
        "above_avg_overall": ratings.PLAYERS_ABOVE_AVG_OVERALL_SQL,
        "summary": ratings.RATING_SUMMARY_SQL,
        "photo_tokens": ratings.PHOTO_TOKENS_SQL,
    }
    for name, sql in checks.items():
        assert_same(spark.read.parquet(index[name]["path"]), con, sql)
    assert index["overall_row_number"]["n_rows"] == n


def test_a_failing_report_fails_the_job_and_the_others_are_still_written(spark, scratch):
    good = spark.range(5).withColumn("x", F.col("id") * 2)
    bad = spark.range(5).withColumn("x", F.when(F.col("id") == 3, F.raise_error(F.lit("bad row"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="bad row"):
        reports._write_all(spark, {"good": good, "bad": bad, "also_good": good}, scratch)
    assert spark.read.parquet(f"{scratch}/good").count() == 5
    assert spark.read.parquet(f"{scratch}/also_good").count() == 5
