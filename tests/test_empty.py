"""Every job on tables that have their usual columns but no rows."""

import pytest

from tessera.plans import catalogue, countries, ratings
from tests.conftest import dataset

ONE_ROW = {"products_min_code", "approx_distinct_brands", "approx_caffeine_percentiles", "rating_summary",
           "products_schema_report", "players_schema_report", "catalogue_anomalies"}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in ("products", "players", "feed_lines", "countries"):
        df = spark.read.parquet(f"{dataset('sf0.001')}/{table}.parquet")
        df.limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


def test_empty_aggregates_are_null(spark, empty_dir):
    row = ratings.rating_summary(spark, empty_dir).first()
    assert (row["n_rows"], row["n_overall"]) == (0, 0)
    assert all(row[c] is None for c in ("sum_overall", "avg_overall", "min_overall", "max_overall"))
    pct = catalogue.approx_caffeine_percentiles(spark, empty_dir).first()
    assert pct["n"] == 0 and all(pct[c] is None for c in ("p25", "p50", "p75", "p99"))
