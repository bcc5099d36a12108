"""Operators on small hand-made tables with nulls, ties and dirty values (made up for the tests)."""

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions.columns import categorize, numeric
from tessera.operators import aggregates, filters, ranking
from tessera.operators.views import sql_view
from tessera.plans.countries import regex_clean
from tessera.plans.ratings import photo_pieces
from tessera.sources.delimited import csv_scan, tsv_scan

PRODUCTS_TSV = "code\tbrands\tcaffeine_100g\n10\tChocolate\t50.0\n10\tChocolate\t50.5\n40\tChocolate\t\n" \
               "20\tJavvy\t120.0\n30\tchocolate\t0.0\n70\t\t3.5\n\tJavvy\t\n"
PLAYERS_CSV = "Name,Age,Overall,Photo\nA,28,90,https://example.org/p/1.png\nB,29,90,p/2/\nC,29,90,\nD,29,60,4.png\n" \
              "E,35,90,\nF,,60,\nG,35,,\nH,21,80,\n"


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def products(spark, scratch):
    # Tab-separated although named .csv, as the catalogue export is delivered.
    return tsv_scan(spark, _file(scratch, "products.csv", PRODUCTS_TSV))


@pytest.fixture()
def players(spark, scratch):
    return csv_scan(spark, _file(scratch, "players.csv", PLAYERS_CSV))


def test_scans_infer_types(products, players):
    assert dict(products.dtypes) == {"code": "int", "brands": "string", "caffeine_100g": "double"}
    assert dict(players.dtypes) == {"Name": "string", "Age": "int", "Overall": "int", "Photo": "string"}


def test_categorize_first_match_and_default(products):
    labels = products.select(categorize("brands", {"Chocolate": "Premium", "Javvy": "Second"}, "Autre").alias("c"))
    counts = {r["c"]: r["count"] for r in labels.groupBy("c").count().collect()}
    assert counts == {"Premium": 3, "Second": 2, "Autre": 2}


def test_filters_drop_null_and_equal(products, players):
    assert sorted(r[0] for r in filters.filter_greater(products, "caffeine_100g", 50.0).select("caffeine_100g").collect()) == [50.5, 120.0]
    # Lower-case names resolve against the capitalised header.
    assert sorted(r[0] for r in filters.filter_greater(players, "age", 28).select("name").collect()) == list("BCDEG")


def test_group_avg_null_key_is_a_group(products, players):
    got = {r["brands"]: r["moyenne"] for r in aggregates.group_avg(products, "brands", "code").collect()}
    assert got == {"Chocolate": 20.0, "Javvy": 20.0, "chocolate": 30.0, None: 70.0}
    got = {r["age"]: r["moyenne"] for r in aggregates.group_avg(players, "age", "Overall").collect()}
    assert got == {21: 80.0, 28: 90.0, 29: 80.0, 35: 90.0, None: 60.0}


@pytest.mark.parametrize("few_values", [True, False])
def test_dense_rank_by_window_and_by_range(products, players, few_values):
    ranked = ranking.dense_rank_within(products, ["brands"], F.col("code"), "rank", few_values=few_values)
    got = sorted((r["brands"] or "", r["code"] or 0, r["rank"]) for r in ranked.collect())
    assert [g for g in got if g[0] == "Chocolate"] == [("Chocolate", 10, 1), ("Chocolate", 10, 1), ("Chocolate", 40, 2)]
    assert [g for g in got if g[0] == "Javvy"] == [("Javvy", 0, 1), ("Javvy", 20, 2)]
    ranked = ranking.dense_rank_within(players, ["age"], F.col("Overall"), "r", few_values=few_values)
    assert sorted((r["Name"], r["r"]) for r in ranked.where("age = 29").collect()) == [("B", 2), ("C", 2), ("D", 1)]


def test_group_distinct_sorted_nulls_first(products):
    rows = aggregates.group_distinct(products, ["code", "brands"], ["code", "brands"]).collect()
    assert len(rows) == 6 and rows[0]["code"] is None


def test_rows_against_table_aggregates(products, players):
    assert sorted(r["code"] for r in filters.rows_at_min(products, "code").collect()) == [10, 10]
    assert sorted(r["code"] for r in filters.rows_above_avg(products, "code").collect()) == [40, 70]
    assert sorted(r["Name"] for r in filters.rows_at_min(players, "overall").collect()) == ["D", "F"]
    assert sorted(r["Name"] for r in filters.rows_above_avg(players, "overall").collect()) == list("ABCE")
    top = filters.rows_at_max(players, "overall", 3, [F.col("name")]).collect()
    assert [r["Name"] for r in top] == ["A", "B", "C"]


def test_split_explode_keeps_empty_pieces(players):
    tokens = players.select("name", F.explode(photo_pieces("photo")).alias("t")).collect()
    assert len(tokens) == 9
    assert sum(1 for r in tokens if r["t"] == "") == 2
    assert sorted({r["name"]: 0 for r in tokens}) == ["A", "B", "D"]


def test_row_number_within_splits_a_hot_group(spark):
    rows = [("hot", k % 50) for k in range(300)] + [("b", 2), ("b", 1), (None, 7)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = ranking.row_number_within(df, ["g"], [F.col("v")], "n", 6).collect()
    for group in ("hot", "b", None):
        own = sorted((r.n, r.v) for r in got if r.g == group)
        assert [n for n, _ in own] == list(range(1, len(own) + 1))
        assert [v for _, v in own] == sorted(v for g, v in rows if g == group)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number(players, parts):
    numbered = ranking.global_row_number(players, [F.col("Overall").asc_nulls_first(), F.col("Name")], "rn", parts)
    got = [r["Name"] for r in numbered.orderBy("rn").collect()]
    assert got == list("GDFHABCE")
    assert sorted(r["rn"] for r in numbered.collect()) == list(range(1, 9))


def test_sql_view(products):
    rows = sql_view(products, "fixture_products", "SELECT min(code) AS m FROM fixture_products").collect()
    assert rows[0]["m"] == 10


def test_smaller_cases(spark, scratch):
    df = spark.createDataFrame([("UTC+01:00,UTC+02:00",), ("utc+03:00",), (None,)], "tz string")
    assert [r[0] for r in df.select(regex_clean("tz", "UTC")).collect()] == ["+01:00,+02:00", "utc+03:00", None]
    wide = csv_scan(spark, _file(scratch, "wide.csv", "a,b,c,d\n0000000000017,1234567890123,"
                                 "1234567890123456789012,1234567890123456789012345678901234567890\n"))
    assert dict(wide.dtypes) == {"a": "int", "b": "bigint", "c": "decimal(22,0)", "d": "double"}
    assert wide.first()["a"] == 17
    dirty = csv_scan(spark, _file(scratch, "dirty.csv", "n\n10\n9\n12x\n"))
    assert dict(dirty.dtypes) == {"n": "string"}
    assert dirty.agg(F.avg(numeric("n"))).first()[0] == 9.5
    ragged = csv_scan(spark, _file(scratch, "ragged.csv", "x,y\n1\n2,3,4\n"))
    assert sorted(map(tuple, ragged.collect()), key=str) == [(1, None), (2, 3)]
    empty = spark.createDataFrame([], "v int")
    row = aggregates.summary(empty, "v", "v").first()
    assert row["n_rows"] == 0 and row["n_v"] == 0
    assert all(row[k] is None for k in ("sum_v", "avg_v", "min_v", "max_v"))
    assert filters.rows_at_min(empty, "v").count() == 0


def test_range_numbering_spreads_identical_rows(spark):
    # Made-up table where one row is repeated on most of the rows.
    rows = [("hot", 1)] * 3000 + [(f"k{i}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    tagged = ranking._tag_sorted_partitions(df, [F.col("k"), F.col("v")], 6)
    sizes = [r["count"] for r in tagged.groupBy("_rk_pid").count().collect()]
    assert sum(sizes) == 3300 and max(sizes) < 3300 / 6 * 2
    numbered = ranking.global_row_number(df, [F.col("k"), F.col("v")], "rn", 6)
    assert sorted(r["rn"] for r in numbered.collect()) == list(range(1, 3301))
    hot = [r["rn"] for r in numbered.where("k = 'hot'").collect()]
    assert sorted(hot) == list(range(1, 3001))
