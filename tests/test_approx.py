"""Approximate answers checked against exact counts and the stated rank-error bounds."""

import pytest

from tessera.plans import catalogue, ratings
from tests.conftest import dataset, duck


def _rank_ok(values, v, q, e):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return v in values and below <= q * n + e * n and at_most >= q * n - e * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_brands_within_five_percent(spark, folder):
    base = dataset(folder)
    exact = duck(base).execute("SELECT count(DISTINCT brands) FROM products").fetchone()[0]
    est = catalogue.approx_distinct_brands(spark, base).first()["n_brands_est"]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_caffeine_percentiles_within_rank_error(spark, folder):
    base = dataset(folder)
    values = [r[0] for r in duck(base).execute("SELECT caffeine_100g FROM products WHERE caffeine_100g IS NOT NULL").fetchall()]
    row = catalogue.approx_caffeine_percentiles(spark, base).first()
    assert row["n"] == len(values)
    for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
        assert _rank_ok(values, row[col], q, 0.001), col


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overall_quantiles_per_age_within_rank_error(spark, folder):
    base = dataset(folder)
    rows = duck(base).execute("SELECT age, overall FROM players WHERE overall IS NOT NULL").fetchall()
    groups = {}
    for age, overall in rows:
        groups.setdefault(age, []).append(overall)
    got = {r["age"]: r for r in ratings.approx_overall_quantiles(spark, base).collect()}
    assert set(got) == set(groups)
    for age, values in groups.items():
        assert got[age]["n"] == len(values)
        assert _rank_ok(values, got[age]["p50"], 0.5, 0.01) and _rank_ok(values, got[age]["p90"], 0.9, 0.01)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters(spark, folder):
    base = dataset(folder)
    con = duck(base)
    n = con.execute("SELECT count(*) FROM products").fetchone()[0]
    exact = dict(con.execute("SELECT brands, count(*) FROM products WHERE brands IS NOT NULL GROUP BY 1").fetchall())
    got = {r["brand"]: r["est_rows"] for r in catalogue.approx_brand_heavy_hitters(spark, base).collect()}
    assert {b for b, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[b] >= 0.009 * n and abs(c - exact[b]) <= 0.05 * exact[b] for b, c in got.items())


def test_any_three_products_come_from_the_table(spark):
    base = dataset("odd")
    rows = catalogue.any_three_products(spark, base).collect()
    assert len(rows) == 3
    pairs = set(duck(base).execute("SELECT code, brands FROM products").fetchall())
    assert all((r["code"], r["brands"]) in pairs for r in rows)
