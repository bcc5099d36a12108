import pytest

from tessera.plans import clean
from tests.conftest import assert_same, dataset, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_catalogue_matches_sql_and_replaces_the_earlier_one(spark, scratch, folder):
    base = dataset(folder)
    clean.catalogue_clean(spark, dataset("sf0.001"), f"{scratch}/out")
    assert_same(clean.catalogue_clean(spark, base, f"{scratch}/out"), duck(base), clean.CATALOGUE_CLEAN_SQL)


def test_rejected_values_are_listed(spark):
    columns = ("code string, created_t bigint, last_modified_t bigint, product_name string, brands string, categories string, countries string, "
               "quantity string, nutrition_grade string, energy_100g double, fat_100g double, sugars_100g double, salt_100g double, caffeine_100g double")
    # Made-up records: one with every fault, its older version, and one without values.
    rows = [("1", 0, 5, " ", "B, b,B", None, "en:france, Atlantis,", "a box", "z", 3801.0, -1.0, 100.0, None, 200.0),
            ("1", 0, 4, "Old", "B", None, "Nowhere", "?", "x", 1.0, 1.0, 1.0, 1.0, None),
            ("2", 0, 1, None, None, None, None, None, None, None, None, None, None, None)]
    countries = spark.createDataFrame([("FR", "France")], "country_code string, country_name string")
    tidy, rejected = clean.clean_catalogue(spark.createDataFrame(rows, columns), countries)
    assert {tuple(r) for r in rejected.collect()} == {
        ("1", "countries", "atlantis"), ("1", "quantity", "a box"), ("1", "nutrition_grade", "z"), ("1", "energy_100g", "3801.0"),
        ("1", "fat_100g", "-1.0")}
    one, two = tidy.orderBy("code").collect()
    assert (one["product_name"], one["brands"], one["country_codes"], one["sugars_100g"]) == (None, ["B", "b"], ["FR"], 100.0)
    assert (two["brands"], two["categories"], two["country_codes"]) == ([], [], [])
