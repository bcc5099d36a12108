import pytest
from pyspark.sql import functions as F

from tessera.plans.catalogue import ingredient_names
from tessera.plans.ingredients import ingredient_paths, ingredient_tree
from tests.conftest import dataset


@pytest.mark.parametrize("text,found", [
    ("Filling (cocoa (5%), milk), salt", [("1", "filling", None), ("1.1", "cocoa", 5.0), ("1.2", "milk", None), ("2", "salt", None)]),
    ("sugar (12,5 %, raw), milk (3.5%) (whole) (4%)", [
        ("1", "sugar", 12.5), ("1.1", "raw", None), ("2", "milk", 3.5), ("2.1", "whole", None)]),
    (" ,(lost (x)), A \t b,", [("1", "a b", None)]),
    ("open (bracket, closed) too) , 5%", [("1", "open too)", None), ("1.1", "bracket", None), ("1.2", "closed", None), ("2", "5%", None)]),
    ("never (closed, end", [("1", "never (closed", None), ("2", "end", None)]),
    ("dough (1, 2 (3%))", [("1", "dough", None), ("1.1", "1", None), ("1.2", "2", 3.0)]),
    ("", []), ("()", []),
])
def test_trees_of_made_up_texts(text, found):
    assert ingredient_paths(text) == found


def test_deep_texts():
    deep = ingredient_paths("a(" * 3000 + "b" + ")" * 3000)
    assert len(deep) == 3001 and deep[-1] == (".".join(["1"] * 3001), "b", None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_ingredients_are_those_that_are_counted(spark, folder):
    base = dataset(folder)
    tops = ingredient_tree(spark, base).where(~F.col("path").contains(".")).select("code", "ingredient").distinct()
    listed = (spark.read.parquet(f"{base}/products.parquet").select("code", F.explode(ingredient_names()).alias("ingredient")).distinct())
    assert tops.count() == listed.count() > 0 and tops.exceptAll(listed).count() == 0
