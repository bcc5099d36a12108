"""The catalogue as analysts want it: one tidy row per product, and a list of what was rejected on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import split_pieces, strip_outer
from tessera.operators.current import latest_per_key
from tessera.plans.catalogue import CATALOGUE_CURRENT_SQL, QUANTITY_NORMALIZED_SQL, country_keys, grade_of, with_pack_size
from tessera.plans.common import new_table
from tessera.session import checkpoint_root
from tessera.sources.tables import countries as read_countries
from tessera.sources.tables import products as read_products

#: The most of each nutrient that 100 g can plausibly have: energy in kJ, the others in grams.
PLAUSIBLE = {"energy_100g": 3800.0, "fat_100g": 100.0, "sugars_100g": 100.0, "salt_100g": 100.0}


def clean_catalogue(products: DataFrame, countries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean catalogue, and the rejected values as ``code``, ``column`` and ``value``.

    Each product's latest record counts. Lists are empty rather than null. Grades other than a to e,
    implausible nutrients and pack sizes in no known form become null, and names of unknown
    countries are left out; these are the rejected values.
    """
    checkpoint_root(products.sparkSession)
    latest = with_pack_size(latest_per_key(products, ["code"], "last_modified_t")).checkpoint()
    known = countries.select("country_code", F.lower("country_name").alias("key"))
    named = latest.select("code", F.explode(country_keys("countries")).alias("key")).join(known, "key", "left")
    codes = named.groupBy("code").agg(F.sort_array(F.collect_set("country_code")).alias("country_codes"))

    def texts(c: str):
        return F.coalesce(split_pieces(c), F.array().cast("array<string>"))

    name = strip_outer("product_name")
    plausible = {c: F.col(c).between(0.0, most) for c, most in PLAUSIBLE.items()}
    clean = latest.join(codes, "code", "left").select(
        "code", F.when(name != "", name).alias("product_name"), texts("brands").alias("brands"), texts("categories").alias("categories"),
        F.coalesce("country_codes", F.array().cast("array<string>")).alias("country_codes"), grade_of().alias("nutrition_grade"),
        *[F.when(ok, F.col(c)).alias(c) for c, ok in plausible.items()],
        "caffeine_100g", "total_amount", "base_unit", "created_t", "last_modified_t")

    bad = {"nutrition_grade": grade_of().isNull(), "quantity": F.col("base_unit").isNull(), **{c: ~ok for c, ok in plausible.items()}}
    values = F.array(*[F.when(F.col(c).isNotNull() & wrong, F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")))
                       for c, wrong in bad.items()])
    rejected = latest.select("code", F.inline(F.array_compact(values))).union(
        named.where("country_code is null and key <> ''").select("code", F.lit("countries"), "key"))
    return clean, rejected


def catalogue_clean(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean catalogue and the rejected values to ``catalogue`` and ``rejected`` in a folder, replacing
    earlier ones, and read the catalogue back."""
    target = out_dir or new_table(spark, "catalogue_clean")
    clean, rejected = clean_catalogue(read_products(spark, base_dir), read_countries(spark, base_dir))
    rejected.write.mode("overwrite").parquet(f"{target}/rejected")
    clean.write.mode("overwrite").parquet(f"{target}/catalogue")
    return spark.read.schema(clean.schema).parquet(f"{target}/catalogue")


def _list_sql(c: str) -> str:
    """Pieces in their order, each where it comes first."""
    pieces = f"list_transform(string_split({c}, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g'))"
    return f"coalesce(list_filter({pieces}, lambda p, i: p <> '' AND list_position({pieces}, p) = i), [])"


CATALOGUE_CLEAN_SQL = f"""
WITH latest AS ({CATALOGUE_CURRENT_SQL}),
listed AS (SELECT code, unnest(list_transform(string_split(countries, ','),
                  lambda p: regexp_replace(lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g')), '^en:', ''))) AS name FROM latest),
sold AS (SELECT code, list_sort(list(DISTINCT country_code)) AS country_codes
         FROM listed JOIN countries ON name = lower(country_name) GROUP BY code),
pack AS (SELECT DISTINCT quantity, total_amount, base_unit FROM ({QUANTITY_NORMALIZED_SQL})),
tidy AS (SELECT *, lower(regexp_replace(nutrition_grade, '^\\s+|\\s+$', '', 'g')) AS grade FROM latest)
SELECT code, nullif(regexp_replace(product_name, '^\\s+|\\s+$', '', 'g'), '') AS product_name,
       {_list_sql("brands")} AS brands, {_list_sql("categories")} AS categories,
       coalesce(country_codes, []) AS country_codes, CASE WHEN grade IN ('a', 'b', 'c', 'd', 'e') THEN grade END AS nutrition_grade,
       {", ".join(f"CASE WHEN {c} BETWEEN 0 AND {most} THEN {c} END AS {c}" for c, most in PLAUSIBLE.items())},
       caffeine_100g, total_amount, base_unit, created_t, last_modified_t
FROM tidy LEFT JOIN sold USING (code) LEFT JOIN pack ON tidy.quantity IS NOT DISTINCT FROM pack.quantity
"""
