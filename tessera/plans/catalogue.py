"""Catalogue jobs over the ``products`` table (one row per exported product record).

Each job is a function of ``(spark, base_dir)`` returning a lazy DataFrame; most are thin
compositions of a ``DataFrame -> DataFrame`` step that the catalogue report and the streaming
jobs reuse. The ``*_SQL`` constants state the same results in plain SQL over a view named
``products`` (and ``countries``); the test-suite checks each job against its statement.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import (BRAND_LABEL_DEFAULT, BRAND_LABELS, brand_category as brand_label, brand_key, code_number,
                                       run_date, split_pieces, strip_outer)
from tessera.operators import aggregates, approx, explore, filters, ranking
from tessera.operators.current import exact_dedup
from tessera.operators.layout import by_key, kept
from tessera.operators.views import sql_view
from tessera.plans.common import run_date_setting, schema_report_sql, new_table
from tessera.session import checkpoint_root, work_dir
from tessera.sources.current_table import merge_into
from tessera.sources import delimited
from tessera.sources.tables import countries as read_countries
from tessera.sources.tables import products as read_products

# SQL spelling of the numeric code: digits only once outer white space is removed.
CODE_NUMBER_SQL = ("CASE WHEN regexp_matches(regexp_replace(code, '^\\s+|\\s+$', '', 'g'), '^[0-9]+$') "
                   "THEN CAST(regexp_replace(code, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")
BRAND_CATEGORY_SQL_EXPR = ("CASE WHEN brands = 'Chocolate' THEN 'Premium' "
                           "WHEN brands = 'Javvy' THEN 'Second' ELSE 'Autre' END")

PRODUCT_COLUMNS = (
    ("code", "string"), ("product_name", "string"), ("brands", "string"), ("categories", "string"),
    ("countries", "string"), ("quantity", "string"), ("created_t", "bigint"),
    ("last_modified_t", "bigint"), ("energy_100g", "double"), ("fat_100g", "double"),
    ("sugars_100g", "double"), ("salt_100g", "double"), ("caffeine_100g", "double"),
    ("nutrition_grade", "string"), ("ingredients_text", "string"),
)


# ---------------------------------------------------------------- enrichment steps

def with_code_number(df: DataFrame, out: str = "code_number") -> DataFrame:
    return df.withColumn(out, code_number("code"))


def enrich(df: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Add ``brand_category`` and the run date ``date_date`` to every row."""
    return df.withColumn("brand_category", brand_label("brands")).withColumn("date_date", run_date(as_of))


# ---------------------------------------------------------------- reports

def products_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the catalogue with their types and non-null counts (one scan)."""
    return explore.schema_report(read_products(spark, base_dir))


PRODUCTS_SCHEMA_REPORT_SQL = schema_report_sql("products", PRODUCT_COLUMNS)


def products_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First 20 rows by code text, then edit time, then name (nulls first), text cut to 20."""
    df = read_products(spark, base_dir)
    order = [F.col("code").asc(), F.col("last_modified_t").asc(), F.col("product_name").asc_nulls_first()]
    return explore.preview(df, order, 20, 20, ["code", "product_name", "brands", "caffeine_100g"])


def _cut_sql(c: str) -> str:
    return f"CASE WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END AS {c}"


PRODUCTS_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY code, last_modified_t, product_name NULLS FIRST) AS INTEGER) AS pos, "
    f"{_cut_sql('code')}, {_cut_sql('product_name')}, {_cut_sql('brands')}, caffeine_100g FROM products "
    "ORDER BY code, last_modified_t, product_name NULLS FIRST LIMIT 20"
)


def product_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code, name and brands of every record, in that order (only those columns are read)."""
    return read_products(spark, base_dir).select("code", "product_name", "brands")


PRODUCT_LISTING_SQL = "SELECT code, product_name, brands FROM products"


def brand_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row labelled Premium, Second or Autre by exact brand."""
    df = read_products(spark, base_dir)
    return df.select("code", "brands", brand_label("brands").alias("brand_category"))


BRAND_CATEGORY_SQL = f"SELECT code, brands, {BRAND_CATEGORY_SQL_EXPR} AS brand_category FROM products"


def products_stamp_date(spark: SparkSession, base_dir: str, as_of=None) -> DataFrame:
    """Every row with the run date (one value per run; pin it with ``as_of`` or ``tessera.runDate``)."""
    df = read_products(spark, base_dir)
    return df.select("code", run_date(run_date_setting(spark, as_of)).alias("date_date"))


PRODUCTS_STAMP_DATE_SQL = "SELECT code, current_date AS date_date FROM products"


def caffeine_above_50(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with caffeine per 100 g strictly above 50 (pushed down to the Parquet scan)."""
    df = read_products(spark, base_dir)
    return filters.filter_greater(df, "caffeine_100g", 50.0).select("code", "caffeine_100g")


CAFFEINE_ABOVE_50_SQL = "SELECT code, caffeine_100g FROM products WHERE caffeine_100g > 50.0"


def products_by_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole catalogue in numeric code order (range-partitioned global sort).

    Repeated rows are spread over the range partitions by a per-row tie-breaker, so even a row
    repeated on a large share of the table does not leave one task sorting all its copies.
    """
    df = with_code_number(read_products(spark, base_dir)).select("code", "code_number", "last_modified_t")
    df, tie = ranking.with_tie_breaker(df)
    return (df.orderBy(F.col("code_number").asc_nulls_first(), F.col("code").asc(),
                       F.col("last_modified_t").asc_nulls_first(), tie)
              .drop("_rk_tie"))


PRODUCTS_BY_CODE_SQL = (f"SELECT code, {CODE_NUMBER_SQL} AS code_number, last_modified_t FROM products "
                        "ORDER BY code_number NULLS FIRST, code, last_modified_t NULLS FIRST")


def brand_avg_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean numeric code per exact brand value (null brands are one group)."""
    df = with_code_number(read_products(spark, base_dir))
    return aggregates.group_avg(df, "brands", "code_number", "moyenne")


BRAND_AVG_CODE_SQL = f"SELECT brands, avg({CODE_NUMBER_SQL}) AS moyenne FROM products GROUP BY brands"


def brand_code_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless ascending rank of the numeric code within each brand."""
    df = read_products(spark, base_dir).select("code", "brands")
    ranked = ranking.dense_rank_within(df, ["brands"], code_number("code"), "rank")
    return ranked.select("code", "brands", "rank")


BRAND_CODE_DENSE_RANK_SQL = (
    f"SELECT code, brands, CAST(dense_rank() OVER (PARTITION BY brands ORDER BY {CODE_NUMBER_SQL} NULLS FIRST) "
    "AS INTEGER) AS rank FROM products"
)


def code_brand_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (code, brands) pairs in numeric code order."""
    df = read_products(spark, base_dir)
    pairs = aggregates.group_distinct(df, ["code", "brands"])
    return (pairs.withColumn("_num", code_number("code"))
                 .orderBy(F.col("_num").asc_nulls_first(), F.col("code").asc(), F.col("brands").asc_nulls_first())
                 .drop("_num"))


CODE_BRAND_PAIRS_SQL = (f"SELECT code, brands FROM (SELECT DISTINCT code, brands FROM products) "
                        f"ORDER BY {CODE_NUMBER_SQL} NULLS FIRST, code, brands NULLS FIRST")


def products_min_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest numeric code."""
    df = with_code_number(read_products(spark, base_dir))
    return aggregates.agg_min(df, "code_number", out="min_code")


PRODUCTS_MIN_CODE_SQL = f"SELECT min({CODE_NUMBER_SQL}) AS min_code FROM products"


def any_three_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any three rows; Spark stops reading once it has them."""
    return read_products(spark, base_dir).select("code", "brands").limit(3)


def products_at_min_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows whose numeric code equals the smallest one."""
    df = with_code_number(read_products(spark, base_dir))
    return filters.rows_at_min(df, "code_number").select("code", "brands")


PRODUCTS_AT_MIN_CODE_SQL = (f"SELECT code, brands FROM products WHERE {CODE_NUMBER_SQL} = "
                            f"(SELECT min({CODE_NUMBER_SQL}) FROM products)")


def products_above_avg_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose numeric code is strictly above the mean code."""
    df = with_code_number(read_products(spark, base_dir))
    return filters.rows_above_avg(df, "code_number").select("code", "brands")


PRODUCTS_ABOVE_AVG_CODE_SQL = (f"SELECT code, brands FROM products WHERE {CODE_NUMBER_SQL} > "
                               f"(SELECT avg({CODE_NUMBER_SQL}) FROM products)")


def category_counts_sql(spark: SparkSession, base_dir: str, view: str = "catalogue_enriched") -> DataFrame:
    """Rows per brand category, answered in SQL over a session view of the enriched catalogue."""
    enriched = enrich(read_products(spark, base_dir))
    return sql_view(enriched, view, f"SELECT brand_category, count(*) AS n FROM `{view}` GROUP BY brand_category")


CATEGORY_COUNTS_SQL_SQL = f"SELECT {BRAND_CATEGORY_SQL_EXPR} AS brand_category, count(*) AS n FROM products GROUP BY 1"


def products_cached_reuse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean code and per-category count above it, both from one kept copy of the enriched rows.

    The source is scanned once into the kept copy; the small result is checkpointed to the
    shared folder while the copy is held, and the copy is released before returning.
    """
    df = read_products(spark, base_dir)
    slim = df.select(code_number("code").alias("code_number"), brand_label("brands").alias("brand_category"))
    with kept(slim) as enriched:
        above = filters.rows_above_avg(enriched, "code_number")
        result = aggregates.agg_count(above, "*", by=["brand_category"], out="n").checkpoint(eager=True)
    return result


PRODUCTS_CACHED_REUSE_SQL = (
    f"SELECT {BRAND_CATEGORY_SQL_EXPR} AS brand_category, count(*) AS n FROM products "
    f"WHERE {CODE_NUMBER_SQL} > (SELECT avg({CODE_NUMBER_SQL}) FROM products) GROUP BY 1"
)


def catalogue_csv_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the high-caffeine rows as headed CSV (replacing earlier output) and read them back."""
    target = out_dir or work_dir(spark, "catalogue_csv_export")
    rows = filters.filter_greater(read_products(spark, base_dir), "caffeine_100g", 50.0)
    rows = rows.select("code", "product_name", "brands", "quantity", "caffeine_100g")
    delimited.write_delimited(rows, target)
    return delimited.read_back(spark, target, rows.schema)


CATALOGUE_CSV_EXPORT_SQL = ("SELECT code, product_name, brands, quantity, caffeine_100g FROM products "
                            "WHERE caffeine_100g > 50.0")


def catalogue_enrich(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the labelled, date-stamped catalogue as Parquet, replacing earlier output."""
    target = out_dir or work_dir(spark, "catalogue_enrich")
    enriched = enrich(read_products(spark, base_dir), run_date_setting(spark, as_of))
    enriched.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CATALOGUE_ENRICH_SQL = f"SELECT *, {BRAND_CATEGORY_SQL_EXPR} AS brand_category, current_date AS date_date FROM products"


def products_exact_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct whole row."""
    return exact_dedup(read_products(spark, base_dir))


PRODUCTS_EXACT_DEDUP_SQL = "SELECT DISTINCT * FROM products"


# ---------------------------------------------------------------- brands, categories, countries

def brand_spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brand spellings grouped by a case- and spacing-insensitive key."""
    df = read_products(spark, base_dir).select("brands").where(F.col("brands").isNotNull())
    keyed = df.withColumn("brand_key", brand_key("brands")).where(F.col("brand_key") != "")
    return keyed.groupBy("brand_key").agg(F.countDistinct("brands").alias("n_spellings"),
                                          F.count(F.lit(1)).alias("n_rows"))


BRAND_SPELLING_GROUPS_SQL = (
    "SELECT brand_key, count(DISTINCT brands) AS n_spellings, count(*) AS n_rows FROM ("
    "SELECT brands, lower(regexp_replace(regexp_replace(brands, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS brand_key "
    "FROM products WHERE brands IS NOT NULL) WHERE brand_key <> '' GROUP BY brand_key"
)


def _pieces_sql(c: str) -> str:
    return (f"list_distinct(list_filter(list_transform(string_split({c}, ','), "
            "lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> ''))")


def brand_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multi-brand fields split into brands; rows and distinct codes per brand."""
    df = read_products(spark, base_dir).select("code", "brands")
    tokens = df.select("code", F.explode(split_pieces("brands")).alias("brand"))
    return tokens.groupBy("brand").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("code").alias("n_codes"))


BRAND_TOKEN_COUNTS_SQL = (f"SELECT brand, count(*) AS n_rows, count(DISTINCT code) AS n_codes FROM ("
                          f"SELECT code, unnest({_pieces_sql('brands')}) AS brand FROM products) GROUP BY brand")


#: A parenthesised note without another one inside.
INNERMOST_NOTE = r"\([^()]*\)"


def ingredient_names(c: str = "ingredients_text"):
    """Ingredient list text to distinct ingredient names.

    Parenthesised notes (shares such as ``(58%)``, sub-lists) are removed first, innermost first,
    so commas inside them do not split, however deep they are nested. The rest
    is split on commas, and each piece has its outer white space removed, inner runs made one space
    and case lowered. Empty pieces are dropped.
    """
    # One pass removes notes that hold no others, which is most of them. What is left has no deeper
    # notes than opening brackets.
    bare = F.regexp_replace(F.col(c), INNERMOST_NOTE, "")
    brackets = F.char_length(bare) - F.char_length(F.replace(bare, F.lit("(")))
    bare = F.when(bare.contains("("), F.aggregate(F.sequence(F.lit(1), brackets), bare, lambda rest, _: F.when(
        rest.contains("("), F.regexp_replace(rest, INNERMOST_NOTE, "")).otherwise(rest))).otherwise(bare)
    # Case and white space are normalised once on the whole text rather than on every piece:
    # after the squeeze, a comma has at most one blank at either side.
    squeezed = F.trim(F.regexp_replace(F.lower(bare), r"\s{2,}|[^\S ]", " "))
    pieces = F.split(F.replace(F.replace(squeezed, F.lit(", "), F.lit(",")), F.lit(" ,"), F.lit(",")), ",")
    return F.array_distinct(F.array_remove(pieces, ""))


def _texts_by_code(products: DataFrame) -> DataFrame:
    """Ingredient texts, a product's rows together: whole texts are much less to move than their names."""
    return by_key(products.select("code", "ingredients_text").where("ingredients_text is not null"), "code")


def product_ingredients(products: DataFrame) -> DataFrame:
    """``code`` and ``names``: the different ingredients that a product's rows list, for products with any."""
    lists = _texts_by_code(products).select("code", ingredient_names().alias("names")).where(F.size("names") > 0)
    return lists.groupBy("code").agg(F.array_distinct(F.flatten(F.collect_set("names"))).alias("names"))


def ingredient_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many products and catalogue rows list each ingredient, over whole ingredient texts.

    A row counts an ingredient once however often its list repeats it. A product's rows are brought
    together as texts, so its ingredients are counted where they are, and a common ingredient such as
    salt costs one row per partition in the last shuffle.
    """
    names = _texts_by_code(read_products(spark, base_dir)).select("code", F.explode(ingredient_names()).alias("ingredient"))
    per_product = names.groupBy("code", "ingredient").agg(F.count(F.lit(1)).alias("n"))
    return per_product.groupBy("ingredient").agg(F.count(F.lit(1)).alias("n_products"), F.sum("n").alias("n_rows"))


def _bare_ingredients_sql(deepest: int = 8) -> str:
    """The text without notes, for notes up to ``deepest`` deep: this SQL has no loop per row."""
    text = "ingredients_text"
    for _ in range(deepest):
        text = f"regexp_replace({text}, '\\([^()]*\\)', '', 'g')"
    return text


INGREDIENT_COUNTS_SQL = (
    "SELECT ingredient, count(DISTINCT code) AS n_products, count(*) AS n_rows FROM ("
    "SELECT code, unnest(list_distinct(list_filter(list_transform("
    f"string_split({_bare_ingredients_sql()}, ','), "
    "lambda p: lower(regexp_replace(regexp_replace(p, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))), "
    "lambda p: p <> ''))) AS ingredient FROM products) GROUP BY ingredient"
)


def ingredient_associations(spark: SparkSession, base_dir: str, min_share: str = "0.01") -> DataFrame:
    """Pairs of ingredients that at least ``min_share`` of the products with ingredients list together.

    A pair can't be more frequent than either of its ingredients, so rare ingredients go first. What is
    left of a product's list is short however long its text, and its pairs are counted map-side.
    ``lift`` is how much more often than by chance the two occur together.
    """
    checkpoint_root(spark)
    lists = product_ingredients(read_products(spark, base_dir)).select("names").checkpoint()
    total = lists.count()
    enough = F.lit(total) * F.lit(min_share).cast("decimal(10,9)")
    # However large the catalogue, these are at most as many as a mean list has names, divided by the share.
    common = {r["name"]: r["n"] for r in lists.select(F.explode("names").alias("name")).groupBy("name")
              .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= enough).collect()}
    kept_names = F.array_sort(F.filter("names", lambda name: name.isin(list(common))))
    firsts = lists.select(kept_names.alias("names")).select("names", F.posexplode("names").alias("at", "a"))
    pairs = firsts.select("a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_codes")).where(F.col("n_codes") >= enough)
    single = spark.createDataFrame(list(common.items()), "name string, n bigint")
    by_chance = F.col("x.n").cast("double") * F.col("y.n")
    return (counted.join(F.broadcast(single.alias("x")), F.col("a") == F.col("x.name"))
            .join(F.broadcast(single.alias("y")), F.col("b") == F.col("y.name"))
            .select(F.col("a").alias("ingredient_a"), F.col("b").alias("ingredient_b"), "n_codes",
                    (F.col("n_codes").cast("double") * F.lit(total) / by_chance).alias("lift")))


INGREDIENT_ASSOCIATIONS_SQL = f"""
WITH listed AS (SELECT DISTINCT code, unnest(list_filter(list_transform(string_split({_bare_ingredients_sql()}, ','),
       lambda p: lower(regexp_replace(regexp_replace(p, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))),
       lambda p: p <> '')) AS name FROM products),
single AS (SELECT name, count(*) AS n FROM listed GROUP BY name),
total AS (SELECT count(DISTINCT code) AS n FROM listed),
pair AS (SELECT a.name AS a, b.name AS b, count(*) AS n FROM listed a JOIN listed b ON a.code = b.code AND a.name < b.name
         GROUP BY a.name, b.name)
SELECT a AS ingredient_a, b AS ingredient_b, pair.n AS n_codes, pair.n::DOUBLE * total.n / (x.n::DOUBLE * y.n) AS lift
FROM pair, total, single x, single y WHERE x.name = a AND y.name = b AND pair.n * 100 >= total.n
"""


def country_keys(c: str = "countries"):
    """Country list text to distinct keys: pieces trimmed, lower-cased, leading 'en:' removed."""
    pieces = F.transform(F.split(F.col(c), ","), lambda p: F.regexp_replace(F.lower(strip_outer(p)), "^en:", ""))
    return F.array_distinct(pieces)


def country_product_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products and rows per listed country, from tags and plain names alike.

    The country list is a small lookup table; Spark broadcasts it when its measured size is
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    df = read_products(spark, base_dir).select("code", "countries")
    keys = df.select("code", F.explode(country_keys("countries")).alias("country_key"))
    ref = read_countries(spark, base_dir).select("country_code", "country_name",
                                                 F.lower("country_name").alias("country_key"))
    joined = keys.join(ref, "country_key")
    return joined.groupBy("country_code", "country_name").agg(
        F.countDistinct("code").alias("n_products"), F.count(F.lit(1)).alias("n_rows"))


COUNTRY_PRODUCT_COUNTS_SQL = (
    "SELECT c.country_code, c.country_name, count(DISTINCT k.code) AS n_products, count(*) AS n_rows FROM ("
    "SELECT code, unnest(list_distinct(list_transform(string_split(countries, ','), "
    "lambda p: regexp_replace(lower(regexp_replace(p, '^\\s+|\\s+$', '', 'g')), '^en:', '')))) AS country_key "
    "FROM products WHERE countries IS NOT NULL) k JOIN countries c ON k.country_key = lower(c.country_name) "
    "GROUP BY c.country_code, c.country_name"
)


def product_monthly_additions(spark: SparkSession, base_dir: str) -> DataFrame:
    """New codes per UTC calendar month of their first creation time."""
    df = read_products(spark, base_dir).select("code", "created_t")
    first = df.groupBy("code").agg(F.min("created_t").alias("created_t"))
    # Whole days since the epoch give the UTC date whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.col("created_t") / 86400).try_cast("int"))
    return first.groupBy(F.trunc(day, "month").alias("month")).agg(F.count(F.lit(1)).alias("n_new"))


PRODUCT_MONTHLY_ADDITIONS_SQL = (
    "SELECT CAST(date_trunc('month', CAST(to_timestamp(min_t) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, "
    "count(*) AS n_new FROM (SELECT code, min(created_t) AS min_t FROM products GROUP BY code) GROUP BY 1"
)


def grade_of(c: str = "nutrition_grade"):
    g = F.lower(strip_outer(c))
    return F.when(g.isin("a", "b", "c", "d", "e"), g)


def grade_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (category tag, normalised nutrition grade)."""
    df = read_products(spark, base_dir).select("categories", "nutrition_grade")
    tags = df.select(F.explode(split_pieces("categories")).alias("category"), grade_of().alias("grade"))
    return tags.groupBy("category", "grade").agg(F.count(F.lit(1)).alias("n_rows"))


GRADE_BY_CATEGORY_SQL = (
    "SELECT category, grade, count(*) AS n_rows FROM (SELECT unnest(" + _pieces_sql("categories") + ") AS category, "
    "CASE WHEN lower(regexp_replace(nutrition_grade, '^\\s+|\\s+$', '', 'g')) IN ('a','b','c','d','e') "
    "THEN lower(regexp_replace(nutrition_grade, '^\\s+|\\s+$', '', 'g')) END AS grade FROM products) "
    "GROUP BY category, grade"
)


def category_caffeine_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Caffeine reporting, mean, maximum and count above 50 per category tag."""
    df = read_products(spark, base_dir).select("categories", "caffeine_100g").where("caffeine_100g is not null")
    tags = df.select(F.explode(split_pieces("categories")).alias("category"), "caffeine_100g")
    caf = F.col("caffeine_100g")
    prof = tags.groupBy("category").agg(
        F.count(caf).alias("n_with_caffeine"), F.avg(caf).alias("avg_caffeine"),
        F.max(caf).alias("max_caffeine"), F.count(F.when(caf > 50.0, 1)).alias("n_above_50"))
    return prof


CATEGORY_CAFFEINE_PROFILE_SQL = (
    "SELECT category, count(caffeine_100g) AS n_with_caffeine, avg(caffeine_100g) AS avg_caffeine, "
    "max(caffeine_100g) AS max_caffeine, count(CASE WHEN caffeine_100g > 50.0 THEN 1 END) AS n_above_50 FROM ("
    "SELECT unnest(" + _pieces_sql("categories") + ") AS category, caffeine_100g FROM products) "
    "GROUP BY category HAVING count(caffeine_100g) > 0"
)


def brand_caffeine_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the rows holding its three highest caffeine values (ties kept)."""
    df = (read_products(spark, base_dir).select("brands", "code", "caffeine_100g")
          .where(F.col("brands").isNotNull() & F.col("caffeine_100g").isNotNull()))
    ranked = ranking.dense_rank_within(df, ["brands"], F.col("caffeine_100g"), "caffeine_rank",
                                       descending=True, few_values=True)
    return ranked.where(F.col("caffeine_rank") <= 3)


BRAND_CAFFEINE_TOP3_SQL = (
    "SELECT brands, code, caffeine_100g, caffeine_rank FROM (SELECT brands, code, caffeine_100g, "
    "CAST(dense_rank() OVER (PARTITION BY brands ORDER BY caffeine_100g DESC) AS INTEGER) AS caffeine_rank "
    "FROM products WHERE brands IS NOT NULL AND caffeine_100g IS NOT NULL) WHERE caffeine_rank <= 3"
)


def brand_current_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products per brand category in the current catalogue: each code once, by its latest version.

    If versions tie, the first of Premium, Second and Autre among them counts.
    """
    order = [label for _, label in BRAND_LABELS] + [BRAND_LABEL_DEFAULT]
    place = F.array_position(F.lit(order), brand_label("brands"))
    latest = (read_products(spark, base_dir).select("code", "brands", "last_modified_t")
              .groupBy("code").agg(F.max(F.struct("last_modified_t", (-place).alias("place"))).alias("latest")))
    return (latest.groupBy(F.element_at(F.lit(order), -F.col("latest.place").cast("int")).alias("brand_category"))
            .agg(F.count(F.lit(1)).alias("n_codes")))


BRAND_CURRENT_CATEGORY_COUNTS_SQL = """
SELECT brand_category, count(*) AS n_codes FROM (
  SELECT code, CASE min(place) WHEN 1 THEN 'Premium' WHEN 2 THEN 'Second' ELSE 'Autre' END AS brand_category FROM (
    SELECT code, CASE brands WHEN 'Chocolate' THEN 1 WHEN 'Javvy' THEN 2 ELSE 3 END AS place,
           last_modified_t = max(last_modified_t) OVER (PARTITION BY code) AS latest FROM products)
  WHERE latest GROUP BY code)
GROUP BY brand_category
"""


# ---------------------------------------------------------------- approximate answers

def approx_distinct_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct exact brand spellings (1% standard error)."""
    return approx.approx_distinct(read_products(spark, base_dir), "brands", 0.01, "n_brands_est")


def approx_caffeine_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact count and approximate quartiles and 99th percentile of caffeine (rank error 1e-4)."""
    df = read_products(spark, base_dir)
    return approx.approx_percentiles(df, F.col("caffeine_100g"), [0.25, 0.5, 0.75, 0.99],
                                     ["p25", "p50", "p75", "p99"], accuracy=10_000)


def approx_brand_heavy_hitters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Brands on at least 1% of rows, with their row counts."""
    hh = approx.heavy_hitters(read_products(spark, base_dir), "brands", 0.01, "est_rows")
    return hh.select(F.col("brands").alias("brand"), "est_rows")


# ---------------------------------------------------------------- pack sizes

# Pack-size units and their value in the base unit: mass in grams, volume in millilitres.
QUANTITY_UNITS = {
    "mg": ("g", "0.001"), "g": ("g", "1"), "kg": ("g", "1000"),
    "ml": ("ml", "1"), "cl": ("ml", "10"), "dl": ("ml", "100"), "l": ("ml", "1000"),
}
# An optional "N x" pack count, an amount with decimals after a point or comma and a unit.
QUANTITY_PATTERN = r"(?i)^\s*(?:([0-9]+)\s*x\s*)?([0-9]+(?:[.,][0-9]+)?)\s*(mg|g|kg|ml|cl|dl|l)\s*$"


def with_pack_size(df: DataFrame) -> DataFrame:
    """``df`` with ``pack_count``, ``unit_amount``, ``base_unit`` and ``total_amount`` read from ``quantity``.

    The pack count is 1 when not given; amounts are doubles in grams or millilitres. Text in no known
    form gives nulls. Everything is a per-row projection.
    """
    q = F.col("quantity")
    # Each piece is extracted once; the outputs are derived from these columns.
    parsed = df.select("*", q.rlike(QUANTITY_PATTERN).alias("_ok"),
                       F.regexp_extract(q, QUANTITY_PATTERN, 1).alias("_count"),
                       F.regexp_replace(F.regexp_extract(q, QUANTITY_PATTERN, 2), ",", ".").alias("_amount"),
                       F.lower(F.regexp_extract(q, QUANTITY_PATTERN, 3)).alias("_unit"))
    unit = F.col("_unit")
    base, factor = F.lit(None).cast("string"), F.lit(None).cast("double")
    for name, (b, f) in QUANTITY_UNITS.items():
        base = F.when(unit == name, F.lit(b)).otherwise(base)
        factor = F.when(unit == name, F.lit(float(f))).otherwise(factor)
    count = F.when(F.col("_count") == "", F.lit(1).cast("bigint")).otherwise(F.col("_count").try_cast("bigint"))
    each = F.col("_amount").try_cast("double") * factor
    sized = parsed.select(*df.columns, "_ok", count.alias("_n"), each.alias("_each"), base.alias("_base"))
    matched = F.col("_ok")
    total = F.col("_n") * F.col("_each")
    return sized.select(*df.columns,
                        F.when(matched, F.col("_n")).alias("pack_count"),
                        F.when(matched, F.col("_each")).cast("double").alias("unit_amount"),
                        F.when(matched, F.col("_base")).alias("base_unit"),
                        F.when(matched, total).cast("double").alias("total_amount"))


def quantity_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack sizes typed as text ('250 ml', '6 x 33 cl', '1,5 L') in grams or millilitres, per catalogue row."""
    return with_pack_size(read_products(spark, base_dir).select("code", "quantity"))


def _quantity_sql() -> str:
    pat = QUANTITY_PATTERN

    def part(i: int) -> str:
        return f"regexp_extract(quantity, '{pat}', {i})"

    unit = f"lower({part(3)})"
    base = " ".join(f"WHEN {unit} = '{n}' THEN '{b}'" for n, (b, _) in QUANTITY_UNITS.items())
    factor = " ".join(f"WHEN {unit} = '{n}' THEN CAST({f} AS DOUBLE)" for n, (_, f) in QUANTITY_UNITS.items())
    count = f"CASE WHEN {part(1)} = '' THEN 1 ELSE TRY_CAST({part(1)} AS BIGINT) END"
    each = f"TRY_CAST(replace({part(2)}, ',', '.') AS DOUBLE) * (CASE {factor} END)"
    matched = f"regexp_matches(quantity, '{pat}')"
    return (f"SELECT code, quantity, CASE WHEN {matched} THEN {count} END AS pack_count, "
            f"CAST(CASE WHEN {matched} THEN {each} END AS DOUBLE) AS unit_amount, "
            f"CASE WHEN {matched} THEN (CASE {base} END) END AS base_unit, "
            f"CAST(CASE WHEN {matched} THEN ({count}) * ({each}) END "
            "AS DOUBLE) AS total_amount FROM products")


QUANTITY_NORMALIZED_SQL = _quantity_sql()


# ---------------------------------------------------------------- current catalogue

PRODUCT_KEY = ["code"]


def catalogue_current_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the exported records into the stored current catalogue (one row per code text).

    A later ``last_modified_t`` replaces, an earlier one never does; exact repeats count once,
    and rerunning with the same records leaves the state unchanged.
    """
    target = table_dir or new_table(spark, "catalogue_current")
    return merge_into(spark, target, read_products(spark, base_dir), PRODUCT_KEY, "last_modified_t")


_CATALOGUE_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c, _ in PRODUCT_COLUMNS
                                 if c not in ("code", "last_modified_t"))
CATALOGUE_CURRENT_SQL = (
    "SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC, "
    f"{_CATALOGUE_TIE_BREAK}) AS _rn FROM products) WHERE _rn = 1"
)


def catalogue_change_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every product, when it was valid and which columns it changed.

    A version is one edit time of a code; of different rows with the same edit time the greatest counts.
    Ingredient texts, by far the widest column, enter the comparison of versions as SHA-256 digests, so
    that a product with very many versions sorts narrow rows.
    """
    compared = [c for c, _ in PRODUCT_COLUMNS if c not in ("code", "last_modified_t")]
    versions = (read_products(spark, base_dir).groupBy("code", "last_modified_t").agg(F.max(F.struct(*compared)).alias("row"))
                .withColumn("row", F.col("row").withField("ingredients_text", F.sha2("row.ingredients_text", 256))))
    by_time = Window.partitionBy("code").orderBy("last_modified_t")
    numbered = versions.select(
        "code", F.row_number().over(by_time).cast("bigint").alias("version_no"), F.col("last_modified_t").alias("valid_from"),
        F.lead("last_modified_t").over(by_time).alias("valid_to"), "row", F.lag("row").over(by_time).alias("before"))
    changed = F.array_compact(F.array(*[F.when(~F.col(f"row.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in compared]))
    return numbered.select("code", "version_no", "valid_from", "valid_to",
                           F.when(F.col("before").isNotNull(), changed).alias("changed_columns"))


def _change_history_sql() -> str:
    compared = [c for c, _ in PRODUCT_COLUMNS if c not in ("code", "last_modified_t")]
    greatest = ", ".join(f"{c} DESC NULLS LAST" for c in compared)
    changes = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in compared)
    return f"""
WITH version AS (SELECT * FROM products
                 QUALIFY row_number() OVER (PARTITION BY code, last_modified_t ORDER BY {greatest}) = 1)
SELECT code, row_number() OVER w AS version_no, last_modified_t AS valid_from, lead(last_modified_t) OVER w AS valid_to,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([{changes}], lambda c: c IS NOT NULL) END AS changed_columns
FROM version WINDOW w AS (PARTITION BY code ORDER BY last_modified_t)
"""


CATALOGUE_CHANGE_HISTORY_SQL = _change_history_sql()


# ---------------------------------------------------------------- data quality

def catalogue_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many catalogue rows carry each known kind of dirt, counted in one scan.

    junk_code: the code is not digits once outer space is removed; edited_before_created: the
    last edit precedes creation; impossible_nutrient: a nutrient is negative or above what
    100 g can hold (energy above 4000 kJ, a mass above 100 g); padded_or_empty_name: the name
    is empty or has outer white space; repeated_row: rows that repeat an earlier identical row.
    """
    df = read_products(spark, base_dir)
    nutrient_bad = F.lit(False)
    for c, upper in (("energy_100g", 4000.0), ("fat_100g", 100.0), ("sugars_100g", 100.0), ("salt_100g", 100.0)):
        nutrient_bad = nutrient_bad | (F.col(c) < 0) | (F.col(c) > upper)
    name = F.col("product_name")
    kinds = {"junk_code": code_number("code").isNull(),
             "edited_before_created": F.col("last_modified_t") < F.col("created_t"),
             "impossible_nutrient": nutrient_bad,
             "padded_or_empty_name": (name == "") | (name != strip_outer(name))}
    # Equal rows have one digest (JSON leaves nulls out, so null and empty text differ) and the same flags.
    rows = df.select(F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("row"), *[f.alias(k) for k, f in kinds.items()])
    distinct = rows.groupBy("row").agg(F.count(F.lit(1)).alias("copies"), *[F.count_if(k).alias(k) for k in kinds])
    totals = distinct.agg(*[F.sum(k).alias(k) for k in kinds], F.sum(F.col("copies") - 1).alias("repeated_row"))
    return totals.select(F.inline(F.array(*[F.struct(F.lit(k).alias("anomaly"), F.coalesce(k, F.lit(0)).alias("n_rows"))
                                            for k in totals.columns])))


CATALOGUE_ANOMALIES_SQL = (
    f"SELECT 'junk_code' AS anomaly, count(*) FILTER (WHERE ({CODE_NUMBER_SQL}) IS NULL) AS n_rows FROM products "
    "UNION ALL SELECT 'edited_before_created', count(*) FILTER (WHERE last_modified_t < created_t) FROM products "
    "UNION ALL SELECT 'impossible_nutrient', count(*) FILTER (WHERE energy_100g < 0 OR energy_100g > 4000 "
    "OR fat_100g < 0 OR fat_100g > 100 OR sugars_100g < 0 OR sugars_100g > 100 OR salt_100g < 0 OR salt_100g > 100) "
    "FROM products UNION ALL SELECT 'padded_or_empty_name', count(*) FILTER (WHERE product_name = '' OR "
    "product_name <> regexp_replace(product_name, '^\\s+|\\s+$', '', 'g')) FROM products "
    "UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM products) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products))"
)


def product_edit_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of edits: runs of two or more edit times of a code, each less than a day after the one before.

    A product's edit times are the different creation and modification times on its records, so
    repeated records add nothing. ``session_end`` is the last edit.

    Records are spread by code first: then one shuffle serves both steps, and no task gathers the times
    of a whole split of the table.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    records = read_products(spark, base_dir).select("code", "created_t", "last_modified_t").repartition(tasks, "code")
    edits = (records.select("code", F.explode(F.array("created_t", "last_modified_t")).alias("t"))
             .where("t is not null").distinct())
    # Spark joins times that are exactly the gap apart; those a whole day apart are to be separate.
    sessions = edits.groupBy("code", F.session_window(F.timestamp_seconds("t"), "86399 seconds")).agg(
        F.min("t").alias("session_start"), F.max("t").alias("session_end"), F.count(F.lit(1)).alias("n_edits"))
    return sessions.where("n_edits > 1").select("code", "session_start", "session_end", "n_edits")


PRODUCT_EDIT_SESSIONS_SQL = """
WITH edit AS (SELECT code, created_t AS t FROM products UNION SELECT code, last_modified_t FROM products),
begun AS (SELECT code, t, coalesce(t - lag(t) OVER (PARTITION BY code ORDER BY t) >= 86400, true)::INT AS starts FROM edit),
numbered AS (SELECT code, t, sum(starts) OVER (PARTITION BY code ORDER BY t) AS session FROM begun)
SELECT code, min(t) AS session_start, max(t) AS session_end, count(*) AS n_edits
FROM numbered GROUP BY code, session HAVING count(*) > 1
"""
