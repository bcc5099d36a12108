import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tessera.plans import catalogue as cat
from tessera.functions.columns import brand_key
from tests.conftest import assert_same, dataset, duck

ORACLE = [
    (cat.products_schema_report, cat.PRODUCTS_SCHEMA_REPORT_SQL, False),
    (cat.products_preview, cat.PRODUCTS_PREVIEW_SQL, True),
    (cat.product_listing, cat.PRODUCT_LISTING_SQL, False),
    (cat.brand_category, cat.BRAND_CATEGORY_SQL, False),
    (cat.caffeine_above_50, cat.CAFFEINE_ABOVE_50_SQL, False),
    (cat.products_by_code, cat.PRODUCTS_BY_CODE_SQL, True),
    (cat.brand_avg_code, cat.BRAND_AVG_CODE_SQL, False),
    (cat.brand_code_dense_rank, cat.BRAND_CODE_DENSE_RANK_SQL, False),
    (cat.code_brand_pairs, cat.CODE_BRAND_PAIRS_SQL, True),
    (cat.products_min_code, cat.PRODUCTS_MIN_CODE_SQL, False),
    (cat.products_at_min_code, cat.PRODUCTS_AT_MIN_CODE_SQL, False),
    (cat.products_above_avg_code, cat.PRODUCTS_ABOVE_AVG_CODE_SQL, False),
    (cat.category_counts_sql, cat.CATEGORY_COUNTS_SQL_SQL, False),
    (cat.products_cached_reuse, cat.PRODUCTS_CACHED_REUSE_SQL, False),
    (cat.catalogue_csv_export, cat.CATALOGUE_CSV_EXPORT_SQL, False),
    (cat.products_exact_dedup, cat.PRODUCTS_EXACT_DEDUP_SQL, False),
    (cat.brand_spelling_groups, cat.BRAND_SPELLING_GROUPS_SQL, False),
    (cat.brand_token_counts, cat.BRAND_TOKEN_COUNTS_SQL, False),
    (cat.ingredient_counts, cat.INGREDIENT_COUNTS_SQL, False),
    (cat.quantity_normalized, cat.QUANTITY_NORMALIZED_SQL, False),
    (cat.country_product_counts, cat.COUNTRY_PRODUCT_COUNTS_SQL, False),
    (cat.product_monthly_additions, cat.PRODUCT_MONTHLY_ADDITIONS_SQL, False),
    (cat.grade_by_category, cat.GRADE_BY_CATEGORY_SQL, False),
    (cat.category_caffeine_profile, cat.CATEGORY_CAFFEINE_PROFILE_SQL, False),
    (cat.brand_caffeine_top3, cat.BRAND_CAFFEINE_TOP3_SQL, False),
    (cat.catalogue_anomalies, cat.CATALOGUE_ANOMALIES_SQL, False),
    (cat.ingredient_associations, cat.INGREDIENT_ASSOCIATIONS_SQL, False),
    (cat.catalogue_change_history, cat.CATALOGUE_CHANGE_HISTORY_SQL, False),
    (cat.product_edit_sessions, cat.PRODUCT_EDIT_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", ORACLE, ids=[j.__name__ for j, _, _ in ORACLE])
def test_matches_sql(spark, folder, job, sql, ordered):
    base = dataset(folder)
    assert_same(job(spark, base), duck(base), sql, ordered=ordered)


def test_run_date_is_pinned_by_argument_or_setting(spark):
    base = dataset("sf0.01")
    con = duck(base)
    want = "SELECT code, DATE '2024-01-31' AS date_date FROM products"
    assert_same(cat.products_stamp_date(spark, base, as_of="2024-01-31"), con, want)
    spark.conf.set("tessera.runDate", "2024-01-31")
    try:
        assert_same(cat.products_stamp_date(spark, base), con, want)
    finally:
        spark.conf.unset("tessera.runDate")
    today = cat.products_stamp_date(spark, base).select("date_date").distinct().collect()
    assert len(today) == 1


def test_enrich_writes_and_replaces(spark, scratch):
    base = dataset("odd")
    con = duck(base)
    want = (f"SELECT *, {cat.BRAND_CATEGORY_SQL_EXPR} AS brand_category, DATE '2024-01-31' AS date_date "
            "FROM products")
    cat.catalogue_enrich(spark, base, out_dir=scratch, as_of="2024-01-31")
    assert_same(cat.catalogue_enrich(spark, base, out_dir=scratch, as_of="2024-01-31"), con, want)


@pytest.mark.parametrize("read", [cat.ingredient_counts, lambda spark, base: cat.product_ingredients(cat.read_products(spark, base))])
def test_ingredients_of_a_larger_table_are_read_by_more_tasks(spark, scratch, read):
    rows = spark.range(600).selectExpr("string(id) AS code", "'salt, water' AS ingredients_text")
    before, tasks = spark.conf.get("spark.sql.files.maxPartitionBytes"), {}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    try:
        for files in (1, 6):
            rows.repartition(files).write.parquet(f"{scratch}/{files}/products.parquet")
            plan = read(spark, f"{scratch}/{files}")._jdf.queryExecution().executedPlan().toString()
            tasks[files] = max(map(int, re.findall(r"hashpartitioning\(.*, (\d+)\)", plan)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert tasks[6] >= 3 * tasks[1]


def test_ingredient_names_match_a_plain_reading_on_awkward_lists(spark):
    # Made-up ingredient lists covering notes with commas, repeats, padding, case and empties.
    texts = ["Sugar, salt, SALT ,  cocoa   butter (32%)", "milk (whole, pasteurised), eggs,,", "(only a note)",
             "", None, " Water\t, water", "flour (wheat (ground), 20%), yeast", "a,b ,c,a",
             "cake (egg (free (range (farm (old)))), 1%), jam", "open (bracket, never closed",
             "six (a (b (c (d (e (f, g), h), i), j), k), l), deep"]
    df = spark.createDataFrame([(t,) for t in texts], "ingredients_text string")
    got = [r[0] for r in df.select(cat.ingredient_names()).collect()]

    def plain(t):
        if t is None:
            return None
        out = []
        while (shorter := re.sub(r"\([^()]*\)", "", t)) != t:
            t = shorter
        for piece in t.split(","):
            name = re.sub(r"\s+", " ", piece.strip()).lower()
            if name and name not in out:
                out.append(name)
        return out

    assert got == [plain(t) for t in texts]


def test_quantity_normalized_matches_a_plain_reading(spark, scratch):
    # Made-up pack sizes: decimal commas, upper case, padding, junk, many decimals, a huge count.
    texts = ["1,5 L", "6 X 33 CL", " 250 ml ", "12x", "0.5kg", "5 mg", "abc", "", None, "6 x 1,25 l", "4 dl",
             "1.23456 kg", "99999999999 x 1 g", "3 x 0 g", "750g", "2 x 2 x 2 g"]
    spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "code string, quantity string") \
         .write.parquet(f"{scratch}/products.parquet")
    got = {r["code"]: tuple(r)[2:] for r in cat.quantity_normalized(spark, scratch).collect()}

    def plain(t):
        m = None if t is None else re.match(cat.QUANTITY_PATTERN, t)
        if m is None:
            return (None, None, None, None)
        count = int(m.group(1)) if m.group(1) else 1
        base, factor = cat.QUANTITY_UNITS[m.group(3).lower()]
        each = float(m.group(2).replace(",", ".")) * float(factor)
        return (count, each, base, count * each)

    assert got == {str(i): plain(t) for i, t in enumerate(texts)}
    assert got["1"] == (6, 330.0, "ml", 1980.0) and got["0"] == (1, 1500.0, "ml", 1500.0)


def test_brand_keys_fold_case_and_every_kind_of_space(spark):
    # Made-up spellings whose upper and lower case differ in length or by place in the word.
    spellings = ["Stra\u00dfe", "STRASSE", "\u039f\u0394\u039f\u03a3", "\u03bf\u03b4\u03bf\u03c3", "\u03bf\u03b4\u03bf\u03c2",
                 "\u00a0Caf\u00c9  Noir ", "caf\u00e9 noir", None]
    df = spark.createDataFrame([(s,) for s in spellings], "brands string")
    got = [r[0] for r in df.select(brand_key("brands")).collect()]
    assert got == [None if s is None else " ".join(s.split()).casefold() for s in spellings]


def test_current_brand_categories_count_each_code_once(spark):
    for folder in ("sf0.01", "odd"):
        base = dataset(folder)
        assert_same(cat.brand_current_category_counts(spark, base), duck(base), cat.BRAND_CURRENT_CATEGORY_COUNTS_SQL)


def test_caffeine_profile_reads_only_rows_with_caffeine(spark):
    plan = cat.category_caffeine_profile(spark, dataset("sf0.01"))._jdf.queryExecution().toString()
    assert "IsNotNull(caffeine_100g)" in plan


def test_a_gap_of_a_day_ends_a_session(spark, scratch):
    day = 86_400
    rows = [("a", 0, day - 1), ("a", day - 1, 2 * day - 2), ("a", 3 * day - 2, 3 * day - 2), ("a", 3 * day - 1, 0), ("b", 5, 5), ("c", 9, 7), ("c", 9, 7)]
    spark.createDataFrame(rows, "code string, created_t long, last_modified_t long").write.parquet(f"{scratch}/products.parquet")
    got = {tuple(r) for r in cat.product_edit_sessions(spark, scratch).collect()}
    assert got == {("a", 0, 2 * day - 2, 3), ("a", 3 * day - 2, 3 * day - 1, 2), ("c", 7, 9, 2)}


def test_edit_sessions_shuffle_the_records_once(spark):
    plan = cat.product_edit_sessions(spark, dataset("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
