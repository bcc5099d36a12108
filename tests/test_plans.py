"""Physical plans: pushed filters, pruned columns, distributed top-k, no single-task windows, no Python."""

from tessera.plans import catalogue, ratings
from tests.conftest import dataset


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_reach_the_scan(spark):
    p = plan(catalogue.caffeine_above_50(spark, dataset("sf0.01")))
    assert "PushedFilters: [IsNotNull(caffeine_100g), GreaterThan(caffeine_100g,50.0)]" in p
    assert "ReadSchema: struct<code:string,caffeine_100g:double>" in p
    p = plan(ratings.players_over_28(spark, dataset("sf0.01")))
    assert "GreaterThan(age,28)" in p


def test_top_k_is_take_ordered(spark):
    p = plan(ratings.players_over_28_by_age(spark, dataset("sf0.01")))
    assert "TakeOrderedAndProject" in p


def test_global_numbering_never_uses_a_single_partition_of_the_table(spark):
    df = ratings.overall_row_number(spark, dataset("sf0.01"))
    p = df._jdf.queryExecution().executedPlan().toString()
    # Only the per-partition counts (one row per partition) are windowed in one task.
    assert "SinglePartition" not in p.split("BroadcastExchange")[0]


def test_no_python_udfs_anywhere(spark):
    base = dataset("sf0.01")
    for job in (catalogue.brand_code_dense_rank, catalogue.brand_token_counts, catalogue.country_product_counts,
                ratings.value_by_position, ratings.player_units_normalized, ratings.club_strength):
        p = plan(job(spark, base))
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_current_rows_use_partial_aggregation(spark):
    p = plan(ratings.value_by_position(spark, dataset("sf0.01")))
    assert "partial_max" in p


def test_current_rating_jobs_read_only_the_columns_they_use(spark):
    import re
    for job in (ratings.value_by_position, ratings.club_strength, ratings.nationality_age_profile):
        p = plan(job(spark, dataset("sf0.01")))
        schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
        assert schemas and all("photo" not in s and "joined" not in s for s in schemas), job.__name__
