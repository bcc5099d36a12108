"""The two exploration jobs as pipelines: the catalogue report and the ratings report.

Each job keeps one narrow copy (memory and disk) of the columns its reports share, derives the
reports from it, writes each as a Parquet table under ``out_dir/<report>`` (replacing earlier
output) and returns an index of what it wrote: report name, row count and path. Reports that need
every column (the schema report, the stored copy) scan the Parquet source directly, which reads
no more than they need.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import code_number
from tessera.operators import aggregates, explore, filters, ranking
from tessera.operators.layout import kept
from tessera.plans.catalogue import enrich
from tessera.plans.common import run_date_setting
from tessera.plans.ratings import photo_pieces
from tessera.session import work_dir
from tessera.sources import delimited
from tessera.sources.tables import players as read_players
from tessera.sources.tables import products as read_products


# Reports written at the same time. Each write is its own Spark job; running several together lets
# the small ones (a limit, a global minimum, the schema) use cores the large ones leave idle. Under
# the default FIFO scheduler the earlier jobs keep priority, so the others only fill idle slots.
# The shared kept copy is filled once: tasks that reach the same block wait for its writer.
CONCURRENT_WRITES = 8


def _write_all(spark: SparkSession, reports: dict[str, DataFrame], out_dir: str,
               also: tuple[Callable[[], None], ...] = ()) -> DataFrame:
    """Write each report as Parquet under ``out_dir`` (with the ``also`` jobs in the same pool)
    and return the index of report, row count and path."""
    def write(name: str) -> None:
        reports[name].write.mode("overwrite").parquet(f"{out_dir}/{name}")

    with ThreadPoolExecutor(max_workers=CONCURRENT_WRITES) as pool:
        running = [pool.submit(job) for job in also] + [pool.submit(write, name) for name in reports]
        for done in running:
            done.result()
    counts = [spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("n_rows"))
                   .select(F.lit(name).alias("report"), "n_rows", F.lit(f"{out_dir}/{name}").alias("path"))
              for name in reports]
    return reduce(DataFrame.unionByName, counts)


CATALOGUE_REPORT_COLUMNS = ["code", "brands", "caffeine_100g", "last_modified_t"]
RATINGS_REPORT_COLUMNS = ["player_id", "edition", "name", "age", "overall", "photo", "updated_at"]


def catalogue_reports(df: DataFrame, as_of: _dt.date | str | None = None,
                      source: DataFrame | None = None) -> dict[str, DataFrame]:
    """The catalogue report's outputs (lazy; nothing runs yet), each as the catalogue job of its name returns it.

    ``df`` needs at least code, brands, caffeine_100g and last_modified_t; the schema report describes
    ``source`` (default ``df``) with the label and the run date as last columns.
    """
    enriched = enrich(df, as_of).withColumn("code_number", code_number("code"))
    by_code = [F.col("code_number").asc_nulls_first(), F.col("code").asc()]
    ordered, tie = ranking.with_tie_breaker(enriched.select("code", "code_number", "last_modified_t"))
    return {
        "products_schema_report": explore.schema_report(enrich(source if source is not None else df, as_of)),
        "brand_category": enriched.select("code", "brands", "brand_category"),
        "products_stamp_date": enriched.select("code", "date_date"),
        "caffeine_above_50": filters.filter_greater(enriched, "caffeine_100g", 50.0).select("code", "caffeine_100g"),
        "products_by_code": ordered.orderBy(*by_code, F.col("last_modified_t").asc_nulls_first(), tie).drop("_rk_tie"),
        "brand_avg_code": aggregates.group_avg(enriched, "brands", "code_number", "moyenne"),
        "brand_code_dense_rank": ranking.dense_rank_within(enriched.select("code", "brands", "code_number"), ["brands"],
                                                           F.col("code_number"), "rank").select("code", "brands", "rank"),
        "code_brand_pairs": aggregates.group_distinct(enriched, ["code", "brands", "code_number"])
                                      .orderBy(*by_code, F.col("brands").asc_nulls_first()).drop("code_number"),
        "products_min_code": aggregates.agg_min(enriched, "code_number", out="min_code"),
        "any_three_products": enriched.select("code", "brands").limit(3),
        "products_at_min_code": filters.rows_at_min(enriched, "code_number").select("code", "brands"),
        "products_above_avg_code": filters.rows_above_avg(enriched, "code_number").select("code", "brands"),
    }


def catalogue_report(spark: SparkSession, base_dir: str, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Load, label and date-stamp the catalogue, then write its reports; return their index."""
    target = out_dir or work_dir(spark, "catalogue_report")
    source = read_products(spark, base_dir)
    with kept(source.select(*CATALOGUE_REPORT_COLUMNS)) as records:
        reports = catalogue_reports(records, run_date_setting(spark, as_of), source)
        return _write_all(spark, reports, target).checkpoint(eager=True)


def ratings_reports(df: DataFrame, source: DataFrame | None = None) -> dict[str, DataFrame]:
    """The ratings report's outputs (lazy). ``df`` needs the report columns; the schema report
    describes ``source`` (default ``df``)."""
    over_28 = filters.filter_greater(df, "age", 28)
    by_name = [F.col("name").asc_nulls_first(), F.col("player_id"), F.col("edition"), F.col("updated_at")]
    return {
        "schema": explore.schema_report(source if source is not None else df),
        "preview": explore.preview(df, [F.col("player_id"), F.col("edition"), F.col("updated_at")], 10, 20,
                                   ["player_id", "edition", "name", "age", "overall", "photo"]),
        "over_28": over_28.select("player_id", "edition", "name", "age"),
        "over_28_by_age": ranking.top_k(over_28, [F.col("age"), *by_name], 20, "pos")
                                 .select("pos", "age", "name", "player_id", "edition"),
        "age_avg_overall": aggregates.group_avg(df, "age", "overall", "moyenne"),
        "age_overall_rank": ranking.dense_rank_within(df.select("player_id", "edition", "name", "age", "overall"),
                                                      ["age"], F.col("overall"), "overall_rank", few_values=True),
        "photo_tokens": df.select("player_id", "edition", "name", F.explode(photo_pieces()).alias("token")),
        "at_max_overall": filters.rows_at_max(df, "overall", 3, by_name).select("name", "overall"),
        "at_min_overall": filters.rows_at_min(df, "overall").select("overall", F.col("name").alias("nbr")),
        "above_avg_overall": filters.rows_above_avg(df, "overall").select("name", "overall"),
        "overall_row_number": ranking.global_row_number(
            df.select("player_id", "edition", "name", "overall", "updated_at"),
            [F.col("overall").asc_nulls_first(), *by_name], "row_num").drop("updated_at"),
        "summary": aggregates.summary(df, "overall", "overall"),
    }


def ratings_report(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                   store_dir: str | None = None) -> DataFrame:
    """Load the ratings, copy them to storage as CSV while the reports are written; return their index."""
    target = out_dir or work_dir(spark, "ratings_report")
    store = store_dir or work_dir(spark, "ratings_store")
    source = read_players(spark, base_dir)
    with kept(source.select(*RATINGS_REPORT_COLUMNS)) as rows:
        index = _write_all(spark, ratings_reports(rows, source), target,
                           also=(lambda: delimited.write_delimited(source, store),))
        stored = delimited.read_back(spark, store, source.schema).agg(F.count(F.lit(1)).alias("n_rows"))
        index = index.unionByName(stored.select(F.lit("store_copy").alias("report"), "n_rows",
                                                F.lit(store).alias("path")))
        return index.checkpoint(eager=True)
