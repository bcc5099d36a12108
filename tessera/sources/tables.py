"""Loading the stored Parquet tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("products", "players", "feed_lines", "countries")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown for free."""
    return spark.read.parquet(table_path(base_dir, name))


def products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "products")


def players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "players")


def feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_lines")


def countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "countries")
