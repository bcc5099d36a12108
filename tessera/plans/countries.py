"""Jobs over the small ``countries`` lookup list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import col_
from tessera.sources.tables import countries as read_countries


def regex_clean(c, pattern: str, replacement: str = ""):
    """Replace every match of ``pattern`` (a Java regular expression)."""
    return F.regexp_replace(col_(c), pattern, replacement)


def countries_timezones_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time zone lists with every exact, case-sensitive 'UTC' marker removed."""
    df = read_countries(spark, base_dir)
    return df.select("country_code", regex_clean("timezones", "UTC").alias("timezones"))


COUNTRIES_TIMEZONES_CLEAN_SQL = "SELECT country_code, replace(timezones, 'UTC', '') AS timezones FROM countries"
