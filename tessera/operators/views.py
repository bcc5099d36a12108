"""Session views: name a DataFrame (derived columns included) and query it in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sql_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register or replace ``df`` as the session view ``name`` and run ``query`` over it.

    The view stores the plan, not the rows; Catalyst optimises the SQL and the view together.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
