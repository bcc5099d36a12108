"""Row selection: thresholds and comparisons with table-wide aggregates.

The table-wide value is an uncorrelated scalar subquery (``DataFrame.scalar()``): Spark runs
it once as its own job and inlines the value into the filter, so the outer scan keeps its
pushed-down predicates and needs no join or shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col_


def filter_greater(df: DataFrame, c: str | Column, threshold) -> DataFrame:
    """Rows strictly above ``threshold``; null never passes. Serves float and integer columns."""
    return df.where(col_(c) > F.lit(threshold))


def table_scalar(df: DataFrame, agg: Column) -> Column:
    """One aggregate over the whole table, usable as a value in another expression."""
    return df.agg(agg).scalar()


def rows_at_min(df: DataFrame, c: str | Column) -> DataFrame:
    """Every row equal to the table minimum, ties included (empty if all values are null)."""
    return df.where(col_(c) == table_scalar(df, F.min(col_(c))))


def rows_at_max(df: DataFrame, c: str | Column, limit: int | None = None,
                order_by: list | None = None) -> DataFrame:
    """Rows equal to the table maximum; with ``limit``, at most that many (not a top-k)."""
    out = df.where(col_(c) == table_scalar(df, F.max(col_(c))))
    if order_by:
        out = out.orderBy(*order_by)
    if limit is not None:
        out = out.limit(limit)
    return out


def rows_above_avg(df: DataFrame, c: str | Column) -> DataFrame:
    """Rows strictly above the table mean (nulls skipped in the mean, never passing)."""
    return df.where(col_(c) > table_scalar(df, F.avg(col_(c))))
