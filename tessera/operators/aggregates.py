"""Grouped and global aggregates. Every one here is algebraic, so Spark combines partial
results map-side and shuffles one row per group and partition, whatever the skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import col_


def group_avg(df: DataFrame, keys, c: str | Column, out: str = "moyenne") -> DataFrame:
    """Mean of ``c`` per group; null keys form one group, null values are skipped."""
    keys = [keys] if isinstance(keys, (str, Column)) else list(keys)
    return df.groupBy(*keys).agg(F.avg(col_(c)).alias(out))


def group_distinct(df: DataFrame, cols, order_by=None) -> DataFrame:
    """Distinct combinations of ``cols`` (a GROUP BY with no aggregate), optionally sorted."""
    out = df.select(*cols).distinct()
    return out.orderBy(*order_by) if order_by else out


def summary(df: DataFrame, c: str | Column, prefix: str) -> DataFrame:
    """The five basic aggregates in one pass: row count, value count, sum, mean, min, max."""
    c = col_(c)
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(c).alias(f"n_{prefix}"),
        F.sum(c).alias(f"sum_{prefix}"),
        F.avg(c).alias(f"avg_{prefix}"),
        F.min(c).alias(f"min_{prefix}"),
        F.max(c).alias(f"max_{prefix}"),
    )


def agg_min(df: DataFrame, c, by=(), out: str | None = None) -> DataFrame:
    return _agg(df, F.min(col_(c)), by, out)


def agg_max(df: DataFrame, c, by=(), out: str | None = None) -> DataFrame:
    return _agg(df, F.max(col_(c)), by, out)


def agg_avg(df: DataFrame, c, by=(), out: str | None = None) -> DataFrame:
    return _agg(df, F.avg(col_(c)), by, out)


def agg_sum(df: DataFrame, c, by=(), out: str | None = None) -> DataFrame:
    return _agg(df, F.sum(col_(c)), by, out)


def agg_count(df: DataFrame, c="*", by=(), out: str | None = None) -> DataFrame:
    """Row count for ``'*'``, else count of non-null values."""
    expr = F.count(F.lit(1)) if c == "*" else F.count(col_(c))
    return _agg(df, expr, by, out)


def _agg(df: DataFrame, expr: Column, by, out: str | None) -> DataFrame:
    expr = expr.alias(out) if out else expr
    return df.groupBy(*by).agg(expr) if by else df.agg(expr)
