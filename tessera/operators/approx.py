"""Approximate aggregates with stated error bounds, all single-pass and mergeable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, c: str, rsd: float = 0.01, out: str = "n_est") -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (relative standard deviation ``rsd``)."""
    return df.agg(F.approx_count_distinct(c, rsd).cast("double").alias(out))


def approx_percentiles(df: DataFrame, value: Column, fractions: list[float], names: list[str],
                       by: list[str] | None = None, accuracy: int = 10_000,
                       n_out: str = "n") -> DataFrame:
    """Exact count plus approximate percentiles (Greenwald-Khanna, rank error 1/accuracy).

    Each percentile is a value present in the input. Groups with no value are dropped.
    """
    pct = F.percentile_approx(value, fractions, accuracy).alias("_p")
    aggs = [F.count(value).alias(n_out), pct]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    cols = [F.col(b) for b in (by or [])] + [F.col(n_out)]
    cols += [F.col("_p")[i].alias(name) for i, name in enumerate(names)]
    out = grouped.select(*cols)
    return out.where(F.col(n_out) > 0) if by else out


def heavy_hitters(df: DataFrame, c: str, share: float, out: str = "est_rows") -> DataFrame:
    """Values on at least ``share`` of the rows, with their row counts.

    Counts come from a map-side-combined group count, so they are exact; the total is a
    scalar subquery. Output size is at most 1/share rows.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).cast("double").alias(out))
    return counts.where(F.col(out) >= total * F.lit(share))
