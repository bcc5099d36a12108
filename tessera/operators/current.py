"""Exact de-duplication and "current version per key" selection.

The latest row per key is an aggregate (``max`` of a struct led by the version column), not a
window: Spark keeps one candidate per key and partition map-side, so a key with millions of
versions costs one row in the shuffle. The struct holds every column after the version, so
ties on the version are broken by the whole row and the choice does not depend on input order:
merging the same rows again, or in slices in any order, selects the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal."""
    return df.distinct()


def latest_per_key(df: DataFrame, keys: list[str], version: str) -> DataFrame:
    """Per key, the row with the greatest ``version`` (ties: the greatest whole row)."""
    rest = [c for c in df.columns if c not in keys and c != version]
    best = F.max(F.struct(F.col(version), *[F.col(c) for c in rest])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) for c in keys],
                         *[F.col(f"_best.{c}").alias(c) for c in [version, *rest]]).select(*df.columns)
