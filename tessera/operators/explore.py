"""Exploration outputs as tables: schema with value counts, and a bounded display preview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import display_cut
from tessera.operators.ranking import top_k


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, column_name, data_type, non_null.

    All non-null counts come from a single aggregate pass; the result is turned into rows
    with ``inline`` over a literal array of structs, so nothing is collected to the driver.
    """
    counts = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)])
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_c{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ])
    return counts.select(F.inline(rows))


def preview(df: DataFrame, order: list[Column], n: int = 20, width: int = 20,
            columns: list[str] | None = None, pos: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered, with text longer than ``width`` cut."""
    head = top_k(df, order, n, pos)
    cols = columns or [c for c in df.columns]
    out = [F.col(pos).cast("int").alias(pos)]
    for c in cols:
        field = df.schema[c]
        out.append(display_cut(c, width).alias(c) if isinstance(field.dataType, T.StringType) else F.col(c))
    return head.select(*out)
