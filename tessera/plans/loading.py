"""Loading raw exports: headed, delimited text with column types inferred from all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.delimited import csv_scan, tsv_scan

#: Types from the narrowest on, each with what its values look like. Text fits any column.
VALUE_FORMS = {
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "timestamp": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?\z",
    "boolean": r"(?i)^(true|false)\z",
}
#: Every value is text at first, with a quote doubled inside quotes.
TEXT_OPTIONS = {"inferSchema": "false", "escape": '"'}


def breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether values may hold line breaks: then some line has an odd number of quotes.

    The records of such an export are put together from their lines; all others have one record a line.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def infer_types(text: DataFrame) -> dict[str, str]:
    """The narrowest type that fits every value of each text column, from one scan."""

    def misfits(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        return F.count(F.when(value.isNotNull() & ~(value.rlike(VALUE_FORMS[kind]) & value.try_cast(kind).isNotNull()), 1))

    checks = [(name, kind) for name in text.columns for kind in VALUE_FORMS]
    found = text.agg(*[F.count(F.col(f"`{name}`")) for name in text.columns], *[misfits(*check) for check in checks]).first()
    filled = dict(zip(text.columns, found))
    fits = {check for check, wrong in zip(checks, found[len(text.columns):]) if not wrong}
    return {name: next((kind for kind in VALUE_FORMS if filled[name] and (name, kind) in fits), "string") for name in text.columns}


def typed(text: DataFrame) -> DataFrame:
    return text.select([F.col(f"`{name}`").cast(kind).alias(name) for name, kind in infer_types(text).items()])


def load_report(df: DataFrame) -> DataFrame:
    """Per column: position, name, type, rows with a value and distinct values."""
    facts = [F.struct(F.lit(at).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                      F.count(F.col(f"`{name}`")).alias("non_null"), F.countDistinct(F.col(f"`{name}`")).alias("n_distinct"))
             for at, (name, kind) in enumerate(df.dtypes, 1)]
    return df.agg(F.array(*facts).alias("facts")).select(F.inline("facts"))


def catalogue_text_load(spark: SparkSession, path: str) -> DataFrame:
    """What a tab-separated catalogue export holds, whatever its file names end in."""
    return load_report(typed(tsv_scan(spark, path, across_lines=breaks_lines(spark, path), **TEXT_OPTIONS)))


def ratings_text_load(spark: SparkSession, path: str) -> DataFrame:
    """What a comma-separated export of player ratings holds."""
    return load_report(typed(csv_scan(spark, path, across_lines=breaks_lines(spark, path), **TEXT_OPTIONS)))
