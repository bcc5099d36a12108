"""Delimited text in and out.

``scan_delimited`` reads headed text with an explicit separator (a tab-separated file is often
named ``.csv``, so the separator never comes from the extension) and either infers types, which
costs an extra pass and may turn identifiers into numbers, or takes a schema.

``write_delimited`` / ``read_back`` form an exact round trip: quotes are escaped by doubling,
outer spaces are kept, null is written as ``\\N`` so it stays distinct from the empty string
(text that starts with a backslash gets another one in front, so it is never taken for null), and timestamps carry their UTC offset. Writing uses overwrite mode, so a rerun replaces the
earlier copy instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.sources.records import whole_records

NULL_TOKEN = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TOKEN,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def scan_delimited(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None,
                   header: bool = True, across_lines: bool = False, **options) -> DataFrame:
    """Read headed delimited text; types are inferred unless ``schema`` is given.

    With ``across_lines``, quoted values may hold line breaks, and many tasks still read a large file. Quotes inside
    quotes must be doubled (``escape='"'``).
    """
    if across_lines:
        options["multiLine"] = "true"
    reader = spark.read.option("header", str(header).lower()).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    table = reader.csv(path)
    if not across_lines:
        return table
    row = F.from_csv("record", table.schema.toDDL(), {**options, "sep": sep, "lineSep": "\n"})
    return whole_records(spark, path, sep, header).select(row.alias("row")).select("row.*")


def csv_scan(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return scan_delimited(spark, path, ",", schema, **options)


def tsv_scan(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    return scan_delimited(spark, path, "\t", schema, **options)


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "overwrite") -> None:
    """Write ``df`` as headed delimited text that ``read_back`` restores value for value."""
    marked = df.select([F.when(F.col(f"`{c}`").startswith("\\"), F.concat(F.lit("\\"), F.col(f"`{c}`")))
                        .otherwise(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes])
    writer = marked.write.mode(mode).option("sep", sep)
    for k, v in ROUND_TRIP_OPTIONS.items():
        writer = writer.option(k, v)
    writer = (writer.option("ignoreLeadingWhiteSpace", "false")
                    .option("ignoreTrailingWhiteSpace", "false")
                    .option("quoteAll", "false"))
    writer.csv(path)


def read_back(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read text written by ``write_delimited`` with the original schema.

    ``multiLine`` lets quoted values hold line breaks; each written part file is still read by
    its own task, so the read stays parallel.
    """
    reader = spark.read.schema(schema).option("sep", sep).option("multiLine", "true").option("mode", "FAILFAST")
    for k, v in ROUND_TRIP_OPTIONS.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    return df.select([F.regexp_replace(F.col(f"`{c}`"), r"^\\", "").alias(c) if kind == "string" else F.col(f"`{c}`")
                      for c, kind in df.dtypes])
