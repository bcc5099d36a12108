"""Raw drop files: headed delimited text with dirty lines, typed into a table plus a quarantine.

Two kinds arrive:

* catalogue files, tab-separated whatever their extension; double quotes are ordinary text;
* ratings files, comma-separated, where a field wholly enclosed in double quotes may hold
  commas and a doubled quote stands for one quote.

Line 1 of each file is its header (a leading byte-order mark is ignored) and decides which field
feeds which column. Every other line loses one trailing carriage return; lines then empty are
blank and skipped. A line is good when it has exactly as many fields as the kind expects and
its numeric fields are empty or well formed; empty fields become null and all other text is
kept exactly. Everything else goes to the quarantine with a reason.

All parsing is built-in Spark expressions over a DataFrame of lines
``(source_file, line_no, line, header)``, so the same classification serves files read from a
folder (batch or stream) and lines already stored in a table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.layout import kept
from tessera.session import checkpoint_root

CATALOGUE = "catalogue"
RATINGS = "ratings"

# Header name -> (output column, type) for each kind, in output order.
CATALOGUE_FIELDS = (
    ("code", "code", "string"), ("product_name", "product_name", "string"), ("brands", "brands", "string"),
    ("caffeine_100g", "caffeine_100g", "double"), ("created_t", "created_t", "bigint"),
    ("energy_100g", "energy_100g", "double"), ("nutrition_grade", "nutrition_grade", "string"),
)
RATINGS_FIELDS = (
    ("id", "player_id", "bigint"), ("name", "name", "string"), ("age", "age", "int"),
    ("photo", "photo", "string"), ("nationality", "nationality", "string"), ("overall", "overall", "int"),
    ("club", "club", "string"), ("value", "value", "string"),
)

_DECIMAL = r"^(?=.*[0-9])[0-9]*\.?[0-9]*\z"
_INTEGER = r"^[+-]?[0-9]+\z"
# Each comma-separated field after its comma: wholly quoted (doubled quotes inside), or up to the
# next comma, where a quote is ordinary text. Possessive, so long fields need no backtracking.
_CSV_FIELD = r',("(?:[^"]|"")*+"(?=,|\z)|[^,]*+)'
_CSV_QUOTED = r'^"(?:[^"]|"")*+"\z'

QUARANTINE_COLUMNS = ("source_file", "line_no", "line", "reason")
QUARANTINE_SCHEMA = "source_file string, line_no bigint, line string, reason string"


def kind_of(file_name: Column) -> Column:
    """'catalogue' or 'ratings' from the drop path; null for anything else."""
    return (F.when(file_name.startswith("drops/catalogue/"), F.lit(CATALOGUE))
             .when(file_name.startswith("drops/ratings/"), F.lit(RATINGS)))


def chop_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def _header_names(header: Column, sep: str, lower: bool) -> Column:
    text = F.regexp_replace(chop_cr(header), "^\\x{FEFF}", "")
    names = csv_fields(text) if sep == "," else F.split(text, sep, -1)
    return F.transform(names, F.lower) if lower else names


def csv_fields(line: Column) -> Column:
    """Fields of a comma-separated line; only wholly quoted ones lose their quotes."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1), _unquote)


def _unquote(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.char_length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(_CSV_QUOTED), inner).otherwise(field)


def _typed(raw: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, is well formed) for one raw field; empty text is null and well formed."""
    value = F.when(raw != "", raw)
    if type_name == "string":
        return value, F.lit(True)
    pattern = _DECIMAL if type_name == "double" else _INTEGER
    cast = value.try_cast(type_name)
    ok = value.isNull() | (value.rlike(pattern) & cast.isNotNull())
    return cast, ok


def classify(lines: DataFrame, kind: str, carry: tuple[str, ...] = (), when: Column | None = None,
             prefix: str = "") -> DataFrame:
    """Type every data line of one kind.

    Input columns: source_file, line_no, line, header. Output: source_file, line_no, line, the
    ``carry`` columns, status ('good', 'bad' or 'blank'), reason, then the kind's typed columns
    (null unless good); status, reason and typed columns get ``prefix``. With ``when``, only
    lines where it holds are parsed (the others get null status), so several kinds can be
    classified in one pass over mixed lines.

    The work is staged in successive projections (split once, locate fields once, type once)
    so that no regular expression is evaluated more than once per line.
    """
    spec = CATALOGUE_FIELDS if kind == CATALOGUE else RATINGS_FIELDS
    sep = "\t" if kind == CATALOGUE else ","
    keep = [F.col("source_file"), F.col("line_no"), F.col("line"), *[F.col(c) for c in carry]]
    text = chop_cr(F.col("line"))
    if when is not None:
        text = F.when(when, text)
    if kind == CATALOGUE:
        fields = F.split(F.col("_text"), "\t", -1)
    else:
        fields = csv_fields(F.col("_text"))
    header = F.col("header") if when is None else F.when(when, F.col("header"))
    split = (lines.select(*keep, text.alias("_text"), _header_names(header, sep, lower=(kind == RATINGS)).alias("_names"))
                  .select(*keep, "_text", "_names", fields.alias("_fields")))
    positions = [F.array_position(F.col("_names"), h).cast("int").alias(f"_pos_{out}") for h, out, _ in spec]
    located = split.select(*keep, "_text", "_fields", *positions)
    raws = [F.when(F.col(f"_pos_{out}") > 0,
                   F.try_element_at(F.col("_fields"), F.greatest(F.col(f"_pos_{out}"), F.lit(1))))
            .alias(f"_raw_{out}") for _, out, _ in spec]
    header_ok = F.lit(True)
    for _, out, _ in spec:
        header_ok = header_ok & (F.col(f"_pos_{out}") > 0)
    shaped = F.size(F.col("_fields")) == len(spec)
    raw = located.select(*keep, "_text", header_ok.alias("_header_ok"), shaped.alias("_shaped"), *raws)
    typed, bad = [], []
    for _, out, type_name in spec:
        value, ok = _typed(F.col(f"_raw_{out}"), type_name)
        typed.append(value.alias(out))
        if type_name != "string":
            bad.append(F.when(~ok, F.lit(out)))
    checked = raw.select(*keep, "_text", "_header_ok", "_shaped", *typed,
                         F.array_compact(F.array(*bad)).alias("_bad"))
    reason = (F.when(F.col("_text") == "", F.lit(None))
               .when(~F.col("_header_ok"), F.lit("header lacks expected columns"))
               .when(~F.col("_shaped"), F.lit(f"expected {len(spec)} fields"))
               .when(F.size("_bad") > 0, F.concat(F.lit("not a number: "), F.array_join("_bad", ","))))
    staged = checked.select(*keep, *[F.col(out) for _, out, _ in spec], "_text", reason.alias("_reason"))
    status = (F.when(F.col("_text").isNull(), F.lit(None))
               .when(F.col("_text") == "", F.lit("blank"))
               .when(F.col("_reason").isNull(), F.lit("good")).otherwise(F.lit("bad")))
    good = status == "good"
    return staged.select(*keep, status.alias(f"{prefix}status"), F.col("_reason").alias(f"{prefix}reason"),
                         *[F.when(good, F.col(out)).alias(f"{prefix}{out}") for _, out, _ in spec])


def typed_columns(kind: str) -> list[str]:
    spec = CATALOGUE_FIELDS if kind == CATALOGUE else RATINGS_FIELDS
    return ["source_file", "line_no", *[o for _, o, _ in spec]]


def typed_schema(kind: str) -> str:
    """DDL schema of the typed table of ``kind``."""
    spec = CATALOGUE_FIELDS if kind == CATALOGUE else RATINGS_FIELDS
    return ", ".join(["source_file string", "line_no bigint", *[f"{o} {t}" for _, o, t in spec]])


def good_rows(classified: DataFrame, kind: str) -> DataFrame:
    return classified.where(F.col("status") == "good").select(*typed_columns(kind))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "bad").select(*QUARANTINE_COLUMNS)


# ---------------------------------------------------------------- files to lines

def _relative(path: Column, root: str) -> Column:
    """File path relative to ``root`` (scheme and authority ignored)."""
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/")) + "/"
    return F.substring_index(path, root_path, -1)


def text_lines(spark: SparkSession, path: str):
    """A reader of raw lines split only at '\\n' (a carriage return stays part of its line).

    Files are split into blocks like any splittable text, so a large file is read by many tasks.
    """
    return (spark.read.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
            .load(path))


def number_lines(raw: DataFrame, root: str) -> DataFrame:
    """Give every raw line its 1-based number within its file, without reading a file in one task.

    ``raw`` has ``value`` and ``_metadata``. Inside a task, lines of one file block are read in
    order, so their ``monotonically_increasing_id`` values are consecutive; a line's number is its
    offset from the block's first line plus the lines of the file's earlier blocks. How files are cut
    into blocks can change from one scan to the next, as when executors come and go, so the tagged
    lines are checkpointed: counting and numbering see the same blocks. The per-block table has one
    row per block.
    """
    tagged = raw.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_mid"))
    checkpoint_root(raw.sparkSession)
    tagged = tagged.checkpoint()
    blocks = tagged.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(F.col("_file").alias("_bfile"), F.col("_block").alias("_bblock"),
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_base"))
    joined = tagged.join(blocks, (F.col("_file") == F.col("_bfile")) & (F.col("_block") == F.col("_bblock")))
    return joined.select(_relative(F.col("_file"), root).alias("source_file"),
                         (F.col("_mid") + F.col("_base") + 1).cast("long").alias("line_no"), "line")


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's first line as ``header`` (one row per file on the right side)."""
    headers = lines.where(F.col("line_no") == 1).select(F.col("source_file").alias("_hfile"),
                                                        F.col("line").alias("header"))
    joined = lines.join(headers, F.col("source_file") == F.col("_hfile"), "left")
    return joined.select("source_file", "line_no", "line", "header")


def read_drop_files(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Every drop file of ``kind`` under ``root/drops/<kind>/``, as numbered lines with headers."""
    raw = text_lines(spark, f"{root.rstrip('/')}/drops/{kind}").select("value", "_metadata")
    return with_headers(number_lines(raw, root))


def lines_of_table(feed_lines: DataFrame) -> DataFrame:
    """Stored lines (file_name, line_no, line, received_at) with each file's header attached."""
    lines = feed_lines.select(F.col("file_name").alias("source_file"), "line_no", "line", "received_at")
    headers = lines.where(F.col("line_no") == 1).select(F.col("source_file").alias("_hf"), F.col("line").alias("header"))
    return lines.join(headers, lines["source_file"] == headers["_hf"], "left").drop("_hf")


def write_typed_and_quarantine(numbered: DataFrame, kind: str, typed_dir: str, quarantine_dir: str) -> None:
    """Classify numbered lines (source_file, line_no, line) and write both tables (overwrite).

    The numbered lines are kept once, so attaching headers does not number the files again, and
    the classified lines are kept once for the two writes.
    """
    with kept(numbered) as lines:
        classified = classify(with_headers(lines).where(F.col("line_no") > 1), kind)
        with kept(classified) as rows:
            good_rows(rows, kind).write.mode("overwrite").parquet(typed_dir)
            quarantine_rows(rows).write.mode("overwrite").parquet(quarantine_dir)


def ingest_drops(spark: SparkSession, root: str, kind: str, out_dir: str) -> DataFrame:
    """Batch ingest: type every drop file of ``kind`` under ``root`` into ``out_dir/typed`` and
    ``out_dir/quarantine`` (Parquet, replacing earlier output); return the typed table."""
    raw = text_lines(spark, f"{root.rstrip('/')}/drops/{kind}").select("value", "_metadata")
    write_typed_and_quarantine(number_lines(raw, root), kind, f"{out_dir}/typed", f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/typed")
