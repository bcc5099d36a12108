"""Scalar column expressions shared by the catalogue and ratings jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label rules of the catalogue report: exact, case-sensitive brand -> label; first match wins.
BRAND_LABELS = (("Chocolate", "Premium"), ("Javvy", "Second"))
BRAND_LABEL_DEFAULT = "Autre"

_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c: str | Column) -> Column:
    """Remove outer white space of every kind (``trim`` only removes blanks)."""
    return F.regexp_replace(col_(c), _OUTER_SPACE, "")


def code_number(code: str | Column = "code") -> Column:
    """Numeric value of a barcode text: digits only after stripping, as a double; else null."""
    stripped = strip_outer(code)
    return F.when(stripped.rlike(r"^[0-9]+$"), stripped.cast("double"))


def categorize(c: str | Column, mapping=BRAND_LABELS, default: str | None = BRAND_LABEL_DEFAULT) -> Column:
    """Label by exact equality, first matching rule wins; everything else (null too) gets ``default``."""
    c = col_(c)
    rules = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    if not rules:
        return F.lit(default)
    expr = F.when(c == F.lit(rules[0][0]), F.lit(rules[0][1]))
    for value, label in rules[1:]:
        expr = expr.when(c == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(default))


def brand_category(brands: str | Column = "brands") -> Column:
    return categorize(brands, BRAND_LABELS, BRAND_LABEL_DEFAULT)


def run_date(as_of: _dt.date | str | None = None) -> Column:
    """The run date: ``as_of`` if given, else today in the session time zone.

    ``current_date()`` is folded to one literal per query, so every row of a run agrees.
    """
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def numeric(c: str | Column) -> Column:
    """A number from a column that may hold text: bad text becomes null instead of failing."""
    return col_(c).try_cast("double")


def display_cut(c: str | Column, width: int = 20) -> Column:
    """Text longer than ``width`` code points becomes its first ``width - 3`` plus '...'."""
    c = col_(c)
    return F.when(F.char_length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def split_pieces(c: str | Column, sep: str = ",") -> Column:
    """Comma-list text to an array of distinct trimmed, non-empty pieces (null stays null)."""
    pieces = F.transform(F.split(col_(c), sep), lambda p: strip_outer(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def brand_key(c: str | Column) -> Column:
    """Spelling-insensitive brand key: outer space removed, inner runs made one space, case folded."""
    return case_folded(F.regexp_replace(strip_outer(c), r"(?U)\s+", " "))


# Characters that Unicode folds to something other than their lower case, such as the German sharp s.
_FOLDED = {c: c.casefold() for c in map(chr, range(0x110000)) if not 0xD800 <= ord(c) < 0xE000 and c.casefold() != c.lower()}


def case_folded(text: Column) -> Column:
    """Unicode case folding: texts that differ in case only become equal."""
    special = F.create_map(*[F.lit(x) for pair in _FOLDED.items() for x in pair])
    each = F.transform(F.split(text, ""), lambda c: F.coalesce(F.try_element_at(special, c), F.lower(c)))
    return F.when(text.rlike(r"^\p{ASCII}*\z"), F.lower(text)).otherwise(F.array_join(each, ""))
