"""Ingredient texts as trees: what a product contains, how much of it, and what that is made of."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import products as read_products

_PARENTHESIS = re.compile(r"[()]")
_SPACES = re.compile(r"\s+", re.ASCII)
_TOKEN = re.compile(r"[(),]|[^(),]+")
_PERCENT = re.compile(r"\s*([0-9]+(?:[.,][0-9]+)?)\s*%\s*", re.ASCII)
#: After a comma: the rest of a share such as "12,5 %", up to the end of its part.
_DECIMALS = re.compile(r"[0-9]+\s*%\s*[,)]", re.ASCII)


class _Ingredient:
    """An ingredient while it is read: its text outside parentheses, and the parts listed inside."""

    def __init__(self):
        self.pieces, self.parts, self.percent = [], [], None

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    def name(self) -> str:
        return _SPACES.sub(" ", self.text).strip(" ").lower()

    def add(self, part: _Ingredient) -> None:
        share = None if part.parts else _PERCENT.fullmatch(part.text)
        if share is None:
            self.parts.append(part)
        elif self.percent is None:
            self.percent = float(share[1].replace(",", "."))


def ingredient_paths(text: str) -> list[tuple[str, str, float | None]]:
    """Path, name and percentage of each ingredient and part, in the order of the text.

    ``2.1`` is the first part of the second ingredient. A parenthesis without its partner is a character
    like any other. Ingredients without a name are left out with their parts. The text is read once,
    however deep its parentheses are nested.
    """
    paired, opened = set(), []
    for sign in _PARENTHESIS.finditer(text):
        if sign[0] == "(":
            opened.append(sign.start())
        elif opened:
            paired |= {opened.pop(), sign.start()}

    top = _Ingredient()
    above, now = [top], _Ingredient()  # ``above`` are the ingredients whose parentheses are open
    for token in _TOKEN.finditer(text):
        sign = token[0]
        if sign == "(" and token.start() in paired:
            above.append(now)
            now = _Ingredient()
        elif sign == ")" and token.start() in paired:
            now, part = above.pop(), now
            now.add(part)
        elif sign == "," and not (len(above) > 1 and now.text.strip().isdecimal() and _DECIMALS.match(text, token.end())):
            above[-1].parts.append(now) if len(above) == 1 else above[-1].add(now)
            now = _Ingredient()
        else:
            now.pieces.append(sign)
    top.parts.append(now)

    found, waiting = [], [("", iter(top.parts), 0)]
    while waiting:
        prefix, parts, number = waiting.pop()
        for part in parts:
            if name := part.name():
                number += 1
                found.append((f"{prefix}{number}", name, part.percent))
                waiting += [(prefix, parts, number), (f"{prefix}{number}.", iter(part.parts), 0)]
                break
    return found


def ingredient_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per ingredient and part of every catalogue record with an ingredient text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):  # a text can have very many parts
                codes, edited, texts = batch.slice(start, 1000).columns
                found = [(row, *one) for row, text in enumerate(texts.to_pylist()) for one in ingredient_paths(text)]
                rows, *read_columns = zip(*found) if found else ((),) * 4
                rows = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays([codes.take(rows), edited.take(rows), *map(pa.array, read_columns, schema.types[2:])],
                                                 schema=schema)

    schema = pa.schema([("code", pa.string()), ("last_modified_t", pa.int64()), ("path", pa.string()), ("ingredient", pa.string()),
                        ("percent", pa.float64())])
    texts = read_products(spark, base_dir).select("code", "last_modified_t", "ingredients_text").where("ingredients_text is not null")
    return texts.mapInArrow(read, "code string, last_modified_t bigint, path string, ingredient string, percent double")
