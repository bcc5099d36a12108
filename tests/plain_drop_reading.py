"""A plain-Python reading of drop files, line by line, to check the Spark parsing against."""

from __future__ import annotations

import csv
import re

CAT_HEADER = ["code", "product_name", "brands", "caffeine_100g", "created_t", "energy_100g", "nutrition_grade"]
RAT_HEADER = ["id", "name", "age", "photo", "nationality", "overall", "club", "value"]
DECIMAL = re.compile(r"(?=.*[0-9])[0-9]*\.?[0-9]*")
INTEGER = re.compile(r"[+-]?[0-9]+")
QUOTED_FIELD = re.compile(r'"((?:[^"]|"")*+)"(?=,|\Z)')


def _csv_fields(text: str):
    """Fields of a comma-separated line; a quote in a field that isn't wholly quoted is text."""
    pos, fields = 0, []
    while True:
        m = QUOTED_FIELD.match(text, pos)
        end = m.end() if m else (text + ",").index(",", pos)
        fields.append(m[1].replace('""', '"') if m else text[pos:end])
        if end == len(text):
            return fields
        pos = end + 1


def classify(kind: str, header: str, line: str):
    """('blank'|'good'|'bad', typed dict or None) for one data line."""
    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank", None
    h = header.lstrip("\ufeff")
    h = h[:-1] if h.endswith("\r") else h
    if kind == "catalogue":
        names = h.split("\t")
        fields = text.split("\t")
        spec = [("code", "code", str), ("product_name", "product_name", str), ("brands", "brands", str),
                ("caffeine_100g", "caffeine_100g", float), ("created_t", "created_t", int),
                ("energy_100g", "energy_100g", float), ("nutrition_grade", "nutrition_grade", str)]
        if len(fields) != 7:
            return "bad", None
    else:
        names = [n.lower() for n in next(csv.reader([h]))]
        fields = _csv_fields(text)
        spec = [("id", "player_id", int), ("name", "name", str), ("age", "age", int), ("photo", "photo", str),
                ("nationality", "nationality", str), ("overall", "overall", int), ("club", "club", str),
                ("value", "value", str)]
        if len(fields) != 8:
            return "bad", None
    out = {}
    for hname, col, typ in spec:
        raw = fields[names.index(hname)]
        if raw == "":
            out[col] = None
        elif typ is str:
            out[col] = raw
        elif typ is float:
            if not DECIMAL.fullmatch(raw):
                return "bad", None
            out[col] = float(raw)
        else:
            if not INTEGER.fullmatch(raw):
                return "bad", None
            out[col] = int(raw)
    return "good", out


def classify_files(rows):
    """rows: (file_name, line_no, line) -> list of (file_name, line_no, status, typed)."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, {})[n] = line
    result = []
    for f, lines in files.items():
        kind = "catalogue" if f.startswith("drops/catalogue/") else "ratings"
        header = lines[1]
        for n in sorted(lines):
            if n == 1:
                continue
            status, typed = classify(kind, header, lines[n])
            result.append((f, n, status, typed))
    return result
