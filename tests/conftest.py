"""Shared fixtures: one local Spark session, dataset folders, and result comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
VIEWS = ("products", "players", "feed_lines", "countries")


def dataset(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("tessera-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for v in VIEWS:
        path = os.path.join(base_dir, f"{v}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, v)
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
        return (2, v.isoformat())
    if hasattr(v, "as_integer_ratio") or type(v).__name__ == "Decimal":
        return (1, float(f"{float(v):.9g}"))
    return (3, str(v))


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


#: Types that SQL statements give for each Spark type; sums of integers are wider there.
TYPES = {"string": {"VARCHAR"}, "int": {"INTEGER"}, "bigint": {"BIGINT", "HUGEINT"}, "double": {"DOUBLE"}, "date": {"DATE"},
         "boolean": {"BOOLEAN"}, "timestamp": {"TIMESTAMP WITH TIME ZONE", "TIMESTAMP"}, "array<string>": {"VARCHAR[]"}}


def assert_same(df, con, sql, ordered=False):
    """The same columns, by name, order and type, and the same rows."""
    stated = con.sql(sql)
    assert df.columns == stated.columns
    loose = [(c, got, str(want)) for (c, got), want in zip(df.dtypes, stated.types) if str(want) not in TYPES[got]]
    assert not loose, loose
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if not ordered:
        got, want = sorted(got), sorted(want)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
