"""Property tests: the distributed operators against plain-Python versions on generated rows."""

import csv

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators import ranking
from tessera.sources import drops
from tests.plain_drop_reading import classify

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-3, 3))),
                min_size=0, max_size=40)


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5))
def test_global_row_number_is_a_sorted_permutation(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int")
    order = [F.col("v").asc_nulls_first(), F.col("g").asc_nulls_first()]
    got = ranking.global_row_number(df, order, "rn", parts).orderBy("rn").collect()
    assert [r["rn"] for r in got] == list(range(1, len(rows) + 1))
    key = lambda t: (t[1] is not None, t[1] or 0, t[0] is not None, t[0] or "")
    assert [(r["g"], r["v"]) for r in got] == sorted(rows, key=key)


@SETTINGS
@given(rows=ROWS, few=st.booleans(), descending=st.booleans())
def test_dense_rank_matches_plain_python(spark, rows, few, descending):
    df = spark.createDataFrame(rows, "g string, v int")
    ranked = ranking.dense_rank_within(df, ["g"], F.col("v"), "r", descending=descending,
                                       few_values=few, num_partitions=3)
    got = sorted((r["g"] or "", r["v"] if r["v"] is not None else -99, r["r"]) for r in ranked.collect())
    want = []
    for g, v in rows:
        values = {x for h, x in rows if h == g}
        if descending:
            ordered = sorted((x for x in values if x is not None), reverse=True) + ([None] if None in values else [])
        else:
            ordered = ([None] if None in values else []) + sorted(x for x in values if x is not None)
        want.append((g or "", v if v is not None else -99, ordered.index(v) + 1))
    assert got == sorted(want)


FIELD = st.text(alphabet='ab ,"x1', max_size=6)


@SETTINGS
@given(fields=st.lists(FIELD, min_size=1, max_size=10))
def test_quoted_csv_lines_classify_like_plain_python(spark, fields):
    # Made-up ratings lines written by Python's csv writer, so quoting is always well formed.
    header = "ID,Name,Age,Photo,Nationality,Overall,Club,Value"
    buf = []
    csv.writer(_Sink(buf), lineterminator="").writerow(fields)
    line = buf[0]
    df = spark.createDataFrame([("drops/ratings/f.csv", 2, line, header)],
                               "source_file string, line_no long, line string, header string")
    got = drops.classify(df, drops.RATINGS).first()
    status, typed = classify("ratings", header, line)
    assert got["status"] == status
    if status == "good":
        for col, value in typed.items():
            assert got[col] == value, col


class _Sink:
    def __init__(self, out):
        self.out = out

    def write(self, text):
        self.out.append(text)
