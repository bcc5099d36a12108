"""Loading delimited text with inferred types. The exports are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from tessera.plans import loading
from tessera.sources.delimited import csv_scan, tsv_scan

ROWS = [["id", "big", "price", "day", "at", "ok", "name", "none", "mixed"],
        ["1", "12345678901", "2.50", "2024-01-31", "2024-01-31T10:00:00Z", "true", " Ann, B. ", "", "1"],
        ["007", "-5", "3", "2024-02-01", "2024-01-31 10:00", "FALSE", 'say ""hi""', "", "x"],
        ["7", "", "1e3", "", "", "", "", "", ""]]
REPORT = [("id", "int", 3, 2), ("big", "bigint", 2, 2), ("price", "double", 3, 3), ("day", "date", 2, 2), ("at", "timestamp", 2, 1),
          ("ok", "boolean", 2, 2), ("name", "string", 2, 2), ("none", "string", 0, 0), ("mixed", "string", 2, 2)]


@pytest.mark.parametrize("sep,load", [("\t", loading.catalogue_text_load), (",", loading.ratings_text_load)])
@pytest.mark.parametrize("broken", [False, True])
def test_text_is_loaded_with_the_types_its_values_have(spark, scratch, sep, load, broken):
    rows = [*ROWS, ["7", "", "", "", "", "", "two\nlines" if broken else "one line", "", ""]]
    with open(f"{scratch}/export.csv", "w") as file:
        file.write("\n".join(sep.join(f'"{v}"' if set(v) & set('",\n') else v for v in row) for row in rows))
    assert loading.breaks_lines(spark, scratch) == broken
    want = [(k, *column) for k, column in enumerate(REPORT, 1)]
    want[0] = (1, "id", "int", 4, 2)
    want[6] = (7, "name", "string", 3, 3)
    assert [tuple(r) for r in load(spark, scratch).collect()] == want


def test_many_tasks_read_a_large_file_without_broken_lines(spark, scratch):
    with open(f"{scratch}/export.csv", "w") as file:
        file.write("a,b\n" + "1,x\n" * 200_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        text = csv_scan(spark, scratch, multiLine=loading.breaks_lines(spark, scratch), **loading.TEXT_OPTIONS)
        assert text.rdd.getNumPartitions() > 4 and text.count() == 200_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("sep,scan", [("\t", tsv_scan), (",", csv_scan)])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_many_tasks_read_a_large_file_with_broken_lines(spark, scratch, sep, scan, end):
    values = ["x", "two\nlines", 'a "quoted"\n\n"word"', "", f'{sep}\n"{sep}', '5" wide', " \r\n ", '"', "\n" * 40]
    rows = [(str(k), values[k * k % 11 % 9], values[k % 9]) for k in range(600)]

    def quoted(value):
        return '"' + value.replace('"', '""') + '"' if set(value) & set("\r\n" + sep) or value[:1] == '"' else value

    with open(f"{scratch}/export.csv", "w", newline="") as file:
        file.write(end.join(sep.join(map(quoted, row)) for row in [("id", "a", "c"), *rows]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        text = scan(spark, scratch, across_lines=True, **loading.TEXT_OPTIONS)
        found = text.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert text.columns == ["id", "a", "c"]
    assert sorted(tuple(r)[:3] for r in found) == sorted((k, a or None, c or None) for k, a, c in rows)
    assert len({r.task for r in found}) > 4
