"""Every stage of the corpus pipeline on rows that are odd in some way, and on none."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import dataset

#: Made up for these tests: nulls, texts without words or letters, repeated texts and rows, and a very long text.
TEXTS = [None, "", "½ ②", "the same words here and there", "the same words here and there", "some other words of the day", "long " * 50_000]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_a_stage_keeps_whole_rows(spark, name, stage):
    rows = [(k, text, "en", 1, 2) for k, text in enumerate(TEXTS)] + [(5, TEXTS[5], "en", 1, 2), (None, "no identifier for this one", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, size int, row int")
    kept = stage(spark, docs, dataset("odd"))
    assert kept.columns[:5] == docs.columns
    got = Counter(tuple(r)[:5] for r in kept.collect())
    assert set(got) <= set(rows)
    if name == "language":
        assert got == Counter(r for r in rows if r[1] and r[1] != "½ ②")
    elif name == "near duplicates":
        assert got == Counter([rows[0], rows[2], rows[3], rows[5], rows[6], rows[8]])
    elif name in ("benchmark leaks", "shards"):
        assert got == Counter(rows)
    assert stage(spark, docs.where(F.lit(False)), dataset("odd")).count() == 0
