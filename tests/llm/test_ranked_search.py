"""Ranked search against scoring every document. All texts are made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, best):
    counts = [(d, Counter(terms(t))) for d, t in docs if terms(t)]
    total, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in set(items):
        scores = []
        for doc, own in counts:
            m = 10 + 90 * own.total() * total // length
            scores.append((-sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (1_000_000_000 * own[t] // (1000 * own[t] + 8 * m))
                                for t in set(terms(text)) if own[t]), doc is None, doc))
        found |= {(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = [f"w{k}" for k in range(60)] + ["É", "日本", "x1"]
    weights = [1 / (k + 1) for k in range(len(words))]
    made = [" ".join(rng.choices(words, weights, k=rng.randint(1, 80))) for _ in range(400)]
    return made + made[:30] + made[:1] * 40 + [None, "", "?!", "W1,w2;W3 é É", "w1 " * 50_000]


@pytest.mark.parametrize("terms_at_once", [1000, 20])
def test_search_matches_scoring_every_document(spark, texts, terms_at_once):
    docs = [*enumerate(texts, 1 << 60), (None, texts[3]), (5, texts[4]), (5, texts[4])]
    items = [(k, texts[k * 7]) for k in range(12)] + [(1, texts[7]), (None, "w5 w6 É"), (50, None), (51, "never seen"), (52, "w1 w1 W1"), (53, "w2"), (53, "w3")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    got = ranked_search.search(table, wanted, terms_at_once=terms_at_once).collect()
    assert Counter(map(tuple, got)) == Counter(plain_search(docs, items, 10))


def test_reading_stops_early_once_the_bar_is_out_of_reach():
    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, part):
            if isinstance(part, slice):
                Counted.read += len(range(*part.indices(len(self))))
            return super().__getitem__(part)

    docs, impacts = np.arange(10_000), np.arange(10_000, 0, -1).view(Counted)
    found, scores = ranked_search._best_of_batch([(docs, impacts)], 10_000, 10, 9_995)
    assert found.tolist() == list(range(6)) and scores.tolist() == list(range(10_000, 9_994, -1))
    assert Counted.read < 200


@pytest.mark.parametrize("step", [1, 3, 64])
def test_any_step_leaves_the_best_with_their_final_scores(monkeypatch, step):
    monkeypatch.setattr(ranked_search, "FIRST_STEP", step)
    rng = np.random.default_rng(step)
    for _ in range(50):
        n, want, lists = 60, np.zeros(60, np.int64), []
        for _ in range(rng.integers(1, 8)):
            docs = rng.permutation(n)[:rng.integers(1, n)]
            impacts = np.sort(rng.integers(0, 9, len(docs)))[::-1]  # few values, so many ties
            want[docs] += impacts
            lists.append((docs, impacts))
        found, scores = ranked_search._best_of_batch(lists, n, 5, 1)
        assert set(np.flatnonzero(want >= max(1, np.sort(want)[-5]))) <= set(found) and (want[found] == scores).all()


def test_empty_tables_find_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(docs.where("false"), items).count() == 0
    assert ranked_search.search(docs, items.where("false")).count() == 0
