"""Training-data operators against plain readings of small tables made up for these tests."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm import (decontaminate, exact_dedup, importance, language, line_templates, mixing, sharding, simhash,
                         token_counts, toxicity)
from tessera.llm.common import blocks
from tests.conftest import assert_same, dataset

ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "same text here", "same text here", "SAME text here", "123 456 !!", "é" * 50_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeats, repeated rows, and columns named like the results."""
    rows = [(i, t, "en" if i % 2 else None, 1.0, "x") for i, t in enumerate(ODD_TEXTS)] + [(5, "same text here", "en", 1.0, "x"), (None, "one", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, shard string")


def words(seed, n, vocabulary):
    return " ".join(random.Random(seed).choices(vocabulary, k=n))


VOCABULARY = [a + b for a in ("ba", "ke", "lo", "mu", "ti") for b in ("ran", "sel", "dom", "vik", "pou", "g")]


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(spark, odd, keep, best):
    rows = odd.collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for r in rows:
        ids = groups[r.text or ""]
        kept = best(i for i in ids if i is not None)
        want[r.doc_id, kept, len(ids), r.doc_id == kept, hashlib.sha256((r.text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, exact_dedup.exact_duplicates(odd, keep).collect())) == want


def test_exact_duplicates_of_several_batches_in_one_task(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id % 7) AS text").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        got = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, got)) == [(i, i % 7, len(range(i % 7, 50, 7))) for i in range(50)]


def test_duplicate_documents_match_sql(spark):
    import duckdb
    base = dataset("odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{base}/documents.parquet'")
    assert_same(exact_dedup.duplicate_documents(spark, base), con, exact_dedup.DUPLICATE_DOCUMENTS_SQL)


def plain_fingerprint(text):
    found = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    shingles = [b" ".join(found[k:k + 3]) for k in range(len(found) - 2)] or ([b" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd):
    texts = [words(k, 60, VOCABULARY) for k in range(20)]
    texts += [t.replace(t.split()[30], "changed", 1) for t in texts] + [t + " end" for t in texts]
    made = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string")
    docs = odd.where("doc_id is not null").select("doc_id", "text").union(made)
    rows = docs.collect()
    prints = np.array([plain_fingerprint(r.text) for r in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    smallest = np.array([r.doc_id for r in rows])
    for _ in rows:
        smallest = np.where(near, smallest, 1 << 60).min(axis=1)
    want = Counter(zip([r.doc_id for r in rows], prints.view(np.int64).tolist(), smallest.tolist()))
    got = simhash.near_duplicates(docs).select("doc_id", "bits", "component_id").collect()
    assert Counter(map(tuple, got)) == want
    assert len(set(smallest)) < len(rows) - 10


def test_a_space_before_a_very_long_run_does_not_stop_the_cutting():
    run = b"x" * (1 << 20)
    for data, want in ((b"word " + run + b"yz\tend", [b"word", b" " + run + b"yz", b"\tend"]), (b" " + run, [b" " + run, b""])):
        assert list(islice(blocks(data), 5)) == want


def test_an_index_entry_split_in_parts_loses_no_link(spark):
    rng = random.Random(1)
    bits = sorted({7 ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(300)})
    found = spark.createDataFrame([(int(np.uint64(b).view(np.int64)),) for b in bits], "bits long")
    roots = [simhash.connected_components(simhash.near_links(found, entry_rows=n)).collect() for n in (2048, 16)]
    assert {tuple(r) for r in roots[0]} == {tuple(r) for r in roots[1]} and len(roots[0]) == len(bits)


def test_leaks(spark, odd):
    items = [(1, words(1, 30, VOCABULARY)), (2, words(2, 200, VOCABULARY)), (3, "too short"), (4, None)]
    most = items[0][1].split()
    docs = {50: words(5, 3000, VOCABULARY) + " " + items[0][1].upper().replace(" ", ", ") + ". " + words(6, 3000, VOCABULARY),
            51: " ".join(most[:26]), 52: " ".join(most[:20]), 53: words(9, 500, VOCABULARY), 54: "x " + items[1][1]}
    table = odd.select("doc_id", "text").union(spark.createDataFrame(list(docs.items()), "doc_id long, text string"))
    known = spark.createDataFrame(items, "item_id long, text string")
    for block in (1, 100):
        got = decontaminate.find_leaks(table, known, block_hashes=block).collect()
        assert {(r.doc_id, r.item_id): round(r.containment, 3) for r in got} == {(50, 1): 1.0, (51, 1): round(22 / 26, 3), (54, 2): 1.0}
    assert decontaminate.without_leaks(table, known).count() == table.count() - 3


def test_leaks_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    items = [(k, words(k, rng.choice([5, 9, 40, 700]), VOCABULARY)) for k in range(16)]
    docs = []
    for k in range(60):  # an item with some of its words changed, between other words
        own = items[k % 16][1].split()
        for at in rng.sample(range(len(own)), rng.choice([0, 1, len(own) // 20, len(own) // 5])):
            own[at] = "other"
        docs.append((k, " ".join([words(-k, 50, VOCABULARY), *own, words(k, 50, VOCABULARY)])))

    def shingles(text):
        own = text.split()
        return {tuple(own[k:k + 5]) for k in range(len(own) - 4)}

    shares = {(d, i): len(shingles(a) & shingles(b)) / len(shingles(b)) for d, a in docs for i, b in items}
    got = decontaminate.find_leaks(*(spark.createDataFrame(rows, f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))))
    assert {(r.doc_id, r.item_id): r.containment for r in got.collect()} == {pair: share for pair, share in shares.items() if share >= 0.8}


def test_items_without_an_identifier_are_found(spark):
    texts = [words(k, 60, VOCABULARY) for k in range(1, 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(None, texts[0]), (None, texts[1]), (1, texts[2])], "item_id long, text string")
    for block in (1, 100):
        got = decontaminate.find_leaks(docs, items, block_hashes=block).collect()
        assert sorted(map(tuple, got)) == [(0, None, 1.0), (1, None, 1.0), (2, 1, 1.0)]


def test_filters_judge_rows_whose_identifiers_are_missing_or_repeat(spark):
    item, a, b, c = (words(k, 60, VOCABULARY) for k in range(1, 5))
    docs = spark.createDataFrame([(None, item), (None, a), (7, item), (7, b), (8, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.without_leaks(docs, items).collect()
    assert {tuple(r) for r in kept} == {(None, a), (7, b), (8, None)}

    # Text b is the first of its group, though its identifier also stands for a copy of text a.
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (9, b), (None, b), (None, c), (None, c + " ")], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert len(kept) == 3 and {(r.doc_id, r.text.strip()) for r in kept} == {(3, a), (5, b), (None, c)}


def test_a_table_loaded_twice_keeps_one_of_each_document(spark):
    docs = spark.createDataFrame([(k, words(k or 0, 60, VOCABULARY)) for k in (1, 2, None)], "doc_id long, text string")
    kept = simhash.without_near_duplicates(docs.union(docs)).collect()
    assert Counter(map(tuple, kept)) == Counter(map(tuple, docs.collect()))


def test_shards_are_even_and_keep_equal_texts_together(spark, odd):
    texts = [words(k, 1 + k % 50, VOCABULARY) for k in range(2000)] + ["hot"] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for block, apart in ((64, 1000), (20_000, 20)):
        placed = sharding.assign_shards(docs, sharding.text_group(), sharding.text_size(), 8, block)
        rows = sharding.number_within_shards(placed, "doc_id").collect()
        loads, places, shards = Counter(), defaultdict(list), defaultdict(set)
        for r in rows:
            loads[r.shard] += len(r.text.encode()) + 1
            places[r.shard].append(r.slot)
            shards[r.text].add(r.shard)
        assert len(rows) == 2500 and max(map(len, shards.values())) == 1
        assert max(loads.values()) - min(loads.values()) <= apart
        assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sharding.assign_shards(odd, sharding.text_group(), sharding.text_size(), 4).count() == odd.count()


def test_languages_are_told_apart_on_texts_not_learned_from(spark, odd):
    made = [(k, words(k, 20, VOCABULARY), "xx") for k in range(100, 300)] + \
           [(k, words(k, 20, [w[::-1] for w in VOCABULARY]), "yy") for k in range(300, 500)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    model = language.fit_languages(docs)
    got = language.identify_languages(docs, model).collect()
    held = [r for r in got if zlib.crc32(str(r.doc_id).encode()) % 4 == 2]
    assert len(held) > 50 and all(r.lang == r.lang_pred and 0.5 < r.score <= 1 for r in held)
    unknown = {r.text for r in language.identify_languages(odd, model).collect() if r.lang_pred == "und"}
    assert unknown == {None, "", " \n\t ", "123 456 !!"}
    signs = spark.createDataFrame([(1, "½ ②"), (2, "½ a")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identify_languages(signs, model).orderBy("doc_id").collect()] == [True, False]
    untaught = language.identify_languages(odd, language.fit_languages(odd.where("false")))
    assert {(r.lang_pred, r.score) for r in untaught.collect()} == {("und", 0.0)}


def graded(spark):
    good = [(k, words(k, 80, VOCABULARY), 1) for k in range(300)]
    poor = [(k, re.sub(r"(\w+)", r"\1***", words(k, 80, VOCABULARY)), 0) for k in range(300, 400)]
    return spark.createDataFrame(good + poor, "doc_id long, text string, quality int")


def test_resampling_prefers_text_like_the_target(spark, odd):
    docs = graded(spark)
    ratio = importance.log_ratio(docs, docs.where("quality = 1 and doc_id % 2 = 0"))
    got = importance.resample(importance.weigh(docs, ratio), 0.5).join(docs, "doc_id").collect()
    assert sum(r.kept for r in got) == 200 and not any(r.kept for r in got if r.quality == 0)
    assert importance.weigh(odd, ratio).count() == odd.count()
    aimless = importance.log_ratio(docs, docs.where("quality = 7"))
    assert {r.log_weight for r in importance.weigh(docs, aimless).collect()} == {0.0}


def test_kth_largest_is_exact(spark):
    values = [random.Random(k).choice([0.5, 1.5, random.Random(k).gauss(0, 1e6)]) for k in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 100, 250, 500):
        assert importance.kth_largest(df, "v", k, bins=8) == sorted(values, reverse=True)[k - 1]


def test_mixture_meets_its_targets(spark, odd):
    docs = graded(spark)
    domains = docs.select("doc_id", F.col("quality").cast("string").alias("domain"))
    got = mixing.mix(docs, domains, {"1": 0.9, "0": 0.1}).collect()
    tokens = [sum(r.tokens * r.rate * r.membership[k] for r in got) for k in (0, 1)]
    assert abs(tokens[0] / sum(tokens) - 0.1) < 0.002 and min(r.rate for r in got) >= 0
    assert {r.rate for r in mixing.mix(odd, domains.where("false"), {"1": 1.0}).collect()} == {1.0}


def plain_descent(tokens, shares, target):
    """Least squares over rates of 0 or more by very many plain steps, with momentum."""
    scale = shares @ (1 / (tokens @ shares))
    size = 1 / np.linalg.eigvalsh((shares * (tokens * scale)[:, None]).T @ shares)[-1]
    rates = ahead = np.ones(len(tokens))
    pace = 1.0
    for _ in range(20_000):
        new = np.maximum(0, ahead + size * scale * (shares @ (target - (tokens * ahead) @ shares)))
        pace = 1.0 if ((ahead - new) * (new - rates)).sum() > 0 else pace
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead, rates, pace = new + (pace - 1) / faster * (new - rates), new, faster
    return (tokens * rates) @ shares


@pytest.mark.parametrize("seed", range(6))
def test_mixture_comes_as_close_as_any_rates_do(spark, seed):
    rng = np.random.default_rng(seed)
    n, k = rng.integers(3, 60), rng.integers(2, 5)
    tokens, shares, weights = rng.integers(1, 300, n), rng.dirichlet(np.full(k, (0.2, 1, 5)[seed % 3]), n), rng.dirichlet(np.full(k, 0.5))
    domains = [str(d) for d in range(k)]
    weighed = spark.createDataFrame([(int(t), s.tolist()) for t, s in zip(tokens, shares)], "tokens long, membership array<double>")
    fitted = mixing.fit_mixture(weighed, domains, dict(zip(domains, weights.tolist())))
    rates = np.array([r[0] for r in weighed.select(fitted.rate()).collect()])
    assert rates.min() >= 0 and np.allclose((tokens * rates) @ shares, fitted.expected)
    best = plain_descent(tokens, shares, fitted.target)
    assert np.linalg.norm(fitted.expected - fitted.target) <= np.linalg.norm(best - fitted.target) + 0.003 * fitted.target.sum()


def test_mixture_stops_rates_at_zero(spark):
    rows = [(10, [0.3, 0.7]), (10, [0.1, 0.9]), (10, [0.1, 0.9])]
    weighed = spark.createDataFrame(rows, "tokens long, membership array<double>")
    fitted = mixing.fit_mixture(weighed, ["a", "b"], {"a": 0.9, "b": 0.1})
    assert np.allclose(fitted.expected, [0.98, 2.28], atol=0.01)


def test_token_counts_across_blocks(spark, scratch):
    rng, want = np.random.default_rng(1), {}
    for name, size, ids in (("a", 501, 4), ("b", 100, 60), ("c", 1, 3), ("d", 0, 3)):
        tokens = rng.integers(0, ids, size).astype("<u2")
        tokens.tofile(f"{scratch}/{name}")
        parts = np.split(tokens, np.flatnonzero(tokens == 2) + 1)
        want |= {(name, k): len(p) - (k < len(parts) - 1) for k, p in enumerate(parts) if k < len(parts) - 1 or len(p)}
    got = token_counts.count_tokens(token_counts.token_files(spark, scratch), separator=2, block_bytes=14).collect()
    assert {(r.path[-1], r.document): r.tokens for r in got} == want and len(got) == len(want)


def test_recurring_lines_go_and_the_rest_stays(spark, odd):
    note = "Copyright {} by the {} authors of this very fine and free work"
    texts = [f"{words(k, 12, VOCABULARY)}\n{note.format(2000 + k, VOCABULARY[k])}\nThe end.\n" for k in range(12)]
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(odd.select("doc_id", "text"))
    got = {(r.doc_id, r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {(k, t.split("\n")[0] + "\n", 2) for k, t in enumerate(texts, 100)} | \
        {(r.doc_id, r.text, 0) for r in odd.collect()}


def test_templates_that_share_a_leaf_are_all_found(spark):
    # Lines of twelve words with the same first three: two templates, and more ordinary lines than either has.
    notes = ["All rights of {} are kept by the owners of this work", "All rights of {} go back to whoever wrote it down first"]
    ordinary = [f"All rights of {words(k, 9, VOCABULARY)}" for k in range(20)]
    lines = [n.format(VOCABULARY[k]) for n in notes for k in range(8)] + ordinary
    # One text with many lines of a template of its own is no recurrence.
    lines.append("\n".join(f"My list has {w} as one more of its many entries" for w in VOCABULARY[:9]))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {k: "" if k < 16 else line for k, line in enumerate(lines)}


def test_short_lines_recur_as_they_are(spark):
    # The last two lines before the blank ones are numbers: one differs from text to text, one recurs.
    texts = [f"{words(k, 12, VOCABULARY)}\nEnd.\n版权所有保留一切权利\nPage {k}\n{k}\n2.5\n\n \r\n" for k in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    assert got == {(k, f"{words(k, 12, VOCABULARY)}\n{k}\n\n \r\n", 4) for k in range(6)}


def test_long_lines_stay_in_one_of_the_texts_that_share_them(spark):
    shared = [words(k, 60, VOCABULARY) for k in range(3)]
    texts = ["\n".join([words(k, 9, VOCABULARY), *shared]) for k in range(10, 12)] + [words(k, 60, VOCABULARY) for k in range(20, 23)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.dropped_lines) for r in line_templates.drop_recurring_lines(docs).collect()}
    whole = [k for k in (0, 1) if got[k] == (texts[k], 0)]
    assert len(whole) == 1 and got[1 - whole[0]] == (texts[1 - whole[0]].split("\n")[0], 3)
    assert all(got[k] == (texts[k], 0) for k in (2, 3, 4))


def test_toxicity_reaches_unseen_spellings(spark, odd):
    # Made-up insults: one stem with many endings, of which the tested ones are never learned from.
    endings = VOCABULARY
    rows = [(k, words(k, 60, VOCABULARY) + (f" grubnak{endings[k % 20]} " if k % 3 == 0 else " ") + words(-k, 60, VOCABULARY), int(k % 3 == 0)) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs)
    unseen = [(k, words(k, 90, VOCABULARY) + (f" grubnak{endings[20 + k % 10]}" if k % 2 else ""), k % 2) for k in range(1000, 1100)]
    got = toxicity.score_toxicity(spark.createDataFrame(unseen, "doc_id long, text string, toxic int"), model).collect()
    assert np.mean([r.predicted == r.toxic for r in got]) > 0.95
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(odd, model).collect())
    for labelled, want in ((docs.where("false"), 0), (docs.where("toxic = 0"), 0), (docs.where("toxic = 1"), 1)):
        alike = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled)).select("score", "predicted").distinct().collect()
        assert {(round(r.score, 9), r.predicted) for r in alike} == {(want, want)}


def test_columns_named_like_those_used_inside_do_no_harm(spark, odd):
    names = ["wanted", "bucket", "label", "line", "words", "text_key", "key", "size", "bits", "root", "digest", "bytes", "hits",
             "item_id", "tokens", "domain", "component_id", "keep_id", "copies", "lang_pred", "predicted", "dropped_lines"]
    docs = odd.withColumns({n: F.lit("x") for n in names}).where("doc_id is not null")
    rows = docs.count()
    ratio = importance.log_ratio(docs, docs.select("doc_id"))
    labelled = docs.select("doc_id", F.lit("a").alias("domain"), F.lit(1).alias("toxic"), "text", "label")
    items = docs.select(F.col("doc_id").alias("item_id"), "text", "hits", "doc_id")
    results = [importance.resample(importance.weigh(docs, ratio)), exact_dedup.exact_duplicates(docs), simhash.near_duplicates(docs),
               decontaminate.without_leaks(docs, items), mixing.mix(docs, labelled, {"a": 1.0}),
               language.identify_languages(docs, language.fit_languages(docs)), line_templates.drop_recurring_lines(docs),
               sharding.assign_shards(docs, sharding.text_group(), sharding.text_size(), 4),
               toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled))]
    assert [r.count() for r in results] == [rows] * len(results)


def test_empty_tables_give_empty_results(spark, odd):
    docs = odd.where("false")
    labelled = docs.select("doc_id", F.lit("a").alias("domain"), F.lit(1).alias("toxic"))
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    results = [importance.resample(importance.weigh(docs, importance.log_ratio(docs, docs))), exact_dedup.exact_duplicates(docs),
               simhash.near_duplicates(docs), decontaminate.find_leaks(docs, items), mixing.mix(docs, labelled, {"a": 1.0}),
               language.identify_languages(docs, language.fit_languages(docs)), line_templates.drop_recurring_lines(docs),
               sharding.assign_shards(docs, sharding.text_group(), sharding.text_size(), 4),
               toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labelled))]
    assert not any(r.count() for r in results)
