"""The prefix trie against one built turn by turn. All conversations are made up for these tests."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.llm.list_sums import sums_before
from tessera.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain_trie(turns, conversations=()):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    said = {c: [t[2:] for t in sorted(own[c])] for c in {*own, *conversations}}
    members = defaultdict(list)
    for conv, told in said.items():
        for d in range(len(told) + 1):
            members[tuple(told[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def subtree(node):
        below = [subtree(c) for c in children[node]]
        own = (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        return sum(b[0] for b in below) or 1, sum(b[1] for b in below) + own

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *subtree(n)) for n, m in members.items()}


def told(nodes):
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved")


@pytest.mark.parametrize("at_once", [10_000, 12])
def test_nodes_match_a_plain_trie(spark, at_once):
    rng = random.Random(3)
    turns = [(c, t, rng.choice("ua"), rng.choice(["", "é", "no", None])) for c in range(1, 90) for t in range(rng.randint(1, 6))]
    turns += [(c, t, "u", "the same long opening") for c in range(200, 260) for t in range(3)]  # many copies
    turns += [(300, None, None, "x"), (300, 0, "u", None), (300, 0, "u", None), (None, 0, "u", "nobody's")]
    df = spark.createDataFrame(turns, SCHEMA).withColumn("depth", F.lit("x")).withColumn("a", F.lit(1))
    ids = spark.createDataFrame([(0,), (1,), (999,)], "conv_id long")
    nodes, ends = prefix_trie(df, ids, at_once=at_once)
    got = told(nodes).collect()
    want = plain_trie(turns, [0, 999])
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert sorted(r.conv_id for r in ends.collect()) == sorted({t[0] for t in turns if t[0] is not None} | {0, 999})


def test_one_conversation_longer_than_a_block(spark):
    turns = [(1, t, "u", f"{t % 7}") for t in range(2500)] + [(2, t, "u", f"{t % 7 if t < 2200 else 'x'}") for t in range(2300)]
    nodes, _ = prefix_trie(spark.createDataFrame(turns, SCHEMA))
    got = {(r.conv_id, r.depth): r for r in told(nodes).collect()}
    assert len(got) == 2501 + 100
    assert (got[1, 2200].n_convs, got[1, 2200].n_children, got[1, 0].n_leaves, got[1, 0].saved) == (2, 2, 2, 2200)


def test_subtrees_lie_between_their_nodes_places(spark):
    turns = [(c, t, "u", str(c >> (4 - t))) for c in range(16) for t in range(5)]
    rows = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(turns, SCHEMA))[0].collect()}
    top = rows[0, 2]
    inside = {k for k, r in rows.items() if top.entered <= r.entered and r.left <= top.left}
    assert inside == {(c, d) for c, d in rows if c < 8 and d >= 2}


def test_no_conversations_give_no_nodes(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.count() == 0 and ends.count() == 0


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_sums_along_a_list(spark, at_once):
    order = random.Random(5).sample(range(1000, 1300), 300)
    rows = [(link, after, k, 1) for k, (link, after) in enumerate(zip(order, [*order[1:], None]))]
    got = sums_before(spark.createDataFrame(rows, "link long, next long, v long, one long"), ["v", "one"], at_once).collect()
    assert sorted((r.one, r.link, r.v) for r in got) == [(k, link, k * (k - 1) // 2) for k, link in enumerate(order)]
