"""The prefix trie of conversations: what they share from their beginnings on.

Conversations that begin with the same turns share these turns' nodes, so a model that reads a node
once for all of them saves the tokens of all but one. No step walks the trie. Its nodes come from one
aggregate over keys of the conversations' beginnings. An Euler tour then enters and leaves every node
once: each arc (entering or leaving a node) only needs to know the next one. Ranking that list gives
the arcs' positions, and whatever lies between entering and leaving a node is its subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.common import saved
from tessera.llm.list_sums import AT_ONCE, sums_before
from tessera.operators.ranking import global_row_number, row_number_within

#: Turns of one conversation, and children of one node, that one task handles together.
BLOCK = 1_000


def beginnings(turns: DataFrame, size: Column) -> DataFrame:
    """Every conversation's beginnings: one row per turn, up to and including it.

    A beginning's key (``a``, ``b``) is the XOR of two hashes of each of its turns with its place;
    that of the beginning without the last turn is (``up_a``, ``up_b``). Turns are put in order by
    ``turn``, nulls first; ties by a hash of role and text, so that rows' order doesn't matter.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    told = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit("a"), *said).alias("own_a"), F.xxhash64(F.lit("b"), *said).alias("own_b"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    told = row_number_within(told, ["conv_id"], [F.col("turn").asc_nulls_first(), F.col("own_a"), F.col("own_b")], "depth")
    told = told.select("conv_id", "depth", "size", F.floor(F.col("depth") / BLOCK).alias("block"),
                       *[F.xxhash64("depth", f"own_{k}").alias(f"own_{k}") for k in "ab"])
    # A long conversation is read block by block; each block then adds what came before it.
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = told.groupBy("conv_id", "block").agg(*[F.bit_xor(f"own_{k}").alias(k) for k in "ab"])
    before = before.select("conv_id", "block", *[F.bit_xor(k).over(earlier).alias(f"before_{k}") for k in "ab"]).where("block > 0")
    keys = {k: F.bit_xor(f"own_{k}").over(inside) for k in "ab"}
    told = told.withColumns(keys).join(before, ["conv_id", "block"], "left")
    told = told.withColumns({k: F.col(k).bitwiseXOR(F.coalesce(f"before_{k}", F.lit(0))) for k in "ab"})
    return told.select("conv_id", "depth", "size", "a", "b", *[F.col(k).bitwiseXOR(F.col(f"own_{k}")).alias(f"up_{k}") for k in "ab"])


def _tour(nodes: DataFrame) -> DataFrame:
    """Arcs 2n (into node n) and 2n + 1 (out of it), each with the arc that follows.

    Siblings have consecutive numbers. Into a node's first child, or out again; then on to the next
    sibling, or out of the parent.
    """
    number, no = F.col("number"), F.lit(0).cast("long")
    enter = nodes.select((2 * number).alias("link"), F.coalesce(2 * F.col("first"), 2 * number + 1).alias("next"),
                         F.lit(1).cast("long").alias("position"), F.col("first").isNull().cast("long").alias("leaves"),
                         ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    parents = nodes.where("last is not null").select(F.col("last").alias("number"), (2 * number + 1).alias("parent"))
    follows = F.when(F.col("depth") > 0, F.coalesce("parent", 2 * number + 2))
    leave = nodes.join(parents, "number", "left").select((2 * number + 1).alias("link"), follows.alias("next"),
                                                         F.lit(1).cast("long").alias("position"), no.alias("leaves"), no.alias("saved"))
    return enter.union(leave)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None,
                at_once: int = AT_ONCE) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node where each conversation ends.

    ``turns`` has conv_id, turn, role and text; null roles and texts count as empty, and rows without
    a conv_id belong to no conversation. ``conversations`` (conv_id) names conversations that may
    have no turns. ``size`` is what a turn costs, its characters unless given. Repeated rows are
    turns like others. Other columns are ignored. Without any conversation both results are empty.

    Nodes: ``a`` and ``b`` (key), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved`` (both over the subtree), ``entered`` and
    ``left`` (places in the tour: a node's subtree has the places between its own).
    Ends: ``conv_id``, ``a`` and ``b``.
    """
    told = saved(beginnings(turns, F.length("text") if size is None else size))
    everyone = told.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.select("conv_id").where("conv_id is not null"))
    everyone = everyone.distinct()
    lasts = told.groupBy("conv_id").agg(F.max("depth").alias("depth")).join(told, ["conv_id", "depth"])
    ends = everyone.join(lasts, "conv_id", "left").select("conv_id", *[F.coalesce(k, F.lit(0)).alias(k) for k in "ab"])

    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    same = [F.max(c).alias(c) for c in ("depth", "size", "up_a", "up_b")]
    none = F.lit(None).cast("long")
    root = everyone.agg(*members).where("n_convs > 0").select(
        F.lit(0).alias("a"), F.lit(0).alias("b"), "conv_id", "n_convs", F.lit(0).alias("depth"), F.lit(0).alias("size"),
        none.alias("up_a"), none.alias("up_b"))
    nodes = root.union(told.groupBy("a", "b").agg(*members, *same))
    nodes = global_row_number(nodes, [F.col(c).asc_nulls_first() for c in ("up_a", "up_b", "conv_id")], "number")
    children = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.min("number").alias("first"), F.max("number").alias("last"))
    nodes = saved(nodes.join(children, ["a", "b"], "left"))

    sums = sums_before(_tour(nodes), ["position", "leaves", "saved"], at_once)
    subtree = sums.groupBy(F.shiftright("link", 1).alias("number")).agg(
        F.min("position").alias("entered"), F.max("position").alias("left"),
        *[(F.max(c) - F.min(c)).alias(c) for c in ("leaves", "saved")])
    # A node with very many children meets them in blocks of their numbers.
    block = F.floor(F.col("number") / BLOCK)
    parents = nodes.where("first is not null").select(
        F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"),
        F.explode(F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))).alias("block"))
    nodes = nodes.withColumn("block", block).join(parents, ["up_a", "up_b", "block"], "left").join(subtree, "number")
    return nodes.select("a", "b", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                        F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0)).cast("long").alias("n_children"),
                        F.col("leaves").alias("n_leaves"), "saved", "entered", "left"), ends
