"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; repeats, both directions and loops do no harm.
    Large-star and small-star steps alternate: first every node's larger neighbours attach to its
    smallest neighbour, then its smaller ones do, until every component is a star. No task gets all
    links of a node with very many.
    """
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while (now := _fingerprint(links)) != seen:
        seen = now
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_lowest(both, F.least(F.min("b"), F.col("a")), 2 * now[0]).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        small = _with_lowest(large, F.min("b"), 2 * now[0]).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = saved(small.select("e.a", "e.b").where("a <> b").distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _with_lowest(links: DataFrame, lowest: Column, most: int) -> DataFrame:
    """``links``, at most ``most`` of them, with ``low``, the aggregate ``lowest`` of each node ``a``'s links.

    Nodes with over a thousandth of all links, fewer than a thousand, are sent to every task; only the
    others' links are shuffled by node.
    """
    low = links.groupBy("a").agg(lowest.alias("low"), F.count(F.lit(1)).alias("n"))
    hubs = low.where(F.col("n") > most / 1000).select("a", F.col("low").alias("hub_low"))
    marked = links.join(F.broadcast(hubs), "a", "left")
    rest = marked.where("hub_low is null").select("a", "b").join(low.select("a", "low"), "a")
    return rest.union(marked.where("hub_low is not null"))


def _fingerprint(links: DataFrame) -> tuple:
    """Two edge sets with the same number of rows and sum of hashes are taken as equal."""
    mixed = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(links.agg(F.count(F.lit(1)), F.sum(mixed)).first())
