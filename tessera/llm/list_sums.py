"""Running sums along a linked list that no single machine holds.

Links are removed from the list until it fits one task, and come back in reverse order. In each
round a link that tossed heads takes in the one after it if that tossed tails, so about a quarter of the
links go at once, no two of them neighbours. A round costs one join, and rounds shrink: all
together move a few times the list, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored

#: Links that one task puts in order by itself.
AT_ONCE = 50_000


def _heads(link: str, toss: int) -> Column:
    return F.xxhash64(F.lit(toss), link).bitwiseAND(1) == 1


def _in_order(names: list[str]):
    """One list's links, all in one frame, with their values summed up to but not including each."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [frame for frame in frames if len(frame)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        place = {link: k for k, link in enumerate(rows["link"])}
        follows = [-1 if pd.isna(n) else place[n] for n in rows["next"]]
        order = [(set(range(len(rows))) - set(follows)).pop()]
        while follows[order[-1]] >= 0:
            order.append(follows[order[-1]])
        rows = rows.iloc[order]
        sums = rows[names].to_numpy(np.int64)
        yield pd.DataFrame(np.cumsum(sums, axis=0) - sums, columns=names).assign(link=rows["link"].to_numpy())[["link", *names]]

    return run


def sums_before(links: DataFrame, names: list[str], at_once: int = AT_ONCE) -> DataFrame:
    """``link`` and, for each column of ``names``, the sum of its values over all links before this one.

    ``links`` is one list: the long columns ``link`` and ``next`` (null at the end) and the long
    columns ``names``. An empty table gives an empty result.

    Each round is stored as a table, which has a known size. The size estimated for a checkpoint multiplies with every
    join, until the number alone fills the driver's memory.
    """
    taken = [F.lit(None).cast("long").alias(c) for c in ("by", *(f"by_{n}" for n in names))]
    rounds, rest = [], stored(links.select("link", F.col("next").cast("long"), *names))
    while rest.count() > at_once:
        toss = len(rounds)
        takes = _heads("link", toss) & F.col("next").isNotNull() & ~_heads("next", toss)
        takers = rest.where(takes).select(F.col("link").alias("by"), F.col("next").alias("link"),
                                          *[F.col(n).alias(f"by_{n}") for n in names])
        # Every link is a row here but those that take in another: they live on in the other's row.
        tails = rest.where(~_heads("link", toss)).join(takers, "link", "left")
        others = rest.where(_heads("link", toss) & ~takes).select("*", *taken)
        rounds.append(stored(tails.select(others.columns).union(others)))
        rest = rounds[-1].select(F.coalesce("by", "link").alias("link"), "next",
                                 *[(F.col(n) + F.coalesce(f"by_{n}", F.lit(0))).alias(n) for n in names])
    found = [stored(rest.coalesce(1).mapInPandas(_in_order(names), ", ".join(f"{c} long" for c in ("link", *names))))]
    for removed in reversed(rounds):
        known = reduce(DataFrame.union, found).withColumnRenamed("link", "by")
        back = removed.where("by is not null").select("by", "link", *[f"by_{n}" for n in names]).join(known, "by")
        found.append(stored(back.select("link", *[(F.col(n) + F.col(f"by_{n}")).alias(n) for n in names])))
    return reduce(DataFrame.union, found)
