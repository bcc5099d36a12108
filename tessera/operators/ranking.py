"""Ranks and row numbers that hold up on skewed and very large inputs.

A plain ``Window.partitionBy(g)`` sends each group to one task and ``Window.orderBy`` with no
partition sends the whole table to one task. Both are fine for small groups and fatal when one
group holds a large share of the rows. The functions here:

* range-partition on the full sort key (group columns, then the ordering), which splits a hot
  group across many tasks, and number the rows inside each sorted partition;
* add the number of the group's rows held by earlier partitions. The per-partition counts table
  has at most (groups + partitions) rows, so the offsets are cheap to compute.

The tagged, range-partitioned frame is checkpointed to the shared checkpoint folder before it
is used twice, so partition ids and positions cannot change between the counting pass and the
numbering pass even if an executor is lost and a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root

_PID, _POS, _FIRST, _N, _BEFORE = "_rk_pid", "_rk_pos", "_rk_first", "_rk_n", "_rk_before"


def with_tie_breaker(df: DataFrame, name: str = "_rk_tie") -> tuple[DataFrame, Column]:
    """Add a per-row tie-breaker (the row's position in the scan) for range-partitioned sorts.

    Rows equal on every sort column would otherwise all land in one range partition, so a
    value repeated on a third of the rows would be sorted by one task. The position is
    deterministic for a given input, so re-running a task gives the same value.
    """
    return df.withColumn(name, F.monotonically_increasing_id()), F.col(name).asc()


def _tag_sorted_partitions(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``order``; tag rows with partition id and position inside it.

    Without ``num_partitions`` the range exchange starts from the session's shuffle partition
    count (or adaptive execution's initial count) and adaptive execution merges neighbouring
    small ranges, which keeps the ranges contiguous and in order.
    """
    checkpoint_root(df.sparkSession)
    df, tie = with_tie_breaker(df)
    order = [*order, tie]
    pid = F.spark_partition_id()
    # monotonically_increasing_id is (partition id << 33) + running index inside the partition,
    # and runs after the local sort, so the low bits are the position in sorted order.
    pos = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    tagged = (ranged
                .sortWithinPartitions(*order)
                .select("*", pid.alias(_PID), pos.alias(_POS))
                .drop("_rk_tie"))
    return tagged.checkpoint(eager=True)


def _group_offsets(tagged: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per (partition, group): first position and the group's rows in earlier partitions.

    At most (groups + partitions) rows; a hot group contributes one row per partition.
    Columns are renamed so the join back to ``tagged`` is never a self-join.
    """
    stats = tagged.groupBy(_PID, *group_cols).agg(F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias(_N))
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn(_BEFORE, F.coalesce(F.sum(_N).over(earlier), F.lit(0)))
    return stats.select(F.col(_PID).alias("_rk_spid"),
                        *[F.col(c).alias(f"_rk_s{i}") for i, c in enumerate(group_cols)],
                        _FIRST, _BEFORE)


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_num",
                      num_partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order`` without moving the table into one task.

    Rows tied on every ordering column get distinct numbers in an unspecified order.
    """
    tagged = _tag_sorted_partitions(df, order, num_partitions)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias(_N))
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a proven small side for a broadcast join.
    offsets = counts.select(_PID, F.coalesce(F.sum(_N).over(earlier), F.lit(0)).alias(_BEFORE))
    numbered = tagged.join(F.broadcast(offsets), _PID)
    return numbered.withColumn(out, (F.col(_BEFORE) + F.col(_POS) + 1).cast("long")).drop(_PID, _POS, _BEFORE)


def dense_rank_within(df: DataFrame, group_cols: list[str], value: Column, out: str,
                      descending: bool = False, few_values: bool = False,
                      num_partitions: int | None = None) -> DataFrame:
    """Dense rank of ``value`` within each group (null groups form one group).

    Ascending ranks put null values first, descending ranks put them last, as SQL does. The rank is
    computed on the distinct (group, value) pairs, which Spark reduces map-side, and joined back
    null-safely. Pairs are numbered by range (see the module notes), so no group needs to fit one
    task. ``few_values`` says that a group has few distinct values by nature, such as ratings of an
    age, or that only the first ranks are kept; a plain window over the pairs then does.
    """
    vname = "_rk_value"
    pairs = df.select(*[F.col(c) for c in group_cols], value.alias(vname)).distinct()
    vorder = F.col(vname).desc_nulls_last() if descending else F.col(vname).asc_nulls_first()
    if few_values:
        ranked = pairs.withColumn(out, F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(vorder)))
    else:
        ranked = row_number_within(pairs, group_cols, [vorder], out, num_partitions)
    return _join_back(df, ranked, group_cols, value, vname, out)


def row_number_within(df: DataFrame, group_cols: list[str], order: list[Column], out: str,
                      num_partitions: int | None = None) -> DataFrame:
    """Number each group's rows 1..n in ``order``; no group needs to fit one task.

    Rows tied on every ordering column get distinct numbers in an unspecified order. Null groups form one group.
    """
    full_order = [F.col(c).asc_nulls_first() for c in group_cols] + order
    tagged = _tag_sorted_partitions(df, full_order, num_partitions)
    stats = _group_offsets(tagged, group_cols)
    cond = [F.col(_PID) == F.col("_rk_spid")]
    cond += [F.col(c).eqNullSafe(F.col(f"_rk_s{i}")) for i, c in enumerate(group_cols)]
    joined = tagged.join(stats, cond)
    number = (F.col(_POS) - F.col(_FIRST) + F.col(_BEFORE) + 1).cast("int")
    return joined.select(*[F.col(c) for c in df.columns], number.alias(out))


def _join_back(df: DataFrame, ranked: DataFrame, group_cols: list[str], value: Column,
               vname: str, out: str) -> DataFrame:
    renamed = ranked.select(*[F.col(c).alias(f"_rk_g{i}") for i, c in enumerate(group_cols)],
                            F.col(vname).alias("_rk_v"), F.col(out).cast("int").alias("_rk_out"))
    left = df.withColumn(vname, value)
    cond = [F.col(c).eqNullSafe(F.col(f"_rk_g{i}")) for i, c in enumerate(group_cols)]
    cond.append(F.col(vname).eqNullSafe(F.col("_rk_v")))
    joined = left.join(renamed, cond, "inner")
    return joined.select(*[F.col(c) for c in df.columns], F.col("_rk_out").alias(out))


def top_k(df: DataFrame, order: list[Column], k: int, pos: str | None = "pos") -> DataFrame:
    """First ``k`` rows in ``order`` (Spark plans this as a distributed take-ordered),
    numbered 1..k when ``pos`` is given. The numbering window sees only the k rows."""
    head = df.orderBy(*order).limit(k)
    if pos is None:
        return head
    return head.withColumn(pos, F.row_number().over(Window.orderBy(*order)))


def rows_at_group_max(df: DataFrame, group_cols: list[str], c: str) -> DataFrame:
    """Rows equal to their group's maximum of ``c`` (ties kept; all-null groups give nothing).

    The per-group maximum is a map-side-combined aggregate; the join back matches on the group
    and the value itself, so a hot group only meets its maximal rows.
    """
    maxes = df.groupBy(*group_cols).agg(F.max(c).alias("_rk_max")).where(F.col("_rk_max").isNotNull())
    maxes = maxes.select(*[F.col(g).alias(f"_rk_g{i}") for i, g in enumerate(group_cols)], "_rk_max")
    cond = [df[g].eqNullSafe(maxes[f"_rk_g{i}"]) for i, g in enumerate(group_cols)]
    cond.append(df[c] == maxes["_rk_max"])
    return df.join(maxes, cond, "left_semi")
