"""Which players and clubs are worth watching: unbeaten value for money, and springboard clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.ratings import _MONEY_SQL, CURRENT_SQL, club_moves, current_ratings, money_eur
from tessera.session import checkpoint_root
from tessera.sources.tables import players as read_players

#: Share of a club's influence that comes from the clubs its players go to.
DAMPING = 0.85


def best_value_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings that no other of the same edition and position beats on rating, age and price at once.

    One beats another that is rated no higher, no younger and no cheaper, unless all three are equal.
    Ratings without an age, a rating or a value above 0 don't take part.
    """
    rated = (current_ratings(read_players(spark, base_dir))
             .select("edition", "position", "player_id", "age", "overall", money_eur("value").alias("value_eur"))
             .where("age is not null and overall is not null and value_eur > 0"))
    # A position's ratings, however many, come down to the lowest price per age and rating. Of these, each
    # age and then each rating keeps those that get cheaper; only what is left is compared with each other.
    group = ["edition", "position"]
    offers = rated.groupBy(*group, "age", "overall").agg(F.min("value_eur").alias("value_eur"))
    for same, best_first in (("age", F.desc("overall")), ("overall", F.asc("age"))):
        before = Window.partitionBy(*group, same).orderBy(best_first).rowsBetween(Window.unboundedPreceding, -1)
        offers = (offers.withColumn("cheapest", F.min("value_eur").over(before))
                  .where("cheapest is null or value_eur < cheapest").drop("cheapest"))
    a, b = offers.alias("a"), offers.alias("b")
    beaten = F.expr("""a.edition = b.edition and a.position <=> b.position
        and b.overall >= a.overall and b.age <= a.age and b.value_eur <= a.value_eur
        and (b.overall > a.overall or b.age < a.age or b.value_eur < a.value_eur)""")
    best = a.join(b, beaten, "left_anti").alias("best")
    same = F.expr("""r.edition = best.edition and r.position <=> best.position and r.age = best.age
        and r.overall = best.overall and r.value_eur = best.value_eur""")
    return rated.alias("r").join(best, same, "left_semi").select(*group, "player_id", "age", "overall", "value_eur")


BEST_VALUE_PLAYERS_SQL = f"""
WITH rated AS (SELECT * FROM (SELECT edition, position, player_id, age, overall, {_MONEY_SQL} AS value_eur FROM {CURRENT_SQL})
               WHERE age IS NOT NULL AND overall IS NOT NULL AND value_eur > 0)
SELECT * FROM rated a WHERE NOT EXISTS (
  SELECT 1 FROM rated b WHERE a.edition = b.edition AND a.position IS NOT DISTINCT FROM b.position
  AND b.overall >= a.overall AND b.age <= a.age AND b.value_eur <= a.value_eur
  AND (b.overall > a.overall OR b.age < a.age OR b.value_eur < a.value_eur))
"""


def club_transfer_influence(spark: SparkSession, base_dir: str, tolerance: float = 1e-3) -> DataFrame:
    """How good a springboard each club is: its players go on to clubs that are good springboards themselves.

    A club passes 85 % of its influence to the clubs that its players came from, in proportion to their
    number; the rest, and all that clubs without arrivals have, goes to all clubs evenly. Influences add up to 1.
    Each is within ``tolerance`` (relative) of the exact solution: a step moves the remaining error by a
    factor of 0.85 at most, so the size of the last step bounds it.
    """
    checkpoint_root(spark)
    moves = (club_moves(read_players(spark, base_dir)).where("club is not null and before.club is not null")
             .groupBy(F.col("before.club").alias("source"), F.col("club").alias("target")).agg(F.count(F.lit(1)).alias("n")))
    moves = moves.checkpoint()
    arrivals = moves.groupBy("target").agg(F.sum("n").alias("arrivals"))
    shares = moves.join(arrivals, "target").select("source", "target", (F.col("n") / F.col("arrivals")).alias("share")).checkpoint()
    clubs = moves.select(F.explode(F.array("source", "target")).alias("club")).distinct().checkpoint()
    n = clubs.count()
    if n == 0:
        return clubs.select("club", F.lit(0.0).alias("influence"))

    # ``passed`` has what clubs get from others; what all get evenly is one number, ``even``.
    passed, even = clubs.select("club", F.lit(0.0).alias("influence")), 1 / n
    error_left = DAMPING / (1 - DAMPING)
    least = (1 - DAMPING) / n
    moved = float("inf")
    while moved * error_left > tolerance * least:
        have = passed.select(F.col("club").alias("target"), (F.col("influence") + even).alias("has"), "influence")
        received = (shares.join(have, "target").groupBy(F.col("source").alias("club"))
                    .agg((DAMPING * F.sum(F.col("share") * F.col("has"))).alias("new")))
        step = passed.join(received, "club", "left").select("club", "influence", F.coalesce("new", F.lit(0.0)).alias("new")).checkpoint()
        total, changed = step.agg(F.sum("new"), F.sum(F.abs(F.col("new") - F.col("influence")))).first()
        even, before = (1 - total) / n, even
        moved = changed + n * abs(even - before)
        passed = step.select("club", F.col("new").alias("influence"))
    return passed.select("club", (F.col("influence") + even).alias("influence"))
