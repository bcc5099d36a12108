"""Ratings jobs over the ``players`` table (one row per player and game edition, as published).

Corrections republish a (player_id, edition) with a later ``updated_at``; jobs that speak of
*current* ratings first keep the latest row per pair with a map-side-combined aggregate
(:func:`current_ratings`). The ``*_SQL`` constants state each result in SQL over a view named
``players``; the test-suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.columns import strip_outer
from tessera.operators import aggregates, approx, explore, filters, ranking
from tessera.operators.current import latest_per_key
from tessera.operators.layout import keyed_write, rebalance
from tessera.plans.common import schema_report_sql, new_table
from tessera.session import work_dir
from tessera.sources.current_table import merge_into
from tessera.sources import delimited
from tessera.sources.tables import players as read_players

PLAYER_COLUMNS = (
    ("player_id", "bigint"), ("edition", "int"), ("name", "string"), ("age", "int"),
    ("nationality", "string"), ("club", "string"), ("overall", "int"), ("potential", "int"),
    ("position", "string"), ("preferred_foot", "string"), ("value", "string"), ("wage", "string"),
    ("height", "string"), ("weight", "string"), ("joined", "string"), ("photo", "string"),
    ("updated_at", "timestamp"),
)
PLAYER_KEY = ["player_id", "edition"]

def current_ratings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest row per (player_id, edition) by ``updated_at``.

    With ``columns``, only those columns are carried through the aggregate (the scan and the
    shuffle shrink accordingly); ties on ``updated_at`` are then broken on those columns.
    """
    if columns is not None:
        df = df.select(*PLAYER_KEY, "updated_at", *[c for c in columns if c not in (*PLAYER_KEY, "updated_at")])
    return latest_per_key(df, PLAYER_KEY, "updated_at")


def current_sql(columns: list[str] | None = None) -> str:
    """The current ratings in SQL, breaking ties on ``updated_at`` the way :func:`current_ratings` does:
    by the greatest remaining row, compared column by column in order, null lowest."""
    names = [c for c, _ in PLAYER_COLUMNS]
    if columns is not None:
        names = [*PLAYER_KEY, "updated_at", *[c for c in columns if c not in (*PLAYER_KEY, "updated_at")]]
    rest = [c for c in names if c not in (*PLAYER_KEY, "updated_at")]
    tie = "".join(f", {c} DESC NULLS LAST" for c in rest)
    cols = ", ".join(names)
    return (f"(SELECT {cols} FROM (SELECT {cols}, row_number() OVER (PARTITION BY player_id, edition "
            f"ORDER BY updated_at DESC{tie}) AS _rn FROM players) WHERE _rn = 1)")


CURRENT_SQL = current_sql()


def _by_name(*extra: str) -> list[Column]:
    return [F.col("name").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in extra]]


# ---------------------------------------------------------------- reports

def players_schema_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the ratings table with types and non-null counts."""
    return explore.schema_report(read_players(spark, base_dir))


PLAYERS_SCHEMA_REPORT_SQL = schema_report_sql("players", PLAYER_COLUMNS)


def players_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First ten rows by (player_id, edition, updated_at), text cut to 20 characters."""
    df = read_players(spark, base_dir)
    order = [F.col("player_id"), F.col("edition"), F.col("updated_at")]
    return explore.preview(df, order, 10, 20, ["player_id", "edition", "name", "age", "overall", "photo"])


def _cut_sql(c: str) -> str:
    return f"CASE WHEN length({c}) > 20 THEN substr({c}, 1, 17) || '...' ELSE {c} END AS {c}"


PLAYERS_PREVIEW_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY player_id, edition, updated_at) AS INTEGER) AS pos, player_id, edition, "
    f"{_cut_sql('name')}, age, overall, {_cut_sql('photo')} FROM players "
    "ORDER BY player_id, edition, updated_at LIMIT 10"
)


def players_over_28(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows with age strictly above 28."""
    df = read_players(spark, base_dir)
    return filters.filter_greater(df, "age", 28).select("player_id", "edition", "name", "age")


PLAYERS_OVER_28_SQL = "SELECT player_id, edition, name, age FROM players WHERE age > 28"


def players_over_28_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """First twenty players over 28, youngest first (a distributed take-ordered, not a full sort)."""
    df = filters.filter_greater(read_players(spark, base_dir), "age", 28)
    order = [F.col("age"), *_by_name("player_id", "edition", "updated_at")]
    head = ranking.top_k(df, order, 20, "pos")
    return head.select(F.col("pos").cast("int"), "age", "name", "player_id", "edition")


PLAYERS_OVER_28_BY_AGE_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY age, name, player_id, edition, updated_at) AS INTEGER) AS pos, "
    "age, name, player_id, edition FROM players WHERE age > 28 "
    "ORDER BY age, name, player_id, edition, updated_at LIMIT 20"
)


def age_avg_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean overall rating per age (null age is one group)."""
    return aggregates.group_avg(read_players(spark, base_dir), "age", "overall", "moyenne")


AGE_AVG_OVERALL_SQL = "SELECT age, avg(overall) AS moyenne FROM players GROUP BY age"


def age_overall_dense_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gapless ascending rank of overall within each age."""
    df = read_players(spark, base_dir).select("player_id", "edition", "name", "age", "overall")
    return ranking.dense_rank_within(df, ["age"], F.col("overall"), "overall_rank", few_values=True)


AGE_OVERALL_DENSE_RANK_SQL = (
    "SELECT player_id, edition, name, age, overall, CAST(dense_rank() OVER (PARTITION BY age ORDER BY overall "
    "NULLS FIRST) AS INTEGER) AS overall_rank FROM players"
)


def photo_pieces(c: str = "photo") -> Column:
    """Photo path cut at every '/', empty pieces kept (a literal separator, not a pattern)."""
    return F.split(F.col(c), "/", -1)


def photo_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per '/'-separated piece of each photo path."""
    df = read_players(spark, base_dir).select("player_id", "edition", "name", "photo")
    return df.select("player_id", "edition", "name", F.explode(photo_pieces()).alias("token"))


PHOTO_TOKENS_SQL = "SELECT player_id, edition, name, unnest(string_split(photo, '/')) AS token FROM players"


def photo_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of photo path pieces and the third piece (the host of a URL)."""
    df = read_players(spark, base_dir).select("player_id", "edition", "photo")
    pieces = photo_pieces()
    return df.select("player_id", "edition",
                     F.when(F.col("photo").isNotNull(), F.size(pieces)).cast("int").alias("n_tokens"),
                     F.try_element_at(pieces, F.lit(3)).alias("host"))


PHOTO_TOKEN_COUNTS_SQL = ("SELECT player_id, edition, CAST(len(string_split(photo, '/')) AS INTEGER) AS n_tokens, "
                          "string_split(photo, '/')[3] AS host FROM players")


def players_at_max_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to three rows holding the best rating, first by name (not a top three)."""
    df = read_players(spark, base_dir)
    top = filters.rows_at_max(df, "overall", limit=3, order_by=_by_name("player_id", "edition", "updated_at"))
    return top.select("name", "overall")


PLAYERS_AT_MAX_OVERALL_SQL = ("SELECT name, overall FROM players WHERE overall = (SELECT max(overall) FROM players) "
                              "ORDER BY name, player_id, edition, updated_at LIMIT 3")


def players_at_min_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row holding the lowest rating, its name shown as ``nbr``."""
    df = read_players(spark, base_dir)
    return filters.rows_at_min(df, "overall").select("overall", F.col("name").alias("nbr"))


PLAYERS_AT_MIN_OVERALL_SQL = ("SELECT overall, name AS nbr FROM players "
                              "WHERE overall = (SELECT min(overall) FROM players)")


def approx_overall_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age: exact count and approximate median and 90th percentile of overall (rank error 1e-4).

    One map-side-combined aggregate of mergeable quantile summaries; a hot age costs one
    summary per partition in the shuffle, not its rows.
    """
    df = read_players(spark, base_dir)
    return approx.approx_percentiles(df, F.col("overall"), [0.5, 0.9], ["p50", "p90"], by=["age"], accuracy=10_000)


def players_above_avg_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows rated strictly above the mean rating."""
    df = read_players(spark, base_dir)
    return filters.rows_above_avg(df, "overall").select("name", "overall")


PLAYERS_ABOVE_AVG_OVERALL_SQL = ("SELECT name, overall FROM players "
                                 "WHERE overall > (SELECT avg(overall) FROM players)")


def overall_row_number(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows numbered 1..N by ascending overall (nulls first), then name and identity."""
    df = read_players(spark, base_dir).select("player_id", "edition", "name", "overall", "updated_at")
    order = [F.col("overall").asc_nulls_first(), *_by_name("player_id", "edition", "updated_at")]
    numbered = ranking.global_row_number(df, order, "row_num")
    return numbered.select("row_num", "player_id", "edition", "name", "overall")


OVERALL_ROW_NUMBER_SQL = (
    "SELECT row_number() OVER (ORDER BY overall NULLS FIRST, name NULLS FIRST, player_id, edition, updated_at) "
    "AS row_num, player_id, edition, name, overall FROM players"
)


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, mean, minimum and maximum of the overall rating in one pass."""
    return aggregates.summary(read_players(spark, base_dir), "overall", "overall")


RATING_SUMMARY_SQL = ("SELECT count(*) AS n_rows, count(overall) AS n_overall, CAST(sum(overall) AS BIGINT) AS sum_overall, "
                      "avg(overall) AS avg_overall, min(overall) AS min_overall, max(overall) AS max_overall FROM players")


def top_player_per_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per age, the rows holding that age's best rating (ties kept)."""
    df = read_players(spark, base_dir).select("age", "player_id", "edition", "name", "overall")
    return ranking.rows_at_group_max(df, ["age"], "overall")


TOP_PLAYER_PER_AGE_SQL = (
    "SELECT age, player_id, edition, name, overall FROM (SELECT *, max(overall) OVER (PARTITION BY age) AS m "
    "FROM players) WHERE overall = m"
)


def players_above_club_avg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows rated above their own club's mean in the same edition.

    The club means are one row per (club, edition), combined map-side; the join back runs on
    those keys, and adaptive execution splits a hot club's partition if one appears.
    """
    df = read_players(spark, base_dir).select("club", "edition", "player_id", "name", "overall")
    df = df.where(F.col("club").isNotNull())
    means = (df.groupBy("club", "edition").agg(F.avg("overall").alias("club_avg"))
               .where(F.col("club_avg").isNotNull()))
    return (df.join(means, ["club", "edition"]).where(F.col("overall") > F.col("club_avg"))
              .select("club", "edition", "player_id", "name", "overall", "club_avg"))


PLAYERS_ABOVE_CLUB_AVG_SQL = (
    "SELECT club, edition, player_id, name, overall, club_avg FROM (SELECT *, avg(overall) OVER "
    "(PARTITION BY club, edition) AS club_avg FROM players WHERE club IS NOT NULL) WHERE overall > club_avg"
)


CLUB_COLUMNS = ["club", "overall"]


def club_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clubs ranked within each edition by the mean current rating of their players.

    Current ratings have one row per player and edition, so rows are players. The rank runs over the
    per-club aggregate, of which an edition has few rows by nature.
    """
    cur = current_ratings(read_players(spark, base_dir), CLUB_COLUMNS).where(F.col("club").isNotNull())
    clubs = cur.groupBy("edition", "club").agg(
        F.count(F.lit(1)).alias("n_players"), F.avg("overall").alias("avg_overall"),
        F.max("overall").alias("best_overall"))
    return ranking.dense_rank_within(clubs, ["edition"], F.col("avg_overall"), "club_rank", descending=True, few_values=True)


CLUB_STRENGTH_SQL = (
    "SELECT edition, club, n_players, avg_overall, best_overall, CAST(dense_rank() OVER (PARTITION BY edition "
    "ORDER BY avg_overall DESC NULLS LAST) AS INTEGER) AS club_rank FROM (SELECT edition, club, "
    "count(DISTINCT player_id) AS n_players, avg(overall) AS avg_overall, max(overall) AS best_overall "
    f"FROM {current_sql(CLUB_COLUMNS)} WHERE club IS NOT NULL GROUP BY edition, club)"
)


def money_eur(c: str | Column) -> Column:
    """Money text such as '€1.5M', '€650K' or '€0' in euros; anything else is null."""
    t = strip_outer(c)
    pattern = r"^€([0-9]+(?:\.[0-9]+)?)([MK]?)$"
    amount = F.regexp_extract(t, pattern, 1).try_cast("double")
    unit = F.regexp_extract(t, pattern, 2)
    scale = F.when(unit == "M", F.lit(1_000_000.0)).when(unit == "K", F.lit(1_000.0)).otherwise(F.lit(1.0))
    return F.when(t.rlike(pattern), amount * scale)


VALUE_COLUMNS = ["position", "value"]


def value_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market values in euros summarised per edition and position over the current ratings."""
    cur = current_ratings(read_players(spark, base_dir), VALUE_COLUMNS)
    cur = cur.select("edition", "position", money_eur("value").alias("eur"))
    return cur.groupBy("edition", "position").agg(
        F.count(F.lit(1)).alias("n_players"), F.count("eur").alias("n_valued"),
        F.avg("eur").alias("avg_value_eur"), F.max("eur").alias("max_value_eur"))


_MONEY_SQL = ("CASE WHEN regexp_matches(trim(value), '^€([0-9]+(\\.[0-9]+)?)([MK]?)$') THEN "
              "CAST(regexp_extract(trim(value), '^€([0-9]+(\\.[0-9]+)?)([MK]?)$', 1) AS DOUBLE) * "
              "CASE regexp_extract(trim(value), '^€([0-9]+(\\.[0-9]+)?)([MK]?)$', 3) WHEN 'M' THEN 1000000.0 "
              "WHEN 'K' THEN 1000.0 ELSE 1.0 END END")
VALUE_BY_POSITION_SQL = (
    f"SELECT edition, position, count(*) AS n_players, count(eur) AS n_valued, avg(eur) AS avg_value_eur, "
    f"max(eur) AS max_value_eur FROM (SELECT edition, position, {_MONEY_SQL} AS eur FROM {current_sql(VALUE_COLUMNS)}) "
    "GROUP BY edition, position"
)


def height_cm(c: str | Column = "height") -> Column:
    """Height text ``F'I`` (feet and inches) or ``Ncm`` in whole centimetres, half up."""
    t = strip_outer(c)
    feet = r"^([0-9]+)'([0-9]+)$"
    cm = r"^([0-9]+)cm$"
    inches = (F.regexp_extract(t, feet, 1).try_cast("decimal(20,0)") * 12
              + F.regexp_extract(t, feet, 2).try_cast("decimal(20,0)"))
    from_feet = F.round(inches * F.lit(2.54).cast("decimal(4,2)"), 0)
    # Exact decimal arithmetic rounds .5 up; absurdly long digit runs become null, not errors.
    return (F.when(t.rlike(feet), from_feet)
             .when(t.rlike(cm), F.regexp_extract(t, cm, 1).try_cast("decimal(20,0)"))).try_cast("int")


def weight_kg(c: str | Column = "weight") -> Column:
    """Weight text ``Nlbs`` or ``Nkg`` in whole kilograms, half up."""
    t = strip_outer(c)
    lbs = r"^([0-9]+)lbs$"
    kg = r"^([0-9]+)kg$"
    from_lbs = F.round(F.regexp_extract(t, lbs, 1).try_cast("decimal(20,0)") * F.lit(0.45359237).cast("decimal(9,8)"), 0)
    return (F.when(t.rlike(lbs), from_lbs)
             .when(t.rlike(kg), F.regexp_extract(t, kg, 1).try_cast("decimal(20,0)"))).try_cast("int")


def player_units_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Heights in centimetres and weights in kilograms from mixed-unit text."""
    df = read_players(spark, base_dir).select("player_id", "edition", "height", "weight")
    return df.select("player_id", "edition", height_cm().alias("height_cm"), weight_kg().alias("weight_kg"))


PLAYER_UNITS_NORMALIZED_SQL = (
    "SELECT player_id, edition, CAST(CASE "
    "WHEN regexp_matches(trim(height), '^([0-9]+)''([0-9]+)$') THEN round((CAST(regexp_extract(trim(height), "
    "'^([0-9]+)''([0-9]+)$', 1) AS DECIMAL(20,0)) * 12 + CAST(regexp_extract(trim(height), '^([0-9]+)''([0-9]+)$', 2) "
    "AS DECIMAL(20,0))) * 2.54::DECIMAL(4,2), 0) "
    "WHEN regexp_matches(trim(height), '^([0-9]+)cm$') THEN CAST(regexp_extract(trim(height), '^([0-9]+)cm$', 1) "
    "AS DECIMAL(20,0)) END AS INTEGER) AS height_cm, CAST(CASE "
    "WHEN regexp_matches(trim(weight), '^([0-9]+)lbs$') THEN round(CAST(regexp_extract(trim(weight), "
    "'^([0-9]+)lbs$', 1) AS DECIMAL(20,0)) * 0.45359237::DECIMAL(9,8), 0) "
    "WHEN regexp_matches(trim(weight), '^([0-9]+)kg$') THEN CAST(regexp_extract(trim(weight), '^([0-9]+)kg$', 1) "
    "AS DECIMAL(20,0)) END AS INTEGER) AS weight_kg FROM players"
)


def career_span(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: first and last edition, editions rated, best rating and latest name."""
    df = read_players(spark, base_dir).select("player_id", "edition", "updated_at", "overall", "name")
    return df.groupBy("player_id").agg(
        F.min("edition").alias("first_edition"), F.max("edition").alias("last_edition"),
        F.countDistinct("edition").alias("n_editions"), F.max("overall").alias("best_overall"),
        F.max_by("name", F.struct("edition", "updated_at")).alias("latest_name"))


CAREER_SPAN_SQL = (
    "SELECT player_id, min(edition) AS first_edition, max(edition) AS last_edition, "
    "count(DISTINCT edition) AS n_editions, max(overall) AS best_overall, "
    "arg_max(name, (edition, updated_at)) AS latest_name FROM players GROUP BY player_id"
)


def age_band(c: str = "age") -> Column:
    a = F.col(c)
    return (F.when(a < 21, "under 21").when(a <= 24, "21-24").when(a <= 28, "25-28")
             .when(a <= 32, "29-32").when(a >= 33, "33 and over"))


PROFILE_COLUMNS = ["nationality", "age", "overall"]


def nationality_age_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings counted and averaged per edition, nationality and age band."""
    cur = current_ratings(read_players(spark, base_dir), PROFILE_COLUMNS)
    banded = cur.select("edition", "nationality", age_band().alias("age_band"), "overall")
    return banded.groupBy("edition", "nationality", "age_band").agg(
        F.count(F.lit(1)).alias("n_players"), F.avg("overall").alias("avg_overall"))


NATIONALITY_AGE_PROFILE_SQL = (
    "SELECT edition, nationality, CASE WHEN age < 21 THEN 'under 21' WHEN age <= 24 THEN '21-24' "
    "WHEN age <= 28 THEN '25-28' WHEN age <= 32 THEN '29-32' WHEN age >= 33 THEN '33 and over' END AS age_band, "
    f"count(*) AS n_players, avg(overall) AS avg_overall FROM {current_sql(PROFILE_COLUMNS)} GROUP BY 1, 2, 3"
)


# ---------------------------------------------------------------- layout and storage

def players_rebalance_200(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ratings spread round-robin over 200 partitions of near-equal size."""
    return rebalance(read_players(spark, base_dir), 200)


PLAYERS_REBALANCE_200_SQL = "SELECT * FROM players"


def ratings_copy_to_store(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the ratings as headed CSV to a storage folder (replacing any copy) and read it back."""
    target = out_dir or work_dir(spark, "ratings_copy_to_store")
    df = read_players(spark, base_dir)
    delimited.write_delimited(df, target)
    return delimited.read_back(spark, target, df.schema)


RATINGS_COPY_TO_STORE_SQL = "SELECT * FROM players"


def players_write_by_age(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ratings hashed by age into at most seven files, then report rows and files per age."""
    target = out_dir or work_dir(spark, "players_write_by_age")
    df = read_players(spark, base_dir)
    keyed_write(df, target, 7, ["age"], writer=delimited.write_delimited)
    back = delimited.read_back(spark, target, df.schema).withColumn("_file", F.input_file_name())
    return back.groupBy("age").agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_file").alias("n_files"))


PLAYERS_WRITE_BY_AGE_SQL = "SELECT age, count(*) AS n_rows, CAST(1 AS BIGINT) AS n_files FROM players GROUP BY age"


def ratings_current_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the published rows into the stored current ratings (one row per player and edition).

    A later ``updated_at`` replaces, an earlier one never does; reruns change nothing.
    """
    target = table_dir or new_table(spark, "ratings_current")
    return merge_into(spark, target, read_players(spark, base_dir), PLAYER_KEY, "updated_at")


RATINGS_CURRENT_SQL = f"SELECT * FROM {CURRENT_SQL}"


def rating_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player and edition: the current rating and its change since the player's previous edition.

    The current rating is the latest published version of the (player, edition) row. Once reduced
    to those rows a player has one row per edition, so the window over a player's editions is
    bounded by the number of editions, however many rows the table holds.
    """
    cur = current_ratings(read_players(spark, base_dir), ["overall"])
    w = Window.partitionBy("player_id").orderBy(F.col("edition").asc_nulls_first())
    prev = cur.select(*PLAYER_KEY, "overall", F.lag("edition").over(w).alias("prev_edition"),
                      F.lag("overall").over(w).alias("prev_overall"))
    return prev.withColumn("overall_change", F.col("overall") - F.col("prev_overall"))


RATING_PROGRESSION_SQL = (
    "SELECT player_id, edition, overall, prev_edition, prev_overall, overall - prev_overall AS overall_change "
    "FROM (SELECT player_id, edition, overall, "
    "lag(edition) OVER (PARTITION BY player_id ORDER BY edition ASC NULLS FIRST) AS prev_edition, "
    "lag(overall) OVER (PARTITION BY player_id ORDER BY edition ASC NULLS FIRST) AS prev_overall "
    f"FROM {current_sql(['overall'])})"
)


def club_moves(players: DataFrame) -> DataFrame:
    """``edition``, ``club``, ``value`` and ``before.club`` of every player whose club differs from that in their
    previous edition. Having no club counts as a club of its own.

    Like the rating progression, the window sees one row per player and edition.
    """
    cur = current_ratings(players, ["club", "value"])
    before = F.lag(F.struct("club")).over(Window.partitionBy("player_id").orderBy("edition"))
    return (cur.select("edition", "club", "value", before.alias("before"))
            .where(F.col("before").isNotNull() & ~F.col("club").eqNullSafe(F.col("before.club"))))


def club_transfer_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per edition and club, how many players arrived and left, and their market value in euros.

    Having no club gets no row. Unreadable values count as 0.
    """
    moves = (club_moves(read_players(spark, base_dir))
             .withColumn("eur", F.coalesce(money_eur("value"), F.lit(0.0))))
    none, zero = F.lit(0).cast("bigint"), F.lit(0.0)
    arrival = F.struct("club", F.lit(1).cast("bigint").alias("n_in"), none.alias("n_out"),
                       F.col("eur").alias("value_in"), zero.alias("value_out"))
    departure = F.struct(F.col("before.club").alias("club"), none.alias("n_in"), F.lit(1).cast("bigint").alias("n_out"),
                         zero.alias("value_in"), F.col("eur").alias("value_out"))
    return (moves.select("edition", F.inline(F.array(arrival, departure))).where("club is not null")
            .groupBy("edition", "club").agg(F.sum("n_in").alias("n_in"), F.sum("n_out").alias("n_out"),
                                            F.sum("value_in").alias("value_in_eur"), F.sum("value_out").alias("value_out_eur")))


CLUB_TRANSFER_BALANCE_SQL = f"""
WITH rated AS (SELECT edition, club, coalesce({_MONEY_SQL}, 0) AS eur, lag(club) OVER w AS club_before,
                      row_number() OVER w AS n
               FROM {current_sql(["club", "value"])} WINDOW w AS (PARTITION BY player_id ORDER BY edition)),
move AS (SELECT * FROM rated WHERE n > 1 AND club IS DISTINCT FROM club_before),
side AS (SELECT edition, club, 1 AS n_in, 0 AS n_out, eur AS value_in, 0 AS value_out FROM move
         UNION ALL SELECT edition, club_before, 0, 1, 0, eur FROM move)
SELECT edition, club, sum(n_in)::BIGINT AS n_in, sum(n_out)::BIGINT AS n_out,
       sum(value_in) AS value_in_eur, sum(value_out) AS value_out_eur
FROM side WHERE club IS NOT NULL GROUP BY edition, club
"""


def ratings_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """(player, edition) pairs published in more than one version, with when and whether the rating moved.

    Exact repeats are one version, and a missing rating is a value like any other. Both steps are map-side-combined aggregates.
    """
    versions = read_players(spark, base_dir).distinct()
    per_key = versions.groupBy(*PLAYER_KEY).agg(
        F.count(F.lit(1)).alias("n_versions"), F.min("updated_at").alias("first_published"),
        F.max("updated_at").alias("last_published"), F.countDistinct(F.struct("overall")).alias("_ratings"))
    return (per_key.where(F.col("n_versions") > 1)
                   .select(*PLAYER_KEY, "n_versions", "first_published", "last_published",
                           (F.col("_ratings") > 1).alias("overall_changed")))


RATINGS_CORRECTIONS_SQL = (
    "SELECT player_id, edition, count(*) AS n_versions, min(updated_at) AS first_published, "
    "max(updated_at) AS last_published, count(DISTINCT coalesce(overall, -1)) > 1 AS overall_changed "
    "FROM (SELECT DISTINCT * FROM players) GROUP BY player_id, edition HAVING count(*) > 1"
)


def ratings_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ratings by edition, nationality and position, with every subtotal and the grand total.

    The ``all_*`` flags tell a total over a column from ratings that have no value there.
    """
    totals = {"all_editions": "edition", "all_nationalities": "nationality", "all_positions": "position"}
    cur = current_ratings(read_players(spark, base_dir))
    return cur.cube(*totals.values()).agg(
        *[(F.grouping(c) == 1).alias(name) for name, c in totals.items()], F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("player_id").alias("n_players"), F.avg("overall").alias("avg_overall")).where("n_ratings > 0")


RATINGS_CUBE_SQL = f"""
SELECT edition, nationality, position, grouping(edition) = 1 AS all_editions, grouping(nationality) = 1 AS all_nationalities,
       grouping(position) = 1 AS all_positions, count(*) AS n_ratings, count(DISTINCT player_id) AS n_players, avg(overall) AS avg_overall
FROM {CURRENT_SQL} GROUP BY CUBE (edition, nationality, position) HAVING count(*) > 0
"""
