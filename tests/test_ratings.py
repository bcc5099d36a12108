import datetime as dt

import pytest

from tessera.plans import countries, ratings as rt
from tests.conftest import assert_same, dataset, duck

ORACLE = [
    (rt.players_schema_report, rt.PLAYERS_SCHEMA_REPORT_SQL, False),
    (rt.players_preview, rt.PLAYERS_PREVIEW_SQL, True),
    (rt.players_over_28, rt.PLAYERS_OVER_28_SQL, False),
    (rt.players_over_28_by_age, rt.PLAYERS_OVER_28_BY_AGE_SQL, True),
    (rt.age_avg_overall, rt.AGE_AVG_OVERALL_SQL, False),
    (rt.age_overall_dense_rank, rt.AGE_OVERALL_DENSE_RANK_SQL, False),
    (rt.photo_tokens, rt.PHOTO_TOKENS_SQL, False),
    (rt.photo_token_counts, rt.PHOTO_TOKEN_COUNTS_SQL, False),
    (rt.players_at_max_overall, rt.PLAYERS_AT_MAX_OVERALL_SQL, True),
    (rt.players_at_min_overall, rt.PLAYERS_AT_MIN_OVERALL_SQL, False),
    (rt.players_above_avg_overall, rt.PLAYERS_ABOVE_AVG_OVERALL_SQL, False),
    (rt.rating_summary, rt.RATING_SUMMARY_SQL, False),
    (rt.top_player_per_age, rt.TOP_PLAYER_PER_AGE_SQL, False),
    (rt.players_above_club_avg, rt.PLAYERS_ABOVE_CLUB_AVG_SQL, False),
    (rt.club_strength, rt.CLUB_STRENGTH_SQL, False),
    (rt.value_by_position, rt.VALUE_BY_POSITION_SQL, False),
    (rt.player_units_normalized, rt.PLAYER_UNITS_NORMALIZED_SQL, False),
    (rt.nationality_age_profile, rt.NATIONALITY_AGE_PROFILE_SQL, False),
    (rt.career_span, rt.CAREER_SPAN_SQL, False),
    (rt.rating_progression, rt.RATING_PROGRESSION_SQL, False),
    (rt.ratings_corrections, rt.RATINGS_CORRECTIONS_SQL, False),
    (rt.club_transfer_balance, rt.CLUB_TRANSFER_BALANCE_SQL, False),
    (rt.ratings_cube, rt.RATINGS_CUBE_SQL, False),
    (rt.overall_row_number, rt.OVERALL_ROW_NUMBER_SQL, False),
    (rt.players_rebalance_200, rt.PLAYERS_REBALANCE_200_SQL, False),
    (rt.ratings_copy_to_store, rt.RATINGS_COPY_TO_STORE_SQL, False),
    (rt.players_write_by_age, rt.PLAYERS_WRITE_BY_AGE_SQL, False),
    (countries.countries_timezones_clean, countries.COUNTRIES_TIMEZONES_CLEAN_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,ordered", ORACLE, ids=[j.__name__ for j, _, _ in ORACLE])
def test_matches_sql(spark, folder, job, sql, ordered):
    base = dataset(folder)
    assert_same(job(spark, base), duck(base), sql, ordered=ordered)


def test_a_rating_corrected_from_null_has_changed(spark, scratch):
    # Made-up versions: null to 70, and a change that leaves the rating as it was.
    t, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    rows = [(1, 2020, None, t), (1, 2020, 70, later), (2, 2020, 60, t), (2, 2020, 60, later)]
    spark.createDataFrame(rows, "player_id bigint, edition int, overall int, updated_at timestamp") \
         .write.parquet(f"{scratch}/players.parquet")
    got = {r["player_id"]: r["overall_changed"] for r in rt.ratings_corrections(spark, scratch).collect()}
    assert got == {1: True, 2: False}


def test_rating_progression_on_hand_made_rows(spark, scratch):
    t = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 6, 1)
    # Made-up ratings: a correction, an exact repeat, a skipped edition and a null rating.
    rows = [(1, 2020, 60, t), (1, 2021, 64, t), (1, 2021, 66, later), (1, 2021, 66, later), (1, 2023, None, t),
            (1, 2024, 70, t), (2, 2022, 75, t)]
    spark.createDataFrame(rows, "player_id bigint, edition int, overall int, updated_at timestamp") \
         .write.parquet(f"{scratch}/players.parquet")
    got = sorted(tuple(r) for r in rt.rating_progression(spark, scratch).collect())
    assert got == [(1, 2020, 60, None, None, None), (1, 2021, 66, 2020, 60, 6), (1, 2023, None, 2021, 66, None),
                   (1, 2024, 70, 2023, None, None), (2, 2022, 75, None, None, None)]
