import numpy as np
import pytest

from tessera.plans import scouting
from tessera.plans.ratings import current_sql
from tests.conftest import assert_same, dataset, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_best_value_players_match_sql(spark, folder):
    base = dataset(folder)
    assert_same(scouting.best_value_players(spark, base), duck(base), scouting.BEST_VALUE_PLAYERS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_club_influence_solves_its_equations(spark, folder):
    base = dataset(folder)
    moves = duck(base).execute(f"""
        SELECT before, club, count(*) FROM (
            SELECT club, lag(club) OVER (PARTITION BY player_id ORDER BY edition) AS before FROM {current_sql(["club", "value"])})
        WHERE before <> club GROUP BY before, club""").fetchall()
    clubs = sorted({c for m in moves for c in m[:2]})
    place, n = {c: k for k, c in enumerate(clubs)}, len(clubs)
    passed = np.zeros((n, n))
    for source, target, count in moves:
        passed[place[source], place[target]] = count
    arrivals = passed.sum(axis=0)
    passed = np.where(arrivals > 0, passed / np.maximum(arrivals, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    got = dict(map(tuple, scouting.club_transfer_influence(spark, base).collect()))
    assert sorted(got) == clubs and n > 0
    assert np.allclose([got[c] for c in clubs], exact, rtol=1e-3, atol=0)
