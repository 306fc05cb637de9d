"""Title chances against seasons small enough to work out, and laws on the sample league."""

from __future__ import annotations

import itertools
import math

import pytest

from touchline.plans import title_race
from touchline.sources import schemas
from touchline.sources.league import read_league


def _league(spark, sf0001, rows):
    """Made-up matches (season, home, away, result)."""
    matches = [(k, season, home, away, None, None, result) for k, (season, home, away, result) in enumerate(rows)]
    columns = ("match_id", "season", "home_team_id", "away_team_id", "home_score", "away_score", "result")
    frame = spark.createDataFrame(matches, "match_id long, season int, home_team_id long, away_team_id long, home_score int, away_score int, result long")
    assert set(columns) == set(schemas.MATCH_TEAM.fieldNames())
    return read_league(spark, sf0001).replace(match_team=frame)


def test_chances_equal_those_of_all_possible_endings(spark, sf0001):
    lg = _league(spark, sf0001, [
        (2024, 1, 2, 1), (2024, 2, 3, 0), (2024, 3, 1, 3), (2024, 4, 4, 4), (2024, 2, 1, 99),
        (2024, 1, 3, None), (2024, 2, 1, None), (2024, 3, 2, None), (2023, 1, 2, 2)])
    fixtures = title_race.fixture_chances(lg, title_race.club_strength_ratings(lg)).collect()
    assert all(f.draw == pytest.approx(1 / 4) for f in fixtures)
    wins, titles = dict.fromkeys((1, 2, 3), 0.0), dict.fromkeys((1, 2, 3), 0.0)
    for ending in itertools.product(range(3), repeat=len(fixtures)):
        chance, table = 1.0, {1: 1, 2: 0, 3: 1}
        for f, result in zip(fixtures, ending):
            chance *= (f.home_win, f.draw, 1 - f.home_win - f.draw)[result]
            if result != 1:
                table[f.home_team_id if result == 0 else f.away_team_id] += 1
        best = [c for c in table if table[c] == max(table.values())]
        for c in table:
            wins[c] += chance * table[c]
            titles[c] += chance * (c in best) / len(best)
    got = {r.team_id: r for r in title_race.title_race(lg).collect()}
    assert {c: r.wins for c, r in got.items()} == {1: 1, 2: 0, 3: 1}
    assert {c: r.remaining for c, r in got.items()} == {1: 2, 2: 2, 3: 2}
    assert {c: r.expected_wins for c, r in got.items()} == pytest.approx(wins)
    assert {c: r.title_chance for c, r in got.items()} == pytest.approx(titles, abs=0.015)


def test_unrated_clubs_are_even(spark, sf0001):
    lg = _league(spark, sf0001, [(2025, 1, 2, None)])
    assert {r.team_id: (r.expected_wins, round(r.title_chance, 1)) for r in title_race.title_race(lg).collect()} == {1: (0.5, 0.5), 2: (0.5, 0.5)}


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_chances_of_a_season_sum_to_one_and_repeat(spark, request, sample):
    lg = read_league(spark, request.getfixturevalue(sample))
    rows = title_race.title_race(lg).collect()
    open_seasons = {r.season for r in lg.match_team.where("result IS NULL AND home_team_id <> away_team_id").select("season").distinct().collect()}
    assert {r.season for r in rows} == open_seasons
    for season in open_seasons:
        assert math.isclose(sum(r.title_chance for r in rows if r.season == season), 1, abs_tol=1e-9)
    assert sorted(rows) == sorted(title_race.title_race(lg).collect())
