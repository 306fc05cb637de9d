"""Reports on the hand-checked mini league, in both the legacy and the corrected reading."""

import pytest

from touchline.plans import players, teams
from tests.mini_league import mini_league


@pytest.fixture(scope="module")
def lg(spark):
    return mini_league(spark)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_squad_overview(lg):
    got = _by(players.squad_overview(lg), "player_name")
    want = {"Ana": (24, "Brook", 15, 12), "Bo": (28, "Ashford", 3, 10), "Cy": (34, "Brook", 0, 0),
            "Di": (21, "No Team", 0, 0), "Ed": (22, "Cliff", 0, 0), "Flo": (25, "Ashford", 0, 9)}
    assert {k: (r.age, r.team, r.goals, r.assists) for k, r in got.items()} == want


def test_expiring_contracts_filter_before_pick(lg):
    got = {(r.player_id, r.team_id, r.contract_end_date.isoformat()) for r in players.expiring_contracts(lg).collect()}
    assert got == {(1, 1, "2021-12-31"), (2, 1, "2025-01-31"), (3, 2, "2024-02-28"), (5, 3, "2024-12-01")}


def test_expiring_soon_pick_before_filter(lg):
    assert [r.name for r in players.expiring_soon(lg).collect()] == ["Bo"]


@pytest.mark.parametrize("corrected,want", [
    (False, {1: 140035, 2: 44535, 3: -73965, 4: -104965, 6: -67965}),
    (True, {1: 315000, 2: 219500, 3: 101000, 4: 70000, 6: 107000}),
])
def test_estimate_bid(lg, corrected, want):
    got = {r.player_id: r.bid for r in players.estimate_bid(lg, corrected=corrected).collect()}
    assert got == pytest.approx(want)


@pytest.mark.parametrize("corrected,want", [
    (False, {"Ashford": (5, 1, 0, 83.333333), "Brook": (3, 1, 0, 75.0), "Cliff": (2, 0, 0, 100.0), "Dale": (0, 0, 0, 0.0)}),
    (True, {"Ashford": (3, 1, 2, 50.0), "Brook": (2, 1, 1, 50.0), "Cliff": (0, 0, 2, 0.0), "Dale": (0, 0, 0, 0.0)}),
])
def test_team_record(lg, corrected, want):
    got = _by(teams.team_record(lg, corrected=corrected), "team_name")
    for name, (w, d, lo, pct) in want.items():
        r = got[name]
        assert (r.wins, r.draws, r.losses) == (w, d, lo)
        assert r.win_pct == pytest.approx(pct, abs=1e-5)


def test_team_season_record(lg):
    got = {r.team_id: tuple(r)[1:] for r in teams.team_season_record(lg).collect()}
    assert got == {1: (2, 1, 0, 2, 5, -3), 2: (2, 1, 0, 5, 2, 3)}
    got = {r.team_id: tuple(r)[1:4] for r in teams.team_season_record(lg, corrected=True).collect()}
    assert got == {1: (0, 1, 2), 2: (2, 1, 0)}


@pytest.mark.parametrize("corrected,want", [
    (False, [("Cliff", 100, 2, 0, 0), ("Ashford", 83.33, 20, 0.96, 0), ("Brook", 75, 10, 0, 6), ("Dale", 0, 0, 0, 0)]),
    (True, [("Ashford", 50, 20, 1.10, 0), ("Brook", 50, 10, 0, 6), ("Cliff", 0, 2, 0, 0), ("Dale", 0, 0, 0, 0)]),
])
def test_team_ratings(lg, corrected, want):
    got = _by(teams.team_ratings(lg, corrected=corrected), "team_name")
    for name, pct, attack, mid, dfn in want:
        r = got[name]
        assert (r.win_pct, r.attack, r.midfield, r.defense) == pytest.approx((pct, attack, mid, dfn), abs=0.01)


def test_offer_team_win_rate(lg):
    got = {r.offer_id: (r.total_matches, r.wins, round(r.win_pct, 2)) for r in teams.offer_team_win_rate(lg).collect()}
    assert got == {1: (6, 2, 33.33), 2: (2, 0, 0.0), 3: (0, 0, 0.0), 4: (4, 2, 50.0)}
    got = {r.offer_id: (r.total_matches, r.wins) for r in teams.offer_team_win_rate(lg, corrected=True).collect()}
    assert got[1] == (6, 3)


def test_career_latest_and_current_team(lg):
    totals = _by(players.player_career_totals(lg), "player_id")
    assert tuple(totals[1])[1:] == (30, 15, 12, 0, 3, 3, 1)
    assert tuple(totals[5])[1:] == (0,) * 7
    latest = _by(players.player_latest_season(lg), "player_id")
    assert tuple(latest[1])[2:] == (20, 10, 10, 0, 2, 2, 1) and 5 not in latest
    current = {r.player_name: r.team_name for r in players.player_current_team(lg).collect()}
    assert current == {"Ana": "Brook", "Bo": "Ashford", "Cy": "Brook", "Ed": "Cliff", "Flo": "Ashford"}


def test_team_roster_order_and_repeats(lg):
    rows = players.team_roster(lg).where("team_id = 1").collect()
    assert sorted(r.player_id for r in rows) == [1, 2, 2, 6]


def test_lenient_name_collation(spark, data_root):
    import os

    from touchline.plans import market
    from touchline.sources.league import read_league

    folder = os.path.join(data_root, "sf0.01")
    exact = read_league(spark, folder)
    lenient = read_league(spark, folder, name_collation="UTF8_LCASE_RTRIM")
    exact_hits = market.player_offers(exact).where("team_id IS NOT NULL").count()
    lenient_hits = market.player_offers(lenient).where("team_id IS NOT NULL").count()
    # Offers naming a club in another case or with trailing spaces now find it.
    assert lenient_hits > exact_hits
    loose = market.unmatched_offers(exact).where("candidates >= 1").count()
    assert lenient_hits >= exact_hits + loose
    assert teams.team_ratings(lenient).count() == exact.team.count()
