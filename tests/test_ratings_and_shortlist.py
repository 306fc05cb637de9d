"""Fitted club ratings and nearest replacements against plain computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from touchline.plans import shortlist
from touchline.plans.models import club_strength_ratings
from touchline.plans.players import bid_candidates, bid_inputs, expiring_soon
from touchline.sources.league import read_league


def _newton(matches):
    """Strengths by dense Newton steps; the home advantage comes first."""
    clubs = sorted({c for m in matches for c in m[:2]})
    place = {c: k for k, c in enumerate(clubs, 1)}
    x = np.zeros((len(matches), len(clubs) + 1))
    x[:, 0] = 1
    for row, (home, away, _) in zip(x, matches):
        row[place[home]], row[place[away]] = 1, -1
    y, s = np.array([m[2] for m in matches]), np.zeros(len(clubs) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ s))
        s -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(s)), x.T @ (p - y) + s)
    return {c: 1500 + s[k] * 400 / np.log(10) for c, k in place.items()}, 1 / (1 + np.exp(-s[0]))


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_club_ratings_are_the_minimum_of_the_penalised_loss(spark, request, sample):
    lg = read_league(spark, request.getfixturevalue(sample))
    matches = [(m.home_team_id, m.away_team_id, 0.5 if m.result == 0 else float(m.result == m.home_team_id)) for m in lg.match_team.collect()
               if m.home_team_id != m.away_team_id and m.result is not None and m.result in (0, m.home_team_id, m.away_team_id)]
    want, chance = _newton(matches)
    got = club_strength_ratings(lg).collect()
    assert {r.team_id: r.rating for r in got} == pytest.approx(want, abs=1e-3)
    assert got[0].home_chance == pytest.approx(chance, abs=1e-6)
    assert sum(r.matches for r in got) == 2 * len(matches)
    assert np.mean([r.rating for r in got]) == pytest.approx(1500, abs=1e-6)


def test_no_matches_give_no_ratings(spark, sf001):
    lg = read_league(spark, sf001)
    assert club_strength_ratings(lg.replace(match_team=lg.match_team.limit(0))).collect() == []


@pytest.mark.parametrize("box", [32, 4])
def test_shortlist_holds_the_nearest_of_all_candidates(spark, sf001, monkeypatch, box):
    monkeypatch.setattr(shortlist.build_boxes, "__defaults__", (box,))
    lg = read_league(spark, sf001)
    rates = {r.player_id: np.array([r[c] / r.matches_played for c in shortlist.RATES]) for r in bid_inputs(lg).collect() if r.matches_played > 0}
    spread = np.std(list(rates.values()), axis=0)
    position = {r.player_id: r.position for r in lg.player.collect()}
    bids = {r.player_id: r.bid for r in bid_candidates(lg).collect()}
    groups = defaultdict(list)
    for player in bids.keys() & rates.keys():
        groups[position[player]].append(player)
    found = defaultdict(list)
    for r in shortlist.replacement_shortlist(lg).orderBy("player_id", "rank").collect():
        found[r.player_id].append(r)
    for player in {r.player_id for r in expiring_soon(lg).collect()} & rates.keys():
        if position[player] is None:
            continue
        away = {c: np.sqrt((((rates[c] - rates[player]) / np.where(spread, spread, 1)) ** 2).sum()) for c in groups[position[player]] if c != player}
        assert [r.distance for r in found[player]] == pytest.approx(sorted(away.values())[:5], abs=1e-9)
        assert [r["rank"] for r in found.pop(player)] == list(range(1, min(5, len(away)) + 1)) if away else player not in found
    assert not any(found.values())


def test_boxes_cover_every_point_once():
    points = np.random.default_rng(3).integers(0, 4, (500, 4)).astype(float)
    boxes = shortlist.build_boxes(points, 8)
    inside = ((points[:, None] >= boxes.low) & (points[:, None] < boxes.high)).all(2)
    assert (inside.sum(1) == 1).all() and len(boxes.low) > 20
    assert (boxes.of(points) == inside.argmax(1)).all()
    equal = shortlist.build_boxes(np.ones((100, 4)), 8)
    assert len(equal.low) == 1
