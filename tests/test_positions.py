"""Inferred positions: accuracy on players held out, and what is written back."""

from __future__ import annotations

from collections import Counter

import pytest

from touchline.plans.positions import POSITIONS, infer_positions
from touchline.sources.league import read_league


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_positions_of_held_out_players_are_found_and_only_unknown_ones_filled(spark, request, sample, scratch):
    lg = read_league(spark, request.getfixturevalue(sample))
    stored = {r.player_id: r for r in lg.player.collect()}
    meant = {p: next((s for s in POSITIONS if r.position and r.position.strip().lower() == s.lower()), None) for p, r in stored.items()}
    with_stats = {r.player_id for r in lg.performance.select("player_id").distinct().collect()} & stored.keys()
    found = {r.player_id: r for r in infer_positions(lg, f"{scratch}/run").collect()}
    assert found.keys() == {p for p in with_stats if meant[p] is None or p % 5 == 0}
    assert all(r.split == ("holdout" if meant[p] else "unknown") and 0.25 <= r.confidence <= 1 for p, r in found.items())
    held_out = [p for p, r in found.items() if r.split == "holdout"]
    commonest = Counter(meant[p] for p in with_stats if meant[p] and p % 5).most_common(1)[0][0]
    wrong, by_guess = (sum(guess(p) != meant[p] for p in held_out) for guess in (lambda p: found[p].predicted, lambda p: commonest))
    print("wrong", wrong, "by guess", by_guess, "of", len(held_out))
    assert wrong <= by_guess / 4
    for r in spark.read.parquet(f"{scratch}/run/player").collect():
        old = stored.pop(r.player_id)
        position = found[r.player_id].predicted if r.player_id in found and found[r.player_id].split == "unknown" else old.position
        assert tuple(r) == (*old[:3], position, old[4])
    assert not stored


def test_no_known_position_gives_no_prediction(spark, sf001, scratch):
    lg = read_league(spark, sf001)
    nobody = lg.replace(player=lg.player.selectExpr("player_id", "name", "nationality", "CAST(NULL AS STRING) AS position", "dob"))
    assert infer_positions(nobody, f"{scratch}/none").collect() == []
