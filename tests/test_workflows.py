"""Write workflows on the mini league: hand-checked outcomes and batch-equals-sequence checks."""

import datetime as dt
import os
import tempfile

import pytest

from touchline.plans import workflows
from tests.mini_league import forms, mini_league, stat_lines


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="touchline-wf-"), "run")


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def lg(spark):
    return mini_league(spark)


def test_accept_offer_adds_contract_transfer_and_clears_offers(spark, lg):
    batch = forms(spark, [(1, "acceptance", {"offer_id": "1"}), (2, "acceptance", {"offer_id": " 4 "})])
    res = workflows.accept_offers(lg, batch, _folder())
    out = {r.request_id: r for r in res.outcome.collect()}
    assert out[1].reject_reason is None and out[2].reject_reason == "no_contract"
    new_contract = res.league.contract.where("contract_id = 8").collect()[0]
    assert (new_contract.player_id, new_contract.team_id, float(new_contract.salary)) == (3, 1, 9000.0)
    assert (new_contract.start_date, new_contract.end_date) == (dt.date(2024, 2, 29), dt.date(2027, 2, 28))
    t = res.league.transfer.where("transfer_id = 2").collect()[0]
    assert (t.old_contract_id, t.new_contract_id, t.transfer_date, float(t.fee)) == (5, 8, dt.date(2024, 12, 1), 9000.0)
    assert sorted(r.offer_id for r in res.league.offer.collect()) == [3, 4]


def test_accept_offer_rules_in_order(spark, lg):
    batch = forms(spark, [
        (1, "acceptance", {"offer_id": "x"}),
        (2, "acceptance", {"offer_id": "99"}),
        (3, "acceptance", {"offer_id": "2", "acting_player_id": "4"}),
        (4, "acceptance", {"offer_id": "3"}),
        (5, "acceptance", {"offer_id": "2"}),
        (6, "acceptance", {"offer_id": "1"}),
    ])
    res = workflows.accept_offers(lg, batch, _folder())
    got = {r.request_id: r.reject_reason for r in res.outcome.collect()}
    # offer 3 names a club (Dale) that exists; offer 1 was deleted when request 5 moved player 3.
    assert got == {1: "bad_offer", 2: "unknown_offer", 3: "wrong_player", 4: None, 5: None, 6: "unknown_offer"}
    ids = {r.request_id: (r.contract_id, r.transfer_id) for r in res.outcome.collect() if r.reject_reason is None}
    assert ids == {4: (8, 2), 5: (9, 3)}


def test_remove_player_cascades(spark, lg):
    res = workflows.remove_players(lg, forms(spark, [(1, "player_removal", {"target_id": "1"}), (2, "player_removal", {"target_id": "1"})]), _folder())
    got = {r.request_id: (r.reject_reason, r.removed_rows) for r in res.outcome.collect()}
    assert got[2] == ("unknown_player", 0)
    new = res.league
    counts = [new.player.count(), new.contract.count(), new.performance.count(), new.offer.count(), new.transfer.count()]
    assert counts == [5, 5, 5, 4, 0]
    # transfer, two contracts, two seasons, one login and the player row
    assert got[1] == (None, 7)


def test_remove_team_relegates_every_former_player(spark, lg):
    res = workflows.remove_teams(lg, forms(spark, [(1, "team_removal", {"target_id": "1"})]), _folder())
    new = res.league
    assert sorted(r.player_id for r in new.player.collect()) == [3, 4, 5]
    assert sorted(r.contract_id for r in new.contract.collect()) == [5, 6]
    assert sorted(r.offer_id for r in new.offer.collect()) == [1, 2, 4]
    assert new.transfer.count() == 0 and new.match_team.count() == 6
    assert sorted(r.team_id for r in new.team.collect()) == [2, 3, 4]
    assert res.outcome.collect()[0].removed_players == 3


def test_stat_lines_add_to_latest_season(spark, lg):
    lines = stat_lines(spark, [(1, "3", "1", "1", "", "", "", ""), (2, "5", "1", "", "", "", "", ""), (3, "x", "", "", "", "", "", "")])
    res = workflows.apply_stat_lines(lg, lines, _folder())
    row = res.outcome.where("player_id = 3 AND season = 2024").collect()[0]
    assert tuple(row)[2:] == (11, 1, None, 0, 30, 4, 1)
    rejected = {r.request_id: r.reject_reason for r in spark.read.parquet(res.folder + "/rejected").collect()}
    assert rejected == {2: "no_performance", 3: "bad_player"}
    assert res.outcome.count() == 7


def test_register_and_record_give_dense_ids_in_request_order(spark, lg):
    players_batch = forms(spark, [
        (5, "player", {"name": " Gus ", "dob": "2001-2-3", "nationality": "NO", "position": "Forward", "team_id": "2"}),
        (3, "player", {"name": "Hal", "dob": "2001-02-30", "nationality": "NO", "position": "Forward", "team_id": "2"}),
        (9, "player", {"name": "Ivo", "dob": "2000-01-01", "nationality": "NO", "position": "Forward", "team_id": "9"}),
        (1, "player", {"name": "Jo", "dob": "1999-12-31", "nationality": "PL", "position": "Defender", "team_id": "1"}),
    ])
    res = workflows.register_players(lg, players_batch, _folder())
    got = {r.request_id: (r.reject_reason, r.player_id, r.contract_id) for r in res.outcome.collect()}
    assert got == {1: (None, 7, 8), 3: ("bad_dob", None, None), 5: (None, 8, 9), 9: ("unknown_team", None, None)}
    assert res.league.player.where("player_id = 8").collect()[0].name == "Gus"
    assert res.league.player_login.where("player_id = 8").collect()[0].username == "P8"
    c = res.league.contract.where("contract_id = 8").collect()[0]
    assert (c.start_date, c.end_date, float(c.salary)) == (dt.date(2024, 12, 1), dt.date(2027, 12, 1), 0.0)

    teams_batch = forms(spark, [
        (1, "team", {"name": "Eden", "founding_year": "1800", "stadium": "E"}),
        (2, "team", {"name": "Eden", "founding_year": "1990", "stadium": "E2"}),
        (3, "team", {"name": "Ashford", "founding_year": "1990", "stadium": "A"}),
        (4, "team", {"name": "Fen", "founding_year": "2025", "stadium": "F"}),
        (5, "team", {"name": "eden", "founding_year": "2024", "stadium": "e"}),
    ])
    res = workflows.register_teams(lg, teams_batch, _folder())
    got = {r.request_id: (r.reject_reason, r.team_id) for r in res.outcome.collect()}
    assert got == {1: (None, 5), 2: ("name_taken", None), 3: ("name_taken", None), 4: ("bad_year", None), 5: (None, 6)}

    match_batch = forms(spark, [
        (1, "match", {"home_team_id": "1", "home_score": "2", "away_team_id": "1", "away_score": "-1"}),
        (2, "match", {"home_team_id": "2", "home_score": "1.5", "away_team_id": "1", "away_score": "0"}),
        (3, "match", {"home_team_id": "2", "home_score": "0", "away_team_id": "7", "away_score": "0"}),
        (4, "match", {"home_team_id": "2", "home_score": "3", "away_team_id": "3", "away_score": "3"}),
    ])
    res = workflows.record_matches(lg, match_batch, _folder())
    got = {r.request_id: (r.reject_reason, r.match_id, r.result) for r in res.outcome.collect()}
    assert got == {1: (None, 7, 1), 2: ("bad_score", None, None), 3: ("unknown_team", None, None), 4: (None, 8, 0)}
    assert res.league.match_header.where("match_id = 8").collect()[0].match_date == dt.date(2024, 12, 1)


def test_place_offers(spark, lg):
    batch = forms(spark, [
        (1, "offer", {"player_id": "1", "team_id": "3", "amount": "1e3", "estimated_bid": None}),
        (2, "offer", {"player_id": "1", "team_id": "3", "amount": "100", "estimated_bid": "200"}),
        (3, "offer", {"player_id": "1", "team_id": "3", "amount": "nan"}),
        (4, "offer", {"player_id": "1", "team_id": "3", "amount": "5", "estimated_bid": "abc"}),
        (5, "offer", {"player_id": "77", "team_id": "3", "amount": "5"}),
        (6, "offer", {"player_id": "2", "team_id": "8", "amount": "5"}),
    ])
    res = workflows.place_offers(lg, batch, _folder())
    got = {r.request_id: (r.reject_reason, r.offer_id, r.below_estimate) for r in res.outcome.collect()}
    assert got == {1: (None, 5, False), 2: (None, 6, True), 3: ("bad_amount", None, False), 4: ("bad_estimate", None, False),
                   5: ("unknown_player", None, False), 6: ("unknown_team", None, False)}
    assert _rows(res.league.offer.where("offer_id >= 5"), "offer_id", "team_name") == [(5, "Cliff"), (6, "Cliff")]


def _apply_one_by_one(spark, lg, step, requests):
    for req in sorted(requests, key=lambda r: r[0]):
        lg = step(lg, forms(spark, [req]), _folder()).league
    return lg


def _tables(lg, names):
    return {n: sorted(tuple(r) for r in getattr(lg, n).collect()) for n in names}


def test_accept_batch_equals_sequence(spark, lg):
    requests = [(1, "acceptance", {"offer_id": "2"}), (2, "acceptance", {"offer_id": "1"}), (3, "acceptance", {"offer_id": "3"}),
                (4, "acceptance", {"offer_id": "4"}), (5, "acceptance", {"offer_id": "3", "acting_player_id": "2"})]
    batch = workflows.accept_offers(lg, forms(spark, requests), _folder()).league
    seq = _apply_one_by_one(spark, lg, workflows.accept_offers, requests)
    assert _tables(batch, ["contract", "transfer", "offer"]) == _tables(seq, ["contract", "transfer", "offer"])


def test_removals_batch_equals_sequence(spark, lg):
    names = ["player", "player_login", "contract", "transfer", "performance", "offer", "team", "team_login"]
    requests = [(1, "player_removal", {"target_id": "2"}), (2, "player_removal", {"target_id": "2"}),
                (3, "player_removal", {"target_id": "6"}), (4, "player_removal", {"target_id": "-"})]
    batch = workflows.remove_players(lg, forms(spark, requests), _folder()).league
    seq = _apply_one_by_one(spark, lg, workflows.remove_players, requests)
    assert _tables(batch, names) == _tables(seq, names)
    requests = [(1, "team_removal", {"target_id": "2"}), (2, "team_removal", {"target_id": "1"}), (3, "team_removal", {"target_id": "2"})]
    batch = workflows.remove_teams(lg, forms(spark, requests), _folder())
    seq = _apply_one_by_one(spark, lg, workflows.remove_teams, requests)
    assert _tables(batch.league, names) == _tables(seq, names)
    got = {r.request_id: (r.reject_reason, r.removed_players) for r in batch.outcome.collect()}
    assert got == {1: (None, 2), 2: (None, 2), 3: ("unknown_team", 0)}


def test_form_log_applies_kinds_in_dependency_order(spark, lg):
    log = forms(spark, [
        (1, "team", {"name": "Eden", "founding_year": "1990", "stadium": "E"}),
        (2, "player", {"name": "Gus", "dob": "2001-02-03", "nationality": "NO", "position": "Forward", "team_id": "5"}),
        (3, "offer", {"player_id": "7", "team_id": "5", "amount": "100"}),
        (4, "acceptance", {"offer_id": "5"}),
        (5, "player_removal", {"target_id": "4"}),
    ])
    lines = stat_lines(spark, [(1, "7", "2", "", "", "", "", "")])
    res = workflows.apply_form_log(lg, log, lines, _folder())
    got = {(r.form, r.request_id): r.reject_reason for r in res.outcome.collect()}
    assert got == {("team", 1): None, ("player", 2): None, ("offer", 3): None, ("acceptance", 4): None, ("player_removal", 5): None}
    new = res.league
    assert new.team.where("team_id = 5").count() == 1
    gus = new.performance.where("player_id = 7").collect()[0]
    assert (gus.season, gus.matches_played, gus.goals) == (2024, 1, 2)
    moved = new.contract.where("player_id = 7").orderBy("contract_id").collect()
    assert [c.team_id for c in moved] == [5, 5] and new.offer.where("player_id = 7").count() == 0
    assert new.player.where("player_id = 4").count() == 0


def test_stat_lines_with_one_player_holding_a_third(spark, lg):
    # Made-up lines: player 1 sends a third of them, the rest spread over players 2, 3, 4 and 6.
    rows, expect = [], {}
    others = [2, 3, 4, 6]
    for i in range(1, 1201):
        pid = 1 if i % 3 == 0 else others[i % 4]
        goals = i % 3
        rows.append((i, str(pid), str(goals), "", "", "", "", ""))
        n, g = expect.get(pid, (0, 0))
        expect[pid] = (n + 1, g + goals)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        res = workflows.apply_stat_lines(lg, stat_lines(spark, rows), _folder())
        latest = {r.player_id: (r.matches_played, r.goals) for r in res.outcome.where("season = 2024").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    base = {1: (20, 10), 2: (20, 2), 3: (10, 0), 4: (0, 0), 6: (10, 0)}
    assert latest == {p: (base[p][0] + expect[p][0], base[p][1] + expect[p][1]) for p in base}
