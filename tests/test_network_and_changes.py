"""The transfer network, players registered twice, form at transfers, match days and changes between versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.mini_league import mini_league
from touchline import jobs
from touchline.plans import changes, match_day, transfer_form
from touchline.plans.duplicates import duplicate_players
from touchline.plans.network import club_network_rank
from touchline.sources import schemas, versions
from touchline.sources.league import read_league

SAMPLES = pytest.mark.parametrize("sample,con", [("sf001", "duck"), ("odd", "duck_odd")])


@SAMPLES
def test_form_at_transfers_and_match_day_match_reference_sql(spark, request, sample, con):
    folder, con = request.getfixturevalue(sample), request.getfixturevalue(con)
    assert assert_same_rows(jobs.player_at_transfer(spark, folder), con, transfer_form.PLAYER_AT_TRANSFER_SQL)
    assert assert_same_rows(jobs.match_day(spark, folder), con, match_day.MATCH_DAY_SQL)


def test_a_player_with_most_contracts_is_looked_up_by_date(spark):
    draw, day = random.Random(5), dt.date(2020, 1, 1)
    # Made up for the test: one player signs nearly all contracts, many on the same day.
    contracts = [(n, 7 if n % 10 else 8, 1, None, day + dt.timedelta(draw.randrange(90)), None) for n in range(1, 401)]
    transfers = [(n, None, draw.randrange(1, 420), day + dt.timedelta(draw.randrange(-5, 95)), None) for n in range(300)]
    lg = mini_league(spark, contract=contracts, transfer=transfers)
    by_id = {c[0]: c for c in contracts}
    for r in transfer_form.player_at_transfer(lg).collect():
        _, _, new, when, _ = transfers[r.transfer_id]
        player = by_id[new][1] if new in by_id else None
        held = [(c[4], c[0]) for c in contracts if c[1] == player and c[0] != new and c[4] <= when]
        assert (r.player_id, r.previous_contract_id) == (player, max(held)[1] if held else None)


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_network_scores_solve_the_dense_equations(spark, request, sample):
    lg = read_league(spark, request.getfixturevalue(sample))
    club = {c.contract_id: c.team_id for c in lg.contract.collect()}
    moves = [(club[t.old_contract_id], club[t.new_contract_id]) for t in lg.transfer.collect() if {t.old_contract_id, t.new_contract_id} <= club.keys()]
    moves = [m for m in moves if m[0] != m[1]]
    clubs = sorted({c for m in moves for c in m})
    passed = np.zeros((len(clubs), len(clubs)))
    for seller, buyer in moves:
        passed[clubs.index(buyer), clubs.index(seller)] += 1
    left = passed.sum(0)
    passed = np.where(left > 0, passed / np.where(left > 0, left, 1), 1 / len(clubs))
    want = np.linalg.solve(np.eye(len(clubs)) - 0.85 * passed, np.full(len(clubs), 0.15 / len(clubs)))
    got = {r.team_id: r for r in club_network_rank(lg).collect()}
    assert {c: r.score for c, r in got.items()} == pytest.approx(dict(zip(clubs, want)), rel=1e-7)
    assert sum(r.transfers_in for r in got.values()) == sum(r.transfers_out for r in got.values()) == len(moves)


def test_clubs_nobody_left_share_their_score(spark):
    lg = mini_league(spark)
    got = {r.team_id: r.score for r in club_network_rank(lg).collect()}
    assert got[1] + got[2] == pytest.approx(1) and got[2] / got[1] == pytest.approx(1.85)
    assert club_network_rank(lg.replace(transfer=lg.transfer.limit(0))).collect() == []


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _groups(players: list[tuple]) -> set[tuple]:
    """(player, group, size, matches) by comparing everyone with everyone."""
    known = [(p[0], " ".join(p[1].split()).lower(), p[4]) for p in players if p[4] is not None]
    near, group = defaultdict(set), {p[0]: p[0] for p in known}
    by_dob = defaultdict(list)
    for p in known:
        for left_out in range(3):
            by_dob[left_out, *[v for k, v in enumerate((p[2].year, p[2].month, p[2].day)) if k != left_out]].append(p)
    for same in by_dob.values():
        for a in same:
            near[a[0]] |= {b[0] for b in same if b[0] != a[0] and abs(len(a[1]) - len(b[1])) <= 2 and _edits(a[1], b[1]) <= 2}
    for _ in known:
        new = {p: min([group[p], *[group[q] for q in near[p]]]) for p in group}
        if new == group:
            break
        group = new
    sizes = Counter(group.values())
    return {(p, group[p], sizes[group[p]], len(near[p])) for p in group if near[p]}


def test_players_registered_twice_are_those_found_by_comparing_all(spark, sf001):
    draw = random.Random(11)
    # Made up for the test: short names over few letters and dates, so that every kind of edit occurs.
    players = [(n, " " * draw.randrange(2) + "".join(draw.choice("aBß é" if n % 2 else "ab") for _ in range(draw.randrange(1, 12))), None, None,
                draw.choice([None, *[dt.date(2000 + y, m, d) for y in (0, 1) for m in (1, 2) for d in (1, 2)]])) for n in range(400)]
    got = duplicate_players(spark.createDataFrame(players, schemas.PLAYER))
    assert {tuple(r) for r in got.collect()} == _groups(players)
    stored = read_league(spark, sf001).player
    assert {tuple(r) for r in duplicate_players(stored).collect()} == _groups([tuple(r) for r in stored.collect()])


def test_many_copies_of_one_entry_are_counted_not_paired(spark):
    copies = spark.range(20_000).selectExpr("id AS player_id", "'Ana  Ruiz ' AS name", "DATE'2000-01-01' AS dob")
    assert {tuple(r)[1:] for r in duplicate_players(copies).distinct().collect()} == {(0, 20_000, 19_999)}


def test_duplicate_search_gathers_no_pieces_of_names_on_the_driver(spark, sf001):
    player = read_league(spark, sf001).player
    spark.conf.set("spark.sql.maxBroadcastTableSize", "2m")
    try:
        assert duplicate_players(player).count() > 0
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


@pytest.mark.parametrize("sample", ["sf001", "odd"])
def test_written_changes_turn_the_old_league_into_the_new_one(spark, request, sample, scratch):
    folder, store = request.getfixturevalue(sample), f"{scratch}/store"
    jobs.match_day(spark, folder, store=store)
    jobs.transfer_day(spark, folder, store=store)
    old, new = read_league(spark, folder), read_league(spark, versions.newest(spark, store))
    report = {(r.table, r.change): r for r in changes.league_changes(old, new, f"{scratch}/changes").collect()}
    assert report["match_team", "added"].rows_before == 0 and ("performance", "changed") in report and ("offer", "removed") in report
    for table in schemas.LEAGUE_TABLES:
        before, after = getattr(old, table), getattr(new, table)
        built = changes.apply_changes(before, spark.read.parquet(f"{scratch}/changes/{table}"), changes.key_of(table))
        assert built.exceptAll(after).isEmpty() and after.exceptAll(built).isEmpty()
        rows = [sum(r[c] for (t, _), r in report.items() if t == table) for c in ("rows_before", "rows_after")]
        assert rows == [before.count(), after.count()]
    assert {r.change for r in changes.league_changes(old, old, f"{scratch}/none").collect()} == {"unchanged"}


def test_repeated_and_empty_rows_compare_by_number_not_order(spark):
    rows = lambda *r: spark.createDataFrame(r, "k long, v string")
    old, new = rows((1, None), (1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "n")), rows((1, "a"), (1, None), (2, "b"), (4, "d"), (None, "m"))
    per_key, _ = changes.compare_tables(old, new, ("k",))
    assert {r.k: r.change for r in per_key.collect()} == {1: "unchanged", 2: "changed", 3: "removed", 4: "added", None: "changed"}
