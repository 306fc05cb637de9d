"""Batch workflows on the sample form log against a plain one-request-at-a-time simulation."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
import regex

from touchline.plans import workflows
from touchline.sources.league import read_forms, read_league

_EDGE = regex.compile(r"^\p{White_Space}+|\p{White_Space}+$")
_INT = regex.compile(r"[+-]?[0-9]+")
BIGINT = 2**63


def strip(s):
    return None if s is None else _EDGE.sub("", s)


def as_int(s, bound=BIGINT):
    if s is None or not _INT.fullmatch(s):
        return None
    v = int(s)
    return v if -bound <= v < bound else None


def blank(s):
    return s is None or s == ""


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def add_years(day, years):
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def _folder():
    return os.path.join(tempfile.mkdtemp(prefix="touchline-brute-"), "run")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def forms_rows(sample):
    return sorted(table(sample, "form_request"), key=lambda r: r["request_id"])


def test_accept_offers(spark, sample, forms_rows):
    offers = {o["offer_id"]: o for o in table(sample, "offer")}
    teams = {t["name"]: t["team_id"] for t in table(sample, "team")}
    contracts = table(sample, "contract")
    by_player = {}
    for c in contracts:
        by_player.setdefault(c["player_id"], []).append(c)
    next_contract = max(c["contract_id"] for c in contracts)
    next_transfer = max(t["transfer_id"] for t in table(sample, "transfer"))
    want = {}
    for r in forms_rows:
        if r["form"] != "acceptance":
            continue
        a = r["acceptance"] or {}
        oid, acting = as_int(strip(a.get("offer_id"))), strip(a.get("acting_player_id"))
        if oid is None:
            want[r["request_id"]] = ("bad_offer",)
            continue
        if oid not in offers:
            want[r["request_id"]] = ("unknown_offer",)
            continue
        o = offers[oid]
        pid = o["player_id"]
        if not blank(acting) and as_int(acting) != pid:
            want[r["request_id"]] = ("wrong_player",)
            continue
        if o["team_name"] not in teams:
            want[r["request_id"]] = ("unknown_team",)
            continue
        own = by_player.get(pid, [])
        ends = [c["end_date"] for c in own if c["end_date"] is not None]
        if not ends:
            want[r["request_id"]] = ("no_contract",)
            continue
        old = max(own, key=lambda c: (c["end_date"] is not None, c["end_date"] or dt.date.min, c["contract_id"]))
        next_contract += 1
        next_transfer += 1
        start = max(ends) + dt.timedelta(days=1)
        new = {"contract_id": next_contract, "player_id": pid, "team_id": teams[o["team_name"]], "end_date": add_years(start, 3)}
        own.append(new)
        by_player[pid] = own
        want[r["request_id"]] = (None, pid, new["team_id"], next_contract, next_transfer, old["contract_id"], start, new["end_date"])
        for k in [k for k, v in offers.items() if v["player_id"] == pid]:
            del offers[k]
    res = workflows.accept_offers(read_league(spark, sample), read_forms(spark, sample), _folder())
    got = {}
    for r in res.outcome.collect():
        got[r.request_id] = (r.reject_reason,) if r.reject_reason else (
            None, r.player_id, r.team_id, r.contract_id, r.transfer_id, r.old_contract_id, r.start_date, r.end_date)
    assert got == want
    left = {r.offer_id for r in res.league.offer.select("offer_id").collect()}
    assert left == set(offers)


def _cascade_sim(sample):
    return {
        "player": {p["player_id"] for p in table(sample, "player")},
        "contract": table(sample, "contract"),
        "transfer": table(sample, "transfer"),
        "offer": table(sample, "offer"),
        "performance": table(sample, "performance"),
        "player_login": table(sample, "player_login"),
    }


def _remove_player(state, pid):
    cids = {c["contract_id"] for c in state["contract"] if c["player_id"] == pid}
    n = 0
    keep = [t for t in state["transfer"] if t["old_contract_id"] not in cids and t["new_contract_id"] not in cids]
    n += len(state["transfer"]) - len(keep)
    state["transfer"] = keep
    for name in ("offer", "performance", "player_login", "contract"):
        keep = [x for x in state[name] if x["player_id"] != pid]
        n += len(state[name]) - len(keep)
        state[name] = keep
    state["player"].discard(pid)
    return n + 1


def test_remove_players(spark, sample, forms_rows):
    state = _cascade_sim(sample)
    want = {}
    for r in forms_rows:
        if r["form"] != "player_removal":
            continue
        pid = as_int(strip((r["removal"] or {}).get("target_id")))
        if pid is None:
            want[r["request_id"]] = ("bad_id", 0)
        elif pid not in state["player"]:
            want[r["request_id"]] = ("unknown_player", 0)
        else:
            want[r["request_id"]] = (None, _remove_player(state, pid))
    res = workflows.remove_players(read_league(spark, sample), read_forms(spark, sample), _folder())
    assert {r.request_id: (r.reject_reason, r.removed_rows) for r in res.outcome.collect()} == want
    assert sorted(r.transfer_id for r in res.league.transfer.collect()) == sorted(t["transfer_id"] for t in state["transfer"])
    assert res.league.performance.count() == len(state["performance"])


def test_remove_teams(spark, sample, forms_rows):
    state = _cascade_sim(sample)
    clubs = {t["team_id"] for t in table(sample, "team")}
    want = {}
    for r in forms_rows:
        if r["form"] != "team_removal":
            continue
        tid = as_int(strip((r["removal"] or {}).get("target_id")))
        if tid is None:
            want[r["request_id"]] = ("bad_id", 0)
        elif tid not in clubs:
            want[r["request_id"]] = ("unknown_team", 0)
        else:
            members = {c["player_id"] for c in state["contract"] if c["team_id"] == tid}
            want[r["request_id"]] = (None, len(members & set(state["player"])))
            for pid in members:
                _remove_player(state, pid)
            clubs.discard(tid)
    res = workflows.remove_teams(read_league(spark, sample), read_forms(spark, sample), _folder())
    assert {r.request_id: (r.reject_reason, r.removed_players) for r in res.outcome.collect()} == want
    assert {r.team_id for r in res.league.team.collect()} == clubs
    assert res.league.contract.count() == len(state["contract"])
    relegated = {r.team_id for r in res.outcome.collect() if r.reject_reason is None}
    assert relegated.isdisjoint(r.team_id for r in res.league.contract.select("team_id").collect())


def test_register_teams(spark, sample, forms_rows):
    names = {t["name"] for t in table(sample, "team")}
    next_id = max(t["team_id"] for t in table(sample, "team"))
    want = {}
    for r in forms_rows:
        if r["form"] != "team":
            continue
        f = {k: strip((r["team"] or {}).get(k)) for k in ("name", "founding_year", "stadium")}
        year = as_int(f["founding_year"], 2**31)
        if blank(f["name"]) or blank(f["founding_year"]) or blank(f["stadium"]):
            want[r["request_id"]] = ("missing_field", None)
        elif year is None or not 1800 <= year <= 2024:
            want[r["request_id"]] = ("bad_year", None)
        elif f["name"] in names:
            want[r["request_id"]] = ("name_taken", None)
        else:
            next_id += 1
            names.add(f["name"])
            want[r["request_id"]] = (None, next_id)
    res = workflows.register_teams(read_league(spark, sample), read_forms(spark, sample), _folder())
    assert {r.request_id: (r.reject_reason, r.team_id) for r in res.outcome.collect()} == want
