"""Publishing whole leagues, repairing one, and the jobs' run parameters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from touchline import __main__ as cli
from touchline import jobs
from touchline.plans import repair, transfer_day, workflows
from touchline.sources import schemas, versions
from touchline.sources.league import read_forms, read_league


@pytest.mark.parametrize("sample,con", [("sf001", "duck"), ("odd", "duck_odd")])
def test_transfer_day_and_repair_match_reference_sql(spark, request, sample, con):
    folder, con = request.getfixturevalue(sample), request.getfixturevalue(con)
    assert assert_same_rows(jobs.transfer_day(spark, folder), con, transfer_day.TRANSFER_DAY_SQL)
    assert assert_same_rows(jobs.repair_league(spark, folder), con, repair.REPAIR_LEAGUE_SQL)


def test_squads_change_by_arrivals_and_departures(spark, sf001):
    report = jobs.transfer_day(spark, sf001)
    assert report.where("players_after <> players_before + arrivals - departures").isEmpty()
    assert not report.where("signings > 0 AND spent > 0").isEmpty()


def test_a_run_that_stops_before_publishing_leaves_readers_with_the_old_league(spark, sf001, scratch):
    store, lg = f"{scratch}/store", read_league(spark, sf001)
    assert versions.newest(spark, store) == store
    first = f"{scratch}/first"
    versions.publish(lg, (), first, store)
    assert versions.newest(spark, store) == first
    # The second run has written its changed tables and stops there.
    stopped = workflows.accept_offers(read_league(spark, first), read_forms(spark, sf001), f"{scratch}/stopped")
    assert versions.newest(spark, store) == first
    again = workflows.accept_offers(read_league(spark, first), read_forms(spark, sf001), f"{scratch}/again")
    published = versions.publish(again.league, transfer_day.CHANGED, f"{scratch}/again/league", store)
    assert versions.newest(spark, store) == f"{scratch}/again/league"
    for name in schemas.LEAGUE_TABLES:
        want = getattr(stopped.league, name)
        assert getattr(published, name).exceptAll(want).isEmpty() and want.exceptAll(getattr(published, name)).isEmpty()


def test_reports_read_the_published_league_and_take_run_parameters(spark, sf001, scratch):
    store = f"{scratch}/store"
    cli.main(["transfer_day", sf001, f"{scratch}/changes", "--store", store])
    old, new = (read_league(spark, f).contract.count() for f in (sf001, versions.newest(spark, store)))
    signings = spark.read.parquet(f"{scratch}/changes").agg(F.sum("signings")).first()[0]
    assert new == old + signings > old
    cli.main(["expiring_contracts", store, f"{scratch}/due", "--as-of", "2026-01-15", "--months", "1"])
    due = spark.read.parquet(f"{scratch}/due")
    assert str(due.agg(F.max("contract_end_date")).first()[0]) > "2025-03-01"
    with pytest.raises(SystemExit):
        cli.main(["season_totals", store, f"{scratch}/never", "--months", "1"])


def test_a_repaired_league_is_complete_and_needs_no_repair(spark, odd, scratch):
    before = read_league(spark, odd)
    counts = {(r["table"], r["outcome"]): r["rows"] for r in repair.repair_league(before, f"{scratch}/once").collect()}
    assert any(outcome != "kept" for _, outcome in counts)
    clean = read_league(spark, f"{scratch}/once/league")
    again = {(r["table"], r["outcome"]): r["rows"] for r in repair.repair_league(clean, f"{scratch}/twice").collect()}
    assert again == {k: n for k, n in counts.items() if k[1] == "kept"}
    for name in ("contract", "transfer", "performance", "offer", "player_login", "team_login", "match_team"):
        aside = spark.read.parquet(f"{scratch}/once/quarantine/{name}").drop("outcome")
        rows = getattr(clean, name).unionByName(aside)
        assert rows.exceptAll(getattr(before, name)).isEmpty() and getattr(before, name).exceptAll(rows).isEmpty()


def test_a_counter_that_would_overflow_sets_only_its_players_lines_aside(spark, sf001, scratch):
    lg = read_league(spark, sf001)
    one, other = [r.player_id for r in lg.performance.where("goals > 0").select("player_id").distinct().orderBy("player_id").limit(2).collect()]
    # Made up for the test: the first player's goals can't be added.
    lines = spark.createDataFrame([(n, None, str(p), goals, *["0"] * 5) for n, p, goals in
                                   ((1, one, "2147483647"), (2, one, "1"), (3, other, "1"))], schemas.STAT_LINE)
    result = workflows.apply_stat_lines(lg, lines, scratch + "/run")
    rejected = spark.read.parquet(f"{result.folder}/rejected").select("request_id", "reject_reason").collect()
    assert sorted(map(tuple, rejected)) == [(1, "too_large"), (2, "too_large")]
    changed = result.outcome.exceptAll(lg.performance).select("player_id").distinct().collect()
    assert [r.player_id for r in changed] == [other]
