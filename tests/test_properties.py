"""Properties that hold whatever the data: partitioning, conservation of results, clean cascades, dense ids."""

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline import jobs
from touchline.operators.ids import number_rows
from touchline.plans import teams, workflows
from touchline.sources.league import read_forms, read_league
from tests.compare import rows_of


def _rows(df):
    # Doubles are rounded: sums of doubles depend on the order partitions are combined in.
    rows = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows_of(df.toPandas(), df.columns)]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", ["squad_overview", "team_ratings", "transfer_history", "top_scorers", "recent_form"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(getattr(jobs, name)(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = _rows(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_corrected_wins_equal_corrected_losses(spark, sf001):
    lg = read_league(spark, sf001)
    team_ids = lg.team.select("team_id")
    # Decided matches between two different existing clubs: one club's win is the other's loss.
    clean = (lg.match_team.where(F.col("result").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
             .join(team_ids.withColumnRenamed("team_id", "home_team_id"), "home_team_id", "left_semi")
             .join(team_ids.withColumnRenamed("team_id", "away_team_id"), "away_team_id", "left_semi")
             .where(F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id"))))
    totals = teams.team_record(lg.replace(match_team=clean), corrected=True).agg(F.sum("wins"), F.sum("losses")).first()
    assert totals[0] == totals[1] and totals[0] > 0


def test_removed_players_leave_nothing_behind(spark, sf001):
    lg = read_league(spark, sf001)
    folder = os.path.join(tempfile.mkdtemp(prefix="touchline-prop-"), "run")
    res = workflows.remove_players(lg, read_forms(spark, sf001), folder)
    gone = res.outcome.where("reject_reason IS NULL").select("player_id")
    new = res.league
    for name in ("player", "player_login", "contract", "performance", "offer"):
        assert getattr(new, name).join(gone, "player_id", "left_semi").count() == 0, name
    old_contracts = lg.contract.join(gone, "player_id", "left_semi").select("contract_id")
    touching = new.transfer.join(old_contracts.withColumnRenamed("contract_id", "old_contract_id"), "old_contract_id", "left_semi").count() \
        + new.transfer.join(old_contracts.withColumnRenamed("contract_id", "new_contract_id"), "new_contract_id", "left_semi").count()
    assert touching == 0
    removed = res.outcome.agg(F.sum("removed_rows")).first()[0]
    before = sum(getattr(lg, n).count() for n in ("player", "player_login", "contract", "performance", "offer", "transfer"))
    after = sum(getattr(new, n).count() for n in ("player", "player_login", "contract", "performance", "offer", "transfer"))
    assert before - after == removed


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ids=st.lists(st.integers(min_value=-10**12, max_value=10**12), min_size=0, max_size=300, unique=True),
       parts=st.integers(min_value=1, max_value=9))
def test_number_rows_is_dense_and_ordered(spark, ids, parts):
    df = spark.createDataFrame([(i,) for i in ids], "request_id long")
    got = sorted((r.request_id, r.k) for r in number_rows(df, "request_id", partitions=parts).collect())
    assert got == [(rid, k) for k, rid in enumerate(sorted(ids), start=1)]


def test_fan_out_buckets_follow_parallelism(spark):
    from touchline.operators.joins import fan_out_buckets

    slots = spark.sparkContext.defaultParallelism
    assert fan_out_buckets(spark, None) == 1
    assert fan_out_buckets(spark, 10 * slots) == 1
    assert fan_out_buckets(spark, 1) == min(64, 2 * slots)


def test_match_rosters_do_not_depend_on_buckets(spark, sf0001):
    from touchline.plans import teams as team_plans

    lg = read_league(spark, sf0001)
    assert _rows(team_plans.match_rosters(lg, salt=1)) == _rows(team_plans.match_rosters(lg, salt=5))


def test_match_rosters_keep_the_rows_of_a_contract_together(spark, sf0001):
    from touchline.plans import teams as team_plans

    # Larger leagues are joined by a shuffle.
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        contracts = [r.contract_id for r in team_plans.match_rosters(read_league(spark, sf0001), salt=1).select("contract_id").collect()]
    finally:
        spark.conf.set(name, usual)
    assert 1 + sum(a != b for a, b in zip(contracts, contracts[1:])) == len(set(contracts)) < len(contracts)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([7, 7, 7, 1, 2, 3]), st.one_of(st.none(), st.integers(0, 5)),
                               st.integers(0, 3)), min_size=1, max_size=200))
def test_best_per_key_matches_python_with_a_hot_key(spark, rows):
    from touchline.operators.ranking import best_per_key, desc_nulls_last

    data = [(k, e, s, i) for i, (k, e, s) in enumerate(rows)]
    df = spark.createDataFrame(data, "player_id long, end_day int, start_day int, contract_id long")
    got = {r.player_id: r.contract_id for r in best_per_key(
        df, ["player_id"], [*desc_nulls_last("end_day"), F.col("start_day"), F.col("contract_id")], ["contract_id"]).collect()}
    want = {}
    for k, e, s, i in data:
        rank = (e is not None, e if e is not None else -1, s, i)
        if k not in want or rank > want[k][0]:
            want[k] = (rank, i)
    assert got == {k: v[1] for k, v in want.items()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.sampled_from([5, 5, 5, 5, 1, 2, None]), st.integers(0, 20)), min_size=0, max_size=250),
       parts=st.integers(min_value=1, max_value=7))
def test_number_within_matches_enumeration(spark, rows, parts):
    from touchline.operators.ids import number_within

    data = [(k, d, i) for i, (k, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "player_id long, day int, contract_id long")
    got = {r.contract_id: r.seq for r in number_within(df, ["player_id"], ["day", "contract_id"], partitions=parts).collect()}
    want = {}
    for key in {k for k, _, _ in data}:
        group = sorted((d, i) for k, d, i in data if k == key)
        want.update({i: n for n, (_, i) in enumerate(group, start=1)})
    assert got == want
