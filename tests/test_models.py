"""Outcome and fee models: output shape, probability rules, and no use of held-out labels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.plans import models
from touchline.sources.league import read_league


@pytest.fixture(scope="module")
def lg(spark, sf001):
    return read_league(spark, sf001)


def test_win_probabilities_cover_holdout_and_scheduled(lg):
    out = models.win_probability_model(lg).toPandas()
    assert set(out.split) == {"holdout", "scheduled"}
    total = out.p_home + out.p_draw + out.p_away
    assert ((total - 1).abs() < 1e-9).all()
    assert ((out[["p_home", "p_draw", "p_away"]] >= 0) & (out[["p_home", "p_draw", "p_away"]] <= 1)).all().all()
    played = lg.match_team.join(lg.match_header, "match_id").where(
        (F.col("home_team_id") != F.col("away_team_id")) & F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id"))
        & F.col("match_date").between(dt.date(2024, 7, 1), dt.date(2024, 11, 30)))
    assert (out.split == "holdout").sum() == played.count()
    assert out.match_id.is_unique


def test_win_probabilities_ignore_held_out_results(lg):
    before = models.win_probability_model(lg).toPandas().set_index("match_id").sort_index()
    # Flip every held-out result to a draw: no prediction may move.
    flipped = lg.match_team.join(lg.match_header.select("match_id", "match_date"), "match_id", "left").withColumn(
        "result", F.when(F.col("match_date") >= F.lit(dt.date(2024, 7, 1)), F.lit(0).cast("bigint")).otherwise(F.col("result"))
    ).drop("match_date")
    after = models.win_probability_model(lg.replace(match_team=flipped)).toPandas().set_index("match_id").sort_index()
    assert list(before.index) == list(after.index)
    assert (before[["p_home", "p_draw", "p_away"]] - after[["p_home", "p_draw", "p_away"]]).abs().max().max() < 1e-9


def test_fee_predictions_ignore_held_out_fees(lg):
    before = models.transfer_fee_model(lg).toPandas().set_index("transfer_id").sort_index()
    assert (before.predicted_fee >= 0).all()
    labelled = lg.transfer.where("fee IS NOT NULL AND transfer_date >= DATE '2023-07-01'").join(
        lg.contract.select(F.col("contract_id").alias("new_contract_id")), "new_contract_id")
    assert len(before) == labelled.count()
    doubled = lg.transfer.withColumn(
        "fee", F.when(F.col("transfer_date") >= F.lit(dt.date(2023, 7, 1)), F.col("fee") * 2).otherwise(F.col("fee")))
    after = models.transfer_fee_model(lg.replace(transfer=doubled)).toPandas().set_index("transfer_id").sort_index()
    assert ((before.predicted_fee - after.predicted_fee).abs() < 1e-6 * (1 + before.predicted_fee)).all()


def test_club_strengths_order_clubs_by_results(spark):
    from tests.mini_league import MATCH_TEAM, mini_league

    # Made-up fixtures: club 1 beats 2 and 3 home and away, 2 beats 3, and home sides win one more rematch.
    rows = []
    mid = 100
    for home, away, winner in [(1, 2, 1), (2, 1, 1), (1, 3, 1), (3, 1, 1), (2, 3, 2), (3, 2, 2), (2, 3, 2), (3, 2, 3), (1, 2, 0)]:
        mid += 1
        score = (1, 0) if winner == home else ((0, 1) if winner == away else (1, 1))
        rows.append((mid, 2024, home, away, score[0], score[1], winner))
    lg = mini_league(spark, match_team=MATCH_TEAM[:0] + rows)
    got = {r.team_id: r for r in models.club_strengths(lg).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].strength > got[2].strength > got[3].strength
    assert got[1].matches == 5 and got[3].matches == 6


@pytest.mark.parametrize("model", [models.win_probability_model, models.transfer_fee_model])
def test_models_gather_no_joined_table_on_the_driver(spark, sf001, model):
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1k")
    try:
        assert model(read_league(spark, sf001)).count() > 0
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
