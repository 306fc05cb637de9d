"""Clubs ranked by their place in the transfer network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.league import League

FOLLOWED = 0.85
SETTLED = 1e-11


def club_network_rank(lg: League) -> DataFrame:
    """Score every club that took part in a move between two clubs; the scores add up to 1.

    A club passes 85 % of its score on, shared by where its players went; the
    rest, and all that is passed on by clubs nobody left, is spread evenly.
    A club therefore scores high when players come to it from clubs that
    score high.

    Moves are counted per pair of clubs first, so each round reads one row per
    pair and not per transfer.  A round takes the scores through the pairs
    once; rounds end when the scores stand still.
    """
    clubs = lg.contract.select("contract_id", "team_id")
    moves = lg.transfer.select("old_contract_id", "new_contract_id").join(
        clubs.toDF("old_contract_id", "seller"), "old_contract_id").join(clubs.toDF("new_contract_id", "buyer"), "new_contract_id")
    pairs = moves.where("seller <> buyer").groupBy("seller", "buyer").agg(F.count("*").alias("moved")).checkpoint()
    sides = F.inline(F.array(F.struct(F.col("buyer").alias("team_id"), F.col("moved").alias("came"), F.lit(0).cast("long").alias("left")),
                             F.struct(F.col("seller").alias("team_id"), F.lit(0).cast("long").alias("came"), F.col("moved").alias("left"))))
    totals = pairs.select(sides).groupBy("team_id").agg(F.sum("came").alias("transfers_in"), F.sum("left").alias("transfers_out")).checkpoint()
    size = totals.count()
    if not size:
        return totals.select("team_id", F.lit(0.0).alias("score"), "transfers_in", "transfers_out")
    shares = pairs.join(totals.select(F.col("team_id").alias("seller"), "transfers_out"), "seller").select(
        "seller", "buyer", (F.col("moved") / F.col("transfers_out")).alias("share")).checkpoint()
    scores, change = totals.select("team_id", F.lit(1 / size).alias("score")), 1.0
    while change > SETTLED:
        received = shares.join(scores.toDF("seller", "score"), "seller").groupBy(F.col("buyer").alias("team_id")).agg(
            F.sum(F.col("score") * F.col("share")).alias("received"))
        both = scores.join(received, "team_id", "left").select("team_id", "score", F.coalesce("received", F.lit(0.0)).alias("received")).checkpoint()
        # What isn't passed on along a move is spread evenly.
        even = (1 - FOLLOWED * both.agg(F.sum("received")).first()[0]) / size
        following = F.lit(even) + FOLLOWED * F.col("received")
        change = both.agg(F.sum(F.abs(following - F.col("score")))).first()[0]
        scores = both.select("team_id", following.alias("score"))
    return totals.join(scores, "team_id").select("team_id", "score", "transfers_in", "transfers_out")
