"""What was known about a player on the day of a transfer: last season's form and the salary of the contract before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.as_of import latest_as_of
from touchline.operators.ranking import best_per_key, desc_nulls_last
from touchline.sources.league import League

# Of several rows for one season, the one with the greatest counters in this order counts.
COUNTERS = ("matches_played", "goals", "assists", "saves", "tackles", "yellow_cards", "red_cards")


def player_at_transfer(lg: League) -> DataFrame:
    """One row per transfer with the player's rates in the last full season before it and the salary earned until then.

    Both columns about the past read nothing dated after the transfer, so
    they can be set against the fee.  The previous contract is the one with
    the latest start on or before the day, other than the new one.
    """
    signed = lg.contract.select(F.col("contract_id").alias("new_contract_id"), "player_id")
    moves = lg.transfer.join(signed, "new_contract_id", "left").select(
        "transfer_id", "player_id", "transfer_date", "fee", "new_contract_id", (F.year("transfer_date") - 1).alias("season_before"))
    seasons = latest_as_of(moves, _season_facts(lg), "player_id", "season_before", "form")
    contracts = latest_as_of(moves, _contract_facts(lg), "player_id", "transfer_date", "held")
    previous = F.when(F.col("held.last.contract_id") == F.col("new_contract_id"), F.col("held.before")).otherwise(F.col("held.last"))
    rate = lambda counter: F.try_divide(F.col(f"form.{counter}").cast(T.DoubleType()), F.col("form.matches_played"))
    return moves.join(seasons, ["player_id", "season_before"], "left").join(contracts, ["player_id", "transfer_date"], "left").withColumn(
        "previous", previous).select(
        "transfer_id", "player_id", "transfer_date", "fee", F.col("form.season").alias("season"),
        rate("goals").alias("goals_per_match"), rate("assists").alias("assists_per_match"),
        F.col("previous.contract_id").alias("previous_contract_id"), F.col("previous.salary").alias("previous_salary"))


def _season_facts(lg: League) -> DataFrame:
    """One row per player and season."""
    best = best_per_key(lg.performance, ["player_id", "season"], [term for c in COUNTERS for term in desc_nulls_last(c)],
                        ["matches_played", "goals", "assists"])
    return best.select("player_id", F.col("season").alias("season_before"),
                       F.struct("season", "matches_played", "goals", "assists").alias("form"))


def _contract_facts(lg: League) -> DataFrame:
    """One row per player and day on which contracts start: the last of them and the contract before it.

    Only two contracts a day can matter, and the rank filter drops the others
    before the shuffle.
    """
    same_day = Window.partitionBy("player_id", "start_date").orderBy(F.desc("contract_id"))
    starts = lg.contract.select("player_id", "start_date", "contract_id", "salary").withColumn("nth", F.row_number().over(same_day)).where("nth <= 2")
    in_order = Window.partitionBy("player_id").orderBy("start_date", "contract_id")
    this = F.struct("contract_id", "salary")
    held = F.struct(this.alias("last"), F.lag(this).over(in_order).alias("before"))
    return starts.withColumn("held", held).where("nth = 1").select("player_id", F.col("start_date").alias("transfer_date"), "held")


PLAYER_AT_TRANSFER_SQL = f"""
WITH t AS (SELECT x.transfer_id, x.transfer_date, x.fee, x.new_contract_id, c.player_id
           FROM transfer x LEFT JOIN contract c ON c.contract_id = x.new_contract_id),
s AS (SELECT t.transfer_id, p.*, ROW_NUMBER() OVER (PARTITION BY t.transfer_id
             ORDER BY p.season DESC, {', '.join(f'p.{c} DESC NULLS LAST' for c in COUNTERS)}) AS n
      FROM t JOIN performance p ON p.player_id = t.player_id AND p.season < YEAR(t.transfer_date)),
k AS (SELECT t.transfer_id, c.contract_id, c.salary, ROW_NUMBER() OVER (PARTITION BY t.transfer_id
             ORDER BY c.start_date DESC, c.contract_id DESC) AS n
      FROM t JOIN contract c ON c.player_id = t.player_id AND c.start_date <= t.transfer_date AND c.contract_id <> t.new_contract_id)
SELECT t.transfer_id, t.player_id, t.transfer_date, t.fee, s.season,
       CAST(s.goals AS DOUBLE) / NULLIF(s.matches_played, 0) AS goals_per_match,
       CAST(s.assists AS DOUBLE) / NULLIF(s.matches_played, 0) AS assists_per_match,
       k.contract_id AS previous_contract_id, k.salary AS previous_salary
FROM t LEFT JOIN s ON s.transfer_id = t.transfer_id AND s.n = 1 LEFT JOIN k ON k.transfer_id = t.transfer_id AND k.n = 1
"""
