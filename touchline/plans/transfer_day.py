"""The day's transfers: apply accepted offers, publish the league, and report how the squads changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.plans import validation, workflows
from touchline.plans.players import PLAYER_CURRENT_TEAM_SQL, player_current_team
from touchline.sources import versions
from touchline.sources.league import League

CHANGED = ("contract", "transfer", "offer")


def transfer_day(lg: League, forms: DataFrame, folder: str, store: str, as_of=None) -> DataFrame:
    """Apply the acceptance forms, publish the whole league in ``store``, and compare every club's squad before and after.

    A player belongs to the club of the latest-ending contract.  ``signings``
    counts the accepted offers that came from the club, those for its own
    players included, and ``spent`` adds up their amounts.  Rejected
    acceptances are written to ``folder`` with their reason.
    """
    result = workflows.accept_offers(lg, forms, folder, as_of)
    published = versions.publish(result.league, CHANGED, f"{folder}/league", store)
    return squad_changes(lg, published, result.outcome)


def squad_changes(before: League, after: League, acceptances: DataFrame) -> DataFrame:
    """Per club: players before and after, arrivals, departures, and what its accepted offers cost."""
    clubs = [player_current_team(lg).select("player_id", F.col("team_id").alias(name)) for lg, name in ((before, "old"), (after, "new"))]
    moves = clubs[0].join(clubs[1], "player_id", "full")
    moved = ~F.col("old").eqNullSafe(F.col("new"))
    sides = moves.select(F.inline(F.array(
        F.struct(F.col("old").alias("team_id"), F.lit(1).alias("left_side"), moved.cast("int").alias("moved")),
        F.struct(F.col("new").alias("team_id"), F.lit(0).alias("left_side"), moved.cast("int").alias("moved")))))
    total = lambda condition: F.count_if(condition)
    squads = sides.where("team_id IS NOT NULL").groupBy("team_id").agg(
        total(F.col("left_side") == 1).alias("players_before"), total(F.col("left_side") == 0).alias("players_after"),
        total((F.col("left_side") == 0) & (F.col("moved") == 1)).alias("arrivals"),
        total((F.col("left_side") == 1) & (F.col("moved") == 1)).alias("departures"))
    signed = acceptances.where("reject_reason IS NULL").select("team_id", "contract_id").join(
        after.contract.select("contract_id", "salary"), "contract_id")
    deals = signed.groupBy("team_id").agg(F.count("*").alias("signings"), F.sum("salary").alias("spent"))
    counts = ("players_before", "players_after", "arrivals", "departures", "signings")
    return before.team.select("team_id").join(before.clubs_side(squads), "team_id", "left").join(before.clubs_side(deals), "team_id", "left").select(
        "team_id", *[F.coalesce(c, F.lit(0)).cast(T.LongType()).alias(c) for c in counts],
        F.coalesce("spent", F.lit(0)).cast(T.DecimalType(28, 2)).alias("spent"))


TRANSFER_DAY_SQL = f"""
WITH accepted AS (SELECT x.*, o.amount_offered AS amount FROM ({workflows.ACCEPT_OFFERS_SQL}) x
                  JOIN form_request f ON f.request_id = x.request_id
                  JOIN offer o ON o.offer_id = {validation._int_sql(validation._strip_sql('f.acceptance.offer_id'))}
                  WHERE x.reject_reason IS NULL),
old AS ({PLAYER_CURRENT_TEAM_SQL}),
new AS ({PLAYER_CURRENT_TEAM_SQL.replace("FROM contract c", '''FROM (
  SELECT contract_id, player_id, team_id, end_date FROM contract
  UNION ALL SELECT contract_id, player_id, team_id, end_date FROM accepted) c''')}),
moves AS (SELECT old.team_id AS was, new.team_id AS becomes FROM old FULL JOIN new ON new.player_id = old.player_id)
SELECT t.team_id,
       (SELECT COUNT(*) FROM moves WHERE was = t.team_id) AS players_before,
       (SELECT COUNT(*) FROM moves WHERE becomes = t.team_id) AS players_after,
       (SELECT COUNT(*) FROM moves WHERE becomes = t.team_id AND was IS DISTINCT FROM becomes) AS arrivals,
       (SELECT COUNT(*) FROM moves WHERE was = t.team_id AND was IS DISTINCT FROM becomes) AS departures,
       (SELECT COUNT(*) FROM accepted WHERE team_id = t.team_id) AS signings,
       CAST(COALESCE((SELECT SUM(amount) FROM accepted WHERE team_id = t.team_id), 0) AS DECIMAL(28, 2)) AS spent
FROM team t
"""
