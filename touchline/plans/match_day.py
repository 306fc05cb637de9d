"""The day's matches: enter results and stat lines, publish the league, and report how the season's table moved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import AsOf
from touchline.operators.sides import team_sides
from touchline.plans import validation, workflows
from touchline.plans.teams import SEASON_RANKING_SQL, season_ranking
from touchline.sources import versions
from touchline.sources.league import League


def match_day(lg: League, forms: DataFrame, lines: DataFrame, folder: str, store: str, as_of=None, season: int | None = None) -> DataFrame:
    """Apply the match forms and stat lines, publish the whole league in ``store``, and compare the season's table before and after.

    ``season`` is that of the day unless given.  One row per club in the later
    table: the matches entered for it in that season, all its matches, and its
    rank before, NULL if it had none, and after.  Rejected forms and stat
    lines are written to ``folder`` with their reason, under ``matches`` and
    ``stat_lines``.
    """
    as_of = AsOf.of(as_of)
    season = as_of.year if season is None else season
    matches = workflows.record_matches(lg, forms, f"{folder}/matches", as_of)
    entered = workflows.apply_stat_lines(matches.league, lines, f"{folder}/stat_lines")
    published = versions.publish(entered.league, ("performance",), f"{entered.folder}/league", store)
    before, after = (season_ranking(league).where(F.col("season") == season) for league in (lg, published))
    new = matches.outcome.where("reject_reason IS NULL").select("match_id")
    played = team_sides(published.match_team.where(F.col("season") == season).join(new, "match_id", "left_semi")).groupBy("team_id").agg(
        F.count("*").alias("played"))
    return after.select("team_id", "matches", F.col("rank").alias("rank_after")).join(
        before.select("team_id", F.col("rank").alias("rank_before")), "team_id", "left").join(played, "team_id", "left").select(
        "team_id", F.coalesce("played", F.lit(0)).cast(T.LongType()).alias("played"), "matches", "rank_before", "rank_after")


MATCH_DAY_SQL = f"""
WITH accepted AS (
  SELECT x.match_id, 2024 AS season, v.home_team_id, v.away_team_id, v.home_score, v.away_score, x.result
  FROM ({workflows.RECORD_MATCHES_SQL}) x JOIN ({validation.VALIDATE_MATCHES_SQL}) v ON v.request_id = x.request_id
  WHERE x.reject_reason IS NULL),
later AS (SELECT match_id, season, home_team_id, away_team_id, home_score, away_score, result FROM match_team
          UNION ALL SELECT * FROM accepted),
old AS ({SEASON_RANKING_SQL}),
new AS ({SEASON_RANKING_SQL.replace("FROM match_team", "FROM later")})
SELECT new.team_id, (SELECT COUNT(*) FROM accepted a WHERE new.team_id IN (a.home_team_id, a.away_team_id)) AS played,
       new.matches, old.rank AS rank_before, new.rank AS rank_after
FROM new LEFT JOIN old ON old.team_id = new.team_id AND old.season = 2024
WHERE new.season = 2024
"""
