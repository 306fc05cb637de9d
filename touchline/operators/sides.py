"""One row per (match, club taking part).

Joining clubs to matches on ``home = id OR away = id`` can only run as a
nested-loop join in Spark.  Unpivoting each score row into its
home and away sides turns every "club's matches" question into an equi-join
or a plain aggregate keyed by ``team_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def team_sides(match_team: DataFrame) -> DataFrame:
    """Columns of ``match_team`` plus side, team_id, goals_for and goals_against.

    A club playing itself yields only its home side, so each match counts once
    per club.
    """
    home = F.struct(
        F.lit("home").alias("side"),
        F.col("home_team_id").alias("team_id"),
        F.col("home_score").alias("goals_for"),
        F.col("away_score").alias("goals_against"),
    )
    away = F.struct(
        F.lit("away").alias("side"),
        F.col("away_team_id").alias("team_id"),
        F.col("away_score").alias("goals_for"),
        F.col("home_score").alias("goals_against"),
    )
    return (
        match_team.select("*", F.inline(F.array(home, away)))
        .where((F.col("side") == "home") | (F.col("home_team_id") != F.col("away_team_id")))
    )
