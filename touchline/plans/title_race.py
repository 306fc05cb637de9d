"""The rest of every season, played many times over: expected wins and chances of the title."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.sides import team_sides
from touchline.plans.models import club_strength_ratings, rated_matches
from touchline.sources.league import League

# 20,000 seasons put the standard error of a chance below 0.004.
BLOCKS, SEASONS_PER_BLOCK = 20, 1000


def fixture_chances(lg: League, ratings: DataFrame) -> DataFrame:
    """Matches left to play, counted per season and ordered pair of clubs, with the chances of a home win and a draw."""
    left = lg.match_team.where("home_team_id <> away_team_id AND result IS NULL").groupBy("season", "home_team_id", "away_team_id").agg(
        F.count("*").alias("n"))
    draws = rated_matches(lg).agg(F.avg((F.col("result") == 0).cast("double")).alias("draw"))
    strength = (F.col("rating") - 1500) * (math.log(10) / 400)
    home = ratings.select(F.col("team_id").alias("home_team_id"), strength.alias("home"))
    away = ratings.select(F.col("team_id").alias("away_team_id"), strength.alias("away"))
    advantage = ratings.agg(F.max(F.log(F.col("home_chance") / (1 - F.col("home_chance"))))).scalar()
    zero = F.lit(0.0)
    edge = F.coalesce(advantage, zero) + F.coalesce("home", zero) - F.coalesce("away", zero)
    draw = F.coalesce(draws.scalar(), zero)
    return left.join(home, "home_team_id", "left").join(away, "away_team_id", "left").select(
        "season", "home_team_id", "away_team_id", "n", ((1 - draw) / (1 + F.exp(-edge))).alias("home_win"), draw.alias("draw"))


def _play(fixtures: pd.DataFrame, table: pd.DataFrame) -> pd.DataFrame:
    """Play one season's fixtures ``SEASONS_PER_BLOCK`` times and share each title among the clubs level at the top.

    A season has one row per club and at most one fixture row per ordered pair
    of clubs, so a block's size depends on the list of clubs, not on the number
    of matches.
    """
    season, block = int(table["season"].iloc[0]), int(table["block"].iloc[0])
    draws = np.random.default_rng([season, block])
    table = table.sort_values("team_id")
    place = {club: k for k, club in enumerate(table["team_id"])}
    wins = np.repeat(table["wins"].to_numpy()[:, None], SEASONS_PER_BLOCK, axis=1)
    for f in fixtures.sort_values(["home_team_id", "away_team_id"]).itertuples():
        results = draws.multinomial(f.n, [f.home_win, f.draw, max(0.0, 1 - f.home_win - f.draw)], SEASONS_PER_BLOCK)
        wins[place[f.home_team_id]] += results[:, 0]
        wins[place[f.away_team_id]] += results[:, 2]
    top = wins == wins.max(axis=0)
    return pd.DataFrame({"season": season, "team_id": table["team_id"], "titles": (top / top.sum(axis=0)).sum(axis=1)})


def title_race(lg: League) -> DataFrame:
    """Every club of each season with matches to play: wins so far, matches left, expected wins and the chance of most wins.

    A match to play is a draw with the share of draws so far; otherwise the
    home club wins with the chance that the fitted club ratings give it.
    Expected wins are summed from these chances; only the title needs whole
    seasons to be played.  A run's chances repeat exactly.
    """
    # Read by the table, by the chances and by every block; a row per club.
    ratings = club_strength_ratings(lg).checkpoint()
    fixtures = fixture_chances(lg, ratings).checkpoint()
    home = F.struct(F.col("home_team_id").alias("team_id"), "n", (F.col("n") * F.col("home_win")).alias("gain"))
    away = F.struct(F.col("away_team_id").alias("team_id"), "n", (F.col("n") * (1 - F.col("home_win") - F.col("draw"))).alias("gain"))
    to_come = fixtures.select("season", F.inline(F.array(home, away))).groupBy("season", "team_id").agg(
        F.sum("n").alias("remaining"), F.sum("gain").alias("gain"))
    so_far = team_sides(lg.match_team.where("home_team_id <> away_team_id")).groupBy("season", "team_id").agg(
        F.count_if(F.col("result") == F.col("team_id")).alias("wins"))
    table = so_far.join(F.broadcast(fixtures.select("season").distinct()), "season").join(to_come, ["season", "team_id"], "left").select(
        "season", "team_id", "wins", F.coalesce("remaining", F.lit(0)).cast("long").alias("remaining"),
        (F.col("wins") + F.coalesce("gain", F.lit(0.0))).alias("expected_wins")).checkpoint()
    block = F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block")
    titles = fixtures.select("*", block).groupBy("season", "block").cogroup(
        table.select("season", "team_id", "wins", block).groupBy("season", "block")
    ).applyInPandas(_play, "season int, team_id long, titles double")
    chances = titles.groupBy("season", "team_id").agg((F.sum("titles") / (BLOCKS * SEASONS_PER_BLOCK)).alias("title_chance"))
    return table.join(chances, ["season", "team_id"])
