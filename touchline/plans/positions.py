"""Where players play, learnt from their season statistics."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import strip_ws
from touchline.sources import schemas
from touchline.sources.league import League
from touchline.sources.sinks import write_table

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")


def standard_position(position: Column) -> Column:
    """The number of the standard position meant, ignoring case and surrounding white space; NULL for any other."""
    place = F.array_position(F.array(*[F.lit(p.lower()) for p in POSITIONS]), F.lower(strip_ws(position)))
    return F.when(place > 0, place - 1)


def infer_positions(lg: League, folder: str) -> DataFrame:
    """Predict positions that are missing or not standard, and write the player table with them filled in to ``folder``/player.

    The model sees a player's counters per match over all seasons and nothing
    else; a player without a match counts with zeros.  It learns from the
    players with a standard position, but for those whose id is a multiple of
    5.  These are predicted too, as split ``holdout``, and show how far the
    predictions can be trusted; they keep their stored position.  Without a
    player to learn from there are no predictions.
    """
    spark = lg.player.sparkSession
    counters = schemas.LINE_COUNTERS
    played = F.sum("matches_played")
    rates = lg.performance.groupBy("player_id").agg(
        *[F.coalesce(F.try_divide(F.sum(c).cast("double"), played), F.lit(0.0)).alias(c) for c in counters])
    players = rates.join(lg.player.select("player_id", standard_position(F.col("position")).cast("double").alias("label")), "player_id").withColumn(
        "split", F.when(F.col("label").isNull(), "unknown").when(F.col("player_id") % 5 == 0, "holdout"))
    write_table(players, f"{folder}/rates")
    players = spark.read.parquet(f"{folder}/rates")
    known, asked = players.where("split IS NULL"), players.where("split IS NOT NULL")
    if known.isEmpty():
        found = asked.select("player_id", "split", F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("confidence")).limit(0)
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=list(counters), outputCol="features"),
                                 RandomForestClassifier(numTrees=60, maxDepth=8, seed=1)]).fit(known)
        names = F.array(*[F.lit(p) for p in POSITIONS])
        found = model.transform(asked).select("player_id", "split", names[F.col("prediction").cast("int")].alias("predicted"),
                                              F.array_max(vector_to_array("probability")).alias("confidence"))
    write_table(found, f"{folder}/predictions")
    found = spark.read.parquet(f"{folder}/predictions")
    missing = found.where("split = 'unknown'").select("player_id", "predicted")
    filled = lg.player.join(missing, "player_id", "left").withColumn("position", F.coalesce("predicted", "position"))
    write_table(filled.select(*lg.player.columns), f"{folder}/player")
    return found
