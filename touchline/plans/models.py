"""Learned models on league history: match outcome probabilities and transfer fees.

Both train with Spark MLlib on features that only look backwards in time.
A club's form before a day comes from a per-(club, day) table of daily
totals with running sums over earlier days; that window per club is bounded
by the number of calendar days, however many matches a club plays.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ids import number_rows
from touchline.operators.joins import shuffled
from touchline.operators.sides import team_sides
from touchline.sources.league import League
from touchline.sources.schemas import COUNTERS
from touchline.sources.sinks import new_run_folder, write_table

DOUBLE = T.DoubleType()
FORM_COLUMNS = ("played", "won", "drawn", "scored", "conceded")
MATCH_TRAIN_END = dt.date(2024, 7, 1)
MATCH_HOLDOUT_END = dt.date(2024, 11, 30)
FEE_TRAIN_END = dt.date(2023, 7, 1)


def _stored(data: DataFrame, model: str) -> DataFrame:
    """``data``, worked out once and written; training reads it many times, and would repeat every join behind it."""
    spark = data.sparkSession
    path = f"{new_run_folder(spark, model)}/features"
    write_table(data, path)
    return spark.read.schema(data.schema).parquet(path)


def club_form_before(played: DataFrame, queries: DataFrame) -> DataFrame:
    """Running totals of each club's results strictly before each queried (team_id, day).

    ``played`` holds side rows (team_id, day, won, drawn, scored, conceded);
    ``queries`` holds the (team_id, day) pairs to answer.
    """
    daily = played.groupBy("team_id", "day").agg(
        F.count("*").alias("played"), F.sum("won").alias("won"), F.sum("drawn").alias("drawn"),
        F.sum("scored").alias("scored"), F.sum("conceded").alias("conceded"),
    )
    keys = daily.select("team_id", "day").unionByName(queries.select("team_id", "day")).distinct()
    before = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return keys.join(shuffled(daily), ["team_id", "day"], "left").select(
        "team_id", "day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast(DOUBLE).alias(c) for c in FORM_COLUMNS]
    )


def _share(prefix: str, c: str) -> Column:
    return F.coalesce(F.col(f"{prefix}{c}") / F.nullif(F.col(f"{prefix}played"), F.lit(0.0)), F.lit(0.0))


def _form_features(prefix: str) -> list[Column]:
    return [
        F.log1p(F.col(f"{prefix}played")).alias(f"{prefix}log_played"),
        _share(prefix, "won").alias(f"{prefix}win_share"),
        _share(prefix, "drawn").alias(f"{prefix}draw_share"),
        _share(prefix, "scored").alias(f"{prefix}scored_pm"),
        _share(prefix, "conceded").alias(f"{prefix}conceded_pm"),
    ]


def _played_sides(played_matches: DataFrame) -> DataFrame:
    """Both sides of each decided match as (team_id, day, venue, won, drawn, scored, conceded)."""
    home = played_matches.select(
        F.col("home_team_id").alias("team_id"), F.col("match_date").alias("day"), F.lit("home").alias("venue"),
        (F.col("result") == F.col("home_team_id")).cast("int").alias("won"), (F.col("result") == 0).cast("int").alias("drawn"),
        F.col("home_score").alias("scored"), F.col("away_score").alias("conceded"),
    )
    away = played_matches.select(
        F.col("away_team_id").alias("team_id"), F.col("match_date").alias("day"), F.lit("away").alias("venue"),
        (F.col("result") == F.col("away_team_id")).cast("int").alias("won"), (F.col("result") == 0).cast("int").alias("drawn"),
        F.col("away_score").alias("scored"), F.col("home_score").alias("conceded"),
    )
    return home.unionByName(away)


def win_probability_model(lg: League, train_end: dt.date = MATCH_TRAIN_END, holdout_end: dt.date = MATCH_HOLDOUT_END,
                          first_scheduled: dt.date = dt.date(2024, 12, 2), reg: float = 0.5) -> DataFrame:
    """Home win, draw and away win probabilities for held-out and scheduled matches.

    A multinomial logistic regression on both clubs' form before the match,
    overall and at the venue (the home club at home, the away club away).
    Only results dated before ``train_end`` feed any feature, so no held-out
    result leaks into a prediction.
    """
    matches = lg.match_team.join(shuffled(lg.match_header), "match_id")
    labelled = matches.where(
        (F.col("home_team_id") != F.col("away_team_id")) & F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id"))
    ).withColumn(
        "label", F.when(F.col("result") == F.col("home_team_id"), 0.0).when(F.col("result") == 0, 1.0).otherwise(2.0)
    )
    history = labelled.where(F.col("match_date") < F.lit(train_end))
    train = history.withColumn("split", F.lit("train"))
    holdout = labelled.where(F.col("match_date").between(F.lit(train_end), F.lit(holdout_end))).withColumn("split", F.lit("holdout"))
    scheduled = matches.where(F.col("match_date") >= F.lit(first_scheduled)).withColumn("label", F.lit(None).cast(DOUBLE)).withColumn(
        "split", F.lit("scheduled"))
    rows = train.unionByName(holdout).unionByName(scheduled).withColumn(
        "day", F.least(F.col("match_date"), F.lit(train_end))
    )
    queries = rows.select(F.col("home_team_id").alias("team_id"), "day").unionByName(
        rows.select(F.col("away_team_id").alias("team_id"), "day"))
    sides = _played_sides(history)
    form = club_form_before(sides, queries)
    venue = club_form_before(sides.where(F.col("venue") == "home"), queries.select("team_id", "day")).select(
        "team_id", "day", *[F.col(c).alias(f"v_{c}") for c in FORM_COLUMNS])
    road = club_form_before(sides.where(F.col("venue") == "away"), queries.select("team_id", "day")).select(
        "team_id", "day", *[F.col(c).alias(f"v_{c}") for c in FORM_COLUMNS])
    home_form = form.join(shuffled(venue), ["team_id", "day"]).select(
        F.col("team_id").alias("home_team_id"), "day", *[F.col(c).alias(f"h_{c}") for c in FORM_COLUMNS],
        *[F.col(f"v_{c}").alias(f"hv_{c}") for c in FORM_COLUMNS])
    away_form = form.join(shuffled(road), ["team_id", "day"]).select(
        F.col("team_id").alias("away_team_id"), "day", *[F.col(c).alias(f"a_{c}") for c in FORM_COLUMNS],
        *[F.col(f"v_{c}").alias(f"av_{c}") for c in FORM_COLUMNS])
    data = rows.join(shuffled(home_form), ["home_team_id", "day"], "left").join(shuffled(away_form), ["away_team_id", "day"], "left").na.fill(
        0.0, [f"{p}{c}" for p in ("h_", "a_", "hv_", "av_") for c in FORM_COLUMNS])
    data = data.select("match_id", "split", "label", *_form_features("h_"), *_form_features("a_"),
                       *_form_features("hv_"), *_form_features("av_"))
    data = _stored(data, "win_probability_model")
    features = [c for c in data.columns if c not in ("match_id", "split", "label")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=100),
    ])
    model = pipeline.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data.where(F.col("split") != "train")).withColumn("p", vector_to_array("probability"))
    return scored.select(
        "match_id", "split",
        F.col("p")[0].alias("p_home"), F.col("p")[1].alias("p_draw"), F.col("p")[2].alias("p_away"),
    )


def _player_history(lg: League, transfers: DataFrame) -> DataFrame:
    """Per transfer: the player's latest season before the transfer year and career totals up to it."""
    perf = lg.performance.select("player_id", "season", *COUNTERS)
    prior = transfers.select("transfer_id", "player_id", F.year("transfer_date").alias("year")).join(shuffled(perf), "player_id").where(
        F.col("season") < F.col("year"))
    latest = prior.groupBy("transfer_id").agg(
        F.max_by(F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in COUNTERS]), F.col("season")).alias("last"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).cast(DOUBLE).alias(f"career_{c}") for c in ("matches_played", "goals", "assists")],
        F.countDistinct("season").cast(DOUBLE).alias("seasons"),
    )
    return latest.select("transfer_id", *[F.col(f"last.{c}").cast(DOUBLE).alias(f"last_{c}") for c in COUNTERS],
                         "career_matches_played", "career_goals", "career_assists", "seasons")


FEE_REGULARISATION = (0.3, 1.0, 3.0, 10.0, 30.0)


def transfer_fee_model(lg: League, train_end: dt.date = FEE_TRAIN_END, reg: float | None = None) -> DataFrame:
    """Predicted fees for held-out transfers from age, prior seasons, salaries and both clubs' form.

    A robust (Huber-loss) linear regression of ``ln(1 + fee)`` around the training median, the best constant for absolute error, so
    weak features move predictions away from the median only as far as the data supports; every feature is dated before
    the transfer or comes from its own old and new contracts.
    """
    c = lg.contract.select("contract_id", "player_id", "team_id", "salary", "start_date", "end_date")
    new = c.select(F.col("contract_id").alias("new_contract_id"), "player_id", F.col("team_id").alias("new_team_id"),
                   F.col("salary").cast(DOUBLE).alias("new_salary"), F.datediff("end_date", "start_date").cast(DOUBLE).alias("new_days"))
    old = c.select(F.col("contract_id").alias("old_contract_id"), F.col("team_id").alias("old_team_id"),
                   F.col("salary").cast(DOUBLE).alias("old_salary"))
    transfers = lg.transfer.where(F.col("fee").isNotNull()).join(shuffled(new), "new_contract_id").join(
        shuffled(old), "old_contract_id", "left")
    transfers = transfers.join(shuffled(lg.player.select("player_id", "dob")), "player_id", "left").withColumn(
        "age", (F.datediff("transfer_date", "dob") / F.lit(365.25)).cast(DOUBLE)
    ).withColumn("label", F.log1p(F.col("fee").cast(DOUBLE)))
    hist = _player_history(lg, transfers)
    played = lg.match_team.join(shuffled(lg.match_header), "match_id").where(F.col("result").isNotNull())
    queries = transfers.select(F.col("new_team_id").alias("team_id"), F.col("transfer_date").alias("day")).unionByName(
        transfers.select(F.col("old_team_id").alias("team_id"), F.col("transfer_date").alias("day"))).where(F.col("team_id").isNotNull())
    form = club_form_before(_played_sides(played), queries)
    new_form = form.select(F.col("team_id").alias("new_team_id"), F.col("day").alias("transfer_date"),
                           *[F.col(c).alias(f"n_{c}") for c in FORM_COLUMNS])
    old_form = form.select(F.col("team_id").alias("old_team_id"), F.col("day").alias("transfer_date"),
                           *[F.col(c).alias(f"o_{c}") for c in FORM_COLUMNS])
    data = (
        transfers.join(shuffled(hist), "transfer_id", "left")
        .join(shuffled(new_form), ["new_team_id", "transfer_date"], "left")
        .join(shuffled(old_form), ["old_team_id", "transfer_date"], "left")
    )
    data = data.select(
        "transfer_id", "label", "transfer_date",
        F.log1p(F.coalesce("new_salary", F.lit(0.0))).alias("log_new_salary"),
        F.log1p(F.coalesce("old_salary", F.lit(0.0))).alias("log_old_salary"),
        F.col("old_salary").isNull().cast(DOUBLE).alias("no_old_contract"),
        F.coalesce("new_days", F.lit(0.0)).alias("new_days"),
        F.coalesce("age", F.lit(-1.0)).alias("age"),
        *[F.coalesce(F.col(f"last_{c}"), F.lit(0.0)).alias(f"last_{c}") for c in COUNTERS],
        *[f for p in ("n_", "o_") for f in _form_features(p)[1:]],
    )
    data = _stored(data, "transfer_fee_model")
    features = [c for c in data.columns if c not in ("transfer_id", "label", "transfer_date")]
    def fit(rows: DataFrame, strength: float):
        median = rows.agg(F.percentile_approx("label", 0.5, 100_000)).first()[0] or 0.0
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LinearRegression(labelCol="offset", loss="huber", epsilon=1.35, regParam=strength, fitIntercept=False, maxIter=200),
        ])
        return pipeline.fit(rows.withColumn("offset", F.col("label") - F.lit(median))), median

    train = data.where(F.col("transfer_date") < F.lit(train_end))
    if reg is None:
        reg = _pick_strength(train, fit)
    model, median = fit(train, reg)
    scored = model.transform(data.where(F.col("transfer_date") >= F.lit(train_end)))
    return scored.select("transfer_id", F.greatest(F.expm1(F.col("prediction") + F.lit(median)), F.lit(0.0)).alias("predicted_fee"))


def _pick_strength(train: DataFrame, fit) -> float:
    """Regularisation with the lowest absolute error on the latest fifth of the training period.

    The split is by date, like the real hold-out, so the choice never sees a
    later transfer than the one it is scored on.
    """
    day = F.datediff(F.col("transfer_date"), F.lit(dt.date(1970, 1, 1)))
    cut = train.agg(F.percentile_approx(day, 0.8, 10_000)).first()[0]
    early, late = train.where(day < F.lit(cut)), train.where(day >= F.lit(cut))
    if early.limit(1).count() == 0 or late.limit(1).count() == 0:
        return FEE_REGULARISATION[-1]
    errors = {}
    for strength in FEE_REGULARISATION:
        model, median = fit(early, strength)
        errors[strength] = model.transform(late).agg(
            F.avg(F.abs(F.col("prediction") + F.lit(median) - F.col("label")))).first()[0]
    return min(errors, key=lambda s: (errors[s], -s))


def club_strengths(lg: League, reg: float = 0.01) -> DataFrame:
    """One strength per club from every decided match at once: a paired-comparison logistic model.

    The chance that the home club wins is modelled from a home-advantage
    intercept, the home club's home effect and the away club's away effect
    (one-hot, sparse); a draw counts as half a win for each side through
    row weights.  ``strength`` is the mean of a club's home effect and the
    negated away effect, on a 400-points-per-decade logistic scale around
    1500.  Training is one distributed L-BFGS fit over the match rows, so no
    match waits for the ones before it.
    """
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    m = lg.match_team.where(
        (F.col("home_team_id") != F.col("away_team_id")) & F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id"))
    ).select(F.col("home_team_id").cast("string").alias("home"), F.col("away_team_id").cast("string").alias("away"), "result",
             "home_team_id")
    win = m.where(F.col("result") != 0).select("home", "away", (F.col("result") == F.col("home_team_id")).cast(DOUBLE).alias("label"),
                                               F.lit(1.0).alias("weight"))
    draw = m.where(F.col("result") == 0).select("home", "away", F.inline(F.array(
        F.struct(F.lit(1.0).alias("label"), F.lit(0.5).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.lit(0.5).alias("weight")))))
    rows = win.unionByName(draw)
    clubs = rows.select(F.col("home").alias("club")).unionByName(rows.select(F.col("away").alias("club")))
    indexer = StringIndexer(inputCol="club", outputCol="idx", stringOrderType="alphabetAsc").fit(clubs)
    labels = indexer.labels
    home_idx = indexer.copy({indexer.inputCol: "home", indexer.outputCol: "home_idx"})
    away_idx = indexer.copy({indexer.inputCol: "away", indexer.outputCol: "away_idx"})
    encoded = away_idx.transform(home_idx.transform(rows))
    onehot = OneHotEncoder(inputCols=["home_idx", "away_idx"], outputCols=["home_vec", "away_vec"], dropLast=False).fit(encoded)
    features = VectorAssembler(inputCols=["home_vec", "away_vec"], outputCol="features").transform(onehot.transform(encoded))
    model = LogisticRegression(weightCol="weight", regParam=reg, elasticNetParam=0.0, maxIter=200, standardization=False).fit(features)
    coef = model.coefficients.toArray().tolist()
    k = len(labels)
    spark = lg.match_team.sparkSession
    scale = 400.0 / 2.302585092994046
    effects = spark.createDataFrame(
        [(int(labels[i]), coef[i], coef[k + i]) for i in range(k)], "team_id long, home_effect double, away_effect double")
    played = team_sides(lg.match_team.where(
        (F.col("home_team_id") != F.col("away_team_id")) & F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id"))
    )).groupBy("team_id").agg(F.count("*").alias("matches"))
    return effects.join(played, "team_id").select(
        "team_id",
        (F.lit(1500.0) + F.lit(scale) * (F.col("home_effect") - F.col("away_effect")) / 2).alias("strength"),
        F.lit(scale * model.intercept).alias("home_advantage"),
        "matches",
    )


def rated_matches(lg: League) -> DataFrame:
    """Matches of two different clubs that ended in a draw or with one of them as winner."""
    return lg.match_team.where(
        (F.col("home_team_id") != F.col("away_team_id")) & F.col("result").isin(F.lit(0), F.col("home_team_id"), F.col("away_team_id")))


def club_strength_ratings(lg: League) -> DataFrame:
    """One strength per club and a common home advantage, fitted over all played matches at once.

    The home club wins with the chance 1 / (1 + exp(-(h + home - away))); a
    draw counts as half a win.  Strengths and h are the only minimum of the
    logistic loss over all matches plus half the sum of their squares.
    Matches between the same clubs are counted first, so the fit reads at most
    four rows per ordered pair of clubs.
    """
    played = rated_matches(lg)
    counted = played.groupBy("home_team_id", "away_team_id").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("result") == 0, 0.5).when(F.col("result") == F.col("home_team_id"), 1.0).otherwise(0.0)).alias("won"))
    sides = team_sides(played).groupBy("team_id").agg(F.count("*").alias("matches"))
    clubs = number_rows(sides, "team_id", "place").persist()
    size = clubs.count()
    if not size:
        return clubs.select("team_id", F.lit(1500.0).alias("rating"), "matches", F.lit(0.5).alias("home_chance"))

    @F.udf(VectorUDT())
    def difference(sign, home, away):
        return Vectors.sparse(size + 1, {0: sign, home: sign, away: -sign})

    places = clubs.select("team_id", F.col("place").cast("int").alias("place"))
    pairs = counted.join(places.toDF("home_team_id", "home"), "home_team_id").join(places.toDF("away_team_id", "away"), "away_team_id")
    # Half of the matches are seen from the away side: that changes no loss, but the library drops a home advantage that is 1 in every row.
    seen = [F.struct(F.lit(sign).alias("sign"), F.lit(float(won == (sign > 0))).alias("label"), (weight / 2).alias("weight"))
            for won, weight in ((True, F.col("won")), (False, F.col("n") - F.col("won"))) for sign in (1.0, -1.0)]
    rows = pairs.select("home", "away", F.inline(F.array(*seen))).where("weight > 0").select(
        difference("sign", "home", "away").alias("features"), "label", "weight").persist()
    # The library divides the loss by the sum of weights.
    total = rows.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(weightCol="weight", regParam=1.0 / total, fitIntercept=False, standardization=False, maxIter=1000,
                               tol=1e-13, family="binomial").fit(rows)
    rows.unpersist()
    advantage, *strengths = model.coefficients.toArray().tolist()
    found = lg.match_team.sparkSession.createDataFrame(list(enumerate(strengths, 1)), "place long, strength double")
    return clubs.join(found, "place").select(
        "team_id", (F.lit(1500.0) + F.col("strength") * 400 / math.log(10)).alias("rating"), "matches",
        F.lit(1 / (1 + math.exp(-advantage))).alias("home_chance"))
