"""Make a league whose keys and references hold, and set the rows aside that break a rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources import schemas
from touchline.sources.league import League
from touchline.sources.sinks import write_league, write_table

KEPT = "kept"


def _named(df: DataFrame, column: str, keys: DataFrame, flag: str) -> DataFrame:
    """``df`` with ``flag``: whether ``column`` is among ``keys``, which has that one column."""
    found = keys.toDF("named").distinct().withColumn(flag, F.lit(True))
    return df.join(found, F.col(column) == F.col("named"), "left").drop("named").withColumn(flag, F.col(flag).isNotNull())


def _outcome(*rules: tuple[Column, str]) -> Column:
    """The first broken rule, else 'kept'."""
    return F.coalesce(*[F.when(broken, name) for broken, name in rules], F.lit(KEPT)).alias("outcome")


def _one_per_season(performance: DataFrame) -> DataFrame:
    """``performance`` with its outcome: the best row of each player and season is kept once, all others are duplicates.

    Equal rows are counted instead of numbered, so no key's rows meet in one task.
    """
    columns = schemas.PERFORMANCE.fieldNames()
    counters = F.struct(*schemas.COUNTERS)
    rows = performance.groupBy(*columns, "known").agg(F.count("*").alias("copies"))
    best = performance.where("known").groupBy(F.col("player_id").alias("best_player"), F.col("season").alias("best_season")).agg(
        F.max(counters).alias("best"))
    ranked = rows.join(best, (F.col("player_id") == F.col("best_player")) & (F.col("season") == F.col("best_season")), "left")
    copy = ranked.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    is_best = counters.eqNullSafe(F.col("best")) & (F.col("copy") == 1)
    return copy.select(*columns, _outcome((~F.col("known"), "unknown_player"), (~is_best, "duplicate_key")))


def repair_league(lg: League, folder: str) -> DataFrame:
    """Write the rows that keep every rule to ``folder/league`` and the others to ``folder/quarantine``; count both.

    Rules build on each other: a transfer needs contracts that were kept.
    Players, clubs and match dates are always kept, as are matches of removed
    clubs and offers that name unknown clubs.  Quarantined rows are unchanged
    but for their ``outcome``, the first rule they break.
    """
    spark, players, teams = lg.team.sparkSession, lg.player.select("player_id"), lg.team.select("team_id")

    def checked(table: str, rows: DataFrame) -> DataFrame:
        # Stored with its outcome first, so that the rules are checked once and later rules see what was kept.
        write_table(rows.select(*schemas.ALL_TABLES[table].fieldNames(), "outcome"), f"{folder}/checked/{table}")
        return spark.read.parquet(f"{folder}/checked/{table}")

    def owned(table: str) -> DataFrame:
        return checked(table, _named(getattr(lg, table), "player_id", players, "known").withColumn(
            "outcome", _outcome((~F.col("known"), "unknown_player"))))

    contracts = _named(_named(lg.contract, "player_id", players, "has_player"), "team_id", lg.clubs_side(teams), "has_team")
    tables = {"contract": checked("contract", contracts.withColumn(
        "outcome", _outcome((~F.col("has_player"), "unknown_player"), (~F.col("has_team"), "unknown_team"))))}
    ids = tables["contract"].where(F.col("outcome") == KEPT).select("contract_id")
    ends = _named(_named(lg.transfer, "old_contract_id", ids, "has_old"), "new_contract_id", ids, "has_new")
    lost = (F.col("old_contract_id").isNotNull() & ~F.col("has_old")) | (F.col("new_contract_id").isNotNull() & ~F.col("has_new"))
    tables |= {
        "transfer": checked("transfer", ends.withColumn("outcome", _outcome((lost, "unknown_contract")))),
        "performance": checked("performance", _one_per_season(_named(lg.performance, "player_id", players, "known"))),
        "offer": owned("offer"),
        "player_login": owned("player_login"),
        "team_login": checked("team_login", _named(lg.team_login, "team_id", teams, "known").withColumn(
            "outcome", _outcome((~F.col("known"), "unknown_team")))),
        "match_team": checked("match_team", _named(lg.match_team, "match_id", lg.match_header.select("match_id"), "known").withColumn(
            "outcome", _outcome((~F.col("known"), "unknown_match")))),
    }
    for name, rows in tables.items():
        write_table(rows.where(F.col("outcome") != KEPT), f"{folder}/quarantine/{name}")
    write_league(lg.replace(**{n: rows.where(F.col("outcome") == KEPT).drop("outcome") for n, rows in tables.items()}), f"{folder}/league")
    whole = {n: getattr(lg, n).select(F.lit(KEPT).alias("outcome")) for n in schemas.LEAGUE_TABLES if n not in tables}
    counts = [rows.groupBy("outcome").agg(F.count("*").alias("rows")).select(F.lit(n).alias("table"), "outcome", "rows")
              for n, rows in {**tables, **whole}.items()]
    return reduce(DataFrame.unionByName, counts)


REPAIR_LEAGUE_SQL = """
WITH c AS (SELECT contract_id, CASE WHEN player_id NOT IN (SELECT player_id FROM player) THEN 'unknown_player'
                                    WHEN team_id NOT IN (SELECT team_id FROM team) THEN 'unknown_team' ELSE 'kept' END AS outcome FROM contract),
ok AS (SELECT contract_id FROM c WHERE outcome = 'kept'),
f AS (SELECT player_id, ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY matches_played DESC NULLS LAST, goals DESC NULLS LAST,
        assists DESC NULLS LAST, saves DESC NULLS LAST, tackles DESC NULLS LAST, yellow_cards DESC NULLS LAST, red_cards DESC NULLS LAST) AS n
      FROM performance),
every AS (
  SELECT 'contract' AS "table", outcome FROM c
  UNION ALL SELECT 'transfer', CASE WHEN old_contract_id NOT IN (SELECT contract_id FROM ok)
                                      OR new_contract_id NOT IN (SELECT contract_id FROM ok) THEN 'unknown_contract' ELSE 'kept' END FROM transfer
  UNION ALL SELECT 'performance', CASE WHEN player_id NOT IN (SELECT player_id FROM player) THEN 'unknown_player'
                                       WHEN n > 1 THEN 'duplicate_key' ELSE 'kept' END FROM f
  UNION ALL SELECT 'offer', CASE WHEN player_id NOT IN (SELECT player_id FROM player) THEN 'unknown_player' ELSE 'kept' END FROM offer
  UNION ALL SELECT 'player_login', CASE WHEN player_id NOT IN (SELECT player_id FROM player) THEN 'unknown_player' ELSE 'kept' END FROM player_login
  UNION ALL SELECT 'team_login', CASE WHEN team_id NOT IN (SELECT team_id FROM team) THEN 'unknown_team' ELSE 'kept' END FROM team_login
  UNION ALL SELECT 'match_team', CASE WHEN match_id NOT IN (SELECT match_id FROM match_header) THEN 'unknown_match' ELSE 'kept' END FROM match_team
  UNION ALL SELECT 'match_header', 'kept' FROM match_header
  UNION ALL SELECT 'player', 'kept' FROM player
  UNION ALL SELECT 'team', 'kept' FROM team)
SELECT "table", outcome, COUNT(*) AS "rows" FROM every GROUP BY ALL
"""
