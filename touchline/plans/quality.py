"""Data-quality checks the source database's constraints would have enforced."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.numbers import match_result
from touchline.sources.league import League

LONG = T.LongType()


def _count_rule(table: str, rule: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("violations")).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("violations").cast(LONG)
    )


def _duplicates(table: str, rule: str, df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows minus distinct key values."""
    per_key = df.groupBy(*cols).agg(F.count("*").alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("violations")).select(
        F.lit(table).alias("table"), F.lit(rule).alias("rule"), F.col("violations").cast(LONG)
    )


def _dangling(df: DataFrame, col: str, target: DataFrame, target_col: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``col`` names no ``target_col`` of ``target``."""
    keys = target.select(F.col(target_col).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def integrity_report(lg: League) -> DataFrame:
    """Duplicate keys and dangling references per (table, rule), zeros included."""
    checks = [
        _duplicates("team", "duplicate_key", lg.team, ["team_id"]),
        _duplicates("team", "duplicate_name", lg.team, ["name"]),
        _duplicates("player", "duplicate_key", lg.player, ["player_id"]),
        _duplicates("contract", "duplicate_key", lg.contract, ["contract_id"]),
        _duplicates("transfer", "duplicate_key", lg.transfer, ["transfer_id"]),
        _duplicates("offer", "duplicate_key", lg.offer, ["offer_id"]),
        _duplicates("match_header", "duplicate_key", lg.match_header, ["match_id"]),
        _duplicates("match_team", "duplicate_key", lg.match_team, ["match_id"]),
        _duplicates("player_login", "duplicate_key", lg.player_login, ["player_id"]),
        _duplicates("team_login", "duplicate_key", lg.team_login, ["team_id"]),
        _duplicates("performance", "duplicate_key", lg.performance, ["player_id", "season"]),
    ]
    for name in ("contract", "performance", "offer", "player_login"):
        checks.append(_count_rule(name, "unknown_player", _dangling(getattr(lg, name), "player_id", lg.player, "player_id")))
    checks += [
        _count_rule("contract", "unknown_team", _dangling(lg.contract, "team_id", lg.team, "team_id")),
        _count_rule("team_login", "unknown_team", _dangling(lg.team_login, "team_id", lg.team, "team_id")),
        _count_rule("offer", "unknown_team", _dangling(lg.offer, "team_name", lg.team, "name")),
        _count_rule("match_team", "unknown_home_team", _dangling(lg.match_team, "home_team_id", lg.team, "team_id")),
        _count_rule("match_team", "unknown_away_team", _dangling(lg.match_team, "away_team_id", lg.team, "team_id")),
        _count_rule("match_team", "unknown_match", _dangling(lg.match_team, "match_id", lg.match_header, "match_id")),
        _count_rule("match_header", "missing_score", _dangling(lg.match_header, "match_id", lg.match_team, "match_id")),
        _count_rule("transfer", "unknown_old_contract", _dangling(lg.transfer, "old_contract_id", lg.contract, "contract_id")),
        _count_rule("transfer", "unknown_new_contract", _dangling(lg.transfer, "new_contract_id", lg.contract, "contract_id")),
    ]
    return reduce(DataFrame.unionByName, checks)


def _dup_sql(table: str, rule: str, src: str, cols: str) -> str:
    return (f"SELECT '{table}' AS \"table\", '{rule}' AS rule, "
            f"CAST((SELECT COUNT(*) FROM {src}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {cols} FROM {src})) AS BIGINT) AS violations")


def _ref_sql(table: str, rule: str, col: str, target: str, tcol: str) -> str:
    return (f"SELECT '{table}', '{rule}', CAST(COUNT(*) AS BIGINT) FROM {table} x "
            f"WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {target} y WHERE y.{tcol} = x.{col})")


INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join([
    _dup_sql("team", "duplicate_key", "team", "team_id"),
    _dup_sql("team", "duplicate_name", "team", "name"),
    _dup_sql("player", "duplicate_key", "player", "player_id"),
    _dup_sql("contract", "duplicate_key", "contract", "contract_id"),
    _dup_sql("transfer", "duplicate_key", "transfer", "transfer_id"),
    _dup_sql("offer", "duplicate_key", "offer", "offer_id"),
    _dup_sql("match_header", "duplicate_key", "match_header", "match_id"),
    _dup_sql("match_team", "duplicate_key", "match_team", "match_id"),
    _dup_sql("player_login", "duplicate_key", "player_login", "player_id"),
    _dup_sql("team_login", "duplicate_key", "team_login", "team_id"),
    _dup_sql("performance", "duplicate_key", "performance", "player_id, season"),
    _ref_sql("contract", "unknown_player", "player_id", "player", "player_id"),
    _ref_sql("performance", "unknown_player", "player_id", "player", "player_id"),
    _ref_sql("offer", "unknown_player", "player_id", "player", "player_id"),
    _ref_sql("player_login", "unknown_player", "player_id", "player", "player_id"),
    _ref_sql("contract", "unknown_team", "team_id", "team", "team_id"),
    _ref_sql("team_login", "unknown_team", "team_id", "team", "team_id"),
    _ref_sql("offer", "unknown_team", "team_name", "team", "name"),
    _ref_sql("match_team", "unknown_home_team", "home_team_id", "team", "team_id"),
    _ref_sql("match_team", "unknown_away_team", "away_team_id", "team", "team_id"),
    _ref_sql("match_team", "unknown_match", "match_id", "match_header", "match_id"),
    _ref_sql("match_header", "missing_score", "match_id", "match_team", "match_id"),
    _ref_sql("transfer", "unknown_old_contract", "old_contract_id", "contract", "contract_id"),
    _ref_sql("transfer", "unknown_new_contract", "new_contract_id", "contract", "contract_id"),
])


def result_mismatches(lg: League) -> DataFrame:
    """Score rows whose stored winner disagrees with the stored scores (NULL counts as a value)."""
    m = lg.match_team
    expected = match_result(F.col("home_team_id"), F.col("away_team_id"), F.col("home_score"), F.col("away_score"))
    return m.select("match_id", "home_team_id", "away_team_id", "home_score", "away_score", "result",
                    expected.alias("expected_result")).where(~F.col("expected_result").eqNullSafe(F.col("result")))


RESULT_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT match_id, home_team_id, away_team_id, home_score, away_score, result,
         CASE WHEN home_score > away_score THEN home_team_id WHEN home_score < away_score THEN away_team_id
              WHEN home_score = away_score THEN 0 END AS expected_result
  FROM match_team) WHERE expected_result IS DISTINCT FROM result
"""


def overlapping_contracts(lg: League) -> DataFrame:
    """Pairs of one player's contracts whose closed date ranges share a day.

    A range join by calendar year: each contract is listed once per year it
    spans, pairs are formed only inside a (player, year) bucket, and each pair
    is kept in the one bucket holding the later start, so it appears once.
    """
    c = lg.contract.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    ).select("player_id", "contract_id", "start_date", "end_date")
    spans = c.withColumn("year", F.explode(F.sequence(F.year("start_date"), F.year("end_date"))))
    a = spans.select("player_id", "year", *[F.col(x).alias(f"{x}_a") for x in ("contract_id", "start_date", "end_date")])
    b = spans.select("player_id", "year", *[F.col(x).alias(f"{x}_b") for x in ("contract_id", "start_date", "end_date")])
    later_start = F.greatest("start_date_a", "start_date_b")
    earlier_end = F.least("end_date_a", "end_date_b")
    pairs = a.join(b, ["player_id", "year"]).where(
        (F.col("contract_id_a") < F.col("contract_id_b"))
        & (later_start <= earlier_end)
        & (F.year(later_start) == F.col("year"))
    )
    return pairs.select(
        "player_id", "contract_id_a", "contract_id_b",
        (F.datediff(earlier_end, later_start) + F.lit(1)).cast(T.IntegerType()).alias("overlap_days"),
    )


OVERLAPPING_CONTRACTS_SQL = """
WITH c AS (SELECT * FROM contract WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date)
SELECT a.player_id, a.contract_id AS contract_id_a, b.contract_id AS contract_id_b,
       CAST(datediff('day', GREATEST(a.start_date, b.start_date), LEAST(a.end_date, b.end_date)) + 1 AS INT) AS overlap_days
FROM c a JOIN c b ON a.player_id = b.player_id AND a.contract_id < b.contract_id
WHERE GREATEST(a.start_date, b.start_date) <= LEAST(a.end_date, b.end_date)
"""
