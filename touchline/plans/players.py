"""Player and contract reports.

Every report covers all players at once.  "Latest" rows are picked with a
keyed ``max_by`` aggregate (see ``operators.ranking``) rather than a full
per-player sort, and per-player aggregates are formed before any join so
joins never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import AsOf, age_calendar, age_elapsed
from touchline.functions.numbers import ratio
from touchline.operators.ids import number_within
from touchline.operators.ranking import best_per_key, desc_nulls_last
from touchline.sources.league import League
from touchline.sources.schemas import COUNTERS


def latest_starting_contract(contract: DataFrame) -> DataFrame:
    """Each player's contract by start date, then end date (NULLs last), then id, all descending."""
    prefer = [*desc_nulls_last("start_date"), *desc_nulls_last("end_date"), F.col("contract_id")]
    return best_per_key(contract, ["player_id"], prefer)


def latest_ending_contract(contract: DataFrame) -> DataFrame:
    """Each player's contract with the greatest end date (NULLs last), ties by greatest id."""
    return best_per_key(contract, ["player_id"], [*desc_nulls_last("end_date"), F.col("contract_id")])


def latest_season_row(performance: DataFrame) -> DataFrame:
    """Each player's row of the greatest season; among repeats, counters descending, NULLs last."""
    prefer = [F.col("season")]
    for c in COUNTERS:
        prefer += desc_nulls_last(c)
    return best_per_key(performance, ["player_id"], prefer)


def squad_overview(lg: League, as_of=None) -> DataFrame:
    """Every player with calendar age, career goals and assists, and the club of the latest-starting contract."""
    as_of = AsOf.of(as_of)
    career = lg.performance.groupBy("player_id").agg(
        F.sum(F.coalesce("goals", F.lit(0))).alias("goals"),
        F.sum(F.coalesce("assists", F.lit(0))).alias("assists"),
    )
    latest = latest_starting_contract(lg.contract.select("player_id", "contract_id", "team_id", "start_date", "end_date"))
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    return (
        lg.player.join(career, "player_id", "left")
        .join(latest.select("player_id", "team_id"), "player_id", "left")
        .join(teams, "team_id", "left")
        .select(
            "player_id",
            F.col("name").alias("player_name"),
            age_calendar(F.col("dob"), as_of).alias("age"),
            F.coalesce("team_name", F.lit("No Team")).alias("team"),
            "position",
            F.coalesce("goals", F.lit(0)).cast(T.LongType()).alias("goals"),
            F.coalesce("assists", F.lit(0)).cast(T.LongType()).alias("assists"),
        )
    )


SQUAD_OVERVIEW_SQL = """
SELECT p.player_id, p.name AS player_name, CAST(2024 - year(p.dob) AS INT) AS age,
       COALESCE((SELECT t.name FROM contract c JOIN team t ON t.team_id = c.team_id
                 WHERE c.player_id = p.player_id
                   AND c.contract_id = (SELECT c2.contract_id FROM contract c2 WHERE c2.player_id = p.player_id
                                        ORDER BY c2.start_date DESC, c2.end_date DESC NULLS LAST, c2.contract_id DESC
                                        LIMIT 1)), 'No Team') AS team,
       p.position,
       CAST((SELECT COALESCE(SUM(COALESCE(goals, 0)), 0) FROM performance f WHERE f.player_id = p.player_id) AS BIGINT) AS goals,
       CAST((SELECT COALESCE(SUM(COALESCE(assists, 0)), 0) FROM performance f WHERE f.player_id = p.player_id) AS BIGINT) AS assists
FROM player p
"""


def expiring_contracts(lg: League, as_of=None, months: int = 3) -> DataFrame:
    """Per player, the latest-starting contract among those ending by the horizon (filter, then pick)."""
    as_of = AsOf.of(as_of)
    horizon = as_of.horizon(months).date
    due = lg.contract.where(F.col("end_date") <= F.lit(horizon)).select("player_id", "contract_id", "team_id", "start_date", "end_date")
    latest = best_per_key(due, ["player_id"], [F.col("start_date"), F.col("contract_id")], ["team_id", "end_date"])
    return latest.join(lg.player.select("player_id", F.col("name").alias("player_name")), "player_id").select(
        "player_id", "player_name", "team_id", F.col("end_date").alias("contract_end_date")
    )


EXPIRING_CONTRACTS_SQL = """
WITH due AS (SELECT * FROM contract WHERE end_date <= DATE '2025-03-01'),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY start_date DESC, contract_id DESC) AS rn FROM due)
SELECT r.player_id, p.name AS player_name, r.team_id, r.end_date AS contract_end_date
FROM ranked r JOIN player p ON p.player_id = r.player_id WHERE r.rn = 1
"""


def expiring_soon(lg: League, as_of=None, months: int = 3) -> DataFrame:
    """Players whose latest-ending contract ends between now and the horizon (pick, then filter)."""
    as_of = AsOf.of(as_of)
    latest = latest_ending_contract(lg.contract.select("player_id", "contract_id", "team_id", "end_date", "salary"))
    window = (F.col("end_date") >= F.lit(as_of.first_day_after)) & (F.col("end_date") <= F.lit(as_of.horizon(months).date))
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team")))
    return (
        latest.where(window)
        .join(lg.player.select("player_id", "name", "position"), "player_id")
        .join(teams, "team_id")
        .select("player_id", "name", "position", "team", "end_date", "salary")
    )


EXPIRING_SOON_SQL = """
WITH ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY end_date DESC NULLS LAST, contract_id DESC) AS rn
                FROM contract)
SELECT r.player_id, p.name, p.position, t.name AS team, r.end_date, r.salary
FROM ranked r JOIN player p ON p.player_id = r.player_id JOIN team t ON t.team_id = r.team_id
WHERE r.rn = 1 AND r.end_date BETWEEN DATE '2024-12-02' AND DATE '2025-03-01'
"""


def bid_inputs(lg: League, as_of=None) -> DataFrame:
    """Elapsed-days age and the latest season's counters (NULL as 0) for players with stats."""
    as_of = AsOf.of(as_of)
    latest = latest_season_row(lg.performance)
    return latest.join(lg.player.select("player_id", "dob"), "player_id").select(
        "player_id",
        age_elapsed(F.col("dob"), as_of).alias("age"),
        "season",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTERS],
    )


_LATEST_SEASON_CTE = """
latest AS (
  SELECT * FROM (
    SELECT f.*, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY season DESC,
           matches_played DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST, saves DESC NULLS LAST,
           tackles DESC NULLS LAST, yellow_cards DESC NULLS LAST, red_cards DESC NULLS LAST) AS rn
    FROM performance f) WHERE rn = 1)
"""

BID_INPUTS_SQL = f"""
WITH {_LATEST_SEASON_CTE}
SELECT l.player_id, CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age, l.season,
       COALESCE(l.matches_played, 0) AS matches_played, COALESCE(l.goals, 0) AS goals, COALESCE(l.assists, 0) AS assists,
       COALESCE(l.saves, 0) AS saves, COALESCE(l.tackles, 0) AS tackles, COALESCE(l.yellow_cards, 0) AS yellow_cards,
       COALESCE(l.red_cards, 0) AS red_cards
FROM latest l JOIN player p ON p.player_id = l.player_id
"""


def player_rates(lg: League, as_of=None) -> DataFrame:
    """Age, latest-season goals and assists per match, and salary of the latest-ending contract."""
    as_of = AsOf.of(as_of)
    latest = latest_season_row(lg.performance.select("player_id", "season", *COUNTERS))
    salary = latest_ending_contract(lg.contract.select("player_id", "contract_id", "end_date", "salary")).select(
        "player_id", F.col("salary").cast(T.DoubleType()).alias("latest_salary")
    )
    return (
        latest.join(lg.player.select("player_id", "dob"), "player_id")
        .join(salary, "player_id", "left")
        .select(
            "player_id",
            age_elapsed(F.col("dob"), as_of).alias("age"),
            ratio(F.col("goals"), F.col("matches_played")).alias("goals_per_match"),
            ratio(F.col("assists"), F.col("matches_played")).alias("assists_per_match"),
            "latest_salary",
        )
    )


PLAYER_RATES_SQL = f"""
WITH {_LATEST_SEASON_CTE},
sal AS (SELECT player_id, salary FROM (
          SELECT player_id, salary, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY end_date DESC NULLS LAST, contract_id DESC) AS rn
          FROM contract) WHERE rn = 1)
SELECT l.player_id, CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age,
       CAST(l.goals AS DOUBLE) / NULLIF(l.matches_played, 0) AS goals_per_match,
       CAST(l.assists AS DOUBLE) / NULLIF(l.matches_played, 0) AS assists_per_match,
       CAST(s.salary AS DOUBLE) AS latest_salary
FROM latest l JOIN player p ON p.player_id = l.player_id LEFT JOIN sal s ON s.player_id = l.player_id
"""


def estimate_bid(lg: League, as_of=None, corrected: bool = False) -> DataFrame:
    """Bid by the league formula over ``player_rates`` with NULLs as 0.

    The legacy formula has the age term ``35 - 5000 * age``;
    ``corrected=True`` reads it as ``(35 - age) * 5000``.
    """
    rates = player_rates(lg, as_of)
    def z(c: str):
        return F.coalesce(F.col(c).cast(T.DoubleType()), F.lit(0.0))

    age = z("age")
    age_term = (F.lit(35.0) - age) * F.lit(5000.0) if corrected else F.lit(35.0) - F.lit(5000.0) * age
    bid = (F.lit(2.0) * z("goals_per_match") + z("assists_per_match")) * F.lit(10000.0) + F.lit(12.0) * z("latest_salary") + age_term
    return rates.select("player_id", bid.alias("bid"))


def _bid_sql(age_term: str) -> str:
    return f"""
WITH rates AS ({PLAYER_RATES_SQL})
SELECT player_id,
       (2 * COALESCE(goals_per_match, 0) + COALESCE(assists_per_match, 0)) * 10000
       + 12 * COALESCE(latest_salary, 0) + {age_term} AS bid
FROM rates
"""


ESTIMATE_BID_SQL = _bid_sql("(35 - 5000 * COALESCE(age, 0))")
ESTIMATE_BID_CORRECTED_SQL = _bid_sql("(35 - COALESCE(age, 0)) * 5000")


def player_career_totals(lg: League) -> DataFrame:
    """Sums of the seven counters over every season, zeros for players without stats."""
    sums = lg.performance.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in COUNTERS])
    return lg.player.select("player_id").join(sums, "player_id", "left").select(
        "player_id", *[F.coalesce(F.col(c).cast(T.LongType()), F.lit(0).cast(T.LongType())).alias(c) for c in COUNTERS]
    )


PLAYER_CAREER_TOTALS_SQL = "SELECT p.player_id, " + ", ".join(
    f"CAST(COALESCE(SUM(f.{c}), 0) AS BIGINT) AS {c}" for c in COUNTERS
) + " FROM player p LEFT JOIN performance f ON f.player_id = p.player_id GROUP BY p.player_id"


def player_latest_season(lg: League) -> DataFrame:
    """Counters of each player's own greatest season (NULL as 0), known player or not."""
    latest = latest_season_row(lg.performance)
    return latest.select("player_id", "season", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTERS])


PLAYER_LATEST_SEASON_SQL = f"""
WITH {_LATEST_SEASON_CTE}
SELECT player_id, season, {", ".join(f"COALESCE({c}, 0) AS {c}" for c in COUNTERS)} FROM latest
"""


def player_current_team(lg: League) -> DataFrame:
    """Club of each player's latest-ending contract among contracts whose player and club exist."""
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    known = (
        lg.contract.select("contract_id", "player_id", "team_id", "end_date")
        .join(teams, "team_id")
        .join(lg.player.select("player_id"), "player_id", "left_semi")
    )
    latest = latest_ending_contract(known)
    return latest.join(lg.player.select("player_id", F.col("name").alias("player_name")), "player_id").select(
        "player_id", "player_name", "team_id", "team_name"
    )


PLAYER_CURRENT_TEAM_SQL = """
WITH known AS (SELECT c.*, t.name AS team_name FROM contract c JOIN team t ON t.team_id = c.team_id
               WHERE c.player_id IN (SELECT player_id FROM player)),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY end_date DESC NULLS LAST, contract_id DESC) AS rn FROM known)
SELECT r.player_id, p.name AS player_name, r.team_id, r.team_name FROM ranked r JOIN player p ON p.player_id = r.player_id WHERE rn = 1
"""


def bid_candidates(lg: League, as_of=None) -> DataFrame:
    """Players on the expiring list priced by the legacy bid formula, ready for an offer batch."""
    bids = estimate_bid(lg, as_of)
    return expiring_contracts(lg, as_of).join(bids, "player_id").select(
        "player_id", "player_name", "team_id", "contract_end_date", "bid"
    )


BID_CANDIDATES_SQL = f"""
WITH e AS ({EXPIRING_CONTRACTS_SQL}), b AS ({ESTIMATE_BID_SQL})
SELECT e.player_id, e.player_name, e.team_id, e.contract_end_date, b.bid FROM e JOIN b ON b.player_id = e.player_id
"""


def team_roster(lg: League, as_of=None) -> DataFrame:
    """One row per contract ever held whose player exists, with the player's details and calendar age."""
    as_of = AsOf.of(as_of)
    return lg.contract.select("team_id", "contract_id", "player_id").join(lg.player, "player_id").select(
        "team_id", "contract_id", "player_id", "name", "nationality", "position", age_calendar(F.col("dob"), as_of).alias("age")
    )


TEAM_ROSTER_SQL = """
SELECT c.team_id, c.contract_id, c.player_id, p.name, p.nationality, p.position, CAST(2024 - year(p.dob) AS INT) AS age
FROM contract c JOIN player p ON p.player_id = c.player_id
"""


def top_scorers(lg: League, k: int = 10) -> DataFrame:
    """Top-``k`` goal scorers of each season with ties at the cut kept.

    The rank of a goal total is one plus the number of players above it, so
    it is computed on the small (season, goals) histogram rather than by
    sorting every player of a season in one task.
    """
    per_player = (
        lg.performance.groupBy("season", "player_id").agg(F.sum("goals").cast(T.LongType()).alias("goals"))
        .where(F.col("goals").isNotNull() & (F.col("goals") != 0))
    )
    histogram = per_player.groupBy("season", "goals").agg(F.count("*").alias("n"))
    above = Window.partitionBy("season").orderBy(F.desc("goals")).rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        histogram.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("n").over(above), F.lit(0))).cast(T.IntegerType()))
        .where(F.col("rank") <= k)
        .select("season", "goals", "rank")
    )
    # At most k goal totals per season survive the cut, so the cut is tiny.
    return (
        per_player.join(F.broadcast(cut), ["season", "goals"])
        .join(lg.player.select("player_id", F.col("name").alias("player_name")), "player_id", "left")
        .select("season", "rank", "player_id", "player_name", "goals")
    )


TOP_SCORERS_SQL = """
WITH g AS (SELECT season, player_id, CAST(SUM(goals) AS BIGINT) AS goals FROM performance GROUP BY season, player_id),
r AS (SELECT *, CAST(RANK() OVER (PARTITION BY season ORDER BY goals DESC) AS INT) AS rank FROM g WHERE goals IS NOT NULL AND goals <> 0)
SELECT r.season, r.rank, r.player_id, p.name AS player_name, r.goals FROM r LEFT JOIN player p ON p.player_id = r.player_id
WHERE r.rank <= 10
"""


def season_totals(lg: League) -> DataFrame:
    """League-wide counter totals per season and the number of players with stats."""
    return lg.performance.groupBy("season").agg(
        F.countDistinct("player_id").alias("players"), *[F.sum(c).cast(T.LongType()).alias(c) for c in COUNTERS]
    )


SEASON_TOTALS_SQL = "SELECT season, COUNT(DISTINCT player_id) AS players, " + ", ".join(
    f"CAST(SUM({c}) AS BIGINT) AS {c}" for c in COUNTERS
) + " FROM performance GROUP BY season"


def contract_history(lg: League) -> DataFrame:
    """Each player's contracts numbered from 1 in start order, with the club's name.

    The numbering never gathers one player's contracts in a single task
    (``operators.ids.number_within``), so a player id carrying a large share
    of the rows is still numbered in parallel.
    """
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    numbered = number_within(lg.contract, ["player_id"], ["start_date", "contract_id"])
    return numbered.join(teams, "team_id", "left").select(
        "player_id", "contract_id", "seq", "team_id", "team_name", "start_date", "end_date", "salary"
    )


CONTRACT_HISTORY_SQL = """
SELECT c.player_id, c.contract_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY c.player_id ORDER BY c.start_date, c.contract_id) AS INT) AS seq,
       c.team_id, t.name AS team_name, c.start_date, c.end_date, c.salary
FROM contract c LEFT JOIN team t ON t.team_id = c.team_id
"""


def contract_renewals(lg: League) -> DataFrame:
    """Per club: contracts held, how many were followed by the same player's next contract at the same club, and the rate.

    A player's next contract is the following one in start order (ties by
    contract id).  Contracts are numbered per player without gathering a
    player's rows in one task, then paired by (player, number).
    """
    numbered = number_within(lg.contract.select("player_id", "contract_id", "team_id", "start_date"),
                             ["player_id"], ["start_date", "contract_id"])
    following = numbered.select("player_id", (F.col("seq") - 1).alias("seq"), F.col("team_id").alias("next_team_id"))
    nxt = numbered.join(following, ["player_id", "seq"], "left").select("team_id", "next_team_id")
    per_team = nxt.groupBy("team_id").agg(
        F.count("*").alias("contracts"), F.count_if(F.col("next_team_id") == F.col("team_id")).alias("renewals")
    )
    zero = F.lit(0).cast(T.LongType())
    return lg.clubs_side(lg.team.select("team_id")).join(per_team, "team_id", "left").select(
        "team_id", F.coalesce("contracts", zero).alias("contracts"), F.coalesce("renewals", zero).alias("renewals"),
        F.coalesce(F.try_divide(F.col("renewals").cast(T.DoubleType()), F.nullif(F.col("contracts"), zero)), F.lit(0.0)).alias("renewal_rate"),
    )


CONTRACT_RENEWALS_SQL = """
WITH n AS (SELECT team_id, LEAD(team_id) OVER (PARTITION BY player_id ORDER BY start_date, contract_id) AS next_team_id FROM contract)
SELECT t.team_id, COUNT(n.team_id) AS contracts, COUNT(CASE WHEN n.next_team_id = n.team_id THEN 1 END) AS renewals,
       COALESCE(COUNT(CASE WHEN n.next_team_id = n.team_id THEN 1 END) / NULLIF(COUNT(n.team_id), 0), 0.0) AS renewal_rate
FROM team t LEFT JOIN n ON n.team_id = t.team_id GROUP BY t.team_id
"""


def season_on_season(lg: League) -> DataFrame:
    """Goals per match in each player's latest season against the season before it, and the change.

    Repeated rows of a season are summed first; a season with no matches
    played has no rate.  Players with a single season are left out.  The
    per-player window runs over one row per season, so its groups are
    bounded by the calendar.
    """
    per_season = lg.performance.groupBy("player_id", "season").agg(
        F.sum("goals").alias("goals"), F.sum("matches_played").alias("matches")
    ).withColumn("rate", ratio(F.col("goals"), F.col("matches")))
    order = Window.partitionBy("player_id").orderBy(F.desc("season"))
    ranked = per_season.select(
        "player_id", "season", "rate", F.row_number().over(order).alias("rn"),
        F.lead("season").over(order).alias("previous_season"), F.lead("rate").over(order).alias("previous_rate"),
    )
    return ranked.where((F.col("rn") == 1) & F.col("previous_season").isNotNull()).select(
        "player_id", "season", "previous_season", F.col("rate").alias("goals_per_match"),
        F.col("previous_rate").alias("previous_goals_per_match"), (F.col("rate") - F.col("previous_rate")).alias("change"),
    )


SEASON_ON_SEASON_SQL = """
WITH s AS (SELECT player_id, season, CAST(SUM(goals) AS DOUBLE) / NULLIF(SUM(matches_played), 0) AS rate
           FROM performance GROUP BY player_id, season),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY season DESC) AS rn,
             LEAD(season) OVER (PARTITION BY player_id ORDER BY season DESC) AS previous_season,
             LEAD(rate) OVER (PARTITION BY player_id ORDER BY season DESC) AS previous_rate FROM s)
SELECT player_id, season, previous_season, rate AS goals_per_match, previous_rate AS previous_goals_per_match,
       rate - previous_rate AS change
FROM r WHERE rn = 1 AND previous_season IS NOT NULL
"""
