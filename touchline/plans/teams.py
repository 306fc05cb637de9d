"""Club reports: records, season tables, ratings, wage bills and rosters.

Every "club's matches" question goes through ``team_sides``, which unpivots a
score row into its home and away sides; per-club aggregates are then plain
``groupBy(team_id)`` with map-side combining, joined to the (size-checked,
broadcast) club table.  Left joins from ``team`` keep exactly one row per club,
so the per-club tables are as small as the club list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import AsOf, age_elapsed
from touchline.functions.numbers import percentage, ratio
from touchline.functions.text import two_decimals
from touchline.operators.joins import fan_out_buckets, shuffled
from touchline.operators.sides import team_sides
from touchline.sources.league import League

LONG = T.LongType()


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast(LONG))


def win_condition(corrected: bool) -> Column:
    """A side's win.  In the legacy count, any decided match is a win for both clubs."""
    if corrected:
        return F.col("result") == F.col("team_id")
    return F.col("result").isNotNull() & (
        (F.col("result") == F.col("home_team_id")) | (F.col("result") == F.col("away_team_id"))
    )


def side_record(sides: DataFrame, corrected: bool) -> DataFrame:
    """matches, wins, draws and own-side goals per team_id."""
    return sides.groupBy("team_id").agg(
        F.count("*").alias("matches"),
        F.count_if(win_condition(corrected)).alias("wins"),
        F.count_if(F.col("result") == 0).alias("draws"),
        F.sum("goals_for").cast(LONG).alias("goals_for"),
    )


def _record_columns() -> list[Column]:
    return [
        _zero("matches").alias("matches"),
        _zero("wins").alias("wins"),
        _zero("draws").alias("draws"),
        (_zero("matches") - _zero("wins") - _zero("draws")).alias("losses"),
        percentage(_zero("wins"), _zero("matches")).alias("win_pct"),
    ]


def team_record(lg: League, corrected: bool = False) -> DataFrame:
    """All-time wins, draws, losses and win percentage for every club."""
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    rec = side_record(team_sides(lg.match_team), corrected)
    return teams.join(rec, "team_id", "left").select("team_id", "team_name", *_record_columns())


def _record_sql(win: str) -> str:
    return f"""
SELECT t.team_id, t.name AS team_name, COUNT(m.match_id) AS matches,
       COUNT(CASE WHEN {win} THEN 1 END) AS wins,
       COUNT(CASE WHEN m.result = 0 THEN 1 END) AS draws,
       COUNT(m.match_id) - COUNT(CASE WHEN {win} THEN 1 END) - COUNT(CASE WHEN m.result = 0 THEN 1 END) AS losses,
       COALESCE(COUNT(CASE WHEN {win} THEN 1 END) * 100.0 / NULLIF(COUNT(m.match_id), 0), 0) AS win_pct
FROM team t LEFT JOIN match_team m ON m.home_team_id = t.team_id OR m.away_team_id = t.team_id
GROUP BY t.team_id, t.name
"""


_WIN_LEGACY = "m.result IS NOT NULL AND (m.result = m.home_team_id OR m.result = m.away_team_id)"
_WIN_CORRECTED = "m.result = t.team_id"
TEAM_RECORD_SQL = _record_sql(_WIN_LEGACY)
TEAM_RECORD_CORRECTED_SQL = _record_sql(_WIN_CORRECTED)


def team_season_record(lg: League, season: int = 2024, corrected: bool = False) -> DataFrame:
    """One season's record and goals per club that played in it (season of the score row)."""
    sides = team_sides(lg.match_team.where(F.col("season") == F.lit(season)))
    rec = sides.groupBy("team_id").agg(
        F.count("*").alias("matches"),
        F.count_if(win_condition(corrected)).alias("wins"),
        F.count_if(F.col("result") == 0).alias("draws"),
        F.sum("goals_for").cast(LONG).alias("goals_for"),
        F.sum("goals_against").cast(LONG).alias("goals_against"),
    )
    teams = lg.clubs_side(lg.team.select("team_id"))
    return rec.join(teams, "team_id").select(
        "team_id",
        "wins",
        "draws",
        (F.col("matches") - F.col("wins") - F.col("draws")).alias("losses"),
        "goals_for",
        "goals_against",
        (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
    )


def _season_record_sql(win: str) -> str:
    return f"""
SELECT t.team_id,
       COUNT(CASE WHEN {win} THEN 1 END) AS wins,
       COUNT(CASE WHEN m.result = 0 THEN 1 END) AS draws,
       COUNT(*) - COUNT(CASE WHEN {win} THEN 1 END) - COUNT(CASE WHEN m.result = 0 THEN 1 END) AS losses,
       CAST(SUM(CASE WHEN m.home_team_id = t.team_id THEN m.home_score ELSE m.away_score END) AS BIGINT) AS goals_for,
       CAST(SUM(CASE WHEN m.home_team_id = t.team_id THEN m.away_score ELSE m.home_score END) AS BIGINT) AS goals_against,
       CAST(SUM(CASE WHEN m.home_team_id = t.team_id THEN m.home_score ELSE m.away_score END)
            - SUM(CASE WHEN m.home_team_id = t.team_id THEN m.away_score ELSE m.home_score END) AS BIGINT) AS goal_difference
FROM team t JOIN match_team m ON (m.home_team_id = t.team_id OR m.away_team_id = t.team_id)
WHERE m.season = 2024
GROUP BY t.team_id
"""


TEAM_SEASON_RECORD_SQL = _season_record_sql(_WIN_LEGACY)
TEAM_SEASON_RECORD_CORRECTED_SQL = _season_record_sql(_WIN_CORRECTED)


def _position_ratios(lg: League) -> DataFrame:
    """Per player: sum and count of assists per match and of tackles per match over all seasons."""
    perf = lg.performance.select(
        "player_id",
        ratio(F.col("assists"), F.col("matches_played")).alias("mid"),
        ratio(F.col("tackles"), F.col("matches_played")).alias("def"),
    )
    return perf.groupBy("player_id").agg(
        F.sum("mid").alias("mid_sum"), F.count("mid").alias("mid_n"),
        F.sum("def").alias("def_sum"), F.count("def").alias("def_n"),
    )


def team_ratings(lg: League, corrected: bool = False) -> DataFrame:
    """Win percentage, attack, midfield and defence per club.

    In the legacy rating every season of a player pairs with every
    contract at the club, so a player weighs once per contract there; the
    mean over those pairs equals the contract-count-weighted mean of
    per-player (sum, count) of ratios, which avoids materialising the pairs.
    ``corrected=True`` weighs each (player, club) once and counts only the
    club's own wins.
    """
    record = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name"))).join(
        side_record(team_sides(lg.match_team), corrected), "team_id", "left")
    roles = lg.player.where(F.col("position").isin("Midfielder", "Defender")).select("player_id", "position")
    teams = lg.clubs_side(lg.team.select("team_id"))
    links = lg.contract.select("player_id", "team_id").join(teams, "team_id").join(roles, "player_id")
    links = links.groupBy("team_id", "player_id", "position").agg(F.count("*").alias("weight"))
    if corrected:
        links = links.withColumn("weight", F.lit(1).cast(LONG))
    rated = links.join(_position_ratios(lg), "player_id")
    is_mid = F.col("position") == "Midfielder"
    w = F.col("weight")
    mean = rated.groupBy("team_id").agg(
        F.try_divide(F.sum(F.when(is_mid, w * F.col("mid_sum"))), F.sum(F.when(is_mid, w * F.col("mid_n")))).alias("mid"),
        F.try_divide(F.sum(F.when(~is_mid, w * F.col("def_sum"))), F.sum(F.when(~is_mid, w * F.col("def_n")))).alias("def"),
    )
    return (
        record.join(mean, "team_id", "left")
        .select(
            "team_id",
            "team_name",
            percentage(_zero("wins"), _zero("matches")).alias("win_pct"),
            (F.lit(2.0) * F.coalesce(F.col("goals_for").cast(T.DoubleType()), F.lit(0.0))).alias("attack"),
            (F.lit(2.0) * F.coalesce("mid", F.lit(0.0))).alias("midfield"),
            (F.lit(2.0) * F.coalesce("def", F.lit(0.0))).alias("defense"),
        )
    )


def _ratings_sql(record_sql: str, pairs: str) -> str:
    return f"""
WITH rec AS ({record_sql}),
att AS (SELECT t.team_id,
               CAST(2 * COALESCE(SUM(CASE WHEN m.home_team_id = t.team_id THEN m.home_score ELSE m.away_score END), 0) AS DOUBLE)
                 AS attack
        FROM team t LEFT JOIN match_team m ON m.home_team_id = t.team_id OR m.away_team_id = t.team_id
        GROUP BY t.team_id),
pairs AS ({pairs}),
mid AS (SELECT team_id, AVG(CAST(assists AS DOUBLE) / NULLIF(matches_played, 0)) AS v FROM pairs WHERE position = 'Midfielder' GROUP BY team_id),
def AS (SELECT team_id, AVG(CAST(tackles AS DOUBLE) / NULLIF(matches_played, 0)) AS v FROM pairs WHERE position = 'Defender' GROUP BY team_id)
SELECT rec.team_id, rec.team_name, rec.win_pct, att.attack,
       2.0 * COALESCE(mid.v, 0) AS midfield, 2.0 * COALESCE(def.v, 0) AS defense
FROM rec JOIN att ON att.team_id = rec.team_id
LEFT JOIN mid ON mid.team_id = rec.team_id LEFT JOIN def ON def.team_id = rec.team_id
"""


TEAM_RATINGS_SQL = _ratings_sql(
    TEAM_RECORD_SQL,
    """SELECT c.team_id, p.position, f.assists, f.tackles, f.matches_played
       FROM performance f JOIN contract c ON c.player_id = f.player_id
       JOIN player p ON p.player_id = f.player_id JOIN team t ON t.team_id = c.team_id""",
)
TEAM_RATINGS_CORRECTED_SQL = _ratings_sql(
    TEAM_RECORD_CORRECTED_SQL,
    """SELECT l.team_id, p.position, f.assists, f.tackles, f.matches_played
       FROM performance f JOIN (SELECT DISTINCT player_id, team_id FROM contract) l ON l.player_id = f.player_id
       JOIN player p ON p.player_id = f.player_id JOIN team t ON t.team_id = l.team_id""",
)


def home_record(lg: League) -> DataFrame:
    """Home wins, losses, draws and goals per club name, seen from the home side."""
    teams = lg.clubs_side(lg.team.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("team_name")))
    res, home = F.col("result"), F.col("home_team_id")
    return lg.match_team.join(teams, "home_team_id").groupBy("team_name").agg(
        F.count_if(res == home).alias("wins"),
        F.count_if(res.isNotNull() & (res != home) & (res != 0)).alias("losses"),
        F.count_if(res == 0).alias("draws"),
        F.sum("home_score").cast(LONG).alias("goals_for"),
        F.sum("away_score").cast(LONG).alias("goals_against"),
    )


HOME_RECORD_SQL = """
SELECT t.name AS team_name,
       COUNT(CASE WHEN m.result = m.home_team_id THEN 1 END) AS wins,
       COUNT(CASE WHEN m.result IS NOT NULL AND m.result <> m.home_team_id AND m.result <> 0 THEN 1 END) AS losses,
       COUNT(CASE WHEN m.result = 0 THEN 1 END) AS draws,
       CAST(SUM(m.home_score) AS BIGINT) AS goals_for, CAST(SUM(m.away_score) AS BIGINT) AS goals_against
FROM match_team m JOIN team t ON t.team_id = m.home_team_id GROUP BY t.name
"""


def team_analysis(lg: League) -> DataFrame:
    """The all-time record in the legacy count, plus own-side goals per game."""
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    rec = side_record(team_sides(lg.match_team), corrected=False)
    return teams.join(rec, "team_id", "left").select(
        "team_id", "team_name", *_record_columns(),
        F.try_divide(F.col("goals_for").cast(T.DoubleType()), F.nullif(_zero("matches"), F.lit(0))).alias("goals_per_game"),
    )


TEAM_ANALYSIS_SQL = f"""
WITH rec AS ({TEAM_RECORD_SQL}),
g AS (SELECT t.team_id, SUM(CASE WHEN m.home_team_id = t.team_id THEN m.home_score ELSE m.away_score END) AS gf
      FROM team t JOIN match_team m ON m.home_team_id = t.team_id OR m.away_team_id = t.team_id GROUP BY t.team_id)
SELECT rec.*, CAST(g.gf AS DOUBLE) / NULLIF(rec.matches, 0) AS goals_per_game
FROM rec LEFT JOIN g ON g.team_id = rec.team_id
"""


def win_pct_labels(lg: League) -> DataFrame:
    """All-time win percentage as display text with two decimals and a percent sign."""
    return team_record(lg).select("team_id", "win_pct", two_decimals(F.col("win_pct"), "%").alias("label"))


WIN_PCT_LABELS_SQL = f"""
SELECT team_id, win_pct,
       CAST(CAST(ROUND(CAST(CAST(win_pct AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DECIMAL(38, 2)) AS VARCHAR) || '%' AS label
FROM ({TEAM_RECORD_SQL})
"""


def offer_team_win_rate(lg: League, corrected: bool = False) -> DataFrame:
    """For every offer, the bidding club's matches, wins and win percentage.

    As the offer screen computes it, a win is any home win in the club's
    matches; ``corrected=True`` counts the club's own wins.  Both lookups
    are against club-sized tables, so offers are never shuffled.
    """
    sides = team_sides(lg.match_team)
    win = (F.col("result") == F.col("team_id")) if corrected else (F.col("result") == F.col("home_team_id"))
    per_team = sides.groupBy("team_id").agg(F.count("*").alias("total_matches"), F.count_if(win).alias("wins"))
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    stats = lg.clubs_side(teams.join(per_team, "team_id", "left"))
    return lg.offer.select("offer_id", "team_name").join(stats, "team_name", "left").select(
        "offer_id",
        _zero("total_matches").alias("total_matches"),
        _zero("wins").alias("wins"),
        percentage(_zero("wins"), _zero("total_matches")).alias("win_pct"),
    )


def _offer_rate_sql(win: str) -> str:
    return f"""
WITH s AS (
  SELECT t.name, COUNT(m.match_id) AS total_matches, COUNT(CASE WHEN {win} THEN 1 END) AS wins
  FROM team t LEFT JOIN match_team m ON m.home_team_id = t.team_id OR m.away_team_id = t.team_id
  GROUP BY t.team_id, t.name)
SELECT o.offer_id, COALESCE(s.total_matches, 0) AS total_matches, COALESCE(s.wins, 0) AS wins,
       COALESCE(s.wins * 100.0 / NULLIF(s.total_matches, 0), 0) AS win_pct
FROM offer o LEFT JOIN s ON s.name = o.team_name
"""


OFFER_TEAM_WIN_RATE_SQL = _offer_rate_sql("m.result = m.home_team_id")
OFFER_TEAM_WIN_RATE_CORRECTED_SQL = _offer_rate_sql("m.result = t.team_id")


def season_ranking(lg: League) -> DataFrame:
    """League table per season over played matches, ranked by wins, goal difference and goals."""
    sides = team_sides(lg.match_team.where(F.col("result").isNotNull()))
    table = sides.groupBy("season", "team_id").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("result") == F.col("team_id")).alias("wins"),
        F.count_if(F.col("result") == 0).alias("draws"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast(LONG).alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast(LONG).alias("goals_against"),
    ).select(
        "season", "team_id", "matches", "wins", "draws",
        (F.col("matches") - F.col("wins") - F.col("draws")).alias("losses"),
        "goals_for", "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_difference"),
    )
    order = Window.partitionBy("season").orderBy(F.desc("wins"), F.desc("goal_difference"), F.desc("goals_for"))
    return table.withColumn("rank", F.rank().over(order).cast(T.IntegerType()))


SEASON_RANKING_SQL = """
WITH s AS (
  SELECT season, home_team_id AS team_id, result, home_score AS gf, away_score AS ga FROM match_team WHERE result IS NOT NULL
  UNION ALL
  SELECT season, away_team_id, result, away_score, home_score FROM match_team
  WHERE result IS NOT NULL AND away_team_id <> home_team_id),
t AS (
  SELECT season, team_id, COUNT(*) AS matches, COUNT(CASE WHEN result = team_id THEN 1 END) AS wins,
         COUNT(CASE WHEN result = 0 THEN 1 END) AS draws,
         CAST(COALESCE(SUM(gf), 0) AS BIGINT) AS goals_for, CAST(COALESCE(SUM(ga), 0) AS BIGINT) AS goals_against
  FROM s GROUP BY season, team_id)
SELECT season, team_id, matches, wins, draws, matches - wins - draws AS losses, goals_for, goals_against,
       goals_for - goals_against AS goal_difference,
       CAST((SELECT COUNT(*) FROM t b WHERE b.season = t.season AND
              (b.wins > t.wins OR (b.wins = t.wins AND (b.goals_for - b.goals_against > t.goals_for - t.goals_against
               OR (b.goals_for - b.goals_against = t.goals_for - t.goals_against AND b.goals_for > t.goals_for))))) + 1 AS INT) AS rank
FROM t
"""


def head_to_head(lg: League) -> DataFrame:
    """Record between every pair of clubs that met in a played match."""
    m = lg.match_team.where(F.col("result").isNotNull() & (F.col("home_team_id") != F.col("away_team_id")))
    a = F.least("home_team_id", "away_team_id")
    b = F.greatest("home_team_id", "away_team_id")
    return m.select(a.alias("team_a"), b.alias("team_b"), "result").groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("result") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("result") == F.col("team_b")).alias("team_b_wins"),
        F.count_if(F.col("result") == 0).alias("draws"),
    )


HEAD_TO_HEAD_SQL = """
SELECT LEAST(home_team_id, away_team_id) AS team_a, GREATEST(home_team_id, away_team_id) AS team_b, COUNT(*) AS matches,
       COUNT(CASE WHEN result = LEAST(home_team_id, away_team_id) THEN 1 END) AS team_a_wins,
       COUNT(CASE WHEN result = GREATEST(home_team_id, away_team_id) THEN 1 END) AS team_b_wins,
       COUNT(CASE WHEN result = 0 THEN 1 END) AS draws
FROM match_team WHERE result IS NOT NULL AND home_team_id <> away_team_id GROUP BY 1, 2
"""


def recent_form(lg: League, last: int = 5) -> DataFrame:
    """W/D/L letters of each club's last ``last`` played matches, most recent first.

    ``row_number() <= last`` lets Spark limit each club's rows on the map side
    before the shuffle, so no task sorts a club's whole history.
    """
    played = lg.match_team.where(F.col("result").isNotNull()).join(lg.match_header, "match_id")
    sides = team_sides(played)
    order = Window.partitionBy("team_id").orderBy(F.desc("match_date"), F.desc("match_id"))
    letter = F.when(F.col("result") == F.col("team_id"), "W").when(F.col("result") == 0, "D").otherwise("L")
    recent = sides.select("team_id", "match_date", letter.alias("letter"), F.row_number().over(order).alias("rn")).where(
        F.col("rn") <= last
    )
    picked = F.array_sort(F.collect_list(F.struct("rn", "letter", "match_date")))
    return recent.groupBy("team_id").agg(picked.alias("p")).select(
        "team_id",
        F.array_join(F.transform("p", lambda x: x["letter"]), "").alias("form"),
        F.col("p")[0]["match_date"].alias("last_match_date"),
    )


RECENT_FORM_SQL = """
WITH s AS (
  SELECT m.match_id, h.match_date, m.result, m.home_team_id AS team_id FROM match_team m JOIN match_header h USING (match_id)
  WHERE m.result IS NOT NULL
  UNION ALL
  SELECT m.match_id, h.match_date, m.result, m.away_team_id FROM match_team m JOIN match_header h USING (match_id)
  WHERE m.result IS NOT NULL AND m.away_team_id <> m.home_team_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY match_date DESC, match_id DESC) AS rn FROM s)
SELECT team_id,
       string_agg(CASE WHEN result = team_id THEN 'W' WHEN result = 0 THEN 'D' ELSE 'L' END, '' ORDER BY rn) AS form,
       MAX(CASE WHEN rn = 1 THEN match_date END) AS last_match_date
FROM r WHERE rn <= 5 GROUP BY team_id
"""


def team_wage_bill(lg: League, as_of=None) -> DataFrame:
    """Active contracts, distinct players and total salary per club right now."""
    as_of = AsOf.of(as_of)
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date")))
    bill = active.groupBy("team_id").agg(
        F.count("*").alias("contracts"), F.countDistinct("player_id").alias("players"), F.sum("salary").alias("wage_bill")
    )
    teams = lg.clubs_side(lg.team.select("team_id"))
    return teams.join(bill, "team_id", "left").select(
        "team_id", _zero("contracts").alias("contracts"), _zero("players").alias("players"),
        F.coalesce("wage_bill", F.lit(0).cast(T.DecimalType(28, 2))).cast(T.DecimalType(28, 2)).alias("wage_bill"),
    )


TEAM_WAGE_BILL_SQL = """
SELECT t.team_id, COUNT(c.contract_id) AS contracts, COUNT(DISTINCT c.player_id) AS players,
       CAST(COALESCE(SUM(c.salary), 0) AS DECIMAL(28, 2)) AS wage_bill
FROM team t LEFT JOIN contract c ON c.team_id = t.team_id
     AND c.start_date <= DATE '2024-12-01' AND c.end_date >= DATE '2024-12-02'
GROUP BY t.team_id
"""


def team_transfer_balance(lg: League) -> DataFrame:
    """Transfers in and out and the fees paid and received per club."""
    c = lg.contract.select("contract_id", "team_id")
    old = c.select(F.col("contract_id").alias("old_contract_id"), F.col("team_id").alias("out_team"))
    new = c.select(F.col("contract_id").alias("new_contract_id"), F.col("team_id").alias("in_team"))
    moves = lg.transfer.select("old_contract_id", "new_contract_id", "fee").join(old, "old_contract_id", "left").join(
        new, "new_contract_id", "left"
    )
    legs = moves.select(
        F.inline(F.array(
            F.struct(F.col("out_team").alias("team_id"), F.lit("out").alias("dir"), F.col("fee")),
            F.struct(F.col("in_team").alias("team_id"), F.lit("in").alias("dir"), F.col("fee")),
        ))
    ).where(F.col("team_id").isNotNull())
    per_team = legs.groupBy("team_id").agg(
        F.count_if(F.col("dir") == "in").alias("transfers_in"),
        F.count_if(F.col("dir") == "out").alias("transfers_out"),
        F.sum(F.when(F.col("dir") == "in", F.col("fee"))).alias("fees_paid"),
        F.sum(F.when(F.col("dir") == "out", F.col("fee"))).alias("fees_received"),
    )
    money = T.DecimalType(28, 2)
    zero = F.lit(0).cast(money)
    teams = lg.clubs_side(lg.team.select("team_id"))
    return teams.join(per_team, "team_id", "left").select(
        "team_id", _zero("transfers_in").alias("transfers_in"), _zero("transfers_out").alias("transfers_out"),
        F.coalesce(F.col("fees_paid").cast(money), zero).alias("fees_paid"),
        F.coalesce(F.col("fees_received").cast(money), zero).alias("fees_received"),
    ).withColumn("net", (F.col("fees_received") - F.col("fees_paid")).cast(money))


TEAM_TRANSFER_BALANCE_SQL = """
WITH m AS (SELECT tr.fee, o.team_id AS out_team, n.team_id AS in_team FROM transfer tr
           LEFT JOIN contract o ON o.contract_id = tr.old_contract_id LEFT JOIN contract n ON n.contract_id = tr.new_contract_id),
agg AS (SELECT t.team_id,
               (SELECT COUNT(*) FROM m WHERE m.in_team = t.team_id) AS transfers_in,
               (SELECT COUNT(*) FROM m WHERE m.out_team = t.team_id) AS transfers_out,
               CAST(COALESCE((SELECT SUM(fee) FROM m WHERE m.in_team = t.team_id), 0) AS DECIMAL(28, 2)) AS fees_paid,
               CAST(COALESCE((SELECT SUM(fee) FROM m WHERE m.out_team = t.team_id), 0) AS DECIMAL(28, 2)) AS fees_received
        FROM team t)
SELECT team_id, transfers_in, transfers_out, fees_paid, fees_received, CAST(fees_received - fees_paid AS DECIMAL(28, 2)) AS net FROM agg
"""


def squad_age_profile(lg: League, as_of=None) -> DataFrame:
    """Current squad size, mean age and under-23 count per club from active contracts."""
    as_of = AsOf.of(as_of)
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date"))).select("team_id", "player_id")
    squad = active.join(lg.player.select("player_id", "dob"), "player_id").groupBy("team_id", "player_id").agg(
        F.first(age_elapsed(F.col("dob"), as_of)).alias("age")
    )
    per_team = squad.groupBy("team_id").agg(
        F.count("*").alias("players"), F.avg("age").alias("mean_age"), F.count_if(F.col("age") < 23).alias("under_23")
    )
    teams = lg.clubs_side(lg.team.select("team_id"))
    return teams.join(per_team, "team_id", "left").select(
        "team_id", _zero("players").alias("players"), "mean_age", _zero("under_23").alias("under_23")
    )


SQUAD_AGE_PROFILE_SQL = """
WITH sq AS (SELECT DISTINCT c.team_id, p.player_id, CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age
            FROM contract c JOIN player p ON p.player_id = c.player_id
            WHERE c.start_date <= DATE '2024-12-01' AND c.end_date >= DATE '2024-12-02')
SELECT t.team_id, COUNT(sq.player_id) AS players, AVG(sq.age) AS mean_age, COUNT(CASE WHEN sq.age < 23 THEN 1 END) AS under_23
FROM team t LEFT JOIN sq ON sq.team_id = t.team_id GROUP BY t.team_id
"""


def upcoming_matches(lg: League, as_of=None) -> DataFrame:
    """Matches dated after now with both clubs and the home stadium as venue."""
    as_of = AsOf.of(as_of)
    future = lg.match_header.where(F.col("match_date") >= F.lit(as_of.first_day_after)).join(
        lg.match_team.select("match_id", "season", "home_team_id", "away_team_id"), "match_id"
    )
    teams = lg.clubs_side(lg.team.select("team_id", "name", "stadium"))
    home = teams.select(F.col("team_id").alias("home_team_id"), F.col("name").alias("home_team"), F.col("stadium").alias("venue"))
    away = teams.select(F.col("team_id").alias("away_team_id"), F.col("name").alias("away_team"))
    return future.join(home, "home_team_id", "left").join(away, "away_team_id", "left").select(
        "match_id", "match_date", "season", "home_team_id", "home_team", "away_team_id", "away_team", "venue"
    )


UPCOMING_MATCHES_SQL = """
SELECT h.match_id, h.match_date, m.season, m.home_team_id, th.name AS home_team, m.away_team_id, ta.name AS away_team,
       th.stadium AS venue
FROM match_header h JOIN match_team m ON m.match_id = h.match_id
LEFT JOIN team th ON th.team_id = m.home_team_id LEFT JOIN team ta ON ta.team_id = m.away_team_id
WHERE h.match_date >= DATE '2024-12-02'
"""


def match_rosters(lg: League, as_of=None, salt: int | None = None) -> DataFrame:
    """Both clubs' all-time rosters for every match: one row per (match, side, contract).

    The output is the sum of roster sizes over matches, and the join key
    (a club) has few distinct values, so each club's contracts are spread
    over ``salt`` buckets and each match side is copied to every bucket.
    Every task then builds 1/``salt`` of a club's rows instead of all of
    them.  By default the bucket count gives the join about twice as many
    tasks as the session has slots.

    The rows of a contract follow one another, so that a stored report holds
    a player's details once for all matches in a row.
    """
    as_of = AsOf.of(as_of)
    if salt is None:
        salt = fan_out_buckets(lg.team.sparkSession, lg.club_count())
    sides = team_sides(lg.match_team).select("match_id", "side", "team_id")
    sides = sides.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    roster = lg.contract.select("contract_id", "player_id", "team_id").join(lg.player, "player_id").select(
        "team_id", "contract_id", "player_id", "name", "nationality", "position",
        age_elapsed(F.col("dob"), as_of).alias("age"),
        F.pmod(F.xxhash64("contract_id"), F.lit(salt)).cast(T.IntegerType()).alias("bucket"),
    )
    # A merge join goes through its left side once, with all matches of the club for each contract.
    return shuffled(roster).join(sides, ["team_id", "bucket"]).select(
        "match_id", "side", "contract_id", "player_id", "name", "nationality", "position", "age"
    )


MATCH_ROSTERS_SQL = """
WITH s AS (SELECT match_id, 'home' AS side, home_team_id AS team_id FROM match_team
           UNION ALL SELECT match_id, 'away', away_team_id FROM match_team WHERE away_team_id <> home_team_id)
SELECT s.match_id, s.side, c.contract_id, c.player_id, p.name, p.nationality, p.position,
       CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age
FROM s JOIN contract c ON c.team_id = s.team_id JOIN player p ON p.player_id = c.player_id
"""


def transfer_market_by_season(lg: League) -> DataFrame:
    """Per (year, club): transfers in and out and fees paid and received, for years the club moved anyone."""
    c = lg.contract.select("contract_id", "team_id")
    moves = (
        lg.transfer.select("old_contract_id", "new_contract_id", "fee", F.year("transfer_date").alias("season"))
        .join(c.select(F.col("contract_id").alias("old_contract_id"), F.col("team_id").alias("out_team")), "old_contract_id", "left")
        .join(c.select(F.col("contract_id").alias("new_contract_id"), F.col("team_id").alias("in_team")), "new_contract_id", "left")
    )
    legs = moves.select("season", "fee", F.inline(F.array(
        F.struct(F.col("out_team").alias("team_id"), F.lit(False).alias("incoming")),
        F.struct(F.col("in_team").alias("team_id"), F.lit(True).alias("incoming")),
    ))).join(lg.clubs_side(lg.team.select("team_id")), "team_id")
    money = T.DecimalType(28, 2)
    zero = F.lit(0).cast(money)
    inc = F.col("incoming")
    return legs.groupBy("season", "team_id").agg(
        F.count_if(inc).alias("transfers_in"), F.count_if(~inc).alias("transfers_out"),
        F.coalesce(F.sum(F.when(inc, F.col("fee"))).cast(money), zero).alias("fees_paid"),
        F.coalesce(F.sum(F.when(~inc, F.col("fee"))).cast(money), zero).alias("fees_received"),
    ).withColumn("net", (F.col("fees_received") - F.col("fees_paid")).cast(money))


TRANSFER_MARKET_BY_SEASON_SQL = """
WITH m AS (SELECT year(t.transfer_date) AS season, t.fee, o.team_id AS out_team, n.team_id AS in_team FROM transfer t
           LEFT JOIN contract o ON o.contract_id = t.old_contract_id LEFT JOIN contract n ON n.contract_id = t.new_contract_id),
legs AS (SELECT season, fee, out_team AS team_id, FALSE AS incoming FROM m UNION ALL SELECT season, fee, in_team, TRUE FROM m)
SELECT CAST(l.season AS INT) AS season, l.team_id, COUNT(*) FILTER (WHERE incoming) AS transfers_in,
       COUNT(*) FILTER (WHERE NOT incoming) AS transfers_out,
       CAST(COALESCE(SUM(fee) FILTER (WHERE incoming), 0) AS DECIMAL(28, 2)) AS fees_paid,
       CAST(COALESCE(SUM(fee) FILTER (WHERE NOT incoming), 0) AS DECIMAL(28, 2)) AS fees_received,
       CAST(COALESCE(SUM(fee) FILTER (WHERE NOT incoming), 0) - COALESCE(SUM(fee) FILTER (WHERE incoming), 0) AS DECIMAL(28, 2)) AS net
FROM legs l JOIN team t ON t.team_id = l.team_id GROUP BY l.season, l.team_id
"""


def fixture_rest_days(lg: League) -> DataFrame:
    """Per club: played matches and the mean and shortest rest in days between consecutive ones.

    Consecutive matches on one day rest 0 days.  The gaps come from the
    club's distinct match days, so the per-club window is bounded by the
    calendar rather than by the number of matches.
    """
    played = lg.match_team.where(F.col("result").isNotNull()).join(lg.match_header, "match_id")
    days = team_sides(played).groupBy("team_id", "match_date").agg(F.count("*").alias("n"))
    order = Window.partitionBy("team_id").orderBy("match_date")
    gaps = days.withColumn("gap", F.datediff("match_date", F.lag("match_date").over(order)))
    per_team = gaps.groupBy("team_id").agg(
        F.sum("n").alias("matches"), F.sum("gap").alias("gap_days"), F.max("n").alias("most_in_a_day"), F.min("gap").alias("min_gap"),
    )
    rests = F.col("matches") - F.lit(1)
    return lg.clubs_side(lg.team.select("team_id")).join(per_team, "team_id", "left").select(
        "team_id",
        F.coalesce("matches", F.lit(0).cast(LONG)).alias("matches"),
        F.when(rests > 0, F.coalesce(F.col("gap_days"), F.lit(0)) / rests).alias("mean_rest_days"),
        F.when(rests > 0, F.when(F.col("most_in_a_day") > 1, F.lit(0)).otherwise(F.col("min_gap"))).cast(T.IntegerType()).alias("min_rest_days"),
    )


FIXTURE_REST_DAYS_SQL = """
WITH s AS (SELECT m.home_team_id AS team_id, h.match_date, m.match_id FROM match_team m JOIN match_header h USING (match_id)
           WHERE m.result IS NOT NULL
           UNION ALL
           SELECT m.away_team_id, h.match_date, m.match_id FROM match_team m JOIN match_header h USING (match_id)
           WHERE m.result IS NOT NULL AND m.away_team_id <> m.home_team_id),
g AS (SELECT team_id, datediff('day', LAG(match_date) OVER (PARTITION BY team_id ORDER BY match_date, match_id), match_date) AS gap FROM s)
SELECT t.team_id, COUNT(g.team_id) AS matches, AVG(g.gap) AS mean_rest_days, CAST(MIN(g.gap) AS INT) AS min_rest_days
FROM team t LEFT JOIN g ON g.team_id = t.team_id GROUP BY t.team_id
"""
