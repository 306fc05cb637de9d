"""Squad reports: who is under contract where, on a match day, now, or for most of a season.

Contracts first become spells: overlapping contracts of one player at one club
count once.  Squads on match days are then running sums of joining, leaving and
growing a year older, so the work follows the number of contracts and matches
and never pairs each match with its squads' players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.dates import AsOf, age_elapsed
from touchline.operators.sides import team_sides
from touchline.sources import schemas
from touchline.sources.league import League

POSITIONS = {"goalkeepers": "Goalkeeper", "defenders": "Defender", "midfielders": "Midfielder", "forwards": "Forward"}
_SUMS = ("players", "aged", "years", *POSITIONS)


def club_spells(contract: DataFrame) -> DataFrame:
    """(player_id, team_id, start_date, end_date): a player's days at a club as spells that do not overlap."""
    order = Window.partitionBy("player_id", "team_id").orderBy("start_date", "end_date")
    last_end = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.coalesce(F.col("start_date") > last_end, F.lit(True)).cast("int")
    spells = contract.where("end_date >= start_date").select("player_id", "team_id", "start_date", "end_date", fresh.alias("fresh"))
    numbered = spells.withColumn("spell", F.sum("fresh").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("player_id", "team_id", "spell").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date")).drop("spell")


def _change(day: Column, **sums: Column | int) -> Column:
    """What one event adds to a club's running sums from ``day`` on."""
    return F.struct(day.alias("day"), *[F.coalesce(F.lit(sums.get(c, 0)).cast("long"), F.lit(0).cast("long")).alias(c) for c in _SUMS])


def _squad_changes(lg: League) -> DataFrame:
    """Every joining, leaving and further year of age of a squad member: (team_id, day, changes of the sums)."""
    members = club_spells(lg.contract).join(lg.player.select("player_id", "dob", "position"), "player_id")
    age = lambda day: F.floor(F.datediff(day, "dob") / F.lit(365.25)).cast("int")
    first, last = age("start_date"), age("end_date")

    def step(day: Column, sign: int, years: Column) -> Column:
        places = {c: F.when(F.col("position") == p, sign) for c, p in POSITIONS.items()}
        return _change(day, players=sign, aged=F.when(F.col("dob").isNotNull(), sign), years=years * sign, **places)

    edges = F.array(step(F.col("start_date"), 1, first), step(F.date_add("end_date", 1), -1, last))
    older = F.when(last > first, F.transform(
        F.sequence(first + 1, last), lambda k: _change(F.date_add("dob", F.ceil(k * F.lit(365.25)).cast("int")), years=1)))
    return members.select("team_id", F.inline(F.concat(edges, F.coalesce(older, F.slice(edges, 1, 0)))))


def match_day_squads(lg: League) -> DataFrame:
    """Size, mean age and positions of each side's squad under contract on the day of the match."""
    sides = team_sides(lg.match_team.join(lg.match_header, "match_id")).select("match_id", "side", "team_id", "match_date")
    asked = sides.select("team_id", F.col("match_date").alias("day"), *[F.lit(0).cast("long").alias(c) for c in _SUMS]).distinct()
    per_day = _squad_changes(lg).unionByName(asked).groupBy("team_id", "day").agg(*[F.sum(c).alias(c) for c in _SUMS])
    # One row per club and day, so a club's window is bounded by the calendar.
    so_far = Window.partitionBy("team_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    squads = per_day.select("team_id", F.col("day").alias("match_date"), *[F.sum(c).over(so_far).alias(c) for c in _SUMS])
    return sides.join(squads, ["team_id", "match_date"]).select(
        "match_id", "side", "team_id", "match_date", "players",
        F.try_divide(F.col("years").cast("double"), F.col("aged")).alias("mean_age"), *POSITIONS)


MATCH_DAY_SQUADS_SQL = """
WITH s AS (SELECT m.match_id, 'home' AS side, m.home_team_id AS team_id, h.match_date FROM match_team m JOIN match_header h USING (match_id)
           UNION ALL SELECT m.match_id, 'away', m.away_team_id, h.match_date FROM match_team m JOIN match_header h USING (match_id)
           WHERE m.away_team_id <> m.home_team_id),
q AS (SELECT DISTINCT s.match_id, s.side, p.player_id, p.position, floor(datediff('day', p.dob, s.match_date) / 365.25) AS age
      FROM s JOIN contract c ON c.team_id = s.team_id AND s.match_date BETWEEN c.start_date AND c.end_date
      JOIN player p ON p.player_id = c.player_id)
SELECT s.match_id, s.side, s.team_id, s.match_date, COUNT(q.player_id) AS players, AVG(q.age) AS mean_age,
       COUNT(*) FILTER (WHERE q.position = 'Goalkeeper') AS goalkeepers, COUNT(*) FILTER (WHERE q.position = 'Defender') AS defenders,
       COUNT(*) FILTER (WHERE q.position = 'Midfielder') AS midfielders, COUNT(*) FILTER (WHERE q.position = 'Forward') AS forwards
FROM s LEFT JOIN q ON q.match_id = s.match_id AND q.side = s.side GROUP BY ALL
"""


def offer_squad_fit(lg: League, as_of=None) -> DataFrame:
    """For every open offer: the bidding club's squad size, mean age and players in the wanted player's position."""
    as_of = AsOf.of(as_of)
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date"))).select("team_id", "player_id").distinct()
    squad = active.join(lg.player.select("player_id", "dob", "position"), "player_id")
    sizes = squad.groupBy("team_id").agg(F.count("*").alias("squad_size"), F.avg(age_elapsed(F.col("dob"), as_of)).alias("mean_age"))
    places = squad.where("position IS NOT NULL").groupBy("team_id", "position").agg(F.count("*").alias("same_position"))
    clubs = lg.team.groupBy(F.col("name").alias("team_name")).agg(F.min("team_id").alias("team_id")).join(sizes, "team_id", "left")
    zero = F.lit(0).cast("long")
    return lg.offer.join(lg.clubs_side(clubs), "team_name", "left").join(lg.player.select("player_id", "position"), "player_id", "left").join(
        places, ["team_id", "position"], "left").select(
        "offer_id", "player_id", "team_id", "position", F.coalesce("squad_size", zero).alias("squad_size"), "mean_age",
        F.coalesce("same_position", zero).alias("same_position"))


OFFER_SQUAD_FIT_SQL = """
WITH q AS (SELECT DISTINCT c.team_id, p.player_id, p.position, floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS age
           FROM contract c JOIN player p ON p.player_id = c.player_id
           WHERE c.start_date <= DATE '2024-12-01' AND c.end_date >= DATE '2024-12-02'),
o AS (SELECT o.offer_id, o.player_id, (SELECT MIN(team_id) FROM team t WHERE t.name = o.team_name) AS team_id,
             (SELECT MIN(position) FROM player p WHERE p.player_id = o.player_id) AS position FROM offer o)
SELECT o.offer_id, o.player_id, o.team_id, o.position, COUNT(q.player_id) AS squad_size, AVG(q.age) AS mean_age,
       COUNT(*) FILTER (WHERE q.position = o.position) AS same_position
FROM o LEFT JOIN q ON q.team_id = o.team_id GROUP BY ALL
"""


def player_season_clubs(lg: League) -> DataFrame:
    """Each player's season statistics with the club that had the player under contract on most days of the season.

    Of rows loaded twice for a season, the one with the greatest counters
    counts, compared from matches played to red cards.
    """
    season = F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    spells = club_spells(lg.contract).select("*", season.alias("season"))
    begin = F.greatest("start_date", F.make_date("season", F.lit(1), F.lit(1)))
    end = F.least("end_date", F.make_date("season", F.lit(12), F.lit(31)))
    days = spells.groupBy("player_id", "season", "team_id").agg(F.sum(F.datediff(end, begin) + 1).cast("int").alias("days"))
    best = days.groupBy("player_id", "season").agg(
        F.max(F.struct("days", (-F.col("team_id")).alias("minus_id"))).alias("most"), F.count("*").cast("int").alias("clubs"))
    stats = lg.performance.groupBy("player_id", "season").agg(F.max(F.struct(*schemas.COUNTERS)).alias("stats"))
    return stats.join(best, ["player_id", "season"], "left").select(
        "player_id", "season", (-F.col("most.minus_id")).alias("team_id"), F.coalesce("most.days", F.lit(0)).alias("days"),
        F.coalesce("clubs", F.lit(0)).alias("clubs"), "stats.*")


PLAYER_SEASON_CLUBS_SQL = """
WITH f AS (SELECT * FROM performance QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY matches_played DESC NULLS LAST,
             goals DESC NULLS LAST, assists DESC NULLS LAST, saves DESC NULLS LAST, tackles DESC NULLS LAST,
             yellow_cards DESC NULLS LAST, red_cards DESC NULLS LAST) = 1),
d AS (SELECT DISTINCT player_id, team_id, unnest(generate_series(start_date::TIMESTAMP, end_date::TIMESTAMP, INTERVAL 1 DAY)) AS day
      FROM contract WHERE end_date >= start_date),
n AS (SELECT player_id, year(day) AS season, team_id, COUNT(*) AS days FROM d GROUP BY ALL),
b AS (SELECT *, COUNT(*) OVER (PARTITION BY player_id, season) AS clubs FROM n
      QUALIFY ROW_NUMBER() OVER (PARTITION BY player_id, season ORDER BY days DESC, team_id) = 1)
SELECT f.player_id, f.season, b.team_id, CAST(COALESCE(b.days, 0) AS INT) AS days, CAST(COALESCE(b.clubs, 0) AS INT) AS clubs,
       f.matches_played, f.goals, f.assists, f.saves, f.tackles, f.yellow_cards, f.red_cards
FROM f LEFT JOIN b ON b.player_id = f.player_id AND b.season = f.season
"""
