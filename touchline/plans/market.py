"""Offers, transfers and accounts.

Offers name the bidding club by text and concentrate on a few star players
and popular clubs, so every lookup against clubs uses the club-sized table
(broadcast after a size check) and per-player facts are aggregated before
they meet a player-keyed join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import AsOf, age_elapsed
from touchline.functions.text import loose_name, strip_ws
from touchline.operators.joins import fan_out_buckets
from touchline.operators.ranking import best_per_key
from touchline.plans import players as player_plans
from touchline.plans import teams as team_plans
from touchline.sources.league import League

LONG = T.LongType()


def pending_offers(lg: League) -> DataFrame:
    """Every open offer, whoever it is for, unchanged."""
    return lg.offer.select("offer_id", "player_id", "team_name", "amount_offered")


PENDING_OFFERS_SQL = "SELECT offer_id, player_id, team_name, amount_offered FROM offer"


def player_offers(lg: League) -> DataFrame:
    """Every offer with the bidding club's id, founding year and stadium when its name matches exactly."""
    teams = lg.clubs_side(lg.team.select(F.col("name").alias("team_name"), "team_id", "founding_year", "stadium"))
    return lg.offer.join(teams, "team_name", "left").select(
        "offer_id", "player_id", "team_name", "amount_offered", "team_id", "founding_year", "stadium"
    )


PLAYER_OFFERS_SQL = """
SELECT o.offer_id, o.player_id, o.team_name, o.amount_offered, t.team_id, t.founding_year, t.stadium
FROM offer o LEFT JOIN team t ON t.name = o.team_name
"""


def unmatched_offers(lg: League) -> DataFrame:
    """Offers whose club name matches no club exactly, with the loose (case, trailing space) candidates."""
    teams = lg.clubs_side(lg.team.select("team_id", "name"))
    loose = teams.groupBy(loose_name(F.col("name")).alias("key")).agg(
        F.count("*").alias("candidates"), F.min("team_id").alias("only_id")
    )
    exact = teams.select(F.col("name").alias("team_name"))
    unmatched = lg.offer.where(F.col("team_name").isNotNull()).join(exact, "team_name", "left_anti")
    return unmatched.withColumn("key", loose_name(F.col("team_name"))).join(lg.clubs_side(loose), "key", "left").select(
        "offer_id",
        "team_name",
        F.coalesce("candidates", F.lit(0).cast(LONG)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("only_id")).alias("candidate_team_id"),
    )


UNMATCHED_OFFERS_SQL = """
WITH l AS (SELECT lower(regexp_replace(name, ' +$', '')) AS k, COUNT(*) AS n, MIN(team_id) AS only_id FROM team GROUP BY 1)
SELECT o.offer_id, o.team_name, COALESCE(l.n, 0) AS candidates, CASE WHEN l.n = 1 THEN l.only_id END AS candidate_team_id
FROM offer o LEFT JOIN l ON l.k = lower(regexp_replace(o.team_name, ' +$', ''))
WHERE o.team_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM team t WHERE t.name = o.team_name)
"""


def offer_team_squad(lg: League, as_of=None, salt: int | None = None) -> DataFrame:
    """For every offer, the bidding club's contracts active now, with position and age.

    Offers crowd onto a few popular clubs, so the active roster of each club
    is split over ``salt`` buckets and each offer is copied to every bucket;
    one club's share of the output is then built by ``salt`` tasks (by
    default, enough for about twice as many tasks as the session has slots).
    """
    as_of = AsOf.of(as_of)
    if salt is None:
        salt = fan_out_buckets(lg.team.sparkSession, lg.club_count())
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    bids = lg.offer.select("offer_id", "team_name").join(teams, "team_name").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(salt - 1)))
    )
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date"))).select("contract_id", "player_id", "team_id")
    squad = active.join(lg.player.select("player_id", "name", "position", "dob"), "player_id").select(
        "team_id", "contract_id", "player_id", F.col("name").alias("player_name"), "position",
        age_elapsed(F.col("dob"), as_of).alias("age"),
        F.pmod(F.xxhash64("contract_id"), F.lit(salt)).cast(T.IntegerType()).alias("bucket"),
    )
    return bids.join(squad, ["team_id", "bucket"]).select(
        "offer_id", "contract_id", "player_id", "player_name", "position", "age", "team_name"
    )


OFFER_TEAM_SQUAD_SQL = """
SELECT o.offer_id, c.contract_id, c.player_id, p.name AS player_name, p.position,
       CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age, o.team_name
FROM offer o JOIN team t ON t.name = o.team_name JOIN contract c ON c.team_id = t.team_id
JOIN player p ON p.player_id = c.player_id
WHERE c.start_date <= DATE '2024-12-01' AND c.end_date >= DATE '2024-12-02'
"""


def offer_review(lg: League, as_of=None) -> DataFrame:
    """One line per offer: bidding club's record and current squad size, and the player's estimated bid."""
    as_of = AsOf.of(as_of)
    teams = lg.clubs_side(lg.team.select("team_id", F.col("name").alias("team_name")))
    rate = team_plans.team_sides(lg.match_team).groupBy("team_id").agg(
        F.count("*").alias("total_matches"), F.count_if(F.col("result") == F.col("home_team_id")).alias("wins")
    )
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date"))).join(
        lg.player.select("player_id"), "player_id", "left_semi"
    )
    squad = active.groupBy("team_id").agg(F.count("*").alias("squad_size"))
    club = lg.clubs_side(teams.join(rate, "team_id", "left").join(squad, "team_id", "left"))
    bids = player_plans.estimate_bid(lg, as_of).select("player_id", F.col("bid").alias("estimated_bid"))
    zero = F.lit(0).cast(LONG)
    wins = F.coalesce("wins", zero)
    total = F.coalesce("total_matches", zero)
    return (
        lg.offer.join(club, "team_name", "left")
        .join(bids, "player_id", "left")
        .select(
            "offer_id", "player_id", "team_name", "amount_offered", "team_id",
            total.alias("total_matches"), wins.alias("wins"),
            F.coalesce(F.try_divide(wins * F.lit(100.0), F.nullif(total, zero)), F.lit(0.0)).alias("win_pct"),
            F.coalesce("squad_size", zero).alias("squad_size"),
            "estimated_bid",
            (F.col("amount_offered").cast(T.DoubleType()) < F.col("estimated_bid")).alias("below_estimate"),
        )
    )


OFFER_REVIEW_SQL = f"""
WITH r AS ({team_plans.OFFER_TEAM_WIN_RATE_SQL}),
sq AS (SELECT offer_id, COUNT(*) AS n FROM ({OFFER_TEAM_SQUAD_SQL}) GROUP BY offer_id),
b AS ({player_plans.ESTIMATE_BID_SQL})
SELECT o.offer_id, o.player_id, o.team_name, o.amount_offered, t.team_id, r.total_matches, r.wins, r.win_pct,
       COALESCE(sq.n, 0) AS squad_size, b.bid AS estimated_bid, CAST(o.amount_offered AS DOUBLE) < b.bid AS below_estimate
FROM offer o LEFT JOIN team t ON t.name = o.team_name JOIN r ON r.offer_id = o.offer_id
LEFT JOIN sq ON sq.offer_id = o.offer_id LEFT JOIN b ON b.player_id = o.player_id
"""


def transfer_history(lg: League) -> DataFrame:
    """Every transfer with its player, old and new club, marking each player's most recent one.

    The most recent transfer per player is found by a keyed aggregate and
    marked through a join on the unique transfer id, so a player with many
    transfers never forms one oversized join key.
    """
    c = lg.contract.select("contract_id", "player_id", "team_id")
    teams = lg.clubs_side(lg.team.select("team_id", "name"))
    moves = (
        lg.transfer.join(c.select(F.col("contract_id").alias("new_contract_id"), "player_id", F.col("team_id").alias("new_team_id")),
                         "new_contract_id", "left")
        .join(c.select(F.col("contract_id").alias("old_contract_id"), F.col("team_id").alias("old_team_id")), "old_contract_id", "left")
        .join(teams.select(F.col("team_id").alias("old_team_id"), F.col("name").alias("old_team_name")), "old_team_id", "left")
        .join(teams.select(F.col("team_id").alias("new_team_id"), F.col("name").alias("new_team_name")), "new_team_id", "left")
    )
    last = best_per_key(moves.where(F.col("player_id").isNotNull()), ["player_id"],
                        [F.col("transfer_date"), F.col("transfer_id")], ["transfer_id"]).select(
        "transfer_id", F.lit(True).alias("last")
    )
    return moves.join(last, "transfer_id", "left").select(
        "transfer_id", "player_id", "old_team_id", "old_team_name", "new_team_id", "new_team_name", "transfer_date", "fee",
        F.when(F.col("player_id").isNotNull(), F.coalesce("last", F.lit(False))).alias("is_last"),
    )


TRANSFER_HISTORY_SQL = """
WITH m AS (
  SELECT tr.transfer_id, n.player_id, o.team_id AS old_team_id, ot.name AS old_team_name, n.team_id AS new_team_id,
         nt.name AS new_team_name, tr.transfer_date, tr.fee
  FROM transfer tr LEFT JOIN contract n ON n.contract_id = tr.new_contract_id
  LEFT JOIN contract o ON o.contract_id = tr.old_contract_id
  LEFT JOIN team ot ON ot.team_id = o.team_id LEFT JOIN team nt ON nt.team_id = n.team_id)
SELECT m.*, CASE WHEN player_id IS NULL THEN NULL
                 ELSE ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY transfer_date DESC, transfer_id DESC) = 1 END AS is_last
FROM m
"""


def player_market_profile(lg: League, as_of=None) -> DataFrame:
    """Per player: age, current club, estimated bid, last transfer fee and the open offers received."""
    as_of = AsOf.of(as_of)
    current = player_plans.player_current_team(lg).select("player_id", "team_name")
    bids = player_plans.estimate_bid(lg, as_of)
    last_fee = transfer_history(lg).where(F.col("is_last")).select("player_id", F.col("fee").alias("last_fee"))
    offers = lg.offer.groupBy("player_id").agg(F.count("*").alias("open_offers"), F.max("amount_offered").alias("best_offer"))
    return (
        lg.player.select("player_id", "dob")
        .join(current, "player_id", "left")
        .join(bids, "player_id", "left")
        .join(last_fee, "player_id", "left")
        .join(offers, "player_id", "left")
        .select(
            "player_id", age_elapsed(F.col("dob"), as_of).alias("age"), "team_name", "bid", "last_fee",
            F.coalesce("open_offers", F.lit(0).cast(LONG)).alias("open_offers"), "best_offer",
        )
    )


PLAYER_MARKET_PROFILE_SQL = f"""
WITH cur AS ({player_plans.PLAYER_CURRENT_TEAM_SQL}), b AS ({player_plans.ESTIMATE_BID_SQL}),
th AS ({TRANSFER_HISTORY_SQL}),
o AS (SELECT player_id, COUNT(*) AS n, MAX(amount_offered) AS best FROM offer GROUP BY player_id)
SELECT p.player_id, CAST(floor(datediff('day', p.dob, DATE '2024-12-01') / 365.25) AS INT) AS age, cur.team_name, b.bid,
       th.fee AS last_fee, COALESCE(o.n, 0) AS open_offers, o.best AS best_offer
FROM player p LEFT JOIN cur ON cur.player_id = p.player_id LEFT JOIN b ON b.player_id = p.player_id
LEFT JOIN th ON th.player_id = p.player_id AND th.is_last LEFT JOIN o ON o.player_id = p.player_id
"""


def resolve_accounts(lg: League) -> DataFrame:
    """Map every login to its role and owner id, flagging logins whose owner no longer exists."""
    logins = lg.player_login.select("username", F.col("player_id").alias("login_id")).unionByName(
        lg.team_login.select("username", F.col("team_id").alias("login_id"))
    )
    clean = strip_ws(F.col("username"))
    role = F.when(clean.startswith("P"), "player").when(clean.startswith("T"), "team")
    rest = F.substring(clean, 2, 1 << 30)
    entity = F.when(role.isNotNull() & rest.rlike(r"^[0-9]+$"), rest.try_cast(LONG))
    owners = lg.player.select(F.lit("player").alias("role"), F.col("player_id").alias("entity_id")).unionByName(
        lg.clubs_side(lg.team.select(F.lit("team").alias("role"), F.col("team_id").alias("entity_id")))
    ).withColumn("found", F.lit(True))
    return logins.select("username", role.alias("role"), entity.alias("entity_id"), "login_id").join(
        owners, ["role", "entity_id"], "left"
    ).select("username", "role", "entity_id", "login_id", F.coalesce("found", F.lit(False)).alias("owner_exists"))


RESOLVE_ACCOUNTS_SQL = r"""
WITH l AS (SELECT username, player_id AS login_id FROM player_login UNION ALL SELECT username, team_id FROM team_login),
c AS (SELECT username, login_id,
             regexp_replace(username, '^[\t\n\x0B\f\r \x{85}\pZ]+|[\t\n\x0B\f\r \x{85}\pZ]+$', '', 'g') AS u FROM l),
r AS (SELECT username, login_id, u,
             CASE WHEN starts_with(u, 'P') THEN 'player' WHEN starts_with(u, 'T') THEN 'team' END AS role FROM c),
e AS (SELECT *, CASE WHEN role IS NOT NULL AND regexp_full_match(substr(u, 2), '[0-9]+')
                     THEN TRY_CAST(substr(u, 2) AS BIGINT) END AS entity_id FROM r)
SELECT username, role, entity_id, login_id,
       COALESCE((role = 'player' AND entity_id IN (SELECT player_id FROM player))
             OR (role = 'team' AND entity_id IN (SELECT team_id FROM team)), FALSE) AS owner_exists
FROM e
"""


def squad_market_value(lg: League, as_of=None) -> DataFrame:
    """Per club: players under contract now, how many have a bid estimate, their summed value and the most valuable.

    Values use the corrected bid formula (5000 per year under 35), since the
    legacy age term makes most bids negative.
    """
    as_of = AsOf.of(as_of)
    active = lg.contract.where(as_of.active(F.col("start_date"), F.col("end_date"))).select("team_id", "player_id")
    squad = active.join(lg.player.select("player_id"), "player_id", "left_semi").distinct()
    bids = player_plans.estimate_bid(lg, as_of, corrected=True)
    priced = squad.join(bids, "player_id", "left")
    per_team = priced.groupBy("team_id").agg(
        F.count("*").alias("players"), F.count("bid").alias("priced_players"), F.sum("bid").alias("squad_value"),
        F.max_by("player_id", F.when(F.col("bid").isNotNull(), F.struct(F.col("bid"), -F.col("player_id")))).alias("top_player_id"),
    )
    zero = F.lit(0).cast(LONG)
    return lg.clubs_side(lg.team.select("team_id")).join(per_team, "team_id", "left").select(
        "team_id", F.coalesce("players", zero).alias("players"), F.coalesce("priced_players", zero).alias("priced_players"),
        F.coalesce("squad_value", F.lit(0.0)).alias("squad_value"), "top_player_id",
    )


SQUAD_MARKET_VALUE_SQL = f"""
WITH b AS ({player_plans.ESTIMATE_BID_CORRECTED_SQL}),
sq AS (SELECT DISTINCT c.team_id, c.player_id FROM contract c
       WHERE c.start_date <= DATE '2024-12-01' AND c.end_date >= DATE '2024-12-02' AND c.player_id IN (SELECT player_id FROM player)),
p AS (SELECT sq.team_id, sq.player_id, b.bid,
             ROW_NUMBER() OVER (PARTITION BY sq.team_id ORDER BY b.bid DESC NULLS LAST, sq.player_id) AS rn
      FROM sq LEFT JOIN b ON b.player_id = sq.player_id)
SELECT t.team_id, COUNT(p.player_id) AS players, COUNT(p.bid) AS priced_players, COALESCE(SUM(p.bid), 0.0) AS squad_value,
       MAX(CASE WHEN p.rn = 1 AND p.bid IS NOT NULL THEN p.player_id END) AS top_player_id
FROM team t LEFT JOIN p ON p.team_id = t.team_id GROUP BY t.team_id
"""
