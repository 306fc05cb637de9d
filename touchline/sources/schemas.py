"""Declared schemas of the league tables and of the raw form logs.

Every table is read with these types; nothing is inferred.  Ids are BIGINT,
money DECIMAL(18,2), dates DATE and instants TIMESTAMP_NTZ.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TEAM = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("founding_year", T.IntegerType()),
    T.StructField("stadium", T.StringType()),
])

TEAM_LOGIN = T.StructType([
    T.StructField("team_id", T.LongType()),
    T.StructField("username", T.StringType()),
])

PLAYER = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("nationality", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("dob", T.DateType()),
])

PLAYER_LOGIN = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("username", T.StringType()),
])

CONTRACT = T.StructType([
    T.StructField("contract_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("team_id", T.LongType()),
    T.StructField("salary", MONEY),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

TRANSFER = T.StructType([
    T.StructField("transfer_id", T.LongType()),
    T.StructField("old_contract_id", T.LongType()),
    T.StructField("new_contract_id", T.LongType()),
    T.StructField("transfer_date", T.DateType()),
    T.StructField("fee", MONEY),
])

COUNTERS = ("matches_played", "goals", "assists", "saves", "tackles", "yellow_cards", "red_cards")
LINE_COUNTERS = COUNTERS[1:]

PERFORMANCE = T.StructType(
    [T.StructField("player_id", T.LongType()), T.StructField("season", T.IntegerType())]
    + [T.StructField(c, T.IntegerType()) for c in COUNTERS]
)

OFFER = T.StructType([
    T.StructField("offer_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("amount_offered", MONEY),
])

MATCH_HEADER = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("match_date", T.DateType()),
])

MATCH_TEAM = T.StructType([
    T.StructField("match_id", T.LongType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("home_team_id", T.LongType()),
    T.StructField("away_team_id", T.LongType()),
    T.StructField("home_score", T.IntegerType()),
    T.StructField("away_score", T.IntegerType()),
    T.StructField("result", T.LongType()),
])

STAT_LINE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("player_id", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in LINE_COUNTERS]
)


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


FORM_FIELDS = {
    "player": ("name", "dob", "nationality", "position", "team_id"),
    "team": ("name", "founding_year", "stadium"),
    "match": ("home_team_id", "home_score", "away_team_id", "away_score"),
    "offer": ("player_id", "team_id", "amount", "estimated_bid"),
    "acceptance": ("offer_id", "acting_player_id"),
    "removal": ("target_id",),
}

FORM_REQUEST = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(k, _text_struct(*v)) for k, v in FORM_FIELDS.items()]
)

# Stored league tables, in dependency order.
LEAGUE_TABLES = {
    "team": TEAM,
    "team_login": TEAM_LOGIN,
    "player": PLAYER,
    "player_login": PLAYER_LOGIN,
    "contract": CONTRACT,
    "transfer": TRANSFER,
    "performance": PERFORMANCE,
    "offer": OFFER,
    "match_header": MATCH_HEADER,
    "match_team": MATCH_TEAM,
}

# Raw form logs that the batch workflows apply.
FORM_TABLES = {
    "stat_line": STAT_LINE,
    "form_request": FORM_REQUEST,
}

ALL_TABLES = {**LEAGUE_TABLES, **FORM_TABLES}

# Tables stored partitioned by season in the curated copy.
SEASON_PARTITIONED = ("performance", "match_team")
