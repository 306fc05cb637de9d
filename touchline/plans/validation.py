"""Bulk validation of raw form submissions.

Each check reads a whole batch of forms and returns the typed rows with
``reject_reason``: the first failed rule in the documented order, or NULL.
Every text field loses leading and trailing Unicode white space first.
Rules that depend on earlier requests (a club name already taken by an
earlier accepted request) are resolved with keyed aggregates, never by
walking requests one at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.numbers import parse_amount, parse_int
from touchline.functions.text import blank, strip_ws
from touchline.sources.league import League
from touchline.sources.schemas import LINE_COUNTERS

LONG, INT = T.LongType(), T.IntegerType()
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def first_failure(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule whose condition holds, else NULL."""
    out = None
    for cond, reason in rules:
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out.otherwise(F.lit(None).cast(T.StringType()))


def parse_ymd(text: Column) -> Column:
    """Four-digit year, month and day of one or two digits, forming a real date; else NULL."""
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))


def form_fields(forms: DataFrame, form: str, struct: str, fields: tuple[str, ...]) -> DataFrame:
    """Requests of one form kind with each field stripped."""
    return forms.where(F.col("form") == form).select(
        "request_id", *[strip_ws(F.col(f"{struct}.{f}")).alias(f) for f in fields]
    )


def validate_players(forms: DataFrame) -> DataFrame:
    """Player registrations: all five fields present and a real date of birth."""
    fields = ("name", "dob", "nationality", "position", "team_id")
    req = form_fields(forms, "player", "player", fields).withColumnRenamed("dob", "dob_text")
    dob = parse_ymd(F.col("dob_text"))
    missing = blank(F.col("name")) | blank(F.col("dob_text")) | blank(F.col("nationality")) | blank(F.col("position")) | blank(F.col("team_id"))
    return req.select(
        "request_id", "name", dob.alias("dob"), "nationality", "position", "team_id",
        first_failure((missing, "missing_field"), (dob.isNull(), "bad_dob")).alias("reject_reason"),
    )


def _ymd_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


_STRIP = r"regexp_replace({0}, '^[\t\n\x0B\f\r \x{{85}}\pZ]+|[\t\n\x0B\f\r \x{{85}}\pZ]+$', '', 'g')"


def _strip_sql(col: str) -> str:
    return _STRIP.format(col)


VALIDATE_PLAYERS_SQL = f"""
WITH r AS (SELECT request_id, {_strip_sql('player.name')} AS name, {_strip_sql('player.dob')} AS dob_text,
                  {_strip_sql('player.nationality')} AS nationality, {_strip_sql('player.position')} AS position,
                  {_strip_sql('player.team_id')} AS team_id
           FROM form_request WHERE form = 'player')
SELECT request_id, name, {_ymd_sql('dob_text')} AS dob, nationality, position, team_id,
       CASE WHEN COALESCE(name, '') = '' OR COALESCE(dob_text, '') = '' OR COALESCE(nationality, '') = ''
                 OR COALESCE(position, '') = '' OR COALESCE(team_id, '') = '' THEN 'missing_field'
            WHEN {_ymd_sql('dob_text')} IS NULL THEN 'bad_dob' END AS reject_reason
FROM r
"""


def validate_teams(lg: League, forms: DataFrame, max_year: int = 2024) -> DataFrame:
    """Club registrations: fields present, founding year in 1800..max_year, name not taken.

    Among valid requests for a new name, the one with the smallest
    request_id wins; it is found per name by a ``min`` aggregate and marked
    by a join on the unique request_id.
    """
    req = form_fields(forms, "team", "team", ("name", "founding_year", "stadium")).withColumnRenamed("founding_year", "year_text")
    year = parse_int(F.col("year_text"), INT)
    missing = blank(F.col("name")) | blank(F.col("year_text")) | blank(F.col("stadium"))
    bad_year = year.isNull() | ~year.between(1800, max_year)
    existing = lg.clubs_side(lg.team.select(F.col("name")).distinct().withColumn("existing", F.lit(True)))
    typed = req.select(
        "request_id", "name", year.alias("founding_year"), "stadium",
        first_failure((missing, "missing_field"), (bad_year, "bad_year")).alias("early_reason"),
    ).join(existing, "name", "left")
    fresh = typed.where(F.col("early_reason").isNull() & F.col("existing").isNull())
    winners = fresh.groupBy("name").agg(F.min("request_id").alias("request_id")).select("request_id", F.lit(True).alias("first"))
    reason = F.coalesce(
        F.col("early_reason"),
        F.when(F.col("existing") | F.col("first").isNull(), F.lit("name_taken")),
    )
    return typed.join(winners, "request_id", "left").select("request_id", "name", "founding_year", "stadium", reason.alias("reject_reason"))


def _int_sql(col: str, typ: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({col}, '[+-]?[0-9]+') THEN TRY_CAST({col} AS {typ}) END"


VALIDATE_TEAMS_SQL = f"""
WITH r AS (SELECT request_id, {_strip_sql('team.name')} AS name, {_strip_sql('team.founding_year')} AS y,
                  {_strip_sql('team.stadium')} AS stadium FROM form_request WHERE form = 'team'),
e AS (SELECT request_id, name, {_int_sql('y', 'INT')} AS founding_year, stadium,
             CASE WHEN COALESCE(name, '') = '' OR COALESCE(y, '') = '' OR COALESCE(stadium, '') = '' THEN 'missing_field'
                  WHEN {_int_sql('y', 'INT')} IS NULL OR {_int_sql('y', 'INT')} NOT BETWEEN 1800 AND 2024 THEN 'bad_year' END AS early
      FROM r),
ok AS (SELECT * FROM e WHERE early IS NULL AND name NOT IN (SELECT name FROM team))
SELECT request_id, name, founding_year, stadium,
       CASE WHEN early IS NOT NULL THEN early
            WHEN name IN (SELECT name FROM team) THEN 'name_taken'
            WHEN EXISTS (SELECT 1 FROM ok WHERE ok.name = e.name AND ok.request_id < e.request_id) THEN 'name_taken' END AS reject_reason
FROM e
"""


def validate_matches(forms: DataFrame) -> DataFrame:
    """Match results: all four fields present, club ids BIGINT and scores INT."""
    fields = ("home_team_id", "home_score", "away_team_id", "away_score")
    req = form_fields(forms, "match", "match", fields)
    ids = {c: parse_int(F.col(c), LONG) for c in ("home_team_id", "away_team_id")}
    scores = {c: parse_int(F.col(c), INT) for c in ("home_score", "away_score")}
    missing = blank(F.col(fields[0]))
    for f in fields[1:]:
        missing = missing | blank(F.col(f))
    return req.select(
        "request_id",
        ids["home_team_id"].alias("home_team_id"), scores["home_score"].alias("home_score"),
        ids["away_team_id"].alias("away_team_id"), scores["away_score"].alias("away_score"),
        first_failure(
            (missing, "missing_field"),
            (ids["home_team_id"].isNull() | ids["away_team_id"].isNull(), "bad_team"),
            (scores["home_score"].isNull() | scores["away_score"].isNull(), "bad_score"),
        ).alias("reject_reason"),
    )


VALIDATE_MATCHES_SQL = f"""
WITH r AS (SELECT request_id, {_strip_sql('match.home_team_id')} AS h, {_strip_sql('match.home_score')} AS hs,
                  {_strip_sql('match.away_team_id')} AS a, {_strip_sql('match.away_score')} AS s
           FROM form_request WHERE form = 'match')
SELECT request_id, {_int_sql('h')} AS home_team_id, {_int_sql('hs', 'INT')} AS home_score,
       {_int_sql('a')} AS away_team_id, {_int_sql('s', 'INT')} AS away_score,
       CASE WHEN COALESCE(h, '') = '' OR COALESCE(hs, '') = '' OR COALESCE(a, '') = '' OR COALESCE(s, '') = '' THEN 'missing_field'
            WHEN {_int_sql('h')} IS NULL OR {_int_sql('a')} IS NULL THEN 'bad_team'
            WHEN {_int_sql('hs', 'INT')} IS NULL OR {_int_sql('s', 'INT')} IS NULL THEN 'bad_score' END AS reject_reason
FROM r
"""


def stripped_lines(stat_line: DataFrame) -> DataFrame:
    """Raw stat lines without white space around the fields, which every later check of a field then shares."""
    return stat_line.withColumns({c: strip_ws(c) for c in ("player_id", *LINE_COUNTERS)})


def stat_line_checks() -> tuple[Column, list[Column], Column]:
    """Parsed player id, parsed counters (blank as 0) and the rejection reason of a line of ``stripped_lines``."""
    pid_text = F.col("player_id")
    pid = parse_int(pid_text, LONG)
    cols, bad = [], F.lit(False)
    for c in LINE_COUNTERS:
        text = F.col(c)
        value = F.when(blank(text), F.lit(0)).otherwise(parse_int(text, INT))
        cols.append(value.alias(c))
        bad = bad | value.isNull()
    reason = first_failure((blank(pid_text), "missing_player"), (pid.isNull(), "bad_player"), (bad, "bad_counter"))
    return pid, cols, reason


def validate_stat_lines(stat_line: DataFrame) -> DataFrame:
    """Stat lines: player given and an integer, each counter blank (0) or an INT."""
    pid, cols, reason = stat_line_checks()
    return stripped_lines(stat_line).select("request_id", pid.alias("player_id"), *cols, reason.alias("reject_reason"))


def _counter_sql(c: str) -> str:
    s = _strip_sql(c)
    return f"CASE WHEN COALESCE({s}, '') = '' THEN 0 ELSE {_int_sql(s, 'INT')} END"


VALIDATE_STAT_LINES_SQL = f"""
WITH r AS (SELECT request_id, {_strip_sql('player_id')} AS p, {", ".join(f"{_counter_sql(c)} AS {c}" for c in LINE_COUNTERS)}
           FROM stat_line)
SELECT request_id, {_int_sql('p')} AS player_id, {", ".join(LINE_COUNTERS)},
       CASE WHEN COALESCE(p, '') = '' THEN 'missing_player' WHEN {_int_sql('p')} IS NULL THEN 'bad_player'
            WHEN {" OR ".join(f"{c} IS NULL" for c in LINE_COUNTERS)} THEN 'bad_counter' END AS reject_reason
FROM r
"""


def offer_fields(lg: League, forms: DataFrame) -> DataFrame:
    """Offer forms with parsed amount, estimate and the named club (if any)."""
    req = form_fields(forms, "offer", "offer", ("player_id", "team_id", "amount", "estimated_bid"))
    teams = lg.clubs_side(lg.team.select(F.col("team_id").alias("team_key"), F.col("name").alias("team_name")))
    typed = req.select(
        "request_id", "player_id",
        parse_int(F.col("team_id"), LONG).alias("team_key"),
        F.col("amount").alias("amount_text"), F.col("estimated_bid").alias("estimate_text"),
        parse_amount(F.col("amount")).alias("amount"), parse_amount(F.col("estimated_bid")).alias("estimated_bid"),
    )
    return typed.join(teams, "team_key", "left").withColumn("team_id", F.col("team_key")).withColumn(
        "below_estimate", F.coalesce(F.col("amount") < F.col("estimated_bid"), F.lit(False))
    )


def validate_offers(lg: League, forms: DataFrame) -> DataFrame:
    """Offer forms: amount present and numeric, estimate numeric if given, player given, club exists."""
    o = offer_fields(lg, forms)
    reason = first_failure(
        (blank(F.col("amount_text")), "missing_amount"),
        (F.col("amount").isNull(), "bad_amount"),
        (~blank(F.col("estimate_text")) & F.col("estimated_bid").isNull(), "bad_estimate"),
        (blank(F.col("player_id")), "missing_player"),
        (F.col("team_name").isNull(), "unknown_team"),
    )
    return o.select("request_id", "player_id", "team_id", "team_name", "amount", "estimated_bid", "below_estimate",
                    reason.alias("reject_reason"))


def _amount_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({col} AS DECIMAL(18, 2)) END")


VALIDATE_OFFERS_SQL = f"""
WITH r AS (SELECT request_id, {_strip_sql('offer.player_id')} AS player_id, {_strip_sql('offer.team_id')} AS t,
                  {_strip_sql('offer.amount')} AS a, {_strip_sql('offer.estimated_bid')} AS e
           FROM form_request WHERE form = 'offer'),
p AS (SELECT r.*, {_amount_sql('a')} AS amount, {_amount_sql('e')} AS estimated_bid, {_int_sql('t')} AS team_id, tm.name AS team_name
      FROM r LEFT JOIN team tm ON tm.team_id = {_int_sql('t')})
SELECT request_id, player_id, team_id, team_name, amount, estimated_bid,
       COALESCE(amount < estimated_bid, FALSE) AS below_estimate,
       CASE WHEN COALESCE(a, '') = '' THEN 'missing_amount' WHEN amount IS NULL THEN 'bad_amount'
            WHEN COALESCE(e, '') <> '' AND estimated_bid IS NULL THEN 'bad_estimate'
            WHEN COALESCE(player_id, '') = '' THEN 'missing_player' WHEN team_name IS NULL THEN 'unknown_team' END AS reject_reason
FROM p
"""


def known_ids(lg: League) -> DataFrame:
    """(form, target_id) pairs that acceptance and removal forms may name."""
    return (
        lg.offer.select(F.lit("acceptance").alias("form"), F.col("offer_id").alias("target_id"))
        .unionByName(lg.player.select(F.lit("player_removal").alias("form"), F.col("player_id").alias("target_id")))
        .unionByName(lg.clubs_side(lg.team.select(F.lit("team_removal").alias("form"), F.col("team_id").alias("target_id"))))
        .withColumn("known", F.lit(True))
    )


def check_request_ids(lg: League, forms: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Acceptance and removal forms naming an offer, player or club that does not exist.

    ``known`` (from ``known_ids``) may be passed in when it is reused across many batches.
    """
    kinds = ("acceptance", "player_removal", "team_removal")
    req = forms.where(F.col("form").isin(*kinds)).select(
        "request_id", "form",
        parse_int(strip_ws(F.when(F.col("form") == "acceptance", F.col("acceptance.offer_id")).otherwise(F.col("removal.target_id"))), LONG)
        .alias("target_id"),
    )
    if known is None:
        known = known_ids(lg)
    return req.join(known, ["form", "target_id"], "left").select(
        "request_id", "form", "target_id",
        first_failure((F.col("target_id").isNull(), "bad_id"), (F.col("known").isNull(), "unknown_id")).alias("reject_reason"),
    )


CHECK_REQUEST_IDS_SQL = f"""
WITH r AS (SELECT request_id, form,
                  {_int_sql(_strip_sql("CASE WHEN form = 'acceptance' THEN acceptance.offer_id ELSE removal.target_id END"))} AS target_id
           FROM form_request WHERE form IN ('acceptance', 'player_removal', 'team_removal'))
SELECT request_id, form, target_id,
       CASE WHEN target_id IS NULL THEN 'bad_id'
            WHEN NOT ((form = 'acceptance' AND target_id IN (SELECT offer_id FROM offer))
                   OR (form = 'player_removal' AND target_id IN (SELECT player_id FROM player))
                   OR (form = 'team_removal' AND target_id IN (SELECT team_id FROM team))) THEN 'unknown_id' END AS reject_reason
FROM r
"""
