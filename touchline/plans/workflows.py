"""Write workflows: apply a whole batch of submitted forms to the league.

A batch gives the same tables as submitting its requests one at a time in
``request_id`` order.  Each workflow

1. resolves every request at once (validation, lookups, the request-order
   rules) into one table of outcomes, which is written once and read back so
   later steps never recompute it;
2. numbers the accepted requests densely in request order
   (``operators.ids.number_rows``) to hand out ``greatest id + k``;
3. writes the changed tables and the rejected requests to a new folder,
   leaving its inputs untouched.

A rejected request changes nothing and uses no id.  All outputs are a pure
function of the inputs, so a rerun after a stop gives the same ids and rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions.dates import AsOf, add_years_clamped
from touchline.functions.numbers import match_result, parse_int
from touchline.functions.text import blank, strip_ws
from touchline.operators.ids import number_rows
from touchline.operators.ranking import best_per_key, desc_nulls_last
from touchline.plans import validation
from touchline.sources import schemas
from touchline.sources.league import League, table_scan
from touchline.sources.sinks import write_league, write_table

LONG, INT = T.LongType(), T.IntegerType()
REASON = "reject_reason"


@dataclass(frozen=True)
class WorkflowResult:
    """Per-request outcomes, the new league and the folder they were written to."""

    outcome: DataFrame
    league: League
    folder: str


def greatest_id(*columns: tuple[DataFrame, str]) -> Column:
    """Greatest value over the given (table, id column) pairs, 0 when all are empty.

    A scalar subquery: it is evaluated once, inside the plan that uses it.
    """
    maxima = [F.coalesce(df.agg(F.max(col)).scalar(), F.lit(0).cast(LONG)) for df, col in columns]
    return maxima[0] if len(maxima) == 1 else F.greatest(*maxima)


def _resolve(spark: SparkSession, folder: str, resolved: DataFrame) -> DataFrame:
    """Write the resolved requests once and read them back."""
    path = f"{folder}/resolved"
    write_table(resolved, path)
    return spark.read.parquet(path)


def _with_numbers(resolved: DataFrame, reason: Column) -> DataFrame:
    """Add ``k`` (1, 2, ...) to the accepted requests in request order; NULL for rejected ones."""
    base = resolved.withColumn(REASON, reason)
    accepted = number_rows(base.where(F.col(REASON).isNull()).select("request_id"), "request_id")
    return base.join(accepted, "request_id", "left")


def _finish(
    spark: SparkSession, folder: str, lg: League, resolved: DataFrame, outcome_cols: list[str | Column], tables: dict[str, DataFrame]
) -> WorkflowResult:
    write_table(resolved.where(F.col(REASON).isNotNull()).select(*outcome_cols), f"{folder}/rejected")
    write_league(lg.replace(**tables), f"{folder}/league", tuple(tables))
    new_lg = lg.replace(**{name: table_scan(spark, f"{folder}/league", name) for name in tables})
    return WorkflowResult(resolved.select(*outcome_cols), new_lg, folder)


def _append(old: DataFrame, new: DataFrame, schema: T.StructType) -> DataFrame:
    return old.select(*schema.fieldNames()).unionByName(new.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))


def register_players(lg: League, forms: DataFrame, folder: str, as_of=None) -> WorkflowResult:
    """Validate player forms, give ids, and add player, empty season stats, starter contract and login."""
    spark = forms.sparkSession
    as_of = AsOf.of(as_of)
    checked = validation.validate_players(forms)
    teams = lg.clubs_side(lg.team.select(F.col("team_id").alias("team_key"), F.lit(True).alias("team_found")))
    checked = checked.withColumn("team_key", parse_int(F.col("team_id"), LONG)).join(teams, "team_key", "left")
    reason = F.coalesce(F.col(REASON), F.when(F.col("team_found").isNull(), F.lit("unknown_team")))
    max_player = greatest_id((lg.player, "player_id"))
    max_contract = greatest_id((lg.contract, "contract_id"))
    resolved = _with_numbers(checked, reason).select(
        "request_id", REASON, "name", "dob", "nationality", "position", "team_key",
        (max_player + F.col("k")).alias("player_id"),
        (max_contract + F.col("k")).alias("contract_id"),
    )
    resolved = _resolve(spark, folder, resolved)
    new = resolved.where(F.col(REASON).isNull())
    start = F.lit(as_of.date)
    tables = {
        "player": _append(lg.player, new, schemas.PLAYER),
        "performance": _append(
            lg.performance,
            new.select("player_id", F.lit(as_of.year).alias("season"), *[F.lit(0).alias(c) for c in schemas.COUNTERS]),
            schemas.PERFORMANCE,
        ),
        "contract": _append(
            lg.contract,
            new.select("contract_id", "player_id", F.col("team_key").alias("team_id"), F.lit(0).alias("salary"),
                       start.alias("start_date"), add_years_clamped(start, 3).alias("end_date")),
            schemas.CONTRACT,
        ),
        "player_login": _append(
            lg.player_login, new.select("player_id", F.concat(F.lit("P"), F.col("player_id").cast("string")).alias("username")),
            schemas.PLAYER_LOGIN,
        ),
    }
    outcome = ["request_id", REASON, "player_id", "contract_id"]
    return _finish(spark, folder, lg, resolved, outcome, tables)


def register_teams(lg: League, forms: DataFrame, folder: str, max_year: int = 2024) -> WorkflowResult:
    """Validate club forms, reject taken names, give ids, and add each club and its login."""
    spark = forms.sparkSession
    checked = validation.validate_teams(lg, forms, max_year)
    max_team = greatest_id((lg.team, "team_id"))
    resolved = _with_numbers(checked, F.col(REASON)).select(
        "request_id", REASON, "name", "founding_year", "stadium", (max_team + F.col("k")).alias("team_id")
    )
    resolved = _resolve(spark, folder, resolved)
    new = resolved.where(F.col(REASON).isNull())
    tables = {
        "team": _append(lg.team, new, schemas.TEAM),
        "team_login": _append(
            lg.team_login, new.select("team_id", F.concat(F.lit("T"), F.col("team_id").cast("string")).alias("username")),
            schemas.TEAM_LOGIN,
        ),
    }
    return _finish(spark, folder, lg, resolved, ["request_id", REASON, "team_id"], tables)


def record_matches(lg: League, forms: DataFrame, folder: str, as_of=None) -> WorkflowResult:
    """Validate match forms, give match ids, and add header and score rows with the winner."""
    spark = forms.sparkSession
    as_of = AsOf.of(as_of)
    checked = validation.validate_matches(forms)
    ids = lg.clubs_side(lg.team.select("team_id"))
    home = ids.select(F.col("team_id").alias("home_team_id"), F.lit(True).alias("home_found"))
    away = ids.select(F.col("team_id").alias("away_team_id"), F.lit(True).alias("away_found"))
    checked = checked.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    reason = F.coalesce(
        F.col(REASON), F.when(F.col("home_found").isNull() | F.col("away_found").isNull(), F.lit("unknown_team"))
    )
    max_match = greatest_id((lg.match_header, "match_id"), (lg.match_team, "match_id"))
    resolved = _with_numbers(checked, reason).select(
        "request_id", REASON, "home_team_id", "away_team_id", "home_score", "away_score",
        (max_match + F.col("k")).alias("match_id"),
    ).withColumn(
        "result",
        F.when(F.col(REASON).isNull(),
               match_result(F.col("home_team_id"), F.col("away_team_id"), F.col("home_score"), F.col("away_score"))),
    )
    resolved = _resolve(spark, folder, resolved)
    new = resolved.where(F.col(REASON).isNull())
    tables = {
        "match_header": _append(lg.match_header, new.select("match_id", F.lit(as_of.date).alias("match_date")), schemas.MATCH_HEADER),
        "match_team": _append(lg.match_team, new.withColumn("season", F.lit(as_of.year)), schemas.MATCH_TEAM),
    }
    return _finish(spark, folder, lg, resolved, ["request_id", REASON, "match_id", "result"], tables)


def place_offers(lg: League, forms: DataFrame, folder: str) -> WorkflowResult:
    """Validate offer forms, flag bids below the estimate, and append offers naming the club as stored."""
    spark = forms.sparkSession
    o = validation.offer_fields(lg, forms).withColumn("player_key", parse_int(F.col("player_id"), LONG))
    known = lg.player.select(F.col("player_id").alias("player_key"), F.lit(True).alias("player_found"))
    o = o.join(known, "player_key", "left")
    reason = validation.first_failure(
        (blank(F.col("amount_text")), "missing_amount"),
        (F.col("amount").isNull(), "bad_amount"),
        (~blank(F.col("estimate_text")) & F.col("estimated_bid").isNull(), "bad_estimate"),
        (blank(F.col("player_id")), "missing_player"),
        (F.col("player_found").isNull(), "unknown_player"),
        (F.col("team_name").isNull(), "unknown_team"),
    )
    max_offer = greatest_id((lg.offer, "offer_id"))
    ok = F.col(REASON).isNull()
    resolved = _with_numbers(o, reason).select(
        "request_id", REASON,
        (max_offer + F.col("k")).alias("offer_id"),
        F.col("player_key").alias("player_id"),
        F.when(ok, F.col("team_name")).alias("team_name"),
        F.when(ok, F.col("amount")).alias("amount"),
        "below_estimate",
    )
    resolved = _resolve(spark, folder, resolved)
    new = resolved.where(F.col(REASON).isNull()).withColumnRenamed("amount", "amount_offered")
    tables = {"offer": _append(lg.offer, new, schemas.OFFER)}
    outcome = ["request_id", REASON, "offer_id", "player_id", "team_name", "amount", "below_estimate"]
    return _finish(spark, folder, lg, resolved, outcome, tables)


def accept_offers(lg: League, forms: DataFrame, folder: str, as_of=None) -> WorkflowResult:
    """Turn accepted offers into a three-year contract and a transfer, then drop the player's offers.

    Applied one at a time, the first acceptance that passes every check for
    a player deletes all of that player's offers, so any later acceptance
    for that player finds no open offer.  Every other check reads only the
    stored tables, so the accepted request per player is the smallest
    passing request_id, found with a keyed ``min``.
    """
    spark = forms.sparkSession
    as_of = AsOf.of(as_of)
    req = forms.where(F.col("form") == "acceptance").select(
        "request_id",
        parse_int(strip_ws(F.col("acceptance.offer_id")), LONG).alias("offer_id"),
        strip_ws(F.col("acceptance.acting_player_id")).alias("acting"),
    )
    offers = lg.offer.select("offer_id", "player_id", "team_name", "amount_offered", F.lit(True).alias("offer_found"))
    teams = lg.clubs_side(lg.team.select(F.col("name").alias("team_name"), "team_id"))
    last_end = lg.contract.where(F.col("end_date").isNotNull()).groupBy("player_id").agg(F.max("end_date").alias("last_end"))
    previous = best_per_key(lg.contract.select("player_id", "contract_id", "end_date"), ["player_id"],
                            [*desc_nulls_last("end_date"), F.col("contract_id")], ["contract_id"]).withColumnRenamed(
        "contract_id", "old_contract_id")
    checked = (
        req.join(offers, "offer_id", "left").join(teams, "team_name", "left")
        .join(last_end, "player_id", "left").join(previous, "player_id", "left")
    )
    acting_ok = blank(F.col("acting")) | parse_int(F.col("acting"), LONG).eqNullSafe(F.col("player_id"))
    static = validation.first_failure(
        (F.col("offer_id").isNull(), "bad_offer"),
        (F.col("offer_found").isNull(), "unknown_offer"),
        (~acting_ok, "wrong_player"),
        (F.col("team_id").isNull(), "unknown_team"),
        (F.col("last_end").isNull(), "no_contract"),
    )
    checked = checked.withColumn("static_reason", static)
    winners = checked.where(F.col("static_reason").isNull()).groupBy("player_id").agg(F.min("request_id").alias("winner"))
    checked = checked.join(winners, "player_id", "left")
    reason = F.coalesce(
        F.when(F.col("offer_id").isNull(), F.lit("bad_offer")),
        F.when(F.col("offer_found").isNull() | (F.col("winner") < F.col("request_id")), F.lit("unknown_offer")),
        F.col("static_reason"),
    )
    max_contract = greatest_id((lg.contract, "contract_id"))
    max_transfer = greatest_id((lg.transfer, "transfer_id"))
    ok = F.col(REASON).isNull()
    start = F.date_add(F.col("last_end"), 1)
    resolved = _with_numbers(checked, reason).select(
        "request_id", REASON,
        F.when(ok, F.col("player_id")).alias("player_id"),
        F.when(ok, F.col("team_id")).alias("team_id"),
        (max_contract + F.col("k")).alias("contract_id"),
        (max_transfer + F.col("k")).alias("transfer_id"),
        F.when(ok, F.col("old_contract_id")).alias("old_contract_id"),
        F.when(ok, start).alias("start_date"),
        F.when(ok, add_years_clamped(start, 3)).alias("end_date"),
        F.when(ok, F.col("amount_offered")).alias("amount"),
    )
    resolved = _resolve(spark, folder, resolved)
    new = resolved.where(F.col(REASON).isNull())
    movers = new.select("player_id").distinct()
    tables = {
        "contract": _append(lg.contract, new.withColumn("salary", F.col("amount")), schemas.CONTRACT),
        "transfer": _append(
            lg.transfer,
            new.select("transfer_id", "old_contract_id", F.col("contract_id").alias("new_contract_id"),
                       F.lit(as_of.date).alias("transfer_date"), F.col("amount").alias("fee")),
            schemas.TRANSFER,
        ),
        "offer": lg.offer.join(movers, "player_id", "left_anti").select(*schemas.OFFER.fieldNames()),
    }
    outcome = ["request_id", REASON, "player_id", "team_id", "contract_id", "transfer_id", "old_contract_id", "start_date", "end_date"]
    return _finish(spark, folder, lg, resolved, outcome, tables)


def _first_per_target(req: DataFrame, known: DataFrame, unknown_reason: str) -> DataFrame:
    """Removal requests: bad id, unknown id, or a repeat of an earlier accepted request for the same id."""
    checked = req.join(known, "target_id", "left")
    firsts = checked.where(F.col("found").isNotNull()).groupBy("target_id").agg(F.min("request_id").alias("request_id"))
    checked = checked.join(firsts.withColumn("first", F.lit(True)), ["target_id", "request_id"], "left")
    reason = validation.first_failure(
        (F.col("target_id").isNull(), "bad_id"),
        (F.col("found").isNull() | F.col("first").isNull(), unknown_reason),
    )
    return checked.select("request_id", "target_id", reason.alias(REASON))


def _removal_requests(forms: DataFrame, form: str) -> DataFrame:
    return forms.where(F.col("form") == form).select(
        "request_id", parse_int(strip_ws(F.col("removal.target_id")), LONG).alias("target_id")
    )


def _cascade(lg: League, removed: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete players ``removed(player_id, request_id)`` and every row hanging on them.

    Returns the new tables and, per request_id, the number of rows deleted.
    A transfer joining contracts of two removed players is charged to the
    earlier request, which deletes it first.
    """
    owned = lg.contract.select("contract_id", "player_id").join(removed, "player_id").select("contract_id", "request_id")
    old = owned.select(F.col("contract_id").alias("old_contract_id"), F.col("request_id").alias("r_old"))
    new = owned.select(F.col("contract_id").alias("new_contract_id"), F.col("request_id").alias("r_new"))
    tagged = lg.transfer.join(old, "old_contract_id", "left").join(new, "new_contract_id", "left").withColumn(
        "request_id", F.least("r_old", "r_new")
    )
    hits = [tagged.where(F.col("request_id").isNotNull()).select("request_id")]
    for name in ("offer", "performance", "player_login", "contract", "player"):
        hits.append(getattr(lg, name).select("player_id").join(removed, "player_id").select("request_id"))
    counts = hits[0]
    for h in hits[1:]:
        counts = counts.unionByName(h)
    counts = counts.groupBy("request_id").agg(F.count("*").alias("removed_rows"))
    gone = removed.select("player_id")
    tables = {
        "transfer": tagged.where(F.col("request_id").isNull()).select(*schemas.TRANSFER.fieldNames()),
        **{name: getattr(lg, name).join(gone, "player_id", "left_anti").select(*getattr(schemas, name.upper()).fieldNames())
           for name in ("offer", "performance", "player_login", "contract", "player")},
    }
    return tables, counts


def remove_players(lg: League, forms: DataFrame, folder: str) -> WorkflowResult:
    """Delete the requested players with their transfers, offers, season stats, logins and contracts."""
    spark = forms.sparkSession
    known = lg.player.select(F.col("player_id").alias("target_id"), F.lit(True).alias("found"))
    resolved = _resolve(spark, folder, _first_per_target(_removal_requests(forms, "player_removal"), known, "unknown_player"))
    removed = resolved.where(F.col(REASON).isNull()).select(F.col("target_id").alias("player_id"), "request_id")
    tables, counts = _cascade(lg, removed)
    resolved = resolved.join(counts, "request_id", "left").withColumn(
        "removed_rows", F.when(F.col(REASON).isNull(), F.col("removed_rows")).otherwise(F.lit(0)).cast(LONG)
    ).fillna(0, ["removed_rows"])
    outcome = ["request_id", REASON, F.col("target_id").alias("player_id"), "removed_rows"]
    return _finish(spark, folder, lg, resolved, outcome, tables)


def remove_teams(lg: League, forms: DataFrame, folder: str) -> WorkflowResult:
    """Relegate clubs: remove every player who ever had a contract there, then the club and its login.

    A player linked to several relegated clubs is removed by the earliest
    request.  Ids in contracts that name no player row lose their contracts
    and other rows as well, so no contract is left at a relegated club;
    ``removed_players`` counts player rows only.  Matches and offers naming
    the club stay.
    """
    spark = forms.sparkSession
    known = lg.clubs_side(lg.team.select(F.col("team_id").alias("target_id"), F.lit(True).alias("found")))
    resolved = _resolve(spark, folder, _first_per_target(_removal_requests(forms, "team_removal"), known, "unknown_team"))
    relegated = resolved.where(F.col(REASON).isNull()).select(F.col("target_id").alias("team_id"), "request_id")
    removed = (
        lg.contract.select("player_id", "team_id").join(lg.clubs_side(relegated), "team_id")
        .groupBy("player_id").agg(F.min("request_id").alias("request_id"))
    )
    tables, _ = _cascade(lg, removed)
    gone = relegated.select("team_id")
    tables["team"] = lg.team.join(gone, "team_id", "left_anti").select(*schemas.TEAM.fieldNames())
    tables["team_login"] = lg.team_login.join(gone, "team_id", "left_anti").select(*schemas.TEAM_LOGIN.fieldNames())
    per_request = lg.player.select("player_id").join(removed, "player_id").groupBy("request_id").agg(F.count("*").alias("removed_players"))
    resolved = resolved.join(per_request, "request_id", "left").withColumn(
        "removed_players", F.when(F.col(REASON).isNull(), F.col("removed_players")).otherwise(F.lit(0)).cast(LONG)
    ).fillna(0, ["removed_players"])
    outcome = ["request_id", REASON, F.col("target_id").alias("team_id"), "removed_players"]
    return _finish(spark, folder, lg, resolved, outcome, tables)


def players_with_stats(performance: DataFrame) -> DataFrame:
    """Distinct player ids that have at least one performance row, flagged ``has_stats``."""
    return performance.select("player_id").distinct().withColumn("has_stats", F.lit(True))


def stat_line_deltas(checked: DataFrame, performance: DataFrame, has_stats: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid lines summed per player, and the rejected lines with their reason.

    ``checked`` holds the lines as ``validate_stat_lines`` returns them.  It
    is read several times, so the caller stores or caches it first.  The lines are summed per player before anything else is joined, so a star
    player with a large share of all lines is summed where the lines lie.
    ``has_stats`` (from ``players_with_stats``) may be passed in when it is
    reused across many batches.
    """
    if has_stats is None:
        has_stats = players_with_stats(performance)
    valid = checked.where(F.col(REASON).isNull())
    sums = valid.groupBy("player_id").agg(
        F.count("*").alias("lines"), *[F.sum(c).alias(f"d_{c}") for c in schemas.LINE_COUNTERS]
    )
    without_stats = sums.join(has_stats, "player_id", "left_anti").select("player_id")
    # Hashing the few players leaves the lines unsorted, so a star player's lines pass through their task and are never held there.
    unused = valid.join(without_stats.hint("shuffle_hash"), "player_id", "left_semi").withColumn(REASON, F.lit("no_performance"))
    rejected = checked.where(F.col(REASON).isNotNull()).unionByName(unused)
    return sums.join(has_stats, "player_id", "left_semi"), rejected


# Stored counters are INT.
GREATEST_COUNTER = 2**31 - 1
_ADDED = {"matches_played": "lines", **{c: f"d_{c}" for c in schemas.LINE_COUNTERS}}


def _latest_with_deltas(performance: DataFrame, deltas: DataFrame) -> DataFrame:
    """``performance`` with the deltas beside the rows of each player's greatest season, and ``fits``: whether every sum is an INT."""
    latest = performance.groupBy("player_id").agg(F.max("season").alias("season"))
    fits = F.lit(True)
    for counter, added in _ADDED.items():
        fits = fits & F.coalesce(F.col(counter).cast(LONG) + F.col(added) <= GREATEST_COUNTER, F.lit(True))
    return performance.join(latest.join(deltas, "player_id"), ["player_id", "season"], "left").withColumn("fits", fits)


def apply_deltas(performance: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add per-player line totals to every row of the player's greatest season.

    NULL counters stay NULL.  A row whose sums exceed what a counter can hold
    stays as it is.
    """
    def bump(counter: str, added: str) -> Column:
        return F.when(F.col(added).isNotNull() & F.col("fits"), (F.col(counter).cast(LONG) + F.col(added)).cast(INT)).otherwise(
            F.col(counter)).alias(counter)

    return _latest_with_deltas(performance, deltas).select("player_id", "season", *[bump(c, d) for c, d in _ADDED.items()])


def _too_large(performance: DataFrame, deltas: DataFrame) -> DataFrame | None:
    """Players whose sums exceed what a counter can hold; None if the greatest numbers of both tables show that there are none."""
    stored = performance.agg(F.max(F.greatest(*_ADDED))).first()[0] or 0
    added = deltas.agg(F.max(F.greatest(*_ADDED.values()))).first()[0] or 0
    if stored + added <= GREATEST_COUNTER:
        return None
    return _latest_with_deltas(performance, deltas).where("NOT fits").select("player_id").distinct()


def apply_stat_lines(lg: League, lines: DataFrame, folder: str) -> WorkflowResult:
    """Add every valid stat line to its player's latest season; one more match per line.

    Where a sum would exceed what a counter can hold, all lines of that
    player are set aside as ``too_large``.
    """
    spark = lines.sparkSession
    # Validation parses every field with patterns, so its result is stored and not worked out again for each use.
    checked = _resolve(spark, folder, validation.validate_stat_lines(lines))
    deltas, rejected = stat_line_deltas(checked, lg.performance)
    deltas_path = f"{folder}/deltas"
    write_table(deltas, deltas_path)
    deltas = spark.read.parquet(deltas_path)
    over = _too_large(lg.performance, deltas)
    if over is not None:
        valid = checked.where(F.col(REASON).isNull())
        rejected = rejected.unionByName(valid.join(over, "player_id", "left_semi").withColumn(REASON, F.lit("too_large")))
    write_table(rejected, f"{folder}/rejected")
    performance = apply_deltas(lg.performance, deltas)
    write_league(lg.replace(performance=performance), f"{folder}/league", ("performance",))
    new = table_scan(spark, f"{folder}/league", "performance")
    return WorkflowResult(new, lg.replace(performance=new), folder)


def _apply_stat_lines_sql() -> str:
    counters = schemas.LINE_COUNTERS
    sums = ", ".join(f"SUM({c}) AS d_{c}" for c in counters)
    bumped = ", ".join(
        f"CAST(CASE WHEN d.player_id IS NOT NULL AND f.season = l.s THEN f.{c} + d.d_{c} ELSE f.{c} END AS INT) AS {c}"
        for c in counters
    )
    return f"""
WITH v AS ({validation.VALIDATE_STAT_LINES_SQL}),
ok AS (SELECT * FROM v WHERE reject_reason IS NULL AND player_id IN (SELECT player_id FROM performance)),
d AS (SELECT player_id, COUNT(*) AS n, {sums} FROM ok GROUP BY player_id),
l AS (SELECT player_id, MAX(season) AS s FROM performance GROUP BY player_id)
SELECT f.player_id, f.season,
       CAST(CASE WHEN d.player_id IS NOT NULL AND f.season = l.s THEN f.matches_played + d.n ELSE f.matches_played END AS INT)
         AS matches_played,
       {bumped}
FROM performance f JOIN l ON l.player_id = f.player_id LEFT JOIN d ON d.player_id = f.player_id
"""


APPLY_STAT_LINES_SQL = _apply_stat_lines_sql()


# Order in which a day's log is applied: clubs and players a later form may
# name come first, removals last.
FORM_LOG_PHASES = (
    ("team", "register_teams"),
    ("player", "register_players"),
    ("match", "record_matches"),
    ("stat_line", "apply_stat_lines"),
    ("offer", "place_offers"),
    ("acceptance", "accept_offers"),
    ("player_removal", "remove_players"),
    ("team_removal", "remove_teams"),
)


def apply_form_log(lg: League, forms: DataFrame, lines: DataFrame, folder: str, as_of=None) -> WorkflowResult:
    """Apply a whole day's forms and stat lines, one kind after another, each on the tables the last one wrote.

    Within a kind, requests apply in request order exactly as the single
    workflows do.  Across kinds the phases run in ``FORM_LOG_PHASES`` order,
    so a form that names a club or player registered later the same day is
    accepted.  Each phase writes its tables and the next reads them back,
    which also keeps every plan short.
    """
    spark = forms.sparkSession
    outcomes = []
    for kind, step in FORM_LOG_PHASES:
        sub = f"{folder}/{kind}"
        if kind == "stat_line":
            result = apply_stat_lines(lg, lines, sub)
            rejected = spark.read.parquet(f"{sub}/rejected").select(
                "request_id", F.lit(kind).alias("form"), REASON)
            outcomes.append(rejected)
        else:
            fn = globals()[step]
            kwargs = {"as_of": as_of} if step in ("register_players", "record_matches", "accept_offers") else {}
            result = fn(lg, forms.where(F.col("form") == kind), sub, **kwargs)
            outcomes.append(result.outcome.select("request_id", F.lit(kind).alias("form"), REASON))
        lg = result.league
    outcome = outcomes[0]
    for o in outcomes[1:]:
        outcome = outcome.unionByName(o)
    return WorkflowResult(outcome, lg, folder)


def _numbered_sql(decided: str, id_columns: dict[str, str]) -> str:
    """Outcome SQL: ``decided`` yields request_id and reject_reason; accepted k-th request gets base + k."""
    ids = ", ".join(f"COALESCE(({base}), 0) + k.k AS {name}" for name, base in id_columns.items())
    return f"""
WITH d AS ({decided}),
k AS (SELECT request_id, ROW_NUMBER() OVER (ORDER BY request_id) AS k FROM d WHERE reject_reason IS NULL)
SELECT d.*, {ids} FROM d LEFT JOIN k ON k.request_id = d.request_id
"""


REGISTER_PLAYERS_SQL = f"""
SELECT request_id, reject_reason, player_id, contract_id FROM ({_numbered_sql(
    f'''SELECT v.request_id, COALESCE(v.reject_reason, CASE WHEN t.team_id IS NULL THEN 'unknown_team' END) AS reject_reason
        FROM ({validation.VALIDATE_PLAYERS_SQL}) v LEFT JOIN team t ON t.team_id = {validation._int_sql('v.team_id')}''',
    {"player_id": "SELECT MAX(player_id) FROM player", "contract_id": "SELECT MAX(contract_id) FROM contract"})})
"""

REGISTER_TEAMS_SQL = f"""
SELECT request_id, reject_reason, team_id FROM ({_numbered_sql(
    f"SELECT request_id, reject_reason FROM ({validation.VALIDATE_TEAMS_SQL})",
    {"team_id": "SELECT MAX(team_id) FROM team"})})
"""

RECORD_MATCHES_SQL = f"""
SELECT request_id, reject_reason, match_id,
       CASE WHEN reject_reason IS NULL THEN
            CASE WHEN home_score > away_score THEN home_team_id WHEN away_score > home_score THEN away_team_id ELSE 0 END
       END AS result
FROM ({_numbered_sql(
    f'''SELECT v.request_id, v.home_team_id, v.away_team_id, v.home_score, v.away_score,
               COALESCE(v.reject_reason, CASE WHEN h.team_id IS NULL OR a.team_id IS NULL THEN 'unknown_team' END) AS reject_reason
        FROM ({validation.VALIDATE_MATCHES_SQL}) v LEFT JOIN team h ON h.team_id = v.home_team_id
        LEFT JOIN team a ON a.team_id = v.away_team_id''',
    {"match_id": "SELECT GREATEST((SELECT MAX(match_id) FROM match_header), (SELECT MAX(match_id) FROM match_team))"})})
"""

PLACE_OFFERS_SQL = f"""
SELECT request_id, reject_reason, offer_id, player_key AS player_id,
       CASE WHEN reject_reason IS NULL THEN team_name END AS team_name,
       CASE WHEN reject_reason IS NULL THEN amount END AS amount, below_estimate
FROM ({_numbered_sql(
    f'''SELECT v.request_id, v.team_name, v.amount, v.below_estimate, {validation._int_sql('v.player_id')} AS player_key,
               CASE WHEN v.reject_reason IN ('missing_amount', 'bad_amount', 'bad_estimate', 'missing_player') THEN v.reject_reason
                    WHEN p.player_id IS NULL THEN 'unknown_player'
                    ELSE v.reject_reason END AS reject_reason
        FROM ({validation.VALIDATE_OFFERS_SQL}) v LEFT JOIN player p ON p.player_id = {validation._int_sql('v.player_id')}''',
    {"offer_id": "SELECT MAX(offer_id) FROM offer"})})
"""


def _s(col: str) -> str:
    return validation._strip_sql(col)


def _i(col: str) -> str:
    return validation._int_sql(col)


ACCEPT_OFFERS_SQL = f"""
WITH r AS (SELECT request_id, {_i(_s('acceptance.offer_id'))} AS offer_id, {_s('acceptance.acting_player_id')} AS acting
           FROM form_request WHERE form = 'acceptance'),
j AS (SELECT r.*, o.player_id, o.amount_offered, o.offer_id IS NOT NULL AS found, t.team_id,
             (SELECT MAX(end_date) FROM contract c WHERE c.player_id = o.player_id) AS last_end,
             (SELECT c.contract_id FROM contract c WHERE c.player_id = o.player_id
              ORDER BY c.end_date DESC NULLS LAST, c.contract_id DESC LIMIT 1) AS old_contract_id
      FROM r LEFT JOIN offer o ON o.offer_id = r.offer_id LEFT JOIN team t ON t.name = o.team_name),
s AS (SELECT *, CASE WHEN offer_id IS NULL THEN 'bad_offer' WHEN NOT found THEN 'unknown_offer'
                     WHEN COALESCE(acting, '') <> '' AND {_i('acting')} IS DISTINCT FROM player_id THEN 'wrong_player'
                     WHEN team_id IS NULL THEN 'unknown_team' WHEN last_end IS NULL THEN 'no_contract' END AS static
      FROM j),
w AS (SELECT player_id, MIN(request_id) AS winner FROM s WHERE static IS NULL GROUP BY player_id),
d AS (SELECT s.*, CASE WHEN s.offer_id IS NULL THEN 'bad_offer'
                       WHEN NOT s.found OR w.winner < s.request_id THEN 'unknown_offer' ELSE s.static END AS reject_reason
      FROM s LEFT JOIN w ON w.player_id = s.player_id),
k AS (SELECT request_id, ROW_NUMBER() OVER (ORDER BY request_id) AS k FROM d WHERE reject_reason IS NULL)
SELECT d.request_id, d.reject_reason,
       CASE WHEN d.reject_reason IS NULL THEN d.player_id END AS player_id,
       CASE WHEN d.reject_reason IS NULL THEN d.team_id END AS team_id,
       (SELECT MAX(contract_id) FROM contract) + k.k AS contract_id,
       (SELECT MAX(transfer_id) FROM transfer) + k.k AS transfer_id,
       CASE WHEN d.reject_reason IS NULL THEN d.old_contract_id END AS old_contract_id,
       CASE WHEN d.reject_reason IS NULL THEN d.last_end + 1 END AS start_date,
       CASE WHEN d.reject_reason IS NULL THEN CAST(d.last_end + 1 + INTERVAL 3 YEAR AS DATE) END AS end_date
FROM d LEFT JOIN k ON k.request_id = d.request_id
"""


def _removal_sql(form: str, known: str, unknown: str) -> str:
    return f"""
r AS (SELECT request_id, {_i(_s('removal.target_id'))} AS target_id FROM form_request WHERE form = '{form}'),
f AS (SELECT target_id, MIN(request_id) AS first FROM r WHERE target_id IN ({known}) GROUP BY target_id),
d AS (SELECT r.request_id, r.target_id,
             CASE WHEN r.target_id IS NULL THEN 'bad_id' WHEN f.first IS NULL OR f.first <> r.request_id THEN '{unknown}' END
               AS reject_reason
      FROM r LEFT JOIN f ON f.target_id = r.target_id)"""


_CASCADE_COUNTS_SQL = """
owned AS (SELECT c.contract_id, g.request_id FROM contract c JOIN gone g ON g.player_id = c.player_id),
tr AS (SELECT LEAST(o.request_id, n.request_id) AS request_id FROM transfer t
       LEFT JOIN owned o ON o.contract_id = t.old_contract_id LEFT JOIN owned n ON n.contract_id = t.new_contract_id),
hits AS (SELECT request_id FROM tr WHERE request_id IS NOT NULL
         UNION ALL SELECT g.request_id FROM offer x JOIN gone g ON g.player_id = x.player_id
         UNION ALL SELECT g.request_id FROM performance x JOIN gone g ON g.player_id = x.player_id
         UNION ALL SELECT g.request_id FROM player_login x JOIN gone g ON g.player_id = x.player_id
         UNION ALL SELECT g.request_id FROM contract x JOIN gone g ON g.player_id = x.player_id
         UNION ALL SELECT g.request_id FROM player x JOIN gone g ON g.player_id = x.player_id),
counts AS (SELECT request_id, COUNT(*) AS n FROM hits GROUP BY request_id)"""

REMOVE_PLAYERS_SQL = f"""
WITH {_removal_sql('player_removal', 'SELECT player_id FROM player', 'unknown_player')},
gone AS (SELECT target_id AS player_id, request_id FROM d WHERE reject_reason IS NULL),
{_CASCADE_COUNTS_SQL}
SELECT d.request_id, d.reject_reason, d.target_id AS player_id, COALESCE(counts.n, 0) AS removed_rows
FROM d LEFT JOIN counts ON counts.request_id = d.request_id
"""

REMOVE_TEAMS_SQL = f"""
WITH {_removal_sql('team_removal', 'SELECT team_id FROM team', 'unknown_team')},
gone AS (SELECT c.player_id, MIN(d.request_id) AS request_id FROM contract c JOIN d ON d.target_id = c.team_id
         WHERE d.reject_reason IS NULL GROUP BY c.player_id),
per AS (SELECT g.request_id, COUNT(*) AS n FROM gone g JOIN player p ON p.player_id = g.player_id GROUP BY g.request_id)
SELECT d.request_id, d.reject_reason, d.target_id AS team_id, COALESCE(per.n, 0) AS removed_players
FROM d LEFT JOIN per ON per.request_id = d.request_id
"""
