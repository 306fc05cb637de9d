"""Runnable jobs: each takes a Spark session and the folder holding the league tables.

These are the entry points a scheduler calls.  Each reads the tables it needs
with their declared schemas and returns the lazy result; workflows also write
their new tables under the session's checkpoint folder.  Streams keep their
progress in ``folder``; one that is run again on the same folder goes on where
it stopped.  ``as_of`` is the instant a job takes for now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import (chains, changes, dashboard, duplicates, market, match_day as matches, models, network, players, positions, quality, repair,
                             shortlist, sketches, squads, teams, title_race as race, transfer_day as transfers, transfer_form, validation, workflows)
from touchline.sources import curate, statements, versions
from touchline.streaming import jobs as streams
from touchline.sources.league import League, read_forms, read_league, read_stat_lines
from touchline.sources.sinks import new_run_folder


def squad_overview(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.squad_overview(read_league(spark, root), as_of=as_of)


def expiring_contracts(spark: SparkSession, root: str, as_of=None, months: int = 3) -> DataFrame:
    return players.expiring_contracts(read_league(spark, root), as_of=as_of, months=months)


def expiring_soon(spark: SparkSession, root: str, as_of=None, months: int = 3) -> DataFrame:
    return players.expiring_soon(read_league(spark, root), as_of=as_of, months=months)


def bid_inputs(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.bid_inputs(read_league(spark, root), as_of=as_of)


def player_rates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.player_rates(read_league(spark, root), as_of=as_of)


def estimate_bid(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.estimate_bid(read_league(spark, root), as_of=as_of)


def estimate_bid_corrected(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.estimate_bid(read_league(spark, root), corrected=True, as_of=as_of)


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    return players.player_career_totals(read_league(spark, root))


def player_latest_season(spark: SparkSession, root: str) -> DataFrame:
    return players.player_latest_season(read_league(spark, root))


def player_current_team(spark: SparkSession, root: str) -> DataFrame:
    return players.player_current_team(read_league(spark, root))


def bid_candidates(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.bid_candidates(read_league(spark, root), as_of=as_of)


def team_roster(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return players.team_roster(read_league(spark, root), as_of=as_of)


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return players.top_scorers(read_league(spark, root))


def season_totals(spark: SparkSession, root: str) -> DataFrame:
    return players.season_totals(read_league(spark, root))


def contract_history(spark: SparkSession, root: str) -> DataFrame:
    return players.contract_history(read_league(spark, root))


def team_record(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_record(read_league(spark, root))


def team_record_corrected(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_record(read_league(spark, root), corrected=True)


def team_season_record(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    return teams.team_season_record(read_league(spark, root), season=season)


def team_season_record_corrected(spark: SparkSession, root: str, season: int = 2024) -> DataFrame:
    return teams.team_season_record(read_league(spark, root), corrected=True, season=season)


def team_ratings(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_ratings(read_league(spark, root))


def team_ratings_corrected(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_ratings(read_league(spark, root), corrected=True)


def home_record(spark: SparkSession, root: str) -> DataFrame:
    return teams.home_record(read_league(spark, root))


def team_analysis(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_analysis(read_league(spark, root))


def win_pct_labels(spark: SparkSession, root: str) -> DataFrame:
    return teams.win_pct_labels(read_league(spark, root))


def offer_team_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return teams.offer_team_win_rate(read_league(spark, root))


def offer_team_win_rate_corrected(spark: SparkSession, root: str) -> DataFrame:
    return teams.offer_team_win_rate(read_league(spark, root), corrected=True)


def season_ranking(spark: SparkSession, root: str) -> DataFrame:
    return teams.season_ranking(read_league(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return teams.head_to_head(read_league(spark, root))


def recent_form(spark: SparkSession, root: str) -> DataFrame:
    return teams.recent_form(read_league(spark, root))


def team_wage_bill(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return teams.team_wage_bill(read_league(spark, root), as_of=as_of)


def team_transfer_balance(spark: SparkSession, root: str) -> DataFrame:
    return teams.team_transfer_balance(read_league(spark, root))


def squad_age_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return teams.squad_age_profile(read_league(spark, root), as_of=as_of)


def upcoming_matches(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return teams.upcoming_matches(read_league(spark, root), as_of=as_of)


def match_rosters(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return teams.match_rosters(read_league(spark, root), as_of=as_of)


def pending_offers(spark: SparkSession, root: str) -> DataFrame:
    return market.pending_offers(read_league(spark, root))


def player_offers(spark: SparkSession, root: str) -> DataFrame:
    return market.player_offers(read_league(spark, root))


def unmatched_offers(spark: SparkSession, root: str) -> DataFrame:
    return market.unmatched_offers(read_league(spark, root))


def offer_team_squad(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market.offer_team_squad(read_league(spark, root), as_of=as_of)


def offer_review(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market.offer_review(read_league(spark, root), as_of=as_of)


def transfer_history(spark: SparkSession, root: str) -> DataFrame:
    return market.transfer_history(read_league(spark, root))


def player_market_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market.player_market_profile(read_league(spark, root), as_of=as_of)


def resolve_accounts(spark: SparkSession, root: str) -> DataFrame:
    return market.resolve_accounts(read_league(spark, root))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_report(read_league(spark, root))


def result_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return quality.result_mismatches(read_league(spark, root))


def overlapping_contracts(spark: SparkSession, root: str) -> DataFrame:
    return quality.overlapping_contracts(read_league(spark, root))


def validate_players(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_players(read_forms(spark, root))


def validate_teams(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_teams(read_league(spark, root), read_forms(spark, root))


def validate_matches(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_matches(read_forms(spark, root))


def validate_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_stat_lines(read_stat_lines(spark, root))


def validate_offers(spark: SparkSession, root: str) -> DataFrame:
    return validation.validate_offers(read_league(spark, root), read_forms(spark, root))


def check_request_ids(spark: SparkSession, root: str) -> DataFrame:
    return validation.check_request_ids(read_league(spark, root), read_forms(spark, root))


def register_players(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.register_players(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "register_players"), as_of=as_of)
    return result.outcome


def register_teams(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.register_teams(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "register_teams"))
    return result.outcome


def record_matches(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.record_matches(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "record_matches"), as_of=as_of)
    return result.outcome


def place_offers(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.place_offers(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "place_offers"))
    return result.outcome


def accept_offers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.accept_offers(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "accept_offers"), as_of=as_of)
    return result.outcome


def remove_players(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.remove_players(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "remove_players"))
    return result.outcome


def remove_teams(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.remove_teams(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "remove_teams"))
    return result.outcome


def apply_stat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Apply the batch; the new tables land in a fresh folder under the checkpoint folder."""
    result = workflows.apply_stat_lines(read_league(spark, root), read_stat_lines(spark, root), new_run_folder(spark, "apply_stat_lines"))
    return result.outcome


def salary_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.salary_quantiles(read_league(spark, root))


def distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    return sketches.distinct_players_approx(read_league(spark, root))


def career_chains(spark: SparkSession, root: str) -> DataFrame:
    return chains.career_chains(read_league(spark, root))


def load_league(spark: SparkSession, root: str) -> DataFrame:
    """Check and copy the tables of ``root`` into a fresh curated folder; returns the table profile."""
    return curate.load_league(spark, root, new_run_folder(spark, "load_league") + "/curated")


def parameterized_query(spark: SparkSession, root: str) -> DataFrame:
    return statements.active_squads(spark, read_league(spark, root))


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.dashboard_refresh(spark, read_league(spark, root), new_run_folder(spark, "dashboard_refresh"))


def stat_line_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream the stat-line log into the season statistics; returns the published performance table."""
    lg = read_league(spark, root)
    folders = streams.StreamFolders(folder or new_run_folder(spark, "stat_line_stream"))
    return streams.stat_line_stream(spark, streams.table_source(spark, root, "stat_line"), lg.performance, folders)


def live_team_records(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stream score rows into every club's record."""
    lg = read_league(spark, root)
    folders = streams.StreamFolders(folder or new_run_folder(spark, "live_team_records"))
    return streams.live_team_records(spark, streams.table_source(spark, root, "match_team"), lg.team, folders)


def form_intake_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Validate and route the form log as a stream; returns every form's outcome."""
    lg = read_league(spark, root)
    folders = streams.StreamFolders(folder or new_run_folder(spark, "form_intake_stream"))
    return streams.form_intake_stream(spark, streams.table_source(spark, root, "form_request"), lg, folders)


def stat_submission_rate(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Hourly stat-line submission counts from the stat-line stream."""
    folders = streams.StreamFolders(folder or new_run_folder(spark, "stat_submission_rate"))
    return streams.stat_submission_rate(spark, streams.table_source(spark, root, "stat_line"), folders)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    return models.win_probability_model(read_league(spark, root))


def transfer_fee_model(spark: SparkSession, root: str) -> DataFrame:
    return models.transfer_fee_model(read_league(spark, root))


def apply_form_log(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply the day's forms and stat lines; returns each form's outcome and each rejected stat line."""
    result = workflows.apply_form_log(read_league(spark, root), read_forms(spark, root), read_stat_lines(spark, root),
                                      new_run_folder(spark, "apply_form_log"), as_of=as_of)
    return result.outcome


def contract_renewals(spark: SparkSession, root: str) -> DataFrame:
    return players.contract_renewals(read_league(spark, root))


def season_on_season(spark: SparkSession, root: str) -> DataFrame:
    return players.season_on_season(read_league(spark, root))


def squad_market_value(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return market.squad_market_value(read_league(spark, root), as_of=as_of)


def transfer_market_by_season(spark: SparkSession, root: str) -> DataFrame:
    return teams.transfer_market_by_season(read_league(spark, root))


def fixture_rest_days(spark: SparkSession, root: str) -> DataFrame:
    return teams.fixture_rest_days(read_league(spark, root))


def club_strengths(spark: SparkSession, root: str) -> DataFrame:
    return models.club_strengths(read_league(spark, root))


def match_day_squads(spark: SparkSession, root: str) -> DataFrame:
    return squads.match_day_squads(read_league(spark, root))


def offer_squad_fit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return squads.offer_squad_fit(read_league(spark, root), as_of=as_of)


def player_season_clubs(spark: SparkSession, root: str) -> DataFrame:
    return squads.player_season_clubs(read_league(spark, root))


def _continued(spark: SparkSession, root: str, store: str | None) -> League:
    """The newest league of ``store``, or that of ``root`` if there is none."""
    league = versions.newest(spark, store) if store else root
    return read_league(spark, root if league == store else league)


def transfer_day(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    """Apply the acceptance forms of ``root`` and publish the league in ``store``, by default a fresh folder.

    The forms apply to the newest league of the store, or to that of ``root`` if the store is new.
    """
    run = new_run_folder(spark, "transfer_day")
    lg = _continued(spark, root, store)
    return transfers.transfer_day(lg, read_forms(spark, root), run, store or f"{run}/store", as_of)


def repair_league(spark: SparkSession, root: str) -> DataFrame:
    """Write a league without broken keys and references, and the rows set aside, to a fresh folder; counts both."""
    return repair.repair_league(read_league(spark, root), new_run_folder(spark, "repair_league"))


def replacement_shortlist(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return shortlist.replacement_shortlist(read_league(spark, root), as_of=as_of)


def club_strength_ratings(spark: SparkSession, root: str) -> DataFrame:
    return models.club_strength_ratings(read_league(spark, root))


def title_race(spark: SparkSession, root: str) -> DataFrame:
    return race.title_race(read_league(spark, root))


def match_day(spark: SparkSession, root: str, as_of=None, season: int | None = None, store: str | None = None) -> DataFrame:
    """Apply the match forms and stat lines of ``root`` and publish the league in ``store``, by default a fresh folder.

    Like ``transfer_day``, it starts from the newest league of the store.
    """
    run = new_run_folder(spark, "match_day")
    lg = _continued(spark, root, store)
    return matches.match_day(lg, read_forms(spark, root), read_stat_lines(spark, root), run, store or f"{run}/store", as_of, season)


def league_changes(spark: SparkSession, root: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Compare two leagues, folders or stores, and write what changed to a fresh folder.

    ``old`` is ``root`` by default, and ``new`` what a match day and then a
    transfer day make of it.
    """
    run = new_run_folder(spark, "league_changes")
    if new is None:
        new = f"{run}/store"
        match_day(spark, root, store=new)
        transfer_day(spark, root, store=new)
    before, after = (read_league(spark, versions.newest(spark, folder)) for folder in (old or root, new))
    return changes.league_changes(before, after, f"{run}/changes")


def player_at_transfer(spark: SparkSession, root: str) -> DataFrame:
    return transfer_form.player_at_transfer(read_league(spark, root))


def club_network_rank(spark: SparkSession, root: str) -> DataFrame:
    return network.club_network_rank(read_league(spark, root))


def duplicate_players(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Apply the player registrations of ``root``, then list everyone who seems to be registered twice."""
    registered = workflows.register_players(read_league(spark, root), read_forms(spark, root), new_run_folder(spark, "duplicate_players"), as_of=as_of)
    return duplicates.duplicate_players(registered.league.player)


def infer_positions(spark: SparkSession, root: str) -> DataFrame:
    """Predict missing and unusual positions; the player table with them filled in lands in a fresh folder."""
    return positions.infer_positions(read_league(spark, root), new_run_folder(spark, "infer_positions"))
