"""Club, market and data-quality reports against reference SQL run by DuckDB."""

import pytest

from touchline import jobs
from touchline.plans import market, quality, squads, teams
from tests.compare import assert_same_rows

CASES = [
    ("match_day_squads", squads.MATCH_DAY_SQUADS_SQL),
    ("offer_squad_fit", squads.OFFER_SQUAD_FIT_SQL),
    ("player_season_clubs", squads.PLAYER_SEASON_CLUBS_SQL),
    ("transfer_market_by_season", teams.TRANSFER_MARKET_BY_SEASON_SQL),
    ("fixture_rest_days", teams.FIXTURE_REST_DAYS_SQL),
    ("squad_market_value", market.SQUAD_MARKET_VALUE_SQL),
    ("team_record", teams.TEAM_RECORD_SQL),
    ("team_record_corrected", teams.TEAM_RECORD_CORRECTED_SQL),
    ("team_season_record", teams.TEAM_SEASON_RECORD_SQL),
    ("team_season_record_corrected", teams.TEAM_SEASON_RECORD_CORRECTED_SQL),
    ("team_ratings", teams.TEAM_RATINGS_SQL),
    ("team_ratings_corrected", teams.TEAM_RATINGS_CORRECTED_SQL),
    ("home_record", teams.HOME_RECORD_SQL),
    ("team_analysis", teams.TEAM_ANALYSIS_SQL),
    ("win_pct_labels", teams.WIN_PCT_LABELS_SQL),
    ("offer_team_win_rate", teams.OFFER_TEAM_WIN_RATE_SQL),
    ("offer_team_win_rate_corrected", teams.OFFER_TEAM_WIN_RATE_CORRECTED_SQL),
    ("season_ranking", teams.SEASON_RANKING_SQL),
    ("head_to_head", teams.HEAD_TO_HEAD_SQL),
    ("recent_form", teams.RECENT_FORM_SQL),
    ("team_wage_bill", teams.TEAM_WAGE_BILL_SQL),
    ("team_transfer_balance", teams.TEAM_TRANSFER_BALANCE_SQL),
    ("squad_age_profile", teams.SQUAD_AGE_PROFILE_SQL),
    ("upcoming_matches", teams.UPCOMING_MATCHES_SQL),
    ("match_rosters", teams.MATCH_ROSTERS_SQL),
    ("pending_offers", market.PENDING_OFFERS_SQL),
    ("player_offers", market.PLAYER_OFFERS_SQL),
    ("unmatched_offers", market.UNMATCHED_OFFERS_SQL),
    ("offer_team_squad", market.OFFER_TEAM_SQUAD_SQL),
    ("offer_review", market.OFFER_REVIEW_SQL),
    ("transfer_history", market.TRANSFER_HISTORY_SQL),
    ("player_market_profile", market.PLAYER_MARKET_PROFILE_SQL),
    ("resolve_accounts", market.RESOLVE_ACCOUNTS_SQL),
    ("integrity_report", quality.INTEGRITY_REPORT_SQL),
    ("result_mismatches", quality.RESULT_MISMATCHES_SQL),
    ("overlapping_contracts", quality.OVERLAPPING_CONTRACTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, duck, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_odd, sql)
