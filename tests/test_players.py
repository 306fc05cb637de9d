"""Player reports against reference SQL run by DuckDB on the same tables."""

import pytest

from touchline import jobs
from touchline.plans import players
from tests.compare import assert_same_rows

CASES = [
    ("contract_renewals", players.CONTRACT_RENEWALS_SQL),
    ("season_on_season", players.SEASON_ON_SEASON_SQL),
    ("squad_overview", players.SQUAD_OVERVIEW_SQL),
    ("expiring_contracts", players.EXPIRING_CONTRACTS_SQL),
    ("expiring_soon", players.EXPIRING_SOON_SQL),
    ("bid_inputs", players.BID_INPUTS_SQL),
    ("player_rates", players.PLAYER_RATES_SQL),
    ("estimate_bid", players.ESTIMATE_BID_SQL),
    ("estimate_bid_corrected", players.ESTIMATE_BID_CORRECTED_SQL),
    ("player_career_totals", players.PLAYER_CAREER_TOTALS_SQL),
    ("player_latest_season", players.PLAYER_LATEST_SEASON_SQL),
    ("player_current_team", players.PLAYER_CURRENT_TEAM_SQL),
    ("bid_candidates", players.BID_CANDIDATES_SQL),
    ("team_roster", players.TEAM_ROSTER_SQL),
    ("top_scorers", players.TOP_SCORERS_SQL),
    ("season_totals", players.SEASON_TOTALS_SQL),
    ("contract_history", players.CONTRACT_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert assert_same_rows(df, duck, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd, name, sql):
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_odd, sql)
