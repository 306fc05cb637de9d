"""Workflows: per-request outcomes against reference SQL run by DuckDB."""

import pytest

from touchline import jobs
from touchline.plans import workflows
from tests.compare import assert_same_rows

CASES = [
    ("register_players", workflows.REGISTER_PLAYERS_SQL),
    ("register_teams", workflows.REGISTER_TEAMS_SQL),
    ("record_matches", workflows.RECORD_MATCHES_SQL),
    ("place_offers", workflows.PLACE_OFFERS_SQL),
    ("accept_offers", workflows.ACCEPT_OFFERS_SQL),
    ("remove_players", workflows.REMOVE_PLAYERS_SQL),
    ("remove_teams", workflows.REMOVE_TEAMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, sf001, name, sql):
    assert assert_same_rows(getattr(jobs, name)(spark, sf001), duck, sql) > 0


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), duck_odd, sql)
