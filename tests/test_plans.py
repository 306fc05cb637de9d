"""Physical plans of the reports: no nested-loop or cartesian joins, no Python UDFs, pruned scans."""

import contextlib
import io

import pytest

from touchline import jobs

REPORTS = [
    "squad_overview", "expiring_contracts", "expiring_soon", "bid_inputs", "player_rates", "estimate_bid",
    "player_career_totals", "player_latest_season", "player_current_team", "bid_candidates", "team_roster", "top_scorers",
    "season_totals", "contract_history", "team_record", "team_season_record", "team_ratings", "home_record",
    "team_analysis", "win_pct_labels", "offer_team_win_rate", "season_ranking", "head_to_head", "recent_form",
    "team_wage_bill", "team_transfer_balance", "squad_age_profile", "upcoming_matches", "match_rosters",
    "pending_offers", "player_offers", "unmatched_offers", "offer_team_squad", "offer_review", "transfer_history",
    "player_market_profile", "resolve_accounts", "integrity_report", "result_mismatches", "overlapping_contracts",
    "validate_players", "validate_teams", "validate_matches", "validate_stat_lines", "validate_offers",
    "check_request_ids", "salary_quantiles", "distinct_players_approx", "parameterized_query", "contract_renewals",
    "season_on_season", "squad_market_value", "transfer_market_by_season", "fixture_rest_days",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_slow_paths(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} uses {bad}"
    assert "ReadSchema" in plan


def test_season_filter_reaches_the_scan(spark, sf001):
    plan = _plan(jobs.team_season_record(spark, sf001))
    assert "EqualTo(season,2024)" in plan


def test_offers_are_not_shuffled_for_club_lookups(spark, sf001):
    plan = _plan(jobs.offer_team_win_rate(spark, sf001))
    # The only shuffle is the per-club match aggregate; offers meet clubs through broadcasts.
    tree = plan.split("\n\n")[0]
    assert tree.count("+- Exchange") + tree.count("+- BroadcastExchange") == 3
    assert tree.count("+- Exchange (") == 1 and "BroadcastHashJoin" in tree


@pytest.mark.parametrize("name", ["squad_overview", "player_current_team", "bid_inputs", "transfer_history"])
def test_latest_per_key_combines_before_the_shuffle(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "partial_max_by" in plan


def test_stat_line_sums_combine_before_the_shuffle(spark, sf001):
    from touchline.plans import validation, workflows
    from touchline.sources.league import read_league, read_stat_lines

    checked = validation.validate_stat_lines(read_stat_lines(spark, sf001)).checkpoint()
    deltas, rejected = workflows.stat_line_deltas(checked, read_league(spark, sf001).performance)
    plan = _plan(deltas)
    assert "partial_count" in plan and "partial_sum" in plan
    # The patterns that validate a line run once, before the lines are stored.
    assert "RLIKE" not in (plan + _plan(rejected)).upper() and "regexp" not in plan + _plan(rejected)


def test_stat_lines_are_validated_once(spark, sf001, scratch, monkeypatch):
    from touchline.plans import validation, workflows
    from touchline.sources.league import read_league, read_stat_lines

    calls, check = [], validation.validate_stat_lines
    monkeypatch.setattr(validation, "validate_stat_lines", lambda lines: calls.append(1) or check(lines))
    workflows.apply_stat_lines(read_league(spark, sf001), read_stat_lines(spark, sf001), scratch + "/run")
    assert len(calls) == 1


def test_recent_form_limits_each_club_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.recent_form(spark, sf001))
    assert plan.count("WindowGroupLimit") >= 2
