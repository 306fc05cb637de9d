"""Sketches, career chains, the curated load and parameterised statements."""

import math
import os
import tempfile

import pandas as pd
import pytest

from touchline import jobs
from touchline.plans import chains, sketches
from touchline.sources import curate, statements
from touchline.sources.league import SchemaMismatch, read_league
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def lg(spark, sf001):
    return read_league(spark, sf001)


def test_salary_quantiles_rank_bounds(lg):
    got = sketches.salary_quantiles(lg).toPandas().set_index("team_id")
    c = lg.contract.select("team_id", "salary").where("salary IS NOT NULL").toPandas()
    assert set(got.index) == set(c.team_id.unique())
    for team, grp in c.groupby("team_id"):
        vals = sorted(grp.salary)
        n = len(vals)
        assert got.loc[team, "contracts"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9)):
            target, slack = math.ceil(q * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got.loc[team, col]]
            assert any(abs(r - target) <= slack for r in ranks), (team, col)


def test_distinct_players_within_five_percent(lg):
    got = sketches.distinct_players_approx(lg).toPandas().set_index("team_id")
    c = lg.contract.select("team_id", "player_id").toPandas()
    exact = c.groupby("team_id", dropna=False).player_id.nunique()
    rows = c.groupby("team_id", dropna=False).size()
    for team, n in exact.items():
        est = got.loc[team, "players_approx"]
        assert got.loc[team, "contracts"] == rows[team]
        assert est == n if n < 20 else abs(est - n) <= 0.05 * n


def _union_find_chains(transfer: pd.DataFrame, contract: pd.DataFrame):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = transfer.dropna(subset=["old_contract_id", "new_contract_id"])
    for a, b in zip(links.old_contract_id, links.new_contract_id):
        ra, rb = find(int(a)), find(int(b))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    owner = dict(zip(contract.contract_id, contract.player_id))
    out = {}
    for node in list(parent):
        root = find(node)
        members = out.setdefault(root, {"nodes": set(), "players": set(), "transfers": 0, "fee": 0.0})
        members["nodes"].add(node)
        if node in owner and not pd.isna(owner[node]):
            members["players"].add(owner[node])
    for a, fee in zip(links.old_contract_id, links.fee):
        root = find(int(a))
        out[root]["transfers"] += 1
        out[root]["fee"] += 0.0 if pd.isna(fee) else float(fee)
    return {min(v["nodes"]): (len(v["nodes"]), v["transfers"], len(v["players"]), round(v["fee"], 2)) for v in out.values()}


def test_career_chains_match_union_find(lg):
    got = {r.chain_id: (r.contracts, r.transfers, r.players, round(float(r.total_fee), 2)) for r in chains.career_chains(lg).collect()}
    want = _union_find_chains(lg.transfer.toPandas(), lg.contract.select("contract_id", "player_id").toPandas())
    assert got == want


def test_career_chains_match_reference_sql(lg, duck):
    assert_same_rows(chains.career_chains(lg), duck, chains.CAREER_CHAINS_SQL)


def test_connected_labels_long_path(spark):
    # A single path 1-2-...-40 plus a separate pair and a self loop.
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (7, 7), (500, 500)]
    labels = chains.connected_labels(spark.createDataFrame(edges, "src long, dst long"))
    got = {r.node: r.label for r in labels.collect()}
    assert all(got[i] == 1 for i in range(1, 41)) and got[101] == 100 and got[500] == 500


def test_load_league_profile_and_copy(spark, sf001, duck):
    target = os.path.join(tempfile.mkdtemp(prefix="touchline-curated-"), "league")
    profile = curate.load_league(spark, sf001, target)
    assert_same_rows(profile, duck, curate.LOAD_LEAGUE_SQL)
    copy = read_league(spark, target)
    assert copy.match_team.count() == read_league(spark, sf001).match_team.count()
    assert os.path.isdir(os.path.join(target, "performance.parquet", "season=2024"))


def test_load_league_rejects_mistyped_column(spark):
    root = tempfile.mkdtemp(prefix="touchline-bad-")
    spark.createDataFrame([("1", "x")], "team_id string, username string").write.parquet(os.path.join(root, "team_login.parquet"))
    from touchline.sources.league import check_schema

    with pytest.raises(SchemaMismatch):
        check_schema(spark, root, "team_login")


def test_parameterized_statement(spark, lg, duck):
    assert_same_rows(statements.active_squads(spark, lg), duck, statements.ACTIVE_SQUADS_SQL)


def test_parameters_are_values_not_text(spark, lg):
    # A value that would break a spliced statement is just an unmatched position here.
    df = statements.active_squads(spark, lg, position="x' OR '1'='1")
    assert df.count() == 0


def test_dashboard_views_equal_direct_reports(spark, sf001):
    manifest = {r.view: r for r in jobs.dashboard_refresh(spark, sf001).collect()}
    assert set(manifest) == {"squad_overview", "expiring_contracts", "team_ratings"}
    direct = jobs.squad_overview(spark, sf001)
    published = spark.read.parquet(manifest["squad_overview"].path)
    assert published.exceptAll(direct).count() == 0 and direct.exceptAll(published).count() == 0


def test_curated_copy_prunes_seasons(spark, sf001):
    import contextlib
    import io

    from touchline.plans import teams

    target = os.path.join(tempfile.mkdtemp(prefix="touchline-curated-"), "league")
    curate.load_league(spark, sf001, target).collect()
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        teams.team_season_record(read_league(spark, target)).explain(mode="formatted")
    plan = buf.getvalue()
    assert "PartitionFilters: [isnotnull(season" in plan and "(season" in plan and "= 2024)" in plan
