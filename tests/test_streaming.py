"""Streaming jobs: arrival in several files, restarts, replayed batches, and the batch result at the end."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from touchline import jobs
from touchline.plans import validation, workflows
from touchline.sources.league import read_league


def _spill(table_file, folder, order_col, parts):
    """Write the rows of ``table_file`` into ``folder`` as ``parts`` files in ``order_col`` order, as arriving uploads."""
    table = pq.read_table(table_file)
    keys = [(order_col, "ascending")] + ([("request_id", "ascending")] if order_col != "request_id" and "request_id" in table.column_names else [])
    table = table.sort_by(keys)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        names.append(path)
    return names


@pytest.fixture()
def run_root():
    return tempfile.mkdtemp(prefix="touchline-stream-")


def test_lines_of_players_without_statistics_are_found_without_sorting_all_lines(spark):
    """One player may have a large share of all lines, which a sort would hold in one task."""
    line = "request_id long, player_id long, " + ", ".join(f"{c} int" for c in validation.LINE_COUNTERS) + ", reject_reason string"
    checked = spark.createDataFrame([(k, 7 if k < 90 else k, *[1] * 6, None) for k in range(100)], line)
    performance = spark.createDataFrame([(k, 2024) for k in (7, *range(90, 98))], "player_id long, season int")
    _, rejected = workflows.stat_line_deltas(checked, performance)
    assert sorted((r.request_id, r.reject_reason) for r in rejected.collect()) == [(98, "no_performance"), (99, "no_performance")]
    joins = [x for x in rejected._jdf.queryExecution().sparkPlan().toString().splitlines() if "LeftSemi" in x]
    assert len(joins) == 1 and "ShuffledHashJoin" in joins[0]


def test_streams_read_folder_tables_and_publish_again(spark, sf0001, run_root):
    """Tables of several part files count in full, and a second run on the same folder publishes what has arrived since."""
    league = os.path.join(run_root, "league")
    os.makedirs(league)
    for name in os.listdir(sf0001):
        os.symlink(os.path.join(sf0001, name), os.path.join(league, name))
    lines = os.path.join(league, "stat_line.parquet")
    os.unlink(lines)
    os.makedirs(lines)
    late = os.path.join(run_root, "late")
    os.makedirs(late)
    names = _spill(os.path.join(sf0001, "stat_line.parquet"), late, "request_id", 3)
    for name in names[:2]:
        os.rename(name, os.path.join(lines, os.path.basename(name)))
    job = os.path.join(run_root, "job")
    first = jobs.stat_line_stream(spark, league, job)
    played = lambda df: df.selectExpr("sum(matches_played)").first()[0]
    assert played(first) > played(read_league(spark, league).performance)
    os.rename(names[2], os.path.join(lines, os.path.basename(names[2])))
    second = jobs.stat_line_stream(spark, league, job)
    whole = jobs.apply_stat_lines(spark, sf0001)
    assert second.exceptAll(whole).count() == 0 and whole.exceptAll(second).count() == 0
