"""The start-up refresh: squad overview, expiring contracts and team ratings from one snapshot.

The five source tables are first copied into the run folder, so all three
views are computed from the same rows even if the sources change meanwhile.
The views are then written next to the snapshot and published together by a
manifest written last: a reader that finds the manifest finds all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.plans import players, teams
from touchline.sources.league import League, table_scan
from touchline.sources.sinks import write_league, write_table

SNAPSHOT_TABLES = ("player", "contract", "team", "performance", "match_team")


def dashboard_refresh(spark: SparkSession, lg: League, folder: str, as_of=None) -> DataFrame:
    """Build and publish the three start-up views; returns the manifest (view, rows, path)."""
    write_league(lg, f"{folder}/snapshot", SNAPSHOT_TABLES)
    snap = lg.replace(**{t: table_scan(spark, f"{folder}/snapshot", t) for t in SNAPSHOT_TABLES})
    views = {
        "squad_overview": players.squad_overview(snap, as_of),
        "expiring_contracts": players.expiring_contracts(snap, as_of),
        "team_ratings": teams.team_ratings(snap),
    }
    manifest = []
    for name, view in views.items():
        path = f"{folder}/views/{name}"
        write_table(view, path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    out = spark.createDataFrame(manifest, "view STRING, rows BIGINT, path STRING")
    write_table(out.coalesce(1), f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest").select("view", "rows", "path").orderBy(F.col("view"))
