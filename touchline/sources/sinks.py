"""Where batch jobs write: a fresh folder per run under the shared checkpoint folder.

Parquet tables cannot be updated in place, so every workflow writes its new
tables to a new folder and never touches its inputs.  The base folder is the
session's ``spark.checkpoint.dir``, which on a cluster names shared storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from touchline.sources import schemas
from touchline.sources.league import League, table_path


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder to write job outputs to."""


def shared_folder(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<shared>/touchline/<job>/<utc stamp>-<random>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/touchline/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet to a path that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_league(lg: League, root: str, tables: tuple[str, ...] | None = None) -> None:
    """Write the named tables of ``lg`` under ``root`` in the layout ``read_league`` reads."""
    for name in tables or tuple(schemas.LEAGUE_TABLES):
        part = ("season",) if name in schemas.SEASON_PARTITIONED else ()
        write_table(getattr(lg, name), table_path(root, name), part)
