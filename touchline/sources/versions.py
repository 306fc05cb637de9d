"""Published leagues: a folder whose readers see the latest complete version, never a mix of two.

A version is a folder of all ten tables that nothing changes once it is
written.  It becomes visible when its one row is committed to the log
``versions``, in a single file.  A run that stops earlier leaves a folder that
no row names, so readers stay with the version before it and a rerun simply
publishes again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import schemas
from touchline.sources.league import League, read_league
from touchline.sources.sinks import write_league

_LOG = "published_at timestamp, folder string"


def _log(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_LOG).parquet(f"{store.rstrip('/')}/versions")


def newest(spark: SparkSession, folder: str) -> str:
    """The tables' folder of the latest version published in ``folder``; ``folder`` itself if it is no store of versions."""
    try:
        row = _log(spark, folder).agg(F.max_by("folder", F.struct("published_at", "folder")).alias("folder")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return folder
    return row["folder"] or folder


def publish(lg: League, written: tuple[str, ...], folder: str, store: str) -> League:
    """Complete ``folder``, which already holds the tables ``written``, and make it the newest version of ``store``."""
    spark = lg.team.sparkSession
    write_league(lg, folder, tuple(t for t in schemas.LEAGUE_TABLES if t not in written))
    row = spark.createDataFrame([(dt.datetime.now(), folder)], _LOG)
    row.coalesce(1).write.mode("append").parquet(f"{store.rstrip('/')}/versions")
    return read_league(spark, folder)
