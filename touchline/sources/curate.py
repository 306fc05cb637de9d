"""Load every league table and form log with its declared schema and write a curated copy.

The reader fails before returning rows when a stored table lacks a declared
column or stores it with another type.  The copy keeps every row and value
as read; ``performance`` and ``match_team`` are partitioned by season so
season filters prune files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources import schemas
from touchline.sources.league import check_schema, table_path, table_scan
from touchline.sources.sinks import write_table


def profile(name: str, df: DataFrame) -> DataFrame:
    """rows, columns, NULL first-column values and repeated first-column values of one table."""
    key = F.col(df.columns[0])
    return df.agg(
        F.count("*").alias("rows"), F.count_if(key.isNull()).alias("null_keys"), F.countDistinct(key).alias("distinct_keys")
    ).select(
        F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("columns"), "null_keys",
        (F.col("rows") - F.col("distinct_keys") - F.col("null_keys")).alias("repeated_keys"),
    )


def load_league(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check, copy and profile the twelve tables of ``source`` into ``target``."""
    for name in schemas.ALL_TABLES:
        check_schema(spark, source, name)
    profiles = []
    for name in schemas.ALL_TABLES:
        part = ("season",) if name in schemas.SEASON_PARTITIONED else ()
        write_table(table_scan(spark, source, name), table_path(target, name), part)
        profiles.append(profile(name, table_scan(spark, target, name)))
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(name: str, key: str, ncols: int) -> str:
    return (f"SELECT '{name}' AS \"table\", COUNT(*) AS rows, CAST({ncols} AS INT) AS columns, "
            f"COUNT(*) - COUNT({key}) AS null_keys, COUNT({key}) - COUNT(DISTINCT {key}) AS repeated_keys FROM {name}")


LOAD_LEAGUE_SQL = "\nUNION ALL\n".join(
    _profile_sql(name, schema.fields[0].name, len(schema.fields)) for name, schema in schemas.ALL_TABLES.items()
)
