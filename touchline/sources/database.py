"""Read league tables from a relational database through Spark's JDBC connector.

The read is split into ``partitions`` id ranges between the table's smallest
and greatest id, found first by a query the database answers itself.  Spark's
range split covers everything below the first and above the last bound too,
and NULL ids go to the first range, so every row is read exactly once
whatever the gaps between ids.  Rows arrive with the declared types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources import schemas


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int]:
    """Smallest and greatest ``column`` value, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    lo, hi = row["lo"], row["hi"]
    return (0, 0) if lo is None else (int(lo), int(hi))


def database_source(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int = 8,
    properties: dict[str, str] | None = None,
    source_table: str | None = None,
) -> DataFrame:
    """Read league ``table`` (stored as ``source_table`` in the database) split by ranges of its id."""
    props = dict(properties or {})
    schema = schemas.ALL_TABLES[table]
    column = schema.fields[0].name
    name = source_table or table
    lo, hi = id_bounds(spark, url, name, column, props)
    df = spark.read.jdbc(url, name, column=column, lowerBound=lo, upperBound=max(hi, lo + 1),
                         numPartitions=max(1, partitions), properties=props)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def database_import(spark: SparkSession, url: str, target: str, tables: tuple[str, ...] = tuple(schemas.LEAGUE_TABLES),
                    partitions: int = 8, properties: dict[str, str] | None = None) -> dict[str, str]:
    """Copy league tables from the database into the curated store; returns the written paths."""
    from touchline.sources.league import table_path
    from touchline.sources.sinks import write_table

    written = {}
    for table in tables:
        path = table_path(target, table)
        part = ("season",) if table in schemas.SEASON_PARTITIONED else ()
        write_table(database_source(spark, url, table, partitions, properties), path, part)
        written[table] = path
    return written
