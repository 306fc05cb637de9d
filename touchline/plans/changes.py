"""What changed between two versions of the league, so that later jobs needn't read everything again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.sources import schemas
from touchline.sources.league import League
from touchline.sources.sinks import write_table

# A player has one row per season; every other table's key is its first column.
_LONGER_KEYS = {"performance": ("player_id", "season")}


def key_of(table: str) -> tuple[str, ...]:
    return _LONGER_KEYS.get(table, (schemas.LEAGUE_TABLES[table].fieldNames()[0],))


def _same(left: DataFrame, right: DataFrame, columns: tuple[str, ...]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def compare_tables(old: DataFrame, new: DataFrame, keys: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Each key's change with its rows before and after, and each different row with how often it stood in both versions.

    Equal rows are counted before anything else, so a key with many copies
    comes down to one row, and the order of rows plays no part.
    """
    columns = old.columns
    sides = old.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        new.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    rows = sides.groupBy(*columns).agg(F.sum("_before").alias("rows_before"), F.sum("_after").alias("rows_after"))
    per_key = rows.groupBy(*keys).agg(F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after"),
                                      F.bool_or(F.col("rows_before") != F.col("rows_after")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").when(
        F.col("differs"), "changed").otherwise("unchanged")
    return per_key.select(*keys, change.alias("change"), "rows_before", "rows_after"), rows


def league_changes(old: League, new: League, folder: str) -> DataFrame:
    """Write the changed keys' rows of every table to ``folder``/<table>, and count keys and rows per table and kind of change.

    A written row says how often it stood in the old version and how often it
    stands in the new one; ``apply_changes`` turns the old table into the new
    one with them.
    """
    spark, reports = old.team.sparkSession, []
    for table in schemas.LEAGUE_TABLES:
        keys = key_of(table)
        per_key, rows = compare_tables(getattr(old, table), getattr(new, table), keys)
        write_table(per_key, f"{folder}/keys/{table}")
        per_key = spark.read.parquet(f"{folder}/keys/{table}")
        moved = per_key.where("change <> 'unchanged'").select(*keys)
        write_table(rows.join(moved, _same(rows, moved, keys), "left_semi"), f"{folder}/{table}")
        reports.append(per_key.groupBy(F.lit(table).alias("table"), "change").agg(
            F.count("*").alias("keys"), F.sum("rows_before").alias("rows_before"), F.sum("rows_after").alias("rows_after")))
    return reduce(DataFrame.unionByName, reports)


def apply_changes(old: DataFrame, changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The new version of a table from the old one and the rows written by ``league_changes``."""
    touched = changes.select(*keys).distinct()
    new = changes.where("rows_after > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("rows_after")))).select(*old.columns)
    return old.join(touched, _same(old, touched, keys), "left_anti").unionByName(new)
