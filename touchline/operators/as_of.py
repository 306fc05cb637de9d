"""The latest fact known at each point in time, found in one pass over both tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_as_of(questions: DataFrame, facts: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """(key, at, value) for every distinct ``(key, at)`` of ``questions``: the value of the latest fact at or before it, else NULL.

    ``facts`` holds one non-null value per key and point in time.  Facts and
    questions are merged in order of time and the last value is carried
    forward, so no fact meets every question of its key.  A key has at most
    two rows per point in time, however many rows its tables hold: with days
    or seasons as points, the calendar bounds what one task sorts.
    """
    asked = questions.select(key, at).where(F.col(key).isNotNull() & F.col(at).isNotNull()).distinct()
    merged = facts.select(key, at, value, F.lit(False).alias("_asks")).unionByName(
        asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(at, "_asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("_asks").drop("_asks")
