"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are shipped to every task.
BROADCAST_ROW_LIMIT = 200_000


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when a bounded count proves it small; else leave the join to the planner.

    The check reads at most ``max_rows + 1`` rows.  Above the limit the join
    falls back to a shuffle (sort-merge) join, which AQE may still convert.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df``, to be joined by a shuffle whatever its estimated size.

    For tables that grow with the league.  Spark takes exploded or well
    compressed rows for much smaller than they are, and would gather them on
    the driver to broadcast them.
    """
    return df.hint("merge")


def fan_out_buckets(spark, keys: int | None, most: int = 64) -> int:
    """Buckets to spread each key of a fan-out join over, so the join has about twice as many tasks as slots.

    With ``keys`` distinct join keys (None when there are too many to count
    cheaply) and the session's parallelism, one bucket suffices once keys
    outnumber slots.
    """
    if not keys:
        return 1
    slots = spark.sparkContext.defaultParallelism
    return max(1, min(most, -(-2 * slots // keys)))
