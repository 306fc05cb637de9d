"""Dense, gap-free numbering of rows in a column's order, without a global sort in one task.

A window ``row_number()`` with no partition runs on a single task.  Instead
the rows are range-partitioned on the order column and sorted inside each
partition; each row's position in its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits), and the
partition sizes, one small row per partition, give every partition its
offset.  The staged rows are checkpointed so both passes see the same
numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = 33


def number_rows(df: DataFrame, order_col: str, out_col: str = "k", partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... following ascending unique ``order_col``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = (
        df.repartitionByRange(n, F.col(order_col))
        .sortWithinPartitions(order_col)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_tag"), _LOW_BITS)
    pos = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))
    sizes = staged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        staged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out_col, F.col("_offset") + pos + F.lit(1))
        .drop("_part", "_offset", "_row_tag")
    )


def number_within(
    df: DataFrame, keys: list[str], order: list[str], out_col: str = "seq", partitions: int | None = None
) -> DataFrame:
    """Add ``out_col`` = 1, 2, ... within each ``keys`` group, following ascending ``order`` (unique per group).

    The same idea as ``number_rows``, per group: rows are range-partitioned
    on keys then order, so one group may span several partitions but stays
    sorted across them.  Offsets come from per-(partition, group) counts,
    whose window per group has at most one row per partition.  A group
    holding a large share of all rows is therefore numbered by many tasks.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    staged = (
        df.repartitionByRange(n, *[F.col(c) for c in cols])
        .sortWithinPartitions(*cols)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .checkpoint(eager=True)
        .withColumn("_part", F.shiftright(F.col("_row_tag"), _LOW_BITS))
        .withColumn("_pos", F.col("_row_tag").bitwiseAND(F.lit((1 << _LOW_BITS) - 1)))
    )
    runs = staged.groupBy("_part", *keys).agg(F.min("_pos").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(
        F.col("_part").alias("_o_part"), *[F.col(k).alias(f"_o_{k}") for k in keys], "_first", "_offset"
    )
    # NULL keys form a group of their own, so keys match null-safely.
    match = [F.col("_part") == F.col("_o_part")] + [F.col(k).eqNullSafe(F.col(f"_o_{k}")) for k in keys]
    return (
        staged.join(offsets, match)
        .withColumn(out_col, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int"))
        .drop("_row_tag", "_part", "_pos", "_first", "_offset", "_o_part", *[f"_o_{k}" for k in keys])
    )
