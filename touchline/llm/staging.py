"""Intermediate tables that outlive a lost executor: written once to shared storage, then read back."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ids import number_rows
from touchline.sources.sinks import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the session's checkpoint folder that no earlier run used."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_folder(spark)
    return f"{base.rstrip('/')}/corpus/{name}-{uuid.uuid4().hex[:12]}"


# Bytes of rows handed to a Python worker at once.  Spark's 64 MB are held several times over by each task: as rows, as a message and as arrays.
BATCH_BYTES = 1 << 23


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python workers in batches of a few megabytes, however long the texts or sets in them are."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and return the stored rows."""
    path = new_folder(df.sparkSession, name)
    with small_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_own_ids(docs: DataFrame, id_col: str) -> tuple[DataFrame, str]:
    """``docs`` and the name of a whole-number column that tells all rows apart.

    That is ``id_col``, unless rows repeat it or lack it, or it holds no whole
    numbers; then it is a new column, which follows ``id_col`` and puts rows
    without one last.
    """
    whole = isinstance(docs.schema[id_col].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    if whole and docs.groupBy(F.col(id_col).alias("id")).count().where("count > 1 OR id IS NULL").isEmpty():
        return docs, id_col
    name = "row"
    while name in docs.columns:
        name += "_"
    place = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("read"))
    numbered = number_rows(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), place.alias("place")), "place", "number")
    return numbered.select("doc.*", F.col("number").alias(name)), name
