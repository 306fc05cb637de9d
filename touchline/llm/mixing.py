"""Mix sources to target weights by hash thresholds, without sorting or sampling documents.

Every document has a fixed 60-bit hash.  A source that is to give a fraction
of its words gives the documents below a hash threshold, so a smaller budget
always takes a subset of a larger one.  The threshold comes from histograms:
words summed by source and hash bucket show the bucket that the budget ends
in, and only that bucket is summed again at a finer grain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.staging import keep

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, LEVEL_BITS = 60, 12


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources by code point, NULL last, take the weights in turn.  Together the
    targets make ``share`` times all sizes; a target stops at ``most`` times
    its source, and the rest is shared again among the others by weight.
    """
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = totals.withColumn("turn", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    ranked = ranked.withColumn("weight", F.element_at(table, F.pmod("turn", F.lit(len(weights))) + 1)).withColumn(
        "cap", F.col("source_size") * float(most))
    # Sources reach their cap in the order of cap / weight; the first that does not sets the level for all after it.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "turn")
    capped = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    everyone = Window.partitionBy(F.lit(1))
    level = (F.sum("source_size").over(everyone) * float(share) - capped) / open_weight
    ranked = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("cap") > F.col("level") * F.col("weight"), F.col("level"))).over(everyone)
    target = F.least("cap", F.coalesce(common, F.lit(float("inf"))) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    """The hash's leading bits after ``level`` refinements."""
    return F.shiftright("hash", HASH_BITS - LEVEL_BITS * (level + 1))


def _thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, copies, below): take every document ``copies`` times, and once more where its hash is less than ``below``."""
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.select("source", copies.alias("copies"),
                           (F.col("target") - copies * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("prefix"))
    for level in range(HASH_BITS // LEVEL_BITS):
        inside = sizes.join(state, sizes["source"].eqNullSafe(state["source"])).drop(state["source"])
        if level:
            inside = inside.where(_bucket(level - 1) == F.col("prefix"))
        sums = inside.groupBy("source", _bucket(level).alias("bucket")).agg(
            F.sum("size").alias("words"), F.count("*").alias("documents"), F.first("copies").alias("copies"), F.first("budget").alias("budget"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
        # The bucket that the budget ends in: the last one that starts within it.
        ends = sums.withColumn("before", before).where("before <= budget").groupBy("source").agg(
            F.max_by(F.struct("copies", (F.col("budget") - F.col("before")).alias("budget"), F.col("bucket").alias("prefix"), "words", "documents"),
                     "bucket").alias("s"))
        # Written, so that the planner sees how small the table is.
        state = keep(ends.select("source", "s.*"), "mix-budgets")
        if level + 1 == HASH_BITS // LEVEL_BITS or state.where("documents > 1").isEmpty():
            break
        state = state.select("source", "copies", "budget", "prefix")
    # The last document goes in when that brings the source nearer to its target.
    edge = F.col("prefix") + F.when(F.col("budget") * 2 >= F.col("words"), 1).otherwise(0)
    return state.select("source", "copies", F.shiftleft(edge, HASH_BITS - LEVEL_BITS * (level + 1)).alias("below"))


def _hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.col(id_col).cast("string"), F.lit("mix")), 64 - HASH_BITS)


def _plan(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """What the mix takes of each source: (plan_source, source_size, target, copies, below)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = keep(source_targets(totals, weights, share, most), "mix-targets")
    cuts = _thresholds(sizes, targets).withColumnRenamed("source", "cut_source")
    return keep(targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("plan_source"), "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"),
        # Where whole copies make up the target, no document is taken once more, not even an empty one.
        F.when(F.col("target") > F.col("copies") * F.col("source_size"), F.col("below")).otherwise(0).alias("below")), "mix-plan")


def _sizes(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0))
    return keep(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.cast("long").alias("size"),
                            _hash(id_col).alias("hash")), "document-sizes")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc_id, size, source_size, target, taken): how many words of each document the mix takes, repeats counted.

    ``size`` is the number of words (NULL text: 0).  A NULL source is a
    source of its own.  Rows with equal ids are taken or left together.  The
    same table always gives the same mix, in whatever order it is stored.
    """
    sizes = _sizes(docs, id_col, text_col, source_col)
    plan = _plan(sizes, weights, share, most)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times(F.col("hash"))).alias("taken"))


def _times(hash_value: Column) -> Column:
    return F.col("copies") + (hash_value < F.col("below")).cast("long")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes them."""
    plan = _plan(_sizes(docs, id_col, text_col, source_col), weights, share, most).select("plan_source", "copies", "below")
    names = [f"c{k}" for k in range(len(docs.columns))]
    source, key = (names[docs.columns.index(c)] for c in (source_col, id_col))
    taken = docs.toDF(*names).join(plan, F.col(source).eqNullSafe(F.col("plan_source"))).withColumn("times", _times(_hash(key)))
    return taken.where("times > 0").withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times")))).select(*names).toDF(*docs.columns)
