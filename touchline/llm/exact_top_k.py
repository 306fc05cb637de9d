"""Exact top-k search by inner product: every query is scored against every stored vector, term at a time.

Vectors are rounded to whole numbers and turned into postings, one list of
(vector, weight) per dimension.  A block of queries scatters its weighted
postings into a dense array of scores, from which a partition step takes the
best k of the block; the blocks' results are merged per query.  Queries and
vectors meet in blocks of fixed size, so neither side has to fit in memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 1024
QUERY_BLOCK = 1024
VECTOR_BLOCK = 4096


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, weights): one row per id; vectors that are NULL or hold a NULL or non-finite component are left out."""
    values = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))
    return vectors.select(F.col(id_col).cast("long").alias("id"), values.alias("v")).where(
        "id IS NOT NULL AND v IS NOT NULL").where(good).select(
        "id", F.transform("v", lambda x: F.floor(x * SCALE).cast("long")).alias("weights"))


def _blocks(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """``rows`` with a block number, about ``size`` rows to each."""
    count = max(1, -(-rows.count() // size))
    return rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")), count


def block_scores(queries: list[np.ndarray], vectors: list[np.ndarray]) -> np.ndarray:
    """scores[v, q]: inner products, accumulated dimension by dimension over the vectors' postings."""
    width = max((len(v) for v in [*queries, *vectors]), default=0)
    query_terms, terms = np.zeros((len(queries), width), np.int64), np.zeros((len(vectors), width), np.int64)
    for table, given in ((query_terms, queries), (terms, vectors)):
        for row, values in zip(table, given):
            row[: len(values)] = values
    scores = np.zeros((len(vectors), len(queries)), dtype=np.int64)
    for term in range(width):
        posting = np.flatnonzero(terms[:, term])
        asking = np.flatnonzero(query_terms[:, term])
        if len(asking) == len(queries):
            scores[posting] += terms[posting, term, None] * query_terms[None, :, term]
        elif len(asking):
            scores[np.ix_(posting, asking)] += terms[posting, term, None] * query_terms[None, asking, term]
    return scores


def best_of_block(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Positions of the ``k`` best vectors for one query, ties to smaller ids, without the query itself."""
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        limit = np.partition(scores[others], len(others) - k)[len(others) - k]
        others = others[scores[others] >= limit]
    return others[np.lexsort((ids[others], -scores[others]))][:k]


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest inner products of each query row with all other rows.

    Components count as ``floor(1024 * x)``; shorter vectors have zeros for
    the missing ones.  Unusable vectors and rows without an id take no part.
    Of rows that repeat an id, the largest vector counts.  Ties go to the
    smaller id.  Fewer than ``k`` other rows give that many ranks.
    """
    stored = _usable(vectors, id_col, vector_col).groupBy("id").agg(F.max("weights").alias("weights"))
    asked = _usable(vectors.where(is_query), id_col, vector_col).groupBy("id").agg(F.max("weights").alias("weights"))
    asked, query_blocks = _blocks(asked, QUERY_BLOCK)
    stored, vector_blocks = _blocks(stored, VECTOR_BLOCK)
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    sides = asked.select("id", "weights", F.lit(True).alias("asks"), F.col("block").alias("q"), everywhere(vector_blocks).alias("v")).unionByName(
        stored.select("id", "weights", F.lit(False).alias("asks"), everywhere(query_blocks).alias("q"), F.col("block").alias("v")))

    def score(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["id"].to_numpy()
        weights = [np.asarray(w.values.to_numpy()) for w in table["weights"]]
        query_rows, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
        out: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * 3]
        for part in np.array_split(query_rows, -(-len(query_rows) // 64) or 1):
            scores = block_scores([weights[i] for i in part], [weights[i] for i in rows])
            for column, query in enumerate(part):
                best = best_of_block(scores[:, column], ids[rows], ids[query], k)
                out.append((np.full(len(best), ids[query]), ids[rows][best], scores[best, column]))
        query_id, vec_id, value = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query_id, "vec_id": vec_id, "score": value})

    found = sides.groupBy("q", "v").applyInArrow(score, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
