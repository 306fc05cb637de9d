"""Find the hashed keys that occur in more than one place of a corpus, with one compact shuffle.

Every task packs its (key, owner) pairs into one binary row per bucket of
keys, so the shuffle moves a few large rows instead of one row per word.  A
fixed-size table of key frequencies, summed over the whole corpus, tells which
keys are so common that one bucket could not hold them; those are spread over
several buckets by owner and count as shared without a look at the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CELL_BITS = 20
PARTS = 16
# Postings of one key that a bucket takes before the key is spread.
KEY_LIMIT = 1 << 17
# Postings that a bucket holds on average, at most.
BUCKET_LIMIT = 1 << 20


class Frequencies(NamedTuple):
    """Per cell of the key space (the top 20 bits of a hash): a logarithmic level and a spread; and the number of all keys."""

    level: np.ndarray
    spread: np.ndarray
    total: int

    def cells(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - CELL_BITS)).astype(np.int64)


COUNTS = "part int, counts binary"


def count_rows(totals: np.ndarray) -> pa.RecordBatch:
    """One task's counts as ``PARTS`` rows."""
    pieces = totals.astype(np.uint32).reshape(PARTS, -1)
    return pa.record_batch({"part": pa.array(range(PARTS), pa.int32()), "counts": [_planes(p) for p in pieces]})


def frequencies(counts: DataFrame) -> Frequencies:
    """Sum the tasks' count rows; the result always has 2**20 cells, whatever the corpus size."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                values = _from_planes(counts.as_buffer(), np.uint32).astype(np.int64)
                sums[part] = sums[part] + values if part in sums else values
        for part, values in sums.items():
            yield pa.record_batch({"part": pa.array([part], pa.int32()), "counts": [values.tobytes()]})

    total = np.zeros((PARTS, (1 << CELL_BITS) // PARTS), dtype=np.int64)
    for row in counts.repartition(PARTS, "part").mapInArrow(add, COUNTS).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    cells = total.reshape(-1)
    usual = 2 * int(cells.mean())
    return Frequencies(
        np.minimum(4 * np.log2(cells + 1), 255).astype(np.uint8),
        np.minimum(1 + np.maximum(cells - usual, 0) // KEY_LIMIT, 60_000).astype(np.uint16),
        int(cells.sum()),
    )


PACKED = "bucket int, keys binary, owners binary, spots binary"


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second ones, and so on: ids and word indexes compress far better so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _from_planes(data: bytes, kind: type[np.generic]) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def pack(keys: np.ndarray, owners: np.ndarray, spots: np.ndarray, spread: np.ndarray, buckets: int,
         kind: type[np.unsignedinteger] = np.uint32) -> pa.RecordBatch:
    """Pack postings into one row per bucket.

    A bucket and 32 bits stand for a key; two keys that agree in both count as
    one, so callers treat what is found as candidates.  With ``kind`` uint64,
    different keys stay different.  Keys with ``spread`` above 1 go to extra
    buckets by owner.
    """
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    wide = np.flatnonzero(spread > 1)
    bucket[wide] += buckets * (1 + (owners[wide].astype(np.uint64) % spread[wide].astype(np.uint64)).astype(np.int64))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)] if len(bucket) else np.zeros(1, int)
    columns = [np.ascontiguousarray(x[order]) for x in ((keys // np.uint64(buckets)).astype(kind), owners, spots)]
    return pa.record_batch(
        [pa.array(bucket[cuts[:-1]], pa.int32())] + [pa.array([_planes(c[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for c in columns],
        names=["bucket", "keys", "owners", "spots"],
    )


def unpack(table: pa.Table, kind: type[np.unsignedinteger] = np.uint32,
           spot: type[np.signedinteger] = np.int32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, owner, spot) arrays of the rows of one bucket, packed with the same ``kind`` and spots of type ``spot``."""
    kinds = ("keys", kind), ("owners", np.int64), ("spots", spot)
    return tuple(np.concatenate([np.zeros(0, t), *[_from_planes(x, t) for x in table[c].to_pylist()]]) for c, t in kinds)


def shared(packed: DataFrame, buckets: int) -> DataFrame:
    """(key, owner, spot) of every posting whose key has a second one; all postings of spread keys count as such."""

    def find(table: pa.Table) -> pa.Table:
        keys, owners, spots = unpack(table)
        bucket = table["bucket"][0].as_py()
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        same = keys[1:] == keys[:-1]
        twice = np.full(len(keys), bucket >= buckets)
        twice[1:] |= same
        twice[:-1] |= same
        kept = order[twice]
        names = (np.int64(bucket % buckets) << np.int64(32)) + keys[twice].astype(np.int64)
        return pa.table({"key": names, "owner": owners[kept], "spot": spots[kept]})

    return packed.groupBy("bucket").applyInArrow(find, "key long, owner long, spot int")


def bucket_count(df: DataFrame, postings: int) -> int:
    """A few buckets for every shuffle partition of the session, and more if so many postings need them."""
    return max(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-postings // BUCKET_LIMIT))
