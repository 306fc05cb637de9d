"""Pick one row per key by a preference order.

A keyed ``max_by`` aggregate replaces ``ROW_NUMBER() ... = 1``: it combines
map-side before the shuffle, so a key holding a large share of the rows never
lands whole on one task, and no partition is sorted in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def desc_nulls_last(c: Column | str) -> list[Column]:
    """Preference terms for "greatest first, NULLs last"."""
    c = F.col(c) if isinstance(c, str) else c
    return [c.isNotNull(), c]


def best_per_key(
    df: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row whose ``prefer`` tuple is greatest.

    ``prefer`` must end in a unique column (an id) unless equal rows are
    interchangeable.  Returns ``keys`` plus ``columns`` (default: all others).
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    order = F.struct(*[p.alias(f"_p{i}") for i, p in enumerate(prefer)])
    best = F.max_by(F.struct(*[F.col(c) for c in columns]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns])
