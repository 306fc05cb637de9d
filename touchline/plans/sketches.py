"""Approximate per-club statistics from mergeable sketches.

Both aggregates combine partial sketches map-side, so their cost stays one
pass over ``contract`` with a small state per club however large a club's
share of the rows is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.sources.league import League

# Quantile summaries keep rank error below 1 / QUANTILE_ACCURACY of n.
QUANTILE_ACCURACY = 10_000
# HLL sketch with 2^HLL_LG_K buckets: about 0.8% standard error, and exact
# coupon lists while a club has few distinct players.
HLL_LG_K = 14


def salary_quantiles(lg: League) -> DataFrame:
    """Approximate median and 90th percentile salary per club over all contracts with a salary."""
    return (
        lg.contract.where(F.col("salary").isNotNull())
        .groupBy("team_id")
        .agg(
            F.count("*").alias("contracts"),
            F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
        )
        .select("team_id", "contracts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def distinct_players_approx(lg: League) -> DataFrame:
    """Estimated distinct players per club, with the exact contract count."""
    return lg.contract.groupBy("team_id").agg(
        F.count("*").alias("contracts"),
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", HLL_LG_K)).alias("players_approx"),
    )
