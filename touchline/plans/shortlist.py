"""Replacements for players whose contracts end: the nearest playing profiles among those a club can bid for.

Comparing every player with every other grows with the square of the league,
so profiles are dealt to the boxes of a tree that halves the widest side of a
sample again and again.  A player is compared with the own box first.  The
distance to the last replacement found there bounds the search: only boxes
that reach closer are visited after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.plans.players import bid_candidates, bid_inputs, expiring_soon
from touchline.sources.league import League

RATES = ("goals", "assists", "saves", "tackles")
REPLACEMENTS = 5
# Profiles that the tree is built from, at most, and how many of them a box holds.
SAMPLE = 200_000
BOX = 32


class Boxes(NamedTuple):
    """One position's boxes: their lower and upper corners, which share their sides and together cover all profiles."""

    low: np.ndarray
    high: np.ndarray

    def of(self, points: np.ndarray) -> np.ndarray:
        """The box of each point; sides belong to the box above."""
        found = np.zeros(len(points), np.int64)
        for start in range(0, len(points), 1024):
            part = points[start : start + 1024, None]
            found[start : start + 1024] = ((part >= self.low) & (part < self.high)).all(2).argmax(1)
        return found

    def within(self, point: np.ndarray, reach: float) -> np.ndarray:
        """The boxes that come closer than ``reach``, which may be infinite, or touch that distance."""
        gap = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        return np.flatnonzero((gap**2).sum(1) <= reach**2 * (1 + 1e-12))


def build_boxes(points: np.ndarray, size: int = BOX) -> Boxes:
    """Halve the points at the median of their widest side until at most ``size`` are left or all are equal."""
    done, todo = [], [(points, np.full(len(RATES), -np.inf), np.full(len(RATES), np.inf))]
    while todo:
        some, low, high = todo.pop()
        side = int(np.ptp(some, axis=0).argmax()) if len(some) else 0
        cut = np.median(some[:, side]) if len(some) > size else np.nan
        if len(some) > size and cut <= some[:, side].min():
            # Half of the points or more share the least value; the next one starts the upper box.
            above = some[some[:, side] > cut, side]
            cut = above.min() if len(above) else np.nan
        if np.isnan(cut):
            done.append((low, high))
            continue
        upper, lower = low.copy(), high.copy()
        upper[side] = lower[side] = cut
        todo += [(some[some[:, side] < cut], low, lower), (some[some[:, side] >= cut], upper, high)]
    return Boxes(*(np.array(x) for x in zip(*done)))


def _profiles(lg: League, as_of) -> DataFrame:
    """(player_id, position, four rates per match, each divided by its standard deviation over all profiles)."""
    rows = bid_inputs(lg, as_of).where("matches_played > 0").select(
        "player_id", *[(F.col(c) / F.col("matches_played")).alias(c) for c in RATES])
    spread = rows.agg(*[F.stddev_pop(c) for c in RATES]).first()
    scaled = [(F.col(c) / s if s else F.lit(0.0)).alias(c) for c, s in zip(RATES, spread)]
    return rows.select("player_id", *scaled).join(lg.player.where("position IS NOT NULL").select("player_id", "position"), "player_id")


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([table[c].to_numpy() for c in RATES]).reshape(-1, len(RATES))


def _nearest(left: pa.Table, right: pa.Table) -> pa.Table:
    """The replacements nearest to each player of ``left`` among ``right``, in one box."""
    out = []
    ids, points = right["player_id"].to_numpy(), _matrix(right)
    for player, at in zip(left["player_id"].to_pylist(), _matrix(left)) if len(ids) else ():
        distance = np.sqrt(((points - at) ** 2).sum(1))
        distance[ids == player] = np.inf
        best = np.argpartition(distance, min(REPLACEMENTS, len(ids)) - 1)[:REPLACEMENTS]
        out += [(player, int(ids[k]), float(distance[k])) for k in best if np.isfinite(distance[k])]
    columns = list(zip(*out)) or [(), (), ()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["player_id", "candidate_id", "distance"])


def replacement_shortlist(lg: League, as_of=None) -> DataFrame:
    """For each player whose contract is about to end, the five nearest candidates of the same position, with their bids.

    Profiles are goals, assists, saves and tackles per match of the latest
    season, each measured in standard deviations.  Equally near candidates
    come in order of their id.
    """
    spark = lg.player.sparkSession
    profiles = _profiles(lg, as_of).checkpoint()
    wanted = profiles.join(expiring_soon(lg, as_of).select("player_id").distinct(), "player_id", "left_semi")
    offered = profiles.join(bid_candidates(lg, as_of).select("player_id", "bid"), "player_id")
    # Of equal profiles, no more are needed than a list holds, and one in case the player is among them.
    same = Window.partitionBy("position", *RATES).orderBy("player_id")
    offered = offered.withColumn("twin", F.row_number().over(same)).where(F.col("twin") <= REPLACEMENTS + 1).drop("twin").checkpoint()
    sample = offered.orderBy(F.xxhash64("player_id")).select("position", *RATES).limit(SAMPLE).toPandas()
    trees = spark.sparkContext.broadcast({p: build_boxes(rows[list(RATES)].to_numpy(float)) for p, rows in sample.groupby("position")})
    point = "player_id long, position string, " + ", ".join(f"{c} double" for c in RATES)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each row to its own box, or with ``reach`` to all others that near."""
        for batch in batches:
            points, rows, boxes = _matrix(batch), [], []
            positions = np.array(batch["position"].to_pylist(), object)
            for position in set(positions) & set(trees.value):
                at, tree = np.flatnonzero(positions == position), trees.value[position]
                own = tree.of(points[at])
                if "reach" not in batch.schema.names:
                    rows.append(at)
                    boxes.append(own)
                    continue
                for k, home, reach in zip(at, own, batch["reach"].to_numpy()[at]):
                    near = tree.within(points[k], reach)
                    boxes.append(near[near != home])
                    rows.append(np.full(len(boxes[-1]), k))
            chosen = pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))
            kept = batch.select(["player_id", "position", *RATES]).take(chosen)
            yield pa.record_batch([*kept.columns, pa.array(np.concatenate([np.zeros(0, np.int64), *boxes]))], names=[*kept.schema.names, "box"])

    columns = ["player_id", "position", *RATES]
    candidates = offered.select(*columns).mapInArrow(deal, f"{point}, box long").groupBy("position", "box")

    def search(players: DataFrame) -> DataFrame:
        return players.mapInArrow(deal, f"{point}, box long").groupBy("position", "box").cogroup(candidates).applyInArrow(
            _nearest, "player_id long, candidate_id long, distance double")

    first = search(wanted.select(*columns)).checkpoint()
    # With fewer than five in the own box, any distance may still matter.
    reach = first.groupBy("player_id").agg(F.when(F.count("*") >= REPLACEMENTS, F.max("distance")).alias("reach"))
    others = search(wanted.join(reach, "player_id", "left").select(*columns, F.coalesce("reach", F.lit(float("inf"))).alias("reach")))
    nearest = Window.partitionBy("player_id").orderBy("distance", "candidate_id")
    ranked = reduce(DataFrame.unionByName, (first, others)).withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= REPLACEMENTS)
    return ranked.join(offered.select(F.col("player_id").alias("candidate_id"), "bid"), "candidate_id").select(
        "player_id", "rank", "candidate_id", "distance", "bid")
