"""Career chains: connected components of the contract graph whose edges are transfers.

Components are found by iterated minimum-label propagation with pointer
jumping: each round every node takes the smallest label among itself and its
neighbours, then jumps to its label's label.  Every round is a pair of
equi-joins and a keyed ``min``; the loop ends when no label changes, which
takes a number of rounds logarithmic-to-linear in the longest chain.
Lineage is cut by checkpointing the labels every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.sources.league import League


def connected_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of undirected ``edges(src, dst)``; label = smallest node id of its component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    nodes = both.select(F.col("src").alias("node")).distinct()
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    nearest = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("nearest"))
    labels = nodes.join(nearest, "node", "left").select(
        "node", F.least("node", F.coalesce("nearest", "node")).alias("label")
    ).checkpoint(eager=True)
    while True:
        offered = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("label").alias("offer")
        )
        hopped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = hopped.join(
            hopped.select(F.col("node").alias("label"), F.col("label").alias("label2")), "label", "left"
        ).select("node", F.least("label", F.coalesce("label2", "label")).alias("label")).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def career_chains(lg: League) -> DataFrame:
    """One row per chain of contracts linked by transfers: contracts, transfers, players and fees."""
    links = lg.transfer.where(F.col("old_contract_id").isNotNull() & F.col("new_contract_id").isNotNull())
    labels = connected_labels(links.select(F.col("old_contract_id").alias("src"), F.col("new_contract_id").alias("dst")))
    money = T.DecimalType(28, 2)
    node_facts = labels.join(
        lg.contract.select(F.col("contract_id").alias("node"), "player_id"), "node", "left"
    ).groupBy("label").agg(F.countDistinct("node").alias("contracts"), F.countDistinct("player_id").alias("players"))
    fees = links.join(labels.withColumnRenamed("node", "old_contract_id"), "old_contract_id").groupBy("label").agg(
        F.count("*").alias("transfers"), F.sum("fee").cast(money).alias("total_fee")
    )
    return node_facts.join(fees, "label").select(
        F.col("label").alias("chain_id"), "contracts", "transfers", "players",
        F.coalesce("total_fee", F.lit(0).cast(money)).alias("total_fee"),
    )


CAREER_CHAINS_SQL = """
WITH RECURSIVE links AS (
  SELECT old_contract_id AS a, new_contract_id AS b, fee FROM transfer
  WHERE old_contract_id IS NOT NULL AND new_contract_id IS NOT NULL),
edges AS (SELECT a AS src, b AS dst FROM links UNION SELECT b, a FROM links),
nodes AS (SELECT a AS node FROM links UNION SELECT b FROM links),
reach(node, origin) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.dst, r.origin FROM reach r JOIN edges e ON e.src = r.node),
label AS (SELECT node, MIN(origin) AS chain_id FROM reach GROUP BY node),
facts AS (SELECT l.chain_id, COUNT(DISTINCT l.node) AS contracts, COUNT(DISTINCT c.player_id) AS players
          FROM label l LEFT JOIN contract c ON c.contract_id = l.node GROUP BY l.chain_id),
fees AS (SELECT l.chain_id, COUNT(*) AS transfers, CAST(COALESCE(SUM(k.fee), 0) AS DECIMAL(28, 2)) AS total_fee
         FROM links k JOIN label l ON l.node = k.a GROUP BY l.chain_id)
SELECT f.chain_id, f.contracts, x.transfers, f.players, x.total_fee FROM facts f JOIN fees x ON x.chain_id = f.chain_id
"""
