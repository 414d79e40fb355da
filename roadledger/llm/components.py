"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import kept


def _with_lowest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the lowest end found at its node. The
    minimum is combined before the shuffle, and the join may split a hot node."""
    lowest = links.groupBy("node").agg(F.min(F.least("node", "other")).alias("lowest"))
    return links.join(lowest, "node")


def _large_star(links: DataFrame) -> DataFrame:
    """Link every higher neighbour of a node to the node's lowest neighbour."""
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_lowest(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    starred = _with_lowest(links)
    moved = F.explode(F.array("node", "other")).alias("node")
    return starred.select(moved, F.col("lowest").alias("other")).where("node > other").distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other) but the roots
    themselves; a root is the lowest node of its component.

    Each round halves the distance to the root at least, so long chains end
    after few rounds; every round is kept on shared storage. Nulls and links
    of a node to itself are ignored; no links give an empty result.
    """
    high, low = F.greatest("node", "other"), F.least("node", "other")
    links = kept(links.where("node <> other").select(high.alias("node"), low.alias("other")).distinct())
    before, now = None, _digest(links)
    while now != before and now[0]:
        links = kept(_small_star(_large_star(links)))
        before, now = now, _digest(links)
    return links.withColumnRenamed("other", "root")
