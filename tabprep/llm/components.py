"""Connected components of a graph given as a table of links: a distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.session import materialize, releases_tables


def _hook(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node among the node and its neighbours.

    With ``larger`` the node's larger neighbours are linked, else the node
    itself and its smaller neighbours.  The minimum is a partial aggregate
    joined back, so a node with very many links is never gathered in one task.
    """
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("root")).select(
        F.col("a").alias("node"), F.least("a", "root").alias("root"))
    hooked = around.join(least, F.col("a") == F.col("node"))
    if larger:
        out = hooked.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        out = hooked.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select(F.col("node").alias("a"), F.col("root").alias("b")))
    return out.where("a <> b")


def _is_settled(links: DataFrame) -> bool:
    """Whether every node links to one root, and no root links on."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).union(
        links.select("b", F.lit(0), F.lit(1)))
    open_nodes = (ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
                  .where("out > 1 or (out = 1 and into = 1)"))
    return open_nodes.isEmpty()


@releases_tables
def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links``, whose two columns hold longs.

    ``component`` is the smallest node reachable.  Links of a node with
    itself and links with a null are ignored; without links the result is
    empty.  Links are replaced by links to ever smaller nodes (alternating
    large-star and small-star steps) until every node links to its root,
    which takes a number of steps that grows with the logarithm of the
    number of nodes.  Each step is written to the checkpoint folder, so a
    lost executor costs one step at most.
    """
    left, right = (F.col(c).cast("long") for c in links.columns[:2])
    now = materialize(links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
                      .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "links")
    while not _is_settled(now):
        now = materialize(_hook(_hook(now, True), False).distinct(), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
