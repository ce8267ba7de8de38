"""Connected components of records linked through shared identifier values.

Each record is linked with the least record that holds the same value, so no pairs of
records are built, and values that only one record holds cost nothing further.  The links are then rewired
until every record points straight at the least one of its component, which takes a number of passes
that grows with the logarithm of the longest chain.  Every pass is stored to cut lineage.

A value that two records share gives their link at once.  Only values with more records are looked up in
the table again, by a broadcast as long as they are few; otherwise the join shuffles, and the partition of a value
shared by a third of the table is split by adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta import workspace

#: Values with their least record that a broadcast may hold: some 50 MB.
BROADCAST_VALUES = 500_000


def to_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Point each node's neighbours at the smallest node among them and itself.

    ``edges`` holds (a, b) with b < a.  With ``both_ways`` every neighbour
    larger than the node is moved, otherwise the smaller ones and the node.
    Only minima are grouped, so a node with very many links stays cheap.
    """
    if both_ways:
        links = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = links.groupBy("a").agg(F.min("b").alias("low")).select(
            F.col("a").alias("node"), F.least("a", "low").alias("low"))
        moved = (links.join(lowest, F.col("a") == F.col("node")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")))
    else:
        lowest = edges.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "node")
        moved = (edges.join(lowest, F.col("a") == F.col("node"))
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct("a", F.col("low").alias("b")))).alias("e"))
                 .select("e.*"))
    return moved.where("a != b").distinct()


def _stored(links: DataFrame) -> DataFrame:
    path = workspace.new_run_dir(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def links_to_least(edges: DataFrame, node: str = "token_id", value: str = "link") -> DataFrame:
    """``(node, component)`` for every node but the least of each component, which is its ``component``.

    ``edges`` holds ``(node, value)`` pairs; nodes that share a value are linked, NULL values link none.
    """
    edges = edges.filter(F.col(value).isNotNull())
    shared = _stored(edges.groupBy(value).agg(F.min(node).alias("b"), F.max(node).alias("a"), F.count("*").alias("n")).filter("a != b"))
    larger = shared.filter("n > 2").select(value, "b")
    larger = F.broadcast(larger) if larger.count() <= BROADCAST_VALUES else larger
    links = _stored(shared.filter("n = 2").select("a", "b").union(
        edges.join(larger, value).select(F.col(node).alias("a"), "b").filter("a != b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = _stored(to_smallest(to_smallest(links, True), False))
    return links.select(F.col("a").alias(node), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "token_id",
                         value: str = "link") -> DataFrame:
    """``(node, component)`` with ``component`` the least node id of its component.

    ``nodes`` holds every node once; ``edges`` holds ``(node, value)`` pairs.
    Nodes without edges form their own component.
    """
    found = links_to_least(edges, node, value)
    return nodes.select(node).join(found, node, "left").select(node, F.coalesce("component", node).alias("component"))


def component_sizes(links: DataFrame, component: str = "component") -> DataFrame:
    """Nodes per component of two or more, from what ``links_to_least`` returns."""
    return links.groupBy(component).agg((F.count(F.lit(1)) + 1).alias("size"))
