"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redacta.llm.common import stored
from redacta.operators.linkage import to_smallest


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node; the component is its smallest node.

    ``edges`` has two bigint columns ``a`` and ``b``; nulls, loops and repeats
    are ignored.  Nodes without links have no row.  Edges are rewired until
    every node points straight at its component's smallest node, which takes a
    number of passes logarithmic in the longest chain.
    """
    current = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "edges")
    seen = None
    while True:
        count, digest = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, digest) == seen or not count:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        seen = (count, digest)
        current = stored(to_smallest(to_smallest(current, True), False), "edges")
