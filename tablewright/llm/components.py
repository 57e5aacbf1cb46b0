"""Connected components of a graph held as a DataFrame of edges.

Alternates two steps until the edges stop changing: every node points its
larger neighbours at its smallest neighbour, then its smaller ones.  Both need
one minimum per node, which Spark combines before the shuffle, and one join.
Each round is written to the shared checkpoint folder, so a lost executor costs
at most a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.workspace import cut_lineage


def _point_at_smallest(edges: DataFrame, towards_larger: bool) -> DataFrame:
    """Replace each edge (node, other) by (other, smallest neighbour of node)."""
    # Stored, so that Spark can split the join at a node with very many neighbours.
    smallest = cut_lineage(edges.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low")))
    moved = edges.join(smallest, "node")
    if towards_larger:
        pairs = moved.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        pairs = moved.select(F.col("other").alias("node"), F.col("low").alias("other")).union(
            smallest.select("node", F.col("low").alias("other"))
        )
    return pairs.where("node <> other").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the long pairs ``a, b``; root is the smallest node.

    Edges with a null end and loops are ignored; a node without other edges is
    absent from the result, as it is its own root.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    pairs = cut_lineage(pairs.where("a is not null and b is not null and a <> b").distinct())
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        pairs = cut_lineage(_point_at_smallest(_point_at_smallest(both, True), False))
        # The edge set is a set of distinct pairs, so count and hash sum identify it.
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.select("node", F.col("other").alias("root"))
        state = now
