"""Connected components of a large graph, by alternating stars.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest node that it knows.  Edges never become more than there were, and a
few rounds turn every component into a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickfeatures.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) that isn't its component's smallest.

    Nodes need an order; NULL nodes and loops are left out.
    """
    edges = edges.dropna().select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    edges = materialize(edges.where("node > root").distinct(), "edges")
    before = None
    while True:
        # Larger neighbours of a node are linked to the smallest of its neighbourhood.
        ways = edges.select("node", F.col("root").alias("other")).unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("other")))
        least = ways.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
        large = ways.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        # A node and its smaller neighbours are linked to the smallest of them.
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        small = small.where("root > least").select(F.col("root").alias("node"), F.col("least").alias("root")).unionByName(
            least.select("node", F.col("least").alias("root"))
        )
        edges = materialize(small.distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == before:
            return edges
        before = now
