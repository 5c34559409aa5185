"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arboretum.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Returns node, component. Edges are rewired towards smaller nodes until
    every node hangs directly on its component's smallest one; the number of
    rounds grows with the logarithm of the longest path. A round moves each
    edge once; minima are aggregated before they are joined back, so a node
    with very many edges is never gathered in one place. Each round is written
    to the shared checkpoint folder. Loops and repeated edges do no harm.
    """
    shared_dir(edges.sparkSession)
    high = lambda e: e.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b"))).distinct()
    now = high(edges.where("a <> b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Larger neighbours of each node move to its smallest neighbour.
        now = high(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        now = now.where("a <> b").distinct()
        # Then smaller neighbours, with the node itself, do the same.
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        moved = now.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        now = moved.where("a <> b").distinct().checkpoint()
    return nodes.join(now.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
