"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainledger.llm.frames import kept


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node `a` of the undirected edges (a, b), the smallest node it reaches as `b`.

    Turns the graph into stars step by step. A step ties every neighbour of a node that is
    larger than the node to the node's smallest neighbour, then ties the smaller neighbours of
    each node together; both keep components whole. The number of steps grows with the
    logarithm of the graph. Minima are found by partial aggregation and edges are spread by a
    join that Spark can split, so a node with very many neighbours is never gathered in one place.

    Edges with a null end are ignored. Nodes without edges to others, and the smallest node of
    each component itself, have no row; so the result can be given back as edges, with new ones.
    Works for any type that can be ordered.
    """
    edges = edges.select("a", "b").dropna().where("a != b")
    stars = kept(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.union(stars.select("b", "a"))
        low = _min_neighbours(both).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = _min_neighbours(large)
        small = large.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        stars = kept(small.distinct())
