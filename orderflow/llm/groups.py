"""Connected groups of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.corpus import staged


# Up to so many edges are worked on in one task: rounds of shuffles over nearly empty partitions would take far longer.
EDGES_PER_TASK = 50_000


def connected_groups(edges: DataFrame) -> DataFrame:
    """``node, group`` for every node of ``a, b``: the smallest node it is connected to.

    Alternating star operations: every node's larger neighbours are hung on its smallest neighbour, then its
    smaller ones. Edges always lead from the larger node to the smaller and never grow in number, a hub's edges are
    only ever combined with a minimum, and the number of rounds grows with the logarithm of the longest chain.
    """
    edges, known = _kept(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        lowest = edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low"))
        large = edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        others = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        before = known
        edges, known = _kept(_together(lowest.toDF("a", "b"), others, known).distinct())
        if known == before:
            return _together(edges, edges.select("b", "b").distinct().toDF("a", "b"), known).toDF("node", "group")


def _together(one: DataFrame, other: DataFrame, known: tuple) -> DataFrame:
    both = one.unionByName(other)
    return both.coalesce(1) if known[0] <= EDGES_PER_TASK else both


def _kept(edges: DataFrame) -> tuple[DataFrame, tuple]:
    edges = staged(edges, "edges")
    known = _fingerprint(edges)
    return (edges.coalesce(1) if known[0] <= EDGES_PER_TASK else edges), known


def _fingerprint(edges: DataFrame) -> tuple:
    """The same for the same edges in any order: their number and sums of two hashes."""
    first, second = (F.sum(F.xxhash64(F.lit(seed), "a", "b").cast("decimal(20,0)")) for seed in (1, 2))
    return tuple(edges.agg(F.count(F.lit(1)), first, second).first())
