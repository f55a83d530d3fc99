"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import persist


def _lowest(edges: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Edges by their node ``a``, beside the lowest node among ``a`` and its kept neighbours."""
    kept = edges.where(keep)
    lowest = kept.groupBy("a").agg(F.min("b").alias("_b")).select("a", F.least("a", "_b").alias("low"))
    return kept, lowest


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``): the lowest node reachable.

    In turn, each node's larger neighbours and its smaller ones are tied to the lowest node
    about it, until every tree is a star.  That takes a number of turns in the logarithm
    of the longest path.  A turn's edges are written to the shared folder, so neither
    lineage nor memory grows, and a node with many neighbours is met by a join that adaptive
    execution can split.  Null nodes are left out; so are nodes tied only to themselves.
    """
    folder = run_dir(edges.sparkSession, "components")
    tied = persist(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), f"{folder}/0")
    seen = None
    for turn in range(1, 200):
        both = tied.unionByName(tied.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, low = _lowest(both, F.lit(True))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        down, low = _lowest(large, F.col("b") < F.col("a"))
        small = (down.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct())
        tied = persist(small, f"{folder}/{turn}")
        state = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = tied.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(nodes.select(F.col("component").alias("node"), "component").distinct())
