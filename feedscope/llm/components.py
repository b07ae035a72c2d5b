"""Connected components of a large sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.session import checkpoint_root


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``a``, the smallest of itself and its neighbours ``b``."""
    return edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % F.lit(1 << 40))).first()
    return tuple(row)


def component_roots(edges: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component: columns ``node``, ``root``.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, and an edge with a null end is ignored. Nodes
    without an edge are not returned. Alternates the "large star" and "small
    star" steps, which re-hang neighbours on the lowest node seen, until the
    edges stop changing. Every step is a grouped minimum (combined before the
    shuffle, so a hub is no hot group) and a join; each round is written to the
    shared checkpoint folder, so a lost executor costs one round at most.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .distinct().checkpoint()
    before = _signature(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"),
                                                                             F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = _lowest_neighbour(large)
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .unionByName(lowest.select("a", F.col("low").alias("b")))
        current = small.where("a <> b").distinct().checkpoint()
        after = _signature(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
