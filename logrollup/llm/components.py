"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logrollup.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component, from links ``a``, ``b``: columns ``node``, ``component``.

    Alternately hangs every node's larger and smaller neighbours on the least one (large-star and
    small-star steps), until all hang on their component's least node. A node's neighbours are never
    gathered; each step is an aggregation and a join.
    """
    edges = written(_ordered(links), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_ordered(_hang(both, F.col("b") > F.col("a"))), "large-star")
        edges = written(_ordered(_hang(edges, F.lit(True))), "small-star")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def join_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """The components after some more links; only the components that these connect are worked on.

    A component's least node has no row of its own in ``components``, so what the links
    connect, least nodes and nodes without a component, is added to the rows there.
    """
    for end in "ab":
        of_end = components.select(F.col("node").alias(end), F.col("component").alias("_of"))
        links = links.join(of_end, end, "left").withColumn(end, F.coalesce("_of", end)).drop("_of")
    merged = connected_components(links)
    moved = merged.select(F.col("node").alias("component"), F.col("component").alias("_now"))
    known = components.join(moved, "component", "left").select("node", F.coalesce("_now", "component").alias("component"))
    return written(known.unionByName(merged), "components")


def _settled(edges: DataFrame) -> bool:
    """Whether each component is a star: what hangs on a node hangs on no other, and nothing hangs on it."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    nodes = ends.groupBy("node").agg((F.sum("hangs") + F.max("holds")).alias("roles"), F.max("hangs").alias("hangs"))
    return nodes.filter("hangs = 1").agg(F.coalesce(F.max("roles"), F.lit(0))).first()[0] < 2


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _hang(edges: DataFrame, which) -> DataFrame:
    """Link the chosen neighbours ``b`` of each ``a``, and ``a`` itself, to the least of them all."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    moved = edges.filter(which).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b")))
