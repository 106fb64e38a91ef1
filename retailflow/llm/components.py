"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from retailflow.llm.working import stored
from retailflow.operators.joins import broadcast_if_small

_CENTRES = 4


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of `links` (a bigint, b bigint) with the smallest node it can reach.

    Returns (node, component), one row per node that has a link to another
    node.  Each step only groups and joins on nodes, so a node with very many
    links is pre-aggregated and its join partition can be split.  Links with a
    null end and links of a node to itself are ignored.  Each pass is written to
    the shared folder; the number of passes grows with the logarithm of the
    longest chain.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_small_star(_large_star(edges)), "links")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def linked_in_buckets(members: DataFrame, closeness: Callable[[str, str], Column], least: float,
                      confirmed: Callable[[DataFrame], DataFrame], details: DataFrame | None = None,
                      possible: Callable[[str, str], Column] | None = None) -> DataFrame:
    """Connected components of the nodes that share a bucket and prove to be close.

    `members` holds bucket, node and signature columns; only buckets with
    several nodes should be in it.  closeness(side, other) rates two members from their
    signature columns, whose names start with these prefixes: "" and "other_".
    confirmed(pairs) takes candidate pairs (a, b) and returns the true links.

    Each bucket has a few centres, the nodes that come first in different
    orders, and each node is first tried with the closest centre of every order.  After that
    only nodes still in different components are compared, so a bucket of
    thousands of copies costs a few pairs a copy, and yet no link is lost.

    possible(side, other) may rule out pairs of that last comparison for certain.  It can use
    `details`, one row per node with further columns, which are joined only there.
    """
    signature = [c for c in members.columns if c not in ("bucket", "node")]
    other = members.select("bucket", F.col("node").alias("other_node"), *(F.col(c).alias(f"other_{c}") for c in signature))
    centres = (members.groupBy("bucket").agg(F.min("node").alias("c0"), *(
        F.min_by("node", F.xxhash64("node", F.lit(i))).alias(f"c{i}") for i in range(1, _CENTRES)))
        .select("bucket", F.posexplode(F.array(*(f"c{i}" for i in range(_CENTRES)))).alias("order", "other_node")))
    first = (members.join(other.join(centres, ["bucket", "other_node"]), "bucket")
             .where("node <> other_node").select("order", "node", "other_node", closeness("", "other_").alias("closeness"))
             .where(F.col("closeness") >= least)
             .groupBy("order", "node").agg(F.max_by("other_node", "closeness").alias("other_node"))
             .select(F.greatest("node", "other_node").alias("a"), F.least("node", "other_node").alias("b")).distinct())
    links = stored(confirmed(first), "links")

    labels = stored(connected_components(links), "components")
    placed = stored(members.join(labels, "node", "left")
                    .withColumn("component", F.coalesce("component", "node")), "placed")
    unsettled = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low < high").select("bucket"))
    apart = placed.join(unsettled, "bucket", "left_semi")
    if details is not None:
        apart = apart.join(details, "node")
    others = apart.select("bucket", *(F.col(c).alias(f"other_{c}") for c in apart.columns if c != "bucket"))
    pairs = (apart.join(others, "bucket").where("component < other_component")
             .where(closeness("", "other_") >= least)
             .where(possible("", "other_") if possible else F.lit(True))
             .select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct())
    return _joined(labels, stored(confirmed(pairs), "links"))


def _joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """The labels after further links (a, b), which are followed between whole components only."""
    ends = [labels.select(F.col("node").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b")]
    between = (links.join(ends[0], "a", "left").join(ends[1], "b", "left")
               .select(F.coalesce("a_component", "a").alias("a"), F.coalesce("b_component", "b").alias("b")))
    merged = stored(connected_components(between), "components")
    moved = broadcast_if_small(merged.select(F.col("node").alias("component"), F.col("component").alias("lowest")))
    alone = merged.join(labels, "node", "left_anti")
    return labels.join(moved, "component", "left").select("node", F.coalesce("lowest", "component").alias("component")).union(alone)
