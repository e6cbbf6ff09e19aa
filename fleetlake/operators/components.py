"""Connected components of a graph of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import shared_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its least node.

    ``links`` has two columns of one orderable type. Each round ties every node's greater
    neighbours to its least one, then its lesser neighbours, until nothing changes; rounds grow
    with the logarithm of the longest chain. Links with a NULL end or to the node itself are left out.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") > F.col("up"))).distinct())
    edges, before = shared_table(edges, "component-links"), None
    while (state := _fingerprint(edges)) != before:
        edges, before = shared_table(_tie_lesser(_tie_greater(edges)), "component-links"), state
    roots = edges.select("up").distinct()
    return edges.select("node", F.col("up").alias("component")).union(roots.select("up", "up"))


def _fingerprint(edges: DataFrame) -> tuple:
    mark = F.xxhash64("node", "up")
    return tuple(edges.agg(F.count("*"), F.bit_xor(mark), F.sum(mark.bitwiseAND(0xFFFFFFFF))).first())


def _tie_greater(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("up", "node")).toDF("center", "other")
    least = both.groupBy(F.col("center").alias("_center")).agg(F.min("other").alias("_least"))
    return (both.join(least, F.col("center") == F.col("_center")).where("other > center")
            .select(F.col("other").alias("node"), F.least("center", "_least").alias("up")).distinct())


def _tie_lesser(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("node").alias("_node")).agg(F.min("up").alias("_least"))
    tied = edges.join(least, F.col("node") == F.col("_node"))
    return (tied.where("up > _least").select(F.col("up").alias("node"), F.col("_least").alias("up"))
            .union(least.toDF("node", "up")).distinct())
