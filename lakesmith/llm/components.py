"""Connected components of a graph kept in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakesmith.workspace import shared_root

#: Fewer links need no further task: a step over them then shuffles nothing.
LINKS_PER_TASK = 100_000


def _pairs(rows: DataFrame) -> DataFrame:
    """Each pair of different nodes once, the larger node as u."""
    return rows.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of its neighbourhood."""
    both = edges.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _pairs(moved.coalesce(tasks))


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _pairs(moved.unionByName(smallest.withColumnRenamed("m", "v")).coalesce(tasks))


def _only_stars(links: DataFrame) -> bool:
    """Whether each node has one link only, to a node without a smaller one, or none but to larger nodes."""
    ends = links.select(F.inline(F.array(
        F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))
    )))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("least") == 0))).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (u, v): node and component, its smallest reachable node.

    Large-star and small-star steps alternate until only stars are left, which
    takes about the logarithm of the longest path.  Every step is an aggregate
    and a join over links, saved in the shared checkpoint folder; self-links and
    repeated links do no harm, no links give no rows.
    """
    shared_root(edges.sparkSession)
    now = _pairs(edges).checkpoint()
    # no step adds links, so their first number says how many tasks they need
    tasks = 1 + now.count() // LINKS_PER_TASK
    while not _only_stars(now := now.coalesce(tasks)):
        now = _small_star(_large_star(now, tasks), tasks).checkpoint()
    roots = now.select(F.col("v").alias("node")).distinct()
    return (
        now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .unionByName(roots.withColumn("component", F.col("node")))
        .coalesce(tasks)
    )
