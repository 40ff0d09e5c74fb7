"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import in_few_tasks, stored


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("linked")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("links"), F.lit(1).alias("linked")))
    nodes = in_few_tasks(ends, 2 * edges.count()).groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return nodes.where("links > 1 OR links = 1 AND linked = 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every linked node: node, component (the least node reachable).

    ``edges`` has two comparable columns a and b; direction, repeats and loops
    don't matter and rows with a NULL end are left out. Nodes that appear in no
    edge between different nodes are absent from the result.

    Alternates two moves until nothing changes: every node links its larger
    neighbours to its least neighbour, then its smaller ones. Paths halve in
    each round, and a node's neighbours are never gathered in one place: their
    minimum is combined in the tasks that hold them.
    """
    up, down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = stored(edges.where("a <> b").select(up, down).distinct(), "edges")
    rows = 2 * edges.count()
    edges = in_few_tasks(edges, rows)
    while not _is_settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = in_few_tasks(both, rows)
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = in_few_tasks(stored(large.distinct(), "edges"), rows)
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        small = in_few_tasks(small.unionByName(least.select("a", F.col("least").alias("b"))), rows)
        edges = in_few_tasks(stored(small.distinct(), "edges"), rows)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
