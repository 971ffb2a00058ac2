"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage, scratch_path, store_pass


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest one among them and the node itself.

    ``larger_only`` moves only neighbours above the node, else only those below it and the node.
    Both sides of the join are stored tables, which lets adaptive execution split a node with very many links.
    """
    if larger_only:
        seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = cut_lineage(seen.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low")))
    moved = seen.join(smallest, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            smallest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node can reach.

    ``links`` has two columns of one orderable type, in any direction, with repeats
    and self-links allowed; links with a null end are ignored. Returns ``node`` and
    ``component``; nodes without a link to another node are absent, so no links give
    no rows.

    Links are rewired towards the smallest neighbour, for larger and for smaller
    neighbours in turn, until all point at the smallest node of their component. The
    number of passes grows with the logarithm of the longest path; only a count
    reaches the driver.
    """
    first, second = links.columns
    links = links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct()
    folder, passes = scratch_path(links.sparkSession, "components"), 0
    links = store_pass(links, folder, passes)

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        passes += 1
        links = store_pass(_towards_smallest(cut_lineage(_towards_smallest(links, True)), False), folder, passes)
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
