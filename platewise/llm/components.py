"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.session import ensure_checkpoint_dir


def _relink(links: DataFrame, toward_smaller: bool) -> DataFrame:
    """Link the larger (or not larger) neighbours of every node to its least
    neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if toward_smaller:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select("a", F.least("a", "least").alias("least"))
    met = both.join(least, "a")
    if toward_smaller:
        moved = met.select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    else:
        moved = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the component is
    the smallest node that can be reached.  Links with a null end are ignored.

    Each round points nodes at ever smaller neighbours, until every node is
    linked to its component's smallest alone; rounds grow with the logarithm of
    the graph's size.  Rounds are cut off by reliable checkpoints, so that a
    lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").where("a != b").distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(
            F.count("*").alias("n"),
            F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"),
        ).first()
        if state == seen or not state["n"]:
            break
        seen = state
        links = _relink(_relink(links, toward_smaller=False), toward_smaller=True).checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
