"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); equal components mean connected.

    Each round every node joins the neighbour, or itself, that comes first in a random order,
    and the links between the merged nodes go on. A constant share of the nodes disappears
    in each round, so long chains take a logarithmic number of rounds too. The order is a
    hash of node and round, so reruns agree. Nothing is collected but a row count."""
    edges = stored(links.select("a", "b").filter("a <> b").distinct())
    steps: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c).alias("rank"), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        step = stored(both.groupBy("a").agg(F.min(rank("b")).alias("near"))
                           .select(F.col("a").alias("id"), F.least("near", rank("a"))["id"].alias("component")))
        steps.append(step)
        left, right = (step.select(F.col("id").alias(side), F.col("component").alias(f"to_{side}")) for side in "ab")
        edges = stored(edges.join(left, "a").join(right, "b").filter("to_a <> to_b")
                            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        onward = step.select(F.col("id").alias("component"), F.col("component").alias("next"))
        return found.join(onward, "component", "left").select("id", F.coalesce("next", "component").alias("component"))

    return stored(reduce(follow, steps))
