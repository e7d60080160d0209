"""Connected components of a graph of links, as joins and aggregations.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller ones. Components shrink to stars
around their smallest node in a logarithmic number of rounds, and no step holds
a node's neighbours together in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytide.llm.common import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For ``node, other`` rows: link each ``other``, and the node, to the smallest of them."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    moved = pairs.join(smallest, "node")
    return moved.select(F.col("other").alias("node"), "least").unionAll(smallest.select("node", "least")).where(F.col("node") != F.col("least")).distinct()


def _larger_neighbours(links: DataFrame) -> DataFrame:
    """Links every node's larger neighbours to the smallest of all its neighbours."""
    both = links.select("node", F.col("least").alias("other")).unionAll(links.select(F.col("least").alias("node"), F.col("node").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    larger = both.where(F.col("other") > F.col("node"))
    return larger.join(smallest, "node").select(F.col("other").alias("node"), "least").distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node that a link between two different nodes
    names; ``component`` is the smallest node that can be reached. Links may repeat
    and point either way; links of a node to itself or to null are ignored."""
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least"))
    current = stored(pairs.distinct(), "links")
    digest = None
    while True:
        found = current.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "least")).alias("h")).first()
        if tuple(found) == digest or not found["n"]:
            return current.select("node", F.col("least").alias("component"))
        digest = tuple(found)
        starred = _larger_neighbours(current)
        current = stored(_to_smallest(starred.select("node", F.col("least").alias("other"))), "links")
