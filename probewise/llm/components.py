"""Connected components of a graph given as links, by star contraction.

Each round points every node at the smallest neighbour it knows of, first
from its larger neighbours and then from its smaller ones, until each
component is a star around its smallest node. The rounds grow with the
logarithm of a component's size, not with its diameter. Every round is written
to the shared folder, which keeps plans short and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from probewise.operators.dimension import freeze


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node, component``: the smallest node reachable, for each linked node but that smallest one.

    ``links`` has two columns of node ids. Links to oneself, repeated links
    and links with a null end change nothing.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).filter((a != b) & a.isNotNull() & b.isNotNull())
    seen, turn = None, 0
    while True:
        edges = freeze(spark, edges.distinct(), f"{folder}/stars-{turn}")
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first())
        if state == seen or not state[0]:
            return edges.select("node", F.col("to").alias("component"))
        seen, turn = state, turn + 1
        edges = _to_smallest(_from_larger(edges))


def _from_larger(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest of its neighbours and itself."""
    smallest = edges.groupBy(F.col("node").alias("to")).agg(F.min("to").alias("least"))
    return edges.join(smallest, "to", "left").select("node", F.coalesce("least", "to").alias("to")).distinct()


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    smallest = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(smallest, "node").filter(F.col("to") != F.col("least")).select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.unionByName(smallest.withColumnRenamed("least", "to"))
