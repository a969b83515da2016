"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stacks.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has the integer columns ``a`` and ``b``; the order within a
    link, repeats and self-links do not matter.  Returns (node, component)
    for all nodes that reach a smaller one; a component's smallest node has
    no row of its own.

    Links are rewired towards smaller nodes until they are stars: first each
    node hands its larger neighbours to its smallest neighbour, then its
    smaller ones.  That takes few rounds, each a grouped minimum and a join,
    and each round is written to the checkpoint folder.
    """
    pair = links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
    edges = materialize(pair.distinct())
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("lo", "hi")).toDF("node", "near")
        smallest = both.groupBy("node").agg(F.min("near").alias("least")).select(
            F.col("node"), F.least("node", "least").alias("least"))
        up = both.where("near > node").join(smallest, "node").select(F.col("near").alias("hi"), F.col("least").alias("lo"))
        up = up.where("hi <> lo").distinct()
        floor = up.groupBy("hi").agg(F.min("lo").alias("least"))
        down = up.join(floor, "hi").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).where("hi <> lo")
        edges = materialize(down.union(floor.toDF("hi", "lo")).distinct())
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.toDF("node", "component")


def _state(edges: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see whether a round changed any."""
    row = edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("hi", "lo")), F.lit(0))).first()
    return row[0], row[1]
