"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Group linked nodes: one row (node, component) per node that has a link.

    ``component`` is the smallest node of the group. Nodes may be of any type that Spark can
    order, structs included; a link from a node to itself is ignored.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest neighbour, then its smaller neighbours are. Chains shorten geometrically, so
    the number of rounds follows the logarithm of the longest chain. Minima are taken by
    aggregates, which combine map-side, and no neighbour list is ever gathered in one place.
    """
    edges = materialize(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .where("u != v").distinct())
    state = None
    while True:
        new = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new == state or new[0] == 0:
            break
        state = new
        edges = materialize(_smaller_to_root(_larger_to_root(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _larger_to_root(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
        .distinct()


def _smaller_to_root(edges: DataFrame) -> DataFrame:
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    rest = edges.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(low).distinct()
