"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import stored


def _with_least(links: DataFrame) -> DataFrame:
    """`links` (u, v) with `m`, the least of u and all its neighbours v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(stored(least), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of `links`, as its least node.

    `links` has two columns of the same orderable type; returns `node` and `component`.
    Alternates two steps until no link changes. Large-star ties the neighbours above a node
    to its least neighbour; small-star does so with the neighbours below it and the node
    itself. Neither gathers a node's neighbours in one place, so hubs are no burden.
    """
    a, b = links.columns
    links = stored(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large.where("u > v"))
        small = _with_least(large)
        links = stored(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(small.select("u", F.col("m").alias("v")))
            .where("u > v")
            .distinct()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.hash("u", "v"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
