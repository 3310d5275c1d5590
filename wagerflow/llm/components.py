"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagerflow.llm.common import stored


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Adds the smallest neighbour of ``u`` (or ``u`` itself) to each row (u, v)."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return pairs.join(smallest, "u")


def components(edges: DataFrame) -> DataFrame:
    """Smallest member of the component of every node in ``edges`` (u, v), as (node, component).

    Alternates two steps until nothing changes: larger neighbours of a node are
    linked to its smallest neighbour, then so are the smaller ones. The number
    of edges never grows, and chains shrink to stars in a few rounds. Each
    round is written to the shared folder.
    """
    links = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        smaller = _to_smallest(larger)
        moved = smaller.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smaller.select("u", F.col("m").alias("v")))
        links = stored(moved.where("u <> v").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)
