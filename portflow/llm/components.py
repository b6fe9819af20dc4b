"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portflow.llm.joins import join_totals


def connected_components(links: DataFrame, busy: int = 100_000) -> DataFrame:
    """(node, component) for every node of `links`, whose two columns hold the
    ends of each link; `component` is the least node reachable.

    Each pass hangs every node's neighbours on its least neighbour, first the
    larger and then the smaller ones, until each component is a star. Only
    minima per node are aggregated, and links of a node with over `busy` of them
    stay spread over the tasks. Every step of a pass is checkpointed, so that plans
    stay small in the driver's memory.
    """
    a, b = links.columns
    stars = (
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
        .distinct().checkpoint()
    )
    state, seen = None, _contents(stars)
    while seen != state:
        state = seen
        both = stars.union(stars.select("near", "node").toDF("node", "near"))
        least = both.groupBy("node").agg(F.min("near").alias("low"), F.count("*").alias("n_rows")).withColumn("low", F.least("node", "low")).checkpoint()
        large = join_totals(both, least, "node", busy).where("near > node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct().checkpoint()
        low = large.groupBy("node").agg(F.min("near").alias("low"), F.count("*").alias("n_rows")).checkpoint()
        small = join_totals(large, low, "node", busy).where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
        stars = small.union(low.drop("n_rows")).distinct().checkpoint()
        seen = _contents(stars)
    return stars.union(stars.select("near", "near").distinct()).toDF("node", "component")


def _contents(links: DataFrame) -> tuple:
    """Number and sum of hashes of the links, by which equal tables are known."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())
