"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from arrears.llm.staging import staged


def connected(links: DataFrame) -> DataFrame:
    """The smallest id each linked id can reach, as (id, component_id).

    ``links`` holds pairs of ids (a, b). Alternates the large-star and small-star
    steps until nothing changes, which takes a number of rounds that grows with
    the logarithm of the largest component. Ids without a link are not returned.
    Every step is a minimum per id and a join, so a hub with many links is
    combined before the shuffle and never held by one task.
    """
    edges = staged(_ordered(links), "links")
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select("m", "b")
        large = _ordered(large.toDF("a", "b"))
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select("a", "m").union(least.select("b", "m"))
        after = staged(_ordered(small.toDF("a", "b")), "links")
        if _sum(after) == _sum(edges):
            return after.select(F.col("b").alias("id"), F.col("a").alias("component_id")).union(
                after.select(F.col("a").alias("id"), F.col("a").alias("component_id")).distinct()
            )
        edges = after


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, smaller id first, without loops."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _sum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
