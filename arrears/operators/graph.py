"""Groups of linked things: connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.sources.staging import staged


def star_links(members: DataFrame, member: str, value: str) -> DataFrame:
    """Links (a, b) that join all members with a value in common.

    Each member is linked with the smallest one that has the value, so a value shared by a million members gives
    a million links and not all their pairs. The smallest member is an aggregate, combined before the shuffle.
    """
    first = members.groupBy(value).agg(F.min(member).alias("a"))
    return members.join(first, value).where(F.col("a") != F.col(member)).select("a", F.col(member).alias("b")).distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """Per linked thing the smallest one it can reach, as (member, group).

    ``links`` holds pairs (a, b) of any type that has an order; loops and NULLs are ignored, and what has no link is
    not returned. Every step links each thing's greater neighbours to its smallest one, then each thing to the
    smallest of its lesser neighbours. The number of steps grows with the logarithm of the longest chain. A step is
    made of minima per key and joins, so a thing with very many links is combined before the shuffle and its joins
    can be split.
    """
    links = staged(_once(links.select("a", "b")), "links")
    before = None
    while before != (now := _fingerprint(links)):
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        outward = _once(both.where("b > a").join(least, "a").select("m", "b"))
        least = outward.groupBy("b").agg(F.min("a").alias("m"))
        inward = outward.join(least, "b").select("a", "m").union(least.select("b", "m"))
        links = staged(_once(inward), "links")
    roots = links.select("a").distinct().select(F.col("a").alias("member"), F.col("a").alias("group"))
    return links.select(F.col("b").alias("member"), F.col("a").alias("group")).union(roots)


def _once(links: DataFrame) -> DataFrame:
    """Each link once, the smaller end first, without loops."""
    a, b = (F.col(c) for c in links.columns)
    return links.where(a != b).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    """Changes when any link does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
