"""Set operations over feeds and layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.operators.ranking import asc, top1


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """SQL UNION: rows of all inputs, each distinct row once."""
    return reduce(lambda a, b: a.unionByName(b), dfs).distinct()


def append_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_by_priority(dfs: list[DataFrame], key: list[str], tie: list[str]) -> DataFrame:
    """Concatenate (missing columns become NULL) and keep, per key, the row of the
    earliest source; within a source the smallest ``tie`` wins."""
    tagged = [d.withColumn("_src", F.lit(i)) for i, d in enumerate(dfs)]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return top1(merged, key, [asc("_src")] + [asc(t) for t in tie]).drop("_src")
