"""Differences between two states of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "INCLUIDA", "REMOVIDA", "ALTERADA"


def changed_rows(old: DataFrame, new: DataFrame, keys: list[str], change: str = "mudanca", columns: str = "colunas") -> DataFrame:
    """Rows added, removed or changed from ``old`` to ``new``, told apart by ``keys``.

    A NULL key equals a NULL key, and a NULL value differs from any other. Both states have the same columns and at most
    one row per key. Returns the keys, ``change``, ``columns`` (names of the differing ones, NULL unless changed) and the
    other columns as they are now, or as they were for a removed row. Both states meet in one aggregate per key.
    """
    rest = [c for c in new.columns if c not in keys]
    sides = [df.select(*keys, F.lit(side).alias("_side"), F.struct(*rest).alias("_row")) for side, df in ((0, old), (1, new))]
    sides = reduce(DataFrame.unionByName, sides)
    was, now = (F.max(F.when(F.col("_side") == side, F.col("_row"))) for side in (0, 1))
    both = sides.groupBy(*keys).agg(was.alias("_was"), now.alias("_now"))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"_was.`{c}`").eqNullSafe(F.col(f"_now.`{c}`")), F.lit(c)) for c in rest]))
    both = both.withColumn("_differing", differing)
    kind = F.when(F.col("_was").isNull(), ADDED).when(F.col("_now").isNull(), REMOVED).when(F.size("_differing") > 0, CHANGED)
    both = both.withColumn(change, kind).where(F.col(change).isNotNull())
    kept = F.coalesce("_now", "_was")
    return both.select(*keys, change, F.when(F.col(change) == CHANGED, F.col("_differing")).alias(columns), *[kept[c].alias(c) for c in rest])
