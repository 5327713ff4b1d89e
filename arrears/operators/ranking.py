"""Top-1 picks, rankings, long-to-wide slots and global batch numbers.

Skew is the main concern: one contract, lot or person may hold a large share
of the rows. ``top1`` is an aggregate, so map-side partial aggregation reduces
a hot key to one row per map task before the shuffle. ``top_n`` relies on
Spark's window group limit, which keeps at most ``n`` rows per key in each map
task before shuffling. ``rank_within`` numbers every row of a key over range
partitions, so a hot key spreads over many tasks, and ``assign_batches``
numbers rows globally the same way; both checkpoint the partition positions
once, since range bounds are sampled afresh on every evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears.functions.columns import ts_micros
from arrears.settings import shared_dir


@dataclass(frozen=True)
class Order:
    """One ordering key: an expression, its direction and where NULLs go."""

    expr: Column | str
    desc: bool = False
    nulls_last: bool = True

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr

    def sort_column(self) -> Column:
        c = self.column()
        if self.desc:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def asc(expr, nulls_last: bool = True) -> Order:
    return Order(expr, False, nulls_last)


def desc(expr, nulls_last: bool = True) -> Order:
    return Order(expr, True, nulls_last)


def _as_orders(order) -> list[Order]:
    return [o if isinstance(o, Order) else asc(o) for o in order]


def _ascending_fields(df: DataFrame, orders: list[Order]) -> list[Column] | None:
    """Encode each key so that plain ascending struct order equals the requested order.

    Returns None when a key cannot be inverted (a descending string).
    """
    fields: list[Column] = []
    types = df.select(*[o.column() for o in orders]).schema.fields
    for i, (o, field) in enumerate(zip(orders, types)):
        c = o.column()
        flag = c.isNull() if o.nulls_last else c.isNotNull()
        fields.append(flag.alias(f"_n{i}"))
        if not o.desc:
            fields.append(c.alias(f"_k{i}"))
            continue
        dtype = field.dataType
        if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
            key = -c.cast("long")
        elif isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
            key = -c
        elif isinstance(dtype, T.BooleanType):
            key = ~c
        elif isinstance(dtype, T.TimestampNTZType):
            key = -ts_micros(c)
        elif isinstance(dtype, T.TimestampType):
            key = -F.unix_micros(c)
        elif isinstance(dtype, T.DateType):
            key = -F.unix_date(c)
        else:
            return None
        fields.append(key.alias(f"_k{i}"))
    return fields


def first_by_order(df: DataFrame, order, columns: list[str], name: str = "_best",
                   where: Column | None = None) -> Column | None:
    """An aggregate expression: the ``columns`` of the first row of each group by ``order``,
    among the rows where ``where`` holds (all rows when None; NULL when none qualifies).

    It is the minimum of a struct whose leading fields encode the order, so it
    combines map-side like any ``min`` and can sit beside other aggregates in
    one ``groupBy``. Returns None when an order key cannot be encoded.
    """
    fields = _ascending_fields(df, _as_orders(order))
    if fields is None:
        return None
    packed = F.struct(*fields, F.struct(*[F.col(c) for c in columns]).alias("_row"))
    if where is not None:
        packed = F.when(F.coalesce(where, F.lit(False)), packed)
    return F.min(packed).getField("_row").alias(name)


def top1(df: DataFrame, keys: list[str], order) -> DataFrame:
    """One row per ``keys``: the first row by ``order`` (which should end in a unique id).

    Built as ``min(struct(order..., row))`` so hot keys are pre-aggregated per map
    task. Falls back to ``row_number`` when an order key cannot be encoded.
    """
    orders = _as_orders(order)
    payload = [c for c in df.columns if c not in keys]
    best = first_by_order(df, orders, payload)
    if best is None:
        w = Window.partitionBy(*keys).orderBy(*[o.sort_column() for o in orders])
        return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in payload])


def _materialised_positions(ordered: DataFrame) -> DataFrame:
    """Tag each row with its partition and its index inside it, written once to the checkpoint folder.

    Range-partition bounds come from a sample whose seed changes with every
    evaluation, so the positions are checkpointed (cutting the lineage) before
    two branches read them.
    """
    shared_dir(ordered.sparkSession)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    return tagged.checkpoint(eager=True)


def rank_within(df: DataFrame, keys: list[str], order, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Number each key's rows 1, 2, ... by ``order``, which must end in a column unique within the key.

    A window would sort all of a key's rows in one task. Here rows are
    range-partitioned on (keys, order) instead, so a hot key spreads over many
    tasks. Inside a partition a key's rows are contiguous, so a row's rank is
    its index in the partition minus the index of its key's first row there,
    plus the key's rows in earlier partitions. Those offsets come from a window
    over one row per (partition, key), at most one row per partition for any
    key. Falls back to a window when an order key cannot be encoded.
    """
    orders = _as_orders(order)
    fields = _ascending_fields(df, orders)
    if fields is None:
        w = Window.partitionBy(*keys).orderBy(*[o.sort_column() for o in orders])
        return df.withColumn(name, F.row_number().over(w))
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    columns = df.columns
    encoded = [f"_{kind}{i}" for i in range(len(orders)) for kind in ("n", "k")]
    sort_cols = [*keys, *encoded]
    ordered = df.select("*", *fields).repartitionByRange(n_parts, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = _materialised_positions(ordered)
    per_part = tagged.groupBy("_pid", *keys).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_pid").alias("_opid"), *[F.col(k).alias(f"_g{j}") for j, k in enumerate(keys)], "_first",
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off"),
    )
    cond = tagged["_pid"] == offsets["_opid"]
    for j, k in enumerate(keys):
        cond = cond & tagged[k].eqNullSafe(offsets[f"_g{j}"])
    joined = tagged.join(offsets, cond, "inner")
    rank = (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("int")
    return joined.select(*[F.col(c) for c in columns], rank.alias(name))


def top_n(df: DataFrame, keys: list[str], order, n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows per key with their rank; a limit per map task runs before the shuffle,
    so a hot key sends at most ``n`` rows per task."""
    w = Window.partitionBy(*keys).orderBy(*[o.sort_column() for o in _as_orders(order)])
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def top_n_distinct(df: DataFrame, keys: list[str], value: str, order, n: int, name: str = "rank") -> DataFrame:
    """First ``n`` distinct non-NULL values per key.

    ``order`` is evaluated per (key, value) group: pass aggregate-ready orders
    over the value's rows, e.g. ``desc(F.max("ts"))``.
    """
    orders = _as_orders(order)
    aggs = [o.column().alias(f"_o{i}") for i, o in enumerate(orders)]
    grouped = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(*aggs)
    ranked_orders = [Order(f"_o{i}", o.desc, o.nulls_last) for i, o in enumerate(orders)] + [asc(value)]
    out = top_n(grouped, keys, ranked_orders, n, name)
    return out.drop(*[f"_o{i}" for i in range(len(orders))])


def max_per_key(df: DataFrame, keys: list[str], col: str, name: str | None = None) -> DataFrame:
    """Greatest non-NULL ``col`` per key (partial aggregation on the map side)."""
    return df.groupBy(*keys).agg(F.max(col).alias(name or col))


def ranked_concat(df: DataFrame, keys: list[str], value: str, order, sep: str = ",", name: str = "lista") -> DataFrame:
    """All distinct non-NULL values per key joined by ``sep``, in ``order``.

    ``order`` is evaluated per (key, value) group, e.g. ``desc(F.max("ts"))``;
    ties go to the smaller value. The values are folded per (key, value) first,
    then each key's list is sorted as an array, so no window is needed.
    """
    orders = _as_orders(order)
    aggs = [o.column().alias(f"_o{i}") for i, o in enumerate(orders)]
    per_value = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(*aggs)
    ranked = [Order(f"_o{i}", o.desc, o.nulls_last) for i, o in enumerate(orders)] + [asc(value)]
    fields = _ascending_fields(per_value, ranked)
    if fields is None:
        numbered = rank_within(per_value, keys, ranked, "_r")
        fields = [F.col("_r").alias("_k0")]
        per_value = numbered
    packed = F.struct(*fields, F.col(value).alias("_v"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["_v"]), sep)
    return per_value.groupBy(*keys).agg(joined.alias(name))


def to_slots(
    ranked: DataFrame,
    keys: list[str],
    value: str,
    n: int,
    names: list[str],
    rank: str = "rank",
    pad=None,
) -> DataFrame:
    """Long to wide: ranks 1..n of ``value`` become columns ``names``; ranks must be gap-free."""
    collected = ranked.filter(F.col(rank) <= n).groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(rank).alias("r"), F.col(value).alias("v")))).alias("_slots")
    )
    cols = []
    for i, nm in enumerate(names, start=1):
        slot = F.try_element_at(F.col("_slots"), F.lit(i)).getField("v")
        cols.append((F.coalesce(slot, F.lit(pad)) if pad is not None else slot).alias(nm))
    return collected.select(*keys, *cols)


def assign_batches(df: DataFrame, order: list[str], size: int, batch: str = "lote", position: str = "posicao",
                   partitions: int | None = None) -> DataFrame:
    """Global positions 1..n by ``order`` and batch numbers ``(position - 1) div size + 1``.

    Rows are range-partitioned on ``order`` and sorted within partitions; each
    row's position is its partition's offset (a running sum over the per-partition
    counts, one row per partition) plus its index inside the partition. No step
    sees more than one partition, so the list can be of any size. ``order`` must
    be unique for the numbering to be deterministic.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    cols = [F.col(c) for c in order]
    ordered = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols)
    tagged = _materialised_positions(ordered)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_pid",
        (F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    # One row per partition: a broadcast whose size is bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        position, F.coalesce(F.col("_off"), F.lit(0)) + F.col("_idx") + 1
    )
    return numbered.withColumn(batch, (F.floor((F.col(position) - 1) / size) + 1).cast("int")).drop(
        "_pid", "_idx", "_off"
    )
