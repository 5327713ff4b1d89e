"""Mixing sources to target weights, in fixed-length blocks of words.

The words of every source are packed, document after document, into blocks of a
fixed length. Each source gets a number of slots that fills its target. The slots
are dealt over the output shards by multinomial draws, and a pseudorandom
permutation of the source's own block numbers decides which block a slot reads,
so that a source is read evenly and in an order that any task can compute alone.
The words left over after a source's last whole block come last in every pass, and the
last slot reads only as many words as the target still lacks. So even a source
smaller than one block meets its target to the word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from arrears.llm.staging import free_name, staged

BLOCK_WORDS = 128
SHARD_BLOCKS = 4096
MAX_REPEATS = 3
# Rows of a source are numbered within this many parts, so that one large source spreads over many tasks.
PARTS = 256
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` holds source and source_size. Sources in order of code point, null last,
    weigh 1, 2, 3 and so on in turn, and share the sum of all sizes by weight. No
    target exceeds MAX_REPEATS times its source's size; what is above is shared
    again by weight among the others until none is above.

    Sharing again until it settles gives every open source weight * level, where the
    level is the one at which the targets use up the total. Sources reach their limit
    in order of size / weight, so running sums over that order find it in one pass: the
    highest level that its own source can still take.
    The table has one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
    weighed = weighed.withColumn("full_at", F.lit(float(MAX_REPEATS)) * F.col("source_size") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(MAX_REPEATS * F.col("source_size")).over(before), F.lit(0))
    ) / F.sum("weight").over(onward)
    weighed = weighed.withColumn("level", level)
    settled = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return weighed.select(
        "source",
        "source_size",
        F.least(F.col("weight") * F.coalesce(settled, F.lit(0.0)), F.lit(float(MAX_REPEATS)) * F.col("source_size")).alias("target"),
    )


def taken_ranges(sized: DataFrame, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """What the mix takes: every read of a document's words, and the source targets.

    ``sized`` holds doc_id, source and size. The first result has a row for each slot and
    document in its block: doc_id, first word, number of words, shard, slot, and pass: how often the source had been read before.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(PARTS))
    sized = sized.select("doc_id", "source", "size", part.alias("part"))
    parts = sized.groupBy("source", "part").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))

    within = Window.partitionBy("source", "part").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.where("size > 0").withColumn("start", F.coalesce(F.sum("size").over(within), F.lit(0)))
    same = F.col("d.source").eqNullSafe(F.col("x.source")) & (F.col("d.part") == F.col("x.part"))
    placed = placed.alias("d").join(parts.alias("x"), same).select(
        "d.source", "doc_id", "size", (F.col("start") + F.col("base")).alias("start")
    )
    pieces = placed.withColumn(
        "block", F.explode(F.expr(f"sequence(start div {BLOCK_WORDS}, (start + size - 1) div {BLOCK_WORDS})"))
    ).select(
        "source",
        "block",
        "doc_id",
        F.expr(f"greatest(0, block * {BLOCK_WORDS} - start)").alias("first"),
        F.expr(f"least(size, (block + 1) * {BLOCK_WORDS} - start) - greatest(0, block * {BLOCK_WORDS} - start)").alias("words"),
        F.expr(f"greatest(0, start - block * {BLOCK_WORDS})").alias("ahead"),  # words of the block before this document
    )

    drawn = targets.where("source_size > 0").select("source", "source_size", F.round("target").cast("long").alias("wanted"))
    drawn = drawn.withColumns({
        "blocks": F.expr(f"(source_size + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}"),
        "rest": F.expr("wanted % source_size"),  # words of the last pass, which stops early
    })
    drawn = drawn.select(
        "source",
        F.expr(f"source_size div {BLOCK_WORDS}").alias("whole"),
        "blocks",
        F.expr(f"wanted div source_size * blocks + (rest + {BLOCK_WORDS - 1}) div {BLOCK_WORDS}").alias("slots"),
        F.expr(f"if(rest % {BLOCK_WORDS} = 0, {BLOCK_WORDS}, rest % {BLOCK_WORDS})").alias("last_words"),
    ).where("slots > 0")
    drawn = drawn.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / SHARD_BLOCKS).cast("long"))
    reads = drawn.mapInPandas(
        _deal(seed), "source string, shard long, first_slot long, slots long, whole long, blocks long, all_slots long, last_words long"
    )
    # The sources are in one task here. A fixed number keeps Spark from joining the small partitions again.
    reads = reads.repartition(int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "shard")
    reads = reads.withColumn("slot", F.explode(F.expr("sequence(first_slot, first_slot + slots - 1)")))
    most = F.when(F.col("slot") == F.col("all_slots") - 1, F.col("last_words")).otherwise(BLOCK_WORDS).alias("most")
    reads = reads.select("source", "shard", "slot", "whole", "blocks", most)
    reads = reads.mapInPandas(_permute(seed), "source string, shard long, slot long, pass long, block long, most long")
    same = F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.block") == F.col("p.block"))
    # Slots come out of one row per source, so Spark takes them for a small table and would broadcast them.
    taken = reads.hint("merge").alias("r").join(pieces.alias("p"), same & (F.col("ahead") < F.col("most")))
    words = F.least(F.col("words"), F.col("most") - F.col("ahead")).alias("words")
    return taken.select("doc_id", "first", words, "shard", "slot", "pass"), targets


def mixture(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes.

    ``docs`` has doc_id, source and text; other columns are ignored. Returns doc_id, size,
    source_size, target (of its source) and taken, one row per input row. A null, empty or
    blank text has size 0 and nothing taken. A null source is a source of its own. The words taken
    from a source are its target, rounded. No document gives more than MAX_REPEATS times its size, as no block is read more often.
    The draws depend on the seed and the data alone, so a rerun gives the same rows.
    """
    sized = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    taken, targets = taken_ranges(sized, seed)
    taken = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    same = F.col("d.source").eqNullSafe(F.col("t.source"))
    return (
        sized.alias("d")
        .join(targets.alias("t"), same)
        .select("doc_id", "size", "source_size", "target")
        .join(taken, "doc_id", "left")
        .select("doc_id", "size", "source_size", F.col("target").cast("double"), F.coalesce("taken", F.lit(0)).alias("taken"))
    )


def mixed_texts(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The documents as the mix takes them: a row for each pass over its source that reads some of a document.

    ``docs`` has doc_id, source, text and any other columns; all are returned. The text of a row holds the
    words that the pass reads, with the white space between them; separate parts are joined by a line feed.
    A document that every pass reads whole appears unchanged as often, and one without words never.
    """
    sized = staged(docs.select("doc_id", "source", n_words(F.col("text")).alias("size")), "document-sizes")
    taken, _ = taken_ranges(sized, seed)
    ranges = free_name(docs, "ranges")
    parts = taken.groupBy("doc_id", "pass").agg(F.array_sort(F.collect_list(F.struct("first", "words"))).alias(ranges))
    rows = docs.join(parts.drop("pass"), "doc_id").select(*docs.columns, ranges)
    names = docs.columns
    at = names.index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                texts = [_cut(t, p) for t, p in zip(rows.column(at).to_pylist(), rows.column(rows.num_columns - 1).to_pylist())]
                yield pa.record_batch(
                    [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(rows.columns[:-1])], names=names
                )

    return rows.mapInArrow(cut, docs.schema)


_WORD = re.compile(WORD)


def _cut(text: str, parts: list[dict]) -> str:
    """The given word ranges of a text; neighbouring ones are one."""
    joined: list[list[int]] = []
    for part in parts:
        first, end = part["first"], part["first"] + part["words"]
        if joined and joined[-1][1] == first:
            joined[-1][1] = end
        else:
            joined.append([first, end])
    words = [m.span() for m in _WORD.finditer(text)]
    if joined == [[0, len(words)]]:
        return text
    return "\n".join(text[words[a][0] : words[b - 1][1]] for a, b in joined)


def _generator(seed: int, source: str | None) -> np.random.Generator:
    return np.random.default_rng([seed, source is None, *(source or "").encode()])


def _deal(seed: int):
    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Multinomial counts per shard: each source's slots fall on the shards at random."""
        for frame in frames:
            for row in frame.itertuples(index=False):
                counts = _generator(seed, row.source).multinomial(row.slots, np.full(row.shards, 1 / row.shards))
                first = np.cumsum(counts) - counts
                out = pd.DataFrame({"source": row.source, "shard": np.arange(row.shards), "first_slot": first, "slots": counts})
                yield out[counts > 0].assign(whole=row.whole, blocks=row.blocks, all_slots=row.slots, last_words=row.last_words)

    return deal


def permuted(index: np.ndarray, n: int, keys: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0..n-1 sends each index.

    A Feistel network permutes the next even power of two; values outside are sent
    on until they fall inside, which keeps it one to one.
    """
    half = max(1, (max(2, n) - 1).bit_length() + 1 >> 1)
    mask = np.uint64((1 << half) - 1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> np.uint64(half), out[todo] & mask
        for key in keys:
            f = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            f = (f ^ (f >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((f >> np.uint64(32)) & mask)
        out[todo] = (left << np.uint64(half)) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def _permute(seed: int):
    def permute(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source, rows in frame.groupby("source", dropna=False, sort=False):
                source = None if pd.isna(source) else source
                whole, n = int(rows["whole"].iloc[0]), int(rows["blocks"].iloc[0])
                slots = rows["slot"].to_numpy()
                block = slots % n
                full = block < whole
                keys = _generator(seed + 1, source).integers(0, 2**63, 4, dtype=np.uint64)
                block[full] = permuted(block[full], whole, keys)
                yield pd.DataFrame(
                    {
                        "source": source,
                        "shard": rows["shard"].to_numpy(),
                        "slot": slots,
                        "pass": slots // n,
                        "block": block,
                        "most": rows["most"].to_numpy(),
                    }
                )

    return permute
