"""Hard negatives for contrastive training, by exact inner products of many vectors at once.

A hard negative scores almost as high with an anchor as a positive does, but has another label.
Scores are inner products of whole numbers, so they are exact and ties are real ties.

Several candidates are multiplied at a time: each component is shifted to be non-negative, and the
components of two or more candidates are set side by side as fields of one wide integer. One
product with an anchor's component then serves all of them, and the fields of the sum are their
scores. Integers below 2**53 are held in doubles, where a product of matrices is exact; larger
ones are Python's own, of any size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arrears.llm.staging import staged

# A task holds about this many components of candidates at a time.
CELL_COMPONENTS = 1 << 23
# Scores of a block of anchors with all candidates of a task.
BLOCK_SCORES = 1 << 22
EXACT_BITS = 53
LONG = np.iinfo(np.int64)


def mine(
    vectors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, anchor_step: int = 100, scale: int = 256
) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score nearly as high as the positive.

    ``vectors`` has vec_id, embedding and label; other columns are ignored. A component x counts as
    floor(``scale`` * x). Anchors are the rows whose vec_id is divisible by ``anchor_step``, and an anchor's
    positives the ``positives`` highest other rows of its label. Returned are anchor_id, positive_id, rank
    (from 1), negative_id, positive_score and negative_score for the first ``negatives`` rows of other labels
    that score no more than the positive and at least ``least_percent`` per cent of it. Higher scores come
    first, ties by smaller vec_id.

    Rows with a null id, label, vector or component, or a component that is not finite, take no part. Of rows
    with the same vec_id the one with the smallest label and vector counts. Only vectors of equal length are
    compared, and empty ones never. A score beyond the range of a long counts as that range's end.
    """
    sound = f"size(v) > 0 and forall(v, x -> x is not null and not isnan(x) and abs({scale}D * x) < double('infinity'))"
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), "label", F.col("embedding").alias("v"))
    if rows.schema["v"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("v", F.col("v").cast("array<double>"))
    rows = rows.where("id is not null and label is not null and v is not null").where(sound)
    rows = staged(rows.groupBy("id").agg(F.min(F.struct("label", "v")).alias("x")).select("id", "x.*"), "vectors")

    anchors = rows.where(F.col("id") % anchor_step == 0)
    size = f"aggregate(v, 0D, (s, x) -> s + abs({scale}D * x) + 1)"
    largest = f"aggregate(v, 0D, (s, x) -> greatest(s, abs({scale}D * x) + 1))"
    total, longest, largest = rows.agg(F.sum(F.size("v")), F.max(F.expr(size)), F.max(F.expr(largest))).first()
    cells = max(-(-(total or 0) // CELL_COMPONENTS), vectors.sparkSession.sparkContext.defaultParallelism)
    width = int(2 * (largest or 1)).bit_length() + int(longest or 1).bit_length() + 1

    same = _scored(rows, anchors.withColumn("wanted", F.expr("array(0L)")), cells, _best_of_label(positives, scale, width))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    same = same.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    same = staged(same.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    wanted = same.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("wanted"))
    other = _scored(rows, anchors.join(wanted, "id"), cells, _best_of_others(negatives, least_percent, scale, width))
    order = Window.partitionBy("anchor_id", "wanted").orderBy(F.desc("score"), "vec_id")
    other = other.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    other = other.withColumnsRenamed({"wanted": "positive_score", "vec_id": "negative_id", "score": "negative_score"})
    return same.join(other, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _scored(rows: DataFrame, anchors: DataFrame, cells: int, choose) -> DataFrame:
    """What ``choose`` takes from every anchor's scores with each cell of rows.

    The rows are dealt over cells that fit into a task. All anchors pass through each cell in small batches,
    after its rows, so a task never holds more than one batch of them.
    """
    held = rows.select(F.pmod(F.xxhash64("id"), F.lit(cells)).cast("int").alias("cell"), F.lit(0).alias("side"), "id", "label", "v",
                       F.expr("array(0L)").alias("wanted"))
    passing = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell"), F.lit(1).alias("side"), "id", "label", "v", "wanted")
    dealt = held.union(passing).repartitionById(cells, "cell").sortWithinPartitions("side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, cell = [], None
        for batch in batches:
            passing = batch.column("side").to_numpy() == 1
            split = int(np.argmax(passing)) if passing.any() else len(passing)
            if split:
                kept.append(batch.slice(0, split))
            if split < len(passing) and kept:
                cell = cell or Cell(pa.Table.from_batches(kept))
                yield from choose(cell, batch.slice(split))

    return dealt.drop("cell").mapInArrow(compare, "anchor_id long, wanted long, vec_id long, score long")


def _components(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)


def _by_length(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Each length of vector, and the numbers of the rows that have it."""
    lengths = rows.column("v").combine_chunks() if isinstance(rows, pa.Table) else rows.column("v")
    lengths = lengths.value_lengths().to_numpy()
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


class Cell:
    """The candidates of one task by length of vector, each with ids in ascending order."""

    def __init__(self, rows: pa.Table):
        self.parts = {}
        for length, at in _by_length(rows):
            part = rows.take(pa.array(at))
            ids = part["id"].to_numpy()
            order = np.argsort(ids)
            self.parts[length] = (ids[order], part["label"].to_numpy()[order], _components(part["v"], length)[order])
        self.packed = {}

    def scores_of(self, length: int, scale: int, width: int) -> Packed:
        """All candidates of this length, packed once."""
        if length not in self.packed:
            self.packed[length] = Packed(self.parts[length][2], scale, width)
        return self.packed[length]


def _whole(vectors: np.ndarray, scale: int, exact: bool) -> np.ndarray:
    whole = np.floor(scale * vectors)
    return whole if exact else np.array([[int(x) for x in row] for row in whole], dtype=object).reshape(whole.shape)


class Packed:
    """Candidates side by side in wide integers, ready to be multiplied by anchors.

    ``width`` is the number of bits that any sum of products needs, with its sign.
    """

    def __init__(self, vectors: np.ndarray, scale: int, width: int):
        self.scale, self.width, self.rows = scale, width, len(vectors)
        self.exact = width <= EXACT_BITS
        fields = EXACT_BITS // width if self.exact else 8
        whole = _whole(vectors, scale, self.exact)
        self.bias = max(0, -int(whole.min()))
        step = -(-len(whole) // fields)
        self.shifts = [width * i for i in range(fields)]
        self.wide = np.zeros((step, whole.shape[1]), dtype=whole.dtype)
        for i, shift in enumerate(self.shifts):
            part = whole[i * step : (i + 1) * step] + self.bias
            self.wide[: len(part)] += part * (1 << shift)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """The inner product of every anchor (row) with every candidate (column)."""
        whole = _whole(anchors, self.scale, self.exact)
        sums, lengths = whole @ self.wide.T, whole.sum(1)[:, None]
        if self.exact:
            sums, lengths = sums.astype(np.int64), lengths.astype(np.int64)
        half = 1 << (self.width - 1)
        sums = sums + sum(half << shift for shift in self.shifts)  # no field is negative, so none borrows from the next
        out = np.concatenate([(sums >> shift) & (2 * half - 1) for shift in self.shifts], axis=1)[:, : self.rows]
        out = out - (half + self.bias * lengths)
        return np.clip(out, LONG.min, LONG.max).astype(np.int64)


def first_by_score(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, equal ones in the order given."""
    at = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        at = np.concatenate((above, np.flatnonzero(scores == least)[: k - len(above)]))
    return at[np.lexsort((at, ~scores[at]))]


def _found(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        columns = [np.concatenate([np.broadcast_to(r[i], r[2].shape) for r in rows]) for i in range(4)]
        yield pa.record_batch(columns, names=["anchor_id", "wanted", "vec_id", "score"])


def _best_of_label(k: int, scale: int, width: int):
    """The ``k`` highest other rows of the anchor's own label."""

    def choose(cell: Cell, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for length, at in _by_length(anchors):
            if length not in cell.parts:
                continue
            ids, labels, vectors = cell.parts[length]
            part = anchors.take(pa.array(at))
            own_ids, own_labels, own = part.column("id").to_numpy(), part.column("label").to_numpy(), _components(part.column("v"), length)
            for label in np.unique(own_labels):
                like = np.flatnonzero(labels == label)
                mine = np.flatnonzero(own_labels == label)
                if not len(like):
                    continue
                packed = Packed(vectors[like], scale, width)
                step = max(1, BLOCK_SCORES // len(like))
                for start in range(0, len(mine), step):
                    block = mine[start : start + step]
                    for anchor, scores in zip(own_ids[block], packed.scores(own[block])):
                        best = first_by_score(scores, k + 1)
                        best = best[ids[like[best]] != anchor][:k]
                        rows.append((anchor, 0, ids[like[best]], scores[best]))
        yield from _found(rows)

    return choose


def _best_of_others(k: int, least_percent: int, scale: int, width: int):
    """For every wanted score, the ``k`` highest rows of other labels between a share of it and itself."""

    def choose(cell: Cell, anchors: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = []
        for length, at in _by_length(anchors):
            if length not in cell.parts:
                continue
            ids, labels, _ = cell.parts[length]
            packed = cell.scores_of(length, scale, width)
            part = anchors.take(pa.array(at))
            own_ids, own_labels, own = part.column("id").to_numpy(), part.column("label").to_numpy(), _components(part.column("v"), length)
            wanted = part.column("wanted").to_pylist()
            step = max(1, BLOCK_SCORES // len(ids))
            for start in range(0, len(at), step):
                for i, scores in enumerate(packed.scores(own[start : start + step]), start):
                    ranges = [(-(-least_percent * score // 100), score) for score in wanted[i]]
                    near = (scores >= min(r[0] for r in ranges)) & (scores <= max(wanted[i])) & (labels != own_labels[i])
                    near = np.flatnonzero(near)
                    for low, high in ranges:
                        fit = near[(scores[near] >= low) & (scores[near] <= high)]
                        best = fit[first_by_score(scores[fit], k)]
                        rows.append((own_ids[i], high, ids[best], scores[best]))
        yield from _found(rows)

    return choose
