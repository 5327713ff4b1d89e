"""Approximate nearest neighbours with a forest of random-projection trees.

Every tree halves the space again and again by hyperplanes between two sampled vectors. A
query walks all trees through one shared priority queue: the branch whose hyperplane is nearest
is opened next, whichever tree it is in, until enough leaves are found. The vectors of these
leaves are candidates, and their exact products with the query decide.

A tree has the same number of leaves however large the table is, and a query opens the same
share of them. So the rows between steps grow with the table alone, and a leaf, which grows
too, is compared in blocks as products of matrices.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arrears.llm.staging import staged

TREES = 8
# The hyperplanes are fitted on about this many vectors; every vector is indexed.
SAMPLE = 20_000
LEAVES = 32
# A small table has fewer leaves, of this many rows at least.
MIN_LEAF = 128
# Leaves a query opens over all trees; a tree has LEAVES.
OPENED = 40
# A leaf is compared in blocks of about this many rows.
BLOCK_ROWS = 32_768
QUERY_ROWS = 256


@dataclass
class Tree:
    """Nodes in an array: a plane and its offset, and the two nodes below; a leaf has a negative number there."""

    planes: np.ndarray
    offsets: np.ndarray
    below: np.ndarray
    leaves: int


def grown(vectors: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """A tree over the sample, split between two random vectors until ``leaf`` or fewer are left."""
    planes, offsets, below, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            plane = a - b
            length = np.linalg.norm(plane)
            side = vectors[rows] @ plane
            cut = np.median(side)
            left = side <= cut
            if length > 0 and left.any() and not left.all():
                node = len(planes)
                planes.append(plane / length)
                offsets.append(cut / length)
                below.append(None)
                below[node] = (grow(rows[left]), grow(rows[~left]))
                return node
        leaves += 1
        return -leaves

    root = grow(np.arange(len(vectors)))
    width = vectors.shape[1] if len(vectors) else 0
    if root < 0:
        return Tree(np.zeros((0, width)), np.zeros(0), np.zeros((0, 2), np.int64), 1)
    return Tree(np.array(planes), np.array(offsets), np.array(below), leaves)


def leaf_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of each vector, from 0 on."""
    at = np.full(len(vectors), 0 if len(tree.planes) else -1)
    while (open_ := np.flatnonzero(at >= 0)).size:
        node = at[open_]
        side = np.einsum("ij,ij->i", vectors[open_], tree.planes[node]) > tree.offsets[node]
        at[open_] = tree.below[node, side.astype(int)]
    return -at - 1


def leaves_near(trees: list[Tree], query: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """The first leaves, as (tree, leaf), that the shared queue reaches."""
    sides = [t.planes @ query - t.offsets for t in trees]
    queue = [(-math.inf, i, 0 if len(t.planes) else -1) for i, t in enumerate(trees)]
    found = []
    while queue and len(found) < wanted:
        far, i, node = heapq.heappop(queue)
        if node < 0:
            found.append((i, -node - 1))
            continue
        side = sides[i][node]
        left, right = trees[i].below[node].tolist()
        near, other = (right, left) if side > 0 else (left, right)
        heapq.heappush(queue, (far, i, near))
        heapq.heappush(queue, (max(far, abs(float(side))), i, other))
    return found


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Equally long vectors of a list column as the rows of a matrix in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)


def nearest(vectors: DataFrame, k: int = 20, query_step: int = 20, seed: int = 3) -> DataFrame:
    """The ``k`` largest inner products of every query with all other vectors.

    ``vectors`` has vec_id and embedding; other columns are ignored. Queries are the rows whose vec_id
    is divisible by ``query_step``. Returns query_id, rank (from 1), vec_id and score, the product in double
    precision; ties go to the smaller vec_id, and a query with fewer candidates has fewer rows. Null, empty
    and zero vectors and those with null or non-finite components take no part. All vectors must be of one
    length; those of another length than most of the sample take no part either.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("v"))
    stored = vectors.schema["v"].dataType.simpleString()
    if stored != "array<float>":
        stored = "array<double>"
        vectors = vectors.withColumn("v", F.col("v").cast(stored))
    sound = "exists(v, x -> x <> 0) and forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = vectors.where("id is not null and v is not null and size(v) > 0").where(sound)
    total = vectors.count()
    share = min(1.0, SAMPLE / max(1, total))
    sample = vectors.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * SAMPLE)
    sample = sample.orderBy("id").toArrow()["v"].to_pylist()
    width = Counter(map(len, sample)).most_common(1)[0][0] if sample else 0
    sample = [x for x in sample if len(x) == width]
    sample = np.array(sample, float).reshape(len(sample), width)
    rng = np.random.default_rng(seed)
    trees = [grown(sample, max(MIN_LEAF, -(-len(sample) // LEAVES)), rng) for _ in range(TREES)]
    shared = spark.sparkContext.broadcast(trees)
    vectors = vectors.where(F.size("v") == width)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column(1), width)
                for i, tree in enumerate(shared.value):
                    yield pa.record_batch([np.full(len(rows), i), leaf_of(tree, rows), *batch.columns], names=["tree", "leaf", "id", "v"])

    def open_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(start, QUERY_ROWS)
                found = [leaves_near(shared.value, v, OPENED) for v in _matrix(part.column(1), width)]
                tree, leaf = np.array([x for leaves in found for x in leaves]).T
                part = part.take(pa.array(np.repeat(np.arange(len(found)), [len(leaves) for leaves in found])))
                yield pa.record_batch([tree, leaf, *part.columns], names=["tree", "leaf", "id", "v"])

    schema = f"tree long, leaf long, id long, v {stored}"
    rows = vectors.mapInArrow(place, schema)
    # A leaf is compared in blocks of bounded size, however many rows it has.
    sizes = rows.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    sizes = staged(sizes, "leaf-sizes")
    rows = rows.join(sizes, ["tree", "leaf"]).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks"))).drop("blocks")
    queries = vectors.where(F.col("id") % query_step == 0).mapInArrow(open_, schema).join(sizes, ["tree", "leaf"])
    queries = queries.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).drop("blocks")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, matrix = right["id"].to_numpy(), _matrix(right["v"], width)
            for start in range(0, left.num_rows, QUERY_ROWS):
                part = left.slice(start, QUERY_ROWS)
                found += best_of(part["id"].to_numpy(), _matrix(part["v"], width), ids, matrix, k)
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    key = ["tree", "leaf", "block"]
    found = queries.groupBy(*key).cogroup(rows.groupBy(*key)).applyInArrow(compare, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))  # several trees find the same pair
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, matrix: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` best rows of ``matrix`` for every query but the query itself, as (query ids, row ids, scores).

    A product of matrices may round equal vectors differently by their places. So it only finds the rows
    near or above the ``k``-th score, and sums taken row by row, which agree for equal vectors, rank those.
    """
    rough = queries @ matrix.T
    rough[query_ids[:, None] == ids] = -np.inf
    edge = max(0, len(ids) - k)
    least = np.partition(rough, edge, axis=1)[:, edge]
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(matrix, axis=1).max()
    out = []
    for query_id, query, scores, limit in zip(query_ids, queries, rough, least - slack):
        at = np.flatnonzero((scores >= limit) & (ids != query_id))
        exact = (matrix[at] * query).sum(1)
        best = np.lexsort((ids[at], -exact))[:k]
        out.append((np.full(len(best), query_id), ids[at[best]], exact[best]))
    return out
