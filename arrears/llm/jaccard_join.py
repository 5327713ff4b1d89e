"""Exact set-similarity join on word shingles, with skipping by set relations.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join indexes the first few shingles of every set, rarest first,
because similar sets must share one of those (the prefix filter). How rare a
shingle is follows from how frequent its words are, and from a list of those that
very many texts share. The join skips work in two ways:

* The lists of the index are cut into blocks by the position that the shingle has
  in the set. Two sets whose first common shingle stands at positions p and q
  differ in p + q shingles at least, so a set never visits the blocks where that
  sum is too large.
* A set takes over the answers of a set it is known to resemble. Every set is
  first compared with one representative per list only. Sets linked that way
  share their component, and the second pass compares sets only across
  components. A group of copies therefore never becomes all of its pairs, and
  yet no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from arrears.llm.components import connected
from arrears.llm.shingles import shingle_hashes, shingle_sums, slices, word_hashes
from arrears.llm.staging import staged

# A shingle in at least this share of the texts sorts behind the rarer ones. At most
# (shingles per text) / share of them can exist, whatever the size of the corpus.
COMMON_SHARE = 0.0001
# A word with at least this share of all words counts as frequent; at most 1 / share words can.
FREQUENT_SHARE = 0.00001
# A shingle is a number: 57 bits of its hash, above them its place in the order of rarity.
HASH_BITS = 57
POSITION_BLOCKS = 2


def shingle_classes(
    docs: DataFrame, words: int = 3, percent: int = 90, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per text: id, number of distinct shingles, and the smallest id its links lead to.

    Two texts link when 100 * |common shingles| >= ``percent`` * |all their shingles|.
    Returns (doc_id, n_shingles, component_id), one row per input row. A text with fewer
    than ``words`` words has its whole word sequence as its one shingle. A null, empty or
    blank text has none, links with nothing and is its own component. Repeated ids are
    taken as rows of one document. Further columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    frequent = _frequent_words(docs)
    common = _common_shingles(docs, words, frequent)
    sets = staged(docs.mapInArrow(_describe(words, percent, frequent, common), _SET), "shingle-sets")
    classes = staged(
        sets.where("n > 0").groupBy("same").agg(F.min(F.struct("id", "n", "prefix", "parity")).alias("x")).select("same", "x.*"),
        "shingle-classes",
    )
    postings = classes.select("id", "n", F.posexplode("prefix").alias("p", "shingle"))
    lists = postings.groupBy("shingle").agg(F.count("*").alias("size"), F.min("id").alias("first")).where("size > 1")
    postings = staged(postings.join(lists, "shingle").select("shingle", "first", "id", "n", "p"), "shingle-lists")

    parity = classes.select("id", "n", "parity")

    near = postings.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    near = near.join(_named(parity, "a"), "a").join(_named(parity, "b"), "b").where(_may_link(percent)).select("a", "b")
    members = _members(words, frequent, common)
    links = staged(_verified(staged(near, "shingle-pairs"), docs, members, percent), "shingle-links")
    found = connected(links)

    open_lists = postings.join(found, "id", "left").withColumn("c", F.coalesce("component_id", "id"))
    mixed = open_lists.groupBy("shingle").agg(F.min("c").alias("lo"), F.max("c").alias("hi")).where("lo < hi")
    open_lists = open_lists.join(mixed.select("shingle"), "shingle", "left_semi").join(parity.drop("n"), "id")
    across = staged(_across(open_lists, percent), "shingle-pairs")
    more = staged(_verified(across, docs, members, percent), "shingle-links")
    found = connected(links.union(more))

    roots = classes.select("same", "id").join(found, "id", "left").select("same", F.coalesce("component_id", "id").alias("root"))
    return sets.join(roots, "same", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("root", "id").alias("component_id")
    )


_SET = "id long, n long, same binary, prefix array<long>, parity array<long>"


def _frequent_words(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the frequent words over all texts, sorted, and how often each doubles the least share.

    A word that reaches the share overall reaches it within some batch, so batches send only those.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [word_hashes(data, offsets)[0] for _, _, data, offsets in slices(batch.column(0))]
            values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
            total = int(counts.sum())
            keep = counts >= max(2, FREQUENT_SHARE * total)
            values, counts = np.append(values[keep].view(np.int64), 0), np.append(counts[keep], total)  # 0 stands for all words
            yield pa.record_batch([values, counts.astype(np.int64)], names=["word", "n"])

    found = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    found = staged(found, "word-counts")
    total = found.where("word = 0").agg(F.sum("n")).first()[0] or 0
    found = found.where((F.col("word") != 0) & (F.col("n") >= FREQUENT_SHARE * total)).toArrow()
    words, share = found["word"].to_numpy().view(np.uint64), found["n"].to_numpy() / max(1, total)
    order = np.argsort(words)
    return words[order], np.log2(share[order] / FREQUENT_SHARE).astype(np.int64) + 1


def _common_shingles(docs: DataFrame, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Shingles in a share of the texts of at least COMMON_SHARE, over all texts.

    One that reaches the share overall reaches it within some batch, so batches send
    only those, and what comes back has a bound that does not grow with the corpus.
    It decides only the order in which shingles are indexed, never a result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.unique(s) for _, s in _sets(batch.column(0), words, frequent)]
            values, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.int64)]), return_counts=True)
            keep = counts >= max(2, COMMON_SHARE * len(batch))
            yield pa.record_batch([values[keep], counts[keep].astype(np.int64)], names=["shingle", "n"])

    total = docs.count()
    rows = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = rows.where(F.col("n") >= max(2.0, COMMON_SHARE * total)).select("shingle").toArrow()
    return np.sort(found.column(0).to_numpy().astype(np.int64))


def _sets(texts: pa.Array, words: int, frequent: tuple[np.ndarray, np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingles (not yet distinct) of each text, those of rarer words being smaller numbers."""
    known, doublings = frequent
    for first, end, data, offsets in slices(texts):
        found, starts = word_hashes(data, offsets)
        hashes, bounds = shingle_hashes(found, starts, words)
        hashes = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64)
        if len(known) and len(found):
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            weights = np.where(known[at] == found, doublings[at], 0)
            hashes |= np.minimum(shingle_sums(weights, starts, words) // words, 15) << HASH_BITS
        for row in range(end - first):
            yield first + row, hashes[bounds[row] : bounds[row + 1]]


def _ordered(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Distinct shingles in the order of the index: the common ones last."""
    out = np.unique(shingles)
    if len(common) and len(out):
        at = np.minimum(np.searchsorted(common, out), len(common) - 1)
        hot = common[at] == out
        if hot.any():
            out = np.concatenate((out[~hot], out[hot] | (1 << 62)))
    return out


def _max_difference(n: int, percent: int) -> int:
    """The most shingles by which a set of n differs from one it links with."""
    return n * (100 - percent) // percent


def _describe(words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray], common: np.ndarray):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            n, same, prefix, parity = [], [], [], []
            for _, shingles in _sets(batch.column(1), words, frequent):
                values = _ordered(shingles, common)
                n.append(len(values))
                same.append(hashlib.blake2b(values, digest_size=16).digest() if len(values) else None)
                prefix.append(values[: len(values) - (len(values) * percent + 99) // 100 + 1] if len(values) else values)
                bits = 64
                while bits < 4 * _max_difference(len(values), percent):
                    bits *= 2
                odd = np.bincount(values % bits, minlength=bits) & 1
                parity.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            lists = pa.list_(pa.int64())
            yield pa.record_batch(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.binary()), pa.array(prefix, lists), pa.array(parity, lists)],
                names=["id", "n", "same", "prefix", "parity"],
            )

    return describe


def _members(words: int, frequent: tuple[np.ndarray, np.ndarray], common: np.ndarray):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_ordered(s, common) for _, s in _sets(batch.column(1), words, frequent)]
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.int64()))], names=["id", "shingles"])

    return members


def _named(sets: DataFrame, side: str) -> DataFrame:
    return sets.toDF(*(side if c == "id" else f"{c}_{side}" for c in sets.columns))


def _room(percent: int) -> str:
    """How many shingles two linked sets of sizes n_a and n_b may differ in."""
    return f"(n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent}))"


def _may_link(percent: int) -> str:
    """False only where sizes or parity bits prove that two sets do not link.

    Each shingle that only one of the sets has flips one parity bit, so the bits
    differ in no more places than the sets do. The larger of two bit fields folds onto
    the smaller one; sizes this close differ by one doubling at most.
    """
    k = "least(size(parity_a), size(parity_b))"
    a, b = (f"if(size({p}) > {k}, zip_with(slice({p}, 1, {k}), slice({p}, {k} + 1, {k}), (x, y) -> x ^ y), {p})" for p in ("parity_a", "parity_b"))
    return f"""100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) and
        aggregate(zip_with({a}, {b}, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x) <= {_room(percent)}"""


def _across(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of one list that may link and are in different components, once each.

    Linked sets differ in size by a factor of 100 / percent at most, so the smaller one
    meets only its own size band and the next, and there only the position blocks that
    leave room for a link.
    """
    band = f"cast(floor(ln(n) / ln({100 / percent}) + 1e-9) as int)"
    largest = f"pow({100 / percent}, band + 1)"
    width = f"greatest(1, ceil({largest} * {(100 - percent) / 100 / POSITION_BLOCKS}))"
    last = f"floor(((n + {largest}) * {(100 - percent) / (100 + percent)} + 1 - p) / {width})"
    lists = lists.select("shingle", "id", "c", "n", "p", "parity", F.expr(band).alias("band"))
    index = lists.withColumn("block", F.expr(f"floor(p / {width})"))
    probe = lists.withColumn("band", F.explode(F.expr("array(band, band + 1)"))).where(f"{last} >= 0")
    probe = probe.withColumn("block", F.explode(F.expr(f"sequence(0, {last})")))
    keys = ["shingle", "band", "block"]
    rest = {"id": "{}", "c": "c_{}", "n": "n_{}", "p": "p_{}", "parity": "parity_{}"}
    probe, index = (df.withColumnsRenamed({k: v.format(x) for k, v in rest.items()}) for df, x in ((probe, "a"), (index, "b")))
    return (
        probe.join(index, keys)
        .where("c_a <> c_b and (n_a < n_b or n_a = n_b and a < b)")
        .where(f"p_a + p_b <= {_room(percent)}")
        .where(_may_link(percent))
        .select("a", "b")
        .distinct()
    )


def _verified(pairs: DataFrame, docs: DataFrame, members, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold, counted on the whole sets."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = staged(docs.join(ids, "id", "left_semi").mapInArrow(members, "id long, shingles array<long>"), "shingle-members")
    both = pairs.join(_named(sets, "a"), "a").join(_named(sets, "b"), "b")
    both = both.withColumn("common", F.size(F.array_intersect("shingles_a", "shingles_b")))
    return both.where(
        f"100 * common >= {percent} * (size(shingles_a) + size(shingles_b) - common)"
    ).select("a", "b")
