"""Spelling variants: rare words that differ from a much more frequent one by a single letter.

Words are compared in dense tiles. The words of a tile stand as rows of a matrix of code points,
padded to equal length, once from their first letter on and once from their last. Two words differ
by one inserted, deleted or replaced letter exactly when the part they share at the front and the
part they share at the back together reach the length of the longer word less one.

One edit leaves the front half or the back half of the longer word whole. So only words that share
such a half ever meet in a tile, and a half that very many words share is cut into tiles of bounded
size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from arrears.llm.staging import staged

# Letters that make up a word, once A-Z is lower-cased.
LETTERS = "a-zÀ-ÿ"
# Different words that a task counts before it passes their counts on.
COUNTED = 200_000
TILE_WORDS = 512
TILE_CELLS = 1 << 22


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of the texts with the more frequent word that it is a misspelling of, if any.

    Words are runs of letters of at least ``min_length`` code points with at least ``min_count``
    occurrences over all texts; only A-Z is lower-cased. Two words are near if one inserted, deleted or
    replaced code point makes them equal. A word's form is its near word with the most occurrences (of
    equal ones the first in code-point order) if that has ``ratio`` times the word's own or more. Returns
    word, form, root (the last word on the way from form to form, or the word itself), n (occurrences),
    n_near (near words) and form_n (occurrences of the form).

    ``docs`` has text; other columns are ignored. A null text has no words, repeated rows count each time,
    and an empty table gives an empty result.
    """
    words = staged(word_counts(docs, min_length).where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = words.join(near, "word", "left").withColumn("formed", F.expr(f"-best.n >= {ratio} * n"))
    near = near.select(
        "word", F.expr("if(formed, best.word, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.expr("if(formed, -best.n, null)").alias("form_n"),
    )
    near = staged(near, "near-words")
    roots = last_forms(near.where("form is not null").select("word", F.col("form").alias("root")))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def word_counts(docs: DataFrame, min_length: int) -> DataFrame:
    """Occurrences of every word of at least ``min_length`` code points, as (word, n)."""
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if text:
                    counts.update(word.findall(text.encode().lower().decode()))  # bytes know only A-Z
                if len(counts) >= COUNTED:
                    yield pa.record_batch([list(counts), list(counts.values())], names=["word", "n"])
                    counts = Counter()
        yield pa.record_batch([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among (word, n), once in each direction, as (word, near, near_n)."""
    halves = words.withColumn("longer", F.explode(F.expr("array(length(word), length(word) + 1)")))
    halves = halves.withColumn("half", F.explode(F.expr("""array(
        struct(false as back, left(word, cast(longer div 2 as int)) as letters),
        struct(true as back, right(word, cast(longer div 2 as int)) as letters))""")))
    halves = halves.select("word", "n", "longer", "half.back", "half.letters")
    key = ["longer", "back", "letters"]
    shared = halves.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1")
    halves = halves.join(shared, key).withColumn("blocks", F.ceil(F.col("size") / TILE_WORDS))
    halves = halves.withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")))
    tiles = F.expr("transform(sequence(0L, blocks - 1), x -> struct(least(x, block) as one, greatest(x, block) as other))")
    tiles = halves.withColumn("tile", F.explode(tiles)).groupBy(*key, "tile")
    tiles = tiles.agg(F.collect_list(F.struct("word", "n", "block")).alias("rows")).where("size(rows) > 1")
    return tiles.select("longer", "back", (F.col("tile.one") != F.col("tile.other")).alias("crossing"), "rows").mapInArrow(
        _compared, "word string, near string, near_n long"
    )


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column("rows")
        ends, rows = rows.offsets.to_numpy(), rows.values
        words, counts, blocks = (rows.field(i) for i in range(3))
        text, block = words.to_numpy(zero_copy_only=False), blocks.to_numpy()
        found = [np.zeros((2, 0), np.int64)]
        for i, (longer, back, crossing) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("longer", "back", "crossing")))):
            span = slice(ends[i], ends[i + 1])
            pairs = near_pairs(text[span], longer, longer // 2 if back else 0)
            if crossing:  # each half of the tile has been compared within itself elsewhere
                pairs = pairs[:, block[span][pairs[0]] != block[span][pairs[1]]]
            found.append(pairs + ends[i])
        word, near = np.concatenate(found, axis=1)
        yield pa.record_batch([words.take(pa.array(word)), words.take(pa.array(near)), counts.take(pa.array(near))], names=["word", "near", "near_n"])


def near_pairs(words: np.ndarray, longer: int, front_below: int = 0) -> np.ndarray:
    """Places of all near words whose longer one has ``longer`` code points, in both directions.

    With ``front_below``, only pairs that share fewer code points than that at the front.
    """
    front, back = (_code_points(w, longer) for w in (words, [w[::-1] for w in words]))
    full = np.array([len(w) == longer for w in words])
    step = max(1, TILE_CELLS // (len(words) * (longer + 1)))
    out = []
    for start in range(0, len(words), step):
        same_front, same_back = (_shared(m[start : start + step], m) for m in (front, back))
        near = (same_front + same_back >= longer - 1) & (full[start : start + step, None] | full)
        if front_below:
            near &= same_front < front_below
        one, other = np.nonzero(near)
        out.append(np.stack((one + start, other))[:, one + start != other])
    return np.concatenate(out, axis=1)


def _code_points(words, length: int) -> np.ndarray:
    return np.array(list(words), dtype=f"<U{length}").view(np.uint32).reshape(len(words), length)


def _shared(some: np.ndarray, all_: np.ndarray) -> np.ndarray:
    """How many code points each row of ``some`` shares with each of ``all_`` before the first difference."""
    differ = np.ones((len(some), len(all_), some.shape[1] + 1), bool)
    np.not_equal(some[:, None], all_, out=differ[:, :, :-1])
    return differ.argmax(axis=2)


def last_forms(links: DataFrame) -> DataFrame:
    """Follow links (word, root) to their ends; each step doubles the way covered.

    Counts grow along a way by a fixed factor at least, so a few steps reach the end of any.
    """
    links = staged(links, "forms")
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = links.select("word", "root").join(further, "root", "left")
        links = staged(links.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
