"""Scoring texts with a language model: word counts of a corpus and causal self-attention.

The probability of a word is a mixture of its share of the corpus and of the product that the
attention model gives its subwords after the words before. Both learn from every training text. The
attention model starts from a first fit to a few texts. Each task then improves a copy of it with the
gradients of all its texts, and the copies are averaged by the tokens they have seen.
"""

from __future__ import annotations

import functools
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from arrears.llm.attention import SUBWORDS, WINDOW, Attention, Learner, Subwords, first_merges, trained, windows
from arrears.llm.shingles import slices, word_hashes
from arrears.llm.staging import staged

# Words with at least 1 / FREQUENT of all tokens: FREQUENT at most, whatever the size of the corpus.
FREQUENT = 1 << 18
# The attention model starts from a fit to about this many whole texts, before it learns from all of them.
START_TEXTS = 1000
# Neighbouring windows whose gradients make one step, and the size of the first step of a task.
STEP_WINDOWS = 128
STEP_RATE = 0.01
# Share of the corpus counts in the probability of a word.
COUNTS_WEIGHT = 0.3
_HELD_WORDS = 1_000_000


def held_out(doc_id: Column) -> Column:
    """One text in seven, by its id; the model does not learn from these."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 7 == 2


def score_texts(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Log10 probability of every whole text, by the model and by word counts alone.

    ``docs`` has doc_id and text; other columns are ignored. A text is its words, A-Z in lower case, and
    an end, which counts as a token. Returns doc_id, held_out, n_tokens, n_known (tokens that the training
    texts have), train_tokens (N, all their tokens), base_score and score, one row per input row.

    base_score sums log10((c + 1) / (N + 1 * (V + 1))) with c the token's count and V the number of distinct
    tokens. A null, empty or blank text is an end alone. Without training texts every count is 0.
    ``ranks`` is a byte-level rank file, by default byte_bpe_multi_50k.tiktoken in TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    train = docs.where(~held_out(F.col("id")))
    counts = train.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = staged(counts, "word-counts")
    n_texts = train.count()
    n_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n = n_words + n_texts
    below = n + distinct + (n_texts > 0) + 1

    frequent = counts.where(F.col("n") * FREQUENT >= n).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    frequent = (frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order])

    merges = first_merges(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    model = _fitted(train, merges, n_texts)
    shared = spark.sparkContext.broadcast((merges, model, frequent, n, n_texts, below))

    scored = docs.mapInArrow(
        _score(shared), "id long, n_tokens long, known long, base double, score double, words array<long>, chances array<float>"
    )
    scored = staged(scored, "text-scores")
    rare = scored.select("id", F.explode(F.arrays_zip("words", "chances")).alias("x")).select("id", "x.words", "x.chances")
    rare = rare.join(counts, rare["words"] == counts["word"])
    # A rare word has been scored as if the training texts lacked it; one that they have adds the difference.
    # Long words have probabilities too small for a double, so the two parts are only compared as logarithms.
    lead = F.log(COUNTS_WEIGHT / (1 - COUNTS_WEIGHT) * F.col("n") / n) - F.col("chances").cast("double")
    rare = rare.groupBy("id").agg(
        F.count("*").alias("more"),
        F.sum(F.log10(F.col("n") + 1)).alias("gain"),
        F.sum((F.greatest(lead, F.lit(0.0)) + F.log1p(F.exp(-F.abs(lead)))) / math.log(10)).alias("model_gain"),
    )
    return scored.join(rare, "id", "left").select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("gain", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("model_gain", F.lit(0.0))).alias("score"),
    )


def _fitted(train: DataFrame, merges: dict[bytes, int], n_texts: int) -> Attention:
    """The attention model, fitted to all training texts; without any it stays as it begins."""
    share = min(1.0, START_TEXTS / max(1, n_texts))
    start = train.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * START_TEXTS)
    subwords = Subwords(merges)
    start = start.orderBy("id").select("text").toArrow()["text"].cast(pa.binary()).to_pylist()
    model = trained([_subword_ids(subwords, t) for t in start])
    shared = train.sparkSession.sparkContext.broadcast((merges, model))
    # One row per parameter; a task adds its own, weighed by its tokens.
    sums = train.select("text").mapInArrow(_learn(shared), "at int, tokens double, value double")
    sums = sums.groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow()
    if not sums.num_rows:
        return model
    return model.with_flat(sums["value"].to_numpy()[np.argsort(sums["at"].to_numpy())])


def _learn(shared):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, model = shared.value
        subwords = _kept_subwords(tuple(merges.items()))
        learner = Learner(model.with_flat(model.flat()))
        tokens = 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), 1 << 18):
                raw = data.tobytes()
                rows = windows([_subword_ids(subwords, raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])])
                tokens += int(rows[3].sum())
                for at in range(0, len(rows[0]), STEP_WINDOWS):
                    learner.step(*(x[at : at + STEP_WINDOWS] for x in rows), STEP_RATE / math.sqrt(1 + learner.steps / 30))
        if tokens:
            values = learner.model.flat().astype(float)
            columns = [np.arange(len(values), dtype=np.int32), np.full(len(values), float(tokens)), tokens * values]
            yield pa.record_batch(columns, names=["at", "tokens", "value"])

    return learn


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and their counts, added up within the task while they are few enough to hold."""
    words, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0), 1 << 20):
            found, n = np.unique(word_hashes(data, offsets)[0].view(np.int64), return_counts=True)
            words, times = np.concatenate((words, found)), np.concatenate((times, n))
            if len(words) > _HELD_WORDS:
                words, times = _added(words, times)
                if len(words) > _HELD_WORDS // 2:
                    yield pa.record_batch([words, times], names=["word", "n"])
                    words, times = words[:0], times[:0]
    words, times = _added(words, times)
    yield pa.record_batch([words, times], names=["word", "n"])


def _added(words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(words, kind="stable")
    words, times = words[order], times[order]
    heads = np.flatnonzero(np.concatenate((np.ones(min(1, len(words)), bool), words[1:] != words[:-1])))
    return words[heads], np.add.reduceat(times, heads) if len(heads) else times


_END = np.array([SUBWORDS], np.uint16).tobytes()


def _subword_ids(subwords: Subwords, text: bytes | None) -> np.ndarray:
    return np.frombuffer(b"".join(map(subwords.__getitem__, (text or b"").lower().split())) + _END, np.uint16)


@functools.lru_cache(maxsize=1)
def _kept_subwords(merges: tuple) -> Subwords:
    """One table of known words per worker process."""
    return Subwords(dict(merges))


def _score(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, model, (common, common_n), n, n_texts, below = shared.value
        subwords = _kept_subwords(tuple(merges.items()))
        space = np.zeros(SUBWORDS + 1, bool)  # subwords that begin a word, and the end
        space[[r for t, r in merges.items() if t.startswith(b" ")] + [SUBWORDS]] = True
        for batch in batches:
            ids = batch.column(0)
            for first, end, data, offsets in slices(batch.column(1), 1 << 18):
                hashes, bounds = word_hashes(data, offsets)
                hashes = hashes.view(np.int64)
                counts = np.zeros(len(hashes), np.int64)
                if len(common) and len(hashes):
                    at = np.minimum(np.searchsorted(common, hashes), len(common) - 1)
                    counts = np.where(common[at] == hashes, common_n[at], 0)
                raw = data.tobytes()
                texts = [_subword_ids(subwords, raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                chance = _word_chances(model, texts, space)
                # Words of all texts in order, with each text's end after its words.
                ends = bounds[1:] + np.arange(len(texts))
                share = np.empty(len(hashes) + len(texts))
                is_end = np.zeros(len(share), bool)
                is_end[ends] = True
                share[is_end], share[~is_end] = n_texts, counts
                with np.errstate(divide="ignore"):
                    counted = np.log(COUNTS_WEIGHT * share / max(1, n))
                mixed = np.logaddexp(counted, math.log(1 - COUNTS_WEIGHT) + chance) / math.log(10)
                base = np.log10((share + 1) / below)
                starts = bounds[:-1] + np.arange(len(texts))
                rare = np.flatnonzero(counts == 0)
                cuts = pa.array(np.searchsorted(rare, bounds).astype(np.int32))
                words, chances = hashes[rare], chance[~is_end][rare].astype(np.float32)
                known = np.add.reduceat((share > 0).astype(np.int64), starts)
                yield pa.record_batch(
                    [
                        ids.slice(first, end - first),
                        pa.array(np.diff(bounds) + 1),
                        pa.array(known),
                        pa.array(np.add.reduceat(base, starts)),
                        pa.array(np.add.reduceat(mixed, starts)),
                        pa.ListArray.from_arrays(cuts, words),
                        pa.ListArray.from_arrays(cuts, chances),
                    ],
                    names=["id", "n_tokens", "known", "base", "score", "words", "chances"],
                )

    return score


def _word_chances(model: Attention, texts: list[np.ndarray], space: np.ndarray) -> np.ndarray:
    """Natural log probability of every word and every end, in order."""
    ids, first, wanted, real = windows(texts)
    logs = np.empty(wanted.shape, np.float32)
    for start in range(0, len(ids), 512):
        # The row before a part gives its context and is not scored again.
        lead = 1 if start else 0
        part = slice(start - lead, start + 512)
        opening = first[part].copy()
        opening[0] = True
        logs[start : start + 512] = model.log_probabilities(ids[part], opening, wanted[part]).reshape(-1, WINDOW)[lead:]
    logs, wanted = logs[real], wanted[real]
    return np.add.reduceat(logs.astype(float), np.flatnonzero(space[wanted]))
