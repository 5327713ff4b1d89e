"""Toxicity of documents and the sentences that cause it, learned from labels of whole documents.

Nobody marks sentences, so the model treats a document as a bag of them: it is toxic if at least one
sentence is (noisy-or), or by a small chance that no sentence explains, which takes up wrong labels. A
sentence's own chance is a logistic function of the telling words in it. Fitting the documents' labels
through that formula puts the blame on single sentences, which scoring then points out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from arrears.llm.staging import staged

# The model is fitted on at most this many labelled documents.
LABELLED = 20_000
# Words that tell the two classes apart best, and how surely and how often they must.
TELLING_WORDS = 4096
SURENESS = 4.0
MIN_TEXTS = 5
STEPS = 300

_SENTENCE = re.compile(r"[^.!?\n…。！？]+")
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Model:
    """Weights of telling words, the logit of a sentence without any effect, and the chance no sentence explains."""

    weights: dict[str, float]
    base: float
    leak: float


def sample_of(labels: DataFrame, docs: DataFrame, most: int = LABELLED) -> DataFrame:
    """Texts and labels (text, toxic) of at most ``most`` labelled documents, chosen by a hash of their ids.

    ``labels`` has doc_id and toxic (1 or 0). Labels without a document, and null labels and ids, are left out.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most)
    # At most ``most`` rows of two numbers, so the texts stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fitted(labelled: DataFrame) -> Model:
    """The model for a bounded sample of (text, toxic).

    Without labels of both kinds no word tells anything, and every text gets the share of toxic ones.
    """
    labelled = staged(labelled.withColumn("text", F.coalesce("text", F.lit(""))), "labelled")
    sizes = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 1) / (toxic + clean + 2)
    if not toxic or not clean:
        return Model({}, -20.0, share)

    words = labelled.mapInArrow(_texts_with_words, "word string, toxic long, clean long").groupBy("word")
    words = words.agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where(F.expr("a + b") >= MIN_TEXTS)
    words = words.withColumn("p", F.expr(f"(a + b) / {toxic + clean}D"))
    words = words.withColumn("sureness", F.expr(f"(a / {toxic}D - b / {clean}D) / sqrt(p * (1 - p) * {1 / toxic + 1 / clean} + 1e-12)"))
    words = words.where(F.abs("sureness") >= SURENESS).orderBy(F.desc(F.abs("sureness")), "word").limit(TELLING_WORDS)
    telling = [r.word for r in words.select("word").collect()]
    numbers = {word: i for i, word in enumerate(telling)}

    bags = labelled.mapInArrow(_bags(numbers), "toxic int, sentences array<array<int>>, n array<int>").toArrow()
    weights, base, leak = _fit(bags, len(telling), share)
    return Model(dict(zip(telling, weights.tolist())), base, leak)


def _texts_with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = (Counter(), Counter())
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            seen[toxic == 1].update(set(_WORD.findall(text.lower())))
        words = list(seen[0] | seen[1])
        yield pa.record_batch(
            [pa.array(words, pa.string()), *(pa.array([s[w] for w in words], pa.int64()) for s in (seen[1], seen[0]))], names=["word", "toxic", "clean"]
        )


def _bags(numbers: dict[str, int]):
    """A text as its different sets of telling words by sentence, and how many sentences have each."""

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                Counter(s for s in (_telling(sentence, numbers) for sentence in _SENTENCE.findall(text)) if s)
                for text in batch.column(0).to_pylist()
            ]
            yield pa.record_batch(
                [batch.column(1).cast(pa.int32()), pa.array([[sorted(numbers[w] for w in s) for s in r] for r in rows], pa.list_(pa.list_(pa.int32()))),
                 pa.array([list(r.values()) for r in rows], pa.list_(pa.int32()))],
                names=["toxic", "sentences", "n"],
            )

    return bags


def _telling(sentence: str, known: dict) -> frozenset[str]:
    return frozenset(filter(known.__contains__, _WORD.findall(sentence.lower())))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _fit(bags: pa.Table, n_words: int, share: float) -> tuple[np.ndarray, float, float]:
    """Descend the log loss of the documents' labels under the noisy-or of their sentences."""
    toxic = bags["toxic"].to_numpy()
    sentences = bags["sentences"].combine_chunks()
    words = sentences.flatten()
    times = bags["n"].combine_chunks().flatten().to_numpy()
    text_of = np.repeat(np.arange(len(toxic)), sentences.value_lengths().to_numpy())
    sentence_of = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    word = words.flatten().to_numpy()

    # Weights of words, then a sentence's base and the leak, as logits.
    x = np.concatenate((np.zeros(n_words), [-4.0, np.log(share / (1 - share))]))
    mean, spread = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        z = np.bincount(sentence_of, x[word], len(times)) + x[-2]
        clean = -np.bincount(text_of, times * np.logaddexp(0, z), len(toxic)) - np.logaddexp(0, x[-1])  # log of the chance
        chance = np.exp(np.minimum(clean, -1e-9))
        slope = np.where(toxic == 1, chance / (1 - chance), -1.0)  # of the loss, by ``clean``
        by_sentence = -slope[text_of] * times * _sigmoid(z)
        gradient = np.concatenate((np.bincount(word, by_sentence[sentence_of], n_words), [by_sentence.sum(), -slope.sum() * _sigmoid(x[-1])]))
        gradient = gradient / len(toxic) + 1e-4 * np.concatenate((x[:-2], [0, 0]))
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return x[:-2], float(x[-2]), float(_sigmoid(x[-1]))


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """Per text its chance of being toxic, and the sentences that are more likely toxic than not.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, score (0 to 1) and offending, an
    array of (start, length, score) in code points of the text. A null or empty text, and one without a
    telling word, gets the model's leak. Every row gives one row, whole texts are read, and an empty table
    gives an empty result.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_scored(text or "", model) for text in batch.column(1).to_pylist()]
            spans = pa.array([spans for _, spans in found], pa.list_(_SPAN))
            yield pa.record_batch([batch.column(0), pa.array([s for s, _ in found], pa.float64()), spans], names=["doc_id", "score", "offending"])

    schema = "doc_id long, score double, offending array<struct<start: int, length: int, score: double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, schema)


_SPAN = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())])


def _scored(text: str, model: Model) -> tuple[float, list[tuple]]:
    clean, spans = 1 - model.leak, []
    for sentence in _SENTENCE.finditer(text):
        telling = _telling(sentence[0], model.weights)
        if telling:
            chance = float(_sigmoid(model.base + sum(model.weights[w] for w in sorted(telling))))
            clean *= 1 - chance
            if chance >= 0.5:
                spans.append((sentence.start(), len(sentence[0]), chance))
    return 1 - clean, spans
