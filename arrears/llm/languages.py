"""Language identification by fusing several kinds of evidence with Bayes' rule.

The evidence on a text is its own characters, the language that its markup or
metadata declares, the suffix of its address and what its host usually publishes.
Each is a probability given the language, so their logarithms add up:

* Characters: a naive Bayes model over hashed byte trigrams, counted per declared
  language over all texts.
* Declared language: how often texts of a language carry each declaration, which
  learns how far declarations can be trusted.
* Host and suffix: the languages of a host's texts, smoothed with those of its
  suffix, which are smoothed with those of the whole corpus. A host with few texts
  therefore follows its suffix, and one with many its own record.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from arrears.llm.shingles import slices
from arrears.llm.staging import staged

BUCKETS = 1 << 14
# A declared value is a language of its own when this many texts carry it, however large the table; in a
# small table this share of the declarations is enough.
MIN_TEXTS = 5
MIN_SHARE = 0.005
# Neighbouring trigrams repeat each other's evidence, so a text counts as this many independent ones at most.
MAX_EVIDENCE = 40.0
# Texts that a smoothing level counts as.
STRENGTH = 20.0
MIN_PROBABILITY = 0.5
# Shorter texts are too short to look foreign to every language.
MIN_GRAMS = 30


def identify(texts: DataFrame) -> DataFrame:
    """The language of every text.

    ``texts`` has id, text, declared, host and suffix; any but the id may be null. Returns
    id, language, probability, text_language (what the characters alone say) and accepted,
    one row per input row. A text is accepted when a language has a probability of
    MIN_PROBABILITY and its characters, if there are MIN_GRAMS, fit that language better than chance. A null, empty
    or blank text has no characters to go by and is not accepted, though its language is still
    given where other evidence speaks. Without any declared language in the table there is
    nothing to learn from: language is then null and nothing is rejected but empty texts.
    """
    texts = texts.withColumn("declared", _code(F.col("declared")))
    total = texts.where("declared is not null").count()
    names = [
        r["declared"]
        for r in texts.where("declared is not null").groupBy("declared").count()
        .where(F.col("count") >= min(MIN_TEXTS, max(1.0, MIN_SHARE * total))).orderBy("declared").collect()
    ]
    if not names:
        none = F.lit(None).cast("string")
        return texts.select(
            "id", none.alias("language"), F.lit(None).cast("double").alias("probability"), none.alias("text_language"),
            F.coalesce(F.regexp_like("text", F.lit(r"\S")), F.lit(False)).alias("accepted"),
        )
    model = _trigram_model(texts, names)
    scored = texts.mapInArrow(
        _score(model), "id long, declared string, host string, suffix string, fit array<double>, grams long"
    )
    guess = F.expr("case when grams > 0 then array_position(fit, array_max(fit)) - 1 end")
    scored = staged(scored.withColumn("guess", guess), "language-evidence")

    k = len(names)
    guessed = scored.where("guess is not null")
    overall = {r["guess"]: r["count"] for r in guessed.groupBy("guess").count().collect()}
    overall = [float(overall.get(i, 0)) for i in range(k)]
    everyone = F.lit([(n + 1) / (sum(overall) + k) for n in overall])
    by_suffix = _tallied(guessed, "suffix", k).select("suffix", _smoothed("n", everyone).alias("suffix_share"))
    by_host = _tallied(guessed, "host", k)
    said = guessed.groupBy("guess", "declared").count().where(F.col("declared").isin(names) | F.col("declared").isNull())
    said = {(r["guess"], r["declared"]): r["count"] for r in said.collect()}
    trust = [(d or "", [math.log((said.get((i, d), 0) + 1) / (overall[i] + k + 2)) for i in range(k)]) for d in [*names, None]]
    trust = F.broadcast(texts.sparkSession.createDataFrame(trust, "says string, trust array<double>"))
    declared = F.coalesce("trust", F.lit([0.0] * k))

    scored = scored.join(trust, F.coalesce("declared", F.lit("")) == F.col("says"), "left")
    fused = scored.join(by_suffix, "suffix", "left").join(by_host, "host", "left")
    parent = F.coalesce("suffix_share", everyone)
    prior = F.when(F.col("n").isNull(), parent).otherwise(_smoothed("n", parent))
    weight = F.least(F.lit(MAX_EVIDENCE), F.col("grams")) / F.greatest(F.lit(1), F.col("grams"))
    logs = F.zip_with(F.zip_with("fit", prior, lambda a, b: a * F.col("weight") + F.log(b)), declared, lambda a, b: a + b)
    fused = fused.withColumn("weight", weight).withColumn("logs", logs).withColumn("top", F.array_max("logs"))
    share = 1 / F.aggregate("logs", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    best = F.array_position("logs", F.col("top")).cast("int")
    fits = F.element_at("fit", best) > F.col("grams") * math.log(1 / BUCKETS)
    return fused.select(
        "id",
        F.element_at(F.lit(names), best).alias("language"),
        share.alias("probability"),
        F.when(F.col("guess").isNotNull(), F.element_at(F.lit(names), (F.col("guess") + 1).cast("int"))).alias("text_language"),
        ((F.col("grams") > 0) & (fits | (F.col("grams") < MIN_GRAMS)) & (share >= MIN_PROBABILITY)).alias("accepted"),
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Plain documents as input of :func:`identify`: their source stands for the host."""
    none = F.lit(None).cast("string")
    return docs.select(
        F.col("doc_id").cast("long").alias("id"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"), none.alias("suffix")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Web pages as input of :func:`identify`: language attribute, host and suffix of the address, text without tags."""
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    return pages.select(
        F.col("page_id").cast("long").alias("id"),
        text.alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-zA-Z-]+)", 1), F.lit("")).alias("declared"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
    )


def _code(declared: Column) -> Column:
    """The primary part of a language tag, as in en for EN-us; null for a blank one."""
    return F.nullif(F.regexp_extract(F.lower(declared), r"^\s*([a-z]+)", 1), F.lit(""))


def _tallied(guessed: DataFrame, key: str, k: int) -> DataFrame:
    """How many texts of each key are in each of the k languages, as an array ``n``."""
    counts = guessed.where(F.col(key).isNotNull()).groupBy(key, "guess").agg(F.count("*").cast("double").alias("n"))
    counts = counts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct(F.col("guess").cast("int"), "n"))).alias("n"))
    dense = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.coalesce(F.try_element_at("n", i), F.lit(0.0)))
    return counts.select(key, dense.alias("n"))


def _smoothed(counts: str, parent: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda s, x: s + x)
    return F.zip_with(counts, parent, lambda n, p: (n + F.lit(STRENGTH) * p) / (total + F.lit(STRENGTH)))


_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13, *range(33, 65)]] = 32  # digits and punctuation say little about the language

_EDGE = np.array([32], np.uint8)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the three bytes that begin at each position but the last two."""
    b = _FOLD[data]
    grams = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    return (grams * np.uint32(2654435761)) >> np.uint32(18)


def _trigram_model(texts: DataFrame, names: list[str]) -> np.ndarray:
    """Log probability of each trigram bucket given each language, over all declared texts."""
    at = {name: i for i, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(at), BUCKETS), np.int64)
        for batch in batches:
            declared = batch.column(0).to_pylist()
            for first, _, data, offsets in slices(batch.column(1)):
                for row, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    if end > start and declared[first + row] in at:
                        counts[at[declared[first + row]]] += np.bincount(
                            _trigrams(np.concatenate((_EDGE, data[start:end], _EDGE))), minlength=BUCKETS
                        )
        language, bucket = np.nonzero(counts)
        yield pa.record_batch([language, bucket, counts[language, bucket]], names=["language", "bucket", "n"])

    rows = texts.select("declared", "text").mapInArrow(count, "language long, bucket long, n long")
    rows = rows.groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    model = np.full((len(names), BUCKETS), 0.5)
    model[rows["language"].to_numpy(), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
    return np.log(model / model.sum(1, keepdims=True)).astype(np.float32)


def _score(model: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit, grams = [], []
            for _, _, data, offsets in slices(batch.column("text")):
                for start, end in zip(offsets[:-1], offsets[1:]):
                    seen = _trigrams(np.concatenate((_EDGE, data[start:end], _EDGE)))
                    seen = seen if len(seen) and (_FOLD[data[start:end]] != 32).any() else seen[:0]
                    counts = np.bincount(seen, minlength=BUCKETS) if len(seen) > 2000 else None
                    logs = model @ counts.astype(np.float32) if counts is not None else model[:, seen].sum(1)
                    fit.append(logs.astype(float))
                    grams.append(len(seen))
            columns = [batch.column(c) for c in ("id", "declared", "host", "suffix")]
            columns += [pa.array(fit, pa.list_(pa.float64())), pa.array(grams, pa.int64())]
            yield pa.record_batch(columns, names=["id", "declared", "host", "suffix", "fit", "grams"])

    return score
