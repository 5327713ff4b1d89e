"""Document fingerprints by a randomised embedding of edit distance.

A walk reads a text character by character. At each tick it writes the character it stands on
and moves on or stays, as a shared random table says for this character and this tick. Two
texts with few edits between them soon walk in step again after each edit, so their written
strings differ in few places: edit distance becomes Hamming distance. A fingerprint samples the
written string at fixed ticks. Bands of its samples find pairs that are close, and the
fingerprints themselves confirm them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arrears.llm.shingles import slices

# A fingerprint has between half as many samples and this many.
SAMPLES = 256
# Each sample is a hash of the characters from the walk's place on, so that unrelated texts rarely agree.
SAMPLE_CHARS = 6
PERIOD = 4096
BANDS = 16
# Texts that walk together; more of them share the cost of a step, fewer need less memory.
PORTION_BYTES = 5 << 20
_KINDS = 64


def _waits() -> np.ndarray:
    """For each kind of character and tick of the period, how many ticks the walk stays."""
    moves = np.random.default_rng(17).random((_KINDS, 2 * PERIOD)) < 0.5
    moves[:, PERIOD:] = moves[:, :PERIOD]
    moves[:, -1] = True
    at = np.where(moves, np.arange(2 * PERIOD), 2 * PERIOD)
    next_move = np.minimum.accumulate(at[:, ::-1], axis=1)[:, ::-1]
    return (next_move - np.arange(2 * PERIOD))[:, :PERIOD].astype(np.int32) + 1


_WAITS = _waits().ravel()


def walked(codes: list[np.ndarray], start: list[int] | None = None) -> list[np.ndarray]:
    """The tick at which the walk reaches each character of each text, and the tick it ends.

    All texts walk together, the longest first, so that each step is one operation on those
    that still have characters.
    """
    order = np.argsort([-len(c) for c in codes], kind="stable")
    lengths = np.array([len(codes[i]) for i in order], np.int64)
    tick = np.array([start[i] if start else 0 for i in order], np.int64)
    bases = np.concatenate(([0], np.cumsum(lengths + 1)))
    out = np.zeros(int(bases[-1]), np.int64)
    joined = np.zeros(int(bases[-1]), np.int32)
    for base, i in zip(bases, order):
        joined[base : base + len(codes[i])] = ((codes[i] * np.uint32(2654435761)) >> np.uint32(26)).astype(np.int32) * PERIOD
    bases = bases[:-1]
    alive = np.searchsorted(-lengths, -np.arange(int(lengths[0]) + 1 if len(lengths) else 0), "left")
    for step in range(int(lengths[0]) if len(lengths) else 0):
        n = alive[step]
        at, now = bases[:n] + step, tick[:n]
        out[at] = now
        now += _WAITS[joined[at] + (now & (PERIOD - 1))]
    out[bases + lengths] = tick
    result: list[np.ndarray] = [None] * len(codes)
    for base, length, i in zip(bases, lengths, order):
        result[i] = out[base : base + length + 1]
    return result


def sampled(codes: np.ndarray, ticks: np.ndarray) -> str:
    """The fingerprint of one text: its sampling step as a power of two, then two hex digits a sample.

    The step doubles with the length. Coarser samples are a part of the finer ones, so texts of
    different length stay comparable.
    """
    end = int(ticks[-1])
    power = max(0, (max(1, end - 1) // SAMPLES).bit_length())
    places = np.searchsorted(ticks, np.arange(0, end, 1 << power), "right") - 1
    padded = np.concatenate((codes, np.zeros(SAMPLE_CHARS, np.uint32)))
    value = np.zeros(len(places), np.uint32)
    for i in range(SAMPLE_CHARS):
        value = value * np.uint32(16777619) + padded[places + i] + np.uint32(1)
    value = (value ^ value >> np.uint32(15)) * np.uint32(2246822519)
    return f"{power:02x}" + (value >> np.uint32(24)).astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of ticks at which two fingerprints agree, from 0 to 1; ticks that only one has count as different."""
    if len(a) == 2 or len(b) == 2:
        return float(a == b)
    powers = int(a[:2], 16), int(b[:2], 16)
    x, y = (np.frombuffer(bytes.fromhex(f[2:]), np.uint8)[:: 1 << (max(powers) - p)] for f, p in zip((a, b), powers))
    n = min(len(x), len(y))
    return float((x[:n] == y[:n]).sum() / max(len(x), len(y)))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fingerprints(texts: list[str]) -> list[str]:
    codes = [_codes(t) for t in texts]
    return [sampled(c, t) for c, t in zip(codes, walked(codes))]


def fingerprinted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """doc_id, n_chars (code points) and fingerprint of every whole text; a null text counts as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, end, ids, column in ((a, b, x.column(0), x.column(1)) for x in batches for a, b, _, _ in slices(x.column(1), PORTION_BYTES)):
            texts = [t or "" for t in column.slice(first, end - first).to_pylist()]
            yield pa.record_batch(
                [ids.slice(first, end - first), pa.array(map(len, texts), pa.int64()), pa.array(fingerprints(texts), pa.string())],
                names=["doc_id", "n_chars", "fingerprint"],
            )

    return docs.select(F.col("doc_id").cast("long"), text_col).mapInArrow(rows, "doc_id long, n_chars long, fingerprint string")


def close_texts(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Distinct fingerprints that a band brings together and whose likeness reaches ``least``.

    ``prints`` has doc_id and fingerprint. Each distinct fingerprint stands for all its documents, by the
    smallest id. In every band, each is compared with the next one by id, so a group of copies gives a
    chain of links, not all its pairs. Returns a, b and likeness.
    """
    prints = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where(F.length("fingerprint") >= 2 + 2 * BANDS)
    rng = np.random.default_rng(23)
    picks = [sorted(rng.choice(SAMPLES // 2, 4, replace=False).tolist()) for _ in range(BANDS)]
    bands = F.array(*(
        F.concat(F.left("fingerprint", F.lit(2)), *(F.substring("fingerprint", 3 + 2 * p, 2) for p in places)) for places in picks
    ))
    banded = prints.select("id", "fingerprint", F.posexplode(bands).alias("band", "key"))
    after = Window.partitionBy("band", "key").orderBy("id")
    pairs = banded.withColumns({"b": F.lead("id").over(after), "other": F.lead("fingerprint").over(after)})
    pairs = pairs.where("b is not null").select(F.col("id").alias("a"), "b", "fingerprint", "other").distinct()
    alike = F.pandas_udf(lambda x, y: x.combine(y, likeness).astype(float), "double")
    return pairs.select("a", "b", alike("fingerprint", "other").alias("likeness")).where(F.col("likeness") >= least)


def edit_report(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """How fingerprints follow edits: every text against an edited one and against the next document.

    The edited text has the last floor(n_chars / 3) code points replaced by the first as many (or all) of
    the next document's. The next document has the next smaller doc_id; the smallest is followed by the
    largest. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next, one row per input row. Null texts count as empty; a single document follows itself.

    Documents are dealt into ranges of ids. The first document of a range also goes to the range before, so
    that every task finds the next document among its own rows.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    parts = parts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = docs.select("id").approxQuantile("id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    range_ = F.size(F.filter(F.lit(sorted({int(c) for c in cuts}) or [0]), lambda c: c <= F.col("id")))
    # The largest id of each range, falling: one row per range.
    heads = sorted((r["id"] for r in docs.groupBy(range_.alias("range")).agg(F.max("id").alias("id")).collect()), reverse=True) or [0]
    part = F.size(F.filter(F.lit(heads), lambda h: h >= F.col("id"))) - 1
    own = F.struct(part.alias("n"), F.lit(False).alias("extra"))
    other = F.struct(((part + F.lit(len(heads) - 1)) % F.lit(len(heads))).alias("n"), F.lit(True).alias("extra"))
    dealt = docs.withColumn("part", F.explode(F.when(F.col("id").isin(heads), F.array(own, other)).otherwise(F.array(own))))
    dealt = dealt.select("part.n", "part.extra", "id", "text").repartition(max(1, len(heads)), "n")
    dealt = dealt.sortWithinPartitions("n", "extra", F.desc("id"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    return dealt.mapInArrow(_compared, schema)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive range by range, in falling order of id, with the next range's first row last."""
    held: tuple | None = None
    for batch in batches:
        for first, end, _, _ in slices(batch.column(3), PORTION_BYTES):
            rows = list(zip(*(c.to_pylist() for c in batch.slice(first, end - first).columns)))
            rows = [held, *rows] if held else rows
            held = rows[-1]
            pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:]) if not a[1]]
            if not pairs:
                continue
            codes = [_codes(r[3]) for r in rows]
            ticks = walked(codes)
            prints = [sampled(c, t) for c, t in zip(codes, ticks)]
            at = [i for i, r in enumerate(rows[:-1]) if not r[1]]
            # The edited text shares its beginning with the original, and so does its walk.
            kept = [len(codes[i]) - len(codes[i]) // 3 for i in at]
            tails = [codes[i + 1][: len(codes[i]) - n] for i, n in zip(at, kept)]
            tail_ticks = walked(tails, [int(ticks[i][n]) for i, n in zip(at, kept)])
            edited = [np.concatenate((codes[i][:n], t)) for i, n, t in zip(at, kept, tails)]
            edited_prints = [
                sampled(e, np.concatenate((ticks[i][:n], t))) for e, i, n, t in zip(edited, at, kept, tail_ticks)
            ]
            shas = [hashlib.sha256(e.tobytes().decode("utf-32-le", "surrogatepass").encode()).hexdigest() for e in edited]
            yield pa.record_batch(
                [
                    pa.array([rows[i][2] for i in at], pa.int64()),
                    pa.array([len(codes[i]) for i in at], pa.int64()),
                    pa.array(shas),
                    pa.array([prints[i] for i in at]),
                    pa.array(edited_prints),
                    pa.array([likeness(prints[i], e) for i, e in zip(at, edited_prints)], pa.float64()),
                    pa.array([likeness(prints[i], prints[i + 1]) for i in at], pa.float64()),
                ],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )
