"""Removing long byte strings that repeat across documents, by suffix sorting.

A string of MIN_BYTES bytes is removed where it also starts in a document with a
smaller id. The bytes of all texts are far too many to sort together, so three steps
narrow them down without losing a match:

1. Every window of MIN_BYTES bytes is named after its smallest q-gram, by hash.
   Neighbouring windows share that q-gram and form a run. Equal windows have
   equal q-grams, so only runs whose q-gram occurs in two documents can match.
2. Of runs with the same q-gram and the same bytes, all but the one in the smallest
   document repeat it entirely.
3. The rest agree in part. Tasks sort the suffixes of these few runs by bucket-pointer
   refinement: suffixes start in buckets of equal q-grams, and each step sorts a bucket
   by the bucket numbers a whole step further on, which doubles the length that the buckets
   agree in. A final bucket is one distinct window. All but the smallest document of a
   bucket have a repeat already; only that one is compared with the buckets of other tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from arrears.llm.shingles import mix, powers_of, slices
from arrears.llm.staging import staged

MIN_BYTES = 50
# Long enough that unrelated texts rarely share one, short enough to leave long runs.
GRAM = 24
_BASE = np.array(0x9E3779B97F4A7C15, np.uint64)
_BASES = np.array([0xD1342543DE82EF95, 0xDA942042E4DD58B5], np.uint64)  # two hashes make a digest of 128 bits


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text without the bytes that a smaller document has in a string of MIN_BYTES bytes.

    Works on the UTF-8 bytes of the whole text; matches never cross documents, and strings are
    judged on the input, not on what is left. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs) and kept (binary), one row per input row. A null or empty text has no bytes.
    A text that repeats only itself keeps everything. Further columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = docs.mapInArrow(_runs, "gram long, same long, start int, id long")
    gram, same = Window.partitionBy("gram"), Window.partitionBy("gram", "same")
    runs = runs.withColumns({"first": F.min("id").over(gram), "last": F.max("id").over(gram)}).where("first < last")
    runs = runs.withColumns({"owner": F.min("id").over(same), "lo": F.min("same").over(gram), "hi": F.max("same").over(gram)})
    runs = runs.where("id > owner or lo < hi")
    runs = staged(runs.select("id", "start", F.expr("id > owner").alias("whole")), "repeat-runs")

    partly = runs.where("not whole").groupBy("id").agg(F.collect_set("start").alias("starts"))
    windows = docs.join(partly, "id").select("id", "text", "starts")
    windows = windows.mapInArrow(_sorted_windows, "high long, low long, id long, start int, earlier long")
    windows = windows.withColumn("owner", F.min("earlier").over(Window.partitionBy("high", "low"))).where("id > owner")
    partly = staged(windows.select("id", "start"), "repeat-windows")

    covered = runs.where("whole").select("id", "start", F.lit(True).alias("whole")).union(partly.select("id", "start", F.lit(False)))
    covered = covered.groupBy("id").agg(F.collect_list(F.when(F.col("whole"), F.col("start"))).alias("runs"),
                                        F.collect_list(F.when(~F.col("whole"), F.col("start"))).alias("windows"))
    out = docs.join(covered, "id", "left").select("id", "text", "runs", "windows")
    return out.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, built up by doubling."""
    parts, length, power, out, done = data.astype(np.uint64) + np.uint64(1), 1, _BASE[None], None, 0
    while True:
        if GRAM & length:
            if out is None:
                out, done = parts, length
            else:
                n = len(parts) - done
                out = out[:n] * power + parts[done : done + n]
                done += length
        if 2 * length > GRAM:
            return mix(out[: len(data) - GRAM + 1])
        parts = parts[:-length] * power + parts[length:]
        length, power = 2 * length, power * power


def _leaders(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest hash among ``width`` from each position on, by doubling."""
    length = 1
    while 2 * length <= width:
        hashes = np.minimum(hashes[:-length], hashes[length:])
        length *= 2
    rest = width - length
    return np.minimum(hashes[: len(hashes) - rest], hashes[rest:]) if rest else hashes


def _text_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows of one text with one smallest q-gram.

    Gives per run the q-gram's hash, the first and the end window, and the row of its text.
    """
    if len(data) < MIN_BYTES:
        return np.zeros(0, np.uint64), *np.zeros((3, 0), np.int64)
    least = _leaders(_gram_hashes(data), MIN_BYTES - GRAM + 1)
    new = np.concatenate(([True], least[1:] != least[:-1]))
    new[offsets[offsets < len(least)]] = True
    starts = np.flatnonzero(new)
    row = np.searchsorted(offsets, starts, "right") - 1
    # Windows that cross a text's end are cut off.
    ends = np.minimum(np.append(starts[1:], len(least)), offsets[row + 1] - MIN_BYTES + 1)
    keep = ends > starts
    starts = starts[keep]
    return least[starts], starts, ends[keep], row[keep]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run the q-gram, a digest of all its bytes, its start and the document.

    The digest alone tells the surroundings of one q-gram apart, of which a frequent phrase has
    millions, so it keeps all 64 bits.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, _, data, offsets in slices(batch.column(1)):
            grams, starts, ends, row = _text_runs(data, offsets)
            if not len(starts):
                continue
            sums, powers = _prefix(data, _BASE)
            text = mix((sums[ends + MIN_BYTES - 1] - sums[starts]) * powers[starts] + (ends - starts).astype(np.uint64))
            yield pa.record_batch(
                [grams.view(np.int64), text.view(np.int64), (starts - offsets[row]).astype(np.int32), ids[first + row]],
                names=["gram", "same", "start", "id"],
            )


def _prefix(data: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of a polynomial hash, and what makes the hash of a part independent of its place."""
    powers = powers_of(int(base), len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(7)) * powers[: len(data)], out=sums[1:])
    return sums, powers_of(pow(int(base), -1, 2**64), len(data) + 1)


def refined_buckets(data: np.ndarray, places: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """A number for each place, equal where ``length`` bytes from there on are equal.

    Bucket-pointer refinement: buckets of equal 8-byte strings are refined by sorting on
    the bucket numbers 8 bytes on, the new ones by those 16 bytes on, and so on. Every
    position of ``data`` that a place needs has a number; bytes past the end count as zero.
    """
    padded = np.concatenate((data, np.zeros(8 + length, np.uint8)))
    key = np.zeros(len(data) + length, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + len(key)]
    bucket = np.unique(key, return_inverse=True)[1].astype(np.int64)
    agreed = 8
    while agreed < length:
        step = min(agreed, length - agreed)
        onward = np.append(bucket[step:], np.zeros(step, np.int64))
        bucket = np.unique(bucket * (len(key) + 1) + onward, return_inverse=True)[1].astype(np.int64)
        agreed += step
    return bucket[places]


def _places(lists: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Positions in the bytes of a run of texts, from a list of positions in each text."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(offsets[:-1], counts)


def _depth(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many of the given ranges cover each position."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change[:length])


def _sorted_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All places of the windows in the given runs, with a digest and the smallest document that has the window here.

    A place in a later document is settled, so it gets a digest of its own: a string that many
    documents share sends one document from each task to where the string is compared.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, end, data, offsets in slices(batch.column(1), 1 << 22):
            _, starts, ends, _ = _text_runs(data, offsets)
            keep = np.isin(starts, _places(batch.column(2).slice(first, end - first), offsets))
            starts, ends = starts[keep], ends[keep]
            if not len(starts):
                continue
            at = np.flatnonzero(_depth(len(data), starts, ends))
            # Only the bytes of these windows are sorted; each window stays in one piece.
            needed = _depth(len(data), starts, ends + MIN_BYTES - 1) > 0
            bucket = refined_buckets(data[needed], (np.cumsum(needed) - 1)[at])
            row = np.searchsorted(offsets, at, "right") - 1
            owner = ids[first + row]
            earlier = np.full(int(bucket.max()) + 1, np.iinfo(np.int64).max)
            np.minimum.at(earlier, bucket, owner)
            earlier = earlier[bucket]
            digests = []
            for base in _BASES:
                sums, powers = _prefix(data, base)
                digests.append(mix((sums[at + MIN_BYTES] - sums[at]) * powers[at]))
            own = mix(mix(owner.astype(np.uint64)) + (at - offsets[row]).astype(np.uint64))
            high = np.where(owner > earlier, own, digests[0])
            yield pa.record_batch(
                [high.view(np.int64), digests[1].view(np.int64), owner, (at - offsets[row]).astype(np.int32), earlier],
                names=["high", "low", "id", "start", "earlier"],
            )


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cover the repeated runs and windows and keep the other bytes."""
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(1)):
            runs, windows = (_places(batch.column(c).slice(first, end - first), offsets) for c in (2, 3))
            _, starts, ends, _ = _text_runs(data, offsets) if len(runs) else (None, runs, runs, None)
            hit = np.isin(starts, runs)
            gone = _depth(len(data), np.append(starts[hit], windows), np.append(ends[hit] - 1, windows) + MIN_BYTES) > 0
            opens = gone & np.concatenate((np.ones(min(1, len(gone)), bool), ~gone[:-1]))
            inner = offsets[:-1][offsets[:-1] < len(data)]
            opens[inner] = gone[inner]
            removed, spans = (np.diff(np.append(0, np.cumsum(x))[offsets]) for x in (gone, opens))
            kept = np.append(0, np.cumsum(np.diff(offsets) - removed)).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone])])
            yield pa.record_batch(
                [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)), pa.array(removed), pa.array(spans), kept],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )
