"""Byte-pair encoding and decoding with a given vocabulary, merged through a segment tree.

A word starts as a row of symbols. The leaves of a segment tree hold the rank of
each adjacent pair, and every inner node the lowest rank below it, the left one on
ties. The root therefore names the leftmost pair of the lowest rank. Merging it
changes two neighbouring pairs and removes one, which takes a few updates on the way
to the root. The word is done when no pair at the root can merge.

Texts repeat most of their words, so a task keeps what recent words encode to.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

# Parts of texts that a task remembers, and how many of them its worker process keeps for the next one.
KNOWN_PARTS = 400_000
KEPT_PARTS = 50_000
_NONE = 1 << 60


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = [""] * 256
    for b in plain:
        out[b] = chr(b)
    for n, b in enumerate(b for b in range(256) if b not in set(plain)):
        out[b] = chr(256 + n)
    return out


class WordBpe:
    """Encoder and decoder for a tokenizer file of byte-level BPE with word ends.

    Reads the vocabulary, the merges, the split pattern, the word end and the special
    tokens. The file has to ask for NFC, white space to one space, lower case, a split
    that keeps the matches, and bytes as characters.
    """

    def __init__(self, config: str) -> None:
        spec = json.loads(config)
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split, level = spec["pre_tokenizer"]["pretokenizers"]
        if kinds != ["NFC", "Replace", "Lowercase"] or (split["type"], level["type"]) != ("Split", "ByteLevel"):
            raise ValueError("this is not a byte-level BPE file with lower-cased words")
        self.end = spec["model"]["end_of_word_suffix"] or ""
        self.ids = spec["model"]["vocab"]
        self.tokens = {str(i): t for t, i in self.ids.items()} | {str(t["id"]): t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.characters = byte_characters()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.merged = [self.ids[a + b] for a, b in merges]
        self.pairs: dict[int, int] = {}  # two ids in one number, to the rank of their merge
        for rank, (a, b) in enumerate(merges):
            self.pairs.setdefault(self.ids[a] << 20 | self.ids[b], rank)
        # Plain words are parts as well and are known as such; here are the others.
        self.known_words = KnownParts(self.word_ids)
        self.known = KnownParts(self.encode_part)

    def words(self, text: str) -> Iterator[str | int]:
        """The pieces that are encoded on their own; a special token is given as its id."""
        for part in self.split_special.split(text) if self.split_special else [text]:
            if part in self.special:
                yield self.special[part]
            elif part:
                part = part if part.isascii() else unicodedata.normalize("NFC", part)
                yield from self.pattern.findall(lowered(part))

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, by merging the pair at the root of the tree until none is left."""
        characters, vocabulary, pairs = self.characters, self.ids, self.pairs
        symbols = [characters[b] for b in word.encode()]
        symbols[-1] += self.end
        ids = [vocabulary[s] for s in symbols if s in vocabulary]
        width = len(ids)
        if width < 2:
            return ids
        size = 1 << (width - 2).bit_length()
        # A node holds rank * width + position, so that the smaller number is the lower rank, then the left one.
        tree = [_NONE] * (2 * size)
        for i in range(width - 1):
            pair = pairs.get(ids[i] << 20 | ids[i + 1])
            if pair is not None:
                tree[size + i] = pair * width + i
        for node in range(size - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after, before = [*range(1, width + 1)], [*range(-1, width - 1)]

        def put(i: int, j: int) -> None:
            """The pair of the symbols at i and j takes the leaf of i; j past the end leaves it without one."""
            pair = pairs.get(ids[i] << 20 | ids[j]) if j < width else None
            node = size + i
            tree[node] = _NONE if pair is None else pair * width + i
            while node > 1:
                node >>= 1
                left, right = tree[2 * node], tree[2 * node + 1]
                tree[node] = left if left < right else right

        while tree[1] < _NONE:
            rank, i = divmod(tree[1], width)
            j = after[i]
            ids[i] = self.merged[rank]
            after[i] = k = after[j]
            if k < width:
                before[k] = i
            if j < width - 1:
                put(j, width)
            ids[j] = -1
            put(i, k)
            if before[i] >= 0:
                put(before[i], i)
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> str:
        """The ids of a text, in decimal and joined by one space."""
        return " ".join(filter(None, map(self.known.__getitem__, text.replace("\n", " ").split(" "))))

    def encode_part(self, part: str) -> str:
        """The ids of a part of a text that stands between spaces."""
        if part.isascii() and part.isalpha():
            return self.word_ids(part) if part.islower() else self.known[part.lower()]
        ids = (
            str(w) if isinstance(w, int) else (self.known if w.isascii() and w.isalpha() else self.known_words)[w]
            for w in self.words(part)
        )
        return " ".join(filter(None, ids))

    def word_ids(self, word: str) -> str:
        """The ids of one lower-case word, as text."""
        return " ".join(map(str, self.encode_word(word)))

    def rest(self) -> None:
        """Give back most of the memory, as the process may wait or do other work after a task."""
        self.known.shrink()
        self.known_words.shrink()

    def decode(self, ids: str) -> str:
        """The tokens of these ids joined by one space, as the file names no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


class KnownParts(dict):
    """Parts of texts that a task has met and their ids; when full it forgets all but the first ones.

    Common parts turn up early, so the first ones are those that save the most work.
    """

    def __init__(self, encode: Callable[[str], str]) -> None:
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> str:
        ids = self.encode(part)
        if len(part) <= 64:
            if len(self) >= KNOWN_PARTS:
                self.shrink()
            self[part] = ids
        return ids

    def shrink(self) -> None:
        """Forget all but the first KEPT_PARTS."""
        if len(self) <= KEPT_PARTS:
            return
        kept = list(itertools.islice(self.items(), KEPT_PARTS))
        self.clear()
        self.update(kept)


@functools.lru_cache(maxsize=2)
def word_bpe(config: str) -> WordBpe:
    """One encoder per worker process, so that tasks share what is known."""
    return WordBpe(config)


def lowered(text: str) -> str:
    """Lower case character by character, without the rule for a sigma at a word's end."""
    return text.lower() if "Σ" not in text else "".join(c.lower() for c in text)


def encoded(docs: DataFrame, tokenizer: str | None = None, text_col: str = "text", decode: bool = True) -> DataFrame:
    """``docs`` with its ids (``token_ids``, decimal and joined by spaces), ``n_tokens`` and, if asked for, ``decoded``.

    ``tokenizer`` is a tokenizer file or the folder that holds word_bpe_49k.json; left out, the folder
    in TOKENIZER_DIR. The whole text is encoded; null counts as empty and has no tokens.
    Other columns stay as they are, but for columns of these three names, which are replaced.
    """
    spark = docs.sparkSession
    path = tokenizer or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(path, "word_bpe_49k.json") if os.path.isdir(path) else path, encoding="utf-8") as file:
        config = spark.sparkContext.broadcast(file.read())
    added = ["token_ids", "n_tokens", *["decoded"] * decode]
    docs = docs.drop("token_ids", "n_tokens", "decoded")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(config.value)
        try:
            yield from encode_all(bpe, batches)
        finally:
            bpe.rest()
            pa.default_memory_pool().release_unused()

    def encode_all(bpe: WordBpe, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                ids = [bpe.encode(t or "") for t in rows.column(at).to_pylist()]
                counts = [i.count(" ") + 1 if i else 0 for i in ids]
                columns = [*rows.columns, pa.array(ids, pa.string()), pa.array(counts, pa.int64())]
                columns += [pa.array(map(bpe.decode, ids), pa.string())] * decode
                yield pa.record_batch(columns, names=[*batch.schema.names, *added])

    types = zip(added, ("string", "long", "string"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{n} {t}" for n, t in types)])
    return docs.mapInArrow(encode, schema)


def digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text.

    Returns doc_id, n_tokens, ids_sha256 and decoded_sha256, one row per input row.
    """
    out = encoded(docs.select("doc_id", "text"), tokenizer)
    return out.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
