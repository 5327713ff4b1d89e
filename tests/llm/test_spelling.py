"""Spelling variants against a brute-force version, on words made up for the tests."""

import random
import re
from collections import Counter

import pytest

from arrears.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def _texts() -> list:
    """Made-up words and their misspellings, frequent and rare, with accents, capitals, digits and nulls."""
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa"]
    words = []
    for rank, stem in enumerate(stems):
        words += [stem] * rng.choice([4, 5, 30, 200])
        for _ in range(4):
            at = rng.randrange(len(stem))
            changed = stem[:at] + rng.choice(["", "b", "é", stem[at] * 2]) + stem[at + 1 :]
            words += [changed] * rng.choice([1, 5, 6, 40])
    words += ["dddddd"] * 900 + ["dddddde"] * 150 + ["ddddddee"] * 25 + ["ddddddeed"] * 5  # forms of forms
    rng.shuffle(words)
    words = [w.upper() if rng.random() < 0.1 and w.isascii() else w for w in words]
    texts = [rng.choice([" ", ", ", "1", "\n"]).join(words[i : i + 40]) for i in range(0, len(words), 40)]
    return [*texts, texts[0], None, "", "ÀÉÎÕÜß " * 6, "àéîõüß " * 6]


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts):
    runs = Counter(r for t in texts for r in re.findall("[a-zÀ-ÿ]+", (t or "").encode().lower().decode()))
    counts = {w: n for w, n in runs.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 5 * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near[w]), counts.get(forms[w]))
    return out


@pytest.mark.parametrize("tile", [512, 7])
def test_variants_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile)
    monkeypatch.setattr(spelling, "TILE_CELLS", 300)
    texts = _texts()
    want = _expected(texts)
    found = spelling.variants(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)).collect()
    assert {r.word: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert sum(r[0] is not None for r in want.values()) > 20
    assert any(r[0] != r[1] for r in want.values() if r[0])


def test_no_texts(spark):
    assert spelling.variants(spark.createDataFrame([], SCHEMA)).count() == 0
