"""A small causal self-attention model over subword ids, in numpy.

Subwords come from the first merges of a public byte-level vocabulary. With a single
layer, the query, key, value and residual of a token depend on its id alone, so each is a
table with a row per id. A text is cut into windows that overlap: every token is scored
once, and sees the tokens before it in its window and the last ones of the window before. A
mask keeps attention within the text. The output is a softmax over classes of ids and one
within the class, so that a token costs two short rows instead of the vocabulary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SUBWORDS = 1023  # the id after the last subword ends a text
CLASS = 32
WIDTH = 16
WINDOW = 24
CONTEXT = 8
_MASKED = np.float32(-30)


class Subwords(dict):
    """Word to its subword ids as bytes of uint16; starts afresh when it holds ``limit`` words."""

    def __init__(self, ranks: dict[bytes, int], limit: int = 400_000) -> None:
        import tiktoken

        super().__init__()
        self.limit = limit
        self.encoding = tiktoken.Encoding("first-merges", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.encoding.encode_ordinary(" " + word.decode()), np.uint16).tobytes()
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids


def first_merges(path: str) -> dict[bytes, int]:
    """The first SUBWORDS entries of a rank file: the single bytes and the earliest merges."""
    out = {}
    with open(path, "rb") as file:
        for line in file:
            token, rank = line.split()
            if int(rank) < SUBWORDS:
                out[base64.b64decode(token)] = int(rank)
    return out


@dataclass
class Attention:
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    rest: np.ndarray
    near: np.ndarray  # added to a score by distance
    classes: np.ndarray  # WIDTH + 1 rows, the last one the bias
    members: np.ndarray  # per class WIDTH + 1 rows

    @classmethod
    def fresh(cls, seed: int = 5) -> Attention:
        rng = np.random.default_rng(seed)
        n = (SUBWORDS + 1 + CLASS - 1) // CLASS
        table = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        ids = SUBWORDS + 1
        return cls(table(ids, WIDTH), table(ids, WIDTH), table(ids, WIDTH), table(ids, WIDTH),
                   np.zeros(WINDOW + CONTEXT, np.float32), table(WIDTH + 1, n), table(n, WIDTH + 1, CLASS))

    def parts(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.rest, self.near, self.classes, self.members]

    def flat(self) -> np.ndarray:
        """All parameters in one row."""
        return np.concatenate([p.ravel() for p in self.parts()])

    def with_flat(self, values: np.ndarray) -> Attention:
        """A model of this shape with the given parameters."""
        cuts = np.cumsum([p.size for p in self.parts()])[:-1]
        return Attention(*(v.reshape(p.shape).astype(np.float32) for v, p in zip(np.split(values, cuts), self.parts())))

    def _attend(self, ids: np.ndarray, first: np.ndarray):
        """Attention weights of rows of windows, and the values they go to.

        ``ids`` holds the token before each one to predict. ``first`` marks a text's first window,
        which has no context.
        """
        before = np.vstack((ids[:1], ids[:-1]))[:, WINDOW - CONTEXT :]
        seen = np.hstack((before, ids))
        gap = np.arange(WINDOW)[:, None] + CONTEXT - np.arange(WINDOW + CONTEXT)
        bias = np.where(gap >= 0, self.near[np.maximum(gap, 0)], _MASKED)
        scores = self.query.take(ids, 0) @ self.key.take(seen, 0).transpose(0, 2, 1)
        scores += bias
        scores[first, :, :CONTEXT] = _MASKED
        weights = np.exp(np.minimum(scores, 30, out=scores), out=scores)
        weights /= _row_sums(weights)[..., None]
        return seen, gap, weights

    def _states(self, ids: np.ndarray, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
        """What the output layers see of every token: its state, and a one for the bias."""
        out = np.ones((*ids.shape, WIDTH + 1), np.float32)
        np.add(self.rest.take(ids, 0), weights @ values, out=out[..., :WIDTH])
        return out.reshape(-1, WIDTH + 1)

    def log_probabilities(self, ids: np.ndarray, first: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural log probability of each wanted token after the tokens before it."""
        seen, _, weights = self._attend(ids, first)
        state = self._states(ids, weights, self.value.take(seen, 0))
        wanted = wanted.reshape(-1)
        every = np.arange(len(wanted))
        order, parts = self._by_class(wanted // CLASS)
        logits = self._member_logits(state.take(order, 0), parts)
        inner = logits[every, wanted[order] % CLASS] - np.log(_row_sums(np.exp(logits, out=logits)))
        logits = state @ self.classes
        out = logits[every, wanted // CLASS] - np.log(_row_sums(np.exp(logits, out=logits)))
        out[order] += inner
        return out

    def gradients(self, ids: np.ndarray, first: np.ndarray, wanted: np.ndarray, real: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log probability over the real (not padded) tokens."""
        seen, gap, weights = self._attend(ids, first)
        values = self.value.take(seen, 0)
        state = self._states(ids, weights, values)
        wanted, real = wanted.reshape(-1), (real.reshape(-1) / max(1, real.sum())).astype(np.float32)
        grads = [np.zeros_like(p) for p in self.parts()]

        def softmax_error(logits: np.ndarray, right: np.ndarray, weight: np.ndarray) -> np.ndarray:
            share = np.exp(np.minimum(logits, 60, out=logits), out=logits)
            share *= (weight / _row_sums(share))[:, None]
            share[np.arange(len(right)), right] -= weight
            return share

        order, parts = self._by_class(wanted // CLASS)
        sorted_state = state.take(order, 0)
        error = softmax_error(self._member_logits(sorted_state, parts), wanted[order] % CLASS, real[order])
        sorted_back = np.empty((len(order), WIDTH), np.float32)
        for c, part in parts:
            np.matmul(sorted_state[part].T, error[part], out=grads[6][c])
            np.matmul(error[part], self.members[c, :-1].T, out=sorted_back[part])
        error = softmax_error(state @ self.classes, wanted // CLASS, real)
        np.matmul(state.T, error, out=grads[5])
        back = error @ self.classes[:-1].T
        back[order] += sorted_back
        back = back.reshape(*ids.shape, WIDTH)
        error = back @ values.transpose(0, 2, 1)
        error -= _row_sums(error * weights)[..., None]
        error *= weights
        _add_rows(ids, (grads[0], error @ self.key.take(seen, 0)), (grads[3], back))
        _add_rows(seen, (grads[1], error.transpose(0, 2, 1) @ self.query.take(ids, 0)), (grads[2], weights.transpose(0, 2, 1) @ back))
        grads[4][:] = np.bincount(np.maximum(gap, 0).ravel(), np.where(gap >= 0, error.sum(0), 0).ravel(), len(self.near))
        return grads

    def _by_class(self, group: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """The places in order of their class, and where each class that occurs lies in that order."""
        order = np.argsort(group.astype(np.uint8), kind="stable")
        bounds = np.concatenate(([0], np.cumsum(np.bincount(group, minlength=len(self.members))))).tolist()
        return order, [(c, slice(a, b)) for c, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b]

    def _member_logits(self, sorted_state: np.ndarray, parts: list[tuple[int, slice]]) -> np.ndarray:
        out = np.empty((len(sorted_state), CLASS), np.float32)
        for c, part in parts:
            np.matmul(sorted_state[part], self.members[c], out=out[part])
        return out


def _row_sums(x: np.ndarray) -> np.ndarray:
    """Sums over the last axis; for short rows a product with ones is faster than a sum."""
    return (x.reshape(-1, x.shape[-1]) @ np.ones(x.shape[-1], x.dtype)).reshape(x.shape[:-1])


def _add_rows(ids: np.ndarray, *pairs: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to each table, at the row of every id, that id's values."""
    ids = ids.ravel().astype(np.uint16)
    order = np.argsort(ids, kind="stable")
    ids = ids[order]
    heads = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1])))
    for table, values in pairs:
        table[ids[heads]] += np.add.reduceat(values.reshape(-1, WIDTH).take(order, 0), heads, axis=0)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts of subword ids, each ended by SUBWORDS, as rows of WINDOW tokens.

    Gives the token before each one, which rows begin a text, the tokens, and which of them are
    real. A text begins a row of its own, so its score does not depend on its neighbours.
    """
    lengths = np.array([len(t) for t in texts])
    rows = -(-lengths // WINDOW)
    starts = np.concatenate(([0], np.cumsum(rows)))
    wanted = np.full(int(starts[-1]) * WINDOW, SUBWORDS, np.int64)
    at = np.arange(lengths.sum()) + np.repeat(starts[:-1] * WINDOW - (np.cumsum(lengths) - lengths), lengths)
    wanted[at] = np.concatenate(texts)
    real = np.zeros(len(wanted), bool)
    real[at] = True
    before = np.concatenate(([SUBWORDS], wanted[:-1]))
    before[starts[:-1] * WINDOW] = SUBWORDS
    first = np.zeros(int(starts[-1]), bool)
    first[starts[:-1]] = True
    return before.reshape(-1, WINDOW), first, wanted.reshape(-1, WINDOW), real.reshape(-1, WINDOW)


class Learner:
    """Improves a model with Adam, a run of neighbouring windows at a time.

    The windows of a run are neighbours because a window's context is the one before it.
    """

    def __init__(self, model: Attention) -> None:
        self.model = model
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.parts()]
        self.steps = 0

    def step(self, ids: np.ndarray, first: np.ndarray, wanted: np.ndarray, real: np.ndarray, rate: float) -> None:
        opening = first.copy()
        opening[0] = True
        self.steps += 1
        for p, g, (m, v) in zip(self.model.parts(), self.model.gradients(ids, opening, wanted, real), self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= np.float32(rate / (1 - 0.9**self.steps)) * m / (np.sqrt(v / np.float32(1 - 0.99**self.steps)) + np.float32(1e-8))


def trained(texts: list[np.ndarray], epochs: int = 2, batch: int = 64, rate: float = 0.03, seed: int = 5) -> Attention:
    """A model fitted to the texts in shuffled runs; the step size falls to nothing over the whole fit."""
    model = Attention.fresh(seed)
    if not texts:
        return model
    rows = windows(texts)
    rng = np.random.default_rng(seed)
    learner = Learner(model)
    starts = np.arange(0, len(rows[0]), batch)
    steps = epochs * len(starts)
    for step, start in enumerate(s for _ in range(epochs) for s in rng.permutation(starts)):
        learner.step(*(x[start : start + batch] for x in rows), rate * (1 - step / steps))
    return model
