"""Chances learned from counted outcomes: logistic regression over a table of cells.

Features are small categories, so any number of past cases folds into one row per combination of them. These counts
hold all that the fit needs: every case takes part, the work after the count does not grow with the tables, and the
same cases give the same chances in whatever order they are read.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pulls the effect of a rare category towards none, as so many cases without a tendency would.
RIDGE = 2.0
STEPS = 30


def step_of(value: Column, bounds: list[int]) -> Column:
    """The number of ``bounds`` that a value reaches; -1 for NULL."""
    return F.coalesce(reduce(add, [(value >= bound).cast("int") for bound in bounds]), F.lit(-1))


def learned_chance(cases: DataFrame, features: list[str], hit: str) -> Column:
    """An expression over ``features`` for the chance of ``hit`` (a boolean), as the given past cases tell.

    Features hold whole numbers of few different values; a value the cases lack has no effect. Without cases, or when
    all ended alike, the chance is the same for every row.
    """
    cells = cases.groupBy(*features).agg(F.count("*").alias("n"), F.count_if(hit).alias("hits")).collect()
    cells = sorted(tuple(-2 if v is None else int(v) for v in row) for row in cells)
    table = np.array(cells, dtype=float).reshape(len(cells), len(features) + 2)
    n, hits = table[:, -2], table[:, -1]
    if not 0 < hits.sum() < n.sum():
        return F.lit(float((hits.sum() + 1) / (n.sum() + 2)))

    values = [(i, v) for i in range(len(features)) for v in np.unique(table[:, i])]
    x = np.column_stack([np.ones(len(table)), *(table[:, i] == v for i, v in values)]).astype(float)
    effects = _fitted(x, n, hits)
    total = F.lit(float(effects[0]))
    for i, feature in enumerate(features):
        known = [(int(v), float(e)) for (j, v), e in zip(values, effects[1:]) if i == j]
        effect = F.create_map(*[F.lit(x) for pair in known for x in pair])
        total = total + F.coalesce(F.try_element_at(effect, F.coalesce(F.col(feature).cast("int"), F.lit(-2))), F.lit(0.0))
    return 1 / (1 + F.exp(-total))


def _fitted(x: np.ndarray, n: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Newton's method on the log likelihood of ``hits`` out of ``n`` per row, with a ridge on all but the first column."""
    ridge = np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-6
    effects = np.zeros(x.shape[1])
    effects[0] = np.log(hits.sum() / (n.sum() - hits.sum()))
    for _ in range(STEPS):
        chance = 1 / (1 + np.exp(-np.clip(x @ effects, -30, 30)))
        slope = x.T @ (hits - n * chance) - ridge * effects
        curve = (x * (n * chance * (1 - chance))[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(curve, slope)
        effects += np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-10:
            break
    return effects
