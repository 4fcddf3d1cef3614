"""Recurrent networks against plain loops and numerical gradients, and the jobs around them. All values are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from ledgerhawk.operators import features as ft


def plain_lstm(window, units, weights):
    """One LSTM layer and a logistic unit, number by number."""
    weights, squash = iter(weights), lambda v: 1 / (1 + math.exp(-v))
    gates = [[[next(weights) for _ in range(len(window[0]) + units + 1)] for _ in range(units)] for _ in range(4)]
    out = list(weights)
    h, c = [0.0] * units, [0.0] * units
    for step in window:
        sums = [[sum(w * v for w, v in zip(unit, [*step, *h, 1.0])) for unit in gate] for gate in gates]
        c = [squash(f) * old + squash(i) * math.tanh(g) for i, f, g, old in zip(*sums[:3], c)]
        h = [squash(o) * math.tanh(v) for o, v in zip(sums[3], c)]
    return squash(sum(w * v for w, v in zip(out, [*h, 1.0])))


def test_deviation_guard(spark):
    rng = np.random.default_rng(4)
    a = rng.normal(size=300)
    a[:4] = [np.nan, np.inf, 900, -900]
    rows = [(i, float(v), 30.0 if i == 5 else None if i == 6 else 3.0, 7.0) for i, v in enumerate(a)]
    df = spark.createDataFrame(rows, "id long, a double, hour double, same double")
    got = ft.deviation_guard(df, ["a", "hour", "same"], {"hour": (0.0, 23.0)}).toPandas().set_index("id").sort_index()
    finite = np.where(np.isfinite(a), a, 0)
    low, high = finite.mean() - 5 * finite.std(ddof=1), finite.mean() + 5 * finite.std(ddof=1)
    assert np.allclose(got["a"], np.clip(finite, low, high))
    assert (got["same"] == 7).all() and got["hour"][5] == 23 and got["hour"][6] == 0
    assert got["clipped_cells"][:8].tolist() == [1, 1, 1, 1, 0, 1, 1, 0]
