"""Exact percentiles against numpy: ties, tiny groups beside large ones, odd values."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerhawk.operators.quantiles import exact_percentiles, percentile_value

PROBS = [0.0, 0.25, 0.5, 0.9, 0.99, 1.0]


def test_groups_of_any_size_and_ties(spark):
    groups = {"large": np.arange(20_000) % 97 / 7, "tied": np.array([0.0] * 5000 + [3.0]), "tiny": np.array([1.0, 2.0]),
              "one": np.array([5.5]), None: np.array([-1.0, 4.0, 4.0])}
    rows = [(k, float(v)) for k, values in groups.items() for v in values] + [("tiny", None), ("tiny", float("nan")), ("none", None)]
    df = spark.createDataFrame(rows, "k string, v double")
    found = {(r.k, r.p): r.value for r in exact_percentiles(df, "v", PROBS, by=["k"]).collect()}
    assert len(found) == len(groups) * len(PROBS)
    for (k, p), value in found.items():
        assert value == pytest.approx(np.quantile(groups[k], p), abs=1e-12)


def test_without_groups_or_values(spark):
    df = spark.createDataFrame([(float(i),) for i in (3, 1, 2, 10)], "v double")
    assert percentile_value(df, "v", 0.5) == 2.5
    assert percentile_value(df.where("v > 99"), "v", 0.5) is None
