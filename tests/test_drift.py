"""Distances between distributions against a direct computation. The values are made up."""

from __future__ import annotations

import numpy as np

from ledgerhawk.plans import drift


def test_distribution_distance(spark):
    rng = np.random.default_rng(6)
    sets = {("a", drift.TRAIN): rng.normal(size=500).round(1), ("a", 3): rng.normal(0.5, size=80).round(1), ("a", 4): np.full(9, 50.0),
            ("b", drift.TRAIN): np.zeros(400), ("b", 3): np.zeros(80), ("b", 4): np.array([0.0] * 5 + [-1.0] * 4)}
    rows = [(f, d, float(v)) for (f, d), values in sets.items() for v in values]
    got = {(r.feature, r.day): r for r in drift.distribution_distance(
        spark.createDataFrame(rows, "feature string, day int, value double").repartition(5)).collect()}
    assert got.keys() == {k for k in sets if k[1] != drift.TRAIN}
    for (feature, day), r in got.items():
        train, own = np.sort(sets[feature, drift.TRAIN]), np.sort(sets[feature, day])
        at = np.union1d(train, own)
        gaps = np.abs(np.searchsorted(train, at, "right") / len(train) - np.searchsorted(own, at, "right") / len(own))
        assert r.n == len(own) and np.isclose(r.ks, gaps.max())
        assert np.isclose(r.train_mean, train.mean()) and np.isclose(r.day_mean, own.mean())


def test_more_ranges_give_the_same_distances(spark):
    rng = np.random.default_rng(7)
    rows = [("a", int(d), float(v)) for d, v in zip(rng.choice([drift.TRAIN, 3, 4], 900), rng.normal(size=900).round(2))]
    values = spark.createDataFrame(rows, "feature string, day int, value double")
    few, many = (sorted(drift.distribution_distance(values, size).select("day", "n", "ks").collect()) for size in (10 ** 6, 40))
    assert [r.n for r in few] == [r.n for r in many] and np.allclose([r.ks for r in few], [r.ks for r in many])
