"""Nearest neighbours and the synthetic rows drawn between them, against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators import sampling as sp


def _points(n: int) -> np.ndarray:
    """Rows with a two-valued feature, ties, and many copies of one point."""
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 2, n) * 3.0, rng.integers(0, 9, n), rng.normal(size=n).round(1) * 10])
    x[::4] = x[0]
    return x


@pytest.mark.parametrize("n", [1, 2, 4, 400])
def test_neighbours_equal_brute_force(spark, n):
    x, k = _points(n), 5
    rows = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "txn_id long, features array<double>")
    got = {(r.txn_id, r.nbr_rank): (r.nbr, r.dist) for r in sp.nearest_neighbours(rows, k).collect()}
    assert len(got) == n * min(k, n - 1)
    for i in range(n):
        away = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((np.arange(n), away.round(12))) if j != i][:k]
        assert [got[i, rank + 1][0] for rank in range(len(order))] == order
        assert np.allclose([got[i, rank + 1][1] for rank in range(len(order))], away[order])


def test_no_points_have_no_neighbours(spark):
    assert sp.nearest_neighbours(spark.createDataFrame([], "txn_id long, features array<double>")).isEmpty()


def test_synthetic_rows_lie_between_neighbours(spark):
    x = _points(60)
    rows = [(i, *map(float, row), int(i < 12)) for i, row in enumerate(x)]
    train = spark.createDataFrame(rows, "txn_id long, a double, b double, c double, isfraud int")
    made = sp.smote(train, ["a", "b", "c"], ratio=0.5, k=3).collect()
    assert sorted(r.syn_id for r in made) == list(range(1, 13))
    for r in made:
        p, q = x[r.parent_txn_id], x[r.neighbour_txn_id]
        assert r.parent_txn_id != r.neighbour_txn_id < 12
        assert np.allclose(r.features, p + r.u * (q - p))


def test_search_is_spread_by_the_number_of_vectors(spark, monkeypatch):
    monkeypatch.setattr(sp, "TASK_VECTORS", 10)
    members = spark.range(400).select(F.array(F.rand(1), F.rand(2)).alias("_x"), F.array("id").alias("_ids")).coalesce(1)
    pairs = sp.neighbour_candidates(members.localCheckpoint(), 3)
    used = pairs.select(F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(used) > 20 and max(r["count"] for r in used) < sum(r["count"] for r in used) / 4
