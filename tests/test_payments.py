"""Ingest, features and split-payment flags against reference SQL and
hand-worked cases."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators import account_windows as aw
from ledgerhawk.operators import features as ft
from ledgerhawk.plans import payments as pay
from tests.conftest import duck

RAW_DDL = ("txn_id long, step int, type string, amount double, nameorig string, oldbalanceorg double, "
           "newbalanceorig double, oldbalancedest double, newbalancedest double, isfraud int")


def frame_equal(a: pd.DataFrame, b: pd.DataFrame, key: str, tol: float = 1e-9) -> None:
    a = a.sort_values(key).reset_index(drop=True)
    b = b.sort_values(key).reset_index(drop=True)[list(a.columns)]
    assert len(a) == len(b)
    for c in a.columns:
        for x, y in zip(a[c], b[c]):
            if x == math.inf == y or (x is None or (isinstance(x, float) and math.isnan(x))) and (y is None or pd.isna(y)):
                continue
            if isinstance(x, (int, float)) and not isinstance(x, bool):
                assert abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (c, x, y)
            else:
                assert str(x) == str(y), (c, x, y)


@pytest.mark.parametrize("name,key", [("build_payment_features", "txn_id"), ("smurfing_flags", "txn_id")])
def test_matches_reference_sql(spark, small_dir, name, key):
    ours = getattr(pay, name)(spark, small_dir).toPandas()
    sql = {"build_payment_features": pay.PAYMENT_FEATURES_SQL, "smurfing_flags": pay.SMURFING_FLAGS_SQL}[name]
    frame_equal(ours, duck(sql, small_dir), key)


def test_ingest_matches_reference_sql(spark, small_dir):
    ours = pay.ingest_payments(spark, small_dir).drop("arrived_at").toPandas()
    ref = duck(pay.CLEAN_PAYMENTS_SQL, small_dir).drop(columns=["arrived_at"])
    frame_equal(ours, ref, "txn_id")


def test_features_do_not_depend_on_partitioning(spark, small_dir):
    clean = pay.clean(spark, small_dir)
    a = ft.payment_features(clean.repartition(1)).toPandas()
    b = ft.payment_features(clean.repartition(7, "amount"), block_rows=3).toPandas()
    frame_equal(a, b, "txn_id")


def test_tiny_segments_match_whole_accounts(spark, small_dir):
    """Splitting accounts into segments of 2 ids gives the same windows."""
    feats = pay.build_payment_features(spark, small_dir)
    whole = aw.smurfing_flags(feats).orderBy("txn_id").collect()
    cut = aw.smurfing_flags(feats, block_rows=2).orderBy("txn_id").collect()
    assert [(r.txn_id, r.smurfing_flag) for r in whole] == [(r.txn_id, r.smurfing_flag) for r in cut]
    roll_a = aw.rolling_stats(feats).orderBy("txn_id").collect()
    roll_b = aw.rolling_stats(feats, block_rows=2).orderBy("txn_id").collect()
    for x, y in zip(roll_a, roll_b):
        assert x.roll_n == y.roll_n and x.roll_mean == pytest.approx(y.roll_mean)


def test_later_rows_leave_earlier_features_unchanged(spark, small_dir):
    clean = pay.clean(spark, small_dir)
    early = clean.where(F.col("step") <= 400)
    a = {r.txn_id: r for r in ft.payment_features(early).collect()}
    b = {r.txn_id: r for r in ft.payment_features(clean).where(F.col("step") <= 400).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k].tx_count_cumul == pytest.approx(b[k].tx_count_cumul)
        assert a[k].time_since_last == b[k].time_since_last


def _rows(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def test_velocity_worked_case(spark):
    # amounts 100, 300, 200 at steps 1, 3, 200 for one sender
    rows = [(1, 1, "PAYMENT", 100.0, "C1", 1000.0, 900.0, 0.0, 0.0, 0),
            (2, 3, "PAYMENT", 300.0, "C1", 900.0, 600.0, 0.0, 0.0, 0),
            (3, 200, "PAYMENT", 200.0, "C1", 600.0, 400.0, 0.0, 0.0, 0)]
    out = ft.payment_features(_rows(spark, rows)).orderBy("txn_id").collect()
    assert [r.time_since_last for r in out] == [48.0, 2.0, 96.0]
    assert [round(r.amt_vs_avg, 4) for r in out] == [1.0, 1.5, 1.0]


def _burst(spark, first_gap):
    steps = [1, 1 + first_gap]
    for _ in range(3):
        steps.append(steps[-1] + 1)
    rows = []
    bal = 60000.0
    for i, s in enumerate(steps):
        rows.append((i + 1, s, "TRANSFER", 10000.0, "C9", bal, bal - 10000.0, 0.0, 0.0, 1))
        bal -= 10000.0
    return _rows(spark, rows)


def test_split_payment_worked_cases(spark):
    # the worked case supplies every gap as 1, the first row's included
    every_gap_one = ft.payment_features(_burst(spark, 1)).withColumn("time_since_last", F.lit(1.0))
    flags = aw.smurfing_flags(every_gap_one).orderBy("txn_id").collect()
    assert [r.smurfing_flag for r in flags] == [False, False, False, False, True]
    assert flags[-1].drain == pytest.approx(50000 / (60000 + 1e-6))
    late = aw.smurfing_flags(ft.payment_features(_burst(spark, 48))).collect()
    assert not any(r.smurfing_flag for r in late)


def test_cold_start_worked_case(spark):
    rows = [(1, 1, "TRANSFER", 50000.0, "C1", 100000.0, 50000.0, 0.0, 0.0, 0)]
    r = ft.cold_start_velocity(_rows(spark, rows)).collect()[0]
    assert [round(r.tx_count_cumul, 2), round(r.amount_cumul, 2), r.amt_vs_avg, r.time_since_last,
            round(r.amt_to_bal_ratio, 2), round(r.balance_velocity, 2)] == [0.69, 10.82, 1.0, 48.0, 0.41, -1.0]


def test_calendar_formula(spark):
    df = spark.createDataFrame([(1,), (24 * 5,), (24 * 7 - 1,)], "step int")
    out = ft.calendar_features(df).collect()
    assert [(r.hour, r.dayofweek, r.is_weekend) for r in out] == [(1, 0, 0), (0, 5, 1), (23, 6, 1)]


def test_noise_guard_is_idempotent_and_bounded(spark, small_dir):
    feats = pay.build_payment_features(spark, small_dir)
    once = ft.noise_guard(feats).drop("clipped_cells")
    twice = ft.noise_guard(once)
    assert twice.where(F.col("clipped_cells") > 0).count() == 0
    outside = once.agg(*[F.count_if((F.col(c) < lo) | (F.col(c) > hi)).alias(c)
                         for c, (lo, hi) in ft.FEATURE_BOUNDS.items()]).collect()[0]
    assert all(v == 0 for v in outside.asDict().values())
