"""Accounts reached from frauds equal those of a walk over the payments in time order."""

from __future__ import annotations

import random

import pytest

from ledgerhawk.operators.money_trail import follow_money

SCHEMA = "txn_id long, step int, nameorig string, namedest string, amount double, isfraud int"


def walk(rows):
    """Fewest hops per account so far, updated payment by payment."""
    hops, first, received = {}, {}, {}
    for txn_id, step, sender, receiver, amount, fraud in sorted(rows, key=lambda r: (r[1], r[0])):
        length = 1 if fraud else hops.get(sender, 0) + 1
        if receiver is None or not (fraud or sender in hops):
            continue
        hops[receiver] = min(length, hops.get(receiver, length))
        first.setdefault(receiver, (step, txn_id))
        received[receiver] = received.get(receiver, 0.0) + amount
    return {a: (first[a][1], first[a][0], hops[a], received[a],
                sum(r[4] for r in rows if r[2] == a and r[3] is not None and (r[1], r[0]) > first[a])) for a in first}


def found(spark, rows, folder):
    got = follow_money(spark.createDataFrame(rows, SCHEMA), str(folder)).collect()
    assert len({r["account"] for r in got}) == len(got)
    return {r["account"]: tuple(r)[1:] for r in got}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_payments_with_a_busy_account(spark, tmp_path, seed):
    rng = random.Random(seed)
    names = [f"a{i}" for i in range(60)]
    rows = [(i, rng.randrange(40), "a0" if rng.random() < 0.3 else rng.choice(names),
             None if rng.random() < 0.05 else rng.choice(names), float(rng.randrange(100)), int(rng.random() < 0.02))
            for i in range(150)]
    assert found(spark, rows, tmp_path / "trail") == walk(rows)


def test_chains_need_later_payments_and_may_return(spark, tmp_path):
    rows = [(5, 1, "thief", "a", 10.0, 1),
            (4, 1, "a", "early", 1.0, 0),   # same step, smaller id: before the fraud
            (6, 1, "a", "b", 7.0, 0), (7, 2, "b", "a", 3.0, 0), (8, 2, "b", "b", 2.0, 0), (9, 3, "b", None, 9.0, 0),
            (10, 3, "c", "d", 4.0, 0)]
    assert found(spark, rows, tmp_path / "trail") == {"a": (5, 1, 1, 13.0, 7.0), "b": (6, 1, 2, 9.0, 5.0)}


def test_a_slow_direct_payment_and_a_fast_long_chain(spark, tmp_path):
    rows = [(1, 1, "x", "a", 1.0, 1), (2, 2, "a", "b", 1.0, 0), (3, 3, "b", "c", 1.0, 0), (4, 4, "c", "e", 1.0, 0),
            (5, 5, "y", "c", 1.0, 1), (6, 6, "c", "f", 1.0, 0)]
    assert found(spark, rows, tmp_path / "trail") == walk(rows)


def test_without_frauds_no_account_is_reached(spark, tmp_path):
    assert found(spark, [(1, 1, "a", "b", 1.0, 0)], tmp_path / "trail") == {}
