"""The split-payment (smurfing) rule as column expressions.

A row ends a burst when one of its trailing windows of w = 3..5 rows has a
mean gap of at most 2 steps, drains at least 80% of the balance the window
started from, and has near-equal amounts (cv < 0.3) or drains 95%.  The
expressions read single rows of the account's short trail, so the rule needs
no window of its own, runs inside the velocity scan, and compiles to plain
arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhawk.functions.columns import clip

EPS = 1e-6
FIRST_GAP = 48.0
MAX_GAP = 96.0


class Payment(NamedTuple):
    """One row of a burst; its columns are null where the account has no such row."""
    amount: Column
    gap: Column
    oldbalance: Column


def earlier(trail: Column, back: int) -> Column:
    """The row ``back`` places before the current one, null if there is none."""
    return F.try_element_at(trail, F.lit(-back))


def gap_since(step: Column, previous: Column) -> Column:
    """Steps since the previous row, clipped to [0, 96]; 48 for an account's first row."""
    return F.when(previous.isNull(), F.lit(FIRST_GAP)).otherwise(
        clip((step - previous.getField("step")).cast("double"), 0.0, MAX_GAP))


def previous_payments(trail: Column, n: int) -> list[Payment]:
    """The last ``n`` rows before the current one, newest first.

    Gaps come from the trail (structs with ``step``, ``amount`` and
    ``oldbalanceorg``), which must reach back ``n + 1`` rows.
    """
    rows = [earlier(trail, i) for i in range(1, n + 2)]
    return [Payment(row.getField("amount").cast("double"),
                    F.when(row.isNotNull(), gap_since(row.getField("step"), before)),
                    row.getField("oldbalanceorg").cast("double"))
            for row, before in zip(rows, rows[1:])]


def split_payment_columns(current: Payment, previous: Sequence[Payment], min_tx_count: int = 3,
                          max_mean_gap: float = 2.0, drain_threshold: float = 0.80,
                          full_drain: float = 0.95, max_cv: float = 0.3) -> tuple[Column, Column, Column]:
    """(flag, drain, cv) for a row and its previous rows, newest first; drain
    and cv belong to the largest window that meets the rule."""
    best_drain = best_cv = F.lit(None).cast("double")
    any_hit = F.lit(False)
    for w in range(min_tx_count, len(previous) + 2):
        window = [*reversed(previous[:w - 1]), current]
        balance = window[0].oldbalance
        total = reduce(add, [p.amount for p in window])
        mean = total / w
        variance = reduce(add, [(p.amount - mean) * (p.amount - mean) for p in window]) / w
        drain = total / (F.when(balance > 0, balance).otherwise(F.lit(1.0)) + EPS)
        cv = F.sqrt(variance) / (mean + EPS)
        hit = F.coalesce((reduce(add, [p.gap for p in window]) / w <= max_mean_gap) & (drain >= drain_threshold)
                         & ((cv < max_cv) | (drain >= full_drain)), F.lit(False))
        any_hit = any_hit | hit
        best_drain = F.when(hit, drain).otherwise(best_drain)
        best_cv = F.when(hit, cv).otherwise(best_cv)
    return any_hit, best_drain, best_cv
