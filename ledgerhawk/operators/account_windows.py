"""Short windows over an account's recent rows.

Split-payment detection, rolling behaviour and sequence-model windows all
look at the last few rows of a sender.  They share the skew-safe
``account_scan``: it hands every row the previous rows of its account as a
short array, and the window statistics are array expressions on it, so no
task ever holds a whole account.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.operators.features import FEATURES
from ledgerhawk.operators.sequential import DEFAULT_BLOCK_ROWS, account_scan
from ledgerhawk.operators.split_payments import Payment, earlier, split_payment_columns

EPS = 1e-6


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def smurfing_flags(features: DataFrame, window_size: int = 5, min_tx_count: int = 3,
                   max_mean_gap: float = 2.0, drain_threshold: float = 0.80,
                   full_drain: float = 0.95, max_cv: float = 0.3, key: str = "nameorig",
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Flag rows that end a burst of similar payments draining the sender.

    For w = min_tx_count .. window_size (when the account has that many rows
    up to this one) the window is the last w rows ending at the row.  A
    window meets the rule if its mean ``time_since_last`` is at most
    ``max_mean_gap``, drain = sum(amount) / (b + 1e-6) is at least
    ``drain_threshold`` (b: the first window row's old balance, 1 if not
    positive) and either cv = population deviation / (mean + 1e-6) is below
    ``max_cv`` or drain reaches ``full_drain``.  drain and cv are reported
    for the largest window that meets the rule.  This form reads given
    gaps; ``features.payment_features(with_split_flags=True)`` derives the
    same flags inside the velocity scan.
    """
    scanned = account_scan(features, key=key, trail_n=window_size - 1,
                           trail_cols=["amount", "time_since_last", "oldbalanceorg"],
                           block_rows=block_rows)
    def payment(read) -> Payment:
        return Payment(*[read(c).cast("double") for c in ("amount", "time_since_last", "oldbalanceorg")])

    previous = [payment(earlier(F.col("_trail"), i).getField) for i in range(1, window_size)]
    flag, drain, cv = split_payment_columns(payment(F.col), previous, min_tx_count, max_mean_gap,
                                            drain_threshold, full_drain, max_cv)
    return scanned.select("txn_id", key, flag.alias("smurfing_flag"), drain.alias("drain"), cv.alias("cv"))


def rolling_stats(features: DataFrame, n: int = 5, key: str = "nameorig",
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Mean and sample deviation of amount and mismatch rate over the row and
    up to ``n - 1`` previous rows of its account (deviation 0 for one row)."""
    scanned = account_scan(features, key=key, trail_n=n - 1,
                           trail_cols=["amount", "has_balance_mismatch"], block_rows=block_rows)
    amts = F.concat(F.transform("_trail", lambda r: r.getField("amount")), F.array(F.col("amount")))
    mism = F.concat(F.transform("_trail", lambda r: r.getField("has_balance_mismatch").cast("double")),
                    F.array(F.col("has_balance_mismatch").cast("double")))
    cnt = F.size(amts)
    mean = _sum(amts) / cnt
    ss = F.aggregate(amts, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    std = F.when(cnt > 1, F.sqrt(ss / (cnt - 1))).otherwise(F.lit(0.0))
    return scanned.select("txn_id", key, cnt.cast("int").alias("roll_n"), mean.alias("roll_mean"),
                          std.alias("roll_std"), (_sum(mism) / cnt).alias("roll_mismatch"))


def sequence_windows(guarded: DataFrame, mode: str = "history", length: int = 5,
                     features: Sequence[str] = FEATURES, label: str = "isfraud",
                     key: str = "nameorig", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Per-row windows of feature vectors for the sequence model.

    ``history``: the ``length`` previous rows of the account, oldest first;
    rows with fewer predecessors get no window.  ``padded``: the row and its
    ``length - 1`` predecessors, left-padded with zero vectors.  ``tiled``:
    the row's own vector repeated ``length`` times.
    """
    vec = F.array(*[F.col(c).cast("double") for c in features])
    d = guarded.withColumn("_vec", vec)
    if mode == "tiled":
        return d.select("txn_id", F.array_repeat("_vec", length).alias("window"),
                        F.col(label).alias("label"))
    if mode == "history":
        scanned = account_scan(d, key=key, trail_n=length, trail_cols=["_vec"], block_rows=block_rows)
        return (scanned.where(F.size("_trail") == length)
                .select("txn_id", F.transform("_trail", lambda r: r.getField("_vec")).alias("window"),
                        F.col(label).alias("label")))
    if mode == "padded":
        scanned = account_scan(d, key=key, trail_n=length - 1, trail_cols=["_vec"], block_rows=block_rows)
        rows = F.concat(F.transform("_trail", lambda r: r.getField("_vec")), F.array("_vec"))
        zero = F.array(*[F.lit(0.0) for _ in features])
        pad = F.array_repeat(zero, F.lit(length) - F.size(rows))
        return scanned.select("txn_id", F.concat(pad, rows).alias("window"), F.col(label).alias("label"))
    raise ValueError("mode must be 'history', 'padded' or 'tiled'")


def latest_per_account(clean: DataFrame, key: str = "nameorig",
                       value_cols: Sequence[str] = ("type", "amount", "newbalanceorig", "namedest")
                       ) -> DataFrame:
    """Per account: row count, the latest row's step and id, and the last
    non-null value of each column in ``(step, txn_id)`` order.

    A plain aggregate: it combines map-side, so a hot account costs no more
    than any other.
    """
    order = F.struct("step", "txn_id")
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(order).alias("_last")]
    for c in value_cols:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"last_{c}"))
    out = clean.groupBy(key).agg(*aggs)
    return out.select(key, "rows", F.col("_last.step").alias("last_step"),
                      F.col("_last.txn_id").alias("last_txn_id"),
                      *[F.col(f"last_{c}") for c in value_cols])
