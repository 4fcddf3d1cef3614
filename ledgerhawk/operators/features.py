"""Payment and card feature engineering.

The payment model reads 18 numeric features in a fixed order.  Row-local
features are plain expressions; the history features (running count, sum
and gap per sender) come from one skew-safe ordered scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions.columns import clip, finite_or, is_finite
from ledgerhawk.operators.sequential import DEFAULT_BLOCK_ROWS, account_scan
from ledgerhawk.operators.split_payments import (FIRST_GAP, Payment, earlier, gap_since, previous_payments,
                                                 split_payment_columns)

# The 18 payment model features, in model order.
FEATURES = [
    "amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest",
    "hour", "dayofweek", "is_weekend", "errorbalanceorig", "errorbalancedest",
    "is_payment", "is_transfer", "tx_count_cumul", "amount_cumul", "amt_vs_avg",
    "time_since_last", "amt_to_bal_ratio", "balance_velocity",
]

# Fixed sanitising bounds per feature (lower, upper), in model order.
FEATURE_BOUNDS = {
    "amount": (0.0, 1e7),
    "oldbalanceorg": (0.0, 2e7),
    "newbalanceorig": (0.0, 2e7),
    "oldbalancedest": (0.0, 3e7),
    "newbalancedest": (0.0, 4e7),
    "hour": (0.0, 23.0),
    "dayofweek": (0.0, 6.0),
    "is_weekend": (0.0, 1.0),
    "errorbalanceorig": (-1e7, 1e7),
    "errorbalancedest": (-1e7, 1e7),
    "is_payment": (0.0, 1.0),
    "is_transfer": (0.0, 1.0),
    "tx_count_cumul": (0.0, 15.0),
    "amount_cumul": (0.0, 20.0),
    "amt_vs_avg": (0.0, 100.0),
    "time_since_last": (0.0, 96.0),
    "amt_to_bal_ratio": (0.0, 15.0),
    "balance_velocity": (-100.0, 10.0),
}

# The five features whose breakage lowers trust in a batch, in report order.
CRITICAL_FEATURES = ["amount", "newbalanceorig", "errorbalanceorig", "amt_to_bal_ratio",
                     "balance_velocity"]

# Balance-error features that leak the label through the data generator.
LEAKY_FEATURES = ["errorbalanceorig", "errorbalancedest"]

MONEY_COLUMNS = ["amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"]

DEFAULT_TYPE_MAP = {"PAYMENT": "payment", "TRANSFER": "transfer"}

EPS = 1e-6


def calendar_features(df: DataFrame, step: str = "step") -> DataFrame:
    """hour = step mod 24, dayofweek = floor(step / 24) mod 7, weekend flag."""
    s = F.col(step)
    dow = F.pmod(F.floor(s / 24), F.lit(7)).cast("int")
    return df.withColumns({
        "hour": F.pmod(s, F.lit(24)).cast("int"),
        "dayofweek": dow,
        "is_weekend": (dow >= 5).cast("int"),
    })


def balance_errors(df: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Sender and receiver balance errors and the mismatch flag (nulls as 0)."""
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    e_o = z("oldbalanceorg") - F.col("amount") - z("newbalanceorig")
    e_d = z("oldbalancedest") + F.col("amount") - z("newbalancedest")
    return df.withColumns({
        "errorbalanceorig": e_o,
        "errorbalancedest": e_d,
    }).withColumn("has_balance_mismatch",
                  ((F.abs("errorbalanceorig") > tolerance) | (F.abs("errorbalancedest") > tolerance)).cast("int"))


def encode_type(df: DataFrame, mapping: Mapping[str, str] | None = None, col: str = "type") -> DataFrame:
    """Map types to payment / transfer / other and one-hot encode them."""
    mapping = dict(DEFAULT_TYPE_MAP if mapping is None else mapping)
    group = F.lit("other")
    for raw_type, grp in reversed(list(mapping.items())):
        group = F.when(F.col(col) == raw_type, F.lit(grp)).otherwise(group)
    return (df.withColumn("type_group", group)
            .withColumns({
                "is_payment": (F.col("type_group") == "payment").cast("int"),
                "is_transfer": (F.col("type_group") == "transfer").cast("int"),
                "is_cash_out": F.coalesce((F.col(col) == "CASH_OUT").cast("int"), F.lit(0)),
            }))


def balance_ratios(df: DataFrame) -> DataFrame:
    """Amount-to-balance ratio (logged) and balance velocity of the sender."""
    old = F.coalesce(F.col("oldbalanceorg"), F.lit(0.0))
    new = F.coalesce(F.col("newbalanceorig"), F.lit(0.0))
    return df.withColumns({
        "amt_to_bal_ratio": F.log1p(F.greatest(F.col("amount") / (old + EPS), F.lit(0.0))),
        "balance_velocity": (new - old) / (F.col("amount") + EPS),
    })


def account_velocity(df: DataFrame, key: str = "nameorig", block_rows: int = DEFAULT_BLOCK_ROWS,
                     with_split_flags: bool = False, with_opening: bool = False) -> DataFrame:
    """Running count, sum and gap per sender, current row included.

    Adds tx_count_cumul = ln(1 + n), amount_cumul = ln(1 + max(0, s)),
    amt_vs_avg = amount / (s / n + 1e-6), time_since_last (48 for an
    account's first row, clipped to [0, 96]) and the raw ``tx_count``.
    With ``with_split_flags`` the same scan keeps the previous five rows
    and also adds ``smurfing_flag``, ``drain`` and ``cv``. With
    ``with_opening`` each row names its account's count and total before the
    given rows, ``rows_before`` and ``amount_before``.
    """
    trail_n = 5 if with_split_flags else 1
    cols = ["step", "amount", "oldbalanceorg"] if with_split_flags else ["step"]
    scanned = account_scan(df, key=key, sum_cols=["amount"], trail_n=trail_n, trail_cols=cols,
                           block_rows=block_rows)
    if with_opening:
        scanned = scanned.withColumns({"_n": F.col("_n") + F.col("rows_before"),
                                       "_sum_amount": F.col("_sum_amount") + F.col("amount_before")})
    n = F.col("_n").cast("double")
    s = F.col("_sum_amount")
    out = scanned.withColumns({
        "tx_count": F.col("_n"),
        "tx_count_cumul": F.log1p(n),
        "amount_cumul": F.log1p(F.greatest(s, F.lit(0.0))),
        "amt_vs_avg": F.col("amount") / (s / n + EPS),
        "time_since_last": gap_since(F.col("step"), earlier(F.col("_trail"), 1)),
    })
    if with_split_flags:
        current = Payment(F.col("amount"), F.col("time_since_last"), F.col("oldbalanceorg"))
        flag, drain, cv = split_payment_columns(current, previous_payments(F.col("_trail"), 4))
        out = out.withColumns({"smurfing_flag": flag, "drain": drain, "cv": cv})
    return out.drop("_n", "_sum_amount", "_trail")


def payment_features(clean: DataFrame, key: str = "nameorig", block_rows: int = DEFAULT_BLOCK_ROWS,
                     with_split_flags: bool = False, with_opening: bool = False) -> DataFrame:
    """The 18 model features per clean payment, plus ids and the label
    (and the split-payment flag columns when asked for). With ``with_opening``
    accounts may have earlier rows than the given ones, see ``account_velocity``."""
    d = clean.select("txn_id", "nameorig", "step", "type", "amount",
                     *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in MONEY_COLUMNS[1:]],
                     "isfraud", *(["rows_before", "amount_before"] if with_opening else []))
    d = calendar_features(d)
    d = balance_errors(d)
    d = encode_type(d)
    d = balance_ratios(d)
    d = account_velocity(d, key=key, block_rows=block_rows, with_split_flags=with_split_flags, with_opening=with_opening)
    extra = ["smurfing_flag", "drain", "cv"] if with_split_flags else []
    return d.select("txn_id", "nameorig", "step", "amount", "oldbalanceorg", "newbalanceorig",
                    "oldbalancedest", "newbalancedest", "hour", "dayofweek", "is_weekend",
                    "errorbalanceorig", "errorbalancedest", "has_balance_mismatch",
                    "is_payment", "is_transfer", "tx_count_cumul", "amount_cumul", "amt_vs_avg",
                    "time_since_last", "amt_to_bal_ratio", "balance_velocity", "isfraud",
                    "tx_count", *extra)


def cold_start_velocity(df: DataFrame) -> DataFrame:
    """Velocity features for a row scored without account history."""
    old = F.coalesce(F.col("oldbalanceorg"), F.lit(0.0))
    new = F.coalesce(F.col("newbalanceorig"), F.lit(0.0))
    amount = F.col("amount")
    return df.withColumns({
        "tx_count_cumul": F.log1p(F.lit(1.0)),
        "amount_cumul": F.log1p(amount),
        "amt_vs_avg": F.lit(1.0),
        "time_since_last": F.lit(FIRST_GAP),
        "amt_to_bal_ratio": F.log1p(clip(amount / (old + EPS), 0.0, 1e6)),
        "balance_velocity": clip((new - old) / (amount + EPS), -100.0, 10.0),
    })


def noise_guard(df: DataFrame, features: Sequence[str] = FEATURES,
                bounds: Mapping[str, tuple[float, float]] | None = None) -> DataFrame:
    """Non-finite values to 0, then clip each feature to its fixed bounds.

    Adds ``clipped_cells``: how many of the row's values changed.
    """
    bounds = dict(FEATURE_BOUNDS if bounds is None else bounds)
    guarded = {}
    changed = []
    for c in features:
        x = F.col(c).cast("double")
        lo, hi = bounds[c]
        g = clip(finite_or(x, 0.0), lo, hi)
        guarded[c] = g
        changed.append(F.when(~is_finite(x) | (x != g), 1).otherwise(0))
    total = changed[0]
    for ch in changed[1:]:
        total = total + ch
    return df.withColumn("clipped_cells", total.cast("int")).withColumns(guarded)


def deviation_guard(df: DataFrame, features: Sequence[str], bounds: Mapping[str, tuple[float, float]],
                    deviations: float = 5.0) -> DataFrame:
    """Non-finite values to 0, then clip features with ``bounds`` to those and all
    others to their mean plus or minus some sample deviations.

    Means and deviations are over all rows, after non-finite values became 0;
    a zero or undefined deviation clips nothing. Adds ``clipped_cells``: how
    many of the row's values changed.
    """
    finite = {c: finite_or(F.col(c).cast("double"), 0.0) for c in features}
    free = [c for c in features if c not in bounds]
    stats = df.agg(*[F.avg(finite[c]).alias(f"_mean_{c}") for c in free], *[F.stddev_samp(finite[c]).alias(f"_dev_{c}") for c in free])
    guarded, changed = {}, []
    for c in features:
        if c in bounds:
            guarded[c] = clip(finite[c], *bounds[c])
        else:
            mean, room = F.col(f"_mean_{c}"), deviations * F.col(f"_dev_{c}")
            guarded[c] = F.when(room > 0, F.least(F.greatest(finite[c], mean - room), mean + room)).otherwise(finite[c])
        x = F.col(c).cast("double")
        changed.append(F.when(x.isNull() | ~is_finite(x) | (guarded[c] != x), 1).otherwise(0))
    out = df.crossJoin(F.broadcast(stats)).withColumn("clipped_cells", sum(changed, F.lit(0)).cast("int"))
    return out.withColumns(guarded).drop(*stats.columns)


def mask_leaky(df: DataFrame, mode: str = "zero", features: Sequence[str] = FEATURES) -> DataFrame:
    """Model input as an array in model order without the leaky signal.

    ``zero`` keeps the two balance errors as 0, ``drop`` leaves them out.
    """
    if mode not in ("zero", "drop"):
        raise ValueError("mode must be 'zero' or 'drop'")
    values = []
    for c in features:
        if c in LEAKY_FEATURES:
            if mode == "zero":
                values.append(F.lit(0.0))
        else:
            values.append(F.col(c).cast("double"))
    return df.select("txn_id", F.array(*values).alias("features"))


def card_amount_stats(card: DataFrame) -> DataFrame:
    """One row: ``mean`` and population deviation ``scale`` of ln(1 + Amount)."""
    logged = F.log1p("Amount")
    return card.agg(F.avg(logged).alias("mean"), F.stddev_pop(logged).alias("scale"))


def card_features(card: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """The 32 card model features plus label.

    Calendar fields count seconds from 2018-01-01 00:00 UTC; amount_scaled
    is the z-score of ln(1 + Amount) by ``stats``, as ``card_amount_stats``
    gives them; by default those of ``card`` itself.
    """
    la = F.log1p(F.col("Amount"))
    stats = (card_amount_stats(card) if stats is None else stats).select(
        F.col("mean").alias("_m"), F.col("scale").alias("_d"))
    origin_s = 1514764800  # 2018-01-01 00:00:00 UTC in epoch seconds
    secs = F.lit(origin_s) + F.col("Time")
    days = F.floor(secs / 86400)
    dow = F.pmod(days + F.lit(3), F.lit(7)).cast("int")  # Monday = 0
    dev = F.when((F.col("_d") == 0) | F.col("_d").isNull(), F.lit(1.0)).otherwise(F.col("_d"))
    return (card.crossJoin(F.broadcast(stats))
            .select("card_txn_id", *[F.col(f"V{i}").alias(f"v{i}") for i in range(1, 29)],
                    ((la - F.col("_m")) / dev).alias("amount_scaled"),
                    F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int").alias("hour"),
                    dow.alias("dayofweek"), (dow >= 5).cast("int").alias("is_weekend"),
                    F.col("Class").alias("isfraud")))


def inflate_money(clean: DataFrame, factor: float) -> DataFrame:
    """Multiply the amount and the four balances by ``factor``."""
    return clean.withColumns({c: F.col(c) * F.lit(float(factor)) for c in MONEY_COLUMNS})
