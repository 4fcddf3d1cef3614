"""Jobs over the raw transaction log: ingest, features and account behaviour.

Each job takes a session and a folder of Parquet tables and returns a
DataFrame; the ``write_*`` jobs also persist their table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators import account_windows as aw
from ledgerhawk.operators import features as ft
from ledgerhawk.operators.sequential import DEFAULT_BLOCK_ROWS
from ledgerhawk.sources.ingest import CLEAN_COLUMNS, clean_payments, write_ingest
from ledgerhawk.session import work_dir
from ledgerhawk.sources.tables import read_table

FEATURE_TABLE_COLUMNS = ["txn_id", "nameorig", "step", "amount", "oldbalanceorg", "newbalanceorig",
                         "oldbalancedest", "newbalancedest", "hour", "dayofweek", "is_weekend",
                         "errorbalanceorig", "errorbalancedest", "has_balance_mismatch",
                         "is_payment", "is_transfer", "tx_count_cumul", "amount_cumul",
                         "amt_vs_avg", "time_since_last", "amt_to_bal_ratio",
                         "balance_velocity", "isfraud"]


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table: one usable row per transaction."""
    return clean_payments(read_table(spark, data_dir, "payments")).clean


def ingest_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transactions with lower-case names, redeliveries removed."""
    return clean(spark, data_dir).select(*CLEAN_COLUMNS)


def publish_clean_payments(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ingest's tables and return the clean one as written.

    ``out_dir`` (by default a new shared folder) gets ``payments_clean``,
    ``payments_quarantine`` with a reason per rejected row, and
    ``redeliveries``, the count of removed copies.
    """
    out_dir = out_dir or work_dir(spark, "ingest")
    result = clean_payments(read_table(spark, data_dir, "payments"))
    write_ingest(result, f"{out_dir}/payments_clean", f"{out_dir}/payments_quarantine")
    result.redeliveries.write.mode("overwrite").parquet(f"{out_dir}/redeliveries")
    return spark.read.parquet(f"{out_dir}/payments_clean").select(*CLEAN_COLUMNS)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with the raw running count kept as ``tx_count``."""
    return ft.payment_features(clean(spark, data_dir))


def build_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 model features per clean transaction."""
    return features(spark, data_dir).select(*FEATURE_TABLE_COLUMNS)


def publish_payment_features(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the feature table (by default to a new shared folder) and return it as written."""
    out_path = out_path or work_dir(spark, "payment-features")
    build_payment_features(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def cold_start_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Velocity features as serving fills them for rows without history."""
    return ft.cold_start_velocity(clean(spark, data_dir)).select(
        "txn_id", "tx_count_cumul", "amount_cumul", "amt_vs_avg", "time_since_last",
        "amt_to_bal_ratio", "balance_velocity")


def encode_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.encode_type(clean(spark, data_dir)).select(
        "txn_id", "type_group", "is_payment", "is_transfer", "is_cash_out")


def noise_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.noise_guard(build_payment_features(spark, data_dir)).select(
        "txn_id", *ft.FEATURES, "clipped_cells")


def mask_leaky_features(spark: SparkSession, data_dir: str, mode: str = "zero") -> DataFrame:
    return ft.mask_leaky(build_payment_features(spark, data_dir), mode=mode)


def features_with_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table plus split-payment flags, from one ordered scan."""
    return ft.payment_features(clean(spark, data_dir), with_split_flags=True)


def smurfing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split-payment flags per transaction."""
    return features_with_flags(spark, data_dir).select("txn_id", "nameorig", "smurfing_flag", "drain", "cv")


def drained_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which accounts are being drained by rapid split payments, and by how much.

    One row per sender with at least one flagged payment: flagged rows,
    the flagged amount, the largest drain ratio and the step range.
    """
    flagged = features_with_flags(spark, data_dir).where("smurfing_flag")
    return (flagged.groupBy("nameorig")
            .agg(F.count(F.lit(1)).alias("flagged_rows"),
                 F.sum("amount").alias("flagged_amount"),
                 F.max("drain").alias("max_drain"),
                 F.min("step").alias("first_step"),
                 F.max("step").alias("last_step")))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return aw.rolling_stats(build_payment_features(spark, data_dir))


def sequence_windows(spark: SparkSession, data_dir: str, mode: str = "history") -> DataFrame:
    feats = build_payment_features(spark, data_dir)
    guarded = ft.noise_guard(feats)
    return aw.sequence_windows(guarded, mode=mode)


def latest_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return aw.latest_per_account(clean(spark, data_dir))


def account_profile(spark: SparkSession, data_dir: str, hot_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Whole-history amount statistics per sender joined to each row.

    Rows of senders with more than ``hot_rows`` rows meet their profile by
    broadcast, so none of these senders fills one task; there is at most one
    such sender for each ``hot_rows`` rows of input. All others are shuffled.
    """
    c = clean(spark, data_dir)
    prof = c.groupBy("nameorig").agg(
        F.count(F.lit(1)).alias("acct_count"), F.sum("amount").alias("acct_sum"),
        F.avg("amount").alias("acct_mean"), F.max("amount").alias("acct_max"),
        F.stddev_samp("amount").alias("acct_std"))
    hot = F.broadcast(prof.where(F.col("acct_count") > hot_rows))
    rows = c.select("txn_id", "nameorig")
    others = rows.join(hot, "nameorig", "left_anti").join(prof, "nameorig", "left")
    return others.unionByName(rows.join(hot, "nameorig")).select(
        "txn_id", "nameorig", "acct_count", "acct_sum", "acct_mean", "acct_max", "acct_std")


def inflation_features(spark: SparkSession, data_dir: str,
                       factors: tuple[float, ...] = (1.5, 2.0, 5.0)) -> DataFrame:
    """Features recomputed after inflating every money column, per factor.

    The factor becomes part of the account key of the ordered scan, so all
    factors are derived in one pass instead of one job per factor.
    """
    c = clean(spark, data_dir)
    fac = spark.createDataFrame([(float(f),) for f in factors], "factor double")
    inflated = c.crossJoin(F.broadcast(fac)).withColumns(
        {m: F.col(m) * F.col("factor") for m in ft.MONEY_COLUMNS})
    inflated = inflated.withColumn("_acct", F.concat_ws("|", F.col("factor").cast("string"), "nameorig"))
    d = inflated.select("factor", "txn_id", F.col("_acct").alias("nameorig"), "step", "type", "amount",
                        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in ft.MONEY_COLUMNS[1:]],
                        "isfraud")
    d = ft.calendar_features(d)
    d = ft.balance_errors(d)
    d = ft.encode_type(d)
    d = ft.balance_ratios(d)
    d = ft.account_velocity(d)
    return d.select("factor", "txn_id", *[F.col(f).cast("double").alias(f) for f in ft.FEATURES])


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names; tests compare the jobs above with it.

CLEAN_PAYMENTS_SQL = """
WITH usable AS (
  SELECT *, translate(upper(trim(type)), '- ', '__') AS ntype
  FROM payments
  WHERE type IS NOT NULL
    AND translate(upper(trim(type)), '- ', '__') IN ('CASH_IN', 'CASH_OUT', 'DEBIT', 'PAYMENT', 'TRANSFER')
    AND amount IS NOT NULL AND NOT isnan(amount) AND NOT isinf(amount) AND amount >= 0
    AND isFraud IS NOT NULL
)
SELECT min(txn_id) AS txn_id, step, any_value(ntype) AS type, amount, nameOrig AS nameorig,
       oldbalanceOrg AS oldbalanceorg, newbalanceOrig AS newbalanceorig, nameDest AS namedest,
       oldbalanceDest AS oldbalancedest, newbalanceDest AS newbalancedest, isFraud AS isfraud,
       isFlaggedFraud AS isflaggedfraud, arg_min(arrived_at, txn_id) AS arrived_at
FROM usable
GROUP BY step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest,
         newbalanceDest, isFraud, isFlaggedFraud
"""

PAYMENT_FEATURES_SQL = f"""
WITH c AS ({CLEAN_PAYMENTS_SQL}),
b AS (
  SELECT txn_id, nameorig, step, type, amount,
         coalesce(oldbalanceorg, 0) AS oldbalanceorg, coalesce(newbalanceorig, 0) AS newbalanceorig,
         coalesce(oldbalancedest, 0) AS oldbalancedest, coalesce(newbalancedest, 0) AS newbalancedest,
         isfraud
  FROM c
),
h AS (
  SELECT *,
    count(*) OVER w AS n, sum(amount) OVER w AS s,
    lag(step) OVER (PARTITION BY nameorig ORDER BY step, txn_id) AS prev_step
  FROM b
  WINDOW w AS (PARTITION BY nameorig ORDER BY step, txn_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT txn_id, nameorig, step, amount, oldbalanceorg, newbalanceorig, oldbalancedest, newbalancedest,
  (step % 24)::INT AS hour, ((step // 24) % 7)::INT AS dayofweek,
  CASE WHEN (step // 24) % 7 >= 5 THEN 1 ELSE 0 END AS is_weekend,
  oldbalanceorg - amount - newbalanceorig AS errorbalanceorig,
  oldbalancedest + amount - newbalancedest AS errorbalancedest,
  CASE WHEN abs(oldbalanceorg - amount - newbalanceorig) > 1
         OR abs(oldbalancedest + amount - newbalancedest) > 1 THEN 1 ELSE 0 END AS has_balance_mismatch,
  CASE WHEN type = 'PAYMENT' THEN 1 ELSE 0 END AS is_payment,
  CASE WHEN type = 'TRANSFER' THEN 1 ELSE 0 END AS is_transfer,
  ln(1 + n) AS tx_count_cumul, ln(1 + greatest(s, 0)) AS amount_cumul,
  amount / (s / n + 1e-6) AS amt_vs_avg,
  CASE WHEN prev_step IS NULL THEN 48.0 ELSE least(greatest(step - prev_step, 0), 96)::DOUBLE END
    AS time_since_last,
  ln(1 + greatest(amount / (oldbalanceorg + 1e-6), 0)) AS amt_to_bal_ratio,
  (newbalanceorig - oldbalanceorg) / (amount + 1e-6) AS balance_velocity,
  isfraud
FROM h
"""

SMURFING_FLAGS_SQL = f"""
WITH f AS ({PAYMENT_FEATURES_SQL}),
w AS (
  SELECT txn_id, nameorig,
    count(*) OVER w3 AS n3, avg(time_since_last) OVER w3 AS g3, sum(amount) OVER w3 AS s3,
    first_value(oldbalanceorg) OVER w3 AS b3, stddev_pop(amount) OVER w3 AS d3, avg(amount) OVER w3 AS m3,
    count(*) OVER w4 AS n4, avg(time_since_last) OVER w4 AS g4, sum(amount) OVER w4 AS s4,
    first_value(oldbalanceorg) OVER w4 AS b4, stddev_pop(amount) OVER w4 AS d4, avg(amount) OVER w4 AS m4,
    count(*) OVER w5 AS n5, avg(time_since_last) OVER w5 AS g5, sum(amount) OVER w5 AS s5,
    first_value(oldbalanceorg) OVER w5 AS b5, stddev_pop(amount) OVER w5 AS d5, avg(amount) OVER w5 AS m5
  FROM f
  WINDOW w3 AS (PARTITION BY nameorig ORDER BY step, txn_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w4 AS (PARTITION BY nameorig ORDER BY step, txn_id ROWS BETWEEN 3 PRECEDING AND CURRENT ROW),
         w5 AS (PARTITION BY nameorig ORDER BY step, txn_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
r AS (
  SELECT txn_id, nameorig,
    s3 / (CASE WHEN b3 > 0 THEN b3 ELSE 1 END + 1e-6) AS dr3, d3 / (m3 + 1e-6) AS cv3,
    s4 / (CASE WHEN b4 > 0 THEN b4 ELSE 1 END + 1e-6) AS dr4, d4 / (m4 + 1e-6) AS cv4,
    s5 / (CASE WHEN b5 > 0 THEN b5 ELSE 1 END + 1e-6) AS dr5, d5 / (m5 + 1e-6) AS cv5,
    n3 >= 3 AND g3 <= 2 AS ok3, n4 >= 4 AND g4 <= 2 AS ok4, n5 >= 5 AND g5 <= 2 AS ok5
  FROM w
),
h AS (
  SELECT *,
    coalesce(ok3 AND dr3 >= 0.8 AND (cv3 < 0.3 OR dr3 >= 0.95), false) AS h3,
    coalesce(ok4 AND dr4 >= 0.8 AND (cv4 < 0.3 OR dr4 >= 0.95), false) AS h4,
    coalesce(ok5 AND dr5 >= 0.8 AND (cv5 < 0.3 OR dr5 >= 0.95), false) AS h5
  FROM r
)
SELECT txn_id, nameorig, h3 OR h4 OR h5 AS smurfing_flag,
  CASE WHEN h5 THEN dr5 WHEN h4 THEN dr4 WHEN h3 THEN dr3 END AS drain,
  CASE WHEN h5 THEN cv5 WHEN h4 THEN cv4 WHEN h3 THEN cv3 END AS cv
FROM h
"""
