"""Profiling, scaling and monitoring jobs over the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators import features as ft
from ledgerhawk.operators import profiling as pr
from ledgerhawk.plans import payments as pay
from ledgerhawk.session import work_dir
from ledgerhawk.sources.tables import read_table

RAW_NUMERIC = ["step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
               "isFraud", "isFlaggedFraud"]
TRAIN_LAST_STEP = 520


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe(read_table(spark, data_dir, "payments"), RAW_NUMERIC)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [pr.null_profile(read_table(spark, data_dir, t), t) for t in ("payments", "upload_rows", "card_txns")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.distinct_counts(read_table(spark, data_dir, "payments"))


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    c = pay.clean(spark, data_dir)
    long = c.select("isfraud", F.inline(F.array(
        F.struct(F.lit("class").alias("dimension"), F.col("isfraud").cast("string").alias("value")),
        F.struct(F.lit("type").alias("dimension"), F.col("type").alias("value")),
        F.struct(F.lit("hour").alias("dimension"), F.pmod("step", F.lit(24)).cast("string").alias("value")))))
    g = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("n"), F.avg("isfraud").alias("fraud_rate"))
    total = c.agg(F.count(F.lit(1)).alias("_t"))
    return g.crossJoin(F.broadcast(total)).select("dimension", "value", "n", (F.col("n") / F.col("_t")).alias("share"),
                                                  "fraud_rate")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    f = pay.build_payment_features(spark, data_dir)
    return pr.correlation(f, ft.FEATURES + ["isfraud"])


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    return pr.log_histogram(pay.clean(spark, data_dir), "amount", "isfraud", bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.box_stats(pay.clean(spark, data_dir), "amount", "isfraud")


def dedupe_card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    card = read_table(spark, data_dir, "card_txns")
    content = [c for c in card.columns if c != "card_txn_id"]
    return card.groupBy(*content).agg(F.min("card_txn_id").alias("card_txn_id"),
                                      F.count(F.lit(1)).alias("copies")).select("card_txn_id", "copies")


def type_mix_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    c = pay.clean(spark, data_dir)
    day = F.floor((F.col("step") - 1) / 24).cast("int")
    return c.groupBy(day.alias("day"), "type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total_amount"),
        F.sum("isfraud").cast("long").alias("frauds"), F.count_distinct("nameorig").alias("senders"))


def approx_distinct_accounts(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates per day; rsd 0.02 keeps 95% of estimates within 4%."""
    p = read_table(spark, data_dir, "payments")
    day = F.floor((F.col("step") - 1) / 24).cast("int")
    return p.groupBy(day.alias("day")).agg(F.approx_count_distinct("nameOrig", rsd).alias("senders"),
                                           F.approx_count_distinct("nameDest", rsd).alias("receivers"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str,
                            probs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Sketch percentiles per type; rank error at most n / accuracy."""
    c = pay.clean(spark, data_dir)
    q = c.groupBy("type").agg(F.percentile_approx("amount", F.array(*[F.lit(p) for p in probs]), accuracy).alias("_q"))
    parr = F.array(*[F.lit(float(p)) for p in probs])
    return q.select("type", F.posexplode("_q").alias("_i", "value")).select(
        "type", F.element_at(parr, F.col("_i") + 1).alias("p"), "value")


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ft.card_features(read_table(spark, data_dir, "card_txns"))


def card_noise_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card model features made safe for scoring; components have no fixed bounds and are clipped at 5 deviations."""
    feats = card_features(spark, data_dir)
    names = [c for c in feats.columns if c not in ("card_txn_id", "isfraud")]
    bounds = {"hour": (0.0, 23.0), "dayofweek": (0.0, 6.0), "is_weekend": (0.0, 1.0)}
    return ft.deviation_guard(feats, names, bounds).select("card_txn_id", *names, "clipped_cells", "isfraud")


def robust_scale_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.robust_scale(pay.clean(spark, data_dir), ft.MONEY_COLUMNS)


def winsorize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.winsorize(pay.clean(spark, data_dir), ft.MONEY_COLUMNS)


def guarded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Guarded model features with the step and label of the feature table."""
    f = pay.build_payment_features(spark, data_dir)
    return ft.noise_guard(f)


def fit_feature_scaler(spark: SparkSession, data_dir: str, last_train_step: int = TRAIN_LAST_STEP) -> DataFrame:
    g = guarded_features(spark, data_dir)
    return pr.fit_standard_scaler(g.where(F.col("step") <= last_train_step), ft.FEATURES)


def standard_scale_features(spark: SparkSession, data_dir: str,
                            last_train_step: int = TRAIN_LAST_STEP) -> DataFrame:
    """Z-scores with training-split statistics, clipped to plus or minus 4.

    The statistics are saved for later scoring, and those saved are applied.
    """
    g = guarded_features(spark, data_dir)
    path = work_dir(spark, "feature-scaler")
    save_feature_scaler(spark, data_dir, path, last_train_step)
    stats = spark.read.parquet(path)
    scaled = pr.apply_standard_scaler(g, stats, ft.FEATURES, clip_sigma=4.0)
    split = F.when(F.col("step") <= last_train_step, F.lit("train")).otherwise(F.lit("holdout"))
    return scaled.select("txn_id", split.alias("split"), *ft.FEATURES)


def save_feature_scaler(spark: SparkSession, data_dir: str, path: str, last_train_step: int = TRAIN_LAST_STEP) -> None:
    """Persist the fitted means and deviations for later scoring."""
    fit_feature_scaler(spark, data_dir, last_train_step).write.mode("overwrite").parquet(path)
