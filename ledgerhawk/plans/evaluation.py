"""Decisions, metrics and threshold tuning over an earlier model run.

``holdout_scores`` holds the component scores of one model run on late
payments.  The evaluation set joins it to the clean transactions for
labels; every metric job below reads that set.  Thresholds derived from
the data (anomaly cutoffs, percentiles) are small aggregates attached to
every row as one broadcast row.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.functions.columns import ratio
from ledgerhawk.functions.stats import chi2_sf_1df
from ledgerhawk.operators import decisions as dc
from ledgerhawk.operators import metrics as mt
from ledgerhawk.operators.ordering import time_positions
from ledgerhawk.operators.quantiles import exact_percentiles
from ledgerhawk.plans import payments as pay
from ledgerhawk.session import cut_lineage, work_dir
from ledgerhawk.sources.tables import read_table

log = logging.getLogger(__name__)
SCORE_COLUMNS = ["gb_prob", "rf_prob", "ae_error", "seq_score", "iso_score"]


def holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdout_scores")


def evaluation_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout scores joined to clean labels; ``score`` is the 50/50 blend."""
    labels = pay.clean(spark, data_dir).select("txn_id", "step", "amount", F.col("isfraud").alias("label"))
    return holdout(spark, data_dir).join(labels, "txn_id").withColumn("score", dc.blend())


def anomaly_thresholds(spark: SparkSession, data_dir: str, ae_p: float = 0.95,
                       iso_p: float = 0.999) -> DataFrame:
    """One row: ae_t and iso_t, percentiles over holdout rows whose payment
    is legitimate (raw label 0)."""
    raw = read_table(spark, data_dir, "payments").select("txn_id", "isFraud")
    legit = holdout(spark, data_dir).join(raw.where(F.col("isFraud") == 0), "txn_id")
    unpiv = legit.select(F.explode(F.array(
        F.struct(F.lit("ae").alias("k"), F.col("ae_error").alias("v"), F.lit(ae_p).alias("p")),
        F.struct(F.lit("iso").alias("k"), F.col("iso_score").alias("v"), F.lit(iso_p).alias("p")),
    )).alias("s")).select("s.*")
    q = exact_percentiles(unpiv, "v", [ae_p, iso_p], by=["k"])
    q = q.where(((F.col("k") == "ae") & (F.col("p") == ae_p)) | ((F.col("k") == "iso") & (F.col("p") == iso_p)))
    return q.groupBy().agg(F.max(F.when(F.col("k") == "ae", F.col("value"))).alias("ae_t"),
                           F.max(F.when(F.col("k") == "iso", F.col("value"))).alias("iso_t"))


def _with_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    th = anomaly_thresholds(spark, data_dir)
    h = holdout(spark, data_dir).withColumn("score", dc.blend())
    return h.crossJoin(F.broadcast(th)).withColumn(
        "_anom", dc.anomaly_flag(F.col("ae_t"), F.col("iso_t")))


# Decisions -------------------------------------------------------------

def blend_scores(spark: SparkSession, data_dir: str, w_gb: float = 0.5, w_rf: float = 0.5) -> DataFrame:
    return holdout(spark, data_dir).select("txn_id", dc.blend(w_gb=w_gb, w_rf=w_rf).alias("score"))


def card_decision(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    h = holdout(spark, data_dir).withColumn("score", dc.blend())
    return h.select("txn_id", "score", dc.card_decision(F.col("score"), threshold).alias("decision"))


def sharpen_scores(spark: SparkSession, data_dir: str, low: float = 0.10, high: float = 0.90) -> DataFrame:
    h = holdout(spark, data_dir).withColumn("score", dc.blend())
    return h.select("txn_id", "score", dc.sharpen(F.col("score"), low, high).alias("sharpened"))


def sigmoid_calibrate(spark: SparkSession, data_dir: str, temperature: float = 1.0,
                      bias: float = 0.0) -> DataFrame:
    h = holdout(spark, data_dir)
    return h.select("txn_id", dc.sigmoid_calibrate(dc.blend(), temperature, bias).alias("calibrated"))


def two_path_decision(spark: SparkSession, data_dir: str, block: float = 0.77) -> DataFrame:
    h = _with_thresholds(spark, data_dir)
    return h.select("txn_id", "score", F.col("_anom").cast("int").alias("anomaly"),
                    dc.two_path(F.col("score"), F.col("_anom"), block).alias("decision"))


def three_tier_decision(spark: SparkSession, data_dir: str, block: float = 0.77, seq_block: float = 0.5,
                        seq_review: float = 0.26) -> DataFrame:
    h = _with_thresholds(spark, data_dir).withColumn("seq", F.coalesce("seq_score", F.lit(0.0)))
    return h.select("txn_id", "score", "seq", F.col("_anom").cast("int").alias("anomaly"),
                    dc.three_tier(F.col("score"), F.col("seq"), F.col("_anom"), block, seq_block,
                                  seq_review).alias("decision"))


def any_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    h = _with_thresholds(spark, data_dir)
    flags = [F.col("gb_prob") >= 0.5, F.col("rf_prob") >= 0.5, F.col("ae_error") >= F.col("ae_t"),
             F.col("iso_score") >= F.col("iso_t"), F.col("seq_score") >= 0.5]
    n = sum(F.coalesce(f, F.lit(False)).cast("int") for f in flags)
    return h.select("txn_id", n.cast("int").alias("n_flags"), (n >= 1).cast("int").alias("fraud"))


def hardened_frame(spark: SparkSession, data_dir: str, block: float = 0.77, multiplier: float = 1.0,
                   seq_block: float = 0.5, seq_review: float = 0.26) -> DataFrame:
    """Holdout rows with thresholds, split-payment flag and the decision."""
    smurf = pay.smurfing_flags(spark, data_dir).select("txn_id", "smurfing_flag")
    h = (_with_thresholds(spark, data_dir).withColumn("seq", F.coalesce("seq_score", F.lit(0.0)))
         .join(smurf, "txn_id", "left")
         .withColumn("_smurf", F.coalesce("smurfing_flag", F.lit(False))))
    bt = dc.effective_block_threshold(block, F.lit(float(multiplier)))
    return h.withColumn("decision", dc.hardened(F.col("score"), F.col("seq"), F.col("_anom"), F.col("_smurf"),
                                                bt, seq_block, seq_review))


def hardened_decision(spark: SparkSession, data_dir: str, block: float = 0.77,
                      multiplier: float = 1.0) -> DataFrame:
    h = hardened_frame(spark, data_dir, block, multiplier)
    return h.select("txn_id", "score", "seq", F.col("_anom").cast("int").alias("anomaly"),
                    F.col("_smurf").cast("int").alias("smurf"), "decision",
                    dc.blocked(F.col("decision")).alias("blocked"))


def compare_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each generation of the decision rules blocks, reviews and misses on payments with known outcomes.

    Every payment is decided by all three engines in one pass.
    """
    labels = pay.clean(spark, data_dir).select("txn_id", (F.col("isfraud") == 1).alias("fraud"))
    h = hardened_frame(spark, data_dir).join(labels, "txn_id")
    decided = h.select("fraud", F.inline(F.array(
        F.struct(F.lit("two_path").alias("engine"), dc.two_path(F.col("score"), F.col("_anom")).alias("by")),
        F.struct(F.lit("three_tier").alias("engine"),
                 dc.three_tier(F.col("score"), F.col("seq"), F.col("_anom")).alias("by")),
        F.struct(F.lit("hardened").alias("engine"), F.col("decision").alias("by")))))
    fraud, blocked = F.col("fraud"), dc.blocked(F.col("by")) == 1
    counts = decided.groupBy("engine").agg(
        F.count_if(blocked & fraud).alias("tp"), F.count_if(blocked & ~fraud).alias("fp"),
        F.count_if(~blocked & fraud).alias("fn"), F.count_if(~blocked & ~fraud).alias("tn"),
        F.count_if(F.col("by") == "REVIEW").alias("reviews"),
        F.count_if((F.col("by") == "REVIEW") & fraud).alias("review_frauds"),
        F.count_if((F.col("by") == "ALLOW") & fraud).alias("missed"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select("engine", "tp", "fp", "fn", "tn", ratio(tp, tp + fn).alias("recall"),
                         ratio(tp, tp + fp).alias("precision"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
                         ratio(fp, fp + F.col("tn")).alias("fpr"), "reviews", "review_frauds", "missed")


def choose_sequence_cutoffs(rows: DataFrame, block: float = 0.77, max_false: float = 0.005) -> dict[str, float]:
    """``seq_block`` and ``seq_review`` for rows with score, seq, _anom and label.

    ``seq_block`` catches the most frauds below the block threshold while it
    stops under ``max_false`` of legitimate rows; the highest such cutoff wins.
    If none catches any, it is the 99th percentile of legitimate scores.
    ``seq_review`` is their 97th percentile. Without legitimate rows the
    percentiles are 1.
    """
    grid = [round(0.05 * i, 2) for i in range(2, 19)]
    fraud = F.col("label") == 1
    reachable = (F.col("score") < block) & F.col("_anom")
    row = rows.agg(F.count_if(~fraud).alias("legit"), *[
        F.count_if(reachable & (F.col("seq") >= t) & y).alias(f"{name}{i}")
        for i, t in enumerate(grid) for name, y in (("fraud", fraud), ("false", ~fraud))]).first()
    caught = [(row[f"fraud{i}"], t) for i, t in enumerate(grid)
              if row[f"fraud{i}"] and row[f"false{i}"] < max_false * row["legit"]]
    limits = {r["p"]: r["value"] for r in exact_percentiles(rows.where(~fraud), "seq", [0.97, 0.99]).collect()}
    return {"seq_block": max(caught)[1] if caught else limits.get(0.99, 1.0), "seq_review": limits.get(0.97, 1.0)}


def retune_sequence_tiers(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Choose sequence cutoffs on the earlier half of the payments and show what they change on the later half.

    The new cutoffs are saved as JSON under ``out_path`` (by default a new
    shared folder); the block threshold stays. One row per set of cutoffs and decision.
    """
    labels = pay.clean(spark, data_dir).select("txn_id", "step", F.col("isfraud").alias("label"))
    rows = _with_thresholds(spark, data_dir).join(labels, "txn_id").select(
        "txn_id", "step", "label", "score", F.coalesce("seq_score", F.lit(0.0)).alias("seq"), "_anom")
    placed = cut_lineage(time_positions(rows))
    half = placed.count() // 2
    new = choose_sequence_cutoffs(placed.where(F.col("_pos") < half))
    spark.createDataFrame([(new["seq_block"], new["seq_review"])], "seq_block double, seq_review double").write.mode(
        "overwrite").json(out_path or work_dir(spark, "sequence-cutoffs"))
    sets = {"current": {"seq_block": 0.5, "seq_review": 0.26}, "retuned": new}
    decided = placed.where(F.col("_pos") >= half).select("label", F.inline(F.array(*[
        F.struct(F.lit(name).alias("cutoffs"),
                 dc.three_tier(F.col("score"), F.col("seq"), F.col("_anom"), **cut).alias("decision"))
        for name, cut in sets.items()])))
    counts = decided.groupBy("cutoffs", "decision").agg(
        F.count_if(F.col("label") == 1).alias("frauds"), F.count_if(F.col("label") == 0).alias("false_alarms"))
    lines = [(name, decision, float(cut["seq_block"]), float(cut["seq_review"])) for name, cut in sets.items()
             for decision in ("BLOCK", "BLOCK_NOVEL", "REVIEW", "ALLOW")]
    every = spark.createDataFrame(lines, "cutoffs string, decision string, seq_block double, seq_review double")
    return every.join(counts, ["cutoffs", "decision"], "left").fillna(0, ["frauds", "false_alarms"])


def explain_decisions(spark: SparkSession, data_dir: str, n_degraded: int = 0) -> DataFrame:
    h = hardened_frame(spark, data_dir)
    flags = [("AE", F.col("ae_error") >= F.col("ae_t")),
             ("IForest", F.col("iso_score") >= F.col("iso_t")),
             ("AntiSmurf", F.col("_smurf")),
             (f"FeatDeg({n_degraded})", F.lit(n_degraded > 0))]
    flags = [(name, F.coalesce(cond, F.lit(False))) for name, cond in flags]
    text = dc.explanation(F.col("score"), F.col("gb_prob"), F.col("rf_prob"), F.col("ae_error"),
                          F.col("seq"), F.col("decision"), flags)
    return h.select("txn_id", text.alias("explanation"))


def reconcile_labels(spark: SparkSession, data_dir: str, late_step: int = 633) -> DataFrame:
    """Hardened decisions against known outcomes, by transaction id."""
    dec = hardened_decision(spark, data_dir).select("txn_id", "decision", "blocked")
    truth = pay.clean(spark, data_dir).select("txn_id", "step", "isfraud")
    scored_ids = holdout(spark, data_dir).select("txn_id")
    truth = truth.join(scored_ids.withColumn("_scored", F.lit(True)), "txn_id", "left").where(
        F.col("_scored") | (F.col("step") >= late_step))
    j = dec.join(truth, "txn_id", "full")
    outcome = (F.when((F.col("isfraud") == 1) & (F.col("blocked") == 0), F.lit("missed_fraud"))
               .when((F.col("isfraud") == 0) & (F.col("blocked") == 1), F.lit("false_alarm"))
               .when(F.col("decision").isNull(), F.lit("unscored"))
               .when(F.col("isfraud").isNull(), F.lit("unlabelled"))
               .otherwise(F.lit("agree")))
    return j.select("txn_id", "decision", "isfraud", outcome.alias("outcome"))


def reconciled_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``reconcile_labels``, with a warning that gives both sides' row counts when they differ."""
    rows = cut_lineage(reconcile_labels(spark, data_dir))
    decided, labelled = rows.agg(F.count("decision"), F.count("isfraud")).first()
    if decided != labelled:
        log.warning("%d rows have a decision and %d have a known outcome", decided, labelled)
    return rows


# Metrics ---------------------------------------------------------------

def confusion_metrics(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    return mt.with_rates(mt.confusion_counts(e, t)).select(
        "tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2", "accuracy", "specificity", "fpr",
        "alert_rate")


def class_report(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    c = mt.confusion_counts(evaluation_set(spark, data_dir), t)
    tp, fp, fn, tn = (F.col(x) for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f1 = ratio(2 * p1 * r1, p1 + r1)
    f0 = ratio(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    n = s1 + s0
    rows = F.array(
        F.struct(F.lit("0").alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.alias("support")),
        F.struct(F.lit("1").alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f0 + f1) / 2).alias("f1"), n.alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), ratio(p0 * s0 + p1 * s1, n).alias("precision"),
                 ratio(r0 * s0 + r1 * s1, n).alias("recall"), ratio(f0 * s0 + f1 * s1, n).alias("f1"),
                 n.alias("support")))
    return c.select(F.inline(rows))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_curve(evaluation_set(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.pr_curve(evaluation_set(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str, grid: Sequence[float] | None = None) -> DataFrame:
    g = grid or mt.default_grid()
    return mt.threshold_sweep(evaluation_set(spark, data_dir), g).select(
        "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2", "fpr", "alert_rate")


def _best_fbeta(e: DataFrame, beta: float, grid: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    sw = mt.threshold_sweep(e, grid, by=by).withColumn("fbeta", mt.fbeta(F.col("precision"), F.col("recall"), beta))
    return sw


def best_fbeta_threshold(spark: SparkSession, data_dir: str, beta: float = 2.0,
                         grid: Sequence[float] | None = None) -> DataFrame:
    sw = _best_fbeta(evaluation_set(spark, data_dir), beta, grid or mt.default_grid())
    return (sw.orderBy(F.col("fbeta").desc(), F.col("threshold").asc()).limit(1)
            .select("threshold", "fbeta", "precision", "recall"))


def recall_target_threshold(spark: SparkSession, data_dir: str, target: float = 0.80,
                            grid: Sequence[float] | None = None) -> DataFrame:
    sw = mt.threshold_sweep(evaluation_set(spark, data_dir), grid or mt.default_grid())
    meets = sw.where(F.col("recall") >= target).orderBy(F.col("threshold").desc()).limit(1).withColumn(
        "rule", F.lit("recall_target")).withColumn("_o", F.lit(0))
    fallback = sw.orderBy(F.col("f1").desc(), F.col("threshold").asc()).limit(1).withColumn(
        "rule", F.lit("fallback_f1")).withColumn("_o", F.lit(1))
    both = meets.unionByName(fallback)
    return both.orderBy("_o").limit(1).select("threshold", "rule", "precision", "recall")


def blend_weight_search(spark: SparkSession, data_dir: str,
                        weights: Sequence[float] = (0.5, 0.6, 0.7, 0.8)) -> DataFrame:
    """Best F2 threshold for each boosted-tree weight; the first best weight wins.

    The weights are exploded onto the evaluation rows, so all weights are
    swept in one aggregation grouped by weight.
    """
    e = evaluation_set(spark, data_dir)
    ws = spark.createDataFrame([(float(w), i) for i, w in enumerate(weights)], "w double, _wi int")
    ew = e.crossJoin(F.broadcast(ws)).withColumn(
        "score", F.col("w") * F.col("gb_prob") + (F.lit(1.0) - F.col("w")) * F.col("rf_prob"))
    sw = _best_fbeta(ew, 2.0, mt.default_grid(), by=["w", "_wi"])
    best = (sw.groupBy("w", "_wi").agg(F.max_by(F.struct("threshold", "fbeta"),
                                                F.struct("fbeta", -F.col("threshold"))).alias("b")))
    best = best.select("w", "_wi", F.col("b.threshold").alias("threshold"), F.col("b.fbeta").alias("f2"))
    top = best.agg(F.min_by("_wi", F.struct(-F.col("f2"), F.col("_wi"))).alias("_win"))
    return best.crossJoin(F.broadcast(top)).select(
        "w", "threshold", "f2", (F.col("_wi") == F.col("_win")).cast("int").alias("chosen"))


def percentile_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    spec = [("ae_error", 95.0), ("seq_score", 97.0), ("iso_score", 99.9)]
    legit = e.where(F.col("label") == 0)
    unpiv = legit.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("score_column"), F.col(c).alias("v")) for c, _ in spec])).alias("s")).select("s.*")
    q = exact_percentiles(unpiv, "v", sorted({p / 100 for _, p in spec}), by=["score_column"])
    pmap = spark.createDataFrame([(c, p, p / 100) for c, p in spec], "score_column string, percentile double, p double")
    th = q.join(F.broadcast(pmap), ["score_column", "p"]).select("score_column", "percentile",
                                                                  F.col("value").alias("threshold"))
    flagged = e.crossJoin(F.broadcast(th)).groupBy("score_column", "percentile", "threshold").agg(
        (F.count_if(
            F.when(F.col("score_column") == "ae_error", F.col("ae_error"))
            .when(F.col("score_column") == "seq_score", F.col("seq_score"))
            .otherwise(F.col("iso_score")) >= F.col("threshold")) / F.count(F.lit(1))).alias("flagged_share"))
    return flagged


def percentile_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """AE-error cutoffs at legitimate percentiles 90.0 .. 99.9, chosen by F2."""
    e = evaluation_set(spark, data_dir)
    pcts = [round(90 + i / 10, 1) for i in range(100)]
    q = exact_percentiles(e.where(F.col("label") == 0), "ae_error", [p / 100 for p in pcts])
    cand = q.select((F.round(F.col("p") * 100, 1)).alias("percentile"), F.col("value").alias("cutoff"))
    # every candidate cutoff is a grid for one sweep over the rows
    cut_list = sorted({r["cutoff"] for r in cand.collect()})
    sw = mt.threshold_sweep(e, cut_list, score="ae_error").select(
        F.col("threshold").alias("cutoff"), "precision", "recall", "f2")
    res = cand.join(F.broadcast(sw), "cutoff")
    win = res.orderBy(F.col("f2").desc(), F.col("percentile").asc()).limit(1).select(
        F.col("percentile").alias("_win"))
    return res.crossJoin(F.broadcast(win)).select(
        "percentile", "cutoff", "precision", "recall", "f2",
        (F.col("percentile") == F.col("_win")).cast("int").alias("chosen"))


def novel_tier_threshold(spark: SparkSession, data_dir: str, tier1: float = 0.77,
                         max_fpr: float = 0.005) -> DataFrame:
    e = evaluation_set(spark, data_dir).withColumn("seq", F.coalesce("seq_score", F.lit(0.0)))
    cands = [round(0.10 + 0.05 * i, 2) for i in range(17)]
    missed = e.where(F.col("score") < tier1)
    sw = mt.threshold_sweep(missed, cands, score="seq").select("threshold", F.col("tp").alias("caught"),
                                                               F.col("fp").alias("_fp"))
    n_legit = e.agg(F.count_if(F.col("label") == 0).alias("_nl"))
    sw = sw.crossJoin(F.broadcast(n_legit)).withColumn("fpr", ratio(F.col("_fp"), F.col("_nl")))
    grid = (sw.where((F.col("fpr") < max_fpr) & (F.col("caught") > 0))
            .orderBy(F.col("caught").desc(), F.col("threshold").desc()).limit(1)
            .select("threshold", "caught", "fpr", F.lit("grid").alias("rule"), F.lit(0).alias("_o")))
    p99 = exact_percentiles(e.where(F.col("label") == 0), "seq", [0.99]).select(F.col("value").alias("threshold"))
    fb_stats = e.crossJoin(F.broadcast(p99.withColumnRenamed("threshold", "_t"))).agg(
        F.first("_t").alias("threshold"),
        F.count_if((F.col("score") < tier1) & (F.col("label") == 1) & (F.col("seq") >= F.col("_t"))).alias("caught"),
        (F.count_if((F.col("score") < tier1) & (F.col("label") == 0) & (F.col("seq") >= F.col("_t")))
         / F.count_if(F.col("label") == 0)).alias("fpr"))
    fb_row = fb_stats.select("threshold", "caught", F.coalesce("fpr", F.lit(0.0)).alias("fpr"),
                             F.lit("percentile").alias("rule"), F.lit(1).alias("_o"))
    return grid.unionByName(fb_row).orderBy("_o").limit(1).drop("_o")


def separation_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    mh = e.agg(F.min(F.when(F.col("label") == 1, F.col("score"))).alias("m"),
               F.max(F.when(F.col("label") == 0, F.col("score"))).alias("h"))
    p90 = exact_percentiles(e.where(F.col("label") == 1), "score", [0.9]).select(F.col("value").alias("_p90"))
    rules = mh.crossJoin(p90).select(F.inline(F.array(
        F.struct(F.lit("scaled").alias("rule"), (0.95 * F.col("m")).alias("threshold")),
        F.struct(F.lit("capped").alias("rule"), F.least(0.9 * F.col("m"), F.lit(0.5)).alias("threshold")),
        F.struct(F.lit("just_below").alias("rule"), (F.col("m") - 0.0001).alias("threshold")),
        F.struct(F.lit("gap_mid").alias("rule"),
                 F.when(F.col("h") < F.col("m"), (F.col("h") + F.col("m")) / 2).otherwise(F.col("_p90"))
                 .alias("threshold")))))
    c = e.crossJoin(F.broadcast(rules)).groupBy("rule", "threshold").agg(
        F.count_if((F.col("score") >= F.col("threshold")) & (F.col("label") == 1)).alias("_tp"),
        F.count_if(F.col("label") == 1).alias("_P"),
        F.count_if((F.col("score") >= F.col("threshold")) & (F.col("label") == 0)).alias("_fp"),
        F.count_if(F.col("label") == 0).alias("_N"))
    return c.select("rule", "threshold", ratio(F.col("_tp"), F.col("_P")).alias("recall"),
                    ratio(F.col("_fp"), F.col("_N")).alias("fpr"))


def business_cost(spark: SparkSession, data_dir: str, t: float = 0.5, fn_cost: float = 10000.0,
                  fp_cost: float = 100.0) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    c = e.agg(F.count_if((F.col("score") >= t) & (F.col("label") == 1)).alias("tp"),
              F.count_if((F.col("score") >= t) & (F.col("label") == 0)).alias("fp"),
              F.count_if((F.col("score") < t) & (F.col("label") == 1)).alias("fn"),
              F.count(F.lit(1)).alias("n"),
              F.count_if(F.col("score") < t).alias("below"))
    return c.select(F.lit(float(t)).alias("threshold"),
                    (F.col("fn") * fn_cost + F.col("fp") * fp_cost).cast("double").alias("total_cost"),
                    ratio(10000 * (F.col("tp") + F.col("fp")), F.col("n")).alias("alerts_per_10k"),
                    ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("capture_rate"),
                    ratio(100 * F.col("below"), F.col("n")).alias("threshold_percentile"))


def tier_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    dec = hardened_decision(spark, data_dir).select("txn_id", "decision")
    labels = pay.clean(spark, data_dir).select("txn_id", F.col("isfraud").alias("label"))
    d = dec.join(labels, "txn_id")
    per = d.groupBy("decision").agg(F.count_if(F.col("label") == 1).alias("frauds"),
                                    F.count_if(F.col("label") == 0).alias("false_alarms"))
    fr = F.col("label") == 1
    caught = F.col("decision").isin("BLOCK", "BLOCK_SMURFING", "BLOCK_NOVEL", "REVIEW")
    later = F.col("decision").isin("BLOCK_SMURFING", "BLOCK_NOVEL", "REVIEW")
    tot = d.agg(F.count_if(fr & (F.col("decision") == "ALLOW")).alias("missed"),
                ratio(F.count_if(fr & caught), F.count_if(fr)).alias("coverage"),
                ratio(F.count_if(fr & later), F.count_if(fr & (F.col("decision") != "BLOCK"))).alias("later_share"))
    return per.crossJoin(F.broadcast(tot)).select("decision", "frauds", "false_alarms", "missed", "coverage",
                                                  "later_share")


def calibration_report(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    per = e.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("mean_score"),
                                        F.avg("label").alias("fraud_rate"))
    per = per.withColumn("gap", F.abs(F.col("mean_score") - F.col("fraud_rate")))
    n = e.agg(F.count(F.lit(1)).alias("_n"),
              F.avg((F.col("score") - F.col("label")) * (F.col("score") - F.col("label"))).alias("brier"))
    overall = per.crossJoin(F.broadcast(n)).agg(
        F.sum(F.col("count") / F.col("_n") * F.col("gap")).alias("ece"), F.avg("gap").alias("mean_gap"),
        F.first("brier").alias("brier"))
    return per.crossJoin(F.broadcast(overall)).select("bin", "count", "mean_score", "fraud_rate", "gap", "brier",
                                                      "ece", "mean_gap")


def mcnemar_test(spark: SparkSession, data_dir: str, on: str = "correctness") -> DataFrame:
    e = evaluation_set(spark, data_dir)
    a = F.col("gb_prob") >= 0.5
    b = F.col("rf_prob") >= 0.5
    y = F.col("label") == 1
    if on == "correctness":
        ar, br = (a == y), (b == y)
        bc, cc = F.count_if(ar & ~br), F.count_if(~ar & br)
    elif on == "prediction":
        bc, cc = F.count_if(a & ~b), F.count_if(~a & b)
    else:
        raise ValueError("on must be 'correctness' or 'prediction'")
    c = e.agg(bc.alias("b_count"), cc.alias("c_count"))
    s = F.col("b_count") + F.col("c_count")
    stat = F.when(s == 0, F.lit(0.0)).otherwise(
        F.pow(F.abs(F.col("b_count") - F.col("c_count")) - 1, 2) / s)
    return c.withColumn("statistic", stat).withColumn(
        "p_value", F.when(s == 0, F.lit(1.0)).otherwise(chi2_sf_1df(F.col("statistic"))))


def compare_models(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Metrics of the boosted, forest and blended scores side by side."""
    e = evaluation_set(spark, data_dir)
    models = ["gb", "rf", "blend"]
    long = e.select("label", F.inline(F.array(
        F.struct(F.lit("gb").alias("model"), F.col("gb_prob").alias("s")),
        F.struct(F.lit("rf").alias("model"), F.col("rf_prob").alias("s")),
        F.struct(F.lit("blend").alias("model"), F.col("score").alias("s")))))
    allm = mt.score_summary(long, t, ["model"], score="s")
    metrics = ["precision", "recall", "f1", "f2", "fpr", "roc_auc", "average_precision"]
    long_m = allm.select("model", F.inline(F.array(*[
        F.struct(F.lit(mname).alias("metric"), F.col(mname).cast("double").alias("v")) for mname in metrics])))
    wide = long_m.groupBy("metric").pivot("model", models).agg(F.first("v"))
    lower = F.col("metric") == "fpr"
    gb, rf, bl = F.col("gb"), F.col("rf"), F.col("blend")
    best_low = F.when((gb <= rf) & (gb <= bl), "gb").when(rf <= bl, "rf").otherwise("blend")
    best_high = F.when((gb >= rf) & (gb >= bl), "gb").when(rf >= bl, "rf").otherwise("blend")
    return wide.select("metric", "gb", "rf", "blend", (bl - gb).alias("diff"),
                       F.when(lower, best_low).otherwise(best_high).alias("winner"))


def loss_metrics(spark: SparkSession, data_dir: str, alpha: float = 0.75, gamma: float = 2.0) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    p = F.least(F.greatest(F.col("score"), F.lit(1e-7)), F.lit(1 - 1e-7))
    y1 = F.col("label") == 1
    pt = F.when(y1, p).otherwise(1 - p)
    at = F.when(y1, F.lit(alpha)).otherwise(F.lit(1 - alpha))
    bce = -F.log(pt)
    return e.agg(F.avg(bce).alias("log_loss"), F.avg(at * F.pow(1 - pt, gamma) * bce).alias("focal_loss"),
                 F.count(F.lit(1)).alias("n"))


def score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    long = e.select("label", F.inline(F.array(*[
        F.struct(F.lit(c).alias("score_column"), F.col(c).alias("v")) for c in SCORE_COLUMNS]))).where(
        F.col("v").isNotNull())
    stats = long.groupBy("score_column", "label").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.max("v").alias("max"))
    q = exact_percentiles(long, "v", [0.5, 0.9, 0.99], by=["score_column", "label"])
    qw = q.groupBy("score_column", "label").agg(
        F.max(F.when(F.col("p") == 0.5, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("p") == 0.9, F.col("value"))).alias("p90"),
        F.max(F.when(F.col("p") == 0.99, F.col("value"))).alias("p99"))
    per_col = stats.groupBy("score_column").agg(
        F.max(F.when(F.col("label") == 1, F.col("mean"))).alias("_fm"),
        F.max(F.when(F.col("label") == 0, F.col("mean"))).alias("_lm"),
        F.max(F.when(F.col("label") == 1, F.col("min"))).alias("_fmin"),
        F.max(F.when(F.col("label") == 0, F.col("max"))).alias("_lmax"))
    per_col = per_col.select("score_column",
                             F.when(F.col("_lm") != 0, F.col("_fm") / F.col("_lm")).alias("ratio"),
                             (F.col("_fmin") - F.col("_lmax")).alias("gap"))
    return stats.join(qw, ["score_column", "label"]).join(per_col, "score_column").select(
        "score_column", "label", "count", "mean", "min", "max", "p50", "p90", "p99", "ratio", "gap")


def prevalence_sensitivity(spark: SparkSession, data_dir: str,
                           shares: Sequence[float] = (0.0013, 0.01, 0.05, 0.10, 0.25), t: float = 0.5) -> DataFrame:
    c = mt.with_rates(mt.confusion_counts(evaluation_set(spark, data_dir), t)).select(
        F.col("recall").alias("R"), F.col("fpr").alias("Fp"))
    s = spark.createDataFrame([(float(x),) for x in shares], "share double")
    out = s.crossJoin(F.broadcast(c))
    den = F.col("share") * F.col("R") + (1 - F.col("share")) * F.col("Fp")
    return out.select("share", F.col("R").alias("recall"), F.col("Fp").alias("fpr"),
                      ratio(F.col("share") * F.col("R"), den).alias("precision"), den.alias("alert_rate"))


def _quantile_bin_frame(df: DataFrame, col: str, q: int) -> DataFrame:
    """Attach right-closed quantile bins of ``col`` (duplicate edges merged)."""
    probs = [i / q for i in range(q + 1)]
    edges = exact_percentiles(df, col, probs)
    ed = edges.agg(F.array_distinct(F.array_sort(F.collect_list("value"))).alias("_e"))
    d = df.crossJoin(F.broadcast(ed))
    x = F.col(col).cast("double")
    nb = F.size(F.filter(F.col("_e"), lambda e: e < x))
    binno = F.greatest(nb, F.lit(1))
    return d.withColumns({
        "bin": F.when(F.size("_e") == 1, F.lit(1)).otherwise(binno).cast("int"),
    }).withColumns({
        "bin_low": F.when(F.size("_e") == 1, F.element_at("_e", 1)).otherwise(F.element_at("_e", F.col("bin"))),
        "bin_high": F.when(F.size("_e") == 1, F.element_at("_e", 1)).otherwise(
            F.element_at("_e", F.col("bin") + 1)),
    }).drop("_e")


def drift_by_period(spark: SparkSession, data_dir: str, q: int = 5, t: float = 0.5) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    b = _quantile_bin_frame(e, "step", q)
    c = mt.with_rates(mt.confusion_counts(b, t, by=["bin", "bin_low", "bin_high"]))
    return c.where((F.col("tp") + F.col("fn")) > 0).select(
        F.col("bin").alias("slice"), F.col("bin_low").alias("lo"), F.col("bin_high").alias("hi"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        (F.col("tp") + F.col("fn")).alias("frauds"), "recall", "precision")


def amount_fairness(spark: SparkSession, data_dir: str, q: int = 4, t: float = 0.5) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    b = _quantile_bin_frame(e, "amount", q)
    c = mt.with_rates(mt.confusion_counts(b, t, by=["bin"]))
    return c.where((F.col("tp") + F.col("fn")) > 0).select(
        "bin", (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        (F.col("tp") + F.col("fn")).alias("frauds"), "recall", "precision", "fpr")


def cohort_fairness(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    e = evaluation_set(spark, data_dir)
    f = pay.features(spark, data_dir).select("txn_id", "tx_count", "time_since_last")
    d = e.join(f, "txn_id")
    c, g = F.col("tx_count"), F.col("time_since_last")
    tags = F.array_compact(F.array(
        F.when(c < 5, F.lit("new")), F.when((c >= 5) & (c < 50), F.lit("mid")), F.when(c >= 50, F.lit("heavy")),
        F.when(g > 72, F.lit("long_gap")), F.when(g < 2, F.lit("short_gap"))))
    long = d.select("score", "label", F.explode(tags).alias("cohort"))
    m = mt.with_rates(mt.confusion_counts(long, t, by=["cohort"]))
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    keep = m.where((n >= 10) & ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)).select(
        "cohort", n.alias("n"), "fpr", "recall")
    disp = keep.agg((F.max("fpr") - F.min("fpr")).alias("fpr_disparity"),
                    (F.max("recall") - F.min("recall")).alias("recall_disparity"))
    return keep.crossJoin(F.broadcast(disp))


def quantile_bins(spark: SparkSession, data_dir: str, q: int = 5) -> DataFrame:
    c = pay.clean(spark, data_dir).select("txn_id", "amount")
    return _quantile_bin_frame(c, "amount", q).select("txn_id", "amount", "bin", "bin_low", "bin_high")

