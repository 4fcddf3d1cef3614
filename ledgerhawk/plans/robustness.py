"""Model audits: validation schemes and robustness to damaged input.

The scorer under audit is boosted trees on the 18 guarded features, fitted
on the chronological training split.  Each robustness audit builds all its
perturbed copies of the test rows at once (the levels are exploded onto
the rows and every draw is a seeded hash of the row and level), scores
them in one pass and aggregates per level, so the cost is one scan however
many levels are tried.  Audits compare many fits with each other and so use
the quick tree sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.functions.random import gaussian, uniform
from ledgerhawk.models import trees
from ledgerhawk.operators import features as ft
from ledgerhawk.operators import metrics as mt
from ledgerhawk.operators import sampling as sp
from ledgerhawk.plans import payments as pay
from ledgerhawk.plans.models import fit_bundle_to, modelling_frame, scaled_frame, score_with_bundle, split_frame
from ledgerhawk.session import cut_lineage

FEATS = ft.FEATURES


def _scorer(m: DataFrame, feats: Sequence[str] = FEATS, rows: DataFrame | None = None):
    train = rows if rows is not None else m.where(F.col("split") == "train")
    return trees.fit_trees(train, feats, "gbt", "gbt_quick")


def _rates(scored: DataFrame, by: Sequence[str], t: float = 0.5) -> DataFrame:
    return mt.with_rates(mt.confusion_counts(scored, t, score="score", label="isfraud", by=list(by)))


def _test(m: DataFrame) -> DataFrame:
    return m.where(F.col("split") == "test")


def _levels(spark: SparkSession, name: str, values: Sequence[float]) -> DataFrame:
    return spark.createDataFrame([(float(v),) for v in values], f"{name} double")


# Validation schemes ---------------------------------------------------------

def cross_validate(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Recall and precision per stratified fold, then mean and population
    deviation over folds."""
    m = modelling_frame(spark, data_dir)
    folds = cut_lineage(sp.stratified_folds(m.select("txn_id", "isfraud", *FEATS), k=k))
    rows = []
    for f in range(k):
        model = _scorer(m, rows=folds.where(F.col("fold") != f))
        r = _rates(trees.score(model, folds.where(F.col("fold") == f)), []).first()
        rows.append((str(f), float(r["recall"]), float(r["precision"])))
    out = spark.createDataFrame(rows, "fold string, recall double, precision double")
    summary = out.agg(F.lit("mean").alias("fold"), F.avg("recall").alias("recall"),
                      F.avg("precision").alias("precision")).unionByName(
        out.agg(F.lit("std").alias("fold"), F.stddev_pop("recall").alias("recall"),
                F.stddev_pop("precision").alias("precision")))
    return out.unionByName(summary)


def walk_forward(spark: SparkSession, data_dir: str, periods: int = 4, min_train: int = 100) -> DataFrame:
    """Train on all earlier periods of the step range and test on the next;
    the first period only trains and the last step belongs to the last
    period.  Periods without enough training rows or fraud are skipped."""
    m = modelling_frame(spark, data_dir)
    lo, hi = m.agg(F.min("step"), F.max("step")).first()
    width = (hi - lo + 1) / periods
    per = F.least(F.floor((F.col("step") - lo) / width), F.lit(periods - 1)).cast("int")
    d = cut_lineage(m.withColumn("_period", per))
    rows = []
    for p in range(1, periods):
        train = d.where(F.col("_period") < p)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.sum("isfraud").alias("f")).first()
        if stats["n"] < min_train or not stats["f"]:
            continue
        model = _scorer(m, rows=train)
        scored = trees.score(model, d.where(F.col("_period") == p))
        r = _rates(scored, []).first()
        ap = mt.pr_curve(scored.withColumn("label", F.col("isfraud"))).select("average_precision").first()
        rows.append((p + 1, int(stats["n"]), int(r["tp"] + r["fp"] + r["fn"] + r["tn"]), float(r["recall"]),
                     float(r["precision"]), float(ap[0]) if ap else 0.0))
    return spark.createDataFrame(rows, "period int, train_rows long, test_rows long, recall double, "
                                       "precision double, average_precision double")


def feature_ablation(spark: SparkSession, data_dir: str, max_removed: int = 5) -> DataFrame:
    """Refit without the top 0..5 features by importance; metric changes
    against the full model."""
    m = modelling_frame(spark, data_dir)
    full = _scorer(m)
    ranked = [f for f, _ in trees.importances(full, FEATS)]
    rows = []
    base = None
    for n in range(max_removed + 1):
        feats = [f for f in FEATS if f not in ranked[:n]]
        model = _scorer(m, feats) if n else full
        scored = cut_lineage(trees.score(model, _test(m).select("txn_id", "isfraud", *feats)).select("txn_id", "isfraud", "score"))
        r = _rates(scored, []).first()
        ap = mt.pr_curve(scored.withColumn("label", F.col("isfraud"))).select("average_precision").first()[0]
        if base is None:
            base = (r["recall"], ap)
        rows.append((n, ",".join(ranked[:n]), float(r["recall"]), float(r["precision"]), float(ap),
                     float(r["recall"] - base[0]), float(ap - base[1])))
    return spark.createDataFrame(rows, "removed int, removed_features string, recall double, precision double, "
                                       "average_precision double, recall_change double, ap_change double")


def training_size_curve(spark: SparkSession, data_dir: str,
                        fractions: Sequence[float] = (0.4, 0.5, 0.6, 0.7, 0.8)) -> DataFrame:
    """Refit on the first share of the training split (by time) and score
    the fixed test split, for the boosted trees and the forest."""
    m = modelling_frame(spark, data_dir)
    train = m.where(F.col("split") == "train")
    train = cut_lineage(sp.time_order(train.select("txn_id", "step", "isfraud", *FEATS)))
    n_train = train.count()
    rows = []
    for frac in fractions:
        part = train.where(F.col("position") < int(n_train * frac))
        for kind in ("gbt", "rf"):
            model = trees.fit_trees(part, FEATS, kind, f"{kind}_quick")
            scored = trees.score(model, _test(m).select("txn_id", "isfraud", *FEATS))
            r = _rates(scored, []).first()
            rows.append((float(frac), kind, int(n_train * frac), float(r["recall"]), float(r["precision"]),
                         float(r["f1"])))
    return spark.createDataFrame(rows, "fraction double, model string, train_rows long, recall double, "
                                       "precision double, f1 double")


# Damaged input ---------------------------------------------------------------

def _perturbed_scores(m: DataFrame, copies: DataFrame, level: str, change) -> DataFrame:
    """Score every test row once per level after ``change`` rewrites the
    features; returns rates per level."""
    model = _scorer(m)
    base = _test(m).select("txn_id", "isfraud", *FEATS).crossJoin(F.broadcast(copies))
    changed = base.withColumns({c: change(c) for c in FEATS})
    return _rates(trees.score(model, ft.noise_guard(changed).drop("clipped_cells")), [level])


def noise_sensitivity(spark: SparkSession, data_dir: str,
                      levels: Sequence[float] = (0.0, 0.05, 0.10, 0.20, 0.30), seed: int = 42) -> DataFrame:
    """Recall and precision when each feature gets Gaussian noise of a
    share of its training deviation."""
    m = modelling_frame(spark, data_dir)
    sd = m.where(F.col("split") == "train").agg(*[F.stddev_pop(c).alias(f"_sd_{c}") for c in FEATS])
    copies = _levels(spark, "level", levels).crossJoin(sd)

    def change(c: str) -> Column:
        noise = gaussian(F.concat_ws(":", F.col("txn_id"), F.col("level"), F.lit(c)), seed, "noise")
        return F.col(c) + F.col("level") * F.col(f"_sd_{c}") * noise

    r = _perturbed_scores(m, copies, "level", change)
    return r.select("level", "recall", "precision", "f1", "fpr").orderBy("level")


def null_sensitivity(spark: SparkSession, data_dir: str, rates: Sequence[float] = (0.05, 0.10, 0.20, 0.50),
                     seed: int = 42) -> DataFrame:
    """Recall when a share of feature cells is blanked and read as 0."""
    m = modelling_frame(spark, data_dir)

    def change(c: str) -> Column:
        u = uniform(F.concat_ws(":", F.col("txn_id"), F.col("rate"), F.lit(c)), seed, "null")
        return F.when(u < F.col("rate"), F.lit(None).cast("double")).otherwise(F.col(c))

    r = _perturbed_scores(m, _levels(spark, "rate", (0.0, *rates)), "rate", change)
    return r.select("rate", "recall", "precision", "fpr").orderBy("rate")


def perturbation_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall drop when fraud rows are disguised: amounts shrink to 0.8
    and balances grow 1.5 times, or the ratio features are damped and the
    sender error zeroed."""
    m = modelling_frame(spark, data_dir)
    scen = spark.createDataFrame([("baseline",), ("shrink_amount_grow_balance",), ("damp_ratios",)],
                                 "scenario string")
    fraud = F.col("isfraud") == 1
    s = F.col("scenario")

    def change(c: str) -> Column:
        x = F.col(c)
        if c == "amount":
            return F.when(fraud & (s == "shrink_amount_grow_balance"), x * 0.8).otherwise(x)
        if c in ("oldbalanceorg", "newbalanceorig"):
            return F.when(fraud & (s == "shrink_amount_grow_balance"), x * 1.5).otherwise(x)
        if c in ("amt_to_bal_ratio", "balance_velocity"):
            return F.when(fraud & (s == "damp_ratios"), x * 0.5).otherwise(x)
        if c == "errorbalanceorig":
            return F.when(fraud & (s == "damp_ratios"), F.lit(0.0)).otherwise(x)
        return x

    r = _perturbed_scores(m, scen, "scenario", change)
    base = r.where(F.col("scenario") == "baseline").select(F.col("recall").alias("_base"))
    return r.crossJoin(base).select("scenario", "recall", (F.col("_base") - F.col("recall")).alias("recall_drop"))


def feature_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall drop when one feature on fraud rows is set to 0 or to the
    legitimate training mean, without refitting."""
    m = modelling_frame(spark, data_dir)
    model = _scorer(m)
    ranked = [f for f, _ in trees.importances(model, FEATS)]
    means = m.where((F.col("split") == "train") & (F.col("isfraud") == 0)).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in FEATS])
    cases = [("none", "none")] + [(f, fill) for f in ranked for fill in ("zero", "legit_mean")]
    copies = spark.createDataFrame(cases, "feature string, fill string").crossJoin(means)
    fraud = F.col("isfraud") == 1

    def change(c: str) -> Column:
        hit = fraud & (F.col("feature") == c)
        return (F.when(hit & (F.col("fill") == "zero"), F.lit(0.0))
                .when(hit & (F.col("fill") == "legit_mean"), F.col(f"_m_{c}")).otherwise(F.col(c)))

    base = _test(m).select("txn_id", "isfraud", *FEATS).crossJoin(F.broadcast(copies))
    changed = base.withColumns({c: change(c) for c in FEATS})
    r = _rates(trees.score(model, changed), ["feature", "fill"])
    ref = r.where(F.col("feature") == "none").select(F.col("recall").alias("_base"))
    return r.where(F.col("feature") != "none").crossJoin(ref).select(
        "feature", "fill", "recall", (F.col("_base") - F.col("recall")).alias("recall_drop"))


def outlier_audit(spark: SparkSession, data_dir: str, spike_share: float = 0.05, seed: int = 42) -> DataFrame:
    """False-positive rate on legitimate amounts above mean + 3 deviations
    (the top 200 when fewer than 5 exist), and recall after a share of
    cells spike to 1e7..1e8 and pass the guard."""
    m = modelling_frame(spark, data_dir)
    model = _scorer(m)
    test = _test(m).select("txn_id", "isfraud", *FEATS)
    st = test.where(F.col("isfraud") == 0).agg(F.avg("amount").alias("_m"), F.stddev_samp("amount").alias("_s"))
    legit = test.where(F.col("isfraud") == 0).crossJoin(F.broadcast(st))
    big = legit.where(F.col("amount") > F.col("_m") + 3 * F.col("_s"))
    if big.count() < 5:
        big = legit.orderBy(F.col("amount").desc(), "txn_id").limit(200)
    big_rates = _rates(trees.score(model, big.drop("_m", "_s")), []).select(
        F.lit("large_legit_fpr").alias("metric"), F.col("fpr").alias("value"), (F.col("fp") + F.col("tn")).alias("rows"))

    def spike(c: str) -> Column:
        u = uniform(F.concat_ws(":", F.col("txn_id"), F.lit(c)), seed, "spike")
        mag = F.lit(1e7) + uniform(F.concat_ws(":", F.col("txn_id"), F.lit(c)), seed, "spike-size") * F.lit(9e7)
        return F.when(u < spike_share, mag).otherwise(F.col(c))

    spiked = ft.noise_guard(test.withColumns({c: spike(c) for c in FEATS})).drop("clipped_cells")
    sp_rates = _rates(trees.score(model, spiked), []).select(
        F.lit("spiked_recall").alias("metric"), F.col("recall").alias("value"), (F.col("tp") + F.col("fn")).alias("rows"))
    clean_rates = _rates(trees.score(model, test), []).select(
        F.lit("clean_recall").alias("metric"), F.col("recall").alias("value"), (F.col("tp") + F.col("fn")).alias("rows"))
    return big_rates.unionByName(sp_rates).unionByName(clean_rates)


def scenario_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection rate per fraud scenario and detector, and the true-negative
    rate of the legitimate group.  Scenarios come from the data: a fraud
    ending a split-payment burst, a fraud that drains the whole balance,
    other fraud, and legitimate rows."""
    m = modelling_frame(spark, data_dir)
    model = _scorer(m)
    test = trees.score(model, _test(m))
    scen = (F.when(F.col("isfraud") == 0, F.lit("legitimate"))
            .when(F.col("smurfing_flag"), F.lit("split_burst"))
            .when((F.col("oldbalanceorg") > 0) & (F.col("amount") >= F.col("oldbalanceorg") * 0.99), F.lit("full_drain"))
            .otherwise(F.lit("other_fraud")))
    det = F.array(
        F.struct(F.lit("boosted_trees").alias("detector"), (F.col("score") >= 0.5).alias("hit")),
        F.struct(F.lit("split_payment_rule").alias("detector"), F.col("smurfing_flag").alias("hit")),
        F.struct(F.lit("any").alias("detector"), ((F.col("score") >= 0.5) | F.col("smurfing_flag")).alias("hit")))
    long = test.select(scen.alias("scenario"), F.inline(det))
    g = long.groupBy("scenario", "detector").agg(F.count(F.lit(1)).alias("rows"),
                                                 F.avg(F.col("hit").cast("double")).alias("_rate"))
    return g.select("scenario", "detector", "rows",
                    F.when(F.col("scenario") == "legitimate", 1 - F.col("_rate")).otherwise(F.col("_rate"))
                    .alias("rate"),
                    F.when(F.col("scenario") == "legitimate", F.lit("true_negative_rate"))
                    .otherwise(F.lit("detection_rate")).alias("measure"))


def score_uncertainty(spark: SparkSession, data_dir: str, passes: int = 30, noise: float = 0.05,
                      seed: int = 42) -> DataFrame:
    """Mean and population variance of a stochastic scorer (the trees on
    inputs jittered by 5% of each training deviation, one seeded draw per
    pass) per test row; flags variance above its 95th percentile."""
    from ledgerhawk.operators.quantiles import exact_percentiles
    m = modelling_frame(spark, data_dir)
    model = _scorer(m)
    sd = m.where(F.col("split") == "train").agg(*[F.stddev_pop(c).alias(f"_sd_{c}") for c in FEATS])
    copies = spark.range(passes).withColumnRenamed("id", "pass").crossJoin(sd)
    base = _test(m).select("txn_id", "isfraud", *FEATS).crossJoin(F.broadcast(copies))
    jitter = {c: F.col(c) + F.lit(noise) * F.col(f"_sd_{c}") * gaussian(
        F.concat_ws(":", F.col("txn_id"), F.col("pass"), F.lit(c)), seed, "jitter") for c in FEATS}
    scored = trees.score(model, base.withColumns(jitter))
    per = cut_lineage(scored.groupBy("txn_id", "isfraud").agg(F.avg("score").alias("mean_score"),
                                                               F.var_pop("score").alias("var_score")))
    cut = exact_percentiles(per, "var_score", [0.95]).select(F.col("value").alias("_cut"))
    return per.crossJoin(F.broadcast(cut)).select(
        "txn_id", "isfraud", "mean_score", "var_score", (F.col("var_score") > F.col("_cut")).alias("uncertain"))



def detector_flags(thresholds: dict) -> dict[str, Column]:
    """Which detectors of a bundle with these ``thresholds`` flag a row that it scored."""
    flags = {
        "blend": F.col("score") >= thresholds["block"],
        "autoencoder": F.col("ae_score") >= thresholds["ae_t"],
        "isolation_forest": F.col("iso_score") >= thresholds["iso_t"],
        "sequence": F.col("seq_score") >= thresholds["seq_review"],
        "split_rule": F.col("smurfing_flag"),
    }
    flags = {name: F.coalesce(flag, F.lit(False)) for name, flag in flags.items()}
    return flags | {"any": reduce(or_, flags.values())}


def unseen_fraud_drill(spark: SparkSession, data_dir: str, size: str = "full") -> DataFrame:
    """Would the detectors catch a kind of fraud that they never saw?

    Frauds of senders with three or more of them are ``split``, others
    ``single``. For each kind a bundle is trained without its frauds, and what
    each detector then catches of them in the test split is counted, beside its
    false alarms. A kind without frauds in the test split has rows with 0.
    """
    feats = pay.features_with_flags(spark, data_dir)
    repeated = feats.where("isfraud = 1").groupBy("nameorig").agg(F.count(F.lit(1)).alias("_n")).where("_n >= 3")
    frauds = feats.where("isfraud = 1").select("txn_id", "nameorig").join(
        repeated.withColumn("_repeated", F.lit(True)), "nameorig", "left").select(
        "txn_id", F.when(F.col("_repeated"), F.lit("split")).otherwise(F.lit("single")).alias("kind"))
    g = cut_lineage(split_frame(feats).join(frauds, "txn_id", "left").withColumn("_batch", F.lit(0)))
    counts = []
    for kind in ("split", "single"):
        unseen = F.coalesce(F.col("kind") == kind, F.lit(False))
        bundle = fit_bundle_to(scaled_frame(g.where(~unseen | (F.col("split") == "test"))), size)
        scored = score_with_bundle(bundle, g.drop("clipped_cells"), use_health=False, wanted=(F.col("split") == "test") & (
            unseen | (F.col("isfraud") == 0)))
        fraud = F.col("isfraud") == 1
        per = [F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("detector"), F.count_if(fraud).alias("frauds"),
                        F.count_if(fraud & flag).alias("caught"), F.count_if(~fraud).alias("legitimate"),
                        F.count_if(~fraud & flag).alias("false_alarms"))
               for name, flag in detector_flags(bundle["thresholds"]).items()]
        counts.append(cut_lineage(scored.agg(F.array(*per).alias("_rows")).select(F.inline("_rows"))))
    return counts[0].unionByName(counts[1])
