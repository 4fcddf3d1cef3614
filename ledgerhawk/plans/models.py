"""Model training, bundles and hybrid scoring jobs.

All jobs share one modelling frame: the feature table with split-payment
flags, a chronological train / validation / test split, the guarded
features and their z-scores fitted on the training split.  The features are
cut from their lineage once, because every fit passes over them several times;
split and z-scores are derived from them in place.
Models are fitted on train, thresholds chosen on validation, and results
reported on test.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.models import autoencoder as ae
from ledgerhawk.models import isolation as iso
from ledgerhawk.models import shapley
from ledgerhawk.models import trees
from ledgerhawk.operators import decisions as dc
from ledgerhawk.operators import features as ft
from ledgerhawk.operators import metrics as mt
from ledgerhawk.operators import profiling as pr
from ledgerhawk.operators import sampling as sp
from ledgerhawk.operators.account_windows import sequence_windows
from ledgerhawk.operators.ordering import ordered_positions
from ledgerhawk.operators.quantiles import percentile_value
from ledgerhawk.plans import payments as pay
from ledgerhawk.plans.profiling import dedupe_card_txns
from ledgerhawk.session import at_once, cut_lineage, work_dir
from ledgerhawk.sources.tables import read_table

SCALED = [f"z_{c}" for c in ft.FEATURES]
STACKED = ft.FEATURES + ["ae_error", "seq_score"]


def modelling_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, flags, split and scaled features, one row per transaction."""
    return scaled_frame(split_frame(pay.features_with_flags(spark, data_dir)))


def split_frame(feats: DataFrame) -> DataFrame:
    """Guarded features with each row's split.

    Splits are ranges in time, so each row finds its own from the first rows
    of the later ones; rows without a place in time have none and are left out.
    """
    g = cut_lineage(ft.noise_guard(feats.where(F.col("step").isNotNull() & F.col("txn_id").isNotNull())))
    place = F.struct("step", "txn_id")
    first = {r["split"]: r["first"] for r in sp.chronological_split(g.select("txn_id", "step"))
             .groupBy("split").agg(F.min(place).alias("first")).collect()}
    split = F.lit("train")
    for name in ("validation", "test"):
        if name in first:
            split = F.when(place >= F.struct(*[F.lit(v).cast(g.schema[c].dataType).alias(c)
                                               for c, v in first[name].asDict().items()]), name).otherwise(split)
    return g.withColumn("split", split)


def scaled_frame(g: DataFrame) -> DataFrame:
    """Split features with their z-scores by the training rows' statistics."""
    g = g.withColumns({z: F.col(c) for z, c in zip(SCALED, ft.FEATURES)})
    stats = pr.fit_standard_scaler(g.where(F.col("split") == "train"), SCALED)
    fitted = g.sparkSession.createDataFrame(stats.collect(), stats.schema)  # a row for each feature
    return pr.apply_standard_scaler(g, fitted, SCALED, clip_sigma=4.0)


def _eval(df: DataFrame, score: str = "score", label: str = "isfraud", t: float = 0.5) -> dict:
    row = mt.with_rates(mt.confusion_counts(df, t, score=score, label=label)).collect()[0].asDict()
    return {k: row[k] for k in ("tp", "fp", "fn", "tn", "precision", "recall", "f1", "f2", "fpr")}


# Trees ---------------------------------------------------------------

def _fit_split(m: DataFrame, kind: str, features=ft.FEATURES, preset=None):
    return trees.fit_trees(m.where(F.col("split") == "train"), features, kind, preset)


def _held_out(m: DataFrame, model, features=ft.FEATURES) -> DataFrame:
    rest = m.where(F.col("split") != "train").select("txn_id", "split", "isfraud", *features)
    return trees.score(model, rest).select("txn_id", "split", "score", F.col("isfraud").alias("label"))


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on the 18 features; held-out rows with their score."""
    m = modelling_frame(spark, data_dir)
    return _held_out(m, _fit_split(m, "gbt"))


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced random forest on the 18 features; held-out rows scored."""
    m = modelling_frame(spark, data_dir)
    return _held_out(m, _fit_split(m, "rf"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked importances of every feature in quick trees, with all features and without the leaky ones."""
    m = modelling_frame(spark, data_dir)
    safe = [c for c in ft.FEATURES if c not in ft.LEAKY_FEATURES]
    rows = []
    for variant, feats in (("all", ft.FEATURES), ("without_leaky", safe)):
        model = _fit_split(m, "gbt", feats, "gbt_quick")
        for rank, (f, v) in enumerate(trees.importances(model, feats), start=1):
            rows.append((variant, rank, f, v))
    return spark.createDataFrame(rows, "variant string, rank int, feature string, importance double")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature moved each payment's fraud margin, and which features matter most.

    One row per payment and feature with its Shapley value ``shap``, the
    feature's mean absolute value over all payments and its ``rank`` by that.
    The trees are the quick ones, as the cost per row grows with their leaves.
    A payment's values and ``base`` add up to the boosted trees' margin.
    """
    m = modelling_frame(spark, data_dir)
    path = work_dir(spark, "explained-trees")
    _fit_split(m, "gbt", preset="gbt_quick").stages[-1].write().save(path)
    leaves = shapley.load_leaves(spark, path)
    values = cut_lineage(m.select("txn_id", shapley.shapley_values(m, ft.FEATURES, leaves).alias("values")))
    names = F.array(*[F.lit(c) for c in ft.FEATURES])
    long = values.select("txn_id", F.posexplode("values").alias("_at", "shap")).select(
        "txn_id", F.get(names, F.col("_at")).alias("feature"), "shap")
    means = long.groupBy("feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))
    ranked = means.withColumn("rank", F.row_number().over(
        Window.partitionBy().orderBy(F.desc("mean_abs_shap"), "feature")))  # one row per feature
    return long.join(F.broadcast(ranked), "feature").select(
        "txn_id", "feature", "shap", F.lit(sum(leaf.mean for leaf in leaves)).alias("base"), "mean_abs_shap", "rank")


def loss_by_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted log loss after each boosting round on train and test;
    MLlib's logistic loss is twice the log loss, so it is halved."""
    m = modelling_frame(spark, data_dir)
    model = _fit_split(m, "gbt")
    asm, gbt = model.stages[0], model.stages[-1]

    def losses(part: str) -> list[float]:
        d = asm.transform(m.where(F.col("split") == part).select(
            *ft.FEATURES, F.col("isfraud").cast("double").alias("isfraud"), F.lit(1.0).alias("_w")))
        return [x / 2 for x in gbt.evaluateEachIteration(d)]

    tr, te = losses("train"), losses("test")
    mid = te[len(te) // 2] if te else None
    rows = [(i + 1, float(a), float(b), bool(i == len(te) - 1 and mid is not None and b > mid))
            for i, (a, b) in enumerate(zip(tr, te))]
    return spark.createDataFrame(rows, "iteration int, train_log_loss double, test_log_loss double, "
                                       "late_overfit_warning boolean")


# Anomaly models --------------------------------------------------------

def _legit_train(m: DataFrame) -> DataFrame:
    return m.where((F.col("split") == "train") & (F.col("isfraud") == 0))


def isolation_forest_scores(spark: SparkSession, data_dir: str, trees_n: int = 100,
                            contamination: float = 0.001) -> DataFrame:
    """Isolation-forest anomaly score for every payment; the flag cutoff is
    the (1 - contamination) percentile of legitimate training scores."""
    m = modelling_frame(spark, data_dir)
    forest = iso.forest_arrays(iso.fit_isolation_forest(_legit_train(m), SCALED, trees=trees_n))
    scored = cut_lineage(iso.score_isolation_forest(m, forest, SCALED, keep=["split", "isfraud"]))
    cut = percentile_value(scored.where((F.col("split") == "train") & (F.col("isfraud") == 0)), "iso_score",
                           1 - contamination)
    return scored.select("txn_id", "iso_score", (F.col("iso_score") >= F.lit(cut)).cast("int").alias("iso_flag"))


def autoencoder_error(spark: SparkSession, data_dir: str, percentile: float = 0.95) -> DataFrame:
    """Logged reconstruction error of a legitimate-trained autoencoder and
    the flag at the 95th percentile of legitimate training errors."""
    m = modelling_frame(spark, data_dir)
    params = ae.fit_autoencoder(_legit_train(m), SCALED)
    scored = cut_lineage(ae.score_autoencoder(m, params, SCALED, keep=["split", "isfraud"]))
    cut = percentile_value(scored.where((F.col("split") == "train") & (F.col("isfraud") == 0)), "ae_error",
                           percentile)
    return scored.select("txn_id", "ae_error", (F.col("ae_error") >= F.lit(cut)).cast("int").alias("ae_flag"))


# Sequence model ---------------------------------------------------------

def _windows(m: DataFrame) -> DataFrame:
    """History windows of scaled features, flattened to 90 values."""
    base = m.select("txn_id", "nameorig", "step", "isfraud", "split",
                    *[F.col(f"z_{c}").alias(c) for c in ft.FEATURES])
    w = sequence_windows(base, mode="history")
    return w.join(m.select("txn_id", "split"), "txn_id").select(
        "txn_id", "split", "label", array_to_vector(F.flatten("window")).alias("_seq"))


def fit_sequence_model(m: DataFrame):
    """Two MLlib candidates on flattened windows; the better average
    precision on validation wins.  Returns (name, model, windows)."""
    from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
    w = cut_lineage(_windows(m))
    train = trees.with_class_weights(trees.packed(w.where(F.col("split") == "train")).withColumn(
        "label", F.col("label").cast("double")), "label", "balanced")
    cands = {
        "gbt": GBTClassifier(featuresCol="_seq", labelCol="label", weightCol="_w", maxIter=15, maxDepth=4, seed=7),
        "rf": RandomForestClassifier(featuresCol="_seq", labelCol="label", weightCol="_w", numTrees=20,
                                     maxDepth=8, seed=7),
    }

    def judged(name: str) -> tuple:
        model = cands[name].fit(train)
        val = model.transform(w.where(F.col("split") == "validation")).withColumn(
            "score", vector_to_array("probability")[1])
        ap = mt.pr_curve(val, label="label").select("average_precision").first()
        return name, model, ap[0] if ap else 0.0

    found = at_once(m.sparkSession, lambda: judged("gbt"), lambda: judged("rf"))
    name, model, _ = max(found, key=lambda r: r[2])  # the first of equals
    return name, model, w


def sequence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequence score per payment from its five previous rows; rows
    without five predecessors score 0.  MLlib tree models on the flattened
    window stand in for recurrent networks."""
    m = modelling_frame(spark, data_dir)
    name, model, w = fit_sequence_model(m)
    scored = model.transform(w).select("txn_id", vector_to_array("probability")[1].alias("seq_score"))
    return m.select("txn_id", "split", F.col("isfraud").alias("label")).join(scored, "txn_id", "left").select(
        "txn_id", "split", F.coalesce("seq_score", F.lit(0.0)).alias("seq_score"), "label",
        F.lit(name).alias("model"))


# Bundle ----------------------------------------------------------------

def fit_detectors(m: DataFrame) -> dict:
    """Fit the anomaly and sequence models on the training split; ``frame`` holds all rows with their scores."""
    legit = _legit_train(m)

    def isolation() -> tuple:
        nodes = cut_lineage(iso.fit_isolation_forest(legit, SCALED, trees=100))
        return nodes, iso.forest_arrays(nodes)

    params, (nodes, forest), (seq_name, seq_model, w) = at_once(
        m.sparkSession, lambda: ae.fit_autoencoder(legit, SCALED), isolation, lambda: fit_sequence_model(m))
    seq = seq_model.transform(w).select("txn_id", vector_to_array("probability")[1].alias("seq_score"))
    stacked = cut_lineage(m.join(ae.score_autoencoder(m, params, SCALED), "txn_id")
                          .join(iso.score_isolation_forest(m, forest, SCALED), "txn_id")
                          .join(seq, "txn_id", "left").withColumn("seq_score", F.coalesce("seq_score", F.lit(0.0))))
    return {"ae": params, "forest_nodes": nodes, "forest": forest, "seq_model": seq_model, "seq_name": seq_name,
            "frame": stacked}


def with_synthetic_frauds(train: DataFrame, features: Sequence[str], ratio: float) -> DataFrame:
    """Training rows plus synthetic frauds, enough to make frauds ``ratio`` of the legitimate rows.

    They lie between neighbouring frauds; neighbours are found on z-scores, so
    that amounts don't outweigh all other features.
    """
    stats = pr.fit_standard_scaler(train, features)
    z = pr.apply_standard_scaler(train.select("txn_id", "isfraud", *features), stats, features, clip_sigma=None)
    undo = {r["column"]: (r["mean"], r["scale"]) for r in stats.collect()}
    made = sp.smote(z, features, ratio=ratio).select(
        *[(F.col("features")[i] * undo[c][1] + undo[c][0]).alias(c) for i, c in enumerate(features)], "isfraud")
    return train.select(*features, "isfraud").unionByName(made)


def fit_bundle(spark: SparkSession, data_dir: str, size: str = "full", synthetic: float = 0.0) -> dict:
    """Fit every component of the hybrid payment model on the training split, with ``full`` or ``quick`` trees."""
    return fit_bundle_to(modelling_frame(spark, data_dir), size, synthetic)


def fit_bundle_to(m: DataFrame, size: str = "full", synthetic: float = 0.0) -> dict:
    """Fit a bundle to the training rows of a scaled frame, and its block threshold to the validation rows.

    With ``synthetic`` above 0, both tree models also learn from synthetic
    frauds, enough to make frauds that share of the legitimate rows. Class
    weights balance the rows in any case.
    """
    detectors = fit_detectors(m)
    stacked = detectors["frame"]
    train = stacked.where(F.col("split") == "train")
    if synthetic > 0:
        train = cut_lineage(with_synthetic_frauds(train, STACKED, synthetic))
    gb, rf = trees.fit_pair(train, STACKED, size)
    legit_t = stacked.where((F.col("split") == "train") & (F.col("isfraud") == 0))
    th = {
        "ae_t": percentile_value(legit_t, "ae_error", 0.95),
        "iso_t": percentile_value(legit_t, "iso_score", 0.999),
        "seq_review": percentile_value(legit_t, "seq_score", 0.97),
        "seq_block": 0.5,
    }
    val = trees.score(rf, trees.score(gb, stacked.where(F.col("split") == "validation"), "gb_prob"), "rf_prob")
    val = val.withColumn("score", dc.blend()).withColumn("label", F.col("isfraud"))
    sw = mt.threshold_sweep(val, mt.default_grid()).withColumn("f2b", mt.fbeta(F.col("precision"), F.col("recall"), 2))
    best = sw.orderBy(F.col("f2b").desc(), F.col("threshold").asc()).first()
    th["block"] = float(best["threshold"]) if best and best["f2b"] > 0 else 0.77
    stats = pr.fit_standard_scaler(m.where(F.col("split") == "train"), ft.FEATURES)
    return detectors | {"scaler": stats, "gb": gb, "rf": rf, "thresholds": th}


def save_bundle(bundle: dict, path: str) -> DataFrame:
    spark = bundle["scaler"].sparkSession
    bundle["scaler"].write.mode("overwrite").parquet(f"{path}/scaler")
    ae.weights_frame(spark, bundle["ae"]).write.mode("overwrite").parquet(f"{path}/autoencoder")
    bundle["forest_nodes"].write.mode("overwrite").parquet(f"{path}/isolation_forest")
    bundle["seq_model"].write().overwrite().save(f"{path}/sequence_model")
    bundle["gb"].write().overwrite().save(f"{path}/boosted_trees")
    bundle["rf"].write().overwrite().save(f"{path}/random_forest")
    manifest = {"features": ft.FEATURES, "stacked": STACKED, "thresholds": bundle["thresholds"],
                "sequence_model": bundle["seq_name"], "window_mode": "history", "clip_sigma": 4.0,
                "blend_weights": [0.5, 0.5]}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").write.mode("overwrite").json(
        f"{path}/manifest")
    rows = [(k, f"{path}/{k}") for k in ("scaler", "autoencoder", "isolation_forest", "sequence_model",
                                         "boosted_trees", "random_forest", "manifest")]
    rows += [(f"threshold:{k}", str(v)) for k, v in bundle["thresholds"].items()]
    return spark.createDataFrame(rows, "component string, value string")


def load_bundle(spark: SparkSession, path: str) -> dict:
    from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
    manifest = json.loads(spark.read.json(f"{path}/manifest").first()["manifest"])
    seq_cls = GBTClassificationModel if manifest["sequence_model"] == "gbt" else RandomForestClassificationModel
    nodes = spark.read.parquet(f"{path}/isolation_forest")
    return {"scaler": spark.read.parquet(f"{path}/scaler"),
            "ae": ae.weights_from_frame(spark.read.parquet(f"{path}/autoencoder")),
            "forest": iso.forest_arrays(nodes), "seq_model": seq_cls.load(f"{path}/sequence_model"),
            "gb": PipelineModel.load(f"{path}/boosted_trees"), "rf": PipelineModel.load(f"{path}/random_forest"),
            "thresholds": manifest["thresholds"], "manifest": manifest}


def train_payment_bundle(spark: SparkSession, data_dir: str, synthetic: float = 0.0) -> DataFrame:
    """Fit and save the hybrid bundle, if asked with ``synthetic`` frauds; one row per saved component."""
    return save_bundle(fit_bundle(spark, data_dir, synthetic=synthetic), work_dir(spark, "payment-bundle"))


def score_with_bundle(bundle: dict, feats: DataFrame, batch_key: str = "_batch", hidden: Sequence[str] = (),
                      use_health: bool = True, wanted: Column | None = None, window: str = "history") -> DataFrame:
    """Hybrid decision for feature rows (with split-payment flags).

    Guard, health per batch, scaling with the saved statistics, both model
    paths and the five-way decision, with the audit text. ``hidden`` features
    are 0 for every model, windows included. Without ``use_health`` the saved
    block threshold holds as it is. Rows that aren't ``wanted`` only serve as
    account history and get no decision. ``window`` is the mode of the
    sequence windows; ``tiled`` suits rows without any history.
    """
    g = ft.noise_guard(feats)
    health = ft_health(g, batch_key)
    if not use_health:
        health = health.withColumn("threshold_multiplier", F.lit(1.0))
    g = g.withColumns({c: F.lit(0.0) for c in hidden})
    z = pr.apply_standard_scaler(g.select("txn_id", *ft.FEATURES), bundle["scaler"], ft.FEATURES, clip_sigma=4.0)
    z = z.select("txn_id", *[F.col(c).alias(f"z_{c}") for c in ft.FEATURES])
    m = cut_lineage(g.join(z, "txn_id"))
    seq_in = m.select("txn_id", "nameorig", "step", "isfraud", *[F.col(f"z_{c}").alias(c) for c in ft.FEATURES])
    w = sequence_windows(seq_in, mode=window).select("txn_id", array_to_vector(F.flatten("window")).alias("_seq"))
    if wanted is not None:
        m = m.where(wanted)
        w = w.join(m.select("txn_id"), "txn_id", "left_semi")
    seq = bundle["seq_model"].transform(w).select("txn_id", vector_to_array("probability")[1].alias("seq_score"))
    s = (m.join(ae.score_autoencoder(m, bundle["ae"], SCALED), "txn_id")
         .join(iso.score_isolation_forest(m, bundle["forest"], SCALED), "txn_id")
         .join(seq, "txn_id", "left").withColumn("seq_score", F.coalesce("seq_score", F.lit(0.0))))
    s = trees.score(bundle["rf"], trees.score(bundle["gb"], s, "gb_prob"), "rf_prob").withColumn("score", dc.blend())
    th = bundle["thresholds"]
    s = s.join(F.broadcast(health), batch_key)
    anomaly = (F.col("ae_error") >= th["ae_t"]) | (F.col("iso_score") >= th["iso_t"])
    bt = dc.effective_block_threshold(th["block"], F.col("threshold_multiplier"))
    decision = dc.hardened(F.col("score"), F.col("seq_score"), anomaly, F.col("smurfing_flag"), bt,
                           th["seq_block"], th["seq_review"])
    s = s.withColumn("_anom", anomaly).withColumn("decision", decision)
    flags = [("AE", F.col("ae_error") >= th["ae_t"]), ("IForest", F.col("iso_score") >= th["iso_t"]),
             ("AntiSmurf", F.col("smurfing_flag")),
             (F.format_string("FeatDeg(%d)", F.col("n_degraded")), F.col("n_degraded") > 0)]
    text = dc.explanation(F.col("score"), F.col("gb_prob"), F.col("rf_prob"), F.col("ae_error"),
                          F.col("seq_score"), F.col("decision"), flags)
    return s.select("txn_id", "decision", dc.blocked(F.col("decision")).alias("blocked"), "score",
                    dc.sharpen(F.col("score")).alias("score_sharpened"), "gb_prob", "rf_prob",
                    F.col("ae_error").alias("ae_score"), "seq_score", "iso_score", "smurfing_flag",
                    F.col("_anom").alias("review_flag"), "healthy", "n_degraded", "threshold_multiplier",
                    text.alias("explanation"), "isfraud")


def ft_health(guarded: DataFrame, batch_key: str) -> DataFrame:
    """Critical-feature health per explicit batch key (never per partition)."""
    from ledgerhawk.sources.uploads import feature_health
    decoded = guarded.select(F.col(batch_key).alias("batch_id"), F.lit("full").alias("layout"),
                             *[F.col(c).alias(f"f{i + 1}") for i, c in enumerate(ft.FEATURES)])
    return feature_health(decoded).withColumnRenamed("batch_id", batch_key).select(
        batch_key, "healthy", "n_degraded", "threshold_multiplier")


def score_payments_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a bundle on the training split, load it back and score
    the test split end to end; health is judged per day of steps."""
    path = work_dir(spark, "payment-bundle")
    m = modelling_frame(spark, data_dir)
    save_bundle(fit_bundle_to(m), path)
    bundle = load_bundle(spark, path)
    rows = m.select("txn_id", "nameorig", "step", "isfraud", "smurfing_flag", *ft.FEATURES).withColumn(
        "_batch", F.floor((F.col("step") - 1) / 24).cast("int"))
    test_ids = m.where(F.col("split") == "test").select("txn_id")
    return score_with_bundle(bundle, rows).join(test_ids, "txn_id", "left_semi")


def stack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 18 features plus autoencoder error (19) and sequence score (20),
    z-scored again with training statistics."""
    s = fit_detectors(modelling_frame(spark, data_dir))["frame"]
    stats = pr.fit_standard_scaler(s.where(F.col("split") == "train"), STACKED)
    z = pr.apply_standard_scaler(s.select("txn_id", "split", *STACKED), stats, STACKED, clip_sigma=None)
    return z.select("txn_id", "split", *STACKED)


# Card model ---------------------------------------------------------------

CARD_FEATURES = [f"v{i}" for i in range(1, 29)] + ["amount_scaled", "hour", "dayofweek", "is_weekend"]


def known_card_features(feats: DataFrame) -> DataFrame:
    """Missing features as 0, the mean of the components and of the scaled amount."""
    return feats.fillna(0.0, CARD_FEATURES)


def distinct_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rows without repeated ones."""
    kept = dedupe_card_txns(spark, data_dir).select("card_txn_id")
    return read_table(spark, data_dir, "card_txns").join(kept, "card_txn_id", "left_semi")


def card_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card features of de-duplicated rows with a time split: the latest
    20% by (Time, id) is test, the 20% before it validation."""
    card = distinct_cards(spark, data_dir)
    feats = known_card_features(ft.card_features(card)).join(card.select("card_txn_id", "Time"), "card_txn_id")
    bucket = F.floor(F.col("Time") / 60).cast("long")
    pos = ordered_positions(feats, bucket, ["Time", "card_txn_id"])
    n = feats.agg(F.count(F.lit(1)).alias("_n"))
    split = (F.when(F.col("_pos") >= F.floor(F.col("_n") * 0.8), F.lit("test"))
             .when(F.col("_pos") >= F.floor(F.col("_n") * 0.64), F.lit("validation")).otherwise(F.lit("train")))
    return cut_lineage(pos.crossJoin(F.broadcast(n)).withColumn("split", split).drop("_n", "_pos"))


def fit_card_models(c: DataFrame, size: str = "full") -> dict:
    """The model pair, with ``full`` or ``quick`` trees, and its threshold; rows without a label are left out."""
    c = c.where(F.col("isfraud").isNotNull())
    train = c.where(F.col("split") == "train")
    gb, rf = trees.fit_pair(train, CARD_FEATURES, size)
    val = trees.score(rf, trees.score(gb, c.where(F.col("split") == "validation"), "gb_prob"), "rf_prob")
    val = val.withColumn("score", dc.blend()).withColumn("label", F.col("isfraud"))
    sw = mt.threshold_sweep(val, mt.default_grid()).withColumn("f2b", mt.fbeta(F.col("precision"), F.col("recall"), 2))
    best = sw.orderBy(F.col("f2b").desc(), F.col("threshold").asc()).first()
    return {"gb": gb, "rf": rf, "threshold": float(best["threshold"]) if best and best["f2b"] > 0 else 0.5}


def score_card_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card blend fitted on earlier rows and saved; later rows labelled FRAUD or LEGIT."""
    c = card_frame(spark, data_dir)
    mods = fit_card_models(c)
    write_card_models(spark, data_dir, mods, work_dir(spark, "card-bundle"))
    test = trees.score(mods["rf"], trees.score(mods["gb"], c.where(F.col("split") == "test"), "gb_prob"),
                       "rf_prob").withColumn("score", dc.blend())
    return test.select("card_txn_id", "score", dc.card_decision(F.col("score"), mods["threshold"]).alias("label"),
                       "isfraud")


def save_card_bundle(spark: SparkSession, data_dir: str, path: str, size: str = "full") -> dict:
    """Fit the card pair and save models, amount scaling, weights and threshold under ``path``."""
    return write_card_models(spark, data_dir, fit_card_models(card_frame(spark, data_dir), size), path)


def write_card_models(spark: SparkSession, data_dir: str, mods: dict, path: str) -> dict:
    """Save a fitted card pair with its amount scaling, weights and threshold; returns the latter as saved."""
    mods["gb"].write().overwrite().save(f"{path}/boosted_trees")
    mods["rf"].write().overwrite().save(f"{path}/random_forest")
    ft.card_amount_stats(distinct_cards(spark, data_dir)).write.mode("overwrite").parquet(f"{path}/amount_scaler")
    manifest = {"features": CARD_FEATURES, "threshold": mods["threshold"], "blend_weights": [0.5, 0.5]}
    spark.createDataFrame([(json.dumps(manifest),)], "manifest string").write.mode("overwrite").json(f"{path}/manifest")
    return manifest


def train_card_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the card bundle; one row per saved component."""
    path = work_dir(spark, "card-bundle")
    manifest = save_card_bundle(spark, data_dir, path)
    rows = [(k, f"{path}/{k}") for k in ("boosted_trees", "random_forest", "amount_scaler", "manifest")]
    rows.append(("threshold", str(manifest["threshold"])))
    return spark.createDataFrame(rows, "component string, value string")


def score_cards(card: DataFrame, path: str) -> DataFrame:
    """Label card transactions with the bundle saved under ``path``; nothing is fitted.

    A missing amount or component counts as an average one. Raises a ValueError that names
    the feature columns that ``card`` lacks.
    """
    spark = card.sparkSession
    missing = [c for c in ["Time", "Amount", *[f"V{i}" for i in range(1, 29)]] if c not in card.columns]
    if missing:
        raise ValueError(f"card transactions lack the columns {', '.join(missing)}")
    manifest = json.loads(spark.read.json(f"{path}/manifest").first()["manifest"])
    rows = card if "Class" in card.columns else card.withColumn("Class", F.lit(None).cast("int"))
    feats = known_card_features(ft.card_features(rows, spark.read.parquet(f"{path}/amount_scaler")))
    scored = trees.score(PipelineModel.load(f"{path}/boosted_trees"), feats, "gb_prob")
    scored = trees.score(PipelineModel.load(f"{path}/random_forest"), scored, "rf_prob")
    w_gb, w_rf = manifest["blend_weights"]
    threshold = float(manifest["threshold"])
    return scored.withColumn("score", dc.blend(w_gb=w_gb, w_rf=w_rf)).select(
        "card_txn_id", "score", F.lit(threshold).alias("threshold"),
        dc.card_decision(F.col("score"), threshold).alias("label"))


def score_with_card_bundle(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Label every card transaction with a saved bundle; without a ``path`` one is trained and saved first."""
    if path is None:
        path = work_dir(spark, "card-bundle")
        save_card_bundle(spark, data_dir, path)
    return score_cards(read_table(spark, data_dir, "card_txns"), path)
