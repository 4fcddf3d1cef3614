"""Model components on small made-up data, and a saved-bundle round trip.

The made-up rows: a Gaussian cloud of ordinary rows plus a few far-away
rows; a label that a single threshold separates.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from ledgerhawk.models import trees

COLS = ["a", "b", "c"]


def _cloud(spark, n=3000, far=30, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 1, size=(n, 3))
    y = rng.normal(8, 0.5, size=(far, 3))
    rows = [(i, *map(float, r), 0) for i, r in enumerate(x)] + [(n + i, *map(float, r), 1) for i, r in enumerate(y)]
    return spark.createDataFrame(rows, "txn_id long, a double, b double, c double, far int").repartition(4)


def test_boosted_trees_separate_a_threshold_label(spark):
    df = _cloud(spark).withColumn("isfraud", (F.col("a") > 1.0).cast("int"))
    model = trees.fit_trees(df, COLS, "gbt", "gbt_quick")
    scored = trees.score(model, df)
    acc = scored.select(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("isfraud")).cast("double"))).first()[0]
    assert acc > 0.97
    top = trees.importances(model, COLS)[0][0]
    assert top == "a"


def test_synthetic_frauds_lie_between_frauds(spark):
    from ledgerhawk.plans import models as mdl
    frauds = [(i, 1, float(i % 2), 1e6 * i) for i in range(6)]
    rows = spark.createDataFrame(frauds + [(i, 0, 5.0, 0.0) for i in range(6, 106)], "txn_id long, isfraud int, a double, b double")
    got = mdl.with_synthetic_frauds(rows, ["a", "b"], ratio=0.2).toPandas()
    made = got[got["isfraud"] == 1]
    assert len(made) == 20 and (got["isfraud"] == 0).sum() == 100
    assert made["a"].between(-1e-9, 1 + 1e-9).all() and made["b"].between(-1e-3, 5e6 + 1e-3).all()
    assert made["b"].nunique() > 6


def test_saved_bundle_scores_like_the_fitted_one(spark, small_dir):
    from ledgerhawk.plans import models as mdl
    bundle = mdl.fit_bundle(spark, small_dir, size="quick")
    path = mdl.work_dir(spark, "bundle-test")
    mdl.save_bundle(bundle, path)
    loaded = mdl.load_bundle(spark, path)
    m = mdl.modelling_frame(spark, small_dir)
    rows = m.select("txn_id", "nameorig", "step", "isfraud", "smurfing_flag", *mdl.ft.FEATURES).withColumn(
        "_batch", F.floor((F.col("step") - 1) / 24).cast("int"))
    a = mdl.score_with_bundle(bundle, rows).select("txn_id", "decision", "score", "ae_score", "iso_score", "seq_score")
    b = mdl.score_with_bundle(loaded, rows).select("txn_id", "decision", "score", "ae_score", "iso_score", "seq_score")
    assert a.count() == rows.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
