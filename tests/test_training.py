"""How tree models are trained. The rows are made up: one threshold separates the labels."""

from __future__ import annotations

from threading import Barrier

from pyspark.sql import functions as F

from ledgerhawk.models import trees
from ledgerhawk.operators import sampling as sp
from ledgerhawk.plans import models as mdl
from ledgerhawk.plans import robustness as rob


def _rows(spark, n=600):
    frame = spark.range(n).withColumnRenamed("id", "txn_id").withColumn("isfraud", (F.col("txn_id") % 5 == 0).cast("int"))
    frame = frame.withColumn("split", F.when(F.col("txn_id") < n // 2, "train").otherwise("test"))
    return frame.withColumns({c: F.col("isfraud") * (i + 1.0) + F.rand(i) for i, c in enumerate(rob.FEATS)})


def test_trees_learn_from_all_rows_in_few_partitions(spark, monkeypatch):
    seen = []
    weighted = trees.with_class_weights

    def note(rows, *args):
        seen.append((rows.rdd.getNumPartitions(), rows.count()))
        return weighted(rows, *args)

    monkeypatch.setattr(trees, "with_class_weights", note)
    trees.fit_trees(_rows(spark).repartition(60), rob.FEATS, "gbt", "gbt_quick")
    assert seen == [(spark.sparkContext.defaultParallelism, 600)]
    assert trees.packed(spark.range(0, 1000, 1, 60), rows=50).rdd.getNumPartitions() == 20


def test_few_training_rows_are_dealt_out_evenly(spark):
    uneven = spark.range(0, 900, 1, 1).union(spark.range(900, 1000, 1, 20))
    sizes = [len(part) for part in trees.packed(uneven).rdd.glom().collect()]
    assert sum(sizes) == 1000 and max(sizes) <= 1.5 * 1000 / len(sizes)


def test_both_models_of_a_pair_are_fitted_at_once(spark, monkeypatch):
    together = Barrier(2, timeout=60)
    monkeypatch.setattr(trees, "fit_trees", lambda train, feats, kind, preset: together.wait() >= 0 and (kind, preset))
    assert trees.fit_pair(_rows(spark), rob.FEATS, "quick") == (("gbt", "gbt_quick"), ("rf", "rf_quick"))


def test_detectors_are_fitted_at_once(spark, monkeypatch):
    together = Barrier(3, timeout=60)
    frame = _rows(spark).withColumns({z: F.lit(0.0) for z in mdl.SCALED})
    fixed = lambda out: lambda m, *args: m.select("txn_id", F.lit(0.5).alias(out))
    windows = frame.limit(0).select("txn_id", F.array(F.lit(0.0), F.lit(0.5)).alias("probability"))
    model = type("Fixed", (), {"transform": lambda self, w: w})()
    monkeypatch.setattr(mdl, "vector_to_array", F.col)
    monkeypatch.setattr(mdl.ae, "fit_autoencoder", lambda *args: together.wait() >= 0 and "weights")
    monkeypatch.setattr(mdl.iso, "fit_isolation_forest", lambda *args, trees: together.wait() >= 0 and frame.limit(1))
    monkeypatch.setattr(mdl.iso, "forest_arrays", lambda nodes: "forest")
    monkeypatch.setattr(mdl, "fit_sequence_model", lambda m: together.wait() >= 0 and ("gbt", model, windows))
    monkeypatch.setattr(mdl.ae, "score_autoencoder", fixed("ae_error"))
    monkeypatch.setattr(mdl.iso, "score_isolation_forest", fixed("iso_score"))
    got = mdl.fit_detectors(frame)
    assert (got["ae"], got["forest"], got["seq_name"]) == ("weights", "forest", "gbt")
    assert got["frame"].where("ae_error = 0.5 AND iso_score = 0.5 AND seq_score = 0").count() == 600


def test_ablation_fits_each_feature_set_once(spark, monkeypatch):
    fitted = []
    fit = trees.fit_trees
    monkeypatch.setattr(rob, "modelling_frame", lambda spark, data_dir: _rows(spark).cache())
    monkeypatch.setattr(trees, "fit_trees", lambda train, feats, *args: fitted.append(len(feats)) or fit(train, feats, *args))
    got = rob.feature_ablation(spark, "", max_removed=1).orderBy("removed").collect()
    assert fitted == [18, 17]
    assert [r["removed"] for r in got] == [0, 1] and got[0]["recall_change"] == 0


def test_modelling_frame_derives_each_row_once(spark):
    derived = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def amount(i):
        derived.add(1)
        return float(i)

    n = 200
    rows = spark.range(n).select(F.col("id").alias("txn_id"), (F.col("id") * 7 % 40).cast("int").alias("step"),
                                 (F.col("id") % 5 == 0).cast("int").alias("isfraud"))
    feats = rows.withColumns({c: F.lit(1.0) for c in mdl.ft.FEATURES[1:]} | {"amount": amount.asNondeterministic()("txn_id")})
    frame = mdl.scaled_frame(mdl.split_frame(feats))
    got = {r["txn_id"]: (r["split"], r["z_amount"]) for r in frame.collect()}
    assert derived.value == n
    want = {r["txn_id"]: r["split"] for r in sp.chronological_split(rows).collect()}
    assert {i: split for i, (split, _) in got.items()} == want
    assert abs(sum(z for split, z in got.values() if split == "train")) < 1e-9


def test_forest_rows_remember_their_nodes():
    assert trees.tree_pipeline(["a"], "rf").getStages()[-1].getCacheNodeIds()
