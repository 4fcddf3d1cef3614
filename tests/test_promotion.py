"""Switching bundles, and training without one kind of fraud; the fitted models are replaced by fixed answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from ledgerhawk.plans import robustness


def test_drill_hides_one_kind_of_fraud_from_training(spark, mid_dir, monkeypatch):
    seen = []

    def fit(m, size):
        seen.append({(r["split"], r["kind"]) for r in m.where("isfraud = 1").select("split", "kind").distinct().collect()})
        return {"thresholds": {"block": 0.5, "ae_t": 0.5, "iso_t": 0.5, "seq_review": 0.5}}

    monkeypatch.setattr(robustness, "fit_bundle_to", fit)
    monkeypatch.setattr(robustness, "score_with_bundle", lambda bundle, rows, use_health, wanted: rows.where(wanted).select(
        "isfraud", "smurfing_flag", F.lit(0.0).alias("ae_score"), F.lit(0.0).alias("iso_score"), F.lit(None).alias("seq_score"),
        F.col("isfraud").cast("double").alias("score")))
    got = {(r["kind"], r["detector"]): r for r in robustness.unseen_fraud_drill(spark, mid_dir).collect()}
    assert len(got) == 12
    assert {k for s, k in seen[0] if s != "test"} == {"single"} and {k for s, k in seen[1] if s != "test"} == {"split"}
    for kind in ("split", "single"):
        assert got[kind, "blend"]["caught"] == got[kind, "blend"]["frauds"] and got[kind, "blend"]["false_alarms"] == 0
        assert got[kind, "any"]["false_alarms"] == got[kind, "split_rule"]["false_alarms"] > 0
        assert got[kind, "sequence"]["caught"] == 0
