"""Jobs that write, split and report, on small hand-worked or sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerhawk.operators import metrics as mt
from ledgerhawk.plans import evaluation, models, payments, profiling

RESULT = "id long, session_id string, transaction_index long, timestamp timestamp, decision string"


def test_scaled_training_features_have_mean_zero(spark, small_dir):
    rows = profiling.standard_scale_features(spark, small_dir).where("split = 'train'")
    mean, most = rows.agg(F.avg("hour"), F.max(F.abs("amount"))).first()
    assert abs(mean) < 1e-9
    assert most <= 4


def test_outcomes_cover_all_scored_payments(spark, small_dir):
    rows = evaluation.reconciled_outcomes(spark, small_dir)
    scored = spark.read.parquet(f"{small_dir}/holdout_scores.parquet").select("txn_id")
    decided = rows.where("decision is not null").select("txn_id")
    assert decided.exceptAll(scored).isEmpty()
    assert rows.where("outcome = 'missed_fraud' and isfraud != 1").isEmpty()


def test_confusion_counts_by_hand(spark):
    rows = [(1, 0.9), (1, 0.5), (1, 0.1), (0, 0.7), (0, 0.2), (0, 0.3)]
    found = mt.with_rates(mt.confusion_counts(spark.createDataFrame(rows, "label int, score double"), 0.5)).first()
    assert (found.tp, found.fp, found.fn, found.tn) == (2, 1, 1, 2)
    assert abs(found.precision - 2 / 3) < 1e-12


def test_score_summary_equals_the_curves_of_each_group(spark):
    """Ties, a missing score, and a group without frauds."""
    rows = [("a", 0.9, 1), ("a", 0.5, 0), ("a", 0.5, 1), ("a", 0.2, 0), ("a", 0.1, 1), ("a", None, 1), ("b", 0.7, 0), ("b", 0.1, 0)]
    df = spark.createDataFrame(rows, "model string, score double, label int")
    got = {r["model"]: r for r in mt.score_summary(df, 0.5, ["model"]).collect()}
    one = df.where("model = 'a'")
    assert abs(got["a"]["roc_auc"] - mt.roc_auc(one).first()[0]) < 1e-12
    assert abs(got["a"]["average_precision"] - mt.average_precision(one).first()[0]) < 1e-12
    assert [got["a"][c] for c in ("tp", "fp", "fn", "tn")] == [2, 1, 1, 1]
    assert (got["b"]["roc_auc"], got["b"]["average_precision"], got["b"]["fp"]) == (None, 0.0, 1)


def test_later_engines_block_no_less(spark, mid_dir):
    rows = {r.engine: r for r in evaluation.compare_engines(spark, mid_dir).collect()}
    order = [rows[name] for name in ("two_path", "three_tier", "hardened")]
    for before, after in zip(order, order[1:]):
        assert before.tp <= after.tp and before.fp <= after.fp
    assert len({r.tp + r.review_frauds + r.missed for r in order}) == 1
    decided = evaluation.hardened_decision(spark, mid_dir).join(
        payments.clean(spark, mid_dir).select("txn_id", "isfraud"), "txn_id").where("blocked = 1")
    assert (rows["hardened"].tp, rows["hardened"].fp) == (
        decided.where("isfraud = 1").count(), decided.where("isfraud = 0").count())


def test_saved_card_bundle_scores_rows_alone_and_together(spark, mid_dir, tmp_path):
    models.save_card_bundle(spark, mid_dir, str(tmp_path), size="quick")
    card = spark.read.parquet(f"{mid_dir}/card_txns.parquet")
    together = models.score_with_card_bundle(spark, mid_dir, str(tmp_path))
    assert together.count() == card.count()
    some = card.where("card_txn_id % 97 = 1")
    alone = models.score_cards(some, str(tmp_path))
    assert alone.count() == some.count()
    assert alone.exceptAll(together).isEmpty()
    no_amount = models.score_cards(some.withColumn("Amount", F.lit(None).cast("double")), str(tmp_path))
    assert no_amount.where("score is null or not score between 0 and 1").isEmpty()
    with pytest.raises(ValueError, match="V3, V7"):
        models.score_cards(card.drop("V3", "V7"), str(tmp_path))


def test_profiles_are_the_same_for_hot_senders(spark, small_dir):
    plain, split = (payments.account_profile(spark, small_dir, hot_rows=n) for n in (1 << 20, 2))
    columns = ["txn_id", "nameorig", "acct_count", "acct_max"]
    assert plain.count() == split.count() == payments.clean(spark, small_dir).count()
    assert plain.select(columns).exceptAll(split.select(columns)).isEmpty()


def test_retuned_cutoffs(spark, mid_dir, tmp_path):
    got = evaluation.retune_sequence_tiers(spark, mid_dir, f"{tmp_path}/cutoffs").toPandas().set_index(["cutoffs", "decision"])
    tiers = evaluation.three_tier_decision(spark, mid_dir).join(
        payments.clean(spark, mid_dir).select("txn_id", "step", "isfraud"), "txn_id").toPandas()
    tiers = tiers.sort_values(["step", "txn_id"])
    first, rest = tiers[:len(tiers) // 2], tiers[len(tiers) // 2:]
    legit = first[first.isfraud == 0]
    best = (0, legit.seq.quantile(0.99))
    for i in range(2, 19):
        cut = round(i * 0.05, 2)
        hit = first[(first.score < 0.77) & (first.anomaly == 1) & (first.seq >= cut)]
        frauds = int(hit.isfraud.sum())
        if frauds and len(hit) - frauds < 0.005 * len(legit) and frauds >= best[0]:
            best = frauds, cut
    saved = spark.read.json(f"{tmp_path}/cutoffs").first()
    assert saved.seq_block == pytest.approx(best[1])
    assert saved.seq_review == pytest.approx(legit.seq.quantile(0.97))
    assert len(got) == 8
    for decision in ("BLOCK", "BLOCK_NOVEL", "REVIEW", "ALLOW"):
        now = rest[rest.decision == decision]
        assert got.loc[("current", decision), "frauds"] == now.isfraud.sum()
        assert got.loc[("current", decision), "false_alarms"] == (now.isfraud == 0).sum()
    assert got.loc[("current", "BLOCK"), "frauds"] == got.loc[("retuned", "BLOCK"), "frauds"]
    assert got.loc["retuned", "frauds"].sum() == rest.isfraud.sum()
