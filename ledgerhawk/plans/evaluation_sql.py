"""The evaluation jobs stated in plain SQL, as a check on their results."""

from __future__ import annotations

from ledgerhawk.plans.payments import CLEAN_PAYMENTS_SQL, SMURFING_FLAGS_SQL

BLENDED_SQL = "SELECT *, 0.5 * gb_prob + 0.5 * rf_prob AS score FROM holdout_scores"

EVALUATED_SQL = f"""
SELECT b.*, c.step, c.amount, c.isfraud AS label
FROM ({BLENDED_SQL}) b JOIN ({CLEAN_PAYMENTS_SQL}) c USING (txn_id)
"""

ANOMALIES_SQL = f"""
SELECT b.*, coalesce(seq_score, 0) AS seq, ae_t, iso_t,
       coalesce(ae_error >= ae_t OR iso_score >= iso_t, false) AS unusual
FROM ({BLENDED_SQL}) b, (
  SELECT quantile_cont(ae_error, 0.95) AS ae_t, quantile_cont(iso_score, 0.999) AS iso_t
  FROM holdout_scores JOIN payments USING (txn_id) WHERE isFraud = 0)
"""

RATES = """
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
  CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
  CASE WHEN tp > 0 THEN 5 * tp / (5 * tp + 4 * fn + fp) ELSE 0 END AS f2,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0 END AS fpr,
  (tp + fp) / (tp + fp + fn + tn) AS alert_rate
"""

COUNTS = """
  count(*) FILTER (score >= t AND label = 1) AS tp, count(*) FILTER (score >= t AND label = 0) AS fp,
  count(*) FILTER (score < t AND label = 1) AS fn, count(*) FILTER (score < t AND label = 0) AS tn
"""

BLEND_SCORES_SQL = f"SELECT txn_id, score FROM ({BLENDED_SQL})"

CARD_DECISION_SQL = f"""
SELECT txn_id, score, CASE WHEN score >= 0.5 THEN 'FRAUD' ELSE 'LEGIT' END AS decision FROM ({BLENDED_SQL})
"""

SHARPEN_SCORES_SQL = f"""
SELECT txn_id, score, CASE WHEN score BETWEEN 0.1 AND 0.9 THEN 0.05 ELSE score END AS sharpened FROM ({BLENDED_SQL})
"""

SIGMOID_CALIBRATE_SQL = f"SELECT txn_id, 1 / (1 + exp(-score)) AS calibrated FROM ({BLENDED_SQL})"

TWO_PATH_DECISION_SQL = f"""
SELECT txn_id, score, unusual::INT AS anomaly,
       CASE WHEN score >= 0.77 THEN 'BLOCK' WHEN unusual THEN 'REVIEW' ELSE 'ALLOW' END AS decision
FROM ({ANOMALIES_SQL})
"""

THREE_TIER_DECISION_SQL = f"""
SELECT txn_id, score, seq, unusual::INT AS anomaly,
       CASE WHEN score >= 0.77 THEN 'BLOCK' WHEN seq >= 0.5 AND unusual THEN 'BLOCK_NOVEL'
            WHEN unusual OR seq >= 0.26 THEN 'REVIEW' ELSE 'ALLOW' END AS decision
FROM ({ANOMALIES_SQL})
"""

HARDENED_DECISION_SQL = f"""
SELECT *, (decision LIKE 'BLOCK%')::INT AS blocked FROM (
  SELECT txn_id, score, seq, unusual::INT AS anomaly, coalesce(smurfing_flag, false)::INT AS smurf,
         CASE WHEN score >= 0.77 THEN 'BLOCK' WHEN smurfing_flag THEN 'BLOCK_SMURFING'
              WHEN seq >= 0.5 AND unusual THEN 'BLOCK_NOVEL'
              WHEN unusual OR seq >= 0.26 THEN 'REVIEW' ELSE 'ALLOW' END AS decision
  FROM ({ANOMALIES_SQL}) LEFT JOIN ({SMURFING_FLAGS_SQL}) USING (txn_id))
"""

ANY_VOTE_SQL = f"""
SELECT txn_id, n_flags, (n_flags > 0)::INT AS fraud FROM (
  SELECT txn_id, (gb_prob >= 0.5)::INT + (rf_prob >= 0.5)::INT + (ae_error >= ae_t)::INT
                 + (iso_score >= iso_t)::INT + (seq >= 0.5)::INT AS n_flags
  FROM ({ANOMALIES_SQL}))
"""

CONFUSION_METRICS_SQL = f"""
SELECT tp, fp, fn, tn, {RATES}, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS specificity
FROM (SELECT {COUNTS} FROM ({EVALUATED_SQL}), (SELECT 0.5 AS t))
"""

CLASS_REPORT_SQL = f"""
WITH e AS (SELECT label, (score >= 0.5)::INT AS guess FROM ({EVALUATED_SQL})),
c AS (
  SELECT class, count(*) FILTER (guess = class AND label = class) AS hits,
         count(*) FILTER (guess = class) AS guessed, count(*) FILTER (label = class) AS support
  FROM e, (VALUES (0), (1)) v(class) GROUP BY class),
r AS (
  SELECT class, support, coalesce(hits / nullif(guessed, 0), 0) AS precision,
         coalesce(hits / nullif(support, 0), 0) AS recall, coalesce(2 * hits / nullif(guessed + support, 0), 0) AS f1
  FROM c)
SELECT class::VARCHAR AS class, precision, recall, f1, support FROM r
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM r
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support)::BIGINT FROM r
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT t AS threshold, tp, fp, fn, tn, {RATES}
FROM (SELECT t, {COUNTS} FROM ({EVALUATED_SQL}), (SELECT i / 100 AS t FROM range(1, 99) r(i)) GROUP BY t)
"""

BEST_FBETA_THRESHOLD_SQL = f"""
SELECT threshold, f2 AS fbeta, precision, recall FROM ({THRESHOLD_SWEEP_SQL}) ORDER BY round(f2, 12) DESC, threshold LIMIT 1
"""

RECALL_TARGET_THRESHOLD_SQL = f"""
SELECT threshold, CASE WHEN recall >= 0.8 THEN 'recall_target' ELSE 'fallback_f1' END AS rule, precision, recall
FROM ({THRESHOLD_SWEEP_SQL})
ORDER BY recall >= 0.8 DESC, CASE WHEN recall >= 0.8 THEN -threshold END, round(f1, 12) DESC, threshold LIMIT 1
"""

BLEND_WEIGHT_SEARCH_SQL = f"""
WITH s AS (
  SELECT w, t, {COUNTS}
  FROM (SELECT label, w, w * gb_prob + (1 - w) * rf_prob AS score
        FROM ({EVALUATED_SQL}), (VALUES (0.5::DOUBLE), (0.6), (0.7), (0.8)) v(w)),
       (SELECT i / 100 AS t FROM range(1, 99) r(i))
  GROUP BY w, t),
best AS (
  SELECT w, t AS threshold, f2 FROM (SELECT w, t, {RATES} FROM s)
  QUALIFY row_number() OVER (PARTITION BY w ORDER BY round(f2, 12) DESC, t) = 1)
SELECT *, (row_number() OVER (ORDER BY round(f2, 12) DESC, w) = 1)::INT AS chosen FROM best
"""

BUSINESS_COST_SQL = f"""
SELECT 0.5::DOUBLE AS threshold, (fn * 10000 + fp * 100)::DOUBLE AS total_cost, 10000 * alert_rate AS alerts_per_10k,
       recall AS capture_rate, 100 * (fn + tn) / (tp + fp + fn + tn) AS threshold_percentile
FROM ({CONFUSION_METRICS_SQL})
"""

TIER_ATTRIBUTION_SQL = f"""
WITH d AS (SELECT decision, label FROM ({HARDENED_DECISION_SQL}) JOIN ({EVALUATED_SQL}) USING (txn_id)),
f AS (
  SELECT count(*) AS frauds, count(*) FILTER (decision = 'ALLOW') AS missed,
         count(*) FILTER (decision <> 'BLOCK') AS later FROM d WHERE label = 1)
SELECT decision, count(*) FILTER (label = 1) AS frauds, count(*) FILTER (label = 0) AS false_alarms,
       any_value(f.missed) AS missed, any_value(coalesce(1 - f.missed / nullif(f.frauds, 0), 0)) AS coverage,
       any_value(coalesce((f.later - f.missed) / nullif(f.later, 0), 0)) AS later_share
FROM d, f GROUP BY decision
"""

CALIBRATION_REPORT_SQL = f"""
WITH b AS (
  SELECT least(floor(score * 10), 9)::INT AS bin, count(*) AS count, avg(score) AS mean_score, avg(label) AS fraud_rate,
         abs(avg(score) - avg(label)) AS gap, sum((score - label) ** 2) AS squares
  FROM ({EVALUATED_SQL}) GROUP BY 1)
SELECT bin, count, mean_score, fraud_rate, gap, sum(squares) OVER () / sum(count) OVER () AS brier,
       sum(count * gap) OVER () / sum(count) OVER () AS ece, avg(gap) OVER () AS mean_gap
FROM b
"""

ROC_CURVE_SQL = f"""
WITH p AS (
  SELECT score AS threshold, sum(sum(1 - label)) OVER w / sum(sum(1 - label)) OVER () AS fpr,
         sum(sum(label)) OVER w / sum(sum(label)) OVER () AS tpr
  FROM ({EVALUATED_SQL}) GROUP BY score WINDOW w AS (ORDER BY score DESC)
  UNION ALL SELECT 'infinity'::DOUBLE, 0, 0),
a AS (SELECT *, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS area FROM p WINDOW w AS (ORDER BY threshold DESC))
SELECT threshold, fpr, tpr, sum(area) OVER () AS auc FROM a
"""

PR_CURVE_SQL = f"""
WITH p AS (
  SELECT score AS threshold, sum(sum(label)) OVER w / sum(count(*)) OVER w AS precision,
         sum(sum(label)) OVER w / sum(sum(label)) OVER () AS recall
  FROM ({EVALUATED_SQL}) GROUP BY score WINDOW w AS (ORDER BY score DESC)
  UNION ALL SELECT 'infinity'::DOUBLE, 1, 0),
a AS (
  SELECT *, (recall - lag(recall) OVER w) * precision AS step,
         (recall - lag(recall) OVER w) * (precision + lag(precision) OVER w) / 2 AS area
  FROM p WINDOW w AS (ORDER BY threshold DESC))
SELECT threshold, precision, recall, sum(step) OVER () AS average_precision, sum(area) OVER () AS pr_auc_trapezoid FROM a
"""

PERCENTILE_THRESHOLD_SQL = f"""
WITH e AS (
  UNPIVOT (SELECT txn_id, label, ae_error, seq_score, iso_score FROM ({EVALUATED_SQL}))
  ON ae_error, seq_score, iso_score INTO NAME score_column VALUE v),
t AS (
  SELECT 'ae_error' AS score_column, 95.0::DOUBLE AS percentile, quantile_cont(v, 0.95) FILTER (score_column = 'ae_error') AS threshold
  FROM e WHERE label = 0
  UNION ALL SELECT 'seq_score', 97, quantile_cont(v, 0.97) FILTER (score_column = 'seq_score') FROM e WHERE label = 0
  UNION ALL SELECT 'iso_score', 99.9, quantile_cont(v, 0.999) FILTER (score_column = 'iso_score') FROM e WHERE label = 0)
SELECT score_column, percentile, threshold,
       count(*) FILTER (v >= threshold) / (SELECT count(*) FROM ({EVALUATED_SQL})) AS flagged_share
FROM t JOIN e USING (score_column) GROUP BY ALL
"""

NOVEL_TIER_THRESHOLD_SQL = f"""
WITH e AS (SELECT label, score, coalesce(seq_score, 0) AS seq FROM ({EVALUATED_SQL})),
g AS (
  SELECT (i * 5) / 100 AS threshold, count(*) FILTER (label = 1 AND score < 0.77 AND seq >= (i * 5) / 100) AS caught,
         count(*) FILTER (label = 0 AND score < 0.77 AND seq >= (i * 5) / 100) / count(*) FILTER (label = 0) AS fpr
  FROM e, range(2, 19) r(i) GROUP BY i)
SELECT threshold, caught, fpr, 'grid' AS rule FROM g WHERE fpr < 0.005 AND caught > 0
ORDER BY caught DESC, threshold DESC LIMIT 1
"""

MCNEMAR_COUNTS_SQL = f"""
SELECT b_count, c_count,
       CASE WHEN b_count + c_count > 0 THEN (abs(b_count - c_count) - 1) ** 2 / (b_count + c_count) ELSE 0 END AS statistic
FROM (SELECT count(*) FILTER ((gb_prob >= 0.5) = (label = 1) AND (rf_prob >= 0.5) <> (label = 1)) AS b_count,
             count(*) FILTER ((gb_prob >= 0.5) <> (label = 1) AND (rf_prob >= 0.5) = (label = 1)) AS c_count
      FROM ({EVALUATED_SQL}))
"""

LOSS_METRICS_SQL = f"""
SELECT avg(-ln(p)) AS log_loss, avg(CASE WHEN label = 1 THEN 0.75 ELSE 0.25 END * (1 - p) ** 2 * -ln(p)) AS focal_loss,
       count(*) AS n
FROM (SELECT label, CASE WHEN label = 1 THEN p ELSE 1 - p END AS p
      FROM (SELECT label, least(greatest(score, 1e-7), 1 - 1e-7) AS p FROM ({EVALUATED_SQL})))
"""

PREVALENCE_SENSITIVITY_SQL = f"""
SELECT share, recall, fpr, coalesce(share * recall / nullif(share * recall + (1 - share) * fpr, 0), 0) AS precision,
       share * recall + (1 - share) * fpr AS alert_rate
FROM ({CONFUSION_METRICS_SQL}), (VALUES (0.0013::DOUBLE), (0.01), (0.05), (0.1), (0.25)) v(share)
"""

SCORE_PROFILE_SQL = f"""
WITH e AS (
  UNPIVOT (SELECT label, gb_prob, rf_prob, ae_error, seq_score, iso_score FROM ({EVALUATED_SQL}))
  ON gb_prob, rf_prob, ae_error, seq_score, iso_score INTO NAME score_column VALUE v)
SELECT score_column, label, count(*) AS count, avg(v) AS mean, min(v) AS min, max(v) AS max, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.9) AS p90, quantile_cont(v, 0.99) AS p99,
       max(avg(v)) FILTER (label = 1) OVER w / nullif(max(avg(v)) FILTER (label = 0) OVER w, 0) AS ratio,
       max(min(v)) FILTER (label = 1) OVER w - max(max(v)) FILTER (label = 0) OVER w AS gap
FROM e GROUP BY score_column, label WINDOW w AS (PARTITION BY score_column)
"""

SEPARATION_THRESHOLD_SQL = f"""
WITH e AS (SELECT label, score FROM ({EVALUATED_SQL})),
x AS (
  SELECT min(score) FILTER (label = 1) AS m, max(score) FILTER (label = 0) AS h,
         quantile_cont(score, 0.9) FILTER (label = 1) AS p90 FROM e),
r AS (
  SELECT 'scaled' AS rule, 0.95 * m AS t FROM x UNION ALL SELECT 'capped', least(0.9 * m, 0.5) FROM x
  UNION ALL SELECT 'just_below', m - 0.0001 FROM x
  UNION ALL SELECT 'gap_mid', CASE WHEN h < m THEN (h + m) / 2 ELSE p90 END FROM x)
SELECT rule, t AS threshold, count(*) FILTER (label = 1 AND score >= t) / count(*) FILTER (label = 1) AS recall,
       count(*) FILTER (label = 0 AND score >= t) / count(*) FILTER (label = 0) AS fpr
FROM e, r GROUP BY rule, t
"""
