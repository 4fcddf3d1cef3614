"""Reports on the decision history stated in plain SQL, as a check on their results."""

from __future__ import annotations

LAST_WEEK_SQL = """
SELECT * FROM detection_results
WHERE timestamp >= (SELECT max(timestamp) FROM detection_results) - INTERVAL 168 HOUR
"""

FIRST_COPIES_SQL = """
SELECT r.*, timestamp::DATE AS date FROM detection_results r
WHERE session_id IN (SELECT session_id FROM upload_sessions)
QUALIFY row_number() OVER (PARTITION BY session_id, transaction_index ORDER BY id) = 1
"""

TIER_COUNTS = ",\n".join(f"  count(*) FILTER (decision = '{tier}') AS n_{tier.lower()}" for tier in (
    "BLOCK", "BLOCK_NOVEL", "BLOCK_SMURFING", "REVIEW", "ALLOW", "FRAUD", "LEGIT")) + """,
  count(id) FILTER (decision IS NULL OR decision NOT IN (
    'BLOCK', 'BLOCK_NOVEL', 'BLOCK_SMURFING', 'REVIEW', 'ALLOW', 'FRAUD', 'LEGIT')) AS n_other
"""

DECISION_COUNTS_SQL = f"SELECT decision, count(*) AS n FROM ({LAST_WEEK_SQL}) GROUP BY decision"

DAILY_DECISIONS_SQL = f"SELECT timestamp::DATE AS date, decision, count(*) AS n FROM ({LAST_WEEK_SQL}) GROUP BY ALL"

ALERT_HEATMAP_SQL = f"""
SELECT d::INT AS dow, h::INT AS hour, count(timestamp) AS n
FROM range(7) a(d) CROSS JOIN range(24) b(h) LEFT JOIN (
  SELECT * FROM ({LAST_WEEK_SQL}) WHERE decision IN ('BLOCK', 'BLOCK_NOVEL', 'BLOCK_SMURFING', 'REVIEW'))
  ON dayofweek(timestamp) = d AND hour(timestamp) = h
GROUP BY ALL
"""

PERIOD_TOTALS_SQL = f"""
SELECT count(*) AS total, {TIER_COUNTS}, avg(confidence) AS avg_confidence, avg(ae_score) AS avg_ae_score,
       avg(seq_score) AS avg_seq_score, (n_block + n_block_novel) / nullif(total, 0) AS fraud_rate
FROM ({LAST_WEEK_SQL})
"""

DASHBOARD_SUMMARY_SQL = """
SELECT count(*) AS all_total, count(*) FILTER (decision = 'BLOCK') AS all_block,
       count(*) FILTER (decision = 'BLOCK_NOVEL') AS all_block_novel,
       count(*) FILTER (decision = 'BLOCK_SMURFING') AS all_block_smurfing,
       count(*) FILTER (decision = 'REVIEW') AS all_review, count(*) FILTER (decision = 'ALLOW') AS all_allow,
       count(*) FILTER (recent) AS last24_total,
       count(*) FILTER (recent AND decision IN ('BLOCK', 'BLOCK_NOVEL')) AS last24_blocked,
       (SELECT session_id FROM upload_sessions ORDER BY timestamp DESC, session_id DESC LIMIT 1) AS latest_session_id,
       (SELECT filename FROM upload_sessions ORDER BY timestamp DESC, session_id DESC LIMIT 1) AS latest_filename
FROM (SELECT decision, timestamp >= max(timestamp) OVER () - INTERVAL 24 HOUR AS recent FROM detection_results)
"""

DETECTION_HISTORY_SQL = """
SELECT r.*, filename FROM detection_results r JOIN upload_sessions s USING (session_id)
WHERE r.timestamp >= (SELECT max(timestamp) FROM upload_sessions) - INTERVAL 168 HOUR
"""

RECENT_DETECTIONS_SQL = """
SELECT row_number() OVER (ORDER BY r.timestamp DESC, id DESC)::INT AS rank, id, session_id, transaction_index, r.timestamp,
       decision, confidence, amount, filename, dataset_type
FROM detection_results r JOIN upload_sessions s USING (session_id) QUALIFY rank <= 50
"""

RECENT_SESSIONS_SQL = """
SELECT row_number() OVER (ORDER BY timestamp DESC, session_id DESC)::INT AS rank, session_id, timestamp, filename,
       dataset_type, errors
FROM upload_sessions WHERE timestamp >= (SELECT max(timestamp) FROM upload_sessions) - INTERVAL 168 HOUR
"""

SESSION_SUMMARY_SQL = f"""
SELECT s.session_id, filename, dataset_type, errors, count(id) AS total, {TIER_COUNTS}, avg(confidence) AS mean_confidence
FROM upload_sessions s LEFT JOIN ({FIRST_COPIES_SQL}) r ON r.session_id = s.session_id GROUP BY ALL
"""

ALERT_QUEUE_SQL = f"""
SELECT id, session_id, transaction_index, timestamp, decision, confidence, amount, explanation FROM ({FIRST_COPIES_SQL})
WHERE decision IN ('BLOCK', 'BLOCK_NOVEL', 'BLOCK_SMURFING', 'REVIEW', 'FRAUD')
"""

AUDIT_ROWS_SQL = """
SELECT id, session_id, filename, dataset_type, transaction_index, amount, transaction_type, decision, confidence,
       ae_score, seq_score, explanation
FROM detection_results JOIN upload_sessions s USING (session_id)
"""
