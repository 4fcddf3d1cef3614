"""Profiles, orderings and splits of the payments stated in plain SQL, as a check on their results."""

from __future__ import annotations

from ledgerhawk.plans.payments import CLEAN_PAYMENTS_SQL

BALANCES = ("amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest")

TIME_ORDER_SQL = f"""
SELECT txn_id, row_number() OVER (ORDER BY step, txn_id) - 1 AS position, step FROM ({CLEAN_PAYMENTS_SQL})
"""

CUMULATIVE_AMOUNT_SQL = f"""
SELECT txn_id, row_number() OVER w AS row_no, ln(1 + sum(amount) OVER w) AS amount_cumul_all
FROM ({CLEAN_PAYMENTS_SQL}) WINDOW w AS (ORDER BY step, txn_id ROWS UNBOUNDED PRECEDING)
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT txn_id, position, CASE WHEN position < floor(0.7 * n) THEN 'train' WHEN position < floor(0.85 * n) THEN 'validation'
                              ELSE 'test' END AS split
FROM (SELECT *, count(*) OVER () AS n FROM ({TIME_ORDER_SQL}))
"""

CLASS_WEIGHTS_SQL = f"""
SELECT isfraud, count(*) AS count, sum(count(*)) OVER () / (2 * count(*)) AS balanced_weight,
       sum(sum(1 - isfraud)) OVER () / nullif(sum(sum(isfraud)) OVER (), 0) AS scale_pos_weight
FROM ({CLEAN_PAYMENTS_SQL}) JOIN ({CHRONOLOGICAL_SPLIT_SQL}) USING (txn_id) WHERE split = 'train' GROUP BY isfraud
"""

VALUE_SHARES_SQL = f"""
SELECT dimension, value, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share,
       avg(isfraud) AS fraud_rate
FROM (SELECT isfraud, unnest(['class', 'type', 'hour']) AS dimension,
             unnest([isfraud::VARCHAR, type, (step % 24)::VARCHAR]) AS value FROM ({CLEAN_PAYMENTS_SQL}))
GROUP BY dimension, value
"""

TYPE_MIX_BY_DAY_SQL = f"""
SELECT ((step - 1) // 24)::INT AS day, type, count(*) AS n, sum(amount) AS total_amount, sum(isfraud)::BIGINT AS frauds,
       count(DISTINCT nameorig) AS senders
FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY ALL
"""

AMOUNT_HISTOGRAM_SQL = f"""
WITH v AS (SELECT isfraud, log10(1 + amount) AS v, max(log10(1 + amount)) OVER () AS top FROM ({CLEAN_PAYMENTS_SQL}))
SELECT least(floor(v / top * 100), 99)::INT AS bin, any_value(top) * bin / 100 AS lo, any_value(top) * (bin + 1) / 100 AS hi,
       isfraud, count(*) AS count
FROM v GROUP BY bin, isfraud
"""

BOX_STATS_SQL = f"""
WITH c AS (SELECT isfraud, amount FROM ({CLEAN_PAYMENTS_SQL})),
q AS (
  SELECT isfraud, count(*) AS n, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.5) AS median,
         quantile_cont(amount, 0.75) AS q3, q3 - q1 AS iqr FROM c GROUP BY isfraud)
SELECT isfraud, n, q1, median, q3, iqr, min(amount) FILTER (amount >= q1 - 1.5 * iqr) AS lower,
       max(amount) FILTER (amount <= q3 + 1.5 * iqr) AS upper,
       count(*) FILTER (amount < q1 - 1.5 * iqr OR amount > q3 + 1.5 * iqr) AS outliers
FROM c JOIN q USING (isfraud) GROUP BY ALL
"""

DESCRIBE_COLUMNS_SQL = """
SELECT "column", count(*) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS p25,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (UNPIVOT (SELECT step::DOUBLE AS step, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
                      isFraud::DOUBLE AS isFraud, isFlaggedFraud::DOUBLE AS isFlaggedFraud FROM payments)
      ON COLUMNS(*) INTO NAME "column" VALUE v)
WHERE isfinite(v) GROUP BY "column"
"""

WINSORIZE_AMOUNTS_SQL = f"""
WITH c AS ({CLEAN_PAYMENTS_SQL}),
p AS (SELECT {", ".join(f"quantile_cont({c}, [0.01, 0.99]) AS p_{c}" for c in BALANCES)} FROM c)
SELECT txn_id, {", ".join(f"CASE WHEN {c} IS NOT NULL THEN least(greatest({c}, p_{c}[1]), p_{c}[2]) END AS {c}" for c in BALANCES)}
FROM c, p
"""

ROBUST_SCALE_AMOUNTS_SQL = f"""
WITH c AS ({CLEAN_PAYMENTS_SQL}),
p AS (SELECT {", ".join(f"quantile_cont({c}, [0.25, 0.5, 0.75]) AS p_{c}" for c in BALANCES)} FROM c)
SELECT txn_id, {", ".join(
    f"({c} - p_{c}[2]) / CASE WHEN p_{c}[3] = p_{c}[1] THEN 1 ELSE p_{c}[3] - p_{c}[1] END AS {c}_rs" for c in BALANCES)}
FROM c, p
"""

ACCOUNT_PROFILE_SQL = f"""
SELECT txn_id, nameorig, count(*) OVER w AS acct_count, sum(amount) OVER w AS acct_sum, avg(amount) OVER w AS acct_mean,
       max(amount) OVER w AS acct_max, stddev_samp(amount) OVER w AS acct_std
FROM ({CLEAN_PAYMENTS_SQL}) WINDOW w AS (PARTITION BY nameorig)
"""

LATEST_PER_ACCOUNT_SQL = f"""
SELECT nameorig, count(*) AS rows, max(step) AS last_step, arg_max(txn_id, (step, txn_id)) AS last_txn_id,
       arg_max(type, (step, txn_id)) FILTER (type IS NOT NULL) AS last_type,
       arg_max(amount, (step, txn_id)) FILTER (amount IS NOT NULL) AS last_amount,
       arg_max(newbalanceorig, (step, txn_id)) FILTER (newbalanceorig IS NOT NULL) AS last_newbalanceorig,
       arg_max(namedest, (step, txn_id)) FILTER (namedest IS NOT NULL) AS last_namedest
FROM ({CLEAN_PAYMENTS_SQL}) GROUP BY nameorig
"""

ENCODE_TYPE_SQL = f"""
SELECT txn_id, CASE type WHEN 'PAYMENT' THEN 'payment' WHEN 'TRANSFER' THEN 'transfer' ELSE 'other' END AS type_group,
       (type = 'PAYMENT')::INT AS is_payment, (type = 'TRANSFER')::INT AS is_transfer, (type = 'CASH_OUT')::INT AS is_cash_out
FROM ({CLEAN_PAYMENTS_SQL})
"""

CARD_COPIES_SQL = f"""
SELECT min(card_txn_id) AS card_txn_id, count(*) AS copies FROM card_txns
GROUP BY Time, {", ".join(f"V{i}" for i in range(1, 29))}, Amount, Class
"""
