"""Jobs that follow money between accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.operators.money_trail import follow_money
from ledgerhawk.plans import payments as pay
from ledgerhawk.session import work_dir


def trace_fraud_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that money from a known fraud may have reached, for investigators to freeze or question.

    Only transfers and cash-outs carry money on.
    """
    moving = pay.clean(spark, data_dir).where(F.col("type").isin("TRANSFER", "CASH_OUT"))
    return follow_money(moving, work_dir(spark, "fraud-money"))


# Reference SQL (DuckDB dialect): every chain is followed payment by payment.
TRACE_FRAUD_MONEY_SQL = f"""
WITH RECURSIVE m AS (
  SELECT * FROM ({pay.CLEAN_PAYMENTS_SQL}) WHERE type IN ('TRANSFER', 'CASH_OUT') AND namedest IS NOT NULL
),
chains AS (
  SELECT txn_id, step, namedest AS account, amount, 1 AS hops FROM m WHERE isfraud = 1
  UNION
  SELECT m.txn_id, m.step, m.namedest, m.amount, c.hops + 1
  FROM chains c JOIN m ON m.nameorig = c.account AND (m.step > c.step OR (m.step = c.step AND m.txn_id > c.txn_id))
),
tainted AS (
  SELECT account, txn_id, step, amount, min(hops) AS hops FROM chains GROUP BY ALL
),
reached AS (
  SELECT account, arg_min(txn_id, (step, txn_id)) AS first_txn_id, min(step) AS first_step, min(hops) AS hops,
         sum(amount) AS received
  FROM tainted GROUP BY account
)
SELECT r.*, coalesce((SELECT sum(m.amount) FROM m WHERE m.nameorig = r.account
                      AND (m.step > r.first_step OR (m.step = r.first_step AND m.txn_id > r.first_txn_id))), 0) AS sent_on
FROM reached r
"""
