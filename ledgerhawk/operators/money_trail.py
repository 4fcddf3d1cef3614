"""Where stolen money may have gone: accounts reached from known frauds.

A payment is tainted if it is a fraud, or if its sender received a tainted
payment before it. Time is ``(step, txn_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REACHED = "account string, first struct<step: int, txn_id: bigint>, until struct<step: int, txn_id: bigint>, round int"


def follow_money(payments: DataFrame, folder: str) -> DataFrame:
    """One row per account that receives a tainted payment.

    ``first_txn_id`` and ``first_step`` tell its earliest one, ``hops`` the
    fewest payments from a fraud to the account, ``received`` the tainted
    amount it got and ``sent_on`` what it sent after the earliest one.
    Payments without a receiver lead nowhere and are left out.

    All chains grow by one payment a round. An account's payments later than
    its earliest tainted receipt are followed in the round after that receipt
    is found, so each payment is followed once, however many chains meet. The
    rounds are tables in ``folder``, which must be new: a lost executor repeats
    at most one of them.
    """
    spark = payments.sparkSession
    (payments.where(F.col("namedest").isNotNull())
     .select(F.col("nameorig").alias("sender"), F.col("namedest").alias("receiver"), "amount",
             (F.col("isfraud") == 1).alias("fraud"), F.struct("step", "txn_id").alias("at"))
     .write.parquet(f"{folder}/moves"))
    moves = spark.read.parquet(f"{folder}/moves")
    frauds = moves.where("fraud")

    # Only payments of accounts that also receive some can pass money on.
    receivers = moves.select(F.col("receiver").alias("sender")).distinct()
    moves.where("NOT fraud").join(receivers, "sender", "left_semi").write.parquet(f"{folder}/relays")
    relays = spark.read.parquet(f"{folder}/relays")

    def keep(found: DataFrame, number: int) -> DataFrame:
        path = f"{folder}/reached/round={number}"
        found.select("account", "first", "until").write.parquet(path)
        return spark.read.schema(REACHED.rpartition(",")[0]).parquet(path)

    never = F.lit(None).cast("struct<step: int, txn_id: bigint>")
    newest = keep(frauds.groupBy(F.col("receiver").alias("account")).agg(F.min("at").alias("first"))
                  .withColumn("until", never), 1)
    number = 1
    while not newest.isEmpty():
        number += 1
        known = _earliest(spark.read.schema(REACHED).parquet(f"{folder}/reached"))
        fresh = (F.col("at") > F.col("first")) & (F.col("until").isNull() | (F.col("at") <= F.col("until")))
        found = (relays.join(newest, F.col("sender") == F.col("account")).where(fresh)
                 .groupBy(F.col("receiver").alias("account")).agg(F.min("at").alias("first")))
        earlier = found.join(known.select("account", F.col("first").alias("until")), "account", "left").where(
            F.col("until").isNull() | (F.col("first") < F.col("until")))
        newest = keep(earlier, number)

    reached = _earliest(spark.read.schema(REACHED).parquet(f"{folder}/reached"))
    later = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    tainted = moves.join(reached, F.col("sender") == F.col("account"), "left").where(F.col("fraud") | later)

    def flow(account: str, received: Column, sent_on: Column) -> Column:
        return F.struct(F.col(account).alias("account"), received.alias("received"), sent_on.alias("sent_on"))

    flows = tainted.select(F.inline(F.array(
        flow("receiver", F.col("amount"), F.lit(0.0)),
        flow("sender", F.lit(0.0), F.when(later, F.col("amount")).otherwise(0.0)))))
    totals = flows.groupBy("account").agg(F.sum("received").alias("received"), F.sum("sent_on").alias("sent_on"))
    return reached.join(totals, "account").select(
        "account", F.col("first.txn_id").alias("first_txn_id"), F.col("first.step").alias("first_step"), "hops",
        "received", "sent_on")


def _earliest(reached: DataFrame) -> DataFrame:
    return reached.groupBy("account").agg(F.min("first").alias("first"), F.min("round").alias("hops"))
