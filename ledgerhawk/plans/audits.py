"""Audits of the split-payment rule on transformed copies of the real table.

Each audit changes the clean transaction table (splitting frauds into
parts, or appending draining transfers to real accounts), derives the
features again with the same skew-safe scan and counts what the rule
catches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.operators import account_windows as aw
from ledgerhawk.operators import features as ft
from ledgerhawk.plans import payments as pay

CLEAN_FIELDS = ["txn_id", "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig",
                "oldbalancedest", "newbalancedest", "isfraud"]


def split_frauds(clean: DataFrame, parts: int = 5) -> DataFrame:
    """Replace each fraud row by ``parts`` equal parts at consecutive steps.

    Ids are rescaled (id x parts + part) so that every original row keeps
    its place and parts sort after their origin within a step.  The first
    part keeps the row's balances; each later part starts from the previous
    part's new sender balance and ends at max(old - part, 0).
    """
    k = parts
    base = clean.select(*CLEAN_FIELDS)
    legit = base.where(F.col("isfraud") != 1).withColumn("origin", F.lit(None).cast("long")).withColumn(
        "txn_id", F.col("txn_id") * k)
    fraud = base.where(F.col("isfraud") == 1)
    part = F.col("amount") / k
    exploded = fraud.select(*CLEAN_FIELDS, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_i"))
    new0 = F.coalesce(F.col("newbalanceorig"), F.lit(0.0))
    old_i = F.when(F.col("_i") == 0, F.col("oldbalanceorg")).otherwise(
        F.greatest(new0 - (F.col("_i") - 1) * part, F.lit(0.0)))
    new_i = F.when(F.col("_i") == 0, F.col("newbalanceorig")).otherwise(
        F.greatest(new0 - F.col("_i") * part, F.lit(0.0)))
    parts_df = exploded.select(
        (F.col("txn_id") * k + F.col("_i")).alias("txn_id"), (F.col("step") + F.col("_i")).alias("step"),
        "type", part.alias("amount"), "nameorig", old_i.alias("oldbalanceorg"), new_i.alias("newbalanceorig"),
        "oldbalancedest", "newbalancedest", "isfraud", F.col("txn_id").alias("origin"))
    return legit.unionByName(parts_df)


def only_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The rows whose sender is among those of ``accounts``; a missing sender counts as one."""
    wanted = accounts.select(F.col("nameorig").alias("_account"))
    return rows.join(wanted, F.col("nameorig").eqNullSafe(F.col("_account")), "left_semi")


def split_payment_audit(spark: SparkSession, data_dir: str, parts: int = 5) -> DataFrame:
    """Per original fraud: whether any of its parts is flagged, and the
    share of frauds that no part reveals. Only accounts with fraud are scanned."""
    clean = pay.clean(spark, data_dir)
    built = split_frauds(only_accounts(clean, clean.where(F.col("isfraud") == 1)), parts)
    flags = ft.payment_features(built.drop("origin"), with_split_flags=True).select("txn_id", "smurfing_flag")
    tagged = built.where(F.col("origin").isNotNull()).select("txn_id", "origin").join(flags, "txn_id")
    per = tagged.groupBy(F.col("origin").alias("txn_id")).agg(
        F.max(F.col("smurfing_flag").cast("int")).alias("caught"))
    share = per.agg(F.avg((F.col("caught") == 0).cast("double")).alias("undetected_share"))
    return per.crossJoin(F.broadcast(share))


def append_drain_bursts(clean: DataFrame, accounts: int = 500, min_balance: float = 5000.0,
                        transfers: int = 5, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Add draining transfer bursts to legitimate accounts.

    Chosen: senders without fraud whose latest row leaves more than
    ``min_balance``, the ``accounts`` smallest by id (a top-k).  Each gets
    ``transfers`` hourly transfers of ``share`` of that balance, each
    starting from the previous new balance.  Returns the built table and
    the (nameorig, txn_id) of the added rows.
    """
    last = aw.latest_per_account(clean, value_cols=())
    state = clean.groupBy("nameorig").agg(
        F.max(F.col("isfraud")).alias("_anyfraud"),
        F.max_by("newbalanceorig", F.struct("step", "txn_id")).alias("_bal"))
    cand = last.join(state, "nameorig").where(
        (F.col("_anyfraud") == 0) & (F.col("_bal") > min_balance)).orderBy("nameorig").limit(accounts)
    top_id = clean.agg(F.max("txn_id").alias("_maxid"))
    cand = cand.crossJoin(F.broadcast(top_id)).withColumn(
        "_r", F.row_number().over(Window.orderBy("nameorig")))
    j = F.col("_j")
    amt = F.col("_bal") * share
    added = cand.select("nameorig", "last_step", "_bal", "_maxid", "_r",
                        F.explode(F.sequence(F.lit(1), F.lit(transfers))).alias("_j")).select(
        (F.col("_maxid") + (F.col("_r") - 1) * transfers + j).alias("txn_id"),
        (F.col("last_step") + j).alias("step"), F.lit("TRANSFER").alias("type"), amt.alias("amount"),
        "nameorig", (F.col("_bal") - (j - 1) * amt).alias("oldbalanceorg"),
        (F.col("_bal") - j * amt).alias("newbalanceorig"), F.lit(0.0).alias("oldbalancedest"),
        F.lit(0.0).alias("newbalancedest"), F.lit(0).alias("isfraud"))
    built = clean.select(*CLEAN_FIELDS).unionByName(added)
    return built, added.select("nameorig", "txn_id")


def account_drain_audit(spark: SparkSession, data_dir: str, accounts: int = 500) -> DataFrame:
    """Per chosen account: how many of its five added transfers are flagged. Only these accounts are scanned."""
    built, added = append_drain_bursts(pay.clean(spark, data_dir), accounts)
    chosen = F.broadcast(added.select("nameorig").distinct())  # at most ``accounts`` rows
    flags = ft.payment_features(only_accounts(built, chosen), with_split_flags=True).select("txn_id", "smurfing_flag")
    return added.join(flags, "txn_id").groupBy("nameorig").agg(
        F.sum(F.col("smurfing_flag").cast("int")).cast("int").alias("flagged"))
