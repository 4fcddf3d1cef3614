"""Ingest of the raw transaction log.

The raw feed delivers some rows twice (same content, new ``txn_id`` and a
later ``arrived_at``), spells ``type`` in many ways and carries unusable
amounts and missing labels.  ``clean_payments`` keeps one row per
transaction and sends every rejected row to a quarantine table with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.functions.columns import PAYMENT_TYPES, is_finite, normalise_type

# Raw columns that identify a delivery's content (everything but the ids).
CONTENT_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                   "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud"]

CLEAN_COLUMNS = ["txn_id", "step", "type", "amount", "nameorig", "oldbalanceorg", "newbalanceorig",
                 "namedest", "oldbalancedest", "newbalancedest", "isfraud", "isflaggedfraud",
                 "arrived_at"]


@dataclass
class IngestResult:
    clean: DataFrame
    quarantine: DataFrame
    redeliveries: DataFrame


def rejection_reason():
    """First reason a row is unusable, or null if it is usable."""
    t = normalise_type("type")
    amount = F.col("amount")
    return (F.when(F.col("type").isNull() | ~t.isin(*PAYMENT_TYPES), F.lit("bad_type"))
            .when(~is_finite(amount), F.lit("bad_amount"))
            .when(amount < 0, F.lit("negative_amount"))
            .when(F.col("isFraud").isNull(), F.lit("missing_label")))


def content_key() -> Column:
    """A digest of a raw row's content (every column but the ids).

    Redelivered copies share it; the stream ingest keeps it with each kept
    row to recognise copies that arrive in a later batch.
    """
    return F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)


def collapse_redeliveries(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per distinct content, keeping the smallest ``txn_id``.

    Grouping treats nulls as equal and all NaNs as one value, which is the
    rule for a redelivered copy.  The aggregate combines map-side, and the
    grouping key holds every column, so no single account concentrates the
    shuffle.
    """
    return (raw.groupBy(*CONTENT_COLUMNS, *carry)
            .agg(F.min("txn_id").alias("txn_id"),
                 F.min_by("arrived_at", "txn_id").alias("arrived_at"),
                 F.count(F.lit(1)).alias("_copies")))


def clean_payments(raw: DataFrame, carry: Sequence[str] = ()) -> IngestResult:
    """Normalise, reject and de-duplicate raw payments.

    ``carry`` names extra columns that depend only on a row's content (such
    as ``content_key()``); they are kept on the clean rows.
    """
    tagged = raw.withColumn("_reason", rejection_reason())
    quarantine = (tagged.where(F.col("_reason").isNotNull())
                  .select("txn_id", F.col("_reason").alias("reason"), *CONTENT_COLUMNS, "arrived_at"))
    usable = tagged.where(F.col("_reason").isNull()).drop("_reason")
    grouped = collapse_redeliveries(usable, carry)
    clean = grouped.select(
        "txn_id", "step", normalise_type("type").alias("type"), "amount",
        F.col("nameOrig").alias("nameorig"), F.col("oldbalanceOrg").alias("oldbalanceorg"),
        F.col("newbalanceOrig").alias("newbalanceorig"), F.col("nameDest").alias("namedest"),
        F.col("oldbalanceDest").alias("oldbalancedest"), F.col("newbalanceDest").alias("newbalancedest"),
        F.col("isFraud").alias("isfraud"), F.col("isFlaggedFraud").alias("isflaggedfraud"),
        "arrived_at", *carry)
    redeliveries = grouped.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("removed_redeliveries"),
        F.count(F.lit(1)).alias("kept_rows"))
    return IngestResult(clean=clean, quarantine=quarantine, redeliveries=redeliveries)


def write_ingest(result: IngestResult, clean_path: str, quarantine_path: str) -> None:
    """Write the clean and quarantine tables.

    Each write replaces its folder through Spark's commit protocol, so a job
    restarted after a stop writes every transaction exactly once.
    """
    result.clean.write.mode("overwrite").parquet(clean_path)
    result.quarantine.write.mode("overwrite").parquet(quarantine_path)
