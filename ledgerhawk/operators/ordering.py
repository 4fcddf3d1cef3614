"""Whole-table order without a single-task window.

A window with no partition runs on one task.  These helpers number rows
and take running sums in a total order by cutting the table into ordered
buckets: per-bucket totals form a small table whose prefix sums are joined
back, and the per-row work runs inside each bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions.random import uniform

DEFAULT_BLOCK_ROWS = 1 << 20


def ordered_positions(df: DataFrame, bucket: Column, order: Sequence[str | Column],
                      sum_cols: Sequence[str] = (), partition: Sequence[str] = ()) -> DataFrame:
    """Add ``_pos`` (0-based place in the total order) and ``_cum_<c>``
    (running sums, current row included) within each ``partition`` group.

    ``bucket`` must be non-decreasing along ``order``; rows of one bucket
    are numbered together, so a bucket should hold a bounded number of rows.
    The per-bucket table is small and its prefix sums use one window per
    ``partition`` group.
    """
    part = list(partition)
    d = df.withColumn("_bk", bucket)
    w_in = Window.partitionBy(*part, "_bk").orderBy(*order)
    running = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_rn", F.row_number().over(w_in))
    for c in sum_cols:
        d = d.withColumn(f"_in_{c}", F.sum(c).over(running))
    totals = d.groupBy(*part, "_bk").agg(F.count(F.lit(1)).alias("_bn"),
                                         *[F.sum(c).alias(f"_bs_{c}") for c in sum_cols])
    w_b = Window.partitionBy(*part).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_bk",
                            F.coalesce(F.sum("_bn").over(w_b), F.lit(0)).alias("_off"),
                            *[F.coalesce(F.sum(f"_bs_{c}").over(w_b), F.lit(0)).alias(f"_offs_{c}")
                              for c in sum_cols])
    out = d.join(offsets, [*part, "_bk"])
    out = out.withColumn("_pos", F.col("_off") + F.col("_rn") - 1)
    for c in sum_cols:
        out = out.withColumn(f"_cum_{c}", F.col(f"_offs_{c}") + F.col(f"_in_{c}"))
    return out.drop("_bk", "_rn", "_off", *[f"_in_{c}" for c in sum_cols],
                    *[f"_offs_{c}" for c in sum_cols])


def time_positions(df: DataFrame, step: str = "step", tid: str = "txn_id",
                   sum_cols: Sequence[str] = (), block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Number rows in ``(step, txn_id)`` order over the whole table.

    Buckets are ``(step, txn_id // block_rows)`` folded into one ordered
    number, so no bucket holds more than ``block_rows`` rows.
    """
    bucket = F.col(step).cast("long") * F.lit(1 << 40) + F.floor(F.col(tid) / F.lit(block_rows))
    return ordered_positions(df, bucket, [step, tid], sum_cols=sum_cols)


def random_ranks(df: DataFrame, seed: int, key: str = "txn_id", partition: Sequence[str] = (),
                 purpose: str = "rank", buckets: int = 1 << 20) -> DataFrame:
    """Add ``_u`` (a repeatable uniform draw per key) and ``_rank`` (0-based
    place of the row within its ``partition`` group in ``_u`` order).

    Draws depend only on the seed, the key and the purpose, never on the
    partitioning, and ranks within a group are exact.
    """
    d = df.withColumn("_u", uniform(F.col(key), seed, purpose))
    bucket = F.least(F.floor(F.col("_u") * F.lit(buckets)), F.lit(buckets - 1))
    out = ordered_positions(d, bucket, ["_u", key], partition=partition)
    return out.withColumnRenamed("_pos", "_rank")
