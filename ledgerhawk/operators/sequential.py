"""Skew-safe ordered scans per account.

Velocity, rolling and split-payment features need, for every row, totals
over the account's earlier rows and the account's few previous rows in
``(step, txn_id)`` order.  A window over the account gives both, but one
sender can hold a large share of all rows, and its window would be one task.
So only the accounts with more than ``block_rows`` rows are cut into
*segments* ``(account, step, txn_id // block_rows)``:

* every segment holds at most ``block_rows`` rows (ids are unique), and a
  hot account is spread over many segments and tasks;
* segments of one account are contiguous, ordered ranges of its
  ``(step, txn_id)`` order;
* totals of earlier segments come from a per-segment table of the hot
  accounts, prefix-summed per account and joined back;
* the previous ``n`` rows of the first rows of a segment come from the last
  ``n`` rows of the ``n`` preceding segments (a halo), kept as a short
  array on the segment table.

Every other account is one segment.  All rows are shuffled once, by segment.
The list of hot accounts is broadcast: it has at most one entry for each
``block_rows`` rows of input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them if shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def _segment_offsets(hot_rows: DataFrame, key: str, tid: str, sum_cols: Sequence[str], trail_n: int,
                     rec: Column) -> DataFrame:
    """Per segment of a hot account: rows and sums before it, and the last ``trail_n`` rows before it."""
    seg = [key, "_seg_step", "_seg_blk"]
    last = F.row_number().over(Window.partitionBy(*seg).orderBy(F.desc(tid))) <= trail_n
    segs = hot_rows.withColumn("_last", last).groupBy(*seg).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sum_cols],
        F.sort_array(F.collect_list(F.when(F.col("_last"), rec))).alias("_tail"))
    ordered = Window.partitionBy(key).orderBy("_seg_step", "_seg_blk")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    tails = F.flatten(F.collect_list("_tail").over(ordered.rowsBetween(-max(trail_n, 1), -1)))
    return segs.select(*seg, F.sum("_n").over(before).alias("_off_n"),
                       *[F.sum(f"_s_{c}").over(before).alias(f"_off_{c}") for c in sum_cols],
                       last_n(tails, trail_n).alias("_halo"))


def account_scan(df: DataFrame, key: str = "nameorig", step: str = "step", tid: str = "txn_id",
                 sum_cols: Sequence[str] = (), trail_n: int = 0, trail_cols: Sequence[str] = (),
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add per-account running totals and trailing rows.

    Adds ``_n`` (rows of the account up to and including this one),
    ``_sum_<c>`` for each ``sum_cols`` (running sums, current row
    included) and, when ``trail_n > 0``, ``_trail``: an array of up to
    ``trail_n`` structs of ``trail_cols`` for the account's previous rows,
    oldest first.  Rows are ordered by ``(step, txn_id)``; ``txn_id`` must
    be unique.  Rows without an account form one that is never cut.
    """
    hot = (df.groupBy(key).agg(F.count(tid).alias("_rows")).where(F.col("_rows") > block_rows)
           .select(F.col(key).alias("_hot")))
    cut = F.col("_hot").isNotNull()
    d = df.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left").withColumns({
        "_seg_step": F.when(cut, F.coalesce(F.col(step), F.lit(-1))).otherwise(-1),
        "_seg_blk": F.when(cut, F.floor(F.col(tid) / F.lit(block_rows))).otherwise(-1)})
    rec = F.struct(F.col(step).alias("_step"), F.col(tid).alias("_tid"), *[F.col(c) for c in trail_cols])
    offsets = _segment_offsets(d.where(cut), key, tid, sum_cols, trail_n, rec)

    seg = [key, "_seg_step", "_seg_blk"]
    ordered = Window.partitionBy(*seg).orderBy(step, tid)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = {"_n": F.count(F.lit(1)).over(running)} | {f"_sum_{c}": F.sum(c).over(running) for c in sum_cols}
    if trail_n > 0:
        scanned["_trail"] = F.collect_list(rec).over(ordered.rowsBetween(-trail_n, -1))
    out = d.withColumns(scanned).join(offsets, seg, "left")

    totals = {"_n": F.col("_n") + F.coalesce("_off_n", F.lit(0))}
    for c in sum_cols:
        totals[f"_sum_{c}"] = F.coalesce(F.col(f"_off_{c}") + F.col(f"_sum_{c}"), f"_sum_{c}", f"_off_{c}")
    if trail_n > 0:
        totals["_trail"] = F.when(F.col("_halo").isNull(), F.col("_trail")).otherwise(
            last_n(F.concat("_halo", "_trail"), trail_n))
    return out.withColumns(totals).select(*df.columns, *totals)
