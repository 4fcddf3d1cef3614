"""Exact, linearly interpolated percentiles at every size.

One plan serves small and large data. Rows are counted per distinct value, so
ties shrink to one row before anything is ordered. The distinct values are
dealt into ordered ranges of even size; the counts of earlier ranges, a small
table, turn a running total inside each range into the rank in the whole
group. No task sees more than its own range, and a small group beside a huge
one gets its own ranks.

The result is the value at position (n - 1) p of the sorted values,
interpolated linearly between neighbours, as DuckDB's ``quantile_cont``.
Groups (``by``) must be few (labels, types, column names).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.session import cut_lineage


def exact_percentiles(df: DataFrame, col: str | Column, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated percentiles of ``col`` per group.

    Null and NaN values are ignored.  Returns ``by`` columns, ``p`` and
    ``value``; a group without values is absent.
    """
    keys = [f"_by{i}" for i in range(len(by))]
    v = F.col(col) if isinstance(col, str) else col
    values = df.select(*[F.col(b).alias(k) for b, k in zip(by, keys)], v.cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v"))
    # The range number is fixed by writing it down: ranges are drawn from samples.
    counted = cut_lineage(values.groupBy(*keys, "_v").agg(F.count("*").alias("_n"))
                          .repartitionByRange(*keys, "_v").withColumn("_range", F.spark_partition_id()))
    sums = counted.groupBy(*keys, "_range").agg(F.sum("_n").alias("_sum"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sums.select(*[F.col(k).alias(f"{k}_r") for k in keys], F.col("_range").alias("_r"),
                         F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
                         F.sum("_sum").over(group).alias("_total"))
    same = F.col("_range") == F.col("_r")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"{k}_r"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_range", *keys).orderBy("_v"))
    ranked = counted.join(F.broadcast(ranges), same).withColumn("_upto", upto)

    def holds(place: Column) -> Column:
        return (place >= F.col("_upto") - F.col("_n")) & (place < F.col("_upto"))

    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p"), ((F.col("_total") - 1) * float(p)).alias("place")) for p in probs])
    hits = ranked.select(*keys, "_v", "_n", "_upto", F.inline(F.filter(
        wanted, lambda w: holds(F.floor(w["place"])) | holds(F.ceil(w["place"])))))
    picked = hits.groupBy(*keys, "p", "place").agg(
        F.max(F.when(holds(F.floor("place")), F.col("_v"))).alias("_lo"),
        F.max(F.when(holds(F.ceil("place")), F.col("_v"))).alias("_hi"))
    value = F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(
        F.col("_lo") + (F.col("place") - F.floor("place")) * (F.col("_hi") - F.col("_lo")))
    return picked.select(*[F.col(k).alias(b) for b, k in zip(by, keys)], "p", value.alias("value"))


def percentile_value(df: DataFrame, col: str | Column, p: float) -> float | None:
    """One exact percentile as a Python number (a small, collected result)."""
    rows = exact_percentiles(df, col, [p]).collect()
    return rows[0]["value"] if rows else None


def percentile_map(df: DataFrame, col: str | Column, probs: Sequence[float], by: Sequence[str] = ()) -> dict:
    """Percentiles as {(group..., p): value} for building literal expressions."""
    return {(*[r[b] for b in by], r["p"]): r["value"] for r in exact_percentiles(df, col, probs, by=by).collect()}
