"""Column profiles and fitted scalers.

Everything here is one or two aggregates over the table; per-column
statistics are computed in a single pass by unpivoting columns into
``(column, value)`` rows or by one wide aggregate, never one job per
column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhawk.functions.columns import clip, is_finite
from ledgerhawk.operators.quantiles import exact_percentiles


def unpivot(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column",
            value: str = "v") -> DataFrame:
    """Long form: one row per (row, column) with the value as double."""
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])))


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column,
    over finite non-null values only."""
    long = unpivot(df, cols).where(is_finite("v"))
    stats = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_percentiles(long, "v", [0.25, 0.5, 0.75], by=["column"])
    qw = q.groupBy("column").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                                   for p, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    cols_df = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = cols_df.join(stats, "column", "left").join(qw, "column", "left")
    return out.select("column", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min",
                      "p25", "p50", "p75", "max")


def null_profile(df: DataFrame, table: str, warn_share: float = 0.5) -> DataFrame:
    """Null cells per column (NaN counts as null in double columns)."""
    exprs = [F.count(F.lit(1)).alias("_rows")]
    names = []
    for f in df.schema.fields:
        c = F.col(f.name)
        isnull = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        exprs.append(F.count_if(isnull).alias(f"_n_{len(names)}"))
        names.append(f.name)
    agg = df.agg(*exprs)
    long = agg.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"_n_{i}").alias("nulls")) for i, n in enumerate(names)])))
    share = F.when(F.col("_rows") > 0, F.col("nulls") / F.col("_rows")).otherwise(F.lit(0.0))
    return long.select(F.lit(table).alias("table"), "column", F.col("_rows").alias("rows"), "nulls",
                       share.alias("share"), (share > warn_share).cast("int").alias("warn"))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column and whether a null exists.

    Grouping keys are normalised, so all NaNs count once and -0.0 equals
    0.0.  Each column is grouped on its own, so a task only remembers the
    values of one column, not those of all columns side by side.
    """
    def count(name: str) -> DataFrame:
        values = df.select(F.col(f"`{name}`").alias("_v")).groupBy("_v").agg(F.lit(1))
        return values.agg(F.lit(name).alias("column"), F.count("_v").alias("distinct"),
                          F.coalesce(F.max(F.col("_v").isNull().cast("int")), F.lit(0)).alias("has_null"))

    return reduce(DataFrame.unionAll, [count(name) for name in df.columns])


def correlation(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair; null where a column is constant.

    MLlib's ``Correlation`` folds all rows into one Gram matrix with a tree
    aggregate, a single pass whatever the number of pairs.  Rows with a
    null in any column are left out.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = list(cols)
    vec = VectorAssembler(inputCols=cols, outputCol="_vec", handleInvalid="skip").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    matrix = Correlation.corr(vec, "_vec", "pearson").collect()[0][0].toArray()
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = float(matrix[i][j])
            rows.append((a, b, None if r != r else (1.0 if i == j else r)))
    return df.sparkSession.createDataFrame(rows, "a string, b string, r double")


def log_histogram(df: DataFrame, col: str, by: str, bins: int = 100) -> DataFrame:
    """Counts of log10(1 + x) in equal-width bins from 0 to the maximum."""
    v = F.log10(F.lit(1.0) + F.col(col))
    d = df.select(v.alias("_v"), F.col(by))
    mx = d.agg(F.max("_v").alias("_mx"))
    binno = F.when(F.col("_mx") <= 0, F.lit(bins - 1)).otherwise(
        F.least(F.floor(F.col("_v") * bins / F.col("_mx")), F.lit(bins - 1))).cast("int")
    c = d.crossJoin(F.broadcast(mx)).groupBy(binno.alias("bin"), F.col(by), F.col("_mx")).agg(
        F.count(F.lit(1)).alias("count"))
    return c.select("bin", (F.col("bin") * F.col("_mx") / bins).alias("lo"),
                    ((F.col("bin") + 1) * F.col("_mx") / bins).alias("hi"), by, "count")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group."""
    d = df.select(F.col(by), F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    q = exact_percentiles(d, "_v", [0.25, 0.5, 0.75], by=[by])
    qw = q.groupBy(by).agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
                             for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    qw = qw.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = d.join(F.broadcast(qw), by)
    agg = j.groupBy(by, "q1", "median", "q3", "iqr").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("lower"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("upper"),
        F.count_if((F.col("_v") < lo) | (F.col("_v") > hi)).alias("outliers"))
    return agg.select(by, "n", "q1", "median", "q3", "iqr", "lower", "upper", "outliers")


def column_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """One row with ``<col>_p<i>`` for each column and probability."""
    long = unpivot(df, cols)
    q = exact_percentiles(long, "v", probs, by=["column"])
    return q.groupBy().agg(*[F.max(F.when((F.col("column") == c) & (F.col("p") == p), F.col("value")))
                             .alias(f"{c}_p{i}") for c in cols for i, p in enumerate(probs)])


def robust_scale(df: DataFrame, cols: Sequence[str], key: str = "txn_id", suffix: str = "_rs") -> DataFrame:
    """(x - median) / IQR per column; a zero IQR divides by 1."""
    stats = column_percentiles(df, cols, [0.25, 0.5, 0.75])
    j = df.crossJoin(F.broadcast(stats))
    out = []
    for c in cols:
        iqr = F.col(f"{c}_p2") - F.col(f"{c}_p0")
        div = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
        out.append(((F.col(c) - F.col(f"{c}_p1")) / div).alias(f"{c}{suffix}"))
    return j.select(key, *out)


def winsorize(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99,
              key: str = "txn_id") -> DataFrame:
    """Clip each column to its interpolated lo and hi percentiles."""
    stats = column_percentiles(df, cols, [lo, hi])
    j = df.crossJoin(F.broadcast(stats))
    return j.select(key, *[F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(
        clip(F.col(c).cast("double"), F.col(f"{c}_p0"), F.col(f"{c}_p1"))).alias(c) for c in cols])


def fit_standard_scaler(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and population deviation per column (a zero deviation is 1),
    one row in long form: column, mean, scale."""
    agg = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"_m{i}") for i, c in enumerate(cols)],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"_s{i}") for i, c in enumerate(cols)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_m{i}").alias("mean"),
                 F.when((F.col(f"_s{i}") == 0) | F.col(f"_s{i}").isNull(), F.lit(1.0))
                 .otherwise(F.col(f"_s{i}")).alias("scale")) for i, c in enumerate(cols)])))


def apply_standard_scaler(df: DataFrame, stats: DataFrame, cols: Sequence[str],
                          clip_sigma: float | None = 4.0) -> DataFrame:
    """z = (x - mean) / scale with fitted statistics, optionally clipped."""
    wide = stats.groupBy().agg(*[F.max(F.when(F.col("column") == c, F.struct("mean", "scale"))).alias(f"_st{i}")
                                 for i, c in enumerate(cols)])
    j = df.crossJoin(F.broadcast(wide))
    scaled = {}
    for i, c in enumerate(cols):
        z = (F.col(c).cast("double") - F.col(f"_st{i}.mean")) / F.col(f"_st{i}.scale")
        scaled[c] = clip(z, -clip_sigma, clip_sigma) if clip_sigma is not None else z
    return j.withColumns(scaled).drop(*[f"_st{i}" for i in range(len(cols))])
