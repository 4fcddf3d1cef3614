"""Classification metrics and threshold selection as aggregates.

Inputs are frames with a ``score`` column and a 0/1 ``label`` column.  A
row is predicted positive at ``score >= t``; a ratio with a zero
denominator is 0.  Sweeps never rescan the data per threshold: each score
is bucketed once against the grid and the bucket counts are turned into
cumulative counts on a table the size of the grid.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions.columns import ratio
from ledgerhawk.operators.ordering import ordered_positions


def default_grid(start: int = 1, stop: int = 98, scale: int = 100) -> list[float]:
    """0.01, 0.02, ..., 0.98 as decimals converted once to doubles."""
    return [float(f"{i / scale:.10g}") for i in range(start, stop + 1)]


def rates(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    """Derived rates from confusion counts."""
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    n = tp + fp + fn + tn
    return {
        "precision": precision,
        "recall": recall,
        "f1": ratio(2 * precision * recall, precision + recall),
        "f2": ratio(5 * precision * recall, 4 * precision + recall),
        "accuracy": ratio(tp + tn, n),
        "specificity": ratio(tn, tn + fp),
        "fpr": ratio(fp, fp + tn),
        "alert_rate": ratio(tp + fp, n),
    }


def fbeta(precision: Column, recall: Column, beta: float) -> Column:
    b2 = float(beta) ** 2
    return ratio((1 + b2) * precision * recall, b2 * precision + recall)


def confusion_counts(df: DataFrame, t: float | Column, score: str = "score", label: str = "label",
                     by: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn, tn at threshold ``t`` (one row, or one per ``by`` group)."""
    thr = t if isinstance(t, Column) else F.lit(float(t))
    pred = F.col(score) >= thr
    y = F.col(label) == 1
    aggs = [F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
            F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    r = rates(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return counts.withColumns(r)


def grid_index(score: Column, grid: Sequence[float]) -> Column:
    """Number of grid values <= score (0 .. len(grid)), grid ascending.

    A uniform grid is indexed arithmetically and corrected against the
    exact grid values, so floating rounding never moves a score across a
    threshold; other grids fall back to counting.
    """
    g = list(grid)
    arr = F.array(*[F.lit(float(x)) for x in g])
    if len(g) >= 2:
        step = (g[-1] - g[0]) / (len(g) - 1)
        uniform = all(abs((g[i] - g[0]) - i * step) < 1e-9 for i in range(len(g)))
    else:
        uniform = False
    if not uniform:
        return F.size(F.filter(arr, lambda x: x <= score))
    guess = F.floor((score - F.lit(g[0])) / F.lit(step)).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(0)), F.lit(len(g)))
    below = F.try_element_at(arr, F.greatest(guess, F.lit(1)))
    above = F.try_element_at(arr, guess + 1)
    idx = F.when((guess > 0) & (score < below), guess - 1).otherwise(guess)
    idx = F.when((guess < len(g)) & (score >= above), idx + 1).otherwise(idx)
    return idx


def threshold_sweep(df: DataFrame, grid: Sequence[float], score: str = "score", label: str = "label",
                    by: Sequence[str] = ()) -> DataFrame:
    """Confusion counts and rates at every grid threshold, one row each.

    Scores are bucketed once; the bucket counts (grid-sized) are summed
    from the top to give, for threshold i, the rows with index >= i + 1.
    """
    g = [float(x) for x in grid]
    spark = df.sparkSession
    idx = grid_index(F.col(score), g)
    y = F.col(label) == 1
    counts = df.where(F.col(score).isNotNull()).groupBy(*by, idx.alias("_idx")).agg(
        F.count_if(y).alias("_p"), F.count_if(~y).alias("_n"))
    grid_df = spark.createDataFrame([(i + 1, v) for i, v in enumerate(g)], "_i int, threshold double")
    totals = counts.groupBy(*by).agg(F.sum("_p").alias("_P"), F.sum("_n").alias("_N"))
    frame = totals.crossJoin(F.broadcast(grid_df))
    cond = F.col("c._idx") >= F.col("f._i")
    for b in by:
        cond = cond & F.col(f"c.{b}").eqNullSafe(F.col(f"f.{b}"))
    joined = frame.alias("f").join(counts.alias("c"), cond, "left")
    at = joined.groupBy(*[F.col(f"f.{b}").alias(b) for b in by], F.col("f._i").alias("_i"),
                        F.col("f.threshold").alias("threshold"), F.col("f._P").alias("_P"),
                        F.col("f._N").alias("_N")).agg(
        F.coalesce(F.sum("c._p"), F.lit(0)).alias("tp"), F.coalesce(F.sum("c._n"), F.lit(0)).alias("fp"))
    full = at.withColumns({"fn": F.col("_P") - F.col("tp"), "tn": F.col("_N") - F.col("fp")})
    return with_rates(full.select(*by, "_i", "threshold",
                                  *[F.col(c).cast("long").alias(c) for c in ("tp", "fp", "fn", "tn")]))


def pick_best(df: DataFrame, metric: str, order: Sequence[Column]) -> DataFrame:
    """The single row with the best ``metric``; ``order`` breaks ties."""
    w = Window.orderBy(F.col(metric).desc(), *order)
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def score_points(df: DataFrame, score: str = "score", label: str = "label",
                 buckets: int = 1 << 16, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score, in descending score order, with the
    counts at that score and the cumulative counts of scores >= it; each
    ``by`` group has rows of its own.

    The distinct-score table is as large as the data's distinct scores, so
    its running sums use ordered buckets instead of a single-task window.
    Scores are expected in [0, 1]; other values fall into the end buckets.
    """
    y = F.col(label) == 1
    pts = df.where(F.col(score).isNotNull()).groupBy(*by, F.col(score).alias("threshold")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg"))
    bucket = F.lit(buckets - 1) - F.least(F.greatest(
        F.floor(F.col("threshold") * F.lit(buckets)), F.lit(0)), F.lit(buckets - 1))
    out = ordered_positions(pts, bucket.cast("long"), [F.col("threshold").desc()], sum_cols=["pos", "neg"],
                            partition=by)
    return out.withColumnRenamed("_cum_pos", "cum_pos").withColumnRenamed("_cum_neg", "cum_neg").drop("_pos")


def roc_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC points (start point at +infinity included) and trapezoid area."""
    pts = score_points(df, score, label)
    tot = pts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    p = pts.crossJoin(F.broadcast(tot)).where((F.col("_P") > 0) & (F.col("_N") > 0))
    tpr = F.col("cum_pos") / F.col("_P")
    fpr = F.col("cum_neg") / F.col("_N")
    area = (F.col("neg") / F.col("_N")) * ((2 * F.col("cum_pos") - F.col("pos")) / F.col("_P")) / 2
    p = p.select("threshold", fpr.alias("fpr"), tpr.alias("tpr"), area.alias("_a"), "_P", "_N")
    auc = p.agg(F.sum("_a").alias("auc"))
    start = tot.where((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return (p.select("threshold", "fpr", "tpr").unionByName(start)
            .crossJoin(F.broadcast(auc)))


def pr_curve(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision-recall points, average precision and trapezoid area."""
    pts = score_points(df, score, label)
    tot = pts.agg(F.sum("pos").alias("_P"))
    p = pts.crossJoin(F.broadcast(tot))
    precision = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    recall = ratio(F.col("cum_pos"), F.col("_P"))
    prev_tp = F.col("cum_pos") - F.col("pos")
    prev_all = prev_tp + F.col("cum_neg") - F.col("neg")
    prev_precision = F.when(prev_all == 0, F.lit(1.0)).otherwise(prev_tp / prev_all)
    prev_recall = ratio(prev_tp, F.col("_P"))
    p = p.select("threshold", precision.alias("precision"), recall.alias("recall"),
                 (ratio(F.col("pos"), F.col("_P")) * precision).alias("_ap"),
                 ((recall - prev_recall) * (precision + prev_precision) / 2).alias("_tr"))
    summary = p.agg(F.coalesce(F.sum("_ap"), F.lit(0.0)).alias("average_precision"),
                    F.coalesce(F.sum("_tr"), F.lit(0.0)).alias("pr_auc_trapezoid"))
    end = df.sparkSession.range(1).select(F.lit(float("inf")).alias("threshold"),
                                          F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return p.select("threshold", "precision", "recall").unionByName(end).crossJoin(F.broadcast(summary))


def score_summary(df: DataFrame, t: float, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """Per ``by`` group: confusion counts and rates at ``t``, ``roc_auc`` (null
    without both classes) and ``average_precision``, from one table of distinct scores."""
    caught = F.col("threshold") >= t
    precision = ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg"))
    sums = score_points(df, score, label, by=by).groupBy(*by).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
        F.coalesce(F.sum(F.when(caught, F.col("pos"))), F.lit(0)).alias("tp"),
        F.coalesce(F.sum(F.when(caught, F.col("neg"))), F.lit(0)).alias("fp"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2)).alias("_area"),
        F.sum(F.col("pos") * precision).alias("_precision"))
    counts = sums.withColumns({"fn": F.col("_P") - F.col("tp"), "tn": F.col("_N") - F.col("fp"),
                               "roc_auc": F.try_divide("_area", F.col("_P").cast("double") * F.col("_N")),
                               "average_precision": ratio(F.col("_precision"), F.col("_P"))})
    return with_rates(counts).drop("_P", "_N", "_area", "_precision")


def roc_auc(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return roc_curve(df, score, label).select("auc").limit(1)


def average_precision(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    return pr_curve(df, score, label).select("average_precision").limit(1)
