"""How far features have moved from the training data, day by day, without labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.operators import sampling as sp
from ledgerhawk.operators.features import FEATURES
from ledgerhawk.plans import payments as pay
from ledgerhawk.session import cut_lineage, work_dir

TRAIN = -1
RANGE_ROWS = 1 << 20


def distribution_distance(values: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Each day's ``n``, means and largest gap ``ks`` between its and the training distribution.

    ``values`` has ``feature``, ``day`` (TRAIN for training rows) and ``value``.
    Equal values are counted first. The distinct ones are dealt into ordered
    ranges, and what lies in earlier ranges, a small table, is added to running
    totals inside each. There is a range for every ``range_rows`` values, so that
    tasks don't grow with the table. The gap can only be largest at, or just
    below, a value of the day.
    """
    ranges = -(-values.count() // range_rows) or 1
    counted = cut_lineage(values.groupBy("feature", "day", "value").agg(F.count("*").alias("n"))
                          .repartitionByRange(ranges, "feature", "value").withColumn("range", F.spark_partition_id()))
    train_n = F.when(F.col("day") == TRAIN, F.col("n")).otherwise(0)
    earlier = [Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
               for keys in (["feature"], ["feature", "day"])]
    train_before = counted.groupBy("feature", "range").agg(F.sum(train_n).alias("s")).select(
        "feature", "range", F.coalesce(F.sum("s").over(earlier[0]), F.lit(0)).alias("train_before"))
    day_before = counted.groupBy("feature", "day", "range").agg(F.sum("n").alias("s")).select(
        "feature", "day", "range", F.coalesce(F.sum("s").over(earlier[1]), F.lit(0)).alias("day_before"))
    totals = counted.groupBy("feature", "day").agg(F.sum("n").alias("total"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"))
    train = totals.where(F.col("day") == TRAIN).select("feature", F.col("total").alias("train_total"), F.col("mean").alias("train_mean"))

    inside = Window.partitionBy("range", "feature")
    upto = F.sum(train_n).over(inside.orderBy("value"))
    places = counted.repartition(ranges, "range", "feature").withColumns({
        "train_upto": upto, "train_here": F.sum(train_n).over(Window.partitionBy("range", "feature", "value")),
        "day_upto": F.sum("n").over(Window.partitionBy("range", "feature", "day").orderBy("value"))})
    rows = (places.where(F.col("day") != TRAIN).join(F.broadcast(train_before), ["feature", "range"])
            .join(F.broadcast(day_before), ["feature", "day", "range"])
            .join(F.broadcast(totals), ["feature", "day"]).join(F.broadcast(train), "feature"))
    train_at, day_at = F.col("train_before") + F.col("train_upto"), F.col("day_before") + F.col("day_upto")

    def gap(train_count, day_count):
        return F.abs(train_count / F.col("train_total") - day_count / F.col("total"))

    return rows.groupBy("day", "feature").agg(
        F.first("total").alias("n"), F.first("train_mean").alias("train_mean"), F.first("mean").alias("day_mean"),
        F.max(F.greatest(gap(train_at, day_at), gap(train_at - F.col("train_here"), day_at - F.col("n")))).alias("ks"))


def feature_drift(spark: SparkSession, data_dir: str, digits: int = 4) -> DataFrame:
    """Distance of each day's payment features from the training split, for all days after it.

    The features are written once and read back column by column, so that a
    task counts the values of one feature, not of all.
    """
    feats = pay.build_payment_features(spark, data_dir)
    split = sp.chronological_split(feats.select("txn_id", "step")).select("txn_id", "split")
    day = F.when(F.col("split") == "train", TRAIN).otherwise(F.floor(F.col("step") / 24)).cast("int")
    path = work_dir(spark, "daily-features")
    feats.join(split, "txn_id").select(day.alias("day"), *[
        F.round(F.col(c).cast("double"), digits).alias(c) for c in FEATURES]).write.parquet(path)
    daily = spark.read.parquet(path)
    return distribution_distance(reduce(DataFrame.unionAll, [
        daily.select("day", F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURES]))
