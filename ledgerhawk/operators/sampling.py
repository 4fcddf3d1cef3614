"""Splits, samples and synthetic minority rows.

Every random choice is a hash of (seed, row key, purpose), and ranks are
exact within a class (``random_ranks``), so class counts are exact and a
rerun on any cluster draws the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerhawk.functions.random import uniform
from ledgerhawk.operators.ordering import ordered_positions, random_ranks, time_positions
from ledgerhawk.session import cut_lineage

MAX_PIVOTS = 4096
CELL_ROWS = 128
TASK_VECTORS = 256
CELL_SHARES = 8


def time_order(df: DataFrame, fraction: float = 1.0) -> DataFrame:
    """Number rows by (step, txn_id) from 0 and keep the first floor(n f)."""
    pos = time_positions(df).withColumnRenamed("_pos", "position")
    if fraction >= 1.0:
        return pos
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    return pos.crossJoin(F.broadcast(n)).where(
        F.col("position") < F.floor(F.col("_n") * F.lit(float(fraction)))).drop("_n")


def chronological_split(df: DataFrame, cuts: Sequence[float] = (0.70, 0.85), fraction: float = 1.0) -> DataFrame:
    """Train / validation / test by time position, cut at floor(cut x n)."""
    kept = time_order(df, fraction)
    n = kept.agg(F.count(F.lit(1)).alias("_n"))
    a, b = cuts
    split = (F.when(F.col("position") < F.floor(F.col("_n") * F.lit(float(a))), F.lit("train"))
             .when(F.col("position") < F.floor(F.col("_n") * F.lit(float(b))), F.lit("validation"))
             .otherwise(F.lit("test")))
    return kept.crossJoin(F.broadcast(n)).withColumn("split", split).drop("_n")


def stratified_split(df: DataFrame, label: str = "isfraud", fractions: Sequence[float] = (0.70, 0.15, 0.15),
                     seed: int = 42) -> DataFrame:
    """Within each class of size c: round(f1 c) train, round(f2 c) validation, rest test."""
    r = random_ranks(df, seed, partition=[label], purpose="split")
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_c"))
    n_train = F.round(F.col("_c") * F.lit(float(fractions[0])))
    n_val = F.round(F.col("_c") * F.lit(float(fractions[1])))
    split = (F.when(F.col("_rank") < n_train, F.lit("train"))
             .when(F.col("_rank") < n_train + n_val, F.lit("validation")).otherwise(F.lit("test")))
    return r.join(F.broadcast(sizes), label).withColumn("split", split).drop("_c", "_u", "_rank")


def stratified_folds(df: DataFrame, label: str = "isfraud", k: int = 3, seed: int = 42) -> DataFrame:
    """Fold = within-class random rank mod k, so fold sizes differ by at most one."""
    r = random_ranks(df, seed, partition=[label], purpose="fold")
    return r.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_u", "_rank")


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """Exact-size sample without replacement; draw_order is the shuffled order."""
    r = random_ranks(df, seed, purpose="sample")
    return r.where(F.col("_rank") < n).withColumn("draw_order", F.col("_rank") + 1).drop("_u", "_rank")


def downsample_majority(df: DataFrame, label: str = "isfraud", prevalence: float | None = 0.10,
                        cap: int | None = None, seed: int = 42) -> DataFrame:
    """All positive rows plus a random share of negative rows."""
    counts = df.agg(F.count_if(F.col(label) == 1).alias("_F"), F.count_if(F.col(label) == 0).alias("_L"))
    if cap is not None:
        keep = F.least(F.col("_L"), F.greatest(F.lit(cap) - F.col("_F"), F.lit(0)))
    else:
        p = float(prevalence)
        keep = F.least(F.col("_L"), F.floor(F.col("_F") * F.lit((1 - p) / p)))
    neg = random_ranks(df.where(F.col(label) == 0), seed, purpose="downsample")
    neg = neg.crossJoin(F.broadcast(counts)).where(F.col("_rank") < keep).drop("_u", "_rank", "_F", "_L")
    return df.where(F.col(label) == 1).unionByName(neg)


def compose_batch(df: DataFrame, counts: Mapping[int, int], label: str = "isfraud", seed: int = 42) -> DataFrame:
    """A set number of random rows per class, stacked."""
    spark = df.sparkSession
    want = spark.createDataFrame([(int(k), int(v)) for k, v in counts.items()], f"{label} int, _want long")
    r = random_ranks(df.join(F.broadcast(want), label, "left_semi"), seed, partition=[label], purpose="batch")
    return r.join(F.broadcast(want), label).where(F.col("_rank") < F.col("_want")).drop("_u", "_rank", "_want")


def class_weights(df: DataFrame, label: str = "isfraud") -> DataFrame:
    """Balanced weights n / (2 count) per class and negatives over positives."""
    c = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    tot = c.agg(F.sum("count").alias("_n"), F.sum(F.when(F.col(label) == 0, F.col("count"))).alias("_n0"),
                F.sum(F.when(F.col(label) == 1, F.col("count"))).alias("_n1"))
    return c.crossJoin(F.broadcast(tot)).select(
        label, "count", (F.col("_n") / (2 * F.col("count"))).alias("balanced_weight"),
        F.when(F.coalesce(F.col("_n1"), F.lit(0)) > 0, F.coalesce(F.col("_n0"), F.lit(0)) / F.col("_n1"))
        .alias("scale_pos_weight"))


# Exact k nearest neighbours ------------------------------------------

def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(np.square(a[:, None] - b) for a, b in zip(x.T, y.T)))


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch["_x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _into_cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add each vector's closest pivot and the distance to it."""
    for batch in batches:
        for part in (batch.slice(i, CELL_ROWS) for i in range(0, batch.num_rows, CELL_ROWS)):
            away = _distances(_vectors(part), pivots)
            yield pa.record_batch([*part.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                                  names=["_x", "_ids", "_cell", "_away"])


def _cells_in_reach(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, closest: np.ndarray,
                    radius: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The cells that may hold neighbours of each vector, and how far from the pivot they may lie.

    A member lies no farther from a vector than the way over the pivot, so the
    shortest such ways bound the distance of the last neighbour. A cell is left
    out if all of it, or the plane between its pivot and the vector's own, lies
    beyond that.
    """
    for batch in batches:
        for part in (batch.slice(i, CELL_ROWS) for i in range(0, batch.num_rows, CELL_ROWS)):
            away = _distances(_vectors(part), pivots)
            ways = (away[:, :, None] + closest).reshape(len(away), -1)
            last = closest.shape[1] - 1
            reach = np.partition(ways, last, axis=1)[:, last] * (1 + 1e-9) + 1e-9
            apart = _distances(pivots[away.argmin(axis=1)], pivots)
            crossed = np.square(away) - np.square(away.min(axis=1))[:, None] <= 2 * reach[:, None] * apart + 1e-9
            row, cell = np.nonzero(crossed & (away - radius <= reach[:, None]))
            yield pa.record_batch([part["_x"].take(pa.array(row)), pa.array(cell), pa.array(away[row, cell] - reach[row]),
                                   pa.array(away[row, cell] + reach[row])], names=["_x", "_cell", "_from", "_to"])


def neighbour_candidates(members: DataFrame, n: int) -> DataFrame:
    """Pairs of a vector ``_x`` and the ids ``_ids`` at a vector ``_y`` that hold the ``n`` nearest ids of every vector.

    ``members`` has distinct vectors ``_x`` with their ``_ids``. They are filed
    under the closest of about 4 sqrt(rows) pivots. A vector is only compared with
    cells, and rings within them, that the triangle inequality can't rule out.

    Vectors are few bytes but much work, so tasks are cut by their number, and
    the vectors that look into one cell are dealt to ``CELL_SHARES`` tasks.
    """
    rows = members.count()
    tasks = max(members.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_VECTORS))
    members = members.repartition(tasks, "_x")
    count = min(MAX_PIVOTS, 4 * math.ceil(math.sqrt(rows)))
    pivots = np.array([r["_x"] for r in members.select("_x").orderBy(F.xxhash64("_x"), "_x").limit(count).collect()])
    ids = members.schema["_ids"].dataType.simpleString()
    filed = cut_lineage(members.mapInArrow(lambda it: _into_cells(it, pivots),
                                           f"_x array<double>, _ids {ids}, _cell long, _away double"))
    radius, closest = np.full(len(pivots), -np.inf), np.full((len(pivots), n), np.inf)
    for r in filed.groupBy("_cell").agg(F.max("_away").alias("radius")).collect():  # a row for each pivot
        radius[r["_cell"]] = r["radius"]
    inner = filed.select("_cell", "_away", F.row_number().over(Window.partitionBy("_cell").orderBy("_away")).alias("_n"))
    for r in inner.where(F.col("_n") <= n).collect():  # n rows for each pivot
        closest[r["_cell"], r["_n"] - 1] = r["_away"]
    probes = members.select("_x").mapInArrow(lambda it: _cells_in_reach(it, pivots, closest, radius),
                                             "_x array<double>, _cell long, _from double, _to double")
    probes = probes.withColumn("_share", F.pmod(F.xxhash64("_x"), F.lit(CELL_SHARES)).cast("int")).repartition(
        tasks, "_cell", "_share")
    shared = filed.withColumnRenamed("_x", "_y").withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(CELL_SHARES - 1))))
    return probes.join(shared.hint("shuffle_hash"), ["_cell", "_share"]).where(  # a broadcast would undo the dealing
        F.col("_away").between(F.col("_from"), F.col("_to"))).select("_x", "_y", "_ids")


def nearest_neighbours(points: DataFrame, k: int = 5, key: str = "txn_id", vec: str = "features") -> DataFrame:
    """The exact ``k`` nearest other points of every point (Euclidean,
    ties by key): columns key, ``nbr``, ``dist``, ``nbr_rank`` (1..k).

    Equal vectors are searched once, and only their ``k + 1`` smallest keys can
    be neighbours, so many copies of a point never meet each other in pairs.
    """
    points = cut_lineage(points.select(F.col(key).alias("_id"), F.col(vec).alias("_x")))
    id_type = points.schema["_id"].dataType.simpleString()
    if points.isEmpty():
        return points.sparkSession.createDataFrame([], f"{key} {id_type}, nbr {id_type}, dist double, nbr_rank int")
    first = F.row_number().over(Window.partitionBy("_x").orderBy("_id"))
    members = cut_lineage(points.withColumn("_n", first).where(F.col("_n") <= k + 1)
                          .groupBy("_x").agg(F.collect_list("_id").alias("_ids")))
    dist = F.sqrt(F.aggregate(F.zip_with("_x", "_y", lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))
    near = neighbour_candidates(members, k + 1).select("_x", dist.alias("dist"), F.explode("_ids").alias("nbr"))
    place = F.row_number().over(Window.partitionBy("_x").orderBy("dist", "nbr"))
    near = (near.withColumn("_n", place).where(F.col("_n") <= k + 1)
            .groupBy("_x").agg(F.sort_array(F.collect_list(F.struct("dist", "nbr"))).alias("_near")))
    others = F.slice(F.filter("_near", lambda n: n["nbr"] != F.col("_id")), 1, k)
    return points.join(near, "_x").select("_id", F.posexplode(others).alias("_at", "_other")).select(
        F.col("_id").alias(key), "_other.nbr", "_other.dist", (F.col("_at") + 1).alias("nbr_rank"))


def smote(train: DataFrame, features: Sequence[str], label: str = "isfraud", ratio: float = 0.1, k: int = 5,
          seed: int = 42, key: str = "txn_id") -> DataFrame:
    """Synthetic minority rows x + u (y - x) between a minority row x and
    one of its k nearest minority neighbours y, enough to bring the
    minority to ``ratio`` of the majority: m = ceil(max(0, ratio L - F)).

    Parents are taken round-robin in a seeded random order and each new
    row draws its neighbour and u from its own id, so the output is
    repeatable and spread over all minority rows.
    """
    spark = train.sparkSession
    vec = F.array(*[F.col(c).cast("double") for c in features])
    pos = cut_lineage(train.where(F.col(label) == 1).select(key, vec.alias("features")))
    counts = train.agg(F.count_if(F.col(label) == 1).alias("_F"), F.count_if(F.col(label) == 0).alias("_L")).collect()[0]
    n_min, n_maj = counts["_F"], counts["_L"]
    m = int(math.ceil(max(0.0, ratio * n_maj - n_min)))
    schema = f"syn_id long, parent_txn_id long, neighbour_txn_id long, u double, features array<double>, {label} int"
    if m == 0 or n_min < 2:
        return spark.createDataFrame([], schema)
    knn = nearest_neighbours(pos, k=k, key=key)
    kk = min(k, n_min - 1)
    parents = random_ranks(pos, seed, key=key, purpose="smote-parent").select(key, "_rank", "features")
    syn = spark.range(1, m + 1).withColumnRenamed("id", "syn_id").select(
        "syn_id", F.pmod(F.col("syn_id") - 1, F.lit(n_min)).alias("_rank"),
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("smote-nbr"), F.col("syn_id")), F.lit(kk)) + 1).cast("int").alias("nbr_rank"),
        uniform(F.col("syn_id"), seed, "smote-u").alias("u"))
    j = syn.join(parents, "_rank").join(knn, [key, "nbr_rank"])
    nbr_vec = pos.select(F.col(key).alias("nbr"), F.col("features").alias("_y"))
    j = j.join(nbr_vec, "nbr")
    new = F.zip_with("features", "_y", lambda x, y: x + F.col("u") * (y - x))
    return j.select("syn_id", F.col(key).alias("parent_txn_id"), F.col("nbr").alias("neighbour_txn_id"), "u",
                    new.alias("features"), F.lit(1).alias(label))
