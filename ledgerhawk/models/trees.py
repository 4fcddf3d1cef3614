"""Boosted trees and random forests with MLlib.

Class imbalance is handled with a weight column (positive weight
negatives / positives for boosting, balanced weights for the forest), the
weights come from one aggregate.  Models are trained at full size; quick
presets serve jobs that refit many times only to compare results.

Boosting runs thousands of short stages, and every partition of a forest's
stage sends statistics of all open nodes.  So training rows are packed into
few partitions first, see ``packed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhawk.session import at_once

PRESETS = {
    "gbt_full": dict(maxIter=300, maxDepth=6, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
    "gbt_quick": dict(maxIter=15, maxDepth=4, stepSize=0.2, subsamplingRate=0.8, featureSubsetStrategy="0.8"),
    "rf_full": dict(numTrees=300, maxDepth=12, minInstancesPerNode=5),
    "rf_quick": dict(numTrees=20, maxDepth=8, minInstancesPerNode=5),
}

PACKED_ROWS = 1 << 18


def packed(train: DataFrame, rows: int = PACKED_ROWS) -> DataFrame:
    """The same rows in one partition per core, or more where these would hold over ``rows`` rows.

    With one partition per core every stage waits for the largest, so rows are
    dealt out evenly. With more of them the cores even that out, and no row moves.
    """
    cores, wanted = train.sparkSession.sparkContext.defaultParallelism, -(-train.count() // rows)
    return train.repartition(cores) if wanted <= cores else train.coalesce(wanted)


def with_class_weights(df: DataFrame, label: str = "isfraud", mode: str = "balanced") -> DataFrame:
    """Attach ``_w``: balanced n / (2 count), or negatives / positives on
    positive rows ("scale_pos")."""
    c = df.agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(label) == 1).alias("_p"))
    d = df.crossJoin(F.broadcast(c))
    pos = F.col(label) == 1
    if mode == "balanced":
        w = F.when(pos, F.col("_n") / (2 * F.greatest(F.col("_p"), F.lit(1)))).otherwise(
            F.col("_n") / (2 * F.greatest(F.col("_n") - F.col("_p"), F.lit(1))))
    else:
        w = F.when(pos, (F.col("_n") - F.col("_p")) / F.greatest(F.col("_p"), F.lit(1))).otherwise(F.lit(1.0))
    return d.withColumn("_w", w.cast("double")).drop("_n", "_p")


def tree_pipeline(features: Sequence[str], kind: str = "gbt", preset: str | None = None, seed: int = 42,
                  label: str = "isfraud", weight: str | None = "_w") -> Pipeline:
    params = dict(PRESETS[preset or f"{kind}_full"])
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="keep")
    common = dict(featuresCol="_features", labelCol=label, seed=seed, maxBins=64)
    if weight:
        common["weightCol"] = weight
    # Each row remembers its node in every tree of a forest, so that no level walks the trees from the root again.
    est = (GBTClassifier(**common, **params) if kind == "gbt"
           else RandomForestClassifier(**common, cacheNodeIds=True, **params))
    return Pipeline(stages=[assembler, est])


def fit_trees(train: DataFrame, features: Sequence[str], kind: str = "gbt", preset: str | None = None,
              seed: int = 42, label: str = "isfraud") -> PipelineModel:
    mode = "scale_pos" if kind == "gbt" else "balanced"
    rows = packed(train.select(*features, F.col(label).cast("double").alias(label)))
    data = with_class_weights(rows, label, mode)
    return tree_pipeline(features, kind, preset, seed, label).fit(data)


def fit_pair(train: DataFrame, features: Sequence[str], size: str = "full") -> tuple[PipelineModel, PipelineModel]:
    """Boosted trees and a forest on the same rows, fitted at the same time: boosting leaves cores idle between its short stages."""
    def fit(kind: str) -> PipelineModel:
        return fit_trees(train, features, kind, f"{kind}_{size}")

    boosted, forest = at_once(train.sparkSession, lambda: fit("gbt"), lambda: fit("rf"))
    return boosted, forest


def score(model: PipelineModel, df: DataFrame, out: str = "score") -> DataFrame:
    """Append the positive-class probability as ``out``."""
    scored = model.transform(df)
    return scored.withColumn(out, vector_to_array("probability")[1]).drop(
        "_features", "rawPrediction", "probability", "prediction")


def importances(model: PipelineModel, features: Sequence[str]) -> list[tuple[str, float]]:
    imp = model.stages[-1].featureImportances.toArray()
    return sorted(zip(features, [float(x) for x in imp]), key=lambda t: -t[1])
