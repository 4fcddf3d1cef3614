"""Prepare a text corpus for training: filter, clean, de-duplicate, decontaminate and pack.

``run`` applies the stages to the ``documents`` table. Each stage's result is
written as Parquet and read again as the next one's input, so a lost executor
never repeats earlier stages. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.llm import decontaminate, line_dedup, packing, quality_model, simhash
from ledgerhawk.llm.queries import SIMHASH_RADIUS, SIMHASH_SHINGLE, TOKENIZER_FILE, table, trusted_ids
from ledgerhawk.session import work_dir


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null and empty texts stay."""
    return quality_model.keep_good(docs, trusted_ids(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that many documents share; all documents stay, with their new length. A null text becomes empty."""
    cleaned = line_dedup.drop_shared_lines(docs).select(docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Texts without words are near copies of each other. A missing id counts as
    the smallest. Rows that repeat an id with another text are documents of
    their own; of rows that repeat id and text one stays.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    groups = simhash.near_duplicate_groups(docs.select(row.alias("row"), "text"), SIMHASH_SHINGLE, SIMHASH_RADIUS, "row")
    first = groups.where("row = component_id").select(F.col("row").alias("first")).distinct()
    return (docs.withColumn("row", row).join(first, F.col("row") == F.col("first"), "left_semi")
            .dropDuplicates(["row"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one. Null and empty texts stay."""
    return docs.where(F.size(decontaminate.leaks(F.col("text"), table(spark, sf_dir, "benchmark"))) == 0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [
    ("quality classifier", keep_fluent),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; stage results lie in a new folder beside the cluster's checkpoints."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
