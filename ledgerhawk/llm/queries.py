"""The text operators applied to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhawk.llm import (decontaminate, exact_copies, language_id, line_dedup, packing, pii, quality_model, quality_rules,
                            secrets, simhash, warc)
from ledgerhawk.llm.text import span_list
from ledgerhawk.session import work_dir

SIMHASH_SHINGLE = 3
SIMHASH_RADIUS = 2
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def _kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    base = ["email", "ip", "card", "phone"]
    spans = F.col("spans")
    return pii.find_personal_data(table(spark, data_dir, "documents")).select(
        "doc_id", *[pii.count_kind(spans, kind).alias(f"n_{kind}") for kind in base],
        F.sha2(span_list(_kinds(spans, base)), 256).alias("base_sha256"), span_list(spans).alias("spans"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), SIMHASH_SHINGLE, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, likeness to trusted text and verdict of each document."""
    return quality_rules.judge(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to web archives and read back record by record."""
    folder = work_dir(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def shared_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document had and lost, and a digest of what stays."""
    return line_dedup.drop_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", F.col("_n_lines").alias("n_lines"), F.col("_n_dropped").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, by a model that never saw the held-out third."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.train(docs.where("not held_out"))
    return docs.select("doc_id", "held_out", language_id.identify(F.col("text"), model, docs).alias("p")).select(
        "doc_id", "held_out", "p.*")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    base = ["assign", "access", "hex"]
    spans = F.col("spans")
    return secrets.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *[F.size(_kinds(spans, [kind])).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(span_list(_kinds(spans, base)), 256).alias("base_sha256"), span_list(spans).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences, with a checksum of each piece."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.pack_documents(table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexities, their limits and the verdict for each document."""
    return quality_model.judge(table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)).select(
        F.col("id").alias("doc_id"), "lang", *[c for name in quality_model.SCORES for c in (name, f"{name}_limit")], "kept")


def exact_copies_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for each one, and the size of their group of exact copies."""
    return exact_copies.find_copies(table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
