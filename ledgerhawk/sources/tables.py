"""Declared schemas and readers for the fraud tables.

Every table is read with an explicit schema: nothing is inferred, so a file
with a drifted layout fails loudly instead of silently changing types.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("nameOrig", T.StringType()),
    T.StructField("oldbalanceOrg", T.DoubleType()),
    T.StructField("newbalanceOrig", T.DoubleType()),
    T.StructField("nameDest", T.StringType()),
    T.StructField("oldbalanceDest", T.DoubleType()),
    T.StructField("newbalanceDest", T.DoubleType()),
    T.StructField("isFraud", T.IntegerType()),
    T.StructField("isFlaggedFraud", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
])

CARD_SCHEMA = T.StructType(
    [T.StructField("card_txn_id", T.LongType()), T.StructField("Time", T.DoubleType())]
    + [T.StructField(f"V{i}", T.DoubleType()) for i in range(1, 29)]
    + [T.StructField("Amount", T.DoubleType()), T.StructField("Class", T.IntegerType())]
)

UPLOAD_TEXT_COLUMNS = ["step", "type", "amount", "nameOrig", "oldbalanceOrg", "newbalanceOrig",
                       "nameDest", "oldbalanceDest", "newbalanceDest", "isFraud"]

UPLOAD_ROWS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("batch_id", T.StringType()),
     T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in UPLOAD_TEXT_COLUMNS]
)

FEATURE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.IntegerType()),
])

HOLDOUT_SCORES_SCHEMA = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("gb_prob", T.DoubleType()),
    T.StructField("rf_prob", T.DoubleType()),
    T.StructField("ae_error", T.DoubleType()),
    T.StructField("seq_score", T.DoubleType()),
    T.StructField("iso_score", T.DoubleType()),
])

UPLOAD_SESSIONS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("filename", T.StringType()),
    T.StructField("dataset_type", T.StringType()),
    T.StructField("errors", T.LongType()),
])

DETECTION_RESULTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("transaction_index", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("decision", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("ae_score", T.DoubleType()),
    T.StructField("seq_score", T.DoubleType()),
    T.StructField("explanation", T.StringType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "card_txns": CARD_SCHEMA,
    "upload_rows": UPLOAD_ROWS_SCHEMA,
    "feature_requests": FEATURE_REQUESTS_SCHEMA,
    "holdout_scores": HOLDOUT_SCORES_SCHEMA,
    "upload_sessions": UPLOAD_SESSIONS_SCHEMA,
    "detection_results": DETECTION_RESULTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
