"""ledgerhawk: payment-fraud analytics on Spark.

Cleans and profiles transaction tables, derives per-account velocity and
sequence features, detects split payments, trains and applies tree, anomaly
and sequence models, routes each payment to a block, review or allow tier,
tunes thresholds, audits models and reports on stored decisions.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates; the jobs in ``ledgerhawk.plans``
wire them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
