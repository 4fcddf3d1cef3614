"""Decision counts by day, and over the last 24 hours, kept current as stored decisions arrive.

The decision history is read as a file stream and counted per UTC date and
label by a streaming aggregate, whose state lives in the checkpoint.  Each
micro-batch replaces the small result table with the complete counts, so a
replayed batch rewrites the same table and a restart counts nothing twice.
The state holds one entry per (date, label), or per hour: it grows with the
calendar, not with the data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerhawk.operators import history as hs
from ledgerhawk.sources.tables import DETECTION_RESULTS_SCHEMA, table_path
from ledgerhawk.streaming.layout import StreamLayout, stream_source, stream_layout

# What the stream must end with: rows per UTC date and label, all rows
# (retried duplicates included) counted once.
DECISION_COUNT_STREAM_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER) AS date,
       decision, count(*) AS n
FROM detection_results
GROUP BY 1, 2
"""

# Rows and blocked rows of the 24 hours before each full UTC hour.
TRAILING_DAY_STREAM_SQL = """
SELECT make_timestamptz((epoch_us("timestamp") // 3600000000 + i) * 3600000000) AS window_end,
       count(*) AS total, count(*) FILTER (decision IN ('BLOCK', 'BLOCK_NOVEL')) AS blocked
FROM detection_results, range(1, 25) t(i)
GROUP BY 1
"""


def read_decision_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(DETECTION_RESULTS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


class ReplaceCounts:
    """``foreachBatch`` step: write the complete counts, as ``report`` puts them, over the old table."""

    def __init__(self, layout: StreamLayout, report: Callable[[DataFrame], DataFrame]):
        self.layout = layout
        self.report = report

    def __call__(self, counts: DataFrame, batch_id: int) -> None:
        # repartition, as coalesce would put all partitions of the counts in one task
        self.report(counts).repartition(1).write.mode("overwrite").parquet(self.layout.output)


def _same(counts: DataFrame) -> DataFrame:
    return counts


def hourly_counts(results: DataFrame) -> DataFrame:
    """Rows and blocked rows of each UTC hour."""
    return results.groupBy(F.window("timestamp", "1 hour")["start"].alias("hour")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("decision").isin("BLOCK", "BLOCK_NOVEL")).alias("blocked"))


def trailing_days(hourly: DataFrame) -> DataFrame:
    """Sums of hourly counts over the 24 hours before each full hour that has any."""
    ends = F.expr("sequence(hour + interval 1 hour, hour + interval 24 hours, interval 1 hour)")
    return hourly.select(F.explode(ends).alias("window_end"), "total", "blocked").groupBy("window_end").agg(
        F.sum("total").alias("total"), F.sum("blocked").alias("blocked"))


def start_count_stream(spark: SparkSession, source: str, layout: StreamLayout,
                       count: Callable[[DataFrame], DataFrame], report: Callable[[DataFrame], DataFrame] = _same,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep ``report(count(all rows so far))`` in the layout's output table."""
    counts = count(read_decision_stream(spark, source, max_files_per_trigger))
    writer = (counts.writeStream.outputMode("complete").foreachBatch(ReplaceCounts(layout, report))
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _run(spark: SparkSession, layout: StreamLayout, query: StreamingQuery) -> DataFrame:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(layout.output)


def run_decision_count_stream(spark: SparkSession, source: str, layout: StreamLayout,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, layout, start_count_stream(
        spark, source, layout, hs.daily_decisions, max_files_per_trigger=max_files_per_trigger))


def run_trailing_day_stream(spark: SparkSession, source: str, layout: StreamLayout,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, layout, start_count_stream(
        spark, source, layout, hourly_counts, trailing_days, max_files_per_trigger))


def trailing_day_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """How many payments were decided, and how many blocked, in the 24 hours before each full hour.

    A late row counts in every window that holds it.
    """
    layout = stream_layout(spark, "trailing-day-stream", work_dir)
    return run_trailing_day_stream(spark, stream_source(table_path(data_dir, "detection_results")), layout)


def decision_count_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Daily decision counts of the stored history, maintained by the stream."""
    layout = stream_layout(spark, "decision-count-stream", work_dir)
    return run_decision_count_stream(spark, stream_source(table_path(data_dir, "detection_results")), layout)
