"""Streaming record lookups and streaming merge of feature-extract deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabforge.operators.latest import latest_rows

KEY = "customer_key"


def write_record_counts(records: DataFrame, path: str) -> None:
    """Records per customer of the fixed record table, computed once (partial counts first)."""
    records.groupBy(KEY).agg(F.count(F.lit(1)).alias("n_records")).write.mode("overwrite").parquet(path)


def start_lookup_answers(spark: SparkSession, source: str, counts_path: str, out: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Answer each lookup request with its customer's record count; append to ``out``.

    A stream-static left join against the per-customer counts; the file sink's
    commit log makes every micro-batch land exactly once across restarts. The counts grow
    with the customers, so they are joined in partitions and never sent whole to every task.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reqs = reader.parquet(source)
    counts = spark.read.parquet(counts_path).hint("merge")
    n = F.coalesce(F.col("n_records"), F.lit(0)).cast("bigint")
    answers = reqs.join(counts, KEY, "left").select("lookup_id", KEY, n.alias("n_records"), (n > 0).alias("found"))
    w = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start(out)


MONTH = "snapshot_month"


def add_delivery(batch: DataFrame, current: str) -> None:
    """Add one delivery to the feature table, at the cost of the delivery alone.

    Nothing is rewritten: rows are appended by month, and readers take the newest version of each (see
    :func:`read_current`). Versions that arrive late or twice change nothing there, so a stop at any moment and a
    repeated delivery are harmless.
    """
    latest_rows(batch, [KEY, MONTH], "extracted_at").write.mode("append").partitionBy(MONTH).parquet(current)


def start_snapshot_merge(spark: SparkSession, source: str, current: str, checkpoint: str,
                         available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge extract deliveries into the current feature table as they arrive."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        add_delivery(batch, current)

    w = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_current(spark: SparkSession, current: str, columns: list[str]) -> DataFrame:
    """One row per customer and month: the one extracted last."""
    return latest_rows(spark.read.parquet(current).select(*columns), [KEY, MONTH], "extracted_at")


def compact(spark: SparkSession, current: str, target: str, columns: list[str]) -> None:
    """Write the current rows to the new folder ``target``, to go on from there with fewer files."""
    read_current(spark, current, columns).write.partitionBy(MONTH).parquet(target)
