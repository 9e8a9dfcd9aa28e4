"""Idempotent keyed sinks for ``foreachBatch``.

A micro-batch may be replayed after a failure, and a source may deliver the same
keyed row twice (client retries). ``append_new`` writes only rows whose key the
table does not hold yet. The table is partitioned by a day column, and a row's
copies share that day, so each batch reads back only the partitions of the days it
carries, not the whole table. Writes go through Spark's commit protocol; a replay
after a partial commit finds the committed keys and writes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.sources.store import path_exists


def append_new(spark: SparkSession, batch: DataFrame, path: str, key: str, day_col: str) -> None:
    """Append rows of ``batch`` whose ``key`` is not yet in the table at ``path``."""
    rows = batch.dropDuplicates([key])
    if path_exists(spark, path):
        days = [r[0] for r in rows.select(day_col).distinct().collect()]  # a few days per micro-batch
        if days:
            # The batch's own schema: a table whose first batches had no rows has no files to take one from.
            held = spark.read.schema(batch.schema).parquet(path).filter(F.col(day_col).isin(days)).select(key)
            rows = rows.join(held, key, "left_anti")
    rows.write.mode("append").partitionBy(day_col).parquet(path)


def read_sink(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
