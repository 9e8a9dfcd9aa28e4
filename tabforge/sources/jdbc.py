"""Parallel reads of a SQL result from a relational database over JDBC.

The SQL text is wrapped as a derived table and read in ``num_partitions`` ranges of
an integer column; Spark issues one query per range, each with a
``WHERE col >= lo AND col < hi`` clause (the first and last ranges are open-ended,
and NULL keys go to the first), so every row falls in exactly one range. The bounds
only decide the stride, never which rows are read. Filters on the result are pushed
into the per-range queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_bounds(spark: SparkSession, url: str, sql: str, column: str, properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column`` in the result, from one aggregate query."""
    probe = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({sql}) q) b"
    row = spark.read.jdbc(url, probe, properties=properties or {}).first()
    vals = {k.lower(): v for k, v in row.asDict().items()}
    return int(vals["lo"]), int(vals["hi"])


def read_sql_in_ranges(
    spark: SparkSession,
    url: str,
    sql: str,
    column: str,
    num_partitions: int,
    properties: dict | None = None,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """The rows of ``sql`` read in parallel ranges of ``column``."""
    lo, hi = bounds or key_bounds(spark, url, sql, column, properties)
    if hi <= lo:
        hi = lo + 1
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({sql}) src")
        .option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi + 1))
        .option("numPartitions", str(num_partitions))
        .option("fetchsize", str(fetch_size))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    # Column names come back in the database's case; keep the caller's lower case.
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
