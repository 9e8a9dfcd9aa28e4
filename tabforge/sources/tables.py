"""Parquet table access for the customer workload.

Every job reads its inputs through :func:`read_table`, so a folder of Parquet
tables (one ``<name>.parquet`` per table, local or on a distributed store) is
the only thing a caller has to supply. Reads stay lazy: Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

# The tables of the workload, by role.
FEATURES = "customer_snapshot"  # monthly wide feature extract
ROLES = "field_roles"  # (field_nm, type) role of each feature column
TARGETS = "customer_targets"  # labels file exported from pandas
BATCH = "scoring_batch"  # new month to be scored
ACTIVITY = "account_activity"  # per-customer account records
SCORES = "score_log"  # logged model scores with later outcomes
REQUESTS = "scoring_requests"  # raw JSON scoring requests
LOOKUPS = "lookup_requests"  # customer ids to look up


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the workload from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


TABLES = (FEATURES, ROLES, TARGETS, BATCH, ACTIVITY, SCORES, REQUESTS, LOOKUPS)


def sql_session(spark: SparkSession, data_dir: str, *texts: str) -> SparkSession:
    """A session of its own in which the tables that the SQL texts name are views; the caller's views stay as they are."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    for name in TABLES:
        if any(re.search(rf"\b{name}\b", text) for text in texts):
            read_table(session, data_dir, name).createOrReplaceTempView(name)
    return session


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing earlier output at ``path``.

    Spark writes through a job commit protocol, so a stopped run leaves no
    ``_SUCCESS`` marker and a rerun replaces whatever it left behind.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
