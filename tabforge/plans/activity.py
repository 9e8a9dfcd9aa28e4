"""Features from the raw account records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.latest import current_snapshot, one_row_per_key
from tabforge.plans.extract import KEY
from tabforge.sources.tables import ACTIVITY, FEATURES, read_table

MONTHS = 3  # the snapshot month and the two before it
COLUMNS = [KEY, "activity_ts", "ingested_at", "activity_type", "amount", "currency"]


def customer_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity of each customer up to each monthly extract, from records that had arrived when it was taken.

    Each record is assigned to the months that it counts for, so the join is on equal keys. Records are added up by day
    of arrival before they meet the extract, which reduces an account with a large share of all records to a few rows;
    only those that arrived on the day of the extract are compared with it one by one.
    """
    rows = current_snapshot(read_table(spark, data_dir, FEATURES).select(KEY, "snapshot_month", "extracted_at"))
    acts = one_row_per_key(read_table(spark, data_dir, ACTIVITY), ["activity_id"], COLUMNS)
    later = F.explode(F.sequence(F.lit(0), F.lit(MONTHS - 1)))
    acts = acts.select("*", later.alias("later")).withColumn("snapshot_month", F.add_months(F.trunc("activity_ts", "month"), F.col("later")).cast("date"))
    day = F.date_trunc("day", "ingested_at").alias("day")
    usd = (F.col("activity_type") == "PURCHASE") & (F.upper("currency") == "USD")
    sums = [
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("activity_type") == "PURCHASE").alias("n_purchases"),
        F.count_if(F.col("activity_type") == "SUPPORT_CALL").alias("n_support_calls"),
        F.sum(F.when(usd, F.col("amount"))).alias("purchase_usd"), F.max("activity_ts").alias("last_activity_ts"),
    ]
    extracts = rows.select(KEY, "snapshot_month", "extracted_at")
    # Whole days before the extract's are complete; of its own day, records count one by one.
    days = acts.groupBy(KEY, "snapshot_month", day).agg(*sums)
    whole = days.join(extracts, [KEY, "snapshot_month"]).filter(F.col("day") < F.date_trunc("day", "extracted_at")).drop("day", "extracted_at")
    extracts = extracts.withColumn("day", F.date_trunc("day", "extracted_at"))
    # Extracts are taken on a few days a month: records of other days are left out before any is sent to another task.
    taken = F.broadcast(extracts.select("snapshot_month", F.col("day").alias("taken")).distinct())
    last = acts.join(taken, (acts["snapshot_month"] == taken["snapshot_month"]) & (F.date_trunc("day", "ingested_at") == F.col("taken")), "left_semi")
    last = last.join(extracts, [KEY, "snapshot_month"])
    last = last.filter((F.date_trunc("day", "ingested_at") == F.col("day")) & (F.col("ingested_at") <= F.col("extracted_at")))
    last = last.groupBy(KEY, "snapshot_month").agg(*sums)
    counts = ["n_records", "n_purchases", "n_support_calls"]
    found = whole.unionByName(last).groupBy(KEY, "snapshot_month").agg(
        *[F.sum(c).alias(c) for c in counts], F.sum("purchase_usd").alias("purchase_usd"), F.max("last_activity_ts").alias("last_activity_ts"))
    return rows.join(found, [KEY, "snapshot_month"], "left").select(
        KEY, "snapshot_month", "extracted_at", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts], "purchase_usd", "last_activity_ts")


CUSTOMER_ACTIVITY_FEATURES_SQL = """
WITH cur AS (
  SELECT customer_key, snapshot_month, max(extracted_at) AS extracted_at FROM customer_snapshot GROUP BY ALL
), acts AS (
  SELECT DISTINCT activity_id, customer_key, activity_ts, ingested_at, activity_type, amount, currency FROM account_activity
)
SELECT c.customer_key, c.snapshot_month, c.extracted_at, count(a.activity_id) AS n_records,
  count(*) FILTER (WHERE activity_type = 'PURCHASE') AS n_purchases,
  count(*) FILTER (WHERE activity_type = 'SUPPORT_CALL') AS n_support_calls,
  sum(amount) FILTER (WHERE activity_type = 'PURCHASE' AND upper(currency) = 'USD') AS purchase_usd,
  max(activity_ts) AS last_activity_ts
FROM cur c LEFT JOIN acts a ON a.customer_key = c.customer_key AND a.ingested_at <= c.extracted_at
  AND a.activity_ts >= c.snapshot_month - INTERVAL 2 MONTH AND a.activity_ts < c.snapshot_month + INTERVAL 1 MONTH
GROUP BY c.customer_key, c.snapshot_month, c.extracted_at
"""
