"""How a customer's numbers and plan have moved, from the earlier monthly extracts as they stood at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.plans.extract import KEY, num_role_columns
from tabforge.sources.tables import FEATURES, read_table

MONTH, TAKEN, PLAN = "snapshot_month", "extracted_at", "plan_name"


def known_mean(rows: Column, column: str) -> Column:
    """Mean of a column over an array of rows, NULL and NaN left out; NULL without values."""
    values = F.filter(F.transform(rows, lambda row: row[column]), lambda v: v.isNotNull())
    total = F.aggregate(values, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("n")),
                        lambda t, v: F.struct((t["sum"] + v).alias("sum"), (t["n"] + 1).alias("n")))
    return F.get(F.transform(F.array(total), lambda t: F.when(t["n"] > 0, t["sum"] / t["n"])), F.lit(0))


def trend_features(features: DataFrame, numbers: list[str]) -> DataFrame:
    """``customer_key, snapshot_month, extracted_at, n_past, plan_changes, change`` per current row of ``features``.

    The past of a row holds each earlier month's latest extract that had been taken by then, so a later correction never
    changes it. A customer's extracts, copies removed, meet in one array of a few rows per month; there is one shuffle.
    """
    known = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in numbers]
    extracts = features.select(KEY, MONTH, TAKEN, F.struct(MONTH, TAKEN, PLAN, *known).alias("row")).groupBy(KEY, MONTH, TAKEN).agg(F.max("row").alias("row"))
    customers = extracts.groupBy(KEY).agg(F.array_sort(F.collect_list("row")).alias("rows"))

    def as_of(taken: Column | None, before: Column | None) -> Column:
        """The latest extract of each month (before ``before``, taken no later than ``taken``)."""
        def seen(row: Column) -> Column:
            return F.lit(True) if taken is None else (row[TAKEN] <= taken) & (row[MONTH] < before)

        return F.filter("rows", lambda row: seen(row) & ~F.exists("rows", lambda other: (other[MONTH] == row[MONTH]) & (other[TAKEN] > row[TAKEN]) & seen(other)))

    with_past = F.transform(as_of(None, None), lambda row: F.struct(row.alias("row"), as_of(row[TAKEN], row[MONTH]).alias("past")))
    rows = customers.select(KEY, F.inline(with_past))
    plans = F.filter(F.transform(F.concat("past", F.array("row")), lambda row: row[PLAN]), lambda plan: plan.isNotNull())
    rows = rows.withColumn("plans", plans)
    moved = F.filter(F.transform("plans", lambda plan, k: (k > 0) & (plan != F.get("plans", F.greatest(k - 1, F.lit(0))))), lambda differs: differs)
    change = F.map_from_arrays(F.array(*map(F.lit, numbers)), F.array(*[F.col("row")[c] - known_mean(F.col("past"), c) for c in numbers]))
    return rows.select(KEY, f"row.{MONTH}", f"row.{TAKEN}", F.size("past").alias("n_past"), F.size(moved).alias("plan_changes"), change.alias("change"))


def customer_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly extract of a customer set against the earlier ones."""
    return trend_features(read_table(spark, data_dir, FEATURES), num_role_columns(spark, data_dir))
