"""How far feature distributions move from month to month, by population stability index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators.latest import current_snapshot, one_row_per_key
from tabforge.operators.ranking import running_totals
from tabforge.operators.rules import VOCAB_SIZE
from tabforge.plans.extract import KEY, cat_columns, num_role_columns
from tabforge.session import materialize
from tabforge.sources.tables import BATCH, FEATURES, read_table

MONTH, PLACE = "snapshot_month", ["snapshot_month", "col_name"]
LEAST_SHARE = 0.0001


def monthly_counts(rows: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """``snapshot_month, col_name, value, n`` with the columns' values as ``kind``; NaN counts as NULL."""
    values = [F.col(c).cast(kind).alias(c) for c in columns]
    if kind == "double":
        values = [F.nanvl(v, F.lit(None).cast("double")).alias(c) for v, c in zip(values, columns)]
    counts = rows.select(MONTH, *values).unpivot([MONTH], columns, "col_name", "value").groupBy(*PLACE, "value").agg(F.count(F.lit(1)).alias("n"))
    return materialize(counts)


def tenths(counts: DataFrame) -> DataFrame:
    """``snapshot_month, col_name, cuts``: for k = 1 to 9 the smallest value that k tenths of the values don't exceed."""
    known = counts.filter("value is not null")
    running = running_totals(known, PLACE, "value", ["n"]).join(known.groupBy(*PLACE).agg(F.sum("n").alias("total")), PLACE)
    tenth = F.explode(F.sequence(F.lit(1), F.lit(9))).alias("k")
    reached = running.select(*PLACE, "value", "n", "cum_n", "total", tenth).filter("10 * cum_n >= k * total AND 10 * (cum_n - n) < k * total")
    return reached.groupBy(*PLACE).agg(F.collect_list("value").alias("cuts"))


def vocabularies(counts: DataFrame) -> DataFrame:
    """``snapshot_month, col_name, value, bin``: the most frequent values of each month, NULL a value, numbered from 1."""
    order = Window.partitionBy(*PLACE).orderBy(F.desc("n"), F.asc_nulls_last("value"))
    return counts.withColumn("bin", F.row_number().over(order)).filter(F.col("bin") <= VOCAB_SIZE).drop("n")


def paired(counts: DataFrame) -> DataFrame:
    """Each month's counts twice: as the control of the next month and as the test against the month before."""
    control = counts.select(F.col(MONTH).alias("ctl_month"), "col_name", "value", F.col("n").alias("ctl"), F.lit(0).cast("long").alias("test"))
    test = counts.select(F.add_months(MONTH, -1).alias("ctl_month"), "col_name", "value", F.lit(0).cast("long").alias("ctl"), F.col("n").alias("test"))
    return control.union(test)


def stability_index(binned: DataFrame) -> DataFrame:
    """Sum of (t - c) ln(t / c) over the bins' shares of the control's and the test's rows."""
    place = ["ctl_month", "col_name"]
    bins = binned.groupBy(*place, "bin").agg(F.sum("ctl").alias("ctl"), F.sum("test").alias("test"))
    totals = bins.groupBy(*place).agg(F.sum("ctl").alias("all_ctl"), F.sum("test").alias("all_test")).filter("all_ctl > 0 AND all_test > 0")
    c, t = (F.greatest(F.col(s) / F.col(f"all_{s}"), F.lit(LEAST_SHARE)) for s in ("ctl", "test"))
    out = bins.join(totals, place).groupBy(*place).agg(F.sum((t - c) * F.log(t / c)).alias("psi"))
    return out.select("ctl_month", F.add_months("ctl_month", 1).alias("test_month"), "col_name", "psi")


def population_stability_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stability index of every feature for each month against the one before, the new batch included.

    The control alone sets the bins: tenths of its values for numbers, its vocabulary for categories. Missing numbers
    are a bin of their own, and so are all other categories. All steps work on counts per distinct value.
    """
    num, cat = num_role_columns(spark, data_dir), cat_columns(spark, data_dir)
    months = current_snapshot(read_table(spark, data_dir, FEATURES), columns=[*num, *cat]).select(MONTH, *num, *cat)
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY])
    rows = months.unionByName(batch.select(MONTH, *[c for c in [*num, *cat] if c in batch.columns]), allowMissingColumns=True)
    numbers, texts = monthly_counts(rows, num, "double"), monthly_counts(rows, cat, "string")
    place = ["ctl_month", "col_name"]
    cuts = tenths(numbers).withColumnRenamed(MONTH, "ctl_month")
    below = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<double>")), lambda cut: cut < F.col("value")))
    number_bins = paired(numbers).join(cuts, place, "left").withColumn("bin", F.when(F.col("value").isNull(), -1).otherwise(below))
    words = vocabularies(texts).select(F.col(MONTH).alias("m"), F.col("col_name").alias("c"), F.col("value").alias("v"), "bin")
    same = (F.col("ctl_month") == F.col("m")) & (F.col("col_name") == F.col("c")) & F.col("value").eqNullSafe(F.col("v"))
    text_bins = paired(texts).join(words, same, "left").withColumn("bin", F.coalesce("bin", F.lit(0)))
    keep = [*place, "bin", "ctl", "test"]
    return stability_index(number_bins.select(*keep).union(text_bins.select(*keep)))
