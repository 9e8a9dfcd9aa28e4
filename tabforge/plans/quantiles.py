"""Quantiles of every numeric feature for any span of months, from one stored summary per month and column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators.latest import current_snapshot
from tabforge.plans.extract import numeric_feature_columns
from tabforge.session import data_tag, work_dir
from tabforge.sources.store import code_version, input_state, new_attempt, publish, published
from tabforge.sources.tables import FEATURES, read_table, table_path

MONTH = "snapshot_month"
PERCENTAGES = [1, 5, 25, 50, 75, 95, 99]
SKETCH_SIZE = 1000  # ranks are off by 0.3 % of the values, with a probability of 99 %; a summary has some 20 KB


def monthly_summaries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``snapshot_month, col_name, n, sketch``: a quantile sketch of each column's values that are neither NULL nor NaN.

    All columns are summarised in one pass, and each task sends one sketch per month and column.
    """
    known = [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns]
    own = [F.struct(F.lit(c).alias("col_name"), F.count(c).alias("n"), F.kll_sketch_agg_double(c, SKETCH_SIZE).alias("sketch")).alias(c) for c in columns]
    return rows.select(MONTH, *known).groupBy(MONTH).agg(*own).select(MONTH, F.inline(F.array(*columns)))


def span_quantiles(summaries: DataFrame, percentages: list[int]) -> DataFrame:
    """``from_month, to_month, col_name, pct, n, value`` for each span of months, both included, from the summaries alone."""
    months = F.array(*[F.lit(r[0]) for r in summaries.select(MONTH).distinct().sort(MONTH).collect()])
    begins = summaries.select("*", F.explode(F.filter(months, lambda m: m <= F.col(MONTH))).alias("from_month"))
    spans = begins.select("*", F.explode(F.filter(months, lambda m: m >= F.col(MONTH))).alias("to_month"))
    merged = spans.groupBy("from_month", "to_month", "col_name").agg(F.sum("n").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    values = [F.struct(F.lit(pct).alias("pct"), "n", F.when(F.col("n") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100))).alias("value")) for pct in percentages]
    return merged.select("from_month", "to_month", "col_name", F.inline(F.array(*values)))


def stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly summaries of the current feature table; they are computed once for each state of its files."""
    state = input_state(spark, [table_path(data_dir, FEATURES)])
    base = work_dir(spark, "quantiles", data_tag(data_dir), f"{state}-{code_version()}")
    if not published(spark, base):
        features = read_table(spark, data_dir, FEATURES)
        columns, attempt = numeric_feature_columns(features), new_attempt(base)
        monthly_summaries(current_snapshot(features, columns), columns).write.partitionBy(MONTH).parquet(attempt)
        publish(spark, base, attempt)
    return spark.read.parquet(published(spark, base))


def feature_quantiles_by_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail quantiles of every numeric feature for each span of months."""
    return span_quantiles(stored_summaries(spark, data_dir), PERCENTAGES)
