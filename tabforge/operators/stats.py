"""Numeric column statistics in long form: one row per (group.., column).

Columns are unpivoted to ``(col_name, x)`` with NaN turned into NULL, then one
grouped aggregation computes count, mean, sample standard deviation, min, max
and the missing count for every column at once. Long form keeps the plan the
same size however wide the table is (a wide ``agg`` of thousands of
expressions falls out of whole-stage code generation), and the partial
aggregation before the shuffle makes it insensitive to skewed groups.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_double(c: Column) -> Column:
    """The value as double, NaN made NULL (NaN counts as missing everywhere)."""
    d = c.cast("double")
    return F.when(~F.isnan(d), d)


def long_numbers(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    ids = ids or []
    vals = [clean_double(F.col(c)).alias(c) for c in columns]
    return df.select(*[F.col(i) for i in ids], *vals).unpivot(ids, columns, "col_name", "x")


def numeric_profile(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """``ids.., col_name, n_rows, n_missing, count, mean, stddev, min, max, m2``.

    ``stddev`` is the sample deviation (NULL below two values); ``m2`` is the sum
    of squared deviations, kept so imputed statistics can be derived exactly.
    """
    ids = ids or []
    x = F.col("x")
    agg = long_numbers(df, columns, ids).groupBy(*ids, "col_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("stddev"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.var_pop(x).alias("_vp"),
    )
    if not ids:
        # Without any rows, every column still has its row.
        names = df.sparkSession.createDataFrame([(c,) for c in columns], "col_name string")
        agg = names.join(agg, "col_name", "left").fillna(0, ["n_rows", "count"])
    return agg.select(
        *ids,
        "col_name",
        "n_rows",
        (F.col("n_rows") - F.col("count")).alias("n_missing"),
        "count",
        "mean",
        F.when(F.col("count") >= 2, F.col("stddev")).alias("stddev"),
        "min",
        "max",
        (F.col("_vp") * F.col("count")).alias("m2"),
    )


def filled_moments(n: int, mean: float | None, m2: float | None, k: int, fill: float | None):
    """Mean and sample deviation after ``k`` missing values are replaced by ``fill``.

    Combines the observed values (n, mean, m2) with k copies of the fill by the
    pairwise update of Chan et al.; returns (count, mean, stddev).
    """
    if n == 0 or mean is None or fill is None:
        return n, mean, (math.sqrt(m2 / (n - 1)) if n >= 2 and m2 is not None else None)
    total = n + k
    new_mean = (n * mean + k * fill) / total
    delta = fill - mean
    new_m2 = (m2 or 0.0) + delta * delta * n * k / total
    sd = math.sqrt(max(new_m2, 0.0) / (total - 1)) if total >= 2 else None
    return total, new_mean, sd
