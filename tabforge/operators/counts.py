"""Value counts, modes and top-k vocabularies for many columns in one pass.

All categorical columns are unpivoted into ``(col_name, value)`` pairs (cast to
text, NULL kept as its own group) and counted with a single grouped
aggregation. Partial aggregation runs before the shuffle, so a value held by a
third of all rows is pre-counted on every map task and never lands whole in one
task. Modes and top-k lists are then taken from the counts, which hold one row
per distinct value rather than one per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.ranking import ranks_in_order


def long_values(df: DataFrame, columns: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` (as text) into ``ids.., col_name, value``."""
    ids = ids or []
    texts = [F.col(c).cast("string").alias(c) for c in columns]
    return df.select(*[F.col(i) for i in ids], *texts).unpivot(ids, columns, "col_name", "value")


def value_counts(df: DataFrame, columns: list[str], ids: list[str] | None = None, count_col: str = "n") -> DataFrame:
    """``ids.., col_name, value, n``: rows per value of each column, NULL a group of its own."""
    ids = ids or []
    return long_values(df, columns, ids).groupBy(*ids, "col_name", "value").agg(F.count(F.lit(1)).alias(count_col))


def ranked(counts: DataFrame, k: int | None = None, count_col: str = "n", by: list[str] | None = None) -> DataFrame:
    """Rank values within each column: count descending, then text ascending, NULL last.

    With ``k`` set, only the first ``k`` per column are kept; Spark then plans a
    partial top-k (WindowGroupLimit) on every task before the shuffle. Without ``k``
    every value is ranked with ``ranking.ranks_in_order``.
    """
    by = by or []
    order = [F.desc(count_col), F.asc_nulls_last("value")]
    if k is None:
        # A full ranking of every distinct value: spread over tasks, not one per column.
        return ranks_in_order(counts, [*by, "col_name"], order)
    w = Window.partitionBy(*by, "col_name").orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def modes(counts: DataFrame, count_col: str = "n", by: list[str] | None = None) -> DataFrame:
    """Most frequent non-NULL value per column (ties: smaller text) as a grouped aggregate.

    ``min(struct(-n, value))`` picks the largest count and then the smallest text
    without a window, so it pre-aggregates like any other aggregate.
    """
    by = by or []
    best = (
        counts.filter(F.col("value").isNotNull())
        .groupBy(*by, "col_name")
        .agg(F.min(F.struct((-F.col(count_col)).alias("neg"), F.col("value").alias("value"))).alias("m"))
    )
    return best.select(*by, "col_name", F.col("m.value").alias("value"), (-F.col("m.neg")).alias(count_col))


def counts_after_fill(counts: DataFrame, fills: DataFrame, count_col: str = "n") -> DataFrame:
    """Counts as they would be after replacing NULL by each column's fill value.

    ``fills`` holds ``col_name, fill`` (NULL fill: nothing replaced). The NULL
    group's rows move to the fill value; this derives post-imputation counts
    from pre-imputation ones without another pass over the data.
    """
    joined = counts.join(F.broadcast(fills.select("col_name", "fill")), "col_name", "left")
    moved = joined.withColumn(
        "value", F.when(F.col("value").isNull() & F.col("fill").isNotNull(), F.col("fill")).otherwise(F.col("value"))
    )
    return moved.groupBy("col_name", "value").agg(F.sum(count_col).alias(count_col))
