"""Running totals and ranks in a global order, without a one-task window.

A window ``partitionBy(group).orderBy(x)`` puts every row of a group in one task.
With few groups (two classes, a handful of model versions) that is one task for a
third of the data or more. Here the order column is first cut into range buckets
at approximate quantiles (a sketch, one cheap pass), bucket totals are computed
and turned into per-bucket offsets on a table of at most groups x buckets rows,
and only rows of the same (group, bucket) are ordered together. Offsets plus the
in-bucket running total give the exact global running total. Bucket boundaries
are collected once and enter the plan as literals, so every recomputation of a
task (after an executor loss, say) assigns the same buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.session import materialize

DEFAULT_BUCKETS = 256


def quantile_splits(df: DataFrame, col: str, n_buckets: int = DEFAULT_BUCKETS, rel_err: float = 1e-3) -> list[float]:
    """Sorted distinct approximate quantiles of ``col`` as Bucketizer splits (with +-inf ends)."""
    if n_buckets <= 1:
        return [float("-inf"), float("inf")]
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.select(F.col(col).cast("double").alias(col)).filter(F.col(col).isNotNull() & ~F.isnan(col))
    cuts = qs.approxQuantile(col, probs, rel_err)
    inner = sorted({float(c) for c in cuts if c is not None})
    return [float("-inf")] + inner + [float("inf")]


def with_bucket(df: DataFrame, col: str, splits: list[float], out: str = "_bucket") -> DataFrame:
    """Range bucket of ``col`` (monotone in ``col``); NaN gets a bucket of its own after the rest."""
    src = "_bucket_src"
    tmp = df.withColumn(src, F.col(col).cast("double"))
    b = Bucketizer(splits=splits, inputCol=src, outputCol=out, handleInvalid="keep").transform(tmp)
    return b.withColumn(out, F.col(out).cast("int")).drop(src)


def running_totals(
    df: DataFrame,
    groups: list[str],
    order_col: str,
    sums: list[str],
    *,
    descending: bool = False,
    tiebreak: list[Column] | None = None,
    n_buckets: int = DEFAULT_BUCKETS,
    prefix: str = "cum_",
) -> DataFrame:
    """Add ``cum_<s>``: the sum of ``s`` over rows of the group up to and including this row.

    Rows are ordered by ``order_col`` (descending if asked), then by ``tiebreak``;
    ``order_col`` must not be NULL. The order must be total when ranks are wanted.
    """
    splits = quantile_splits(df, order_col, n_buckets)
    b = with_bucket(df, order_col, splits)
    totals = b.groupBy(*groups, "_bucket").agg(*[F.sum(s).alias(f"_bt_{s}") for s in sums])
    # Offsets: sums over buckets strictly before this one, on a table of groups x buckets rows.
    border = F.desc("_bucket") if descending else F.asc("_bucket")
    wb = Window.partitionBy(*groups).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *groups, "_bucket", *[F.coalesce(F.sum(f"_bt_{s}").over(wb), F.lit(0)).alias(f"_off_{s}") for s in sums]
    )
    # At most groups x buckets rows; adaptive execution broadcasts it once its size is known.
    j = b.join(offsets, [*groups, "_bucket"], "left")
    oc = F.desc(order_col) if descending else F.asc(order_col)
    w = Window.partitionBy(*groups, "_bucket").orderBy(oc, *(tiebreak or [])).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = j
    for s in sums:
        out = out.withColumn(f"{prefix}{s}", F.col(f"_off_{s}") + F.sum(s).over(w))
    return out.drop("_bucket", *[f"_off_{s}" for s in sums])


def ranks_in_order(df: DataFrame, groups: list[str], order: list[Column], out: str = "rank",
                   n_parts: int | None = None) -> DataFrame:
    """Exact 1-based rank within each group in a total ``order``, spread over many tasks.

    Rows are range-partitioned on (groups, order), so within a group partition ids
    follow the order; the partitioned table is checkpointed, which fixes each row's
    partition id for every later job. Per-(partition, group) sizes give offsets on a
    table of partitions x groups rows, and each row's rank is its offset plus its
    position inside its (partition, group).
    """
    spark = df.sparkSession
    parts = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.repartitionByRange(parts, *[F.col(g) for g in groups], *order).withColumn("_pid", F.spark_partition_id())
    keyed = materialize(keyed)
    sizes = keyed.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *groups, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid", *groups).orderBy(*order)
    ranked = keyed.join(offsets, ["_pid", *groups], "left")
    return ranked.withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("int")).drop("_pid", "_off")
