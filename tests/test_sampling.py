"""Laws of the stratified split, the folds, downsampling and class weights."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tabforge.operators.sampling import class_weights, downsample, holdout_quotas, in_parts, row_order, sample_rows, stratified_split, values_at_ranks


def test_holdout_quotas_largest_remainder():
    assert holdout_quotas({0: 341, 1: 58}, 0.1) == {0: 34, 1: 6}
    q = holdout_quotas({0: 886, 1: 65}, 0.1)
    assert sum(q.values()) == math.ceil(0.1 * 951)
    assert holdout_quotas({0: 5, 1: 5}, 0.1) == {0: 1, 1: 0}  # tie goes to class 0
    assert holdout_quotas({0: 10}, 0.1) == {0: 1}


@pytest.fixture(scope="module")
def labelled(spark):
    # Repeated keys with different labels and verbatim repeats are included on purpose.
    rows = [(k, int(k % 7 == 0), float(k % 13)) for k in range(1, 1001)]
    rows += [(14, 0, 1.0), (14, 1, 1.0), (21, 1, 8.0)]
    return spark.createDataFrame(rows, "customer_key bigint, churned bigint, x double")


def _counts(df):
    return {(r["churned"], r["split"]): r["count"] for r in df.groupBy("churned", "split").count().collect()}


def test_split_quotas_and_partitioning(labelled):
    a = stratified_split(labelled, "churned", "customer_key")
    counts = _counts(a)
    n1 = sum(v for (c, _), v in counts.items() if c == 1)
    n0 = sum(v for (c, _), v in counts.items() if c == 0)
    q = holdout_quotas({0: n0, 1: n1}, 0.1)
    assert counts[(0, "holdout")] == q[0] and counts[(1, "holdout")] == q[1]
    assert a.count() == labelled.count()
    b = stratified_split(labelled.repartition(7), "churned", "customer_key")
    key = ["customer_key", "churned", "x", "split", "fold"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())


def test_folds_balanced_within_class(labelled):
    a = stratified_split(labelled, "churned", "customer_key")
    train = a.filter(F.col("split") == "train")
    assert train.filter(F.col("fold").isNull()).count() == 0
    assert a.filter((F.col("split") == "holdout") & F.col("fold").isNotNull()).count() == 0
    for c in (0, 1):
        sizes = [r["count"] for r in train.filter(F.col("churned") == c).groupBy("fold").count().collect()]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_downsample_exact(labelled):
    out = downsample(labelled, "churned", "customer_key", {1: 20, 0: 40})
    got = {r["churned"]: r["count"] for r in out.groupBy("churned").count().collect()}
    assert got == {1: 20, 0: 40}
    again = downsample(labelled.repartition(3), "churned", "customer_key", {1: 20, 0: 40})
    assert sorted(out.collect()) == sorted(again.collect())
    few = downsample(labelled, "churned", "customer_key", {1: 10_000, 0: 1})
    assert few.filter("churned = 1").count() == labelled.filter("churned = 1").count()


def test_sample_rows_keeps_everything_when_small(labelled):
    assert sample_rows(labelled, 1_000_000).count() == labelled.count()


def test_class_weights(labelled):
    out = class_weights(labelled, "churned")
    n0 = labelled.filter("churned = 0").count()
    n1 = labelled.filter("churned = 1").count()
    w = {r["churned"]: r["weight"] for r in out.select("churned", "weight").distinct().collect()}
    assert w[0] == 1.0 and w[1] == pytest.approx(n0 / n1)


def test_values_at_ranks_equal_sorting(spark):
    rng = random.Random(3)
    wide = [rng.randrange(-(1 << 63), 1 << 63) for _ in range(500)]
    near = [7, 7, 7, 8, 9, 9, -(1 << 63), (1 << 63) - 1] + [(1 << 40) + rng.randrange(300) for _ in range(500)]
    rows = spark.createDataFrame([(c, v) for c, vs in (("a", wide), (None, near)) for v in vs], "class string, value long")
    ranks = [0, 1, 2, 3, 4, 250, 499, 500, 508, 509]
    expected = {}
    for c, vs in (("a", sorted(wide)), (None, sorted(near))):
        expected |= {(c, r): (vs[r - 1], vs.index(vs[r - 1]), vs.count(vs[r - 1])) for r in ranks if 0 < r <= len(vs)}
    assert values_at_ranks(rows, {"a": ranks, None: ranks, "absent": [1]}) == expected


def test_parts_end_among_copies_and_no_row_moves(spark):
    rows = [(1, 0, {"a": 1})] * 50 + [(k, 0, {"a": k}) for k in range(2, 12)] + [(1, 1, None)] * 7 + [(3, None, None)] * 3
    df = spark.createDataFrame(rows, "k long, y int, m map<string,int>").repartition(4)
    dealt = in_parts(df, "y", "k", {0: [13, 9, 20], 1: [0, 3], None: [9]}, out="p")
    sizes = {(r["y"], r["p"]): r["count"] for r in dealt.groupBy("y", "p").count().collect()}
    assert sizes == {(0, 0): 13, (0, 1): 9, (0, 2): 20, (0, 3): 18, (1, 1): 3, (1, 2): 4, (None, 0): 3}
    again = in_parts(df.repartition(7), "y", "k", {0: [13, 9, 20], 1: [0, 3], None: [9]}, out="p")
    assert sorted(map(str, dealt.collect())) == sorted(map(str, again.collect())) and dealt.drop("p").columns == df.columns
    different = spark.range(2000).selectExpr("id AS k", "id % 2 AS y")
    first = downsample(different, "y", "k", {0: 30, 1: 40})
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    order = [(r["y"], r["o"], r["k"]) for r in different.withColumn("o", row_order(different, "k")).collect()]
    assert {r["k"] for r in first.collect()} == {k for y, n in ((0, 30), (1, 40)) for _, _, k in sorted(o for o in order if o[0] == y)[:n]}
    assert downsample(different.filter("k < 0"), "y", "k", {0: 30}).count() == 0
