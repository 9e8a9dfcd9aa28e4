"""Features and quantiles over several months, against plain loops over the rows."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tabforge.plans import quantiles, trends
from tabforge.plans.extract import merge_snapshot_corrections, num_role_columns, numeric_feature_columns


def number(v):
    return None if v is None or math.isnan(v) else float(v)


def test_trends_equal_a_plain_loop(spark, sf0001):
    numbers = num_role_columns(spark, sf0001)
    extracts = {}
    for r in spark.read.parquet(f"{sf0001}/customer_snapshot.parquet").collect():
        extracts.setdefault(r["customer_key"], {})[r["snapshot_month"], r["extracted_at"]] = r
    got = {(r["customer_key"], r["snapshot_month"]): r for r in trends.customer_trend_features(spark, sf0001).collect()}
    seen = 0
    for key, own in extracts.items():
        current = {month: own[month, taken] for month, taken in sorted(own)}
        for month, row in current.items():
            past = {m: r for (m, t), r in sorted(own.items()) if m < month and t <= row["extracted_at"]}
            plans = [r["plan_name"] for r in [*past.values(), row] if r["plan_name"] is not None]
            out = got[key, month]
            assert (out["extracted_at"], out["n_past"]) == (row["extracted_at"], len(past))
            assert out["plan_changes"] == sum(a != b for a, b in zip(plans, plans[1:])) and set(out["change"]) == set(numbers)
            for c in numbers:
                before, now = [v for r in past.values() if (v := number(r[c])) is not None], number(row[c])
                expected = None if now is None or not before else now - statistics.fmean(before)
                assert out["change"][c] == (None if expected is None else pytest.approx(expected, abs=1e-6))
            seen += 1
    assert seen == len(got) > 0 and any(r["plan_changes"] for r in got.values())


def test_quantiles_of_spans_lie_within_the_stated_error(spark, sf0001):
    current = merge_snapshot_corrections(spark, sf0001)
    columns = numeric_feature_columns(current)
    rows = current.select("snapshot_month", *columns).collect()
    months = sorted({r["snapshot_month"] for r in rows})
    got = quantiles.feature_quantiles_by_span(spark, sf0001).collect()
    assert len(got) == len(months) * (len(months) + 1) // 2 * len(columns) * len(quantiles.PERCENTAGES)
    values = {}
    for r in got:
        span = (r["from_month"], r["to_month"], r["col_name"])
        if span not in values:
            values[span] = sorted(v for row in rows if span[0] <= row["snapshot_month"] <= span[1] and (v := number(row[span[2]])) is not None)
        own, q = values[span], r["pct"] / 100
        assert r["n"] == len(own) and (r["value"] is None) == (not own)
        if own:
            assert r["value"] in own and sum(v < r["value"] for v in own) <= (q + 0.01) * len(own) and sum(v <= r["value"] for v in own) >= (q - 0.01) * len(own)


def test_summaries_of_large_months_stay_small_and_exact_enough(spark):
    rows = spark.range(300_000).select((F.col("id") % 3).alias("snapshot_month"), (F.col("id") * 7919 % 300_007).cast("double").alias("x"), F.lit(float("nan")).alias("none"))
    summaries = quantiles.monthly_summaries(rows, ["x", "none"])
    assert summaries.agg(F.max(F.length("sketch"))).first()[0] < 50_000
    for r in quantiles.span_quantiles(summaries, [1, 50, 99]).filter("from_month = 0 AND to_month = 2").collect():
        if r["col_name"] == "x":
            assert r["n"] == 300_000 and abs(r["value"] / 300_007 - r["pct"] / 100) < 0.01
        else:
            assert r["n"] == 0 and r["value"] is None
