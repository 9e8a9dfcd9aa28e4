"""Shape of the physical plans: one scan however wide, pruned reads, no Python, no single-task windows."""

import contextlib
import io
import re

import pytest

from tabforge.operators.counts import value_counts
from tabforge.operators.stats import numeric_profile
from tabforge.plans import activity, extract, monitoring, serving, training, transform
from tabforge.sources.tables import FEATURES, read_table


def plan_text(df) -> str:
    return _formatted(df)


def scans(text: str) -> int:
    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


def test_one_scan_for_all_columns(spark, sf001):
    snap = read_table(spark, sf001, FEATURES)
    for cols in (["segment"], ["segment", "plan_name", "home_city", "channel_pref", "autopay", "paperless"]):
        assert scans(plan_text(value_counts(snap, cols))) == 1
    nums = ["balance", "credit_score", "tenure_months", "monthly_spend", "support_calls", "avg_txn_amt"]
    assert scans(plan_text(numeric_profile(snap, nums))) == 1


def test_control_extract_reads_only_needed_columns(spark, sf001):
    text = _formatted(extract.fit_mode_rules(spark, sf001))
    reads = [r for r in re.findall(r"ReadSchema: struct<([^>]*)>", text) if "extracted_at" in r]
    assert reads and all("balance" not in r and "household_id" not in r for r in reads)
    assert "EqualTo(snapshot_month" in text


def test_months_are_sorted_before_the_maps_are_built(spark, sf0001):
    rules = transform.load_transform_rules(spark, sf0001)
    text = plan_text(transform.transformed_by_month(read_table(spark, sf0001, FEATURES), rules))
    tree = text.split("\n\n")[0]
    assert tree.index("Project") < tree.index("Sort") < tree.index("Scan parquet")


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job",
    [extract.value_counts_job, extract.fit_vocabulary_rules, monitoring.roc_curve_points, serving.lookup_customer_records,
     serving.ingest_scoring_requests, training.stratified_holdout_split],
    ids=lambda f: f.__name__,
)
def test_no_python_and_no_single_partition(spark, sf001, job):
    text = _formatted(job(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in text
    assert "SinglePartition" not in text


def test_lookup_filter_reaches_scan(spark, sf001):
    text = _formatted(serving.lookup_one_customer(spark, sf001))
    assert "EqualTo(customer_key,4990000017)" in text


def test_activity_of_other_days_is_left_out_before_the_join_with_extracts(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(limit)
    try:
        spark.conf.set(limit, "-1")  # as for extracts of any size
        text = plan_text(activity.customer_activity_features(spark, sf0001))
    finally:
        spark.conf.set(limit, usual)
    assert re.search(r"BroadcastHashJoin LeftSemi", text)
