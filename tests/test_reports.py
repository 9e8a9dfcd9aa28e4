"""Reports and lookups that take a caller's SQL text, account activity features, refitted rules."""

import datetime as dt
import json
import math

import pytest
from oracle import assert_same, duck

from tabforge.operators.rules import RuleSet
from tabforge.plans import activity, compare, monitoring, serving, stability, transform
from tabforge.session import data_tag, work_dir


@pytest.mark.parametrize(("job", "sql"), [
    (monitoring.score_decile_lift, monitoring.SCORE_DECILE_LIFT_SQL),
    (activity.customer_activity_features, activity.CUSTOMER_ACTIVITY_FEATURES_SQL),
    (serving.lookup_by_sql_text, serving.LOOKUP_BY_SQL_TEXT_SQL),
], ids=["score_decile_lift", "customer_activity_features", "lookup_by_sql_text"])
def test_equals_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


def test_lookup_binds_the_id_and_writes_json(spark, sf0001):
    text = "SELECT activity_id, amount FROM account_activity WHERE customer_key = {cx}"
    found = serving.lookup_by_sql_text(spark, sf0001, text)
    written = spark.read.text(work_dir(spark, "lookup", data_tag(sf0001), "by_sql_text")).first()[0]
    assert len(json.loads(written)) == found.count() > 0 and found.columns == ["activity_id", "amount"]
    assert serving.lookup_by_sql_text(spark, sf0001, text, -1).count() == 0
    assert spark.read.text(work_dir(spark, "lookup", data_tag(sf0001), "by_sql_text")).first()[0] == "[]"
    for odd in ("1 OR 1=1", "7", 1.0, None, True):
        with pytest.raises(TypeError):
            serving.lookup_by_sql_text(spark, sf0001, text, odd)
    assert not spark.catalog.tableExists("account_activity")


def test_churned_and_retained_sides(spark, sf0001):
    rows = {r["col_name"]: r for r in compare.compare_churned_to_retained(spark, sf0001).collect()}
    for side, text in (("ctl", compare.RETAINED_TEXT), ("test", compare.CHURNED_TEXT)):
        want = duck(sf0001, f"SELECT count(balance) FILTER (WHERE NOT isnan(balance)) AS n, avg(tenure_months) AS t FROM ({text})").iloc[0]
        assert rows["balance"][f"{side}_count"] == want["n"] and rows["tenure_months"][f"{side}_mean"] == pytest.approx(want["t"])
    assert "customer_key" not in rows and any(c.startswith("enc_segment_") for c in rows)


def test_refitted_rules_beside_saved_ones(spark, sf0001):
    rows = {(r["stage"], r["col_name"], r["value"]): r for r in compare_rows(spark, sf0001)}
    assert all(c not in transform.PROBLEM_COLUMNS for _, c, _ in rows)
    assert rows["mean", "app_sessions", None]["saved"] is None and rows["mean", "fax_opt_in", None]["refitted"] is None
    assert rows["mean", "balance", None]["saved"] != rows["mean", "balance", None]["refitted"]
    assert any(v == "GIG WORKER" and r["saved"] is None for (s, _, v), r in rows.items() if s == "vocabulary")


def compare_rows(spark, data_dir):
    return transform.compare_refitted_rules(spark, data_dir).collect()


def test_rule_numbers():
    rules = RuleSet()
    rules.modes, rules.means, rules.scaler = {"a": "x", "b": None}, {"n": 1.5}, {"n": (1.0, 2.0)}
    rules.vocab = {"a": [("x", "enc_a_x"), (None, "enc_a_None")]}
    assert transform.rule_numbers(rules, ["b"]) == {
        ("mode", "a", "x"): 1.0, ("vocabulary", "a", "x"): 1.0, ("vocabulary", "a", None): 2.0,
        ("mean", "n", None): 1.5, ("mu", "n", None): 1.0, ("sigma", "n", None): 2.0}


def test_saved_rules_follow_their_input(spark, sf0001, tmp_path):
    """The same folder with other rows gets new rules; unchanged files reuse the saved ones."""
    features = spark.read.parquet(f"{sf0001}/customer_snapshot.parquet")
    path = f"{tmp_path}/customer_snapshot.parquet"
    features.write.parquet(path)
    first = transform.ensure_transform_rules(spark, str(tmp_path))
    assert transform.ensure_transform_rules(spark, str(tmp_path)) == first
    features.filter("customer_key % 2 = 0").write.mode("overwrite").parquet(path)
    second = transform.ensure_transform_rules(spark, str(tmp_path))
    assert second != first and RuleSet.load(spark, second).means != RuleSet.load(spark, first).means


def test_stability_index_of_made_up_months(spark):
    june, july = dt.date(2026, 6, 1), dt.date(2026, 7, 1)
    control, test = [float(v) for v in range(1, 21)] + [None], [1.0] * 5 + [19.5, float("nan"), None]
    rows = spark.createDataFrame([(m, v) for m, vs in ((june, control), (july, test)) for v in vs], "snapshot_month date, x double")
    counts = stability.monthly_counts(rows, ["x"], "double")
    cuts = {r["snapshot_month"]: r["cuts"] for r in stability.tenths(counts).collect()}
    assert sorted(cuts[june]) == [2.0 * k for k in range(1, 10)]
    assert sorted(cuts[july]) == [1.0] * 8 + [19.5]
    binned = spark.createDataFrame([(june, "x", b, c, t) for b, c, t in ((0, 2, 1), (1, 2, 3), (2, 0, 0))], "ctl_month date, col_name string, bin int, ctl long, test long")
    (row,) = stability.stability_index(binned).collect()
    assert row["test_month"] == july and row["psi"] == pytest.approx(-0.25 * math.log(0.5) + 0.25 * math.log(1.5))


def test_stability_covers_every_month_and_feature(spark, sf0001):
    rows = stability.population_stability_by_month(spark, sf0001).collect()
    months, columns = {r["test_month"] for r in rows}, {r["col_name"] for r in rows}
    assert len(months) == 6 and dt.date(2027, 1, 1) in months and len(rows) == 6 * len(columns)
    assert {"balance", "segment", "legacy_score"} <= columns and all(r["psi"] >= 0 for r in rows)
