"""Metrics on a fixed scored table, and the approximate AUC against a brute-force pair count."""

import random

import pytest

from tabforge.operators import metrics as M

SCORED = [(1, 1, 0.9), (1, 1, 0.8), (1, 0, 0.4), (0, 1, 0.7), (0, 0, 0.4), (0, 0, 0.3), (0, 0, 0.2), (0, 0, 0.1)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(SCORED, "y_true int, y_pred int, score double")


def test_confusion_and_rates(scored):
    c = M.confusion_counts(scored, []).first()
    assert (c["tn"], c["fp"], c["fn"], c["tp"]) == (4, 1, 1, 2)
    m = M.classification_metrics(M.confusion_counts(scored, []), []).first()
    assert m["accuracy"] == pytest.approx(0.75)
    assert m["precision"] == pytest.approx(2 / 3) and m["recall"] == pytest.approx(2 / 3)


def test_report_weighted_average(scored):
    rows = {r["class_label"]: r for r in M.classification_report(M.confusion_counts(scored, []), []).collect()}
    assert rows["0"]["support"] == 5 and rows["1"]["support"] == 3
    assert rows["weighted avg"]["support"] == 8
    w = (rows["0"]["f1"] * 5 + rows["1"]["f1"] * 3) / 8
    assert rows["weighted avg"]["f1"] == pytest.approx(w)


def test_roc_from_classes(scored):
    pts = M.roc_points(M.cumulative_counts(scored, [], score="y_pred"), []).collect()
    got = sorted((round(r["fpr"], 6), round(r["tpr"], 6)) for r in pts)
    assert got == [(0.0, 0.0), (0.2, 0.666667), (1.0, 1.0)]


def test_auc_from_score_and_class(scored):
    assert M.exact_auc(scored, []).first()["auc"] == pytest.approx(0.9)
    assert M.exact_auc(scored, [], score="y_pred").first()["auc"] == pytest.approx(0.733333, abs=1e-6)
    assert M.auc_from_classes(M.confusion_counts(scored, []), []).first()["auc"] == pytest.approx(0.733333, abs=1e-6)


def test_single_class_gives_null_auc(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.9)], "y_true int, score double")
    assert M.exact_auc(df, []).first()["auc"] is None


def _pairwise_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    win = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return win / (len(pos) * len(neg))


def test_exact_and_approx_auc_against_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for _ in range(600):
            y = rnd.random() < 0.3
            s = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 3)
            rows.append((g, int(y), s))
    df = spark.createDataFrame(rows, "g string, y_true int, score double")
    exact = {r["g"]: r["auc"] for r in M.exact_auc(df, ["g"]).collect()}
    approx = {r["g"]: r["auc"] for r in M.approx_auc(df, ["g"], n_bins=200).collect()}
    for g in ("a", "b"):
        truth = _pairwise_auc([(y, s) for gg, y, s in rows if gg == g])
        assert exact[g] == pytest.approx(truth, abs=1e-12)
        assert abs(approx[g] - truth) <= 0.5 * (1 / 200 + 2 / 100000) + 1e-12


def test_running_totals_cross_bucket_boundaries(spark):
    from tabforge.operators.ranking import running_totals

    rows = [(i % 3, float(i), 1) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, x double, one int")
    out = running_totals(df, ["g"], "x", ["one"], n_buckets=16).collect()
    for r in out:
        expect = sum(1 for g, x, _ in rows if g == r["g"] and x <= r["x"])
        assert r["cum_one"] == expect


def test_ranks_in_order_match_sorting(spark):
    from pyspark.sql import functions as F

    from tabforge.operators.ranking import ranks_in_order

    rnd = random.Random(11)
    rows = [(rnd.choice(["a", "b"]), rnd.randint(1, 5), f"v{i:04d}") for i in range(900)]
    rows += [("a", 3, None)]
    df = spark.createDataFrame(rows, "col_name string, n int, value string")
    out = ranks_in_order(df, ["col_name"], [F.desc("n"), F.asc_nulls_last("value")], n_parts=7).collect()
    for g in ("a", "b"):
        mine = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2] is None, r[2] or ""))
        want = {(r[1], r[2]): i for i, r in enumerate(mine, start=1)}
        got = {(r["n"], r["value"]): r["rank"] for r in out if r["col_name"] == g}
        assert got == want
