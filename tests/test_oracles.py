"""Jobs whose result is also stated in SQL, compared with DuckDB over the same tables (sf0.01)."""

import pytest

from oracle import assert_same
from tabforge.plans import compare, extract, monitoring, serving

CASES = [
    (extract, "value_counts_job", extract.VALUE_COUNTS_SQL),
    (extract, "indicator_labels", extract.INDICATOR_LABELS_SQL),
    (extract, "fit_mode_rules", extract.FIT_MODE_RULES_SQL),
    (extract, "fit_mean_rules", extract.FIT_MEAN_RULES_SQL),
    (extract, "fit_vocabulary_rules", extract.FIT_VOCABULARY_RULES_SQL),
    (extract, "fit_scaler_rules", extract.FIT_SCALER_RULES_SQL),
    (extract, "profile_columns", extract.PROFILE_COLUMNS_SQL),
    (extract, "merge_snapshot_corrections", extract.MERGE_SNAPSHOT_CORRECTIONS_SQL),
    (extract, "monthly_profile_history", extract.MONTHLY_PROFILE_HISTORY_SQL),
    (extract, "numeric_drift_by_month", extract.NUMERIC_DRIFT_BY_MONTH_SQL),
    (extract, "class_balance", extract.CLASS_BALANCE_SQL),
    (extract, "target_key_conflicts", extract.TARGET_KEY_CONFLICTS_SQL),
    (extract, "resolve_field_roles", extract.RESOLVE_FIELD_ROLES_SQL),
    (extract, "column_type_split", extract.COLUMN_TYPE_SPLIT_SQL),
    (extract, "align_schemas", extract.ALIGN_SCHEMAS_SQL),
    (monitoring, "confusion_matrix", monitoring.CONFUSION_MATRIX_SQL),
    (monitoring, "classification_metrics", monitoring.CLASSIFICATION_METRICS_SQL),
    (monitoring, "classification_report", monitoring.CLASSIFICATION_REPORT_SQL),
    (monitoring, "roc_curve_points", monitoring.ROC_CURVE_POINTS_SQL),
    (monitoring, "precision_recall_points", monitoring.PRECISION_RECALL_POINTS_SQL),
    (monitoring, "roc_auc", monitoring.ROC_AUC_SQL),
    (monitoring, "monthly_auc_by_model", monitoring.MONTHLY_AUC_BY_MODEL_SQL),
    (monitoring, "score_class_balance", monitoring.SCORE_CLASS_BALANCE_SQL),
    (monitoring, "score_profile_by_month", monitoring.SCORE_PROFILE_BY_MONTH_SQL),
    (serving, "lookup_request_summary", serving.LOOKUP_REQUEST_SUMMARY_SQL),
    (serving, "ingest_scoring_requests", serving.INGEST_SCORING_REQUESTS_SQL),
    (compare, "compare_control_test", compare.COMPARE_CONTROL_TEST_SQL),
    (compare, "compare_requests_to_control", compare.COMPARE_REQUESTS_TO_CONTROL_SQL),
    (compare, "unseen_category_share", compare.UNSEEN_CATEGORY_SHARE_SQL),
    (compare, "category_share_by_month", compare.CATEGORY_SHARE_BY_MONTH_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_sql_statement(spark, sf001, module, name, sql):
    assert_same(getattr(module, name)(spark, sf001), sf001, sql)


def test_approx_auc_within_bound(spark, sf001):
    exact = {(r[0], r[1]): r["auc_score"] for r in monitoring.roc_auc(spark, sf001).collect()}
    approx = {(r[0], r[1]): r["auc"] for r in monitoring.approx_roc_auc(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None) == (approx[k] is None)
        if v is not None:
            assert abs(v - approx[k]) <= 0.005


def test_approx_vocabulary_within_bound(spark, sf001):
    exact = {(r["col_name"], r["rank"]): r for r in extract.fit_vocabulary_rules(spark, sf001).collect()}
    approx = extract.approx_vocabulary(spark, sf001).collect()
    true_n = {}
    for r in exact.values():
        true_n[(r["col_name"], r["value"])] = r["n"]
    rows = extract.control_extract(spark, sf001).count()
    for r in approx:
        key = (r["col_name"], r["value"])
        if key in true_n:
            assert abs(r["n_approx"] - true_n[key]) <= 0.001 * rows
    assert {(r["col_name"], r["rank"]) for r in approx} <= set(exact)
