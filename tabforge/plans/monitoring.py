"""Monitoring of served models from the score log.

The log holds one row per scoring of a customer (rows repeated verbatim count once,
keyed by ``score_id``), with the served class, the probability and the later outcome.
Groups are ``(model_name, model_version)``, optionally by calendar month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import metrics as M
from tabforge.operators.latest import one_row_per_key
from tabforge.sources.tables import SCORES, read_table

GROUPS = ["model_name", "model_version"]
MONTHLY = GROUPS + ["month"]


LOG_COLUMNS = ["model_name", "model_version", "scored_at", "score", "y_pred", "y_true"]


def score_log(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The score log, one row per ``score_id``, with the month of ``scored_at``.

    Only ``columns`` (default: those the metrics use) are read and deduplicated.
    """
    cols = columns or LOG_COLUMNS
    log = one_row_per_key(read_table(spark, data_dir, SCORES), ["score_id"], cols)
    if "scored_at" in cols:
        log = log.withColumn("month", F.trunc(F.col("scored_at"), "month").cast("date"))
    return log


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = M.confusion_counts(score_log(spark, data_dir), GROUPS)
    return M.confusion_matrix(counts, GROUPS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_metrics(M.confusion_counts(score_log(spark, data_dir), GROUPS), GROUPS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(M.confusion_counts(score_log(spark, data_dir), GROUPS), GROUPS)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.roc_points(M.cumulative_counts(score_log(spark, data_dir), GROUPS), GROUPS)


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.pr_points(M.cumulative_counts(score_log(spark, data_dir), GROUPS), GROUPS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC from the probability and from the served class, on rows with all three known."""
    log = score_log(spark, data_dir).filter(
        F.col("y_true").isNotNull() & F.col("score").isNotNull() & F.col("y_pred").isNotNull()
    )
    by_score = M.exact_auc(log, GROUPS).withColumnRenamed("auc", "auc_score")
    by_pred = M.auc_from_classes(M.confusion_counts(log, GROUPS), GROUPS).select(*GROUPS, F.col("auc").alias("auc_pred"))
    return by_score.join(by_pred, GROUPS, "inner").select(*GROUPS, "n_pos", "n_neg", "auc_score", "auc_pred")


def monthly_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.exact_auc(score_log(spark, data_dir), MONTHLY).select(*MONTHLY, "n_pos", "n_neg", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned AUC with a stated bound (see ``metrics.approx_auc``), on the rows ``roc_auc`` uses."""
    log = score_log(spark, data_dir).filter(
        F.col("y_true").isNotNull() & F.col("score").isNotNull() & F.col("y_pred").isNotNull()
    )
    return M.approx_auc(log, GROUPS).select(*GROUPS, "n_pos", "n_neg", "auc")


def score_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and lift by score decile for each model version and month; decile 1 scores highest.

    Deciles follow from running counts per distinct score, so equal scores share one and no group is sorted in one task.
    """
    known = score_log(spark, data_dir).filter(F.col("y_true").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))
    scores = M.cumulative_counts(known, MONTHLY).withColumn("own", F.col("pos") + F.col("neg"))
    higher = F.col("cum_pos") + F.col("cum_neg") - F.col("own")
    decile = (F.floor(10 * higher / (F.col("P") + F.col("N"))) + 1).cast("int")
    base = F.max("P") / F.max(F.col("P") + F.col("N"))
    out = scores.groupBy(*MONTHLY, decile.alias("decile")).agg(
        F.sum("own").cast("bigint").alias("n_rows"), F.sum("pos").cast("bigint").alias("n_pos"),
        (F.sum(F.col("score") * F.col("own")) / F.sum("own")).alias("mean_score"), base.alias("base"))
    rate = F.col("n_pos") / F.col("n_rows")
    return out.select(*MONTHLY, "decile", "n_rows", "n_pos", "mean_score", rate.alias("pos_rate"), F.when(F.col("base") > 0, rate / F.col("base")).alias("lift"))


def score_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    t = F.col("y_true")
    agg = score_log(spark, data_dir).groupBy(*GROUPS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(t == 1).alias("n_pos"),
        F.count_if(t == 0).alias("n_neg"),
        F.count_if(t.isNull()).alias("n_unknown"),
    )
    ratio = F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos"))
    return agg.select(*GROUPS, "n_rows", "n_pos", "n_neg", "n_unknown", ratio.alias("neg_pos_ratio"))


def score_profile_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    s = F.col("score")
    agg = score_log(spark, data_dir).groupBy(*MONTHLY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(s).alias("n_scored"),
        F.avg(s).alias("mean"),
        F.stddev_samp(s).alias("stddev"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
        F.avg(F.col("y_pred").cast("double")).alias("share_pred_1"),
    )
    return agg.select(*MONTHLY, "n_rows", "n_scored", "mean",
                      F.when(F.col("n_scored") >= 2, F.col("stddev")).alias("stddev"), "min", "max", "share_pred_1")


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ----

_LOG = "(SELECT DISTINCT * FROM score_log)"

_COUNTS = (
    "SELECT model_name, model_version, "
    "count_if(y_true = 0 AND y_pred = 0) AS tn, count_if(y_true = 0 AND y_pred = 1) AS fp, "
    "count_if(y_true = 1 AND y_pred = 0) AS fn, count_if(y_true = 1 AND y_pred = 1) AS tp, count(*) AS n "
    "FROM " + _LOG + " WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY 1, 2"
)

CONFUSION_MATRIX_SQL = (
    "WITH c AS (" + _COUNTS + ") "
    "SELECT model_name, model_version, 0 AS y_true, 0 AS y_pred, tn AS n FROM c UNION ALL "
    "SELECT model_name, model_version, 0, 1, fp FROM c UNION ALL "
    "SELECT model_name, model_version, 1, 0, fn FROM c UNION ALL "
    "SELECT model_name, model_version, 1, 1, tp FROM c"
)

CLASSIFICATION_METRICS_SQL = (
    "WITH c AS (" + _COUNTS + ") SELECT model_name, model_version, n, "
    "CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0 END AS accuracy, "
    "CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall FROM c"
)

CLASSIFICATION_REPORT_SQL = (
    "WITH c AS (" + _COUNTS + "), k AS ("
    "SELECT model_name, model_version, '0' AS class_label, "
    "CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r, "
    "tn + fp AS support, n FROM c UNION ALL "
    "SELECT model_name, model_version, '1', CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, "
    "CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, tp + fn, n FROM c), "
    "f AS (SELECT *, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1 FROM k) "
    "SELECT model_name, model_version, class_label, p AS precision, r AS recall, f1, support FROM f UNION ALL "
    "SELECT model_name, model_version, 'weighted avg', "
    "CASE WHEN sum(support) > 0 THEN sum(p * support) / sum(support) ELSE 0 END, "
    "CASE WHEN sum(support) > 0 THEN sum(r * support) / sum(support) ELSE 0 END, "
    "CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0 END, max(n) FROM f GROUP BY 1, 2"
)

_CUM = (
    "WITH s AS (SELECT model_name, model_version, score, count_if(y_true = 1) AS pos, count_if(y_true = 0) AS neg "
    "FROM " + _LOG + " WHERE y_true IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2, 3), "
    "cum AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, "
    "sum(pos) OVER (PARTITION BY model_name, model_version) AS P, "
    "sum(neg) OVER (PARTITION BY model_name, model_version) AS N FROM s "
    "WINDOW w AS (PARTITION BY model_name, model_version ORDER BY score DESC ROWS UNBOUNDED PRECEDING)) "
)

ROC_CURVE_POINTS_SQL = (
    _CUM + "SELECT model_name, model_version, score AS threshold, "
    "CASE WHEN N > 0 THEN cum_neg / N END AS fpr, CASE WHEN P > 0 THEN cum_pos / P END AS tpr FROM cum "
    "UNION ALL SELECT DISTINCT model_name, model_version, NULL, CASE WHEN N > 0 THEN 0.0 END, "
    "CASE WHEN P > 0 THEN 0.0 END FROM cum"
)

PRECISION_RECALL_POINTS_SQL = (
    _CUM + "SELECT model_name, model_version, score AS threshold, "
    "cum_pos / (cum_pos + cum_neg) AS precision, CASE WHEN P > 0 THEN cum_pos / P END AS recall FROM cum "
    "UNION ALL SELECT DISTINCT model_name, model_version, NULL, 1.0, 0.0 FROM cum"
)


def _pairwise_auc_sql(groups: str, extra_filter: str, score: str) -> str:
    return (
        "WITH r AS (SELECT * FROM (SELECT *, date_trunc('month', scored_at)::DATE AS month FROM " + _LOG + ") "
        "WHERE y_true IS NOT NULL AND " + score + " IS NOT NULL " + extra_filter + "), "
        "s AS (SELECT " + groups + ", " + score + " AS sc, count_if(y_true = 1) AS pos, count_if(y_true = 0) AS neg "
        "FROM r GROUP BY ALL), "
        "t AS (SELECT " + groups + ", sum(pos) AS P, sum(neg) AS N FROM s GROUP BY ALL), "
        "below AS (SELECT a." + groups.replace(", ", ", a.") + ", sum(a.pos * (coalesce((SELECT sum(b.neg) FROM s b WHERE "
        + " AND ".join(f"b.{g} = a.{g}" for g in groups.split(", "))
        + " AND b.sc < a.sc), 0) + 0.5 * a.neg)) AS num FROM s a GROUP BY ALL) "
        "SELECT t." + groups.replace(", ", ", t.") + ", CAST(P AS BIGINT) AS n_pos, CAST(N AS BIGINT) AS n_neg, "
        "CASE WHEN P > 0 AND N > 0 THEN num / (P * N) END AS auc FROM t JOIN below USING (" + groups + ")"
    )


MONTHLY_AUC_BY_MODEL_SQL = _pairwise_auc_sql("model_name, model_version, month", "", "score")

ROC_AUC_SQL = (
    "WITH a AS (" + _pairwise_auc_sql("model_name, model_version", "AND y_pred IS NOT NULL", "score") + "), "
    "b AS (" + _pairwise_auc_sql("model_name, model_version", "AND score IS NOT NULL", "y_pred") + ") "
    "SELECT a.model_name, a.model_version, a.n_pos, a.n_neg, a.auc AS auc_score, b.auc AS auc_pred "
    "FROM a JOIN b USING (model_name, model_version)"
)

SCORE_CLASS_BALANCE_SQL = (
    "SELECT model_name, model_version, count(*) AS n_rows, count_if(y_true = 1) AS n_pos, count_if(y_true = 0) AS n_neg, "
    "count_if(y_true IS NULL) AS n_unknown, "
    "CASE WHEN count_if(y_true = 1) > 0 THEN count_if(y_true = 0) / count_if(y_true = 1) END AS neg_pos_ratio "
    "FROM " + _LOG + " GROUP BY 1, 2"
)

SCORE_PROFILE_BY_MONTH_SQL = (
    "SELECT model_name, model_version, date_trunc('month', scored_at)::DATE AS month, count(*) AS n_rows, "
    "count(score) AS n_scored, avg(score) AS mean, CASE WHEN count(score) >= 2 THEN stddev_samp(score) END AS stddev, "
    "min(score) AS min, max(score) AS max, avg(y_pred) AS share_pred_1 FROM " + _LOG + " GROUP BY 1, 2, 3"
)

SCORE_DECILE_LIFT_SQL = """
WITH log AS (
  SELECT DISTINCT score_id, model_name, model_version, CAST(date_trunc('month', scored_at) AS DATE) AS month, score, y_true
  FROM score_log WHERE y_true IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY model_name, model_version, month ORDER BY score DESC) - 1 AS higher,
    count(*) OVER (PARTITION BY model_name, model_version, month) AS n,
    avg(y_true) OVER (PARTITION BY model_name, model_version, month) AS base
  FROM log
)
SELECT model_name, model_version, month, CAST(1 + (10 * higher) // n AS INTEGER) AS decile, count(*) AS n_rows,
  CAST(sum(y_true) AS BIGINT) AS n_pos, avg(score) AS mean_score, avg(y_true) AS pos_rate,
  CASE WHEN max(base) > 0 THEN avg(y_true) / max(base) END AS lift
FROM ranked GROUP BY 1, 2, 3, 4
"""
