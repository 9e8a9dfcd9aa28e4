"""Dataset comparison and category drift against the control month's vocabulary.

Indicator statistics are derived from value counts instead of materializing one 0/1
column per vocabulary entry: an indicator over n rows with m matches has count n,
mean m/n, sample deviation sqrt(m (n - m) / (n (n - 1))), min 0 unless every row
matches and max 1 if any row matches. So a comparison costs one value count per
side, whatever the vocabulary size, plus one numeric profile per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import column_types
from tabforge.operators.counts import value_counts
from tabforge.operators.latest import current_snapshot, one_row_per_key
from tabforge.operators.rules import vocabulary_table
from tabforge.operators.stats import numeric_profile
from tabforge.plans.extract import CONTROL_MONTH, ID_COLUMNS, KEY, align_schemas_frames, cat_columns, control_extract
from tabforge.plans.serving import accepted_rows, validated_requests
from tabforge.session import data_tag, materialize, work_dir
from tabforge.sources.records import write_csv
from tabforge.sources.tables import BATCH, FEATURES, REQUESTS, read_table, sql_session

STATS = ["count", "mean", "stddev", "min", "max"]
NUMERIC = ("double", "int", "bigint")


def _side_profile(df: DataFrame, num_cols: list[str], vocab: DataFrame | None, counts: DataFrame | None) -> DataFrame:
    """``col_name, count, mean, stddev, min, max`` for numeric columns and vocabulary indicators.

    ``counts`` are the side's value counts of the categorical columns; each column's
    counts add up to the side's row count, so no separate count pass is needed.
    """
    parts = []
    if num_cols:
        parts.append(numeric_profile(df, num_cols).select("col_name", *STATS))
    if counts is not None and vocab is not None:
        rows = counts.groupBy("col_name").agg(F.sum("n").alias("n_rows"))
        hit = vocab.alias("v").join(
            counts.alias("c"),
            (F.col("v.col_name") == F.col("c.col_name")) & F.col("v.value").eqNullSafe(F.col("c.value")),
            "left",
        ).select(F.col("v.col_name").alias("src"), F.col("v.output_col").alias("col_name"),
                 F.coalesce(F.col("c.n"), F.lit(0)).alias("m"))
        ind = hit.join(rows.withColumnRenamed("col_name", "src"), "src", "left").fillna(0, ["n_rows"])
        parts.append(ind.select("col_name", *_indicator_stats(F.col("m"), F.col("n_rows"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _indicator_stats(m: Column, n: Column) -> list[Column]:
    has = n > 0
    mean = F.when(has, m / n)
    sd = F.when(n >= 2, F.sqrt(m * (n - m) / (n * (n - 1))))
    mn = F.when(has, F.when(m == n, F.lit(1.0)).otherwise(F.lit(0.0)))
    mx = F.when(has, F.when(m > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return [F.when(has, n).otherwise(F.lit(0)).cast("bigint").alias("count"), mean.alias("mean"), sd.alias("stddev"),
            mn.alias("min"), mx.alias("max")]


def analysed_columns(ctl: DataFrame, test: DataFrame, drop: list[str]) -> tuple[list[str], list[str]]:
    """(numeric, categorical) columns both sides have with the same type, less ``drop``."""
    a, b = dict(column_types(ctl)), dict(column_types(test))
    num, cat = [], []
    for c in ctl.columns:
        if c in drop or c not in b or a[c] != b[c]:
            continue
        if a[c] in NUMERIC:
            num.append(c)
        elif a[c] == "string":
            cat.append(c)
    return num, cat


def compare_frames(spark: SparkSession, ctl: DataFrame, test: DataFrame, drop: list[str],
                   out_dir: str | None = None) -> DataFrame:
    """Side-by-side profile of two datasets, indicators from the control's top-50 vocabulary.

    With ``out_dir`` the schema report and both profiles are written there as CSV.
    """
    num, cat = analysed_columns(ctl, test, drop)
    vocab = ctl_counts = test_counts = None
    if cat:
        # Read twice (vocabulary, indicator statistics), so computed once.
        ctl_counts = materialize(value_counts(ctl, cat))
        test_counts = value_counts(test, cat)
        top = vocabulary_table(ctl_counts)
        vocab = spark.createDataFrame(top.collect(), top.schema)  # at most 50 per column
    # One row per column or indicator; the result and the files below use them.
    pc = materialize(_side_profile(ctl, num, vocab, ctl_counts))
    pt = materialize(_side_profile(test, num, vocab, test_counts))
    out = pc.select("col_name", *[F.col(s).alias(f"ctl_{s}") for s in STATS]).join(
        pt.select("col_name", *[F.col(s).alias(f"test_{s}") for s in STATS]), "col_name", "full"
    )
    if out_dir:
        report = align_schemas_frames(spark, ctl, test).filter(F.col("status") != "shared")
        write_csv(report.coalesce(1), out_dir + "/schema_report")
        write_csv(pc, out_dir + "/control_profile")
        write_csv(pt, out_dir + "/test_profile")
    return out


def compare_sql(spark: SparkSession, control_sql: str, test_sql: str, drop: list[str] | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Compare the results of two SQL statements over the caller's catalog (tables or views)."""
    return compare_frames(spark, spark.sql(control_sql), spark.sql(test_sql), list(drop or []), out_dir)


def compare_control_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """December rows as delivered (control) against the new batch as delivered (test)."""
    snap = read_table(spark, data_dir, FEATURES)
    ctl = snap.filter(F.col("snapshot_month") == F.lit(CONTROL_MONTH).cast("date"))
    test = read_table(spark, data_dir, BATCH)
    out = work_dir(spark, "compare", data_tag(data_dir), "batch")
    return compare_frames(spark, ctl, test, ID_COLUMNS, out)


# December's customers by what became of them, as delivered.
RETAINED_TEXT, CHURNED_TEXT = (
    f"SELECT * FROM customer_snapshot WHERE snapshot_month = DATE'{CONTROL_MONTH}' "
    f"AND customer_key IN (SELECT customer_key FROM customer_targets WHERE churned = {churned})"
    for churned in (0, 1)
)


def compare_churned_to_retained(spark: SparkSession, data_dir: str, control: str = RETAINED_TEXT, test: str = CHURNED_TEXT) -> DataFrame:
    """Retained customers (control) against churned ones (test), each side selected by a SQL text."""
    out = work_dir(spark, "compare", data_tag(data_dir), "churned")
    return compare_sql(sql_session(spark, data_dir, control, test), control, test, ID_COLUMNS, out)


def compare_requests_to_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """December rows as delivered (control) against accepted scoring requests (test)."""
    snap = read_table(spark, data_dir, FEATURES)
    ctl = snap.filter(F.col("snapshot_month") == F.lit(CONTROL_MONTH).cast("date"))
    test = accepted_rows(validated_requests(read_table(spark, data_dir, REQUESTS)))
    out = work_dir(spark, "compare", data_tag(data_dir), "requests")
    return compare_frames(spark, ctl, test, ID_COLUMNS, out)


# ---- category drift ----------------------------------------------------------------------


def control_vocabulary(spark: SparkSession, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Categorical columns and their top-50 entries (col_name, rank, value) on the control extract."""
    cols = cat_columns(spark, data_dir)
    vocab = vocabulary_table(value_counts(control_extract(spark, data_dir, columns=cols), cols))
    return cols, [(r["col_name"], r["rank"], r["value"]) for r in vocab.collect()]


def _vocab_frame(spark: SparkSession, entries: list[tuple]) -> DataFrame:
    return spark.createDataFrame(entries, "col_name string, rank int, value string")


def unseen_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the new batch (one row per customer) outside the control vocabulary, per column."""
    cols, entries = control_vocabulary(spark, data_dir)
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY])
    counts = value_counts(batch, cols)
    vocab = _vocab_frame(spark, entries)
    seen = counts.alias("c").join(
        vocab.alias("v"),
        (F.col("c.col_name") == F.col("v.col_name")) & F.col("c.value").eqNullSafe(F.col("v.value")),
        "left",
    ).select(F.col("c.col_name").alias("col_name"), F.col("c.n").alias("n"), F.col("v.rank").isNull().alias("unseen"))
    agg = seen.groupBy("col_name").agg(
        F.sum("n").alias("n_test"), F.sum(F.when(F.col("unseen"), F.col("n")).otherwise(F.lit(0))).alias("n_unseen")
    )
    names = spark.createDataFrame([(c,) for c in cols], "col_name string")
    out = names.join(agg, "col_name", "left")
    n_test = F.coalesce(F.col("n_test"), F.lit(0)).cast("bigint")
    n_unseen = F.coalesce(F.col("n_unseen"), F.lit(0)).cast("bigint")
    return out.select("col_name", n_test.alias("n_test"), n_unseen.alias("n_unseen"),
                      F.when(n_test > 0, n_unseen / n_test).alias("share"))


def category_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month (six snapshot months and the new batch), share of rows per vocabulary entry and outside it."""
    cols, entries = control_vocabulary(spark, data_dir)
    hist = current_snapshot(read_table(spark, data_dir, FEATURES), columns=cols).select(
        F.col("snapshot_month").alias("month"), *cols
    )
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY]).select(
        F.col("snapshot_month").alias("month"), *cols
    )
    rows = hist.unionByName(batch)
    counts = value_counts(rows, cols, ids=["month"])
    totals = counts.groupBy("month", "col_name").agg(F.sum("n").alias("n_rows"))
    # Every (month, column, entry) appears, matched or not: the entries are a literal list.
    grid = totals.join(
        _vocab_frame(spark, entries).withColumnRenamed("value", "entry"), "col_name", "inner"
    )
    hit = grid.alias("g").join(
        counts.alias("c"),
        (F.col("g.month") == F.col("c.month")) & (F.col("g.col_name") == F.col("c.col_name"))
        & F.col("g.entry").eqNullSafe(F.col("c.value")),
        "left",
    ).select(F.col("g.month").alias("month"), F.col("g.col_name").alias("col_name"), F.col("g.rank").alias("rank"),
             F.col("g.entry").alias("value"), F.coalesce(F.col("c.n"), F.lit(0)).alias("n"), F.col("g.n_rows").alias("n_rows"))
    inside = hit.groupBy("month", "col_name").agg(F.sum("n").alias("n_in"))
    outside = totals.join(inside, ["month", "col_name"], "left").select(
        "month", "col_name", F.lit(0).alias("rank"), F.lit(None).cast("string").alias("value"),
        (F.col("n_rows") - F.coalesce(F.col("n_in"), F.lit(0))).alias("n"), "n_rows",
    )
    allrows = hit.unionByName(outside)
    return allrows.select(
        "month", "col_name", F.col("rank").cast("int").alias("rank"), "value", F.col("n").cast("bigint").alias("n"),
        (F.col("n") / F.col("n_rows")).alias("share"),
    )


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ----

_CAT = ["segment", "plan_name", "region_code", "home_city", "channel_pref"]
_CONTROL = (
    "(SELECT * FROM customer_snapshot WHERE snapshot_month = DATE '2026-12-01' "
    "QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY extracted_at DESC) = 1)"
)
_BATCH = "(SELECT * FROM scoring_batch QUALIFY row_number() OVER (PARTITION BY customer_key) = 1)"


def _long(src: str, ids: str = "") -> str:
    return " UNION ALL ".join(f"SELECT {ids}'{c}' AS col_name, CAST({c} AS VARCHAR) AS value FROM {src}" for c in _CAT)


_VOCAB = (
    "vocab AS (SELECT * FROM (SELECT col_name, value, row_number() OVER (PARTITION BY col_name ORDER BY n DESC, value ASC NULLS LAST) AS rank "
    "FROM (SELECT col_name, value, count(*) AS n FROM (" + _long(_CONTROL) + ") GROUP BY 1, 2)) WHERE rank <= 50)"
)

UNSEEN_CATEGORY_SHARE_SQL = (
    "WITH " + _VOCAB + ", t AS (" + _long(_BATCH) + ") "
    "SELECT t.col_name, count(*) AS n_test, count_if(v.rank IS NULL) AS n_unseen, count_if(v.rank IS NULL) / count(*) AS share "
    "FROM t LEFT JOIN vocab v ON t.col_name = v.col_name AND t.value IS NOT DISTINCT FROM v.value GROUP BY t.col_name"
)

_CURRENT = (
    "(SELECT snapshot_month AS month, * FROM customer_snapshot "
    "QUALIFY row_number() OVER (PARTITION BY customer_key, snapshot_month ORDER BY extracted_at DESC) = 1)"
)

CATEGORY_SHARE_BY_MONTH_SQL = (
    "WITH " + _VOCAB + ", r AS (" + _long(_CURRENT, "month, ") + " UNION ALL "
    + _long("(SELECT snapshot_month AS month, * FROM " + _BATCH + ")", "month, ") + "), "
    "tot AS (SELECT month, col_name, count(*) AS n_rows FROM r GROUP BY 1, 2), "
    "c AS (SELECT month, col_name, value, count(*) AS n FROM r GROUP BY 1, 2, 3), "
    "ins AS (SELECT tot.month, v.col_name, CAST(v.rank AS INTEGER) AS rank, v.value, CAST(coalesce(c.n, 0) AS BIGINT) AS n, tot.n_rows "
    "FROM tot JOIN vocab v ON tot.col_name = v.col_name LEFT JOIN c ON c.month = tot.month AND c.col_name = v.col_name "
    "AND c.value IS NOT DISTINCT FROM v.value) "
    "SELECT month, col_name, rank, value, n, n / n_rows AS share FROM ins UNION ALL "
    "SELECT tot.month, tot.col_name, 0, NULL, CAST(tot.n_rows - coalesce(sum(ins.n), 0) AS BIGINT), "
    "(tot.n_rows - coalesce(sum(ins.n), 0)) / tot.n_rows FROM tot LEFT JOIN ins ON ins.month = tot.month AND ins.col_name = tot.col_name "
    "GROUP BY tot.month, tot.col_name, tot.n_rows"
)

_NUM_SHARED = ["region_code", "balance", "tenure_months", "monthly_spend", "support_calls", "avg_txn_amt",
               "days_since_login", "has_card", "opted_in"]
_CAT_SHARED = ["segment", "plan_name", "home_city", "channel_pref", "autopay", "paperless"]


def _compare_sql(ctl: str, test: str, num: list[str], cat: list[str]) -> str:
    from tabforge.plans.extract import _NAMES, _long_num, _long_text

    def sides(fn, cols):
        return f"SELECT 'ctl' AS side, * FROM ({fn(ctl, cols)}) UNION ALL SELECT 'test', * FROM ({fn(test, cols)})"

    return (
        "WITH c AS (SELECT col_name, value, count(*) AS n FROM (" + _long_text(ctl, cat) + ") GROUP BY 1, 2), "
        "ranked AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY col_name ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c) WHERE rank <= 50), "
        "vocab AS (" + _NAMES + "), "
        "l AS (" + sides(_long_text, cat) + "), "
        "x AS (" + sides(_long_num, num) + " UNION ALL SELECT l.side, v.name, CAST((l.value IS NOT DISTINCT FROM v.value) AS DOUBLE) "
        "FROM l JOIN vocab v ON l.col_name = v.col_name), "
        "p AS (SELECT side, col_name, count(x) AS count, avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, "
        "min(x) AS min, max(x) AS max FROM x GROUP BY 1, 2) "
        "SELECT coalesce(a.col_name, b.col_name) AS col_name, a.count AS ctl_count, a.mean AS ctl_mean, a.stddev AS ctl_stddev, "
        "a.min AS ctl_min, a.max AS ctl_max, b.count AS test_count, b.mean AS test_mean, b.stddev AS test_stddev, "
        "b.min AS test_min, b.max AS test_max FROM (SELECT * FROM p WHERE side = 'ctl') a "
        "FULL JOIN (SELECT * FROM p WHERE side = 'test') b ON a.col_name = b.col_name"
    )


COMPARE_CONTROL_TEST_SQL = _compare_sql(
    "(SELECT * FROM customer_snapshot WHERE snapshot_month = DATE '2026-12-01')", "scoring_batch", _NUM_SHARED, _CAT_SHARED
)


def _requests_compare_sql() -> str:
    from tabforge.plans.serving import INGEST_SCORING_REQUESTS_SQL

    num = ["region_code", "balance", "credit_score", "tenure_months", "monthly_spend", "support_calls", "avg_txn_amt",
           "days_since_login", "has_card", "opted_in"]
    return _compare_sql(
        "(SELECT * FROM customer_snapshot WHERE snapshot_month = DATE '2026-12-01')",
        "(" + INGEST_SCORING_REQUESTS_SQL + ")", num, _CAT_SHARED,
    )


COMPARE_REQUESTS_TO_CONTROL_SQL = _requests_compare_sql()
