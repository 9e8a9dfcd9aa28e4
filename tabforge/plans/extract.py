"""Jobs over the monthly feature extract and the targets file.

Each public job takes ``(spark, data_dir)`` and returns a lazy DataFrame. The
control month's extract is December 2026: the rows of that month, keeping the
latest ``extracted_at`` per customer (re-extracts supersede first deliveries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import column_type_table, column_types, split_columns
from tabforge.functions.labels import with_indicator_names
from tabforge.operators.counts import modes, ranked, value_counts
from tabforge.operators.latest import current_snapshot, month_extract
from tabforge.operators.rules import numeric_rule_table, vocabulary_table
from tabforge.operators.stats import numeric_profile
from tabforge.sources.tables import BATCH, FEATURES, ROLES, TARGETS, read_table

CONTROL_MONTH = "2026-12-01"
KEY = "customer_key"
# Identifier columns that are numeric by type but carry no quantity.
ID_COLUMNS = ["customer_key", "household_id"]
# The seven column roles a field configuration may assign.
KNOWN_ROLES = ["id", "cat", "flag_default_false", "flag_default_null", "flag_yn", "num", "num_model"]
YN_COLUMNS_DEFAULT = ["autopay", "paperless"]


# ---- inputs ------------------------------------------------------------------


def control_extract(spark: SparkSession, data_dir: str, month: str = CONTROL_MONTH,
                    columns: list[str] | None = None) -> DataFrame:
    """The control month's extract; ``columns`` limits what is read (key and version always)."""
    return month_extract(read_table(spark, data_dir, FEATURES), month, columns=columns)


def field_roles(spark: SparkSession, data_dir: str) -> list[tuple[str, str]]:
    """Distinct ``(field_nm, type)`` pairs of the field configuration.

    The configuration is a handful of rows (one per feature), so it is collected.
    """
    rows = read_table(spark, data_dir, ROLES).select("field_nm", "type").distinct().collect()
    return [(r["field_nm"], r["type"]) for r in rows]


# Roles whose columns must hold numbers; given to a text column they are configuration errors.
NUMERIC_ROLES = ("num", "num_model", "flag_default_false", "flag_default_null")


def role_fits(role: str, type_name: str | None) -> bool:
    return role not in NUMERIC_ROLES or type_name in ("double", "int", "bigint", "smallint", "tinyint", "float")


def role_columns(roles: list[tuple[str, str]], schema_cols: list[str],
                 types: dict[str, str] | None = None) -> dict[str, list[str]]:
    """Role -> used columns, in the extract's column order.

    Unknown roles, absent columns and (with ``types``) numeric roles on non-numeric
    columns are dropped; :func:`tabforge.plans.modeling.config_report` lists them.
    """
    out: dict[str, list[str]] = {r: [] for r in KNOWN_ROLES}
    pairs = {(f, t) for f, t in roles}
    for c in schema_cols:
        for r in KNOWN_ROLES:
            if (c, r) in pairs and c not in out[r] and (types is None or role_fits(r, types.get(c))):
                out[r].append(c)
    return out


def cat_columns(spark: SparkSession, data_dir: str) -> list[str]:
    schema_cols = read_table(spark, data_dir, FEATURES).columns
    return role_columns(field_roles(spark, data_dir), schema_cols)["cat"]


def num_role_columns(spark: SparkSession, data_dir: str) -> list[str]:
    snap = read_table(spark, data_dir, FEATURES)
    schema_cols = snap.columns
    rc = role_columns(field_roles(spark, data_dir), schema_cols, dict(column_types(snap)))
    return [c for c in schema_cols if c in rc["num"] or c in rc["num_model"]]


def numeric_feature_columns(df: DataFrame) -> list[str]:
    return split_columns(df, exclude=ID_COLUMNS)[1]


# ---- value counts and fitted rules ---------------------------------------------


def value_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per value of each categorical and Y/N column, all rows as delivered, one pass."""
    snap = read_table(spark, data_dir, FEATURES)
    schema_cols = snap.columns
    rc = role_columns(field_roles(spark, data_dir), schema_cols)
    cols = [c for c in schema_cols if c in rc["cat"] or c in rc["flag_yn"]]
    return value_counts(snap, cols).select("col_name", "value", "n")


def indicator_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of every categorical column with its rank, label and indicator name."""
    snap = read_table(spark, data_dir, FEATURES)
    cols = cat_columns(spark, data_dir)
    ranked_all = ranked(value_counts(snap, cols, count_col="n_rows"), count_col="n_rows")
    named = with_indicator_names(ranked_all)
    return named.select(
        "col_name", "value", F.col("rank").cast("int").alias("rank"), "n_rows", "label", "name"
    )


def fit_mode_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent non-NULL value (as text) per categorical column of the control extract."""
    cols = cat_columns(spark, data_dir)
    ext = control_extract(spark, data_dir, columns=cols)
    names = spark.createDataFrame([(c,) for c in cols], "col_name string")
    best = modes(value_counts(ext, cols))
    return names.join(best, "col_name", "left").select(
        "col_name", "value", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def fit_mean_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each num / num_model column of the control extract and the fill it implies."""
    cols = num_role_columns(spark, data_dir)
    ext = control_extract(spark, data_dir, columns=cols)
    return numeric_rule_table(ext, cols).select("col_name", "n", "mean", "fill")


def fit_vocabulary_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-50 values (NULL a value) of each categorical column of the control extract."""
    cols = cat_columns(spark, data_dir)
    ext = control_extract(spark, data_dir, columns=cols)
    return vocabulary_table(value_counts(ext, cols)).select("col_name", "rank", "value", "n", "output_col")


def fit_scaler_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric column of the control extract, not imputed."""
    cols = numeric_feature_columns(read_table(spark, data_dir, FEATURES))
    ext = control_extract(spark, data_dir, columns=cols)
    prof = numeric_profile(ext, cols)
    return prof.select(
        "col_name",
        F.col("count").alias("n"),
        F.when(F.col("count") > 0, F.col("mean")).alias("mu"),
        F.col("stddev").alias("sigma"),
    )


def approx_vocabulary(spark: SparkSession, data_dir: str, k: int = 50, tracked: int = 10000) -> DataFrame:
    """Approximate top-``k`` values and counts per categorical column of the control extract.

    One pass of mergeable frequent-item sketches (``approx_top_k``), one per column,
    combined across tasks; no per-value table is shuffled. Counts are within a few
    times R / ``tracked`` of the truth (R the extract's rows), so 10,000 tracked items
    keep them well inside 0.001 R. NULL is tracked as a value.
    """
    from tabforge.operators.counts import long_values

    cols = cat_columns(spark, data_dir)
    ext = control_extract(spark, data_dir, columns=cols)
    top = long_values(ext, cols).groupBy("col_name").agg(
        F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top")
    )
    items = top.select("col_name", F.inline("top")).select(
        "col_name", F.col("item").alias("value"), F.col("count").cast("bigint").alias("n_approx")
    )
    return ranked(items, k, count_col="n_approx").select(
        "col_name", F.col("rank").cast("int").alias("rank"), "value", "n_approx"
    )


# ---- profiles -------------------------------------------------------------------


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric column, all rows."""
    snap = read_table(spark, data_dir, FEATURES)
    prof = numeric_profile(snap, numeric_feature_columns(snap))
    return prof.select("col_name", "count", "mean", "stddev", "min", "max")


def monthly_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile per snapshot month over the current (merged) feature table."""
    snap = read_table(spark, data_dir, FEATURES)
    cols = numeric_feature_columns(snap)
    cur = current_snapshot(snap, columns=cols)
    prof = numeric_profile(cur, cols, ids=["snapshot_month"])
    return prof.select("snapshot_month", "col_name", "n_rows", "n_missing", "count", "mean", "stddev", "min", "max")


def numeric_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month shift of each numeric column's mean (in control deviations) and missing rate."""
    prof = monthly_profile_history(spark, data_dir)
    ctl = prof.select(
        F.col("snapshot_month").alias("ctl_month"),
        "col_name",
        F.col("mean").alias("ctl_mean"),
        F.col("stddev").alias("ctl_sd"),
        (F.col("n_missing") / F.col("n_rows")).alias("ctl_miss"),
    )
    test = prof.select(
        F.add_months(F.col("snapshot_month"), -1).alias("ctl_month"),
        F.col("snapshot_month").alias("test_month"),
        "col_name",
        F.col("mean").alias("test_mean"),
        (F.col("n_missing") / F.col("n_rows")).alias("test_miss"),
    )
    j = ctl.join(test, ["ctl_month", "col_name"], "inner")
    shift = F.when(
        (F.col("ctl_sd") != 0) & F.col("ctl_sd").isNotNull() & F.col("ctl_mean").isNotNull() & F.col("test_mean").isNotNull(),
        (F.col("test_mean") - F.col("ctl_mean")) / F.col("ctl_sd"),
    )
    return j.select(
        "ctl_month", "test_month", "col_name", "ctl_mean", "test_mean",
        shift.alias("shift"), (F.col("test_miss") - F.col("ctl_miss")).alias("missing_change"),
    )


def merge_snapshot_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current feature table: one row per (customer_key, snapshot_month), newest extract wins."""
    return current_snapshot(read_table(spark, data_dir, FEATURES))


# ---- targets ----------------------------------------------------------------------


def label_columns(targets: DataFrame) -> list[str]:
    return [c for c in targets.columns if c not in (KEY, "__index_level_0__")]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positives, negatives and missing values of each label, with the negative/positive ratio."""
    t = read_table(spark, data_dir, TARGETS)
    labels = label_columns(t)
    longv = t.select(*[F.col(c).cast("double").alias(c) for c in labels]).unpivot([], labels, "label", "y")
    agg = longv.groupBy("label").agg(
        F.count_if(F.col("y") == 1).alias("n_pos"),
        F.count_if(F.col("y") == 0).alias("n_neg"),
        F.count_if(F.col("y").isNull()).alias("n_null"),
    )
    agg = spark.createDataFrame([(c,) for c in labels], "label string").join(agg, "label", "left").fillna(0)
    return agg.select(
        "label", "n_pos", "n_neg", "n_null",
        F.when(F.col("n_pos") > 0, F.col("n_neg") / F.col("n_pos")).alias("neg_pos_ratio"),
    )


def target_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target keys listed more than once, with conflicting labels, or absent from every extract."""
    t = read_table(spark, data_dir, TARGETS)
    per_key = t.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.col("churned")).alias("n_churned_values"),
    )
    snap_keys = read_table(spark, data_dir, FEATURES).select(KEY).distinct().withColumn("_hit", F.lit(True))
    j = per_key.join(snap_keys, KEY, "left")
    out = j.select(
        KEY, "n_rows", "n_churned_values",
        (F.col("n_churned_values") > 1).alias("conflict"),
        F.coalesce(F.col("_hit"), F.lit(False)).alias("in_snapshot"),
    )
    return out.filter((F.col("n_rows") > 1) | ~F.col("in_snapshot"))


# ---- schema and configuration ---------------------------------------------------------


def column_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the new batch sorted into categorical / numeric / other, ids excluded."""
    return column_type_table(spark, read_table(spark, data_dir, BATCH), exclude=ID_COLUMNS)


def resolve_field_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured (field, role) with its multiplicity and whether it is known, present and used."""
    roles = read_table(spark, data_dir, ROLES)
    present = spark.createDataFrame(
        [(c,) for c in read_table(spark, data_dir, FEATURES).columns], "field_nm string"
    ).withColumn("present", F.lit(True))
    known = F.col("type").isin(KNOWN_ROLES)
    g = roles.groupBy("field_nm", "type").agg(F.count(F.lit(1)).alias("n_listed"))
    j = g.join(F.broadcast(present), "field_nm", "left")
    return j.select(
        "field_nm", F.col("type").alias("role"), "n_listed", known.alias("known"),
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
        (known & F.coalesce(F.col("present"), F.lit(False))).alias("used"),
    )


def align_schemas_frames(spark: SparkSession, ctl: DataFrame, test: DataFrame) -> DataFrame:
    """One row per column name of either side with both types and a status."""
    a = dict(column_types(ctl))
    b = dict(column_types(test))
    names = list(ctl.columns) + [c for c in test.columns if c not in a]
    rows = []
    for c in names:
        ta, tb = a.get(c), b.get(c)
        if ta is not None and tb is not None:
            status = "shared" if ta == tb else "type_mismatch"
        else:
            status = "control_only" if tb is None else "test_only"
        rows.append((c, ta, tb, status))
    return spark.createDataFrame(rows, "col_name string, ctl_type string, test_type string, status string")


def align_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema comparison of the feature extract (control) and the new batch (test)."""
    return align_schemas_frames(spark, read_table(spark, data_dir, FEATURES), read_table(spark, data_dir, BATCH))


# ---- the same results stated in SQL (DuckDB dialect), used by the tests ----

_CONTROL = (
    "(SELECT * FROM customer_snapshot WHERE snapshot_month = DATE '2026-12-01' "
    "QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY extracted_at DESC) = 1)"
)
_CAT = ["segment", "plan_name", "region_code", "home_city", "channel_pref"]
_NUM_ROLE = ["balance", "tenure_months", "monthly_spend", "credit_score", "support_calls",
             "avg_txn_amt", "days_since_login", "legacy_score"]
_NUMERIC = ["region_code", "balance", "credit_score", "tenure_months", "monthly_spend", "support_calls",
            "avg_txn_amt", "days_since_login", "legacy_score", "has_card", "fax_opt_in", "opted_in"]
_INT_COLS = ["region_code", "credit_score", "tenure_months", "support_calls", "days_since_login",
             "has_card", "fax_opt_in", "opted_in"]


def _long_text(src: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{c}' AS col_name, CAST({c} AS VARCHAR) AS value FROM {src}" for c in cols)


def _long_num(src: str, cols: list[str], ids: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {ids}'{c}' AS col_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS x FROM {src}"
        for c in cols
    )


VALUE_COUNTS_SQL = (
    "SELECT col_name, value, count(*) AS n FROM ("
    + _long_text("customer_snapshot", _CAT + ["autopay", "paperless"])
    + ") GROUP BY col_name, value"
)

FIT_MODE_RULES_SQL = (
    "WITH c AS (SELECT col_name, value, count(*) AS n FROM (" + _long_text(_CONTROL, _CAT) + ") "
    "WHERE value IS NOT NULL GROUP BY 1, 2), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY col_name ORDER BY n DESC, value) AS rk FROM c), "
    "cols AS (SELECT unnest(" + str(_CAT) + ") AS col_name) "
    "SELECT cols.col_name, r.value, CAST(coalesce(r.n, 0) AS BIGINT) AS n FROM cols LEFT JOIN r "
    "ON cols.col_name = r.col_name AND r.rk = 1"
)

FIT_MEAN_RULES_SQL = (
    "SELECT col_name, count(x) AS n, avg(x) AS mean, "
    "CASE WHEN col_name IN (" + ", ".join(f"'{c}'" for c in _INT_COLS) + ") THEN trunc(avg(x)) ELSE avg(x) END AS fill "
    "FROM (" + _long_num(_CONTROL, _NUM_ROLE) + ") GROUP BY col_name"
)

FIT_SCALER_RULES_SQL = (
    "SELECT col_name, count(x) AS n, avg(x) AS mu, "
    "CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS sigma "
    "FROM (" + _long_num(_CONTROL, _NUMERIC) + ") GROUP BY col_name"
)

PROFILE_COLUMNS_SQL = (
    "SELECT col_name, count(x) AS count, avg(x) AS mean, "
    "CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min, max(x) AS max "
    "FROM (" + _long_num("customer_snapshot", _NUMERIC) + ") GROUP BY col_name"
)

_CURRENT = (
    "(SELECT * FROM customer_snapshot "
    "QUALIFY row_number() OVER (PARTITION BY customer_key, snapshot_month ORDER BY extracted_at DESC) = 1)"
)

MERGE_SNAPSHOT_CORRECTIONS_SQL = "SELECT * FROM " + _CURRENT

MONTHLY_PROFILE_HISTORY_SQL = (
    "SELECT snapshot_month, col_name, count(*) AS n_rows, count(*) - count(x) AS n_missing, count(x) AS count, "
    "avg(x) AS mean, CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS stddev, min(x) AS min, max(x) AS max "
    "FROM (" + _long_num(_CURRENT, _NUMERIC, ids="snapshot_month, ") + ") GROUP BY snapshot_month, col_name"
)

NUMERIC_DRIFT_BY_MONTH_SQL = (
    "WITH p AS (" + MONTHLY_PROFILE_HISTORY_SQL + ") "
    "SELECT a.snapshot_month AS ctl_month, b.snapshot_month AS test_month, a.col_name, "
    "a.mean AS ctl_mean, b.mean AS test_mean, "
    "CASE WHEN a.stddev <> 0 AND a.mean IS NOT NULL AND b.mean IS NOT NULL THEN (b.mean - a.mean) / a.stddev END AS shift, "
    "CAST(b.n_missing AS DOUBLE) / b.n_rows - CAST(a.n_missing AS DOUBLE) / a.n_rows AS missing_change "
    "FROM p a JOIN p b ON a.col_name = b.col_name AND b.snapshot_month = CAST(a.snapshot_month + INTERVAL 1 MONTH AS DATE)"
)

CLASS_BALANCE_SQL = (
    "SELECT label, count_if(y = 1) AS n_pos, count_if(y = 0) AS n_neg, count_if(y IS NULL) AS n_null, "
    "CASE WHEN count_if(y = 1) > 0 THEN CAST(count_if(y = 0) AS DOUBLE) / count_if(y = 1) END AS neg_pos_ratio "
    "FROM (SELECT 'churned' AS label, CAST(churned AS DOUBLE) AS y FROM customer_targets "
    "UNION ALL SELECT 'upgraded', CAST(upgraded AS DOUBLE) FROM customer_targets) GROUP BY label"
)

TARGET_KEY_CONFLICTS_SQL = (
    "WITH k AS (SELECT customer_key, count(*) AS n_rows, count(DISTINCT churned) AS n_churned_values "
    "FROM customer_targets GROUP BY customer_key), "
    "s AS (SELECT DISTINCT customer_key FROM customer_snapshot) "
    "SELECT k.customer_key, k.n_rows, k.n_churned_values, k.n_churned_values > 1 AS conflict, "
    "s.customer_key IS NOT NULL AS in_snapshot FROM k LEFT JOIN s ON k.customer_key = s.customer_key "
    "WHERE k.n_rows > 1 OR s.customer_key IS NULL"
)

_NAMES = (
    "SELECT *, CASE WHEN dup = 1 THEN base ELSE base || '__' || CAST(dup AS VARCHAR) END AS name FROM ("
    "SELECT *, row_number() OVER (PARTITION BY col_name, lower(base) ORDER BY rank) AS dup FROM ("
    "SELECT *, 'enc_' || col_name || '_' || label AS base FROM ("
    "SELECT *, coalesce(translate(value, ' .-+$', '___'), 'None') AS label FROM ranked)))"
)

INDICATOR_LABELS_SQL = (
    "WITH c AS (SELECT col_name, value, count(*) AS n_rows FROM (" + _long_text("customer_snapshot", _CAT) + ") GROUP BY 1, 2), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY col_name ORDER BY n_rows DESC, value ASC NULLS LAST) AS INT) AS rank FROM c) "
    "SELECT col_name, value, rank, n_rows, label, name FROM (" + _NAMES + ")"
)

FIT_VOCABULARY_RULES_SQL = (
    "WITH c AS (SELECT col_name, value, count(*) AS n FROM (" + _long_text(_CONTROL, _CAT) + ") GROUP BY 1, 2), "
    "ranked AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY col_name ORDER BY n DESC, value ASC NULLS LAST) AS INT) AS rank FROM c) WHERE rank <= 50) "
    "SELECT col_name, rank, value, n, name AS output_col FROM (" + _NAMES + ")"
)

_DUCK_TYPES = (
    "CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' "
    "ELSE lower(column_type) END"
)

RESOLVE_FIELD_ROLES_SQL = (
    "SELECT field_nm, type AS role, count(*) AS n_listed, "
    "type IN (" + ", ".join(f"'{r}'" for r in KNOWN_ROLES) + ") AS known, "
    "field_nm IN (SELECT column_name FROM (DESCRIBE customer_snapshot)) AS present, "
    "type IN (" + ", ".join(f"'{r}'" for r in KNOWN_ROLES) + ") "
    "AND field_nm IN (SELECT column_name FROM (DESCRIBE customer_snapshot)) AS used "
    "FROM field_roles GROUP BY field_nm, type"
)

COLUMN_TYPE_SPLIT_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name AS col_name, "
    + _DUCK_TYPES + " AS data_type, "
    "CASE WHEN column_name IN ('customer_key', 'household_id') THEN 'excluded' "
    "WHEN column_type = 'VARCHAR' THEN 'categorical' "
    "WHEN column_type IN ('DOUBLE', 'INTEGER', 'BIGINT') THEN 'numeric' ELSE 'other' END AS kind "
    "FROM (DESCRIBE scoring_batch)"
)

ALIGN_SCHEMAS_SQL = (
    "WITH a AS (SELECT column_name, " + _DUCK_TYPES + " AS t FROM (DESCRIBE customer_snapshot)), "
    "b AS (SELECT column_name, " + _DUCK_TYPES + " AS t FROM (DESCRIBE scoring_batch)) "
    "SELECT coalesce(a.column_name, b.column_name) AS col_name, a.t AS ctl_type, b.t AS test_type, "
    "CASE WHEN a.t IS NOT NULL AND b.t IS NOT NULL THEN CASE WHEN a.t = b.t THEN 'shared' ELSE 'type_mismatch' END "
    "WHEN b.t IS NULL THEN 'control_only' ELSE 'test_only' END AS status "
    "FROM a FULL JOIN b ON a.column_name = b.column_name"
)
