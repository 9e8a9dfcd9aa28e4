"""Model-ready training table: features joined to targets, flags fixed, imputed, encoded.

Steps, all on the control month's extract (latest ``extracted_at`` per customer):

1. left-join the targets file on ``customer_key`` (k target rows give k rows);
2. ``flag_default_false`` / ``flag_default_null`` columns: NULL -> 0;
3. ``flag_yn`` columns: ``flg_<c>`` = 1 exactly when the value is ``'Y'``;
4. ``cat`` columns: NULL -> the most frequent non-NULL value, then 0/1 indicators for the
   50 most frequent values, collected in map ``enc``;
5. ``num`` / ``num_model`` columns: NULL and NaN -> the mean (truncated for integers);
6. labels: NULL -> 0.

All fits use the joined rows. The fitted rules and the column roles are saved as a rule
table next to the training table, so new months are scored with the same treatment
without refitting (:func:`apply_modeling_rules`).
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import column_types, is_integral
from tabforge.operators.rules import RuleSet, enc_map, fit_rules
from tabforge.plans.extract import (
    KEY,
    KNOWN_ROLES,
    control_extract,
    field_roles,
    label_columns,
    role_columns,
    role_fits,
)
from tabforge.session import data_tag, work_dir
from tabforge.sources.store import code_version, complete, input_state, new_attempt, publish, published
from tabforge.sources.tables import FEATURES, ROLES, TARGETS, read_table, table_path, write_table

FLAG_ROLES = ("flag_default_false", "flag_default_null")
FEATURE_ROLES_ORDER = ("num", "num_model", "flag_default_false", "flag_default_null")


def modeling_paths(spark: SparkSession, data_dir: str, build: str | None = None) -> dict[str, str]:
    """Output folders for one input; the training table and its rules live in a build folder."""
    state = input_state(spark, [table_path(data_dir, t) for t in (FEATURES, ROLES, TARGETS)])
    base = work_dir(spark, "modeling", f"{data_tag(data_dir)}-{state}-{code_version()}")
    build = build or published(spark, base + "/dataset") or base + "/dataset/none"
    return {
        "base": base,
        "build": build,
        "training": build + "/training",
        "rules": build + "/rules",
        "config_report": build + "/config_report",
        "checks": base + "/checks",
    }


def config_report(spark: SparkSession, data_dir: str, roles: list[tuple[str, str]] | None = None) -> DataFrame:
    """Configuration problems: unknown roles, listed columns the extract lacks, numeric roles on text."""
    types = dict(column_types(read_table(spark, data_dir, FEATURES)))
    rows = []
    for f, t in sorted(roles if roles is not None else field_roles(spark, data_dir)):
        if t not in KNOWN_ROLES:
            rows.append((f, t, "unknown_role"))
        if f not in types:
            rows.append((f, t, "absent_column"))
        elif t in KNOWN_ROLES and not role_fits(t, types[f]):
            rows.append((f, t, "type_mismatch"))
    return spark.createDataFrame(rows, "field_nm string, role string, issue string")


def fit_modeling_rules(spark: SparkSession, joined: DataFrame, rc: dict[str, list[str]], labels: list[str]) -> RuleSet:
    """Mode, mean and vocabulary rules on the joined rows, plus the roles to replay them."""
    rs = fit_rules(spark, joined, rc["cat"], list(dict.fromkeys(rc["num"] + rc["num_model"])), scale=False)
    return with_roles(rs, joined, rc, labels)


def with_roles(rs: RuleSet, joined: DataFrame, rc: dict[str, list[str]], labels: list[str]) -> RuleSet:
    types = dict(column_types(joined))
    pos = 0
    for role in ("id", "cat", "num", "num_model", "flag_default_false", "flag_default_null", "flag_yn"):
        for c in rc[role]:
            pos += 1
            rs.roles[c] = (pos, role, types[c])
    for c in labels:
        pos += 1
        rs.roles[c] = (pos, "label", types[c])
    return rs


def _roles(rs: RuleSet) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {r: [] for r in KNOWN_ROLES + ["label"]}
    for c, (_, role, _) in sorted(rs.roles.items(), key=lambda kv: kv[1][0]):
        out[role].append(c)
    return out


def feature_names(rs: RuleSet) -> list[str]:
    """Feature order of the training table (without the key and labels), enc expanded."""
    rc = _roles(rs)
    names = []
    for role in FEATURE_ROLES_ORDER:
        names += [c for c in rc[role] if c not in names]
    for c in rc["cat"]:
        names += [n for _, n in rs.vocab.get(c, [])]
    names += [f"flg_{c}" for c in rc["flag_yn"]]
    return names


def apply_modeling_rules(df: DataFrame, rs: RuleSet, *, with_labels: bool = True, key: str = KEY) -> DataFrame:
    """The modeling treatment of ``df`` in one projection, without refitting.

    Features that ``df`` lacks are treated as NULL on every row (and so get the
    training fill); columns without a role are not features and are dropped.
    """
    rc = _roles(rs)
    train_types = {c: t for c, (_, _, t) in rs.roles.items()}
    types = dict(column_types(df))

    def src(c: str) -> tuple[Column, str]:
        if c in types:
            return F.col(c), types[c]
        return F.lit(None).cast(train_types[c]), train_types[c]

    def filled(c: str) -> Column:
        col, typ = src(c)
        if c in rs.modes and rs.modes[c] is not None:
            return F.coalesce(col, F.lit(rs.modes[c]).cast(typ))
        if c in rs.means and rs.means[c] is not None:
            m = rs.means[c]
            if is_integral(typ):
                return F.coalesce(col, F.lit(int(math.trunc(m))).cast(typ))
            if typ in ("double", "float"):
                return F.when(col.isNull() | F.isnan(col), F.lit(m).cast(typ)).otherwise(col)
            return F.coalesce(col, F.lit(m).cast(typ))
        return col

    out: list[Column] = [F.col(key)]
    done = set()
    for role in FEATURE_ROLES_ORDER:
        for c in rc[role]:
            if c in done:
                continue
            done.add(c)
            if role in FLAG_ROLES:
                col, typ = src(c)
                out.append(F.coalesce(col, F.lit(0).cast(typ)).alias(c))
            else:
                out.append(filled(c).alias(c))
    cat_filled = {c: filled(c) for c in rc["cat"]}
    cat_types = {c: src(c)[1] for c in rc["cat"]}
    out.append(enc_map(cat_filled, cat_types, rs, rc["cat"]).alias("enc"))
    for c in rc["flag_yn"]:
        col, _ = src(c)
        out.append(F.coalesce(col.cast("string") == F.lit("Y"), F.lit(False)).cast("int").alias(f"flg_{c}"))
    if with_labels:
        for c in rc["label"]:
            col, typ = src(c)
            out.append(F.coalesce(col, F.lit(0).cast(typ)).alias(c))
    return df.select(*out)


def modeling_frame(spark: SparkSession, data_dir: str,
                   roles: list[tuple[str, str]] | None = None) -> tuple[DataFrame, RuleSet]:
    """The training table (lazy) and its fitted rules."""
    joined, rc, labels = joined_extract(spark, data_dir, roles)
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    rs = fit_modeling_rules(spark, joined, rc, labels)
    return apply_modeling_rules(joined, rs), rs


def joined_extract(spark: SparkSession, data_dir: str,
                   roles: list[tuple[str, str]] | None = None) -> tuple[DataFrame, dict[str, list[str]], list[str]]:
    """The control month's extract with its targets, the columns of each role, and the labels."""
    snap = read_table(spark, data_dir, FEATURES)
    roles = roles if roles is not None else field_roles(spark, data_dir)
    rc = role_columns(roles, snap.columns, dict(column_types(snap)))
    used = [c for c in snap.columns if any(c in rc[r] for r in KNOWN_ROLES)]
    ext = control_extract(spark, data_dir, columns=used)
    targets = read_table(spark, data_dir, TARGETS)
    labels = label_columns(targets)
    return ext.join(targets.select(KEY, *labels), KEY, "left"), rc, labels


def ensure_modeling_dataset(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Write the training table and its rules once per state of the input files and code version.

    Returns (training table path, rules path). A rerun after a stop rewrites both;
    a completed output is reused.
    """
    p = modeling_paths(spark, data_dir)
    if complete(spark, p["training"]) and complete(spark, p["rules"]):
        return p["training"], p["rules"]
    # Build into a fresh folder and publish it when complete: a concurrent or stopped
    # build never leaves a half-written table where readers look.
    p = modeling_paths(spark, data_dir, build=new_attempt(p["base"] + "/dataset"))
    roles = field_roles(spark, data_dir)
    df, rs = modeling_frame(spark, data_dir, roles)
    config_report(spark, data_dir, roles).coalesce(1).write.mode("overwrite").json(p["config_report"])
    rs.save(spark, p["rules"])
    write_table(df, p["training"])
    publish(spark, p["base"] + "/dataset", p["build"])
    return p["training"], p["rules"]


def build_modeling_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write (or reuse) the model-ready training table and return it."""
    training, _ = ensure_modeling_dataset(spark, data_dir)
    return spark.read.parquet(training)


def modeling_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    _, rules = ensure_modeling_dataset(spark, data_dir)
    return RuleSet.load(spark, rules)


def training_checks(train: DataFrame, targets: DataFrame, rs: RuleSet, skip: tuple[str, ...] = ("legacy_score",)) -> DataFrame:
    """``check_name, n_failing, passed`` for the training table, in one pass and one join of keys."""
    rc = _roles(rs)
    scalar = [c for c in train.columns if c != "enc" and c not in skip]
    types = dict(column_types(train))

    def missing(c: str) -> Column:
        col = F.col(c)
        return col.isNull() | F.isnan(col) if types[c] in ("double", "float") else col.isNull()

    null_cell = F.lit(False)
    for c in scalar:
        null_cell = null_cell | missing(c)
    null_cell = null_cell | F.col("enc").isNull() | F.exists(F.map_values("enc"), lambda v: v.isNull())
    binary_cols = [c for c in rc["flag_default_false"] + rc["flag_default_null"] if c in types]
    binary_cols += [f"flg_{c}" for c in rc["flag_yn"]] + ["churned"]
    non_binary = F.exists(F.map_values("enc"), lambda v: ~v.isin(0, 1))
    for c in binary_cols:
        non_binary = non_binary | ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))
    # Rows are checked where they are read; only four numbers per key are shuffled.
    per_key = train.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(null_cell).alias("null_cell"), F.count_if(non_binary).alias("non_binary")
    )
    keys = targets.select(KEY).distinct().withColumn("_t", F.lit(True))
    agg = per_key.join(keys, KEY, "left").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("null_cell", "non_binary")],
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("repeated_key"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("_n"))), F.lit(0)).alias("no_target"),
    )
    names = ["null_cell", "non_binary", "repeated_key", "no_target"]
    cells = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).alias("n_failing")) for n in names])
    return agg.select(F.inline(cells)).withColumn("passed", F.col("n_failing") == 0)


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the training table and write the results next to it."""
    training, rules = ensure_modeling_dataset(spark, data_dir)
    checks = training_checks(spark.read.parquet(training), read_table(spark, data_dir, TARGETS), RuleSet.load(spark, rules))
    path = modeling_paths(spark, data_dir)["checks"]
    checks.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema("check_name string, n_failing bigint, passed boolean").json(path)
