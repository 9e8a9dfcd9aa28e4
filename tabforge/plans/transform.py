"""Reusable preprocessing: fit four rule sets on the control month, replay them anywhere.

``fit_transform_rules`` fits mode, mean, top-50 vocabulary and scaler rules in sequence
on the December extract (each step as if fitted on the previous step's output) and
applies them. The rules are saved as one rule table; ``apply_saved_rules`` and
``transform_all_months`` reload that table and apply it to drifted data without
refitting: rules for absent columns are skipped and reported, new columns pass
through, unseen categories get zeros in every indicator of their column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import split_columns
from tabforge.operators.latest import current_snapshot, one_row_per_key
from tabforge.operators.rules import RuleSet, apply_rules, fit_rules, read_rule_table
from tabforge.plans.extract import ID_COLUMNS, KEY, control_extract
from tabforge.session import data_tag, work_dir
from tabforge.sources.records import read_json_with_schema, write_records
from tabforge.sources.store import code_version, complete, input_state, new_attempt, publish, published
from tabforge.sources.tables import BATCH, FEATURES, read_table, table_path


def transform_paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    state = input_state(spark, [table_path(data_dir, FEATURES)])
    base = work_dir(spark, "transform", f"{data_tag(data_dir)}-{state}-{code_version()}")
    return {
        "base": base,
        "applied_values": base + "/applied/values",
        "applied_schema": base + "/applied/schema.json",
        "missing": base + "/applied/missing_rules",
        "history": base + "/history",
    }


def fit_transform(spark: SparkSession, df: DataFrame, exclude: Sequence[str] = ID_COLUMNS) -> RuleSet:
    """Fit the four rule sets on ``df``: strings categorical, numbers numeric, ``exclude`` left out."""
    cat, num = split_columns(df, exclude=list(exclude))
    return fit_rules(spark, df, cat, num, scale=True)


def ensure_transform_rules(spark: SparkSession, data_dir: str) -> str:
    """Fit and save the control month's rules once per state of the input files and code version; return their path.

    Each fit writes a fresh folder that is published when complete.
    """
    base = transform_paths(spark, data_dir)["base"] + "/rules"
    current = published(spark, base)
    if current and complete(spark, current):
        return current
    attempt = new_attempt(base)
    fit_transform(spark, control_extract(spark, data_dir)).save(spark, attempt)
    publish(spark, base, attempt)
    return attempt


def load_transform_rules(spark: SparkSession, data_dir: str) -> RuleSet:
    return RuleSet.load(spark, ensure_transform_rules(spark, data_dir))


def fit_transform_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """December extract with imputed columns, then ``enc`` and ``scl`` maps; rules saved."""
    ext = control_extract(spark, data_dir)
    rs = load_transform_rules(spark, data_dir)
    return apply_rules(ext, rs)


def save_and_reload_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved rule table, read back from storage."""
    return read_rule_table(spark, ensure_transform_rules(spark, data_dir))


def apply_saved_rules_frame(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The new batch (one row per customer) with the saved rules applied, and the skipped rules."""
    rs = load_transform_rules(spark, data_dir)
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY])
    return apply_rules(batch, rs), rs.missing_columns(batch)


def apply_saved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved rules to the new batch, export the result as JSON plus schema, read it back."""
    p = transform_paths(spark, data_dir)
    out, missing = apply_saved_rules_frame(spark, data_dir)
    spark.createDataFrame([(c,) for c in missing], "col_name string").coalesce(1).write.mode("overwrite").json(
        p["missing"]
    )
    write_records(out, spark, p["applied_values"], p["applied_schema"])
    return read_json_with_schema(spark, p["applied_values"], p["applied_schema"])


def transformed_by_month(rows: DataFrame, rs: RuleSet) -> DataFrame:
    """Rows with the rules applied, in order of month within partitions, as writing by month needs them.

    They are sorted before the maps make them many times as wide.
    """
    return apply_rules(rows.sortWithinPartitions("snapshot_month"), rs)


def transform_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the current feature table transformed by December's rules, written by month."""
    p = transform_paths(spark, data_dir)
    rs = load_transform_rules(spark, data_dir)
    cur = current_snapshot(read_table(spark, data_dir, FEATURES))
    out = transformed_by_month(cur, rs)
    out.write.mode("overwrite").partitionBy("snapshot_month").parquet(p["history"])
    back = spark.read.schema(out.schema).parquet(p["history"])
    return back.select(*out.columns)


PROBLEM_COLUMNS = (*ID_COLUMNS, "legacy_score")


def rule_numbers(rules: RuleSet, exclude: Sequence[str]) -> dict[tuple[str, str, str | None], float | None]:
    """(stage, column, value) -> number: 1 for a text used as fill, a vocabulary rank, a mean, mu or sigma."""
    out: dict[tuple[str, str, str | None], float | None] = {}
    out |= {("mode", c, fill): 1.0 for c, fill in rules.modes.items() if fill is not None}
    out |= {("vocabulary", c, value): float(rank) for c, entries in rules.vocab.items() for rank, (value, _) in enumerate(entries, start=1)}
    out |= {("mean", c, None): mean for c, mean in rules.means.items()}
    out |= {(stage, c, None): moments[k] for c, moments in rules.scaler.items() for k, stage in enumerate(("mu", "sigma"))}
    return {key: number for key, number in out.items() if key[1] not in exclude}


def compare_refitted_rules(spark: SparkSession, data_dir: str, exclude: Sequence[str] = PROBLEM_COLUMNS) -> DataFrame:
    """The saved December rules beside the same rules refitted on the new batch, to see whether a refit is due.

    Both sides are rule tables, of at most 50 entries per column, so they are matched on the driver.
    """
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY])
    saved = rule_numbers(load_transform_rules(spark, data_dir), exclude)
    refitted = rule_numbers(fit_transform(spark, batch, exclude), exclude)
    rows = [(*key, saved.get(key), refitted.get(key)) for key in {**saved, **refitted}]
    return spark.createDataFrame(rows, "stage string, col_name string, value string, saved double, refitted double")


def missing_rule_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rules whose column the new batch lacks (reported, then skipped)."""
    rs = load_transform_rules(spark, data_dir)
    missing = rs.missing_columns(read_table(spark, data_dir, BATCH))
    return spark.createDataFrame([(c,) for c in missing], "col_name string").select(F.col("col_name"))
