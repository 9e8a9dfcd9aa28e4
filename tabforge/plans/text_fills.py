"""The training table by older filling rules, for models whose inputs were prepared that way.

It differs from ``modeling`` in what counts as a value. NULL is a category like any other, so it can be the most
frequent one, and a category is filled in by its cleaned text: ``None`` for NULL, without ``+`` and ``$``, and with
``_`` for blanks and dots. That text may be one that no customer had. NaN is a number like any other, so a column with
any NaN has the mean NaN. Fields known to make trouble can be left out.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.columns import column_types
from tabforge.operators.counts import counts_after_fill, ranked, value_counts
from tabforge.operators.rules import RuleSet, vocabulary_table
from tabforge.plans.modeling import with_roles, apply_modeling_rules, joined_extract, modeling_paths
from tabforge.sources.store import new_attempt, publish
from tabforge.sources.tables import write_table

PROBLEM_FIELDS = ("legacy_score",)
NO_VALUE = "\0"  # equals no text: the indicator of NULL is 0 on every row


def fill_text(value: str | None) -> str:
    """What stands in for a missing category whose most frequent value is ``value``."""
    return str(value).translate(str.maketrans({"+": None, "$": None, " ": "_", ".": "_"}))


def fit_text_fills(spark: SparkSession, joined: DataFrame, rc: dict[str, list[str]], labels: list[str]) -> RuleSet:
    """Fills and vocabularies as rules that ``apply_modeling_rules`` replays."""
    rs, types = RuleSet(), dict(column_types(joined))
    if rc["cat"]:
        counts = value_counts(joined, rc["cat"]).persist()
        texts = {r["col_name"]: fill_text(r["value"]) for r in ranked(counts, 1).collect()}
        # A text that its column's type can't hold leaves NULL.
        held = spark.range(1).select(*[F.lit(texts.get(c)).try_cast(types[c]).cast("string").alias(c) for c in rc["cat"]]).first()
        rs.modes = {c: held[c] for c in rc["cat"]}
        fills = spark.createDataFrame(list(rs.modes.items()), "col_name string, fill string")
        rs.vocab = {c: [] for c in rc["cat"]}
        for r in sorted(vocabulary_table(counts_after_fill(counts, fills)).collect(), key=lambda r: r["rank"]):
            rs.vocab[r["col_name"]].append((NO_VALUE if r["value"] is None else r["value"], r["output_col"]))
        counts.unpersist()
    numbers = list(dict.fromkeys(rc["num"] + rc["num_model"]))
    if numbers:
        rs.means = joined.agg(*[F.avg(c).cast("double").alias(c) for c in numbers]).first().asDict()
    return with_roles(rs, joined, rc, labels)


def rebuild_original_training_table(spark: SparkSession, data_dir: str, problem_fields: tuple[str, ...] = PROBLEM_FIELDS) -> DataFrame:
    """Write the training table by these rules and return it. Model-only numbers among ``problem_fields`` are left out."""
    joined, rc, labels = joined_extract(spark, data_dir)
    rc = rc | {"num_model": [c for c in rc["num_model"] if c not in problem_fields]}
    joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
    base = modeling_paths(spark, data_dir)["base"] + "/text_fills"
    attempt = new_attempt(base)
    write_table(apply_modeling_rules(joined, fit_text_fills(spark, joined, rc, labels)), attempt)
    joined.unpersist()
    publish(spark, base, attempt)
    return spark.read.parquet(attempt)
