"""Model-ready table on dirty data, feature codes and a small model package."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tabforge.plans import training
from tabforge.plans.modeling import build_modeling_dataset, check_training_table, feature_names, modeling_rules
from tabforge.plans.training import features_of


@pytest.fixture(scope="module")
def odd_dir():
    """The small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def test_modeling_table_on_dirty_rows(spark, odd_dir):
    df = build_modeling_dataset(spark, odd_dir)
    rs = modeling_rules(spark, odd_dir)
    cols = [c for c in df.columns if c not in ("enc", "legacy_score")]
    nulls = df.select([F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first().asDict()
    assert all(v == 0 for v in nulls.values()), nulls
    assert df.filter(~F.col("churned").isin(0, 1) | ~F.col("upgraded").isin(0.0, 1.0)).count() == 0
    names = [n for _, n in rs.vocab["plan_name"]]
    assert len(names) <= 50 and len({n.lower() for n in names}) == len(names)
    assert df.columns[:2] == ["customer_key", "balance"] and df.columns[-2:] == ["churned", "upgraded"]
    feats = features_of(rs)
    assert "churned" not in feats and "customer_key" not in feats and "upgraded" not in feats
    assert feature_names(rs)[: len(feats)] == feats


def test_check_training_table_runs(spark, odd_dir):
    rows = {r["check_name"]: r for r in check_training_table(spark, odd_dir).collect()}
    assert set(rows) == {"null_cell", "non_binary", "repeated_key", "no_target"}
    assert rows["null_cell"]["n_failing"] == 0 and rows["non_binary"]["passed"]


@pytest.fixture(scope="module")
def package(spark, sf0001):
    """A whole package from the smallest tables, tuned on few trees."""
    search = {"learning_rates": [0.3], "leaf_budgets": [4, 8], "max_trees": 6, "patience": 3}
    return training.load_package(spark, training.ensure_model_package(spark, sf0001, "churned", name="few_trees", search=search))
