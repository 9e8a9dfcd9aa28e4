"""The older filling rules on hand-made rows, and the whole table beside the current one."""

import math

from tabforge.plans.modeling import apply_modeling_rules, build_modeling_dataset
from tabforge.plans.text_fills import fill_text, fit_text_fills, rebuild_original_training_table

ROLES = {"id": ["customer_key"], "cat": ["plan", "region", "city"], "num": ["balance", "credit", "spend"], "num_model": [],
         "flag_default_false": [], "flag_default_null": [], "flag_yn": []}


def test_fill_text():
    assert [fill_text(v) for v in ("Plus+ 2.5$", "a-b", None, "")] == ["Plus_2_5", "a-b", "None", ""]


def test_fills_count_null_and_nan_as_values(spark):
    nan = float("nan")
    rows = [(1, "Plus+ 25", None, None, nan, 10, 1.0, 1), (2, "Plus+ 25", None, None, None, 13, None, 0),
            (3, None, 7, None, 2.0, None, 4.0, None), (4, "Basic", None, "Rome", 3.0, 12, 1.0, 0)]
    joined = spark.createDataFrame(rows, "customer_key long, plan string, region int, city string, balance double, credit int, spend double, churned long")
    rules = fit_text_fills(spark, joined, ROLES, ["churned"])
    got = {r["customer_key"]: r for r in apply_modeling_rules(joined, rules).collect()}
    names = {c: {v: n for v, n in rules.vocab[c]} for c in ROLES["cat"]}
    # The most frequent plan is filled in by its cleaned text, which no customer had; NULL cities become "None".
    assert got[3]["enc"][names["plan"]["Plus_25"]] == 1 and got[1]["enc"][names["plan"]["Plus_25"]] == 0
    assert got[1]["enc"][names["city"]["None"]] == 1 and set(names["city"]) == {"None", "Rome"}
    # "None" is no number: regions stay NULL, and their indicator is 0 on every row.
    missing = next(n for v, n in rules.vocab["region"] if v != "7")
    assert len(rules.vocab["region"]) == 2 and all(r["enc"][missing] == 0 for r in got.values()) and got[3]["enc"][names["region"]["7"]] == 1
    assert math.isnan(got[2]["balance"]) and math.isnan(got[1]["balance"]) and got[3]["balance"] == 2.0
    assert got[3]["credit"] == 11 and got[2]["spend"] == 2.0 and got[3]["churned"] == 0


def test_rows_and_columns_are_those_of_the_training_table(spark, sf0001):
    old, new = rebuild_original_training_table(spark, sf0001), build_modeling_dataset(spark, sf0001)
    assert old.columns == [c for c in new.columns if c != "legacy_score"]
    keys = [sorted(r[0] for r in df.select("customer_key").collect()) for df in (old, new)]
    assert keys[0] == keys[1]
