"""Hand-computed edge cases for labels, modes, means, vocabularies and scaling."""

import math

import pytest

from tabforge.functions.labels import with_indicator_names
from tabforge.operators.rules import RuleSet, apply_rules, fit_rules
from tabforge.operators.stats import filled_moments

TINY = [
    (1, "New York", None, 1, 10.0, 5.0, "Y"),
    (2, "New York", None, 2, 20.0, 5.0, "N"),
    (3, "St. Louis", None, 2, 30.0, 5.0, "y"),
    (4, None, "a-b", None, None, 5.0, None),
    (5, "New York", "a b", 2, 40.0, 5.0, "Y"),
]
TINY_SCHEMA = "id int, city string, tier string, age int, spend double, flat double, yn string"


@pytest.fixture(scope="module")
def tiny(spark):
    return spark.createDataFrame(TINY, TINY_SCHEMA)


def names_of(spark, values):
    """Indicator names of (column, value) pairs, ranked in the order given."""
    rows = spark.createDataFrame([(c, v, i) for i, (c, v) in enumerate(values)], "col_name string, value string, rank int")
    return [r["name"] for r in with_indicator_names(rows).orderBy("rank").collect()]


def test_label_rule(spark):
    values = [("c", v) for v in ("New York", "Plus+ 2.5-GB $", None, "Éclair")]
    assert names_of(spark, values) == ["enc_c_New_York", "enc_c_Plus_2_5_GB_", "enc_c_None", "enc_c_Éclair"]


@pytest.mark.parametrize(("values", "names"), [
    ([None, "a b", "a-b", "A B"], ["None", "a_b", "a_b__2", "A_B__3"]),
    (["a b", "a-b", "a b--2"], ["a_b", "a_b__2", "a_b__2__2"]),
    (["a b--2", "a b", "a-b"], ["a_b__2", "a_b", "a_b__3"]),
])
def test_equal_names_get_the_next_free_suffix(spark, values, names):
    assert names_of(spark, [("t", v) for v in values]) == ["enc_t_" + n for n in names]


def test_names_of_two_columns_never_meet(spark):
    assert names_of(spark, [("a", "b_c"), ("a_b", "c")]) == ["enc_a_b_c", "enc_a_b_c__2"]
    rows = spark.createDataFrame([("b_c", "c", "a b"), ("b_c", "c", "a-b"), ("x", "y", "a b--2")], "a string, a_b string, s string")
    encoded = apply_rules(rows, fit_rules(spark, rows, ["a", "a_b", "s"], [])).select("enc").collect()
    assert all(len(r["enc"]) == 7 and sum(r["enc"].values()) == 3 for r in encoded)


def test_fit_on_tiny(spark, tiny):
    rs = fit_rules(spark, tiny, ["city", "tier", "yn"], ["age", "spend", "flat"], scale=True)
    assert rs.modes["city"] == "New York"
    assert rs.modes["tier"] == "a b"  # the tie goes to the smaller text
    assert rs.means["age"] == pytest.approx(1.75)
    mu, sigma = rs.scaler["spend"]
    assert mu == pytest.approx(25.0)
    assert sigma == pytest.approx(11.180340, abs=1e-6)
    assert rs.scaler["flat"][1] == 0.0


def test_apply_on_tiny(spark, tiny):
    rs = fit_rules(spark, tiny, ["city", "tier"], ["age", "spend", "flat"], scale=True)
    rows = {r["id"]: r for r in apply_rules(tiny, rs).collect()}
    assert rows[4]["city"] == "New York"
    assert rows[4]["age"] == 1  # mean 1.75 truncated for an int column
    assert rows[4]["spend"] == pytest.approx(25.0)
    assert rows[1]["scl"]["scl_spend"] == pytest.approx(-1.341641, abs=1e-6)
    assert rows[1]["scl"]["scl_flat"] is None  # zero deviation
    assert rows[1]["scl"]["scl_age"] is not None


def test_vocabulary_without_imputation_keeps_null_slot(spark, tiny):
    rs = fit_rules(spark, tiny, ["tier"], [], vocab_after_fill=False)
    assert rs.vocab["tier"] == [(None, "enc_tier_None"), ("a b", "enc_tier_a_b"), ("a-b", "enc_tier_a_b__2")]
    out = {r["id"]: r["enc"] for r in apply_rules(tiny, RuleSet(vocab=rs.vocab)).collect()}
    assert [out[i]["enc_tier_None"] for i in range(1, 6)] == [1, 1, 1, 0, 0]
    assert out[5]["enc_tier_a_b"] == 1 and out[4]["enc_tier_a_b__2"] == 1


def test_filled_moments_match_direct_computation():
    vals = [3.0, 7.0, 8.0, 10.0]
    n, mean = len(vals), sum(vals) / len(vals)
    m2 = sum((v - mean) ** 2 for v in vals)
    fill, k = 7.0, 3
    full = vals + [fill] * k
    fm = sum(full) / len(full)
    sd = math.sqrt(sum((v - fm) ** 2 for v in full) / (len(full) - 1))
    _, got_mean, got_sd = filled_moments(n, mean, m2, k, fill)
    assert got_mean == pytest.approx(fm)
    assert got_sd == pytest.approx(sd)


def test_all_null_and_empty_columns(spark):
    df = spark.createDataFrame([(1, None, None), (2, None, None)], "id int, s string, x double")
    rs = fit_rules(spark, df, ["s"], ["x"])
    assert rs.modes["s"] is None and rs.means["x"] is None and rs.scaler["x"] == (None, None)
    out = apply_rules(df, rs).collect()
    assert all(r["s"] is None and r["x"] is None for r in out)
    empty = df.limit(0)
    rs2 = fit_rules(spark, empty, ["s"], ["x"])
    assert rs2.modes["s"] is None and rs2.vocab["s"] == []


def test_rule_table_round_trip(spark, tiny, tmp_path):
    rs = fit_rules(spark, tiny, ["city", "tier"], ["age", "spend"], scale=True)
    path = str(tmp_path / "rules")
    rs.save(spark, path)
    back = RuleSet.load(spark, path)
    assert back.modes == rs.modes and back.means == rs.means
    assert back.vocab == rs.vocab and back.scaler == rs.scaler


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, 3.0), (4, None)], "id int, x double")
    rs = fit_rules(spark, df, [], ["x"])
    assert rs.means["x"] == pytest.approx(2.0)
    vals = sorted(r["x"] for r in apply_rules(df, rs).collect())
    assert vals == [1.0, 2.0, 2.0, 3.0]
