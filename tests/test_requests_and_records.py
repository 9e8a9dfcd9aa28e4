"""Request validation, scoring records, JSON and CSV round trips, lookups."""

import json
import math

from pyspark.sql import functions as F
from tabforge.operators.requests import parse_requests
from tabforge.sources.records import (
    read_feature_csv,
    read_json_with_schema,
    sample_record,
    scoring_records,
    write_csv,
    write_records,
)
from tabforge.sources.tables import BATCH, read_table

# Payloads are made up for the test; they mimic what clients send.
PAYLOADS = [
    (1, '{"segment": "A", "region_code": 3, "balance": 10}', None),
    (2, "{}", None),
    (3, '{"segment": "A", "extra": [1, 2]}', None),
    (4, '{"region_code": 3.0}', None),
    (5, '{"segment": "A", "balance": 1', "not_json"),
    (6, "null", "not_object"),
    (7, "[]", "not_object"),
    (8, "", "not_json"),
    (9, '{"credit_score": "712"}', "bad_type:credit_score"),
    (10, '{"balance": "n/a"}', "bad_type:balance"),
    (11, '{"segment": 5}', "bad_type:segment"),
    (12, '{"region_code": 2.5}', "bad_type:region_code"),
    (13, '{"tenure_months": 99999999999}', "bad_type:tenure_months"),
    (14, '{"segment": null, "balance": null}', None),
]


def test_payload_validation(spark):
    df = spark.createDataFrame([(i, p) for i, p, _ in PAYLOADS], "request_id bigint, payload string")
    got = {r["request_id"]: r for r in parse_requests(df).collect()}
    for i, _, reason in PAYLOADS:
        assert got[i]["reason"] == reason, i
        assert got[i]["accepted"] == (reason is None)
    assert got[1]["region_code"] == 3 and got[1]["balance"] == 10.0 and got[1]["segment"] == "A"
    assert got[2]["segment"] is None


def test_records_round_trip(spark, tmp_path):
    # Values are made up; they cover NULL, NaN, accents, blanks and microsecond timestamps.
    rows = [
        (1, "Ünïcode  ", float("nan"), None, "2026-12-01 10:00:00.000001"),
        (2, None, 1.5, 7, "2026-12-02 00:00:00"),
        (2, None, 1.5, 7, "2026-12-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "customer_key bigint, s string, x double, i int, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    ).withColumn("d", F.to_date(F.col("t")))
    recs = scoring_records(df).collect()
    assert len(recs) == 3
    vals = json.loads(recs[0]["vals"])
    assert vals["x"] == "NaN" and "i" not in vals and vals["t"] == "2026-12-01T10:00:00.000001"
    assert vals["d"] == "2026-12-01"
    path = str(tmp_path / "rec")
    write_records(df, spark, path + "/values", path + "/schema.json")
    back = read_json_with_schema(spark, path + "/values", path + "/schema.json")
    assert back.schema == df.schema

    def norm(r):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back.collect())) == sorted(map(norm, df.collect()))


def test_sample_record_is_smallest_key(spark, sf0001):
    batch = read_table(spark, sf0001, BATCH)
    rec = sample_record(batch).collect()
    assert len(rec) == 1
    assert rec[0]["customer_key"] == batch.agg(F.min("customer_key")).first()[0]
    assert json.loads(rec[0]["schema"])["fields"][0]["name"] == "customer_key"


def test_csv_round_trip_types(spark, tmp_path):
    rows = [(5000000001, " a b ", 1, 2.5, None, "2026-12-01 03:00:00.123456")]
    df = spark.createDataFrame(rows, "k bigint, s string, i int, x double, n double, t string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = read_feature_csv(spark, path)
    types = dict(back.dtypes)
    assert types["k"] == "bigint" and types["i"] == "int" and types["x"] == "double"
    assert types["t"] == "timestamp_ntz" and types["n"] == "string"
    r = back.first()
    assert r["s"] == " a b " and str(r["t"]) == "2026-12-01 03:00:00.123456"


def test_compare_sql_over_views(spark, tmp_path):
    from tabforge.plans.compare import compare_sql

    # Two small made-up tables registered as views, compared by SQL text.
    spark.createDataFrame([(1, "a", 1.0), (2, "a", 3.0), (3, None, None)], "id int, c string, x double") \
        .createOrReplaceTempView("ctl_view")
    spark.createDataFrame([(4, "b", 2.0), (5, "a", float("nan"))], "id int, c string, x double") \
        .createOrReplaceTempView("test_view")
    out = compare_sql(spark, "SELECT * FROM ctl_view", "SELECT * FROM test_view", ["id"], str(tmp_path / "cmp"))
    rows = {r["col_name"]: r for r in out.collect()}
    assert rows["x"]["ctl_count"] == 2 and rows["x"]["test_count"] == 1 and rows["x"]["ctl_mean"] == 2.0
    assert rows["enc_c_a"]["ctl_mean"] == 2 / 3 and rows["enc_c_a"]["test_mean"] == 0.5
    assert rows["enc_c_None"]["test_mean"] == 0.0 and rows["enc_c_None"]["test_min"] == 0.0
    assert spark.read.option("header", True).csv(str(tmp_path / "cmp" / "control_profile")).count() == 3


def test_lookup_one_customer(spark, sf0001):
    from tabforge.plans.serving import HOUSE_ACCOUNT, lookup_one_customer
    from tabforge.sources.tables import ACTIVITY

    acts = read_table(spark, sf0001, ACTIVITY)
    assert lookup_one_customer(spark, sf0001, -1).count() == 0
    got = lookup_one_customer(spark, sf0001, HOUSE_ACCOUNT).collect()
    assert len(got) == acts.filter(F.col("customer_key") == HOUSE_ACCOUNT).count() > 0
    rec = json.loads(got[0]["record"])
    assert set(rec) == set(acts.columns) and rec["customer_key"] == HOUSE_ACCOUNT
