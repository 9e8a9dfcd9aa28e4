"""Streams over small files: retries, late rows, restarts and replayed deliveries."""

import datetime as dt

from pyspark.sql import functions as F

from tabforge.operators.requests import parse_requests
from tabforge.operators.sampling import sample_rows
from tabforge.streaming.sinks import append_new
from tabforge.streaming import lookups as SL
from tabforge.streaming import requests as SR


def _land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


REQ_SCHEMA = "request_id bigint, received_at timestamp_ntz, customer_key bigint, source_system string, payload string"


def test_ingest_stream_dedupes_across_restarts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    t0 = dt.datetime(2027, 1, 5, 12, 0, 0)
    # Requests are made up for the test: a retry lands in a later file, one row is hours late.
    first = [(1, t0, 10, "web", '{"segment": "A"}'), (2, t0, 11, "web", "{bad")]
    second = [(1, t0, 10, "web", '{"segment": "A"}'), (3, t0 - dt.timedelta(hours=9), None, "batch", "{}")]
    _land(spark, first, REQ_SCHEMA, src)

    def run():
        SR.start_ingest(spark, src, out + "/ok", out + "/bad", out + "/ckpt", files_per_batch=1).awaitTermination()

    run()
    _land(spark, second, REQ_SCHEMA, src)
    run()
    run()
    ok = spark.read.parquet(out + "/ok")
    assert sorted(r["request_id"] for r in ok.collect()) == [1, 3]
    bad = spark.read.parquet(out + "/bad").collect()
    assert [(r["request_id"], r["reason"]) for r in bad] == [(2, "not_json")]


SNAP_SCHEMA = "customer_key bigint, snapshot_month date, extracted_at timestamp_ntz, balance double"


def test_merge_keeps_newest_whatever_the_order(spark, tmp_path):
    src, cur = str(tmp_path / "src"), str(tmp_path / "current")
    m = dt.date(2026, 12, 1)
    t = dt.datetime(2026, 12, 2)
    newer = [(1, m, t + dt.timedelta(days=20), 2.0), (2, m, t, 5.0)]
    older = [(1, m, t, 1.0), (1, m, t, 1.0), (3, m, t, 7.0)]
    _land(spark, newer, SNAP_SCHEMA, src)

    def run():
        SL.start_snapshot_merge(spark, src, cur, str(tmp_path / "ckpt"), files_per_batch=1).awaitTermination()

    run()
    _land(spark, older, SNAP_SCHEMA, src)
    run()
    SL.add_delivery(spark.createDataFrame(older, SNAP_SCHEMA), cur)
    got = {r["customer_key"]: r["balance"] for r in spark.read.parquet(cur).collect()}
    assert got == {1: 2.0, 2: 5.0, 3: 7.0}


def test_lookup_stream_counts(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    acts = spark.createDataFrame([(i, 7 if i < 5 else 9) for i in range(8)], "activity_id bigint, customer_key bigint")
    SL.write_record_counts(acts, out + "/counts")
    schema = "lookup_id bigint, customer_key bigint, requested_at timestamp_ntz"
    t = dt.datetime(2027, 1, 5)
    _land(spark, [(1, 7, t), (2, None, t)], schema, src)

    def run():
        SL.start_lookup_answers(spark, src, out + "/counts", out + "/ans", out + "/ckpt").awaitTermination()

    run()
    _land(spark, [(3, -1, t), (4, 9, t)], schema, src)
    run()
    run()
    got = {r["lookup_id"]: (r["n_records"], r["found"]) for r in spark.read.parquet(out + "/ans").collect()}
    assert got == {1: (5, True), 2: (0, False), 3: (0, False), 4: (3, True)}


def test_lookup_stream_sends_no_table_of_counts_to_every_task(spark, tmp_path, capsys):
    src, out = str(tmp_path / "requests"), str(tmp_path / "out")
    spark.createDataFrame([(1, 7), (2, None)], "lookup_id long, customer_key long").write.parquet(src)
    SL.write_record_counts(spark.createDataFrame([(7,), (7,), (8,)], "customer_key long"), out + "/counts")
    query = SL.start_lookup_answers(spark, src, out + "/counts", out + "/ans", out + "/ckpt")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(tuple(r) for r in spark.read.parquet(out + "/ans").collect()) == [(1, 7, 2, True), (2, None, 0, False)]


def test_transform_stream_fills_and_encodes(spark, tmp_path):
    from tabforge.operators.rules import RuleSet

    rules = RuleSet(modes={"segment": "A"}, means={"region_code": 2.7, "balance": 1.5},
                    vocab={"segment": [("A", "enc_segment_A"), ("B", "enc_segment_B")]},
                    scaler={"balance": (1.0, 2.0)})
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    t = dt.datetime(2027, 1, 6)
    _land(spark, [(1, t, 5, "web", '{"segment": "B", "balance": 3}'), (2, t, 6, "web", '{"region_code": 4}')],
          REQ_SCHEMA, src)
    SR.start_transform(spark, src, rules, out + "/rows", out + "/ckpt").awaitTermination()
    got = {r["request_id"]: r for r in spark.read.parquet(out + "/rows").collect()}
    assert got[1]["enc"] == {"enc_segment_A": 0, "enc_segment_B": 1}
    assert got[2]["segment"] == "A" and got[2]["region_code"] == 4 and got[2]["balance"] == 1.5
    assert got[1]["region_code"] == 2  # integer fill truncates the mean
    assert got[1]["scl"]["scl_balance"] == 1.0
    assert spark.read.parquet(out + "/rows").filter(F.col("request_id") == 1).count() == 1


def test_sink_goes_on_after_a_first_batch_without_rows(spark, tmp_path):
    rows = spark.createDataFrame([(1, "2027-01-05", "a"), (2, "2027-01-05", "b")], "request_id long, day string, v string")
    path = f"{tmp_path}/table"
    for batch in (rows.limit(0), rows.filter("request_id = 1"), rows.limit(0), rows, rows):
        append_new(spark, batch, path, "request_id", "day")
    assert sorted(r["v"] for r in spark.read.parquet(path).collect()) == ["a", "b"]


def test_sample_and_payload_rules_do_not_depend_on_layout(spark):
    rows = spark.range(5000).withColumn("v", F.col("id") * 2)
    kept = [sorted(r["id"] for r in sample_rows(rows.repartition(n), 1000, 7).collect()) for n in (1, 6)]
    assert kept[0] == kept[1] and abs(len(kept[0]) - 1000) < 4 * 1000**0.5
    # Payloads with text behind the object, made up for the test.
    bad = ["{} x", "{}{}", "{},{}", "{}] x", "{}} x", '{"balance":1} y', '{"balance":1,"balance":2}']
    parsed = parse_requests(spark.createDataFrame([(p,) for p in [*bad, "{}", ' {"balance":1}\n']], "payload string")).collect()
    assert [r["reason"] for r in parsed] == ["not_json"] * len(bad) + [None, None]
