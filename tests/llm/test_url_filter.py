"""URL rules and host reputation."""

import pytest
from pyspark.sql import functions as F

from tabforge.llm.host_reputation import filter_urls, host_levels, host_reputation, url_host, url_path

RULES = (("allow", "org/"), ("block", "example.org/es/"), ("allow", "example.org/es/ok"))


def test_host_and_path(spark):
    urls = {
        "http://A.Example.COM/x/Y?q=/z#f": ("a.example.com", "/x/Y"),
        "https://b.org": ("b.org", ""),
        "ftp://c.org#t/u": ("c.org", ""),
        "x://d.org/a://e.org/b": ("d.org", "/a://e.org/b"),
        "no-scheme.org/a": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", url_host(F.col("url")), url_path(F.col("url"))).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == urls


def test_host_levels(spark):
    cases = {"a.b.example.co.uk": ("co.uk", "example.co.uk"), "www.example.com": ("com", "example.com"), "u:p@x.net:80": ("net", "x.net"), "localhost": ("localhost", "localhost"), "": ("", "")}
    levels = host_levels(F.col("h"))
    rows = spark.createDataFrame([(h,) for h in cases], "h string").select("h", levels["suffix"], levels["domain"]).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == cases


def test_longest_rule_decides_and_subdomains_count(spark):
    urls = ["http://example.org/es/1", "http://www.example.org/es/ok/1", "http://myexample.org/es/1", "http://other.com/es/", "http://a.org", None]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    none = spark.createDataFrame([], "url string, bad int")
    got = {r.page_id: (r.rule, r.verdict) for r in filter_urls(pages, none, RULES).collect()}
    assert got == {0: ("example.org/es/", "block"), 1: ("example.org/es/ok", "allow"), 2: ("org/", "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow")}


def outcomes(counts):
    return [(f"http://{host}/{i}", int(i < bad)) for host, (n, bad) in counts.items() for i in range(n)]


def test_reputation_shrinks_by_evidence(spark):
    counts = {"spam.bad.com": (200, 190), "one.bad.com": (1, 0), "one.good.com": (1, 1), "x.good.com": (300, 6), "y.fine.net": (100, 5)}
    rows = spark.createDataFrame([*outcomes(counts), ("http://new.bad.com/", None)], "url string, bad int")
    got = {r.host: r for r in host_reputation(rows).collect()}
    assert got["spam.bad.com"].bad_share > 0.9 and got["x.good.com"].bad_share < 0.05
    # One page moves its host only a little from its domain.
    assert got["one.bad.com"].bad_share > 0.4 > got["one.good.com"].bad_share
    assert got["new.bad.com"].n == 0 and got["new.bad.com"].bad_share > 0.4
    assert all(0 <= r.bad_bound <= r.bad_share for r in got.values())
    verdicts = {r.host: r.verdict for r in filter_urls(rows.withColumn("page_id", F.lit(1)), rows, ()).collect()}
    assert verdicts["spam.bad.com"] == "block" and verdicts["one.good.com"] == "allow" and verdicts["x.good.com"] == "allow"


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id int, url string, bad int")
    assert filter_urls(empty, empty, RULES).collect() == []


@pytest.mark.parametrize("copies", [1, 3])
def test_repeated_rows_are_all_returned(spark, copies):
    pages = spark.createDataFrame([(1, "http://a.org/")] * copies, "page_id int, url string").withColumn("host", F.lit("clash"))
    assert [r.host for r in filter_urls(pages, spark.createDataFrame([], "url string, bad int"), RULES).collect()] == ["a.org"] * copies
