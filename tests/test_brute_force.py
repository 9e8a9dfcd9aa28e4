"""Jobs without a SQL statement, checked against plain-Python versions written row by row (sf0.01)."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from tabforge.plans import modeling, transform

DEC = dt.date(2026, 12, 1)
IDS = {"customer_key", "household_id"}


def rows_of(data_dir: str, table: str) -> tuple[list[dict], list[tuple[str, str]]]:
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, table + '.parquet')}')")
    cols = rel.columns
    types = [str(t) for t in rel.types]
    return [dict(zip(cols, r)) for r in rel.fetchall()], list(zip(cols, types))


def december(rows: list[dict]) -> list[dict]:
    best: dict = {}
    for r in rows:
        if r["snapshot_month"] != DEC:
            continue
        k = r["customer_key"]
        if k not in best or r["extracted_at"] > best[k]["extracted_at"]:
            best[k] = r
    return list(best.values())


def missing(v) -> bool:
    return v is None or (isinstance(v, float) and math.isnan(v))


def mode_of(values) -> str | None:
    c = Counter(v for v in values if v is not None)
    if not c:
        return None
    top = max(c.values())
    return min(v for v, n in c.items() if n == top)


def top_values(values, k=50) -> list:
    c = Counter(values)
    order = sorted(c.items(), key=lambda vn: (-vn[1], vn[0] is None, "" if vn[0] is None else vn[0]))
    return [v for v, _ in order[:k]]


def names_for(col: str, values: list) -> list[str]:
    seen: Counter = Counter()
    out = []
    for v in values:
        label = "None" if v is None else v.replace("+", "").replace("$", "").replace(" ", "_").replace(".", "_").replace("-", "_")
        base = f"enc_{col}_{label}"
        seen[base.lower()] += 1
        out.append(base if seen[base.lower()] == 1 else f"{base}__{seen[base.lower()]}")
    return out


def expected_transform(rows: list[dict], types: list[tuple[str, str]]) -> dict:
    cat = [c for c, t in types if t == "VARCHAR"]
    num = [c for c, t in types if t in ("DOUBLE", "INTEGER", "BIGINT") and c not in IDS]
    ints = {c for c, t in types if t in ("INTEGER", "BIGINT")}
    rows = [dict(r) for r in rows]
    for c in cat:
        m = mode_of(r[c] for r in rows)
        for r in rows:
            if r[c] is None:
                r[c] = m
    for c in num:
        vals = [r[c] for r in rows if not missing(r[c])]
        if vals:
            mean = sum(vals) / len(vals)
            fill = math.trunc(mean) if c in ints else mean
            for r in rows:
                if missing(r[c]):
                    r[c] = fill
    vocab = {c: top_values([r[c] for r in rows]) for c in cat}
    names = {c: names_for(c, vocab[c]) for c in cat}
    scale = {}
    for c in num:
        vals = [float(r[c]) for r in rows if r[c] is not None]
        if len(vals) >= 2:
            mu = sum(vals) / len(vals)
            sd = math.sqrt(sum((v - mu) ** 2 for v in vals) / (len(vals) - 1))
            scale[c] = (mu, sd)
        else:
            scale[c] = (None, None)
    out = {}
    for r in rows:
        enc = {n: int(r[c] == v) for c in cat for v, n in zip(vocab[c], names[c])}
        scl = {}
        for c in num:
            mu, sd = scale[c]
            scl[f"scl_{c}"] = None if (sd is None or sd == 0 or r[c] is None) else (r[c] - mu) / sd
        out[r["customer_key"]] = (r, enc, scl)
    return out


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def snapshot(sf001):
    return rows_of(sf001, "customer_snapshot")


def test_fit_transform_matches_row_by_row(spark, sf001, snapshot):
    rows, types = snapshot
    want = expected_transform(december(rows), types)
    got = transform.fit_transform_rules(spark, sf001).collect()
    assert len(got) == len(want)
    for g in got:
        r, enc, scl = want[g["customer_key"]]
        for c, _ in types:
            assert close(g[c], r[c]), (g["customer_key"], c, g[c], r[c])
        assert g["enc"] == enc
        assert set(g["scl"]) == set(scl)
        for k, v in scl.items():
            assert close(g["scl"][k], v), (k, g["scl"][k], v)


def test_december_of_history_equals_fit_transform(spark, sf001):
    hist = transform.transform_all_months(spark, sf001).filter("snapshot_month = DATE'2026-12-01'")
    direct = transform.fit_transform_rules(spark, sf001)
    cols = [c for c in direct.columns if c not in ("enc", "scl")]
    a = {r["customer_key"]: r for r in hist.collect()}
    b = {r["customer_key"]: r for r in direct.collect()}
    assert a.keys() == b.keys()
    for k in b:
        assert all(close(a[k][c], b[k][c]) for c in cols)
        assert a[k]["enc"] == b[k]["enc"]
        assert all(close(a[k]["scl"][n], v) for n, v in b[k]["scl"].items())


def test_modeling_dataset_matches_row_by_row(spark, sf001, snapshot):
    rows, types = snapshot
    dec = december(rows)
    targets, _ = rows_of(sf001, "customer_targets")
    by_key: dict = {}
    for t in targets:
        by_key.setdefault(t["customer_key"], []).append(t)
    joined = []
    for r in dec:
        for t in by_key.get(r["customer_key"], [None]):
            j = dict(r)
            j["churned"] = None if t is None else t["churned"]
            j["upgraded"] = None if t is None else t["upgraded"]
            joined.append(j)
    cat = ["segment", "plan_name", "region_code", "home_city", "channel_pref"]
    num = ["balance", "tenure_months", "monthly_spend", "credit_score", "support_calls", "avg_txn_amt",
           "days_since_login", "legacy_score"]
    ints = {c for c, t in types if t in ("INTEGER", "BIGINT")}
    for j in joined:
        j["region_code"] = None if j["region_code"] is None else str(j["region_code"])
    for c in cat:
        m = mode_of(j[c] for j in joined)
        for j in joined:
            j[c] = m if j[c] is None else j[c]
    for c in num:
        vals = [j[c] for j in joined if not missing(j[c])]
        if vals:
            mean = sum(vals) / len(vals)
            for j in joined:
                if missing(j[c]):
                    j[c] = math.trunc(mean) if c in ints else mean
    vocab = {c: top_values([j[c] for j in joined]) for c in cat}
    names = {c: names_for(c, vocab[c]) for c in cat}
    want = Counter()
    for j in joined:
        enc = tuple(sorted((n, int(j[c] == v)) for c in cat for v, n in zip(vocab[c], names[c])))
        flags = tuple(0 if j[c] is None else j[c] for c in ("has_card", "fax_opt_in", "opted_in"))
        yn = tuple(int(j[c] == "Y") for c in ("autopay", "paperless"))
        nums = tuple(None if j[c] is None else round(float(j[c]), 9) for c in num)
        labels = (0 if j["churned"] is None else j["churned"], 0.0 if j["upgraded"] is None else j["upgraded"])
        want[(j["customer_key"], nums, flags, enc, yn, labels)] += 1
    got = Counter()
    for g in modeling.build_modeling_dataset(spark, sf001).collect():
        enc = tuple(sorted(g["enc"].items()))
        flags = tuple(g[c] for c in ("has_card", "fax_opt_in", "opted_in"))
        yn = (g["flg_autopay"], g["flg_paperless"])
        nums = tuple(None if g[c] is None else round(float(g[c]), 9) for c in num)
        got[(g["customer_key"], nums, flags, enc, yn, (g["churned"], g["upgraded"]))] += 1
    assert got == want
