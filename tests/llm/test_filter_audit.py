"""Filter interactions against a document-by-document simulation of every order."""

import random
import re
from itertools import permutations

import numpy as np

from tabforge.llm.filter_audit import FILTERS, audit_filters, found_in


def failures(docs):
    out = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        out.append((doc_id, source or "", {f for f, fails in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)), ("D", re.search("[#$%&*|]", text)),
            ("E", doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in docs))) if fails}))
    return out


def simulate(docs, good, toxic):
    judged, out, by_filter = failures(docs), {}, {}
    for part in {p for _, p, _ in judged}:
        rows = [(i, fails) for i, p, fails in judged if p == part]
        for order in permutations(FILTERS):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                by_filter[part, f] = by_filter.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[1] for r in rows) - len(gone), sum(r[1] == {f} for r in rows),
                    sum(r[0] in good for r in gone), sum(r[0] in toxic for r in gone)]
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders_equal_a_simulation(spark):
    rng, docs = random.Random(4), []
    for i in range(150):
        words = [rng.choice(["aé", "b", "C", "d#"] if rng.random() < 0.02 else [f"w{k}" for k in range(rng.choice([60, 400]))]) for _ in range(rng.choice([0, 150, 199, 200, 260]))]
        text = rng.choice(docs)[1] if docs and rng.random() < 0.2 else rng.choice([" ", "\n", "\t "]).join(words)
        docs.append((rng.choice([i, i, i, None, 7]), text, rng.choice(["a", "b", None])))
    docs += [(900, None, "c"), (901, "", "c"), (902, "x", "")]
    labels = [(i, rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120)] + [(5, 1, 0), (5, 0, None), (None, 1, 1)]
    good, toxic = ({row[0] for row in labels if row[0] is not None and row[k] == 1} for k in (1, 2))
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, part string").repartition(4)
    result = audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in result.collect()}
    assert got == simulate(docs, good, toxic)


def test_lists_are_searched_either_way():
    rng = np.random.default_rng(1)
    for sizes in [(0, 0), (0, 5), (5, 0), (3, 200), (200, 3), (50, 50)]:
        a, b = (np.unique(rng.integers(0, 300, n)) for n in sizes)
        assert found_in(a, b).tolist() == np.isin(a, b).tolist()


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert audit_filters(docs, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
