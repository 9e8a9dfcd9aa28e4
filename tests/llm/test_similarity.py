"""Near duplicates, vector search and connected components against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.near_duplicates import SLOTS, drop_near_duplicates, linked_texts, near_duplicate_groups, probability_jaccard, signatures
from tabforge.llm.vector_search import chi_square_limit, nearest_vectors


def direct_similarity(p, q):
    return sum(1 / max(1e-300, sum(max(p[j] / p[i], q[j] / q[i]) for j in range(len(p)))) for i in range(len(p)) if p[i] > 0 and q[i] > 0)


def test_probability_jaccard_and_its_estimate():
    rng = np.random.default_rng(3)
    for _ in range(20):
        p, q = rng.integers(0, 4, 12).astype(float), rng.integers(0, 4, 12).astype(float)
        p[0] = q[0] = 1
        assert probability_jaccard(p / p.sum(), q / q.sum()) == pytest.approx(direct_similarity(p, q))
    # Many independent pairs with the same counts: the share of equal slots estimates the index.
    p, q = np.array([3, 1, 1, 2, 0, 1]), np.array([2, 1, 0, 2, 1, 1])
    names = rng.integers(1, 1 << 62, (300, 6)).astype(np.uint64)
    kept = []
    for weights in (p, q):
        text, k = np.nonzero(np.tile(weights, (300, 1)))
        kept.append(signatures(text, names[text, k], weights[k], 300))
    assert (kept[0] == kept[1]).mean() == pytest.approx(direct_similarity(p, q), abs=0.02) and kept[0].shape == (300, SLOTS)


def test_links_connect_similar_texts_only():
    # Texts of 20 shingles: 1 shares 19 with 0, 2 shares 19 with 1 and 18 with 0, 3 shares 10 with all; 4 is alone.
    sets = [range(20), [*range(1, 20), 30], [*range(2, 20), 30, 31], [*range(10), *range(40, 50)], range(60, 80)]
    text = np.repeat(np.arange(5), 20)
    assert linked_texts(text, np.concatenate([np.array(s) for s in sets]), np.ones(100, int), 5).tolist() == [0, 0, 0, 3, 4]


def test_near_duplicate_groups(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    rows, expected = [], {}
    for g in range(12):
        text = [word() for _ in range(120)]
        for copy in range(rng.randint(1, 5)):
            own = text.copy()
            if copy:
                own[rng.randrange(120)] = word()
            expected[len(rows)] = min([i for i, e in expected.items() if e[1] == g], default=len(rows)), g
            rows.append((len(rows), " ".join(own)))
    rows += [(100, ""), (101, ""), (102, None), (103, None), (104, "a b"), (105, "a b"), (106, "a c"), (106, "a c"), (None, "a b")]
    odd = {100: 100, 101: 100, 102: 102, 103: 103, 104: 104, 105: 104, 106: 106, None: 104}
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5).withColumn("first", F.lit("clash"))
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) and {r.doc_id: r.group_id for r in got} == {i: e[0] for i, e in expected.items()} | odd
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {e[0] for e in expected.values()} | {100, 102, 103, 104, 106, None}
    assert near_duplicate_groups(docs.filter(F.lit(False))).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (2, 1), (205, 201), (205, 203)], "a long, b long").repartition(3)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 130), 100) | dict.fromkeys((201, 203, 205), 201)


def test_chi_square_limit():
    # Known quantiles of the chi-square distribution.
    assert chi_square_limit(2, 0.95) == pytest.approx(5.9915, abs=1e-3) and chi_square_limit(8, 0.95) == pytest.approx(15.5073, abs=1e-3)


def test_vector_search_recall_and_order(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[1000:1100] = vectors[50]  # one vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (5150, [1.0]), (5200, [None] * 16), (50, vectors[50].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    found = 0
    for q in range(0, 3000, 50):
        cosine = (exact @ exact[q]).round(12)
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine))[:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        found += len({v for v, _ in got[q].values()} & set(best.tolist()))
        assert all(abs(cosine[v] - s) < 1e-9 for v, s in got[q].values())
    assert len(got) == 60 and found >= 0.9 * 300
    assert [got[50][k][0] for k in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]


def test_few_or_no_candidates(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r)[:3] for r in nearest_vectors(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1)]
    assert nearest_vectors(two.filter("vec_id = 0"), F.col("vec_id") == 0).count() == 0
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(300, 16)))]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    at_once, in_blocks = (nearest_vectors(few, F.col("vec_id") % 10 == 0, query_bytes=n).collect() for n in (1 << 20, 1000))
    assert len(at_once) == 150 and sorted(at_once) == sorted(in_blocks)
    assert nearest_vectors(two.filter("vec_id > 5"), F.col("vec_id") == 0).count() == 0
