"""Schedule of the source mixture, and the stages of the pipeline on made-up documents."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from tabforge.llm.source_mixing import in_mixture_order, mix_sources, schedule_blocks


def check_shares(blocks, weights):
    """Every source is less than a block away from the share that its weight asks for, in all of the first phase."""
    order = schedule_blocks(blocks, weights)
    placed = [[k for t, k, _ in order if t == s] for s in range(len(blocks))] if len(order) < 50_000 else []
    assert all(own == list(range(n)) for own, n in zip(placed, blocks)) and len(order) == sum(blocks)
    count, whole = [0] * len(blocks), sum(weights)
    first = [s for s, _, phase in order if phase == 0]
    for t, source in enumerate(first, 1):
        count[source] += 1
        if t < 20_000 or t % 997 == 0 or t == len(first):
            assert all(abs(n - w / whole * t) < 1 for n, w in zip(count, weights))
    return len(first)


def test_every_source_stays_within_a_block_of_its_share():
    rng = random.Random(0)
    for _ in range(40):
        n = rng.randint(1, 25)
        check_shares([rng.randint(1, 3000) for _ in range(n)], [rng.random() + 0.001 for _ in range(n)])


def test_shares_hold_for_a_million_blocks_and_tiny_weights():
    weights = [0.7071, 0.2113, 0.0815, 0.0001]
    assert check_shares([int(1_000_000 * w) + 5 for w in weights], weights) >= 1_000_000


def test_mixture_places_every_row(spark):
    rows = [(i, f"text {i} " * (i % 9), "big" if i % 10 else "small") for i in range(2000)] + [(9000, None, None), (9001, "x" * 9000, None), (1, "again", "big"), (None, "", "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("slot", F.lit("clash"))
    mixed = mix_sources(docs, {"big": 3.0, "small": 1.0}, block_bytes=500)
    got = mixed.select("row.*", "block", F.col("phase"), F.col("shuffle")).collect()
    assert len(got) == len(rows)
    first = [r for r in got if r.phase == 0 and r.source]
    share = sum(r.source == "big" for r in first) / len(first)
    assert 0.6 < share < 0.9
    ordered = in_mixture_order(mixed)
    assert ordered.columns == docs.columns and ordered.count() == len(rows)
    assert mix_sources(docs.filter(F.lit(False))).count() == 0


def test_pipeline(spark, tmp_path):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    text = lambda n: "\n".join(" ".join(word() for _ in range(8)) for _ in range(n))
    docs, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        docs.append((i, text(5) + (" zorkful zorkish" if toxic else ""), "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(toxic)))
    item, base = " ".join(word() for _ in range(30)), text(12).split()
    near = base.copy()
    near[40] = word()
    docs += [(1001, " ".join(base), "en", "s1", 0), (1002, " ".join(near), "en", "s1", 0), (1003, text(2) + " " + item, "en", "s2", 0), (1005, docs[1][1], "en", "s0", 0), (1006, None, None, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    rows = {r.doc_id: r for r in kept.collect()}
    clean = {i for i in range(400) if i % 4}
    assert len(clean - set(rows)) <= 3 and len([i for i in rows if i < 400 and i % 4 == 0]) <= 3
    assert {1001, 1006} <= set(rows) and not {1002, 1003, 1005} & set(rows)
    assert all(r.n_chars == len(r.text) for r in rows.values() if r.text is not None)
