"""Toxicity classifier on made-up texts: held-out quality, odd rows, and no use of other columns."""

import random

import pytest
from pyspark.sql import functions as F

from tabforge.llm.toxicity import best_threshold, drop_toxic, score_toxicity, train_toxicity

INSULTS = {"en": ["zorkful", "zorkish", "zorking"], "de": ["plimpen", "plimpung", "plimpst"]}


def made_up_corpus(n=900):
    rng, docs, labels = random.Random(1), [], []
    for i in range(n):
        lang, toxic = rng.choice(["en", "de"]), int(rng.random() < 0.3)
        words = ["".join(rng.choice("abdegilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 60))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS[lang])
        docs.append((i, " ".join(words), lang))
        labels.append((i, toxic))
    return docs, labels


@pytest.fixture(scope="module")
def trained(spark):
    docs, labels = made_up_corpus()
    docs, labels = spark.createDataFrame(docs, "doc_id long, text string, lang string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    return docs, labels, train_toxicity(docs, labels)


def test_held_out_quality(trained):
    docs, labels, model = trained
    rows = score_toxicity(docs, model).join(labels, "doc_id").filter("held_out").collect()
    assert len(rows) > 100 and sum(r.predicted == r.toxic for r in rows) > 0.93 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_score_depends_on_the_text_alone(trained, spark):
    _, _, model = trained
    text = "some words zorkful more words"
    rows = spark.createDataFrame([(1, text, "en"), (99, text, "de"), (None, text, None), (1, text, "en")], "doc_id long, text string, lang string")
    assert len({r.score for r in score_toxicity(rows, model).collect()}) == 1


def test_odd_texts(trained, spark):
    _, _, model = trained
    rows = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, " \n.", None), (4, "la " * 200_000, "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.score for r in score_toxicity(rows, model).collect()}
    assert got[1] == got[2] == got[3] and len(got) == 4


def test_rejected_rows_go_with_all_their_columns(trained, spark):
    _, _, model = trained
    rows = spark.createDataFrame([(1, "zorkful zorkish people", "en", 5), (2, "nice people", "en", 6), (3, None, None, 7)], "doc_id long, text string, lang string, score int")
    kept = drop_toxic(rows, model)
    assert kept.columns == rows.columns and sorted(r.score for r in kept.collect()) == [6, 7]


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a", "en")], "doc_id long, text string, lang string")
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert drop_toxic(docs, model).count() == 1 and drop_toxic(docs.filter(F.lit(False)), model).count() == 0


def test_threshold_lies_between_the_classes():
    import numpy as np

    assert best_threshold(np.array([0.9, 0.7, 0.3, 0.1]), np.array([1, 1, 0, 0])) == pytest.approx(0.5)


def test_thresholds_count_every_labelled_text(trained, monkeypatch):
    """A smaller training sample leaves the rows that set thresholds as they are, long texts included."""
    from tabforge.llm import toxicity

    docs, labels, model = trained
    seen, count = [], toxicity.calibration_counts
    monkeypatch.setattr(toxicity, "train_network", lambda texts, toxic: model)
    monkeypatch.setattr(toxicity, "calibration_counts", lambda *args: seen.append(count(*args)) or seen[-1])
    for max_rows, max_words in ((50, 4000), (4000, 40)):
        train_toxicity(docs, labels, max_rows, max_words)
    sizes = [{(lang, toxic): sum(r.n for r in rows if (r.lang, r.toxic) == (lang, toxic)) for lang in ("en", "de") for toxic in (0, 1)} for rows in seen]
    expected = labels.filter(toxicity.only_calibrates(F.col("doc_id")) & ~toxicity.is_held_out(F.col("doc_id"))).count()
    assert sizes[0] == sizes[1] and sum(sizes[0].values()) == expected
