"""Laws of boosting, the search, feature elimination and saved models, on a small learnable table."""

import math
import random

import numpy as np
import pytest
from tabforge.operators.metrics import exact_auc
from tabforge.plans.training import  holdout_metric_rows

TRAIN, STOP, TEST = frozenset([2, 4]), frozenset([3, 5]), frozenset([0, 1])


@pytest.fixture(scope="module")
def data(spark):
    # Made-up rows: the label depends on ``a`` and on one value of a coded column; ``flat`` is constant, ``noise`` random.
    rnd, rows = random.Random(5), []
    for i in range(1200):
        a, c = rnd.random(), rnd.choice("xyz")
        p = 1 / (1 + math.exp(4 - 7 * a - 3 * (c == "y")))
        rows.append((i, a, rnd.random(), 1.0, {f"enc_{v}": int(c == v) for v in "xyz"}, float(rnd.random() < p), i % 6))
    df = spark.createDataFrame(rows, "customer_key long, a double, noise double, flat double, enc map<string,int>, label double, part int")
    return df.repartition(3).persist()


def same(model, other):
    return model.forest == other.forest


def test_holdout_metrics_equal_their_definitions(spark):
    pred = spark.createDataFrame([(1, 0.9, 1), (1, 0.4, 0), (0, 0.6, 1), (0, 0.2, 0), (0, 0.1, 0)], "y_true int, score double, y_pred int")
    got = {(r["metric"], r["basis"]): r["value"] for r in holdout_metric_rows(spark, pred).collect()}
    assert (got["tp", "pred"], got["fp", "pred"], got["fn", "pred"], got["tn", "pred"]) == (1, 1, 1, 2)
    assert got["accuracy", "pred"] == pytest.approx(0.6) and got["precision", "pred"] == got["recall", "pred"] == 0.5
    assert got["auc", "score"] == pytest.approx(5 / 6) and got["auc", "pred"] == pytest.approx(7 / 12)
