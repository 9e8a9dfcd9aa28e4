"""Binary classification metrics as grouped DataFrame aggregations.

Every function takes rows with ``y_true`` (0/1), a prediction (``y_pred``) or a score,
and any grouping columns, and returns one small table per group. Counts come from
one partial-then-final aggregation; curves and AUC come from per-(group, score)
counts with running totals taken in score order (see ``ranking``), so tied scores
move together and no group is ever held by a single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.ranking import DEFAULT_BUCKETS, running_totals, with_bucket
from tabforge.session import materialize


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (the convention of the classification reports)."""
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def confusion_counts(df: DataFrame, groups: list[str], y_true: str = "y_true", y_pred: str = "y_pred") -> DataFrame:
    """``groups.., tn, fp, fn, tp, n`` over rows with both classes known."""
    t, p = F.col(y_true), F.col(y_pred)
    rows = df.filter(t.isNotNull() & p.isNotNull())
    return rows.groupBy(*groups).agg(
        F.count_if((t == 0) & (p == 0)).alias("tn"),
        F.count_if((t == 0) & (p == 1)).alias("fp"),
        F.count_if((t == 1) & (p == 0)).alias("fn"),
        F.count_if((t == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).alias("n"),
    )


def confusion_matrix(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Four rows per group: (y_true, y_pred, n), empty cells included."""
    cells = F.array(
        F.struct(F.lit(0).alias("y_true"), F.lit(0).alias("y_pred"), F.col("tn").alias("n")),
        F.struct(F.lit(0).alias("y_true"), F.lit(1).alias("y_pred"), F.col("fp").alias("n")),
        F.struct(F.lit(1).alias("y_true"), F.lit(0).alias("y_pred"), F.col("fn").alias("n")),
        F.struct(F.lit(1).alias("y_true"), F.lit(1).alias("y_pred"), F.col("tp").alias("n")),
    )
    return counts.select(*groups, F.inline(cells))


def classification_metrics(counts: DataFrame, groups: list[str]) -> DataFrame:
    """n, accuracy, precision and recall with class 1 positive; zero divisors give 0."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    return counts.select(
        *groups,
        "n",
        _ratio(tp + tn, F.col("n")).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
    )


def classification_report(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per class ('0', '1') precision, recall, F1 and support, plus the support-weighted average."""
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")

    def cls(label: str, hit: Column, pred: Column, true: Column) -> Column:
        p = _ratio(hit, pred)
        r = _ratio(hit, true)
        f1 = F.when((p + r) != 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        return F.struct(F.lit(label).alias("class_label"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1"), true.cast("bigint").alias("support"))

    c0 = cls("0", tn, tn + fn, tn + fp)
    c1 = cls("1", tp, tp + fp, tp + fn)
    per = counts.select(*groups, "n", c0.alias("c0"), c1.alias("c1"))

    def wavg(field: str) -> Column:
        s0, s1 = F.col("c0.support"), F.col("c1.support")
        return _ratio(F.col(f"c0.{field}") * s0 + F.col(f"c1.{field}") * s1, s0 + s1)

    avg = F.struct(F.lit("weighted avg").alias("class_label"), wavg("precision").alias("precision"),
                   wavg("recall").alias("recall"), wavg("f1").alias("f1"), F.col("n").alias("support"))
    return per.select(*groups, F.inline(F.array(F.col("c0"), F.col("c1"), avg)))


ALL = "_all"


def _grouped(df: DataFrame, groups: list[str]) -> tuple[DataFrame, list[str]]:
    """Ungrouped metrics use one constant group, dropped from the results."""
    if groups:
        return df, groups
    return (df if ALL in df.columns else df.withColumn(ALL, F.lit(0))), [ALL]


def _ungroup(df: DataFrame) -> DataFrame:
    return df.drop(ALL) if ALL in df.columns else df


def score_counts(df: DataFrame, groups: list[str], score: str = "score", y_true: str = "y_true") -> DataFrame:
    """``groups.., score, pos, neg``: rows per distinct score (ties move together)."""
    df, groups = _grouped(df, groups)
    t = F.col(y_true)
    rows = df.filter(t.isNotNull() & F.col(score).isNotNull())
    return rows.groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.count_if(t == 1).alias("pos"), F.count_if(t == 0).alias("neg")
    )


def cumulative_counts(df: DataFrame, groups: list[str], score: str = "score", y_true: str = "y_true",
                      n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group and distinct score t: rows scoring >= t by class, and the class totals P, N."""
    df, groups = _grouped(df, groups)
    # One row per (group, distinct score); read by every step below, so computed once.
    sc = materialize(score_counts(df, groups, score, y_true))
    cum = running_totals(sc, groups, "score", ["pos", "neg"], descending=True, n_buckets=n_buckets)
    totals = sc.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, groups, "inner")


def roc_points(cum: DataFrame, groups: list[str]) -> DataFrame:
    """One ROC point per distinct threshold plus the (0, 0) start with a NULL threshold."""
    cum, groups = _grouped(cum, groups)
    fpr = F.when(F.col("N") > 0, F.col("cum_neg") / F.col("N"))
    tpr = F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P"))
    pts = cum.select(*groups, F.col("score").alias("threshold"), fpr.alias("fpr"), tpr.alias("tpr"))
    start = cum.select(*groups, "P", "N").distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return _ungroup(pts.unionByName(start))


def pr_points(cum: DataFrame, groups: list[str]) -> DataFrame:
    """One precision-recall point per distinct threshold plus the (recall 0, precision 1) end."""
    cum, groups = _grouped(cum, groups)
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    rec = F.when(F.col("P") > 0, F.col("cum_pos") / F.col("P"))
    pts = cum.select(*groups, F.col("score").alias("threshold"), prec.alias("precision"), rec.alias("recall"))
    end = cum.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    return _ungroup(pts.unionByName(end))


def auc_from_cumulative(cum: DataFrame, groups: list[str]) -> DataFrame:
    """``groups.., n_pos, n_neg, auc``: P(score of a positive > score of a negative), ties half."""
    cum, groups = _grouped(cum, groups)
    # Negatives strictly below t = N - (negatives scoring >= t).
    below = F.col("N") - F.col("cum_neg")
    part = F.col("pos") * (below + 0.5 * F.col("neg"))
    agg = cum.groupBy(*groups).agg(
        F.first("P").alias("n_pos"), F.first("N").alias("n_neg"), F.sum(part).alias("_s")
    )
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_s") / (F.col("n_pos") * F.col("n_neg")))
    return _ungroup(agg.select(*groups, F.col("n_pos").cast("bigint").alias("n_pos"),
                               F.col("n_neg").cast("bigint").alias("n_neg"), auc.alias("auc")))


def auc_from_classes(counts: DataFrame, groups: list[str]) -> DataFrame:
    """AUC of a 0/1 prediction: (true positive rate + true negative rate) / 2."""
    P = F.col("tp") + F.col("fn")
    N = F.col("tn") + F.col("fp")
    auc = F.when((P > 0) & (N > 0), (F.col("tp") / P + F.col("tn") / N) / 2)
    return counts.select(*groups, P.alias("n_pos"), N.alias("n_neg"), auc.alias("auc"))


def exact_auc(df: DataFrame, groups: list[str], score: str = "score", y_true: str = "y_true") -> DataFrame:
    return auc_from_cumulative(cumulative_counts(df, groups, score, y_true), groups)


def approx_auc(df: DataFrame, groups: list[str], score: str = "score", y_true: str = "y_true",
               n_bins: int = 250, accuracy: int = 4000) -> DataFrame:
    """AUC from per-bin counts, within 0.5 * (1/n_bins + 2/accuracy) of the exact value.

    Bins are cut at each group's approximate negative-score quantiles, and every cut
    value gets a point bin of its own, so open bins hold at most about 1/n_bins of a
    group's negatives while exact ties stay exact. Only pairs of a positive and a
    negative inside the same open bin are judged as ties, which bounds the error by
    half the largest open bin's share of negatives. The cost is two aggregations
    with partial aggregation; no per-score table is built.
    """
    df, groups = _grouped(df, groups)
    t = F.col(y_true)
    rows = df.filter(t.isNotNull() & F.col(score).isNotNull()).select(
        *groups, F.col(score).cast("double").alias("_s"), t.alias("_t")
    )
    probs = [i / n_bins for i in range(1, n_bins)]
    qs = rows.filter(F.col("_t") == 0).groupBy(*groups).agg(
        F.percentile_approx("_s", probs, accuracy).alias("q")
    )
    # Cut values of all groups together: at most groups x n_bins numbers.
    cuts = sorted({float(v) for r in qs.collect() for v in (r["q"] or []) if v is not None})
    splits = [float("-inf")]
    for v in cuts:
        nxt = math.nextafter(v, float("inf"))
        if v > splits[-1]:
            splits.append(v)
        if nxt > splits[-1]:
            splits.append(nxt)
    splits.append(float("inf"))
    binned = with_bucket(rows, "_s", splits, out="_b").groupBy(*groups, "_b").agg(
        F.count_if(F.col("_t") == 1).alias("pos"), F.count_if(F.col("_t") == 0).alias("neg")
    )
    w = Window.partitionBy(*groups).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = binned.withColumn("cum_neg", F.sum("neg").over(w))
    totals = binned.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return auc_from_cumulative(cum.join(totals, groups), groups)
