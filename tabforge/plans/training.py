"""Split, tune, train, evaluate and package a boosted-tree classifier for a target.

Flow for a label (``churned`` by default) on the model-ready training table:

1. exact, repeatable stratified holdout of ceil(10%) and three stratified folds of the
   training rows (``operators.sampling``);
2. grid search over learning rate {0.01, 0.1, 0.3} x leaf budget {10, 100, 200}: for each
   candidate and fold a model is fitted on the other two folds, less a fifth of their rows
   on which the tree count is chosen by AUC with patience 25; the fold itself is used only
   to measure accuracy at that count; candidates are ranked by mean accuracy (ties: smaller
   learning rate, fewer leaves). All 27 fits read the same binned rows and grow together;
3. the best setting is refitted on all training rows with the mean chosen tree count;
4. the holdout is scored, metrics and curves computed, and everything written as a
   model package folder (model, parameters, ranking, metrics, predictions, search).

Features are every column of the training table except the key and all labels, with
the indicator map expanded in vocabulary order.
"""

from __future__ import annotations

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import metrics as M
from tabforge.operators.boosting import BinnedTable, Model, binned_table, code_values, feature_layout, fit_models, score_rows
from tabforge.operators.latest import current_snapshot, one_row_per_key
from tabforge.operators.rules import RuleSet
from tabforge.operators.sampling import class_weights, downsample, sample_rows, stratified_split
from tabforge.operators.trees import Fit
from tabforge.plans.modeling import (
    apply_modeling_rules,
    build_modeling_dataset,
    ensure_modeling_dataset,
    feature_names,
    modeling_paths,
)
from tabforge.sources.store import new_attempt, path_exists, publish, published, read_text, write_text
from tabforge.sources.tables import BATCH, FEATURES, read_table, write_table

KEY = "customer_key"
LABELS = ["churned", "upgraded"]
LEARNING_RATES = [0.01, 0.1, 0.3]
LEAF_BUDGETS = [10, 100, 200]
MAX_TREES = 100
PATIENCE = 25
HOLDOUT_SHARE = 0.1
N_FOLDS = 3
SEED = 1928
ELIMINATION_TREES = 40
ELIMINATION_LEAVES = 16
DOWNSAMPLE_QUOTAS = {1: 20, 0: 40}
SAMPLE_ROWS = 1_000_000


# ---- inputs ---------------------------------------------------------------------


def features_of(rs: RuleSet) -> list[str]:
    return [n for n in feature_names(rs) if n not in LABELS and n != KEY]


def split_frame(spark: SparkSession, data_dir: str, label: str = "churned") -> DataFrame:
    """Training table rows with ``split`` and ``fold`` for ``label``."""
    df = build_modeling_dataset(spark, data_dir)
    return stratified_split(df, label, KEY, HOLDOUT_SHARE, SEED, N_FOLDS)


def _codes(rs: RuleSet) -> list[list[str]]:
    return [names for names in ([n for _, n in entries] for entries in rs.vocab.values()) if names]


def _numbers(rs: RuleSet) -> list[str]:
    indicators = {n for names in _codes(rs) for n in names}
    return [n for n in features_of(rs) if n not in indicators]


def learning_rows(spark: SparkSession, data_dir: str, rs: RuleSet, label: str) -> DataFrame:
    """Key, label, split, fold and features of every row, kept for several passes.

    Of the indicators, a hundred or more a row, only the position of the one that is set is kept for each column.
    """
    rows = split_frame(spark, data_dir, label).select(KEY, label, "split", "fold", *_numbers(rs), code_values(_codes(rs)).alias("codes"))
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def binned_training_rows(split: DataFrame, rs: RuleSet, label: str, weighted: bool = False) -> BinnedTable:
    """The training rows with all features binned; the indicators of one column are kept together.

    A row's part is twice its fold, plus 1 for the fifth of rows that may only stop boosting.
    """
    held_back = F.pmod(F.xxhash64(F.lit(SEED), KEY), F.lit(5)) == 0
    train = split.filter(F.col("split") == "train").withColumn("part", 2 * F.col("fold") + held_back.cast("int"))
    layout = feature_layout(train, _numbers(rs), _codes(rs))
    if weighted:
        train = class_weights(train, label)
    return binned_table(train, layout, label=label, weight="weight" if weighted else None)


def _parts(folds: list[int], kinds: tuple[int, ...] = (0, 1)) -> frozenset[int]:
    return frozenset(2 * f + kind for f in folds for kind in kinds)


# ---- search -----------------------------------------------------------------------


def grid_search(table: BinnedTable, *, learning_rates=LEARNING_RATES, leaf_budgets=LEAF_BUDGETS,
                n_folds: int = N_FOLDS, max_trees: int = MAX_TREES, patience: int = PATIENCE, dropout: float = 0.0,
                progress: str | None = None) -> list[dict]:
    """One result per (candidate, fold): the tree count chosen by AUC, and the accuracy on the fold at that count."""
    settings = [(lr, leaves, fold) for lr in learning_rates for leaves in leaf_budgets for fold in range(n_folds)]
    fits = []
    for lr, leaves, fold in settings:
        others = [f for f in range(n_folds) if f != fold]
        fits.append(Fit(lr, leaves, _parts(others, (0,)), _parts(others, (1,)), _parts([fold]), max_trees, patience, dropout, seed=SEED))
    results = []
    for (lr, leaves, fold), model in zip(settings, fit_models(table, fits, progress=progress)):
        best = model.forest.history[model.forest.best - 1]
        results.append({"learning_rate": lr, "num_leaves": leaves, "fold": fold, "best_trees": model.forest.best,
                        "best_auc": best["stop_auc"], "accuracy": best["accuracy"], "trees_fitted": len(model.forest.trees)})
    return results


def rank_candidates(results: list[dict]) -> list[dict]:
    by: dict[tuple, list[dict]] = {}
    for r in results:
        by.setdefault((r["learning_rate"], r["num_leaves"]), []).append(r)
    cands = []
    for (lr, lv), rs in by.items():
        accs = [r["accuracy"] for r in rs]
        cands.append({
            "learning_rate": float(lr), "num_leaves": int(lv),
            "mean_accuracy": float(sum(accs) / len(accs)),
            "trees": max(1, int(round(sum(r["best_trees"] for r in rs) / len(rs)))),
        })
    cands.sort(key=lambda c: (-c["mean_accuracy"], c["learning_rate"], c["num_leaves"]))
    for i, c in enumerate(cands, start=1):
        c["rank"] = i
    return cands


# ---- package ----------------------------------------------------------------------


def package_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return modeling_paths(spark, data_dir)["base"] + "/models/" + name


def holdout_metric_rows(spark: SparkSession, pred: DataFrame) -> DataFrame:
    """``metric, basis, value``: confusion counts, accuracy, precision, recall and AUC.

    Each input is a one-row aggregate, so the few numbers are assembled on the driver.
    """
    counts = M.confusion_counts(pred, [])
    row = counts.first()
    tn, fp, fn, tp, n = (row[k] if row else 0 for k in ("tn", "fp", "fn", "tp", "n"))
    acc = (tp + tn) / n if n else 0.0
    prec = tp / (tp + fp) if tp + fp else 0.0
    rec = tp / (tp + fn) if tp + fn else 0.0
    pos, neg = tp + fn, tn + fp
    auc_pred = (tp / pos + tn / neg) / 2 if pos and neg else None
    auc_score = M.exact_auc(pred, []).first()
    rows = [("tn", "pred", float(tn)), ("fp", "pred", float(fp)), ("fn", "pred", float(fn)), ("tp", "pred", float(tp)),
            ("accuracy", "pred", acc), ("precision", "pred", prec), ("recall", "pred", rec),
            ("auc", "pred", auc_pred), ("auc", "score", auc_score["auc"] if auc_score else None)]
    return spark.createDataFrame(rows, "metric string, basis string, value double")


def ensure_model_package(spark: SparkSession, data_dir: str, label: str = "churned", name: str | None = None,
                         search: dict | None = None) -> str:
    """Train and write the model package for ``label`` once per input, name and code version.

    ``search`` overrides settings of :func:`grid_search`. Trees grown so far are stored beside the packages, so a run after a stop goes on from there.
    """
    name = name or f"{label}_gbt"
    base = package_path(spark, data_dir, name)
    current = published(spark, base)
    if current and path_exists(spark, current + "/_PACKAGE_DONE"):
        return current
    # Each training run writes its own folder, published once the package is complete.
    path = new_attempt(base)
    _, rules_path = ensure_modeling_dataset(spark, data_dir)
    rs = RuleSet.load(spark, rules_path)
    split = learning_rows(spark, data_dir, rs, label)
    table = binned_training_rows(split, rs, label)
    results = grid_search(table, progress=base + "/search-trees.json", **(search or {}))
    cands = rank_candidates(results)
    best = cands[0]
    final = Fit(best["learning_rate"], best["num_leaves"], _parts(range(N_FOLDS)), trees=best["trees"], seed=SEED)
    model = fit_models(table, [final], progress=base + "/final-trees.json")[0]
    table.release()
    hold = split.filter(F.col("split") == "holdout").withColumn("label", F.col(label))
    pred = score_rows(model, hold, [KEY, "label"]).select(
        KEY, F.col("label").cast(_label_type(rs, label)).alias("y_true"), "score", "y_pred"
    )
    model.save(spark, path + "/model.json")
    rs.save(spark, path + "/rules")
    params = {"name": name, "label": label, "learning_rate": best["learning_rate"], "num_leaves": best["num_leaves"],
              "n_trees": best["trees"], "seed": SEED, "patience": PATIENCE,
              "features": features_of(rs)}
    write_text(spark, path + "/params.json", json.dumps(params))
    spark.createDataFrame(results).write.mode("overwrite").parquet(path + "/search_folds")
    spark.createDataFrame(cands).write.mode("overwrite").parquet(path + "/search")
    ranking(spark, model, features_of(rs)).write.mode("overwrite").parquet(path + "/ranking")
    write_table(pred, path + "/predictions")
    saved = spark.read.parquet(path + "/predictions")
    holdout_metric_rows(spark, saved).write.mode("overwrite").parquet(path + "/metrics")
    M.roc_points(M.cumulative_counts(saved, []), []).write.mode("overwrite").parquet(path + "/roc_score")
    M.pr_points(M.cumulative_counts(saved, []), []).write.mode("overwrite").parquet(path + "/pr_score")
    M.roc_points(M.cumulative_counts(saved, [], score="y_pred"), []).write.mode("overwrite").parquet(path + "/roc_pred")
    M.pr_points(M.cumulative_counts(saved, [], score="y_pred"), []).write.mode("overwrite").parquet(path + "/pr_pred")
    M.confusion_matrix(M.confusion_counts(saved, []), []).write.mode("overwrite").parquet(path + "/confusion")
    split.unpersist()
    write_text(spark, path + "/_PACKAGE_DONE", "complete")
    publish(spark, base, path)
    return path


def _label_type(rs: RuleSet, label: str) -> str:
    typ = rs.roles.get(label, (0, "label", "bigint"))[2]
    return "bigint" if typ == "bigint" else "int"


def ranking(spark: SparkSession, model: Model, names: list[str]) -> DataFrame:
    """``feature_nm, feature_importance, rank``: each feature's share of the model's total split gain."""
    gains = model.gains()
    total = sum(gains.values()) or 1.0
    rows = sorted(((n, gains[n] / total) for n in names), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(n, v, i) for i, (n, v) in enumerate(rows, start=1)], "feature_nm string, feature_importance double, rank int"
    )


def load_package(spark: SparkSession, path: str) -> dict:
    """Reload a package without the training data: model, rules, parameters and tables."""
    return {
        "model": Model.load(spark, path + "/model.json"),
        "rules": RuleSet.load(spark, path + "/rules"),
        "params": json.loads(read_text(spark, path + "/params.json")),
        "ranking": spark.read.parquet(path + "/ranking"),
        "metrics": spark.read.parquet(path + "/metrics"),
        "predictions": spark.read.parquet(path + "/predictions"),
    }


# ---- registered jobs ----------------------------------------------------------------


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir, "churned").select(KEY, "churned", "split")


def assign_cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_frame(spark, data_dir, "churned")
    return s.filter(F.col("split") == "train").select(KEY, "churned", F.col("fold").cast("int").alias("fold"))


def class_weight_column(spark: SparkSession, data_dir: str) -> DataFrame:
    train = split_frame(spark, data_dir, "churned").filter(F.col("split") == "train")
    return class_weights(train, "churned").select(KEY, "churned", "weight")


def downsample_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = build_modeling_dataset(spark, data_dir)
    return downsample(df, "churned", KEY, DOWNSAMPLE_QUOTAS, SEED).select(*df.columns)


def sample_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded sample of about one million training rows, written (replacing earlier output)."""
    df = build_modeling_dataset(spark, data_dir)
    path = modeling_paths(spark, data_dir)["base"] + "/sample"
    write_table(sample_rows(df, SAMPLE_ROWS, SEED), path)
    return spark.read.parquet(path)


def eliminate_features(table: BinnedTable, names: list[str], *, n_folds: int = N_FOLDS, trees: int = ELIMINATION_TREES,
                       leaves: int = ELIMINATION_LEAVES, learning_rate: float = 0.1) -> list[dict]:
    """Rounds of halving: the features of each round and their mean AUC over the folds, each left out once.

    The half (rounded up) with the largest share of split gain goes on, ties to the smaller name, until one is left.
    All rounds read the same binned rows; a round only narrows the features that may be split.
    """
    rounds, kept = [], sorted(names)
    while kept:
        folds = [Fit(learning_rate, leaves, _parts([f for f in range(n_folds) if f != fold]), test=_parts([fold]), trees=trees,
                     features=frozenset(kept), seed=SEED) for fold in range(n_folds)]
        models = fit_models(table, folds)
        aucs = [m.forest.history[-1]["test_auc"] for m in models]
        known = [a for a in aucs if a is not None]  # a fold without both classes has no AUC
        rounds.append({"round": len(rounds) + 1, "n_features": len(kept), "mean_auc": sum(known) / len(known) if known else None, "features": kept})
        if len(kept) == 1:
            break
        gains = [m.gains() for m in models]
        share = {n: sum(g[n] / (sum(g.values()) or 1.0) for g in gains) for n in kept}
        kept = sorted(sorted(kept, key=lambda n: (-share[n], n))[: (len(kept) + 1) // 2])
    return rounds


def select_features_by_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, the last round that used it and whether the best round did; sizes and AUC of the rounds are written."""
    rs = RuleSet.load(spark, ensure_modeling_dataset(spark, data_dir)[1])
    split = learning_rows(spark, data_dir, rs, "churned")
    table = binned_training_rows(split, rs, "churned")
    rounds = eliminate_features(table, features_of(rs))
    table.release()
    split.unpersist()
    summary = spark.createDataFrame([(r["round"], r["n_features"], r["mean_auc"]) for r in rounds], "round int, n_features int, mean_auc double")
    write_table(summary, new_attempt(modeling_paths(spark, data_dir)["base"] + "/elimination"))
    best = max(rounds, key=lambda r: (r["mean_auc"] or 0.0, -r["n_features"]))
    rows = [(n, max(r["round"] for r in rounds if n in r["features"]), n in best["features"]) for n in rounds[0]["features"]]
    return spark.createDataFrame(rows, "feature_nm string, last_round int, selected boolean")


def _fixed_fit(spark: SparkSession, data_dir: str, weighted: bool = False, dropout: float = 0.0) -> DataFrame:
    """Learning rate 0.1, 100 trees, at most 100 leaves; optionally class-weighted or with left-out trees."""
    rs = RuleSet.load(spark, ensure_modeling_dataset(spark, data_dir)[1])
    split = learning_rows(spark, data_dir, rs, "churned")
    table = binned_training_rows(split, rs, "churned", weighted)
    model = fit_models(table, [Fit(0.1, 100, _parts(range(N_FOLDS)), dropout=dropout, seed=SEED)])[0]
    table.release()
    split.unpersist()
    hold = split.filter(F.col("split") == "holdout")
    return score_rows(model, hold, [KEY, "churned"]).select(KEY, F.col("churned").cast("bigint").alias("y_true"), "score", "y_pred")


def train_gbt_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed_fit(spark, data_dir)


def train_weighted_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fixed_fit(spark, data_dir, weighted=True)


def train_dropout_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """As train_gbt_classifier, each round fitted as if a tenth of the earlier trees were absent."""
    return _fixed_fit(spark, data_dir, dropout=0.1)


def train_evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the tuned churn model (the package is written on first use)."""
    return spark.read.parquet(ensure_model_package(spark, data_dir, "churned") + "/predictions")


def train_evaluate_upgrade_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path = ensure_model_package(spark, data_dir, "upgraded")
    return spark.read.parquet(path + "/predictions").select(
        KEY, F.col("y_true").cast("int").alias("y_true"), "score", "y_pred"
    )


def grid_search_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    path = ensure_model_package(spark, data_dir, "churned")
    return spark.read.parquet(path + "/search").select(
        "learning_rate", F.col("num_leaves").cast("int").alias("num_leaves"), "mean_accuracy",
        F.col("rank").cast("int").alias("rank"),
    )


def early_stopping_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate and fold: the tree count where validation AUC stopped improving.

    ``chosen_trees`` is the candidate's count used for a refit (mean over its folds).
    """
    path = ensure_model_package(spark, data_dir, "churned")
    chosen = spark.read.parquet(path + "/search").select(
        "learning_rate", "num_leaves", F.col("trees").cast("int").alias("chosen_trees")
    )
    folds = spark.read.parquet(path + "/search_folds").join(chosen, ["learning_rate", "num_leaves"], "left")
    return folds.select(
        "learning_rate", F.col("num_leaves").cast("int").alias("num_leaves"), F.col("fold").cast("int").alias("fold"),
        F.col("best_trees").cast("int").alias("best_trees"), "best_auc", "accuracy",
        F.col("trees_fitted").cast("int").alias("trees_fitted"), "chosen_trees",
    )


def feature_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(ensure_model_package(spark, data_dir, "churned") + "/ranking")


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(ensure_model_package(spark, data_dir, "churned") + "/metrics")


def holdout_calibration(spark: SparkSession, data_dir: str, n_bins: int = 10) -> DataFrame:
    """Predicted probability against observed churn rate in score bins of equal width, empty ones included."""
    edges = F.array(*[F.lit(b / n_bins) for b in range(1, n_bins)])
    pred = train_evaluate_model(spark, data_dir).select("score", "y_true")
    binned = pred.withColumn("bin", F.size(F.filter(edges, lambda edge: F.col("score") >= edge)))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.sum("y_true").alias("pos"), F.avg("score").alias("mean_score"))
    bins = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_rows"), F.coalesce("pos", F.lit(0)).cast("bigint").alias("n_pos"),
        "mean_score", (F.col("pos") / F.col("n")).alias("churn_rate"))


def validate_on_earlier_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of holdout customers on all their months, with the saved rules and model; metrics per month are written.

    Customers with a training row, too, are left out: the model has seen them.
    """
    pkg = load_package(spark, ensure_model_package(spark, data_dir, "churned"))
    trained = split_frame(spark, data_dir, "churned").filter(F.col("split") == "train").select(KEY)
    held = pkg["predictions"].select(KEY, "y_true").join(trained, KEY, "left_anti")
    months = current_snapshot(read_table(spark, data_dir, FEATURES).join(held.select(KEY).distinct(), KEY, "left_semi"))
    rows = months.withColumn("row_id", F.struct(KEY, "snapshot_month"))
    treated = apply_modeling_rules(rows, pkg["rules"], with_labels=False, key="row_id")
    scored = score_rows(pkg["model"], treated, ["row_id"])
    out = scored.select("row_id.*", "score", "y_pred").join(held, KEY).select(KEY, "snapshot_month", F.col("y_true").cast("bigint").alias("y_true"), "score", "y_pred")
    path, month = modeling_paths(spark, data_dir)["base"] + "/earlier_months", ["snapshot_month"]
    write_table(out, path)
    out = spark.read.parquet(path)
    metrics = M.classification_metrics(M.confusion_counts(out, month), month).join(M.exact_auc(out, month).select(*month, "auc"), month)
    write_table(metrics, path + "_metrics")
    return out


def model_package_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the package and rescore the holdout; both scores side by side."""
    path = ensure_model_package(spark, data_dir, "churned")
    # A fresh session: the package is read back with nothing cached from training.
    spark = spark.newSession()
    pkg = load_package(spark, path)
    split = split_frame(spark, data_dir, "churned").filter(F.col("split") == "holdout")
    rescored = score_rows(pkg["model"], split, [KEY]).select(KEY, F.col("score").alias("score_loaded"))
    saved = pkg["predictions"].select(KEY, F.col("score").alias("score_saved"))
    # Repeated keys carry equal features and so equal scores; pair them once each.
    return saved.join(rescored.dropDuplicates([KEY]), KEY, "left").select(KEY, "score_saved", "score_loaded")


def score_frame(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Score rows of a feature extract with a saved package: modeling treatment, then the model."""
    pkg = load_package(spark, path)
    return score_rows(pkg["model"], apply_modeling_rules(df, pkg["rules"], with_labels=False), [KEY])


def batch_score_new_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn score of every customer of the new batch; written, replacing earlier output."""
    path = ensure_model_package(spark, data_dir, "churned")
    batch = one_row_per_key(read_table(spark, data_dir, BATCH), [KEY])
    out = modeling_paths(spark, data_dir)["base"] + "/batch_scores"
    write_table(score_frame(spark, batch, path), out)
    return spark.read.parquet(out)

