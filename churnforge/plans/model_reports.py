"""Model fitting on the distinct subscriber records: cross-validation, selection and scoring.

Rows are the clean base records (distinct, with row_id), split 80/20 by class
and the training side dealt into 5 stratified folds. Preprocessing is always
fitted on the rows a model trains on and applied unchanged to the rows it
scores, so held-out rows never influence a fit.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.columns import DATA_COLS, LABEL
from churnforge.functions.features import apply_candidates
from churnforge.operators.crossval import fold_metrics, out_of_fold, summarise
from churnforge.operators.extra_trees import fit_extra_trees
from churnforge.operators.forests import Forest, importances, score_rows
from churnforge.operators.logistic import fit_blocks, fit_logistic, fit_logistic_many, matrix_blocks, score_held_out, without_column
from churnforge.operators.preprocess import Encoding, fit_encoding, fit_fold_encodings
from churnforge.operators.whole_forests import fit_on_all_rows
from churnforge.plans.experiment_reports import candidate_metric_table
from churnforge.plans.split_reports import N_FOLDS, SEED, TEST_SIZE, folded_records, open_columns, role_groups
from churnforge.session import scratch_dir
from churnforge.sources.tables import RoleSpec, read_catalog_names, read_roles

C_DEFAULT = 1.0
#: Largest relative last step of the refits in an elimination.
REFIT_TOLERANCE = 1e-6
FOREST_DEFAULTS = {"n_estimators": 500, "max_depth": 10, "min_samples_leaf": 4, "max_features": "0.6",
                   "class_weight": None}
TREE_MAX_BINS = 64


def base_rows(spark: SparkSession, folder: str, seed: int = SEED, test_size=TEST_SIZE,
              k: int = N_FOLDS) -> tuple[DataFrame, RoleSpec]:
    """Clean base records with row_id, split and fold (NULL for test), persisted.

    Fits read them in many passes, so a pass gets a few tasks for each core, not one for each shuffle partition.
    """
    roles = read_roles(spark, folder)
    rows = folded_records(spark, folder, seed, test_size, k).withColumn("label", F.col(LABEL).cast("double"))
    return rows.coalesce(4 * spark.sparkContext.defaultParallelism).persist(), roles


# ---------------------------------------------------------------- logistic

def logistic_fit_score(nominal: list[str], numeric: list[str], C: float = C_DEFAULT):
    """Fit scaled one-hot encoding + L2 logistic regression on train; score held-out rows."""
    def fit_score(train: DataFrame, held: DataFrame) -> DataFrame:
        enc = fit_encoding(train, nominal, numeric, scaled=True)
        x = enc.transform(train).select("features", "label").persist()
        model = fit_logistic(x, len(enc.feature_names()), C=C)
        x.unpersist()
        return enc.transform(held).select("row_id", "label", model.score().alias("score"))
    return fit_score


def cv_logistic_sets(train: DataFrame, roles: RoleSpec, candidates: list[str], sets: dict[str, list[str]],
                     k: int = 5, C: float = C_DEFAULT) -> DataFrame:
    """Out-of-fold scores of L2 logistic regression for several feature sets on the same folds.

    One encoding per fold is fitted on the other folds (a few Spark jobs for all
    folds); every (feature set, fold) model is then fitted in shared Newton
    passes, so the cost in passes does not grow with the number of sets.
    Rows: label, score, fold, feature_set.
    """
    nominal, numeric = open_columns(roles, DATA_COLS, candidates)
    train = train.persist()
    encs = fit_fold_encodings(train, nominal, numeric, k, scaled=True)
    models, meta = [], []
    for name, extra in sets.items():
        for f in range(k):
            names = encs[f].feature_names()
            excluded = {f"numeric__{c}" for c in candidates if c not in extra}
            keep = [i for i, n in enumerate(names) if n not in excluded]
            models.append((f, keep, f))
            meta.append((name, f, keep))
    fitted = fit_logistic_many(train, encs, models, C=C)
    scores = score_held_out(train, encs, models, fitted, [name for name, _, _ in meta], ["label"])
    return scores.withColumnRenamed("tag", "feature_set")


def cv_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """5-fold CV accuracy, recall, precision and average precision of L2 logistic regression."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    scores = cv_logistic_sets(train, roles, [], {"base": []})
    return summarise(fold_metrics(scores))


def ablation_table(rows: DataFrame, roles: RoleSpec, candidates: list[str], k: int = 5,
                   C: float = C_DEFAULT) -> DataFrame:
    """CV summary for the base set and for base + each candidate, on the same folds."""
    train = apply_candidates(rows.where(F.col("split") == "train_val"), candidates)
    sets = {"base": []} | {c: [c] for c in sorted(candidates)}
    scores = cv_logistic_sets(train, roles, candidates, sets, k, C)
    return summarise(fold_metrics(scores, ["feature_set"]), ["feature_set"])


def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Base features alone and base + each catalogue candidate, cross-validated on identical folds."""
    rows, roles = base_rows(spark, folder)
    table = ablation_table(rows, roles, read_catalog_names(spark, folder)).withColumn("_g", F.lit(0)).persist()
    return candidate_metric_table(table, ["_g"]).drop("_g")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of L2 logistic regression (C = 1) on the linear encoding of all distinct records."""
    rows, roles = base_rows(spark, folder)
    nominal, numeric = role_groups(roles, DATA_COLS)
    enc = fit_encoding(rows, nominal, numeric, scaled=True)
    x = enc.transform(rows).select("features", "label").persist()
    model = fit_logistic(x, len(enc.feature_names()), C=C_DEFAULT, tol=1e-12)
    data = list(zip(enc.feature_names(), map(float, model.coef))) + [("(intercept)", model.intercept)]
    return spark.createDataFrame(data, "feature string, coefficient double")


def rfe_path(x: DataFrame, names: list[str], k: int, C: float = C_DEFAULT) -> list[int]:
    """Recursive elimination: refit, drop the smallest |coefficient| (earlier on ties) until k remain.

    The rows are packed once for all refits. Each refit starts from the optimum that the
    previous fit's quadratic has without the dropped column, so one or two Newton passes
    are enough. A step below the tolerance leaves an error of about its square.
    """
    keep = list(range(len(names)))
    if len(keep) <= k:
        return keep
    blocks = matrix_blocks(x).persist()
    init = None
    while len(keep) > k:
        model = fit_blocks(blocks, len(keep), C=C, tol=REFIT_TOLERANCE, keep=keep, init=init)
        mags = [abs(c) for c in model.coef]
        j = min(range(len(keep)), key=lambda i: (mags[i], i))
        init = without_column(model, j)
        keep.pop(j)
    blocks.unpersist()
    return keep


def linear_training_matrix(rows: DataFrame, roles: RoleSpec) -> tuple[DataFrame, Encoding]:
    nominal, numeric = role_groups(roles, DATA_COLS)
    train = rows.where(F.col("split") == "train_val")
    enc = fit_encoding(train, nominal, numeric, scaled=True)
    return enc.transform(train).select("row_id", "fold", "features", "label").persist(), enc


def rfe_select(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Encoded columns surviving recursive elimination with logistic regression, in encoded order."""
    rows, roles = base_rows(spark, folder)
    x, enc = linear_training_matrix(rows, roles)
    names = enc.feature_names()
    keep = rfe_path(x, names, k)
    return spark.createDataFrame([(names[i], i) for i in keep], "feature string, position long")


# ---------------------------------------------------------------- trees

def _vectorised(df: DataFrame) -> DataFrame:
    return df.withColumn("fv", array_to_vector("features"))


def tree_estimator(seed: int = SEED) -> DecisionTreeRegressor:
    """One tree of depth 5 with 20 rows a leaf, whose score is the churn share of a row's leaf.

    The variance of a 0/1 label is half its Gini impurity, so a regression tree chooses the
    same splits; unlike MLlib's classifiers it keeps sibling leaves that differ in share
    but not in majority.
    """
    return DecisionTreeRegressor(featuresCol="fv", labelCol="label", predictionCol="score", maxDepth=5,
                                 minInstancesPerNode=20, maxBins=TREE_MAX_BINS, seed=seed)


def tree_encoding(train: DataFrame, roles: RoleSpec) -> Encoding:
    nominal, numeric = role_groups(roles, DATA_COLS)
    return fit_encoding(train, nominal, numeric, scaled=False)


def with_balanced_weight(train: DataFrame, label: str = "label", col: str = "w") -> DataFrame:
    """weight = n / (classes * n_c) computed on these rows; one tiny aggregate joined back."""
    g = train.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    tot = g.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    w = g.crossJoin(tot).select(label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias(col))
    return train.join(F.broadcast(w), label)


def forest_settings(params: dict) -> Forest:
    return Forest(int(params["n_estimators"]), params["max_depth"], int(params["min_samples_leaf"]), str(params["max_features"]), params["class_weight"])


def forest_fit_score(roles: RoleSpec, params: dict, seed: int = SEED):
    """Fit a random forest on all rows of train; score held-out rows."""
    def fit_score(train: DataFrame, held: DataFrame) -> DataFrame:
        fitted = fit_on_all_rows(train, tree_encoding(train, roles), forest_settings(params), seed)
        return score_rows(held, fitted).select("row_id", "label", "score")
    return fit_score


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of a Gini tree (depth 5, 20 rows per leaf) fitted on training records."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    test = rows.where(F.col("split") == "test")
    enc = tree_encoding(train, roles)
    model = tree_estimator().fit(_vectorised(enc.transform(train)))
    return model.transform(_vectorised(enc.transform(test))).select(
        "row_id", F.col("label").cast("long").alias("label"), "score")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of a 500-tree random forest (depth 10, leaf 4, 60% of features per split)."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    test = rows.where(F.col("split") == "test")
    s = forest_fit_score(roles, FOREST_DEFAULTS)(train, test)
    return s.select("row_id", F.col("label").cast("long").alias("label"), "score")


def oof_scores(spark: SparkSession, folder: str) -> DataFrame:
    """One out-of-fold probability per training record from the forest refitted without its fold."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    s = out_of_fold(train, 5, forest_fit_score(roles, FOREST_DEFAULTS))
    return s.select("row_id", "fold", F.col("label").cast("long").alias("label"), "score")


def top_importances(importances, names: list[str], k: int, zeros: bool = False) -> list[tuple[int, str, float]]:
    """Top k (rank, name, importance) by importance, ties to the smaller name; columns of no importance only if asked for."""
    items = [(names[i], float(v)) for i, v in enumerate(importances) if zeros or float(v) > 0]
    items.sort(key=lambda t: (-t[1], t[0]))
    return [(r + 1, n, v) for r, (n, v) in enumerate(items[:k])]


def importance_top_k(spark: SparkSession, folder: str, k: int = 8, out: str | None = None) -> DataFrame:
    """The k encoded columns with the highest forest importance; training rows projected onto them are written."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    enc = tree_encoding(train, roles)
    rated = importances(fit_on_all_rows(train, enc, forest_settings(FOREST_DEFAULTS), SEED))
    top = top_importances(rated.values(), list(rated), k)
    names = enc.feature_names()
    pos = [names.index(n) for _, n, _ in top]
    out = out or scratch_dir(spark, f"importance_projection-{uuid.uuid4().hex[:12]}")
    enc.transform(train).select("row_id", "label", F.array(*[F.col("features")[i] for i in pos]).alias("features")) \
        .write.mode("errorifexists").parquet(out)
    return spark.createDataFrame(top, "rank long, feature string, importance double")


def extra_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out scores of 300 extremely randomised trees (depth 14, leaf 8, 60% features, balanced weights)."""
    rows, roles = base_rows(spark, folder)
    train = rows.where(F.col("split") == "train_val")
    test = rows.where(F.col("split") == "test")
    enc = tree_encoding(train, roles)
    x = with_balanced_weight(enc.transform(train).select("row_id", "features", "label")).persist()
    model = fit_extra_trees(x, len(enc.feature_names()), n_trees=300, max_depth=14, min_samples_leaf=8,
                            max_features=0.6, seed=SEED, weight="w")
    s = model.score_frame(enc.transform(test).select("row_id", "label", "features"), ["row_id", "label"])
    return s.select("row_id", F.col("label").cast("long").alias("label"), "score")
