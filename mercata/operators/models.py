"""Model families as MLlib estimators, and their scores.

Each family is a named preset; fits are distributed MLlib jobs over a feature
vector column.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from mercata.functions.exprs import sigmoid

CLASSIFIER_FAMILIES = {
    "logistic_regression": lambda seed, w: LogisticRegression(maxIter=100, regParam=0.0, weightCol=w),
    "ridge_logistic": lambda seed, w: LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0, weightCol=w),
    "decision_tree": lambda seed, w: DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=25, seed=seed, weightCol=w),
    "random_forest": lambda seed, w: RandomForestClassifier(
        numTrees=120, maxDepth=8, minInstancesPerNode=20, seed=seed, weightCol=w
    ),
    "extra_trees": lambda seed, w: RandomForestClassifier(
        numTrees=150, maxDepth=10, minInstancesPerNode=15, bootstrap=False, featureSubsetStrategy="sqrt",
        seed=seed, weightCol=w,
    ),
    "gradient_boosting": lambda seed, w: GBTClassifier(maxIter=60, maxDepth=4, stepSize=0.08, seed=seed, weightCol=w),
    "linear_svc": lambda seed, w: LinearSVC(maxIter=100, regParam=0.01, weightCol=w),
    "gaussian_nb": lambda seed, w: NaiveBayes(modelType="gaussian", weightCol=w),
}

REGRESSOR_FAMILIES = {
    "linear_regression": lambda seed, w: LinearRegression(regParam=0.0, weightCol=w),
    "ridge": lambda seed, w: LinearRegression(regParam=0.01, elasticNetParam=0.0, weightCol=w),
    "lasso": lambda seed, w: LinearRegression(regParam=0.001, elasticNetParam=1.0, weightCol=w),
    "elastic_net": lambda seed, w: LinearRegression(regParam=0.001, elasticNetParam=0.25, weightCol=w),
    "decision_tree": lambda seed, w: DecisionTreeRegressor(maxDepth=8, minInstancesPerNode=5, seed=seed, weightCol=w),
    "random_forest": lambda seed, w: RandomForestRegressor(
        numTrees=40, maxDepth=10, minInstancesPerNode=5, seed=seed, weightCol=w
    ),
    "gradient_boosting": lambda seed, w: GBTRegressor(maxIter=40, maxDepth=5, stepSize=0.1, seed=seed, weightCol=w),
}


def make_classifier(family: str, seed: int = 42, weight_col: str | None = None, **params) -> Estimator:
    est = CLASSIFIER_FAMILIES[family](seed, weight_col)
    if weight_col is None and est.hasParam("weightCol"):
        est.clear(est.getParam("weightCol"))
    return est.setParams(**params) if params else est


def l2_per_total_weight(est: Estimator, total_weight: float, c: float = 1.0) -> Estimator:
    """L2 strength for a penalty of 1/2 ||w||^2 + C x (sum of weighted losses).

    Spark minimises the weighted mean loss plus regParam/2 ||w||^2, so the same
    optimum needs regParam = 1 / (C x total weight); the features are scaled
    before fitting, so Spark's internal standardization is turned off."""
    return est.setRegParam(1.0 / (c * max(total_weight, 1e-12))).setStandardization(False)


def fit_boosted(est: GBTClassifier | GBTRegressor, rows: DataFrame, later: str, rounds: int = 140) -> Model:
    """Fit boosted trees for up to ``rounds`` rounds, and end once the error on the rows marked ``later`` stops falling.

    Those rows choose the number of rounds and fit no tree.  Without such a row, all rounds run.
    """
    est = est.setMaxIter(rounds)
    if not rows.where(later).isEmpty():
        est = est.setParams(validationIndicatorCol=later, validationTol=0.0)
    return est.fit(rows)


def make_regressor(family: str, seed: int = 42, weight_col: str | None = None, **params) -> Estimator:
    est = REGRESSOR_FAMILIES[family](seed, weight_col)
    if weight_col is None and est.hasParam("weightCol"):
        est.clear(est.getParam("weightCol"))
    return est.setParams(**params) if params else est


def positive_score(pred: DataFrame, out: str = "score") -> DataFrame:
    """Positive-class probability, else the sigmoid of the margin."""
    if "probability" in pred.columns:
        return pred.withColumn(out, vector_to_array("probability")[1])
    return pred.withColumn(out, sigmoid(vector_to_array("rawPrediction")[1]))
