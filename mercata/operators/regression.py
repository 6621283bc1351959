"""Ridge regressions for many groups at once, fitted from sums that Spark aggregates.

A linear model needs only the sums of products of its columns.  Spark adds them
up per group with map-side combining, so a group may be of any length; what is
left to solve is one small system per group.  Sums of consecutive folds add up
too: expanding training windows read every row once.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_ridge(moments: np.ndarray, penalty: float) -> np.ndarray:
    """Intercept and weights from the matrix of summed products of (1, features, label).

    The penalty applies to standardized features; constant features weigh 0.
    """
    n, means = moments[0, 0], moments[0, 1:] / moments[0, 0]
    spread = moments[1:, 1:] - n * np.outer(means, means)
    squares = np.diag(spread)[:-1]
    varies = squares > 1e-9 * np.diag(moments)[1:-1]
    scale = np.sqrt(squares[varies])
    inner = spread[:-1, :-1][np.ix_(varies, varies)] / np.outer(scale, scale)
    weights = np.zeros(len(squares))
    weights[varies] = np.linalg.solve(inner + penalty / n * np.eye(len(scale)), spread[:-1, -1][varies] / scale) / scale
    return np.append(means[-1] - means[:-1] @ weights, weights)


def fit_ridge(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, penalties: Sequence[float] = (1.0,), fold: str | None = None
) -> DataFrame:
    """One model per group of ``keys`` and penalty: ``weights``, the intercept first.

    With ``fold``, a row belongs to the training rows of its own fold and of
    all later ones, and there is one model per fold.  Rows must have no nulls.
    """
    terms = [F.lit(1.0), *[F.col(c).cast("double") for c in (*features, label)]]
    size = len(terms)
    products = [F.sum(terms[i] * terms[j]) for i in range(size) for j in range(i, size)]
    rows = rows.withColumn("_until", F.col(fold).cast("int") if fold else F.lit(0))
    sums = rows.groupBy(*keys, "_until").agg(F.array(*products).alias("moments"))
    schema = sums.select(*keys, "_until").withColumns({"penalty": F.lit(0.0), "weights": F.array(F.lit(0.0))}).schema

    def solve(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_until")
        upper = np.zeros((len(group), size, size))
        upper[:, *np.triu_indices(size)] = np.stack(group["moments"].to_numpy())
        both = np.cumsum(upper + np.triu(upper, 1).transpose(0, 2, 1), axis=0)
        models = [group[[*keys, "_until"]].assign(penalty=float(p), weights=[solve_ridge(m, p) for m in both]) for p in penalties]
        return pd.concat(models)

    solved = sums.groupBy(*keys).applyInPandas(solve, schema)
    return solved.withColumnRenamed("_until", "fold") if fold else solved.drop("_until")


def linear(weights: str, values: Sequence[Column]) -> Column:
    """The model's value for a row."""
    total = F.col(weights)[0]
    for k, value in enumerate(values, start=1):
        total = total + F.col(weights)[k] * value
    return total
