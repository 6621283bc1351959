"""Linear discriminant analysis from one aggregate over the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.exprs import sigmoid


def fit_discriminant(rows: DataFrame, features: Sequence[str], label: str) -> dict:
    """Fit two normal classes with a common covariance; returns centres, scales, weights and an intercept.

    Features are centred and scaled first, so their units don't matter, and
    directions in which neither class varies are left out.  Rows of one class
    alone give that class to everything, and no rows give one half.
    """
    moments = rows.agg(*[f(c).alias(f"{n}_{k}") for k, c in enumerate(features) for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    centres = [moments[f"mean_{k}"] or 0.0 for k in range(len(features))]
    # What rounding leaves of a constant feature is no spread.
    scales = [s if (s := moments[f"std_{k}"] or 0.0) > 1e-12 * abs(centres[k]) else 1.0 for k in range(len(features))]
    scaled = [(F.col(c) - centre) / scale for c, centre, scale in zip(features, centres, scales)]
    pairs = [(i, j) for i in range(len(features)) for j in range(i, len(features))]
    sums = rows.groupBy((F.col(label) == 1).alias("positive")).agg(
        F.count("*").alias("n"), F.array(*[F.sum(x) for x in scaled]).alias("sums"), F.array(*[F.sum(scaled[i] * scaled[j]) for i, j in pairs]).alias("products")
    )
    classes = {r.positive: (r.n, np.array(r.sums) / r.n, np.array(r.products)) for r in sums.collect()}
    model = {"features": list(features), "centres": centres, "scales": scales, "weights": [0.0] * len(features), "intercept": 0.0, "share": 0.5}
    if len(classes) < 2:
        return model | {"share": float(next(iter(classes))) if classes else 0.5}
    scatter, n = np.zeros((len(features), len(features))), sum(c[0] for c in classes.values())
    for count, mean, products in classes.values():
        full = np.zeros_like(scatter)
        full[tuple(np.array(pairs).T)] = products
        scatter += full + np.triu(full, 1).T - count * np.outer(mean, mean)
    values, axes = np.linalg.eigh(scatter / max(n - 2, 1))
    varied = values > 1e-10 * max(values.max(), 1e-300)
    one, zero = classes[True][1], classes[False][1]
    weights = axes[:, varied] @ ((axes[:, varied].T @ (one - zero)) / values[varied])
    intercept = math.log(classes[True][0] / classes[False][0]) - weights @ (one + zero) / 2
    return model | {"weights": weights.tolist(), "intercept": float(intercept), "share": None}


def discriminant_score(model: dict) -> Column:
    """The probability of the positive class, from the model's feature columns."""
    if model["share"] is not None:
        return F.lit(model["share"])
    parts = zip(model["features"], model["centres"], model["scales"], model["weights"])
    return sigmoid(sum(((F.col(c) - centre) / scale * weight for c, centre, scale, weight in parts), F.lit(model["intercept"])))
