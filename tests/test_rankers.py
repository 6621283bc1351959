"""The choice of the hotel ranker against plain computations."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler

from mercata.operators.models import fit_boosted, make_classifier
from mercata.streaming.jobs import rank_request_scoring


def plain_quality(rows):
    precision, hit = [], []
    for _, search in rows.groupby("search_key"):
        booked = set(search.hotel_cluster[search.label == 1])
        if booked:
            top = search.sort_values(["score", "hotel_cluster"], ascending=[False, True]).hotel_cluster[:5]
            hits = [item in booked for item in top]
            precision.append(sum(sum(hits[: k + 1]) / (k + 1) for k, h in enumerate(hits) if h) / min(len(booked), 5))
            hit.append(any(hits))
    return 0.68 * np.mean(precision) + 0.27 * np.mean(hit)


def test_boosting_ends_before_it_fits_noise(spark):
    rng = np.random.default_rng(3)
    rows = [(float(x), float(y), bool(i % 4 == 0)) for i, (x, y) in enumerate(zip(rng.normal(size=400), rng.integers(0, 2, 400)))]
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(spark.createDataFrame(rows, "x double, label double, late boolean"))
    model = fit_boosted(make_classifier("gradient_boosting"), df, "late", rounds=12)
    assert 1 <= model.getNumTrees < 12
    assert fit_boosted(make_classifier("gradient_boosting"), df.where("not late"), "late", rounds=3).getNumTrees == 3
