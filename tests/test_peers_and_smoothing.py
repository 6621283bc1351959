"""Nearest neighbours, discriminant analysis, smoothing and family screening against plain versions."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from mercata.operators.discriminant import discriminant_score, fit_discriminant
from mercata.operators.models import make_regressor
from mercata.operators.smoothing import smooth
from mercata.plans.demand import demand_baseline_backtest, demand_smoothing_backtest
from mercata.plans.screening import forecaster_screening, screen_families

DATA = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_discriminant_ignores_units_and_constant_directions(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"a": rng.normal(size=80), "label": np.arange(80) % 2})
    rows["a"] += rows["label"]
    rows["b"], rows["same"], rows["split"] = rows["a"] * 0.5 + rng.normal(size=80), 7.0, rows["label"] * 1.0
    table = spark.createDataFrame(rows)
    score = lambda t, f: [r[0] for r in t.orderBy("a").select(discriminant_score(fit_discriminant(t, f, "label"))).collect()]
    plain = score(table, ["a", "b"])
    np.testing.assert_allclose(score(table.withColumn("b", F.col("b") * 1e6), ["a", "b", "same", "split"]), plain, atol=1e-9)
    assert set(score(table.where("label = 1"), ["a", "b"])) == {1.0}
    assert fit_discriminant(table.where("false"), ["a"], "label")["share"] == 0.5


def test_smoothing_matches_a_plain_loop():
    rng = np.random.default_rng(6)
    y = 5 + np.tile(rng.normal(size=24), 8) + rng.normal(size=192) / 4 + np.arange(192) / 50
    rates = np.array([0.0, 0.3, 1.0])

    def walk(n, a, b, g):
        level, trend, season, total = y[:24].mean(), 0.0, list(y[:24] - y[:24].mean()), 0.0
        for t in range(24, n):
            e = y[t] - (level + trend + season[t - 24])
            total += e * e
            level, trend = level + trend + a * e, trend + a * b * e
            season.append(season[t - 24] + g * (1 - a) * e)
        return total, [level + h * trend + season[n + h - 25] for h in range(1, 25)]

    for origin, (chosen, ahead) in zip((60, 100, 168), smooth(y, [60, 100, 168], 24, rates=rates)):
        tried = {(a, b, g): walk(origin, a, b, g) for a in rates for b in rates for g in rates}
        assert tried[tuple(chosen)][0] <= min(t[0] for t in tried.values()) * (1 + 1e-9)
        np.testing.assert_allclose(ahead, tried[tuple(chosen)][1], atol=1e-9)


def test_smoothing_beats_the_last_day(spark):
    got = demand_smoothing_backtest(spark, DATA).toPandas()
    last = demand_baseline_backtest(spark, DATA).where("model_name = 'seasonal_naive'").toPandas()
    keys = ["meter_id", "fold", "ts"]
    both = got.merge(last, on=keys, suffixes=("", "_last"))
    assert len(both) == len(got) == len(last) and (both["y_true"] == both["y_true_last"]).all()
    error = lambda name: (both["y_true"] - both[name]).abs().groupby([both["meter_id"], both["fold"]]).mean().mean()
    assert error("y_pred") <= error("y_pred_last")


def test_screening_survives_a_failing_family(spark):
    table = spark.createDataFrame([(float(k), float(3 * k + k % 2)) for k in range(60)], "x double, label double")
    rows = VectorAssembler(inputCols=["x"], outputCol="features").transform(table)
    build = lambda name, **params: lambda: make_regressor(name, **params)
    families = {"linear_regression": build("linear_regression"), "decision_tree": build("decision_tree"), "ridge": build("ridge"), "lasso": build("lasso")}
    families["broken"] = lambda: make_regressor("ridge").setFeaturesCol("no such column")
    screen = lambda **kw: {r.model_family: r for r in screen_families(rows, rows, families, **kw).collect()}
    got = screen(blocked=["lasso"])
    assert {k: r.reason for k, r in got.items()} == {k: "eligible" for k in ("linear_regression", "decision_tree", "ridge")} | {"lasso": "blocked_family", "broken": "excessive_fit_time"}
    assert got["broken"].mae is None and {k for k, r in got.items() if r.selected} == {"linear_regression", "decision_tree", "ridge"}
    # With too few eligible families, the best that aren't blocked are taken all the same.
    late = screen(blocked=["lasso"], most_seconds=0)
    assert {r.reason for r in late.values()} == {"blocked_family", "excessive_fit_time"} and sum(r.selected for r in late.values()) == 3
    assert not late["lasso"].selected and not late["broken"].selected


def test_selected_forecasters_beat_the_last_hour(spark):
    from mercata.plans.demand import meter_lag_features

    got = forecaster_screening(spark, DATA).toPandas()
    assert len(got) >= 6 and got["selected"].sum() == 3 and got["blocked"].any() and not (got["blocked"] & got["selected"]).any()
    rows = meter_lag_features(spark, DATA).toPandas()
    newest = rows.groupby("meter_id")["ts"].transform("max")
    held = rows[(newest - rows["ts"]) < pd.Timedelta(hours=336)]
    assert got[got["selected"]]["mae"].min() < (held["y"] - held["lag_1"]).abs().mean()
