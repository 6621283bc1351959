"""Grouped regressions and forecasters against brute-force NumPy versions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mercata.operators import forecasters as fc
from mercata.operators.backtest import fold_metrics
from mercata.operators.regression import fit_ridge
from mercata.plans import demand, forecasting, retail
from table_helpers import data_dir

SERIES = "series bigint, position int, ts timestamp_ntz, y double"


def ridge(x, y, penalty):
    """Ridge regression on standardized columns."""
    mean, std = x.mean(0), x.std(0)
    varies = std > 1e-9
    z = (x[:, varies] - mean[varies]) / std[varies]
    w = np.zeros(x.shape[1])
    w[varies] = np.linalg.solve(z.T @ z + penalty * np.eye(varies.sum()), z.T @ (y - y.mean())) / std[varies]
    return np.append(y.mean() - mean @ w, w)


def table(spark, series):
    start = pd.Timestamp("2024-01-01")
    rows = [(k, i, (start + pd.Timedelta(hours=i)).to_pydatetime(), float(v)) for k, y in series.items() for i, v in enumerate(y)]
    return spark.createDataFrame(rows, SERIES)


def test_ridge_per_group_and_fold(spark):
    rng = np.random.default_rng(1)
    frame = pd.DataFrame({"g": np.repeat([1, 2], 60), "f": np.tile(np.arange(60) // 20, 2), "a": rng.normal(5, 1, 120), "b": rng.normal(0, 9, 120), "c": 3.0})
    frame["y"] = 2 * frame["a"] - frame["b"] + rng.normal(0, 1, 120)
    got = fit_ridge(spark.createDataFrame(frame), ["g"], ["a", "b", "c"], "y", (1.0, 50.0), fold="f").collect()
    assert len(got) == 12
    for r in got:
        rows = frame[(frame.g == r.g) & (frame.f <= r.fold)]
        assert np.allclose(r.weights, ridge(rows[["a", "b", "c"]].to_numpy(), rows["y"].to_numpy(), r.penalty))


def test_recursive_forecasts_match_a_loop(spark):
    rng = np.random.default_rng(2)
    y = 3 + np.sin(np.arange(260) * np.pi / 12) + rng.normal(0, 0.2, 260)
    points = table(spark, {1: y, 2: y[:30]})
    folds = spark.createDataFrame([(1, 0, 220), (1, 1, 240), (2, 0, 30)], "series bigint, fold int, origin int")
    models = fc.fit_lag_models(points, folds, "series", "ts", None, (10.0,))
    got = fc.recursive_forecasts(points, folds, models, "series", "ts", None, 12).toPandas()

    def features(known, at):
        t = pd.Timestamp("2024-01-01") + pd.Timedelta(hours=at)
        recent = [f(known[-w:]) for w in (3, 24, 168) for f in (np.mean, lambda v: np.std(v, ddof=1), np.min, np.max)]
        return [*[known[-k] for k in (1, 2, 3, 24, 48, 168)], *recent, t.hour, t.weekday(), t.day, t.month, t.weekday() >= 5, 0]

    for fold, origin in ((0, 220), (1, 240)):
        x = np.array([features(y[:i], i) for i in range(168, origin)], float)
        w, known = ridge(x, y[168:origin], 10.0), y[:origin]
        for at in range(origin, origin + 12):
            known = np.append(known, w[0] + np.array(features(known, at), float) @ w[1:])
        mine = got[(got.series == 1) & (got.fold == fold)].sort_values("horizon_step")["y_pred"]
        assert np.allclose(mine, known[-12:])
    short = got[got.series == 2].sort_values("horizon_step")["y_pred"]
    assert np.allclose(short, y[6:18])


def test_seasonal_models_follow_trend_and_season(spark):
    t = np.arange(400)
    y = 10 + 0.02 * t + np.sin(2 * np.pi * t / 24)
    points = table(spark, {1: y[:376], 2: y[:100]})
    folds = spark.createDataFrame([(1, 0, 376), (2, 0, 100)], "series bigint, fold int, origin int")
    trend = fc.trend_seasonal_forecasts(points, folds, "series", ((24.0, 2),), 24, (1e-6,)).where("series = 1").orderBy("horizon_step").toPandas()
    assert np.allclose(trend["y_pred"], y[376:], atol=0.01)
    noise = np.random.default_rng(3).normal(0, 0.05, 376)
    noisy = table(spark, {1: y[:376] + noise, 2: y[:100]})
    arima = fc.seasonal_arima_forecasts(noisy, folds, "series", 24, 24).orderBy("series", "horizon_step").toPandas()
    assert np.allclose(arima.loc[arima.series == 1, "y_pred"], y[376:], atol=0.35)
    assert np.allclose(arima.loc[arima.series == 2, "y_pred"], y[76:100])


def test_recursive_backtest_keeps_up_with_seasonal_naive(spark):
    got = forecasting.demand_recursive_backtest(spark, data_dir("sf0.01"))
    baseline = demand.demand_baseline_backtest(spark, data_dir("sf0.01")).where("model_name = 'seasonal_naive'")
    keys = ["meter_id", "fold", "ts", "horizon_step", "y_true"]
    assert got.where("y_pred is not null").count() == got.select(keys).intersect(baseline.select(keys)).count() == baseline.count()
    error = [fold_metrics(df, ["meter_id"]).agg(F.avg("smape")).first()[0] for df in (got, baseline)]
    assert error[0] <= error[1] + 5


def test_top_down_backtest_beats_last_value(spark):
    got = forecasting.store_top_down_backtest(spark, data_dir("sf0.01")).toPandas()
    assert not got.duplicated(["model_name", "fold", "Store", "Date"]).any() and (got["y_pred"] >= 0).all()
    sums = got.drop_duplicates(["model_name", "fold", "Store"]).groupby(["model_name", "fold"])["share"].sum()
    assert (sums <= 1 + 1e-9).all()
    error = (got["y_true"] - got["y_pred"]).abs().groupby([got["model_name"], got["fold"]]).mean().groupby("model_name").mean()
    last = retail.store_baseline_backtest(spark, data_dir("sf0.01")).where("model_name = 'last_value'").agg(F.avg("mae")).first()[0]
    assert (error < last).all() and len(error) == 2


@pytest.mark.parametrize("query", [forecasting.select_forecaster, forecasting.seasonal_arima_forecast, forecasting.trend_seasonal_forecast])
def test_every_series_has_a_forecast(spark, query):
    got = query(spark, data_dir("sf0.001")).toPandas()
    meters = demand.meter_hourly_series(spark, data_dir("sf0.001")).select("meter_id").distinct().count()
    key = "meter_id" if "meter_id" in got else "series_id"
    steps = got.groupby(key)["horizon_step"].agg(["min", "max", "size"])
    assert got["y_pred"].notna().all() and (steps["min"] == 1).all() and (steps["max"] == steps["size"]).all()
    assert len(steps) >= meters and (key == "series_id" or len(steps) == meters)


def test_allocation_splits_each_total(spark):
    got = forecasting.top_down_allocation(spark, data_dir("sf0.01")).toPandas()
    assert np.allclose(got["prediction"], got["total_forecast"] * got["share"])
    assert (got.groupby("Date")["total_forecast"].nunique() == 1).all()


def test_store_forecast_beats_weekday_mean(spark):
    folder = data_dir("sf0.01")
    got = forecasting.store_future_forecast(spark, folder).toPandas()
    assert (got["prediction"] >= 0).all()
    planned = spark.read.parquet(f"{folder}/store_future.parquet").toPandas()
    future = got[got["period"] == "future"].merge(planned[["Id", "Open"]], on="Id")
    assert len(future) == len(planned) and (future.loc[future["Open"] == 0, "prediction"] == 0).all()
    days = retail.store_sales_clean(spark, folder).toPandas()
    last = days["Date"].max() - pd.Timedelta(days=42).to_pytimedelta()
    train = days[days["Date"] <= last].copy()
    train["weekday"] = pd.to_datetime(train["Date"]).dt.weekday
    means = train.groupby(["Store", "weekday"])["Sales"].mean().rename("mean").reset_index()
    held = got[(got["period"] == "holdout") & (got["Sales"] > 0)].copy()
    held["weekday"] = pd.to_datetime(held["Date"]).dt.weekday
    held = held.merge(means, on=["Store", "weekday"], how="left").fillna({"mean": train["Sales"].mean()})

    def error(p):
        return (2 * (held["Sales"] - held[p]).abs() / (held["Sales"] + held[p])).mean()

    print(error("prediction"), error("mean"))
    assert error("prediction") <= error("mean")
