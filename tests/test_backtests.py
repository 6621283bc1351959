"""Backtests of a caller's own forecaster, and robust scaling, against pandas."""

import numpy as np
import pytest

from mercata.plans import demand
from table_helpers import data_dir


def test_custom_forecaster_on_every_fold(spark):
    path = data_dir("sf0.001")
    got = {(r.meter_id, r.fold): (r.smape, r.wape) for r in demand.custom_forecaster_backtest(spark, path).collect()}
    series = demand.meter_hourly_series(spark, path).toPandas().sort_values("ts")
    folds = demand.demand_fold_assignment(spark, path).where("role = 'test'").toPandas()
    want = {}
    for (meter, fold), test in folds.groupby(["meter_id", "fold"]):
        y = series.y[series.meter_id == meter].to_numpy()
        actual = y[test.position]
        predicted = np.array([np.mean([y[p - 24 * k] for k in range(1, 8) if p >= 24 * k]) for p in test.position])
        size = np.abs(actual) + np.abs(predicted)
        smape = 200 * np.mean(np.abs(actual - predicted) / np.where(size == 0, 1, size))
        want[meter, fold] = smape, 100 * np.abs(actual - predicted).sum() / np.abs(actual).sum()
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_forecaster_must_return_the_whole_horizon(spark):
    with pytest.raises(Exception, match="not 24 values"):
        demand.custom_forecaster_backtest(spark, data_dir("sf0.001"), lambda train, horizon: train[:5]).collect()


def test_robust_scaling_uses_training_hours_only(spark):
    path = data_dir("sf0.001")
    got = demand.meter_robust_scaling(spark, path).toPandas()
    series = demand.meter_hourly_series(spark, path)
    rows = demand.lagged_frame(series, demand.holidays(spark, path)).toPandas().sort_values("ts")
    assert got.feature.nunique() == 24 and not got.duplicated(["meter_id", "ts", "feature"]).any()
    lengths = series.toPandas().groupby("meter_id").size()
    kept = [m for m, n in lengths.items() if n > 432 and (rows.meter_id == m).sum() > 336]
    assert set(got.meter_id) == set(kept)
    for (meter, feature), part in got.groupby(["meter_id", "feature"]):
        x = rows[rows.meter_id == meter].set_index("ts")[feature].astype(float)
        low, middle, high = np.quantile(x.iloc[:-336], [0.25, 0.5, 0.75])
        want = (x - middle) / (high - low if high - low >= 1e-9 else 1)
        assert part.set_index("ts").value.sort_index().to_numpy() == pytest.approx(want.to_numpy(), abs=1e-9)
