"""Forecasters for many series and many origins in one plan.

All of them take ``points`` (series, position from 0, ts, y; a regular series
without gaps) and ``folds`` (series, fold from 0, origin ascending): a fold
learns from the positions before its origin and forecasts the next ones.  An
origin at a series' end forecasts its future.  They return series, fold,
penalty, horizon_step and y_pred.  Models are linear, fitted from sums that
Spark aggregates; forecasts that feed on earlier ones are folded over arrays.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.operators.regression import fit_ridge, linear
from mercata.operators.timeseries import DEFAULT_LAGS, DEFAULT_WINDOWS, calendar_features, lag_features

CALENDAR = ["hour", "day_of_week", "day_of_month", "month", "is_weekend", "is_holiday"]
LAG_FEATURES = [
    *[f"lag_{k}" for k in DEFAULT_LAGS],
    *[f"roll_{s}_{w}" for w in DEFAULT_WINDOWS for s in ("mean", "std", "min", "max")],
    *CALENDAR,
]
#: Models with a memory need this many points; shorter series repeat their last season.
MIN_POINTS = 168


def future_steps(points: DataFrame, folds: DataFrame, series: str, ts: str, horizon: int, unit: str = "HOUR") -> DataFrame:
    """The time of each step ahead of each fold's origin."""
    starts = points.groupBy(series).agg(F.min(ts).alias("_start"))
    steps = folds.join(starts, series).withColumn("horizon_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    at = (F.col("origin") + F.col("horizon_step") - 1).cast("int")
    return steps.select(series, "fold", "horizon_step", F.timestamp_add(unit, at, "_start").alias(ts))


def _history(points: DataFrame, folds: DataFrame, series: str, value: str, length: int) -> DataFrame:
    """The last values before each origin, oldest first."""
    first = F.greatest(F.col("origin") - length, F.lit(0))
    wanted = folds.where("origin > 0").select(series, "fold", "origin", F.explode(F.sequence(first, F.col("origin") - 1)).alias("position"))
    found = wanted.join(points.select(series, "position", value), [series, "position"])
    ordered = F.array_sort(F.collect_list(F.struct("position", value)))
    return found.groupBy(series, "fold", "origin").agg(F.transform(ordered, lambda p: p[value]).alias("history"))


def _last_season(step: Column, season: int) -> Column:
    """The value of ``history`` one season before a step; the last value if history is shorter."""
    back = F.pmod(step - 1, F.lit(season)) - season
    return F.when(F.size("history") >= season, F.get("history", F.size("history") + back)).otherwise(F.element_at("history", -1))


def _unfold(predicted: DataFrame, series: str, forecasts: Column) -> DataFrame:
    steps = predicted.select(series, "fold", "penalty", F.posexplode(forecasts).alias("at", "y_pred"))
    return steps.select(series, "fold", "penalty", (F.col("at") + 1).alias("horizon_step"), "y_pred")


def seasonal_naive(points: DataFrame, folds: DataFrame, series: str, season: int, horizon: int, value: str = "y") -> DataFrame:
    """The last season repeated; with a season of 1, the last value."""
    past = _history(points, folds, series, value, season).withColumn("penalty", F.lit(None).cast("double"))
    return _unfold(past, series, F.transform(F.sequence(F.lit(1), F.lit(horizon)), lambda h: _last_season(h, season)))


def fit_lag_models(
    points: DataFrame, folds: DataFrame, series: str, ts: str, holidays: DataFrame | None, penalties: Sequence[float] = (100.0,)
) -> DataFrame:
    """Weights of a regression on lags, trailing windows and the calendar, per series and fold.

    Only complete rows count, so a fold with 168 points or fewer has no model.
    """
    marks = folds.select(series, F.col("origin").alias("position"), F.lit(1).alias("_mark"))
    rows = calendar_features(lag_features(points, series, ts, "y"), ts, holidays).join(marks, [series, "position"], "left")
    # A row trains the first fold whose origin lies behind it, and all later folds.
    passed = F.count("_mark").over(Window.partitionBy(series).orderBy("position"))
    rows = rows.withColumn("_fold", passed).dropna(subset=[*LAG_FEATURES, "y"])
    return fit_ridge(rows, [series], LAG_FEATURES, "y", penalties, fold="_fold")


def _next_value(history: Column, calendar: Column) -> Column:
    """The lag model's value for the step after ``history``."""
    values = [F.element_at(history, -k) for k in DEFAULT_LAGS]
    for w in DEFAULT_WINDOWS:
        recent = F.slice(history, -w, w)
        total = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x)
        squares = F.aggregate(recent, F.lit(0.0), lambda a, x: a + x * x)
        std = F.sqrt(F.greatest(squares - total * total / w, F.lit(0.0)) / (w - 1))
        values += [total / w, std, F.array_min(recent), F.array_max(recent)]
    return linear("weights", values + [calendar[c] for c in CALENDAR])


def recursive_forecasts(
    points: DataFrame, folds: DataFrame, models: DataFrame, series: str, ts: str, holidays: DataFrame | None, horizon: int, season: int = 24
) -> DataFrame:
    """Forecast step by step with lag models, earlier forecasts serving as history for later steps.

    A fold without a model repeats its last season.
    """
    steps = calendar_features(future_steps(points, folds, series, ts, horizon), ts, holidays)
    ahead = steps.groupBy(series, "fold").agg(F.array_sort(F.collect_list(F.struct("horizon_step", *CALENDAR))).alias("steps"))
    past = _history(points, folds, series, "y", max(DEFAULT_WINDOWS)).join(ahead, [series, "fold"]).join(models, [series, "fold"], "left")
    rolled = F.aggregate("steps", F.col("history"), lambda known, step: F.concat(known, F.array(_next_value(known, step))))
    repeated = F.transform("steps", lambda step: _last_season(step["horizon_step"], season))
    return _unfold(past, series, F.when(F.col("weights").isNull(), repeated).otherwise(F.slice(rolled, -horizon, horizon)))


def _training(points: DataFrame, folds: DataFrame, series: str) -> DataFrame:
    """Every fold with its own copy of the points it learns from."""
    return points.join(folds.select(series, "fold", "origin"), series).where("position < origin")


def trend_seasonal_forecasts(
    points: DataFrame, folds: DataFrame, series: str, periods: Sequence[tuple[float, int]], horizon: int, penalties: Sequence[float] = (1.0,), changes: int = 5
) -> DataFrame:
    """Linear trend that may bend at ``changes`` places, plus waves of each (period, order)."""
    share = F.col("position") / F.col("origin")
    bends = [F.greatest(share - 0.8 * k / (changes + 1), F.lit(0.0)) for k in range(changes + 1)]
    angles = [2 * math.pi * k / period * F.col("position") for period, order in periods for k in range(1, order + 1)]
    terms = {f"_x{k}": x for k, x in enumerate([*bends, *[wave(a) for a in angles for wave in (F.sin, F.cos)]])}
    rows = _training(points, folds, series).where("y is not null").withColumns(terms)
    models = fit_ridge(rows, [series, "fold"], list(terms), "y", penalties)
    steps = folds.withColumn("horizon_step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    steps = steps.withColumn("position", F.col("origin") + F.col("horizon_step") - 1).withColumns(terms)
    fitted = linear("weights", [F.col(c) for c in terms])
    return steps.join(models, [series, "fold"]).select(series, "fold", "penalty", "horizon_step", fitted.alias("y_pred"))


def seasonal_arima_forecasts(points: DataFrame, folds: DataFrame, series: str, season: int, horizon: int, penalty: float = 1.0) -> DataFrame:
    """Seasonal ARIMA of order (1,1,1)(1,0,1), fitted by two regressions.

    The first one, on past changes alone, estimates the shocks; the second one
    explains each change by changes and shocks one step, one season, and one
    season and a step ago.  Below 168 points the last season is repeated.
    """
    back = (1, season, season + 1)
    keys, order = [series, "fold"], Window.partitionBy(series, "fold").orderBy("position")
    rows = _training(points, folds, series).withColumn("change", F.col("y") - F.lag("y").over(order))
    past = {f"_c{k}": F.lag("change", k).over(order) for k in sorted({*back, 2, 3, 2 * season})}
    rows = rows.withColumns(past).where(f"origin >= {MIN_POINTS}")
    first = fit_ridge(rows.dropna(subset=["change", *past]), keys, list(past), "change", (penalty,)).drop("penalty")
    rows = rows.join(first, keys).withColumn("shock", F.col("change") - linear("weights", [F.col(c) for c in past])).drop("weights")
    shocks = {f"_s{k}": F.lag("shock", k).over(order) for k in back}
    names = [*[f"_c{k}" for k in back], *shocks]
    models = fit_ridge(rows.withColumns(shocks).dropna(subset=["change", *names]), keys, names, "change", (penalty,))
    recent = rows.where(F.col("position") >= F.col("origin") - season - 1).groupBy(*keys)
    recent = recent.agg(F.array_sort(F.collect_list(F.struct("position", "shock"))).alias("_shocks"))
    known = _history(points, folds, series, "y", season + 2).join(models, keys, "left").join(recent, keys, "left")

    def following(values: Column, step: Column) -> Column:
        changes = [F.element_at(values, -k) - F.element_at(values, -k - 1) for k in back]
        # Shocks after the origin are expected to be 0.
        old = [F.when(step <= k, F.get(F.col("_shocks"), season + step - k)["shock"]).otherwise(0.0) for k in back]
        return F.element_at(values, -1) + linear("weights", changes + old)

    steps = F.sequence(F.lit(1), F.lit(horizon))
    rolled = F.aggregate(steps, F.col("history"), lambda values, step: F.concat(values, F.array(following(values, step))))
    repeated = F.transform(steps, lambda step: _last_season(step, season))
    return _unfold(known, series, F.when(F.col("weights").isNull(), repeated).otherwise(F.slice(rolled, -horizon, horizon)))
