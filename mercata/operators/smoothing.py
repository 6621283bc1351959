"""Exponential smoothing with trend and season, with rates chosen per fold.

One walk over a series keeps level, trend and season for every combination of
rates side by side, so all folds of a series, which share their start, cost one walk.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RATES = np.round(np.arange(21) * 0.05, 2)


def smooth(y: np.ndarray, origins: list[int], horizon: int, season: int = 24, rates: np.ndarray = RATES) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each origin, the rates (alpha, beta, gamma) with the least squared one-step error before it, and the forecast from there.

    The first ``season`` values start the level and the season.  An origin
    within them forecasts from these with rates of zero.
    """
    alpha, beta, gamma = np.array(list(itertools.product(rates, repeat=3))).T
    trend_rate, season_rate = alpha * beta, gamma * (1 - alpha)
    start = y[:season]
    level, trend = np.full(len(alpha), start.mean()), np.zeros(len(alpha))
    seasons = np.repeat((start - start.mean())[:, None], len(alpha), axis=1)
    errors, found, steps = np.zeros(len(alpha)), {}, np.arange(1, horizon + 1)
    with np.errstate(all="ignore"):
        for t in range(season, max(origins) + 1):
            if t in origins:
                k = int(np.argmin(np.where(np.isfinite(errors), errors, np.inf)))
                ahead = seasons[(t + steps - 1) % season % len(start), k]
                found[t] = np.array([alpha[k], beta[k], gamma[k]]), level[k] + steps * trend[k] + ahead
            if t == max(origins):
                break
            own = seasons[t % season]
            error = y[t] - (level + trend + own)
            errors += error * error
            level += trend + alpha * error
            trend += trend_rate * error
            own += season_rate * error
    return [found.get(o, (np.zeros(3), np.full(horizon, start[:o].mean() if o else np.nan))) for o in origins]


def smoothing_forecasts(points: DataFrame, folds: DataFrame, series: str, ts: str, value: str = "y", horizon: int = 24) -> DataFrame:
    """Forecasts of every fold's test points, with the rates of the fold and the actuals.

    A series goes to one task with all its folds, so it has to be of bounded
    length, as the regular hourly series are.
    """
    columns = [series, "fold", ts, "horizon_step", "alpha", "beta", "gamma", "y_true", "y_pred"]
    kinds = dict(points.dtypes)
    schema = f"{series} {kinds[series]}, fold int, {ts} {kinds[ts]}, horizon_step int, " + ", ".join(f"{c} double" for c in columns[4:])

    def run(history: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        if history.empty or origins.empty:
            return pd.DataFrame(columns=columns)
        history = history.sort_values("position")
        fitted = smooth(history[value].to_numpy(float), origins["origin"].tolist(), horizon)
        out = []
        for fold, origin, (rates, ahead) in zip(origins["fold"], origins["origin"], fitted):
            test = history.iloc[origin : origin + horizon]
            part = pd.DataFrame({series: test[series], "fold": fold, ts: test[ts], "horizon_step": np.arange(1, len(test) + 1)})
            out.append(part.assign(alpha=rates[0], beta=rates[1], gamma=rates[2], y_true=test[value], y_pred=ahead[: len(test)]))
        return pd.concat(out)

    origins = folds.select(series, "fold", "origin").groupBy(series)
    return points.select(series, "position", ts, value).groupBy(series).cogroup(origins).applyInPandas(run, schema)
