"""Rolling-origin backtests over many series at once.

Fold tables are small (a few rows per series) and are joined to the series
on the series key, so every (series, fold) pair is evaluated in one plan.
Forecasts that only need a few history values (naive, seasonal naive) read
them by position with equi-joins instead of copying each fold's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.exprs import forecast_metric_aggs


@dataclass(frozen=True)
class RollingConfig:
    holdout: int = 336
    min_points: int = 432
    min_initial: int = 720
    initial_share: float = 0.6
    horizon: int = 24
    step: int = 24
    tail_guard: int = 72


def positioned(series_df: DataFrame, series: str, ts: str) -> DataFrame:
    """Add 0-based ``position`` and the series length ``n_total``."""
    w = Window.partitionBy(series).orderBy(ts)
    return series_df.withColumn("position", F.row_number().over(w) - 1).withColumn(
        "n_total", F.count(F.lit(1)).over(Window.partitionBy(series))
    )


def rolling_folds(lengths: DataFrame, series: str, config: RollingConfig = RollingConfig()) -> DataFrame:
    """One row per (series, fold) with the fold's origin ``e``: train [0, e),
    test [e, e + horizon).  The last ``holdout`` points are held out, series
    with at most ``min_points`` are skipped, and the first origin is
    min(int(max(min_initial, share * n)), n - tail_guard)."""
    n = F.col("n_total") - config.holdout
    e0 = F.least(F.greatest(F.lit(config.min_initial), F.floor(n * config.initial_share)).cast("long"), n - config.tail_guard)
    folds = F.floor((n - e0 - config.horizon) / config.step) + 1
    base = lengths.where(F.col("n_total") > config.min_points).select(
        series, n.alias("n_train"), e0.alias("e0"), folds.alias("n_folds")
    )
    return (
        base.where(F.col("n_folds") > 0)
        .select(series, "n_train", "e0", F.explode(F.sequence(F.lit(0), F.col("n_folds") - 1)).alias("fold"))
        .withColumn("origin", F.col("e0") + F.col("fold") * config.step)
        .select(series, F.col("fold").cast("int"), "origin", "n_train")
    )


def fold_assignment(points: DataFrame, folds: DataFrame, series: str, ts: str, horizon: int = 24) -> DataFrame:
    """Each point's role in every fold of its series: ``train`` before the
    origin, ``test`` (with horizon_step 1..h) in the test range."""
    joined = points.join(folds, series).where(F.col("position") < F.col("origin") + horizon)
    is_test = F.col("position") >= F.col("origin")
    return joined.select(
        series,
        "fold",
        ts,
        F.col("position").cast("int"),
        F.when(is_test, "test").otherwise("train").alias("role"),
        F.when(is_test, F.col("position") - F.col("origin") + 1).cast("int").alias("horizon_step"),
    )


def baseline_forecasts(
    points: DataFrame,
    folds: DataFrame,
    series: str,
    ts: str,
    value: str = "y",
    horizon: int = 24,
    season: int = 24,
) -> DataFrame:
    """Naive (last training value) and seasonal-naive (the last ``season``
    training values repeated in order; naive with fewer) forecasts for every
    fold's test points, with actuals."""
    steps = folds.select(series, "fold", "origin", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon_step"))
    steps = steps.withColumn("_p", F.col("origin") + F.col("horizon_step") - 1).withColumn(
        "_p_naive", F.col("origin") - 1
    ).withColumn(
        "_p_season",
        F.when(
            F.col("origin") >= season,
            F.col("origin") - season + F.pmod(F.col("horizon_step") - 1, F.lit(season)),
        ).otherwise(F.col("origin") - 1),
    )
    pts = points.select(series, "position", ts, value)
    actual = pts.select(series, F.col("position").alias("_p"), F.col(ts), F.col(value).alias("y_true"))
    naive = pts.select(series, F.col("position").alias("_p_naive"), F.col(value).alias("_naive"))
    seas = pts.select(series, F.col("position").alias("_p_season"), F.col(value).alias("_season"))
    joined = steps.join(actual, [series, "_p"]).join(naive, [series, "_p_naive"]).join(seas, [series, "_p_season"])
    both = joined.select(
        series,
        "fold",
        ts,
        F.col("horizon_step").cast("int"),
        "y_true",
        F.array(
            F.struct(F.lit("naive").alias("model_name"), F.col("_naive").alias("y_pred")),
            F.struct(F.lit("seasonal_naive").alias("model_name"), F.col("_season").alias("y_pred")),
        ).alias("_m"),
    )
    return both.select(F.explode("_m").alias("_e"), series, "fold", ts, "horizon_step", "y_true").select(
        F.col("_e.model_name").alias("model_name"), series, "fold", ts, "horizon_step", "y_true",
        F.col("_e.y_pred").alias("y_pred"),
    )


def custom_forecasts(
    points: DataFrame,
    folds: DataFrame,
    series: str,
    ts: str,
    forecaster: Callable[[np.ndarray, int], Sequence[float]],
    value: str = "y",
    horizon: int = 24,
) -> DataFrame:
    """Forecasts of a caller's function for every fold's test points, with actuals.

    ``forecaster(train, horizon)`` gets a fold's training values in order and
    returns one value per step; any other number of values fails the job.  A
    series goes to one task with all its folds, so it has to be of bounded
    length, as the regular hourly series are.
    """
    columns = [series, "fold", ts, "horizon_step", "y_true", "y_pred"]
    typed = points.withColumns({"y_true": F.col(value).cast("double"), "y_pred": F.col(value).cast("double")})
    schema = typed.withColumns({"fold": F.col("position").cast("int"), "horizon_step": F.col("position").cast("int")}).select(columns).schema

    def run(history: pd.DataFrame, origins: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("position")
        y, out = history[value].to_numpy(float), []
        for fold, origin in zip(origins["fold"], origins["origin"]):
            predicted = np.asarray(forecaster(y[:origin].copy(), horizon), float)
            if predicted.shape != (horizon,):
                raise ValueError(f"the forecaster returned values of shape {predicted.shape}, not {horizon} values")
            test = history.iloc[origin : origin + horizon]
            steps = np.arange(1, len(test) + 1)
            out.append(
                pd.DataFrame(
                    {series: test[series], "fold": fold, ts: test[ts], "horizon_step": steps, "y_true": test[value], "y_pred": predicted[: len(test)]}
                )
            )
        return pd.concat(out) if out else pd.DataFrame(columns=columns)

    origins = folds.select(F.col(series).alias("_series"), "fold", "origin").groupBy("_series")
    return points.select(series, "position", ts, value).groupBy(series).cogroup(origins).applyInPandas(run, schema)


def custom_metric(
    points: DataFrame, keys: Sequence[str], name: str, metric: Callable[[np.ndarray, np.ndarray], float]
) -> DataFrame:
    """A caller's ``metric(actuals, predictions)`` as column ``name``, per ``keys``."""

    def run(actual: pd.Series, predicted: pd.Series) -> float:
        return float(metric(actual.to_numpy(), predicted.to_numpy()))

    run.__annotations__ = {"actual": pd.Series, "predicted": pd.Series, "return": float}
    return points.groupBy(*keys).agg(F.pandas_udf(run, "double")("y_true", "y_pred").alias(name))


def fold_metrics(points: DataFrame, keys: Sequence[str], smape_scale: float = 200.0) -> DataFrame:
    """sMAPE, MAE, RMSE and bias per (keys..., fold)."""
    return points.groupBy(*keys, "fold").agg(*forecast_metric_aggs("y_true", "y_pred", smape_scale))


def summarize_folds(per_fold: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean of every fold metric per key, with population std of sMAPE and MAE;
    ``fold`` is null on these summary rows."""
    return per_fold.groupBy(*keys).agg(
        F.lit(None).cast("int").alias("fold"),
        F.avg("smape").alias("smape"),
        F.avg("mae").alias("mae"),
        F.avg("rmse").alias("rmse"),
        F.avg("bias").alias("bias"),
        F.stddev_pop("smape").alias("smape_std"),
        F.stddev_pop("mae").alias("mae_std"),
    )


def horizon_bands(step: str = "horizon_step", short_max: int = 6, medium_max: int = 18):
    s = F.col(step)
    return F.when(s <= short_max, "short").when(s <= medium_max, "medium").otherwise("long")


def date_folds(dates: DataFrame, date: str = "Date", min_train: int = 180, horizon: int = 14, step: int = 14) -> DataFrame:
    """Folds over sorted distinct dates d[0..m-1]: i = min_train, +step, ...
    while i + horizon < m; train_end = d[i], valid_end = d[i + horizon].

    The distinct dates of a daily table are few (one per day), so indexing
    them runs in one small task.
    """
    distinct = dates.select(F.col(date).alias("_d")).where(F.col("_d").isNotNull()).distinct()
    w = Window.orderBy("_d")
    indexed = distinct.withColumn("_i", F.row_number().over(w) - 1).withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))))
    ahead = indexed.select(F.col("_i").alias("_j"), F.col("_d").alias("valid_end"))
    starts = indexed.where(
        (F.col("_i") >= min_train) & (((F.col("_i") - min_train) % step) == 0) & (F.col("_i") + horizon < F.col("_m"))
    )
    return starts.join(ahead, F.col("_j") == F.col("_i") + horizon).select(
        (((F.col("_i") - min_train) / step).cast("int")).alias("fold"),
        F.col("_d").alias("train_end"),
        "valid_end",
    )


def first_fold_index(date_col: str, train_ends: Sequence) -> "F.Column":
    """Index of the first fold whose training range holds the date: the
    number of fold train-ends strictly before it (train-ends ascending)."""
    expr = F.lit(0)
    for end in train_ends:
        expr = expr + F.when(F.col(date_col) > F.lit(end), 1).otherwise(0)
    return expr


def fold_training_state(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value: str,
    train_ends: Sequence,
) -> DataFrame:
    """Per key and fold: sum and count of non-null ``value`` and the latest
    non-null value over the fold's training rows (date <= train_end).

    Each row is aggregated once, under the first fold that trains on it; the
    state of fold f is the running total over first-fold indexes <= f.
    """
    n_folds = len(train_ends)
    v = F.col(value)
    f0 = first_fold_index(date_col, train_ends)
    per = (
        rows.where(v.isNotNull())
        .withColumn("_f0", f0)
        .where(F.col("_f0") < n_folds)
        .groupBy(*keys, "_f0")
        .agg(
            F.sum(v).alias("_s"),
            F.count(v).alias("_c"),
            F.max_by(v, F.col(date_col)).alias("_last"),
        )
    )
    if n_folds == 0:
        return per.select(*keys, F.lit(0).alias("fold"), "_s", "_c", "_last").where(F.lit(False))
    starts = per.groupBy(*keys).agg(F.min("_f0").alias("_start"))
    grid = starts.select(*keys, F.explode(F.sequence(F.col("_start"), F.lit(n_folds - 1))).alias("_f0"))
    w = Window.partitionBy(*keys).orderBy("_f0").rowsBetween(Window.unboundedPreceding, 0)
    return (
        grid.join(per, [*keys, "_f0"], "left")
        .select(
            *keys,
            F.col("_f0").cast("int").alias("fold"),
            F.sum("_s").over(w).alias("train_sum"),
            F.sum("_c").over(w).alias("train_count"),
            F.last("_last", ignorenulls=True).over(w).alias("train_last"),
        )
    )


def panel_baselines(
    sales: DataFrame,
    folds: DataFrame,
    store: str = "Store",
    date: str = "Date",
    value: str = "Sales",
    weekday: str = "DayOfWeek",
    keep: Sequence[str] = (),
) -> DataFrame:
    """last_value and weekday_mean forecasts of every fold's validation rows, with the columns ``keep``.

    ``folds`` (fold, train_end, valid_end) is one row per fold, collected to
    set the fold boundaries.  Unseen stores and weekdays fall back to the
    fold's global training mean; predictions below 0 become 0.
    """
    bounds = sorted((r["fold"], r["train_end"], r["valid_end"]) for r in folds.collect())
    ends = [b[1] for b in bounds]
    if not bounds:
        number = F.lit(0.0)
        return sales.limit(0).select(
            F.lit("").alias("model_name"), F.lit(0).alias("fold"), store, date, *keep, number.alias("y_true"), number.alias("y_pred")
        )
    per_store = fold_training_state(sales, [store], date, value, ends)
    per_weekday = fold_training_state(sales, [store, weekday], date, value, ends)
    glob = fold_training_state(sales.withColumn("_all", F.lit(1)), ["_all"], date, value, ends).select(
        "fold", (F.col("train_sum") / F.col("train_count")).alias("_gmean")
    )
    # Validation rows: each fold's (train_end, valid_end] window; the fold
    # table holds one row per fold (a bounded broadcast).
    fold_df = sales.sparkSession.createDataFrame(bounds, f"fold int, train_end date, valid_end date")
    valid = sales.where(F.col(value).isNotNull()).join(
        F.broadcast(fold_df), (F.col(date) > F.col("train_end")) & (F.col(date) <= F.col("valid_end"))
    )
    joined = (
        valid.join(per_store.select(store, "fold", F.col("train_last").alias("_last")), [store, "fold"], "left")
        .join(
            per_weekday.select(store, weekday, "fold", (F.col("train_sum") / F.col("train_count")).alias("_wmean")),
            [store, weekday, "fold"],
            "left",
        )
        .join(F.broadcast(glob), "fold", "left")
    )

    def floor0(c):
        return F.when(c < 0, F.lit(0.0)).otherwise(c)

    preds = joined.select(
        "fold", store, date, *keep, F.col(value).alias("y_true"),
        F.array(
            F.struct(F.lit("last_value").alias("m"), floor0(F.coalesce("_last", "_gmean")).alias("p")),
            F.struct(F.lit("weekday_mean").alias("m"), floor0(F.coalesce("_wmean", "_gmean")).alias("p")),
        ).alias("_preds"),
    )
    return preds.select("fold", store, date, *keep, "y_true", F.explode("_preds").alias("_e")).select(
        F.col("_e.m").alias("model_name"), "fold", store, date, *keep, "y_true", F.col("_e.p").alias("y_pred")
    )
