"""Demand forecasting jobs over raw household meter readings: parsing and
hourly regularisation, audits, calendar and lag features, rolling-origin
backtests of baseline forecasters and their evaluation, ranking and
monitoring."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.exprs import forecast_metric_aggs
from mercata.operators.backtest import (
    RollingConfig,
    baseline_forecasts,
    custom_forecasts,
    custom_metric,
    fold_assignment,
    fold_metrics,
    horizon_bands,
    positioned,
    rolling_folds,
    summarize_folds,
)
from mercata.operators.cleaning import METER_NUMERIC, parse_meter_readings
from mercata.operators.encoding import robust_scales
from mercata.operators.leaderboard import weighted_dense_rank
from mercata.operators.monitoring import mean_shift, miss_streaks
from mercata.operators.smoothing import smoothing_forecasts
from mercata.operators.timeseries import (
    calendar_features,
    lag_features,
    next_step_features,
    regular_hourly_series,
    series_audit,
)
from mercata.sources.sinks import write_table
from mercata.sources.tables import read_table

SERIES = "meter_id"
TS = "ts"
CALENDAR = ["hour", "day_of_week", "day_of_month", "month", "is_weekend", "is_holiday"]


def parsed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "meter_readings", required=[SERIES, "Date", "Time", *METER_NUMERIC])
    return parse_meter_readings(raw)


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regular hourly series as a lazy plan."""
    return regular_hourly_series(parsed_readings(spark, data_dir), SERIES, TS, "Global_active_power", 2880)


def meter_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readings, average per clock hour, fill gaps, keep the last 2880
    hours per meter and store the series table."""
    return write_table(hourly_series(spark, data_dir), "meter_hourly_series")


def meter_series_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: rows at each stage, duplicate and bad timestamps, missing
    shares before and after resampling, and arrival order."""
    raw = read_table(spark, data_dir, "meter_readings")
    tagged = raw.withColumn("_read_part", F.spark_partition_id()).withColumn(
        "_read_order", F.monotonically_increasing_id()
    )
    parsed = parse_meter_readings(tagged)
    return series_audit(parsed, raw, SERIES, TS, "Global_active_power")


def holidays(spark: SparkSession, data_dir: str) -> DataFrame | None:
    return read_table(spark, data_dir, "holiday_dates", optional=True)


def hourly_calendar_features(spark: SparkSession, data_dir: str, country: str = "FR") -> DataFrame:
    """Calendar and holiday flags for every hourly point."""
    series = meter_hourly_series(spark, data_dir)
    out = calendar_features(series, TS, holidays(spark, data_dir), country)
    return out.select(SERIES, TS, *CALENDAR)


def lagged_frame(series: DataFrame, hol: DataFrame | None, country: str = "FR") -> DataFrame:
    """Lag, window and calendar features; rows with any null feature dropped."""
    feats = calendar_features(lag_features(series, SERIES, TS, "y"), TS, hol, country)
    feature_cols = [c for c in feats.columns if c.startswith(("lag_", "roll_"))]
    return feats.dropna(subset=feature_cols)


def meter_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supervised rows: lags and trailing-window statistics of each hour."""
    series = meter_hourly_series(spark, data_dir)
    return lagged_frame(series, holidays(spark, data_dir)).select(
        SERIES, TS, "y", "lag_1", "lag_24", "lag_168", "roll_mean_24", "roll_std_24", "roll_min_168", "roll_max_168"
    )


def next_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features for the hour after each meter's last point."""
    series = meter_hourly_series(spark, data_dir)
    return next_step_features(series, SERIES, TS, "y", ddof=0).select(
        SERIES, TS, "lag_1", "lag_24", "roll_mean_3", "roll_std_3", "roll_mean_168"
    )


def positioned_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(positioned(hourly_series(spark, data_dir), SERIES, TS), "meter_positioned")


def meter_folds(points: DataFrame, config: RollingConfig = RollingConfig()) -> DataFrame:
    lengths = points.groupBy(SERIES).agg(F.max("n_total").alias("n_total"))
    return rolling_folds(lengths, SERIES, config)


def demand_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hourly point's train or test role in every rolling-origin fold."""
    points = positioned_series(spark, data_dir)
    return fold_assignment(points, meter_folds(points), SERIES, TS)


def backtest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive and seasonal-naive forecasts of every fold's test hours (stored)."""
    points = positioned_series(spark, data_dir)
    return write_table(baseline_forecasts(points, meter_folds(points), SERIES, TS, "y"), "demand_backtest_points")


def demand_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baselines; store the points and the per-fold metrics."""
    points = backtest_points(spark, data_dir)
    write_table(fold_metrics(points, ["model_name", SERIES]), "demand_fold_metrics")
    return points.select("model_name", SERIES, "fold", TS, "horizon_step", "y_true", "y_pred")


def forecast_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per model, meter and fold plus fold-null summary rows."""
    per_fold = fold_metrics(backtest_points(spark, data_dir), ["model_name", SERIES])
    rows = per_fold.select(
        "model_name", SERIES, F.col("fold").cast("int"), "smape", "mae", "rmse", "bias",
        F.lit(None).cast("double").alias("smape_std"), F.lit(None).cast("double").alias("mae_std"),
    )
    summary = summarize_folds(per_fold, ["model_name", SERIES])
    return rows.unionByName(summary)


def demand_smoothing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest exponential smoothing with trend and daily season on every meter's folds; store points and metrics."""
    points = positioned_series(spark, data_dir)
    forecasts = write_table(smoothing_forecasts(points, meter_folds(points), SERIES, TS), "smoothing-points")
    write_table(fold_metrics(forecasts, [SERIES]), "smoothing-fold-metrics")
    return forecasts


def mean_of_last_days(train: np.ndarray, horizon: int) -> np.ndarray:
    """For each of the next hours, at most 24, the mean of the same hour on the last seven days."""
    hours = len(train) + np.arange(horizon)[:, None] - 24 * np.arange(1, 8)
    return np.where(hours >= 0, train[hours], 0).sum(axis=1) / (hours >= 0).sum(axis=1)


def weighted_error(actual: np.ndarray, predicted: np.ndarray) -> float:
    """Sum of absolute errors in per cent of the sum of absolute actuals."""
    return 100 * np.abs(actual - predicted).sum() / (np.abs(actual).sum() or 1)


def custom_forecaster_backtest(
    spark: SparkSession,
    data_dir: str,
    forecaster: Callable[[np.ndarray, int], Sequence[float]] = mean_of_last_days,
    metric: Callable[[np.ndarray, np.ndarray], float] = weighted_error,
    metric_name: str = "wape",
) -> DataFrame:
    """Backtest a forecaster and a metric of the caller's on every meter's folds; store the forecasts."""
    points = positioned_series(spark, data_dir)
    forecasts = write_table(custom_forecasts(points, meter_folds(points), SERIES, TS, forecaster), "custom_backtest_points")
    per_fold = fold_metrics(forecasts, [SERIES]).select(SERIES, "fold", "smape")
    return per_fold.join(custom_metric(forecasts, [SERIES, "fold"], metric_name, metric), [SERIES, "fold"])


def meter_robust_scaling(spark: SparkSession, data_dir: str, config: RollingConfig = RollingConfig()) -> DataFrame:
    """Lag, window and calendar features scaled by the median and interquartile range of the meter's training hours.

    One row per meter, hour and feature.  The scales are stored for later scoring.
    """
    points = positioned_series(spark, data_dir).where(F.col("n_total") > config.min_points)
    rows = lagged_frame(points, holidays(spark, data_dir))
    names = [c for c in rows.columns if c.startswith(("lag_", "roll_"))] + CALENDAR
    trains = F.col("position") < F.col("n_total") - config.holdout
    wide = rows.select(SERIES, TS, trains.alias("trains"), *[F.col(c).cast("double").alias(c) for c in names])
    values = write_table(wide.unpivot([SERIES, TS, "trains"], names, "feature", "value"), "meter_feature_values")
    scales = write_table(robust_scales(values.where("trains"), [SERIES, "feature"], "value"), "meter_feature_scales")
    scaled = (F.col("value") - F.col("median")) / F.col("range")
    return values.join(scales, [SERIES, "feature"]).select(SERIES, TS, "feature", scaled.alias("value"))


def horizon_band_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics per meter, model and horizon band, ranked by sMAPE."""
    points = backtest_points(spark, data_dir).withColumn("band", horizon_bands())
    metrics = points.groupBy(SERIES, "model_name", "band").agg(
        F.count(F.lit(1)).alias("n_points"), *forecast_metric_aggs()
    )
    rank = F.dense_rank().over(Window.partitionBy(SERIES, "band").orderBy(F.col("smape").asc_nulls_last()))
    return metrics.withColumn("smape_rank", rank.cast("int")).select(
        SERIES, "model_name", "band", "n_points", "smape", "mae", "rmse", "bias", "smape_rank"
    )


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error per model and hour of day."""
    points = backtest_points(spark, data_dir)
    return points.groupBy("model_name", F.hour(TS).alias("hour")).agg(
        F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("mae"), F.count(F.lit(1)).alias("n_points")
    )


def _with_peak_thresholds(points: DataFrame) -> DataFrame:
    """p90 of actuals and of absolute errors per meter and model (exact,
    grouped: a meter's backtest points fit one task)."""
    p90 = points.groupBy(SERIES, "model_name").agg(
        F.percentile("y_true", 0.9).alias("p90"),
        F.percentile(F.abs(F.col("y_true") - F.col("y_pred")), 0.9).alias("err_p90"),
    )
    return points.join(p90, [SERIES, "model_name"])


def peak_detection_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak-hour recall and precision per meter and model, with a watch flag."""
    pts = _with_peak_thresholds(backtest_points(spark, data_dir))
    actual = F.col("y_true") >= F.col("p90")
    pred = F.col("y_pred") >= F.col("p90")
    agg = pts.groupBy(SERIES, "model_name").agg(
        F.first("p90").alias("p90"),
        F.count_if(actual & pred).alias("_tp"),
        F.count_if(actual).alias("_ap"),
        F.count_if(pred).alias("_pp"),
        forecast_metric_aggs()[0],
    )
    recall = F.when(F.col("_ap") > 0, F.col("_tp") / F.col("_ap"))
    precision = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp"))
    watch = (F.col("smape") > 25) | F.coalesce(F.col("peak_recall") < 0.60, F.lit(False))
    return (
        agg.withColumn("peak_recall", recall)
        .withColumn("peak_precision", precision)
        .withColumn("risk_flag", F.when(watch, "watch").otherwise("ok"))
        .select(SERIES, "model_name", "p90", "peak_recall", "peak_precision", "smape", "risk_flag")
    )


def peak_miss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive peak hours missed by more than the
    p90 absolute error, within a fold."""
    pts = _with_peak_thresholds(backtest_points(spark, data_dir))
    miss = (F.col("y_true") >= F.col("p90")) & (F.abs(F.col("y_true") - F.col("y_pred")) > F.col("err_p90"))
    return miss_streaks(
        pts.withColumn("_miss", miss), ["model_name", SERIES, "fold"], TS, "_miss", "horizon_step", 3
    ).select("model_name", SERIES, "fold", "streak_start", "streak_end", "length")


def rank_forecasters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter: weighted dense ranks of sMAPE, MAE, RMSE and bias."""
    summary = summarize_folds(fold_metrics(backtest_points(spark, data_dir), ["model_name", SERIES]), ["model_name", SERIES])
    return weighted_dense_rank(
        summary, [SERIES], {"smape": 0.55, "mae": 0.20, "rmse": 0.15, "bias": 0.10}
    ).select(SERIES, "model_name", "rank_score", "final_rank")


def demand_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose mean demand moves more than 2 std from the trailing 30 days."""
    series = meter_hourly_series(spark, data_dir)
    return mean_shift(series, SERIES, TS, "y", 30, 2.0).select(
        SERIES, "day", "day_mean", "baseline_mean", "baseline_std", "shift_alert"
    )
