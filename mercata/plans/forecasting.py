"""Forecasting jobs: a recursive lag model per meter, seasonal ARIMA and
trend-plus-seasonality forecasts of meters and stores, tuning and selection of
each meter's forecaster, totals split over stores, and a store sales model on
lag and calendar features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.operators import forecasters as fc
from mercata.operators.backtest import fold_metrics, fold_training_state
from mercata.operators.cleaning import clean_sales
from mercata.operators.encoding import fit_tabular
from mercata.operators.models import make_regressor
from mercata.operators.regression import fit_ridge, linear
from mercata.operators.sampling import time_split
from mercata.operators.timeseries import daily_calendar
from mercata.plans import demand, retail
from mercata.session import new_table_path
from mercata.sources.sinks import write_table

METER = demand.SERIES


def demand_recursive_forecast(spark: SparkSession, data_dir: str, horizon: int = 24) -> DataFrame:
    """Forecast every meter's next 24 hours with a regression on lags, trailing windows and the calendar.

    Forecasts serve as history for later steps.  The model weights and the
    forecasts are stored.  The job fails if a meter lacks a step.
    """
    points, days = demand.positioned_series(spark, data_dir), demand.holidays(spark, data_dir)
    ends = points.groupBy(METER).agg(F.max("n_total").alias("origin")).withColumn("fold", F.lit(0))
    models = write_table(fc.fit_lag_models(points, ends, METER, "ts", days), "demand_lag_models")
    values = fc.recursive_forecasts(points, ends, models, METER, "ts", days, horizon)
    steps = fc.future_steps(points, ends, METER, "ts", horizon)
    out = steps.join(values, [METER, "fold", "horizon_step"], "left").select(METER, "ts", "horizon_step", "y_pred")
    out = write_table(out, "demand_forecast")
    if missing := out.where("y_pred is null").count():
        raise RuntimeError(f"{missing} of the next {horizon} hours have no forecast")
    return out


def demand_recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the recursive forecaster on the folds of the hourly baselines; store points and fold metrics.

    Each fold's model learns from the hours before the fold's test hours only.
    """
    points, days = demand.positioned_series(spark, data_dir), demand.holidays(spark, data_dir)
    folds = write_table(demand.meter_folds(points), "demand_folds")
    models = write_table(fc.fit_lag_models(points, folds, METER, "ts", days), "demand_fold_models")
    values = fc.recursive_forecasts(points, folds, models, METER, "ts", days, horizon=24)
    out = write_table(_with_actuals(values, points, folds), "demand_recursive_points")
    write_table(fold_metrics(out, [METER]), "demand_recursive_metrics")
    return out.select(METER, "fold", "ts", "horizon_step", "y_true", "y_pred")


def _with_actuals(values: DataFrame, points: DataFrame, folds: DataFrame) -> DataFrame:
    placed = values.join(folds.select(METER, "fold", "origin"), [METER, "fold"])
    placed = placed.withColumn("position", F.col("origin") + F.col("horizon_step") - 1)
    return placed.join(points.select(METER, "position", "ts", F.col("y").alias("y_true")), [METER, "position"])


def _meter_ends(points: DataFrame, backtests: int = 0, horizon: int = 24) -> DataFrame:
    """Folds at the last ``backtests`` multiples of the horizon before a series' end, then at its end."""
    origins = F.array(*[F.col("n") - horizon * k for k in range(backtests, -1, -1)])
    ends = points.groupBy(METER).agg(F.max("n_total").alias("n"))
    return ends.select(METER, F.posexplode(F.filter(origins, lambda o: o > 0)).alias("fold", "origin"), "n")


def _daily_totals(sales: DataFrame) -> DataFrame:
    """Total sales of every day from the first to the last, as one series; days without rows count 0."""
    span = sales.agg(F.min("Date").alias("_first"), F.max("Date").alias("_last"))
    days = span.select("_first", F.explode(F.sequence("_first", "_last")).alias("Date"))
    totals = days.join(sales.groupBy("Date").agg(F.sum("Sales").alias("y")), "Date", "left")
    return totals.select(
        F.lit("all stores").alias("series_id"),
        F.date_diff("Date", "_first").alias("position"),
        F.col("Date").cast("timestamp_ntz").alias("ts"),
        F.coalesce("y", F.lit(0.0)).alias("y"),
    )


def _daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per store and day; copies of a store-day count once."""
    return write_table(retail.enriched_sales(spark, data_dir).groupBy("Store", "Date").agg(F.max("Sales").alias("Sales")), "daily_sales")


METER_WAVES = ((24.0, 4), (168.0, 3))
STORE_WAVES = ((7.0, 3), (365.25, 2))
STORE_HORIZON = 48


def _named(values: DataFrame, points: DataFrame, folds: DataFrame, series: str, model: str, horizon: int, unit: str) -> DataFrame:
    """Forecasts with their times; what can't be negative is at least 0."""
    timed = fc.future_steps(points, folds, series, "ts", horizon, unit).join(values, [series, "fold", "horizon_step"])
    name, floored = F.col(series).cast("string").alias("series_id"), F.greatest("y_pred", F.lit(0.0)).alias("y_pred")
    return timed.select(name, F.lit(model).alias("model_name"), "ts", "horizon_step", floored)


def seasonal_arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal ARIMA forecasts: 24 hours of each meter and 48 days of total store sales."""
    points = demand.positioned_series(spark, data_dir)
    ends = _meter_ends(points)
    meters = fc.seasonal_arima_forecasts(points, ends, METER, season=24, horizon=24)
    totals = write_table(_daily_totals(_daily_sales(spark, data_dir)), "daily_totals")
    end = totals.groupBy("series_id").agg((F.max("position") + 1).alias("origin")).withColumn("fold", F.lit(0))
    stores = fc.seasonal_arima_forecasts(totals, end, "series_id", season=7, horizon=STORE_HORIZON)
    return _named(meters, points, ends, METER, "seasonal_arima", 24, "HOUR").unionByName(
        _named(stores, totals, end, "series_id", "seasonal_arima", STORE_HORIZON, "DAY")
    )


def trend_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend plus daily and weekly waves for each meter, and weekly and yearly waves for each store."""
    points = demand.positioned_series(spark, data_dir)
    ends = _meter_ends(points)
    meters = fc.trend_seasonal_forecasts(points, ends, METER, METER_WAVES, horizon=24)
    sales = _daily_sales(spark, data_dir)
    starts = sales.groupBy("Store").agg(F.min("Date").alias("_first"), (F.date_diff(F.max("Date"), F.min("Date")) + 1).alias("origin"))
    days = sales.join(starts, "Store").select(
        "Store", F.date_diff("Date", "_first").alias("position"), F.col("Date").cast("timestamp_ntz").alias("ts"), F.col("Sales").alias("y")
    )
    ends_of_stores = starts.select("Store", "origin", F.lit(0).alias("fold"))
    stores = fc.trend_seasonal_forecasts(days, ends_of_stores, "Store", STORE_WAVES, horizon=STORE_HORIZON)
    named = _named(stores, days, ends_of_stores, "Store", "trend_seasonal", STORE_HORIZON, "DAY")
    return _named(meters, points, ends, METER, "trend_seasonal", 24, "HOUR").unionByName(
        named.withColumn("series_id", F.concat(F.lit("store "), "series_id"))
    )


def select_forecaster(spark: SparkSession, data_dir: str, penalties: Sequence[float] = (1.0, 10.0, 100.0, 1000.0)) -> DataFrame:
    """Choose and tune each meter's forecaster on three expanding folds, refit it and forecast the next 24 hours.

    Every candidate and penalty is judged by its mean absolute error; ties, and
    meters too short to judge, go to the smaller name, then to the larger
    penalty.  The board of all candidates is stored.
    """
    points, days = demand.positioned_series(spark, data_dir), demand.holidays(spark, data_dir)
    folds = write_table(_meter_ends(points, backtests=3), "selection_folds")
    lag_models = write_table(fc.fit_lag_models(points, folds, METER, "ts", days, penalties), "selection_lag_models")
    candidates = {
        "naive": fc.seasonal_naive(points, folds, METER, season=1, horizon=24),
        "seasonal_naive": fc.seasonal_naive(points, folds, METER, season=24, horizon=24),
        "seasonal_arima": fc.seasonal_arima_forecasts(points, folds, METER, season=24, horizon=24),
        "trend_seasonal": fc.trend_seasonal_forecasts(points, folds, METER, METER_WAVES, 24, penalties),
        "recursive_lags": fc.recursive_forecasts(points, folds, lag_models, METER, "ts", days, horizon=24),
    }
    named = [df.withColumn("model_name", F.lit(name)) for name, df in candidates.items()]
    values = write_table(reduce(DataFrame.unionByName, named), "candidate_forecasts")
    keys = [METER, "model_name", "penalty"]
    actuals = points.select(METER, "position", F.col("y").alias("y_true"))
    placed = values.join(folds.select(METER, "fold", "origin"), [METER, "fold"])
    judged = placed.withColumn("position", F.col("origin") + F.col("horizon_step") - 1).join(actuals, [METER, "position"], "left")
    board = judged.groupBy(*keys).agg(F.avg(F.abs(F.col("y_true") - F.col("y_pred"))).alias("cv_mae"))
    rank = F.row_number().over(Window.partitionBy(METER).orderBy(F.asc_nulls_last("cv_mae"), "model_name", F.desc("penalty")))
    board = write_table(board.withColumn("rank", rank), "forecaster_board")
    best = board.where("rank = 1").drop("rank").withColumnsRenamed({"model_name": "_model", "penalty": "_penalty"})
    latest = values.join(folds.where("origin = n").select(METER, "fold"), [METER, "fold"])
    chosen = latest.join(best, METER).where("model_name = _model and penalty <=> _penalty")
    timed = chosen.join(fc.future_steps(points, folds, METER, "ts", 24), [METER, "fold", "horizon_step"])
    return timed.select(METER, "model_name", "penalty", "cv_mae", "ts", "horizon_step", "y_pred")


def _top_down(sales: DataFrame, folds: DataFrame) -> DataFrame:
    """Forecast the total of each fold's validation days with two seasonal models and split it over stores.

    A store's share is its mean training sales among those of all stores; a
    store without any takes the share of an average one.  ``folds`` has one row
    per fold.
    """
    spark = sales.sparkSession
    bounds = sorted((r.fold, r.train_end, r.valid_end) for r in folds.collect())
    horizon = max(((end - start).days for _, start, end in bounds), default=1)
    folds = spark.createDataFrame(bounds, "fold int, train_end date, valid_end date")
    totals = write_table(_daily_totals(sales), "daily_totals")
    first = totals.agg(F.min("ts").cast("date").alias("_first"))
    origins = folds.join(F.broadcast(first)).select(
        F.lit("all stores").alias("series_id"), "fold", (F.date_diff("train_end", "_first") + 1).alias("origin")
    )
    models = {
        "seasonal_arima": fc.seasonal_arima_forecasts(totals, origins, "series_id", 7, horizon),
        "trend_seasonal": fc.trend_seasonal_forecasts(totals, origins, "series_id", STORE_WAVES, horizon),
    }
    named = [df.select(F.lit(name).alias("model_name"), "fold", "horizon_step", "y_pred") for name, df in models.items()]
    total = write_table(reduce(DataFrame.unionByName, named), "total_forecasts").join(folds, "fold")
    total = total.select("model_name", "fold", F.date_add("train_end", F.col("horizon_step")).alias("Date"), F.greatest("y_pred", F.lit(0.0)).alias("total"))
    state = fold_training_state(sales, ["Store"], "Date", "Sales", [b[1] for b in bounds])
    means = state.select("Store", "fold", (F.col("train_sum") / F.col("train_count")).alias("_mean"))
    sums = means.groupBy("fold").agg(F.sum("_mean").alias("_sum"), F.count("_mean").alias("_stores"))
    valid = sales.join(total, "Date").join(folds, "fold").where("Date > train_end and Date <= valid_end")
    share = F.coalesce(F.col("_mean") / F.nullif("_sum", F.lit(0.0)), 1 / F.col("_stores"))
    rows = valid.join(means, ["Store", "fold"], "left").join(F.broadcast(sums), "fold").withColumn("share", share)
    return rows.withColumn("y_pred", F.col("total") * F.col("share"))


def store_top_down_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest top-down forecasts on the rolling date folds and store their fold metrics."""
    sales = _daily_sales(spark, data_dir)
    rows = _top_down(sales, retail.rolling_date_folds(sales)).where("Sales is not null")
    out = write_table(rows.select("model_name", "fold", "Store", "Date", "share", F.col("Sales").alias("y_true"), "y_pred"), "top_down_points")
    write_table(fold_metrics(out, ["model_name"], smape_scale=2.0), "top_down_metrics")
    return out


def top_down_allocation(spark: SparkSession, data_dir: str, holdout_days: int = 42) -> DataFrame:
    """Forecast total sales of the last 42 days from all earlier ones and split them over stores."""
    sales = _daily_sales(spark, data_dir)
    last = F.max("Date")
    fold = sales.agg(F.lit(0).alias("fold"), F.date_sub(last, holdout_days).alias("train_end"), last.alias("valid_end"))
    rows = _top_down(sales, fold).where("model_name = 'trend_seasonal'")
    return rows.select("Store", "Date", F.col("total").alias("total_forecast"), "share", F.col("y_pred").alias("prediction"))


def _known_ahead(days: DataFrame) -> tuple[DataFrame, list[str]]:
    """Features of a store day that are known before it: weekday, season, promotions and holidays."""
    year = 2 * math.pi * F.dayofyear("Date") / 365.25
    terms = {f"_weekday{k}": (F.weekday("Date") == k).cast("int") for k in range(6)} | {
        "_promo": F.col("Promo"),
        "_school": F.col("SchoolHoliday"),
        "_holiday": (F.trim("StateHoliday") != "0").cast("int"),
        "_promo_monday": F.col("Promo") * F.col("_weekday0"),
        "_sin": F.sin(year),
        "_cos": F.cos(year),
        "_december": (F.month("Date") == 12).cast("int"),
        "_month_end": (F.dayofmonth(F.date_add("Date", 2)) <= 4).cast("int"),
    }
    for name, value in terms.items():
        days = days.withColumn(name, value)
    return days, list(terms)


def _forecast_days(history: DataFrame, days: DataFrame, name: str) -> DataFrame:
    """Forecast sales of ``days`` with a model per store of log sales on open days.

    Stores without history get the model of all stores.  The weights are stored.
    """
    rows, features = _known_ahead(history.where("Open != 0 and Sales > 0").withColumn("_log", F.log("Sales")))
    own = write_table(fit_ridge(rows, ["Store"], features, "_log", (10.0,)).select("Store", "weights"), f"{name}_models")
    everywhere = fit_ridge(rows.withColumn("_all", F.lit(1)), ["_all"], features, "_log", (10.0,))
    pooled = write_table(everywhere.select("_all", F.col("weights").alias("_pooled")), f"{name}_pooled_model")
    ahead, _ = _known_ahead(days)
    joined = ahead.join(own, "Store", "left").withColumn("_all", F.lit(1)).join(F.broadcast(pooled), "_all", "left")
    joined = joined.withColumn("weights", F.coalesce("weights", "_pooled"))
    value = F.coalesce(F.exp(linear("weights", [F.col(c) for c in features])), F.lit(0.0))
    return joined.withColumn("prediction", F.when(F.col("Open") == 0, 0.0).otherwise(value))


def store_future_forecast(spark: SparkSession, data_dir: str, holdout_days: int = 42) -> DataFrame:
    """Forecast sales of all planned store days, and of the last 42 known days from earlier ones to show the quality."""
    bundle = retail.load_bundle(spark, data_dir)
    sales = write_table(time_split(retail.store_sales_clean(spark, data_dir), "Date", holdout_days), "store_days")
    flags = ["Open", "Promo", "StateHoliday", "SchoolHoliday"]
    known = sales.where("split = 'holdout'").groupBy("Store", "Date").agg(*[F.max(c).alias(c) for c in ("Sales", *flags)])
    ahead = clean_sales(bundle["store_future"])
    held = _forecast_days(sales.where("split = 'train'"), known, "holdout_sales").withColumn("Id", F.lit(None).cast("long"))
    future = _forecast_days(sales, ahead, "future_sales").withColumn("Sales", F.lit(None).cast("double"))
    parts = {"holdout": held, "future": future}
    named = [df.select(F.lit(n).alias("period"), "Id", "Store", "Date", "Sales", "prediction") for n, df in parts.items()]
    return write_table(reduce(DataFrame.unionByName, named), "store_forecast")


STORE_NUMERIC = [
    "lag_1", "lag_7", "lag_14", "lag_28", "roll_mean_7", "roll_std_7", "roll_mean_14", "roll_std_14", "roll_mean_28",
    "roll_std_28", "year", "month", "weekofyear", "day", "dayofweek", "is_weekend", "is_month_start", "is_month_end",
    "Promo", "SchoolHoliday", "CompetitionDistance", "Promo2", "Open",
]
STORE_CATEGORICAL = ["StateHoliday", "StoreType", "Assortment"]


def store_demand_model(spark: SparkSession, data_dir: str, holdout_days: int = 42, seed: int = 42) -> DataFrame:
    """Gradient-boosted regressor on per-store lag and calendar features
    (no same-day customer counts), trained before the 42-day cutoff; holdout
    predictions floored at 0.  Model and predictions are stored."""
    sales = retail.store_sales_clean(spark, data_dir)
    feats = daily_calendar(retail.lagged_sales(sales), "Date")
    split = write_table(time_split(feats, "Date", holdout_days), "store_model_rows")
    train = split.where(F.col("split") == "train")
    numeric = [c for c in STORE_NUMERIC if c in split.columns]
    categorical = [c for c in STORE_CATEGORICAL if c in split.columns]
    prep, _ = fit_tabular(train, numeric, categorical, scale=False)
    reg = make_regressor("gradient_boosting", seed=seed).setLabelCol("Sales").fit(prep.transform(train))
    model = PipelineModel(stages=[prep, reg])
    model.write().save(new_table_path(spark, "store_demand_model"))
    holdout = model.transform(split.where(F.col("split") == "holdout"))
    out = holdout.select("Store", "Date", "Sales", F.when(F.col("prediction") < 0, F.lit(0.0)).otherwise(F.col("prediction")).alias("prediction"))
    return write_table(out, "store_demand_predictions")


def store_model_acceptance(spark: SparkSession, data_dir: str, holdout_days: int = 42) -> DataFrame:
    """Pooled sMAPE of the store model against each store's weekday mean, on
    the same holdout rows with positive sales; the model is accepted if it is
    no worse."""
    sales = time_split(retail.store_sales_clean(spark, data_dir), "Date", holdout_days)
    train = sales.where(F.col("split") == "train").withColumn("_weekday", F.weekday("Date"))
    means = train.groupBy("Store", "_weekday").agg(F.avg("Sales").alias("_mean"))
    overall = train.agg(F.avg("Sales")).first()[0]
    rows = store_demand_model(spark, data_dir, holdout_days).where("Sales > 0").withColumn("_weekday", F.weekday("Date"))
    rows = rows.join(means, ["Store", "_weekday"], "left").withColumn("_mean", F.coalesce("_mean", F.lit(overall)))
    error = lambda p: F.avg(2 * F.abs(F.col("Sales") - F.col(p)) / (F.abs("Sales") + F.abs(p)))
    out = rows.agg(F.count("*").alias("rows"), error("prediction").alias("model_smape"), error("_mean").alias("weekday_mean_smape"))
    return out.withColumn("accepted", F.col("model_smape") <= F.col("weekday_mean_smape"))
