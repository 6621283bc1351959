"""Screening of regressor families on hourly demand."""

from __future__ import annotations

import time
from collections.abc import Callable, Collection

from pyspark.errors import PySparkException
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercata.functions.exprs import forecast_metric_aggs
from mercata.operators.backtest import RollingConfig
from mercata.operators.models import REGRESSOR_FAMILIES, make_regressor
from mercata.plans.demand import CALENDAR, SERIES, TS, holidays, lagged_frame, positioned_series
from mercata.sources.sinks import write_table

METRICS = ["smape", "mae", "rmse", "bias"]
#: Families that are too slow to refit every hour or have no use beside a better relative.
BLOCKED = ("elastic_net",)


def screen_families(
    train: DataFrame, holdout: DataFrame, families: dict[str, Callable[[], Estimator]], blocked: Collection[str] = (), most_seconds: float = 120, keep: int = 3
) -> DataFrame:
    """Fit every family on ``train`` (features, label), judge it on ``holdout`` and select the best ``keep``.

    A family whose fit or prediction fails has no figures and stops nothing.  ``reason`` names the first gate that a
    family doesn't pass: the ``blocked`` list, the fit time, or a metric that is no number.  If fewer than ``keep`` are
    eligible, the best that aren't blocked are selected.
    """
    rows = []
    for name, build in families.items():
        start = time.perf_counter()
        try:
            model = build().fit(train)
            seconds = time.perf_counter() - start
            judged = model.transform(holdout).select(F.col("label").alias("y_true"), F.col("prediction").alias("y_pred"))
            rows.append((name, seconds, *judged.agg(*forecast_metric_aggs()).first()))
        except (PySparkException, ValueError, ArithmeticError):
            rows.append((name, None, *[None] * len(METRICS)))
    board = train.sparkSession.createDataFrame(rows, "model_family string, fit_time_sec double, " + ", ".join(f"{m} double" for m in METRICS))
    invalid = F.col("smape").isNull() | F.isnan("smape") | (F.abs("smape") == float("inf"))
    board = board.withColumn("blocked", F.col("model_family").isin(list(blocked)) if blocked else F.lit(False)).withColumn(
        "reason",
        F.when(F.col("blocked"), "blocked_family")
        .when(F.col("fit_time_sec").isNull() | (F.col("fit_time_sec") > most_seconds), "excessive_fit_time")
        .when(invalid, "invalid_metric")
        .otherwise("eligible"),
    )
    # One row per family: the windows are small.
    everything, best = Window.partitionBy(F.lit(1)), [F.col(m).asc_nulls_last() for m in ("smape", "mae", "rmse")]
    enough = F.count_if(F.col("reason") == "eligible").over(everything) >= keep
    board = board.withColumn("_open", F.when(enough, F.col("reason") == "eligible").otherwise(~F.col("blocked")))
    place = F.row_number().over(Window.partitionBy("_open").orderBy(*best, "model_family"))
    return board.withColumn("selected", F.col("_open") & (place <= keep)).drop("_open")


def forecaster_screening(spark: SparkSession, data_dir: str, blocked: Collection[str] = BLOCKED, config: RollingConfig = RollingConfig()) -> DataFrame:
    """Screen all regressor families on the last two weeks of every meter; the audit is stored.

    Every family learns one model for all meters from lags, trailing windows and the calendar.
    """
    points = positioned_series(spark, data_dir).where(F.col("n_total") > config.min_points)
    rows = lagged_frame(points, holidays(spark, data_dir))
    names = [c for c in rows.columns if c.startswith(("lag_", "roll_"))] + CALENDAR
    wide = rows.select(SERIES, TS, F.col("y").alias("label"), (F.col("position") < F.col("n_total") - config.holdout).alias("trains"), *[F.col(c).cast("double").alias(c) for c in names])
    stored = write_table(VectorAssembler(inputCols=names, outputCol="features").transform(wide).select(SERIES, TS, "trains", "features", "label"), "screening-rows")
    families = {name: lambda name=name: make_regressor(name) for name in REGRESSOR_FAMILIES}
    audit = screen_families(stored.where("trains"), stored.where("not trains"), families, blocked)
    columns = ["model_family", "fit_time_sec", *METRICS, "blocked", "reason", "selected"]
    return write_table(audit.select(columns), "eligibility-audit")
