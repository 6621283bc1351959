"""Retail store jobs: cleaning and enrichment of daily store sales, keyed
upserts of deliveries, calendar and lag features, time and rolling-origin
splits, baseline backtests and leaderboards, a sales model, operations
signals, entity sampling and drift monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.functions.exprs import clip_below, forecast_metric_aggs
from mercata.operators.backtest import date_folds, panel_baselines
from mercata.operators.cleaning import clean_sales, enrich_sales
from mercata.operators.decisions import ops_signals
from mercata.operators.leaderboard import ratio_to_max_rank
from mercata.operators.monitoring import psi_ks
from mercata.operators.sampling import sample_entities, time_split
from mercata.operators.timeseries import daily_calendar, panel_lag_features
from mercata.sources.sinks import KeyedTable, write_table
from mercata.sources.tables import read_table

SALES_COLUMNS = ["Store", "Date", "Sales"]
SALES_ORDER = ["Store", "Date", "DayOfWeek", "Sales", "Customers", "Open", "Promo", "StateHoliday", "SchoolHoliday"]


def load_bundle(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """store_sales and stores are required; store_future is optional."""
    bundle = {
        "store_sales": read_table(spark, data_dir, "store_sales", required=SALES_COLUMNS),
        "stores": read_table(spark, data_dir, "stores", required=["Store"]),
    }
    future = read_table(spark, data_dir, "store_future", optional=True)
    if future is not None:
        bundle["store_future"] = future
    return bundle


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = load_bundle(spark, data_dir)
    cleaned = clean_sales(bundle["store_sales"]).select(*SALES_ORDER)
    return enrich_sales(cleaned, bundle["stores"])


def store_sales_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate inputs, fill flags, floor sales, join the store dimension and
    store the enriched daily table."""
    return write_table(enriched_sales(spark, data_dir), "store_sales_enriched")


def store_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge deliveries in file order into a table keyed by (Store, Date); a
    later row for a key replaces an earlier one; a rerun changes nothing."""
    raw = read_table(spark, data_dir, "store_sales", required=SALES_COLUMNS).select(*SALES_ORDER)
    ordered = raw.withColumn("_read_order", F.monotonically_increasing_id())
    table = KeyedTable(spark, "store_sales_keyed", ["Store", "Date"], raw.schema)
    table.merge(ordered, order=F.col("_read_order"))
    return table.merge(ordered, order=F.col("_read_order"))


def store_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of each store day."""
    return daily_calendar(store_sales_clean(spark, data_dir), "Date").select(
        "Store", "Date", "year", "month", "weekofyear", "day", "dayofweek", "is_weekend", "is_month_start",
        "is_month_end",
    )


def lagged_sales(sales: DataFrame) -> DataFrame:
    """Per-store lags and rolling statistics; only complete rows are kept."""
    feats = panel_lag_features(sales, "Store", "Date", "Sales")
    cols = [c for c in feats.columns if c.startswith(("lag_", "roll_"))]
    return feats.dropna(subset=["Sales", *cols])


def store_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-store lags 1/7/14/28 and rolling mean/std over 7/14/28 rows."""
    return lagged_sales(store_sales_clean(spark, data_dir)).select(
        "Store", "Date", "Sales", "lag_1", "lag_7", "lag_14", "lag_28", "roll_mean_7", "roll_std_7",
        "roll_mean_28", "roll_std_28",
    )


def store_time_split(spark: SparkSession, data_dir: str, holdout_days: int = 42) -> DataFrame:
    """Train up to the last date minus 42 days, holdout after."""
    return time_split(store_sales_clean(spark, data_dir), "Date", holdout_days).select("Store", "Date", "split")


def rolling_date_folds(sales: DataFrame) -> DataFrame:
    return date_folds(sales, "Date", 180, 14, 14)


def store_date_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin folds over distinct sales dates with their row counts."""
    sales = store_sales_clean(spark, data_dir)
    folds = rolling_date_folds(sales)
    bounds = folds.collect()
    if not bounds:
        return folds.withColumn("train_rows", F.lit(0).cast("long")).withColumn("valid_rows", F.lit(0).cast("long"))
    counts = sales.agg(
        *[F.count_if(F.col("Date") <= F.lit(r["train_end"])).alias(f"t{r['fold']}") for r in bounds],
        *[
            F.count_if((F.col("Date") > F.lit(r["train_end"])) & (F.col("Date") <= F.lit(r["valid_end"]))).alias(
                f"v{r['fold']}"
            )
            for r in bounds
        ],
    ).first()
    rows = [(r["fold"], r["train_end"], r["valid_end"], counts[f"t{r['fold']}"], counts[f"v{r['fold']}"]) for r in bounds]
    return spark.createDataFrame(rows, "fold int, train_end date, valid_end date, train_rows bigint, valid_rows bigint")


def backtest_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    sales = store_sales_clean(spark, data_dir)
    folds = rolling_date_folds(sales)
    return panel_baselines(sales, folds), folds


def store_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest last-value and weekday-mean forecasts over the date folds;
    pooled sMAPE (scale 2), MAE and RMSE per model and fold (stored)."""
    preds, folds = backtest_predictions(spark, data_dir)
    metrics = preds.groupBy("model_name", "fold").agg(*forecast_metric_aggs("y_true", "y_pred", 2.0)[:3])
    out = metrics.join(F.broadcast(folds), "fold").select(
        "model_name", F.col("fold").cast("int"), "train_end", "valid_end", "smape", "mae", "rmse"
    )
    return write_table(out, "store_fold_metrics")


def rank_panel_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard of store forecasters by normalised sMAPE, MAE and RMSE."""
    per_fold = store_baseline_backtest(spark, data_dir)
    avg = per_fold.groupBy("model_name").agg(F.avg("smape").alias("smape"), F.avg("mae").alias("mae"), F.avg("rmse").alias("rmse"))
    return ratio_to_max_rank(avg, {"smape": 0.60, "mae": 0.25, "rmse": 0.15}).select(
        "model_name", "smape", "mae", "rmse", "rank_score", "final_rank"
    )


def store_signal_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far past weekday-mean forecasts were off per store type, on holidays and
    normal days, and how many of their demand-spike alerts came true.

    An alert is a forecast among the highest tenth of its fold, a spike a sale
    among the highest tenth.  Both limits come from counts of distinct values,
    which are few: forecasts differ by store and weekday, sales are amounts of a day.
    """
    sales = store_sales_clean(spark, data_dir)
    folds = rolling_date_folds(sales)
    past = panel_baselines(sales, folds, keep=["Open", "StateHoliday", "StoreType"]).where("model_name = 'weekday_mean'")
    planned = F.when(F.col("Open") == 0, F.lit(0.0)).otherwise(F.col("y_pred"))
    past = write_table(past.withColumn("y_pred", planned), "store_past_forecasts")
    limits = past.groupBy("fold").agg(
        F.percentile("y_pred", F.lit(0.9)).alias("_high_pred"), F.percentile("y_true", F.lit(0.9)).alias("_high_true")
    )
    # One row per fold on the broadcast side.
    bounds = limits.join(folds.select("fold", "valid_end"), "fold")
    judged = past.where("Open != 0").join(F.broadcast(bounds), "fold").select(
        "fold", "valid_end", "y_true", "y_pred",
        F.coalesce("StoreType", F.lit("unknown")).alias("store_type"),
        F.when(F.col("StateHoliday") == "0", "normal").otherwise("holiday").alias("day_kind"),
        (F.col("y_pred") >= F.col("_high_pred") - 1e-6).alias("_alert"),
        (F.col("y_true") >= F.col("_high_true") - 1e-6).alias("_spike"),
    )
    both = F.count_if(F.col("_alert") & F.col("_spike"))
    return judged.groupBy("fold", "valid_end", "store_type", "day_kind").agg(
        F.count("*").alias("rows"),
        forecast_metric_aggs("y_true", "y_pred", 2.0)[0],
        F.count_if("_alert").alias("alerts"),
        F.count_if("_spike").alias("spikes"),
        F.try_divide(both, F.count_if("_alert")).alias("alert_precision"),
        F.try_divide(both, F.count_if("_spike")).alias("alert_recall"),
    )


def weekday_mean_model(history: DataFrame) -> tuple[DataFrame, float | None]:
    """Mean non-null sales per (Store, DayOfWeek) and the global mean."""
    table = history.where(F.col("Sales").isNotNull()).groupBy("Store", "DayOfWeek").agg(F.avg("Sales").alias("_wmean"))
    gmean = history.agg(F.avg("Sales")).first()[0]
    return table, gmean


def future_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = load_bundle(spark, data_dir)
    if "store_future" not in bundle:
        raise ValueError("store_future is needed to forecast future days")
    history = store_sales_clean(spark, data_dir)
    table, gmean = weekday_mean_model(history)
    future = bundle["store_future"]
    p = F.coalesce(F.col("_wmean"), F.lit(gmean))
    p = F.when(F.col("Open") == 0, F.lit(0.0)).otherwise(clip_below(p))
    return future.join(table, ["Store", "DayOfWeek"], "left").select("Id", "Store", "Date", p.alias("prediction"))


def store_ops_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staffing levels, stock actions and spike alerts for every future day."""
    signals = ops_signals(future_predictions(spark, data_dir), "prediction", "Store", "Date")
    return write_table(
        signals.select("Id", "Store", "Date", "prediction", "staffing_proxy", "stock_action", "demand_spike_alert"),
        "store_ops_signals",
    )


def ops_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the operations signal table."""
    signals = store_ops_signals(spark, data_dir)
    return signals.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("demand_spike_alert")).alias("spike_alerts"),
        F.round(F.avg("staffing_proxy"), 2).alias("avg_staffing"),
        F.count_if(F.col("stock_action") == "increase_stock").alias("increase_stock_rows"),
    )


def store_entity_sample(spark: SparkSession, data_dir: str, fraction: float = 0.08, seed: int = 42) -> DataFrame:
    """Sample a share of stores and keep all their rows in every table."""
    bundle = load_bundle(spark, data_dir)
    kept = sample_entities(bundle, "Store", fraction, seed, base="store_sales")
    parts = [
        kept["store_sales"].select(F.lit("store_sales").alias("source"), "Store", "Date"),
        kept["stores"].select(F.lit("stores").alias("source"), "Store", F.lit(None).cast("date").alias("Date")),
    ]
    if "store_future" in kept:
        parts.append(kept["store_future"].select(F.lit("store_future").alias("source"), "Store", "Date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DRIFT_FEATURES = ["Sales", "Customers", "Promo", "CompetitionDistance"]


def feature_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI and KS of store features between training and holdout days."""
    split = write_table(time_split(store_sales_clean(spark, data_dir), "Date", 42), "store_split")
    train = split.where(F.col("split") == "train")
    hold = split.where(F.col("split") == "holdout")
    rows = []
    for feature in DRIFT_FEATURES:
        psi, ks = psi_ks(train, hold, feature)
        rows.append((feature, psi, ks, bool(psi is not None and psi > 0.2)))
    return spark.createDataFrame(rows, "feature string, psi double, ks double, alert boolean")
