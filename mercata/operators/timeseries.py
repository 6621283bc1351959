"""Time-series operators on long tables ``(series, ts, y)``.

Every operator is keyed by a series column, so many series run in one job.
Raw readings are aggregated to the hour before any per-series window, which
bounds each window task by the series' time span rather than by its raw row
count, however unevenly rows are spread over series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.exprs import clip_below, epoch_micros

DEFAULT_LAGS = (1, 2, 3, 24, 48, 168)
DEFAULT_WINDOWS = (3, 24, 168)


def hourly_means(parsed: DataFrame, series: str, ts: str, value: str) -> DataFrame:
    """Mean of non-null values and row counts per series and clock hour."""
    return (
        parsed.where(F.col(ts).isNotNull())
        .groupBy(series, F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz").alias(ts))
        .agg(F.avg(value).alias("y_raw"), F.count(F.lit(1)).alias("readings"))
    )


def hourly_spine(hourly: DataFrame, series: str, ts: str) -> DataFrame:
    """Every hour from each series' first to its last hour."""
    span = hourly.groupBy(series).agg(F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    return span.select(
        series, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias(ts)
    )


def interpolate_gaps(df: DataFrame, series: str, order: str, raw: str, out: str = "y") -> DataFrame:
    """Linear interpolation by position within each series; leading and
    trailing gaps take the nearest value.  Adds ``out`` and ``was_missing``."""
    pos = F.row_number().over(Window.partitionBy(series).orderBy(order))
    d = df.withColumn("_pos", pos)
    back = Window.partitionBy(series).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    # Running frames from both ends: each row is added once, so time is linear in the series.
    ahead = Window.partitionBy(series).orderBy(F.desc("_pos")).rowsBetween(Window.unboundedPreceding, 0)
    known_pos = F.when(F.col(raw).isNotNull(), F.col("_pos"))
    d = (
        d.withColumn("_pv", F.last(raw, ignorenulls=True).over(back))
        .withColumn("_pp", F.last(known_pos, ignorenulls=True).over(back))
        .withColumn("_nv", F.last(raw, ignorenulls=True).over(ahead))
        .withColumn("_np", F.last(known_pos, ignorenulls=True).over(ahead))
    )
    both = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_pos") - F.col("_pp")) / (F.col("_np") - F.col("_pp"))
    filled = (
        F.when(F.col(raw).isNotNull(), F.col(raw))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), both)
        .otherwise(F.coalesce(F.col("_pv"), F.col("_nv")))
    )
    return d.withColumn(out, filled).withColumn("was_missing", F.col(raw).isNull()).drop(
        "_pos", "_pv", "_pp", "_nv", "_np"
    )


def regular_hourly_series(
    parsed: DataFrame,
    series: str = "meter_id",
    ts: str = "ts",
    value: str = "Global_active_power",
    keep_last: int | None = 2880,
) -> DataFrame:
    """Hourly means on a gap-free hourly grid, gaps interpolated, values below
    0 set to 0, series without any value dropped, last ``keep_last`` hours."""
    hourly = hourly_means(parsed, series, ts, value)
    has_value = hourly.groupBy(series).agg(F.count("y_raw").alias("_k")).where(F.col("_k") > 0).select(series)
    grid = hourly_spine(hourly.join(has_value, series, "left_semi"), series, ts)
    joined = grid.join(hourly.select(series, ts, "y_raw"), [series, ts], "left")
    filled = interpolate_gaps(joined, series, ts, "y_raw").withColumn("y", clip_below(F.col("y")))
    if keep_last:
        rn = F.row_number().over(Window.partitionBy(series).orderBy(F.col(ts).desc()))
        filled = filled.withColumn("_rn", rn).where(F.col("_rn") <= keep_last).drop("_rn")
    return filled.select(series, ts, "y", "was_missing")


def series_audit(parsed: DataFrame, raw_count: DataFrame, series: str, ts: str, value: str) -> DataFrame:
    """Rows per stage, duplicate and bad timestamps, missing shares before and
    after hourly resampling, and whether timestamps arrive in order.

    ``parsed`` carries ``_read_part`` (the scan partition) and ``_read_order``;
    order is checked inside each (series, scan partition) block and then
    across consecutive blocks, so no series is sorted whole by one task.
    """
    good = parsed.where(F.col(ts).isNotNull())
    counts = parsed.groupBy(series).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(ts).isNull()).alias("bad_timestamp_rows"),
        F.count(F.col(ts)).alias("_parsed"),
        F.count_distinct(F.col(ts)).alias("_distinct_ts"),
        F.count_if(F.col(ts).isNotNull() & F.col(value).isNull()).alias("_null_values"),
    )
    hourly = hourly_means(parsed, series, ts, value)
    hours = hourly.groupBy(series).agg(
        ((epoch_micros(F.max(ts)) - epoch_micros(F.min(ts))) / 3_600_000_000 + 1)
        .cast("long")
        .alias("hourly_rows"),
        F.count("y_raw").alias("_hours_with_value"),
    )
    w_block = Window.partitionBy(series, "_read_part").orderBy("_read_order")
    blocks = (
        good.withColumn("_prev", F.lag(ts).over(w_block))
        .groupBy(series, "_read_part")
        .agg(
            F.count_if(F.col(ts) < F.col("_prev")).alias("_inside"),
            F.min_by(ts, "_read_order").alias("_first"),
            F.max_by(ts, "_read_order").alias("_last"),
        )
    )
    # One row per (series, scan partition): a small table.
    w_parts = Window.partitionBy(series).orderBy("_read_part")
    order = (
        blocks.withColumn("_prev_last", F.lag("_last").over(w_parts))
        .groupBy(series)
        .agg(
            (
                (F.sum("_inside") == 0)
                & (F.count_if(F.col("_first") < F.col("_prev_last")) == 0)
            ).alias("is_ordered")
        )
    )
    out = counts.join(hours, series, "left").join(order, series, "left")
    return out.select(
        series,
        F.col("raw_rows").cast("long"),
        F.col("bad_timestamp_rows").cast("long"),
        (F.col("_parsed") - F.col("_distinct_ts")).cast("long").alias("duplicate_timestamps"),
        F.when(F.col("_parsed") > 0, F.round(F.col("_null_values") / F.col("_parsed"), 6)).alias("missing_ratio_raw"),
        F.coalesce(F.col("hourly_rows"), F.lit(0)).cast("long").alias("hourly_rows"),
        F.when(F.col("hourly_rows") > 0, F.round(1 - F.col("_hours_with_value") / F.col("hourly_rows"), 6)).alias(
            "missing_ratio_hourly"
        ),
        F.coalesce(F.col("is_ordered"), F.lit(True)).alias("is_ordered"),
    )


def calendar_features(df: DataFrame, ts: str, holidays: DataFrame | None = None, country: str = "FR") -> DataFrame:
    """hour, day_of_week (Monday 0), day_of_month, month, is_weekend and
    is_holiday (the date is listed for the country; codes are trimmed and
    upper-cased before matching)."""
    t = F.col(ts)
    out = df.select(
        "*",
        F.hour(t).alias("hour"),
        F.weekday(t).alias("day_of_week"),
        F.dayofmonth(t).alias("day_of_month"),
        F.month(t).alias("month"),
        (F.weekday(t) >= 5).cast("int").alias("is_weekend"),
    )
    if holidays is None:
        return out.withColumn("is_holiday", F.lit(0))
    days = (
        holidays.where(F.upper(F.trim(F.col("country"))) == F.lit(country.strip().upper()))
        .select(F.col("holiday_date").cast("date").alias("_hday"))
        .distinct()
        .withColumn("_is_h", F.lit(1))
    )
    return (
        out.join(days, F.to_date(t) == F.col("_hday"), "left")
        .withColumn("is_holiday", F.coalesce(F.col("_is_h"), F.lit(0)))
        .drop("_hday", "_is_h")
    )


def lag_features(
    df: DataFrame,
    series: str,
    order: str,
    value: str = "y",
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    stats: Sequence[str] = ("mean", "std", "min", "max"),
) -> DataFrame:
    """Row lags and statistics of the previous ``w`` rows (not the current),
    null unless all ``w`` values are present.  std is the sample std."""
    w = Window.partitionBy(series).orderBy(order)
    y = F.col(value)
    out = df
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.lag(y, k).over(w))
    funcs = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    for win in windows:
        frame = w.rowsBetween(-win, -1)
        full = F.count(y).over(frame) == win
        for s in stats:
            out = out.withColumn(f"roll_{s}_{win}", F.when(full, funcs[s](y).over(frame)))
    return out


def next_step_features(
    series_df: DataFrame,
    series: str,
    ts: str,
    value: str = "y",
    lags: Sequence[int] = DEFAULT_LAGS,
    windows: Sequence[int] = DEFAULT_WINDOWS,
    ddof: int = 0,
    step: str = "INTERVAL 1 HOUR",
) -> DataFrame:
    """Features for the step after each series' last point from its bounded
    history: lag_k is the value k steps back (the last value when the history
    is shorter); window statistics use the last min(w, n) values."""
    keep = max([*lags, *windows])
    rn = F.row_number().over(Window.partitionBy(series).orderBy(F.col(ts).desc()))
    tail = series_df.withColumn("_rn", rn).where(F.col("_rn") <= keep)
    y = F.col(value)
    std = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = [F.max(ts).alias("_last_ts"), F.max("_rn").alias("_n"), F.max(F.when(F.col("_rn") == 1, y)).alias("_last")]
    for k in lags:
        aggs.append(F.max(F.when(F.col("_rn") == k, y)).alias(f"_lag_{k}"))
    for win in windows:
        inside = F.col("_rn") <= win
        aggs += [
            F.avg(F.when(inside, y)).alias(f"roll_mean_{win}"),
            std(F.when(inside, y)).alias(f"roll_std_{win}"),
            F.min(F.when(inside, y)).alias(f"roll_min_{win}"),
            F.max(F.when(inside, y)).alias(f"roll_max_{win}"),
        ]
    out = tail.groupBy(series).agg(*aggs)
    out = out.withColumn(ts, F.col("_last_ts") + F.expr(step))
    for k in lags:
        out = out.withColumn(f"lag_{k}", F.coalesce(F.col(f"_lag_{k}"), F.col("_last")))
    return out.drop("_last_ts", "_n", "_last", *[f"_lag_{k}" for k in lags])


def panel_lag_features(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    lags: Sequence[int] = (1, 7, 14, 28),
    windows: Sequence[int] = (7, 14, 28),
) -> DataFrame:
    """Per-group lags, rolling means and sample stds of the previous w rows,
    null unless all w are non-null; rows are counted, dates are not filled."""
    return lag_features(df, group, order, value, lags, windows, stats=("mean", "std"))


def daily_calendar(df: DataFrame, date: str) -> DataFrame:
    """year, month, ISO week, day, dayofweek (Monday 0), weekend and month edges.

    Input columns whose names clash with these (case-insensitively) are
    replaced."""
    d = F.col(date)
    new = {"year", "month", "weekofyear", "day", "dayofweek", "is_weekend", "is_month_start", "is_month_end"}
    keep = [c for c in df.columns if c.lower() not in new]
    return df.select(
        *keep,
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("weekofyear"),
        F.dayofmonth(d).alias("day"),
        F.weekday(d).alias("dayofweek"),
        (F.weekday(d) >= 5).cast("int").alias("is_weekend"),
        (F.dayofmonth(d) == 1).cast("int").alias("is_month_start"),
        (d == F.last_day(d)).cast("int").alias("is_month_end"),
    )
