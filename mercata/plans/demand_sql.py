"""Reference SQL (DuckDB dialect) for the demand jobs, over the raw tables
registered as views under their own names."""

_DATE = r"'^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$'"
_TIME = r"'^\s*(\d{1,2}):(\d{1,2}):(\d{1,2})\s*$'"


def _part(col: str, rx: str, i: int) -> str:
    return f"TRY_CAST(regexp_extract({col}, {rx}, {i}) AS BIGINT)"


PARSED_CTE = f"""
parsed AS (
  SELECT meter_id,
         try(make_timestamp({_part('Date', _DATE, 3)}, {_part('Date', _DATE, 2)}, {_part('Date', _DATE, 1)},
                            {_part('Time', _TIME, 1)}, {_part('Time', _TIME, 2)},
                            CAST({_part('Time', _TIME, 3)} AS DOUBLE))) AS ts,
         TRY_CAST(Global_active_power AS DOUBLE) AS gap
  FROM meter_readings
)"""

SERIES_CTE = f"""{PARSED_CTE},
hourly AS (
  SELECT meter_id, date_trunc('hour', ts) AS ts, avg(gap) AS y_raw, count(*) AS readings
  FROM parsed WHERE ts IS NOT NULL GROUP BY ALL
),
span AS (
  SELECT meter_id, min(ts) AS lo, max(ts) AS hi FROM hourly GROUP BY meter_id HAVING count(y_raw) > 0
),
grid AS (SELECT meter_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM span),
j AS (
  SELECT g.meter_id, g.ts, h.y_raw, row_number() OVER (PARTITION BY g.meter_id ORDER BY g.ts) AS pos
  FROM grid g LEFT JOIN hourly h USING (meter_id, ts)
),
f AS (
  SELECT *,
    last_value(y_raw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
    last_value(CASE WHEN y_raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY pos
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp,
    first_value(y_raw IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
    first_value(CASE WHEN y_raw IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY pos
      ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np
  FROM j
),
filled AS (
  SELECT meter_id, ts, y_raw IS NULL AS was_missing,
    CASE WHEN y_raw IS NOT NULL THEN y_raw
         WHEN pv IS NOT NULL AND nv IS NOT NULL THEN pv + (nv - pv) * (pos - pp) / (np - pp)
         ELSE coalesce(pv, nv) END AS y0
  FROM f
),
series AS MATERIALIZED (
  SELECT meter_id, ts, CASE WHEN y0 < 0 THEN 0.0 ELSE y0 END AS y, was_missing
  FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) AS rn FROM filled)
  WHERE rn <= 2880
)"""

METER_HOURLY_SERIES = f"WITH {SERIES_CTE} SELECT meter_id, ts, y, was_missing FROM series"

METER_SERIES_AUDIT = f"""
WITH {SERIES_CTE},
raw AS (SELECT meter_id, row_number() OVER () AS rid FROM meter_readings),
p2 AS (SELECT *, row_number() OVER () AS rid FROM parsed),
ordered AS (
  SELECT meter_id, count(*) FILTER (WHERE ts < prev) AS bad_order
  FROM (SELECT meter_id, ts, lag(ts) OVER (PARTITION BY meter_id ORDER BY rid) AS prev FROM p2 WHERE ts IS NOT NULL)
  GROUP BY meter_id
),
c AS (
  SELECT meter_id, count(*) AS raw_rows, count(*) FILTER (WHERE ts IS NULL) AS bad_timestamp_rows,
         count(ts) AS parsed, count(DISTINCT ts) AS distinct_ts,
         count(*) FILTER (WHERE ts IS NOT NULL AND gap IS NULL) AS null_values
  FROM parsed GROUP BY meter_id
),
h AS (
  SELECT meter_id, (epoch_us(max(ts)) - epoch_us(min(ts))) // 3600000000 + 1 AS hourly_rows,
         count(y_raw) AS with_value
  FROM hourly GROUP BY meter_id
)
SELECT c.meter_id, raw_rows, bad_timestamp_rows, parsed - distinct_ts AS duplicate_timestamps,
       CASE WHEN parsed > 0 THEN round(null_values / parsed, 6) END AS missing_ratio_raw,
       coalesce(hourly_rows, 0) AS hourly_rows,
       CASE WHEN hourly_rows > 0 THEN round(1 - with_value / hourly_rows, 6) END AS missing_ratio_hourly,
       coalesce(bad_order = 0, true) AS is_ordered
FROM c LEFT JOIN h USING (meter_id) LEFT JOIN ordered USING (meter_id)
"""

HOLIDAY_CTE = """
hol AS (SELECT DISTINCT holiday_date AS d FROM holiday_dates WHERE upper(trim(country)) = 'FR')"""

CALENDAR_CTE = f"""{HOLIDAY_CTE},
cal AS (
  SELECT s.*, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
         CAST(day(ts) AS INTEGER) AS day_of_month, CAST(month(ts) AS INTEGER) AS month,
         CAST(isodow(ts) >= 6 AS INTEGER) AS is_weekend,
         CAST(CAST(ts AS DATE) IN (SELECT d FROM hol) AS INTEGER) AS is_holiday
  FROM series s
)"""

HOURLY_CALENDAR_FEATURES = f"""
WITH {SERIES_CTE}, {CALENDAR_CTE}
SELECT meter_id, ts, hour, day_of_week, day_of_month, month, is_weekend, is_holiday FROM cal
"""


def _roll(stat: str, w: int) -> str:
    frame = f"OVER (PARTITION BY meter_id ORDER BY ts ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count(y) {frame} = {w} THEN {stat}(y) {frame} END AS roll_{stat.replace('stddev_samp', 'std').replace('avg', 'mean')}_{w}"


_LAGS = ", ".join(f"lag(y, {k}) OVER (PARTITION BY meter_id ORDER BY ts) AS lag_{k}" for k in (1, 2, 3, 24, 48, 168))
_ROLLS = ", ".join(_roll(s, w) for w in (3, 24, 168) for s in ("avg", "stddev_samp", "min", "max"))

METER_LAG_FEATURES = f"""
WITH {SERIES_CTE}, {CALENDAR_CTE},
lf AS (SELECT *, {_LAGS}, {_ROLLS} FROM cal)
SELECT meter_id, ts, y, lag_1, lag_24, lag_168, roll_mean_24, roll_std_24, roll_min_168, roll_max_168
FROM lf
WHERE lag_1 IS NOT NULL AND lag_2 IS NOT NULL AND lag_3 IS NOT NULL AND lag_24 IS NOT NULL
  AND lag_48 IS NOT NULL AND lag_168 IS NOT NULL
  AND roll_mean_3 IS NOT NULL AND roll_std_3 IS NOT NULL AND roll_mean_24 IS NOT NULL
  AND roll_std_24 IS NOT NULL AND roll_mean_168 IS NOT NULL AND roll_std_168 IS NOT NULL
"""

NEXT_STEP_FEATURES = f"""
WITH {SERIES_CTE},
t AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts DESC) AS rn FROM series)
SELECT meter_id, max(ts) + INTERVAL 1 HOUR AS ts,
       max(y) FILTER (WHERE rn = 1) AS lag_1,
       coalesce(max(y) FILTER (WHERE rn = 24), max(y) FILTER (WHERE rn = 1)) AS lag_24,
       avg(y) FILTER (WHERE rn <= 3) AS roll_mean_3,
       stddev_pop(y) FILTER (WHERE rn <= 3) AS roll_std_3,
       avg(y) FILTER (WHERE rn <= 168) AS roll_mean_168
FROM t GROUP BY meter_id
"""

FOLDS_CTE = f"""{SERIES_CTE},
pos AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY ts) - 1 AS position,
         count(*) OVER (PARTITION BY meter_id) AS n_total
  FROM series
),
fo AS (
  SELECT meter_id, n_total - 336 AS n,
         least(CAST(greatest(720, floor((n_total - 336) * 0.6)) AS BIGINT), n_total - 336 - 72) AS e0
  FROM (SELECT DISTINCT meter_id, n_total FROM pos) WHERE n_total > 432
),
folds AS (
  SELECT meter_id, CAST(f AS INTEGER) AS fold, e0 + 24 * f AS origin
  FROM (SELECT meter_id, e0, unnest(generate_series(0, CAST(floor((n - e0 - 24) / 24) AS BIGINT))) AS f
        FROM fo WHERE n - e0 - 24 >= 0)
)"""

DEMAND_FOLD_ASSIGNMENT = f"""
WITH {FOLDS_CTE}
SELECT p.meter_id, f.fold, p.ts, CAST(p.position AS INTEGER) AS position,
       CASE WHEN p.position >= f.origin THEN 'test' ELSE 'train' END AS role,
       CASE WHEN p.position >= f.origin THEN CAST(p.position - f.origin + 1 AS INTEGER) END AS horizon_step
FROM pos p JOIN folds f ON p.meter_id = f.meter_id AND p.position < f.origin + 24
"""

POINTS_CTE = f"""{FOLDS_CTE},
steps AS (
  SELECT meter_id, fold, origin, h,
         origin + h - 1 AS p_t, origin - 1 AS p_n,
         CASE WHEN origin >= 24 THEN origin - 24 + (h - 1) % 24 ELSE origin - 1 END AS p_s
  FROM (SELECT *, unnest(generate_series(1, 24)) AS h FROM folds)
),
need AS (
  SELECT meter_id, fold, h, 't' AS kind, p_t AS position FROM steps
  UNION ALL SELECT meter_id, fold, h, 'n', p_n FROM steps
  UNION ALL SELECT meter_id, fold, h, 's', p_s FROM steps
),
looked AS (
  SELECT n.meter_id, n.fold, n.h,
         max(p.y) FILTER (WHERE n.kind = 't') AS y_true,
         max(p.ts) FILTER (WHERE n.kind = 't') AS ts,
         max(p.y) FILTER (WHERE n.kind = 'n') AS y_naive,
         max(p.y) FILTER (WHERE n.kind = 's') AS y_season
  FROM need n JOIN pos p ON p.meter_id = n.meter_id AND p.position = n.position
  GROUP BY n.meter_id, n.fold, n.h
),
points AS MATERIALIZED (
  SELECT 'naive' AS model_name, meter_id, fold, ts, CAST(h AS INTEGER) AS horizon_step, y_true, y_naive AS y_pred
  FROM looked WHERE ts IS NOT NULL
  UNION ALL
  SELECT 'seasonal_naive', meter_id, fold, ts, CAST(h AS INTEGER), y_true, y_season FROM looked WHERE ts IS NOT NULL
)"""

DEMAND_BASELINE_BACKTEST = f"WITH {POINTS_CTE} SELECT * FROM points"

METRICS_SQL = """
avg(CASE WHEN abs(y_true) + abs(y_pred) = 0 THEN 0.0 ELSE 200.0 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred)) END) AS smape,
avg(abs(y_true - y_pred)) AS mae,
sqrt(avg(power(y_true - y_pred, 2))) AS rmse,
CASE WHEN avg(abs(y_true)) = 0 THEN 1.0 ELSE abs(100.0 * avg(y_pred - y_true) / avg(abs(y_true))) END AS bias"""

FORECAST_FOLD_METRICS = f"""
WITH {POINTS_CTE},
pf AS (SELECT model_name, meter_id, fold, {METRICS_SQL} FROM points GROUP BY ALL)
SELECT model_name, meter_id, fold, smape, mae, rmse, bias, NULL::DOUBLE AS smape_std, NULL::DOUBLE AS mae_std FROM pf
UNION ALL
SELECT model_name, meter_id, NULL::INTEGER, avg(smape), avg(mae), avg(rmse), avg(bias), stddev_pop(smape), stddev_pop(mae)
FROM pf GROUP BY model_name, meter_id
"""

HORIZON_BAND_RANKS = f"""
WITH {POINTS_CTE},
b AS (SELECT *, CASE WHEN horizon_step <= 6 THEN 'short' WHEN horizon_step <= 18 THEN 'medium' ELSE 'long' END AS band
      FROM points),
m AS (SELECT meter_id, model_name, band, count(*) AS n_points, {METRICS_SQL} FROM b GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY meter_id, band ORDER BY smape ASC NULLS LAST) AS INTEGER) AS smape_rank
FROM m
"""

ERROR_BY_HOUR = f"""
WITH {POINTS_CTE}
SELECT model_name, CAST(hour(ts) AS INTEGER) AS hour, avg(abs(y_true - y_pred)) AS mae, count(*) AS n_points
FROM points GROUP BY ALL
"""

PEAK_CTE = f"""{POINTS_CTE},
thr AS (
  SELECT meter_id, model_name, quantile_cont(y_true, 0.9) AS p90,
         quantile_cont(abs(y_true - y_pred), 0.9) AS err_p90
  FROM points GROUP BY ALL
),
pk AS (SELECT p.*, t.p90, t.err_p90 FROM points p JOIN thr t USING (meter_id, model_name))"""

PEAK_DETECTION_QUALITY = f"""
WITH {PEAK_CTE},
a AS (
  SELECT meter_id, model_name, any_value(p90) AS p90,
         count(*) FILTER (WHERE y_true >= p90 AND y_pred >= p90) AS tp,
         count(*) FILTER (WHERE y_true >= p90) AS ap,
         count(*) FILTER (WHERE y_pred >= p90) AS pp,
         avg(CASE WHEN abs(y_true) + abs(y_pred) = 0 THEN 0.0
                  ELSE 200.0 * abs(y_true - y_pred) / (abs(y_true) + abs(y_pred)) END) AS smape
  FROM pk GROUP BY ALL
)
SELECT meter_id, model_name, p90,
       CASE WHEN ap > 0 THEN tp / ap END AS peak_recall,
       CASE WHEN pp > 0 THEN tp / pp END AS peak_precision,
       smape,
       CASE WHEN smape > 25 OR coalesce(CASE WHEN ap > 0 THEN tp / ap END < 0.60, false) THEN 'watch' ELSE 'ok' END
         AS risk_flag
FROM a
"""

PEAK_MISS_STREAKS = f"""
WITH {PEAK_CTE},
m AS (SELECT * FROM pk WHERE y_true >= p90 AND abs(y_true - y_pred) > err_p90),
r AS (SELECT *, horizon_step - row_number() OVER (PARTITION BY model_name, meter_id, fold ORDER BY horizon_step) AS run
      FROM m)
SELECT model_name, meter_id, fold, min(ts) AS streak_start, max(ts) AS streak_end, CAST(count(*) AS INTEGER) AS length
FROM r GROUP BY model_name, meter_id, fold, run HAVING count(*) >= 3
"""

RANK_FORECASTERS = f"""
WITH {POINTS_CTE},
pf AS (SELECT model_name, meter_id, fold, {METRICS_SQL} FROM points GROUP BY ALL),
s AS (SELECT model_name, meter_id, avg(smape) AS smape, avg(mae) AS mae, avg(rmse) AS rmse, avg(bias) AS bias
      FROM pf GROUP BY ALL),
r AS (
  SELECT *, 0.55 * dense_rank() OVER (PARTITION BY meter_id ORDER BY smape ASC NULLS LAST)
          + 0.20 * dense_rank() OVER (PARTITION BY meter_id ORDER BY mae ASC NULLS LAST)
          + 0.15 * dense_rank() OVER (PARTITION BY meter_id ORDER BY rmse ASC NULLS LAST)
          + 0.10 * dense_rank() OVER (PARTITION BY meter_id ORDER BY bias ASC NULLS LAST) AS rank_score
  FROM s
)
SELECT meter_id, model_name, rank_score,
       CAST(dense_rank() OVER (PARTITION BY meter_id ORDER BY rank_score) AS INTEGER) AS final_rank
FROM r
"""

DEMAND_MEAN_SHIFT = f"""
WITH {SERIES_CTE},
d AS (SELECT meter_id, CAST(ts AS DATE) AS day, avg(y) AS day_mean FROM series GROUP BY ALL),
b AS (
  SELECT d1.meter_id, d1.day, d1.day_mean,
         CASE WHEN count(d2.day_mean) >= 2 THEN avg(d2.day_mean) END AS baseline_mean,
         CASE WHEN count(d2.day_mean) >= 2 THEN stddev_samp(d2.day_mean) END AS baseline_std
  FROM d d1 LEFT JOIN d d2 ON d1.meter_id = d2.meter_id AND d2.day >= d1.day - 30 AND d2.day <= d1.day - 1
  GROUP BY d1.meter_id, d1.day, d1.day_mean
)
SELECT *, coalesce(abs(day_mean - baseline_mean) > 2 * baseline_std, false) AS shift_alert FROM b
"""

# Per meter and clock hour with a parsed reading: mean non-null power and rows.
STREAM_HOURLY_METER_MEANS = f"""
WITH {PARSED_CTE}
SELECT meter_id, date_trunc('hour', ts) AS hour_start, avg(gap) AS mean_power, count(*) AS readings
FROM parsed WHERE ts IS NOT NULL
GROUP BY meter_id, date_trunc('hour', ts)
"""
