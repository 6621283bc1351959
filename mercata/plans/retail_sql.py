"""Reference SQL (DuckDB dialect) for the retail store jobs, over the raw
tables registered as views under their own names."""

# Store-day sales with flags filled, sales floored at 0 and the store
# dimension appended (one row per sales row, repeated rows kept).
CLEAN_CTE = """
clean AS (
  SELECT s.Store, s.Date, s.DayOfWeek,
         CASE WHEN s.Sales < 0 THEN 0.0 ELSE s.Sales END AS Sales,
         s.Customers,
         CAST(coalesce(s.Open, 1) AS INTEGER) AS Open,
         CAST(coalesce(s.Promo, 0) AS INTEGER) AS Promo,
         coalesce(s.StateHoliday, '0') AS StateHoliday,
         CAST(coalesce(s.SchoolHoliday, 0) AS INTEGER) AS SchoolHoliday,
         t.StoreType, t.Assortment, t.CompetitionDistance, t.Promo2
  FROM store_sales s LEFT JOIN stores t USING (Store)
)"""

STORE_SALES_CLEAN = f"WITH {CLEAN_CTE} SELECT * FROM clean"

# Later deliveries of a (Store, Date) replace earlier ones.
STORE_SALES_UPSERT = """
SELECT Store, Date, DayOfWeek, Sales, Customers, Open, Promo, StateHoliday, SchoolHoliday
FROM (
  SELECT *, row_number() OVER (PARTITION BY Store, Date ORDER BY rid DESC) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM store_sales)
)
WHERE rn = 1
"""

STORE_CALENDAR_FEATURES = f"""
WITH {CLEAN_CTE}
SELECT Store, Date,
       CAST(year(Date) AS INTEGER) AS year,
       CAST(month(Date) AS INTEGER) AS month,
       CAST(weekofyear(Date) AS INTEGER) AS weekofyear,
       CAST(day(Date) AS INTEGER) AS day,
       CAST(isodow(Date) - 1 AS INTEGER) AS dayofweek,
       CAST(isodow(Date) >= 6 AS INTEGER) AS is_weekend,
       CAST(day(Date) = 1 AS INTEGER) AS is_month_start,
       CAST(Date = last_day(Date) AS INTEGER) AS is_month_end
FROM clean
"""


def _roll(stat: str, w: int) -> str:
    frame = f"OVER (PARTITION BY Store ORDER BY Date ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING)"
    name = {"avg": "mean", "stddev_samp": "std"}[stat]
    return f"CASE WHEN count(Sales) {frame} = {w} THEN {stat}(Sales) {frame} END AS roll_{name}_{w}"


_LAGS = ", ".join(f"lag(Sales, {k}) OVER (PARTITION BY Store ORDER BY Date) AS lag_{k}" for k in (1, 7, 14, 28))
_ROLLS = ", ".join(_roll(s, w) for w in (7, 14, 28) for s in ("avg", "stddev_samp"))
_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ["Sales", "lag_1", "lag_7", "lag_14", "lag_28"]
    + [f"roll_{s}_{w}" for w in (7, 14, 28) for s in ("mean", "std")]
)

STORE_LAG_FEATURES = f"""
WITH {CLEAN_CTE},
lf AS (SELECT Store, Date, Sales, {_LAGS}, {_ROLLS} FROM clean)
SELECT Store, Date, Sales, lag_1, lag_7, lag_14, lag_28, roll_mean_7, roll_std_7, roll_mean_28, roll_std_28
FROM lf WHERE {_COMPLETE}
"""

STORE_TIME_SPLIT = f"""
WITH {CLEAN_CTE},
cut AS (SELECT max(Date) - 42 AS cutoff FROM clean)
SELECT Store, Date, CASE WHEN Date <= cutoff THEN 'train' ELSE 'holdout' END AS split
FROM clean, cut
"""

# Folds over the sorted distinct dates: first train end at index 180, then
# every 14 dates, each validating the next 14 dates.
FOLDS_CTE = """
dates AS (
  SELECT Date AS d, row_number() OVER (ORDER BY Date) - 1 AS i, count(*) OVER () AS m
  FROM (SELECT DISTINCT Date FROM clean WHERE Date IS NOT NULL)
),
folds AS (
  SELECT CAST((a.i - 180) // 14 AS INTEGER) AS fold, a.d AS train_end, b.d AS valid_end
  FROM dates a JOIN dates b ON b.i = a.i + 14
  WHERE a.i >= 180 AND (a.i - 180) % 14 = 0 AND a.i + 14 < a.m
)"""

STORE_DATE_FOLDS = f"""
WITH {CLEAN_CTE}, {FOLDS_CTE}
SELECT fold, train_end, valid_end,
       (SELECT count(*) FROM clean WHERE Date <= train_end) AS train_rows,
       (SELECT count(*) FROM clean WHERE Date > train_end AND Date <= valid_end) AS valid_rows
FROM folds
"""

BACKTEST_CTE = f"""{CLEAN_CTE}, {FOLDS_CTE},
tr AS (SELECT f.fold, c.Store, c.DayOfWeek, c.Date, c.Sales FROM folds f JOIN clean c ON c.Date <= f.train_end),
train_mean AS (SELECT fold, avg(Sales) AS gmean FROM tr GROUP BY fold),
last_v AS (SELECT fold, Store, arg_max(Sales, Date) AS lv FROM tr WHERE Sales IS NOT NULL GROUP BY fold, Store),
wday AS (
  SELECT fold, Store, DayOfWeek, avg(Sales) AS wm FROM tr WHERE Sales IS NOT NULL GROUP BY fold, Store, DayOfWeek
),
va AS (
  SELECT f.fold, f.train_end, f.valid_end, c.Store, c.DayOfWeek, c.Sales AS y
  FROM folds f JOIN clean c ON c.Date > f.train_end AND c.Date <= f.valid_end
  WHERE c.Sales IS NOT NULL
),
preds AS (
  SELECT 'last_value' AS model_name, va.fold, train_end, valid_end, y, greatest(coalesce(lv, gmean), 0.0) AS p
  FROM va LEFT JOIN last_v USING (fold, Store) LEFT JOIN train_mean USING (fold)
  UNION ALL
  SELECT 'weekday_mean', va.fold, train_end, valid_end, y, greatest(coalesce(wm, gmean), 0.0)
  FROM va LEFT JOIN wday USING (fold, Store, DayOfWeek) LEFT JOIN train_mean USING (fold)
),
backtest AS (
  SELECT model_name, fold, train_end, valid_end,
         avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE 2 * abs(y - p) / (abs(y) + abs(p)) END) AS smape,
         avg(abs(y - p)) AS mae,
         sqrt(avg((y - p) * (y - p))) AS rmse
  FROM preds GROUP BY model_name, fold, train_end, valid_end
)"""

STORE_BASELINE_BACKTEST = f"WITH {BACKTEST_CTE} SELECT * FROM backtest"

RANK_PANEL_MODELS = f"""
WITH {BACKTEST_CTE},
per_model AS (SELECT model_name, avg(smape) AS smape, avg(mae) AS mae, avg(rmse) AS rmse FROM backtest GROUP BY 1),
mx AS (SELECT max(smape) AS ms, max(mae) AS ma, max(rmse) AS mr FROM per_model),
scored AS (
  SELECT p.*,
         1 - (0.60 * coalesce(smape / CASE WHEN ms = 0 THEN 1 ELSE ms END, 1)
            + 0.25 * coalesce(mae / CASE WHEN ma = 0 THEN 1 ELSE ma END, 1)
            + 0.15 * coalesce(rmse / CASE WHEN mr = 0 THEN 1 ELSE mr END, 1)) AS rank_score
  FROM per_model p, mx
)
SELECT model_name, smape, mae, rmse, rank_score,
       CAST(row_number() OVER (ORDER BY rank_score DESC, model_name) AS INTEGER) AS final_rank
FROM scored
"""

# Past weekday-mean forecasts by store type and kind of day, with the spike
# alerts that came true.
STORE_SIGNAL_REVIEW = f"""
WITH {BACKTEST_CTE},
past AS (
  SELECT f.fold, f.valid_end, c.Open, coalesce(c.StoreType, 'unknown') AS store_type,
         CASE WHEN c.StateHoliday = '0' THEN 'normal' ELSE 'holiday' END AS day_kind, c.Sales AS y,
         CASE WHEN c.Open = 0 THEN 0.0 ELSE greatest(coalesce(w.wm, m.gmean), 0.0) END AS p
  FROM folds f JOIN clean c ON c.Date > f.train_end AND c.Date <= f.valid_end
  LEFT JOIN wday w ON w.fold = f.fold AND w.Store = c.Store AND w.DayOfWeek = c.DayOfWeek
  LEFT JOIN train_mean m ON m.fold = f.fold
  WHERE c.Sales IS NOT NULL
),
high AS (SELECT fold, quantile_cont(p, 0.9) AS hp, quantile_cont(y, 0.9) AS hy FROM past GROUP BY fold),
marked AS (SELECT past.*, p >= hp - 1e-6 AS alert, y >= hy - 1e-6 AS spike FROM past JOIN high USING (fold) WHERE Open <> 0)
SELECT fold, valid_end, store_type, day_kind, count(*) AS rows,
       avg(CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE 2 * abs(y - p) / (abs(y) + abs(p)) END) AS smape,
       count(*) FILTER (WHERE alert) AS alerts,
       count(*) FILTER (WHERE spike) AS spikes,
       count(*) FILTER (WHERE alert AND spike) / nullif(count(*) FILTER (WHERE alert), 0) AS alert_precision,
       count(*) FILTER (WHERE alert AND spike) / nullif(count(*) FILTER (WHERE spike), 0) AS alert_recall
FROM marked GROUP BY fold, valid_end, store_type, day_kind
"""

# Weekday-mean forecasts of the future days, staffing, stock actions and
# spike alerts.
SIGNALS_CTE = f"""{CLEAN_CTE},
wday AS (SELECT Store, DayOfWeek, avg(Sales) AS wm FROM clean WHERE Sales IS NOT NULL GROUP BY Store, DayOfWeek),
overall AS (SELECT avg(Sales) AS gm FROM clean),
preds AS (
  SELECT f.Id, f.Store, f.Date,
         CASE WHEN f.Open = 0 THEN 0.0 ELSE greatest(coalesce(wday.wm, overall.gm), 0.0) END AS prediction
  FROM store_future f LEFT JOIN wday USING (Store, DayOfWeek) CROSS JOIN overall
),
qs AS (SELECT greatest(quantile_cont(prediction, 0.5), 1.0) AS m, quantile_cont(prediction, 0.9) AS p90 FROM preds),
signals AS (
  SELECT Id, Store, Date, prediction,
         CAST(ceil(prediction / (0.18 * m)) AS INTEGER) AS staffing_proxy,
         CASE WHEN prediction > 1.10 * avg(prediction) OVER (
                PARTITION BY Store ORDER BY Date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
              THEN 'increase_stock' ELSE 'normal' END AS stock_action,
         coalesce(prediction >= p90, false) AS demand_spike_alert
  FROM preds CROSS JOIN qs
)"""

STORE_OPS_SIGNALS = f"WITH {SIGNALS_CTE} SELECT * FROM signals"

OPS_KPIS = f"""
WITH {SIGNALS_CTE}
SELECT count(*) AS rows,
       count(*) FILTER (WHERE demand_spike_alert) AS spike_alerts,
       round(avg(staffing_proxy), 2) AS avg_staffing,
       count(*) FILTER (WHERE stock_action = 'increase_stock') AS increase_stock_rows
FROM signals
"""

_DECILES = ", ".join(f"{i / 10:.1f}" for i in range(11))

# PSI over training deciles (equal edges merged, right-closed bins, open outer
# bins, shares floored at 1e-6) and the KS distance, train vs holdout days.
FEATURE_DISTRIBUTION_DRIFT = f"""
WITH {CLEAN_CTE},
cut AS (SELECT max(Date) - 42 AS cutoff FROM clean),
s AS (SELECT clean.*, Date <= cutoff AS is_train FROM clean, cut),
long AS (
  SELECT 'Sales' AS feature, CAST(Sales AS DOUBLE) AS v, is_train FROM s
  UNION ALL SELECT 'Customers', CAST(Customers AS DOUBLE), is_train FROM s
  UNION ALL SELECT 'Promo', CAST(Promo AS DOUBLE), is_train FROM s
  UNION ALL SELECT 'CompetitionDistance', CAST(CompetitionDistance AS DOUBLE), is_train FROM s
),
vals AS (SELECT * FROM long WHERE v IS NOT NULL AND NOT isnan(v)),
edges AS (
  SELECT DISTINCT feature, unnest(quantile_cont(v, [{_DECILES}])) AS e FROM vals WHERE is_train GROUP BY feature
),
ends AS (SELECT feature, min(e) AS lo, max(e) AS hi, count(*) AS n_edges FROM edges GROUP BY feature),
inner_edges AS (SELECT edges.feature, e FROM edges JOIN ends USING (feature) WHERE e > lo AND e < hi),
binned AS (
  SELECT v.feature, v.is_train,
         (SELECT count(*) FROM inner_edges i WHERE i.feature = v.feature AND i.e < v.v) AS b
  FROM vals v WHERE v.feature IN (SELECT feature FROM ends)
),
totals AS (
  SELECT feature, count(*) FILTER (WHERE is_train) AS tt, count(*) FILTER (WHERE NOT is_train) AS th
  FROM vals GROUP BY feature
),
bins AS (SELECT feature, unnest(range(greatest(n_edges - 1, 1))) AS b FROM ends),
counts AS (
  SELECT feature, b, count(*) FILTER (WHERE is_train) AS nt, count(*) FILTER (WHERE NOT is_train) AS nh
  FROM binned GROUP BY feature, b
),
shares AS (
  SELECT bins.feature,
         greatest(CASE WHEN tt > 0 THEN coalesce(nt, 0) / tt ELSE 0 END, 1e-6) AS t,
         greatest(CASE WHEN th > 0 THEN coalesce(nh, 0) / th ELSE 0 END, 1e-6) AS h
  FROM bins LEFT JOIN counts USING (feature, b) JOIN totals USING (feature)
),
psi AS (SELECT feature, sum((h - t) * ln(h / t)) AS psi FROM shares GROUP BY feature),
per_value AS (
  SELECT feature, v, count(*) FILTER (WHERE is_train) AS a, count(*) FILTER (WHERE NOT is_train) AS b
  FROM vals GROUP BY feature, v
),
cdf AS (
  SELECT feature, tt, th,
         sum(a) OVER w / tt AS fa, sum(b) OVER w / th AS fb
  FROM per_value JOIN totals USING (feature)
  WINDOW w AS (PARTITION BY feature ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks AS (
  SELECT feature, CASE WHEN min(tt) > 0 AND min(th) > 0 THEN max(abs(fa - fb)) END AS ks FROM cdf GROUP BY feature
),
features AS (SELECT * FROM (VALUES ('Sales'), ('Customers'), ('Promo'), ('CompetitionDistance')) AS f(feature))
SELECT feature, psi, ks, coalesce(psi > 0.2, false) AS alert
FROM features LEFT JOIN psi USING (feature) LEFT JOIN ks USING (feature)
"""

# Trailing 7-day pooled sMAPE of the weekday-mean forecast on holdout dates,
# repeated rows kept once.
STREAM_FORECAST_QUALITY = f"""
WITH {CLEAN_CTE},
once AS (SELECT DISTINCT * FROM clean),
cut AS (SELECT max(Date) - 42 AS cutoff FROM once),
train AS (SELECT once.* FROM once, cut WHERE Date <= cutoff),
wday AS (SELECT Store, DayOfWeek, avg(Sales) AS wm FROM train WHERE Sales IS NOT NULL GROUP BY Store, DayOfWeek),
overall AS (SELECT avg(Sales) AS gm FROM train),
scored AS (
  SELECT o.Date, o.Sales AS y, greatest(coalesce(wday.wm, overall.gm), 0.0) AS p
  FROM once o LEFT JOIN wday USING (Store, DayOfWeek) CROSS JOIN overall
  WHERE o.Sales IS NOT NULL
),
terms AS (
  SELECT Date, CASE WHEN abs(y) + abs(p) = 0 THEN 0.0 ELSE 2 * abs(y - p) / (abs(y) + abs(p)) END AS t FROM scored
),
days AS (SELECT DISTINCT Date AS d FROM once, cut WHERE Date > cutoff),
per_day AS (
  SELECT d, avg(t) AS smape_7d, count(*) AS rows
  FROM days JOIN terms ON terms.Date >= d - 6 AND terms.Date <= d GROUP BY d
),
first_week AS (SELECT avg(t) AS s1 FROM terms, cut WHERE Date > cutoff AND Date <= cutoff + 7)
SELECT d AS Date, smape_7d, rows, coalesce(smape_7d > 1.15 * coalesce(s1, 0.0), false) AS alert
FROM per_day CROSS JOIN first_week
"""
