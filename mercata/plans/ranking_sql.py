"""Reference SQL (DuckDB dialect) for the hotel ranking jobs, over the raw
tables registered as views under their own names."""

# Search key: srch_id, else user + calendar day, else the row id; 0/1 label.
KEYED_CTE = """
keyed AS (
  SELECT *,
         coalesce(CAST(srch_id AS VARCHAR),
                  CASE WHEN user_id IS NOT NULL AND date_time IS NOT NULL
                       THEN 'u' || CAST(user_id AS VARCHAR) || '_' || CAST(CAST(date_time AS DATE) AS VARCHAR) END,
                  'r' || CAST(log_id AS VARCHAR)) AS search_key,
         CAST(coalesce(is_booking, 0) AS INTEGER) AS label
  FROM search_logs
)"""

# Rows before the interpolated 80th percentile of time train, the rest hold out.
SPLIT_CTE = f"""{KEYED_CTE},
cut AS (SELECT quantile_cont(epoch_us(date_time), 0.8) AS q FROM keyed WHERE date_time IS NOT NULL),
split AS (
  SELECT keyed.*, CASE WHEN epoch_us(date_time) < q THEN 'train' ELSE 'holdout' END AS split
  FROM keyed, cut WHERE date_time IS NOT NULL
)"""

SEARCH_TIME_SPLIT = f"WITH {SPLIT_CTE} SELECT log_id, date_time, split FROM split"

# Holdout rows scored by mean training label per item, overall and over the
# last 30 days of training time; unseen items score 0.
SCORED_CTE = f"""{SPLIT_CTE},
pop AS (SELECT hotel_cluster, avg(label) AS s FROM split WHERE split = 'train' GROUP BY hotel_cluster),
last_t AS (SELECT max(date_time) AS lt FROM split WHERE split = 'train'),
recent AS (
  SELECT hotel_cluster, avg(label) AS s FROM split, last_t
  WHERE split = 'train' AND date_time >= lt - INTERVAL 30 DAY GROUP BY hotel_cluster
),
hold AS (SELECT search_key, hotel_cluster, label FROM split WHERE split = 'holdout'),
scored AS (
  SELECT 'popularity' AS model_name, h.*, coalesce(p.s, 0.0) AS score FROM hold h LEFT JOIN pop p USING (hotel_cluster)
  UNION ALL
  SELECT 'recent_popularity', h.*, coalesce(r.s, 0.0) FROM hold h LEFT JOIN recent r USING (hotel_cluster)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, search_key ORDER BY score DESC, hotel_cluster ASC) AS rk
  FROM scored
)"""

POPULARITY_RANKING_BASELINES = f"""
WITH {SCORED_CTE},
item_pos AS (SELECT model_name, search_key, hotel_cluster, max(label) AS pos FROM scored GROUP BY ALL),
top AS (
  SELECT r.model_name, r.search_key, r.rk, CAST(i.pos = 1 AS INTEGER) AS hit
  FROM ranked r JOIN item_pos i USING (model_name, search_key, hotel_cluster)
  WHERE r.rk <= 5
),
top_h AS (SELECT *, sum(hit) OVER (PARTITION BY model_name, search_key ORDER BY rk) AS hits_so_far FROM top),
n_pos AS (
  SELECT model_name, search_key, count(*) FILTER (WHERE pos = 1) AS n_true FROM item_pos GROUP BY ALL HAVING n_true > 0
),
ap AS (
  SELECT n.model_name, n.search_key,
         coalesce(sum(CASE WHEN hit = 1 THEN hits_so_far / rk END), 0) / least(n.n_true, 5) AS ap,
         coalesce(max(hit), 0) AS hit
  FROM n_pos n LEFT JOIN top_h t USING (model_name, search_key)
  GROUP BY n.model_name, n.search_key, n.n_true
),
models AS (SELECT * FROM (VALUES ('popularity'), ('recent_popularity')) AS m(model_name))
SELECT m.model_name, coalesce(avg(ap), 0.0) AS map_at_5, coalesce(avg(hit), 0.0) AS hit_rate_at_5,
       count(ap.search_key) AS searches
FROM models m LEFT JOIN ap USING (model_name)
GROUP BY m.model_name
"""

TOP5_RECOMMENDATIONS = f"""
WITH {SCORED_CTE}
SELECT search_key,
       list(hotel_cluster ORDER BY rk) AS top_k_items,
       list(score ORDER BY rk) AS top_k_scores
FROM ranked
WHERE model_name = 'popularity' AND rk <= 5
GROUP BY search_key
"""

COLD_START_COVERAGE = """
WITH req AS (
  SELECT request_id, CAST(any_value(received_at) AS DATE) AS day, any_value(user_id) AS user_id,
         any_value(candidates) AS candidates
  FROM rank_requests GROUP BY request_id
),
per_day AS (
  SELECT day, count(*) AS requests,
         avg(CASE WHEN user_id IN (SELECT user_id FROM search_logs) THEN 0.0 ELSE 1.0 END) AS unseen_user_share,
         count(*) FILTER (WHERE candidates IS NULL OR len(candidates) = 0) AS empty_requests
  FROM req GROUP BY day
),
entries AS (SELECT day, unnest(candidates).hotel_cluster AS item FROM req),
coverage AS (
  SELECT day, avg(CASE WHEN item IN (SELECT hotel_cluster FROM search_logs) THEN 1.0 ELSE 0.0 END) AS candidate_coverage
  FROM entries WHERE item IS NOT NULL GROUP BY day
)
SELECT day, requests, unseen_user_share, candidate_coverage, empty_requests
FROM per_day LEFT JOIN coverage USING (day)
"""

BOOKING_MIX_DRIFT = """
WITH b AS (SELECT DISTINCT * FROM search_logs),
counts AS (
  SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, hotel_cluster, count(*) AS bookings
  FROM b WHERE is_booking = 1 AND date_time IS NOT NULL GROUP BY ALL
),
shares AS (SELECT *, bookings / sum(bookings) OVER (PARTITION BY month) AS share FROM counts),
first_month AS (SELECT min(month) AS fm FROM shares),
joined AS (
  SELECT c.month, c.hotel_cluster, c.bookings, c.share,
         CASE WHEN c.month = fm THEN NULL ELSE coalesce(p.share, 0.0) END AS prev_share
  FROM shares c CROSS JOIN first_month
  LEFT JOIN shares p ON p.hotel_cluster = c.hotel_cluster AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)
)
SELECT month, CAST(hotel_cluster AS INTEGER) AS hotel_cluster, bookings, share, prev_share,
       coalesce(abs(share - prev_share) > 0.10, false) AS alert
FROM joined
"""
