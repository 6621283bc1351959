"""Reference SQL (DuckDB dialect) for the retention jobs, over the raw tables
registered as views under their own names.  Tests compare each job with the
statement of the same name."""

CLEANED_LINES_CTE = """
cleaned_raw AS (
  SELECT trim(InvoiceNo) AS InvoiceNo, StockCode, Description,
         TRY_CAST(Quantity AS DOUBLE) AS Quantity, InvoiceDate,
         TRY_CAST(UnitPrice AS DOUBLE) AS UnitPrice,
         CAST(TRY_CAST(trunc(TRY_CAST(CustomerID AS DOUBLE)) AS BIGINT) AS VARCHAR) AS CustomerID,
         Country
  FROM invoice_lines
),
cleaned AS (
  SELECT *,
         (coalesce(starts_with(InvoiceNo, 'C'), false) OR Quantity < 0) AS is_return,
         Quantity * UnitPrice AS line_amount
  FROM cleaned_raw
  WHERE CustomerID IS NOT NULL AND InvoiceDate IS NOT NULL AND Quantity IS NOT NULL
    AND UnitPrice IS NOT NULL AND UnitPrice > 0
),
flagged AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
         is_return, line_amount,
         CASE WHEN NOT is_return AND Quantity > 0 THEN line_amount ELSE 0.0 END AS purchase_amount,
         CASE WHEN is_return THEN abs(line_amount) ELSE 0.0 END AS return_amount
  FROM cleaned
)"""

INVOICE_LINES_INGEST = f"WITH {CLEANED_LINES_CTE} SELECT * FROM flagged"

# The cleaned lines with redelivered (exactly repeated) rows kept once.
INVOICE_LINES_STREAM_INGEST = f"WITH {CLEANED_LINES_CTE} SELECT DISTINCT * FROM flagged"

SNAPSHOT_CTE = """
snap AS (
  SELECT max(InvoiceDate) - INTERVAL 90 DAY AS s
  FROM flagged WHERE NOT is_return AND Quantity > 0
)"""


def _features_sql(snapshot_expr: str) -> str:
    """Customer features at the snapshot given by a SQL scalar expression over
    ``snap.s``."""
    return f"""
bounds AS (SELECT {snapshot_expr} AS s FROM snap),
lines AS (
  SELECT f.*, b.s, f.InvoiceDate <= b.s AS hist, (NOT f.is_return AND f.Quantity > 0) AS purchase
  FROM flagged f, bounds b
  WHERE f.InvoiceDate >= b.s - INTERVAL 365 DAY AND f.InvoiceDate <= b.s + INTERVAL 90 DAY
),
orders AS (
  SELECT CustomerID, InvoiceNo, max(InvoiceDate) AS order_time, sum(purchase_amount) AS order_value,
         sum(Quantity) AS order_quantity, count(*) AS order_lines
  FROM lines WHERE hist AND purchase GROUP BY CustomerID, InvoiceNo
),
pc AS (
  SELECT CustomerID, min(order_time) AS first_order, max(order_time) AS last_order,
         count(*) AS frequency_orders, sum(order_value) AS monetary_value,
         avg(order_value) AS avg_order_value, sum(order_quantity) AS order_quantity_total,
         avg(order_lines) AS avg_lines_per_order
  FROM orders GROUP BY CustomerID
),
pc2 AS (
  SELECT pc.*,
         CAST((epoch_us(b.s) - epoch_us(last_order)) // 86400000000 AS INTEGER) AS recency_days,
         CAST(greatest((epoch_us(b.s) - epoch_us(first_order)) // 86400000000, 0) + 1 AS INTEGER)
           AS customer_tenure_days
  FROM pc, bounds b
),
ot AS (SELECT DISTINCT CustomerID, order_time FROM orders),
gp AS (
  SELECT CustomerID,
         (epoch_us(order_time) - epoch_us(lag(order_time) OVER (PARTITION BY CustomerID ORDER BY order_time)))
           // 86400000000 AS gap
  FROM ot
),
gs AS (
  SELECT CustomerID, avg(gap) AS avg_gap, stddev_samp(gap) AS std_gap, CAST(max(gap) AS DOUBLE) AS max_gap
  FROM gp GROUP BY CustomerID
),
ls AS (
  SELECT CustomerID,
         count(*) FILTER (WHERE hist) AS history_lines,
         count(*) FILTER (WHERE hist AND is_return) AS return_lines,
         sum(return_amount) FILTER (WHERE hist) AS return_amount,
         count(DISTINCT StockCode) FILTER (WHERE hist AND purchase) AS distinct_products,
         count(DISTINCT date_trunc('month', InvoiceDate)) FILTER (WHERE hist AND purchase) AS active_months,
         count(DISTINCT InvoiceNo) FILTER (WHERE NOT hist AND purchase) AS future_orders
  FROM lines GROUP BY CustomerID
),
cc AS (
  SELECT CustomerID, Country, n,
         row_number() OVER (PARTITION BY CustomerID ORDER BY n DESC, Country ASC) AS rn
  FROM (SELECT CustomerID, Country, count(*) AS n FROM lines WHERE hist GROUP BY CustomerID, Country)
),
features AS (
  SELECT pc2.CustomerID, recency_days, frequency_orders, monetary_value, avg_order_value,
         order_quantity_total, avg_lines_per_order, customer_tenure_days,
         CAST(coalesce(distinct_products, 0) AS BIGINT) AS distinct_products,
         CAST(coalesce(active_months, 0) AS BIGINT) AS active_months,
         frequency_orders / greatest(customer_tenure_days / 30.0, 1.0 / 30.0) AS order_frequency_per_month,
         coalesce(avg_gap, 0.0) AS avg_days_between_orders,
         coalesce(std_gap, 0.0) AS std_days_between_orders,
         coalesce(max_gap, 0.0) AS max_days_between_orders,
         coalesce(return_lines / greatest(history_lines, 1), 0.0) AS return_rate,
         coalesce(ls.return_amount, 0.0) AS return_amount,
         coalesce(cc.Country, 'Unknown') AS primary_country,
         coalesce(cc.n / greatest(history_lines, 1), 0.0) AS country_txn_share,
         recency_days / (CASE WHEN coalesce(avg_gap, 0.0) = 0 THEN 30.0 ELSE avg_gap END + 1)
           AS inactivity_ratio,
         CAST(coalesce(future_orders, 0) AS BIGINT) AS future_orders,
         CAST(CASE WHEN coalesce(future_orders, 0) = 0 THEN 1 ELSE 0 END AS INTEGER) AS churn,
         CAST(b.s AS TIMESTAMP) AS observation_end,
         CAST(b.s + INTERVAL 90 DAY AS TIMESTAMP) AS label_window_end
  FROM pc2
  LEFT JOIN gs USING (CustomerID)
  LEFT JOIN ls USING (CustomerID)
  LEFT JOIN (SELECT * FROM cc WHERE rn = 1) cc USING (CustomerID)
  CROSS JOIN bounds b
  WHERE frequency_orders >= 2 AND customer_tenure_days >= 30
)"""


CUSTOMER_SNAPSHOT_FEATURES = f"WITH {CLEANED_LINES_CTE}, {SNAPSHOT_CTE}, {_features_sql('s')} SELECT * FROM features"

SNAPSHOT_LEAKAGE_AUDIT = f"""
WITH {CLEANED_LINES_CTE}, {SNAPSHOT_CTE}
SELECT 'history_rows' AS "check",
       count(*) FILTER (WHERE InvoiceDate >= s - INTERVAL 365 DAY AND InvoiceDate <= s) AS value FROM flagged, snap
UNION ALL
SELECT 'rows_after_snapshot', count(*) FILTER (WHERE InvoiceDate > s) FROM flagged, snap
UNION ALL
SELECT 'label_window_rows', count(*) FILTER (WHERE InvoiceDate >= s AND InvoiceDate <= s + INTERVAL 90 DAY)
FROM flagged, snap
UNION ALL
SELECT 'rows_after_label', count(*) FILTER (WHERE InvoiceDate > s + INTERVAL 90 DAY) FROM flagged, snap
"""


def _pct_rank(col: str) -> str:
    """Average rank among ties over the non-null count, as a window expression."""
    return (
        f"(CASE WHEN {col} IS NULL THEN NULL ELSE "
        f"(rank() OVER (ORDER BY {col}) + (count(*) OVER (PARTITION BY {col}) - 1) / 2.0) "
        f"/ count({col}) OVER () END)"
    )


LTV_CTE = f"""
ranked AS (
  SELECT *,
         0.45 * {_pct_rank('frequency_orders')} + 0.35 * {_pct_rank('avg_order_value')}
           + 0.20 * {_pct_rank('distinct_products')} AS engagement_score,
         0.6 * {_pct_rank('recency_days')} + 0.4 * {_pct_rank('inactivity_ratio')} AS risk_score
  FROM features
),
valued AS (
  SELECT *, greatest(monetary_value / greatest(active_months, 1) * 12 * 0.35 * (0.7 + engagement_score)
                     * (1 - 0.65 * risk_score), 0.0) AS ltv_proxy
  FROM ranked
),
ltv AS (SELECT *, {_pct_rank('ltv_proxy')} AS ltv_percentile FROM valued)"""

CUSTOMER_LIFETIME_VALUE = f"""
WITH {CLEANED_LINES_CTE}, {SNAPSHOT_CTE}, {_features_sql('s')}, {LTV_CTE}
SELECT CustomerID, engagement_score, risk_score, ltv_proxy, ltv_percentile FROM ltv
"""

CUSTOMER_FEATURES_MERGE = f"""
WITH {CLEANED_LINES_CTE}, {SNAPSHOT_CTE},
s1 AS (WITH {_features_sql('s - INTERVAL 30 DAY')} SELECT * FROM features),
s2 AS (WITH {_features_sql('s')} SELECT * FROM features)
SELECT * FROM s1 UNION ALL SELECT * FROM s2
"""
