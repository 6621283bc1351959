"""Customer snapshot features, the leakage audit and the lifetime-value proxy.

The snapshot instant ``s`` splits time: features come from the history window
``[s - history_days, s]`` and the churn label from ``(s, s + horizon_days]``.
``s`` is one scalar, computed once; the window bounds are then literals, so the
date filter reaches the Parquet scan.  All per-customer aggregates are grouped
by ``CustomerID`` and joined on it, so the joins reuse one hash partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.functions.exprs import safe_div, whole_days
from mercata.functions.ordering import average_rank_pct, previous_in_order, rank_pct_lookup


@dataclass(frozen=True)
class SnapshotConfig:
    history_days: int = 365
    horizon_days: int = 90
    min_orders: int = 2
    min_tenure_days: int = 30


def purchase_flag() -> F.Column:
    return ~F.col("is_return") & (F.col("Quantity") > 0)


def default_snapshot(cleaned: DataFrame, config: SnapshotConfig = SnapshotConfig()) -> dt.datetime:
    """Latest purchase time minus the churn horizon."""
    latest = cleaned.where(purchase_flag()).agg(F.max("InvoiceDate")).first()[0]
    if latest is None:
        raise ValueError("no purchase rows after cleaning")
    return latest - dt.timedelta(days=config.horizon_days)


def snapshot_bounds(s: dt.datetime, config: SnapshotConfig) -> tuple[dt.datetime, dt.datetime]:
    return s - dt.timedelta(days=config.history_days), s + dt.timedelta(days=config.horizon_days)


def leakage_audit(cleaned: DataFrame, s: dt.datetime, config: SnapshotConfig = SnapshotConfig()) -> DataFrame:
    """Four counts showing what each side of the snapshot holds.

    The label-window count includes the snapshot instant itself; the churn
    label does not.
    """
    start, end = snapshot_bounds(s, config)
    t = F.col("InvoiceDate")
    counts = cleaned.agg(
        F.count_if((t >= F.lit(start)) & (t <= F.lit(s))).alias("history_rows"),
        F.count_if(t > F.lit(s)).alias("rows_after_snapshot"),
        F.count_if((t >= F.lit(s)) & (t <= F.lit(end))).alias("label_window_rows"),
        F.count_if(t > F.lit(end)).alias("rows_after_label"),
    )
    return counts.unpivot([], list(counts.columns), "check", "value").select(
        "check", F.col("value").cast("long").alias("value")
    )


def customer_features(
    cleaned: DataFrame,
    s: dt.datetime,
    config: SnapshotConfig = SnapshotConfig(),
) -> DataFrame:
    """One row of RFM, breadth, return, gap and country features plus the churn
    label per eligible customer at snapshot ``s``."""
    start, end = snapshot_bounds(s, config)
    t = F.col("InvoiceDate")
    lines = cleaned.where((t >= F.lit(start)) & (t <= F.lit(end))).select(
        "CustomerID",
        "InvoiceNo",
        "StockCode",
        "Quantity",
        "InvoiceDate",
        "Country",
        "is_return",
        "purchase_amount",
        "return_amount",
        (t <= F.lit(s)).alias("hist"),
        purchase_flag().alias("purchase"),
    )
    hist_purchases = lines.where(F.col("hist") & F.col("purchase"))

    orders = hist_purchases.groupBy("CustomerID", "InvoiceNo").agg(
        F.max("InvoiceDate").alias("order_time"),
        F.sum("purchase_amount").alias("order_value"),
        F.sum("Quantity").alias("order_quantity"),
        F.count(F.lit(1)).alias("order_lines"),
    )
    snap = F.lit(s)
    per_customer = (
        orders.groupBy("CustomerID")
        .agg(
            F.min("order_time").alias("first_order"),
            F.max("order_time").alias("last_order"),
            F.count(F.lit(1)).alias("frequency_orders"),
            F.sum("order_value").alias("monetary_value"),
            F.avg("order_value").alias("avg_order_value"),
            F.sum("order_quantity").alias("order_quantity_total"),
            F.avg("order_lines").alias("avg_lines_per_order"),
        )
        .withColumn("recency_days", whole_days(F.col("last_order"), snap).cast("int"))
        .withColumn(
            "customer_tenure_days",
            (F.greatest(whole_days(F.col("first_order"), snap), F.lit(0)) + 1).cast("int"),
        )
        .where(
            (F.col("frequency_orders") >= config.min_orders)
            & (F.col("customer_tenure_days") >= config.min_tenure_days)
        )
    )

    # Gaps between distinct order times, ordered month by month, so that no
    # customer is ordered by a single task.
    order_times = orders.select("CustomerID", "order_time").distinct()
    gaps = (
        previous_in_order(order_times, "CustomerID", "order_time", F.date_trunc("month", "order_time"), "_prev_order")
        .withColumn("gap", whole_days(F.col("_prev_order"), F.col("order_time")))
        .groupBy("CustomerID")
        .agg(
            F.avg("gap").alias("avg_days_between_orders"),
            F.stddev_samp("gap").alias("std_days_between_orders"),
            F.max("gap").cast("double").alias("max_days_between_orders"),
        )
    )

    hist = F.col("hist")
    line_stats = lines.groupBy("CustomerID").agg(
        F.count_if(hist).alias("history_lines"),
        F.count_if(hist & F.col("is_return")).alias("return_lines"),
        F.sum(F.when(hist, F.col("return_amount"))).alias("return_amount"),
        F.count_distinct(F.when(hist & F.col("purchase"), F.col("StockCode"))).alias("distinct_products"),
        F.count_distinct(F.when(hist & F.col("purchase"), F.trunc(F.col("InvoiceDate").cast("date"), "month"))).alias(
            "active_months"
        ),
        F.count_distinct(F.when(~hist & F.col("purchase"), F.col("InvoiceNo"))).alias("future_orders"),
    )

    country = (
        lines.where(hist)
        .groupBy("CustomerID", "Country")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("CustomerID")
        .agg(
            F.min_by("Country", F.struct(-F.col("n"), F.col("Country"))).alias("primary_country"),
            F.max("n").alias("primary_lines"),
        )
    )

    out = (
        per_customer.join(gaps, "CustomerID", "left")
        .join(line_stats, "CustomerID", "left")
        .join(country, "CustomerID", "left")
    )
    gap_mean = F.coalesce(F.col("avg_days_between_orders"), F.lit(0.0))
    g_for_ratio = F.when(gap_mean == 0, F.lit(30.0)).otherwise(gap_mean)
    return out.select(
        "CustomerID",
        "recency_days",
        "frequency_orders",
        "monetary_value",
        "avg_order_value",
        "order_quantity_total",
        "avg_lines_per_order",
        "customer_tenure_days",
        F.coalesce("distinct_products", F.lit(0)).cast("long").alias("distinct_products"),
        F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"),
        (
            F.col("frequency_orders")
            / F.greatest(F.col("customer_tenure_days") / 30.0, F.lit(1.0 / 30.0))
        ).alias("order_frequency_per_month"),
        gap_mean.alias("avg_days_between_orders"),
        F.coalesce("std_days_between_orders", F.lit(0.0)).alias("std_days_between_orders"),
        F.coalesce("max_days_between_orders", F.lit(0.0)).alias("max_days_between_orders"),
        F.coalesce(
            safe_div(F.col("return_lines"), F.greatest(F.col("history_lines"), F.lit(1)), None), F.lit(0.0)
        ).alias("return_rate"),
        F.coalesce("return_amount", F.lit(0.0)).alias("return_amount"),
        F.coalesce("primary_country", F.lit("Unknown")).alias("primary_country"),
        F.coalesce(
            safe_div(F.col("primary_lines"), F.greatest(F.col("history_lines"), F.lit(1)), None), F.lit(0.0)
        ).alias("country_txn_share"),
        (F.col("recency_days") / (g_for_ratio + 1)).alias("inactivity_ratio"),
        F.coalesce("future_orders", F.lit(0)).cast("long").alias("future_orders"),
        F.when(F.coalesce("future_orders", F.lit(0)) == 0, 1).otherwise(0).cast("int").alias("churn"),
        F.lit(s).cast("timestamp_ntz").alias("observation_end"),
        F.lit(end).cast("timestamp_ntz").alias("label_window_end"),
    )


LTV_RANK_INPUTS = ["frequency_orders", "avg_order_value", "distinct_products", "recency_days", "inactivity_ratio"]


def lifetime_value(
    features: DataFrame,
    margin_rate: float = 0.35,
    annualization: int = 12,
    key: str = "CustomerID",
) -> DataFrame:
    """Engagement, risk, the lifetime-value proxy and its percentile.

    R(x) is the average-rank percentile among customers.  engagement =
    .45 R(orders) + .35 R(order value) + .20 R(products); risk = .6 R(recency)
    + .4 R(inactivity); ltv = max(0, spend / max(months, 1) * 12 * .35 *
    (.7 + engagement) * (1 - .65 risk)).
    """
    ranked = features
    for c in LTV_RANK_INPUTS:
        # Each lookup is computed from the input table alone, then joined on.
        ranked = ranked.join(rank_pct_lookup(features, c, f"_r_{c}"), c, "left")
    engagement = 0.45 * F.col("_r_frequency_orders") + 0.35 * F.col("_r_avg_order_value") + 0.20 * F.col(
        "_r_distinct_products"
    )
    risk = 0.6 * F.col("_r_recency_days") + 0.4 * F.col("_r_inactivity_ratio")
    monthly = F.col("monetary_value") / F.greatest(F.col("active_months"), F.lit(1))
    raw = monthly * annualization * margin_rate * (0.7 + F.col("engagement_score")) * (
        1 - 0.65 * F.col("risk_score")
    )
    out = (
        ranked.withColumn("engagement_score", engagement)
        .withColumn("risk_score", risk)
        .withColumn("ltv_proxy", F.when(raw < 0, F.lit(0.0)).otherwise(raw))
        .drop(*[f"_r_{c}" for c in LTV_RANK_INPUTS])
    )
    return average_rank_pct(out, "ltv_proxy", "ltv_percentile")
