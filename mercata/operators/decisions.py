"""Business decisions drawn from scores and predictions: campaign tiers,
profit and utility thresholds, retention actions, segment names, price
bands and store operations signals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.ordering import exact_quantiles, ordered_positions
from mercata.operators.metrics import threshold_sweep


def campaign_priority(
    scored: DataFrame,
    score: str = "score",
    key: str = "id",
    top_share: float = 0.2,
    hold_share: float = 0.3,
) -> DataFrame:
    """Tier rows by position in descending score: ``target`` up to
    a = max(1, floor(n top)), ``hold`` up to max(a, floor(n (top + hold))),
    then ``low_priority``.  Ties are ordered by a hash of the key."""
    ranked, n = ordered_positions(scored, -F.col(score), F.col(key), "_pos")
    a = max(1, math.floor(n * top_share + 1e-9))
    b = max(a, math.floor(n * (top_share + hold_share) + 1e-9))
    tier = F.when(F.col("_pos") <= a, "target").when(F.col("_pos") <= b, "hold").otherwise("low_priority")
    return ranked.withColumn("tier", tier).drop("_pos")


@dataclass(frozen=True)
class ProfitConfig:
    value_per_conversion: float = 80.0
    margin: float = 0.30
    contact_cost: float = 12.0
    max_target_share: float = 0.40


PROFIT_GRID = [i / 100 for i in range(5, 100, 5)]
UTILITY_GRID = [i / 100 for i in range(10, 91)]


def profit_curve(
    scored: DataFrame,
    config: ProfitConfig = ProfitConfig(),
    thresholds: Sequence[float] = PROFIT_GRID,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Expected profit = tp * value * margin - targeted * cost at each
    threshold, with ``is_best`` on the most profitable threshold whose target
    share is within the cap (all thresholds if none is); ties to the lowest."""
    rows = threshold_sweep(scored, thresholds, label, score)
    for r in rows:
        r["expected_profit"] = r["tp"] * config.value_per_conversion * config.margin - r["targeted"] * config.contact_cost
    feasible = [r for r in rows if r["target_share"] <= config.max_target_share] or rows
    best = max(feasible, key=lambda r: (r["expected_profit"], -r["threshold"]))
    for r in rows:
        r["is_best"] = r is best
    cols = ["threshold", "targeted", "target_share", "tp", "fp", "precision", "recall", "expected_profit", "is_best"]
    return scored.sparkSession.createDataFrame(
        [tuple(r[c] for c in cols) for r in rows],
        "threshold double, targeted bigint, target_share double, tp bigint, fp bigint, precision double, "
        "recall double, expected_profit double, is_best boolean",
    )


def utility_threshold(
    scored: DataFrame,
    precision_weight: float = 0.7,
    recall_weight: float = 0.3,
    thresholds: Sequence[float] = UTILITY_GRID,
    label: str = "label",
    score: str = "score",
) -> dict:
    """The threshold maximising w_p precision + w_r recall; lowest on ties."""
    rows = threshold_sweep(scored, thresholds, label, score)
    for r in rows:
        r["utility"] = precision_weight * r["precision"] + recall_weight * r["recall"]
    best = max(rows, key=lambda r: (r["utility"], -r["threshold"]))
    return {k: best[k] for k in ("threshold", "precision", "recall", "utility")}


def action_policy(
    scored: DataFrame,
    score: str = "churn_score",
    ltv: str = "ltv_proxy",
    threshold: float = 0.55,
    calm_factor: float = 0.65,
    high_q: float = 0.70,
    low_q: float = 0.30,
) -> DataFrame:
    """First match: ``retention_offer`` (score >= t), ``premium_upsell``
    (score < .65 t, LTV >= q70), ``low_priority`` (score < .65 t, LTV <= q30),
    else ``monitor``."""
    q_low, q_high = exact_quantiles(scored, ltv, [low_q, high_q])
    s, v = F.col(score), F.col(ltv)
    calm = s < F.lit(calm_factor * threshold)
    action = (
        F.when(s >= F.lit(threshold), "retention_offer")
        .when(calm & (v >= F.lit(q_high)), "premium_upsell")
        .when(calm & (v <= F.lit(q_low)), "low_priority")
        .otherwise("monitor")
    )
    return scored.withColumn("action", action)


def action_summary(actions: DataFrame, score: str = "churn_score", ltv: str = "ltv_proxy", churn: str = "churn") -> DataFrame:
    """Per action: customers, mean score, mean LTV and observed churn."""
    return actions.groupBy("action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(score).alias("avg_score"),
        F.avg(ltv).alias("avg_ltv"),
        F.avg(F.col(churn).cast("double")).alias("observed_churn"),
    )


def name_segments(
    customers: DataFrame,
    segment: str,
    ltv: str = "ltv_proxy",
    recency: str = "recency_days",
    frequency: str = "frequency_orders",
    monetary: str = "monetary_value",
    churn: str = "churn",
    key: str = "CustomerID",
) -> tuple[DataFrame, DataFrame]:
    """Profile segments and name them from their means.

    Quantiles run over the segment means.  First match: Champions (LTV >= q70
    and recency <= q35), At-Risk (recency >= q70 and churn >= median),
    Low-Value Dormant (frequency <= q35 and LTV <= q35), else Steady Core.
    Customers without a segment are Unassigned.  Returns (profile, customers).
    """
    profile = (
        customers.where(F.col(segment).isNotNull())
        .groupBy(segment)
        .agg(
            F.count_distinct(key).alias("customers"),
            F.avg(recency).alias("mean_recency"),
            F.avg(frequency).alias("mean_frequency"),
            F.avg(monetary).alias("mean_monetary"),
            F.avg(F.col(churn).cast("double")).alias("mean_churn"),
            F.avg(ltv).alias("mean_ltv"),
        )
    )
    q = profile.agg(
        F.percentile("mean_ltv", 0.70).alias("ltv70"),
        F.percentile("mean_ltv", 0.35).alias("ltv35"),
        F.percentile("mean_recency", 0.35).alias("rec35"),
        F.percentile("mean_recency", 0.70).alias("rec70"),
        F.percentile("mean_churn", 0.50).alias("churn50"),
        F.percentile("mean_frequency", 0.35).alias("freq35"),
    ).first()
    lit = {k: F.lit(q[k]) for k in ("ltv70", "ltv35", "rec35", "rec70", "churn50", "freq35")}
    name = (
        F.when((F.col("mean_ltv") >= lit["ltv70"]) & (F.col("mean_recency") <= lit["rec35"]), "Champions")
        .when((F.col("mean_recency") >= lit["rec70"]) & (F.col("mean_churn") >= lit["churn50"]), "At-Risk")
        .when((F.col("mean_frequency") <= lit["freq35"]) & (F.col("mean_ltv") <= lit["ltv35"]), "Low-Value Dormant")
        .otherwise("Steady Core")
    )
    named = profile.withColumn("segment_name", name)
    labelled = customers.join(named.select(segment, "segment_name"), segment, "left").withColumn(
        "segment_name", F.coalesce(F.col("segment_name"), F.lit("Unassigned"))
    )
    return named, labelled


def segment_kpis(customers: DataFrame, segment_col: str = "segment_name", churn: str = "churn", ltv: str = "ltv_proxy", revenue: str = "monetary_value") -> DataFrame:
    """Per segment: customers, churn rate, mean LTV and mean revenue, sorted by
    LTV then churn, descending."""
    return (
        customers.groupBy(segment_col)
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col(churn).cast("double")).alias("churn_rate"),
            F.avg(ltv).alias("avg_ltv"),
            F.avg(revenue).alias("avg_revenue"),
        )
        .orderBy(F.col("avg_ltv").desc(), F.col("churn_rate").desc())
    )


def price_band(df: DataFrame, prediction: str, global_mae: float, width: float = 0.8) -> DataFrame:
    """prediction -/+ width * MAE; the low end is floored at 0."""
    low = F.col(prediction) - F.lit(width * global_mae)
    return df.withColumn("low", F.when(low < 0, F.lit(0.0)).otherwise(low)).withColumn(
        "high", F.col(prediction) + F.lit(width * global_mae)
    )


def ops_signals(
    preds: DataFrame,
    pred: str = "prediction",
    group: str = "Store",
    order: str = "Date",
    staffing_rate: float = 0.18,
    stock_window: int = 14,
    stock_lift: float = 1.10,
    spike_q: float = 0.90,
    baseline: str | None = None,
) -> DataFrame:
    """Staffing, stock actions and demand-spike alerts from predictions.

    staffing_proxy = ceil(p / (.18 max(median p, 1))); stock_action =
    ``increase_stock`` when p > 1.10 x the mean of the group's last 14 rows
    including this one; demand_spike_alert = p >= p90 of all predictions.
    """
    median, p90 = exact_quantiles(preds, pred, [0.5, spike_q])
    m = max(median if median is not None else 0.0, 1.0)
    w = Window.partitionBy(group).orderBy(order).rowsBetween(-(stock_window - 1), 0)
    p = F.col(pred)
    out = (
        preds.withColumn("staffing_proxy", F.ceil(p / F.lit(staffing_rate * m)).cast("int"))
        .withColumn(
            "stock_action", F.when(p > F.lit(stock_lift) * F.avg(p).over(w), "increase_stock").otherwise("normal")
        )
        .withColumn("demand_spike_alert", F.coalesce(p >= F.lit(p90), F.lit(False)))
    )
    if baseline:
        out = out.withColumn("uplift_vs_baseline", p - F.col(baseline))
    return out
