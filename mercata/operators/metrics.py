"""Evaluation metrics over scored tables.

Every metric starts from an aggregate: rows are first counted per distinct
score (map-side combined), and order-dependent metrics (ROC-AUC, average
precision, precision in the top share) read prefix sums over those distinct
scores from ``running_totals``.  Grouped forms take ``group_cols`` so one job
evaluates every model, fold or segment.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.exprs import forecast_metric_aggs, safe_div
from mercata.functions.ordering import exact_quantiles, ordered_positions, running_totals, top_k_per_group
from mercata.operators.sampling import quantile_bins


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Rows, positives and negatives per distinct score."""
    return (
        scored.where(F.col(score).isNotNull())
        .groupBy(F.col(score).cast("double").alias("_score"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col(label).cast("long")).alias("pos"),
        )
        .withColumn("neg", F.col("n") - F.col("pos"))
    )


def confusion_counts(scored: DataFrame, threshold: float, label: str = "label", score: str = "score") -> DataFrame:
    """tp, fp, tn, fn; a row is predicted positive when score >= threshold."""
    pred = F.col(score) >= F.lit(threshold)
    y = F.col(label) == 1
    return scored.agg(
        F.count_if(pred & y).alias("tp"),
        F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & ~y).alias("tn"),
        F.count_if(~pred & y).alias("fn"),
    )


def binary_metrics(
    scored: DataFrame,
    threshold: float = 0.5,
    top_fraction: float = 0.2,
    label: str = "label",
    score: str = "score",
) -> dict:
    """ROC-AUC (ties count half), average precision (step sum over distinct
    scores), Brier, precision and recall at the threshold (0 on a zero
    denominator), precision in the top ``max(1, floor(f n))`` rows and the
    confusion counts.

    The top-share precision counts a tied score group that straddles the cut
    by its positive share, the mean over every order of the tied rows.
    """
    counts = score_counts(scored, label, score)
    asc, totals = running_totals(counts, ["_score"], ["neg"])
    n_neg = totals["neg"]
    desc_in = counts.withColumn("_desc", -F.col("_score"))
    desc, dtot = running_totals(desc_in, ["_desc"], ["pos", "n"])
    n_pos = dtot["pos"]
    n = dtot["n"]
    k = max(1, math.floor(n * top_fraction)) if n else 0
    auc_row = asc.agg(F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("s")).first()
    roc_auc = (auc_row["s"] / (n_pos * n_neg)) if n_pos and n_neg else None
    top_take = F.greatest(F.least(F.col("n"), F.lit(k) - F.col("n_before")), F.lit(0))
    ap_row = desc.agg(
        F.sum(F.col("pos") * F.col("pos_through") / F.col("n_through")).alias("ap"),
        F.sum(top_take * F.col("pos") / F.col("n")).alias("top_pos"),
    ).first()
    average_precision = (ap_row["ap"] / n_pos) if n_pos else 0.0
    conf = confusion_counts(scored, threshold, label, score).first()
    brier = scored.agg(F.avg(F.pow(F.col(score) - F.col(label), 2))).first()[0]
    tp, fp, fn = conf["tp"], conf["fp"], conf["fn"]
    return {
        "roc_auc": roc_auc,
        "average_precision": average_precision,
        "brier": brier,
        "precision": tp / (tp + fp) if tp + fp else 0.0,
        "recall": tp / (tp + fn) if tp + fn else 0.0,
        "precision_at_20": (ap_row["top_pos"] / k) if k else 0.0,
        "tp": tp,
        "fp": fp,
        "tn": conf["tn"],
        "fn": fn,
    }


BINARY_METRICS_SCHEMA = (
    "roc_auc double, average_precision double, brier double, precision double, recall double, "
    "precision_at_20 double, tp bigint, fp bigint, tn bigint, fn bigint"
)


def binary_metrics_table(scored: DataFrame, threshold: float = 0.5, **kw) -> DataFrame:
    m = binary_metrics(scored, threshold, **kw)
    cols = [c.split()[0] for c in BINARY_METRICS_SCHEMA.split(", ")]
    return scored.sparkSession.createDataFrame([tuple(m[c] for c in cols)], BINARY_METRICS_SCHEMA)


def calibration_table(scored: DataFrame, bins: int = 10, label: str = "label", score: str = "score") -> DataFrame:
    """Mean score and mean label per score-quantile bin; edges merge when equal,
    bins are right-closed and empty bins are dropped; numbered 1.. ascending."""
    edges = [e for e in exact_quantiles(scored, score, [i / bins for i in range(bins + 1)]) if e is not None]
    binned = scored.where(F.col(score).isNotNull()).withColumn("_bin", quantile_bins(F.col(score), edges))
    per_bin = binned.groupBy("_bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(score)).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("mean_label"),
    )
    # At most ``bins`` rows remain, so numbering them in one task is bounded.
    return per_bin.select(
        F.dense_rank().over(Window.orderBy("_bin")).cast("int").alias("bin"), "rows", "mean_score", "mean_label"
    )


def lift_gain_table(
    scored: DataFrame, bins: int = 10, label: str = "label", score: str = "score", key: str = "id"
) -> DataFrame:
    """Decile lift and gain.  Rank r (1..n, score descending, ties by key hash)
    falls in bin max(1, ceil((r - 1) * B / (n - 1)))."""
    ranked, n = ordered_positions(scored.where(F.col(score).isNotNull()), -F.col(score), F.col(key), "_r")
    denom = max(n - 1, 1)
    bin_expr = F.greatest(F.lit(1), F.ceil((F.col("_r") - 1) * bins / F.lit(denom))).cast("int")
    per_bin = ranked.groupBy(bin_expr.alias("decile")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col(label).cast("long")).alias("positives")
    )
    total_pos = F.sum("positives").over(Window.partitionBy(F.lit(1)))
    cum = F.sum("positives").over(Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, 0))
    # At most ``bins`` rows: the windows below run in one small task.
    return (
        per_bin.withColumn("cumulative_positives", cum.cast("long"))
        .withColumn("_tp", total_pos)
        .withColumn("capture_rate", F.coalesce(safe_div(F.col("cumulative_positives"), F.col("_tp"), None), F.lit(0.0)))
        .withColumn("lift_vs_random", F.col("capture_rate") / (F.col("decile") / F.lit(float(bins))))
        .select("decile", "rows", "positives", "cumulative_positives", "capture_rate", "lift_vs_random")
    )


def threshold_sweep(
    scored: DataFrame,
    thresholds: Sequence[float],
    label: str = "label",
    score: str = "score",
) -> list[dict]:
    """targeted, tp, fp, precision and recall at every threshold.

    One pass buckets rows by how many thresholds they reach; the (at most
    len(thresholds) + 1) bucket counts then give every threshold's counts.
    """
    ts = sorted(thresholds)
    reached = F.lit(0)
    for t in ts:
        reached = reached + F.when(F.col(score) >= F.lit(t), 1).otherwise(0)
    buckets = {
        r["_b"]: (r["n"], r["pos"])
        for r in scored.where(F.col(score).isNotNull())
        .groupBy(reached.alias("_b"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos"))
        .collect()
    }
    n = sum(v[0] for v in buckets.values())
    positives = sum(v[1] for v in buckets.values())
    rows = []
    for i, t in enumerate(ts, start=1):
        targeted = sum(v[0] for b, v in buckets.items() if b >= i)
        tp = sum(v[1] for b, v in buckets.items() if b >= i)
        fp = targeted - tp
        rows.append(
            {
                "threshold": t,
                "targeted": targeted,
                "target_share": targeted / n if n else 0.0,
                "tp": tp,
                "fp": fp,
                "precision": tp / targeted if targeted else 0.0,
                "recall": tp / positives if positives else 0.0,
            }
        )
    return rows


def regression_metrics(scored: DataFrame, group_cols: Sequence[str] = (), y: str = "y_true", p: str = "y_pred", smape_scale: float = 200.0) -> DataFrame:
    """sMAPE (0/0 counts 0), MAE, RMSE and bias per group."""
    aggs = forecast_metric_aggs(y, p, smape_scale)
    if group_cols:
        return scored.groupBy(*group_cols).agg(*aggs, F.count(F.lit(1)).alias("n_points"))
    return scored.agg(*aggs, F.count(F.lit(1)).alias("n_points"))


def pricing_metrics(scored: DataFrame, price: str = "price", pred: str = "predicted_price") -> DataFrame:
    """RMSLE and MAE after flooring predictions at 0."""
    p = F.when(F.col(pred) < 0, F.lit(0.0)).otherwise(F.col(pred))
    return scored.agg(
        F.sqrt(F.avg(F.pow(F.log1p(p) - F.log1p(F.col(price)), 2))).alias("rmsle"),
        F.avg(F.abs(p - F.col(price))).alias("mae"),
    )


def ranking_by_group(
    scored: DataFrame,
    group: str,
    item: str,
    label: str,
    score: str,
    k: int = 5,
    distinct_items: bool = False,
) -> DataFrame:
    """Average precision ``ap`` and ``hit`` at k of every group with a positive.

    Rows rank by score descending, ties by item ascending.  A row hits when
    its item has any positive row in the group; AP = sum over the top-k hits
    of hits-so-far / rank, divided by min(distinct positive items, k).
    Repeated items count each time unless ``distinct_items``.
    """
    positives = (
        scored.groupBy(group, item)
        .agg(F.max(F.col(label)).alias("_item_pos"))
    )
    rows = scored.select(group, item, score)
    if distinct_items:
        rows = rows.groupBy(group, item).agg(F.max(score).alias(score))
    joined = rows.join(positives, [group, item])
    top = top_k_per_group(
        joined, [group], [F.col(score).desc(), F.col(item).asc()], F.lit(k),
        slice_by=[F.col(c) for c in joined.columns],
    )
    # At most k rows per group remain, so the running hit count is small.
    so_far = Window.partitionBy(group).orderBy("_rank").rowsBetween(Window.unboundedPreceding, 0)
    ranked = top.withColumn("_hit", (F.col("_item_pos") == 1).cast("int")).withColumn(
        "_hits_so_far", F.sum("_hit").over(so_far)
    )
    per_group = ranked.groupBy(group).agg(
        F.sum(F.when(F.col("_hit") == 1, F.col("_hits_so_far") / F.col("_rank")).otherwise(0.0)).alias("_ap_sum"),
        F.max("_hit").alias("_any_hit"),
    )
    n_true = positives.where(F.col("_item_pos") == 1).groupBy(group).agg(F.count(F.lit(1)).alias("_n_true"))
    return n_true.join(per_group, group, "left").select(
        group,
        (F.coalesce(F.col("_ap_sum"), F.lit(0.0)) / F.least(F.col("_n_true"), F.lit(k))).alias("ap"),
        F.coalesce(F.col("_any_hit"), F.lit(0)).alias("hit"),
    )


def ranking_metrics(
    scored: DataFrame, group: str, item: str, label: str, score: str, k: int = 5, distinct_items: bool = False
) -> DataFrame:
    """MAP@k and hit rate@k over groups with a positive, as ``ranking_by_group`` defines them."""
    return ranking_by_group(scored, group, item, label, score, k, distinct_items).agg(
        F.coalesce(F.avg("ap"), F.lit(0.0)).alias(f"map_at_{k}"),
        F.coalesce(F.avg(F.col("hit").cast("double")), F.lit(0.0)).alias(f"hit_rate_at_{k}"),
        F.count(F.lit(1)).alias("searches"),
    )
