"""Model jobs against their acceptance rules on held-out rows, with the
baselines recomputed in pandas from the raw tables (sf0.01; sf0.1 where the
sf0.01 holdout is too small to resolve the margin)."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd

from table_helpers import data_dir
from mercata.plans import demand, forecasting, retention

FOLDER = "sf0.01"


def raw(table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(FOLDER), f"{table}.parquet"))


def roc_auc(labels, scores) -> float:
    """Mann-Whitney AUC with ties counting half."""
    labels = np.asarray(labels).astype(int)
    ranks = pd.Series(np.asarray(scores, dtype=float)).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def average_precision(labels, scores) -> float:
    df = pd.DataFrame({"y": np.asarray(labels).astype(int), "s": np.asarray(scores, dtype=float)})
    per = df.groupby("s")["y"].agg(["sum", "size"]).sort_index(ascending=False)
    tp, seen = per["sum"].cumsum(), per["size"].cumsum()
    recall_gain = per["sum"] / df["y"].sum()
    return float((recall_gain * tp / seen).sum())


def _map_at_5(df: pd.DataFrame, score: str) -> float:
    aps = []
    for _, g in df.groupby("search_key"):
        positive_items = set(g.loc[g["label"] == 1, "hotel_cluster"])
        if not positive_items:
            continue
        top = g.sort_values([score, "hotel_cluster"], ascending=[False, True]).head(5)
        hits, total = 0, 0.0
        for rank, item in enumerate(top["hotel_cluster"], start=1):
            if item in positive_items:
                hits += 1
                total += hits / rank
        aps.append(total / min(len(positive_items), 5))
    return float(np.mean(aps)) if aps else 0.0


def test_store_model_beats_weekday_mean(spark):
    got = forecasting.store_demand_model(spark, data_dir(FOLDER)).toPandas()
    sales = raw("store_sales")
    sales["Sales"] = sales["Sales"].clip(lower=0)
    cutoff = sales["Date"].max() - dt.timedelta(days=42)
    train = sales[sales["Date"] <= cutoff]
    table = train.dropna(subset=["Sales"]).groupby(["Store", "DayOfWeek"])["Sales"].mean()
    days = sales.drop_duplicates(["Store", "Date"]).set_index(["Store", "Date"])["DayOfWeek"]
    rows = got[got["Sales"] > 0].copy()
    assert (got["prediction"] >= 0).all()
    assert (pd.to_datetime(got["Date"]) > pd.Timestamp(cutoff)).all()
    keys = list(zip(rows["Store"], days.reindex(list(zip(rows["Store"], rows["Date"]))).to_numpy()))
    rows["weekday_mean"] = [table.get(k, np.nan) for k in keys]
    rows["weekday_mean"] = rows["weekday_mean"].fillna(train["Sales"].mean())

    def smape(pred):
        y = rows["Sales"]
        return np.mean(np.where(y.abs() + pred.abs() == 0, 0.0, 2 * (y - pred).abs() / (y.abs() + pred.abs())))

    assert smape(rows["prediction"]) <= smape(rows["weekday_mean"]) + 1e-12


SEGMENT_FEATURES = [
    "recency_days", "frequency_orders", "monetary_value", "avg_order_value", "active_months",
    "avg_days_between_orders", "order_quantity_total", "distinct_products", "return_rate", "inactivity_ratio",
]


def _lloyd(x: np.ndarray, k: int, rng: np.random.Generator, iters: int = 300) -> float:
    """Within-cluster sum of squares of Lloyd's algorithm from a k-means++ start."""
    centers = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d2 = np.min(((x[:, None, :] - np.array(centers)[None]) ** 2).sum(-1), axis=1)
        centers.append(x[rng.choice(len(x), p=d2 / d2.sum())])
    c = np.array(centers)
    for _ in range(iters):
        labels = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[labels == j].mean(0) if np.any(labels == j) else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return float(((x - c[labels]) ** 2).sum())


def test_kmeans_segments_are_a_fixed_point_near_best_restart(spark):
    got = retention.kmeans_customer_segments(spark, data_dir(FOLDER)).toPandas()
    feats = retention.customer_snapshot_features(spark, data_dir(FOLDER)).toPandas().set_index("CustomerID")
    x = feats[SEGMENT_FEATURES].astype(float)
    x = x.fillna(x.median())
    std = x.std(ddof=0).replace(0, 1.0)
    x = ((x - x.mean()) / std).loc[got["CustomerID"]].to_numpy()
    labels = got["segment_id"].to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    means = np.array([x[labels == j].mean(0) for j in range(4)])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(1) * (1 + 1e-6) + 1e-12)
    wss = float(own.sum())
    rng = np.random.default_rng(0)
    best = min(_lloyd(x, 4, rng) for _ in range(25))
    assert wss <= 1.05 * best


def test_recursive_forecast_covers_next_24_hours(spark):
    out = forecasting.demand_recursive_forecast(spark, data_dir(FOLDER)).toPandas()
    series = demand.meter_hourly_series(spark, data_dir(FOLDER)).toPandas()
    last = series.groupby("meter_id")["ts"].max()
    assert set(out["meter_id"]) == set(last.index)
    for meter, g in out.groupby("meter_id"):
        g = g.sort_values("horizon_step")
        assert list(g["horizon_step"]) == list(range(1, 25))
        expected = [last[meter] + pd.Timedelta(hours=h) for h in range(1, 25)]
        assert list(pd.to_datetime(g["ts"])) == expected
        assert g["y_pred"].notna().all()
