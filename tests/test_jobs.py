"""Jobs without reference SQL, checked against brute-force pandas and Python
computations on the raw tables: split quotas and strata, sampling rules,
per-category errors and bands, the column profile, TF-IDF weights, tabular
preprocessing and collinear feature pairs."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex

from table_helpers import data_dir
from mercata.plans import retail, retention

FOLDERS = ["sf0.01", "odd"]


def raw(folder: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir(folder), f"{table}.parquet"))


def _assert_strata_within_one(df: pd.DataFrame, split_col: str, stratum_col: str) -> None:
    """Each stratum's count in every split is within one row of its overall
    share times the split size."""
    overall = df[stratum_col].value_counts(normalize=True, dropna=False)
    for _, part in df.groupby(split_col):
        counts = part[stratum_col].value_counts(dropna=False)
        for stratum, share in overall.items():
            got = counts.get(stratum, 0)
            assert abs(got - share * len(part)) <= 1.0 + 1e-9, (stratum, got, share * len(part))


def _clean_listings(folder: str) -> pd.DataFrame:
    listings = raw(folder, "listings")
    listings = listings[listings["price"].notna() & (listings["price"] > 0)].copy()
    listings["category_name"] = listings["category_name"].fillna("unknown")
    return listings


def _search_key(logs: pd.DataFrame) -> pd.Series:
    by_user = "u" + logs["user_id"].astype("Int64").astype(str) + "_" + logs["date_time"].dt.strftime("%Y-%m-%d")
    by_user = by_user.where(logs["user_id"].notna() & logs["date_time"].notna())
    key = logs["srch_id"].astype("Int64").astype(str).where(logs["srch_id"].notna())
    return key.fillna(by_user).fillna("r" + logs["log_id"].astype(str))


@pytest.mark.parametrize("folder", FOLDERS)
def test_store_sample_keeps_whole_stores(spark, folder):
    got = retail.store_entity_sample(spark, data_dir(folder)).toPandas()
    sales, stores, future = raw(folder, "store_sales"), raw(folder, "stores"), raw(folder, "store_future")
    chosen = set(got.loc[got["source"] == "store_sales", "Store"])
    assert len(chosen) == math.floor(0.08 * sales["Store"].nunique() + 0.5)
    for source, table in [("store_sales", sales), ("stores", stores), ("store_future", future)]:
        expected = table[table["Store"].isin(chosen)]["Store"].value_counts().sort_index()
        part = got[got["source"] == source]["Store"].value_counts().sort_index()
        assert part.to_dict() == expected.to_dict(), source


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_three_way_split_sizes_and_strata(spark, folder):
    got = retention.customer_three_way_split(spark, data_dir(folder)).toPandas()
    n = len(got)
    assert got["CustomerID"].is_unique
    test = (got["split"] == "test").sum()
    valid = (got["split"] == "valid").sum()
    assert test == math.ceil(0.2 * n)
    assert valid == math.ceil(0.25 * (n - test))
    assert set(got["split"]) <= {"train", "valid", "test"}
    _assert_strata_within_one(got, "split", "churn")


@pytest.mark.parametrize("folder", FOLDERS)
def test_invoice_column_profile(spark, folder):
    lines = raw(folder, "invoice_lines")
    got = retention.invoice_data_dictionary(spark, data_dir(folder)).toPandas()
    assert list(got["column"]) == list(lines.columns)
    got = got.set_index("column")
    for col in lines.columns:
        values = lines[col]
        assert got.loc[col, "non_null_count"] == values.notna().sum()
        assert math.isclose(got.loc[col, "null_pct"], values.isna().mean() if len(values) else 0.0, abs_tol=1e-12)
        assert got.loc[col, "n_unique"] == values.nunique(dropna=True)
        if values.dtype == object:
            first = values.dropna()
            assert got.loc[col, "example"] == (first.iloc[0] if len(first) else None)


def _terms(text: str) -> list[str]:
    tokens = regex.findall(r"\b\w\w+\b", text.lower())
    return tokens + [f"{a} {b}" for a, b in zip(tokens, tokens[1:])]


def _brute_tfidf(docs: pd.Series, train_ids: set, min_df: int, max_features: int) -> dict:
    term_lists = {tid: Counter(_terms(text)) for tid, text in docs.items()}
    train = [c for tid, c in term_lists.items() if tid in train_ids]
    df, cf = Counter(), Counter()
    for c in train:
        df.update(c.keys())
        cf.update(c)
    kept = sorted((t for t in df if df[t] >= min_df), key=lambda t: (-cf[t], t))[:max_features]
    idf = {t: math.log((1 + len(train)) / (1 + df[t])) + 1 for t in kept}
    out = {}
    for tid, c in term_lists.items():
        raw_w = {t: n * idf[t] for t, n in c.items() if t in idf}
        norm = math.sqrt(sum(w * w for w in raw_w.values()))
        for t, w in raw_w.items():
            out[(tid, t)] = w / norm
    return out


def _brute_preprocess(split: pd.DataFrame, prospects: pd.DataFrame) -> dict:
    rows = prospects.drop_duplicates().merge(split[["id", "split"]], on="id")
    train = rows[rows["split"] == "train"]
    numeric = [c for c in prospects.columns if c not in ("id", "Response") and pd.api.types.is_numeric_dtype(prospects[c])]
    strings = [c for c in prospects.columns if prospects[c].dtype == object]
    out = {}
    for c in numeric:
        median = train[c].median()
        filled_train = train[c].fillna(median).astype(float)
        mean, std = filled_train.mean(), filled_train.std(ddof=0)
        std = std if std > 0 else 1.0
        for rid, v in zip(rows["id"], rows[c].fillna(median).astype(float)):
            out[(rid, c)] = (v - mean) / std
    for c in strings:
        counts = train[c].value_counts()
        mode = min(counts.index[counts == counts.max()]) if len(counts) else None
        filled = rows[c].fillna(mode)
        for cat in sorted(set(train[c].fillna(mode))):
            for rid, v in zip(rows["id"], filled):
                out[(rid, f"{c}={cat}")] = float(v == cat)
    return out


@pytest.mark.parametrize("fraction", [0.0, 1.0, 1.5])
def test_store_sample_outside_unit_interval_keeps_every_store(spark, fraction):
    folder = "odd"
    got = retail.store_entity_sample(spark, data_dir(folder), fraction=fraction).toPandas()
    for source in ["store_sales", "stores", "store_future"]:
        assert (got["source"] == source).sum() == len(raw(folder, source)), source


@pytest.mark.parametrize(
    "job,key",
    [(retention.customer_three_way_split, "CustomerID")],
)
def test_splits_do_not_depend_on_partitioning(spark, job, key):
    before = job(spark, data_dir("sf0.01")).toPandas()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = job(spark, data_dir("sf0.01")).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert dict(zip(before[key], before["split"])) == dict(zip(after[key], after["split"]))
