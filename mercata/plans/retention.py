"""Retention jobs over raw invoice lines: ingest, profile, snapshot features,
lifetime value and segments.

Every job takes ``(spark, data_dir)``, reads the raw tables below
``data_dir`` and returns a DataFrame.  Jobs whose result is a stored table
write it below the session's checkpoint folder and return the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercata.operators.cleaning import TRANSACTION_COLUMNS, clean_transactions
from mercata.operators.customers import (
    SnapshotConfig,
    customer_features,
    default_snapshot,
    leakage_audit,
    lifetime_value,
)
from mercata.operators.leaderboard import normalized_weighted_rank
from mercata.operators.profiling import data_dictionary
from mercata.operators.sampling import three_way_split
from mercata.operators.segments import gmm_labels, kmeans_labels, kmeans_sweep, segmentation_quality, standardized
from mercata.session import in_parallel
from mercata.sources.sinks import KeyedTable, write_table
from mercata.sources.tables import read_table


def load_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines", required=TRANSACTION_COLUMNS)


def cleaned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_transactions(load_invoice_lines(spark, data_dir))


def invoice_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and flag invoice lines, then store the cleaned table."""
    return write_table(cleaned_lines(spark, data_dir), "invoice_lines_clean")


def invoice_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw invoice lines."""
    return data_dictionary(read_table(spark, data_dir, "invoice_lines"))


def snapshot_features(
    spark: SparkSession,
    data_dir: str,
    snapshot: dt.datetime | None = None,
    config: SnapshotConfig = SnapshotConfig(),
) -> DataFrame:
    """Snapshot features as a lazy plan (no write)."""
    cleaned = cleaned_lines(spark, data_dir)
    s = snapshot or default_snapshot(cleaned, config)
    return customer_features(cleaned, s, config)


def customer_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features and churn label at the default snapshot, stored as a
    table keyed by customer and observation end."""
    return write_table(snapshot_features(spark, data_dir), "customer_features")


def snapshot_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts on each side of the default snapshot."""
    cleaned = cleaned_lines(spark, data_dir)
    return leakage_audit(cleaned, default_snapshot(cleaned))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement, risk, LTV proxy and its percentile per snapshot customer."""
    features = write_table(snapshot_features(spark, data_dir), "customer_features")
    return lifetime_value(features).select(
        "CustomerID", "engagement_score", "risk_score", "ltv_proxy", "ltv_percentile"
    )


def customer_features_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two snapshots (default - 30 days, then default) into a feature
    table keyed by (CustomerID, observation_end); merging the newer snapshot a
    second time changes nothing."""
    cleaned = cleaned_lines(spark, data_dir)
    s2 = default_snapshot(cleaned)
    s1 = s2 - dt.timedelta(days=30)
    first = customer_features(cleaned, s1)
    table = KeyedTable(spark, "customer_feature_store", ["CustomerID", "observation_end"], first.schema)
    table.merge(first)
    second = customer_features(cleaned, s2)
    table.merge(second)
    return table.merge(second)


SEGMENT_KEY = "CustomerID"


def stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(snapshot_features(spark, data_dir), "customer_features")


def kmeans_customer_segments(spark: SparkSession, data_dir: str, k: int = 4, restarts: int = 25) -> DataFrame:
    """k-means segments on the ten standardized behaviour features (best of
    seeded restarts by within-segment sum of squares)."""
    points = standardized(stored_features(spark, data_dir))
    labelled, _ = kmeans_labels(points, k, restarts)
    return labelled.select(SEGMENT_KEY, "segment_id")


def gmm_customer_segments(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Hard labels from a full-covariance Gaussian mixture."""
    points = standardized(stored_features(spark, data_dir))
    return gmm_labels(points, k).select(SEGMENT_KEY, "segment_id")


def segmentation_sweep(spark: SparkSession, data_dir: str, k_min: int = 2, k_max: int = 7, restarts: int = 25) -> DataFrame:
    """k-means and Gaussian mixtures for every k, scored by silhouette,
    Calinski-Harabasz and Davies-Bouldin and ranked by .60 N(silhouette) +
    .25 N(CH) + .15 N(DB, lower is better)."""
    points = standardized(stored_features(spark, data_dir)).persist()
    ks = range(k_min, k_max + 1)
    clustered = kmeans_sweep(points, ks, restarts)

    def score(family: str, k: int) -> tuple:
        labelled = clustered[k][0] if family == "kmeans" else gmm_labels(points, k)
        q = segmentation_quality(labelled, SEGMENT_KEY, "segment_id", squared=True)
        return (family, k, q["n_segments"], q["silhouette"], q["calinski_harabasz"], q["davies_bouldin"], q["db_score"])

    families = ("kmeans", "gaussian_mixture")
    rows = in_parallel(spark, [lambda family=family, k=k: score(family, k) for k in ks for family in families])
    board = spark.createDataFrame(
        rows,
        "model_name string, k int, n_segments int, silhouette double, calinski_harabasz double, "
        "davies_bouldin double, db_score double",
    )
    return normalized_weighted_rank(
        board, {"silhouette": (0.60, True), "calinski_harabasz": (0.25, True), "davies_bouldin": (0.15, False)}
    )


def customer_three_way_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """60/20/20 train/valid/test split keeping each churn class's share."""
    features = stored_features(spark, data_dir)
    return three_way_split(features, "churn", 0.2, 0.25, seed, [SEGMENT_KEY]).select(SEGMENT_KEY, "churn", "split")


def observed_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features at the latest purchase, when churn is not known yet."""
    cleaned = cleaned_lines(spark, data_dir)
    return write_table(customer_features(cleaned, default_snapshot(cleaned, SnapshotConfig(horizon_days=0))), "customer_features")
