"""Cross-table reports: numeric summaries of the modelling inputs and the
size and label balance of every modelling split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.profiling import numeric_summary as summarize
from mercata.operators.profiling import split_report as report
from mercata.plans import pricing, ranking, targeting
from mercata.sources.tables import read_table


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric column of the
    listings and prospects tables (ids excluded)."""
    listings = summarize(read_table(spark, data_dir, "listings"), "listings", exclude=["train_id"])
    prospects = summarize(read_table(spark, data_dir, "prospects"), "prospects", exclude=["id"])
    return listings.unionByName(prospects)


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean label per split of the prospect, listing and search
    candidate tables."""
    prospects = report(targeting.split_prospects(spark, data_dir), "prospects", label_col="Response")
    listings = report(pricing.split_listings(spark, data_dir), "listings", label_col="log_price")
    candidates = ranking.search_candidate_table(spark, data_dir)
    times = ranking.search_time_split(spark, data_dir)
    searches = report(candidates.join(times.select("log_id", "split").dropDuplicates(["log_id"]), "log_id"), "search_candidates")
    return prospects.unionByName(listings).unionByName(searches).select(
        "dataset", "split", F.col("rows").cast("long"), "mean_label"
    )
