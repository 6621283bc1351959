"""Weekly check whether customers have moved away from those the churn model was made for."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.operators.customers import SnapshotConfig, customer_features, default_snapshot
from mercata.operators.monitoring import deviation_from_earlier, psi_by_period, share_change
from mercata.operators.segments import SEGMENT_FEATURES
from mercata.plans.retention import cleaned_lines
from mercata.session import in_parallel
from mercata.sources.sinks import write_table

AT = "observation_end"
#: A value above its item's limit raises an alert; features share one limit.
LIMITS = {feature: 0.2 for feature in SEGMENT_FEATURES} | {"score": 2.0, "segment_mix": 0.1}


def retention_drift_monitor(spark: SparkSession, data_dir: str, every_days: int = 7) -> DataFrame:
    """Drift of customer features, churn scores and countries, week by week since the default snapshot.

    Features are judged by their population stability index, the mean score by
    its distance from all earlier weeks, and the mix by the largest change of a
    country's share.  A customer's score is r / (1 + r) for the inactivity ratio
    r, which needs no trained model.  The report is stored.
    """
    cleaned = write_table(cleaned_lines(spark, data_dir), "invoice_lines_clean")
    observed = SnapshotConfig(horizon_days=0)
    first, latest = default_snapshot(cleaned), default_snapshot(cleaned, observed)
    moments = [first + dt.timedelta(days=d) for d in range(0, (latest - first).days + 1, every_days)]
    columns = [AT, "primary_country", *SEGMENT_FEATURES]

    def store(moment: dt.datetime) -> DataFrame:
        return write_table(customer_features(cleaned, moment, observed).select(columns), "weekly_customers")

    weeks = reduce(DataFrame.unionByName, in_parallel(spark, [lambda m=m: store(m) for m in moments]))
    baseline, *later = [F.lit(m).cast("timestamp_ntz") for m in moments]
    inactive = F.col("inactivity_ratio")
    levels = weeks.groupBy(AT).agg(F.avg(inactive / (1 + inactive)).alias("level"))
    values = (
        psi_by_period(weeks, AT, baseline, SEGMENT_FEATURES)
        .unionByName(deviation_from_earlier(levels, AT, "level").withColumn("item", F.lit("score")))
        .unionByName(share_change(weeks, AT, baseline, F.array(*later), "primary_country").withColumn("item", F.lit("segment_mix")))
    )
    report = spark.createDataFrame(
        [(m, item, limit) for m in moments[1:] for item, limit in LIMITS.items()], f"{AT} timestamp_ntz, item string, threshold double"
    )
    alert = F.coalesce(F.col("value") > F.col("threshold"), F.lit(False)).alias("alert")
    return write_table(report.join(values, [AT, "item"], "left").select(AT, "item", "value", "threshold", alert), "retention_drift")
