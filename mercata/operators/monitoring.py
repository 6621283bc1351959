"""Monitoring: distribution drift (PSI, KS), mean shifts against a trailing
baseline, mix drift between periods, runs of consecutive misses, coverage of
requests by the training logs and KPI floors."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercata.functions.ordering import exact_quantiles, exact_quantiles_by_column, running_totals
from mercata.operators.sampling import quantile_bins


def kpi_floor(df: DataFrame, group: str, label: str, floor: float = 0.10) -> DataFrame:
    """Per group: contacted rows, conversions, conversion rate and whether it
    falls below the floor."""
    return (
        df.groupBy(group)
        .agg(F.count(F.lit(1)).alias("contacted"), F.sum(F.col(label).cast("long")).alias("conversions"))
        .withColumn("conversion", F.col("conversions") / F.col("contacted"))
        .withColumn("below_floor", F.col("conversion") < F.lit(floor))
    )


def psi_ks(
    baseline: DataFrame,
    current: DataFrame,
    feature: str,
    bins: int = 10,
    floor: float = 1e-6,
) -> tuple[float | None, float | None]:
    """Population stability index over baseline quantile bins and the
    Kolmogorov-Smirnov distance of the two empirical distributions.

    Bin edges are the baseline's interpolated deciles (equal edges merge;
    bins right-closed, outer bins open).  Shares are floored at ``floor``.
    KS comes from prefix counts over the distinct values of both samples.
    """
    edges = [e for e in exact_quantiles(baseline, feature, [i / bins for i in range(bins + 1)]) if e is not None]
    if not edges:
        return None, None
    v = F.col(feature).cast("double")

    def shares(df: DataFrame) -> dict:
        rows = (
            df.where(v.isNotNull() & ~F.isnan(v))
            .groupBy(quantile_bins(v, edges).alias("b"))
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        total = sum(r["n"] for r in rows)
        return {r["b"]: r["n"] / total for r in rows} if total else {}

    t, h = shares(baseline), shares(current)
    n_bins = len(sorted(set(edges))) - 1 or 1
    psi = 0.0
    for b in range(1, n_bins + 1):
        tb = max(t.get(b, 0.0), floor)
        hb = max(h.get(b, 0.0), floor)
        psi += (hb - tb) * math.log(hb / tb)

    both = (
        baseline.select(v.alias("_v"), F.lit(1).alias("_a"), F.lit(0).alias("_b"))
        .unionByName(current.select(v.alias("_v"), F.lit(0).alias("_a"), F.lit(1).alias("_b")))
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy("_v")
        .agg(F.sum("_a").cast("long").alias("_a"), F.sum("_b").cast("long").alias("_b"))
    )
    g, totals = running_totals(both, ["_v"], ["_a", "_b"])
    na, nb = totals["_a"], totals["_b"]
    if not na or not nb:
        return psi, None
    ks = g.agg(F.max(F.abs(F.col("_a_through") / F.lit(float(na)) - F.col("_b_through") / F.lit(float(nb))))).first()[0]
    return psi, ks


def psi_by_period(
    rows: DataFrame,
    period: str,
    baseline: Column,
    features: Sequence[str],
    bins: int = 10,
    floor: float = 1e-6,
    slack: float = 1e-9,
) -> DataFrame:
    """Population stability index of each feature (``item``, ``value``) in every period against the ``baseline`` period.

    Bins are those of ``psi_ks``, but values within ``slack`` of an edge count
    as equal to it.  All features and periods are counted in one aggregate.  A
    period without values has no row.
    """
    base = rows.where(F.col(period) == baseline)
    quantiles = exact_quantiles_by_column(base, features, [i / bins for i in range(bins + 1)])

    def numbered(feature: str) -> Column:
        edges = []
        for edge in sorted(e for e in quantiles.get(feature, []) if e is not None):
            if not edges or edge - edges[-1] > slack:
                edges.append(edge)
        value = F.col(feature).cast("double")
        number = F.when(value.isNotNull() & ~F.isnan(value), quantile_bins(value - slack, edges))
        return F.struct(F.lit(feature).alias("item"), number.alias("bin"))

    counts = (
        rows.select(period, F.inline(F.array(*[numbered(f) for f in features])))
        .where("bin is not null")
        .groupBy(period, "item", "bin")
        .agg(F.count("*").alias("n"))
    )
    # At most one entry per bin in each map.
    shares = counts.groupBy(period, "item").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("_n"), F.sum("n").alias("_of")
    )
    before = shares.where(F.col(period) == baseline).select("item", F.col("_n").alias("_n0"), F.col("_of").alias("_of0"))

    def term(total: Column, number: Column) -> Column:
        now, then = (
            F.greatest(F.coalesce(F.try_element_at(F.col(n), number) / F.col(of), F.lit(0.0)), F.lit(floor))
            for n, of in (("_n", "_of"), ("_n0", "_of0"))
        )
        return total + (now - then) * F.log(now / then)

    psi = F.aggregate(F.sequence(F.lit(1), F.lit(bins)), F.lit(0.0), term)
    return shares.join(F.broadcast(before), "item").select(period, "item", psi.alias("value"))


def share_change(rows: DataFrame, period: str, baseline: Column, periods: Column, category: str) -> DataFrame:
    """Largest absolute change (``value``) of any category's share of rows since the ``baseline`` period.

    ``periods`` is an array of the periods to report; a category that a period lacks has share 0 there.
    """
    counts = rows.groupBy(period, category).agg(F.count("*").alias("_n"))
    totals = counts.groupBy(period).agg(F.sum("_n").alias("_of"))
    shares = counts.join(totals, period).select(period, category, (F.col("_n") / F.col("_of")).alias("_share"))
    first = shares.where(F.col(period) == baseline)
    change = shares.where(F.array_contains(periods, F.col(period))).unionByName(
        first.select(F.explode(periods).alias(period), category, (-F.col("_share")).alias("_share"))
    )
    return change.groupBy(period, category).agg(F.abs(F.sum("_share")).alias("_by")).groupBy(period).agg(F.max("_by").alias("value"))


def deviation_from_earlier(levels: DataFrame, period: str, level: str) -> DataFrame:
    """Distance (``value``) of each period's level from the mean of all earlier ones, in their sample standard deviations.

    ``levels`` has one row per period.  The value is null with fewer than two earlier periods or without deviation.
    """
    earlier = Window.orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    spread = F.when(F.count(level).over(earlier) >= 2, F.stddev_samp(level).over(earlier))
    return levels.select(period, F.try_divide(F.abs(F.col(level) - F.avg(level).over(earlier)), spread).alias("value"))


def mean_shift(
    series: DataFrame,
    group: str,
    time_col: str,
    value: str,
    trailing_days: int = 30,
    sigmas: float = 2.0,
) -> DataFrame:
    """Daily mean per group against the mean and sample std of the previous
    ``trailing_days`` calendar days' means (null with fewer than 2 days)."""
    daily = series.groupBy(group, F.to_date(time_col).alias("day")).agg(F.avg(value).alias("day_mean"))
    day_num = F.unix_date(F.col("day"))
    w = Window.partitionBy(group).orderBy(day_num).rangeBetween(-trailing_days, -1)
    n = F.count("day_mean").over(w)
    base_mean = F.when(n >= 2, F.avg("day_mean").over(w))
    base_std = F.when(n >= 2, F.stddev_samp("day_mean").over(w))
    return (
        daily.withColumn("baseline_mean", base_mean)
        .withColumn("baseline_std", base_std)
        .withColumn(
            "shift_alert",
            F.coalesce(F.abs(F.col("day_mean") - F.col("baseline_mean")) > F.lit(sigmas) * F.col("baseline_std"), F.lit(False)),
        )
    )


def miss_streaks(
    points: DataFrame,
    group_cols: Sequence[str],
    time_col: str,
    miss_col: str,
    step_col: str,
    min_length: int = 3,
) -> DataFrame:
    """Maximal runs of consecutive misses (adjacent steps) within each group,
    kept when at least ``min_length`` long.  Gaps-and-islands: the run id is
    step minus the rank of the miss within the group."""
    misses = points.where(F.col(miss_col))
    w = Window.partitionBy(*group_cols).orderBy(step_col)
    islands = misses.withColumn("_run", F.col(step_col) - F.row_number().over(w))
    return (
        islands.groupBy(*group_cols, "_run")
        .agg(
            F.min(time_col).alias("streak_start"),
            F.max(time_col).alias("streak_end"),
            F.count(F.lit(1)).cast("int").alias("length"),
        )
        .where(F.col("length") >= min_length)
        .drop("_run")
    )
