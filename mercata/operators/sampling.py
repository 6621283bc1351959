"""Sampling and splits.

Rows are ordered by a seeded hash of their content or key, never by a random
number stream, so a split is repeatable for a seed and does not depend on how
the input is partitioned.  Stratified splits allocate exact per-class counts
by the largest-remainder rule and number rows within each class with
``positions_within_groups``, which never puts a whole class on one task.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.functions.exprs import epoch_micros, stable_hash
from mercata.functions.ordering import exact_quantiles, positions_within_groups, top_k_per_group


def distinct_rows(df: DataFrame, label: str | None = None) -> DataFrame:
    """Drop exact repeated rows; optionally cast the label to integer."""
    out = df.distinct()
    if label:
        out = out.withColumn(label, F.col(label).cast("int"))
    return out


def row_hash(df: DataFrame, seed: int, key: Sequence[str] | None = None) -> Column:
    return stable_hash(seed, *(key or df.columns))


def largest_remainder(counts: dict, fraction: float, total: int | None = None) -> dict:
    """Integer shares of ``fraction * count`` per class summing to ``total``
    (default ``ceil(fraction * n)``); every share is within one of its quota."""
    n = sum(counts.values())
    total = math.ceil(fraction * n - 1e-9) if total is None else total
    quotas = {c: fraction * k for c, k in counts.items()}
    base = {c: min(counts[c], math.floor(q + 1e-9)) for c, q in quotas.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(quotas[c] - base[c]), str(c)))
    for c in order:
        if left <= 0:
            break
        if base[c] < counts[c]:
            base[c] += 1
            left -= 1
    return base


def rounded_shares(counts: dict, totals: Sequence[int]) -> list[dict]:
    """Whole numbers per split and class that add up to ``totals`` and ``counts``.

    Each is its expected value, class count times share of the split, rounded
    up or down.  Classes are settled one by one; what earlier ones have taken
    of each split is all that matters for the later ones.
    """
    n = max(sum(counts.values()), 1)
    reached: dict[tuple[int, ...], list[tuple[int, ...]]] = {(0,) * len(totals): []}
    for c in sorted(counts, key=str):
        exact = [counts[c] * t / n for t in totals]
        choices = [
            cells
            for cells in itertools.product(*[sorted({math.floor(e + 1e-9), math.ceil(e - 1e-9)}) for e in exact])
            if sum(cells) == counts[c]
        ]
        reached = {
            tuple(a + b for a, b in zip(taken, cells)): [*path, cells]
            for taken, path in reached.items()
            for cells in choices
        }
    path = reached[tuple(totals)]
    return [dict(zip(sorted(counts, key=str), column)) for column in zip(*path)] or [{} for _ in totals]


def _class_counts(df: DataFrame, label: str) -> dict:
    # One row per class: bounded by the label's domain.
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def _quota_column(label: str, quotas: dict) -> Column:
    expr = F.lit(0)
    for c, q in quotas.items():
        cond = F.col(label).isNull() if c is None else (F.col(label) == F.lit(c))
        expr = F.when(cond, F.lit(q)).otherwise(expr)
    return expr


def stratified_split(
    df: DataFrame,
    label: str,
    holdout_fraction: float = 0.2,
    seed: int = 42,
    key: Sequence[str] | None = None,
    names: tuple[str, str] = ("train", "holdout"),
) -> DataFrame:
    """Add ``split``: ``ceil(f * n)`` holdout rows, each class within one row of
    its share."""
    counts = _class_counts(df, label)
    quotas = largest_remainder(counts, holdout_fraction)
    ranked = positions_within_groups(df, [label], row_hash(df, seed, key), name="_pos")
    return ranked.withColumn(
        "split", F.when(F.col("_pos") <= _quota_column(label, quotas), names[1]).otherwise(names[0])
    ).drop("_pos", "_pos_of")


def three_way_split(
    df: DataFrame,
    label: str,
    test_fraction: float = 0.2,
    valid_fraction: float = 0.25,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """``test`` holds ceil(.2 n), ``valid`` ceil(.25 of the rest), ``train`` the
    rest; every class keeps its share within one row in each split."""
    counts = _class_counts(df, label)
    n = sum(counts.values())
    n_test = math.ceil(test_fraction * n - 1e-9)
    n_valid = math.ceil(valid_fraction * (n - n_test) - 1e-9)
    test, valid, _ = rounded_shares(counts, [n_test, n_valid, n - n_test - n_valid])
    ranked = positions_within_groups(df, [label], row_hash(df, seed, key), name="_pos")
    t_q = _quota_column(label, test)
    v_q = _quota_column(label, {c: test[c] + valid[c] for c in counts})
    return ranked.withColumn(
        "split",
        F.when(F.col("_pos") <= t_q, "test").when(F.col("_pos") <= v_q, "valid").otherwise("train"),
    ).drop("_pos", "_pos_of")


def quantile_bins(value: Column, edges: Sequence[float]) -> Column:
    """Right-closed bins between merged quantile edges, numbered from 1; the
    lowest bin includes its lower edge."""
    inner = sorted(set(edges))[1:-1]
    expr = F.lit(1)
    for e in inner:
        expr = expr + F.when(value > F.lit(e), 1).otherwise(0)
    return expr.cast("int")


def decile_edges(df: DataFrame, value: str, bins: int = 10) -> list[float]:
    return [e for e in exact_quantiles(df, value, [i / bins for i in range(bins + 1)]) if e is not None]


def quantile_split(
    df: DataFrame,
    value: str,
    holdout_fraction: float = 0.2,
    bins: int = 10,
    seed: int = 42,
    key: Sequence[str] | None = None,
) -> DataFrame:
    """Stratify on quantile bins of ``value`` (``price_bin``) and split."""
    edges = decile_edges(df, value, bins)
    binned = df.withColumn("price_bin", quantile_bins(F.col(value), edges))
    return stratified_split(binned, "price_bin", holdout_fraction, seed, key)


def time_split(df: DataFrame, date_col: str, holdout_days: int = 42) -> DataFrame:
    """Train up to (latest date - holdout_days), holdout after."""
    latest = df.agg(F.max(date_col)).first()[0]
    cutoff = latest - dt.timedelta(days=holdout_days)
    return df.withColumn("split", F.when(F.col(date_col) <= F.lit(cutoff), "train").otherwise("holdout"))


def time_quantile_cutoff(df: DataFrame, time_col: str, fraction: float = 0.8) -> dt.datetime | None:
    """Linear-interpolated quantile of a timestamp column, via epoch microseconds.

    Times are whole microseconds, so ``t < q`` holds exactly when
    ``t < ceil(q)``: the cutoff is rounded up, never to the nearest."""
    (q,) = exact_quantiles(df, epoch_micros(F.col(time_col)), [fraction])
    if q is None:
        return None
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=math.ceil(q))


def time_quantile_split(df: DataFrame, time_col: str, holdout_fraction: float = 0.2) -> DataFrame:
    """Train before the interpolated (1 - f) quantile of time, holdout at or
    after it; rows without a time are left out."""
    return split_at_time(df, time_col, time_quantile_cutoff(df, time_col, 1 - holdout_fraction))


def split_at_time(df: DataFrame, time_col: str, cutoff: dt.datetime | None) -> DataFrame:
    """Rows before ``cutoff`` train, at or after it holdout; rows without a
    time (or every row, without a cutoff) are left out."""
    t = F.col(time_col)
    if cutoff is None:
        return df.where(F.lit(False)).withColumn("split", F.lit("train"))
    return df.where(t.isNotNull()).withColumn(
        "split", F.when(t < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("holdout")
    )


def group_split(df: DataFrame, group_col: str, holdout_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out ``floor(groups * f)`` whole groups chosen by hash."""
    groups = df.select(group_col).distinct()
    n = groups.count()
    k = math.floor(n * holdout_fraction)
    ranked = positions_within_groups(groups.withColumn("_all", F.lit(1)), ["_all"], stable_hash(seed, group_col), "_p")
    chosen = ranked.where(F.col("_p") <= k).select(group_col)
    return df.join(chosen.withColumn("_held", F.lit(True)), group_col, "left").withColumn(
        "split", F.when(F.col("_held"), "holdout").otherwise("train")
    ).drop("_held")


def sample_fraction(df: DataFrame, fraction: float, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Exactly ``round(f * n)`` rows without replacement when 0 < f < 1."""
    if not 0 < fraction < 1:
        return df
    n = df.count()
    k = int(round(fraction * n))
    ranked = positions_within_groups(df.withColumn("_all", F.lit(1)), ["_all"], row_hash(df, seed, key), "_p")
    return ranked.where(F.col("_p") <= k).drop("_all", "_p", "_p_of")


def sample_entities(
    tables: dict[str, DataFrame],
    key: str,
    fraction: float,
    seed: int = 42,
    base: str | None = None,
) -> dict[str, DataFrame]:
    """Choose ``round(f * distinct keys of the base table)`` keys by hash and keep
    all their rows in every table; outside 0 < f < 1 everything is kept."""
    if not 0 < fraction < 1:
        return dict(tables)
    base_df = tables[base or next(iter(tables))]
    keys = base_df.select(key).where(F.col(key).isNotNull()).distinct()
    chosen = sample_fraction(keys, fraction, seed, [key])
    return {name: df.join(chosen, key, "left_semi") for name, df in tables.items()}


def negative_sampling(
    df: DataFrame,
    group: str,
    label: str,
    ratio: int = 5,
    no_positive_keep: int = 3,
    seed: int = 42,
    key: str | None = None,
) -> DataFrame:
    """Per group keep all positives and ``min(neg, max(1, ratio * pos))``
    negatives, or ``min(neg, no_positive_keep)`` negatives when there is no
    positive.  Negatives are the ones with the smallest seeded hashes.

    Positives are counted per group by an aggregate joined back (a hot group
    is a skewed join that adaptive execution splits), and negatives are
    chosen by the sliced top-k, so no group is ranked by a single task."""
    h = stable_hash(seed, key or group, F.col(group))
    tiebreak = F.col(key) if key else F.lit(0)
    positives = df.groupBy(group).agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("_pos"))
    keep = F.when(F.col("_pos") > 0, F.greatest(F.lit(1), F.lit(ratio) * F.col("_pos"))).otherwise(
        F.lit(no_positive_keep)
    )
    rows = df.join(positives.select(group, keep.alias("_keep")), group)
    is_pos = F.coalesce(F.col(label) == 1, F.lit(False))
    negatives = top_k_per_group(
        rows.where(~is_pos).withColumn("_h", h), [group, label], [F.col("_h"), tiebreak], F.col("_keep"),
        slice_by=[F.col("_h"), tiebreak],
    ).drop("_h", "_rank")
    return rows.where(is_pos).unionByName(negatives).drop("_keep")


def cv_folds(df: DataFrame, label: str, k: int = 3, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """Stratified ``fold`` column 0..k-1 (shuffled by seeded hash)."""
    ranked = positions_within_groups(df, [label], row_hash(df, seed, key), name="_p")
    return ranked.withColumn("fold", F.pmod(F.col("_p") - 1, F.lit(k)).cast("int")).drop("_p", "_p_of")
