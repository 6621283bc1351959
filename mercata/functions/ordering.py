"""Order-dependent computations that stay distributed.

A window without ``partitionBy`` sends every row to one task.  The helpers
here avoid that:

* ``running_totals`` computes exact prefix sums over a table ordered by a
  numeric key.  Above ``single_task_rows`` rows it cuts the key range into
  buckets at approximate quantiles, totals each bucket, hands the (at most
  ``max_buckets``) bucket offsets to the driver, and runs the window inside
  each bucket.
* ``ordered_positions`` gives rows 1-based positions in a total order.  Rows
  are first counted per (key, salt); a value shared by many rows is split over
  ``salts`` sub-groups so no task holds a hot value whole.
* ``positions_within_groups`` numbers rows within a few large groups (such as
  the two classes of a label) in a seeded pseudo-random order.
* ``exact_quantiles`` returns linear-interpolated quantiles (the definition
  used by pandas and DuckDB's ``quantile_cont``) from prefix counts of distinct
  values, without holding the values of a large column in one task.
* ``average_rank_pct`` is the average rank among ties divided by the count of
  non-null values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SINGLE_TASK_ROWS = 2_000_000
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1024
_QUANTILE_GRID = [i / MAX_BUCKETS for i in range(1, MAX_BUCKETS)]


def running_totals(
    g: DataFrame,
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
    single_task_rows: int = SINGLE_TASK_ROWS,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, dict[str, float]]:
    """Add ``<c>_through`` (inclusive) and ``<c>_before`` (exclusive) prefix sums.

    ``g`` must be unique on ``order_cols``; the first order column is numeric
    and no order column is null.  Returns the table and the grand totals.
    """
    key = order_cols[0]
    stats = g.agg(F.count(F.lit(1)).alias("_rows"), *[F.sum(c).alias(c) for c in sum_cols]).first()
    totals = {c: (stats[c] or 0) for c in sum_cols}
    rows = stats["_rows"]
    if rows <= single_task_rows:
        # Small enough for one task: the size was checked above.
        w = Window.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
        out = g
        for c in sum_cols:
            out = out.withColumn(f"{c}_through", F.sum(c).over(w)).withColumn(
                f"{c}_before", F.col(f"{c}_through") - F.col(c)
            )
        return out, totals

    n_buckets = min(MAX_BUCKETS, math.ceil(rows / rows_per_bucket))
    grid = g.agg(F.percentile_approx(F.col(key).cast("double"), _QUANTILE_GRID, 10_000)).first()[0] or []
    step = len(grid) / n_buckets
    bounds = sorted({float(grid[min(len(grid) - 1, int(round(step * i)))]) for i in range(1, n_buckets)})
    splits = [-math.inf, *bounds, math.inf]
    keyed = g.withColumn("_key_d", F.col(key).cast("double"))
    bucketed = (
        Bucketizer(splits=splits, inputCol="_key_d", outputCol="_bucket", handleInvalid="keep")
        .transform(keyed)
        .drop("_key_d")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    per_bucket = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    running = {c: 0 for c in sum_cols}
    offset_rows = []
    for row in sorted(per_bucket, key=lambda r: r["_bucket"]):
        offset_rows.append((row["_bucket"], *[running[c] for c in sum_cols]))
        for c in sum_cols:
            running[c] += row[c] or 0
    spark = g.sparkSession
    offset_schema = "_bucket double, " + ", ".join(f"_off_{c} double" for c in sum_cols)
    offsets = spark.createDataFrame(
        [(b, *[float(v) for v in vals]) for b, *vals in offset_rows], offset_schema
    )
    # At most MAX_BUCKETS rows: a bounded broadcast.
    out = bucketed.join(F.broadcast(offsets), "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    for c in sum_cols:
        dtype = dict(g.dtypes)[c]
        through = (F.sum(c).over(w) + F.col(f"_off_{c}")).cast(dtype)
        out = out.withColumn(f"{c}_through", through).withColumn(
            f"{c}_before", F.col(f"{c}_through") - F.col(c)
        )
    return out.drop("_bucket", *[f"_off_{c}" for c in sum_cols]), totals


def ordered_positions(
    df: DataFrame,
    key: Column,
    tiebreak: Column,
    name: str = "position",
    salts: int = 64,
) -> tuple[DataFrame, int]:
    """1-based positions in ascending ``key`` order; equal keys are ordered by a
    hash of ``tiebreak`` and then ``tiebreak`` itself.  Returns (table, row count).

    For a descending order pass the negated key.  Null keys are not allowed.
    """
    d = df.withColumn("_k", key).withColumn("_tb", tiebreak).withColumn(
        "_s", F.pmod(F.xxhash64("_tb"), F.lit(salts))
    )
    g = d.groupBy("_k", "_s").agg(F.count(F.lit(1)).alias("_n"))
    g, totals = running_totals(g, ["_k", "_s"], ["_n"])
    w = Window.partitionBy("_k", "_s").orderBy("_tb")
    out = (
        d.join(g.select("_k", "_s", "_n_before"), ["_k", "_s"])
        .withColumn(name, (F.col("_n_before") + F.row_number().over(w)).cast("long"))
        .drop("_k", "_s", "_tb", "_n_before")
    )
    return out, int(totals["_n"])


def positions_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Column,
    name: str = "position",
    salts: int = 64,
) -> DataFrame:
    """1-based positions within each group in ``(hash(order), order)`` order, and
    ``<name>_of`` holding the group size.

    Meant for a few large groups (the classes of a label): the per-group salt
    counts are tiny, and each (group, salt) slice is numbered by its own task.
    """
    d = df.withColumn("_ord", order).withColumn("_s", F.pmod(F.xxhash64("_ord"), F.lit(salts)))
    g = d.groupBy(*group_cols, "_s").agg(F.count(F.lit(1)).alias("_n"))
    wg = Window.partitionBy(*group_cols).orderBy("_s").rowsBetween(Window.unboundedPreceding, 0)
    wt = Window.partitionBy(*group_cols)
    g = g.withColumn("_before", F.sum("_n").over(wg) - F.col("_n")).withColumn(
        f"{name}_of", F.sum("_n").over(wt)
    )
    w = Window.partitionBy(*group_cols, "_s").orderBy("_ord")
    return (
        d.join(g.select(*group_cols, "_s", "_before", f"{name}_of"), [*group_cols, "_s"])
        .withColumn(name, (F.col("_before") + F.row_number().over(w)).cast("long"))
        .drop("_ord", "_s", "_before")
    )


def exact_quantiles_by_column(
    df: DataFrame,
    columns: dict[str, Column] | Sequence[str],
    probs: Sequence[float],
    single_task_values: int = SINGLE_TASK_ROWS,
) -> dict[str, list[float | None]]:
    """Linear-interpolated quantiles of several columns at once.

    Values are counted per (column, distinct value) in one aggregate.  A
    column whose distinct values number at most ``single_task_values`` (the
    count is checked first) gets its quantiles from Spark's exact,
    frequency-weighted ``percentile`` in one grouped job; larger columns go
    through the distributed prefix-count path.
    """
    if not isinstance(columns, dict):
        columns = {c: F.col(c) for c in columns}
    if not columns:
        return {}
    entries = [F.struct(F.lit(name).alias("_c"), expr.cast("double").alias("_v")) for name, expr in columns.items()]
    g = (
        df.select(F.explode(F.array(*entries)).alias("_e"))
        .select("_e._c", "_e._v")
        .where(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy("_c", "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    sizes = {r["_c"]: r["k"] for r in g.groupBy("_c").agg(F.count(F.lit(1)).alias("k")).collect()}
    out: dict[str, list[float | None]] = {name: [None for _ in probs] for name in columns}
    small = [c for c, k in sizes.items() if k <= single_task_values]
    if small:
        rows = (
            g.where(F.col("_c").isin(small))
            .groupBy("_c")
            .agg(F.percentile("_v", list(probs), F.col("_n")).alias("_q"))
            .collect()
        )
        for r in rows:
            out[r["_c"]] = [float(x) if x is not None else None for x in r["_q"]]
    for c in (c for c, k in sizes.items() if k > single_task_values):
        out[c] = _distributed_quantiles(g.where(F.col("_c") == c).select("_v", "_n"), probs)
    return out


def _distributed_quantiles(g: DataFrame, probs: Sequence[float]) -> list[float | None]:
    g, totals = running_totals(g, ["_v"], ["_n"], single_task_rows=0)
    n = int(totals["_n"])
    if n == 0:
        return [None for _ in probs]
    wanted = set()
    for p in probs:
        h = (n - 1) * p
        wanted.update({math.floor(h), math.ceil(h)})
    cond = F.lit(False)
    for t in sorted(wanted):
        cond = cond | ((F.col("_n_before") <= t) & (F.lit(t) < F.col("_n_through")))
    found = g.where(cond).select("_v", "_n_before", "_n_through").collect()

    def at(pos: int) -> float:
        for row in found:
            if row["_n_before"] <= pos < row["_n_through"]:
                return row["_v"]
        raise AssertionError("order statistic not found")

    out = []
    for p in probs:
        h = (n - 1) * p
        lo, hi = math.floor(h), math.ceil(h)
        v_lo, v_hi = at(lo), at(hi)
        out.append(v_lo + (h - lo) * (v_hi - v_lo))
    return out


def exact_quantiles(df: DataFrame, value: Column | str, probs: Sequence[float]) -> list[float | None]:
    """Linear-interpolated quantiles of the non-null values of one column."""
    expr = F.col(value) if isinstance(value, str) else value
    return exact_quantiles_by_column(df, {"_value": expr}, probs)["_value"]


def rank_pct_lookup(df: DataFrame, value: str, name: str) -> DataFrame:
    """(value, average rank among ties / non-null count) for each distinct value.

    10, 20, 20, 40 give .25, .625, .625, 1.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    g, totals = running_totals(counts, ["_v"], ["_n"])
    n = float(totals["_n"]) or 1.0
    return g.select(
        F.col("_v").alias(value), ((F.col("_n_before") + (F.col("_n") + 1) / 2.0) / F.lit(n)).alias(name)
    )


def average_rank_pct(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = average rank of ``value`` among ties / non-null count.
    Nulls stay null."""
    return df.join(rank_pct_lookup(df, value, name), value, "left")


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: Column,
    slice_by: Sequence[Column],
    rank: str = "_rank",
    slices: int = 1024,
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order``, with their rank.

    Exact for a total ``order``.  Rows are first cut into hash slices of their
    group (by ``slice_by``); every slice keeps its own first k rows, and only
    those candidates are ranked per group.  A row in a group's top k is in its
    slice's top k, so nothing is lost, and a group holding a third of all
    rows is ranked by many tasks instead of one.  ``k`` may be a per-row
    column that is constant within a group.
    """
    salted = df.withColumn("_slice", F.pmod(F.xxhash64(*slice_by), F.lit(slices)))
    first = Window.partitionBy(*group, "_slice").orderBy(*order)
    candidates = salted.withColumn("_slice_rank", F.row_number().over(first)).where(F.col("_slice_rank") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank, F.row_number().over(final))
        .where(F.col(rank) <= k)
        .drop("_slice", "_slice_rank")
    )


def previous_in_order(df: DataFrame, key: str, order: str, slice_of: Column, name: str = "previous") -> DataFrame:
    """Each row with the ``order`` value of the row before it within its key
    (null for a key's first row); rows must be distinct in (key, order).

    ``slice_of`` cuts a key's rows into slices and must not fall as ``order``
    grows, such as the month of a time, so a key holding a third of all rows
    spans many tasks.  The lag runs within each slice, and a slice's first row
    takes the last value of the slice before it from a small boundary table.
    """
    ranged = df.withColumn("_slice", slice_of)
    local = ranged.withColumn("_lag", F.lag(order).over(Window.partitionBy(key, "_slice").orderBy(order)))
    bounds = ranged.groupBy(key, "_slice").agg(F.max(order).alias("_last"))
    carry = bounds.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_slice"))).drop("_last")
    return (
        local.join(carry, [key, "_slice"])
        .withColumn(name, F.coalesce(F.col("_lag"), F.col("_carry")))
        .drop("_slice", "_lag", "_carry")
    )
