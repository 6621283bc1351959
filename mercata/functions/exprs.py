"""Small column expressions shared by the operators.

All are built from Spark's own functions so they run inside whole-stage code
generation.  ANSI mode is assumed: divisions go through ``try_divide`` and text
parsing through ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c: Column | str) -> Column:
    """Parse a number written as text ('20001.0', '20001') and write it back as
    integer text ('20001'); unparseable text gives null."""
    return col(c).try_cast("double").try_cast("long").cast("string")


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or null."""
    out = F.try_divide(num, den)
    return out if default is None else F.coalesce(out, F.lit(default))


def clip_below(c: Column, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; null stays null (unlike ``greatest``)."""
    return F.when(c < floor, F.lit(floor)).otherwise(c)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (23:00 to 01:00 is 0)."""
    return F.timestamp_diff("DAY", start, end)


def sigmoid(c: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-c))


def smape_term(y: Column, p: Column, scale: float = 200.0) -> Column:
    """scale * |y - p| / (|y| + |p|), with 0/0 counting as 0."""
    den = F.abs(y) + F.abs(p)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(scale) * F.abs(y - p) / den)


def forecast_metric_aggs(y: str = "y_true", p: str = "y_pred", smape_scale: float = 200.0) -> list[Column]:
    """sMAPE, MAE, RMSE and bias as aggregate expressions over (y, p) rows.

    bias = |100 * mean(p - y) / mean(|y|)|, or 1 when mean(|y|) is 0.
    """
    yc, pc = F.col(y), F.col(p)
    mean_abs_y = F.avg(F.abs(yc))
    bias = F.when(mean_abs_y == 0, F.lit(1.0)).otherwise(F.abs(100.0 * F.avg(pc - yc) / mean_abs_y))
    return [
        F.avg(smape_term(yc, pc, smape_scale)).alias("smape"),
        F.avg(F.abs(yc - pc)).alias("mae"),
        F.sqrt(F.avg(F.pow(yc - pc, 2))).alias("rmse"),
        bias.alias("bias"),
    ]


def stable_hash(seed: int, *cols: Column | str) -> Column:
    """A seeded 64-bit hash of key columns: a repeatable pseudo-random order
    that does not depend on partitioning."""
    return F.xxhash64(F.lit(seed), *[col(c) for c in cols])


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, independent of
    the session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts.cast("timestamp_ntz"))
