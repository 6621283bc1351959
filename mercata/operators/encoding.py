"""Feature encoding fitted on training rows and applied to any table.

``fit_tabular`` learns medians, means and population standard deviations of
numeric columns and the modes and categories of string columns with
DataFrame aggregates, and returns a persistable ``PipelineModel``:

1. a ``SQLTransformer`` that fills nulls (median / mode) and scales numerics
   with the learned constants;
2. a ``StringIndexer`` (alphabetical, unseen kept) + ``OneHotEncoder``
   dropping the unseen slot, so an unseen category encodes to all zeros;
3. a ``VectorAssembler`` into ``features``.

MLlib's ``Imputer`` (lower median) and ``StandardScaler`` (sample std) define
these statistics differently, so the constants are computed here.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from mercata.functions.ordering import exact_quantiles_by_column
from mercata.sources.sinks import write_table


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


@dataclass
class TabularStats:
    numeric: list[str]
    categorical: list[str]
    medians: dict = field(default_factory=dict)
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    modes: dict = field(default_factory=dict)
    categories: dict = field(default_factory=dict)
    scale: bool = True


def split_roles(df: DataFrame, exclude: Sequence[str]) -> tuple[list[str], list[str]]:
    """Numeric and string feature columns in table order, leaving out ``exclude``."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if isinstance(f.dataType, NumericType):
            numeric.append(f.name)
        elif isinstance(f.dataType, StringType):
            categorical.append(f.name)
    return numeric, categorical


def fit_tabular_stats(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    scale: bool = True,
    missing_token: str | None = None,
) -> TabularStats:
    """Learn fill values, scaling constants and category lists from ``train``."""
    stats = TabularStats(list(numeric), list(categorical), scale=scale)
    medians = exact_quantiles_by_column(train, list(numeric), [0.5])
    for c in numeric:
        stats.medians[c] = medians[c][0]
    if numeric:
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(stats.medians[c])).alias(c) for c in numeric]
        moments = train.select(*filled).agg(
            *[F.avg(c).alias(f"{c}__m") for c in numeric], *[F.stddev_pop(c).alias(f"{c}__s") for c in numeric]
        ).first()
        for c in numeric:
            stats.means[c] = moments[f"{c}__m"]
            s = moments[f"{c}__s"]
            stats.stds[c] = s if s and s > 0 else 1.0
    if categorical:
        # One aggregate over (column, value) pairs gives every category list and
        # mode; the result is the one-hot vocabulary, so it is collected.
        entries = [F.struct(F.lit(c).alias("_c"), F.col(c).cast("string").alias("_v")) for c in categorical]
        counts = (
            train.select(F.explode(F.array(*entries)).alias("_e"))
            .groupBy("_e._c", "_e._v")
            .agg(F.count(F.lit(1)).alias("_n"))
            .collect()
        )
        for c in categorical:
            seen = [(r["_v"], r["_n"]) for r in counts if r["_c"] == c]
            present = [(v, n) for v, n in seen if v is not None]
            if missing_token is not None:
                mode = missing_token
            else:
                mode = min(present, key=lambda t: (-t[1], t[0]))[0] if present else None
            stats.modes[c] = mode
            cats = {v for v, _ in present}
            if any(v is None for v, _ in seen) and mode is not None:
                cats.add(mode)
            stats.categories[c] = sorted(cats)
    return stats


def fill_scale_sql(stats: TabularStats) -> str:
    parts = ["*"]
    for c in stats.numeric:
        filled = f"coalesce(CAST({_q(c)} AS DOUBLE), {_lit(stats.medians[c])})"
        if stats.scale and stats.means.get(c) is not None:
            filled = f"(({filled}) - {_lit(stats.means[c])}) / {_lit(stats.stds[c])}"
        parts.append(f"{filled} AS {_q(c + '__f')}")
    for c in stats.categorical:
        parts.append(f"coalesce({_q(c)}, {_lit(stats.modes[c])}) AS {_q(c + '__f')}")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def tabular_model(stats: TabularStats, train: DataFrame, output: str = "features") -> PipelineModel:
    """Assemble the fitted preprocessing model from learned statistics.

    One multi-column indexer pass orders categories alphabetically; an unseen
    value maps to the extra index that the encoder drops.
    """
    stages = [SQLTransformer(statement=fill_scale_sql(stats))]
    cats = list(stats.categorical)
    if cats:
        filled = stages[0].transform(train)
        indexer = StringIndexer(
            inputCols=[c + "__f" for c in cats],
            outputCols=[c + "__i" for c in cats],
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ).fit(filled)
        stages.append(indexer)
        encoder = OneHotEncoder(
            inputCols=[c + "__i" for c in cats],
            outputCols=[c + "__v" for c in cats],
            dropLast=True,
            handleInvalid="keep",
        )
        stages.append(encoder.fit(indexer.transform(filled)))
    stages.append(
        VectorAssembler(
            inputCols=[c + "__f" for c in stats.numeric] + [c + "__v" for c in cats],
            outputCol=output,
            handleInvalid="keep",
        )
    )
    return PipelineModel(stages=stages)


def fit_tabular(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    scale: bool = True,
    output: str = "features",
    missing_token: str | None = None,
) -> tuple[PipelineModel, TabularStats]:
    """Fit the preprocessing model on training rows."""
    stats = fit_tabular_stats(train, numeric, categorical, scale, missing_token)
    return tabular_model(stats, train, output), stats


def feature_names(stats: TabularStats) -> list[str]:
    """Names of the assembled vector's slots, in order."""
    return list(stats.numeric) + [f"{c}={v}" for c in stats.categorical for v in stats.categories[c]]


def long_features(df: DataFrame, stats: TabularStats, keys: Sequence[str]) -> DataFrame:
    """One row per input row and feature: numeric values after fill and scale,
    and 0/1 indicators per training category (all 0 for an unseen value)."""
    filled = SQLTransformer(statement=fill_scale_sql(stats)).transform(df)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c + "__f").alias("value")) for c in stats.numeric]
    for c in stats.categorical:
        for v in stats.categories[c]:
            entries.append(
                F.struct(
                    F.lit(f"{c}={v}").alias("feature"),
                    F.when(F.col(c + "__f") == F.lit(v), 1.0).otherwise(0.0).alias("value"),
                )
            )
    return filled.select(*keys, F.inline(F.array(*entries)))


def wide_features(df: DataFrame, stats: TabularStats, keys: Sequence[str]) -> DataFrame:
    """The same values as ``long_features``, one column per feature."""
    filled = SQLTransformer(statement=fill_scale_sql(stats)).transform(df)
    cols = [F.col(c + "__f").alias(c) for c in stats.numeric]
    for c in stats.categorical:
        for v in stats.categories[c]:
            cols.append(F.when(F.col(c + "__f") == F.lit(v), 1.0).otherwise(0.0).alias(f"{c}={v}"))
    return filled.select(*keys, *cols)


def robust_scales(train: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Median and interquartile range of ``value`` per ``keys``; a range near 0 counts as 1."""
    quartiles = train.groupBy(*keys).agg(F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"))
    spread = F.col("_q")[2] - F.col("_q")[0]
    return quartiles.select(*keys, F.col("_q")[1].alias("median"), F.when(spread < 1e-9, 1.0).otherwise(spread).alias("range"))


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """weight = n / (classes * rows of the class), one row per class.

    The training rows are computed once; everything else comes from their stored counts.
    """
    counts = write_table(train.groupBy(label).agg(F.count(F.lit(1)).alias("rows")), "class-counts")
    n_classes, total = counts.agg(F.count(F.lit(1)), F.sum("rows")).first()
    return counts.withColumn("weight", F.lit(float(total or 0)) / (F.lit(float(n_classes)) * F.col("rows")))


def with_class_weights(df: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    """Attach balanced class weights as a column (one small lookup join)."""
    weights = class_weights(df, label).select(label, F.col("weight").alias(weight_col))
    return df.join(F.broadcast(weights), label, "left")


def collinear_pairs(wide: DataFrame, features: Sequence[str], threshold: float = 0.95) -> DataFrame:
    """Pearson correlation of every feature pair in one aggregate; keep pairs
    with |r| above the threshold and drop the later feature of each."""
    spark = wide.sparkSession
    schema = "feature_a string, feature_b string, correlation double, dropped string"
    spreads = wide.agg(*[F.stddev_pop(F.col(_q(c))).alias(f"s{i}") for i, c in enumerate(features)]).first()
    # Constant features have no correlation; leave them out of every pair.
    varying = [c for i, c in enumerate(features) if spreads[f"s{i}"]]
    pairs = [(a, b) for i, a in enumerate(varying) for b in varying[i + 1 :]]
    if not pairs:
        return spark.createDataFrame([], schema)
    row = wide.agg(*[F.corr(F.col(_q(a)), F.col(_q(b))).alias(f"c{i}") for i, (a, b) in enumerate(pairs)]).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        r = row[f"c{i}"]
        if r is not None and r == r and abs(r) > threshold:
            out.append((a, b, float(r), b))
    return spark.createDataFrame(out, schema)
