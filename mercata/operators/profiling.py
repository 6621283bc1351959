"""Table profiles: a data dictionary, numeric summaries and split reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mercata.functions.ordering import exact_quantiles_by_column


def data_dictionary(df: DataFrame) -> DataFrame:
    """Per column, in table order: Spark type name, non-null count, null share
    (a 0-1 fraction, 0 for an empty table), distinct non-null values and the
    first non-null value in read order, as text.

    Distinct values are counted column by column, so that only the values of
    that column are grouped and shuffled, never whole rows once per column.
    """
    tagged = df.withColumn("_read_order", F.monotonically_increasing_id())
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs += [
            F.count(F.col(c)).alias(f"_nn{i}"),
            F.min_by(F.col(c).cast("string"), F.when(F.col(c).isNotNull(), F.col("_read_order"))).alias(f"_ex{i}"),
        ]
    wide = tagged.agg(*aggs)
    for i, c in enumerate(df.columns):
        wide = wide.crossJoin(df.agg(F.count_distinct(F.col(c)).alias(f"_nu{i}")))
    entries = [
        F.struct(
            F.lit(i).alias("ordinal"),
            F.lit(c).alias("column"),
            F.lit(df.schema[c].dataType.simpleString()).alias("dtype"),
            F.col(f"_nn{i}").cast("long").alias("non_null_count"),
            F.when(F.col("_rows") == 0, F.lit(0.0))
            .otherwise((F.col("_rows") - F.col(f"_nn{i}")) / F.col("_rows"))
            .alias("null_pct"),
            F.col(f"_nu{i}").cast("long").alias("n_unique"),
            F.col(f"_ex{i}").alias("example"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*entries))).orderBy("ordinal").drop("ordinal")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def numeric_summary(df: DataFrame, table: str, exclude: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max of
    each numeric column.  Moments come from one aggregate; quartiles from the
    batched exact quantile helper (one pass for all columns)."""
    spark = df.sparkSession
    cols = numeric_columns(df, exclude)
    if not cols:
        return spark.createDataFrame(
            [], "table string, column string, count bigint, mean double, std double, min double, "
            "p25 double, p50 double, p75 double, max double"
        )
    moments = df.agg(
        *[
            agg
            for c in cols
            for agg in (
                F.count(c).alias(f"{c}__n"),
                F.avg(F.col(c).cast("double")).alias(f"{c}__mean"),
                F.stddev_samp(F.col(c).cast("double")).alias(f"{c}__std"),
                F.min(F.col(c).cast("double")).alias(f"{c}__min"),
                F.max(F.col(c).cast("double")).alias(f"{c}__max"),
            )
        ]
    ).first()
    quartiles = exact_quantiles_by_column(df, cols, [0.25, 0.5, 0.75])
    rows = []
    for c in cols:
        q25, q50, q75 = quartiles[c]
        rows.append(
            (
                table,
                c,
                int(moments[f"{c}__n"]),
                moments[f"{c}__mean"],
                moments[f"{c}__std"],
                moments[f"{c}__min"],
                q25,
                q50,
                q75,
                moments[f"{c}__max"],
            )
        )
    return spark.createDataFrame(
        rows,
        "table string, column string, count bigint, mean double, std double, min double, "
        "p25 double, p50 double, p75 double, max double",
    )


def split_report(df: DataFrame, dataset: str, split_col: str = "split", label_col: str = "label") -> DataFrame:
    """Rows and mean label per split."""
    return df.groupBy(F.col(split_col).alias("split")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col(label_col).cast("double")).alias("mean_label")
    ).select(F.lit(dataset).alias("dataset"), "split", "rows", "mean_label")
