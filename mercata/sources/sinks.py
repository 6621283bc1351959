"""Writers: result tables, CSV reports, one-record JSON metadata, and keyed
merges (upserts) into copy-on-write Parquet tables.

Every write goes to a fresh folder below the session's shared checkpoint
folder and is read back, so the returned DataFrame is the stored table and its
lineage starts at the files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from mercata.session import new_table_path


def write_table(
    df: DataFrame,
    name: str,
    partition_by: Sequence[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the stored table."""
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def write_report_csv(df: DataFrame, name: str, path: str | None = None) -> str:
    """Write a report as CSV with a header; nested columns become JSON text."""
    target = path or new_table_path(df.sparkSession, name)
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    df.select(*cols).write.mode("errorifexists").option("header", True).csv(target)
    return target


def write_json_record(spark: SparkSession, record: dict, name: str, path: str | None = None) -> str:
    """Store one small record (a scoring contract, error quantiles) as JSON."""
    target = path or new_table_path(spark, name)
    spark.createDataFrame([(json.dumps(record, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "errorifexists"
    ).text(target)
    return target


def read_json_record(spark: SparkSession, path: str, defaults: dict | None = None) -> dict:
    """Read a record written by ``write_json_record``; missing keys take ``defaults``."""
    rows = spark.read.text(path).collect()
    record = dict(defaults or {})
    if rows:
        record.update(json.loads(rows[0].value))
    return record


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """Keep, for every key, the row with the greatest ``order`` value.

    Runs as an aggregate with map-side combining, so a key holding a large
    share of the rows does not land whole on one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in value_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, order).alias("_row"))
        .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in value_cols])
    )


class KeyedTable:
    """A Parquet table kept unique on ``keys`` by copy-on-write merges.

    Each merge writes a new version folder holding the old rows whose key is
    not updated plus the newest update per key, and then becomes the current
    version.  Merging the same updates again yields the same rows.
    """

    def __init__(self, spark: SparkSession, name: str, keys: Sequence[str], schema: StructType):
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self.schema = schema
        self.version = 0
        self.path: str | None = None

    def current(self) -> DataFrame:
        if self.path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.parquet(self.path)

    def merge(self, updates: DataFrame, order: Column | None = None) -> DataFrame:
        """Upsert ``updates``; within them the row with the greatest ``order`` wins."""
        cols = [f.name for f in self.schema.fields]
        if order is None:
            newest = updates.select(*cols).dropDuplicates(self.keys)
        else:
            staged = updates.withColumn("_order", order).select(*cols, "_order")
            newest = latest_per_key(staged, self.keys, F.col("_order")).select(*cols)
        kept = self.current().join(newest.select(*self.keys), self.keys, "left_anti")
        merged = kept.unionByName(newest)
        self.version += 1
        self.path = new_table_path(self.spark, f"{self.name}-v{self.version}")
        merged.write.mode("errorifexists").parquet(self.path)
        return self.current()
