"""Readers for the raw inputs: Parquet tables in a folder, and the CSV/TSV
exports the same data often arrives as.

Readers stay lazy: nothing is scanned until a job runs, so filters and column
selections made later reach the file scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MissingInputError(ValueError):
    """A required table or column is absent."""


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> DataFrame:
    """Fail naming every missing column, in sorted order."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingInputError(f"{what} is missing required columns: {missing}")
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    required: Iterable[str] | None = None,
    optional: bool = False,
) -> DataFrame | None:
    """Read ``<folder>/<name>.parquet``.

    A missing required table raises ``MissingInputError``; a missing optional
    one returns ``None``.  ``required`` columns are checked by name.
    """
    try:
        df = spark.read.parquet(table_path(folder, name))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            if optional:
                return None
            raise MissingInputError(f"required table {name!r} not found in {folder}") from exc
        raise
    if required is not None:
        require_columns(df, required, name)
    return df


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sep: str = ",",
    encoding: str = "UTF-8",
    null_value: str | None = None,
    timestamp_format: str | None = None,
    required: Iterable[str] | None = None,
) -> DataFrame:
    """Read a CSV or TSV export with a header.

    Pass a schema for production reads; without one every column is text, and
    the cleaning operators parse values with ``try_cast``.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("encoding", encoding)
        .option("escape", '"')
        .option("multiLine", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if timestamp_format is not None:
        reader = reader.option("timestampFormat", timestamp_format)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    if required is not None:
        require_columns(df, required, path)
    return df


def read_delivery(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Read ``<name>.tsv`` from a delivery folder, or else ``<name>.csv``, with a header and quoted fields.

    Quoted text may hold separators, doubled quotes and line breaks.  A line
    that doesn't fit the schema comes back with its raw text in ``_broken``,
    and with those of its fields that could be read.
    """
    for ending, sep in (("tsv", "\t"), ("csv", ",")):
        reader = spark.read.schema(f"{schema}, _broken string").option("columnNameOfCorruptRecord", "_broken")
        reader = reader.option("header", True).option("sep", sep).option("escape", '"').option("multiLine", True)
        try:
            return reader.csv(f"{folder.rstrip('/')}/{name}.{ending}")
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
    raise MissingInputError(f"neither {name}.tsv nor {name}.csv is in {folder}")
