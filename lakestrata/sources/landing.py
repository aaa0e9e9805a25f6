"""Readers for landing files in the formats the feeds arrive in.

All readers return lazy DataFrames; options are passed through to Spark's
built-in sources, so column pruning and predicate pushdown still apply where
the format supports them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.functions.parse import file_name_of


def read_format(spark: SparkSession, path: str, fmt: str, schema: str | None = None, **options) -> DataFrame:
    """Every file under ``path`` in the named format (parquet, csv, json, orc, text ...)."""
    reader = spark.read.format(fmt).options(**options)
    return (reader.schema(schema) if schema else reader).load(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Typed Parquet landing files."""
    return spark.read.parquet(path)


def read_csv_headerless(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Comma-separated text without a header: every field a string named ``_c0``, ``_c1`` ...

    A quoted field keeps inner separators and a backslash escapes a quote;
    empty fields are NULL; a header line, if a file has one, is an ordinary row.
    """
    return spark.read.options(sep=sep, header=False, escape="\\", **options).csv(path)


def read_delimited_with_header(
    spark: SparkSession, path: str, sep: str = "|", enforce_header: bool = False, **options
) -> DataFrame:
    """Delimited text with a header line; all columns are strings named by the header.

    Files bind by position; ``enforce_header=True`` makes a file whose header
    names differ from the schema an error instead of a silent misbinding.
    """
    opts = dict(sep=sep, header=True, escape="\\", enforceSchema=not enforce_header)
    opts.update(options)
    return spark.read.options(**opts).csv(path)


def read_with_inference(spark: SparkSession, path: str, fmt: str = "csv", sep: str = ",", **options) -> DataFrame:
    """Text with a header whose column types are inferred from the data (an extra pass over the files)."""
    return spark.read.options(header=True, inferSchema=True, sep=sep, **options).format(fmt).load(path)


def with_source_file(df: DataFrame, column: str = "filename") -> DataFrame:
    """Tag each row with the decoded name of the file it was read from (taken at the scan)."""
    return df.withColumn(column, file_name_of(F.col("_metadata.file_path")))


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename all columns by position; a different number of names is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
