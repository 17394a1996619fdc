"""Read the landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio import schemas
from vatio.sinks import files


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed table, read with its declared schema (no inference)."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One landed table read as a stream.

    A landed table is either a folder of Parquet files, to which new files are
    added as data lands, or a single Parquet file. The file stream source needs
    a folder or a glob, so a single file is addressed by a one-match glob.
    """
    path = table_path(root, name)
    if files.path_exists(spark, path) and not files.is_folder(spark, path):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def plants(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "plants")


def portfolio_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "portfolio_members")


def market_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "market_responses")


def dispatch_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dispatch_records")


def capacity_workbooks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "capacity_workbooks")
