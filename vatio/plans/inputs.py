"""The typed inputs every job starts from, derived from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.schemas import PRICE_DATASET
from vatio.sources import dispatch, prices, tables, workbooks


def readings(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Capacity readings from the latest readable upload of each workbook name."""
    uploads = tables.capacity_workbooks(spark, root)
    if as_of is not None:
        uploads = uploads.where(F.col("uploaded_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return workbooks.capacity_readings(uploads)


def commitments(spark: SparkSession, root: str, as_of=None, plants=None, start_day=None, end_day=None) -> DataFrame:
    """De-duplicated hourly commitments, optionally only of some plants and days."""
    records = tables.dispatch_records(spark, root)
    if as_of is not None:
        records = records.where(F.col("received_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return dispatch.commitments(records, plants, start_day, end_day)


def price_records(spark: SparkSession, root: str, dataset: str = PRICE_DATASET, as_of=None) -> DataFrame:
    """Typed price records from the latest usable response of each day."""
    responses = tables.market_responses(spark, root)
    if as_of is not None:
        responses = responses.where(F.col("fetched_at") <= F.to_timestamp_ntz(F.lit(as_of)))
    return prices.price_records(responses, dataset)


def members(spark: SparkSession, root: str) -> DataFrame:
    return tables.portfolio_members(spark, root)


def plants(spark: SparkSession, root: str) -> DataFrame:
    return tables.plants(spark, root)
