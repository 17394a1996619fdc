"""Price series selection and daily prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vatio.functions.time import day_start
from vatio.schemas import PRICE_VARIABLE, PRICE_VERSION


def select_price_series(records: DataFrame, variable: str = PRICE_VARIABLE, version: str = PRICE_VERSION) -> DataFrame:
    """Records of one series and version, compared exactly; no fallback to another version."""
    return records.where((F.col("variable") == F.lit(variable)) & (F.col("version") == F.lit(version)))


def in_range(df: DataFrame, column: str, start_day=None, end_day=None) -> DataFrame:
    """Rows whose date column lies in [start_day, end_day], both ends inclusive."""
    if start_day is not None:
        df = df.where(F.col(column) >= F.to_date(F.lit(start_day)))
    if end_day is not None:
        df = df.where(F.col(column) <= F.to_date(F.lit(end_day)))
    return df


def price_lookup(records: DataFrame, variable: str = PRICE_VARIABLE, version: str = PRICE_VERSION) -> DataFrame:
    """Lookup of (query_day, ts, price) for one series and version, repeats kept."""
    return select_price_series(records, variable, version).select("query_day", "ts", "price")


def daily_prices(lookup: DataFrame) -> DataFrame:
    """Daily price per day: mean of non-null prices of records stamped at the day's 00:00."""
    at_midnight = lookup.where(F.col("ts").isNotNull() & (F.col("ts") == day_start(F.to_date("ts"))))
    return (
        at_midnight.groupBy(F.to_date("ts").alias("day"))
        .agg(F.avg("price").alias("price"))
        .where(F.col("price").isNotNull())
    )
