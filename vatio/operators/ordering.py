"""Report ordering and preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def order_report(df: DataFrame) -> DataFrame:
    """Order by plant, then day, then price (ties of fanned-out prices broken by price)."""
    return df.orderBy(F.col("plant").asc(), F.col("day").asc(), F.col("price").asc_nulls_first())


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in report order; planned as a top-k, not a full sort."""
    return order_report(df).limit(n)
