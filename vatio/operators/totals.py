"""Daily and hourly totals per plant.

Sums skip nulls and an all-null group sums to 0.0 (NaN counts as missing).
Rows with a null plant or time are left out, as a group key must exist.
Aggregations run as partial + final hash aggregates, so a plant holding a
large share of the readings is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from vatio.functions.time import hour_of


def skip_missing_sum(value: Column | str) -> Column:
    """Sum that skips null and NaN, and gives 0.0 for a group with no value."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.nanvl(v, F.lit(None).cast("double"))), F.lit(0.0))


def daily_totals(df: DataFrame, value: str = "kwh", alias: str = "total_kwh", count_alias: str | None = None,
                 time_col: str = "ts") -> DataFrame:
    """One row per (plant, day) with the summed value; optionally the row count."""
    aggs = [skip_missing_sum(value).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return (
        df.where(F.col("plant").isNotNull() & F.col(time_col).isNotNull())
        .groupBy("plant", F.to_date(time_col).alias("day"))
        .agg(*aggs)
    )


def capacity_totals(readings: DataFrame) -> DataFrame:
    """Daily capacity per plant: capacity_kwh and readings (rows, nulls included)."""
    return daily_totals(readings, "kwh", "capacity_kwh", "readings", time_col="ts")


def commitment_totals(commitments: DataFrame) -> DataFrame:
    """Daily commitment per plant: commitment_kwh and messages."""
    return daily_totals(commitments, "kwh", "commitment_kwh", "messages", time_col="hour")


def hourly_totals(df: DataFrame, time_col: str, alias: str) -> DataFrame:
    """One row per (plant, hour); units are summed into their plant."""
    return (
        df.where(F.col("plant").isNotNull() & F.col(time_col).isNotNull())
        .groupBy("plant", hour_of(time_col).alias("hour"))
        .agg(skip_missing_sum("kwh").alias(alias))
    )
