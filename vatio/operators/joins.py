"""The two joins of the position: capacity to commitments, and positions to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vatio.functions.money import net_position
from vatio.functions.time import day_start


def match_commitments(capacity: DataFrame, commitments: DataFrame) -> DataFrame:
    """Left join of daily capacity to daily commitments on (plant, day), one to one.

    Capacity drives: a plant-day with only commitments disappears, one with
    only capacity gets null commitment and null net position. Both sides
    are already aggregated per (plant, day), so the join never multiplies
    readings; Spark co-partitions the two aggregates on the same key.
    """
    return capacity.join(commitments, ["plant", "day"], "left").withColumn(
        "net_kwh", net_position("capacity_kwh", "commitment_kwh")
    )


def attach_prices(position: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join positions to a (ts, price) lookup where ts equals the day at 00:00.

    Only a price stamped exactly at midnight matches; several prices for one
    time multiply the rows. The lookup holds one series and version over a
    date range, so its size grows with days, not with plants or readings;
    Spark's size checks (static estimate, then AQE's runtime size) choose a
    broadcast for it and fall back to a shuffle join beyond the threshold.
    """
    p = lookup.select(F.col("ts").alias("_price_ts"), "price").where(F.col("_price_ts").isNotNull())
    joined = position.join(p, day_start(position["day"]) == p["_price_ts"], "left")
    return joined.drop("_price_ts")
