"""Dispatch commitments: landed log messages to de-duplicated hourly records.

Rows sharing ``msg_offset`` are copies of one message. Among the remaining
messages for one (plant, unit, hour) the latest received wins (ties: larger
offset). The selection is a ``row_number() == 1`` filter over that key, which
Spark plans with a partial group limit before the shuffle, so copies and
superseded messages are dropped map-side. The key includes the hour, so the
busiest plant spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from vatio.functions.time import iso_timestamp

NULL_PLANT, NULL_HOUR, BAD_HOUR = "null_plant", "null_hour", "bad_hour"


def parse_messages(records: DataFrame) -> DataFrame:
    """Typed messages: plant, unit, hour, kwh, received_at, msg_offset and a rejection reason.

    reason is null for usable messages, else null_plant, null_hour or
    bad_hour (first that applies).
    """
    hour = iso_timestamp(F.col("FechaHora"))
    reason = (
        F.when(F.col("CodigoPlanta").isNull(), F.lit(NULL_PLANT))
        .when(F.col("FechaHora").isNull(), F.lit(NULL_HOUR))
        .when(hour.isNull(), F.lit(BAD_HOUR))
    )
    return records.select(
        F.col("CodigoPlanta").alias("plant"),
        F.col("CodigoUnidad").alias("unit"),
        hour.alias("hour"),
        F.col("Valor").alias("kwh"),
        "received_at",
        "msg_offset",
        reason.alias("reason"),
    )


def latest_per_hour(messages: DataFrame) -> DataFrame:
    """Keep, per (plant, unit, hour) with null units equal, the latest received message."""
    latest = Window.partitionBy("plant", "unit", "hour").orderBy(
        F.col("received_at").desc(), F.col("msg_offset").desc()
    )
    return messages.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).drop("_rank")


def commitments(records: DataFrame, plants=None, start_day=None, end_day=None) -> DataFrame:
    """De-duplicated hourly commitments.

    Columns: plant, unit, hour, day, kwh, received_at, msg_offset. Codes are
    kept exactly as sent; kwh null stays null. The plants and the day range
    restrict the messages before de-duplication, which gives the same rows as
    filtering afterwards because plant and hour are part of the
    de-duplication key, while shuffling only the messages that matter.
    """
    return latest_per_hour(usable_messages(records, plants, start_day, end_day)).select(
        "plant", "unit", "hour", F.to_date("hour").alias("day"), "kwh", "received_at", "msg_offset"
    )


def usable_messages(records: DataFrame, plants=None, start_day=None, end_day=None) -> DataFrame:
    """Parsed messages that aren't rejected, of the given plants (codes, or a DataFrame with ``plant``) and days."""
    from vatio.operators.portfolio import filter_portfolio

    records = records.where(F.col("CodigoPlanta").isNotNull())
    # Usable hours are ISO text starting with the date, so a day range is also a
    # range of the raw text; stated on the raw column it reaches the Parquet scan.
    if start_day is not None:
        records = records.where(F.col("FechaHora") >= F.date_format(F.to_date(F.lit(start_day)), "yyyy-MM-dd"))
    if end_day is not None:
        records = records.where(
            F.col("FechaHora") < F.date_format(F.date_add(F.to_date(F.lit(end_day)), 1), "yyyy-MM-dd"))
    usable = parse_messages(records).where(F.col("reason").isNull())
    if plants is not None:
        usable = filter_portfolio(usable, plants)
    if start_day is not None:
        usable = usable.where(F.to_date("hour") >= F.to_date(F.lit(start_day)))
    if end_day is not None:
        usable = usable.where(F.to_date("hour") <= F.to_date(F.lit(end_day)))
    return usable


def rejected_messages(records: DataFrame) -> DataFrame:
    """One row per rejected message (copies count once): msg_offset and reason."""
    return parse_messages(records).where(F.col("reason").isNotNull()).select("msg_offset", "reason").dropDuplicates(["msg_offset"])
