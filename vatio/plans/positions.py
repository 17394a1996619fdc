"""Plant-level energy positions and the data checks around them (no prices).

Every job here works on all plants unless a portfolio is given, and groups
codes exactly as written ('ABC1' and 'abc1' are different plants).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.functions.time import hour_of
from vatio.operators import joins, totals
from vatio.operators.portfolio import filter_portfolio, portfolio_plants
from vatio.operators.keys import join_keys
from vatio.plans import inputs
from vatio.schemas import MAIN_PORTFOLIO


def _plants_of(spark: SparkSession, root: str, portfolio):
    if portfolio is None:
        return None
    return portfolio_plants(inputs.members(spark, root), portfolio)


def capacity_totals_of(spark: SparkSession, root: str, portfolio=None) -> DataFrame:
    readings = filter_portfolio(inputs.readings(spark, root), _plants_of(spark, root, portfolio))
    return totals.capacity_totals(readings)


def commitment_totals_of(spark: SparkSession, root: str, portfolio=None) -> DataFrame:
    plants = _plants_of(spark, root, portfolio)
    return totals.commitment_totals(inputs.commitments(spark, root, plants=plants))


def daily_capacity_totals(spark: SparkSession, root: str, portfolio=None) -> DataFrame:
    """Total available capacity per plant and day from the latest workbooks."""
    return capacity_totals_of(spark, root, portfolio)


def daily_commitment_totals(spark: SparkSession, root: str, portfolio=None) -> DataFrame:
    """Total committed energy per plant and day from the de-duplicated commitments."""
    return commitment_totals_of(spark, root, portfolio)


def net_positions(capacity: DataFrame, commitment: DataFrame) -> DataFrame:
    """Daily capacity matched with daily commitment; capacity drives the rows."""
    return joins.match_commitments(
        capacity.select("plant", "day", "capacity_kwh"), commitment.select("plant", "day", "commitment_kwh")
    )


def plant_day_net_position(spark: SparkSession, root: str) -> DataFrame:
    """Net energy position per plant and day, without prices, over all plants."""
    return net_positions(capacity_totals_of(spark, root), commitment_totals_of(spark, root))


def hourly_positions(readings: DataFrame, commitments: DataFrame) -> DataFrame:
    """One row per (plant, hour) present on either side, units summed into their plant."""
    cap = totals.hourly_totals(readings, "ts", "capacity_kwh")
    com = totals.hourly_totals(commitments, "hour", "commitment_kwh")
    return join_keys(cap, com, ["plant", "hour"], "full").withColumn(
        "net_kwh", F.col("capacity_kwh") - F.col("commitment_kwh")
    )


def hourly_net_position(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO) -> DataFrame:
    """Hourly declared capacity against hourly commitment per portfolio plant."""
    plants = _plants_of(spark, root, portfolio)
    readings = filter_portfolio(inputs.readings(spark, root), plants)
    return hourly_positions(readings, inputs.commitments(spark, root, plants=plants))


def overcommitted_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a plant committed more energy than it declared available."""
    hourly = hourly_net_position(spark, root, None)
    return hourly.where(F.col("commitment_kwh") > F.col("capacity_kwh")).select(
        "plant", "hour", "capacity_kwh", "commitment_kwh",
        (F.col("commitment_kwh") - F.col("capacity_kwh")).alias("excess_kwh"),
    )


def capacity_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Share of declared daily capacity each plant has committed."""
    pos = plant_day_net_position(spark, root).where(F.col("commitment_kwh").isNotNull())
    return pos.select(
        "plant", "day", "capacity_kwh", "commitment_kwh",
        F.when(F.col("capacity_kwh") != 0, F.col("commitment_kwh") / F.col("capacity_kwh")).alias("utilization"),
        (F.col("commitment_kwh") > F.col("capacity_kwh")).alias("over_committed"),
    )


def _registry(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return inputs.plants(spark, root).select(F.col("plant_code").alias("plant"), *cols)


def agent_daily_position(spark: SparkSession, root: str) -> DataFrame:
    """Net energy position per owning company and day, over all plants with declared capacity."""
    pos = plant_day_net_position(spark, root).join(_registry(spark, root, "agent_code"), "plant", "left")
    return pos.groupBy("agent_code", "day").agg(
        F.count(F.lit(1)).alias("plant_days"),
        F.sum("capacity_kwh").alias("capacity_kwh"),
        F.sum("commitment_kwh").alias("commitment_kwh"),
        F.sum("net_kwh").alias("net_kwh"),
        F.count_if(F.col("commitment_kwh").isNull()).alias("uncommitted"),
    )


def technology_daily_mix(spark: SparkSession, root: str) -> DataFrame:
    """Declared daily capacity by generation technology (unregistered plants under null)."""
    cap = capacity_totals_of(spark, root).join(_registry(spark, root, "technology"), "plant", "left")
    return cap.groupBy("technology", "day").agg(
        F.sum("capacity_kwh").alias("capacity_kwh"), F.count(F.lit(1)).alias("plant_days")
    )


def uncommitted_capacity_days(spark: SparkSession, root: str) -> DataFrame:
    """Plant-days with declared capacity but no commitment at all."""
    cap = capacity_totals_of(spark, root)
    com = commitment_totals_of(spark, root).select("plant", "day")
    return cap.join(com, ["plant", "day"], "left_anti").select("plant", "day", "capacity_kwh", "readings")


def orphan_commitments(spark: SparkSession, root: str) -> DataFrame:
    """Plant-days with commitments but no declared capacity, which the report leaves out."""
    com = commitment_totals_of(spark, root)
    cap = capacity_totals_of(spark, root).select("plant", "day")
    registered = _registry(spark, root).distinct().withColumn("in_registry", F.lit(True))
    return (
        com.join(cap, ["plant", "day"], "left_anti")
        .join(registered, "plant", "left")
        .select("plant", "day", "commitment_kwh", "messages",
                F.coalesce("in_registry", F.lit(False)).alias("in_registry"))
    )


def unregistered_plant_activity(spark: SparkSession, root: str) -> DataFrame:
    """Capacity and commitments reported for plants that are retired or missing from the registry."""
    cap = capacity_totals_of(spark, root).select("plant", "day", "capacity_kwh")
    com = commitment_totals_of(spark, root).select("plant", "day", "commitment_kwh")
    both = join_keys(cap, com, ["plant", "day"], "full")
    reg = _registry(spark, root, "retired_on").withColumn("_registered", F.lit(True))
    status = (
        F.when(F.col("_registered").isNull(), F.lit("unregistered"))
        .when(F.col("retired_on").isNotNull() & (F.col("retired_on") <= F.col("day")), F.lit("retired"))
    )
    return (
        both.join(reg, "plant", "left")
        .select("plant", "day", status.alias("status"), "capacity_kwh", "commitment_kwh")
        .where(F.col("status").isNotNull())
    )


def nameplate_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Hourly capacity sums that exceed what the plant's installed capacity can deliver in one hour."""
    hourly = totals.hourly_totals(inputs.readings(spark, root), "ts", "capacity_kwh")
    reg = _registry(spark, root, (F.col("nameplate_mw") * F.lit(1000.0)).alias("limit_kwh"))
    return (
        hourly.join(reg, "plant")
        .where(F.col("capacity_kwh") > F.col("limit_kwh"))
        .select("plant", "hour", "capacity_kwh", "limit_kwh",
                (F.col("capacity_kwh") - F.col("limit_kwh")).alias("excess_kwh"))
    )


def _hours(df: DataFrame, time_col: str) -> DataFrame:
    """Distinct (plant, unit, day, hour) of rows with a plant and a time."""
    return (
        df.where(F.col("plant").isNotNull() & F.col(time_col).isNotNull())
        .select("plant", "unit", F.to_date(time_col).alias("day"), hour_of(time_col).alias("hour"))
        .distinct()
    )


def data_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Hours covered per plant, unit and day in capacity and in commitments, against the 24 expected."""
    cap = _hours(inputs.readings(spark, root), "ts").groupBy("plant", "unit", "day").agg(
        F.count(F.lit(1)).cast("int").alias("capacity_hours"))
    com = _hours(inputs.commitments(spark, root), "hour").groupBy("plant", "unit", "day").agg(
        F.count(F.lit(1)).cast("int").alias("commitment_hours"))
    both = join_keys(cap, com, ["plant", "unit", "day"], "full", null_equal=["unit"])
    cap_h = F.coalesce("capacity_hours", F.lit(0))
    com_h = F.coalesce("commitment_hours", F.lit(0))
    return both.select(
        "plant", "unit", "day", cap_h.alias("capacity_hours"), com_h.alias("commitment_hours"),
        ((cap_h == 24) & (com_h == 24)).alias("complete"),
    )


def missing_commitment_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours with declared capacity but no commitment, on days the plant and unit otherwise committed."""
    cap = _hours(inputs.readings(spark, root), "ts")
    com = _hours(inputs.commitments(spark, root), "hour")
    com_days = com.select("plant", "unit", "day").distinct()
    missing = join_keys(cap, com.select("plant", "unit", "hour"), ["plant", "unit", "hour"], "left_anti",
                        null_equal=["unit"])
    return join_keys(missing, com_days, ["plant", "unit", "day"], "left_semi", null_equal=["unit"]).select(
        "plant", "unit", "hour").distinct()
