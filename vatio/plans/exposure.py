"""What prices do to a position: hourly trades that daily netting hides, and losses from overnight price moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from vatio.functions.money import value_position
from vatio.operators import prices as price_ops
from vatio.plans import inputs, portfolios, positions, prices
from vatio.schemas import END_DAY, MAIN_PORTFOLIO, PRICE_VARIABLE, PRICE_VERSION, START_DAY

HOURLY_VARIABLE, HOURLY_VERSION = "PBHORA", "TX1"


def hourly_position_value(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                          end_day=END_DAY) -> DataFrame:
    """Each plant-day's hourly shortfalls and surpluses, in energy and at the hourly spot price."""
    hours = positions.hourly_net_position(spark, root, portfolio).where("net_kwh is not null").withColumn(
        "day", F.to_date("hour"))
    series = price_ops.select_price_series(inputs.price_records(spark, root), HOURLY_VARIABLE, HOURLY_VERSION)
    return value_hours(price_ops.in_range(hours, "day", start_day, end_day), series)


def plant_capture_prices(spark: SparkSession, root: str) -> DataFrame:
    """The mean hourly spot price that each plant's committed energy meets in a month, against the month's mean price."""
    series = price_ops.select_price_series(inputs.price_records(spark, root), HOURLY_VARIABLE, HOURLY_VERSION)
    return capture_prices(inputs.commitments(spark, root), series)


def capture_prices(commitments: DataFrame, series: DataFrame) -> DataFrame:
    """Energy-weighted and plain mean of the prices in ``series`` (ts, price) for ``commitments`` (plant, hour, kwh), by month.

    Hours without a price, and rows without energy, don't count. The rate is above 1 if a plant delivers in dear hours.
    """
    hourly = series.groupBy(F.col("ts").alias("hour")).agg(F.avg("price").alias("price")).where("price is not null and hour is not null")
    month = F.trunc("hour", "month").alias("month")
    base = hourly.groupBy(month).agg(F.avg("price").alias("base_price"))
    sold = commitments.where("kwh is not null").join(hourly, "hour").groupBy("plant", month).agg(
        F.sum("kwh").alias("committed_kwh"), F.sum(F.col("kwh") * F.col("price")).alias("value"))
    ratio = lambda a, b: F.when(F.col(b) != 0, F.col(a) / F.col(b))
    return (sold.withColumn("capture_price", ratio("value", "committed_kwh")).join(base, "month")
            .select("plant", "month", "committed_kwh", "capture_price", "base_price", ratio("capture_price", "base_price").alias("capture_rate")))


def value_hours(hours: DataFrame, series: DataFrame) -> DataFrame:
    """Totals by plant and day of ``hours`` (plant, day, hour, net_kwh) at the mean of each hour's prices in ``series`` (ts, price).

    Hours without a price count in the energy and in ``unpriced_hours``, not in the money.
    """
    hourly = series.groupBy(F.col("ts").alias("hour")).agg(F.avg("price").alias("price")).where("price is not null")
    net, value = F.col("net_kwh"), value_position("net_kwh", "price")

    def total(x: Column) -> Column:
        return F.coalesce(F.sum(x), F.lit(0.0))

    return hours.join(hourly, "hour", "left").groupBy("plant", "day").agg(
        total(F.when(net < 0, -net)).alias("buy_kwh"), total(F.when(net < 0, -value)).alias("buy_mcop"),
        total(F.when(net > 0, net)).alias("sell_kwh"), total(F.when(net > 0, value)).alias("sell_mcop"),
        F.count_if(F.col("price").isNull()).alias("unpriced_hours"))


def portfolio_price_risk(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY,
                         percent: int = 5) -> DataFrame:
    """What each portfolio's day could lose overnight if prices moved as in the worst ``percent`` of past nights."""
    daily = prices.daily_price_series(spark, root, PRICE_VARIABLE, PRICE_VERSION)
    held = portfolios.portfolio_daily_position(spark, root, start_day, end_day)
    return price_risk(held, daily, percent)


def price_risk(held: DataFrame, daily: DataFrame, percent: int) -> DataFrame:
    """``held`` (portfolio_id, day, net_kwh) valued at ``daily`` (day, price), and the loss at the ``percent`` quantile.

    A surplus loses most in the lowest price moves and a shortfall in the highest, so two moves give all losses.
    """
    before = daily.select(F.date_add("day", 1).alias("day"), F.col("price").alias("before")).where("before <> 0")
    moves = daily.join(before, "day").agg(F.sort_array(F.collect_list(F.col("price") / F.col("before") - 1)).alias("moves"))
    past = moves.first()["moves"]  # one number for each night
    k = max(1, -(-percent * len(past) // 100))
    fall, rise = (past[k - 1], past[-k]) if past else (None, None)
    value = value_position("net_kwh", "price")
    loss = -value * F.when(value >= 0, F.lit(fall).cast("double")).otherwise(F.lit(rise).cast("double"))
    return held.where("net_kwh is not null").join(daily, "day").select(
        "portfolio_id", "day", value.alias("value_mcop"), F.lit(len(past)).cast("long").alias("moves"),
        F.when(loss <= 0, 0.0).otherwise(loss).alias("loss_mcop"))
