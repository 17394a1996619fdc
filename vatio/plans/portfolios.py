"""Summaries built on the position report: per portfolio, day, month and plant.

Report rows fan out when a day has several final prices; summaries that add
energy count each plant-day once (first aggregated per plant-day), while
money sums run over every row. Money is summed unrounded and rounded last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio.functions.money import round_half_even, trade_side, value_position
from vatio.functions.time import day_start
from vatio.operators import portfolio as portfolio_ops, prices as price_ops, totals
from vatio.operators.portfolio import all_portfolio_plants, filter_portfolio
from vatio.plans import inputs, report
from vatio.schemas import BUY, END_DAY, MAIN_PORTFOLIO, PRICE_VARIABLE, SELL, START_DAY
from vatio.session import computed_once
from vatio.sources import dispatch, tables


def _report_rows(spark, root, portfolio, start_day, end_day) -> DataFrame:
    """Report rows with the unrounded amount in ``amount_raw``."""
    return report.position_report(spark, root, portfolio, start_day, end_day, keep_raw_amount=True)


def _all_report_rows(spark, root, start_day, end_day) -> DataFrame:
    pairs = portfolio_ops.all_portfolio_plants(inputs.members(spark, root))
    readings, commitments, records, _ = report.report_inputs(spark, root, None, None, start_day, end_day, plants=pairs)
    return report.build_position_report(readings, commitments, records, pairs, start_day, end_day,
                                        keep_raw_amount=True)


def _per_plant_day(rows: DataFrame, *keys: str) -> DataFrame:
    """Collapse price fan-out: one row per plant-day with energy once and money summed."""
    return rows.groupBy(*keys, "plant", "day").agg(
        F.first("capacity_kwh").alias("capacity_kwh"),
        F.first("commitment_kwh").alias("commitment_kwh"),
        F.first("net_kwh").alias("net_kwh"),
        F.sum("amount_raw").alias("amount_raw"),
        F.count_if(F.col("operation") == BUY).alias("buy_rows"),
        F.count_if(F.col("operation") == SELL).alias("sell_rows"),
        F.sum(F.when(F.col("operation") == BUY, F.col("amount_raw"))).alias("buy_raw"),
    )


def portfolio_daily_position(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Net energy position and value per portfolio and day, over the portfolio's plants."""
    pd_ = _per_plant_day(_all_report_rows(spark, root, start_day, end_day), "portfolio_id")
    return pd_.groupBy("portfolio_id", "day").agg(
        F.count(F.lit(1)).alias("plants"),
        F.sum("capacity_kwh").alias("capacity_kwh"),
        F.sum("commitment_kwh").alias("commitment_kwh"),
        F.sum("net_kwh").alias("net_kwh"),
        round_half_even(F.sum("amount_raw")).alias("amount_mcop"),
        F.sum("buy_rows").alias("buy_rows"),
    )


def cumulative_monthly_cost(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Running month-to-date purchase cost per portfolio."""
    daily = (
        _all_report_rows(spark, root, start_day, end_day)
        .groupBy("portfolio_id", "day")
        .agg(F.sum(F.when(F.col("operation") == BUY, F.col("amount_raw"))).alias("_buy"))
    )
    month_to_date = (
        Window.partitionBy("portfolio_id", F.trunc("day", "month"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cost = -F.coalesce(F.sum("_buy").over(month_to_date), F.lit(0.0))
    return daily.select("portfolio_id", "day", round_half_even(cost).alias("month_to_date_buy_mcop"))


def monthly_plant_summary(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                          end_day=END_DAY) -> DataFrame:
    """Monthly totals per portfolio plant: energy, value and number of buy and sell days."""
    pd_ = _per_plant_day(_report_rows(spark, root, portfolio, start_day, end_day))
    return pd_.groupBy("plant", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("capacity_kwh").alias("capacity_kwh"),
        F.sum("commitment_kwh").alias("commitment_kwh"),
        round_half_even(F.sum("amount_raw")).alias("amount_mcop"),
        F.count_if(F.col("buy_rows") > 0).alias("buy_days"),
        F.count_if(F.col("sell_rows") > 0).alias("sell_days"),
    )


def top_shortfall_plants(spark: SparkSession, root: str, k: int = 10, portfolio=MAIN_PORTFOLIO,
                         start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """The k portfolio plants with the largest total purchase cost over the range."""
    buys = _report_rows(spark, root, portfolio, start_day, end_day).where(F.col("operation") == BUY)
    cost = buys.groupBy("plant").agg((-F.sum("amount_raw")).alias("_cost"), F.count(F.lit(1)).alias("buy_rows"))
    top = cost.orderBy(F.col("_cost").desc(), F.col("plant").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("_cost").desc(), F.col("plant").asc()))
    return top.select(rank.cast("int").alias("rank"), "plant", round_half_even("_cost").alias("cost_mcop"), "buy_rows")


def daily_trade_totals(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                       end_day=END_DAY) -> DataFrame:
    """Per day, the count and value of buy and sell report rows."""
    rows = _report_rows(spark, root, portfolio, start_day, end_day)
    is_buy = F.col("operation") == BUY
    is_sell = F.col("operation") == SELL
    return rows.groupBy("day").agg(
        F.count_if(is_buy).alias("buy_rows"),
        F.count_if(is_sell).alias("sell_rows"),
        round_half_even(F.coalesce(F.sum(F.when(is_buy, F.col("amount_raw"))), F.lit(0.0))).alias("buy_mcop"),
        round_half_even(F.coalesce(F.sum(F.when(is_sell, F.col("amount_raw"))), F.lit(0.0))).alias("sell_mcop"),
        F.count_if(F.col("amount_raw").isNull()).alias("unpriced_rows"),
    )


def _positions(spark, root, portfolio, start_day, end_day) -> DataFrame:
    readings, commitments, _, plants = report.report_inputs(spark, root, portfolio, None, start_day, end_day)
    return report.plant_days(readings, commitments, plants, start_day, end_day)


def rolling_7day_position(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                          end_day=END_DAY) -> DataFrame:
    """Seven-day trailing net energy position per portfolio plant (calendar days)."""
    pos = _positions(spark, root, portfolio, start_day, end_day)
    trailing = Window.partitionBy("plant").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    days = F.count("net_kwh").over(trailing)
    return pos.select(
        "plant", "day", "net_kwh",
        F.when(days > 0, F.sum("net_kwh").over(trailing)).alias("net_7d"),
        days.cast("int").alias("days_7d"),
    )


def revaluation_by_version(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                           end_day=END_DAY, variable=PRICE_VARIABLE) -> DataFrame:
    """Each report plant-day valued at every published version of the daily price."""
    readings, commitments, records, plants = report.report_inputs(spark, root, portfolio, None, start_day, end_day)
    pos = report.plant_days(readings, commitments, plants, start_day, end_day)
    versions = (
        price_ops.in_range(records, "query_day", start_day, end_day)
        .where((F.col("variable") == F.lit(variable)) & F.col("ts").isNotNull())
        .select(F.col("ts").alias("_ts"), "version", "price")
    )
    joined = pos.join(versions, day_start(pos["day"]) == versions["_ts"], "inner")
    amount = value_position("net_kwh", "price")
    return joined.select(
        "plant", "day", "version", "net_kwh", "price",
        round_half_even(amount).alias("amount_mcop"), trade_side(amount).alias("operation"),
    )


def late_data_impact(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                     end_day=END_DAY) -> DataFrame:
    """How late commitment messages changed each report plant-day against what was known at 00:00.

    The message log is read once: each (plant, unit, hour) keeps its last
    message and its last one from before the day began.
    """
    plants = portfolio_ops.portfolio_plants(inputs.members(spark, root), portfolio) if portfolio is not None else None
    messages = dispatch.usable_messages(tables.dispatch_records(spark, root), plants, start_day, end_day)
    begin = day_start(F.to_date("hour"))
    order = F.struct("received_at", "msg_offset")
    hours = messages.groupBy("plant", "unit", "hour").agg(
        F.max_by(F.struct("kwh", "received_at"), order).alias("final"),
        F.max_by(F.struct("kwh"), F.when(F.col("received_at") < begin, order)).alias("early"),
    )
    days = hours.groupBy("plant", F.to_date("hour").alias("day")).agg(
        F.when(F.count("early") > 0, totals.skip_missing_sum("early.kwh")).alias("early_commitment_kwh"),
        totals.skip_missing_sum("final.kwh").alias("final_commitment_kwh"),
        F.count_if(F.col("final.received_at") >= begin).alias("late_messages"),
    ).where(~F.col("early_commitment_kwh").eqNullSafe(F.col("final_commitment_kwh")))
    capacity = totals.capacity_totals(filter_portfolio(inputs.readings(spark, root), plants)).select("plant", "day")
    return days.join(capacity, ["plant", "day"])


def report_reconciliation(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO, start_day=START_DAY,
                          end_day=END_DAY) -> DataFrame:
    """Per portfolio plant, report energy totals against the sums of the underlying readings."""
    readings, commitments, _, plants = report.report_inputs(spark, root, portfolio, None, start_day, end_day)
    readings = computed_once(filter_portfolio(readings.where(F.col("ts").isNotNull()), plants))
    pos = report.plant_days(readings, commitments, plants, start_day, end_day)
    cap_in = (
        readings
        .groupBy("plant").agg(totals.skip_missing_sum("kwh").alias("input_capacity_kwh"))
    )
    com_in = commitments.groupBy("plant").agg(totals.skip_missing_sum("kwh").alias("input_commitment_kwh"))
    rep = pos.groupBy("plant").agg(
        F.sum("capacity_kwh").alias("report_capacity_kwh"),
        F.coalesce(F.sum("commitment_kwh"), F.lit(0.0)).alias("report_commitment_kwh"),
    )
    out = cap_in.join(rep, "plant", "left").join(com_in, "plant", "left")
    a, b = F.col("input_capacity_kwh"), F.col("report_capacity_kwh")
    inp_com = F.coalesce("input_commitment_kwh", F.lit(0.0))
    rep_com = F.coalesce("report_commitment_kwh", F.lit(0.0))
    return out.select(
        "plant", "input_capacity_kwh", "report_capacity_kwh",
        inp_com.alias("input_commitment_kwh"), rep_com.alias("report_commitment_kwh"),
        (inp_com - rep_com).alias("dropped_commitment_kwh"),
        F.coalesce(F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b)), F.lit(False)).alias("capacity_matches"),
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly.

    The draw is a hash of the row's values, its index among identical rows
    and the seed, so it does not depend on partitioning or on the order in
    which shuffled rows arrive.
    """
    cols = df.columns
    dup = Window.partitionBy(*cols).orderBy(F.lit(1))
    keyed = df.withColumn("_dup", F.row_number().over(dup))
    h = F.xxhash64(*[F.col(c) for c in cols], F.col("_dup"), F.lit(seed))
    u = (F.pmod(h, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
    return keyed.where(u < F.lit(fraction)).drop("_dup")


def report_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7,
                  portfolio=MAIN_PORTFOLIO, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """A reproducible random sample of position report rows for manual audit."""
    return sample_rows(report.position_report(spark, root, portfolio, start_day, end_day), fraction, seed)


def portfolio_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Plants that belong to more than one portfolio, with the sorted portfolio ids."""
    pairs = (
        inputs.members(spark, root)
        .where(F.col("plant_code").isNotNull() & F.col("portfolio_id").isNotNull())
        .select("plant_code", "portfolio_id").distinct()
    )
    return (
        pairs.groupBy("plant_code")
        .agg(F.count(F.lit(1)).alias("portfolios"), F.sort_array(F.collect_list("portfolio_id")).alias("ids"))
        .where(F.col("portfolios") >= 2)
    )
