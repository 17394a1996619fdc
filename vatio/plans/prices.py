"""Spot price jobs: the feed's landed responses, ingest, and daily price analytics.

Price tables grow with days covered, not with plants or readings, so jobs
that need a whole daily series in order (medians over trailing days, carry
forward) run one window over it; the series holds one row per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio.functions.time import day_start
from vatio.operators import prices as price_ops
from vatio.plans import inputs
from vatio.schemas import END_DAY, PRICE_DATASET, PRICE_VARIABLE, PRICE_VERSION, START_DAY
from vatio.sources import prices, tables


def day_range(start_day, end_day) -> DataFrame:
    """One row per day from start_day to end_day inclusive (column ``day``)."""
    from pyspark.sql import SparkSession as _S

    spark = _S.getActiveSession()
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start_day)), F.to_date(F.lit(end_day)), F.expr("INTERVAL 1 DAY"))).alias("day")
    )


def scan_price_feed(spark: SparkSession, root: str, dataset=PRICE_DATASET, start_day=START_DAY,
                    end_day=END_DAY) -> DataFrame:
    """Landed responses of one dataset whose requested day lies in the range, whatever their status."""
    return prices.scan_price_feed(tables.market_responses(spark, root), dataset, start_day, end_day)


def feed_status(spark: SparkSession, root: str, dataset=PRICE_DATASET) -> DataFrame:
    """For every landed response of the price dataset, whether it delivered usable records."""
    return prices.feed_status(tables.market_responses(spark, root), dataset)


def unwrap_price_records(spark: SparkSession, root: str, dataset=PRICE_DATASET) -> DataFrame:
    """Every successful response flattened to one row per record, re-fetches included."""
    return prices.unwrap_price_records(tables.market_responses(spark, root), dataset)


def price_feed_ingest(spark: SparkSession, root: str, dataset=PRICE_DATASET) -> DataFrame:
    """Typed price records of the latest usable response of each day (lazy; see ``sinks.tables``)."""
    return inputs.price_records(spark, root, dataset)


def daily_spot_price(spark: SparkSession, root: str, variable=PRICE_VARIABLE, version=PRICE_VERSION) -> DataFrame:
    """One price series and version as a (query_day, ts, price) lookup, repeats kept."""
    return price_ops.price_lookup(inputs.price_records(spark, root), variable, version)


def price_version_spread(spark: SparkSession, root: str, variable=PRICE_VARIABLE) -> DataFrame:
    """Preliminary (TX1, TX2) against final (TXR) daily prices per requested day."""
    recs = inputs.price_records(spark, root).where(F.col("variable") == F.lit(variable))

    def mean_of(v: str):
        return F.avg(F.when(F.col("version") == F.lit(v), F.col("price")))

    per_day = recs.groupBy("query_day").agg(
        mean_of("TXR").alias("price_txr"), mean_of("TX1").alias("price_tx1"), mean_of("TX2").alias("price_tx2")
    )
    return per_day.where(
        F.col("price_txr").isNotNull() & (F.col("price_tx1").isNotNull() | F.col("price_tx2").isNotNull())
    ).select(
        "query_day", "price_txr", "price_tx1", "price_tx2",
        (F.col("price_txr") - F.col("price_tx1")).alias("spread_tx1"),
        (F.col("price_txr") - F.col("price_tx2")).alias("spread_tx2"),
    )


def price_gap_days(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY,
                   variable=PRICE_VARIABLE, version=PRICE_VERSION) -> DataFrame:
    """Days of the range whose price can't be matched at midnight, with the reason."""
    responses = tables.market_responses(spark, root)
    counted = (
        prices.counted_responses(price_ops.in_range(responses, "query_start", start_day, end_day))
        .select(F.col("query_start").alias("day")).withColumn("_counted", F.lit(True))
    )
    series = price_ops.select_price_series(inputs.price_records(spark, root), variable, version).where(
        F.col("ts").isNotNull())
    per_day = series.groupBy(F.to_date("ts").alias("day")).agg(
        F.max(F.col("ts") == day_start(F.to_date("ts"))).alias("_midnight"),
    )
    days = day_range(start_day, end_day)
    joined = days.join(counted, "day", "left").join(per_day, "day", "left")
    reason = (
        F.when(F.col("_counted").isNull(), F.lit("no_response"))
        .when(F.col("_midnight").isNotNull(), F.lit("off_midnight"))
        .otherwise(F.lit("missing"))
    )
    return joined.where(~F.coalesce(F.col("_midnight"), F.lit(False))).select("day", reason.alias("reason"))


def duplicate_price_days(spark: SparkSession, root: str, variable=PRICE_VARIABLE, version=PRICE_VERSION) -> DataFrame:
    """Times with more than one final price record, which make report rows fan out."""
    lookup = daily_spot_price(spark, root, variable, version).where(F.col("ts").isNotNull())
    return lookup.groupBy("ts").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    ).where(F.col("records") >= 2)


def monthly_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statistics per spot price series and version."""
    recs = inputs.price_records(spark, root)
    return recs.groupBy("variable", "version", F.trunc("query_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.count_distinct("query_day").alias("days"),
    )


def daily_price_series(spark: SparkSession, root: str, variable=PRICE_VARIABLE, version=PRICE_VERSION) -> DataFrame:
    """Daily price (mean of the records stamped at the day's 00:00) for every day that has one."""
    return price_ops.daily_prices(daily_spot_price(spark, root, variable, version))


def price_spike_days(spark: SparkSession, root: str, factor: float = 1.5, window: int = 30, min_days: int = 10,
                     variable=PRICE_VARIABLE, version=PRICE_VERSION) -> DataFrame:
    """Days whose daily price exceeds ``factor`` times the median of the preceding ``window`` days.

    Each daily price is sent forward to the ``window`` days it is a baseline
    for (an equi-join key, not a range join), and the exact median is an
    aggregate per target day, so the work is linear in days times window.
    """
    daily = daily_price_series(spark, root, variable, version)
    forward = daily.select("day", F.col("price").alias("_p"), F.explode(F.sequence(F.lit(1), F.lit(window))).alias("_k"))
    forward = forward.select(F.date_add("day", F.col("_k")).alias("day"), "_p")
    base = forward.groupBy("day").agg(
        F.percentile("_p", F.lit(0.5)).alias("baseline"), F.count("_p").alias("_n"))
    return daily.join(base, "day").where(
        (F.col("_n") >= min_days) & (F.col("price") > F.lit(factor) * F.col("baseline"))
    ).select("day", "price", "baseline", (F.col("price") / F.col("baseline")).alias("ratio"))


def price_gap_fill(spark: SparkSession, root: str, start_day=START_DAY, end_day=END_DAY) -> DataFrame:
    """Daily final price for every day of the range, carrying the last known price forward."""
    daily = daily_price_series(spark, root).select("day", "price", F.col("day").alias("source_day"))
    upto = daily.where(F.col("day") <= F.to_date(F.lit(end_day)))
    days = day_range(start_day, end_day).select(
        "day", F.lit(None).cast("double").alias("price"), F.lit(None).cast("date").alias("source_day"))
    both = upto.unionByName(days)
    # A day's own price row sorts before its range row, so the range row sees it.
    carry = Window.orderBy("day", F.col("source_day").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    filled = both.select(
        "day",
        F.last("source_day", ignorenulls=True).over(carry).alias("source_day"),
        F.col("source_day").isNull().alias("_range_row"),
    )
    out = filled.where(F.col("_range_row")).join(daily.select("source_day", F.col("price")), "source_day", "left")
    return out.select(
        "day", "price", "source_day",
        (F.col("source_day").isNotNull() & (F.col("source_day") != F.col("day"))).alias("filled"),
    )


def price_refetch_days(spark: SparkSession, root: str, dataset=PRICE_DATASET, start_day=START_DAY,
                       end_day=END_DAY) -> DataFrame:
    """Days of the range with no usable price response yet, to be requested again."""
    scanned = prices.with_envelope(
        prices.scan_price_feed(tables.market_responses(spark, root), dataset, start_day, end_day))
    usable = (F.col("http_status") == 200) & F.coalesce(F.size("records") > 0, F.lit(False))
    latest = F.max_by("http_status", F.struct("fetched_at", "response_id"))
    per_day = scanned.groupBy(F.col("query_start").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"), latest.alias("last_status"), F.max(usable).alias("_usable"),
    )
    return (
        day_range(start_day, end_day).join(per_day, "day", "left")
        .where(~F.coalesce(F.col("_usable"), F.lit(False)))
        .select("day", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status")
    )


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How current each landed dataset is: latest day, number of days, landing delay."""
    ok = tables.market_responses(spark, root).where(F.col("http_status") == 200)
    lag = F.timestamp_diff("MICROSECOND", day_start(F.date_add("query_end", 1)), F.col("fetched_at")) / F.lit(3.6e9)
    return ok.withColumn("_lag", lag).groupBy("dataset_id").agg(
        F.max("query_end").alias("latest_day"),
        F.count(F.lit(1)).alias("responses"),
        F.count_distinct("query_start").alias("days"),
        F.median("_lag").alias("median_lag_hours"),
        F.max("_lag").alias("max_lag_hours"),
    )
