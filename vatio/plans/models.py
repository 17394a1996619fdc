"""Forecasts, a trade-side classifier, anomaly flags and profile clusters.

Features are built with window functions over each plant's (or the price
series') own history, using only rows strictly before the day predicted.
Model choices are made on training days only, then applied to held-out
days. Windows partition by plant, so a plant's history (one row per day)
is the largest unit of work.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from vatio.functions.time import hour_of
from vatio.plans import inputs, positions, prices as price_plans, report
from vatio.schemas import BUY, MAIN_PORTFOLIO
from vatio.session import computed_once

# Candidate weights of the latest value against the trailing mean.
BLEND_WEIGHTS = (1.0, 0.75, 0.5, 0.25, 0.0)
HOLDOUT_SHARE = 0.2


def _holdout_start(days: DataFrame) -> dt.date | None:
    """The first held-out day: the last 20% of the distinct days (at least one) are held out."""
    distinct = days.select("day").distinct()
    held_out = max(1, math.ceil(distinct.count() * HOLDOUT_SHARE))
    return distinct.orderBy(F.col("day").desc()).limit(held_out).agg(F.min("day")).first()[0]


def _blend(latest: F.Column, mean: F.Column) -> list:
    return [(w, F.when(latest.isNull(), F.lit(None)).otherwise(F.lit(w) * latest + F.lit(1 - w) * F.coalesce(mean, latest)))
            for w in BLEND_WEIGHTS]


def price_forecast_next_day(spark: SparkSession, root: str, trailing_days: int = 7) -> DataFrame:
    """Next-day final price forecasts on held-out recent days.

    Forecast = w * previous price + (1 - w) * mean of the previous
    ``trailing_days`` priced days, with w chosen by the lowest mean absolute
    percentage error on the training days.
    """
    daily = computed_once(price_plans.daily_price_series(spark, root))
    order = Window.orderBy("day")
    prev = F.lag("price", 1).over(order)
    mean = F.avg("price").over(order.rowsBetween(-trailing_days, -1))
    feats = daily.select("day", F.col("price").alias("actual"), prev.alias("_prev"), mean.alias("_mean"))
    cut = _holdout_start(daily)
    cands = F.array(*[F.struct(F.lit(w).alias("w"), c.alias("f")) for w, c in _blend(F.col("_prev"), F.col("_mean"))])
    long = feats.select("day", "actual", F.explode(cands).alias("c")).select("day", "actual", "c.w", "c.f")
    err = F.abs(F.col("f") - F.col("actual")) / F.abs(F.col("actual"))
    train = long.where((F.col("day") < cut) & F.col("f").isNotNull() & (F.col("actual") != 0))
    best = train.groupBy("w").agg(F.avg(err).alias("_mape")).orderBy("_mape", F.col("w").desc()).first()
    w = F.lit(best["w"] if best else 1.0)
    held = feats.where(F.col("day") >= cut)
    forecast = F.when(F.col("_prev").isNull(), F.lit(None)).otherwise(
        w * F.col("_prev") + (F.lit(1.0) - w) * F.coalesce(F.col("_mean"), F.col("_prev")))
    return held.select("day", forecast.alias("forecast"), "actual")


def commitment_forecast(spark: SparkSession, root: str, trailing_days: int = 7) -> DataFrame:
    """Next-day commitment total per plant on held-out recent days.

    Forecast = w * the plant's latest earlier total + (1 - w) * the mean of
    its previous ``trailing_days`` totals (0 for a plant without history),
    with w chosen on the training days by total absolute error.
    """
    tot = computed_once(positions.daily_commitment_totals(spark, root).select(
        "plant", "day", F.col("commitment_kwh").alias("actual")))
    order = Window.partitionBy("plant").orderBy("day")
    prev = F.lag("actual", 1).over(order)
    mean = F.avg("actual").over(order.rowsBetween(-trailing_days, -1))
    feats = tot.select("plant", "day", "actual", prev.alias("_prev"), mean.alias("_mean"))
    cut = _holdout_start(tot)
    cands = F.array(*[F.struct(F.lit(w).alias("w"), F.coalesce(c, F.lit(0.0)).alias("f"))
                      for w, c in _blend(F.col("_prev"), F.col("_mean"))])
    train = feats.where(F.col("day") < cut).select("actual", F.explode(cands).alias("c"))
    best = (train.groupBy(F.col("c.w").alias("w")).agg(F.sum(F.abs(F.col("c.f") - F.col("actual"))).alias("_e"))
            .orderBy("_e", F.col("w").desc()).first())
    w = F.lit(best["w"] if best else 1.0)
    forecast = F.coalesce(w * F.col("_prev") + (F.lit(1.0) - w) * F.coalesce(F.col("_mean"), F.col("_prev")),
                          F.lit(0.0))
    return feats.where(F.col("day") >= cut).select("plant", "day", forecast.alias("forecast"), "actual")


# Candidate prior weights of the overall purchase rate, and slopes of the capacity signal.
PRIOR_WEIGHTS = (0.01, 0.05, 0.25)
GAP_SLOPES = (0.0, 0.25, 0.5, 1.0)
# Training days are scored only once a plant has this many earlier days, as on held-out days.
MIN_HISTORY = 7


def trade_side_classifier(spark: SparkSession, root: str, portfolio=MAIN_PORTFOLIO) -> DataFrame:
    """Probability that a portfolio plant-day will be a purchase, from capacity and history.

    p = sigmoid(logit(smoothed earlier purchase rate of the plant) - b * gap),
    where gap is the log of the day's declared capacity over the plant's mean
    earlier commitment (low capacity against usual commitments means buying).
    Every feature uses earlier days only, so each training day is scored
    out of sample; the prior weight and the slope b are the grid point with
    the lowest mean log loss over the training days on which the plant
    already has a week of history, then applied to the held-out days.
    """
    readings = computed_once(inputs.readings(spark, root))
    bounds = readings.where(F.col("ts").isNotNull()).agg(F.min("day").alias("a"), F.max("day").alias("b")).first()
    _, commitments, records, plants = report.report_inputs(spark, root, portfolio, None, bounds["a"], bounds["b"])
    rows = report.build_position_report(readings, commitments, records, plants, bounds["a"], bounds["b"])
    labels = computed_once(rows.groupBy("plant", "day").agg(
        F.max((F.col("operation") == BUY).cast("int")).alias("label"),
        F.first("capacity_kwh").alias("capacity_kwh"),
        F.first("commitment_kwh").alias("commitment_kwh"),
    ))
    cut = _holdout_start(labels)
    rate_before = labels.where(F.col("day") < cut).agg(F.avg("label")).first()[0]
    overall = F.lit(0.5 if rate_before is None else rate_before)
    earlier = Window.partitionBy("plant").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    mean_commit = F.avg("commitment_kwh").over(earlier)
    gap = F.log1p(F.greatest(F.col("capacity_kwh"), F.lit(0.0))) - F.log1p(F.greatest(mean_commit, F.lit(0.0)))
    feats = labels.select(
        "plant", "day", "label",
        F.coalesce(F.sum("label").over(earlier), F.lit(0)).alias("_buys"),
        F.coalesce(F.count("label").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(gap, F.lit(0.0)).alias("_gap"),
    )

    def prob(w, b):
        rate = (F.col("_buys") + w * overall) / (F.col("_n") + w)
        rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
        z = F.log(rate / (F.lit(1.0) - rate)) - b * F.col("_gap")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    grid = F.array(*[F.struct(F.lit(w).alias("w"), F.lit(b).alias("b"), prob(F.lit(w), F.lit(b)).alias("p"))
                     for w in PRIOR_WEIGHTS for b in GAP_SLOPES])
    p = F.least(F.greatest(F.col("c.p"), F.lit(0.001)), F.lit(0.999))
    loss = -(F.col("label") * F.log(p) + (F.lit(1) - F.col("label")) * F.log(F.lit(1.0) - p))
    train = feats.where((F.col("day") < cut) & (F.col("_n") >= MIN_HISTORY)).select("label", F.explode(grid).alias("c"))
    best = (train.groupBy(F.col("c.w").alias("w"), F.col("c.b").alias("b")).agg(F.avg(loss).alias("_loss"))
            .orderBy("_loss", "b", F.col("w").desc()).first())
    w, b = (F.lit(best["w"]), F.lit(best["b"])) if best else (F.lit(2.0), F.lit(0.0))
    return feats.where(F.col("day") >= cut).select(
        "plant", "day", prob(w, b).alias("p_buy"), F.col("label").cast("int").alias("label"))


def capacity_anomaly_detection(spark: SparkSession, root: str, threshold: float = 6.0, drop_share: float = 0.5) -> DataFrame:
    """Flag hourly capacity readings that a plant can't deliver, that are out of profile or that drop suddenly.

    Profile: per plant, unit and hour of day, the approximate median and
    median absolute deviation of the readings (mergeable sketches, so a
    plant holding many readings is summarised without gathering them).
    A reading beyond the plant's registered capacity, or below zero, is beyond its limit.
    A reading is out of profile when it lies more than ``threshold`` scaled
    MADs from the median; it is a sudden drop when it falls below
    ``drop_share`` of the profile median while the reading one hour
    earlier of the same plant and unit was at or above its own profile median.
    Output: the flagged readings with median_kwh, score and reason.
    """
    from vatio.operators.keys import join_keys

    usable = F.col("plant").isNotNull() & F.col("ts").isNotNull() & F.col("kwh").isNotNull()
    r = computed_once(inputs.readings(spark, root).where(usable)).withColumn("hod", F.hour("ts"))
    keys = ["plant", "unit", "hod"]
    med = r.groupBy(*keys).agg(F.percentile_approx("kwh", 0.5, 1000).alias("median_kwh"))
    dev = join_keys(r, med, keys, "left", null_equal=["unit"]).withColumn(
        "_ad", F.abs(F.col("kwh") - F.col("median_kwh")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_ad", 0.5, 1000).alias("mad_kwh"))
    scored = join_keys(dev, mad, keys, "left", null_equal=["unit"])
    second = F.unix_date(F.to_date("ts")) * 86400 + F.hour("ts") * 3600 + F.minute("ts") * 60 + F.second("ts")
    w = Window.partitionBy("plant", "unit").orderBy(second)
    # repeated readings of one hour stand side by side, so the hour before is looked up by time
    earlier = w.rangeBetween(-3600, -3600)
    prev_ok = F.max(F.col("kwh") >= F.col("median_kwh")).over(earlier)
    scale = F.greatest(F.col("mad_kwh") * F.lit(1.4826), F.lit(1.0))
    score = F.col("_ad") / scale
    drop = (F.col("median_kwh") > 0) & (F.col("kwh") < F.lit(drop_share) * F.col("median_kwh")) & prev_ok
    out = scored.select("file_id", "row_number", "plant", "unit", "ts", "kwh", "median_kwh",
                        score.alias("score"), drop.alias("_drop"))
    limits = inputs.plants(spark, root).groupBy(F.col("plant_code").alias("plant")).agg(
        (F.max("nameplate_mw") * 1000).alias("limit_kwh"))  # for an hour
    out = out.join(limits, "plant", "left")
    beyond = (F.col("kwh") < 0) | (F.col("kwh") > F.col("limit_kwh"))
    reason = (F.when(beyond, F.lit("beyond_limit")).when(F.col("score") > threshold, F.lit("out_of_profile"))
              .when(F.coalesce(F.col("_drop"), F.lit(False)), F.lit("sudden_drop")))
    return out.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("_drop", "limit_kwh")


def plant_profile_clusters(spark: SparkSession, root: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group plants by the shape of their mean daily capacity profile over the 24 hours.

    Each plant's profile is its mean capacity per hour of day divided by its
    overall mean (a shape, independent of size); k-means (Spark ML) groups
    the shapes. Plants that declare no capacity at all form cluster -1.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    r = inputs.readings(spark, root).where(F.col("plant").isNotNull() & F.col("ts").isNotNull())
    hourly = r.groupBy("plant", "day", hour_of("ts").alias("hour")).agg(F.sum("kwh").alias("kwh"))
    prof = hourly.withColumn("h", F.hour("hour")).groupBy("plant").pivot("h", list(range(24))).agg(F.avg("kwh"))
    cols = [str(h) for h in range(24)]
    prof = computed_once(prof.na.fill(0.0, cols))  # one small row for each plant, which the clustering reads many times
    mean = sum(F.col(c) for c in cols) / F.lit(24.0)
    shaped = prof.select("plant", mean.alias("mean_kwh"), *[(F.col(c) / mean).alias(f"h{c}") for c in cols])
    active = shaped.where(F.col("mean_kwh") > 0)
    data = VectorAssembler(inputCols=[f"h{c}" for c in cols], outputCol="features").transform(active)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    clustered = model.transform(data).select("plant", F.col("cluster").cast("int"), "mean_kwh",
                                             F.array(*[F.col(f"h{c}") for c in cols]).alias("profile"))
    idle = shaped.where(~(F.col("mean_kwh") > 0)).select(
        "plant", F.lit(-1).alias("cluster"), "mean_kwh", F.array(*[F.lit(0.0) for _ in cols]).alias("profile"))
    return clustered.unionByName(idle)
