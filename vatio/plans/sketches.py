"""Approximate summaries: distinct plants, quantiles and heavy hitters.

Each estimate is a mergeable, bounded-memory aggregate computed in the
partial/final aggregation Spark already runs, so a hot group (one plant or
one day holding a large share of rows) never has to be gathered in one
place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from vatio.plans import inputs, positions

# log2 of the HLL sketch's register count: 4096 registers give about 1.6%
# relative error, and small counts are held as exact coupons.
HLL_LG_K = 12
# Rank accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_plant_sketches(commitments: DataFrame) -> DataFrame:
    """Per day, a mergeable HLL sketch of the distinct plant codes (binary)."""
    return commitments.groupBy("day").agg(F.hll_sketch_agg("plant", HLL_LG_K).alias("sketch"))


def approx_distinct_plants_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct plants with counted commitments per day."""
    sketches = distinct_plant_sketches(inputs.commitments(spark, root))
    return sketches.select("day", F.hll_sketch_estimate("sketch").cast("long").alias("plants"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of prices per series and version."""
    recs = inputs.price_records(spark, root).where(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return recs.groupBy("variable", "version").agg(q.alias("_q")).select(
        "variable", "version", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_net_position_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate daily distribution (p10, p50, p90) of plant net positions."""
    pos = positions.plant_day_net_position(spark, root).where(F.col("net_kwh").isNotNull())
    q = F.percentile_approx("net_kwh", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return pos.groupBy("day").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "day", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def heavy_hitter_plants(spark: SparkSession, root: str, share: float = 0.015) -> DataFrame:
    """Plants carrying more than ``share`` of all absolute committed energy.

    Per-plant weights are summed with map-side combine (one pass over the
    messages, then a shuffle of one partial per plant and partition), which
    is the zero-error case of a heavy-hitter summary; the total is a scalar
    subquery over the same weights. A share between the 1% and 2% bounds
    keeps every plant above 2% and none below 1%.
    """
    msgs = inputs.commitments(spark, root).where(F.col("kwh").isNotNull())
    weights = msgs.groupBy("plant").agg(F.sum(F.abs("kwh")).alias("est_kwh"))
    total = weights.agg(F.sum("est_kwh")).scalar()
    return weights.where(F.col("est_kwh") > F.lit(share) * total).select("plant", "est_kwh")
