"""Approximate summaries within their error bounds, and models against their naive baselines."""

import math

from pyspark.sql import functions as F

from vatio.plans import inputs, models, positions, sketches


def test_distinct_plants_within_bounds(spark, mid_root):
    est = {r.day: r.plants for r in sketches.approx_distinct_plants_per_day(spark, mid_root).collect()}
    exact = {r.day: r.n for r in inputs.commitments(spark, mid_root).groupBy("day").agg(
        F.count_distinct("plant").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert abs(est[day] - n) <= 1
        else:
            assert abs(est[day] - n) <= 0.10 * n


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    k = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - k) <= tol for r in ranks)


def test_net_position_quantiles_within_rank_bounds(spark, mid_root):
    pos = positions.plant_day_net_position(spark, mid_root).where(F.col("net_kwh").isNotNull())
    values = {}
    for r in pos.collect():
        values.setdefault(r.day, []).append(r.net_kwh)
    for r in sketches.approx_net_position_quantiles(spark, mid_root).collect():
        assert r.n == len(values[r.day])
        for q, got in [(0.1, r.p10), (0.5, r.p50), (0.9, r.p90)]:
            assert _rank_ok(values[r.day], q, got)


def test_heavy_hitters_bounds(spark, mid_root):
    msgs = inputs.commitments(spark, mid_root).where(F.col("kwh").isNotNull())
    weights = {r.plant: r.w for r in msgs.groupBy("plant").agg(F.sum(F.abs("kwh")).alias("w")).collect()}
    total = sum(weights.values())
    got = {r.plant: r.est_kwh for r in sketches.heavy_hitter_plants(spark, mid_root).collect()}
    for plant, w in weights.items():
        if w > 0.02 * total:
            assert plant in got
        if w < 0.01 * total:
            assert plant not in got
    for plant, est in got.items():
        assert abs(est - weights[plant]) <= 0.01 * total


def test_commitment_forecast_beats_naive(spark, mid_root):
    rows = models.commitment_forecast(spark, mid_root).collect()
    totals = positions.daily_commitment_totals(spark, mid_root).collect()
    history = {}
    for r in totals:
        history.setdefault(r.plant, []).append((r.day, r.commitment_kwh))
    err, naive = 0.0, 0.0
    for r in rows:
        earlier = [v for d, v in sorted(history[r.plant]) if d < r.day]
        naive += abs((earlier[-1] if earlier else 0.0) - r.actual)
        err += abs(r.forecast - r.actual)
    assert rows and err <= naive


def test_price_forecast_within_naive_plus_two_points(spark, mid_root):
    rows = sorted(models.price_forecast_next_day(spark, mid_root).collect(), key=lambda r: r.day)
    from vatio.plans.prices import daily_price_series

    daily = sorted((r.day, r.price) for r in daily_price_series(spark, mid_root).collect())
    prev = {d: daily[i - 1][1] for i, (d, _) in enumerate(daily) if i > 0}
    mape = sum(abs(r.forecast - r.actual) / abs(r.actual) for r in rows) / len(rows)
    naive = sum(abs(prev[r.day] - r.actual) / abs(r.actual) for r in rows) / len(rows)
    assert mape <= naive + 0.02


def test_trade_side_classifier_beats_rate_baseline(spark, mid_root):
    rows = models.trade_side_classifier(spark, mid_root).collect()
    held = {(r.plant, r.day) for r in rows}
    from vatio.plans import report

    days = inputs.readings(spark, mid_root).agg(F.min("day"), F.max("day")).first()
    labels = report.position_report(spark, mid_root, "PF001", days[0], days[1]).groupBy("plant", "day").agg(
        F.max((F.col("operation") == "Compra").cast("int")).alias("label")).collect()
    hist = sorted((r.plant, r.day, r.label) for r in labels)
    first_held = min(d for _, d in held)
    train = [x for x in hist if x[1] < first_held]
    overall = sum(x[2] for x in train) / max(1, len(train))

    def clip(p):
        return min(max(p, 0.001), 0.999)

    def loss(p, y):
        p = clip(p)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model_loss = sum(loss(r.p_buy, r.label) for r in rows) / len(rows)
    base = 0.0
    for r in rows:
        earlier = [x[2] for x in hist if x[0] == r.plant and x[1] < r.day]
        base += loss(sum(earlier) / len(earlier) if earlier else overall, r.label)
    assert model_loss <= base / len(rows)
