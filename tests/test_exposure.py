import datetime as dt

from vatio import schemas
from vatio.plans import exposure, positions, report


def day(k):
    return dt.date(2024, 7, k)


def hour(k):
    return dt.datetime(2024, 7, 9, k)


def test_hours_are_valued_before_they_are_added(spark):
    hours = spark.createDataFrame(
        [("A", day(9), hour(0), -1000.0), ("A", day(9), hour(1), 500.0), ("A", day(9), hour(2), -20.0), ("B", day(9), hour(0), 0.0)],
        "plant string, day date, hour timestamp_ntz, net_kwh double")
    series = spark.createDataFrame(
        [(hour(0), 100.0), (hour(0), 300.0), (hour(0), None), (hour(1), 400.0), (hour(2), None)], "ts timestamp_ntz, price double")
    assert {tuple(r) for r in exposure.value_hours(hours, series).collect()} == {
        ("A", day(9), 1020.0, 0.2, 500.0, 0.2, 1), ("B", day(9), 0.0, 0.0, 0.0, 0.0, 0)}


def test_hourly_energy_adds_up_to_the_net_position(spark, small_root):
    found = {(r.plant, r.day): r.sell_kwh - r.buy_kwh for r in exposure.hourly_position_value(spark, small_root).collect()}
    hours = positions.hourly_net_position(spark, small_root).where("net_kwh is not null and date(hour) between '2024-07-09' and '2024-07-20'")
    expected = {(r.plant, r.day): r.net for r in hours.groupBy("plant", hours.hour.cast("date").alias("day")).agg(
        {"net_kwh": "sum"}).toDF("plant", "day", "net").collect()}
    assert found.keys() == expected.keys() and found
    assert all(abs(found[k] - expected[k]) < 1e-3 for k in found)


def test_losses_match_every_outcome(spark):
    prices = {1: 100.0, 2: 150.0, 3: 120.0, 4: 0.0, 5: 90.0, 6: 99.0, 8: 50.0, 9: 40.0, 10: 44.0}
    held = [("P", day(k), net) for k, net in ((1, 5e6), (2, -3e6), (3, 0.0), (7, 1e6), (8, None))]
    moves = [prices[k] / prices[k - 1] - 1 for k in prices if prices.get(k - 1)]
    for percent in (5, 40, 100):
        k = -(-percent * len(moves) // 100)
        expected = set()
        for name, on, net in held:
            if net is not None and on.day in prices:
                value = net * prices[on.day] / 1e6
                expected.add((name, on, value, len(moves), max(0.0, -sorted(value * m for m in moves)[k - 1])))
        found = exposure.price_risk(
            spark.createDataFrame(held, "portfolio_id string, day date, net_kwh double"),
            spark.createDataFrame([(day(k), p) for k, p in prices.items()], "day date, price double"), percent)
        assert {tuple(r) for r in found.collect()} == expected


def test_no_price_moves_give_no_loss(spark):
    held = spark.createDataFrame([("P", day(1), 1e6)], "portfolio_id string, day date, net_kwh double")
    found = exposure.price_risk(held, spark.createDataFrame([(day(1), 7.0)], "day date, price double"), 5)
    assert [tuple(r) for r in found.collect()] == [("P", day(1), 7.0, 0, None)]


def test_changed_rows_cancel_equal_ones(spark):
    def rows(*found):
        return spark.createDataFrame([("A", day(d), c, None, None, p, None, "Vender") for d, c, p in found], schemas.REPORT)

    old = rows((1, 1.0, 5.0), (1, 1.0, 5.0), (2, 0.1 + 0.2, None), (3, 1.0, 7.0), (4, 1.0, 7.0))
    new = rows((1, 1.0, 5.0), (2, 0.3, None), (3, 2.0, 7.0), (5, 1.0, None))
    found = report.changed_rows(report.left_over_rows(old, new))
    assert {(r.day.day, r.seq, r.change, r.old_capacity_kwh, r.new_capacity_kwh) for r in found.collect()} == {
        (1, 1, "removed", 1.0, None), (3, 1, "changed", 1.0, 2.0), (4, 1, "removed", 1.0, None), (5, 1, "added", None, 1.0)}


def test_equal_moments_differ_in_nothing(spark, small_root):
    moment = "2024-07-16 00:00:00"
    assert report.position_report_diff(spark, small_root, old_as_of=moment, new_as_of=moment).isEmpty()


def test_capture_prices_by_hand(spark):
    # made-up prices and commitments: a repeated hour, an unpriced one, missing and zero energy
    at = lambda hour, month=7: dt.datetime(2024, month, 1, hour)
    series = spark.createDataFrame([(at(0), 100.0), (at(1), 200.0), (at(1), 400.0), (at(2), None), (at(0, 8), 0.0)], "ts timestamp_ntz, price double")
    sold = spark.createDataFrame([("A", at(0), 1.0), ("A", at(1), 3.0), ("A", at(2), 9.0), ("B", at(1), 0.0), ("B", at(0), None),
                                  (None, at(0), 2.0), ("A", at(0, 8), 5.0), ("C", None, 1.0)], "plant string, hour timestamp_ntz, kwh double")
    found = {(r.plant, r.month.month): tuple(r)[2:] for r in exposure.capture_prices(sold, series).collect()}
    assert found == {("A", 7): (4.0, 250.0, 200.0, 1.25), ("B", 7): (0.0, None, 200.0, None), (None, 7): (2.0, 100.0, 200.0, 0.5),
                     ("A", 8): (5.0, 0.0, 0.0, None)}
