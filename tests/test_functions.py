import datetime as dt

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from vatio.functions import iso_timestamp, round_half_even, trade_side
from vatio.functions.time import hour_of


def test_round_half_even_matches_numpy(spark):
    values = [0.125, 0.545, -0.001, -0.004, 2.675, 1.005, 3005.4725, -3005.475, 12345678.905, 0.0, -0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    for v, g in zip(values, got):
        if v is None:
            assert g is None
        else:
            expected = float(np.round(v, 2)) + 0.0
            assert g == expected and str(g) != "-0.0"


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10_000_000, max_value=10_000_000), min_size=1, max_size=30))
def test_round_half_even_property(spark, ints):
    values = [i / 1000.0 for i in ints]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]


def test_trade_side(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (None,), (5.0,), (float("nan"),)], "a double")
    assert [r[0] for r in df.select(trade_side("a")).collect()] == ["Compra", "Vender", "Vender", "Vender", "Vender"]


def test_iso_timestamp(spark):
    rows = ["2024-07-09T01:00:00", "2024-07-09 02:00:00", "2024-07-09T03:00:00.000", "2024", "junk", None,
            "2024-07-09"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(iso_timestamp("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 7, 9, 1), dt.datetime(2024, 7, 9, 2), dt.datetime(2024, 7, 9, 3)]
    assert got[3:] == [None, None, None, None]
    with_date = [r[0] for r in df.select(iso_timestamp("t", date_only_ok=True)).collect()]
    assert with_date[6] == dt.datetime(2024, 7, 9)


def test_hour_of_keeps_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 7, 9, 13, 59, 59),)], "t timestamp_ntz")
    row = df.select(hour_of("t").alias("h")).first()
    assert row.h == dt.datetime(2024, 7, 9, 13)
    assert dict(df.select(hour_of("t").alias("h")).dtypes)["h"] == "timestamp_ntz"
