"""The position report on a small hand-built fixture that pins every edge rule."""

import datetime as dt

import pytest

from vatio.plans.report import build_position_report

PLANTS = ["ZPA2", "ZPA3", "ZPA4", "ZPA5", "GVIO", "QUI1", "CHVR"]


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


CAPACITY = [
    ("ZPA2", "2024-07-09 00:00:00", 60000), ("ZPA2", "2024-07-09 23:00:00", 40000),
    ("GVIO", "2024-07-09 00:00:00", 12345678), ("CHVR", "2024-07-09 00:00:00", 1000),
    ("QUI1", "2024-07-09 00:00:00", None), ("ZPA3", "2024-07-09 00:00:00", 1000),
    ("ZPA4", "2024-07-09 00:00:00", 1000), ("ZPA2", "2024-07-10 00:00:00", 1000),
    ("ZPA2", "2024-07-11 00:00:00", 3000), ("ZPA3", "2024-07-12 00:00:00", 2000),
    ("OTRA", "2024-07-09 00:00:00", 999), ("zpa2", "2024-07-09 00:00:00", 999),
    (None, "2024-07-09 00:00:00", 999), ("ZPA2", None, 999),
]
COMMITMENTS = [
    ("ZPA2", "2024-07-09 01:00:00", 30000), ("ZPA2", "2024-07-09 02:00:00", 45000),
    ("GVIO", "2024-07-09 05:00:00", 24345678), ("QUI1", "2024-07-09 05:00:00", 2000),
    ("ZPA3", "2024-07-09 05:00:00", 1001), ("ZPA4", "2024-07-09 05:00:00", 1000),
    ("ZPA5", "2024-07-09 05:00:00", 7000), ("ZPA2", "2024-07-10 05:00:00", 5000),
    ("ZPA2", "2024-07-11 05:00:00", 2000), ("ZPA3", "2024-07-12 05:00:00", None),
]
PRICES = [
    ("2024-07-09 00:00:00", "PPBOGReal", "TXR", 250.456), ("2024-07-09 00:00:00", "OTHER", "TXR", 999),
    ("2024-07-10 00:00:00", "PPBOGReal", "TX1", 999), ("2024-07-10 13:00:00", "PPBOGReal", "TXR", 999),
    ("2024-07-11 00:00:00", "PPBOGReal", "TXR", 125), ("2024-07-11 00:00:00", "PPBOGReal", "TXR", 545),
    ("2024-07-12 00:00:00", "PPBOGReal", "TXR", -50),
]
EXPECTED = [
    ("CHVR", "2024-07-09", 1000.0, None, None, 250.46, None, "Vender"),
    ("GVIO", "2024-07-09", 12345678.0, 24345678.0, -12000000.0, 250.46, -3005.47, "Compra"),
    ("QUI1", "2024-07-09", 0.0, 2000.0, -2000.0, 250.46, -0.5, "Compra"),
    ("ZPA2", "2024-07-09", 100000.0, 75000.0, 25000.0, 250.46, 6.26, "Vender"),
    ("ZPA2", "2024-07-10", 1000.0, 5000.0, -4000.0, None, None, "Vender"),
    ("ZPA2", "2024-07-11", 3000.0, 2000.0, 1000.0, 125.0, 0.12, "Vender"),
    ("ZPA2", "2024-07-11", 3000.0, 2000.0, 1000.0, 545.0, 0.55, "Vender"),
    ("ZPA3", "2024-07-09", 1000.0, 1001.0, -1.0, 250.46, 0.0, "Compra"),
    ("ZPA3", "2024-07-12", 2000.0, 0.0, 2000.0, -50.0, -0.1, "Compra"),
    ("ZPA4", "2024-07-09", 1000.0, 1000.0, 0.0, 250.46, 0.0, "Vender"),
]


@pytest.fixture()
def fixture_inputs(spark):
    readings = spark.createDataFrame(
        [("f", i, p, None, ts(t), ts(t).date() if t else None, None if k is None else float(k))
         for i, (p, t, k) in enumerate(CAPACITY)],
        "file_id string, row_number int, plant string, unit string, ts timestamp_ntz, day date, kwh double")
    commitments = spark.createDataFrame(
        [(p, None, ts(t), ts(t).date(), None if k is None else float(k), ts(t), i)
         for i, (p, t, k) in enumerate(COMMITMENTS)],
        "plant string, unit string, hour timestamp_ntz, day date, kwh double, received_at timestamp_ntz, msg_offset long")
    records = spark.createDataFrame(
        [(ts(t).date(), 1, i, ts(t), v, r, float(p)) for i, (t, v, r, p) in enumerate(PRICES)],
        "query_day date, response_id long, rec_index int, ts timestamp_ntz, variable string, version string, price double")
    return readings, commitments, records


def _rows(df):
    out = []
    for r in df.collect():
        out.append((r.plant, r.day.isoformat(), r.capacity_kwh, r.commitment_kwh, r.net_kwh, r.price,
                    r.amount_mcop, r.operation))
    return sorted(out, key=lambda x: (x[0], x[1], x[5] if x[5] is not None else -1e18))


@pytest.mark.parametrize("as_list", [True, False])
def test_golden_report(spark, fixture_inputs, as_list):
    readings, commitments, records = fixture_inputs
    plants = PLANTS if as_list else spark.createDataFrame([(p,) for p in PLANTS], "plant string")
    rep = build_position_report(readings, commitments, records, plants, "2024-07-09", "2024-07-20")
    assert _rows(rep) == EXPECTED
    assert all(str(r.amount_mcop) != "-0.0" for r in rep.collect())


def test_golden_report_strict(spark, fixture_inputs):
    readings, commitments, records = fixture_inputs
    rep = build_position_report(readings, commitments, records, PLANTS, "2024-07-09", "2024-07-20", strict=True)
    expected = [r for r in EXPECTED if r[3] is not None]
    # Without the null capacity reading QUI1 has no capacity day at all, and ZPA3's
    # all-null commitment day loses its only commitment.
    expected = [r for r in expected if r[0] != "QUI1" and not (r[0] == "ZPA3" and r[1] == "2024-07-12")]
    assert _rows(rep) == expected


def test_report_has_no_python_in_plan(spark, fixture_inputs):
    readings, commitments, records = fixture_inputs
    rep = build_position_report(readings, commitments, records, PLANTS, "2024-07-09", "2024-07-20")
    plan = rep._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
