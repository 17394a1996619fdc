"""Every plain job on one small landing folder, against rows worked out by hand.

The tables are made up for the test. They hold a declared null, a plant missing
from the registry, a retired one, a code with stray case and space, a message
that replaces an earlier one late, rejected items, and a day with two prices.
"""

import datetime as dt
import json

import pytest

from vatio import schemas
from vatio.plans import models, portfolios, report
from xlsx_maker import workbook

D8, D9, D10, D15 = (dt.date(2024, 7, d) for d in (8, 9, 10, 15))
JULY = dt.date(2024, 7, 1)


def at(day, hour=0):
    return dt.datetime(2024, 7, day, hour)


def _sheet(*rows):
    head = {6: [None, "CODIGO", "FECHA", "CAPACIDAD (Kwh)", "UNIDAD"]}
    return bytearray(workbook(head | {7 + i: [i, plant, str(ts), kwh] for i, (plant, ts, kwh) in enumerate(rows)}))


def _body(*records):
    keys = ("Fecha", "CodigoVariable", "Version", "Valor")
    return json.dumps({"result": {"records": [dict(zip(keys, r)) for r in records]}})


FIRST = _sheet(("A1", at(9), 60.0), ("A1", at(9, 1), 110.0), ("B1", at(9), 100.0))
SECOND = _sheet(("A1", at(9), 60.0), ("A1", at(9, 1), 120.0), ("A1", at(10), 50.0), ("B1", at(9), 100.0),
                ("B1", at(9, 1), 20.0), ("B1", at(10), None))
OTHER = _sheet(("C1", at(10), 40.0), ("D9", at(9), 10.0))
SERIES = "PPBOGReal"
LANDED = {
    "plants": [("A1", "a", "AGT1", "HIDRO", 0.1, "r", None, None, None), ("B1", "b", "AGT1", "SOLAR", 1.0, "r", None, None, None),
               ("C1", "c", "AGT2", "HIDRO", 1.0, "r", None, D10, None)],
    "portfolio_members": [("PF001", "A1", None, None, None), ("PF001", "B1", None, None, None),
                          ("PF002", "A1", None, None, None), ("PF002", "C1", None, None, None)],
    "capacity_workbooks": [
        ("w1", "AGT1", "capacidad_AGT1_20240708.xlsx", at(7, 12), FIRST), ("w2", "AGT1", "capacidad_AGT1_20240708.xlsx", at(7, 18), SECOND),
        ("w3", "AGT2", "capacidad_AGT2_20240708.xlsx", at(8, 9), OTHER), ("w4", "AGT2", "capacidad_AGT2_20240715.xlsx", at(8, 10), bytearray(b"<html>"))],
    "dispatch_records": [
        (1, at(8, 20), "2024-07-09T00:00:00", "A1", None, 80.0), (2, at(8, 20), "2024-07-09T01:00:00", "A1", None, 70.0),
        (3, at(9, 5), "2024-07-09T01:00:00", "A1", None, 150.0), (4, at(8, 20), "2024-07-09T00:00:00", "B1", None, 30.0),
        (5, at(8, 20), "2024-07-10T00:00:00", "C1", None, None), (6, at(8, 20), "2024-07-09T00:00:00", "a1 ", None, 5.0),
        (7, at(8, 20), "2024-07-09T00:00:00", None, None, 1.0), (8, at(8, 20), "soon", "A1", None, 1.0)],
    "market_responses": [
        (1, schemas.PRICE_DATASET, D9, D9, at(8), 200, "json", _body(
            ("2024-07-09", SERIES, "TXR", 1e6), ("2024-07-09", SERIES, "TXR", 2e6), ("2024-07-09", SERIES, "TX1", 5e5))),
        (2, schemas.PRICE_DATASET, D10, D10, at(10), 200, "json", _body(("2024-07-10", SERIES, "TXR", 1e6)))],
}


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    for name, rows in LANDED.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


REPORT = [
    ("A1", D9, 180.0, 230.0, -50.0, 1e6, -50.0, "Compra"), ("A1", D9, 180.0, 230.0, -50.0, 2e6, -100.0, "Compra"),
    ("A1", D10, 50.0, None, None, 1e6, None, "Vender"),
    ("B1", D9, 120.0, 30.0, 90.0, 1e6, 90.0, "Vender"), ("B1", D9, 120.0, 30.0, 90.0, 2e6, 180.0, "Vender"),
    ("B1", D10, 0.0, None, None, 1e6, None, "Vender"),
]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_report_in_mid_stream_knows_only_what_had_landed(spark, landed):
    rows = report.position_report_as_of(spark, landed, "2024-07-09 00:00:00").where("plant = 'A1'").collect()
    assert _sorted(rows) == _sorted([
        ("A1", D9, 180.0, 150.0, 30.0, 1e6, 30.0, "Vender"), ("A1", D9, 180.0, 150.0, 30.0, 2e6, 60.0, "Vender"),
        ("A1", D10, 50.0, None, None, None, None, "Vender")])


def test_sample_keeps_all_none_or_the_same_rows(spark, landed):
    def sample(fraction):
        return _sorted(portfolios.report_sample(spark, landed, fraction).collect())

    assert sample(1.0) == _sorted(REPORT) and sample(0.0) == []
    half = sample(0.5)
    assert half == sample(0.5) and set(half) <= set(REPORT)


def test_sudden_drop_is_flagged(spark, tmp_path):
    steady = [("B1", at(day, hour), 100.0) for day in range(1, 8) for hour in (0, 1)]
    rows = [*steady, ("B1", at(8), 100.0), ("B1", at(8, 1), 97.0), ("B1", at(9, 1), 40.0)]  # no reading one hour before the last
    upload = ("w", "AGT1", "capacidad_AGT1_20240701.xlsx", at(1), _sheet(*rows, ("B1", at(10), 100.0), ("B1", at(10, 1), 45.0)))
    for name, found in {"capacity_workbooks": [upload], "plants": LANDED["plants"]}.items():
        spark.createDataFrame(found, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    flagged = models.capacity_anomaly_detection(spark, str(tmp_path), threshold=1000.0).collect()
    assert [(r.ts, r.reason) for r in flagged] == [(at(10, 1), "sudden_drop")]


def test_plants_of_one_shape_share_a_cluster(spark, tmp_path):
    shapes = {"day": range(8, 18), "night": (0, 1, 2, 3, 22, 23), "none": ()}
    rows = [(f"{shape}{size}", at(9, hour), float(size) if hour in hours else 0.0)
            for shape, hours in shapes.items() for size in (10, 500) for hour in range(24)]
    upload = ("w", "AGT1", "capacidad_AGT1_20240708.xlsx", at(7), _sheet(*rows))
    spark.createDataFrame([upload], schemas.CAPACITY_WORKBOOKS).write.parquet(f"{tmp_path}/capacity_workbooks.parquet")
    found = {r.plant: r.cluster for r in models.plant_profile_clusters(spark, str(tmp_path), k=2).collect()}
    assert found["day10"] == found["day500"] != found["night10"] == found["night500"]
    assert found["none10"] == found["none500"] == -1 and min(found["day10"], found["night10"]) >= 0
