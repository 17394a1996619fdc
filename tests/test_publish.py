import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from vatio import schemas
from vatio.plans import publish, report
from vatio.sinks.csv import as_lines, shortest_number
from vatio.sinks import days, files
from vatio.sinks.days import read_days


def test_csv_lines(spark):
    rows = [
        ("GVIO", dt.date(2024, 7, 9), 12345678.0, 24345678.0, -12000000.0, 250.46, -3005.47, "Compra"),
        ("CHVR", dt.date(2024, 7, 9), 1e16, None, None, 250.46, None, "Vender"),
        ('A"B,C', dt.date(2024, 7, 10), 0.0001, 0.00001, -0.4999, None, -0.0, "Vender"),
        (" x ", None, 2e23, 9007199254740993.0, 0.1 + 0.2, None, 1.5e-7, ""),
    ]
    assert [r.line for r in as_lines(spark.createDataFrame(rows, schemas.REPORT)).collect()] == [
        "GVIO,2024-07-09,12345678.0,24345678.0,-12000000.0,250.46,-3005.47,Compra",
        "CHVR,2024-07-09,1e+16,,,250.46,,Vender",
        '"A""B,C",2024-07-10,0.0001,1e-05,-0.4999,,0.0,Vender',
        " x ,,2e+23,9007199254740992.0,0.30000000000000004,,1.5e-07,",
    ]


def test_numbers_keep_every_digit(spark):
    values = [0.0, -0.5, 1234567.25, 12345678.125, -1e10, 1.5e300, 1e-7, -1.2345678901234567e-5, 123456789.12345679, 0.1, None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(shortest_number("v")).collect()]
    assert [None if t is None else float(t) for t in found] == values
    assert found[4] == "-10000000000.0"


def test_publish_writes_one_ordered_file(spark, mid_root, scratch):
    small_root = mid_root
    first = publish.publish_report(spark, small_root, scratch, "report.csv").first()
    assert first.status == "published" and first.reason is None
    second = publish.publish_report(spark, small_root, scratch, "report.csv").first()
    assert os.listdir(scratch) == ["report.csv"]
    with open(os.path.join(scratch, "report.csv"), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ("CodigoPlanta,Fecha,Capacidad (Kwh),Compromiso (Kwh),Consolidado (Kwh),Valor,"
                        "Compromisos_MMCOP,Operación")
    assert len(lines) - 1 == second.row_count == report.position_report(spark, small_root).count()
    keys = [(line.split(",")[0], line.split(",")[1], float(line.split(",")[5] or "-inf")) for line in lines[1:]]
    assert keys == sorted(keys)
    exported = {r.line_number: r.line for r in publish.report_csv_export(spark, small_root).collect()}
    assert [exported[k] for k in range(1, len(exported) + 1)] == lines


def test_publish_refuses_missing_price_days(spark, small_root, scratch):
    receipt = publish.publish_report(spark, small_root, scratch, "r.csv", start_day="2030-01-01",
                                     end_day="2030-01-02").first()
    assert (receipt.status, receipt.reason, receipt.row_count, receipt.path) == ("failed", "price_day_missing", 0, None)
    assert os.listdir(scratch) == []


def test_progress_stops_at_first_failure(spark, small_root, mid_root, scratch):
    stages = [tuple(r) for r in publish.run_stages(spark, small_root, scratch, start_day="2030-01-01",
                                                   end_day="2030-01-02").collect()]
    assert stages == [(1, "extract_prices", "error")]
    ok = [r.status for r in publish.run_stages(spark, mid_root, scratch).collect()]
    assert ok == ["ok"] * 5 and os.path.exists(os.path.join(scratch, "position_report.csv"))


def test_progress_names_the_stage_that_fails(spark, mid_root, scratch, monkeypatch):
    fails = F.raise_error(F.lit("made up for this test")).cast("double")
    monkeypatch.setattr(report, "position_report", lambda *args: spark.createDataFrame(
        [("A", None, 1.0, 1.0, 0.0, 1.0, 0.0, "Vender")], schemas.REPORT).withColumn("price", fails))
    stages = [tuple(r)[1:] for r in publish.run_stages(spark, mid_root, scratch).collect()]
    assert stages[-1] == ("transform", "error") and len(stages) == 4
    assert os.listdir(scratch) == []


def _report_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_upsert_runs_equal_whole_span(spark, small_root, scratch):
    table = os.path.join(scratch, "table")
    for start, end in [("2024-07-15", "2024-07-20"), ("2024-07-09", "2024-07-14"), ("2024-07-12", "2024-07-16"),
                       ("2024-07-15", "2024-07-20")]:
        publish.upsert_report(spark, small_root, table, start, end)
    got = read_days(spark, table, schemas.REPORT)
    readings, commitments, records, plants = report.report_inputs(spark, small_root, "PF001", None,
                                                                  "2024-07-09", "2024-07-20")
    whole = publish.day_report(readings, commitments, records, plants, "2024-07-09", "2024-07-20")
    assert _report_rows(got) == _report_rows(whole)


def test_upsert_empties_days_without_rows(spark, small_root, scratch):
    table = os.path.join(scratch, "table")
    publish.upsert_report(spark, small_root, table, "2024-07-09", "2024-07-14")
    before = read_days(spark, table, schemas.REPORT)
    assert before.where("day between '2024-07-10' and '2024-07-12'").count() > 0
    publish.upsert_report(spark, small_root, table, "2024-07-10", "2024-07-12", portfolio="no such portfolio")
    after = read_days(spark, table, schemas.REPORT)
    assert _report_rows(after) == _report_rows(before.where("day not between '2024-07-10' and '2024-07-12'"))


def test_upserts_write_only_their_days_and_lose_none(spark, scratch, monkeypatch):
    table = os.path.join(scratch, "table")
    rows = lambda day, kwh: spark.createDataFrame([("A", dt.date.fromisoformat(day), kwh, 0.0, kwh, 1.0, 0.0, "Vender")], schemas.REPORT)
    days.replace_days(rows("2024-07-09", 1.0), table, "2024-07-09", "2024-07-09")
    first = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/run-*/**/*.parquet", recursive=True)}
    rename = files.rename

    def another_run_commits_first(*args):
        monkeypatch.setattr(files, "rename", rename)
        days.replace_days(rows("2024-07-10", 2.0), table, "2024-07-10", "2024-07-10")
        return rename(*args)

    monkeypatch.setattr(files, "rename", another_run_commits_first)
    days.replace_days(rows("2024-07-11", 3.0), table, "2024-07-11", "2024-07-11")
    found = read_days(spark, table, schemas.REPORT)
    assert sorted(r.capacity_kwh for r in found.collect()) == [1.0, 2.0, 3.0] and found.columns == schemas.REPORT_COLUMNS
    assert first == {f: os.stat(f).st_mtime_ns for f in first}


def test_backfill_resumes_without_gaps_or_repeats(spark, small_root, scratch):
    once = os.path.join(scratch, "once")
    resumed = os.path.join(scratch, "resumed")
    span = ("2024-07-09", "2024-07-18")
    all_days = publish.backfill_report(spark, small_root, once, *span)
    assert len(all_days) == 10
    first = publish.backfill_report(spark, small_root, resumed, *span, max_days=3)
    second = publish.backfill_report(spark, small_root, resumed, *span, max_days=4)
    third = publish.backfill_report(spark, small_root, resumed, *span)
    assert len(first) == 3 and len(second) == 4 and len(third) == 3
    assert sorted(first + second + third) == sorted(all_days)
    assert publish.backfill_report(spark, small_root, resumed, *span) == []
    assert _report_rows(publish.read_report_table(spark, once)) == _report_rows(
        publish.read_report_table(spark, resumed))


@pytest.mark.parametrize("at_once", [366, 40])
def test_backfill_computes_days_together_and_each_as_its_own_report(spark, odd_root, scratch, monkeypatch, at_once):
    build, calls = publish.day_report, []
    monkeypatch.setattr(publish, "DAYS_AT_ONCE", at_once)
    monkeypatch.setattr(publish, "day_report", lambda *args: calls.append(args[-2:]) or build(*args))
    table = os.path.join(scratch, "together")
    done = publish.backfill_report(spark, odd_root, table)
    assert len(calls) == -(-len(done) // at_once)
    found = publish.read_report_table(spark, table)
    readings, commitments, records, plants = publish.report.report_inputs(spark, odd_root, start_day=None, end_day=None)
    for day in (done[0], done[len(done) // 2], "2024-07-10"):
        assert _report_rows(found.where(f"day = '{day}'")) == _report_rows(build(readings, commitments, records, plants, day, day))


def test_backfill_takes_prices_from_the_response_for_the_day(spark, scratch, monkeypatch):
    """A response for one day may also hold the next midnight, which must not price the next day a second time."""
    day, midnight = dt.date(2024, 7, 9), dt.datetime(2024, 7, 9)
    one = dt.timedelta(1)
    readings = spark.createDataFrame([("A", midnight + k * one, day + k * one, 5.0) for k in (0, 1)],
                                     "plant string, ts timestamp_ntz, day date, kwh double")
    commitments = spark.createDataFrame([("A", midnight, day, 2.0)], "plant string, hour timestamp_ntz, day date, kwh double")
    records = spark.createDataFrame([(day + a * one, midnight + b * one, schemas.PRICE_VARIABLE, schemas.PRICE_VERSION, p)
                                     for a, b, p in ((0, 0, 1.0), (0, 1, 2.0), (1, 1, 3.0))],
                                    "query_day date, ts timestamp_ntz, variable string, version string, price double")
    monkeypatch.setattr(publish.report, "report_inputs", lambda *_: (readings, commitments, records, None))
    table = os.path.join(scratch, "midnight")
    assert publish.backfill_report(spark, "", table, day, day + 2 * one) == ["2024-07-09", "2024-07-10", "2024-07-11"]
    assert sorted((r.day, r.price) for r in publish.read_report_table(spark, table).collect()) == [(day, 1.0), (day + one, 3.0)]
    assert publish.backfill_report(spark, "", table, day, day + 2 * one) == []
