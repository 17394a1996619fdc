"""Ingest tables can be written again, text numbers keep their digits, and empty inputs replace older ones."""

import datetime as dt
import inspect
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from vatio import schemas
from vatio.plans import portfolios, positions, publish, report
from vatio.sources import xlsx
from vatio.streaming import jobs


def test_cells_that_cannot_be_read_are_null():
    assert xlsx._cell_value("n", "12,5", []) is None and xlsx._cell_value("s", "9", ["a"]) is None
    assert xlsx._cell_value("n", "12.5", []) == 12.5
    assert xlsx.as_timestamp(1e12) is None
    assert xlsx.as_timestamp("2999-01-01 00:00:00") == dt.datetime(2999, 1, 1)


@pytest.mark.parametrize("job", [
    report.position_report, report.position_report_strict, report.position_report_preview, report.position_report_as_of,
    publish.position_report_upsert, publish.position_report_backfill, positions.daily_capacity_totals,
    positions.daily_commitment_totals, positions.hourly_net_position, portfolios.monthly_plant_summary,
    portfolios.top_shortfall_plants, portfolios.daily_trade_totals, portfolios.rolling_7day_position,
    portfolios.revaluation_by_version, portfolios.late_data_impact, portfolios.report_reconciliation, portfolios.report_sample])
def test_jobs_take_a_portfolio(job):
    assert "portfolio" in inspect.signature(job).parameters


def test_a_later_response_without_records_empties_its_day(spark, scratch):
    # made-up responses for one day, landed one after the other
    record = {"fecha": "2024-07-09", "CodigoVariable": "PPBOGReal", "Version": "TXR", "Valor": 100.0}
    folder = os.path.join(scratch, "market_responses.parquet")
    os.makedirs(folder)
    for k, records in enumerate(([record], [])):
        day, table = dt.date(2024, 7, 9), {
            "response_id": pa.array([k], pa.int64()), "dataset_id": [schemas.PRICE_DATASET],
            "fetched_at": pa.array([dt.datetime(2024, 7, 10 + k)], pa.timestamp("us")),
            "http_status": pa.array([200], pa.int32()), "content_type": ["application/json"],
            "body": [json.dumps({"success": True, "result": {"records": records, "total": len(records)}})]}
        pq.write_table(pa.table(table | {"query_start": [day], "query_end": [day]}), os.path.join(folder, f"part-{k}.parquet"))
        jobs.run_price_ingest(spark, scratch, os.path.join(scratch, "out"))
        assert jobs.read_price_table(spark, os.path.join(scratch, "out")).count() == 1 - k
