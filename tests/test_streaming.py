"""Streaming jobs over a landed folder that grows file by file, with restarts."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from vatio.plans import inputs
from vatio.streaming import jobs


def _land(small_root, scratch, parts: int):
    """Copy the small tables into a landing root whose dispatch log is a folder of files in offset order."""
    land = os.path.join(scratch, "landed")
    os.makedirs(os.path.join(land, "dispatch_records.parquet"))
    for name in ["plants", "portfolio_members", "market_responses", "capacity_workbooks"]:
        pq.write_table(pq.read_table(f"{small_root}/{name}.parquet"), os.path.join(land, f"{name}.parquet"))
    log = pq.read_table(f"{small_root}/dispatch_records.parquet").sort_by("msg_offset")
    size = (log.num_rows + parts - 1) // parts
    chunks = [log.slice(i * size, size) for i in range(parts)]
    return land, chunks


def _add(land, chunks, i):
    pq.write_table(chunks[i], os.path.join(land, "dispatch_records.parquet", f"part-{i:03d}.parquet"))


def _brute_force_alerts(spark, root):
    import pandas as pd

    from vatio.operators import totals
    from vatio.sources import dispatch, tables

    cap = {(r.plant, r.day): r.capacity_kwh for r in totals.capacity_totals(inputs.readings(spark, root)).collect()}
    msgs = dispatch.parse_messages(tables.dispatch_records(spark, root)).where("reason is null").toPandas()
    msgs = msgs.sort_values("msg_offset", kind="stable")
    state, alerts = {}, {}
    for m in msgs.itertuples():
        key = (m.plant, m.hour.date())
        if key not in cap:
            continue
        slot = (None if m.unit is None else m.unit, m.hour)
        entries = state.setdefault(key, {})
        cur = entries.get(slot)
        if cur is not None and m.received_at < cur[0]:
            continue
        entries[slot] = (m.received_at, None if pd.isna(m.kwh) else m.kwh)
        total = sum(v[1] for v in entries.values() if v[1] is not None)
        if key not in alerts and total > cap[key]:
            alerts[key] = (m.plant, m.hour.date(), m.msg_offset, total, cap[key])
    return sorted(alerts.values())


def test_shortfall_alerts_match_sequential_replay(spark, small_root, scratch):
    land, chunks = _land(small_root, scratch, 3)
    out = os.path.join(scratch, "out")
    for i in range(3):
        _add(land, chunks, i)
        jobs.run_shortfall_alerts(spark, land, out, max_files_per_trigger=1)
    rows = jobs.read_shortfall_alerts(spark, out).collect()
    got = sorted((r.plant, r.day, r.alert_offset, r.committed_kwh, r.capacity_kwh) for r in rows)
    assert got == _brute_force_alerts(spark, small_root)
