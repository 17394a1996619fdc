"""Price gap days over the whole covered span, against a brute-force pass in Python."""

import datetime as dt

from vatio.plans import inputs, prices
from vatio.sources import prices as price_source, tables


def test_price_gap_days_over_whole_span(spark, odd_root):
    start, end = dt.date(2024, 7, 1), dt.date(2024, 9, 30)
    got = {(r.day, r.reason) for r in prices.price_gap_days(spark, odd_root, start, end).collect()}
    counted = {r.query_start for r in price_source.counted_responses(tables.market_responses(spark, odd_root)).collect()}
    recs = [r for r in inputs.price_records(spark, odd_root).collect()
            if r.variable == "PPBOGReal" and r.version == "TXR" and r.ts is not None]
    at_midnight = {r.ts.date() for r in recs if r.ts == dt.datetime.combine(r.ts.date(), dt.time())}
    any_time = {r.ts.date() for r in recs}
    expected = set()
    day = start
    while day <= end:
        if day not in at_midnight:
            reason = "no_response" if day not in counted else ("off_midnight" if day in any_time else "missing")
            expected.add((day, reason))
        day += dt.timedelta(days=1)
    assert got == expected
    assert {reason for _, reason in got} >= {"no_response"}
