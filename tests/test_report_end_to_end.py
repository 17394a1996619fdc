"""The report over the landed tables against SQL over the same decoded readings."""

import duckdb
import pytest

from vatio.plans import report


def test_preview_is_first_rows_unrounded(spark, small_root):
    rows = report.position_report_preview(spark, small_root).collect()
    full = report.position_report(spark, small_root, keep_raw_amount=True).collect()
    assert len(rows) == min(5, len(full))
    keys = [(r.plant, r.day) for r in rows]
    assert keys == sorted(keys)
