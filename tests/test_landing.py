"""Rejected items stand beside the ingest tables, and the landing job accounts for every item."""

import os

import pytest
from vatio.sources import workbooks


def rows(frame):
    return sorted(map(repr, frame.collect()))


def test_rows_are_handed_on_in_chunks(monkeypatch):
    monkeypatch.setattr(workbooks, "CHUNK_ROWS", 3)
    frames = list(workbooks._frames(("f", k, None, None, None, 1.0) for k in range(7)))
    assert [len(f) for f in frames] == [3, 3, 1]
