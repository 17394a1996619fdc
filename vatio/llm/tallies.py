"""Counts of hashed items over a whole corpus, told back to the shares of it that hold them.

A share sends each hash table the items that fall to it, sorted and counted. A
table adds up what it gets, and answers every share with the totals of what it
sent, in the same order. Lists travel as one row each, and compress well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLE_BYTES = 8 << 20
RANGES = 16
SENT = "share long, table long, items binary, counts binary"
TOTALS = "share long, table long, totals binary"


def hashed(values: np.ndarray) -> np.ndarray:
    """56 bits tell items apart; a constant last byte takes no room when packed, and 0 is no item."""
    return values & ~np.uint64(255) | np.uint64(1)


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as one row for each byte position: rows that hardly change compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def unpack(packed: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def tables(text_bytes: int) -> int:
    """How many hash tables the items of that much text fill."""
    return -(-text_bytes // TABLE_BYTES) or 1


def table_of(values: np.ndarray, tables: int) -> np.ndarray:
    """Tables hold even ranges of hashes, so sorted items stay sorted."""
    return ((values >> np.uint64(32)) * np.uint64(tables)) >> np.uint64(32)


def send(share: int, values: np.ndarray, tables: int) -> pa.RecordBatch:
    """The items of one share, as a row for each of ``tables`` that any belong to."""
    values, counts = np.unique(values, return_counts=True)
    table = table_of(values, tables)
    used, start = np.unique(table, return_index=True)
    ends = [*start[1:], len(values)]
    return pa.record_batch({
        "share": pa.array([share] * len(used), pa.int64()), "table": pa.array(used.astype(np.int64)),
        "items": pa.array([pack(values[a:b]) for a, b in zip(start, ends)], pa.binary()),
        "counts": pa.array([counts[a:b].astype("<u4").tobytes() for a, b in zip(start, ends)], pa.binary())})


def _add_up(sent: pa.Table, least: int) -> pa.Table:
    """Totals of one table's items for the shares that sent them.

    The lists are sorted, so they are merged range by range, and working memory is a part of what came in.
    """
    items = [unpack(x) for x in sent.column("items").to_pylist()]
    counts = [np.frombuffer(x, "<u4") for x in sent.column("counts").to_pylist()]
    low, high = min(x[0] for x in items), max(x[-1] for x in items)
    limits = np.linspace(int(low), int(high), RANGES + 1)[1:-1].astype(np.uint64)
    cuts = [[0, *np.searchsorted(x, limits), len(x)] for x in items]
    totals = [np.zeros(len(x), np.int64) for x in items]
    for k in range(RANGES):
        parts = [slice(c[k], c[k + 1]) for c in cuts]
        _, place = np.unique(np.concatenate([x[p] for x, p in zip(items, parts)]), return_inverse=True)
        total = np.bincount(place, np.concatenate([n[p] for n, p in zip(counts, parts)])).astype(np.int64)
        total[total < least] = 0
        at = 0
        for own, part in zip(totals, parts):
            own[part] = total[place[at : at + part.stop - part.start]]
            at += part.stop - part.start
    return pa.table({"share": sent.column("share"), "table": sent.column("table"),
                     "totals": pa.array([pack(x) for x in totals], pa.binary())})


def totals(sent: DataFrame, least: int) -> DataFrame:
    """For rows made by ``send``: how often their items occur in all shares, or 0 if fewer than ``least`` times."""
    return sent.groupBy("table").applyInArrow(lambda rows: _add_up(rows, least), TOTALS)


def look_up(values: np.ndarray, told: pa.Table) -> np.ndarray:
    """The total of each value, given those that a share sent and the rows of ``totals`` for it."""
    _, place = np.unique(values, return_inverse=True)
    found = [unpack(x) for x in told.sort_by("table").column("totals").to_pylist()]
    return np.concatenate([np.empty(0, np.uint64), *found]).astype(np.int64)[place]
