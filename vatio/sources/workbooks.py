"""Capacity workbooks: decode uploaded XLSX files into hourly capacity readings.

Spark has no XLSX source, so decoding runs in Python tasks with the
small helper in ``vatio.sources.xlsx``. A workbook cannot be split, so the
unit of parallelism is the upload: uploads are hash-partitioned before
decoding, into more partitions the more bytes there are. A task holds one
workbook at a time and hands its rows on in chunks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, repeat
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from vatio import schemas
from vatio.sources import xlsx

PARTITION_BYTES = 8 << 20  # small enough that the last tasks leave few cores idle
UNKNOWN_BYTES = 1 << 55  # Spark's estimate for rows that don't come from files is larger
CHUNK_ROWS = 20_000
HEADER_ROW = 6  # sheet row of the header (rows 1-5 hold a title block)
HEADERS = ("CODIGO", "UNIDAD", "FECHA", "CAPACIDAD (Kwh)")  # of plant, unit, ts and kwh

UPLOAD_STATUS = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("agent_code", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("readable", T.BooleanType()),
])


def decode_workbook(file_id: str, content: bytes) -> list[tuple]:
    """Rows of one workbook as tuples in ``WORKBOOK_ROWS`` order; raises if unreadable."""
    numbers, (plant, unit, ts, kwh), date1904 = xlsx.columns_below(content, HEADER_ROW, HEADERS)
    return list(zip(
        repeat(file_id),
        numbers,
        [code if type(code) is str else xlsx.as_text(code) for code in plant],
        [code if type(code) is str else xlsx.as_text(code) for code in unit],
        map(xlsx.as_timestamp, ts, repeat(date1904)),
        [value if type(value) is float else xlsx.as_number(value) for value in kwh],
    ))


# What became of an upload: its rows count, a newer one of the same name took its place, or it is no workbook.
USED, SUPERSEDED, REJECTED = "used", "superseded", "rejected"
READING = "reading"
OUTCOMES = T.StructType([*schemas.WORKBOOK_ROWS.fields, T.StructField("outcome", T.StringType())])
_TIME = pa.timestamp("us")
_ARROW_TYPES = [pa.string(), pa.int32(), pa.string(), pa.string(), _TIME, pa.float64(), pa.string()]


def _frames(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Rows in ``OUTCOMES`` order, with or without an outcome, as batches of bounded size."""
    rows = iter(rows)
    while chunk := list(islice(rows, CHUNK_ROWS)):
        columns = [pa.array(values, kind, from_pandas=True) for values, kind in zip(zip(*chunk), _ARROW_TYPES)]
        yield pa.RecordBatch.from_arrays(columns, OUTCOMES.names[: len(columns)])


def _types(values: list) -> set[type]:
    return set(map(type, values)) - {type(None)}


def _texts(values: list) -> pa.Array:
    return pa.array(values if _types(values) <= {str} else list(map(xlsx.as_text, values)), pa.string())


def _numbers(values: list) -> pa.Array:
    """Cell values as numbers; one spelt NaN counts as missing."""
    return pa.array(values if _types(values) <= {float} else list(map(xlsx.as_number, values)), pa.float64(), from_pandas=True)


def _times(values: list, date1904: bool) -> pa.Array:
    """Cell values as times. A workbook repeats each hour for every plant, so a value is converted once where all are of one type."""
    kind = {float: pa.float64(), str: pa.string()}.get(next(iter(types))) if len(types := _types(values)) == 1 else None
    if kind is None:
        return pa.array([xlsx.as_timestamp(value, date1904) for value in values], _TIME)
    coded = pa.array(values, kind).dictionary_encode()
    return pa.array([xlsx.as_timestamp(value, date1904) for value in coded.dictionary.to_pylist()], _TIME).take(coded.indices)


def _readings_if_readable(file_id: str, content: bytes) -> pa.RecordBatch | None:
    """The rows of ``decode_workbook`` as columns, which no row has to be built for."""
    try:
        numbers, (plant, unit, ts, kwh), date1904 = xlsx.columns_below(content, HEADER_ROW, HEADERS)
    except xlsx.NotAWorkbook:
        return None
    return pa.record_batch([
        pa.repeat(pa.scalar(file_id, pa.string()), len(numbers)), pa.array(numbers, pa.int32()),
        _texts(plant), _texts(unit), _times(ts, date1904), _numbers(kwh)], schemas.WORKBOOK_ROWS.names)


def _gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches, of at most ``CHUNK_ROWS``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= CHUNK_ROWS:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches(CHUNK_ROWS)
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches(CHUNK_ROWS)


def _rows_if_readable(file_id: str, content: bytes) -> list[tuple] | None:
    try:
        return decode_workbook(file_id, content)
    except xlsx.NotAWorkbook:
        return None


def _uploads(batches: Iterable[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """The named columns of one upload at a time."""
    for batch in batches:
        for values in zip(*(batch.column(name) for name in names)):
            yield tuple(value.as_py() for value in values)


def _decode_all(batches):
    decoded = (_readings_if_readable(*upload) for upload in _uploads(batches, "file_id", "content"))
    yield from _gathered(rows for rows in decoded if rows is not None)


def _status_all(batches):
    for pdf in batches:
        readable = []
        for content in pdf["content"]:
            try:
                xlsx.columns_below(content, HEADER_ROW, HEADERS)
                readable.append(True)
            except xlsx.NotAWorkbook:
                readable.append(False)
        yield pdf[["file_id", "agent_code", "file_name", "uploaded_at"]].assign(readable=readable)


def _newest_first(batches) -> Iterator[tuple[bool, str, bytes]]:
    """Uploads sorted by file_name and newest first, each with whether it is the first of its name."""
    current = None
    for name, file_id, content in _uploads(batches, "file_name", "file_id", "content"):
        yield name != current, file_id, content
        current = name


def _decode_latest(batches):
    """The first readable upload of each name; those after it are not decoded."""

    def rows():
        done = False
        for is_first, file_id, content in _newest_first(batches):
            done = done and not is_first
            found = None if done else _readings_if_readable(file_id, content)
            if found is not None:
                done = True
                yield found

    yield from _gathered(rows())


def _decode_outcomes(batches):
    """The same rows marked as readings, and one row for every upload with what became of it."""

    def rows():
        done = False
        for is_first, file_id, content in _newest_first(batches):
            done = done and not is_first
            found = _readings_if_readable(file_id, content)
            if found is not None and not done:
                yield found.append_column("outcome", pa.repeat(READING, len(found)))
            yield from _frames([(file_id, 0, None, None, None, None, REJECTED if found is None else SUPERSEDED if done else USED)])
            done = done or found is not None

    yield from _gathered(rows())


REVISIONS = "file_name string, uploads bigint, first_upload timestamp_ntz, last_upload timestamp_ntz, changed_cells bigint"


def _cells(rows: list[tuple]) -> dict[tuple, float | None]:
    """Capacity by plant, unit and time; of repeated keys the first with a value counts."""
    cells = {}
    for _, _, plant, unit, ts, kwh in rows:
        if cells.get((plant, unit, ts)) is None:
            cells[plant, unit, ts] = kwh
    return cells


def _compare_revisions(batches):
    """One row for each name with several readable uploads; at most three workbooks are held at a time."""
    uploads = (u for pdf in batches for u in zip(pdf["file_name"], pdf["uploaded_at"], pdf["file_id"], pdf["content"]))
    for name, versions in groupby(uploads, key=itemgetter(0)):
        readable, times = 0, []
        for _, uploaded_at, file_id, content in versions:
            rows = _rows_if_readable(file_id, content)
            if rows is None:
                continue
            readable += 1
            oldest = rows
            newest = rows if readable == 1 else newest
            if not pd.isna(uploaded_at):
                times = [*times[:1], uploaded_at]
        if readable > 1:
            before, after = _cells(oldest), _cells(newest)
            changed = len(before.keys() ^ after.keys()) + sum(before[k] != after[k] for k in before.keys() & after.keys())
            yield pd.DataFrame({
                "file_name": [name], "uploads": [readable],
                "first_upload": pd.Series(times[-1:] or [None], dtype="datetime64[us]"),
                "last_upload": pd.Series(times[:1] or [None], dtype="datetime64[us]"), "changed_cells": [changed]})


def _spread(uploads: DataFrame, key: str) -> DataFrame:
    """Hash-partition uploads on ``key`` before decoding: over all cores, and further the more bytes there are."""
    size = int(str(uploads._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = max(uploads.sparkSession.sparkContext.defaultParallelism, 1)
    parts = -(-size // PARTITION_BYTES) if size < UNKNOWN_BYTES else 0
    return uploads.repartition(max(cores, parts), key)


def _by_name(uploads: DataFrame) -> DataFrame:
    """Uploads of one name in one partition, newest first."""
    return _spread(uploads.select("file_name", "uploaded_at", "file_id", "content"), "file_name").sortWithinPartitions(
        F.col("file_name"), F.col("uploaded_at").desc(), F.col("file_id").desc())


def upload_outcomes(uploads: DataFrame) -> DataFrame:
    """Every upload decoded once: the rows of ``capacity_readings`` with outcome ``READING``, and a row for each
    upload with outcome ``USED``, ``SUPERSEDED`` or ``REJECTED`` and no values."""
    return _by_name(uploads).mapInArrow(_decode_outcomes, OUTCOMES)


def revisions(uploads: DataFrame) -> DataFrame:
    """For names with several readable uploads: their number, the first and last upload, and how many values differ
    between the two. Each upload is decoded once, where those of its name stand together."""
    return _by_name(uploads).mapInPandas(_compare_revisions, REVISIONS)


def decode_capacity_workbooks(uploads: DataFrame) -> DataFrame:
    """Every readable upload, re-uploads included, as its data rows below the header.

    Columns: file_id, row_number, plant, unit, ts, kwh. Unreadable uploads
    give no rows.
    """
    return _spread(uploads.select("file_id", "content"), "file_id").mapInArrow(_decode_all, schemas.WORKBOOK_ROWS)


def upload_status(uploads: DataFrame) -> DataFrame:
    """One row per upload with whether its content is a readable workbook."""
    cols = ["file_id", "agent_code", "file_name", "uploaded_at", "content"]
    return _spread(uploads.select(*cols), "file_id").mapInPandas(_status_all, UPLOAD_STATUS)


def capacity_readings(uploads: DataFrame) -> DataFrame:
    """Typed capacity readings from the latest readable upload of each file name.

    Among readable uploads with equal file_name the latest uploaded_at counts
    (ties: larger file_id). Uploads are co-partitioned by file_name and sorted
    newest first, so each task decodes, per name, only until the first
    readable upload; no decoded row is shuffled.
    Columns: file_id, row_number, plant, unit, ts, day, kwh.
    """
    rows = _by_name(uploads).mapInArrow(_decode_latest, schemas.WORKBOOK_ROWS)
    return rows.select("file_id", "row_number", "plant", "unit", "ts", F.to_date("ts").alias("day"), "kwh")
