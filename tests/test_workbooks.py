import datetime as dt
import io
import re
import zipfile

import pyarrow as pa
import pytest

from vatio import schemas
from vatio.sources import workbooks, xlsx

from xlsx_maker import workbook

HEADER = [None, "CODIGO", "FECHA", "CAPACIDAD (Kwh)", "UNIDAD"]


def sheet(rows, **kw):
    content = {1: [None, "Declaracion"], 3: [None, "Periodo", "x"], 6: HEADER}
    content.update(rows)
    return workbook(content, **kw)


def test_decoder_handles_cell_kinds():
    content = sheet({
        7: [0, "ABC1", 45481.0, 100.0],
        8: [1, "ABC1", "2024-07-08 01:00:00", None],
        9: [2, "QDG7", 45481.041666666664, 5.5, "QDG7-0001"],
        11: [3, "XY12", 45481.5, "7"],
    }, shared_strings=True, second_sheet=True)
    rows = workbooks.decode_workbook("f1", content)
    assert rows == [
        ("f1", 7, "ABC1", None, dt.datetime(2024, 7, 8, 0, 0), 100.0),
        ("f1", 8, "ABC1", None, dt.datetime(2024, 7, 8, 1, 0), None),
        ("f1", 9, "QDG7", "QDG7-0001", dt.datetime(2024, 7, 8, 1, 0), 5.5),
        ("f1", 11, "XY12", None, dt.datetime(2024, 7, 8, 12, 0), 7.0),
    ]


def test_header_order_and_extra_columns():
    content = workbook({6: [None, "FECHA", "OBSERVACIONES", "CAPACIDAD (Kwh)", "CODIGO"],
                        7: [0, 45481.0, "nota", 3.0, "ZZ11"]})
    assert workbooks.decode_workbook("f", content) == [("f", 7, "ZZ11", None, dt.datetime(2024, 7, 8), 3.0)]


def test_not_a_workbook():
    # Made-up upload content for the test: an HTML error page instead of a workbook.
    with pytest.raises(xlsx.NotAWorkbook):
        workbooks.decode_workbook("f", b"<!DOCTYPE html><html>error</html>")


def test_serial_rounding():
    assert xlsx.serial_to_datetime(45481.041666666664) == dt.datetime(2024, 7, 8, 1, 0)
    assert xlsx.serial_to_datetime(0.5, date1904=True) == dt.datetime(1904, 1, 1, 12, 0)


def _uploads(spark, items):
    return spark.createDataFrame(items, schemas.CAPACITY_WORKBOOKS)


def test_latest_readable_upload_wins(spark):
    old = sheet({7: [0, "ABC1", 45481.0, 1.0]})
    new = sheet({7: [0, "ABC1", 45481.0, 2.0], 8: [1, "ABC1", 45481.5, 3.0]})
    t = dt.datetime(2024, 7, 7)
    items = [
        ("a", "AGT1", "capacidad_AGT1_20240708.xlsx", t, bytearray(old)),
        ("b", "AGT1", "capacidad_AGT1_20240708.xlsx", t + dt.timedelta(days=1), bytearray(new)),
        # An unreadable later upload never replaces a readable one.
        ("c", "AGT1", "capacidad_AGT1_20240708.xlsx", t + dt.timedelta(days=2), bytearray(b"<html>")),
        ("d", "AGT2", "capacidad_AGT2_20240708.xlsx", t, bytearray(old)),
        ("e", "AGT2", "capacidad_AGT2_20240708.xlsx", t, bytearray(new)),
    ]
    rows = workbooks.capacity_readings(_uploads(spark, items)).collect()
    got = sorted((r.file_id, r.row_number, r.kwh) for r in rows)
    assert got == [("b", 7, 2.0), ("b", 8, 3.0), ("e", 7, 2.0), ("e", 8, 3.0)]
    status = {r.file_id: r.readable for r in workbooks.upload_status(_uploads(spark, items)).collect()}
    assert status == {"a": True, "b": True, "c": False, "d": True, "e": True}
    decoded = workbooks.decode_capacity_workbooks(_uploads(spark, items)).count()
    assert decoded == 1 + 2 + 1 + 2


def test_ingest_matches_brute_force(spark, odd_root):
    import pyarrow.parquet as pq

    table = pq.read_table(f"{odd_root}/capacity_workbooks.parquet").to_pandas()
    best = {}
    for r in table.itertuples():
        try:
            rows = workbooks.decode_workbook(r.file_id, r.content)
        except xlsx.NotAWorkbook:
            continue
        key = (r.uploaded_at, r.file_id)
        if r.file_name not in best or key > best[r.file_name][0]:
            best[r.file_name] = (key, rows)
    expected = sorted((x[0], x[1], x[2], x[3], x[4], x[5]) for _, rows in best.values() for x in rows)
    from vatio.plans import inputs

    got = sorted((r.file_id, r.row_number, r.plant, r.unit, r.ts, r.kwh) for r in inputs.readings(spark, odd_root).collect())
    assert got == expected


def _parsed_only(monkeypatch, content):
    """What the XML parser alone reads from a workbook."""
    with monkeypatch.context() as m:
        m.setattr(xlsx, "_plain_rows", lambda *_: None)
        return xlsx.read_first_sheet(content)


def _with_sheet(xml: str) -> bytes:
    """A workbook whose first sheet holds ``xml`` instead of its own rows."""
    made = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(sheet({7: ["a", "b"]}, shared_strings=True))) as old, zipfile.ZipFile(made, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            if name.endswith("sheet1.xml"):
                data = re.sub("<sheetData>.*</sheetData>", lambda _: f"<sheetData>{xml}</sheetData>", data.decode()).encode()
            new.writestr(name, data)
    return made.getvalue()


PLAIN = ['<row r="2" spans="1:3" ht="15.5"><c r="A2" s="4"/><c r="B2" t="s"><v>1</v></c><c r="C2" s="1"><f>1+1</f><v>2</v></c></row>',
         '<row r="3"/><row r="4"></row><row r="7"><c r="AB7" t="b"><v>1</v></c><c r="A7" t="inlineStr"><is><t></t></is></c></row><row r="9"/>',
         '<row r="2"><c r="A2" t="e"><v>#N/A</v></c><c r="B2"><v></v></c><c r="C2" t="str"><v>é x</v></c><c r="D2" t="inlineStr"><v>1</v></c></row>']
OTHER = ['<row><c><v>1</v></c><c t="str"><v>a &amp; b</v></c></row>', '<row r="2"><c t="n" r="B2"><v>1</v></c></row><!-- x -->', "",
         '<row r="2"><c r="A2" t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row>']


@pytest.mark.parametrize("xml", PLAIN + OTHER)
def test_plain_cells_are_read_as_the_parser_reads_them(monkeypatch, xml):
    content = _with_sheet(xml)
    assert xlsx.read_first_sheet(content) == _parsed_only(monkeypatch, content)


@pytest.mark.parametrize("xml", PLAIN)
def test_plain_cells_need_no_element_each(monkeypatch, xml):
    monkeypatch.setattr(xlsx, "_parsed_rows", lambda *_: pytest.fail("went through the parser"))
    assert xlsx.read_first_sheet(_with_sheet(xml))[0]


# Made-up damage: rows that aren't closed, or opened, or hold a bare ampersand.
@pytest.mark.parametrize("xml", ['<row r="1"><c r="A1"><v>1</v></c>', '<c r="A1"><v>1</v></c></row>', '<row r="1"><c r="A1"><v>1</v></c></row></row>',
                                 '<row r="1"><c r="A1"><v>1</v></c><row r="2"><c r="A2"><v>1</v></c></row>', '<row r="1"><c r="A1"><v>&</v></c></row>'])
def test_a_damaged_sheet_is_no_workbook(xml):
    with pytest.raises(xlsx.NotAWorkbook):
        xlsx.read_first_sheet(_with_sheet(xml))


ROW_7 = '<row r="7" spans="1:6"><c r="B7" t="inlineStr"><is><t>ABC1</t></is></c><c r="C7" s="1"><v>45481.5</v></c><c r="D7"><v>2</v></c></row>'
BELOW = {
    "cells missing, empty, of other types and beyond the header": (True, ROW_7 + (
        '<row r="9"><c r="A9"><v>1</v></c><c r="B9" t="s"><v>0</v></c><c r="D9" s="2"/><c r="E9" t="str"><v>U1</v></c><c r="G9"><v>5</v></c></row>')),
    "a row without any value": (False, ROW_7 + '<row r="8"><c r="B8" s="1"/></row><row r="9"/>'),
    "a row whose only value is in another column": (False, ROW_7 + '<row r="8"><c r="A8"><v>1</v></c></row>'),
    "a number that can't be read": (False, ROW_7 + '<row r="8"><c r="B8"><v>1</v></c><c r="D8"><v>x</v></c></row>'),
    "a column given twice": (False, '<row r="7"><c r="D7"><v>1</v></c><c r="D7"><v>2</v></c></row>'),
    "columns out of order": (False, '<row r="7"><c r="D7"><v>1</v></c><c r="B7"><v>2</v></c></row>'),
    "a row numbered above the header": (False, ROW_7 + '<row r="5"><c r="B5"><v>1</v></c></row>'),
    "a formula": (False, '<row r="7"><c r="D7"><f>1+1</f><v>2</v></c></row>'),
}


@pytest.mark.parametrize("whole_rows, xml", BELOW.values(), ids=BELOW)
def test_whole_rows_are_read_as_single_cells_are(monkeypatch, whole_rows, xml):
    header = "".join(f'<c r="{at}6" t="str"><v>{text}</v></c>' for at, text in zip("BCDE", HEADER[1:]))
    content = _with_sheet(f'<row r="6">{header}</row>{xml}')
    got = workbooks.decode_workbook("f", content)
    with monkeypatch.context() as m:
        m.setattr(xlsx, "_plain_columns", lambda *_: None)
        assert got == workbooks.decode_workbook("f", content) != []
    if whole_rows:
        monkeypatch.setattr(xlsx, "_all_rows", lambda *_: pytest.fail("read cell by cell"))
        assert workbooks.decode_workbook("f", content) == got


@pytest.mark.parametrize("rows", [
    {7: [0, "ABC1", 45481.0, 1.0, "U1"], 8: [1, "ABC1", 45481.0, 2.5]},
    {7: [0, "ABC1", "2024-07-08 01:00:00", "7"], 8: [1, "ABC1", "no time", 5.0]},
    {7: [0, "ABC1", "2024-07-08", 3.0, "U1"], 8: [1, 12.0, 45481.5, "x", 3.5], 9: [2, "", 1e9, None, ""]},
    {},
])
def test_columns_hold_the_rows_without_building_them(monkeypatch, rows):
    content = sheet(rows)
    expected = workbooks.decode_workbook("f", content)
    monkeypatch.setattr(workbooks, "decode_workbook", lambda *_: pytest.fail("built row by row"))
    uploads = pa.record_batch({"file_id": ["f"], "content": pa.array([content], pa.binary())})
    assert [row for batch in workbooks._decode_all([uploads]) for row in zip(*(c.to_pylist() for c in batch.columns))] == expected


def test_readings_are_handed_on_in_chunks(monkeypatch):
    monkeypatch.setattr(workbooks, "CHUNK_ROWS", 3)
    content = sheet({k: [0, "ABC1", 45481.0, 1.0] for k in range(7, 14)})
    uploads = pa.record_batch({"file_id": ["f"], "content": pa.array([content], pa.binary())})
    assert [len(batch) for batch in workbooks._decode_all([uploads])] == [3, 3, 1]


def test_truth_values_are_no_numbers_or_times():
    header = "".join(f'<c r="{at}6" t="str"><v>{text}</v></c>' for at, text in zip("BCDE", HEADER[1:]))
    row = '<row r="7"><c r="B7" t="b"><v>1</v></c><c r="C7" t="b"><v>1</v></c><c r="D7" t="b"><v>1</v></c></row>'
    uploads = pa.record_batch({"file_id": ["f"], "content": pa.array([_with_sheet(f'<row r="6">{header}</row>{row}')], pa.binary())})
    assert next(workbooks._decode_all([uploads])).to_pylist() == [
        {"file_id": "f", "row_number": 7, "plant": "TRUE", "unit": None, "ts": None, "kwh": None}]


def test_profile_clusters_decode_no_workbook_again(spark, small_root, capsys):
    from vatio.plans import models

    models.plant_profile_clusters(spark, small_root).explain()
    assert "MapInArrow" not in capsys.readouterr().out
