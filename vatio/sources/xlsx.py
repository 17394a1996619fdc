"""Decode the first sheet of one XLSX workbook into header-addressed rows.

This is the per-file helper that runs inside Spark tasks (see
``vatio.sources.workbooks``); Spark parallelises it across uploads. An XLSX
file is a ZIP of XML parts: ``xl/workbook.xml`` lists the sheets, its
relationships part maps each sheet to a worksheet part, and
``xl/sharedStrings.xml`` (optional) holds strings referenced by index.

Almost all of a sheet is cells written in one plain form, which a regular
expression splits several times faster than an XML parser builds elements.
Where the rows below a header are all plain, one match takes a whole row apart
and only the wanted columns become Python values. A sheet with anything else
among its cells goes through the parser as a whole.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
from functools import lru_cache
from xml.etree import ElementTree as ET

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

_M = "{%s}" % MAIN_NS
_CELL_REF = re.compile(r"^([A-Z]+)(\d+)$")
# A cell without markup in its text; what stands between two such cells of different rows; the end of the last row.
_TEXT = r"[^<>&\x00-\x1f\ufffe\uffff]*+"
_AFTER_LETTERS = (
    r'[0-9]+"(?: s="[0-9]+")?(?: t="([a-zA-Z]+)")?(?:/>|>'
    rf'(?:(?:<f>{_TEXT}</f>)?<v>({_TEXT})</v>|<is><t(?: xml:space="preserve")?>({_TEXT})</t></is>)?</c>)')
_PLAIN_CELL = re.compile(rf'<c r="([A-Z]+){_AFTER_LETTERS}')
_ROW_ATTRIBUTES = r'(?: (?!r=)[a-zA-Z]+="[\w.: -]*+")*'
_EMPTY_ROWS = rf'(?:<row r="[0-9]+"{_ROW_ATTRIBUTES}(?:/>|></row>))*'
_NEXT_ROW = re.compile(rf'(</row>)?{_EMPTY_ROWS}<row r="([0-9]+)"{_ROW_ATTRIBUTES}>')
_LAST_ROW = re.compile(rf"</row>{_EMPTY_ROWS}")
MOST_PLACES = 52  # columns that a row's pattern spells out
_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EPOCH_1904 = dt.datetime(1904, 1, 1)


class NotAWorkbook(ValueError):
    """The bytes are not a readable XLSX workbook."""


@lru_cache(maxsize=1024)
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _column_letters(index: int) -> str:
    letters = ""
    while index >= 0:
        letters = chr(65 + index % 26) + letters
        index = index // 26 - 1
    return letters


def _text_of(elem) -> str:
    """Concatenated text of all ``<t>`` descendants (plain and rich-text runs)."""
    return "".join(t.text or "" for t in elem.iter(_M + "t"))


def _first_sheet_part(zf: zipfile.ZipFile) -> tuple[str, bool]:
    workbook = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = workbook.find(_M + "workbookPr")
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheets = workbook.find(_M + "sheets")
    if sheets is None or len(sheets) == 0:
        raise NotAWorkbook("workbook has no sheets")
    rid = sheets[0].get("{%s}id" % REL_NS)
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter("{%s}Relationship" % PKG_REL_NS):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            if target.startswith("/"):
                return target.lstrip("/"), date1904
            return posixpath.normpath(posixpath.join("xl", target)), date1904
    raise NotAWorkbook("first sheet has no part")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    try:
        data = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    return [_text_of(si) for si in ET.fromstring(data).iter(_M + "si")]


def _open_first_sheet(content: bytes) -> tuple[bytes, list[str], bool]:
    """The XML of the first sheet, the shared strings and whether the workbook uses the 1904 date system."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    part, date1904 = _first_sheet_part(zf)
    return zf.read(part), _shared_strings(zf), date1904


def read_first_sheet(content: bytes) -> tuple[list[tuple[int, dict[int, object]]], bool]:
    """All non-empty rows of the first sheet as ``(row_number, {col_index: value})``.

    Values are ``str`` for string cells, ``float`` for numbers, ``bool`` for
    booleans; error cells are skipped. Also returns whether the workbook uses
    the 1904 date system. Raises ``NotAWorkbook`` on anything unreadable.
    """
    try:
        sheet, shared, date1904 = _open_first_sheet(content)
        return _all_rows(sheet, shared), date1904
    except NotAWorkbook:
        raise
    except Exception as exc:
        raise NotAWorkbook(str(exc)) from exc


def _all_rows(sheet: bytes, shared: list[str]) -> list[tuple[int, dict[int, object]]]:
    rows = _plain_rows(sheet, shared)
    return _parsed_rows(sheet, shared) if rows is None else rows


def _sheet_data(sheet: bytes) -> str | None:
    """What stands between the sheetData tags of a sheet that is sound around them, or None."""
    head, start, rest = sheet.partition(b"<sheetData>")
    data, end, tail = rest.partition(b"</sheetData>")
    declared = re.search(rb"encoding=.([\w-]+)", head)
    if not end or (declared and declared[1].lower() != b"utf-8"):
        return None
    around = ET.fromstring(head + start + end + tail)  # the sheet without its cells must be sound as well
    if around.find(_M + "sheetData") is None or next(around.iter(_M + "row"), None) is not None:
        return None
    return data.decode()


def _plain_rows(sheet: bytes, shared: list[str]) -> list[tuple[int, dict[int, object]]] | None:
    """The rows of a sheet whose cells all have the plain form, or None if any has another one."""
    data = _sheet_data(sheet)
    return None if data is None else _split_rows(data, shared)


def _split_rows(data: str, shared: list[str]) -> list[tuple[int, dict[int, object]]] | None:
    pieces = _PLAIN_CELL.split(data)
    if not _LAST_ROW.fullmatch(pieces[-1]):
        return None
    rows: list[tuple[int, dict[int, object]]] = []
    for gap, letters, kind, value, text in zip(*(pieces[k::5] for k in range(5))):
        if gap or not rows:
            row = _NEXT_ROW.fullmatch(gap)
            if not row or bool(row[1]) != bool(rows):
                return None
            cells: dict[int, object] = {}
            rows.append((int(row[2]), cells))
        if kind == "inlineStr":
            if text is not None:
                cells[_column_index(letters)] = text
        elif value:
            cells[_column_index(letters)] = _cell_value(kind or "n", value, shared)
    return [row for row in rows if row[1]]


def _parsed_rows(sheet: bytes, shared: list[str]) -> list[tuple[int, dict[int, object]]]:
    """The rows of any sheet."""
    rows: list[tuple[int, dict[int, object]]] = []
    row_no = 0
    for _, elem in ET.iterparse(io.BytesIO(sheet), events=("end",)):
        if elem.tag != _M + "row":
            continue
        r = elem.get("r")
        row_no = int(r) if r else row_no + 1
        cells: dict[int, object] = {}
        col_no = -1
        for c in elem.iter(_M + "c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col_no = _column_index(m.group(1)) if m else col_no + 1
            kind = c.get("t", "n")
            if kind == "inlineStr":
                is_ = c.find(_M + "is")
                if is_ is not None:
                    cells[col_no] = _text_of(is_)
                continue
            v = c.find(_M + "v")
            if v is None or v.text is None:
                continue
            cells[col_no] = _cell_value(kind, v.text, shared)
        if cells:
            rows.append((row_no, cells))
        elem.clear()
    return rows


def _cell_value(kind: str, text: str, shared: list[str]):
    """A stored cell as text, truth value or number; None for an error and for content that can't be read."""
    if kind in ("str", "d"):
        return text
    if kind == "b":
        return text.strip() == "1"
    try:
        return None if kind == "e" else shared[int(text)] if kind == "s" else float(text)
    except (ValueError, IndexError):
        return None


def serial_to_datetime(serial: float, date1904: bool = False) -> dt.datetime | None:
    """A spreadsheet date serial as a wall-clock time, rounded to the nearest second; None beyond the calendar."""
    epoch = _EPOCH_1904 if date1904 else _EPOCH_1900
    try:
        return epoch + dt.timedelta(seconds=round(serial * 86400.0))
    except (OverflowError, ValueError):
        return None


def as_text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, float):
        return str(int(value)) if value.is_integer() else repr(value)
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    return str(value)


def as_number(value) -> float | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return value
    try:
        return float(str(value).strip())
    except ValueError:
        return None


@lru_cache(maxsize=4096, typed=True)  # a workbook repeats each hour for every plant
def as_timestamp(value, date1904: bool = False) -> dt.datetime | None:
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, float):
        return serial_to_datetime(value, date1904)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            pass
    return None


def _header_positions(rows, header_row: int, headers: tuple[str, ...]) -> list[int | None]:
    """The column index of each header text, the first where it repeats; None where it is absent."""
    header = next((cells for no, cells in rows if no == header_row), {})
    return [next((idx for idx, text in header.items() if text == wanted), None) for wanted in headers]


@lru_cache(maxsize=256)
def _row_pattern(wanted: tuple[int, ...]) -> re.Pattern:
    """A row of plain cells from left to right: its number, then untyped value, type, inline text and typed value of each wanted column.

    Each column up to the last wanted one has its own place. Alternatives with an empty branch stand for optional parts,
    since they match several times faster.
    """
    def cell(letters: str, group: str) -> str:
        typed = rf' t="{group}[a-zA-Z]+)"(?:><is><t(?: xml:space="preserve"|)>{group}{_TEXT})</t></is>|><v>{group}{_TEXT})</v>)'
        return rf'<c r="{letters}[0-9]+"(?: s="[0-9]+"|)(?:><v>{group}{_TEXT})</v></c>|{typed}</c>|/>)'

    places = "".join(f'(?:{cell(_column_letters(k), "(" if k in wanted else "(?:")}|)' for k in range(wanted[-1] + 1))
    beyond = "|".join(map(_column_letters, range(wanted[-1] + 1)))
    return re.compile(rf'<row r="([0-9]+)"{_ROW_ATTRIBUTES}>{places}'
                      rf'(?:</row>|(?:(?!<c r="(?:{beyond})[0-9]){cell("[A-Z]+", "(?:")})++</row>)')


def _column_values(numbers: list, kinds: list, texts: list, typed: list, shared: list[str]) -> list:
    """The values of a column from what its row pattern found; most columns hold numbers alone or inline texts alone."""
    alike = set(kinds)
    if alike == {"inlineStr"}:
        return texts
    if alike == {None} and all(numbers):
        return list(map(float, numbers))
    return [float(number) if number else text if kind == "inlineStr" else _cell_value(kind, value, shared) if value else None
            for number, kind, text, value in zip(numbers, kinds, texts, typed)]


def _plain_columns(sheet: bytes, shared: list[str], header_row: int, headers: tuple[str, ...]):
    """What ``columns_below`` returns, for a sheet of plain cells with one column after another and a wanted value in
    every row below the header; None for any other sheet."""
    data = _sheet_data(sheet)
    start = -1 if data is None else data.find(f'<row r="{header_row}"')
    end = data.find("</row>", start) + len("</row>") if start >= 0 else 0
    top = _split_rows(data[:end], shared) if end >= len("</row>") else None
    if not top or top[-1][0] != header_row or max(no for no, _ in top) > header_row:
        return None
    positions = _header_positions(top, header_row, headers)
    order = sorted({at for at in positions if at is not None})
    if not order or order[-1] >= MOST_PLACES:
        return None
    pieces = _row_pattern(tuple(order)).split(data[end:])
    width = 2 + 4 * len(order)
    numbers = list(map(int, pieces[1::width]))
    if any(pieces[::width]) or min(numbers, default=0) <= header_row:
        return None
    try:
        found = {at: _column_values(*(pieces[k::width] for k in range(first, first + 4)), shared)
                 for at, first in zip(order, range(2, width, 4))}
    except ValueError:  # a number that can't be read
        return None
    # perhaps a row without any value, which doesn't count
    if all(None in values for values in found.values()) and (None,) * len(order) in zip(*found.values()):
        return None
    return numbers, [found.get(at, [None] * len(numbers)) for at in positions]


def columns_below(content: bytes, header_row: int, headers: tuple[str, ...]) -> tuple[list[int], list[list], bool]:
    """The columns of the first sheet with these header texts, below ``header_row`` (1-based, as numbered in the sheet).

    Returns the number of every later row that has a cell, the values of each
    column in those rows (None where a cell or the whole column is absent) and
    the workbook's 1904 date-system flag. Raises ``NotAWorkbook`` on anything
    unreadable.
    """
    try:
        sheet, shared, date1904 = _open_first_sheet(content)
        found = _plain_columns(sheet, shared, header_row, headers)
        if found is None:
            rows = _all_rows(sheet, shared)
            positions = _header_positions(rows, header_row, headers)
            rows = [row for row in rows if row[0] > header_row]
            found = [no for no, _ in rows], [[cells.get(at) for _, cells in rows] for at in positions]
        return *found, date1904
    except NotAWorkbook:
        raise
    except Exception as exc:
        raise NotAWorkbook(str(exc)) from exc
