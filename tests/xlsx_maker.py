"""Build small XLSX workbooks in memory for decoder tests."""

import io
import zipfile

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def cell(ref, value, shared=None, style=None, formula=None, with_ref=True):
    r = f' r="{ref}"' if with_ref else ""
    s = f' s="{style}"' if style is not None else ""
    if value is None:
        return f"<c{r}{s}/>"
    if isinstance(value, str):
        if shared is not None:
            return f'<c{r}{s} t="s"><v>{shared.index(value)}</v></c>'
        return f'<c{r}{s} t="inlineStr"><is><t>{value}</t></is></c>'
    f = f"<f>{formula}</f>" if formula else ""
    return f"<c{r}{s}>{f}<v>{value}</v></c>"


def workbook(rows: dict, shared_strings: bool = False, second_sheet: bool = False, date1904: bool = False) -> bytes:
    """rows: {row_number: [values by column from A]}; strings may be shared."""
    strings = sorted({v for vals in rows.values() for v in vals if isinstance(v, str)}) if shared_strings else None
    body = []
    for no in sorted(rows):
        cells = "".join(cell(f"{_col(i)}{no}", v, strings, 1 if isinstance(v, float) and v > 40000 else None)
                        for i, v in enumerate(rows[no]) if v is not None)
        body.append(f'<row r="{no}">{cells}</row>')
    sheet = f'<?xml version="1.0" encoding="UTF-8"?><worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    sheets = '<sheet name="Capacidad" sheetId="1" r:id="rId1"/>'
    rels = ('<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
            'Target="worksheets/sheet1.xml"/>')
    if second_sheet:
        sheets += '<sheet name="Notas" sheetId="2" r:id="rId2"/>'
        rels += ('<Relationship Id="rId2" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
                 'Target="worksheets/sheet2.xml"/>')
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    wb = f'<?xml version="1.0" encoding="UTF-8"?><workbook {NS} {RNS}>{pr}<sheets>{sheets}</sheets></workbook>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        if second_sheet:
            z.writestr("xl/worksheets/sheet2.xml",
                       f'<worksheet {NS}><sheetData><row r="6"><c r="A6" t="inlineStr"><is><t>FECHA</t></is></c>'
                       f'</row><row r="7"><c r="A7"><v>1</v></c></row></sheetData></worksheet>')
        if strings:
            sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
            z.writestr("xl/sharedStrings.xml", f'<sst {NS}>{sst}</sst>')
    return buf.getvalue()
