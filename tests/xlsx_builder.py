"""A minimal .xlsx writer for tests (no spreadsheet library is installed)."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    out, i = "", i + 1
    while i:
        i, r = divmod(i - 1, 26)
        out = chr(65 + r) + out
    return out


def _cell(ref: str, value) -> str:
    if value is None:
        return ""
    if isinstance(value, tuple) and value[0] == "date":  # a date-styled serial number
        return f'<c r="{ref}" s="1"><v>{value[1]}</v></c>'
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="s"><v>{value}</v></c>'


def write_xlsx(path: str, sheets: list[tuple[str, list[list]]]) -> str:
    """Write ``sheets`` as (name, rows); strings go to the shared-string table."""
    shared: list[str] = []
    index: dict[str, int] = {}

    def sid(text: str) -> int:
        if text not in index:
            index[text] = len(shared)
            shared.append(text)
        return index[text]

    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml",
                    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        book = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                       for i, (n, _) in enumerate(sheets))
        zf.writestr("xl/workbook.xml",
                    f'<workbook xmlns="{_MAIN}" xmlns:r="{_R}"><sheets>{book}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="{_R}/worksheet" '
                       f'Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                    f'relationships">{rels}</Relationships>')
        zf.writestr("xl/styles.xml",
                    f'<styleSheet xmlns="{_MAIN}"><cellXfs count="2"><xf numFmtId="0"/>'
                    '<xf numFmtId="14"/></cellXfs></styleSheet>')
        for i, (_, rows) in enumerate(sheets):
            body = []
            for r, row in enumerate(rows):
                cells = []
                for c, v in enumerate(row):
                    v = sid(v) if isinstance(v, str) else v
                    if isinstance(row[c], str):
                        cells.append(f'<c r="{_col(c)}{r + 1}" t="s"><v>{v}</v></c>')
                    else:
                        cells.append(_cell(f"{_col(c)}{r + 1}", v))
                body.append(f'<row r="{r + 1}">{"".join(cells)}</row>')
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                        f'<worksheet xmlns="{_MAIN}"><sheetData>{"".join(body)}</sheetData></worksheet>')
        sst = "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in shared)
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{_MAIN}">{sst}</sst>')
    return path
