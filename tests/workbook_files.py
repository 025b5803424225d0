"""Write small .xlsx files for the tests (all content made up for the tests)."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

CONTENT_TYPES = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">
<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>
<Default Extension="xml" ContentType="application/xml"/>
<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>
{sheets}
<Override PartName="/xl/sharedStrings.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sharedStrings+xml"/>
</Types>"""
ROOT_RELS = """<?xml version="1.0" encoding="UTF-8" standalone="yes"?>
<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>
</Relationships>"""
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def column_name(col: int) -> str:
    name = ""
    col += 1
    while col:
        col, rem = divmod(col - 1, 26)
        name = chr(65 + rem) + name
    return name


def write_xlsx(path: str, sheets: list[tuple[str, int, int, list[tuple[int, int, str | None, float | None]]]],
               date1904: bool = False, shared_text: bool = True) -> None:
    """sheets: (name, n_rows, n_cols, [(row, col, text, number)]); text goes to shared strings or inline."""
    strings: list[str] = []
    index: dict[str, int] = {}
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        overrides, entries, rels = [], [], []
        for i, (name, n_rows, n_cols, cells) in enumerate(sheets, start=1):
            overrides.append(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="application/'
                             f'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
            entries.append(f'<sheet name="{escape(name, {chr(34): "&quot;"})}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>')
            by_row: dict[int, list] = {}
            for r, c, t, v in cells:
                by_row.setdefault(r, []).append((c, t, v))
            rows_xml = []
            for r in sorted(by_row):
                cs = []
                for c, t, v in sorted(by_row[r], key=lambda x: x[0]):
                    ref = f"{column_name(c)}{r + 1}"
                    if t is not None and shared_text:
                        if t not in index:
                            index[t] = len(strings)
                            strings.append(t)
                        cs.append(f'<c r="{ref}" t="s"><v>{index[t]}</v></c>')
                    elif t is not None:
                        cs.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(t)}</t></is></c>')
                    else:
                        cs.append(f'<c r="{ref}"><v>{v!r}</v></c>')
                rows_xml.append(f'<row r="{r + 1}">{"".join(cs)}</row>')
            dim = f"A1:{column_name(max(n_cols, 1) - 1)}{max(n_rows, 1)}"
            z.writestr(f"xl/worksheets/sheet{i}.xml",
                       f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><worksheet xmlns="{MAIN}">'
                       f'<dimension ref="{dim}"/><sheetData>{"".join(rows_xml)}</sheetData></worksheet>')
        z.writestr("[Content_Types].xml", CONTENT_TYPES.format(sheets="\n".join(overrides)))
        z.writestr("_rels/.rels", ROOT_RELS)
        flag = ' date1904="1"' if date1904 else ""
        z.writestr("xl/workbook.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><workbook xmlns="{MAIN}" '
                   f'xmlns:r="{REL}"><workbookPr{flag}/><sheets>{"".join(entries)}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships '
                   f'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{"".join(rels)}'
                   f'</Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?><sst xmlns="{MAIN}">'
                   + "".join(f'<si><t xml:space="preserve">{escape(s)}</t></si>' for s in strings) + "</sst>")
