"""Helpers for writing the XLSX workbooks and CSV files used as test input."""

import csv
import io
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape

from cohortmill.schema import RECORD_COLUMNS, SHEET_HEADERS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}>
<numFmts><numFmt numFmtId="164" formatCode="d mmm yy"/><numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>
</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """The XML of a cell after its address, such as ``t="e"><v>#REF!</v>``."""


def workbook(rows, from_1904=False):
    """Build an XLSX file with ``rows`` in its first sheet, stored in the archive after an unrelated second sheet."""
    shared_strings = []

    def render_cell(value):
        if isinstance(value, RawCell):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v>'
        if isinstance(value, date):
            return f's="1"><v>{(value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))).days}</v>'
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t></si>'
            )
            return f't="s"><v>{len(shared_strings) - 1}</v>'
        return f"><v>{value}</v>"

    def get_column_letter(index):
        return (get_column_letter(index // 26 - 1) if index >= 26 else "") + chr(
            ord("A") + index % 26
        )

    def render_sheet(sheet_rows):
        body = ""
        for row_number, row in enumerate(sheet_rows, 1):
            cells = (
                f'<c r="{get_column_letter(i)}{row_number}" {render_cell(v)}</c>'
                for i, v in enumerate(row)
                if v is not None
            )
            body += f'<row r="{row_number}">{"".join(cells)}</row>'
        return f"<worksheet {_MAIN_XMLNS}><sheetData>{body}</sheetData></worksheet>"

    parts = {
        "worksheets/sheet1.xml": render_sheet([["draft"], ["ignored"]]),
        "worksheets/sheet2.xml": render_sheet(rows),
    }
    parts |= {
        "styles.xml": _STYLES_XML,
        "sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
    }
    part_types = ("worksheet", "worksheet", "styles", "sharedStrings")
    relationships = "".join(
        f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part}"/>'
        for n, (part, part_type) in enumerate(zip(parts, part_types), 1)
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{relationships}</Relationships>"
    parts[
        "workbook.xml"
    ] = f"""<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>
        <sheets><sheet name="b" sheetId="2" r:id="r2"/><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>"""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def build_record_workbook(rows, headers=tuple(SHEET_HEADERS)):
    """Build an XLSX workbook from dicts keyed by column name."""
    return workbook(
        [
            headers,
            *(
                [row.get(SHEET_HEADERS.get(header)) for header in headers]
                for row in rows
            ),
        ]
    )


def build_csv_text(rows, columns=RECORD_COLUMNS, **dialect):
    """Build CSV text from dicts keyed by column name."""
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        [columns, *([row.get(name) for name in columns] for row in rows)]
    )
    return buffer.getvalue()


def write_files(output_dir, files):
    """Write a mapping of file names to contents into ``output_dir`` and return its path."""
    output_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(output_dir)


def local(uri):
    """Convert a ``file:`` URI to a local path."""
    return Path(uri.removeprefix("file:"))


def read_csv_data_lines(uri):
    """Return the lines of all CSV part files in file name order, skipping each header."""
    return [
        line
        for part in sorted(local(uri).glob("part-*.csv"))
        for line in part.read_text().splitlines()[1:]
    ]
