"""Export a table as a folder of XLSX workbooks for spreadsheet users.

A worksheet is limited to about a million rows, so each task splits its rows across as many workbooks as needed.
"""

import io
import json
import zipfile
from collections.abc import Callable, Iterator
from itertools import chain, islice
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    lit,
    regexp_replace,
    split,
    transform,
    try_element_at,
    when,
)

from cohortmill.operators.numbering import add_surrogate_keys
from cohortmill.sources.deliveries import unpack_archive

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_BEFORE_TEXT = '<c t="inlineStr"><is><t xml:space="preserve">'
_AFTER_TEXT = "</t></is></c>"

# Roll over to a new workbook at this much sheet XML, to bound task memory even when cells are long.
_MAX_SHEET_BYTES = 256 << 20

# XLSX escape sequences for characters that cannot appear literally in XML.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    **{
        chr(code): f"_x{code:04X}_"
        for code in (*range(32), 0xFFFE, 0xFFFF)
        if chr(code) not in "\t\n"
    },
}


def write_workbooks(
    df: DataFrame, folder: str, sheet_name: str, rows_per_file: int = 100_000
) -> None:
    """Write ``1.xlsx``, ``2.xlsx``, etc., each with a header row. Integers become numeric cells, other types text."""
    header = "".join(
        f"{_BEFORE_TEXT}{escape(name)}{_AFTER_TEXT}" for name in df.columns
    )
    cells = (
        _number_cell(df[name]) if dtype.endswith("int") else _text_cell(df[name])
        for name, dtype in df.dtypes
    )
    xml_df = df.select(
        concat(*(coalesce(cell, lit("<c/>")) for cell in cells)).cast("binary")
    )
    encoder = _make_workbook_encoder(
        _build_static_parts(sheet_name), header, rows_per_file
    )
    unpack_archive(
        add_surrogate_keys(xml_df.mapInArrow(encoder, "content binary"), "file_id"),
        "xlsx",
        folder,
    )


def _make_workbook_encoder(
    static_parts: dict[str, str],
    header: str,
    rows_per_file: int,
    max_sheet_bytes: int = _MAX_SHEET_BYTES,
) -> Callable:
    """Build a ``mapInArrow`` function that encodes row XML as workbooks, without buffering an uncompressed sheet."""

    def build_workbook(xml_rows: Iterator[bytes]) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, xml in static_parts.items():
                archive.writestr(name, xml)
            with archive.open("xl/worksheets/sheet1.xml", "w") as sheet:
                bytes_written = sheet.write(
                    f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData><row>{header}</row>'.encode()
                )
                for row in xml_rows:
                    bytes_written += sheet.write(b"<row>%b</row>" % row)
                    if bytes_written >= max_sheet_bytes:
                        break
                sheet.write(b"</sheetData></worksheet>")
        return buffer.getvalue()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        xml_rows = (row.as_py() for batch in batches for row in batch[0])
        for first_row in xml_rows:
            yield pa.record_batch(
                {
                    "content": [
                        build_workbook(
                            chain([first_row], islice(xml_rows, rows_per_file - 1))
                        )
                    ]
                }
            )

    return encode_partition


def _number_cell(value: Column) -> Column:
    return concat(lit("<c><v>"), value.cast("string"), lit("</v></c>"))


def _text_cell(value: Column) -> Column:
    text = regexp_replace(value.cast("string"), r"_(?=x\p{XDigit}{4})", "_x005F_")
    escapes = from_json(lit(json.dumps(_ESCAPES)), "map<string, string>")
    escaped_chars = transform(
        split(text, ""), lambda char: coalesce(try_element_at(escapes, char), char)
    )
    escaped_text = when(
        text.rlike(f"[{''.join(_ESCAPES)}]"), array_join(escaped_chars, "")
    ).otherwise(text)
    return concat(lit(_BEFORE_TEXT), escaped_text, lit(_AFTER_TEXT))


def _build_static_parts(sheet_name: str) -> dict[str, str]:
    def build_relationships(rel_type: str, target: str) -> str:
        relationship = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationship}</Relationships>'

    def build_override(part: str, part_type: str) -> str:
        return f'<Override PartName="/xl/{part}.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.{part_type}+xml"/>'

    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_PACKAGE_NS}/content-types">'
            f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
            f"{build_override('workbook', 'sheet.main')}{build_override('worksheets/sheet1', 'worksheet')}</Types>"
        ),
        "_rels/.rels": build_relationships("officeDocument", "xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            "worksheet", "worksheets/sheet1.xml"
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<sheets><sheet name={quoteattr(sheet_name)} sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
    }
