"""Decode the cells of an XLSX file's first worksheet. Runs on the executors, one file at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions raised when reading a truncated, encrypted or malformed file.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in number formats that display a date (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 22, 27, 28, 29, 30, 31, 36, 50, 51, 54, 57, 58}

_ESCAPE_PATTERN = re.compile("_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

# One-letter type codes for text, numeric, boolean and date cells.
TEXT, NUMBER, FLAG, DAY = "tnfd"

# A cell's text (None for an error value) and its type code.
Cell = tuple[str | None, str]


class FirstSheetReader:
    """Reader for the first sheet in workbook order, regardless of its position in the ZIP archive."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = self._xml("xl/workbook.xml")
        relationships = list(self._xml("xl/_rels/workbook.xml.rels"))
        by_id = {rel.attrib["Id"]: _resolve_part_name(rel) for rel in relationships}
        by_type = {
            rel.attrib["Type"].rsplit("/", 1)[-1]: _resolve_part_name(rel)
            for rel in relationships
        }

        first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet = by_id[
            {name.rsplit("}", 1)[-1]: value for name, value in first_sheet.items()}[
                "id"
            ]
        ]
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._strings = (
            list(map(_extract_text, self._xml(by_type["sharedStrings"])))
            if "sharedStrings" in by_type
            else []
        )
        self._date_styles = (
            _date_styles(self._xml(by_type["styles"])) if "styles" in by_type else set()
        )

    def rows(self) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield ``(row_number, cells)`` for each non-empty row, with cells keyed by column number."""
        row_number = 0
        for _, element in ElementTree.iterparse(self._archive.open(self._sheet)):
            if element.tag.endswith("}row"):
                row_number = int(element.get("r", row_number + 1))
                column_number = 0
                cells = {}
                namespace = element.tag.removesuffix("row")
                for cell in element:
                    column_number = (
                        _parse_column_number(cell.get("r", "")) or column_number + 1
                    )
                    if (value := self._decode(cell, namespace)) is not None:
                        cells[column_number] = value
                element.clear()
                if cells:
                    yield row_number, cells

    def _decode(self, cell: Element, namespace: str) -> Cell | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{namespace}v")
        if (inline_string := cell.find(f"{namespace}is")) is not None:
            return _extract_text(inline_string), TEXT
        if raw_value is None or not (raw_value or cell_type == "str"):
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)], TEXT
        if cell_type == "b":
            return str(raw_value in ("1", "true")), FLAG
        if cell_type == "d":
            return raw_value.partition("T")[0], DAY
        if cell_type != "n":
            return (None if cell_type == "e" else raw_value), TEXT
        if int(cell.get("s", 0)) in self._date_styles:
            return self._day(float(raw_value)), DAY
        return format(Decimal(repr(float(raw_value) + 0)).normalize(), "f"), NUMBER

    def _day(self, serial: float) -> str | None:
        # Excel's 1900 date system treats 1900 as a leap year, so serial 60 is the nonexistent 29 February.
        epoch = (
            date(1904, 1, 1)
            if self._from_1904
            else date(1899, 12, 31 if 0 < serial < 60 else 30)
        )
        try:
            return (epoch + timedelta(serial)).isoformat()
        except OverflowError:
            return None

    def _xml(self, part: str) -> Element:
        return ElementTree.fromstring(self._archive.read(part))


def _resolve_part_name(relationship: Element) -> str:
    return posixpath.normpath(
        posixpath.join("/xl", relationship.attrib["Target"])
    ).lstrip("/")


def _extract_text(string: Element) -> str:
    """Extract plain or rich text, skipping phonetic runs and unescaping control characters that XML disallows."""
    nodes = (
        node
        for child in string
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    text = "".join([node.text or "" for node in nodes if node.tag.endswith("}t")])
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
        )
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("(?i)[dy]|mmm", without_literals)
        )
    cell_styles = enumerate(styles.findall("{*}cellXfs/{*}xf"))
    return {
        index
        for index, style in cell_styles
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address such as ``AB7``, or 0 if the address is empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
