"""Parse delivered CSV files with regular expressions that run in the JVM without backtracking.

A quote is special only at the start of a field, and text after the closing quote continues that field. Outside
quotes, LF, CRLF and a lone CR each end a line, and empty lines are skipped.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect whose fields are delimited by the single character ``separator``."""

    separator: str = ","

    def __post_init__(self):
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(f"{self.separator!r} cannot separate fields.")

    def records(self, text: Column) -> Column:
        """Split text into raw records, without line terminators."""
        return regexp_extract_all(text, lit(self._record), 0)

    def first_record(self, head: bytes) -> re.Match | None:
        """Match the first record in the leading bytes of a file."""
        return re.search(self._record, head.decode(errors="replace"))

    def fields(self, record: Column) -> Column:
        """Split a record into fields and unquote them."""
        raw = regexp_extract_all(
            concat(lit(self.separator), record), lit(f"{self._gap}({self._field})")
        )
        return when(record.contains('"'), transform(raw, _unquote)).otherwise(
            split(record, self._gap)
        )

    def ends_inside_quotes(self, line: Column, starts_in_quotes: bool) -> Column:
        """Return whether a quoted field is still open at the end of the line."""
        closed_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{self._gap}]*+'
        unclosed_quote = (
            rf'\A(?:{closed_field}{self._gap})*+"{_QUOTED_CONTENT_PATTERN}\z'
        )
        normalized_line = concat(lit('"'), line) if starts_in_quotes else line
        return when(
            line.contains('"'), normalized_line.rlike(unclosed_quote)
        ).otherwise(starts_in_quotes)

    @property
    def _gap(self) -> str:
        return re.escape(self.separator)

    @property
    def _field(self) -> str:
        return rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{self._gap}\r\n]*+'

    @property
    def _record(self) -> str:
        return rf"(?=[^\r\n]){self._field}(?:{self._gap}{self._field})*+"


def _unquote(field: Column) -> Column:
    quoted, suffix = (
        regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(field)
