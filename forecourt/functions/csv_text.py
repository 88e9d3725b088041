"""Regex-based CSV parsing (RFC 4180).

Spark's CSV reader assumes one header for all files and cannot report why a row is malformed, so archived
exports are parsed with these expressions instead. All quantifiers are possessive, so matching runs in linear
time and constant stack space regardless of cell length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
# A quote is literal unless it starts a cell. A CR is literal unless it is followed by LF.
_UNQUOTED_CONTENT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CELL = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_CONTENT}'
_CLOSED_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!")){_UNQUOTED_CONTENT}'


def split_rows(text: Column | str) -> Column:
    """Split CSV text into rows, dropping the byte-order mark, line endings and blank lines."""
    return F.regexp_extract_all(
        text, F.lit(rf"\G(?:\A\x{{FEFF}})?+(?:\r?\n)*+(?!\z)({_CELL}(?:,{_CELL})*+)"), 1
    )


def split_cells(row: Column) -> Column:
    """Split a CSV row into an array of unquoted cell values."""

    def unquote(cell: Column) -> Column:
        quoted, rest = (
            F.regexp_extract(cell, rf'(?s)"({_QUOTED_CONTENT})"?+(.*)', group)
            for group in (1, 2)
        )
        return F.when(
            cell.startswith('"'),
            F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), rest),
        ).otherwise(cell)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), row), F.lit(rf"\G,({_CELL})"), 1),
        unquote,
    )


def has_unclosed_quote(row: Column) -> Column:
    """Return whether a row, or its first line, ends inside a quoted cell."""
    return ~row.rlike(rf"\A{_CLOSED_CELL}(?:,{_CLOSED_CELL})*+(?:\r?\n)?\z")
