"""Split CSV text into records and cells, and cast cell values.

The dialect is RFC 4180 with LF or CRLF line endings: quoted cells preserve line breaks, quotes are
escaped by doubling, and backslashes are literal. Spark's CSV reader is unsuitable because it maps
columns by position across all files and doesn't expose a record's position within its file.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring_index,
    when,
)

_OPEN_QUOTE = r'"[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_TEXT = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
_CELL = rf'(?:{_OPEN_QUOTE}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_CELL}(?:,{_CELL})*+"
_QUOTED_CELL = r'(?s)\A"([^"]*+(?:""[^"]*+)*+)"?(.*)'
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The pattern a cell must match to be cast to each type. Integers may end in `.0`, which happens
# when a column with missing values was written as floating point.
_CELL_TYPE_PATTERNS = {
    "boolean": r"\A(?i:true|false)\z",
    "bigint": r"\A[+-]?[0-9]++(?:\.0)?\z",
    "double": r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z",
}


def records(content: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines and any byte order mark."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    text = when(has_bom, substr(content, lit(2))).otherwise(content)
    return regexp_extract_all(text, lit(_RECORD), 0)


def raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_CELL})"), 1)


def unquoted(cell: Column) -> Column:
    """Unquote and unescape a cell. Text after the closing quote is kept verbatim."""
    unescaped = replace(regexp_extract(cell, _QUOTED_CELL, 1), lit('""'), lit('"'))
    suffix = regexp_extract(cell, _QUOTED_CELL, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def has_unclosed_quote(cell: Column) -> Column:
    return cell.rlike(rf"\A{_OPEN_QUOTE}\z")


def cast_cell(value: Column, data_type: str) -> Column:
    """Cast a cell to `data_type`, returning null if it doesn't match that type's format."""
    if data_type == "string":
        return value
    normalized = substring_index(value, ".", 1) if data_type == "bigint" else value
    return when(
        value.rlike(_CELL_TYPE_PATTERNS[data_type]), normalized.try_cast(data_type)
    )
