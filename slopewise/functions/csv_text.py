"""Parse CSV stored in string columns, where each file has its own header.

``from_csv`` requires one schema for all rows and hides short records and unclosed quotes, which
these jobs need to report. All regex quantifiers are possessive, so matching takes linear time and
cannot overflow the stack on long fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as missing values.
MISSING_CELLS = ("", "NA", "N/A", "NaN", "null")

# A quote is special only at the start of a field; inside a quoted field it is escaped by doubling.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_QUOTED_FIELD = rf'(?s)\A"({_INSIDE_QUOTES})"(.*+)'
_FILE_FIELD = rf'(?:"{_INSIDE_QUOTES}")?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_FILE_RECORD = rf"({_FILE_FIELD}(?:,{_FILE_FIELD})*+)\r?(?:\n|\z)"
_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"


def records(file_text: Column) -> Column:
    """Split a file into non-empty records on LF or CRLF, preserving quoted line breaks."""
    return F.array_remove(F.regexp_extract_all(file_text, F.lit(_FILE_RECORD), 1), "")


def fields(record: Column) -> Column:
    """Split a record into unquoted fields, or return null if it has an unclosed quote."""
    terminated = F.concat(record, F.lit(","))
    quoted_fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD}),"), 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD},)*+\z"), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def is_missing(cell: Column) -> Column:
    return cell.isin(*MISSING_CELLS)


def is_decimal(cell: Column) -> Column:
    """Check for digits with an optional sign, decimal point and exponent.

    This is stricter than a cast, which would also accept ``12d``.
    """
    return cell.rlike(_DECIMAL)


def is_bigint(cell: Column) -> Column:
    return cell.rlike(_INTEGER) & cell.try_cast("bigint").isNotNull()


def parse_decimal(cell: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; return null if invalid."""
    return F.when(is_decimal(F.trim(cell)), cell.try_cast("double"))


def parse_finite_decimal(cell: Column) -> Column:
    """Like :func:`parse_decimal`, but also return null if the value overflows a double."""
    value = parse_decimal(cell)
    return F.when(F.abs(value) < float("inf"), value)
