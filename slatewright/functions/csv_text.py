"""Parse CSV documents stored in a string column.

``from_csv`` requires one schema for all rows and hides malformed input. Each download has its own header,
and malformed downloads must be detected, so records and fields are split with regular expressions instead.
All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_TEXT}'
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_LINE_WITHOUT_QUOTES = r'[^"\r\n]++(?=\r?\n|\z)'
_RECORD = rf"\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)({_LINE_WITHOUT_QUOTES}|{_FIELD}(?:,{_FIELD})*+)"


def split_records(document: Column) -> Column:
    """Split a document into records, skipping a byte order mark and empty lines but preserving quoted line breaks."""
    return F.regexp_extract_all(document, F.lit(_RECORD))


def has_unclosed_quote(record: Column) -> Column:
    """Check for an unclosed quoted field. It consumes the rest of the document, so only the last record can have one."""
    return ~record.rlike(rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z")


def split_fields(record: Column) -> Column:
    """Split a record into field values. A quote is special only at the start of a field."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_CLOSED_FIELD}),")
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_replace(field, quoted_pattern, "")),
    ).otherwise(field)
