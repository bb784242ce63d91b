"""Strict CSV parsing. Spark's built-in parser silently repairs malformed quoting, which a restore must detect."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

SEPARATOR = ";"

# A field is either quoted, with inner quotes doubled, or any text up to the separator that does not start with a quote.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?:{_QUOTED}|(?!")[^{SEPARATOR}]*+)'

_FIELD_IN_FILE = rf'(?:{_QUOTED}|(?!")[^{SEPARATOR}\r\n]*+)'
_LINE_END = r"(?:\r\n|\n|\r|\z)"


def split_records(content: Column, num_fields: int) -> Column:
    """Split file content into records, dropping CRLF, LF or CR terminators. A trailing one yields an empty last record.

    A record spans multiple lines only if that gives exactly ``num_fields`` well-formed fields. An unclosed quote
    therefore corrupts only its own line and does not consume the valid lines after it.
    """
    record_pattern = rf"(?:{_FIELD_IN_FILE}{SEPARATOR}){{{num_fields - 1}}}{_FIELD_IN_FILE}(?={_LINE_END})"
    return regexp_extract_all(
        content, lit(rf"\G(?<![^\r\n])({record_pattern}|[^\r\n]*+){_LINE_END}"), 1
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if a quoted field is unclosed or has trailing text."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(SEPARATOR))
    fields = transform(
        regexp_extract_all(terminated_line, lit(rf"\G({_FIELD}){SEPARATOR}"), 1),
        unquote,
    )
    has_valid_quoting = terminated_line.rlike(rf"\A(?:{_FIELD}{SEPARATOR})*+\z")
    return when(~line.contains('"'), split(line, SEPARATOR)).when(
        has_valid_quoting, fields
    )
