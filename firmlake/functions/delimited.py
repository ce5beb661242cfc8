"""Parse the registry's semicolon-delimited lines into fields.

Inside double quotes, ``;`` is literal and ``""`` is an escaped quote. An unclosed quote extends to the end of
the line, and backslash is not an escape character.

Typed parsing uses Spark's CSV parser, which is more than twice as fast as the regex. It cannot distinguish empty
fields from missing ones or report a line's field count, so audits and untyped readers use the regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_OPTIONS = {
    "sep": ";",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": "1000000",
}
# Match a delimiter followed by a quoted field (excluding its closing quote) or an unquoted field.
_FIELD_PATTERN = r';("[^"]*+(?:""[^"]*+)*+|[^;]*+)'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only ASCII whitespace."""
    return (line < "!") & ~line.rlike(r"\S")


def parse_record(line: Column, schema: str) -> Column:
    """Parse a line into a struct by position. Extra fields are dropped; empty, missing and malformed ones are null."""
    # Strip a trailing lone quote, which the parser would treat as text. This is safe whether it opens or closes a field.
    has_lone_quote = line.endswith(';"') | (line == '"')
    return F.from_csv(
        F.when(has_lone_quote, F.left(line, F.length(line) - 1)).otherwise(line),
        schema,
        _CSV_OPTIONS,
    )


def split_fields(line: Column) -> Column:
    """Split a line into an array of raw fields. Use :func:`field_at` to read their values."""
    return F.regexp_extract_all(F.concat(F.lit(";"), line), F.lit(_FIELD_PATTERN), 1)


def field_at(fields: Column, index: int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is out of range."""
    field = F.get(fields, index)
    unquoted = F.replace(F.substr(field, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unquoted).otherwise(field)
