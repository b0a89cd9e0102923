"""CSV record encoding and decoding as Spark expressions.

Rule used on both sides: fields are separated by commas; a field holding a
comma, a double quote or a line break is enclosed in double quotes with
inner quotes doubled; an empty unquoted field is missing (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options that make Spark's CSV reader follow the rule above: quotes escape
# themselves, nothing is trimmed, malformed records are kept and flagged.
CSV_READ_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Only an empty field without quotes is missing; "" is an empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

# A quoted field: starts at a record start or after a comma.
# Possessive, so that long fields need no stack.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def field_count(record: Column) -> Column:
    """Number of CSV fields in a record; the empty string has one field.

    Quoted fields are removed first so that commas inside them do not count.
    """
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "$1")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1


def encode_field(value: Column) -> Column:
    """One CSV field: quoted with doubled quotes when needed, null as empty."""
    needs_quotes = value.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(value), F.lit(""))


def encode_record(*fields: Column) -> Column:
    """Join encoded fields with commas into one CSV record."""
    return F.concat_ws(",", *[encode_field(f) for f in fields])


def decode_record(record: Column, field_names: list[str] | tuple[str, ...]) -> Column:
    """Struct of string fields parsed from a CSV record by Spark's CSV reader."""
    schema = ", ".join(f"`{n}` string" for n in field_names)
    return F.from_csv(record, schema, CSV_READ_OPTIONS)
