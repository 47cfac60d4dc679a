"""Strict CSV parsing for files that may contain malformed lines.

Spark's CSV reader silently repairs malformed quoting and requires the same columns in every file. These
expressions detect malformed lines and split lines with any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null.
NULL_TOKENS = ("", "NA", "null")

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflow on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"

_INTEGER_PATTERN = r"\A-?[0-9]{1,15}\z"
_NUMBER_PATTERN = r"\A-?[0-9]{1,15}(?:[.][0-9]+)?\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _unquote(field: Column) -> Column:
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, returning null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD_PATTERN), F.transform(quoted_fields, _unquote)
    )


def null_if_token(text: Column) -> Column:
    """Replace values in ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(*NULL_TOKENS), text)


def is_whole_number(text: Column) -> Column:
    """Check whether the text is an integer of up to 15 digits, with an optional minus sign."""
    return text.rlike(_INTEGER_PATTERN)


def is_number(text: Column) -> Column:
    """Check whether the text is an integer followed by an optional fractional part."""
    return text.rlike(_NUMBER_PATTERN)


def is_day(text: Column) -> Column:
    """Check whether the text is a valid ``YYYY-MM-DD`` date. Null input returns null."""
    return text.rlike(ISO_DATE_PATTERN) & (
        text.isNull() | text.try_cast("date").isNotNull()
    )


def narrowest_type(text: Column) -> Column:
    """Return an aggregate that infers the first type to fit all values: bigint, double, date or string."""
    return (
        F.when(F.every(is_whole_number(text)), "bigint")
        .when(F.every(is_number(text)), "double")
        .when(F.every(is_day(text)), "date")
        .otherwise("string")
    )
