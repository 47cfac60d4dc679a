"""Business keys: a prefix and a zero-padded number, such as ``ACC00000042``."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KeyFormat:
    """The prefix and minimum digit count of a business key."""

    prefix: str
    digits: int


# Canonical key format for each record type.
DEBTOR_KEY = KeyFormat("DBT", 7)
ACCOUNT_KEY = KeyFormat("ACC", 8)
ACTIVITY_KEY = KeyFormat("ACT", 9)
PTP_KEY = KeyFormat("PTP", 8)
PAYMENT_KEY = KeyFormat("PAY", 8)
SETTLEMENT_KEY = KeyFormat("SET", 6)


def format_business_key(number: Column, key_format: KeyFormat) -> Column:
    """Format a number as a business key. Numbers longer than the padding width are not truncated."""
    digits = number.cast("string")
    width = F.greatest(F.length(digits), F.lit(key_format.digits))
    return F.concat(F.lit(key_format.prefix), F.lpad(digits, width, "0"))


def normalize_key(raw_key: Column, key_format: KeyFormat) -> Column:
    """Return the canonical form of a key, or null if it cannot be parsed.

    Accepts surrounding spaces, an optional case-insensitive prefix and any amount of zero padding. The
    number is handled as a string throughout, so it cannot overflow.
    """
    pattern = rf"\A *(?i:{key_format.prefix})?([0-9]+) *\z"
    digits = F.nullif(F.regexp_extract(raw_key, pattern, 1), F.lit(""))
    return format_business_key(F.ltrim(digits, F.lit("0")), key_format)
