"""Boundary value tests for the column expressions."""

from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from duebook.functions import csv_text, keys
from duebook.functions.accounts import recovery_pct, settlement_amount
from duebook.functions.dates import (
    days_overdue,
    month_key,
    month_number,
    calendar_months_between,
    utc_day,
)
from duebook.functions.money import clamp_share, format_currency, round_half_even

NAN = float("nan")
JUNE_1 = date(2026, 6, 1)


@pytest.fixture
def check(spark):
    """Return a helper that checks a single-column function against an ``{input: expected}`` mapping."""

    def assert_outputs(column_fn, data_type, expected):
        inputs = F.array(*(F.lit(value).cast(data_type) for value in expected))
        outputs = (
            spark.range(1)
            .select(F.explode(inputs).alias("x"))
            .select(column_fn(F.col("x")))
            .collect()
        )
        assert dict(zip(expected, (row[0] for row in outputs))) == expected

    return assert_outputs


def test_round_half_even_matches_numpy_on_half_cents(spark):
    half_cents_df = spark.range(-20_000, 20_000).select(
        ((F.col("id") + 0.5) / 100).alias("x")
    )
    result_pdf = half_cents_df.withColumn(
        "rounded", round_half_even(F.col("x"), 2)
    ).toPandas()
    assert np.array_equal(result_pdf.rounded, np.round(result_pdf.x, 2))


def test_recovery_pct_is_rounded_and_not_clamped(check):
    expected = {400: 0.6, 1500: -0.5, -500: 1.5, 666.66: 0.3333, None: None}
    check(
        lambda current_balance: recovery_pct(F.lit(1000), current_balance),
        "decimal(18,2)",
        expected,
    )


def test_settlement_amount_requires_discount_between_zero_and_one(check):
    expected = {
        0.0: Decimal("100.01"),
        0.3: Decimal("70.01"),
        0.5: Decimal("50.00"),
        1.0: 0,
    }
    expected |= dict.fromkeys([-0.1, 35.0, NAN, float("inf"), None])
    check(
        lambda discount: settlement_amount(F.lit(Decimal("100.01")), discount),
        "double",
        expected,
    )


def test_format_currency_preserves_precision(check):
    expected = {
        "0": "R0.00",
        "1234567.8": "R1,234,567.80",
        "12345678901234567.89": "R12,345,678,901,234,567.89",
    }
    check(format_currency, "decimal(28,2)", expected)


def test_clamp_share_preserves_nulls(check):
    check(clamp_share, "double", {-1.0: 0.0, 0.25: 0.25, 7.0: 1.0, None: None})


def test_calendar_arithmetic(check):
    check(
        month_key,
        "date",
        {"2025-01-31": "2025-01", "2025-02-01": "2025-02", None: None},
    )
    check(
        lambda day: days_overdue(day, JUNE_1),
        "date",
        {"2026-05-01": 31, "2026-06-03": -2, None: None},
    )
    check(
        lambda day: calendar_months_between(day, F.lit(JUNE_1)),
        "date",
        {"2026-05-31": 1, "2024-06-30": 24},
    )
    days = [JUNE_1, date(1969, 12, 31), date(2026, 3, 8), date(2049, 12, 31)]
    check(
        utc_day,
        "timestamp",
        {f"{day} {time}Z": day for day in days for time in ("00:00:00", "23:59:59")},
    )
    check(month_number, "date", {"2025-12-31": 202512, None: None})


@pytest.mark.parametrize(
    ("key_format", "key"),
    [
        (keys.DEBTOR_KEY, "DBT0000042"),
        (keys.ACCOUNT_KEY, "ACC00000042"),
        (keys.ACTIVITY_KEY, "ACT000000042"),
        (keys.PTP_KEY, "PTP00000042"),
        (keys.PAYMENT_KEY, "PAY00000042"),
        (keys.SETTLEMENT_KEY, "SET000042"),
    ],
)
def test_business_keys_are_zero_padded_but_never_truncated(check, key_format, key):
    expected = {42: key, 12345678901: f"{key_format.prefix}12345678901", None: None}
    check(
        lambda number: keys.format_business_key(number, key_format), "bigint", expected
    )


def test_normalize_key_corrects_only_spaces_case_prefix_and_padding(check):
    expected = dict.fromkeys(
        [" acc42", "42 ", "aCc0000000000042", "ACC00000042"], "ACC00000042"
    )
    expected |= {"000": "ACC00000000", "9" * 30: "ACC" + "9" * 30}
    expected |= dict.fromkeys(
        ["", "ACC", "ACC 42", "ACC42\n", "\t42", "ACC4?", "DBT42", "٤٢", None]
    )
    check(lambda text: keys.normalize_key(text, keys.ACCOUNT_KEY), "string", expected)


def test_split_fields_requires_valid_quoting(check):
    expected = {
        "a, b,": ["a", " b", ""],
        "": [""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
    }
    expected |= dict.fromkeys(['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '""a"'])
    check(csv_text.split_fields, "string", expected)


def test_split_fields_handles_very_long_lines(check):
    expected = {
        '"' + 'x""' * 50_000 + '",y': ['x"' * 50_000, "y"],
        '"a",' * 20_000: ["a"] * 20_000 + [""],
    }
    check(csv_text.split_fields, "string", expected)


def test_value_checks_require_full_match(check):
    check(
        csv_text.is_whole_number,
        "string",
        {"-007": True, "1.0": False, "1" * 16: False, "1\n": False},
    )
    check(
        csv_text.is_number,
        "string",
        {"1.25": True, "1.": False, ".5": False, "1e3": False, None: None},
    )
    check(
        csv_text.is_day,
        "string",
        {"2024-02-29": True, "2026-02-29": False, "2026-2-1": False, None: None},
    )
    check(
        csv_text.null_if_token,
        "string",
        {"": None, "NA": None, "null": None, "NULL": "NULL", " ": " "},
    )
