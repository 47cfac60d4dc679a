"""Forecast next month's daily cash from its trend and its weekday and day-of-month seasonality.

Spark aggregates cash to one total per day and one per arrival lag. The size of these aggregates is bounded
by the date range, so the few dozen coefficients are fitted with NumPy. The full history is used with
exponential decay: a day's weight halves every ``half_life_days``.
"""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.money import money_sum
from duebook.operators.frames import build_date_spine, union_by_name
from duebook.sources.book import open_book
from duebook.sources.scratch import materialize

HALF_LIFE_DAYS = 90.0
PATTERN_PENALTY = 0.5

# A slope fitted on this many days is shrunk by half. Shrinkage is negligible for much longer histories.
SLOPE_EVIDENCE_DAYS = 56

# Floor on the trend as a fraction of the weighted mean, since a book with past payments may still collect.
TREND_FLOOR = 0.1

# Extra fraction of cash assumed to have arrived on time, so that a few outliers do not imply a systematic lag.
LAG_PRIOR = 0.01


def _totals(
    cash: DataFrame, day_offset: Column, amount: Column, min_length: int = 0
) -> np.ndarray:
    totals = np.array(
        cash.groupBy(day_offset).agg(F.sum(amount).cast("double")).collect()
    ).reshape(-1, 2)
    return np.bincount(totals[:, 0].astype(int), totals[:, 1], min_length)


def _adjust_for_late_arrivals(
    cash: DataFrame, cut_off: date, half_life_days: float
) -> np.ndarray:
    """Return daily cash totals before ``cut_off``, oldest first, starting from the first day with cash.

    Recent days are scaled up for late-arriving rows using the chain-ladder method: the fraction that
    arrives at each lag is estimated from the days old enough for that lag to be observed.
    """
    age_days = F.datediff(F.lit(cut_off), "cash_date") - 1
    lag = F.greatest(F.datediff("landed_date", "cash_date"), F.lit(0))
    landed_cash = cash.filter((age_days >= 0) & (F.col("landed_date") < cut_off))
    daily_totals = _totals(landed_cash, age_days, F.col("amount"))
    lag_totals = _totals(
        landed_cash,
        lag,
        F.col("amount") * F.pow(0.5, age_days / half_life_days),
        len(daily_totals),
    )
    if not lag_totals.any():
        return daily_totals[::-1]
    weighted = daily_totals * 0.5 ** (np.arange(len(daily_totals)) / half_life_days)
    cumulative_landed = (
        lag_totals.cumsum()
        - (weighted.cumsum() - weighted)
        + LAG_PRIOR * lag_totals.sum()
    )
    completion_ratios = np.append(1 - lag_totals / cumulative_landed, 1)[1:]
    # Cap the adjustment at 2x so that a sparse history cannot over-inflate a single payment.
    return daily_totals[::-1] / np.maximum(completion_ratios[::-1].cumprod(), 0.5)


def _calendar_flags(days: Sequence[date]) -> np.ndarray:
    """One-hot encode the weekday and day of month of each date."""
    return np.hstack(
        [
            np.eye(7)[[day.weekday() for day in days]],
            np.eye(31)[[day.day - 1 for day in days]],
        ]
    )


def forecast_series(
    history: np.ndarray,
    cut_off: date,
    horizon_days: int,
    half_life_days: float = HALF_LIFE_DAYS,
) -> np.ndarray:
    """Forecast a daily series that ends before ``cut_off``, using a linear trend and multiplicative seasonality.

    Paydays are not hard-coded: each day of the month has its own coefficient.
    """
    offsets = np.arange(-len(history), horizon_days)
    is_past = offsets < 0
    weights = 0.5 ** (-offsets[is_past] / half_life_days)
    if not weights @ history:
        return np.zeros(horizon_days)
    level = np.average(history, weights=weights)
    normalized = history / level
    centred_offsets = offsets - np.average(offsets[is_past], weights=weights)
    sum_of_squares = weights @ centred_offsets[is_past] ** 2
    slope = (
        weights
        @ (centred_offsets[is_past] * normalized)
        / (sum_of_squares + SLOPE_EVIDENCE_DAYS**3 / 12)
    )
    trend = np.maximum(1 + slope * centred_offsets, TREND_FLOOR)
    features = (
        _calendar_flags([cut_off + timedelta(int(offset)) for offset in offsets])
        * trend[:, np.newaxis]
    )
    weighted = features[is_past].T * weights
    ridge = PATTERN_PENALTY * np.eye(features.shape[1])
    seasonality = np.linalg.solve(
        weighted @ features[is_past] + ridge, weighted @ (normalized - trend[is_past])
    )
    return level * np.maximum(trend + features @ seasonality, 0.0)[~is_past]


def cash_forecast(
    spark: SparkSession,
    book_dir: str,
    *,
    cut_off: date = date(2026, 5, 1),
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual daily cash for the month starting at ``cut_off``.

    The forecast uses exactly the cash whose ``cash_date`` and ``landed_date`` are both before ``cut_off``.
    """
    horizon_days = monthrange(cut_off.year, cut_off.month)[1]
    last_day = cut_off + timedelta(horizon_days - 1)
    cash = materialize(
        open_book(spark, book_dir)
        .clean_cash("landed_date")
        .filter(F.col("cash_date") <= last_day)
        .groupBy("cash_date", "landed_date")
        .agg(F.sum("amount").alias("amount"))
    )
    history = _adjust_for_late_arrivals(cash, cut_off, half_life_days)
    forecast = F.lit(
        forecast_series(history, cut_off, horizon_days, half_life_days).tolist()
    )
    return (
        union_by_name(
            [
                cash.filter(F.col("cash_date") >= cut_off),
                build_date_spine(spark, "cash_date", cut_off, last_day),
            ]
        )
        .groupBy("cash_date")
        .agg(money_sum("amount").alias("actual_cash"))
        .withColumn("forecast_cash", forecast[F.datediff("cash_date", F.lit(cut_off))])
    )
