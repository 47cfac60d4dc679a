"""Temporal joins: as-of joins and event sums over a date range.

Both avoid a range join, which would be quadratic on a hot key. Events are aggregated to one row
per key and day, unioned with the input rows, and evaluated with a cumulative window. Hot keys are
salted across several window partitions, with their daily events replicated to each.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from duebook.functions.money import amount_or_zero
from duebook.operators.frames import union_by_name
from duebook.operators.sizing import estimate_num_partitions
from duebook.operators.skew import HotKeys, get_shuffle_partitions


class _Timeline:
    """Salted union of input rows and daily events. Only events have a non-null ``_event_day``."""

    def __init__(
        self,
        rows: DataFrame,
        daily_events: DataFrame,
        key: str,
        skew_from: DataFrame | None,
    ):
        self._hot_keys = HotKeys.measure(
            rows if skew_from is None else skew_from, [key]
        )
        self._columns = rows.columns
        self._merged = union_by_name(
            [self._hot_keys.salt(rows), self._hot_keys.replicate(daily_events)]
        )
        estimated_partitions = estimate_num_partitions(self._merged)
        if estimated_partitions or self._hot_keys:
            num_partitions = estimated_partitions or get_shuffle_partitions(
                rows.sparkSession
            )
            self._merged = self._merged.repartition(
                num_partitions, *self._hot_keys.salted_keys
            )

    def events_until(self, row_day: str, *, inclusive: bool) -> WindowSpec:
        """Return a window covering events before ``row_day``, or on or before it if ``inclusive``."""
        is_event = F.col("_event_day").isNotNull()
        return (
            Window.partitionBy(*self._hot_keys.salted_keys)
            .orderBy(
                F.coalesce("_event_day", row_day), ~is_event if inclusive else is_event
            )
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def rows_with(self, column: Column, among: DataFrame | None) -> DataFrame:
        """Return the input rows with ``column`` added. ``among`` filters them without another shuffle."""
        rows = self._merged.select("*", column).filter(F.col("_event_day").isNull())
        added_column = rows.columns[-1]
        if among is not None:
            allowed_keys = self._hot_keys.replicate(
                among.select(*self._hot_keys.keys).distinct()
            )
            rows = rows.join(allowed_keys, self._hot_keys.salted_keys, "left_semi")
        return rows.select(*self._columns, added_column)


def _aggregate_daily_events(
    events: DataFrame, key: str, event_day: str, agg_expr: Column
) -> DataFrame:
    valid_events = events.filter(F.col(key).isNotNull() & F.col(event_day).isNotNull())
    return valid_events.groupBy(key, F.col(event_day).alias("_event_day")).agg(
        agg_expr.alias("_event")
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    row_day: str,
    event_day: str,
    event_columns: Sequence[str],
    name: str,
    within_days: int | None = None,
    among: DataFrame | None = None,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add a struct column ``name`` with the latest event for each row's key on or before ``row_day``.

    The struct holds ``event_day`` and ``event_columns``. Same-day ties resolve to the greatest
    ``event_columns``, with nulls sorting lowest. The struct is null if ``row_day`` is null or no event
    is at most ``within_days`` old. If ``among`` is given, only rows whose key appears in it are kept.
    """
    daily_events = _aggregate_daily_events(
        events, key, event_day, F.max(F.struct(event_day, *event_columns))
    )
    timeline = _Timeline(rows, daily_events, key, skew_from)
    latest_event = F.last("_event", ignorenulls=True).over(
        timeline.events_until(row_day, inclusive=True)
    )
    joined = timeline.rows_with(latest_event.alias(name), among)
    if within_days is None:
        return joined
    event_age_days = F.datediff(row_day, F.col(name)[event_day])
    return joined.withColumn(name, F.when(event_age_days <= within_days, F.col(name)))


def with_interval_sum(
    rows: DataFrame,
    events: DataFrame,
    *,
    key: str,
    first_day: str,
    last_day: str,
    event_day: str,
    amount: str,
    name: str,
    among: DataFrame | None = None,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column ``name`` that sums event amounts for each row's key and inclusive date range.

    The sum is the difference of two running totals, so its cost is independent of the range length.
    It is 0 if the range is reversed or either bound is null. If ``among`` is given, only rows whose
    key appears in it are kept.
    """
    timeline = _Timeline(
        rows,
        _aggregate_daily_events(events, key, event_day, F.sum(amount)),
        key,
        skew_from,
    )
    start_total = amount_or_zero(
        F.sum("_event").over(timeline.events_until(first_day, inclusive=False))
    )
    end_total = amount_or_zero(
        F.sum("_event").over(timeline.events_until(last_day, inclusive=True))
    )
    interval_sum = F.when(F.col(first_day) <= F.col(last_day), end_total - start_total)
    return timeline.rows_with(amount_or_zero(interval_sum).alias(name), among)


def collect_event_days(
    events: DataFrame, key: str, event_day: str, name: str
) -> DataFrame:
    """Return one row per key, with its distinct event dates in the array column ``name``.

    The set is bounded by calendar days rather than event count, and is pre-aggregated before the shuffle.
    """
    return events.groupBy(key).agg(F.collect_set(event_day).alias(name))


def first_day_on_or_after(days_column: str, start_day: Column) -> Column:
    """Return the earliest date on or after ``start_day`` in a ``collect_event_days`` array, or null."""
    return F.array_min(F.filter(days_column, lambda day: day >= start_day))
