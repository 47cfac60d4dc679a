"""Skew-aware many-to-one joins.

Spark broadcasts a lookup table that is within the session's broadcast threshold, avoiding a shuffle.
Above the threshold both sides are shuffled, except for rows with hot keys. Those are joined in place
by broadcasting the single lookup row for each of the few hot keys.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.operators.sizing import estimate_num_partitions, stored_rows
from duebook.operators.skew import (
    HotKeys,
    fits_broadcast,
    needs_shuffle,
    is_auto_broadcastable,
)
from duebook.sources.scratch import materialize


def plain_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on identically named keys without skew handling. Use when neither side has hot keys."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``nulls_match`` makes the join
    null-safe. Hot keys are detected on ``df``; if that is expensive to compute twice, pass its
    materialized source table as ``skew_from``.
    """
    if fits_broadcast(lookup_df):
        return plain_join(df, lookup_df, keys, how, nulls_match=nulls_match)
    return _shuffle_lookup_join(df, lookup_df, keys, how, nulls_match, skew_from)


def _shuffle_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    skew_from: DataFrame | None,
) -> DataFrame:
    join = partial(plain_join, keys=keys, how=how, nulls_match=nulls_match)

    def shuffle_join(left: DataFrame, right: DataFrame) -> DataFrame:
        # A null-safe join partitions by derived key expressions, so it could not reuse this partitioning.
        num_partitions = None if nulls_match else estimate_num_partitions(left, right)
        if not num_partitions:
            return join(
                left, right.hint("merge") if is_auto_broadcastable(right) else right
            )
        # A bounded, keys-only partition fits in memory, so a shuffle hash join can avoid the sort.
        strategy = (
            "shuffle_hash"
            if how in ("left_semi", "left_anti") and stored_rows(right)
            else "merge"
        )
        return join(
            left.repartition(num_partitions, *keys),
            right.repartition(num_partitions, *keys).hint(strategy),
        )

    hot_keys = HotKeys.measure(df if skew_from is None else skew_from, keys)
    if not hot_keys:
        return shuffle_join(df, lookup_df)
    # Both joins read the lookup table, so materialize it first if computing it requires a shuffle.
    lookup_df = materialize(lookup_df) if needs_shuffle(lookup_df) else lookup_df
    is_hot = hot_keys.is_hot()
    hot_joined = join(df.filter(is_hot), F.broadcast(lookup_df.filter(is_hot)))
    return shuffle_join(df.filter(~is_hot), lookup_df).unionByName(hot_joined)


def semi_join(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose key occurs at least once in ``members``, preserving the schema."""
    return _filter_by_membership(df, members, keys, "left_semi", nulls_match, skew_from)


def anti_join(df: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key is null or absent from ``members``, preserving the schema."""
    return _filter_by_membership(df, members, keys, "left_anti", False, None)


def _filter_by_membership(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool,
    skew_from: DataFrame | None,
) -> DataFrame:
    members = members.select(*keys)
    # Duplicate keys are harmless in a broadcast, but a shuffle would send them all to one task.
    if fits_broadcast(members):
        return plain_join(df, members, keys, how, nulls_match=nulls_match).to(df.schema)
    return _shuffle_lookup_join(
        df, members.distinct(), keys, how, nulls_match, skew_from
    ).to(df.schema)
