"""Test skew-safe operators against plain Python, using a hot key that holds a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate
from statistics import median

import pytest
from pyspark.sql import functions as F

from duebook.operators.components import connected_components
from duebook.operators.joins import anti_join, lookup_join, semi_join
from duebook.operators.running import histogram_median, with_running_sum
from duebook.operators.skew import HotKeys
from duebook.operators.temporal import as_of_join, with_interval_sum
from tests.support.compare import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("every_row_sampled")


@pytest.fixture(params=["small", "large"])
def session(request, spark, large_spark):
    return spark if request.param == "small" else large_spark


@pytest.fixture
def stored(session, tmp_path_factory):
    """Return a helper that round-trips rows through several Parquet files so Spark has size statistics."""

    def round_trip(records, schema):
        path = str(tmp_path_factory.mktemp("rows") / "table")
        session.createDataFrame(records, schema).write.parquet(path)
        return session.read.parquet(path)

    return round_trip


def random_skewed_key(rng):
    return rng.choice(["hot", "hot", None, *[f"k{rng.randrange(40)}"] * 3])


def some_day(rng):
    return rng.choice([None, *[date(2026, 1, 1) + timedelta(rng.randrange(25))] * 9])


def test_hot_keys_are_detected_and_salted(large_spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    df = large_spark.range(0, 6000, numPartitions=8).select(key.alias("key"))
    hot_keys = HotKeys.measure(df, ["key"])
    assert set(rows(df.filter(hot_keys.is_hot()))) == {("hot",), (None,)}
    assert max(Counter(rows(hot_keys.salt(df))).values()) == 250
    assert not HotKeys.measure(large_spark.range(6000), ["id"])


@pytest.mark.parametrize("nulls_match", [False, True])
def test_lookup_join_matches_dict_lookup(stored, nulls_match):
    rng = random.Random(1)
    facts = [(random_skewed_key(rng), rng.randrange(5)) for _ in range(300)]
    names = {
        key: f"name of {key}" for key in ["hot", None, *(f"k{i}" for i in range(20))]
    }
    left = stored(facts, "key string, n int")
    right = stored(list(names.items()), "key string, name string")
    if not nulls_match:
        del names[None]
    expected = [(key, n, names.get(key)) for key, n in facts]
    assert_same_rows(
        lookup_join(left, right, ["key"], "left", nulls_match=nulls_match), expected
    )
    assert_same_rows(
        lookup_join(left, right, ["key"], nulls_match=nulls_match),
        [row for row in expected if row[2]],
    )


def test_lookup_join_matches_hot_keys_against_wider_key_type(large_spark):
    facts = large_spark.range(90).select((F.col("id") % 3).cast("int").alias("id"))
    assert lookup_join(facts, large_spark.range(2), ["id"]).count() == 60


def test_semi_and_anti_join_are_complementary_with_duplicate_keys(stored):
    rng = random.Random(2)
    facts = [(rng.randrange(5), random_skewed_key(rng)) for _ in range(300)]
    right_rows = [(random_skewed_key(rng),) for _ in range(60)]
    left = stored(facts, "n int, key string")
    right = stored(right_rows, "key string")
    right_keys = {key for (key,) in right_rows} - {None}
    assert_same_rows(
        semi_join(left, right, ["key"]), [row for row in facts if row[1] in right_keys]
    )
    assert_same_rows(
        anti_join(left, right, ["key"]),
        [row for row in facts if row[1] not in right_keys],
    )


def test_as_of_join_finds_latest_event_in_lookback_window(stored):
    rng = random.Random(3)
    probes = [(random_skewed_key(rng), some_day(rng)) for _ in range(300)]
    events = [
        (random_skewed_key(rng), some_day(rng), rng.randrange(9)) for _ in range(150)
    ]

    def get_latest_event(key, day):
        candidates = [
            event[1:]
            for event in events
            if event[0] == key and event[1] and 0 <= (day - event[1]).days <= 3
        ]
        return max(candidates, default=None)

    joined = as_of_join(
        stored(probes, "key string, day date"),
        stored(events, "key string, at date, size int"),
        key="key",
        row_day="day",
        event_day="at",
        event_columns=["size"],
        name="event",
        within_days=3,
    )
    actual = [(key, day, event and tuple(event)) for key, day, event in rows(joined)]
    assert_same_rows(
        actual,
        [(key, day, key and day and get_latest_event(key, day)) for key, day in probes],
    )


def test_interval_sum_bounds_are_inclusive(stored):
    rng = random.Random(4)
    intervals = [
        (random_skewed_key(rng), some_day(rng), some_day(rng)) for _ in range(300)
    ]
    events = [
        (random_skewed_key(rng), some_day(rng), Decimal(rng.randrange(999)) / 100)
        for _ in range(300)
    ]

    def sum_interval(key, start, end):
        amounts = [
            amount
            for event_key, day, amount in events
            if key
            and start
            and end
            and day
            and event_key == key
            and start <= day <= end
        ]
        return sum(amounts, Decimal("0.00"))

    actual = with_interval_sum(
        stored(intervals, "key string, first date, last date"),
        stored(events, "key string, day date, amount decimal(18,2)"),
        key="key",
        first_day="first",
        last_day="last",
        event_day="day",
        amount="amount",
        name="total",
    )
    assert_same_rows(
        actual, [(*interval, sum_interval(*interval)) for interval in intervals]
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sum_accumulates_across_partitions_and_duplicates(stored, keys):
    rng = random.Random(5)
    records = [
        (random_skewed_key(rng), rng.choice([7, rng.randrange(1, 30)]))
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for key, value in records:
        groups[(key,) if keys else ()].append(value)
    expected = [
        (*group_key, value, total)
        for group_key, values in groups.items()
        for value, total in zip(sorted(values), accumulate(sorted(values)))
    ]
    actual = with_running_sum(
        stored(records, "key string, value int"),
        keys,
        ["value"],
        F.col("value"),
        "total",
    )
    assert_same_rows(actual.select(*keys, "value", "total"), expected)


def test_histogram_median_is_exact(stored):
    rng = random.Random(6)
    records = [
        (random_skewed_key(rng), rng.choice([None, 0.5, rng.random()]))
        for _ in range(400)
    ]
    histogram = stored(
        [(*pair, count) for pair, count in Counter(records).items()],
        "key string, x double, n int",
    )
    groups = defaultdict(list)
    for key, value in records:
        if value is not None:
            groups[key].append(value)
    medians = histogram_median(histogram, ["key"], "x", "n", "median")
    assert_same_rows(medians, [(key, median(values)) for key, values in groups.items()])


def test_connected_components_on_chain_star_and_cycle_graphs(stored):
    nodes = random.Random(7).sample(range(1000), 203)
    chain = nodes[:100]
    star = sorted(nodes[100:200])
    cycle = nodes[200:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[50], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [edges[0], edges[1][::-1], (5000, 5000), (None, 6000)]
    actual = connected_components(stored(edges, "a int, b int"), "a", "b")
    assert_same_rows(
        actual, [(node, min(group)) for group in (chain, star, cycle) for node in group]
    )
