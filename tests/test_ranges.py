"""Tests that skewed keys are range-partitioned without changing results."""

import random
import warnings
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapewatch import settings
from tapewatch.kernels.books import LevelBook, OrderBook
from tapewatch.operators.order_replay import encoded_orders, replay_orders
from tapewatch.operators.ranges import (
    RANGE,
    find_range_boundaries,
    with_preceding_max,
    with_row_number,
    with_preceding_sums,
)
from tapewatch.operators.replay import SequentialLogWarning, in_ranges
from tapewatch.sources.storage import checkpoint
from tapewatch.sources.tables import DEPTH_EVENTS, ORDER_EVENTS
from tests.support.folders import assert_rows_equal, limits, collect_rows


@pytest.fixture
def skewed(spark):
    """Provide a DataFrame where half the rows share one key and sort values are concentrated at the low end."""
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 101)
    with limits(spark, {settings.SKEW_THRESHOLD_ROWS: 64}):
        yield spark.range(20_000).select(
            key.alias("key"),
            (F.col("id") * F.col("id")).alias("at"),
            F.hash("id").alias("v"),
        )


def test_only_skewed_key_is_split_into_small_ranges(skewed):
    sizes = Counter(
        (row["key"], row[RANGE])
        for row in collect_rows(
            find_range_boundaries(skewed, ["key"], ["at"]).assign(skewed)
        )
    )
    assert {key for key, range_id in sizes if range_id is not None} == {-1}
    assert max(sizes.values()) < 1_000


def test_table_without_skew_is_not_split(skewed):
    assert find_range_boundaries(skewed.filter("key >= 0"), ["key"], ["at"]) is None


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.coalesce(F.sum("v").over(preceding_window), F.lit(0)),
            "max": F.max("v").over(preceding_window),
        }
    )
    sums_df = with_preceding_sums(skewed, keys, ["at"], {"sum": F.col("v")})
    assert_rows_equal(
        collect_rows(with_preceding_max(sums_df, keys, ["at"], {"max": F.col("v")})),
        collect_rows(expected_df),
        "at",
    )


def test_heavily_duplicated_row_is_detected_and_counted_once(skewed):
    duplicated_df = skewed.union(
        skewed.select(F.lit(-1), F.lit(400), F.hash(F.lit(20).cast("long")))
    )
    assert find_range_boundaries(duplicated_df, ["key"], ["at"]).has_copies
    row_numbers = [
        row["n"]
        for row in collect_rows(
            with_row_number(duplicated_df, ["key"], ["at"], "n", distinct=True)
        )
        if row["key"] == -1
    ]
    assert sorted(row_numbers) == list(range(1, 10_001))


def test_supports_thousands_of_range_boundaries(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1000")
    session.conf.set(settings.SKEW_THRESHOLD_ROWS.key, "8")
    # The join inflates the optimizer's table size estimate.
    df = (
        session.range(8_000)
        .join(session.range(8_000), "id")
        .withColumn("key", F.signum(F.col("id") + 1))
    )
    boundaries = find_range_boundaries(df, ["key"], ["id"])
    assert boundaries.most_per_group == 7_999
    assert boundaries.assign(df).filter(F.col(RANGE) == F.col("id")).count() == 8_000


def range_sizes_and_first_count(spark, log_df, book_type, shares=2):
    """Return the event count of each replay range and the initial number of ranges."""
    log_df = checkpoint(log_df.select("symbol", *book_type.INPUTS).distinct())
    with limits(spark, {settings.SKEW_THRESHOLD_ROWS: log_df.count() // shares}):
        boundaries = find_range_boundaries(log_df, ["symbol"], ["seq"])
        sizes = (
            in_ranges(log_df, boundaries, book_type)
            .filter("seq is not null")
            .groupBy(RANGE)
            .count()
            .collect()
        )
    return [size for _, size in sizes], boundaries.most_per_group + 1


def settled_and_total_ranges(spark, log_df, book_type):
    with warnings.catch_warnings(action="error", category=SequentialLogWarning):
        sizes, initial_count = range_sizes_and_first_count(spark, log_df, book_type)
    return len(sizes), initial_count


def test_crossing_feed_without_snapshots_replays_each_range_independently(
    spark, made_up
):
    events_df = DEPTH_EVENTS.load(spark, made_up.path).filter("symbol = 'hotusdt'")
    resolved_count, initial_count = settled_and_total_ranges(
        spark, events_df, LevelBook
    )
    assert resolved_count == initial_count > 12


def test_log_with_short_lived_orders_replays_each_range_independently(spark):
    rng = random.Random(5)
    rows = [("x", -1, None, "ADD", -1, "BID", 1.0, 10)]
    for n in range(2_000):
        side, price = rng.choice(
            [("BID", 100.0 - rng.randint(-1, 6)), ("ASK", 100.0 + rng.randint(-1, 6))]
        )
        rows.append(("x", 2 * n, None, "ADD", n + 15, side, price, rng.randint(1, 99)))
        rows.append(("x", 2 * n + 1, None, "CANCEL", n, None, None, None))
    events_df = spark.createDataFrame(rows, ORDER_EVENTS.schema)
    resolved_count, initial_count = settled_and_total_ranges(
        spark, encoded_orders(events_df), OrderBook
    )
    assert resolved_count == initial_count > 12
    assert_range_replay_matches(spark, events_df)


def test_sequential_log_warns_but_is_still_split_and_replayed_correctly(spark):
    # Each event depends on all earlier events: nothing is cancelled and all orders share one price level.
    rng = random.Random(5)
    rows = [
        ("x", n, None, "ADD", n, rng.choice(["BID", "ASK"]), 1.0, rng.randint(1, 99))
        for n in range(600)
    ]
    events_df = spark.createDataFrame(rows, ORDER_EVENTS.schema)
    with pytest.warns(SequentialLogWarning, match="'x'"):
        sizes, initial_count = range_sizes_and_first_count(
            spark, encoded_orders(events_df), OrderBook, shares=5
        )
        assert_range_replay_matches(spark, events_df)
    assert len(sizes) < initial_count / 2 and max(sizes) <= len(rows) / 4


def assert_range_replay_matches(spark, events_df):
    with limits(spark, {settings.SKEW_THRESHOLD_ROWS: events_df.count() // 2}):
        partitioned_result = collect_rows(replay_orders(events_df))
    assert_rows_equal(partitioned_result, collect_rows(replay_orders(events_df)), "seq")
