"""Tests for detecting trade cycles within a UTC day and for the incremental daily report."""

from datetime import UTC, date, datetime

import pytest

from tapewatch.jobs.wash import report_daily_circles
from tapewatch.sources.tables import TRADES
from tests.support.made_up import write_table


def make_round_trip_trades(account, counterparty, buy_time, sell_time=None):
    """Build two offsetting synthetic ten-lot trades in March 2025, at UTC times such as "10T09:00"."""
    return [
        (account, counterparty, buy_time),
        (counterparty, account, sell_time or buy_time),
    ]


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs the job on a new trade log and returns the report rows by account.

    All calls write to the same output directory.
    """

    def run_report(trades, *date_range):
        rows = [
            {
                "trade_id": trade_id,
                "symbol": "x",
                "buyer": buyer,
                "seller": seller,
                "volume": 10,
            }
            | {
                "traded_at": datetime.fromisoformat(f"2025-03-{time}").replace(
                    tzinfo=UTC
                )
            }
            for trade_id, (buyer, seller, time) in enumerate(trades)
        ]
        write_table(
            trades_path := tmp_path / f"{len(list(tmp_path.iterdir()))}.parquet",
            TRADES,
            rows + rows[:1],
        )
        records = report_daily_circles(
            spark, str(trades_path), f"{tmp_path}/out", *date_range
        ).collect()
        return {account: tuple(record) for account, *record in records}

    return run_report


def test_cycles_must_close_within_utc_day_and_gaps_reset_streaks(report):
    trades = make_round_trip_trades(
        "a", "b", "10T00:00", "10T23:59:59.999999"
    ) + make_round_trip_trades("c", "d", "10T23:59", "11T00:00")
    trades += make_round_trip_trades("b", "c", "11T12:00") + make_round_trip_trades(
        "b", "a", "13T12:00"
    )
    assert report(trades, "2025-03-10", "2025-03-13") == {
        "a": (2, 2, 1, date(2025, 3, 10), date(2025, 3, 13), 20.0),
        "b": (3, 1, 2, date(2025, 3, 10), date(2025, 3, 13), 30.0),
        "c": (1, 0, 1, date(2025, 3, 11), date(2025, 3, 11), 10.0),
    }


def test_rerun_overwrites_only_requested_days_including_empty_ones(report):
    report(
        make_round_trip_trades("a", "b", "10T09:00")
        + make_round_trip_trades("c", "d", "11T09:00")
        + make_round_trip_trades("e", "f", "13T09:00")
    )
    corrected_trades = (
        make_round_trip_trades("g", "h", "12T23:59")
        + make_round_trip_trades("i", "j", "10T23:59")
        + make_round_trip_trades("k", "l", "13T00:00")
    )
    assert sorted(report(corrected_trades, "2025-03-11", "2025-03-12")) == list(
        "abefgh"
    )


def test_report_is_empty_without_cycles(report):
    assert report([("a", "b", "10T09:00"), ("b", None, "10T09:00")]) == {}


def test_reversed_date_range_is_rejected(report):
    with pytest.raises(ValueError, match="comes after"):
        report([], "2025-03-12", "2025-03-11")
