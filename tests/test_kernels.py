"""Property-based tests for executor-side kernels, run on small random inputs without Spark."""

from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.kernels.books import LevelBook, OrderBook, ProbedLevelBook
from tapewatch.kernels.folding import CLOSES_COLUMN, OPENING_COLUMN, BookFold
from tapewatch.kernels.stitching import SpeculativeReplay, load_state, stitch

HYPOTHESIS_SETTINGS = settings(max_examples=300, deadline=None, derandomize=True)

PRICES = st.integers(1, 6)
LOTS = st.integers(1, 5)
SIDES = st.integers(0, 1)
RARELY_TRUE = st.sampled_from([False] * 12 + [True])
ENTRIES = st.lists(st.tuples(PRICES, st.integers(0, 5)), max_size=3).map(
    lambda pairs: [n for p in pairs for n in p]
)
EVENTS = {
    LevelBook: st.tuples(RARELY_TRUE, ENTRIES, ENTRIES),
    ProbedLevelBook: st.tuples(
        RARELY_TRUE, ENTRIES, ENTRIES, st.just(False), SIDES, PRICES
    )
    | st.tuples(st.just(False), st.just([]), st.just([]), st.just(True), SIDES, PRICES),
    OrderBook: st.tuples(
        st.sampled_from([0, 0, 0, 1, 2, 3]), st.integers(1, 4), SIDES, PRICES, LOTS
    ).map(lambda event: (event[0], event[0] == 0, *event[1:])),
}
PLAN = pa.schema(
    {
        "key": pa.int64(),
        "range": pa.int64(),
        OPENING_COLUMN: pa.string(),
        "retry": pa.bool_(),
    }
)


def apply_events(book, events):
    for event in events:
        book.apply(*event)
    return book


def get_verified_ranges(plan, was_reset):
    """Yield plan rows for which no earlier range needs a retry, counting from the last range with a snapshot."""
    is_verified = True
    for row in plan:
        if is_verified:
            yield row
        is_verified = was_reset.get(row["range"]) or (is_verified and not row["retry"])


@pytest.mark.parametrize("book_type", EVENTS)
@HYPOTHESIS_SETTINGS
@given(drawn=st.data(), size=st.integers(1, 5))
def test_verified_opening_states_match_sequential_replay_and_each_pass_makes_progress(
    book_type, drawn, size
):
    events = [
        (seq, *event)
        for seq, event in enumerate(
            drawn.draw(st.lists(EVENTS[book_type], min_size=12, max_size=30))
        )
    ]
    ranges = list(batched(events, size))
    reports = [None] * len(ranges)
    pending = dict.fromkeys(range(len(ranges) - 1))
    verified_count = 0
    was_reset = {}
    while pending:
        for range_id, opening_state in pending.items():
            replay = apply_events(
                SpeculativeReplay(book_type, opening_state), ranges[range_id]
            )
            (reports[range_id],), was_reset[range_id] = (
                replay.report(),
                replay.was_reset,
            )
        report_batch = pa.record_batch(
            {"key": [0] * len(ranges), "range": range(len(ranges)), "trial": reports}
        )
        plan = pa.Table.from_batches(
            stitch([report_batch], book_type, PLAN)
        ).to_pylist()
        verified = list(get_verified_ranges(plan, was_reset))
        for row in verified:
            expected_book = apply_events(
                book_type(book_type.EMPTY), events[: size * row["range"]]
            )
            assert (
                book_type(load_state(book_type, row[OPENING_COLUMN])).state()
                == expected_book.state()
            )
        assert len(verified) > verified_count
        pending = {row["range"]: row[OPENING_COLUMN] for row in plan if row["retry"]}
        verified_count = len(verified)
    assert verified_count == len(ranges)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 2), EVENTS[OrderBook], st.integers(1, 3)), min_size=1
    ),
    st.integers(1, 4),
)
def test_fold_ignores_duplicates_and_batch_boundaries(drawn, batch_size):
    def run_fold(rows, rows_per_batch):
        columns = dict(zip(["key", *OrderBook.INPUTS], zip(*sorted(rows))))
        log = pa.table(
            {
                **columns,
                OPENING_COLUMN: pa.nulls(len(rows), pa.string()),
                CLOSES_COLUMN: [True] * len(rows),
            }
        )
        fold = BookFold(
            ["key"],
            ["seq"],
            OrderBook.INPUTS,
            ["seq"],
            lambda _: OrderBook(OrderBook.EMPTY),
            OrderBook.sides,
            True,
        )
        numeric_columns = ["seq", *OrderBook.MEASURES]
        side_columns = ["bids", "asks"]
        schema = pa.schema(
            dict.fromkeys(numeric_columns, pa.int64())
            | dict.fromkeys(side_columns, pa.list_(pa.int64()))
        )
        return pa.Table.from_batches(
            fold.run(log.to_batches(rows_per_batch), schema)
        ).to_pylist()

    rows_with_duplicates = [
        (key, seq, *event)
        for seq, (key, event, repeat_count) in enumerate(drawn)
        for _ in range(repeat_count)
    ]
    assert run_fold(rows_with_duplicates, batch_size) == run_fold(
        set(rows_with_duplicates), len(drawn)
    )
