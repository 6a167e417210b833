"""Computes the opening book for each range of a long event log from speculative replays of the ranges.

See ``operators.replay`` for the algorithm. Replay results and books are serialized as JSON between stages.
"""

import json
from collections.abc import Iterator

import pyarrow as pa

from tapewatch.kernels.books import NO_PRICE, SIGNS, Book, BookState, unpack_items


class SpeculativeReplay:
    """Replays one range from an assumed opening book, tracking the effect it would have on any other book.

    An item missing from the assumed book would be removed if the range ``cleared`` its key, or if the
    opposite side's best price, whose extreme is tracked in ``best_ranks``, ever reached its price.
    """

    def __init__(self, book_type: type[Book], opening: str | None):
        self.assumed = load_state(book_type, opening)
        self.book = book_type(self.assumed)
        self.reset_at = (
            book_type.INPUTS.index(book_type.RESET_FLAG)
            if book_type.RESET_FLAG
            else None
        )
        self.was_reset = False
        self.cleared = set(), set()
        self.best_ranks = [-NO_PRICE, -NO_PRICE]

    def apply(self, *event) -> None:
        self.book.apply(*event)
        if self.reset_at is not None and event[self.reset_at]:
            self.was_reset = True
        for cleared, keys in zip(self.cleared, self.book.keys_cleared(*event)):
            cleared.update(keys)
        for side, price in enumerate(self.book.quotes()):
            if price != NO_PRICE and SIGNS[side] * price < self.best_ranks[side]:
                self.best_ranks[side] = SIGNS[side] * price

    def measure(self) -> tuple:
        return ()

    def report(self) -> tuple[str]:
        cleared = [list(keys) for keys in self.cleared]
        return (
            json.dumps(
                [
                    self.assumed,
                    self.book.state(),
                    self.was_reset,
                    cleared,
                    self.best_ranks,
                ]
            ),
        )


def load_state(book_type: type[Book], opening: str | None) -> BookState:
    return BookState(*json.loads(opening)) if opening else book_type.EMPTY


def stitch(
    batches: Iterator[pa.RecordBatch], book_type: type[Book], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Compute the opening book of each range from the sorted ``(*keys, range, trial)`` rows of each log.

    Yields ``(*keys, range, opening, retry)``. ``retry`` is true if the range's replay assumed a different opening;
    once no range needs a retry, all openings are exact. A log's last range needs no replay, so its ``trial`` is null.
    """
    current_keys = None
    for batch in batches:
        for row in range(len(batch)):
            *keys, range_id, replay_json = (
                column[row].as_py() for column in batch.columns
            )
            if keys != current_keys:
                current_keys, opening = keys, book_type.EMPTY
            opening_json, retry = json.dumps(opening), False
            if replay_json:
                assumed, closing, was_reset, *removal_criteria = json.loads(replay_json)
                assumed = BookState(*assumed)
                closing = BookState(*closing)
                retry = not was_reset and _index_resting_items(
                    book_type, assumed
                ) != _index_resting_items(book_type, opening)
                opening = (
                    closing
                    if was_reset
                    else _apply_replay_changes(
                        book_type, opening, assumed, closing, *removal_criteria
                    )
                )
            yield pa.record_batch(
                [[value] for value in (*keys, range_id, opening_json, retry)],
                schema=schema,
            )


def _index_resting_items(
    book_type: type[Book], state: BookState
) -> list[dict[int, tuple]]:
    sides = (unpack_items(side, book_type.WIDTH) for side in (state.bids, state.asks))
    return [{item[book_type.ITEM_KEY]: item for item in side} for side in sides]


def _apply_replay_changes(
    book_type: type[Book],
    opening: BookState,
    assumed: BookState,
    closing: BookState,
    cleared: list,
    best_ranks: list,
) -> BookState:
    """Apply a speculative replay's changes to ``opening``. Exact if the replay assumed that state, otherwise an estimate."""
    sides = []
    items_by_side = zip(
        *(
            _index_resting_items(book_type, state)
            for state in (opening, assumed, closing)
        )
    )
    for side, (actual, before, after) in enumerate(items_by_side):
        cleared_keys = set(cleared[side])
        items = {}
        for key, item in actual.items():
            if key in before:
                is_retained = after.get(key) == before[key]
            else:
                is_retained = (
                    key not in cleared_keys
                    and SIGNS[side] * item[0] + best_ranks[1 - side] > 0
                )
            if is_retained:
                items[key] = item
        items.update(
            (key, item) for key, item in after.items() if before.get(key) != item
        )
        sides.append([value for item in items.values() for value in item])
    totals = [
        start + end - base
        for start, base, end in zip(opening.totals, assumed.totals, closing.totals)
    ]
    last_seq = (
        opening.last_seq if closing.last_seq == assumed.last_seq else closing.last_seq
    )
    return BookState(last_seq, totals, *sides)
