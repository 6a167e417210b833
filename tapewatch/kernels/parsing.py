"""Vectorized parsing of depth event entries, one Arrow batch at a time.

Spark interprets expressions inside arrays one element at a time. For these entries that is about
five times slower than this module, even including the round trip to Python.
"""

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.functions.entries import LOTS_PER_UNIT, QUANTITY_LIMIT
from tapewatch.functions.numbers import (
    DECIMAL_PATTERN,
    PRICE_LIMIT,
    TICK_ORIGIN,
    TICKS_PER_UNIT,
)


def _parse_numbers(texts: pa.Array) -> np.ndarray:
    """Parse an Arrow array like ``functions.numbers.parse_number``, returning NaN instead of null."""
    trimmed = pc.ascii_trim(texts, " ")
    decimals = pc.if_else(
        pc.match_substring_regex(trimmed, rf"\A{DECIMAL_PATTERN}\z"), trimmed, None
    )
    values = decimals.cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.where(np.isinf(values), np.nan, values)


def _offsets(lists: pa.ListArray) -> np.ndarray:
    """Return the start offset of each list in ``lists.flatten()``, followed by the end offset of the last."""
    return np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))


def pack_entries(sides: pa.Array) -> pa.Array:
    """Pack each side's valid entries into one flat list of alternating ticks and lots.

    Follows the rules in ``functions.entries``. A null side produces an empty list.
    """
    entries = sides.flatten()
    fields = entries.flatten()
    entry_offsets = _offsets(entries)
    complete = np.flatnonzero(np.diff(entry_offsets) >= 2)
    numbers = _parse_numbers(fields)
    price_indices = entry_offsets[complete]
    price = numbers[price_indices]
    quantity = numbers[price_indices + 1]
    in_range = np.flatnonzero(
        (price > 0) & (price < PRICE_LIMIT) & (np.abs(quantity) < QUANTITY_LIMIT)
    )

    ticks = _to_ticks(price[in_range], fields, price_indices[in_range])
    lots = np.maximum(np.rint(quantity[in_range] * LOTS_PER_UNIT), 0).astype(np.int64)
    positive = ticks > -TICK_ORIGIN
    offsets = 2 * np.searchsorted(complete[in_range][positive], _offsets(sides))
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.column_stack([ticks, lots])[positive].ravel()
    )


def _to_ticks(
    price: np.ndarray, texts: pa.Array, text_indices: np.ndarray
) -> np.ndarray:
    # A double gives the exact tick unless the price is very large or near a rounding boundary.
    scaled = price * TICKS_PER_UNIT
    nearest = np.rint(np.minimum(scaled, 1e15))
    ticks = nearest.astype(np.int64) - TICK_ORIGIN
    needs_decimal = np.abs(scaled - nearest) >= 0.25
    tick_size = 1 / Decimal(TICKS_PER_UNIT)
    exact = (
        Decimal(text).quantize(tick_size, ROUND_HALF_UP)
        for text in texts.take(text_indices[needs_decimal]).to_pylist()
    )
    ticks[needs_decimal] = [
        int(value * TICKS_PER_UNIT) - TICK_ORIGIN for value in exact
    ]
    return ticks
