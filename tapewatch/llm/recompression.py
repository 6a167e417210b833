"""Per-task logic for one round of recompression (Jeż, 2015) on a block of texts.

Each round replaces *phrases* with new symbols. A phrase is a run of one symbol, or a left symbol followed by a right
symbol. A task only extracts and rewrites its phrases. Their IDs come from the round's corpus-wide dictionary.

Identical passages compress identically except at their boundaries, so each symbol tracks its *context*: the range of
words that determined how it was formed. A symbol is *interior* to the windows that contain its context, and identical
windows have identical interior symbols. A window is *open* while it is still a duplicate candidate.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tapewatch.llm.packed import mix64, offsets, is_run_start

# Sentinel bound for a context that depends on a missing symbol.
_OUT_OF_RANGE = 1 << 30

# Word IDs are negative so that they cannot collide with phrase IDs or run lengths.
_WORD_BIT = np.uint64(1 << 63)


class Symbols(NamedTuple):
    """Ordered symbols, each with an ID (``name``), word range (``start``, ``end``) and context (``first``, ``stop``)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    stop: np.ndarray

    @classmethod
    def unpack(cls, packed: bytes) -> "Symbols":
        table = pq.ParquetFile(pa.BufferReader(packed)).read(use_threads=False)
        return cls(*(column.to_numpy() for column in table.columns))

    def pack(self) -> bytes:
        sink = pa.BufferOutputStream()
        encodings = dict.fromkeys(self._fields[1:], "DELTA_BINARY_PACKED")
        options = {
            "use_dictionary": ["name"],
            "column_encoding": encodings,
            "write_statistics": False,
        }
        pq.write_table(pa.table(self._asdict()), sink, compression="zstd", **options)
        return sink.getvalue().to_pybytes()

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column.take(indices) for column in self))

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return whether each symbol is adjacent to the previous one, and its neighbours' outer context bounds."""
        is_adjacent = self.start == np.roll(self.end, 1)
        prev_first = np.where(is_adjacent, np.roll(self.first, 1), -_OUT_OF_RANGE)
        return (
            is_adjacent,
            prev_first,
            np.roll(np.where(is_adjacent, self.stop, _OUT_OF_RANGE), -1),
        )


class Phrases(NamedTuple):
    """The next ``sequence`` before ID assignment. ``slots`` maps the symbols at indices ``new`` to rows of ``distinct``.

    Each row of ``distinct`` is (left ID, right ID) for a pair, or (symbol ID, length) for a run.
    """

    sequence: Symbols
    new: np.ndarray
    slots: np.ndarray
    distinct: np.ndarray


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of which of ``size`` positions the ranges cover. Starts and stops must both be ascending."""
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    lengths = np.diff(
        np.column_stack([starts, stops]).ravel().clip(0, size), prepend=0, append=size
    )
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _group_bounds(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(is_group_start), np.flatnonzero(np.roll(is_group_start, -1))


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Run-length encode the symbols. A run's context includes both neighbours, which prove that it is maximal."""
    is_adjacent, prev_first, next_stop = symbols.neighbours()
    head, tail = _group_bounds(~is_adjacent | is_run_start(symbols.name))
    runs = Symbols(
        symbols.name[head],
        symbols.start[head],
        symbols.end[tail],
        prev_first[head],
        next_stop[tail],
    )
    return runs, tail - head + 1


def _compress_pairs(
    symbols: Symbols, run_lengths: np.ndarray, round_no: int
) -> tuple[Symbols, np.ndarray]:
    """Merge each pair into one symbol. Also return each symbol's right ID or run length (1 if it is not a phrase).

    Runs have no ID yet, so they are not paired this round. An unpaired symbol's context includes its potential partner.
    """
    is_adjacent, prev_first, next_stop = symbols.neighbours()
    is_left = mix64(symbols.name + round_no).view(np.int64) < 0
    has_id = run_lengths == 1
    head, tail = _group_bounds(
        ~(is_adjacent & ~is_left & has_id & np.roll(is_left & has_id, 1))
    )
    first = np.where(is_left, symbols.first, prev_first)
    stop = np.where(is_left, next_stop, symbols.stop)
    pairs = Symbols(
        symbols.name[head],
        symbols.start[head],
        symbols.end[tail],
        first[head],
        stop[tail],
    )
    return pairs, np.where(tail > head, symbols.name[tail], run_lengths[head])


def _interior_indices(
    symbols: Symbols, open_counts: np.ndarray, window: int
) -> np.ndarray:
    """Return indices of symbols interior to an open window. ``open_counts`` counts open windows before each position."""
    return np.flatnonzero(
        open_counts.take(symbols.first + 1, mode="clip")
        > open_counts.take(symbols.stop - window, mode="clip")
    )


@dataclass(frozen=True)
class Block:
    """Concatenated texts with their open windows, current ``sequence``, and the ``levels`` it was built from.

    Levels are serialized: first the words, then the new symbols of each round. Only interior symbols are kept.
    """

    window: int
    is_open: np.ndarray
    sequence: Symbols
    levels: tuple[bytes, ...] = ()

    @classmethod
    def of_words(cls, hashes: np.ndarray, bounds: np.ndarray, window: int) -> "Block":
        positions = np.arange(len(hashes), dtype=np.int32)
        words = Symbols(
            (hashes | _WORD_BIT).view(np.int64),
            positions,
            positions + 1,
            positions,
            positions + 1,
        )
        return cls(
            window, positions + window <= np.repeat(bounds[1:], np.diff(bounds)), words
        )

    def phrases(self, round_no: int) -> Phrases:
        sequence, second_parts = _compress_pairs(
            *_compress_runs(self.sequence), round_no
        )
        interior_indices = _interior_indices(
            sequence, offsets(self.is_open), self.window
        )
        sequence = sequence.take(interior_indices)
        second_parts = second_parts[interior_indices]
        new_indices = np.flatnonzero(second_parts != 1)
        phrase_keys = np.column_stack(
            [sequence.name[new_indices], second_parts[new_indices]]
        ).tobytes()
        encoded = pa.Array.from_buffers(
            pa.binary(16), len(new_indices), [None, pa.py_buffer(phrase_keys)]
        ).dictionary_encode()
        distinct = np.frombuffer(
            encoded.dictionary.buffers()[1] or b"",
            np.int64,
            2 * len(encoded.dictionary),
        )
        return Phrases(
            sequence, new_indices, encoded.indices.to_numpy(), distinct.reshape(-1, 2)
        )

    def rewritten(
        self, round_no: int, slots: np.ndarray, phrase_ids: np.ndarray
    ) -> "Block":
        """Assign ``phrase_ids`` to repeated phrases. All others are unique, so close the windows that contain them."""
        sequence, new_indices, phrase_slots, distinct = self.phrases(round_no)
        id_by_slot = np.zeros(len(distinct), np.int64)
        id_by_slot[slots] = phrase_ids
        sequence.name[new_indices] = id_by_slot[phrase_slots]
        singletons = sequence.take(new_indices[id_by_slot[phrase_slots] == 0])
        is_open = self.is_open & ~coverage_mask(
            singletons.stop - self.window, singletons.first + 1, len(self.is_open)
        )
        open_counts = offsets(is_open)
        parts = (
            sequence,
            *([] if self.levels else [self.sequence]),
            sequence.take(new_indices),
        )
        sequence, *new_levels = (
            part.take(_interior_indices(part, open_counts, self.window))
            for part in parts
        )
        return Block(
            self.window,
            is_open,
            sequence,
            (*self.levels, *(level.pack() for level in new_levels)),
        )

    def signatures(self) -> tuple[np.ndarray, ...]:
        """Return a 128-bit digest, as two halves, of the highest-level interior symbols that cover each open window."""
        levels = list(map(Symbols.unpack, self.levels))
        return tuple(self._digests(levels, seed) for seed in (1, 2))

    def _digests(self, levels: list[Symbols], seed: int) -> np.ndarray:
        """Compute a polynomial hash of each open window from the IDs and positions of the symbols that cover it.

        A symbol's term replaces those of its children in every window it is interior to. This range update is
        one addition and one subtraction in a difference array.
        """
        size = len(self.is_open)
        base = int(mix64(np.array([seed]))[0]) & ~7 | 5
        powers, inverse_powers = (
            np.full(size, pow(base, sign, 1 << 64), np.uint64).cumprod()
            for sign in (1, -1)
        )
        terms = np.zeros(size + 1, np.uint64)
        diffs = np.zeros(size + 1, np.uint64)
        for level in levels:
            child_sums = np.add.reduceat(
                terms, np.column_stack([level.start, level.end]).ravel()
            )[::2]
            delta = (
                mix64(mix64(level.name) + np.uint64(seed)) * powers[level.start]
                - child_sums
            )
            terms[level.start] += delta
            np.add.at(diffs, np.maximum(level.stop - self.window, 0), delta)
            np.subtract.at(diffs, level.first + 1, delta)
        return (diffs.cumsum()[:-1] * inverse_powers)[self.is_open].view(np.int64)
