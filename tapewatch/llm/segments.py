"""Partition-based signatures for similarity joins on shingle sets (Deng, Li, Wen and Feng, 2015).

Sets are grouped into bands by size, and each band hashes shingles into its own number of segments. A pair is
compared in the band of its larger set. Each set therefore has a *placement* in its own band, plus a *guest*
placement in the next band if a similar set could be that large. The ``seat`` column holds the placement ID:
twice the set ID, plus 1 for a guest.

Each segment is subdivided into eight *cells*. A placement's *parities* are a bitmap of the cells that hold an odd
number of shingles, with one byte per segment. Its *fine* parities do the same for cells a quarter of the size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.packed import (
    GOLDEN,
    flatten_words,
    mix64,
    offsets,
    is_run_start,
    local_offsets,
)

MEASURE_SCHEMA = "struct<size:bigint,own_distance:bigint,guest_distance:bigint>"
SKETCH_SCHEMA = "struct<shingles:array<bigint>,parities:array<array<bigint>>,fine_parities:array<array<bigint>>>"
SUBSET_SCHEMA = "signature bigint, seat bigint"
ENTRY_SCHEMA = (
    "signature bigint, seat bigint, segment int, segments int, spare int, share float"
)
MEMBER_SCHEMA = "list_id bigint, set_id bigint, is_guest boolean, segment int, probing boolean, allowed int, typicality double"

# Number of 64-bit parity words that a chain of segments spans.
CHAIN_WORDS = 8


class ShingleSets(NamedTuple):
    """The sorted, distinct shingle hashes of each text, concatenated into one flat array."""

    tokens: np.ndarray
    sizes: np.ndarray


class SegmentSubsets(NamedTuple):
    """One entry per set and segment, including empty segments."""

    row: np.ndarray
    segment: np.ndarray
    count: np.ndarray
    signature: np.ndarray
    tokens: np.ndarray


@dataclass(frozen=True)
class SetPartitioner:
    """Partitions sets of ``width``-word shingles to find pairs with a Jaccard similarity of at least ``threshold``."""

    width: int
    threshold: Fraction

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return each set's size and the maximum symmetric difference for each placement, or -1 if it is absent."""
        sizes = self._sets(texts).sizes
        max_match_sizes = (
            np.minimum(self._largest_partner(sizes), self._ceilings(sizes, guest))
            for guest in (0, 1)
        )
        distances = (
            np.where(max_size > 0, self._distance(sizes, max_size), -1)
            for max_size in max_match_sizes
        )
        return pa.StructArray.from_arrays(
            [sizes, *distances], ["size", "own_distance", "guest_distance"]
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each set's shingles, with the coarse and fine parity bitmaps of its own and guest placements."""
        sets = self._sets(texts)
        n_segments = np.column_stack(
            [
                self._segment_counts(self._ceilings(sets.sizes, guest))
                for guest in (0, 1)
            ]
        )
        shingles = pa.ListArray.from_arrays(
            offsets(sets.sizes), sets.tokens.view(np.int64)
        )
        parities = (
            _compute_parities(sets, resolution * n_segments) for resolution in (1, 4)
        )
        return pa.StructArray.from_arrays(
            [shingles, *parities], ["shingles", "parities", "fine_parities"]
        )

    def subset_signatures(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield a signature for each non-empty segment of each placement."""
        for batch in batches:
            sets = self._sets(batch["text"])
            set_ids = batch["set_id"].to_numpy()
            for guest in (0, 1):
                subsets = self._subsets(sets, self._ceilings(sets.sizes, guest))
                non_empty = subsets.count > 0
                signature = subsets.signature[non_empty].view(np.int64)
                yield pa.record_batch(
                    {
                        "signature": signature,
                        "seat": 2 * set_ids[subsets.row[non_empty]] + guest,
                    }
                )

    def index_entries(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the signatures of every subset and its single-shingle deletions, for active (``*_open``) placements.

        ``share`` is the fraction of the set in a full subset, and null for a deletion. Each segment provides two
        probes, and a placement needs one more probe than its maximum symmetric difference. ``spare`` is the number
        of probes it may skip.
        """
        for batch in batches:
            sets = ShingleSets(
                batch["shingles"].flatten().to_numpy().view(np.uint64),
                batch["size"].to_numpy(),
            )
            set_ids = batch["set_id"].to_numpy()
            for guest, is_active in enumerate((batch["own_open"], batch["guest_open"])):
                band_limits = self._ceilings(sets.sizes, guest) * is_active.to_numpy(
                    zero_copy_only=False
                )
                required_probes = (
                    0 if guest else self._distance(sets.sizes, sets.sizes) + 1
                )
                n_segments = self._segment_counts(band_limits)
                subsets = self._subsets(sets, band_limits)
                subset_idx = np.arange(len(subsets.row))
                source = np.append(subset_idx, np.repeat(subset_idx, subsets.count))
                row = subsets.row[source]
                is_deletion = np.arange(len(source)) >= len(subset_idx)
                yield pa.record_batch(
                    {
                        "signature": (
                            subsets.signature[source]
                            - np.pad(subsets.tokens, (len(subset_idx), 0))
                        ).view(np.int64),
                        "seat": 2 * set_ids[row] + guest,
                        "segment": subsets.segment[source].astype(np.int32),
                        "segments": n_segments[row].astype(np.int32),
                        "spare": (2 * n_segments - required_probes)[row].astype(
                            np.int32
                        ),
                        "share": pa.array(
                            (subsets.count[source] / sets.sizes[row]).astype(
                                np.float32
                            ),
                            mask=is_deletion,
                        ),
                    }
                )

    def _sets(self, texts: pa.Array) -> ShingleSets:
        words, *_, bounds = flatten_words(pc.ascii_lower(texts))
        n_words = np.diff(bounds)
        counts = np.maximum(n_words - self.width + 1, n_words > 0)
        first = np.repeat(bounds[:-1], counts) + local_offsets(counts)
        last = np.repeat(bounds[1:] - 1, counts)
        # Texts shorter than a shingle are padded with their last word, so seed the hash with the length to disambiguate.
        tokens = mix64(np.repeat(np.minimum(n_words, self.width), counts))
        for step in range(self.width):
            tokens = tokens * GOLDEN + words[np.minimum(first + step, last)]
        tokens = mix64(tokens)
        set_offsets = offsets(counts)
        for start, stop in zip(set_offsets[:-1], set_offsets[1:]):
            tokens[start:stop].sort()
        is_distinct = is_run_start(tokens) | is_run_start(last)
        return ShingleSets(
            tokens[is_distinct], np.diff(offsets(is_distinct)[set_offsets])
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _distance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between two similar sets of the given sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (sizes + other_sizes) * ratio.numerator // ratio.denominator

    def _ceilings(self, sizes: np.ndarray, guest: int) -> np.ndarray:
        """Return the upper size limit that identifies each set's own or guest band, or 0 if it has no placement."""
        growth = max(Fraction(8, 5), 1 / self.threshold)
        band_limits = [0, 8]
        while band_limits[-1] * self.threshold < 1 << 32:
            band_limits.append(math.ceil(band_limits[-1] * growth))
        own_band, max_band = (
            np.take(band_limits, np.searchsorted(band_limits, n))
            for n in (sizes, self._largest_partner(sizes))
        )
        return np.where(max_band > own_band, max_band, 0) if guest else own_band

    def _segment_counts(self, band_limits: np.ndarray) -> np.ndarray:
        """Return segment counts 1/8 above the pigeonhole minimum, so empty and frequent segments can be skipped."""
        return np.where(
            band_limits > 0, self._distance(band_limits, band_limits) * 9 // 8 + 3, 0
        )

    def _subsets(self, sets: ShingleSets, band_limits: np.ndarray) -> SegmentSubsets:
        n_segments = self._segment_counts(band_limits)
        (tokens, sizes), cell = _assign_cells(sets, n_segments)
        count = np.bincount(
            np.repeat(offsets(n_segments)[:-1], sizes) + (cell >> 3),
            minlength=n_segments.sum(),
        )
        row = np.repeat(np.arange(len(sizes)), n_segments)
        segment = local_offsets(n_segments)
        signature = np.diff(offsets(tokens)[offsets(count)]) + mix64(
            band_limits[row] << 31 ^ segment
        )
        return SegmentSubsets(row, segment, count, signature, tokens)


def _assign_cells(
    sets: ShingleSets, n_segments: np.ndarray
) -> tuple[ShingleSets, np.ndarray]:
    """Return the sets that have segments and each shingle's cell. Cells are hash ranges, so order is preserved."""
    active = ShingleSets(
        sets.tokens[np.repeat(n_segments > 0, sets.sizes)],
        sets.sizes * (n_segments > 0),
    )
    return (
        active,
        (active.tokens >> 33).astype(np.int64) * np.repeat(n_segments, active.sizes)
        >> 28,
    )


def _compute_parities(sets: ShingleSets, n_segments: np.ndarray) -> pa.Array:
    """Compute the parity words for both placements of each set. ``n_segments`` has one row of two counts per set."""
    word_offsets = offsets((n_segments.ravel() + 7) // 8)
    bits = np.zeros(64 * word_offsets[-1], np.uint8)
    for guest in (0, 1):
        (_, sizes), cell = _assign_cells(sets, n_segments[:, guest])
        np.bitwise_xor.at(
            bits, 64 * np.repeat(word_offsets[guest:-1:2], sizes) + cell, np.uint8(1)
        )
    bitmaps = pa.ListArray.from_arrays(
        word_offsets, np.packbits(bits, bitorder="little").view("<i8")
    )
    return pa.ListArray.from_arrays(np.arange(0, len(word_offsets), 2), bitmaps)


def _chain_probes(
    n_segments: np.ndarray,
    placement: np.ndarray,
    segment: np.ndarray,
    n_selected: np.ndarray,
) -> np.ndarray:
    """Count the probes in the chain starting at each given segment. These have ``n_selected`` probes, others two."""
    ring_sizes = (n_segments + 7) // 8 * 8
    probes = 2 * (local_offsets(ring_sizes) < np.repeat(n_segments, ring_sizes))
    base = offsets(ring_sizes)[placement]
    ring_size = ring_sizes[placement]
    probes[base + segment] = n_selected
    first = np.where(ring_size > 8 * CHAIN_WORDS, segment, 0)
    stop = (first // 8 + CHAIN_WORDS) * 8
    prefix_sums = offsets(probes)
    wrapped = (
        prefix_sums[base + np.clip(stop - ring_size, 0, first)] - prefix_sums[base]
    )
    return (
        prefix_sums[base + np.minimum(stop, ring_size)]
        - prefix_sums[base + first]
        + wrapped
    )


def allocate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the postings and probes of each inverted list. Deletion lists are keyed by the signature's bitwise NOT.

    Each input row is a placement with the ``entries`` that match another entry, as (segment, signature, share,
    wholes, deletions); the last two are the lengths of the signature's lists. A segment's exact probe looks up its
    subset, and its near probe looks up subsets that differ by one shingle. The ``spare`` costliest probes are skipped.
    ``allowed`` is the maximum number of differences in the chain starting at a probe's segment: the chain's probe
    count minus one. ``typicality`` is the number of other sets that share a subset, averaged over the set's shingles.
    """
    for batch in batches:
        row = batch["entries"].value_parent_indices().to_numpy().astype(np.int64)
        fields = batch["entries"].flatten().flatten()
        segment, signature, share, n_full, n_deletions = (
            field.to_numpy(zero_copy_only=False) for field in fields
        )
        is_full = ~np.isnan(share)
        segment_keys, key_idx = np.unique(row << 32 | segment, return_inverse=True)
        exact_cost = np.bincount(key_idx, is_full * (n_full - 1))
        # A near probe only counts together with the exact probe, so it must never be the cheaper of the two.
        near_cost = np.maximum(
            exact_cost, np.bincount(key_idx, np.where(is_full, n_deletions, n_full))
        )

        probe_row = np.repeat(segment_keys >> 32, 2)
        cost_order = np.lexsort(
            (np.column_stack([exact_cost, near_cost]).ravel(), probe_row)
        )
        selected = np.empty(len(probe_row), bool)
        n_costlier = (
            np.searchsorted(probe_row, probe_row, "right")
            - np.arange(len(probe_row))
            - 1
        )
        selected[cost_order] = n_costlier >= batch["spare"].to_numpy()[probe_row]
        use_exact, use_near = selected.reshape(-1, 2)[key_idx].T
        chain_counts = _chain_probes(
            batch["segments"].to_numpy(),
            *np.divmod(segment_keys, 1 << 32),
            selected.reshape(-1, 2).sum(1)
        )

        entry = np.concatenate(
            [
                np.arange(len(row)),
                np.flatnonzero(use_exact & is_full),
                np.flatnonzero(use_near),
            ]
        )
        list_ids = np.where(is_full, signature, ~signature)
        is_posting = np.arange(len(entry)) < len(row)
        placement = batch["seat"].to_numpy()[row[entry]]
        yield pa.record_batch(
            {
                "list_id": np.concatenate(
                    [list_ids, list_ids[use_exact & is_full], ~list_ids[use_near]]
                ),
                "set_id": placement >> 1,
                "is_guest": placement % 2 == 1,
                "segment": segment[entry],
                "probing": ~is_posting,
                "allowed": pa.array(
                    (chain_counts[key_idx[entry]] - 1).astype(np.int32), mask=is_posting
                ),
                "typicality": np.bincount(row, np.nan_to_num(share) * (n_full - 1))[
                    row[entry]
                ],
            }
        )
