"""Unigram subword model (Kudo, 2018), marginalized over all segmentations of each word.

A word's segmentations form a lattice, with a node at each byte boundary and an edge for each matching piece.
The forward algorithm sums over its paths in log space, vectorized across a block of words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tapewatch.llm.packed import iter_block_slices, flatten_bytes, is_run_start
from tapewatch.llm.tokenizer_files import (
    get_piece_bytes,
    load_sentencepiece_processor,
    read_tokenizer_file,
)

_BLOCK_BYTES = 1 << 16

# Expected number of pieces per text, assumed before any training data is seen.
_PIECES_PER_TEXT = 1000


@dataclass(frozen=True)
class PieceModel:
    """Natural-log probabilities of each piece and of end-of-text. The probabilities sum to 1.

    Every single byte is a piece, so every text has a nonzero probability.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray
    end_log_prob: float

    @classmethod
    def of(cls, scores: dict[bytes, float]) -> "PieceModel":
        """Build a model by normalizing per-piece log scores. Missing single-byte pieces get the minimum score."""
        scores = {bytes([byte]): min(scores.values()) for byte in range(0x100)} | scores
        weights = np.fromiter(scores.values(), float)
        continue_log_prob = math.log1p(-1 / _PIECES_PER_TEXT)
        return cls(
            tuple(scores),
            weights - np.logaddexp.reduce(weights) + continue_log_prob,
            -math.log(_PIECES_PER_TEXT),
        )

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are already log probabilities. BPE scores are integers that only rank the pieces,
        so they are converted to probabilities using Zipf's law.
        """
        processor = load_sentencepiece_processor(read_tokenizer_file(name, folder))
        nonempty_pieces = (
            (piece_id, piece)
            for piece_id, piece in enumerate(get_piece_bytes(processor))
            if piece
        )
        scores = {
            piece: processor.get_score(piece_id)
            for piece_id, piece in nonempty_pieces
            if not processor.is_byte(piece_id)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank) for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls.of(scores)

    def updated(self, piece_counts: np.ndarray, n_texts: int) -> "PieceModel":
        """Return the model re-estimated from ``piece_counts`` over ``n_texts`` texts.

        The current model acts as a prior whose total pseudocount is the vocabulary size.
        """
        prior_weight = len(self.pieces)
        total = piece_counts.sum() + n_texts + prior_weight
        log_probs = np.log(
            (piece_counts + prior_weight * np.exp(self.log_probs)) / total
        )
        end_log_prob = math.log(
            (n_texts + prior_weight * math.exp(self.end_log_prob)) / total
        )
        return replace(self, log_probs=log_probs, end_log_prob=end_log_prob)


class _Lattice(NamedTuple):
    """Lattice edges for a block of words, plus each word's first and last node."""

    word: np.ndarray
    piece: np.ndarray
    origin: np.ndarray
    target: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray

    def reversed(self) -> "_Lattice":
        return self._replace(
            origin=self.target, target=self.origin, firsts=self.lasts, lasts=self.firsts
        )

    def forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the forward log probability of each node, advancing all words together one byte per step."""
        log_alpha = np.zeros(max(self.firsts[-1], self.lasts[-1]) + 1)
        depth = np.abs(self.target - self.firsts[self.word])
        order = np.argsort(depth * len(log_alpha) + self.target)
        origin = self.origin[order]
        target = self.target[order]
        weight = log_probs[self.piece[order]]
        edge_offsets = np.flatnonzero(is_run_start(target))
        nodes = target[edge_offsets]
        depth_starts = np.flatnonzero(is_run_start(depth[order[edge_offsets]]))
        edge_offsets = np.append(edge_offsets, len(target))
        for start, stop in pairwise([*depth_starts.tolist(), len(nodes)]):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            path_log_probs = log_alpha[origin[edges]] + weight[edges]
            log_alpha[nodes[start:stop]] = np.logaddexp.reduceat(
                path_log_probs, edge_offsets[start:stop] - edge_offsets[start]
            )
        return log_alpha


class Segmenter:
    """Evaluates all segmentations of words into a model's pieces. Each word is prefixed with a space."""

    def __init__(self, model: PieceModel):
        self._log_probs = model.log_probs
        prefixes = sorted(
            {
                piece[:length]
                for piece in model.pieces
                for length in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        # Trie states are keyed by (parent state, last byte). The root has neither, so its key is -1.
        self._states = pd.Index(
            [-1, *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:])]
        )
        self._piece_at = np.full(len(prefixes), -1)
        self._piece_at[[states[piece] for piece in model.pieces]] = np.arange(
            len(model.pieces)
        )

    def log_probs(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability, marginalized over all its segmentations."""
        block_log_probs = (
            lattice.forward(self._log_probs)[lattice.lasts]
            for _, lattice in self._lattices(words)
        )
        return np.concatenate([[], *block_log_probs])

    def expected_uses(self, words: pa.Array, word_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by ``word_counts``."""
        piece_counts = np.zeros(len(self._log_probs))
        for block, lattice in self._lattices(words):
            log_alpha = lattice.forward(self._log_probs)
            log_beta = lattice.reversed().forward(self._log_probs)
            edge_log_probs = (
                log_alpha[lattice.origin]
                + self._log_probs[lattice.piece]
                + log_beta[lattice.target]
            )
            posteriors = np.exp(edge_log_probs - log_alpha[lattice.lasts][lattice.word])
            piece_counts += np.bincount(
                lattice.piece,
                posteriors * word_counts[block][lattice.word],
                len(piece_counts),
            )
        return piece_counts

    def _lattices(self, words: pa.Array) -> Iterator[tuple[slice, _Lattice]]:
        for block in iter_block_slices(words, _BLOCK_BYTES):
            data, bounds = flatten_bytes(words[block])
            data = np.insert(data, bounds[:-1], 0x20)
            bounds = bounds + np.arange(len(bounds))
            word_ids = np.arange(len(bounds) - 1)
            byte_to_word = np.repeat(word_ids, np.diff(bounds))
            start = np.arange(len(data))
            state = np.zeros(len(data), np.int64)
            length = 0
            edges = []
            while len(start):
                state = self._states.get_indexer(state << 8 | data[start + length])
                length = length + 1
                start, state = start[state > 0], state[state > 0]
                piece = self._piece_at[state]
                edges.append(
                    (start[piece >= 0], start[piece >= 0] + length, piece[piece >= 0])
                )
                has_more = start + length < bounds[byte_to_word[start] + 1]
                start, state = start[has_more], state[has_more]
            start, stop, piece = map(np.concatenate, zip(*edges))
            word = byte_to_word[start]
            # A word of n bytes has n + 1 nodes, so node ids are byte offsets shifted by the word index.
            yield block, _Lattice(
                word,
                piece,
                start + word,
                stop + word,
                bounds[:-1] + word_ids,
                bounds[1:] + word_ids,
            )
