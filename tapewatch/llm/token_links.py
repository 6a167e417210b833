"""How two tokenizers cut the same texts: where their tokens end together, and which of them overlap."""

import json
import os
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapewatch.llm.packed import (
    unflatten_bytes,
    flatten_bytes,
    offsets,
    is_run_start,
    local_offsets,
)
from tapewatch.llm.spill_runs import ID_BITS, PAIR_COUNT_DTYPE
from tapewatch.llm.tokenizer_files import (
    build_byte_to_unicode,
    get_piece_bytes,
    load_sentencepiece_processor,
    read_tokenizer_file,
)

ALIGNMENT_SCHEMA = "struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,pairs:binary>"

# A worker remembers the ids of this many words, of up to so many bytes: about 150 MB.
MEMO_WORDS, MEMO_WORD_BYTES = 690_000, 32

_A_ENDS, _B_ENDS, _BOTH_END = 1, 2, 3


@dataclass(frozen=True)
class TokenizerPair:
    """The files of a byte-level BPE tokenizer A, and of a SentencePiece tokenizer B that puts a space before a text."""

    a_definition: str
    b_model: bytes

    @classmethod
    def load(
        cls, a_name: str, b_name: str, folder: str | None = None
    ) -> "TokenizerPair":
        """Read both files. Special tokens are left out, so their strings are plain text."""
        a = json.loads(read_tokenizer_file(a_name, folder))
        b_model = read_tokenizer_file(b_name, folder)
        splitter = {"use_regex": True} | (a["pre_tokenizer"] or {})
        is_plain = (
            splitter.get("type") == "ByteLevel"
            and splitter["use_regex"]
            and not splitter["add_prefix_space"]
        )
        if a["normalizer"] or not is_plain:
            raise ValueError(f"{a_name} is not a plain byte-level tokenizer")
        pieces = get_piece_bytes(load_sentencepiece_processor(b_model))
        if any(b" " in piece.lstrip(b" ") for piece in pieces):
            raise ValueError(f"{b_name} has pieces that reach across words")
        if max(len(pieces), *a["model"]["vocab"].values()) >> ID_BITS:
            raise ValueError(f"ids must be below {1 << ID_BITS}")
        return cls(
            json.dumps(a | {"added_tokens": [], "truncation": None, "padding": None}),
            b_model,
        )


def _build_trailing_whitespace_table() -> np.ndarray:
    """For any two bytes, whether a text that ends in them may end in Unicode white space."""
    table = np.zeros((0x100, 0x100), bool)
    table[:, :0x21] = True
    for space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
        table[tuple(space.encode()[-2:])] = True
    return table


class Aligner:
    """Aligns blocks of texts.

    Both tokenizers start a new token at a space that follows anything but white space. So a text is cut into
    words there, and the tokenizers see only the words that this worker does not remember.
    """

    def __init__(self, pair: TokenizerPair):
        from tokenizers import Tokenizer

        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._a = Tokenizer.from_str(pair.a_definition)
        self._b = load_sentencepiece_processor(pair.b_model)
        byte_of = {
            character: byte for byte, character in enumerate(build_byte_to_unicode())
        }
        entries = map(self._a.id_to_token, range(max(self._a.get_vocab().values()) + 1))
        self._spellings = [
            bytes(map(byte_of.get, entry or "")) for entry in entries
        ], get_piece_bytes(self._b)
        self._sizes = [
            np.fromiter(map(len, side), np.int64) for side in self._spellings
        ]
        labels = (
            f"{number}{mark}"
            for number in range(max(map(len, self._spellings)))
            for mark in ",|;"
        )
        self._labels = pa.array(labels, pa.large_string())
        self._in_white_space = _build_trailing_whitespace_table()
        self._memo: dict[bytes, bytes] = {}

    def align(self, texts: pa.Array) -> pa.StructArray:
        """The ``ALIGNMENT_SCHEMA`` of each binary text."""
        (a, a_bounds), (b, b_bounds) = self._tokens(texts)
        a_edges = offsets(self._sizes[0][a])
        b_edges = offsets(self._sizes[1][b])
        ending = np.zeros(a_edges[-1] + 1, np.uint8)
        ending[a_edges[1:]] = _A_ENDS
        ending[b_edges[1:]] |= _B_ENDS
        a_closes = ending[a_edges[1:]] == _BOTH_END
        b_closes = ending[b_edges[1:]] == _BOTH_END

        # Two tokens overlap in the bytes between two neighbouring ends, so each end finishes one link.
        ends = np.flatnonzero(ending)
        n_links = np.diff(np.searchsorted(ends, a_edges[a_bounds], "right"))
        kinds = ending[ends]
        links = (
            b[offsets(kinds >= _B_ENDS)[:-1]] << ID_BITS
            | a[offsets(kinds != _B_ENDS)[:-1]]
        )
        columns = {
            "n_a": np.diff(a_bounds),
            "n_b": np.diff(b_bounds),
            "n_groups": np.diff(offsets(a_closes)[a_bounds]),
            "n_links": n_links,
            "groups": self._listed(a, a_closes, b, b_closes, a_bounds + b_bounds),
            "pairs": _pack_link_counts(links, n_links),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _tokens(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each tokenizer, the ids of all texts end to end, and their bounds."""
        data, bounds = flatten_bytes(texts)
        has_text = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][has_text], 0x20)
        bounds = bounds + offsets(has_text)
        spaces = np.flatnonzero(data == 0x20)
        opens = np.zeros(len(data) + 1, bool)
        opens[spaces] = ~self._in_white_space[data[spaces - 2], data[spaces - 1]]
        # B could not be given a last space by itself.
        opens[bounds[1:][has_text] - 1] = False
        opens[bounds] = True
        cuts = np.flatnonzero(opens)
        words = unflatten_bytes(data, cuts).dictionary_encode()
        n_words = np.diff(np.searchsorted(cuts, bounds))

        encoded, edges = flatten_bytes(
            pa.array(self._encoded(words.dictionary.to_pylist()), pa.binary())
        )
        encoded, which = (
            encoded.view(np.int32).astype(np.int64),
            words.indices.to_numpy(),
        )
        first = edges[which] // 4 + 1
        stop = edges[which + 1] // 4
        middle = first + encoded[first - 1]
        is_intact = np.repeat(
            np.diff(offsets(middle == first)[offsets(n_words)]) == 0, n_words
        )
        sides = (
            (first, (middle - first) * is_intact),
            (middle, (stop - middle) * is_intact),
        )
        return [
            (encoded[np.repeat(at, n) + local_offsets(n)], offsets(n)[offsets(n_words)])
            for at, n in sides
        ]

    def _encoded(self, words: list[bytes]) -> list[bytes]:
        """Each word's number of A ids, those ids and its B ids, packed. It has none unless both sides spell it."""
        found = list(map(self._memo.get, words))
        missing = [place for place, ids in enumerate(found) if ids is None]
        texts = [words[place].decode(errors="replace") for place in missing]
        a_ids = (
            encoding.ids
            for encoding in self._a.encode_batch_fast(texts, add_special_tokens=False)
        )
        b_ids = (
            self._b.encode([text[1:] for text in texts], num_threads=1) if texts else []
        )
        if len(self._memo) + len(missing) > MEMO_WORDS:
            self._memo.clear()
        spell_a, spell_b = (side.__getitem__ for side in self._spellings)
        for place, a, b in zip(missing, a_ids, b_ids):
            word = words[place]
            is_spelled = b"".join(map(spell_a, a)) == word == b"".join(map(spell_b, b))
            found[place] = array("i", [len(a), *a, *b] if is_spelled else [0]).tobytes()
            if len(word) <= MEMO_WORD_BYTES:
                self._memo[word] = found[place]
        return found

    def _listed(
        self,
        a: np.ndarray,
        a_closes: np.ndarray,
        b: np.ndarray,
        b_closes: np.ndarray,
        bounds: np.ndarray,
    ) -> pa.Array:
        sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(closes), prepend=-1)
                for closes in (a_closes, b_closes)
            ]
        )
        is_b = np.repeat(np.tile([False, True], len(sizes)), sizes.ravel())
        labels = np.empty(len(is_b), np.int64)
        labels[~is_b], labels[is_b] = 3 * a + a_closes, 3 * b + 2 * b_closes
        data, edges = flatten_bytes(self._labels.take(labels))
        return pc.ascii_rtrim(
            unflatten_bytes(data, edges[bounds]).cast(pa.string(), safe=False), ";"
        )


def _pack_link_counts(links: np.ndarray, n_links: np.ndarray) -> pa.Array:
    """Each text's distinct links with their numbers of occurrences, packed as ``PAIR_TIMES``."""
    keys = np.sort(np.repeat(np.arange(len(n_links)), n_links) << 2 * ID_BITS | links)
    firsts = np.flatnonzero(is_run_start(keys))
    pairs = np.empty(len(firsts), PAIR_COUNT_DTYPE)
    pairs["pair"], pairs["times"] = keys[firsts] & (1 << 2 * ID_BITS) - 1, np.diff(
        firsts, append=len(keys)
    )
    return unflatten_bytes(
        pairs.view(np.uint8), pairs.itemsize * np.searchsorted(firsts, offsets(n_links))
    ).cast(pa.binary())
