"""Byte-pair encoding and decoding with a given vocabulary. Neither needs a shuffle.

A word starts as a doubly linked list of byte symbols, and a priority queue holds its candidate merges by
rank. A merge makes the queue entries for its neighbours stale; they are skipped when popped.
Decoding concatenates the token strings in the JVM.
"""

import heapq
import json
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewatch.llm.frames import text_or_empty
from tapewatch.llm.tokenizer_files import build_byte_to_unicode, read_tokenizer_file

# Per-worker token id cache limits: word count (plus a third as many chunks) and bytes per key. About 150 MB in total.
MEMO_WORDS, MEMO_WORD_BYTES = 690_000, 48

# Bytes of token ids that a task buffers before yielding them to Spark.
_OUTPUT_BYTES = 4 << 20

_PLACE_BITS = 32


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer.

    ``merges`` maps a pair of ids to its rank and merged id. ``preparation`` is the tokenizer
    definition without its model, used for normalization and pre-tokenization.
    """

    ids: Mapping[str, int]
    merges: Mapping[tuple[int, int], tuple[int, int]]
    special_ids: Mapping[str, int]
    word_end: str
    preparation: str
    has_decoder: bool

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer JSON file from a local folder, by default ``$TOKENIZER_DIR``. Executors do not need the file."""
        definition = json.loads(read_tokenizer_file(name, folder))
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        ids = model["vocab"]
        word_end = model.get("end_of_word_suffix") or ""
        if (
            "merges" not in model
            or '"ByteLevel"' not in json.dumps(definition["pre_tokenizer"])
            or any(
                model.get(option)
                for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            or any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
        ):
            raise ValueError(f"{name} is not a plain byte-level BPE tokenizer")
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = {
            (ids[left], ids[right]): (rank, ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        preprocessor_config = {
            **definition,
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        special_ids = {token["content"]: token["id"] for token in added_tokens}
        return cls(
            ids,
            merges,
            special_ids,
            word_end,
            json.dumps(preprocessor_config),
            definition["decoder"] is not None,
        )

    def strings(self) -> list[str]:
        """Return the token strings, indexed by id."""
        tokens_by_id = {
            token_id: token
            for token, token_id in {**self.ids, **self.special_ids}.items()
        }
        return [
            tokens_by_id.get(token_id, "") for token_id in range(max(tokens_by_id) + 1)
        ]


def merge_symbols(
    symbols: list[int], merges: Mapping[tuple[int, int], tuple[int, int]]
) -> list[int]:
    """Apply BPE merges to the symbols of one word, lowest rank first and leftmost first on ties."""
    count, get_merge = len(symbols), merges.get
    # The trailing None is a sentinel: it follows the last symbol and, as index -1, precedes the first.
    nodes: list[int | None] = [*symbols, None]
    prev_pos = list(range(-1, count))
    next_pos = list(range(1, count + 1))
    queue = [
        merge[0] << _PLACE_BITS | pos
        for pos, merge in enumerate(map(get_merge, zip(nodes, nodes[1:])))
        if merge
    ]
    heapq.heapify(queue)
    while queue:
        rank, pos = divmod(heapq.heappop(queue), 1 << _PLACE_BITS)
        successor = next_pos[pos]
        merge = get_merge((nodes[pos], nodes[successor]))
        if merge is None or merge[0] != rank:
            continue
        nodes[pos], nodes[successor] = merge[1], None
        left, right = prev_pos[pos], next_pos[successor]
        next_pos[pos], prev_pos[right] = right, pos
        if new_merge := get_merge((nodes[left], merge[1])):
            heapq.heappush(queue, new_merge[0] << _PLACE_BITS | left)
        if new_merge := get_merge((merge[1], nodes[right])):
            heapq.heappush(queue, new_merge[0] << _PLACE_BITS | pos)
    return [symbol for symbol in nodes if symbol is not None]


class _BoundedCache(dict):
    """A bounded cache that evicts the newest quarter of its entries when full, because common words are seen early."""

    def __init__(self, compute: Callable, capacity: int):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        value = self._compute(key)
        if len(self) >= self._capacity:
            for _ in range(len(self) // 4):
                self.popitem()
        if len(key) <= MEMO_WORD_BYTES:
            self[key] = value
        return value


class Encoder:
    """Encodes UTF-8 text as packed 32-bit token ids."""

    def __init__(self, vocabulary: Vocabulary):
        from tokenizers import Tokenizer

        self._vocabulary = vocabulary
        # Unicode tables differ between libraries, so normalize and pre-tokenize with the one that defines the file format.
        preprocessor = Tokenizer.from_str(vocabulary.preparation)
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._pre_tokenize = preprocessor.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._around_specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        # No word spans these split points, so each chunk can be encoded and cached independently.
        keeps_spaces = bool(self._pre_tokenize(self._normalize(" \t\n\v\f\r")))
        self._chunks = (
            re.compile(rb"(?<=[!-~])(?= )").split if keeps_spaces else bytes.split
        )
        self._chunk_ids, self._word_ids = _BoundedCache(
            self._encode_chunk, MEMO_WORDS // 3
        ), _BoundedCache(self._merge, MEMO_WORDS)
        # Fast path: most chunks are one word of Latin letters plus punctuation, so preprocess those letters once up front.
        letter_forms = {
            letter: "".join(self._words(letter))
            for letter in map(chr, range(0x250))
            if letter.isalpha()
        }
        letters = {
            letter: form
            for letter, form in letter_forms.items()
            if self._words(f"a{letter}a") == [f"a{form}a"]
        }
        self._spellings = str.maketrans(letters)
        self._as_plain_word = re.compile(
            f"([{''.join(letters)}]+)([!-&(-/:;?]*)" if letters else "(?!)"
        ).fullmatch

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self._chunk_ids.__getitem__, self._chunks(text)))

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(text))]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        special_ids = self._vocabulary.special_ids
        parts = self._around_specials(text)
        if len(parts) == 1 and (word_match := self._as_plain_word(text)):
            return (
                self._word_ids[word_match[1].translate(self._spellings)]
                + self._chunk_ids[word_match[2].encode()]
            )
        packed = []
        for index, part in enumerate(parts):
            if index % 2:
                packed.append(array("i", [special_ids[part]]))
            else:
                packed += [self._word_ids[word] for word in self._words(part)]
        return b"".join(packed)

    def _merge(self, word: str) -> bytes:
        ids = self._vocabulary.ids
        symbols = [
            *map(ids.__getitem__, word[:-1]),
            ids[word[-1] + self._vocabulary.word_end],
        ]
        return array("i", merge_symbols(symbols, self._vocabulary.merges)).tobytes()


def _encoded(encoder: Encoder, texts: pa.Array) -> Iterator[pa.Array]:
    packed, offsets = bytearray(), [0]
    for row_number, text in enumerate(texts, 1):
        packed += encoder.encode(text.as_py())
        offsets.append(len(packed) // 4)
        if len(packed) >= _OUTPUT_BYTES or row_number == len(texts):
            yield pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), np.frombuffer(packed, np.int32)
            )
            packed, offsets = bytearray(), [0]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, replacing any existing column of that name.

    Special tokens in the text map to their ids. None are added, and there is no truncation or padding, so a long
    text produces a long array. Null or empty text produces no ids. Rows are encoded independently: duplicate rows
    get the same ids, and empty input produces empty output.
    """
    # The broadcast is about the size of the tokenizer file. Plain containers can be unpickled without this package.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"fields": vars(vocabulary)}
    )

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                Vocabulary(**broadcast_state.value["fields"])
            )
        for texts in batches:
            yield from _encoded(broadcast_state.value["encoder"], texts)

    return docs.withColumn("token_ids", token_ids(text_or_empty().cast("binary")))


def _join_token_strings(
    ids: Column, token_strings: list[str], separator: str
) -> Column:
    lookup = F.from_json(F.lit(json.dumps(token_strings)), "array<string>")
    return F.array_join(
        F.transform(ids, lambda token_id: F.get(lookup, token_id)), separator
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, readable: bool | None = None
) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``, replacing any existing column of that name.

    ``readable`` restores the bytes, with a space for each end-of-word suffix and U+FFFD for invalid UTF-8.
    Otherwise the token strings are joined by spaces. The default is readable if the tokenizer file defines
    a decoder. Null and unknown ids are skipped, and a null or empty array produces an empty string.
    """
    ids = F.coalesce("token_ids", F.array())
    if not (vocabulary.has_decoder if readable is None else readable):
        return df.withColumn(
            "decoded", _join_token_strings(ids, vocabulary.strings(), " ")
        )
    unicode_to_byte = {
        character: byte for byte, character in enumerate(build_byte_to_unicode())
    }

    def decode_token(token: str) -> bytes:
        if token in vocabulary.special_ids:
            return token.encode()
        stripped = token.removesuffix(vocabulary.word_end)
        return bytes(unicode_to_byte[character] for character in stripped) + b" " * (
            stripped != token
        )

    hex_text = _join_token_strings(
        ids, [decode_token(token).hex() for token in vocabulary.strings()], ""
    )
    return df.withColumn("decoded", F.make_valid_utf8(F.unhex(hex_text).cast("string")))
