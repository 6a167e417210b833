"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import random
import string
from array import array
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapewatch.llm import bpe, queries
from tests.llm import brute_force
from tests.llm.made_up import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name):
    return bpe.Encoder(bpe.Vocabulary.load(name))


def test_token_round_trip(spark, corpus):
    def expected_row(doc_id, text):
        ids = reference_token_ids(WORD_LEVEL, text)
        decoded = library(WORD_LEVEL).decode(ids, skip_special_tokens=False)
        return (
            doc_id,
            len(ids),
            brute_force.sha256(" ".join(map(str, ids))),
            brute_force.sha256(decoded),
        )

    actual = queries.token_round_trip(spark, corpus.path).collect()
    assert to_multiset(actual) == to_multiset(
        expected_row(*row) for row in corpus.documents
    )


PIECES = (" ", "  ", "\n", "\u00a0", "\x1c", "\x85", "'s", "'LL", "Σ", "İ", "\u0301")
PIECES += ("<|endoftext|>", "<|", "aaaa", "the")
LATIN = st.text(st.characters(max_codepoint=0x250), max_size=4)


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | LATIN | st.text(max_size=4)).map("".join))
def test_token_ids_match_reference_for_arbitrary_text(name, text):
    assert array(
        "i", encoder(name).encode(text.encode())
    ).tolist() == reference_token_ids(name, text)


def test_merges_apply_by_rank_then_position_and_skip_stale_entries():
    merges = {(2, 3): (0, 5), (1, 2): (1, 6), (1, 1): (2, 7), (1, 5): (3, 8)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [8]
    assert bpe.merge_symbols([1, 1, 2, 3], merges) == [7, 5]
    assert bpe.merge_symbols([1, 1, 1], merges) == [7, 1]
    assert bpe.merge_symbols([], merges) == []


def test_encodes_very_long_word_with_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_WORDS", 50)
    rng = random.Random(1)
    text = generate_text(rng, 5000) + "".join(
        rng.choices(string.ascii_lowercase, k=200_000)
    )
    packed = bpe.Encoder(bpe.Vocabulary.load(WORD_LEVEL)).encode(text.encode())
    assert array("i", packed).tolist() == reference_token_ids(WORD_LEVEL, text)


def test_byte_level_round_trip_is_lossless(spark):
    vocabulary = bpe.Vocabulary.load(BYTE_LEVEL)
    rows = [(0, generate_text(random.Random(2), 400_000)), *make_edge_case_documents()]
    decoded_df = bpe.decode(
        bpe.encode(create_df(spark, rows), vocabulary), vocabulary
    ).select("doc_id", "decoded")
    assert to_multiset(decoded_df.collect()) == to_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_readable_decoding_separates_words_and_skips_invalid_ids(spark):
    ids = reference_token_ids(WORD_LEVEL, "Héllo,  WORLD")
    tokens_df = create_df(
        spark,
        enumerate([ids, [None, -1, 10**6, *ids], [], None]),
        "doc_id bigint, token_ids array<int>",
    )
    decoded = (
        bpe.decode(tokens_df, bpe.Vocabulary.load(WORD_LEVEL), readable=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.decoded for row in decoded] == [
        "héllo , world ",
        "héllo , world ",
        "",
        "",
    ]
