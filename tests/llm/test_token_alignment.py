"""Test token alignment against a reference that encodes full texts with both tokenizers and counts links in memory."""

import os
import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tapewatch.llm import queries, spill_runs
from tapewatch.llm.token_alignment import align_tokens, with_link_counts
from tapewatch.llm.token_links import TokenizerPair
from tests.llm import brute_force
from tests.llm.made_up import CLASHING_COLUMNS, to_multiset, create_df, generate_text

RESULT_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load(queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.BYTE_TOKENIZER}"
    )
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_TOKENIZER}"
    )


def reference_alignment(text):
    """Align a text byte by byte and return both token ID sequences, the groups and the links."""
    a_tokenizer, b_tokenizer = libraries()
    a, b = a_tokenizer.encode(f" {text}", add_special_tokens=False), b_tokenizer.encode(
        text or ""
    )
    pieces = [
        (
            bytes([int(piece[3:5], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        )
        for token_id, piece in zip(b, map(b_tokenizer.id_to_piece, b))
    ]
    if not text or b"".join(pieces) != f" {text}".encode():
        return [], [], [], []
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (a.tokens, pieces)
    )
    overlaps, a = list(dict.fromkeys(zip(*byte_to_token))), a.ids
    group_ids = accumulate(
        i != prev_i and j != prev_j
        for (i, j), (prev_i, prev_j) in zip(overlaps, [(-1, -1), *overlaps])
    )
    groups = []
    for _, members in groupby(zip(group_ids, overlaps), lambda member: member[0]):
        sides = zip((a, b), zip(*(overlap for _, overlap in members)))
        groups.append(
            "|".join(
                ",".join(str(ids[index]) for index in dict.fromkeys(indices))
                for ids, indices in sides
            )
        )
    return a, b, groups, [(a[i], b[j]) for i, j in overlaps]


def reference_counts(documents):
    aligned = [(doc_id, *reference_alignment(text)) for doc_id, text in documents]
    link_counts = Counter(link for *_, links in aligned for link in links)
    max_counts = Counter()
    for (_, b), count in link_counts.items():
        max_counts[b] = max(max_counts[b], count)
    for doc_id, *sides, groups, links in aligned:
        n_best = sum(link_counts[link] == max_counts[link[1]] for link in links)
        yield doc_id, *map(len, (*sides, groups, links)), n_best, sum(
            map(link_counts.get, links)
        ), ";".join(groups)


def test_tokenizer_alignment_matches_reference(spark, corpus):
    expected = [
        (*counts, groups and brute_force.sha256(groups))
        for *counts, groups in reference_counts(corpus.documents)
    ]
    assert to_multiset(
        queries.tokenizer_alignment(spark, corpus.path).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(("run_records", "fan_in"), [(1, 2), (700, 3), (1 << 21, 32)])
def test_edge_case_texts_match_reference_for_any_spill_run_size(
    spark, tokenizers, run_records, fan_in
):
    rng = random.Random(fan_in)
    fragments = [
        *"    \n\t\r\x00\x1c\x85\xa0a7.'sé日😀",
        "\N{EM SPACE}",
        "\N{IDEOGRAPHIC SPACE}",
        "à",
        "the",
        "'ll",
    ]
    fragments += [
        "<|endoftext|>",
        "<s>",
        "<0x41>",
        "<unk>",
        "\N{REPLACEMENT CHARACTER}",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(600)]
    rows = list(
        enumerate(
            [*texts, None, " ", "a ", "fine but for \N{LOWER ONE EIGHTH BLOCK} this"]
        )
    )
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)
    docs_df = docs_df.withColumns(
        dict.fromkeys(
            (*CLASHING_COLUMNS, "row", "run", "pairs", "n_best"), F.lit("made up")
        )
    )
    counts_df = with_link_counts(align_tokens(docs_df, tokenizers), run_records, fan_in)
    assert counts_df.columns[: len(docs_df.columns) - 2] == docs_df.columns[:-2]
    assert to_multiset(counts_df.select(*RESULT_COLUMNS).collect()) == to_multiset(
        reference_counts(rows)
    )


def test_very_long_texts_match_reference(spark, tokenizers):
    rows = [
        (1, generate_text(random.Random(1), 160_000)),
        (2, "x" * 30_000),
        (3, "ha " * 70_000),
    ]
    counts_df = with_link_counts(align_tokens(create_df(spark, rows), tokenizers))
    assert to_multiset(counts_df.select(*RESULT_COLUMNS).collect()) == to_multiset(
        reference_counts(rows)
    )


def test_all_tied_pairs_count_as_best(spark):
    def pack_links(*links):
        return np.array(
            [(b << spill_runs.ID_BITS | a, n) for a, b, n in links],
            spill_runs.PAIR_COUNT_DTYPE,
        ).tobytes()

    rows = [
        (1, pack_links((0, 0, 2), (1, 0, 3))),
        (2, pack_links((0, 0, 1), (2, 0, 1), (2, 16, 1))),
        (3, None),
        (4, b""),
    ]
    counts_df = with_link_counts(
        create_df(spark, rows, "doc_id bigint, pairs binary"), run_records=1
    )
    assert sorted(counts_df.collect()) == [(1, 5, 15), (2, 2, 5), (3, 0, 0), (4, 0, 0)]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenizerPair.load(queries.TOKENIZER, queries.PIECE_TOKENIZER)
