"""Tests for byte- and word-level substring deduplication, using brute-force window counts as the reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewatch.llm import queries, suffix_index
from tapewatch.llm.packed import mix64
from tapewatch.llm.recompression import Block, Symbols
from tapewatch.llm.substring_dedup import assign_phrase_ids, remove_repeated_words
from tapewatch.llm.suffix_dedup import remove_indexed_repeats, remove_repeated_bytes
from tapewatch.llm.suffix_index import SuffixIndex, index_layout, sample_suffixes
from tapewatch.sources.storage import stored_table
from tests.llm import brute_force
from tests.llm.made_up import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
)


def remove_repeats(rows, split, join, length):
    """Yield the document ID, unit count, removed count, removed spans and remaining content for each row."""
    sequences = [split(text) for _, text in rows]
    for (doc_id, _), units, removed in zip(
        rows, sequences, brute_force.find_repeated_positions(sequences, length)
    ):
        remaining = join(
            unit for position, unit in enumerate(units) if position not in removed
        )
        yield doc_id, len(units), len(removed), brute_force.contiguous_runs(
            removed
        ), remaining


def expected_bytes(rows, length):
    return list(remove_repeats(rows, lambda text: (text or "").encode(), bytes, length))


def expected_words(rows, length):
    return list(
        remove_repeats(
            rows, lambda text: tuple(brute_force.words(text)), " ".join, length
        )
    )


def assert_repeats_removed(result_df, content_column, expected):
    actual = result_df.select(
        "doc_id", "n_removed", "removed_spans", content_column
    ).collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, *rest) for doc_id, _, *rest in expected
    )


def generate_overlapping_texts(rng, units, length):
    """Generate texts from random slices of one source, so they share substrings of varying sizes around ``length``."""

    def sample_slice():
        start = rng.randrange(len(units))
        return units[start : start + rng.randrange(length // 2, 2 * length + 2)]

    return [
        [unit for _ in range(rng.randrange(1, 5)) for unit in sample_slice()]
        for _ in range(60)
    ]


def test_repeated_bytes(spark, corpus):
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), brute_force.sha256(remaining))
        for doc_id, n_bytes, n_removed, spans, remaining in expected_bytes(
            corpus.documents, 200
        )
    ]
    assert to_multiset(
        queries.repeated_bytes(spark, corpus.path).collect()
    ) == to_multiset(expected)


def test_repeated_words(spark, corpus):
    expected = [
        (doc_id, n_words, n_removed, brute_force.sha256(remaining))
        for doc_id, n_words, n_removed, _, remaining in expected_words(
            corpus.documents, 35
        )
    ]
    assert to_multiset(
        queries.repeated_words(spark, corpus.path).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("alphabet", "length", "batches", "task_rivals"),
    [
        ("ab", 14, 1, 4096),
        ("ab\0é", 40, 3, 3),
        ("abcdefgh ", 200, 2, 0),
        ("".join(map(chr, range(500))), 1, 1, 4096),
    ],
    ids=["binary", "some crowded", "all crowded", "single bytes"],
)
def test_byte_deduplication_across_match_lengths(
    spark, alphabet, length, batches, task_rivals
):
    rng = random.Random(length)
    rows = list(
        enumerate(
            map(
                "".join,
                generate_overlapping_texts(
                    rng, rng.choices(alphabet, k=120 * length), length
                ),
            )
        )
    )
    result_df = remove_repeated_bytes(
        create_df(spark, rows), length, batches, task_rivals
    )
    assert_repeats_removed(result_df, "kept_bytes", expected_bytes(rows, length))


@pytest.mark.parametrize(
    ("vocabulary", "longest_run", "length", "rounds"),
    [(2, 1, 12, None), (4, 30, 35, None), (900, 1, 35, 2), (900, 2, 1, None)],
)
def test_word_deduplication_across_match_lengths(
    spark, vocabulary, longest_run, length, rounds
):
    rng = random.Random(vocabulary)
    runs = (
        [f"w{rng.randrange(vocabulary)}"] * rng.randint(1, longest_run)
        for _ in range(120 * length)
    )
    source = [word for run in runs for word in run][: 120 * length]
    rows = list(
        enumerate(
            rng.choice((" ", "\n", " \t")).join(["", *text])
            for text in generate_overlapping_texts(rng, source, length)
        )
    )
    result_df = remove_repeated_words(create_df(spark, rows), length, rounds)
    assert_repeats_removed(result_df, "kept_text", expected_words(rows, length))


def test_deduplicates_texts_spanning_multiple_blocks(spark):
    rng = random.Random(1)
    long_text = generate_text(rng, 170_000)
    rows = [
        (1, long_text),
        (2, long_text[400_000:470_000] + long_text[980_000:1_010_000]),
        (3, "la " * 700_000 + generate_text(rng, 99)),
    ]
    assert_repeats_removed(
        remove_repeated_bytes(create_df(spark, rows), batches=2),
        "kept_bytes",
        expected_bytes(rows, 200),
    )
    assert_repeats_removed(
        remove_repeated_words(create_df(spark, rows)),
        "kept_text",
        expected_words(rows, 35),
    )
    assert sample_suffixes(create_df(spark, rows[2:]), 200).count() < 50


def test_batch_and_bucket_counts_scale_with_corpus_size():
    assert index_layout(0, 200, 8) == index_layout(10**9, 200, 8) == (4, 8)
    assert index_layout(10**12, 200, 8) == (4, 3138)
    assert index_layout(10**14, 200, 8) == (77, 16297)
    assert index_layout(10**12, 200, 8, batches=1) == (1, 12549)
    with pytest.raises(ValueError, match="positive"):
        index_layout(1, 200, 8, batches=0)


def test_byte_deduplication_matches_reference_with_many_batches(spark, monkeypatch):
    rng = random.Random(3)
    original_add = SuffixIndex.add
    level_history = []
    rows = list(
        enumerate(
            map(
                "".join,
                generate_overlapping_texts(
                    rng, rng.choices("abcdefgh ", k=24_000), 200
                ),
            )
        )
    )

    def spy_add(index, suffixes):
        original_add(index, suffixes)
        level_history.append(index.level_sizes)

    monkeypatch.setattr(SuffixIndex, "add", spy_add)
    monkeypatch.setattr(
        suffix_index, "BATCH_ENTRIES", sum(len(text) for _, text in rows) / 76 / 5.5
    )
    assert_repeats_removed(
        remove_repeated_bytes(create_df(spark, rows)),
        "kept_bytes",
        expected_bytes(rows, 200),
    )
    assert level_history[-1] == [4, 1, 1]


def test_index_compacts_levels_in_powers_of_two_across_runs(spark, tmp_path):
    rows = make_edge_case_documents()
    level_history = []
    index = SuffixIndex(spark, str(tmp_path), buckets=3)
    for batch in range(5):
        if batch == 3:
            assert len(list(tmp_path.glob("level-*"))) == 2
            index = SuffixIndex(spark, str(tmp_path))
        index.add(stored_table(sample_suffixes(create_df(spark, rows[batch::5]), 200)))
        level_history.append(index.level_sizes)
    assert level_history == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert_repeats_removed(
        remove_indexed_repeats(create_df(spark, rows), index),
        "kept_bytes",
        expected_bytes(rows, 200),
    )
    assert not spark.catalog.listTables(pattern="suffix_level_*")
    with pytest.raises(ValueError, match="200 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=100)


def test_duplicate_phrases_share_an_id_and_unique_phrases_are_skipped(spark):
    rows = [
        (0, 0, -5, -6, 1),
        (0, 1, -6, -5, 1),
        (0, 2, -5, 3, 2),
        (1, 0, -5, 2, 1),
        (1, 1, -5, -6, 1),
    ]
    phrases_df = create_df(
        spark, rows, "block bigint, slot int, first bigint, second bigint, times int"
    )
    ids, next_round_ids = (
        {
            (block, slot): phrase_id
            for block, slot, phrase_id in assign_phrase_ids(phrases_df, n).collect()
        }
        for n in (0, 1)
    )
    assert set(ids) == {(0, 0), (0, 2), (1, 1)}
    assert ids[0, 0] == ids[1, 1] != ids[0, 2]
    assert not set(ids.values()) & set(next_round_ids.values())


def reference_recompress(texts, window, rounds):
    """Run recompression rounds with an in-memory phrase dictionary and return one block per text."""
    blocks = [
        Block.of_words(mix64(np.array(text)), np.array([0, len(text)]), window)
        for text in texts
    ]
    phrase_ids = {}
    for round_no in range(rounds):
        block_phrases = [block.phrases(round_no) for block in blocks]
        block_keys = [
            [(round_no, *phrase) for phrase in phrases.distinct.tolist()]
            for phrases in block_phrases
        ]
        counts = Counter(
            keys[slot]
            for keys, phrases in zip(block_keys, block_phrases)
            for slot in phrases.slots
        )
        for i, keys in enumerate(block_keys):
            slots = [slot for slot, phrase in enumerate(keys) if counts[phrase] > 1]
            assigned_ids = [
                phrase_ids.setdefault(keys[slot], 1000 + len(phrase_ids))
                for slot in slots
            ]
            blocks[i] = blocks[i].rewritten(round_no, slots, assigned_ids)
    return blocks


WORDS = st.lists(st.integers(0, 3), max_size=60)


@settings(max_examples=300, deadline=None)
@given(WORDS.filter(bool), WORDS, WORDS)
def test_window_interior_symbols_are_context_independent(window, prefix, suffix):
    def get_interior_symbols(block, start):
        symbols = (
            symbol for level in block.levels for symbol in zip(*Symbols.unpack(level))
        )
        shifted = (
            (symbol_id, *(position - start for position in positions))
            for symbol_id, *positions in symbols
        )
        return {
            symbol
            for symbol in shifted
            if symbol[-2] >= 0 and symbol[-1] <= len(window)
        }

    embedded, standalone = reference_recompress(
        [prefix + window + suffix, window], len(window), rounds=6
    )
    assert embedded.is_open[len(prefix)] and standalone.is_open[0]
    assert get_interior_symbols(embedded, len(prefix)) == get_interior_symbols(
        standalone, 0
    )
    window_index = embedded.is_open[: len(prefix)].sum()
    assert [half[window_index] for half in embedded.signatures()] == [
        half[0] for half in standalone.signatures()
    ]


def test_recompression_merges_repeats_and_prunes_unique_windows():
    rng = random.Random(2)
    shared, *unique = ([rng.randrange(10**6) for _ in range(3000)] for _ in range(3))
    block, _ = reference_recompress(
        [unique[0] + shared, shared + unique[1]], 35, rounds=5
    )
    assert block.is_open[3000 : 6000 - 34].all() and block.is_open[:2950].sum() < 30
    max_lengths = [
        (level.end - level.start).max() for level in map(Symbols.unpack, block.levels)
    ]
    assert len(max_lengths) == 6 and max_lengths[:2] == [1, 2] and max(max_lengths) >= 8
